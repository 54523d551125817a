"""Load pipe-delimited supplier price lists whose column order varies by file.

Each line is joined to its file's header and parsed independently, so no task has to hold a whole file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    get,
    inline,
    lit,
    max_by,
    min_by,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from shelfworth.functions.days import month_start
from shelfworth.functions.text import field_value, read_day, read_price, split_fields
from shelfworth.operators.joins import join_lookup
from shelfworth.plans.core.prices import AMOUNT_COLUMNS, PRICE_DAY, daily_prices
from shelfworth.sources.schemas import PRICE_LISTS, PRICES
from shelfworth.sources.scratch import materialize, working_folder
from shelfworth.sources.tables import TableLayout, Table

LINE_KEY = ["archivo", "nro_linea"]
PRICE_KEY = ["barras", PRICE_DAY]
LIST_FIELDS = {name: PRICES.columns[name] for name in (*PRICE_KEY, *AMOUNT_COLUMNS)}

ACCEPTED_LINES_LAYOUT = TableLayout(
    {"archivo": "string", "nro_linea": "bigint", **LIST_FIELDS}
)
REJECTED_LINES_LAYOUT = TableLayout({**PRICE_LISTS.columns, "reason": "string"})
DAILY_PRICES_LAYOUT = TableLayout(
    {**LIST_FIELDS, "outcome": "string", "month_start": "date"},
    partition_by=["month_start"],
)


def parse_price_lists(lines: DataFrame) -> DataFrame:
    """Parse each data line into typed fields and a ``status``: 'ok', or the first validation check it fails."""
    positions = struct(
        *[array_position("names", name).cast("int").alias(name) for name in LIST_FIELDS]
    )
    headers = _extract_headers(lines).select(
        "archivo", "header", size("names").alias("width"), positions.alias("place")
    )
    values = [
        field_value(get("fields", col("place")[name] - 1)).alias(name)
        for name in LIST_FIELDS
    ]
    # The generator blocks predicate pushdown. Without it, a status filter would re-split the line for every check.
    raw_fields = _extract_data_lines(lines, headers).select(
        "*", inline(array(struct(*values)))
    )
    typed_cols = {
        PRICE_DAY: read_day(col(PRICE_DAY)),
        **{name: read_price(col(name)) for name in AMOUNT_COLUMNS},
    }

    def is_malformed(name: str) -> Column:
        return col(name).isNotNull() & typed_cols[name].isNull()

    status = (
        when(size("fields") != col("width"), "field_count")
        .when(col("barras").isNull(), "barcode")
        .when(typed_cols[PRICE_DAY].isNull(), "date")
        .when(
            typed_cols["costo"].isNull()
            | is_malformed("precio_minorista")
            | is_malformed("precio_mayorista"),
            "amount",
        )
        .otherwise("ok")
    )
    return raw_fields.withColumns({"status": status, **typed_cols}).select(
        *LINE_KEY, "linea", "status", *LIST_FIELDS
    )


def load_price_lists(
    lines: DataFrame, accepted_table: str, quarantine_table: str
) -> tuple[Table, Table]:
    """Overwrite the accepted table with valid, typed lines and the quarantine table with raw rejected lines."""
    spark = lines.sparkSession
    accepted = Table.open(spark, accepted_table, ACCEPTED_LINES_LAYOUT)
    quarantine = Table.open(spark, quarantine_table, REJECTED_LINES_LAYOUT)
    with working_folder(spark) as folder:
        parsed = materialize(parse_price_lists(lines), folder)
        accepted.replace_all(parsed.filter("status = 'ok'"))
        quarantine.replace_all(
            parsed.filter("status != 'ok'").withColumnRenamed("status", "reason")
        )
    return accepted, quarantine


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Return the non-null count, null count and narrowest compatible type for each column of each file."""
    headers = _extract_headers(lines)
    value = col("value")
    inferred_type = (
        when(bool_and(value.rlike(r"\A-?[0-9]+\z")), "integer")
        .when(bool_and(value.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z")), "decimal")
        .when(bool_and(when(value.isNotNull(), read_day(value).isNotNull())), "date")
    )
    profiles = (
        _extract_data_lines(
            lines, headers.select("archivo", "header", size("names").alias("width"))
        )
        .select(
            "archivo", posexplode(when(size("fields") == col("width"), col("fields")))
        )
        .select("archivo", "pos", field_value(col("col")).alias("value"))
        .groupBy("archivo", "pos")
        .agg(
            count(value).alias("filled"),
            count_if(value.isNull()).alias("missing"),
            inferred_type.alias("inferred_type"),
        )
    )
    return (
        headers.select("archivo", posexplode("names").alias("pos", "column_name"))
        .join(profiles, ["archivo", "pos"], "left")
        .fillna({"filled": 0, "missing": 0, "inferred_type": "string"})
        .withColumn("column_position", col("pos") + 1)
        .select(
            "archivo",
            "column_position",
            "column_name",
            "filled",
            "missing",
            "inferred_type",
        )
    )


def initialize_daily_prices(prices: DataFrame, prices_table: str) -> Table:
    """Overwrite the daily prices table with the last price history entry per barcode and day."""
    table = Table.open(prices.sparkSession, prices_table, DAILY_PRICES_LAYOUT)
    metadata_cols = {"outcome": lit("kept"), "month_start": month_start(PRICE_DAY)}
    table.replace_all(daily_prices(prices).withColumns(metadata_cols))
    return table


def merge_price_lists(lines: DataFrame, prices_table: str) -> Table:
    """Upsert the last accepted line per barcode and day into the daily prices table.

    Null amounts keep their existing values, and ``outcome`` records the merge result for each
    row. Only the affected month partitions are rewritten.
    """
    table = Table.open(lines.sparkSession, prices_table, DAILY_PRICES_LAYOUT)
    updates = (
        parse_price_lists(lines)
        .filter("status = 'ok'")
        .groupBy(*PRICE_KEY)
        .agg(max_by(struct(*AMOUNT_COLUMNS), struct(*LINE_KEY)).alias("offered"))
    )
    existing = table.read().select(*PRICE_KEY, struct(*AMOUNT_COLUMNS).alias("stored"))
    outcome = (
        when(col("stored").isNull(), "inserted")
        .when(col("stored") == struct(*AMOUNT_COLUMNS), "confirmed")
        .otherwise("updated")
    )
    merged = (
        updates.join(existing, PRICE_KEY, "left")
        .withColumns(
            {
                name: coalesce(f"offered.{name}", f"stored.{name}")
                for name in AMOUNT_COLUMNS
            }
        )
        .select(
            *LIST_FIELDS,
            outcome.alias("outcome"),
            month_start(PRICE_DAY).alias("month_start"),
        )
    )
    table.upsert(merged, PRICE_KEY)
    return table


def _extract_headers(lines: DataFrame) -> DataFrame:
    """Return each file's first line as ``header`` and its column names as ``names``."""
    first_lines = lines.groupBy("archivo").agg(
        min_by("linea", "nro_linea").alias("header")
    )
    return first_lines.withColumn(
        "names", transform(split_fields(col("header")), field_value)
    )


def _extract_data_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Drop empty lines and lines matching the header, and split the rest into raw ``fields``."""
    line = col("linea")
    with_header = join_lookup(lines.filter(line != ""), headers, ["archivo"])
    return with_header.filter(line != col("header")).withColumn(
        "fields", split_fields(line)
    )
