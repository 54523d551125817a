"""Load raw movement lines into the curated movements table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, lit, to_date, when

from shelfworth.functions.days import month_start
from shelfworth.operators.bags import count_copies
from shelfworth.operators.joins import join_lookup
from shelfworth.plans.core.branches import branch_lookup
from shelfworth.plans.core.movements import sign, signed_units
from shelfworth.sources.dataset import RetailData
from shelfworth.sources.schemas import MOVEMENTS
from shelfworth.sources.scratch import materialize, working_folder
from shelfworth.sources.tables import TableLayout, Table

CURATED_MOVEMENTS_LAYOUT = TableLayout(
    {**MOVEMENTS.columns, "multiplicador_stock": "int"},
    partition_by=["sucursal", "fecha"],
)
REJECTED_MOVEMENTS_LAYOUT = TableLayout(
    {**MOVEMENTS.columns, "status": "string", "load_month": "date"}, ["load_month"]
)

MAX_DELAY_DAYS = 90


def validate_movements(data: RetailData) -> DataFrame:
    """Deduplicate and validate lines, adding a ``copies`` count and a ``status``: 'ok' or the first invalid field."""
    branches = branch_lookup(data.branches).withColumn("known_branch", lit(True))
    items = data.items.select(
        col("codigo").alias("codigo_articulo"), lit(True).alias("known_item")
    ).distinct()
    validation_errors = [
        when(~rule.eqNullSafe(True), field)
        for field, rule in _build_validation_rules().items()
    ]
    return (
        count_copies(data.movements)
        .join(branches, "sucursal", "left")
        .transform(join_lookup, items, ["codigo_articulo"], "left")
        .select(
            *MOVEMENTS.columns,
            "copies",
            coalesce(*validation_errors, lit("ok")).alias("status"),
        )
    )


def load_movements(
    data: RetailData, curated_table: str, quarantine_table: str
) -> DataFrame:
    """Write each line to the curated or quarantine table, and return totals per load day and status.

    Lines are keyed by id and only new ones are appended, so loads are idempotent and may overlap. If a line's status
    changes on a later load, e.g. once its item is in the item master, its stale quarantine row is removed; no
    other partition is ever rewritten.
    """
    curated = Table.open(data.spark, curated_table, CURATED_MOVEMENTS_LAYOUT)
    quarantine = Table.open(data.spark, quarantine_table, REJECTED_MOVEMENTS_LAYOUT)
    is_valid = col("status") == "ok"
    key_columns = ["id_movimiento"]
    with working_folder(data.spark) as scratch_dir:
        validated = materialize(
            validate_movements(data).withColumn(
                "load_month", month_start("fecha_carga")
            ),
            scratch_dir,
        )
        _append_new_lines(
            curated,
            validated.filter(is_valid).withColumn("multiplicador_stock", sign()),
        )
        if quarantine.has_partitions():
            quarantined_lines = quarantine.read_groups(
                validated.select(*key_columns, "load_month")
            )
            stale_keys = materialize(
                quarantined_lines.join(
                    validated, [*key_columns, "status"], "left_anti"
                ).select(*key_columns, "load_month"),
                scratch_dir,
            )
            quarantine.replace_groups(stale_keys, quarantined_lines.limit(0))
        _append_new_lines(quarantine, validated.filter(~is_valid))
        totals = validated.groupBy(
            to_date("fecha_carga").alias("load_day"), "status"
        ).agg(
            count("*").alias("movements"),
            F.sum(col("copies") - 1).alias("copies_dropped"),
            F.sum(when(is_valid, signed_units())).alias("net_units"),
        )
        return materialize(totals)


def _append_new_lines(table: Table, lines: DataFrame) -> None:
    """Append the lines whose id does not already exist in the target partitions."""
    if table.has_partitions():
        existing_lines = table.read_groups(
            lines.select(*table.layout.partition_by).distinct()
        )
        lines = lines.join(existing_lines, "id_movimiento", "left_anti")
    table.append(lines)


def _build_validation_rules() -> dict[str, Column]:
    """Return the validation predicate for each field, in the order in which failures are reported."""
    return {
        "branch": col("known_branch"),
        "day": datediff(to_date("fecha_carga"), "fecha").between(0, MAX_DELAY_DAYS),
        "item": col("known_item"),
        "quantity": col("cantidad_movimiento").isNotNull(),
        "sign": sign().isin(-1, 0, 1),
    }
