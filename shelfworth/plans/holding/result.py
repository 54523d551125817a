"""Compute the holding result: the gain or loss on stock that was held when its cost changed.

Rows of a branch-item are ordered by day and then by ``ROW_ORDER``. If the next row has a different
cost, a row's result is its own stock times the next row's cost delta (``costo_unitario`` minus
``costo_anterior``). The result is 0 for all other rows, including the last row of the period.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_from_unix_date,
    explode,
    floor,
    greatest,
    lead,
    least,
    sequence,
    unix_date,
    when,
)

from shelfworth.functions.amounts import MONEY
from shelfworth.operators.bags import (
    count_copies,
    explode_copies,
    split_copies_into_chunks,
)
from shelfworth.operators.joins import join_lookup
from shelfworth.operators.spans import SPAN_COLUMNS, explode_spans_to_days
from shelfworth.period import Period
from shelfworth.plans.core.keys import BRANCH_ITEM_KEYS
from shelfworth.plans.holding.crowds import position_parts
from shelfworth.plans.holding.position import (
    POSITION_VALUE_COLUMNS,
    SUCCESSOR_COLUMNS,
    build_position_spans,
    with_next_cost,
)
from shelfworth.sources.dataset import RetailData
from shelfworth.sources.tables import TableLayout

HOLDING_LAYOUT = TableLayout(
    {
        "codigo": "bigint",
        "barras": "string",
        "movimientos_agrupados": "bigint",
        "total_unidades": "bigint",
        "costo_unitario": "decimal(12,2)",
        "costo_anterior": "decimal(12,2)",
        "precio_actual_mayorista": "decimal(12,2)",
        "precio_actual_minorista": "decimal(12,2)",
        "resultado_por_tenencia": "decimal(38,2)",
        "sucursal": "string",
        "fecha_stock": "date",
    },
    partition_by=["sucursal", "fecha_stock"],
)

# Rows of a day that tie on all of these columns are exact duplicates, so the result is deterministic.
ROW_ORDER = [
    "barras",
    "costo_unitario",
    "costo_anterior",
    "total_unidades",
    "movimientos_agrupados",
    "precio_actual_mayorista",
    "precio_actual_minorista",
]

# Number of days that one task writes for a branch, or for a subset of its items if the branch is large.
_DATE_BUCKET_DAYS = 16


def get_holding_layout(data: RetailData) -> TableLayout:
    """Return the holding table layout, with quantity columns matching the decimal scale of the inputs."""
    quantity_types = dict.fromkeys(
        ("movimientos_agrupados", "total_unidades"), data.units_type
    )
    return TableLayout(
        {**HOLDING_LAYOUT.columns, **quantity_types}, HOLDING_LAYOUT.partition_by
    )


def build_holding_rows(
    data: RetailData,
    period: Period,
    codes: DataFrame | None = None,
    ties: str = "all",
    gathered: bool = False,
) -> DataFrame:
    """Build the holding table rows for a period and every branch in ``data``, optionally limited to item ``codes``.

    If ``gathered`` is set, the rows are repartitioned by date bucket, ready to be written. If there is also no item
    filter, the inputs are first counted per item so that non-skewed items can skip most shuffles.
    """
    if gathered and codes is None:
        span_dfs = position_parts(data, period, ties)
    else:
        span_dfs = [build_position_spans(data, period, codes=codes, ties=ties)]
    spans = reduce(DataFrame.unionByName, map(with_results, span_dfs))
    return spans_to_holding_rows(
        repartition_by_date_bucket(spans) if gathered else spans
    )


def holding_rows_to_spans(holding_rows: DataFrame) -> DataFrame:
    """Convert holding table rows to single-day position spans, dropping their results."""
    bounds = [col("fecha_stock").alias(bound) for bound in SPAN_COLUMNS]
    spans = holding_rows.select(
        *BRANCH_ITEM_KEYS, "barras", *bounds, *POSITION_VALUE_COLUMNS
    )
    item_day_keys = [*BRANCH_ITEM_KEYS, "first_day"]
    max_stock = spans.groupBy(*item_day_keys).agg(
        F.max("total_unidades").alias("top_figure")
    )
    is_max_stock = col("total_unidades").eqNullSafe(col("top_figure"))
    deduplicated = join_lookup(
        count_copies(spans), max_stock, item_day_keys
    ).withColumn("top_figure", is_max_stock)
    salted = deduplicated.withColumn("lane", _salt_unless(col("top_figure")))
    return with_next_cost(
        salted, Window.partitionBy(*item_day_keys, "lane").orderBy(*ROW_ORDER)
    ).drop("lane")


def with_results(
    spans: DataFrame, keys: Sequence[str] = tuple(BRANCH_ITEM_KEYS)
) -> DataFrame:
    """Add ``closing_result`` (for the last day) and ``daily_result`` (for each earlier day) to position spans.

    A day's last row is followed by the first row of the same span on the next day, or by that of
    the next span once the span ends. Among duplicate rows, only one is followed by a different row,
    so the results are assigned to a single copy, in the first chunk (``lot`` 0).

    Each day is a cross join of its prices and stock quantities, so a row below the maximum quantity is always followed
    by one with the same cost and has a result of 0. Rows at the maximum (``top_figure``) already carry their same-day
    successor in ``SUCCESSOR_COLUMNS``. Only each day's last row is compared across days, so that window partition is
    bounded by the number of days, regardless of the number of recounts and prices. All other rows are salted into
    separate window partitions by ``lane``.
    """
    salted = split_copies_into_chunks(spans).withColumn(
        "lane", _salt_unless(col("top_figure") & col("ends_day"))
    )
    date_window = Window.partitionBy(*keys, "lot", "lane").orderBy("first_day")
    next_cost = col("next_cost")
    next_cost_delta = col("next_step")
    daily_result = _holding_result_expr(next_cost, next_cost_delta)
    cross_day_result = _holding_result_expr(
        lead(next_cost).over(date_window), lead(next_cost_delta).over(date_window)
    )
    result_columns = {
        "daily_result": daily_result,
        "closing_result": when(col("lane").isNull(), cross_day_result).otherwise(
            daily_result
        ),
    }
    return salted.withColumns(result_columns).drop(*SUCCESSOR_COLUMNS, "lane")


def repartition_by_date_bucket(spans: DataFrame) -> DataFrame:
    """Split spans with results at date bucket boundaries and repartition them by branch, bucket and chunk.

    The daily rows are then generated in the tasks that write them, which avoids another shuffle.
    """
    bucket_ids = sequence(
        *[
            floor(unix_date(bound) / _DATE_BUCKET_DAYS).cast("int")
            for bound in SPAN_COLUMNS
        ]
    )
    bucket_start = date_from_unix_date(col("stretch") * _DATE_BUCKET_DAYS)
    bucket_end = date_add(bucket_start, _DATE_BUCKET_DAYS - 1)
    clipped_columns = {
        "first_day": greatest("first_day", bucket_start),
        "last_day": least("last_day", bucket_end),
        "closing_result": when(
            col("last_day") <= bucket_end, col("closing_result")
        ).otherwise(col("daily_result")),
    }
    rebalanced = spans.withColumn("stretch", explode(bucket_ids)).hint(
        "rebalance", "sucursal", "stretch", "lot"
    )
    return rebalanced.withColumns(clipped_columns).drop("stretch")


def explode_daily_results(spans: DataFrame) -> DataFrame:
    """Explode spans with results to one row per ``fecha_stock``, where ``result`` is the total for all ``copies``."""
    is_last_day = col("fecha_stock") == col("last_day")
    result = when(is_last_day, col("closing_result")).otherwise(col("daily_result"))
    return explode_spans_to_days(spans, "fecha_stock").withColumn("result", result)


def spans_to_holding_rows(
    spans: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Expand spans with results into rows with the holding table's columns, followed by ``extra_columns``."""
    result = when(col("copy") == 1, col("result")).otherwise(0).cast(MONEY)
    holding_rows = explode_copies(explode_daily_results(spans)).withColumn(
        "resultado_por_tenencia", result
    )
    return holding_rows.select(*HOLDING_LAYOUT.columns, *extra_columns)


def _salt_unless(condition: Column) -> Column:
    return when(~condition, F.hash(*ROW_ORDER))


def _holding_result_expr(next_cost: Column, next_cost_delta: Column) -> Column:
    has_cost_change = (
        (col("lot") == 0) & col("top_figure") & (next_cost != col("costo_unitario"))
    )
    return (
        when(has_cost_change, next_cost_delta * col("total_unidades"))
        .otherwise(0)
        .cast(MONEY)
    )
