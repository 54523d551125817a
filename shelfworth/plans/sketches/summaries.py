"""Distinct counts, quantiles and frequent items from Spark's mergeable sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
)

from shelfworth.functions.amounts import safe_divide
from shelfworth.functions.days import month_start
from shelfworth.plans.core.movements import filter_complete_keys
from shelfworth.plans.core.prices import (
    PRICE_DAY,
    daily_costs,
    with_previous_daily_cost,
)
from shelfworth.sources.tables import TableLayout, Table

DAILY_SUMMARIES_LAYOUT = TableLayout(
    {
        "sucursal": "string",
        "fecha": "date",
        "movement_rows": "bigint",
        "items": "binary",
        "month_start": "date",
    },
    partition_by=["month_start"],
)

# 2**14 registers: at most 16 kB per sketch, with a standard error of 0.8%.
_HLL_PRECISION = 14

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def upsert_daily_summaries(movements: DataFrame, summary_table: str) -> Table:
    """Upsert a row count and a HyperLogLog sketch of the items moved, for each branch-day in ``movements``."""
    table = Table.open(movements.sparkSession, summary_table, DAILY_SUMMARIES_LAYOUT)
    summaries = (
        filter_complete_keys(movements)
        .groupBy("sucursal", "fecha")
        .agg(
            count("*").alias("movement_rows"),
            hll_sketch_agg("codigo_articulo", _HLL_PRECISION).alias("items"),
        )
        .withColumn("month_start", month_start("fecha"))
    )
    table.upsert(summaries, ["sucursal", "fecha"])
    return table


def items_moved(summaries: DataFrame) -> DataFrame:
    """Merge daily summaries into row and distinct item counts per branch and month; a null key marks a total."""
    return summaries.cube("sucursal", "month_start").agg(
        F.sum("movement_rows").alias("movement_rows"),
        hll_sketch_estimate(hll_union_agg("items")).alias("items_moved"),
    )


def estimate_cost_change_quantiles(
    prices: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Return monthly cost change counts and quantiles of the new-to-old cost ratio, accurate to ``rank_error``."""
    cost_ratio = safe_divide(col("costo"), col("old_cost"))
    quantiles = percentile_approx(
        cost_ratio, list(QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return (
        with_previous_daily_cost(daily_costs(prices))
        .filter(col("costo") != col("old_cost"))
        .groupBy(month_start(PRICE_DAY).alias("month_start"))
        .agg(
            count("*").alias("change_count"),
            *[quantiles[i].alias(name) for i, name in enumerate(QUANTILES)],
        )
    )


def find_heavy_hitters(movements: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Per branch and month, return all items with at least ``min_share`` of the rows and none with under half that.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the rows, regardless of
    input order. The sketch is sized to keep that error below a quarter of ``min_share``, the margin
    on either side of the filter threshold.
    """
    num_counters = math.ceil(16 / min_share)
    top_k = math.ceil(2 / min_share)
    top_items = call_function(
        "approx_top_k", col("codigo_articulo"), lit(top_k), lit(num_counters)
    )
    return (
        filter_complete_keys(movements)
        .groupBy("sucursal", month_start("fecha").alias("month_start"))
        .agg(count("*").alias("total_rows"), top_items.alias("leaders"))
        .select("*", inline("leaders").alias("codigo_articulo", "estimated_rows"))
        .filter(col("estimated_rows") >= col("total_rows") * (0.75 * min_share))
        .select(
            "sucursal", "month_start", "codigo_articulo", "total_rows", "estimated_rows"
        )
    )
