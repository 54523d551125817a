"""Chain-wide holding reports, aggregated from spans without materializing the individual holding rows."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_distinct,
    datediff,
    explode,
    greatest,
    grouping,
    last_day,
    least,
    lit,
    row_number,
    sequence,
    signum,
    when,
)

from shelfworth.functions.amounts import MONEY, sum_money, safe_divide, total
from shelfworth.functions.days import month_starts
from shelfworth.operators.running import with_running_total
from shelfworth.operators.spans import SPAN_COLUMNS
from shelfworth.period import Period
from shelfworth.plans.core.items import HIERARCHY_COLUMNS, category_paths, with_section
from shelfworth.plans.core.keys import BRANCH_ITEM_KEYS
from shelfworth.plans.holding.position import build_position_spans
from shelfworth.plans.holding.result import explode_daily_results, with_results
from shelfworth.plans.holding.scope import filter_to_listed_branches
from shelfworth.sources.dataset import RetailData
from shelfworth.sources.scratch import materialize


def build_chain_spans(data: RetailData, period: Period) -> DataFrame:
    """Build position spans with holding results for all listed branches."""
    return with_results(build_position_spans(filter_to_listed_branches(data), period))


def compute_control_totals(spans: DataFrame) -> DataFrame:
    """Compute row, item, unit, value and result totals per branch, day and case, used to sign off a run.

    An item's spans have identical or disjoint date ranges, so it is counted once per range, and
    ranges are aggregated before being exploded into days.
    """
    span_keys = ["sucursal", "day_case", *SPAN_COLUMNS]
    span_totals = spans.groupBy(*span_keys).agg(
        F.sum("copies").alias("row_count"),
        count_distinct("codigo").alias("item_count"),
        F.sum(col("movimientos_agrupados") * col("copies")).alias("net_units"),
        F.sum(_daily_stock_value()).alias("stock_value"),
        F.sum("daily_result").alias("daily_result"),
        F.sum("closing_result").alias("closing_result"),
    )
    return (
        explode_daily_results(span_totals)
        .groupBy("sucursal", "fecha_stock", "day_case")
        .agg(
            *[
                total(name).alias(name)
                for name in ("row_count", "item_count", "net_units")
            ],
            sum_money("stock_value").alias("stock_value"),
            sum_money("result").alias("holding_result"),
        )
    )


def aggregate_monthly_results(spans: DataFrame) -> DataFrame:
    """Aggregate ``gains``, ``losses`` and ``value_days`` (stock value summed over days) per branch, item and month."""
    month_end = last_day("month_start")
    days = (
        datediff(least("last_day", month_end), greatest("first_day", "month_start")) + 1
    )
    closing_days = (col("last_day") <= month_end).cast("int")

    def sum_results_by_sign(sign: int) -> Column:
        daily, closing = (
            when(signum(name) == sign, col(name))
            for name in ("daily_result", "closing_result")
        )
        return sum_money(daily * (days - closing_days)) + sum_money(
            closing * closing_days
        )

    return (
        spans.withColumn("month_start", explode(month_starts(*SPAN_COLUMNS)))
        .groupBy(*BRANCH_ITEM_KEYS, "month_start")
        .agg(
            sum_results_by_sign(1).alias("gains"),
            sum_results_by_sign(-1).alias("losses"),
            sum_money(_daily_stock_value() * days).alias("value_days"),
        )
    )


def roll_up_by_category(spans: DataFrame, items: DataFrame) -> DataFrame:
    """Roll up monthly gains and losses to each ``depth`` of the hierarchy, from 0 (the chain) to 4.

    Each item has one category path, so item counts are additive and need no distinct count per level.
    """
    sum_exprs = [sum_money(name).alias(name) for name in ("gains", "losses")]
    per_item = (
        aggregate_monthly_results(spans)
        .groupBy("codigo", "month_start")
        .agg(*sum_exprs)
    )
    grouping_sets = [
        ["month_start", *HIERARCHY_COLUMNS[:depth]]
        for depth in range(len(HIERARCHY_COLUMNS) + 1)
    ]
    depth = len(HIERARCHY_COLUMNS) - sum(
        grouping(level).cast("int") for level in HIERARCHY_COLUMNS
    )
    return (
        per_item.join(category_paths(items), "codigo")
        .groupingSets(grouping_sets, "month_start", *HIERARCHY_COLUMNS)
        .agg(depth.alias("depth"), count("*").alias("item_count"), *sum_exprs)
        .select(
            "month_start",
            "depth",
            *HIERARCHY_COLUMNS,
            "item_count",
            "gains",
            "losses",
            _net_result().alias("holding_result"),
        )
    )


def rank_top_items(spans: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` items by gain and by loss per branch and month, with their share of total gains or losses.

    Spark applies the limit on ``place`` in every task before the shuffle, so no task ranks a whole branch.
    """
    result = col("holding_result")
    per_item = materialize(
        aggregate_monthly_results(_filter_nonzero_results(spans))
        .select(*BRANCH_ITEM_KEYS, "month_start", _net_result().alias("holding_result"))
        .filter(result != 0)
        .withColumn("side", when(result > 0, "gain").otherwise("loss"))
    )
    group_keys = ["sucursal", "month_start", "side"]
    rank_window = Window.partitionBy(*group_keys).orderBy(
        F.abs(result).desc(), "codigo"
    )
    top_items = per_item.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top_n
    )
    return top_items.join(
        per_item.groupBy(*group_keys).agg(F.sum(result).alias("side_total")), group_keys
    ).select(
        *group_keys,
        "place",
        "codigo",
        result,
        safe_divide(result, col("side_total")).alias("side_share"),
    )


def adjust_for_inflation(
    spans: DataFrame, items: DataFrame, daily_rate: Decimal
) -> DataFrame:
    """Split the nominal result into inflation and real components per branch, section and month."""
    inflation_part = F.round(col("value_days") * lit(daily_rate), 2).cast(MONEY)
    return (
        with_section(aggregate_monthly_results(spans), items)
        .groupBy("sucursal", "id_seccion", "month_start")
        .agg(
            sum_money(_net_result()).alias("nominal_result"),
            sum_money("value_days").alias("value_days"),
        )
        .withColumns(
            {
                "inflation_part": inflation_part,
                "real_result": col("nominal_result") - inflation_part,
            }
        )
    )


def aggregate_item_day_results(spans: DataFrame) -> DataFrame:
    """Sum results per branch, item and day as ``amount``, dropping zero totals."""
    nonzero_results = explode_daily_results(_filter_nonzero_results(spans)).filter(
        col("result") != 0
    )
    return (
        nonzero_results.groupBy(*BRANCH_ITEM_KEYS, "fecha_stock")
        .agg(F.sum("result").alias("amount"))
        .filter("amount != 0")
    )


def draw_audit_sample(spans: DataFrame, sample_size: int = 500) -> DataFrame:
    """Draw a systematic monetary-unit sample of item-days, weighted by absolute result.

    The running total of absolute results is split into ``sample_size`` equal intervals, and the item-day
    at each midpoint is selected. The arithmetic is exact, so the sample is reproducible.
    """
    item_day_keys = ["sucursal", "fecha_stock", "codigo"]
    population = aggregate_item_day_results(spans).withColumn("size", F.abs("amount"))
    running_total = col("running_total")
    grand_total = col("group_total")

    def count_draws_up_to(cumulative_amount: Column) -> Column:
        return call_function(
            "div", cumulative_amount * (2 * sample_size) + grand_total, grand_total * 2
        ).cast("int")

    first_draw = count_draws_up_to(running_total - col("size")) + 1
    last_draw = count_draws_up_to(running_total)
    return (
        with_running_total(population, [], item_day_keys, "size")
        .filter(first_draw <= last_draw)
        .select(
            explode(sequence(first_draw, last_draw)).alias("draw"),
            *item_day_keys,
            "amount",
        )
    )


def _daily_stock_value() -> Column:
    return col("total_unidades") * col("copies") * col("costo_unitario")


def _net_result() -> Column:
    return col("gains") + col("losses")


def _filter_nonzero_results(spans: DataFrame) -> DataFrame:
    return spans.filter("daily_result != 0 OR closing_result != 0")
