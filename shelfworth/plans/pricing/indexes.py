"""Cost inflation indexes computed from the chain's own data."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    expr,
    floor,
    get,
    greatest,
    inline,
    isnan,
    last_day,
    lit,
    log,
    map_from_entries,
    product,
    sequence,
    struct,
    transform,
    when,
)

from shelfworth.functions.amounts import safe_divide
from shelfworth.functions.days import month_start
from shelfworth.period import Period
from shelfworth.plans.core.items import with_section
from shelfworth.plans.core.movements import item_code, units_sold_by
from shelfworth.plans.core.prices import (
    PRICE_DAY,
    daily_costs,
    item_cost_changes,
    item_costs,
    with_unit_cost,
)
from shelfworth.sources.dataset import RetailData
from shelfworth.sources.scratch import materialize


def compute_chained_index(data: RetailData, period: Period) -> DataFrame:
    """Compute a monthly chained Paasche cost index per section, with base 100.

    Each month's factor is the ratio of its sales valued at month-end costs to the same sales at prior month-end costs.
    """
    month_end_costs = item_costs(
        data, period.last, last_day(greatest(PRICE_DAY, lit(period.eve)))
    )
    changes = item_cost_changes(month_end_costs).withColumn("changed_at", col("fecha"))
    sales = units_sold_by(
        data.movements.filter(period.covers("fecha")),
        item_code(),
        last_day("fecha").alias("fecha"),
    )

    units = col("units_sold")
    closing_cost = col("unit_cost")
    opening_cost = when(col("changed_at") == col("fecha"), col("old_cost")).otherwise(
        closing_cost
    )
    cumulative_window = Window.partitionBy("id_seccion").orderBy("month_start")
    return (
        with_section(with_unit_cost(sales.filter(units > 0), changes), data.items)
        .filter((opening_cost > 0) & (closing_cost > 0))
        .groupBy("id_seccion", month_start("fecha").alias("month_start"))
        .agg(
            count("*").alias("item_count"),
            safe_divide(F.sum(units * closing_cost), F.sum(units * opening_cost)).alias(
                "month_factor"
            ),
        )
        .withColumn("cost_index", product("month_factor").over(cumulative_window) * 100)
    )


def compute_panel_index(prices: DataFrame, period: Period) -> DataFrame:
    """Compute a weekly time-product-dummy index by least squares on log cost, with barcode and week fixed effects.

    The first observed week is 100. Weeks not connected to it by a chain of shared barcodes are excluded.

    Spark removes the barcode effects by demeaning within each barcode, then aggregates to one normal
    equation per week. Only that weeks-by-weeks system is collected to the driver, where it is solved exactly.
    """
    first_monday = period.first - timedelta(period.first.weekday())
    week_count = (period.last - first_monday).days // 7 + 1
    week = floor(datediff(PRICE_DAY, lit(first_monday)) / 7).cast("int").alias("week")
    barcode_weeks = (
        daily_costs(prices.filter(period.covers(PRICE_DAY)))
        .repartition("barras")
        .groupBy("barras", week)
        .agg(count("*").alias("seen"), F.sum(log("costo")).alias("log_sum"))
    )
    per_week = materialize(_build_week_equations(barcode_weeks, week_count))
    equations = sorted(per_week.collect(), key=lambda equation: equation.week)

    weeks = np.array([equation.week for equation in equations], dtype=int)
    overlap = np.array([equation.overlap for equation in equations]).reshape(
        -1, week_count
    )[:, weeks]
    matrix = np.diag([equation.observations for equation in equations]) - overlap
    connected_idx = _find_reachable_from_first(overlap > 0)
    effects = np.zeros(len(weeks))
    free_idx = connected_idx[1:]
    effects[free_idx] = np.linalg.solve(
        matrix[np.ix_(free_idx, free_idx)], [equations[i].deviation for i in free_idx]
    )

    cost_index = np.full(week_count, np.nan)
    cost_index[weeks[connected_idx]] = 100 * np.exp(effects[connected_idx])
    return per_week.select(
        date_add(lit(first_monday), col("week") * 7).alias("week_start"),
        "observations",
        get(lit(cost_index), col("week")).alias("cost_index"),
    ).filter(~isnan("cost_index"))


def _build_week_equations(barcode_weeks: DataFrame, week_count: int) -> DataFrame:
    """Return each week's observation count, total deviation from barcode means, and overlap with every week."""
    barcode_stats = barcode_weeks.groupBy("barras").agg(
        F.sum("seen").alias("all_seen"),
        (F.sum("log_sum") / F.sum("seen")).alias("log_mean"),
        map_from_entries(collect_list(struct("week", "seen"))).alias("seen_in"),
        collect_list(struct("week", "seen", "log_sum")).alias("cells"),
    )
    all_weeks = sequence(lit(0), lit(week_count - 1))
    shares = transform(
        all_weeks, lambda week: coalesce(col("seen_in")[week], lit(0)) / col("all_seen")
    )
    observation_count = col("seen")
    return (
        barcode_stats.withColumn("shares", shares)
        .select("log_mean", "shares", inline("cells"))
        .groupBy("week")
        .agg(
            F.sum(observation_count).alias("observations"),
            F.sum(col("log_sum") - observation_count * col("log_mean")).alias(
                "deviation"
            ),
            array(
                *[expr(f"sum(seen * shares[{week}])") for week in range(week_count)]
            ).alias("overlap"),
        )
    )


def _find_reachable_from_first(adjacency: np.ndarray) -> np.ndarray:
    """Return the indices of nodes reachable from node 0 in a symmetric adjacency matrix."""
    reachable = np.arange(len(adjacency)) == 0
    for _ in range(len(adjacency)):
        reachable |= adjacency[reachable].any(axis=0)
    return np.flatnonzero(reachable)
