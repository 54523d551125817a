"""Forecast future costs and impute costs missing from price entries.

Suppliers reprice each barcode at roughly regular intervals, catching up with inflation since the last
change. The best predictor is therefore the cost's age relative to the barcode's typical repricing interval.
"""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    exp,
    floor,
    get,
    greatest,
    lag,
    last,
    least,
    lit,
    log,
    median,
    rint,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from shelfworth.functions.amounts import safe_divide
from shelfworth.operators.joins import join_lookup
from shelfworth.operators.spans import explode_spans_to_days, changes_to_spans
from shelfworth.period import Period
from shelfworth.plans.core.prices import (
    PRICE_DAY,
    PRICE_ID,
    daily_costs,
    with_previous_daily_cost,
)
from shelfworth.sources.scratch import materialize

# Default repricing interval for a barcode with only one observed cost.
DEFAULT_GAP_DAYS = 35

# A cost unchanged for this many repricing intervals is treated as no longer maintained.
ABANDONED_AFTER_GAPS = 3

# A cost that rises or falls by at least this factor is treated as a decimal-point error.
COST_OUTLIER_FACTOR = 3


def change_probabilities(
    prices: DataFrame,
    cutoff: date,
    horizon_days: int = 14,
    training_days: int = 180,
    prior_days: int = 20,
    recent_gaps: int = 12,
) -> DataFrame:
    """Estimate each barcode's ``probability`` of a cost change within ``horizon_days`` after ``cutoff``.

    The model is a hazard table. Barcode-days with a known outcome at the cutoff are bucketed by repricing
    intervals elapsed on that day and at the horizon. The prediction is the bucket's change rate, smoothed
    towards the global rate with a prior weight of ``prior_days`` examples. ``changed`` is the actual outcome.

    The training set covers all barcodes over the last ``training_days`` days with a known outcome.
    A barcode's repricing interval is the median of its last ``recent_gaps`` intervals, so it adapts quickly.
    """
    changes = _get_cost_changes(prices, cutoff + timedelta(horizon_days), recent_gaps)
    past_changes = changes.filter(col(PRICE_DAY) <= lit(cutoff))
    training_period = Period.ending(cutoff - timedelta(horizon_days), training_days)
    examples = explode_spans_to_days(
        changes_to_spans(
            past_changes, ["barras"], PRICE_DAY, Period(training_period.first, cutoff)
        ),
        "fecha",
    )
    hazard_table = materialize(
        examples.filter(training_period.covers("fecha"))
        .groupBy(_hazard_bucket(col("fecha"), horizon_days).alias("cell"))
        .agg(
            count("*").alias("seen"),
            count_if(datediff("last_day", "fecha") < horizon_days).alias("hits"),
        )
    )
    global_rate = hazard_table.select(
        coalesce(F.sum("hits") / F.sum("seen"), lit(0.5))
    ).scalar()
    return (
        _get_costs_at_cutoff(changes, cutoff)
        .withColumn("cell", _hazard_bucket(lit(cutoff), horizon_days))
        .join(broadcast(hazard_table), "cell", "left")
        .fillna(0, ["seen", "hits"])
        .select(
            "barras",
            "current_cost",
            (
                (col("hits") + global_rate * prior_days) / (col("seen") + prior_days)
            ).alias("probability"),
            (col("actual_cost") != col("current_cost")).alias("changed"),
        )
    )


def forecast_costs(
    prices: DataFrame,
    cutoff: date,
    horizon_days: int = 30,
    inflation_days: int = 21,
    recent_gaps: int = 12,
) -> DataFrame:
    """Return each barcode's ``forecast_cost`` and ``actual_cost`` at ``horizon_days`` after ``cutoff``.

    The cost grows at the median daily inflation rate of changes in the last ``inflation_days`` days,
    up to the last repricing expected within the horizon. The repricing interval is the median of the
    barcode's last ``recent_gaps`` intervals. A recent outlier is first replaced with the previous cost.
    """
    changes = _get_cost_changes(prices, cutoff + timedelta(horizon_days), recent_gaps)
    recent_changes = changes.filter(
        Period.ending(cutoff, inflation_days).covers(PRICE_DAY)
    )
    daily_log_growth = log(safe_divide(col("costo"), col("old_cost"))) / col("gap")
    inflation = recent_changes.select(
        coalesce(_median(daily_log_growth, decimals=5), lit(0.0))
    ).scalar()

    age = datediff(lit(cutoff), PRICE_DAY)
    interval = col("usual_gap")
    first_due = greatest(interval, age + 1)
    last_due = first_due + floor((age + horizon_days - first_due) / interval) * interval
    is_due = (first_due <= age + horizon_days) & (age < interval * ABANDONED_AFTER_GAPS)
    log_growth = when(
        is_due, _clip(inflation * last_due, math.log(COST_OUTLIER_FACTOR))
    ).otherwise(0)
    base_cost = when(col("is_slip") & (age < interval), col("old_cost")).otherwise(
        col("current_cost")
    )
    return _get_costs_at_cutoff(changes, cutoff).select(
        "barras",
        "current_cost",
        (base_cost * exp(log_growth)).alias("forecast_cost"),
        "actual_cost",
    )


def impute_costs(prices: DataFrame, cutoff: date) -> DataFrame:
    """Compute an ``estimated_cost`` for entries with a null cost and, for validation, entries after ``cutoff``.

    The estimate is a sale price times the barcode's median cost-to-price ratio up to the cutoff, or the
    chain-wide ratio for an unseen barcode. Wholesale prices take precedence because promotions don't affect them.
    """
    entries = prices.filter(col("precio_minorista") > 0)
    training_entries = entries.filter(
        (col("costo") > 0) & (col(PRICE_DAY) <= lit(cutoff))
    )
    price_cols = ["precio_mayorista", "precio_minorista"]
    log_ratios = [
        _median(log("costo") - log(price), decimals=3).alias(f"to_{price}")
        for price in price_cols
    ]
    barcode_ratios = (
        training_entries.filter(col("barras").isNotNull())
        .groupBy("barras")
        .agg(*log_ratios)
    )
    global_ratios = training_entries.agg(struct(*log_ratios)).scalar()

    log_estimates = [
        *[log(price) + col(f"to_{price}") for price in price_cols],
        *[log(price) + global_ratios[f"to_{price}"] for price in price_cols],
        log("precio_minorista"),
    ]
    return (
        entries.filter(col("costo").isNull() | (col(PRICE_DAY) > lit(cutoff)))
        .transform(join_lookup, barcode_ratios, ["barras"], "left")
        .select(
            PRICE_ID,
            PRICE_DAY,
            "barras",
            "costo",
            exp(coalesce(*log_estimates)).alias("estimated_cost"),
        )
    )


def _get_cost_changes(prices: DataFrame, end_date: date, recent_gaps: int) -> DataFrame:
    """Return each barcode's initial cost and later changes, with point-in-time repricing interval statistics."""
    date_window = Window.partitionBy("barras").orderBy(PRICE_DAY)
    intervals = sort_array(
        collect_list("gap").over(date_window.rowsBetween(1 - recent_gaps, 0))
    )

    def is_outlier(reference_cost: Column) -> Column:
        return (col("costo") >= reference_cost * COST_OUTLIER_FACTOR) | (
            reference_cost >= col("costo") * COST_OUTLIER_FACTOR
        )

    return materialize(
        with_previous_daily_cost(
            daily_costs(prices.filter(col(PRICE_DAY) <= lit(end_date)))
        )
        .filter(~col("costo").eqNullSafe(col("old_cost")))
        .withColumn("gap", datediff(PRICE_DAY, lag(PRICE_DAY).over(date_window)))
        .withColumn("gaps", intervals)
        .select(
            *("barras", PRICE_DAY, "costo", "old_cost", "gap"),
            size("gaps").alias("gaps_seen"),
            coalesce(
                get("gaps", shiftright(size("gaps"), 1)), lit(DEFAULT_GAP_DAYS)
            ).alias("usual_gap"),
            # Check both previous costs: a correction is also a large jump, but is close to the cost before the outlier.
            (
                is_outlier(col("old_cost"))
                & is_outlier(lag("old_cost").over(date_window))
            ).alias("is_slip"),
        )
    )


def _get_costs_at_cutoff(changes: DataFrame, cutoff: date) -> DataFrame:
    """Return each barcode's cost as of the cutoff (``current_cost``) and its final cost (``actual_cost``)."""
    date_window = Window.partitionBy("barras").orderBy(PRICE_DAY)
    final_cost = last("costo").over(
        date_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    current_costs = changes_to_spans(
        changes.withColumn("actual_cost", final_cost),
        ["barras"],
        PRICE_DAY,
        Period(cutoff, cutoff),
    )
    return current_costs.withColumnRenamed("costo", "current_cost")


def _hazard_bucket(day: Column, horizon_days: int) -> Column:
    """Bucket by repricing intervals elapsed on ``day`` (whole) and at the horizon (tenths), and by interval sample size.

    Each component is capped, so there are at most 4 * 16 * 3 buckets.
    """
    age = datediff(day, PRICE_DAY)
    interval = col("usual_gap")
    return struct(
        least(floor(age / interval), lit(ABANDONED_AFTER_GAPS)).alias("gaps_now"),
        least(floor((age + horizon_days) * 10 / interval), lit(15)).alias(
            "tenths_at_horizon"
        ),
        least(ceil(col("gaps_seen") / 3), lit(2)).alias("evidence"),
    )


def _median(value: Column, decimals: int) -> Column:
    """Compute a deterministic median. Spark keeps a count per distinct value, so rounding bounds memory use."""
    return median(rint(value * 10**decimals)) / 10**decimals


def _clip(value: Column, bound: float) -> Column:
    return greatest(lit(-bound), least(value, lit(bound)))
