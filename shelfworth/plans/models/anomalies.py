"""Detect anomalous item-days in the holding table for review before the accounting close.

The score follows Li et al., "ECOD: Unsupervised Outlier Detection Using Empirical Cumulative
Distribution Functions" (2022): each signal contributes the negative log of its empirical tail
probability across all item-days. The method is nonparametric, which suits signals that are
exactly zero on most days.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    asinh,
    coalesce,
    col,
    date_add,
    date_sub,
    element_at,
    get,
    greatest,
    inline,
    lag,
    lit,
    log,
    rint,
    signum,
    struct,
    when,
)

from shelfworth.functions.amounts import sum_money, safe_divide
from shelfworth.operators.spans import SPAN_COLUMNS, span_days, explode_spans_to_days
from shelfworth.plans.core.keys import BRANCH_ITEM_KEYS
from shelfworth.sources.scratch import materialize


def compute_anomaly_scores(
    spans: DataFrame, review_threshold: float = 5.0
) -> DataFrame:
    """Return each item-day in the holding ``spans`` with its ``score`` and top contributor, ``main_signal``.

    A score of n corresponds to one item-day in 10**n, assuming independent signals. ``needs_review``
    flags scores at or above ``review_threshold``.
    """
    signals = _build_signals()
    measure_cols = ["net_units", "stock_units", "unit_cost", "holding_result"]
    bins = [_bin(signal).alias(name) for name, signal in signals.items()]
    binned = materialize(
        _split_boundary_days(_build_item_spans(spans)).select(
            *BRANCH_ITEM_KEYS, *SPAN_COLUMNS, *measure_cols, *bins
        )
    )
    tail_scores = _compute_tail_scores(binned, list(signals))

    top_position = array_position(array(*tail_scores), greatest(*tail_scores)).cast(
        "int"
    )
    scored = binned.withColumns(
        {
            "score": sum(tail_scores),
            "main_signal": element_at(lit(list(signals)), top_position),
        }
    )
    needs_review = (col("score") >= review_threshold).alias("needs_review")
    return explode_spans_to_days(scored, "fecha_stock").select(
        *BRANCH_ITEM_KEYS,
        "fecha_stock",
        *measure_cols,
        "score",
        "main_signal",
        needs_review,
    )


def _build_item_spans(spans: DataFrame) -> DataFrame:
    """Aggregate to one row per branch-item and span, adding branch-item baselines and the previous span's stock."""
    date_window = Window.partitionBy(*BRANCH_ITEM_KEYS).orderBy("first_day")
    unbounded_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def day_weighted_mean(value: Column) -> Column:
        return F.sum(value * span_days()).over(unbounded_window) / F.sum(
            when(value.isNotNull(), span_days())
        ).over(unbounded_window)

    return (
        spans.groupBy(*BRANCH_ITEM_KEYS, *SPAN_COLUMNS)
        .agg(
            F.max("movimientos_agrupados").alias("net_units"),
            F.max("total_unidades").alias("stock_units"),
            F.max("costo_unitario").alias("unit_cost"),
            *[
                sum_money(name).alias(name)
                for name in ("daily_result", "closing_result")
            ],
        )
        .withColumns(
            {
                "usual_movement": day_weighted_mean(log(F.abs("net_units"))),
                "usual_stock": day_weighted_mean(_signed_log(col("stock_units"))),
                "usual_cost": day_weighted_mean(log("unit_cost")),
                "stock_before": lag("stock_units").over(date_window),
            }
        )
    )


def _split_boundary_days(item_spans: DataFrame) -> DataFrame:
    """Split each span's first and last day into separate spans, so every signal is constant within a span."""
    first = col("first_day")
    last = col("last_day")
    second = date_add(first, 1)
    bounds = [
        (first, first),
        (second, date_sub(last, 1)),
        (greatest(second, last), last),
    ]
    starts, ends = col("starts"), col("ends")
    subspans = array(
        *[struct(start.alias("starts"), end.alias("ends")) for start, end in bounds]
    )
    return (
        item_spans.select("*", inline(subspans))
        .filter(starts <= ends)
        .withColumns(
            {
                "holding_result": when(ends == last, col("closing_result")).otherwise(
                    col("daily_result")
                ),
                "stock_before": when(starts == first, col("stock_before")),
            }
        )
        .withColumns({"first_day": starts, "last_day": ends})
    )


def _build_signals() -> dict[str, Column]:
    """Build the item-day signals: three deviations from the item's baselines and two consistency measures."""
    stock = col("stock_units")
    stock_value = F.abs(col("stock_units") * col("unit_cost"))
    return {
        "movement": greatest(log(F.abs("net_units")) - col("usual_movement"), lit(0)),
        "stock": _signed_log(stock) - col("usual_stock"),
        "cost": log(F.abs("unit_cost") + 0.001) - col("usual_cost"),
        "unexplained_stock": _signed_log(
            stock - col("stock_before") - col("net_units")
        ),
        "result_to_value": _signed_log(
            safe_divide(col("holding_result"), stock_value + 0.01) * 10
        ),
    }


def _signed_log(value: Column) -> Column:
    """Compute a stable asinh. Spark's built-in loses precision below zero and returns -inf below about -1e8."""
    number = value.cast("double")
    return signum(number) * asinh(F.abs(number))


def _bin(signal: Column) -> Column:
    """Bin a signal in steps of 0.1. Signals are log-scaled, so even extreme values span fewer than 2,000 bins."""
    return coalesce(rint(signal * 10), lit(0)).cast("int")


def _compute_tail_scores(binned: DataFrame, signals: list[str]) -> list[Column]:
    """Score each signal as -log10 of its bin's smaller tail probability. Only the histograms are collected."""
    counts = {name: {0: 0} for name in signals}
    per_signal = binned.withColumn("days", span_days()).unpivot(
        "days", signals, "signal", "bin"
    )
    for signal, bin_id, days in (
        per_signal.groupBy("signal", "bin").sum("days").collect()
    ):
        counts[signal][bin_id] = days

    def tail_score(name: str) -> Column:
        min_bin = min(counts[name])
        histogram = np.bincount(
            np.array(list(counts[name])) - min_bin, list(counts[name].values())
        )
        tail_counts = np.minimum(histogram.cumsum(), histogram[::-1].cumsum()[::-1])
        return get(
            lit(np.log10(max(histogram.sum(), 1) / np.maximum(tail_counts, 1))),
            col(name) - min_bin,
        )

    return [tail_score(name) for name in signals]
