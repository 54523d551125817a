"""Operators for spans: rows valid from ``first_day`` to ``last_day``, inclusive.

Stock and prices change infrequently, so plans join, sort and aggregate spans and only explode them
into daily rows in the final step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    sequence,
    unix_date,
)

from shelfworth.operators.sizing import spread
from shelfworth.period import Period

SPAN_COLUMNS = ["first_day", "last_day"]

_BIN_DAYS = 32


def changes_to_spans(
    changes: DataFrame,
    keys: Sequence[str],
    date_col: str,
    period: Period,
    delay: int = 0,
) -> DataFrame:
    """Convert each change to a span that is valid until the key's next change, clipped to ``period``.

    ``changes`` must have at most one row per key and day, so rows per key are bounded by the number of days.
    A change takes effect ``delay`` days after its ``date_col``.
    """
    next_change_date = lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    bounds = {
        "first_day": greatest(date_add(date_col, delay), lit(period.first)),
        "last_day": least(date_add(next_change_date, delay - 1), lit(period.last)),
    }
    return (
        spread(changes, *keys)
        .withColumns(bounds)
        .filter(col("first_day") <= col("last_day"))
    )


def to_single_day_spans(daily_df: DataFrame, date_col: str) -> DataFrame:
    """Convert each row to a span that starts and ends on ``date_col``."""
    return daily_df.withColumns({bound: col(date_col) for bound in SPAN_COLUMNS})


def span_days() -> Column:
    """Return the number of days in the span."""
    return datediff("last_day", "first_day") + 1


def explode_spans_to_days(spans: DataFrame, date_col: str) -> DataFrame:
    """Explode each span into one row per day, with the date in ``date_col``."""
    return spans.withColumn(date_col, explode(sequence("first_day", "last_day")))


def intersect_spans(
    left: DataFrame, right: DataFrame, keys: Sequence[str], binned: bool = True
) -> DataFrame:
    """Join overlapping spans on ``keys`` and clip each pair to its intersection.

    This range join adds date bins of about a month to the join key, so a span is only compared
    with nearby spans and a key with many spans is distributed across tasks.
    A pair that matches in several bins is deduplicated by keeping the bin where the overlap starts.

    Set ``binned=False`` to avoid both shuffles when the inputs are partitioned by ``keys`` with few spans per key.
    """
    right_renames = {"first_day": "_first", "last_day": "_last"}
    start = greatest("first_day", "_first")
    end = least("last_day", "_last")
    if binned:
        pairs = _explode_bins(left).join(
            _explode_bins(right).withColumnsRenamed(right_renames), [*keys, "_bin"]
        )
        pairs = pairs.filter(_bin(start) == col("_bin")).drop("_bin")
    else:
        pairs = left.join(right.withColumnsRenamed(right_renames), list(keys))
    return (
        pairs.filter(start <= end)
        .withColumns({"first_day": start, "last_day": end})
        .drop("_first", "_last")
    )


def _bin(date_col: Column | str) -> Column:
    return floor(unix_date(date_col) / _BIN_DAYS)


def _explode_bins(spans: DataFrame) -> DataFrame:
    return spans.withColumn(
        "_bin", explode(sequence(_bin("first_day"), _bin("last_day")))
    )
