"""As-of joins: look up the latest history records on or before a given date.

Neither operator joins a date to all of its preceding history, so the cost is linear in the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, last, lit, struct

from shelfworth.operators.sizing import spread
from shelfworth.operators.spans import (
    SPAN_COLUMNS,
    explode_spans_to_days,
    changes_to_spans,
)
from shelfworth.period import Period


def asof_join(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    date_col: str,
    strict: bool = False,
) -> DataFrame:
    """Join each row to the latest ``history`` record for its key dated on or before the row's ``date_col``.

    With ``strict``, only earlier dates match. Unmatched rows are kept with nulls; a null key or
    date never matches. ``history`` must have at most one row per key and date.

    Both sides are unioned and sorted by date, and the history is forward-filled. A single task sorts
    all rows for a key, so aggregate raw records to a daily grain before joining.
    """
    value_cols = [name for name in history.columns if name not in (*keys, date_col)]
    history_entries = history.dropna(subset=[*keys, date_col]).select(
        *keys, date_col, struct(*value_cols).alias("_entry")
    )
    is_left_row = col("_entry").isNull()
    fill_window = (
        Window.partitionBy(*keys)
        .orderBy(date_col, is_left_row.desc() if strict else is_left_row.asc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        spread(df.unionByName(history_entries, allowMissingColumns=True), *keys)
        .withColumn("_match", last("_entry", ignorenulls=True).over(fill_window))
        .filter(is_left_row)
        .select(*df.columns, "_match.*")
    )


def carry_forward(
    history: DataFrame,
    keys_df: DataFrame,
    date_col: str,
    period: Period,
    calendar_date_col: str,
) -> DataFrame:
    """For each key and each ``calendar_date_col`` in the period, return all rows of its latest strictly earlier date.

    ``keys_df`` lists the keys to fill, and its columns form the join key. Only each key's distinct
    ``date_col`` values are sorted, with dates before the period collapsed to the latest one. The
    history rows are then joined back, however many share a date.
    """
    keys = keys_df.columns
    prior_history = history.filter(col(date_col) < lit(period.last))
    change_dates = (
        prior_history.groupBy(*keys, greatest(date_col, lit(period.eve)))
        .agg(F.max(date_col).alias(date_col))
        .select(*keys, date_col)
    )
    spans = changes_to_spans(
        change_dates.join(keys_df, keys, "left_semi"), keys, date_col, period, delay=1
    )
    return explode_spans_to_days(
        prior_history.join(spans, [*keys, date_col]), calendar_date_col
    ).drop(*SPAN_COLUMNS)
