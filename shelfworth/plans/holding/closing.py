"""Monthly close: post the holding result to an append-only accounting journal."""

from __future__ import annotations

import logging
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from shelfworth.functions.amounts import MONEY, sum_money, clamp_non_negative
from shelfworth.operators.sizing import tune_session_for
from shelfworth.period import Period
from shelfworth.plans.core.items import with_section
from shelfworth.plans.holding.reports import (
    build_chain_spans,
    aggregate_monthly_results,
)
from shelfworth.plans.holding.restatement import split_by_load_time
from shelfworth.sources.dataset import RetailData
from shelfworth.sources.tables import TableLayout, Table

logger = logging.getLogger(__name__)

JOURNAL = TableLayout(
    {
        "close_month": "date",
        "sucursal": "string",
        "id_seccion": "string",
        "month_start": "date",
        "account": "string",
        "debit": "decimal(38,2)",
        "credit": "decimal(38,2)",
    },
    partition_by=["close_month"],
)
CLOSES = TableLayout({"close_month": "date", "loaded_before": "string"})

# A close only includes data loaded before this time on the first day of the next month.
CLOSING_TIME = time(6)


def close_months(
    data: RetailData, accounting_period: Period, journal_table: str
) -> Table:
    """Close, in order, each month of ``accounting_period`` not yet recorded in ``<journal_table>_closes``.

    Each close computes the chain's result from the start of the period to month end, using data loaded by the cutoff,
    and posts the difference from the journal per branch, section and month. Late-arriving rows for a closed month
    therefore become adjustments, and posted lines never change. Retries are idempotent: each close writes its own
    partition before it is recorded, so an interrupted close is overwritten rather than duplicated.
    """
    if (accounting_period.last + timedelta(1)).day != 1:
        raise ValueError(f"{accounting_period.last} is not the end of a month")
    journal = Table.open(data.spark, journal_table, JOURNAL)
    closes = Table.open(data.spark, f"{journal_table}_closes", CLOSES)
    last_closed = closes.read().agg(F.max("close_month")).first()[0]
    month = (
        _next_month(last_closed)
        if last_closed
        else accounting_period.first.replace(day=1)
    )
    while month <= accounting_period.last:
        logger.info("closing %s", f"{month:%Y-%m}")
        cutoff = datetime.combine(_next_month(month), CLOSING_TIME)
        data_at_cutoff, _ = split_by_load_time(data, cutoff)
        posted_lines = journal.read().filter(col("close_month") < lit(month))
        new_lines = _build_postings(
            data_at_cutoff,
            Period(accounting_period.first, cutoff.date() - timedelta(1)),
            posted_lines,
        )
        with tune_session_for(data.movements, data.prices, data.stock):
            journal.replace_partitions(new_lines.withColumn("close_month", lit(month)))
        close_record = {
            "close_month": lit(month),
            "loaded_before": lit(cutoff.isoformat()),
        }
        closes.append(data.spark.range(1, numPartitions=1).withColumns(close_record))
        month = _next_month(month)
    return journal


def _build_postings(
    data: RetailData, period: Period, posted_lines: DataFrame
) -> DataFrame:
    """Build the double-entry lines that adjust the inventory account to match the period's result."""
    keys = ["sucursal", "id_seccion", "month_start"]
    results = with_section(
        aggregate_monthly_results(build_chain_spans(data, period)), data.items
    )
    target_amounts = results.select(
        *keys, (col("gains") + col("losses")).alias("amount")
    )
    posted_offsets = posted_lines.filter(col("account") == "inventory").select(
        *keys, col("credit") - col("debit")
    )
    deltas = (
        target_amounts.union(posted_offsets)
        .groupBy(*keys)
        .agg(sum_money("amount").alias("amount"))
        .filter("amount != 0")
    )

    def build_line(account: str, net_debit: Column) -> Column:
        sides = clamp_non_negative(net_debit).cast(MONEY).alias(
            "debit"
        ), clamp_non_negative(-net_debit).cast(MONEY).alias("credit")
        return struct(lit(account).alias("account"), *sides)

    lines = array(
        build_line("inventory", col("amount")),
        build_line("holding_result", -col("amount")),
    )
    return deltas.select(*keys, inline(lines))


def _next_month(month: date) -> date:
    return (month + timedelta(31)).replace(day=1)
