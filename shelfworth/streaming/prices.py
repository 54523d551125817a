"""Streaming jobs on the price feed, where rows may arrive out of date order."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    dense_rank,
    desc,
    inline,
    lead,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from shelfworth.functions.amounts import safe_divide
from shelfworth.functions.days import month_start
from shelfworth.plans.core.prices import (
    AMOUNT_COLUMNS,
    PRICE_DAY,
    PRICE_ID,
    get_closing_entries,
    filter_dated_entries,
    with_previous_daily_cost,
)
from shelfworth.sources.schemas import PRICES, to_ddl
from shelfworth.sources.scratch import materialize
from shelfworth.sources.tables import TableLayout, Table
from shelfworth.streaming.feeds import Batch, StreamRun
from shelfworth.streaming.log import KeyedLog

_PRICE_ENTRY_FIELDS = {
    name: PRICES.columns[name] for name in (PRICE_DAY, PRICE_ID, *AMOUNT_COLUMNS)
}
_DAILY_COST_FIELDS = {
    name: PRICES.columns[name] for name in ("barras", PRICE_DAY, PRICE_ID, "costo")
}

CURRENT_PRICES_LAYOUT = TableLayout(
    {
        "barras": "string",
        **_PRICE_ENTRY_FIELDS,
        "costo_anterior": "decimal(12,2)",
        "runner_up": f"struct<{to_ddl(_PRICE_ENTRY_FIELDS)}>",
    }
)

ALERTS_LAYOUT = TableLayout(
    {
        "barras": "string",
        PRICE_DAY: "date",
        "previous_day": "date",
        "old_cost": "decimal(12,2)",
        "new_cost": "decimal(12,2)",
        "cost_ratio": "double",
        "month_start": "date",
    },
    partition_by=["month_start"],
)

# Daily costs, partitioned by the month in which they were superseded. Current costs use date.max as a sentinel.
COST_SERIES_LAYOUT = TableLayout(
    {**_DAILY_COST_FIELDS, "next_day": "date", "next_month": "date"},
    partition_by=["next_month"],
)


def start_current_prices_stream(
    prices: DataFrame, prices_table: str, run: StreamRun
) -> StreamingQuery:
    """Maintain the latest price entry and the previous cost for each barcode.

    The output table doubles as state: it stores the two latest entries, which are re-ranked with each batch's rows.
    """
    current_prices = KeyedLog.behind_view(
        prices.sparkSession, run, prices_table, CURRENT_PRICES_LAYOUT, ["barras"]
    )
    entry = struct(*_PRICE_ENTRY_FIELDS)
    latest_first_window = Window.partitionBy("barras").orderBy(
        desc(PRICE_DAY), desc(PRICE_ID)
    )

    def process_batch(batch: Batch) -> None:
        previous_state = current_prices.state_before(
            batch, batch.rows.select("barras").distinct()
        )
        stored_entries = previous_state.select(
            "barras", inline(array_compact(array(entry, "runner_up")))
        )
        # The rank limit is pushed down to each task before the shuffle.
        latest_entries = (
            batch.rows.unionByName(stored_entries)
            .withColumn("rank", dense_rank().over(latest_first_window))
            .filter("rank <= 2")
            .groupBy("barras")
            .agg(
                F.max(entry).alias("newest"),
                F.max(when(col("rank") == 2, entry)).alias("runner_up"),
            )
        )
        previous_cost = coalesce("runner_up.costo", "newest.costo").alias(
            "costo_anterior"
        )
        current_prices.append(
            batch,
            latest_entries.select("barras", "newest.*", previous_cost, "runner_up"),
        )

    return run.start(filter_dated_entries(prices), process_batch)


def start_cost_alerts_stream(
    prices: DataFrame, alerts_table: str, run: StreamRun, threshold_pct: int = 25
) -> StreamingQuery:
    """Maintain an alert for each daily cost that differs from the previous one by more than ``threshold_pct`` percent.

    Corrections and backdated rows update or retract alerts. The daily cost history is stored in
    ``<alerts_table>_costs``; each batch reads only the costs in effect just before, on or after its dates.
    """
    alerts = Table.open(prices.sparkSession, alerts_table, ALERTS_LAYOUT)
    cost_series = Table.open(
        prices.sparkSession, f"{alerts_table}_costs", COST_SERIES_LAYOUT
    )
    next_day = coalesce(
        lead(PRICE_DAY).over(Window.partitionBy("barras").orderBy(PRICE_DAY)),
        lit(date.max),
    )
    old_cost = col("old_cost")
    new_cost = col("costo")

    def process_batch(batch: Batch) -> None:
        earliest_month = batch.rows.agg(F.min(month_start(PRICE_DAY))).first()[0]
        affected_barcodes = batch.rows.groupBy("barras").agg(
            F.min(PRICE_DAY).alias("since")
        )
        recent_costs = (
            cost_series.read()
            .filter(col("next_month") >= lit(earliest_month))
            .join(affected_barcodes, "barras")
        )
        affected_costs = materialize(
            recent_costs.filter(col("next_day") >= col("since")), batch.folder
        )
        merged_costs = materialize(
            with_previous_daily_cost(
                get_closing_entries(
                    affected_costs.select(*_DAILY_COST_FIELDS).union(batch.rows)
                )
            )
            .withColumns({"next_day": next_day, "next_month": month_start(next_day)})
            .join(affected_barcodes, "barras"),
            batch.folder,
        )

        alert_candidates = merged_costs.filter(
            col(PRICE_DAY) >= col("since")
        ).withColumns(
            {
                "new_cost": new_cost,
                "cost_ratio": safe_divide(new_cost, old_cost),
                "month_start": month_start(PRICE_DAY),
            }
        )
        triggered_alerts = alert_candidates.filter(
            F.abs(new_cost - old_cost) * 100 > old_cost * threshold_pct
        )
        alerts.replace_groups(
            alert_candidates.select("barras", PRICE_DAY, "month_start"),
            triggered_alerts,
        )
        key_columns = ["barras", PRICE_DAY, "next_month"]
        cost_series.replace_groups(
            affected_costs.select(*key_columns).union(
                merged_costs.select(*key_columns)
            ),
            merged_costs,
        )

    return run.start(
        filter_dated_entries(prices).filter(new_cost > 0).select(*_DAILY_COST_FIELDS),
        process_batch,
    )
