"""Streaming jobs that monitor book stock balances and overdue stock snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    datediff,
    desc,
    lit,
    to_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from shelfworth.functions.amounts import total
from shelfworth.operators.joins import broadcast_within_limit
from shelfworth.period import Period
from shelfworth.plans.core.keys import BRANCH_ITEM_KEYS, BRANCH_ITEM_DAY_KEYS
from shelfworth.plans.core.movements import filter_complete_keys, item_code
from shelfworth.plans.core.stock import stock_as_of
from shelfworth.sources.scratch import materialize
from shelfworth.sources.tables import TableLayout
from shelfworth.streaming.feeds import Batch, StreamRun
from shelfworth.streaming.log import BatchLog, KeyedLog, business_week, in_weeks_of
from shelfworth.streaming.movements import LINE_FIELDS, to_movement_lines

_BRANCH_ITEM_FIELDS = {"sucursal": "string", "codigo": "bigint"}

BALANCES_LAYOUT = TableLayout(
    {
        **_BRANCH_ITEM_FIELDS,
        "last_day": "date",
        "balance": "bigint",
        "first_negative_day": "date",
    }
)

_CASE_FIELDS = {
    **_BRANCH_ITEM_FIELDS,
    "fecha": "date",
    "status": "string",
    "delay_days": "int",
}
OBSERVATIONS_LAYOUT = TableLayout(
    {**_CASE_FIELDS, "moved": "boolean", "week_start": "date"},
    partition_by=["week_start"],
)


def keep_balances(
    movements: DataFrame,
    stock: DataFrame,
    period: Period,
    balance_table: str,
    run: StreamRun,
) -> StreamingQuery:
    """Maintain each branch-item's book stock and its first day with a negative closing balance.

    Opening balances come from ``stock`` as of the day before the period. A late-arriving line changes every closing
    balance from its date onward, so lines are logged in ``<balance_table>_lines`` and the item's days are recomputed;
    earlier weeks are not read.
    """
    balances = KeyedLog.behind_view(
        stock.sparkSession, run, balance_table, BALANCES_LAYOUT, BRANCH_ITEM_KEYS
    )
    line_log = BatchLog.open(
        stock.sparkSession, run, f"{balance_table}_lines", LINE_FIELDS
    )
    opening_stock = materialize(stock_as_of(stock, period.eve))

    def process_batch(batch: Batch) -> None:
        new_lines = line_log.append(batch, line_log.unseen(batch, "id_movimiento"))
        line_keys = materialize(
            new_lines.select("sucursal", "codigo_articulo").distinct(), batch.folder
        )
        earliest_week = new_lines.agg(F.min("week_start")).first()[0]
        balance_keys = line_keys.select("sucursal", item_code())
        recent_lines = line_log.before(batch, line_keys).filter(
            col("week_start") >= lit(earliest_week)
        )
        batch_opening_stock = opening_stock.join(
            broadcast_within_limit(balance_keys), BRANCH_ITEM_KEYS, "left_semi"
        )
        previous_state = balances.state_before(batch, balance_keys)
        balances.append(
            batch,
            _compute_updated_balances(
                new_lines.union(recent_lines),
                previous_state,
                batch_opening_stock,
                batch.number,
            ),
        )

    return run.start(
        to_movement_lines(
            filter_complete_keys(movements).filter(period.covers("fecha"))
        ),
        process_batch,
    )


def keep_overdue_stock(
    movements: DataFrame,
    stock: DataFrame,
    cases_table: str,
    run: StreamRun,
    allowed_delay_days: int = 1,
) -> StreamingQuery:
    """Maintain a case for each item-day that has movements and a 'missing' or 'late' stock snapshot.

    Observations from both feeds stay in state even when the item-day is not overdue, so the result does not
    depend on arrival order.
    """
    overdue_filter = "status IS NOT NULL"
    observations = KeyedLog.behind_view(
        movements.sparkSession,
        run,
        cases_table,
        OBSERVATIONS_LAYOUT,
        BRANCH_ITEM_DAY_KEYS,
        overdue_filter,
    )
    aggregations = [
        bool_or("moved").alias("moved"),
        F.min("delay_days").alias("delay_days"),
    ]
    status = when(col("delay_days").isNull(), "missing").when(
        col("delay_days") > allowed_delay_days, "late"
    )

    def process_batch(batch: Batch) -> None:
        previous_state = observations.state_before(
            batch, batch.rows.select(*BRANCH_ITEM_DAY_KEYS)
        ).filter(in_weeks_of(batch.rows))
        merged_state = (
            batch.rows.unionByName(previous_state.drop("status"))
            .groupBy(*observations.keys)
            .agg(*aggregations)
        )
        observations.append(
            batch, merged_state.withColumn("status", when(col("moved"), status))
        )

    movement_events = filter_complete_keys(movements).select(
        "sucursal", item_code(), "fecha", lit(True).alias("moved")
    )
    load_delay = datediff(to_date("fecha_carga"), "fecha_stock")
    snapshot_events = stock.select(
        *BRANCH_ITEM_KEYS,
        col("fecha_stock").alias("fecha"),
        load_delay.alias("delay_days"),
    )
    return run.start(
        movement_events.unionByName(snapshot_events, allowMissingColumns=True).select(
            "*", business_week()
        ),
        process_batch,
    )


def _compute_updated_balances(
    lines: DataFrame,
    previous_state: DataFrame,
    opening_stock: DataFrame,
    batch_number: int,
) -> DataFrame:
    """Return the updated balances of the branch-items affected by a batch.

    A day's closing balance is the new balance minus all later movements. Closing balances before ``since``,
    the first day with a new line, are unchanged, so a first negative day in that range is preserved.
    """
    is_new = col("batch") == batch_number
    latest_first_window = Window.partitionBy(*BRANCH_ITEM_KEYS).orderBy(desc("fecha"))
    unbounded_window = latest_first_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    daily_totals = lines.groupBy("sucursal", item_code(), "fecha").agg(
        total("units").alias("units"),
        total(when(is_new, col("units"))).alias("added"),
        bool_or(is_new).alias("has_new_line"),
    )
    affected_days = daily_totals.withColumns(
        {
            "since": F.min(when(col("has_new_line"), col("fecha"))).over(
                unbounded_window
            ),
            "added": F.sum("added").over(unbounded_window),
            "later_units": F.sum("units").over(latest_first_window) - col("units"),
        }
    ).filter("fecha >= since")

    balance = coalesce("balance", "stock_units", lit(0)) + col("added")
    preserved_negative_day = when(
        col("first_negative_day") < col("since"), col("first_negative_day")
    )
    recomputed_negative_day = when(balance < col("later_units"), col("fecha"))
    return (
        affected_days.join(previous_state, BRANCH_ITEM_KEYS, "left")
        .join(opening_stock, BRANCH_ITEM_KEYS, "left")
        .groupBy(*BRANCH_ITEM_KEYS)
        .agg(
            F.max("fecha").alias("last_day"),
            F.max(balance).alias("balance"),
            F.min(coalesce(preserved_negative_day, recomputed_negative_day)).alias(
                "first_negative_day"
            ),
        )
    )
