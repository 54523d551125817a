"""Streaming jobs on the movement feed. A redelivered line keeps its date, so deduplication scans only that week."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from shelfworth.functions.amounts import MONEY
from shelfworth.plans.core.movements import (
    filter_complete_keys,
    item_code,
    signed_units,
)
from shelfworth.plans.core.prices import item_costs, with_unit_cost
from shelfworth.sources.dataset import RetailData
from shelfworth.sources.scratch import materialize
from shelfworth.sources.tables import TableLayout
from shelfworth.streaming.feeds import Batch, StreamRun
from shelfworth.streaming.log import BatchLog, KeyedLog, business_week, in_weeks_of

_DAILY_KEY_FIELDS = {"sucursal": "string", "codigo_articulo": "bigint", "fecha": "date"}

LINE_FIELDS = {
    "id_movimiento": "bigint",
    **_DAILY_KEY_FIELDS,
    "units": "bigint",
    "week_start": "date",
}
VALUED_LINE_FIELDS = {
    **LINE_FIELDS,
    "unit_cost": "decimal(12,2)",
    "movement_value": "decimal(38,2)",
}

DAILY_TOTALS_LAYOUT = TableLayout(
    {
        **_DAILY_KEY_FIELDS,
        "movements": "bigint",
        "unreadable": "bigint",
        "net_units": "bigint",
        "week_start": "date",
    },
    partition_by=["week_start"],
)


def to_movement_lines(movements: DataFrame) -> DataFrame:
    """Project raw movements onto the ``LINE_FIELDS`` schema."""
    return movements.select(
        "id_movimiento",
        *_DAILY_KEY_FIELDS,
        signed_units().alias("units"),
        business_week(),
    )


def start_daily_totals_stream(
    movements: DataFrame, totals_table: str, run: StreamRun
) -> StreamingQuery:
    """Maintain the line count, unparseable line count and net units per branch, item and day.

    Deduplicated lines are appended to ``<totals_table>_lines``, and the totals affected by new lines are upserted.
    """
    totals = KeyedLog.behind_view(
        movements.sparkSession,
        run,
        totals_table,
        DAILY_TOTALS_LAYOUT,
        list(_DAILY_KEY_FIELDS),
    )
    line_log = BatchLog.open(
        movements.sparkSession, run, f"{totals_table}_lines", LINE_FIELDS
    )
    line_metrics = {
        "movements": lit(1),
        "unreadable": isnull("units").cast("int"),
        "net_units": col("units"),
    }

    def process_batch(batch: Batch) -> None:
        new_lines = line_log.append(batch, line_log.unseen(batch, "id_movimiento"))
        previous_state = totals.state_before(
            batch, new_lines.select(*_DAILY_KEY_FIELDS)
        ).filter(in_weeks_of(new_lines))
        partial_totals = (
            new_lines.withColumns(line_metrics)
            .select(*previous_state.columns)
            .union(previous_state)
        )
        totals.append(
            batch,
            partial_totals.groupBy(*totals.keys).agg(
                *[F.sum(name).alias(name) for name in line_metrics]
            ),
        )

    return run.start(to_movement_lines(filter_complete_keys(movements)), process_batch)


def start_valued_journal_stream(
    movements: DataFrame, data: RetailData, journal_table: str, run: StreamRun
) -> StreamingQuery:
    """Append deduplicated lines to a journal, valued at cost as of their date. Costs are read from ``data`` at startup."""
    journal = BatchLog.open(data.spark, run, journal_table, VALUED_LINE_FIELDS)
    costs = materialize(item_costs(data))

    def process_batch(batch: Batch) -> None:
        items = batch.rows.select(item_code()).distinct()
        item_days = batch.rows.select(item_code(), "fecha").distinct()
        daily_costs = with_unit_cost(
            item_days, costs.join(items, "codigo", "left_semi")
        )
        lines_with_cost = journal.unseen(batch, "id_movimiento").join(
            daily_costs.withColumnRenamed("codigo", "codigo_articulo"),
            ["codigo_articulo", "fecha"],
            "left",
        )
        journal.append(
            batch,
            lines_with_cost.withColumn(
                "movement_value", (col("units") * col("unit_cost")).cast(MONEY)
            ),
        )

    return run.start(to_movement_lines(movements), process_batch)
