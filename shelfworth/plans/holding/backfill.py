"""Backfill the holding table from the scheduler's queue of run requests.

The result is equivalent to running the valid requests sequentially in id order. Since a later
request overwrites whole days, each day is written only by the latest request that covers it,
and multiple requests can share one pass over the inputs.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, when

from shelfworth.functions.text import read_day
from shelfworth.operators.sizing import tune_session_for
from shelfworth.operators.spans import (
    SPAN_COLUMNS,
    intersect_spans,
    explode_spans_to_days,
)
from shelfworth.period import Period
from shelfworth.plans.core.keys import BRANCH_ITEM_KEYS
from shelfworth.plans.holding.position import validate_tie_rule, build_position_spans
from shelfworth.plans.holding.result import (
    get_holding_layout,
    spans_to_holding_rows,
    with_results,
)
from shelfworth.plans.holding.scope import filter_to_runs
from shelfworth.sources.dataset import RetailData
from shelfworth.sources.schemas import RUN_REQUESTS
from shelfworth.sources.scratch import materialize, working_folder
from shelfworth.sources.tables import TableLayout, Table

logger = logging.getLogger(__name__)

RUN_LOG = TableLayout({**RUN_REQUESTS.columns, "status": "string", "reason": "string"})


def validate_requests(data: RetailData) -> DataFrame:
    """Return every request with its parsed dates and a rejection ``reason``, which is null for valid requests."""
    known_branches = data.branches.select("sucursal", lit(True).alias("listed"))
    reason = (
        when(col("listed").isNull(), "unknown_branch")
        .when(col("first_day").isNull(), "unreadable_first_day")
        .when(col("last_day").isNull(), "unreadable_last_day")
        .when(col("first_day") > col("last_day"), "reversed_period")
    )
    return (
        data.run_requests.join(known_branches, "sucursal", "left")
        .withColumns(
            {
                "first_day": read_day(col("fecha_inicial")),
                "last_day": read_day(col("fecha_final")),
            }
        )
        .select(*RUN_REQUESTS.columns, *SPAN_COLUMNS, reason.alias("reason"))
    )


def run_queue(
    data: RetailData,
    output_table: str,
    log_table: str,
    wave_size: int = 50,
    ties: str = "all",
) -> Table:
    """Process the requests not yet recorded in ``log_table``, in batches of ``wave_size``.

    Rejected requests are logged with their reason, and finished requests as soon as their batch is
    written. Rerunning after an interruption reprocesses at most the batch that was in progress.
    As in a single run, quantities keep their decimals and ``ties`` controls which prices are forward-filled.
    """
    if wave_size < 1:
        raise ValueError("a wave must hold at least one request")
    validate_tie_rule(ties)
    data = data.weighed()
    table = Table.open(data.spark, output_table, get_holding_layout(data))
    run_log = Table.open(data.spark, log_table, RUN_LOG)

    def filter_pending(requests: DataFrame) -> DataFrame:
        return requests.join(run_log.read(), "id_corrida", "left_anti")

    with working_folder(data.spark) as scratch_dir:
        requests_df = materialize(validate_requests(data), scratch_dir)
        valid_df = requests_df.filter("reason IS NULL")
        rejected_df = requests_df.filter("reason IS NOT NULL")
        run_log.append(
            filter_pending(rejected_df).withColumn("status", lit("rejected"))
        )
        while batch := filter_pending(valid_df).orderBy("id_corrida").take(wave_size):
            request_ids = [request.id_corrida for request in batch]
            logger.info("running requests %s", request_ids)
            running_df = valid_df.filter(col("id_corrida").isin(request_ids))
            finished_df = valid_df.join(
                run_log.read().filter(col("status") == "finished"),
                "id_corrida",
                "left_semi",
            )
            with tune_session_for(data.movements, data.prices, data.stock):
                table.replace_partitions(
                    _build_batch_rows(
                        _spans_for(data, batch, ties), running_df, finished_df
                    )
                )
            run_log.append(running_df.withColumn("status", lit("finished")))
    return table


def _spans_for(data: RetailData, wave: Sequence[Row], ties: str) -> DataFrame:
    """Build position spans for a batch of requests. They are only correct on the days requested for each branch.

    Prices are prepared once for the whole batch, while each branch reads only the rows for its own requests.
    """
    runs = [
        (request.sucursal, Period(request.first_day, request.last_day))
        for request in wave
    ]
    batch_period = Period(
        min(period.first for _, period in runs), max(period.last for _, period in runs)
    )
    return build_position_spans(filter_to_runs(data, runs), batch_period, ties=ties)


def _build_batch_rows(
    spans: DataFrame, running_df: DataFrame, finished_df: DataFrame
) -> DataFrame:
    """Compute each running request's results over its own period, keeping the days where it is the latest request.

    The periods are broadcast because their count is bounded by the batch size.
    """
    latest_requests = (
        explode_spans_to_days(running_df.unionByName(finished_df), "fecha_stock")
        .groupBy("sucursal", "fecha_stock")
        .agg(F.max("id_corrida").alias("id_corrida"))
    )
    periods = broadcast(
        running_df.join(latest_requests, "id_corrida", "left_semi").select(
            "id_corrida", "sucursal", *SPAN_COLUMNS
        )
    )
    request_spans = with_results(
        intersect_spans(spans, periods, ["sucursal"]), ["id_corrida", *BRANCH_ITEM_KEYS]
    )
    return spans_to_holding_rows(request_spans, ["id_corrida"]).join(
        latest_requests, latest_requests.columns, "left_semi"
    )
