"""Tests for holding job runs against a persisted table: what they reject, overwrite and preserve."""

from __future__ import annotations
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import collect_set, input_file_name

from shelfworth.period import Period
from shelfworth.plans.holding import backfill
from shelfworth.plans.holding.result import build_holding_rows
from shelfworth.plans.holding.scope import filter_to_branch
from shelfworth.sources.dataset import RetailData
from shelfworth.sources.tables import Table
from tests.tables import (
    to_multiset,
    item,
    jan,
    movement,
    price,
    make_retail_data,
    snapshot,
)
from tests.watching import count_shuffled_rows

WEEK = Period(date(2024, 1, 29), date(2024, 2, 4))


def recompute_holding_rows(data: RetailData, branch: str, period: Period):
    return to_multiset(build_holding_rows(filter_to_branch(data, branch), period))


def get_files_by_day(table: Table) -> dict[date, set[str]]:
    files_df = (
        table.read()
        .withColumn("file", input_file_name())
        .groupBy("fecha_stock")
        .agg(collect_set("file"))
    )
    return {day: set(paths) for day, paths in files_df.collect()}


def test_backfill_applies_tie_breaker_and_filters_each_branch_to_its_period(
    spark, tmp_path, database
):
    days = [jan(1) + timedelta(offset) for offset in range(2000)]
    periods_by_branch = {
        "01": Period(days[0], days[2]),
        "02": Period(days[-2], days[-1]),
    }
    requests = [
        {
            "id_corrida": run_id,
            "sucursal": branch,
            "fecha_inicial": str(period.first),
            "fecha_final": str(period.last),
        }
        for run_id, (branch, period) in enumerate(periods_by_branch.items())
    ]
    data = make_retail_data(
        spark,
        tmp_path,
        items=[item(1, "A")],
        prices=[
            {**price("A", jan(1), 10 * price_id), "id_costo_unificado": price_id}
            for price_id in (1, 2)
        ],
        movements=[movement(1, day, 1) for day in days],
        stock=[
            *(snapshot(1, day, 5) for day in days),
            {**snapshot(1, jan(1), 7), "sucursal": "02"},
        ],
        branches=[{"sucursal": branch} for branch in periods_by_branch],
        run_requests=requests,
    )
    output_table = f"{database}.holding"
    log_table = f"{database}.log"
    assert (
        count_shuffled_rows(
            spark,
            lambda: backfill.run_queue(data, output_table, log_table, ties="latest_id"),
        )
        < 500
    )
    output_df = spark.table(output_table).select(
        "sucursal", "fecha_stock", "total_unidades", "costo_unitario"
    )
    expected = [
        *(("01", day, 5, 20) for day in days[:3]),
        *(("02", day, 7, 20) for day in days[-2:]),
    ]
    assert sorted(output_df.collect()) == expected


def test_interrupted_backfill_resumes_pending_requests(
    spark, messy, database, monkeypatch
):
    original_spans_for = backfill._spans_for
    started_batches = []

    def fail_on_second_batch(data, batch, ties):
        started_batches.append([request.id_corrida for request in batch])
        if len(started_batches) == 2:
            raise InterruptedError
        return original_spans_for(data, batch, ties)

    baseline_table = backfill.run_queue(
        messy, f"{database}.unbroken", f"{database}.unbroken_log"
    )
    monkeypatch.setattr(backfill, "_spans_for", fail_on_second_batch)
    with pytest.raises(InterruptedError):
        backfill.run_queue(messy, f"{database}.holding", f"{database}.log", wave_size=2)
    resumed_table = backfill.run_queue(
        messy, f"{database}.holding", f"{database}.log", wave_size=3
    )

    assert started_batches == [[1, 2], [4, 8], [4, 8, 9]]
    assert to_multiset(resumed_table.read()) == to_multiset(baseline_table.read())
    assert sorted(
        spark.table(f"{database}.log")
        .select("id_corrida", "status", "reason")
        .collect()
    ) == [
        (1, "finished", None),
        (2, "finished", None),
        (3, "rejected", "reversed_period"),
        (4, "finished", None),
        (5, "rejected", "unknown_branch"),
        (6, "rejected", "unreadable_first_day"),
        (7, "rejected", "unreadable_first_day"),
        (8, "finished", None),
        (9, "finished", None),
    ]
