"""Test that results stay correct and partitions stay balanced when one key holds a third of the rows.

Adaptive query execution (AQE) only splits a skewed partition when both sides of a join read directly
from a shuffle. Shuffles that feed any other join, or a window, must already be balanced.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, timedelta
from random import Random

import pytest
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfworth.catalog import discover_queries
from shelfworth.defaults import QUARTER
from shelfworth.operators.joins import join_lookup
from shelfworth.sources.dataset import RetailData
from shelfworth.statements import load_statement
from tests.comparing import assert_matches_sql
from tests.tables import item, movement, price, snapshot, write_tables
from tests.watching import watching_writes

ITEMS, ROWS, PARTITIONS = 1_500, 24_000, 16

# Well below the hot key's one-third share, and well above a balanced partition's share.
MAX_SHARE = 0.2

# Very small shuffles can look skewed by chance.
MIN_SHUFFLE_BYTES = 5_000


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write tables in which one hot key holds a third of the rows, and return their directory.

    The hot keys are item 1 (movements and snapshots), item 2 (prices), item 3 (barcodes) and one synthetic price list.
    """
    rng = Random(3)

    def sample_key(hot_key: int) -> int:
        return hot_key if rng.random() < 1 / 3 else rng.randrange(ITEMS)

    def sample_date() -> date:
        return QUARTER.first + timedelta(rng.randrange(QUARTER.days))

    return write_tables(
        tmp_path_factory.mktemp("skewed"),
        branches=[{"sucursal": "01"}],
        items=[item(i if i % 3 else 3, f"B{i}") for i in range(ITEMS)],
        movements=[
            movement(sample_key(1), sample_date(), rng.randrange(1, 9))
            for _ in range(ROWS)
        ],
        stock=[snapshot(sample_key(1), sample_date(), units) for units in range(ROWS)],
        prices=[
            price(f"B{sample_key(2)}", sample_date(), cost, precio_minorista=2 * cost)
            for cost in range(ROWS)
        ],
        price_lists=[
            {"archivo": f"{sample_key(4)}.txt", "nro_linea": line, "linea": f"a|{line}"}
            for line in range(ROWS)
        ],
    )


@pytest.fixture
def cluster(spark: SparkSession) -> SparkSession:
    """Return a session with automatic broadcast joins disabled, to mimic query plans for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.codegen.wholeStage", "true")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", str(PARTITIONS))
    return session


def max_unsplittable_partition_share(executed_df: DataFrame) -> float:
    """Return the largest fraction of any shuffle's bytes held by a single partition that AQE cannot split."""

    def get_children(node) -> list:
        return [node.children().apply(i) for i in range(node.children().size())]

    def is_shuffle(node) -> bool:
        is_passthrough = node.nodeName().split()[0] in (
            "Sort",
            "InputAdapter",
            "WholeStageCodegen",
            "AQEShuffleRead",
        )
        return (
            is_shuffle(get_children(node)[0])
            if is_passthrough
            else node.nodeName() == "ShuffleQueryStage"
        )

    def iter_max_shares(node, is_unsplittable: bool) -> Iterator[float]:
        name = node.nodeName()
        if name == "ShuffleQueryStage" and is_unsplittable:
            partition_bytes = list(node.mapStats().get().bytesByPartitionId())
            yield max(partition_bytes) / max(sum(partition_bytes), MIN_SHUFFLE_BYTES)
        if name.endswith("QueryStage"):
            yield from iter_max_shares(node.plan(), False)
        prevents_split = name == "Window" or (
            name == "SortMergeJoin" and not all(map(is_shuffle, get_children(node)))
        )
        for child in get_children(node):
            yield from iter_max_shares(child, is_unsplittable or prevents_split)

    return max(
        iter_max_shares(
            executed_df._jdf.queryExecution().executedPlan().executedPlan(), False
        ),
        default=0,
    )


def test_detects_skew_in_naive_window_and_lookup_join(cluster, skewed_dir):
    prices_df = RetailData.from_folder(cluster, skewed_dir).prices
    windowed_df = prices_df.withColumn(
        "highest", F.max("costo").over(Window.partitionBy("barras"))
    )
    for naive_df in (
        windowed_df,
        prices_df.join(prices_df.groupBy("barras").max("costo"), "barras"),
    ):
        naive_df.toArrow()
        assert max_unsplittable_partition_share(naive_df) > MAX_SHARE


def test_aqe_splits_skewed_partition_in_lookup_join(cluster, skewed_dir):
    cluster.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    cluster.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    prices_df = RetailData.from_folder(cluster, skewed_dir).prices.repartition(4)
    joined_df = join_lookup(
        prices_df, prices_df.groupBy("barras").max("costo"), ["barras"]
    )
    assert len(joined_df.toArrow()) == ROWS
    assert (
        "SortMergeJoin(skew=true)"
        in joined_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize(
    "name",
    [
        "previous_cost",
        "asof_price",
        "asof_stock",
        "holding_result",
        "gapless_daily_position",
        "holding_by_cost_change",
        "fifo_realized_gain",
        "stock_reconciliation",
        "cost_pass_through_lag",
        "item_master_conflicts",
        "price_list_column_types",
    ],
)
def test_query_avoids_partition_skew(cluster, skewed_dir, name):
    result_df = discover_queries()[name](cluster, skewed_dir)
    assert_matches_sql(result_df, load_statement(name), skewed_dir)
    assert max_unsplittable_partition_share(result_df) < MAX_SHARE


@pytest.mark.parametrize("name", ["reorder_points", "holding_anomaly_scores"])
def test_intermediate_writes_avoid_partition_skew(cluster, skewed_dir, name):
    shares = []

    def record_skew(df: DataFrame) -> None:
        df.toArrow()
        if df._jdf.queryExecution().executedPlan().nodeName() == "AdaptiveSparkPlan":
            shares.append(max_unsplittable_partition_share(df))

    with watching_writes(record_skew):
        record_skew(discover_queries()[name](cluster, skewed_dir))
    assert max(shares) < MAX_SHARE


def test_many_snapshots_and_prices_for_one_item_day_do_not_cause_skew(
    cluster, tmp_path
):
    day = date(2024, 3, 29)
    other_codes = range(2, 300)
    same_day_prices = [price("B1", day, cost % 9) for cost in range(20)]
    data_dir = write_tables(
        tmp_path,
        items=[item(code, f"B{code}") for code in (1, *other_codes)],
        stock=[
            *(snapshot(1, day, units) for units in range(1000)),
            *(snapshot(code, day, code) for code in other_codes),
        ],
        prices=[
            *same_day_prices,
            *(price(f"B{code}", day, code) for code in other_codes),
        ],
    )
    result_df = discover_queries()["holding_result"](cluster, data_dir)
    assert_matches_sql(result_df, load_statement("holding_result"), data_dir)
    assert max_unsplittable_partition_share(result_df) < 2 / PARTITIONS


def test_holding_plan_stays_within_shuffle_limit(cluster, skewed_dir):
    plan = (
        discover_queries()["holding_result"](cluster, skewed_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange hashpartitioning") <= 27
