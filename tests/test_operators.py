"""Test the generic operators against pure Python reference implementations on seeded random data."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import accumulate, groupby, pairwise, zip_longest
from random import Random
from statistics import median_low

import pytest
from pyspark.sql.functions import col

from shelfworth.operators.asof import asof_join
from shelfworth.operators.bags import (
    compare_multisets,
    count_copies,
    find_differing_groups,
    explode_copies,
    split_copies_into_chunks,
)
from shelfworth.operators.graph import connected_components, find_nearest_sources
from shelfworth.operators.histograms import with_median
from shelfworth.operators.matching import match_in_order
from shelfworth.operators.neighbours import with_neighbour
from shelfworth.operators.running import with_running_total
from shelfworth.operators.spans import (
    intersect_spans,
    explode_spans_to_days,
    changes_to_spans,
)
from shelfworth.period import Period
from tests.tables import to_multiset


def day(offset: int) -> date:
    return date(2024, 1, 1) + timedelta(offset)


@pytest.fixture
def random() -> Random:
    return Random(7)


@pytest.mark.parametrize("strict", [False, True])
def test_asof_join_returns_latest_value_even_if_null(spark, random, strict):
    history = {
        (random.randrange(4), day(random.randrange(30))): random.choice([1, 2, None])
        for _ in range(40)
    }
    left_rows = [
        (random.randrange(5), day(random.randrange(30))) for _ in range(80)
    ] + [(None, day(40)), (1, None)]
    right_rows = [(*key, value) for key, value in history.items()] + [
        (None, day(0), 9),
        (1, None, 9),
    ]

    def lookup(key, as_of):
        candidate_dates = [
            since
            for k, since in history
            if k == key and as_of and (since < as_of if strict else since <= as_of)
        ]
        return history[key, max(candidate_dates)] if candidate_dates else None

    joined_df = asof_join(
        spark.createDataFrame(left_rows, "key int, day date"),
        spark.createDataFrame(right_rows, "key int, day date, value int"),
        ["key"],
        "day",
        strict,
    )
    assert to_multiset(joined_df) == Counter(
        (key, as_of, lookup(key, as_of)) for key, as_of in left_rows
    )


def test_intersect_spans_matches_join_on_exploded_days(spark, random):
    period = Period(day(10), day(150))

    def make_spans(value_col):
        changes = {
            (random.randrange(3), day(random.randrange(170))): value
            for value in range(12)
        }
        changes_df = spark.createDataFrame(
            [(*key, value) for key, value in changes.items()], ["key", "day", value_col]
        )
        return changes_to_spans(changes_df, ["key"], "day", period).drop("day")

    left_df = make_spans("a")
    right_df = make_spans("b")
    columns = ["key", "day", "a", "b"]
    expected = to_multiset(
        explode_spans_to_days(left_df, "day")
        .join(explode_spans_to_days(right_df, "day"), ["key", "day"])
        .select(columns)
    )
    assert expected
    assert (
        to_multiset(
            explode_spans_to_days(
                intersect_spans(left_df, right_df, ["key"]), "day"
            ).select(columns)
        )
        == expected
    )


@pytest.mark.parametrize("side", ["previous", "next"])
def test_neighbours_are_found_across_blocks(spark, random, side):
    rows = [
        (
            random.randrange(3),
            random.randrange(12),
            position,
            random.choice([position, None]),
        )
        for position in range(120)
    ]
    expected = {}
    for _, group in groupby(
        sorted(rows, reverse=side == "next"), key=lambda row: row[0]
    ):
        expected |= {
            row[2]: neighbour and neighbour[3]
            for neighbour, row in pairwise([None, *group])
        }

    df = spark.createDataFrame(rows, "key int, block int, place int, value int")
    result_df = with_neighbour(
        df, "neighbour", col("value"), side, ["key"], ["block"], ["place"]
    )
    assert dict(result_df.select("place", "neighbour").collect()) == expected


def test_running_totals_continue_across_partitions(spark, random):
    amounts = {
        key: [random.randrange(100) for _ in range(size)]
        for key, size in [("big", 300), ("small", 3)]
    }
    rows = [
        (key, position, amount)
        for key, values in amounts.items()
        for position, amount in enumerate(values, 1)
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")

    totals_df = with_running_total(
        session.createDataFrame(rows, ["key", "at", "amount"]),
        ["key"],
        ["at"],
        "amount",
    )

    assert set(
        to_multiset(
            totals_df.select("key", "at", "place", "running_total", "group_total")
        )
    ) == {
        (key, position, position, running_total, sum(values))
        for key, values in amounts.items()
        for position, running_total in enumerate(accumulate(values), 1)
    }


def test_units_are_matched_in_fifo_order(spark, random):
    flows = [
        (key, seq, random.randint(-4, 4))
        for key in range(12)
        for seq in range(random.randrange(1, 9))
    ]
    expected = Counter()
    for key, group in groupby(flows, key=lambda flow: flow[0]):
        key_flows = list(group)
        supply, demand = (
            [seq for _, seq, units in key_flows for _ in range(units * sign)]
            for sign in (1, -1)
        )
        expected.update((key, *pair) for pair in zip_longest(supply, demand))

    matched_df = match_in_order(
        spark.createDataFrame(flows, ["key", "turn", "units"]), ["key"], "turn", "units"
    )
    pairs = matched_df.select("key", "supply.turn", "demand.turn", "units").collect()
    assert sorted(
        Counter({tuple(pair[:3]): pair[3] for pair in pairs}).items(), key=str
    ) == sorted(expected.items(), key=str)


def test_histogram_median_matches_lower_median(spark, random):
    values = {key: [random.randint(-3, 3) for _ in range(key)] for key in range(1, 12)}
    df = spark.createDataFrame(
        [(key, value) for key in values for value in values[key]], ["key", "value"]
    )
    medians_df = with_median(count_copies(df), "median", ["key"], "value", "copies")
    assert set(to_multiset(medians_df.select("key", "median"))) == {
        (key, median_low(values[key])) for key in values
    }


def test_count_chunk_explode_round_trip_preserves_duplicates(spark):
    df = spark.createDataFrame([("a",)] * 7 + [(None,)] * 3 + [("b",)], "value string")
    chunks_df = split_copies_into_chunks(count_copies(df), lot_size=3)
    assert sorted(
        chunks_df.filter("value = 'a'").select("lot", "copies").collect()
    ) == [(0, 3), (1, 3), (2, 1)]
    assert to_multiset(explode_copies(chunks_df).select("value")) == to_multiset(df)


def test_compare_multisets_is_null_safe(spark):
    old_df, new_df = (
        spark.createDataFrame([(x,) for x in values], "value int")
        for values in ([1, None, None], [None, 2])
    )
    assert set(to_multiset(compare_multisets(old_df, new_df))) == {
        (1, 1, 0),
        (None, 2, 1),
        (2, 0, 1),
    }


def test_checksums_detect_groups_with_differing_rows(spark):
    sides_by_group = {
        "reordered": ([(1, 2), (None, 3)], [(None, 3), (1, 2)]),
        "edited": ([(1, 2)], [(1, 3)]),
        "null moved": ([(1, None)], [(None, 1)]),
        "values traded": ([(1, 2), (3, 4)], [(1, 4), (3, 2)]),
        "other pair of copies": ([(1, 2)] * 2, [(3, 4)] * 2),
        "copied": ([(1, 2)], [(1, 2)] * 2),
        "emptied": ([(1, 2)], []),
        None: ([], [(1, 2)]),
    }
    old_df, new_df = (
        spark.createDataFrame(
            [
                (key, *row)
                for key, sides in sides_by_group.items()
                for row in sides[side]
            ],
            ["key"],
        )
        for side in (0, 1)
    )
    assert set(to_multiset(find_differing_groups(old_df, new_df, ["key"]))) == {
        (key, len(before), len(after))
        for key, (before, after) in sides_by_group.items()
        if key != "reordered"
    }


@pytest.fixture
def edges(random) -> list[tuple[int, int]]:
    """Return the edges of a long path, a cycle, a star and a random graph, with shuffled node IDs."""
    nodes = random.sample(range(1000), 300)
    path_edges = pairwise(nodes[:150])
    cycle_edges = pairwise([*nodes[150:170], nodes[150]])
    star_edges = [(nodes[170], leaf) for leaf in nodes[171:220]]
    random_edges = [
        (random.choice(nodes[220:]), random.choice(nodes[220:])) for _ in range(90)
    ]
    return [*path_edges, *cycle_edges, *star_edges, *random_edges, *random_edges[:5]]


def reference_distances(edges: list[tuple[int, int]], start: int) -> dict[int, int]:
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    distances, frontier, depth = {}, {start}, 0
    while frontier:
        distances |= dict.fromkeys(frontier, depth)
        frontier, depth = {
            neighbour for node in frontier for neighbour in adjacency[node]
        } - set(distances), depth + 1
    return distances


def test_connected_components_are_labelled_by_min_node_id(spark, edges):
    component_by_node = {
        node: min(reference_distances(edges, node)) for edge in edges for node in edge
    }
    components_df = connected_components(spark.createDataFrame(edges, ["a", "b"]))
    assert to_multiset(components_df) == Counter(
        (node, label) for node, label in component_by_node.items() if node != label
    )


def test_finds_nearest_source_and_breaks_ties_by_min_id(spark, edges):
    sources = {
        edges[0][0],
        edges[40][0],
        edges[175][1],
        edges[176][1],
        edges[-7][0],
        edges[-9][1],
    }
    candidates_by_node = defaultdict(list)
    for source in sources:
        for node, distance in reference_distances(edges, source).items():
            candidates_by_node[node].append((distance, source))

    nearest_df = find_nearest_sources(
        spark.createDataFrame(edges, ["a", "b"]),
        spark.createDataFrame(zip(sources, sources), ["node", "source"]),
    )
    expected = Counter(
        (node, *min(candidates))
        for node, candidates in candidates_by_node.items()
        if node not in sources
    )
    assert to_multiset(nearest_df.select("node", "distance", "source")) == expected
