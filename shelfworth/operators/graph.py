"""Graph algorithms implemented as iterative joins.

Each iteration is checkpointed to shared storage, so query plans stay short and losing an executor reruns
only its own tasks. No iteration has more rows than the graph has edges and nodes, and a node's neighbours
are only aggregated, never joined with each other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, when

from shelfworth.operators.joins import join_lookup
from shelfworth.sources.scratch import materialize, working_folder

# Pointer jumps per iteration; n jumps shorten a chain by a factor of n + 1.
_POINTER_JUMPS = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, return each non-root ``node`` with its root (minimum) node as ``component``.

    This is the alternating large-star and small-star algorithm of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014). The iteration count is logarithmic in component size.
    """
    parent_edges = edges.filter(col("a") != col("b")).select(
        greatest("a", "b").alias("node"), least("a", "b").alias("parent")
    )
    with working_folder(edges.sparkSession) as scratch_dir:
        stars = _iterate_until_converged(
            materialize(parent_edges.distinct(), scratch_dir), _contract, scratch_dir
        )
        return materialize(stars.select("node", col("parent").alias("component")))


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Given edges ``(a, b)`` and sources ``(node, source)``, return each reachable ``node``'s nearest ``source``.

    ``distance`` is the hop count, ties go to the smallest ``source``, and source nodes are excluded.
    Unbranched chains are first contracted into routes to their endpoints, in a number of iterations
    logarithmic in their length. Distances then propagate one junction per iteration, and each iteration
    writes only the labels that it improved.
    """
    with working_folder(edges.sparkSession) as scratch_dir:
        routes = _find_routes_to_junctions(edges, sources, scratch_dir)
        frontier = sources.select(
            "node", lit(0).cast("bigint").alias("distance"), "source"
        )
        labels, checkpoint_paths = frontier.limit(0), []
        while not frontier.isEmpty():
            candidate_labels = routes.join(
                frontier.withColumnRenamed("node", "end"), "end"
            ).select(
                "node",
                (col("distance") + col("length")).alias("distance"),
                "source",
                lit(True).alias("is_new"),
            )
            current_labels = labels.join(
                candidate_labels, "node", "left_semi"
            ).withColumn("is_new", lit(False))
            checkpoint_paths.append(f"{scratch_dir}/pass-{len(checkpoint_paths)}")
            _min_label_per_node(current_labels.unionByName(candidate_labels)).filter(
                "is_new"
            ).drop("is_new").write.parquet(checkpoint_paths[-1])
            reader = edges.sparkSession.read.schema(labels.schema)
            frontier, labels = reader.parquet(checkpoint_paths[-1]), reader.parquet(
                *checkpoint_paths
            )
        return materialize(_min_label_per_node(labels))


def _min_label_per_node(labels: DataFrame) -> DataFrame:
    """Return each node's minimum label, comparing the remaining columns lexicographically."""
    min_label = F.min(struct(*labels.drop("node").columns)).alias("best")
    return labels.groupBy("node").agg(min_label).select("node", "best.*")


def _iterate_until_converged(
    state: DataFrame, step: Callable[[DataFrame], DataFrame], scratch_dir: str
) -> DataFrame:
    """Apply ``step`` until it marks no row as ``changed``."""
    while True:
        state = materialize(step(state), scratch_dir)
        if state.filter("changed").isEmpty():
            return state


def _contract(edges: DataFrame) -> DataFrame:
    """Apply pointer jumping to each edge, then link all parents of a node to its minimum parent."""
    min_parents = edges.groupBy(col("node").alias("target")).agg(
        F.min("parent").alias("further")
    )
    pointers = edges.select("node", "parent", col("parent").alias("target"))
    for _ in range(_POINTER_JUMPS):
        pointers = join_lookup(pointers, min_parents, ["target"], "left").select(
            "node", "parent", coalesce("further", "target").alias("target")
        )
    is_min_target = col("target") == col("least")
    return (
        join_lookup(
            pointers,
            pointers.groupBy("node").agg(F.min("target").alias("least")),
            ["node"],
        )
        .select(
            when(is_min_target, col("node")).otherwise(col("target")).alias("node"),
            (~is_min_target | (col("target") != col("parent"))).alias("changed"),
            col("least").alias("parent"),
        )
        .groupBy("node", "parent")
        .agg(F.max("changed").alias("changed"))
    )


def _find_routes_to_junctions(
    edges: DataFrame, sources: DataFrame, scratch_dir: str
) -> DataFrame:
    """Return the ``end`` and ``length`` of the chain along each edge of each non-source ``node``.

    A route is ``open`` while it ends on a non-source node of degree 2. It is then extended with
    that node's other route: the one whose ``first`` hop doesn't lead back to ``via``. Routes that
    stay open lie on a cycle with no source and are dropped.
    """
    symmetric_edges = (
        edges.select("a", "b").union(edges.select("b", "a")).toDF("node", "end")
    )
    arcs = materialize(
        symmetric_edges.filter("node != `end`")
        .distinct()
        .join(sources, "node", "left_anti"),
        scratch_dir,
    )
    degree_two_nodes = (
        arcs.groupBy("node")
        .count()
        .filter("count = 2")
        .select("node", lit(True).alias("passes"))
    )
    initial_routes = (
        join_lookup(arcs, degree_two_nodes, ["node"], "left")
        .transform(join_lookup, degree_two_nodes.toDF("end", "open"), ["end"], "left")
        .fillna(False, ["passes", "open"])
        .withColumns(
            {"first": col("end"), "via": col("node"), "length": lit(1).cast("bigint")}
        )
    )

    def extend_routes(routes: DataFrame) -> DataFrame:
        next_routes = routes.filter("passes").select(
            struct("node", "first", "end", "via", "length", "open").alias("next")
        )
        join_condition = (col("end") == col("next.node")) & (
            col("via") != col("next.first")
        )
        extended = routes.withColumn("changed", col("open"))
        for _ in range(_POINTER_JUMPS):
            extended = (
                extended.join(next_routes, join_condition, "left")
                .withColumns(
                    {
                        name: coalesce(f"next.{name}", name)
                        for name in ("end", "via", "open")
                    }
                )
                .withColumn("length", col("length") + coalesce("next.length", lit(0)))
                .drop("next")
            )
        return extended.withColumn("changed", col("changed") & ~col("open"))

    routes = _iterate_until_converged(
        materialize(initial_routes, scratch_dir), extend_routes, scratch_dir
    )
    return routes.filter(~col("open")).select("node", "end", "length")
