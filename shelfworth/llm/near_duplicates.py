"""Find and cluster near-duplicate documents using an exact Jaccard similarity join on word shingles.

Each document is represented by its set of ``width``-word shingles, after lowercasing ASCII letters and splitting on
ASCII whitespace. Two documents are linked by an edge if their Jaccard similarity is at least ``threshold``.

1. Documents with identical sets are represented by their minimum id, so exact duplicates cost as much as one text.
2. Unrelated texts are all at distance 1 from each other and from any pivot, so the triangle inequality can't prune
   them. Sets with too many unique shingles to reach the threshold are therefore filtered out first, and the rest
   are assigned to initial regions by their rarest shared passages. Neither step introduces false negatives.
3. Regions are joined recursively using pivots, Voronoi cells and windows: see ``metric_join`` and ``voronoi``.

A text with fewer than ``width`` words forms a single shingle. A null text or one without words has an empty set and
matches nothing. Text is never truncated. Rows are deduplicated by id, keeping the lexicographically greatest text.
Rows with a null id match nothing. Other columns are ignored, and empty input produces empty output.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, when

from shelfworth.llm.frames import filter_by_ids, select_id_and_text, deduplicate_by_id
from shelfworth.llm.metric_join import JoinSettings, join_regions
from shelfworth.llm.shingles import (
    build_passage_profiles,
    count_unique_shingles,
    build_shingle_sets,
    assign_initial_regions,
)
from shelfworth.operators.graph import connected_components
from shelfworth.operators.joins import join_lookup
from shelfworth.sources.scratch import materialize, working_folder

# Oversampling factor: to prove that more than 1 - threshold of a set's shingles are unique to it, sample
# this multiple of that fraction.
_UNIQUE_SHINGLE_MARGIN = 1.4


def find_similar_pairs(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    width: int = 5,
    pivots: int = 16,
    block_sets: int = 1024,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of representatives, and a mapping from ``doc_id`` to ``representative``.

    Pairs are returned as ``(a, b)`` with ``a < b``. Each region is split using up to ``pivots`` pivots, and a task
    holds roughly one to two times ``block_sets`` sets. These two settings affect only performance, not the result.
    """
    settings = JoinSettings(_to_fraction(threshold), False, pivots, block_sets)
    with working_folder(docs.sparkSession) as folder:
        edges, members = _similarity_join(docs, width, settings, folder)
        pairs = edges.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        ).distinct()
        return materialize(pairs), materialize(members)


def count_links(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Count the other documents similar to each ``doc_id`` as ``n_links``, given the output of ``find_similar_pairs``.

    Exact duplicates are counted without enumerating their pairs. A document with no words or a null id has no links.
    """
    group_sizes = members.groupBy("representative").agg(count("*").alias("copies"))
    symmetric_edges = (
        pairs.select("a", "b")
        .union(pairs.select("b", "a"))
        .toDF("linked", "representative")
    )
    neighbor_counts = join_lookup(
        symmetric_edges, group_sizes, ["representative"]
    ).select("linked", "copies")
    duplicate_counts = group_sizes.select(
        "representative", (col("copies") - 1).alias("copies")
    )
    totals = (
        duplicate_counts.union(neighbor_counts)
        .groupBy("representative")
        .agg(F.sum("copies").alias("n_links"))
    )
    return (
        join_lookup(members, totals, ["representative"], "left")
        .select("doc_id", "n_links")
        .fillna(0, ["n_links"])
    )


def group_near_duplicates(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    width: int = 5,
    pivots: int = 16,
    block_sets: int = 1024,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (its connected component's minimum id).

    Unlike ``find_similar_pairs``, this skips pairs already known to be connected, so a dense cluster of near
    duplicates takes linear time. Only sets on the cluster's boundary are compared against the whole cluster.
    """
    settings = JoinSettings(_to_fraction(threshold), True, pivots, block_sets)
    with working_folder(docs.sparkSession) as folder:
        edges, members = _similarity_join(docs, width, settings, folder)
        components = connected_components(edges).withColumnRenamed(
            "node", "representative"
        )
        component_id = coalesce("component", "representative").alias("component_id")
        grouped = members.join(components, "representative", "left").select(
            "doc_id", "n_shingles", component_id
        )
        return materialize(grouped)


def drop_near_duplicates(docs: DataFrame, **settings: float) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the minimum id and preserving all columns."""
    duplicates = group_near_duplicates(docs, **settings).filter(
        "doc_id != component_id"
    )
    return filter_by_ids(deduplicate_by_id(docs), duplicates, keep=False)


def _similarity_join(
    docs: DataFrame, width: int, settings: JoinSettings, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Return the edges between similar representatives, and the document-to-representative mapping.

    Recomputing shingles is cheaper than storing them, so each step re-reads the texts it needs.
    """
    texts = deduplicate_by_id(select_id_and_text(docs))
    threshold = settings.threshold
    sets = materialize(
        build_shingle_sets(texts, width, hash_share=0).drop("shingles"), folder
    )
    is_matchable = col("doc_id").isNotNull() & (col("size") > 0)
    min_ids = (
        sets.filter(is_matchable)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("least_id"))
    )
    representative = (
        when(is_matchable, col("least_id"))
        .otherwise(col("doc_id"))
        .alias("representative")
    )
    members = materialize(
        join_lookup(sets, min_ids, ["digest"], "left").select(
            "doc_id", "size", representative
        ),
        folder,
    )

    distinct_texts = filter_by_ids(
        texts, members.filter("doc_id != representative"), keep=False
    )
    unique_counts = count_unique_shingles(
        build_shingle_sets(
            distinct_texts, width, _UNIQUE_SHINGLE_MARGIN * float(1 - threshold)
        )
    )
    max_overlap = col("size") - coalesce("n_private", lit(0))
    candidates = (
        members.filter(is_matchable & (col("doc_id") == col("representative")))
        .join(unique_counts, "doc_id", "left")
        .filter(
            max_overlap * threshold.denominator >= col("size") * threshold.numerator
        )
    )
    candidate_texts = filter_by_ids(
        texts, materialize(candidates.select("doc_id"), folder), keep=True
    )
    profiles = build_passage_profiles(
        materialize(build_shingle_sets(candidate_texts, width), folder), folder
    )
    edges = join_regions(assign_initial_regions(profiles, threshold), settings, folder)
    return edges, members.withColumnRenamed("size", "n_shingles")


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    return Fraction(threshold).limit_denominator(10_000)
