"""Word shingle sets for documents, losslessly compressed for a Jaccard similarity join."""

from __future__ import annotations

import hashlib
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    bit_xor,
    col,
    collect_list,
    count,
    explode,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from shelfworth.llm.frames import map_texts
from shelfworth.llm.texts import (
    NOT_SPACE,
    TextBatch,
    to_list_array,
    mix64,
    offsets,
    run_starts,
)
from shelfworth.sources.scratch import materialize


def build_shingle_sets(
    texts: DataFrame, shingle_size: int, hash_share: float = 1.0
) -> DataFrame:
    """Return the shingle set's ``size``, ``digest`` and hashed ``shingles`` for each ``(doc_id, text)`` row.

    Only hashes in the lowest ``hash_share`` of the hash range are included in ``shingles``. Sampling is consistent
    across documents, so a sampled shingle is retained in every document that contains it.
    """
    max_hash = np.uint64(min(int(hash_share * 2**64), 2**64 - 1))

    def shingle_batch(batch: pa.RecordBatch) -> dict:
        shingle_sets = _hash_shingles(batch["text"], shingle_size)
        sampled = [
            hashes[: np.searchsorted(hashes, max_hash, "right")]
            for hashes in shingle_sets
        ]
        return {
            "doc_id": batch["doc_id"],
            "size": [len(hashes) for hashes in shingle_sets],
            "digest": [hashlib.sha256(hashes).digest()[:16] for hashes in shingle_sets],
            "shingles": to_list_array(
                np.concatenate(sampled).view(np.int64),
                [len(hashes) for hashes in sampled],
            ),
        }

    return map_texts(
        texts,
        shingle_batch,
        "doc_id long, size long, digest binary, shingles array<long>",
    )


def _hash_shingles(column: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. A text with too few words becomes a single shingle."""
    words = TextBatch.of(column).lowered().runs(NOT_SPACE)
    hashes, _ = words.ngrams(shingle_size)
    shingle_sets = [
        np.sort(doc_hashes)
        for doc_hashes in np.split(
            hashes, offsets(np.maximum(words.counts - shingle_size + 1, 0))[1:-1]
        )
    ]
    for short_idx in np.flatnonzero((words.counts > 0) & (words.counts < shingle_size)):
        doc_words = (
            TextBatch.of(column[short_idx : short_idx + 1]).lowered().runs(NOT_SPACE)
        )
        shingle_sets[short_idx] = mix64(doc_words.ngrams(len(doc_words.starts))[0])
    return [doc_hashes[run_starts(doc_hashes)] for doc_hashes in shingle_sets]


def count_unique_shingles(shingle_sets: DataFrame) -> DataFrame:
    """For each ``doc_id``, count the sampled shingles that occur in no other document as ``n_private``."""
    by_shingle = shingle_sets.select(
        "doc_id", explode("shingles").alias("shingle")
    ).groupBy("shingle")
    unique_shingles = by_shingle.agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("holders")
    ).filter("holders = 1")
    return unique_shingles.groupBy("doc_id").agg(count("*").alias("n_private"))


def build_passage_profiles(shingle_sets: DataFrame, scratch_dir: str) -> DataFrame:
    """Return ``passages``, ``weights`` and ``anchors``, rarest first, for each set that has a shared shingle.

    A passage groups the shingles that occur in exactly the same sets, and its weight is their count. The size of two
    sets' intersection is the total weight of their common passages, so long near-duplicates compress to a few values.
    The anchor is the MinHash of a passage's document ids, so passages in mostly the same documents tend to share it.
    """
    postings = shingle_sets.select("doc_id", explode("shingles").alias("shingle"))
    doc_hash = xxhash64("doc_id")
    agg_exprs = (
        count("*").alias("holders"),
        bit_xor(doc_hash).alias("passage"),
        F.min(doc_hash).alias("anchor"),
    )
    shared_shingles = materialize(
        postings.groupBy("shingle").agg(*agg_exprs).filter("holders > 1"), scratch_dir
    )
    passage_weights = (
        postings.join(shared_shingles, "shingle")
        .groupBy("doc_id", "holders", "passage", "anchor")
        .count()
    )
    sorted_passages = sort_array(
        collect_list(struct("holders", "passage", "anchor", "count"))
    ).alias("held")
    return (
        passage_weights.groupBy("doc_id")
        .agg(sorted_passages)
        .join(shingle_sets.select("doc_id", "size"), "doc_id")
        .selectExpr(
            "doc_id",
            "size",
            "held.passage AS passages",
            "held.count AS weights",
            "held.anchor AS anchors",
        )
    )


def assign_initial_regions(profiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each set to one ``region`` per anchor in its prefix, so that any two similar sets share a region.

    This is prefix filtering. With shingles ordered rarest first and threshold t, the suffix starting at two similar
    sets' first common shingle covers at least t of either set and 2t / (1 + t) of the smaller one, which is marked
    ``home`` in that region (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).
    """
    threshold_num = threshold.numerator
    threshold_den = threshold.denominator
    shared_weight = aggregate(
        "weights", lit(0).cast("long"), lambda acc, weight: acc + weight
    )

    def get_prefix_anchors(numerator: int, denominator: int) -> Column:
        """Return the anchors of the passages that start with at least the given fraction of the set remaining."""

        def extend_prefix(acc: Column, weight: Column) -> Column:
            in_prefix = acc.ahead * denominator >= col("size") * numerator
            return struct(
                (acc.ahead - weight).alias("ahead"),
                (acc.reach + in_prefix.cast("int")).alias("reach"),
            )

        prefix_length = aggregate(
            "weights",
            struct(shared_weight.alias("ahead"), lit(0).alias("reach")),
            extend_prefix,
        ).reach
        return array_distinct(F.slice("anchors", 1, prefix_length))

    is_home = array_contains("homes", col("region")).alias("home")
    return (
        profiles.withColumn(
            "homes",
            get_prefix_anchors(2 * threshold_num, threshold_num + threshold_den),
        )
        .withColumn("region", explode(get_prefix_anchors(threshold_num, threshold_den)))
        .select("region", is_home, "doc_id", "size", "passages", "weights")
    )
