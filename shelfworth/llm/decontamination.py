"""Detect benchmark contamination in training text, including edited or reworded items, by seeding and alignment.

Words are lowercased alphanumeric runs, so punctuation and formatting are ignored.

1. Split items into segments of at most 64 words, using pairs of nearby words as each segment's seeds. Segments
   of a long item overlap by half, so a 13-word excerpt is detected at any offset in the item.
2. Split texts into passages with enough overlap that every alignment is fully contained in one passage.
3. Use a passage's seeds to compute an upper bound on its alignment points for each segment, and pair it with every
   segment whose bound meets the threshold. Passages with no candidates are dropped in the tasks that scan the corpus.
4. Align each distinct passage with its candidate segments and normalize the score against an exact match.

The result is the same as aligning every text with every segment, regardless of word frequency or duplicate count.

Null and empty texts never match, and long texts are not truncated. Items with fewer than three words are skipped
because their matches are indistinguishable from chance. Duplicate items are reported under the lowest id. Rows with
the same ``doc_id``, including null, are treated as one document. Other columns are ignored, and an empty input on
either side produces no matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)

from shelfworth.llm.alignment import MATCH, align
from shelfworth.llm.bloom import BloomFilter
from shelfworth.llm.frames import (
    get_arrow_schema,
    filter_by_ids,
    select_id_and_text,
    map_texts,
    whole_text,
)
from shelfworth.llm.seeding import SEGMENT_WORDS, SeedIndex
from shelfworth.llm.texts import (
    ALPHANUMERIC,
    Spans,
    TextBatch,
    to_list_array,
    offsets,
    ragged_indices,
    run_starts,
)
from shelfworth.operators.joins import join_lookup
from shelfworth.sources.scratch import materialize, working_folder

_MIN_ITEM_WORDS = 3
# A passage spans two blocks. No alignment exceeds one block, since each matching word offsets at most two insertions.
_BLOCK_WORDS = 3 * SEGMENT_WORDS
# Segments per seed index, which limits an index to about a million seeds. The corpus is scanned once per index.
_SEGMENTS_AT_ONCE = 4096
_PAIRS_PER_BATCH = 256


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    min_score: float = 0.5,
    min_words: int = 8,
    excerpt_words: int = 13,
) -> DataFrame:
    """Return the best ``score``, with its ``first_word`` and ``last_word``, per matching ``doc_id`` and ``item_id``.

    An alignment gets 2 points per matching word and -1 per substitution, insertion or deletion. Its score is its
    points divided by those of an exact match, so 0.5 is half a segment, or a full one with every third word changed.
    A match must reach either ``min_score`` or the points of ``excerpt_words`` matching words. It must also reach the
    points of ``min_words`` words, or of the whole item if that is shorter. Ties go to the later position.
    """
    texts = select_id_and_text(docs)
    with working_folder(docs.sparkSession) as tmp_dir:
        max_points = MATCH * size("words")
        threshold = least(floor(max_points * min_score), lit(MATCH * excerpt_words))
        min_points = greatest(
            threshold, least(max_points, lit(MATCH * min_words)), lit(MATCH + 1)
        )
        segments = materialize(
            _segment_benchmark(benchmark).withColumn("needed", min_points), tmp_dir
        )
        n_shards = max(-(-segments.count() // _SEGMENTS_AT_ONCE), 1)
        shards = (
            segments.filter(pmod("segment", n_shards) == shard)
            for shard in range(n_shards)
        )
        passages = reduce(
            DataFrame.union,
            (
                materialize(_find_candidate_passages(texts, shard), tmp_dir)
                for shard in shards
            ),
        )

        unique_passages = passages.select(
            "passage", "words", "segments"
        ).dropDuplicates(["passage"])
        pairs = unique_passages.select(
            "passage", "words", explode("segments").alias("segment")
        )
        items = segments.select("segment", "item_id", col("words").alias("item_words"))
        aligned = _align_pairs(
            pairs.join(items, "segment").repartition("passage", "segment"), benchmark
        )

        score = col("points") / col("perfect")
        is_similar = (score >= min_score) | (col("points") >= MATCH * excerpt_words)
        matches = aligned.filter(
            is_similar & (col("points") >= least("perfect", lit(MATCH * min_words)))
        )
        span_cols = (
            (col("start") + col(bound)).alias(f"{bound}_word")
            for bound in ("first", "last")
        )
        return materialize(
            join_lookup(
                passages.select("doc_id", "start", "passage"), matches, ["passage"]
            )
            .groupBy("doc_id", "item_id")
            .agg(F.max(struct(score.alias("score"), *span_cols)).alias("best"))
            .select("doc_id", "item_id", "best.*")
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **thresholds: float
) -> DataFrame:
    """Drop the documents flagged by ``find_leaks``, preserving all input columns."""
    return filter_by_ids(docs, find_leaks(docs, benchmark, **thresholds), keep=False)


def _segment_benchmark(benchmark: DataFrame) -> DataFrame:
    """Split each item into evenly sized segments and return distinct ``segment``, ``words`` and ``item_id`` rows."""

    def split_items(batch: pa.RecordBatch) -> dict:
        words = _split_words(batch)
        n_halves = 2 * -(-words.counts // SEGMENT_WORDS)
        item, half = ragged_indices(np.maximum(n_halves - 1, 0))
        start, end = (
            offsets(words.counts)[item]
            + words.counts[item] * (half + k) // n_halves[item]
            for k in (0, 2)
        )
        return {
            "item_id": batch["item_id"].take(item),
            "words": _slice_ranges(_encode_words(words), start, end),
        }

    items = benchmark.select("item_id", whole_text("text").alias("text"))
    return (
        map_texts(items, split_items, f"{_item_id_ddl(benchmark)}, words array<int>")
        .filter(size("words") >= _MIN_ITEM_WORDS)
        .groupBy(xxhash64("words").alias("segment"), "words")
        .agg(F.min("item_id").alias("item_id"))
    )


def _find_candidate_passages(texts: DataFrame, segments: DataFrame) -> DataFrame:
    """Return passages with their ``words``, candidate ``segments`` and ``start`` offset in the document."""
    spark = texts.sparkSession
    seed_index = SeedIndex.of(segments.select("segment", "words", "needed").toArrow())
    bloom_filter = BloomFilter.of(
        spark.createDataFrame(pa.table({"seed": seed_index.seeds.view(np.int64)}))
    )
    broadcast_index = spark.sparkContext.broadcast(seed_index)

    def extract_passages(batch: pa.RecordBatch) -> dict:
        words = _split_words(batch)
        codes = _encode_words(words)
        doc_offsets = offsets(words.counts)
        positions, seeds = broadcast_index.value.hits(codes, words.owner, bloom_filter)
        doc = words.owner[positions]
        block = (positions - doc_offsets[doc]) // _BLOCK_WORDS
        last_passage = np.maximum((words.counts[doc] - 1) // _BLOCK_WORDS - 1, 0)
        starts = [
            doc_offsets[doc] + _BLOCK_WORDS * np.clip(block - lookback, 0, last_passage)
            for lookback in (0, 1)
        ]
        starts, candidates = broadcast_index.value.candidates(
            np.concatenate(starts), np.tile(seeds, 2)
        )
        group_offsets = run_starts(starts)
        first_word, doc = starts[group_offsets], words.owner[starts[group_offsets]]
        return {
            "doc_id": batch["doc_id"].take(doc),
            "start": first_word - doc_offsets[doc],
            "words": _slice_ranges(
                codes,
                first_word,
                np.minimum(first_word + 2 * _BLOCK_WORDS, doc_offsets[doc + 1]),
            ),
            "segments": to_list_array(
                candidates, np.diff(group_offsets, append=len(starts))
            ),
        }

    passages = map_texts(
        texts,
        extract_passages,
        "doc_id long, start long, words array<int>, segments array<long>",
    )
    return passages.withColumn("passage", xxhash64("words", "segments"))


def _align_pairs(pairs: DataFrame, benchmark: DataFrame) -> DataFrame:
    schema = f"passage long, {_item_id_ddl(benchmark)}, perfect long, points long, first long, last long"
    arrow_schema = get_arrow_schema(schema)

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _PAIRS_PER_BATCH):
                chunk = batch[offset : offset + _PAIRS_PER_BATCH]
                max_points = MATCH * chunk["item_words"].value_lengths().to_numpy()
                columns = (
                    chunk["passage"],
                    chunk["item_id"],
                    max_points,
                    *align(chunk["item_words"], chunk["words"]),
                )
                yield pa.RecordBatch.from_pydict(
                    dict(zip(arrow_schema.names, columns)), arrow_schema
                )

    return pairs.mapInArrow(align_batches, schema)


def _item_id_ddl(benchmark: DataFrame) -> str:
    return f"item_id {dict(benchmark.dtypes)['item_id']}"


def _split_words(batch: pa.RecordBatch) -> Spans:
    return TextBatch.of(batch["text"]).folded().runs(ALPHANUMERIC)


def _encode_words(words: Spans) -> np.ndarray:
    return (words.hashes >> np.uint64(33)).astype(np.int32)


def _slice_ranges(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Return a list array containing ``values[start:end]`` for each range."""
    range_index, offset = ragged_indices(ends - starts)
    return to_list_array(values[starts[range_index] + offset], ends - starts)
