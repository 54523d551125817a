"""Token counting with a cache keyed by text digest, to avoid re-tokenizing the same text.

The cache is an append-only Parquet table of ``(digest, n_tokens)``, partitioned by tokenizer version.
Concurrent jobs may append the same digest, always with the same count, so entries are deduplicated on lookup.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    sha2,
    unhex,
    xxhash64,
)

from shelfworth.llm.frames import BROADCAST_VALUES, filter_by_ids, map_texts, whole_text
from shelfworth.llm.tokenizing import Encoder, Vocabulary
from shelfworth.sources.scratch import make_folder, materialize, working_folder

_CACHE_ENTRY_SCHEMA = "digest binary, n_tokens long"


class TokenCountCache:
    """Cached token counts for one tokenizer version. The directory must be accessible to all executors."""

    def __init__(
        self, spark: SparkSession, folder: str, vocabulary: Vocabulary
    ) -> None:
        self._spark = spark
        self._folder = f"{folder.rstrip('/')}/tokenizer={vocabulary.version}"
        make_folder(spark, self._folder)

    def read(self) -> DataFrame:
        return (
            self._spark.read.schema(_CACHE_ENTRY_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(self._folder)
        )

    def counts_for(self, digests_df: DataFrame) -> DataFrame:
        """Return one entry per cached digest in the materialized ``digests_df``. May include other digests too.

        If ``digests_df`` is small enough to broadcast and has fewer rows than the cache, a broadcast semi join on
        digest hashes prefilters the cache. This avoids shuffling the whole corpus's counts on incremental runs.
        """
        entries = self.read()
        join_key = xxhash64("digest")
        if digests_df.count() < min(entries.count(), BROADCAST_VALUES):
            entries = entries.join(
                broadcast(digests_df.select(join_key.alias("key"))),
                join_key == col("key"),
                "left_semi",
            )
        return entries.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))

    def append(self, entries: DataFrame) -> DataFrame:
        """Write ``entries`` and read them back. Each append uses its own directory to allow concurrent writes."""
        batch_path = f"{self._folder}/batch={uuid.uuid4().hex}"
        entries.write.parquet(batch_path)
        return self._spark.read.schema(_CACHE_ENTRY_SCHEMA).parquet(batch_path)


def count_tokens(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    cache_folder: str,
    *,
    normalise: Callable[[Column], Column] = whole_text,
) -> DataFrame:
    """Return each row's ``doc_id``, the ``n_bytes`` and ``n_tokens`` of its normalised text, and a ``cached`` flag.

    Tokens are counted on the output of ``normalise``, and the SHA-256 of that output is the cache key. The default
    only replaces nulls with empty strings and repairs invalid UTF-8, since any other change can alter a count.
    If the corpus is cleaned before training (e.g. carriage returns are removed), pass that step for more cache hits.

    One text per uncached digest is tokenized, without truncation or special tokens, and the new counts are appended
    to the cache. Only digests and ids are shuffled to find cache misses; if there are none, no tokenizer is loaded.

    Each input row produces one output row, including duplicate rows and rows with null or duplicate ids. Empty
    text has zero tokens, an empty DataFrame adds nothing to the cache, and extra columns are ignored.
    """
    cache = TokenCountCache(docs_df.sparkSession, cache_folder, vocabulary)
    texts_df = docs_df.select(
        "doc_id", coalesce(normalise(col("text")), lit("")).alias("text")
    )
    digest_col = unhex(sha2("text", 256)).alias("digest")
    doc_digests_df = materialize(
        texts_df.select(
            "doc_id", octet_length("text").cast("long").alias("n_bytes"), digest_col
        )
    )

    with working_folder(docs_df.sparkSession) as folder:
        distinct_digests_df = doc_digests_df.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id")
        )
        lookup_df = materialize(
            distinct_digests_df.join(
                cache.counts_for(doc_digests_df), "digest", "left"
            ),
            folder,
        )
        counts_df = lookup_df.filter("n_tokens IS NOT NULL").select(
            "digest", "n_tokens", lit(True).alias("cached")
        )
        misses_df = lookup_df.filter("n_tokens IS NULL").select("doc_id", "digest")
        if not misses_df.isEmpty():
            uncached_df = _select_uncached_texts(
                texts_df.withColumn("digest", digest_col),
                doc_digests_df,
                misses_df,
                folder,
            )
            counts_df = counts_df.union(
                cache.append(_encode(uncached_df, vocabulary)).withColumn(
                    "cached", lit(False)
                )
            )
        counts_df = materialize(counts_df)
    return doc_digests_df.join(counts_df, "digest").select(
        "doc_id", "n_bytes", "n_tokens", "cached"
    )


def _select_uncached_texts(
    texts_df: DataFrame, doc_digests_df: DataFrame, misses_df: DataFrame, folder: str
) -> DataFrame:
    """Return one text per uncached digest, filtering by the ids to include or to exclude, whichever are fewer."""
    excluded_ids_df = materialize(
        doc_digests_df.select("doc_id").subtract(misses_df.select("doc_id")), folder
    )
    ids_df, keep = (
        (misses_df, True)
        if misses_df.count() < excluded_ids_df.count()
        else (excluded_ids_df, False)
    )
    selected_df = filter_by_ids(texts_df, ids_df, keep=keep).select("digest", "text")
    if doc_digests_df.count() == doc_digests_df.select("doc_id").distinct().count():
        return selected_df
    # A non-unique doc_id can match extra rows, so drop duplicate and already cached texts.
    return selected_df.dropDuplicates(["digest"]).join(misses_df, "digest", "left_semi")


def _encode(texts_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    encoder = Encoder(vocabulary)

    def count_batch_tokens(batch: pa.RecordBatch) -> dict:
        _, offsets = encoder.encode(batch["text"])
        return {"digest": batch["digest"], "n_tokens": np.diff(offsets)}

    return map_texts(texts_df, count_batch_tokens, _CACHE_ENTRY_SCHEMA)
