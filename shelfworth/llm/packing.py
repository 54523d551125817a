"""Pack documents into fixed-length training sequences with little padding and few splits.

``split_into_chunks`` tokenizes and chunks the documents, ``pack_chunks`` assigns the chunks to sequences, and
``assemble_sequences`` concatenates their token ids. ``pack_sequences`` combines the last two steps while minimizing
shuffles of the token ids. A document is split only if it exceeds the context window.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    when,
)

from shelfworth.llm.frames import select_id_and_text, map_texts
from shelfworth.llm.packing_plan import Pattern, plan_packing
from shelfworth.llm.texts import ragged_indices
from shelfworth.llm.tokenizing import Encoder, Vocabulary
from shelfworth.operators.running import with_running_total
from shelfworth.sources.scratch import materialize, working_folder

# Each distinct word is encoded once per batch. Larger batches save little time and use about 20x their size in memory.
_ENCODE_BATCH_SIZE = 1 << 20


def split_into_chunks(
    docs: DataFrame, vocabulary: Vocabulary, *, window: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split into chunks of ``window`` tokens (the last may be shorter).

    Each chunk has ``doc_id``, ``start``, ``length``, its document's token count ``doc_tokens``, and its ``ids`` as
    little-endian 32-bit integers. Null or empty text yields only the end id. Every row is treated as a document,
    including duplicate rows and rows with a null or non-unique id. Other columns are ignored.
    """
    encoder = Encoder(vocabulary)

    def chunk_batch(batch: pa.RecordBatch) -> dict:
        ids, doc_offsets = encoder.encode(batch["text"])
        ids = np.insert(ids, doc_offsets[1:], end_id).astype("<u4", copy=False)
        doc_tokens = np.diff(doc_offsets) + 1
        doc_idx, chunk_idx = ragged_indices(-(-doc_tokens // window))
        lengths = np.minimum(doc_tokens[doc_idx] - chunk_idx * window, window)
        byte_offsets = pa.py_buffer(
            (np.append(0, np.cumsum(lengths)) * ids.itemsize).astype(np.int32)
        )
        return {
            "doc_id": batch["doc_id"].take(doc_idx),
            "start": chunk_idx * window,
            "length": lengths,
            "doc_tokens": doc_tokens[doc_idx],
            "ids": pa.Array.from_buffers(
                pa.binary(), len(doc_idx), [None, byte_offsets, pa.py_buffer(ids)]
            ),
        }

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_texts(select_id_and_text(docs), chunk_batch, schema, _ENCODE_BATCH_SIZE)


def pack_chunks(
    chunks: DataFrame, *, window: int, unit: int = 8, depth: int = 3
) -> DataFrame:
    """Add each chunk's ``sequence_id``, numbered consecutively from 0, and its ``offset`` in that sequence.

    Lengths are rounded up to a multiple of ``unit`` and aggregated into a histogram, the only data collected to the
    driver. ``plan_packing`` turns the histogram into patterns of up to ``depth`` chunks. Chunks of each size are
    ranked in slices to tolerate skew, then joined to the slot for their rank. Ties in size are broken by ``doc_id``
    and ``start``, so the result doesn't depend on how the input is partitioned.

    Other columns pass through, except that existing ``sequence_id`` and ``offset`` columns are replaced. Empty input
    yields no sequences.
    """
    if window % unit:
        raise ValueError(f"the unit, {unit}, must divide the window, {window}")
    spark = chunks.sparkSession
    unassigned = chunks.drop("sequence_id", "offset")
    with working_folder(spark) as folder:
        sized = unassigned.select(
            struct("*").alias("piece"), ceil(col("length") / unit).alias("size")
        )
        sized = materialize(sized, folder)
        histogram = np.zeros(window // unit + 1, np.int64)
        valid_size = when(col("size").between(1, window // unit), col("size"))
        for size, count in sized.groupBy(valid_size).count().collect():
            if size is None:
                raise ValueError(
                    f"{count} pieces don't have a length from 1 to {window}"
                )
            histogram[size] = count
        ranked = with_running_total(
            sized, ["size"], ["piece.doc_id", "piece.start", "piece.length"], "size"
        )

    slots = broadcast(_build_slots(spark, plan_packing(histogram, depth)))
    sequence_id = col("first_sequence") + expr("(place - first_place) DIV per_sequence")
    assigned = ranked.join(slots, "size").filter(
        col("place").between(col("first_place"), col("last_place"))
    )
    sequence_window_spec = Window.partitionBy("sequence_id").orderBy(
        desc("size"), "place"
    )
    offset = F.sum("piece.length").over(sequence_window_spec) - col("piece.length")
    return assigned.withColumn("sequence_id", sequence_id).select(
        "piece.*", "sequence_id", offset.alias("offset")
    )


def assemble_sequences(
    packed_chunks: DataFrame, *, window: int, pad_id: int
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` concatenated and padded to ``window`` tokens.

    ``lengths`` holds the chunk lengths for attention masks. ``doc_ids`` and ``starts`` record each chunk's source.
    """
    sorted_chunks = sort_array(
        collect_list(struct("offset", "length", "doc_id", "start", "ids"))
    ).alias("pieces")
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_ids = rpad(concatenated_ids, 4 * window, lit(pad_id.to_bytes(4, "little")))
    sequences = packed_chunks.groupBy("sequence_id").agg(sorted_chunks)
    metadata_cols = (
        col("pieces")[name].alias(f"{name}s") for name in ("length", "doc_id", "start")
    )
    return sequences.select("sequence_id", padded_ids.alias("ids"), *metadata_cols)


def pack_sequences(
    chunks: DataFrame, *, window: int, pad_id: int, **packing_options: int
) -> DataFrame:
    """Pack ``chunks`` into padded sequences using ``pack_chunks`` and ``assemble_sequences``.

    Token ids are materialized once and joined back after ranking and assignment, so those steps shuffle only a few
    numbers per chunk. Duplicate chunks are all packed, other columns are ignored, and empty input yields no sequences.
    """
    chunk_id = monotonically_increasing_id().alias("piece_id")
    staged = materialize(chunks.select(chunk_id, "doc_id", "start", "length", "ids"))
    packed = pack_chunks(staged.drop("ids"), window=window, **packing_options)
    return assemble_sequences(
        packed.join(staged.select("piece_id", "ids"), "piece_id"),
        window=window,
        pad_id=pad_id,
    )


def _build_slots(spark: SparkSession, plan: Counter[Pattern]) -> DataFrame:
    """Build a lookup table with the range of chunk ranks and the first sequence id for each size in each pattern.

    A plan has only a few patterns per size, so the table's size is bounded by the context window alone.
    """
    rows = []
    assigned_counts = Counter()
    next_sequence_id = 0
    for pattern, repeats in sorted(plan.items(), reverse=True):
        for size, n in Counter(pattern).items():
            rows.append(
                (
                    size,
                    assigned_counts[size] + 1,
                    assigned_counts[size] + n * repeats,
                    next_sequence_id,
                    n,
                )
            )
            assigned_counts[size] += n * repeats
        next_sequence_id += repeats
    names = ["size", "first_place", "last_place", "first_sequence", "per_sequence"]
    return spark.createDataFrame(
        pa.table([*np.array(rows, np.int64).reshape(-1, len(names)).T], names)
    )
