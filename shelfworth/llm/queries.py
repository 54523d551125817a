"""Queries that run each operator with its production settings on the corpus tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    count,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from shelfworth.llm.decontamination import find_leaks
from shelfworth.llm.html_extraction import extract_main_text
from shelfworth.llm.licenses import scan_licenses
from shelfworth.llm.line_dedup import remove_boilerplate_lines
from shelfworth.llm.near_duplicates import group_near_duplicates
from shelfworth.llm.packing import split_into_chunks, pack_chunks, pack_sequences
from shelfworth.llm.pii import detect_pii
from shelfworth.llm.quality import calibrate, apply_quality_rules, measure_quality
from shelfworth.llm.token_counts import count_tokens
from shelfworth.llm.tokenizing import Vocabulary
from shelfworth.llm.toxicity import train_toxicity
from shelfworth.sources.scratch import materialize, new_scratch_path

COUNTING_VOCABULARY = "piece_bpe_32k.model"
CONTEXT_LIMIT = 4096
PACKING_VOCABULARY = "byte_bpe_50k.json"
WINDOW = 2048
END_ID = 1
PAD_ID = 0
HELD_OUT_ONE_IN = 5
BASE_KINDS = ("email", "ip", "card", "phone")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark`` or ``pages``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability. Labels in the 20% ``held_out`` split are reserved for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % HELD_OUT_ONE_IN == 0
    scores = train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    ).score(docs)
    predicted = (col("score") >= 0.5).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def token_counts(
    spark: SparkSession, data_dir: str, cache_folder: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag those over the context limit. Uses a fresh cache by default."""
    docs = read_table(spark, data_dir, "documents")
    counts = count_tokens(
        docs,
        Vocabulary.read(COUNTING_VOCABULARY),
        cache_folder or new_scratch_path(spark),
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_LIMIT).alias("over_limit"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items, and best match with its span."""
    docs = read_table(spark, data_dir, "documents")
    best_match = F.max(struct("score", "item_id", "first_word", "last_word")).alias(
        "closest"
    )
    leaks = find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return (
        docs.select("doc_id")
        .join(
            leaks.groupBy("doc_id").agg(count("*").alias("n_items"), best_match),
            "doc_id",
            "left",
        )
        .select(
            "doc_id",
            col("closest").isNotNull().alias("contaminated"),
            "n_items",
            "closest.*",
        )
        .fillna(0, ["n_items", "score"])
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document chunk."""
    return packing_manifest(read_table(spark, data_dir, "documents"))


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Return the packed chunks of ``docs``, with their token ids replaced by a checksum."""
    checksum = crc32("ids").alias("ids_crc32")
    return pack_chunks(
        _chunk_documents(docs).select(
            "doc_id", "start", "length", checksum, "doc_tokens"
        ),
        window=WINDOW,
    )


def training_sequences(docs: DataFrame) -> DataFrame:
    """Build the padded token id sequences described by ``packing_manifest``."""
    return pack_sequences(_chunk_documents(docs), window=WINDOW, pad_id=PAD_ID)


def _chunk_documents(docs: DataFrame) -> DataFrame:
    return split_into_chunks(
        docs, Vocabulary.read(PACKING_VOCABULARY), window=WINDOW, end_id=END_ID
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses. The three base phrases are reported even when suppressed by a fuller notice."""
    base_matches = F.filter(
        "licenses.detections", lambda match: match.evidence == "phrase"
    )
    reported = F.filter(
        "licenses.detections",
        lambda match: (match.evidence == "phrase") | ~match.suppressed,
    )

    def format_labels(detections: Column) -> Column:
        return array_join(sort_array(array_distinct(detections.label)), ",")

    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "licenses.n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches.first_word).alias("first_word"),
        array_max(base_matches.first_word).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(reported).alias("labels"),
        coalesce(array_max(reported.score), lit(0.0)).alias("score"),
    )


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main content, removing site template boilerplate."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "n_template_blocks")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts and whether it passes the quality rules calibrated for its language."""
    measured = materialize(
        measure_quality(read_table(spark, data_dir, "documents")).select(
            "doc_id", "quality"
        )
    )
    evaluated = apply_quality_rules(
        measured, calibrate(measured, read_table(spark, data_dir, "labels"))
    )
    counts = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluated.select(
        "doc_id",
        *(
            f"quality.{name}"
            for name in (*counts, "base_failed", "kept", "rejected_by")
        ),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines from each document."""
    return remove_boilerplate_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and near-duplicate group, using a Jaccard threshold of 0.8."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's PII: counts and a digest for the four base kinds, plus the spans of all kinds."""
    spans = col("personal_data")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span.kind.isin(*kinds))

    def format_spans(span_array: Column) -> Column:
        return array_join(
            transform(
                span_array, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return detect_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_spans(filter_by_kind(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )
