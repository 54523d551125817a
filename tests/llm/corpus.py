"""Helpers for building and inspecting small test corpora. All generated text is synthetic."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfworth.statements import load_statement

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "boilerplate chosen count counts digest features host kept_lines is_listed label n_lines own_quality"
    " packed_ids page part piece quality recurring row salt score size start"
).split()


def prose(seed: int, num_words: int) -> str:
    """Generate text from random pseudo-words. Texts with different seeds share no word sequence."""
    rng = Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiou"
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def edited(text: str, positions: Iterable[int], tag: object = "") -> str:
    """Replace the word at each of the given positions with a new token."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"edit{tag}x{position}"
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from tuples of ``doc_id``, ``text`` and, optionally, ``lang`` and ``source``."""
    records = (
        {"lang": "en", "source": "site", **dict(zip(DOCUMENT_SCHEMA.names, row))}
        for row in rows
    )
    records_with_length = [
        {**row, "n_chars": None if row["text"] is None else len(row["text"])}
        for row in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records_with_length, DOCUMENT_SCHEMA)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("own") for name in CONFLICTING_COLUMN_NAMES})


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def collect_statement_rows(name: str, data_dir: str) -> Counter:
    """Run the named SQL statement on the documents in ``data_dir`` and return its rows as a multiset."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        return Counter(connection.execute(load_statement(name)).fetchall())


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
