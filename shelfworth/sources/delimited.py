"""Read and write pipe-delimited UTF-8 files with a header row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Preserve whitespace, escape embedded quotes by doubling them, and treat backslashes as literal characters.
_CSV_OPTIONS = {
    "sep": "|",
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_delimited(df: DataFrame, folder: str, rows_per_file: int = 1_000_000) -> None:
    """Write ``df`` to a new folder. Nulls and empty strings are both written as empty fields.

    Multiline files are not splittable and are each read by a single task, so ``rows_per_file`` caps their size.
    """
    df.write.options(
        **_CSV_OPTIONS, lineSep="\n", emptyValue="", maxRecordsPerFile=rows_per_file
    ).csv(folder)


def read_delimited(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read files written by ``write_delimited`` using an explicit schema.

    The read fails if a header does not match the schema or a row is malformed.
    """
    # An explicit line separator prevents the reader from normalizing carriage returns inside values.
    strict_options = {
        "lineSep": "\n",
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    return spark.read.schema(schema).options(**_CSV_OPTIONS, **strict_options).csv(path)


def scan_delimited(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read an extract with an unknown schema, taking column names from the header and inferring types from all rows.

    Set ``multiline`` if quoted values may contain line breaks; files are then not split across tasks.
    """
    multiline_options = {"multiLine": True, "lineSep": "\n"} if multiline else {}
    return spark.read.options(
        **_CSV_OPTIONS, **multiline_options, inferSchema=True, enforceSchema=False
    ).csv(path)
