"""Tests for the strict text parsers. The malformed values are synthetic."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from shelfworth.functions.text import (
    field_value,
    read_day,
    read_integer,
    read_price,
    split_fields,
)

CASES = {
    read_integer: {"-1": -1, " +01\t": 1, "2147483647": 2**31 - 1}
    | dict.fromkeys(["2147483648", "1.0", "1e0", "−1", "١", "- 1", "", None]),
    read_day: {"2024-02-29": date(2024, 2, 29)}
    | dict.fromkeys(
        [
            "2023-02-29",
            "2024-2-9",
            "2024-02-09 ",
            "2024-02-09\n",
            "2024-02-09T10",
            "0000-01-01",
            None,
        ]
    ),
    read_price: {
        "7": 7,
        "007.5": Decimal("7.5"),
        "9999999999.99": Decimal("9999999999.99"),
    }
    | dict.fromkeys(["10000000000", "1.234", "1.", ".5", "1,5", "-1", "1e2", None]),
    split_fields: {
        "a||b|": ["a", "", "b", ""],
        '"a|b"|c': ['"a|b"', "c"],
        'a|"b|c': ["a", '"b|c'],
        "": [""],
    },
    field_value: {
        '" a "': "a",
        ' "a" ': '"a"',
        '"': '"',
        '""': None,
        "  ": None,
        "\ta": "\ta",
    },
}


@pytest.mark.parametrize("reader", CASES, ids=lambda reader: reader.__name__)
def test_reader_returns_expected_values(spark, reader):
    df = spark.createDataFrame([(text,) for text in CASES[reader]], "text string")
    assert dict(df.select("text", reader(col("text"))).collect()) == CASES[reader]


def test_split_fields_preserves_very_long_quoted_field(spark):
    quoted_field = '"' + "word| " * 200_000 + '"'
    df = spark.createDataFrame([(f"a|{quoted_field}|b",)], "text string")
    assert df.select(split_fields(col("text"))).first()[0] == ["a", quoted_field, "b"]
