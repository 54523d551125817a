"""Exact arithmetic for monetary amounts and unit quantities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, lit, try_divide
from pyspark.sql.types import DecimalType

PRICE = DecimalType(12, 2)
MONEY = DecimalType(38, 2)


def total(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def sum_money(amount: Column | str) -> Column:
    """Sum the amounts with ``total`` and cast the result to ``MONEY``."""
    return total(amount).cast(MONEY)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null for a zero denominator.

    Dividing high-precision decimals directly would round the quotient to six decimal places.
    """
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def clamp_non_negative(value: Column | str) -> Column:
    """Replace negative and null values with 0."""
    return greatest(value, lit(0))
