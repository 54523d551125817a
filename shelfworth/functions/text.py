"""Strict parsers for manually entered text. Malformed input returns null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    nullif,
    regexp_extract_all,
    split,
    substring,
    trim,
    when,
)

from shelfworth.functions.amounts import PRICE

# Matches one field and its leading pipe. After a quote, pipes are literal until the closing quote or end of line.
# The quantifiers are possessive to avoid backtracking on long lines.
_FIELD_PATTERN = r'\|((?:[^|"]++|"[^"]*+"?)*+)'


def read_integer(text: Column) -> Column:
    """Parse a 32-bit integer from ASCII digits, allowing a sign and surrounding whitespace."""
    return when(text.rlike(r"\A\s*[+-]?[0-9]+\s*\z"), text.try_cast("int"))


def read_day(text: Column) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format."""
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def read_price(text: Column) -> Column:
    """Parse an unsigned amount with up to ten integer digits and two decimal places."""
    return when(text.rlike(r"\A[0-9]{1,10}(\.[0-9]{1,2})?\z"), text.try_cast(PRICE))


def has_text(text: Column | str) -> Column:
    """Check whether the text contains a non-space character. Returns false for null."""
    return coalesce(trim(text) != "", lit(False))


def split_fields(line: Column) -> Column:
    """Split a line into raw fields on each ``|`` outside double quotes."""
    quote_aware_fields = regexp_extract_all(
        concat(lit("|"), line), lit(_FIELD_PATTERN), 1
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, r"\|"))


def field_value(field: Column) -> Column:
    """Strip a raw field's enclosing quotes, then trim spaces. Returns null if the result is empty."""
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    unquoted = when(is_quoted, substring(field, 2, length(field) - 2)).otherwise(field)
    return nullif(trim(unquoted), lit(""))
