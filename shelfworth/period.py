"""Inclusive date ranges."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, explode, lit, sequence


def parse_day(day: str | date) -> date:
    """Parse a strict ``yyyy-MM-dd`` string or pass a date through; raise ``ValueError`` for anything else."""
    if isinstance(day, date) and not isinstance(day, datetime):
        return day
    if not isinstance(day, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", day):
        raise ValueError(f"{day!r} is not a day written yyyy-MM-dd")
    try:
        return date.fromisoformat(day)
    except ValueError as error:
        raise ValueError(f"{day!r} is not a real day") from error


@dataclass(frozen=True)
class Period:
    """A date range from ``first`` to ``last``, inclusive."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"the first day {self.first} is after the last day {self.last}"
            )

    def __str__(self) -> str:
        return f"{self.first} to {self.last}"

    @classmethod
    def parse(cls, first: str | date, last: str | date) -> Period:
        """Create a period from two dates or ``yyyy-MM-dd`` strings."""
        return cls(parse_day(first), parse_day(last))

    @classmethod
    def ending(cls, last: date, days: int) -> Period:
        """Create a period of ``days`` days ending on ``last``."""
        return cls(last - timedelta(days - 1), last)

    @property
    def days(self) -> int:
        """The number of days in the period."""
        return (self.last - self.first).days + 1

    @property
    def eve(self) -> date:
        """The day before the period, whose closing balance is the period's opening balance."""
        return self.first - timedelta(1)

    def shifted(self, days: int) -> Period:
        """Return a period of the same length, shifted forward by ``days`` days."""
        return Period(self.first + timedelta(days), self.last + timedelta(days))

    def covers(self, date_col: str) -> Column:
        """Return a predicate for dates within the period that Spark can push down to the scan."""
        return col(date_col).between(lit(self.first), lit(self.last))

    def each_day(self) -> Column:
        """Return an expression that explodes a row into one row per day of the period."""
        return explode(sequence(lit(self.first), lit(self.last)))
