"""Calendar periods and date expressions."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    last_day,
    lit,
    make_date,
    pmod,
    sequence,
    when,
)


def start_of_day(day: date) -> Column:
    """Return the start of ``day`` as a ``timestamp_ntz`` literal."""
    return lit(day).cast("timestamp_ntz")


def explode_date_range(start: Column, end: Column) -> Column:
    """Generate one row per day from ``start`` to ``end`` inclusive, or none if ``end < start``."""
    return explode(when(start <= end, sequence(start, end)))


def month_index(day: Column | str) -> Column:
    """Return the number of months since January of year 0, so consecutive months differ by one."""
    return F.year(day) * 12 + F.month(day) - 1


def month_end(month: Column) -> Column:
    """Return the last day of the month with the given ``month_index``."""
    return last_day(make_date(floor(month / 12), pmod(month, lit(12)) + 1, lit(1)))


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self):
        if self.last < self.first:
            raise ValueError(
                f"the period ends on {self.last}, before it starts on {self.first}"
            )

    @classmethod
    def year(cls, year: int) -> "Period":
        return cls(date(year, 1, 1), date(year, 12, 31))

    @classmethod
    def month(cls, year: int, month: int) -> "Period":
        next_month_start = date(year + month // 12, month % 12 + 1, 1)
        return cls(date(year, month, 1), next_month_start - timedelta(days=1))

    def holds(self, timestamp_col: str) -> Column:
        """Check whether a timestamp is in the period, using a range predicate on the raw column."""
        column = col(timestamp_col)
        return (column >= start_of_day(self.first)) & (
            column < start_of_day(self.last + timedelta(days=1))
        )
