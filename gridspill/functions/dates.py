"""Inclusive date ranges."""

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    date_from_unix_date,
    lit,
    sequence,
    transform,
    unix_date,
)


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``start`` to ``end``. An omitted bound is open-ended; a reversed range is empty."""

    start: date | None = None
    end: date | None = None

    @classmethod
    def between(cls, start: date | str, end: date | str) -> "DateRange":
        """Build a range from dates, datetimes or ISO strings. Datetimes are truncated without time zone conversion."""
        return cls(
            *(datetime.fromisoformat(str(bound)).date() for bound in (start, end))
        )

    @classmethod
    def trailing(cls, today: date, days: int) -> "DateRange":
        """Return yesterday and the preceding ``days`` days. Today is excluded because its reports are incomplete."""
        yesterday = today - timedelta(days=1)
        return cls(yesterday - timedelta(days=days), yesterday)

    def contains(self, day: Column) -> Column:
        """Return whether the date is in the range. Supports predicate pushdown on stored columns."""
        return self.overlaps(day, day)

    def overlaps(self, other_start: Column, other_end: Column) -> Column:
        """Return whether ``other_start`` is on or before the range's end and ``other_end`` is on or after its start."""
        after_start = lit(True) if self.start is None else other_end >= lit(self.start)
        before_end = lit(True) if self.end is None else other_start <= lit(self.end)
        return after_start & before_end

    def dates(self) -> Column:
        """Return an array of all dates in the range. Both bounds must be set."""
        if self.start is None or self.end is None:
            raise ValueError(f"cannot list the dates of an open range: {self}")
        if self.start > self.end:
            return array().cast("array<date>")
        start_day = unix_date(lit(self.start))
        end_day = unix_date(lit(self.end))
        return transform(
            sequence(start_day, end_day),
            lambda epoch_day: date_from_unix_date(epoch_day),
        )

    def __str__(self) -> str:
        return f"{self.start or 'the beginning'} to {self.end or 'the end'}"


ALL_DATES = DateRange()
