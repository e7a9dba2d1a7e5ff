"""Calendar arithmetic that is independent of the session time zone.

A month is represented by its *index*, `year * 12 + month - 1`, so differences and ranges use
integer arithmetic. The helpers take a column name or a SQL expression.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from tallygrid.errors import ReportError


def month_index(date_expr: str) -> Column:
    """Return the month index of a date or timestamp."""
    return expr(f"year({date_expr}) * 12 + month({date_expr}) - 1")


def month_start(index: str) -> Column:
    """Return the first day of the month with the given index."""
    return expr(f"add_months(DATE '0000-01-01', {index})")


def year_of(index: str) -> Column:
    """Return the calendar year of a month index."""
    return expr(f"int(({index}) div 12)")


def date_to_month_index(day: date) -> int:
    """Return the month index of a Python date."""
    return day.year * 12 + day.month - 1


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal. `lit` would apply the session time zone."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def ascending(first: str | int, last: str | int) -> Column:
    """Return the integers from `first` to `last` inclusive, or an empty array if `first > last`.

    `sequence` alone would count downwards in that case.
    """
    return expr(f"IF({first} <= {last}, sequence({first}, {last}), array())")


@dataclass(frozen=True)
class MonthSpan:
    """An inclusive range of month indices. An empty span is falsy."""

    first: int
    last: int

    def __len__(self) -> int:
        return max(self.last - self.first + 1, 0)

    @property
    def years(self) -> range:
        """The calendar years that overlap the span."""
        return range(self.first // 12, self.last // 12 + 1) if self else range(0)

    def month_array(self) -> Column:
        return ascending(self.first, self.last)

    def year_array(self) -> Column:
        return ascending(self.years.start, self.years.stop - 1)

    def within(self, year: int) -> MonthSpan:
        """Return the span clipped to the given calendar year."""
        return (
            MonthSpan(max(self.first, year * 12), min(self.last, year * 12 + 11))
            or EMPTY_MONTH_SPAN
        )

    def covering(self, other: MonthSpan) -> MonthSpan:
        """Return the smallest span containing both this span and `other`."""
        if self and other:
            return MonthSpan(min(self.first, other.first), max(self.last, other.last))
        return self or other


EMPTY_MONTH_SPAN = MonthSpan(0, -1)


@dataclass(frozen=True)
class DateRange:
    """A range of full days from `start` to `end`, inclusive."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ReportError("RANGE_INVERTED")
        if self.end == date.max:
            raise ReportError("RANGE_END_TOO_LATE")

    @classmethod
    def requested(
        cls, start: date | str | None, end: date | str | None
    ) -> DateRange | None:
        """Parse and validate request dates. Return None (full history) if both are omitted."""
        if start is None and end is None:
            return None
        if start is None:
            raise ReportError("RANGE_START_MISSING")
        if end is None:
            raise ReportError("RANGE_END_MISSING")
        return cls(_as_date(start), _as_date(end))

    @property
    def span(self) -> MonthSpan:
        """The months that overlap the range."""
        return MonthSpan(date_to_month_index(self.start), date_to_month_index(self.end))

    @property
    def whole_months(self) -> DateRange | None:
        """The range trimmed to complete months, or None if it contains none."""
        start_month = date_to_month_index(self.start) + (self.start.day > 1)
        stop_month = date_to_month_index(self.end + timedelta(1))
        if start_month >= stop_month:
            return None
        return DateRange(_first_day(start_month), _first_day(stop_month) - timedelta(1))

    def holds(self, column: str) -> Column:
        """Return a half-open range filter on the raw column, allowing Parquet predicate pushdown."""
        timestamp = col(column)
        return (timestamp >= timestamp_ntz_literal(self.start)) & (
            timestamp < timestamp_ntz_literal(self.end + timedelta(1))
        )


def _first_day(index: int) -> date:
    year, month_offset = divmod(index, 12)
    return date(year, month_offset + 1, 1)


def _as_date(value: date | str) -> date:
    if isinstance(value, str):
        return date.fromisoformat(value)
    return value.date() if isinstance(value, datetime) else value
