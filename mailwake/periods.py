"""Half-open date windows, with parsing and validation for load and export ranges."""

import re
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr

DEFAULT_LOAD_LENGTH = timedelta(weeks=1)

DateLike = date | str


@dataclass(frozen=True, order=True)
class DateWindow:
    """The half-open interval ``[start, end)``, with each bound at midnight at the start of its day."""

    start: date
    end: date

    def __str__(self) -> str:
        return f"[{self.start}, {self.end})"

    @classmethod
    def of(cls, start: DateLike, end: DateLike) -> "DateWindow":
        return cls(parse_day(start), parse_day(end))

    @classmethod
    def of_day(cls, day: date) -> "DateWindow":
        return cls(day, day + timedelta(days=1))

    @property
    def length(self) -> int:
        """The number of days in the window."""
        return (self.end - self.start).days

    def days(self) -> list[date]:
        return [self.start + timedelta(days=offset) for offset in range(self.length)]

    def month_slices(self) -> list["DateWindow"]:
        """Split the window at month boundaries into non-empty slices."""
        slices = []
        start = self.start
        while start < self.end:
            slices.append(DateWindow(start, min(next_month_start(start), self.end)))
            start = slices[-1].end
        return slices

    def holds(self, column: str) -> Column:
        """Test whether a timestamp or date column is in the window, in a form that supports predicate pushdown."""
        return expr(f"{column} >= '{self.start}' AND {column} < '{self.end}'")


def parse_day(value: DateLike) -> date:
    """Parse ``YYYY-MM-DD``, or ``YYYY-MM`` as the first day of that month."""
    text = str(value)
    if match := re.fullmatch(r"([0-9]{4})-([0-9]{2})(?:-([0-9]{2}))?", text):
        try:
            return date(*map(int, match.groups(default="1")))
        except ValueError as error:
            raise ValueError(f"{text!r} is not a day of the calendar") from error
    raise ValueError(f"{text!r} is not of the form YYYY-MM[-DD]")


def next_month_start(day: date) -> date:
    """Return the first day of the month following ``day``."""
    return date(day.year + day.month // 12, day.month % 12 + 1, 1)


def load_window(
    start: DateLike, end: DateLike | None = None, today: date = date.max
) -> DateWindow:
    """Build a load window, one week long by default. It must be non-empty and contain only days before ``today``."""
    start_date = parse_day(start)
    window = DateWindow(
        start_date, start_date + DEFAULT_LOAD_LENGTH if end is None else parse_day(end)
    )
    if window.start >= window.end:
        raise ValueError(f"the window {window} must start before it ends")
    if window.end > today:
        raise ValueError(f"the window {window} ends after today, {today}")
    return window


def export_window(start: DateLike, end: DateLike | None = None) -> DateWindow:
    """Build an export window, covering the rest of the month by default. It may be empty."""
    start_date = parse_day(start)
    window = DateWindow(
        start_date, next_month_start(start_date) if end is None else parse_day(end)
    )
    if window.end < window.start:
        raise ValueError(f"the window {window} ends before it starts")
    return window
