"""Half-open date ranges and the default periods used by the jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month indexes are consecutive, with January of BASE_YEAR as month 1.
BASE_YEAR = 2013


def _month_number(day: date) -> int:
    return (day.year - BASE_YEAR) * 12 + day.month


def _first_day(month_index: int) -> date:
    year_offset, month_offset = divmod(month_index - 1, 12)
    return date(BASE_YEAR + year_offset, month_offset + 1, 1)


@dataclass(frozen=True)
class Period:
    """A date range from `start` (inclusive) to `end` (exclusive)."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start >= self.end:
            raise ValueError(
                f"a period must start before it ends: {self.start}, {self.end}"
            )

    @classmethod
    def between(cls, start: date | str, end: date | str) -> Period:
        """Create a period from two dates or yyyy-MM-dd strings."""
        return cls(date.fromisoformat(str(start)), date.fromisoformat(str(end)))

    @classmethod
    def before(cls, end: date | str) -> Period:
        """Create a period covering all dates before `end`."""
        return cls.between(date.min, end)

    @classmethod
    def month(cls, year: int, month: int) -> Period:
        """Create a period covering one calendar month."""
        return cls.numbered_month(_month_number(date(year, month, 1)))

    @classmethod
    def numbered_month(cls, month_index: int) -> Period:
        """Create a period covering the calendar month with the given index."""
        return cls(_first_day(month_index), _first_day(month_index + 1))

    @property
    def n_days(self) -> int:
        return (self.end - self.start).days

    @property
    def months(self) -> range:
        """The indexes of the months that overlap the period."""
        return range(
            _month_number(self.start), _month_number(self.end - timedelta(days=1)) + 1
        )

    def month_before(self) -> Period:
        return Period.numbered_month(self.months[0] - 1)

    def month_after(self) -> Period:
        return Period.numbered_month(self.months[-1] + 1)

    def contains(self, date_expr: Column) -> Column:
        """Return whether a date or timestamp falls within the period."""
        start, end = (
            F.lit(day.isoformat()).cast("date") for day in (self.start, self.end)
        )
        return (date_expr >= start) & (date_expr < end)

    def touches_month(self, month_index: Column) -> Column:
        """Return whether the month with the given index overlaps the period."""
        return month_index.between(self.months[0], self.months[-1])


Windows = Mapping[str, Period]


def consecutive_windows(names: Sequence[str], bounds: Sequence[date | str]) -> Windows:
    """Build named, non-overlapping periods from consecutive bounds."""
    return {
        name: Period.between(*endpoints)
        for name, endpoints in zip(names, pairwise(bounds), strict=True)
    }


def train_val_windows(
    train_start: date | str, train_end: date | str, val_end: date | str
) -> Windows:
    """Build consecutive training and validation windows."""
    return consecutive_windows(("train", "val"), (train_start, train_end, val_end))


def span(windows: Windows) -> Period:
    """Return the shortest period that covers all the windows."""
    return Period(
        min(period.start for period in windows.values()),
        max(period.end for period in windows.values()),
    )


TRAIN_VAL = train_val_windows("2000-01-01", "2015-10-01", "2015-11-01")
THREE_WAY = consecutive_windows(
    ("train", "validation", "test"),
    ("2000-01-01", "2015-09-01", "2015-10-01", "2015-11-01"),
)

LAST_FULL_MONTH = TRAIN_VAL["val"]
FORECAST_MONTH = LAST_FULL_MONTH.month_after()
# The full history available for training, and the subset in which the shops traded regularly.
HISTORY = Period(TRAIN_VAL["train"].start, LAST_FULL_MONTH.end)
TRADING_HISTORY = Period(date(BASE_YEAR, 1, 1), LAST_FULL_MONTH.end)
