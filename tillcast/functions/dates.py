"""Strict date parsing and month arithmetic. All results are independent of the session time zone."""

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.functions.columns import ColumnOrName, as_column
from tillcast.periods import BASE_YEAR, Period, Windows

ISO = "yyyy-MM-dd"
DAY_FIRST = "dd.MM.yyyy"
MONTH_FIRST = "MM.dd.yyyy"
SALE_DAY_FORMATS = (ISO, DAY_FIRST)
# Format precedence for a parser that treats ambiguous dates as month-first.
MONTH_FIRST_FORMATS = (ISO, MONTH_FIRST, DAY_FIRST)

_FIELD_PATTERNS = {"yyyy": "(?!0000)[0-9]{4}", "MM": "[0-9]{2}", "dd": "[0-9]{2}"}
_TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
_MAX_PREFILTER_MONTHS = 12


def _format_to_regex(date_format: str) -> str:
    return re.sub(
        "yyyy|MM|dd", lambda match: _FIELD_PATTERNS[match[0]], re.escape(date_format)
    )


def _try_parse_date(text: Column, date_format: str) -> Column:
    if any(date_format.count(field) != 1 for field in _FIELD_PATTERNS):
        raise ValueError(
            f"a day format must hold yyyy, MM and dd once each: {date_format!r}"
        )
    year, month, day = (
        F.substring(text, date_format.index(field) + 1, len(field))
        for field in _FIELD_PATTERNS
    )
    matches_format = F.octet_length(text) == len(date_format.encode())
    for token in re.finditer("yyyy|MM|dd|(?P<separator>.)", date_format, re.DOTALL):
        if token["separator"]:
            matches_format &= F.substring(text, token.end(), 1) == token["separator"]
    # At these field widths the cast accepts only digits, except for a trailing space or T in the day.
    matches_format &= F.substring(day, 2, 1).between("0", "9") & (year != "0000")
    iso_text = text if date_format == ISO else F.concat_ws("-", year, month, day)
    return F.when(matches_format, iso_text.try_cast("date"))


def parse_date(text: ColumnOrName, formats: Sequence[str] = SALE_DAY_FORMATS) -> Column:
    """Parse a string with the first format that fully matches and yields a valid date, or return null.

    A format consists of yyyy, MM and dd with any separators. Checking fixed positions and casting is faster than
    either a regular expression or `try_to_date`, which throws and catches an exception on every mismatch.
    """
    return F.coalesce(
        *(_try_parse_date(as_column(text), date_format) for date_format in formats)
    )


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a strict yyyy-MM-dd HH:mm:ss timestamp. Returns null for invalid input."""
    text = as_column(text)
    return F.when(
        text.rlike(rf"\A{_format_to_regex(ISO)} {_TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )


def parse_date_or_timestamp(text: ColumnOrName) -> Column:
    """Parse a sale date with an optional time as a timestamp. Date-only values default to midnight."""
    return F.coalesce(parse_date(text).cast("timestamp_ntz"), parse_timestamp(text))


def period_prefilter(text: ColumnOrName, period: Period) -> Column:
    """Build a predicate on raw date strings that matches every date in the period, plus a few false positives.

    Unlike a predicate on the parsed date, it is pushed down to the file scan, which can then skip row groups.
    For long periods it would prune too little to justify its cost, so it matches all rows instead.
    """
    if len(period.months) > _MAX_PREFILTER_MONTHS:
        return F.lit(True)
    text = as_column(text)
    in_iso_range = (text >= period.start.isoformat()) & (text < period.end.isoformat())
    month_starts = (Period.numbered_month(index).start for index in period.months)
    return reduce(
        or_,
        (text.endswith(f".{start.month:02}.{start.year:04}") for start in month_starts),
        in_iso_range,
    )


def assign_date_window(date_col: Column, windows: Windows) -> Column:
    """Return the name of the window that contains the date, or null if there is none."""
    return F.coalesce(
        *(F.when(period.contains(date_col), name) for name, period in windows.items())
    )


def month_index(date_col: ColumnOrName, base_year: int = BASE_YEAR) -> Column:
    """Return the month index of a date: 1 for January of the base year, 0 or less for earlier months."""
    return ((F.year(date_col) - base_year) * 12 + F.month(date_col)).cast("bigint")


def year_of_index(index: ColumnOrName, base_year: int = BASE_YEAR) -> Column:
    """Return the calendar year for a month index."""
    return F.floor((as_column(index) - 1) / 12) + base_year


def month_of_index(index: ColumnOrName) -> Column:
    """Return the calendar month (1 to 12) for a month index."""
    return (F.pmod(as_column(index) - 1, 12) + 1).cast("bigint")
