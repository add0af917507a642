from datetime import datetime

import pytest
from hypothesis import settings

from tests.comparing import assert_matches_sql
from tests.shop import table
from tillcast.queries import with_shared_views
from tillcast.queries.features import parse_free_form_dates

SECOND_OF_OCTOBER = datetime(2015, 10, 2)
PARSEABLE_DATES = {
    "2015-10-02": (SECOND_OF_OCTOBER, "year_first"),
    " 2015/10/2\t": (SECOND_OF_OCTOBER, "year_first"),
    "20151002": (SECOND_OF_OCTOBER, "year_first"),
    "20151002T081500": (datetime(2015, 10, 2, 8, 15), "year_first"),
    "20151002081500": (datetime(2015, 10, 2, 8, 15), "year_first"),
    "2015-10-02T08:15:30.25Z": (datetime(2015, 10, 2, 8, 15, 30, 250000), "year_first"),
    "2015-10-02 23:59:59.123456789-03:00": (
        datetime(2015, 10, 2, 23, 59, 59, 123456),
        "year_first",
    ),
    "2.10.15": (SECOND_OF_OCTOBER, "day_first"),
    "13/10/1999": (datetime(1999, 10, 13), "day_first"),
    "10/2/2015 12:05 a.m.": (datetime(2015, 10, 2, 0, 5), "month_first"),
    "10-02-70 3:05PM": (datetime(1970, 10, 2, 15, 5), "month_first"),
    "10.13.2015": (datetime(2015, 10, 13), "month_first"),
    "Friday, the 2nd of October 2015 at 9:30": (
        datetime(2015, 10, 2, 9, 30),
        "month_name",
    ),
    "Oct. 2, 2015": (SECOND_OF_OCTOBER, "month_name"),
    "02OCT15": (SECOND_OF_OCTOBER, "month_name"),
    "2015 Sept 1st": (datetime(2015, 9, 1), "month_name"),
    "Fri Oct  2 08:15:00 UTC 2015": (datetime(2015, 10, 2, 8, 15), "month_name"),
}
# Synthetic examples of the kinds of malformed values seen in exports.
UNPARSEABLE_DATES = [
    *(
        None,
        "",
        "unknown",
        "########",
        "2015-1",
        "2015-10-??",
        "2015-02-30",
        "0000-00-00",
        "0000-01-01",
        "13/13/2015",
    ),
    *(
        "October 2015",
        "2 October November 2015",
        "2015-10-02 25:00",
        "2015-10-02 13:00 pm",
        "1.2.3",
        "10:30",
        "12345",
    ),
]


def test_inferred_dates_match_dates_parsed_with_declared_formats(spark, medium_tables):
    inferred = parse_free_form_dates(spark, medium_tables).select(
        "row_seq", "sale_time"
    )
    assert_matches_sql(
        inferred,
        with_shared_views("SELECT row_seq, sale_time FROM records"),
        medium_tables,
    )
