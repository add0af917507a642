import math
import re
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import functions as F

from tests.shop import MALFORMED_DATES, table
from tillcast.functions import dates, numbers
from tillcast.periods import (
    LAST_FULL_MONTH,
    THREE_WAY,
    Period,
    consecutive_windows,
    span,
)

hypothesis_settings = settings(max_examples=10, deadline=None, derandomize=True)


def evaluate_expression(spark, sql_type, values, expression):
    return [
        row[0]
        for row in table(spark, {"x": sql_type}, zip(values))
        .select(expression)
        .collect()
    ]


def test_parse_date_accepts_iso_and_dotted_formats(spark):
    date_strings = [
        "2015-10-02",
        "02.10.2015",
        "2016-02-29",
        "0001-01-01",
        "31.12.9999",
    ]
    expected = [
        date(2015, 10, 2),
        date(2015, 10, 2),
        date(2016, 2, 29),
        date.min,
        date.max,
    ]
    assert (
        evaluate_expression(spark, "string", date_strings, dates.parse_date("x"))
        == expected
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_malformed_dates_parse_to_null(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    assert set(
        evaluate_expression(
            spark, "string", MALFORMED_DATES, dates.parse_date_or_timestamp("x")
        )
    ) == {None}


def test_only_timestamp_parser_accepts_time_component(spark):
    date_strings = ["2015-10-18 00:30:00", "2015-10-18"]
    assert evaluate_expression(
        spark, "string", date_strings, dates.parse_date("x")
    ) == [None, date(2015, 10, 18)]
    expected = [datetime(2015, 10, 18, 0, 30), datetime(2015, 10, 18)]
    assert (
        evaluate_expression(
            spark, "string", date_strings, dates.parse_date_or_timestamp("x")
        )
        == expected
    )


def test_month_first_parsing_falls_back_to_day_first(spark):
    actual = evaluate_expression(
        spark,
        "string",
        ["02.10.2015", "13.10.2015"],
        dates.parse_date("x", dates.MONTH_FIRST_FORMATS),
    )
    assert actual == [date(2015, 2, 10), date(2015, 10, 13)]


def test_date_format_requires_year_month_and_day(spark):
    with pytest.raises(ValueError, match="once each"):
        dates.parse_date("x", ["yyyy-MM"])


@hypothesis_settings
@given(
    st.lists(
        st.from_regex(
            r"[0-2][09][0-9]{2}-[01][0-9]-[0-3][0-9]|[0-9 .-]{8,11}", fullmatch=True
        ),
        min_size=20,
    )
)
def test_parse_date_matches_strptime(spark, date_strings):
    def parse_with_strptime(text):
        for pattern, date_format in (
            (r"\d{4}-\d\d-\d\d", "%Y-%m-%d"),
            (r"\d\d\.\d\d\.\d{4}", "%d.%m.%Y"),
        ):
            if re.fullmatch(pattern, text):
                try:
                    return datetime.strptime(text, date_format).date()
                except ValueError:
                    return None
        return None

    assert evaluate_expression(
        spark, "string", date_strings, dates.parse_date("x")
    ) == list(map(parse_with_strptime, date_strings))


@hypothesis_settings
@given(
    st.lists(st.dates(date(2014, 11, 1), date(2016, 2, 1)), min_size=20, unique=True)
)
def test_period_prefilter_keeps_all_dates_in_period(spark, days):
    period = Period(*sorted(days[:2]))
    date_strings = [
        text
        for day in days
        for text in (f"{day}", f"{day:%d.%m.%Y}", f"{day} 23:59:59")
    ]
    is_false_negative = period.contains(
        dates.parse_date_or_timestamp("x")
    ) & ~dates.period_prefilter("x", period)
    assert not any(
        evaluate_expression(spark, "string", date_strings, is_false_negative)
    )


def test_month_index_is_one_based_and_round_trips(spark):
    days = [date(2013, 1, 31), date(2012, 12, 1), date(1970, 1, 1), date(2015, 10, 1)]
    index = dates.month_index("x")
    actual = evaluate_expression(
        spark,
        "date",
        days,
        F.array(index, dates.year_of_index(index), dates.month_of_index(index)),
    )
    assert actual == [[1, 2013, 1], [0, 2012, 12], [-515, 1970, 1], [34, 2015, 10]]


def test_period_month_arithmetic_and_span():
    assert list(LAST_FULL_MONTH.months) == [34]
    assert Period.month(2015, 12).month_after() == Period.between(
        "2016-01-01", "2016-02-01"
    )
    assert Period.month(2013, 1).month_before() == Period.month(2012, 12)
    assert span(THREE_WAY) == Period.between("2000-01-01", "2015-11-01")


def test_window_bounds_must_be_increasing():
    with pytest.raises(ValueError, match="start before"):
        consecutive_windows(["a", "b"], ["2015-01-01", "2015-03-01", "2015-02-01"])


def test_non_finite_numbers_count_as_missing(spark):
    values = [1.5, 0.0, -1.0, math.nan, math.inf, -math.inf, None]
    assert evaluate_expression(
        spark, "double", values, numbers.finite_or_null("x")
    ) == [1.5, 0.0, -1.0, None, None, None, None]
    assert evaluate_expression(spark, "double", values, numbers.is_positive("x")) == [
        True,
        *[False] * 5,
        None,
    ]
    assert evaluate_expression(
        spark, "double", values, numbers.is_non_negative("x")
    ) == [True, True, *[False] * 4, None]


def test_clip_preserves_nulls_and_is_idempotent(spark):
    values = [-1.0, 7.5, 25.0, None]
    expected = [0.0, 7.5, 20.0, None]
    assert evaluate_expression(spark, "double", values, numbers.clip("x")) == expected
    assert (
        evaluate_expression(spark, "double", values, numbers.clip(numbers.clip("x")))
        == expected
    )


def test_rmse_matches_mllib(spark):
    df = table(
        spark,
        {"label": "double", "prediction": "double"},
        [(20, 23), (3, -1), (0, 0), (0, 0)],
    )
    assert (
        df.agg(numbers.rmse("label", "prediction")).first()[0]
        == RegressionEvaluator().evaluate(df)
        == 2.5
    )
    assert df.limit(0).agg(numbers.rmse("label", "prediction")).first()[0] is None


@pytest.mark.parametrize("missing", [None, math.nan])
def test_rmse_raises_on_missing_values(spark, missing):
    df = table(
        spark, {"label": "double", "prediction": "double"}, [(1, 1), (2, missing)]
    )
    with pytest.raises(Exception, match="missing or non-finite"):
        df.agg(numbers.rmse("label", "prediction")).collect()
