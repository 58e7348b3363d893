"""Boundary value tests for column expressions."""

import math
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from rainledger.functions import localtime
from rainledger.functions.amounts import (
    exact_mean,
    round_to_two_places,
    round_to_whole_mm,
)
from rainledger.functions.days import Days
from rainledger.functions.parsing import parse_date, parse_instant
from tests.awkward import BAD_TIMES
from tests.rows import SINGAPORE, make_df, collect_tuples, local


@pytest.fixture(scope="module", params=[("UTC", "false"), ("America/New_York", "true")])
def session(spark, request):
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.session.timeZone", request.param[0])
    new_session.conf.set("spark.sql.ansi.enabled", request.param[1])
    return new_session


def evaluate_expression(spark, data_type, values, expression):
    df = make_df(spark, f"x {data_type}", [(value,) for value in values])
    return [result for (result,) in collect_tuples(df.select(expression.alias("y")))]


def test_rounds_half_away_from_zero_and_returns_null_for_invalid_values(session):
    cases = {0.4: 0, 0.5: 1, 1.5: 2, 2.5: 3, -0.5: -1, 0.49999999999999994: 0}
    cases |= {2147483647.4: 2147483647, -2147483648.4: -2147483648}
    cases |= dict.fromkeys([2147483647.5, -2147483648.5, math.nan, math.inf, None])
    assert evaluate_expression(
        session, "double", cases, round_to_whole_mm(col("x"))
    ) == list(cases.values())


def test_mean_uses_exact_division_and_rounding(session):
    mean = round_to_two_places(exact_mean(col("x"), lit(200)))
    expected = [Decimal("1.01"), Decimal("-1.01"), Decimal("1.50")]
    assert evaluate_expression(session, "long", [201, -201, 300], mean) == expected


def test_equivalent_timestamp_formats_parse_to_same_instant(session):
    # This local time does not exist in New York (DST gap).
    texts = ["2025-03-09T02:30:00", "2025-03-09 02:30:00.000", "2025-03-08T18:30:00Z"]
    texts += ["2025-03-09T02:30:00+08:00", "2025-03-08 00:30:00.0-18:00"]
    timestamps = evaluate_expression(session, "string", texts, parse_instant(col("x")))
    assert set(timestamps) == {local("2025-03-09 02:30")}


def test_invalid_timestamps_parse_to_null(session):
    texts = [*BAD_TIMES, "0000-01-01T00:00:00"]
    assert set(
        evaluate_expression(session, "string", texts, parse_instant(col("x")))
    ) == {None}


def test_parse_date_accepts_unpadded_and_rejects_invalid_dates(session):
    cases = {"2024-3-2": date(2024, 3, 2), "2024-02-29": date(2024, 2, 29)}
    cases |= dict.fromkeys(
        ["2024-02-30", "2024-03", " 2024-03-02", "2024-03-02T", "0000-1-1", ""]
    )
    assert evaluate_expression(session, "string", cases, parse_date(col("x"))) == list(
        cases.values()
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.datetimes(datetime(1970, 1, 2), datetime(2100, 1, 1)), min_size=20))
def test_local_time_functions_match_tz_database(session, naive):
    edge_cases = [datetime(2025, 4, 30, 16), datetime(2025, 4, 30, 15, 59, 59, 999_999)]
    timestamps = [
        ts.replace(tzinfo=UTC)
        for ts in [*naive, *edge_cases, datetime(1981, 6, 1, 16, 15)]
    ]
    funcs = [localtime.local_day, localtime.hour_of_day, localtime.hour_start]
    df = make_df(session, "x timestamp", [(ts,) for ts in timestamps])
    local_times = [ts.astimezone(SINGAPORE) for ts in timestamps]
    assert collect_tuples(
        df.select(*(func("x").alias(func.__name__) for func in funcs))
    ) == [
        (ts.date(), ts.hour, ts.replace(minute=0, second=0, microsecond=0))
        for ts in local_times
    ]


def test_processing_date_rolls_over_at_local_midnight():
    assert localtime.yesterday_at(local("2025-05-01 23:59:59")) == date(2025, 4, 30)
    assert localtime.yesterday_at(local("2025-05-02 00:00")) == date(2025, 5, 1)
    with pytest.raises(ValueError, match="no time zone"):
        localtime.yesterday_at(datetime(2025, 5, 2))


def test_date_ranges_are_inclusive():
    leap_range = Days.between(date(2024, 2, 28), date(2024, 3, 1))
    assert len(leap_range) == 3
    assert len(leap_range.whole_months()) == 29 + 31
    assert not Days.between(date(2024, 3, 1), date(2024, 2, 28)).whole_months()


def test_non_contiguous_day_set_matches_only_timestamps_on_included_days(session):
    first, second, third = (date(2025, 5, day) for day in (1, 2, 3))
    days = Days.between(first, third) - Days.between(second, second)
    cases = {"04-30 23:59": False, "05-01 00:00": True, "05-02 00:00": False}
    cases |= {"05-03 23:59:59.999999": True, "05-04 00:00": False}
    timestamps = [local(f"2025-{text}") for text in cases]
    assert evaluate_expression(
        session, "timestamp", timestamps, days.hold_instant("x")
    ) == list(cases.values())
