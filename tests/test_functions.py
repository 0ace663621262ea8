from datetime import UTC, date, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import struct

from gridspark.functions import clock, numbers
from gridspark.functions.periods import (
    MARKET_ZONE,
    Period,
    delivery_day,
    merge_periods,
    midnight,
    month_range,
)
from tests.support import collect_rows, utc


def evaluate(spark, dtype, values, expression):
    df = spark.createDataFrame(list(enumerate(values)), f"id int, value {dtype}")
    return [
        result
        for _, result in collect_rows(df.select("id", expression.alias("result")))
    ]


def test_feed_timestamps_are_parsed_as_utc_ignoring_offset(spark):
    values = [
        "2025-11-03T09:30",
        "2025-11-03T09:30:00",
        "2025-11-03T09:30Z",
        "2025-11-03T09:30:00-05:00",
    ]
    assert set(
        evaluate(spark, "string", values, clock.parse_feed_timestamp("value"))
    ) == {utc("2025-11-03T09:30")}


def test_invalid_feed_timestamps_parse_to_null(spark):
    values = [
        None,
        "",
        "2025-11-03",
        "2025-02-29T00:00",
        "2025-11-03T24:00",
        "2025-11-03T09:30:60",
    ]
    values += [" 2025-11-03T09:30", "2025-11-03T09:30:00.5", "2025-11-03 09:30"]
    assert set(
        evaluate(spark, "string", values, clock.parse_feed_timestamp("value"))
    ) == {None}


def test_calendar_columns_match_standard_library(spark):
    starts = map(
        utc,
        [
            "1969-12-31T20:00",
            "2024-12-31T20:00",
            "2025-03-29T20:00",
            "2025-10-25T20:00",
        ],
    )
    timestamps = [
        start + timedelta(minutes=37.3 * step) for start in starts for step in range(16)
    ]
    columns = struct(
        *[
            func("value")
            for func in (
                clock.hour_start,
                clock.utc_day,
                clock.local_day,
                clock.local_hour,
            )
        ]
    )
    for ts, result in zip(
        timestamps, evaluate(spark, "timestamp", timestamps, columns)
    ):
        local_ts = ts.astimezone(MARKET_ZONE)
        hour_start = ts.replace(minute=0, second=0, microsecond=0)
        assert tuple(result.values()) == (
            hour_start,
            ts.date(),
            local_ts.date(),
            local_ts.hour,
        )


def test_dst_transition_days_have_23_and_25_hours(spark):
    days = [date(2025, 3, 30), date(2025, 3, 31), date(2025, 10, 26)]
    assert evaluate(spark, "date", days, clock.local_day_hours("value")) == [23, 24, 25]
    assert evaluate(spark, "date", days, clock.forecastable_hours("value")) == [
        23,
        24,
        24,
    ]


def test_consumer_price_adds_vat_and_preserves_sign_and_null(spark):
    prices = evaluate(
        spark, "double", [1000.0, -400.0, None], numbers.consumer_price("value")
    )
    assert prices == [1.25, -0.5, None]


def test_round_for_comparison_ignores_floating_point_error(spark):
    values = [0.3 - 0.1 - 0.2, -1e-9]
    assert evaluate(
        spark, "double", values, numbers.round_for_comparison("value") < 0
    ) == [False, True]


def test_delivery_day_uses_local_calendar():
    assert delivery_day(utc("2025-11-15T22:59")) == date(2025, 11, 16)
    assert delivery_day(utc("2025-11-15T23:00")) == date(2025, 11, 17)


@pytest.mark.parametrize(
    "as_of, months, start",
    [
        ("2025-11-15T08:00", 12, "2024-11-15T08:00"),
        ("2024-03-31T05:00", 1, "2024-02-29T05:00"),
    ],
)
def test_trailing_months_preserves_time_and_clamps_to_month_end(as_of, months, start):
    assert Period.trailing_months(utc(as_of), months) == Period(utc(start), None)


def test_trailing_days_uses_elapsed_time_across_dst_transition():
    local_noon = utc("2025-10-27T11:00").astimezone(MARKET_ZONE)
    assert Period.trailing_days(local_noon, 2).start.astimezone(UTC) == utc(
        "2025-10-25T11:00"
    )


def test_month_range_is_inclusive():
    assert month_range(date(2024, 12, 9), date(2025, 1, 1)) == [
        date(2024, 12, 1),
        date(2025, 1, 1),
    ]


@given(st.lists(st.tuples(st.integers(1, 20), st.integers(0, 8))))
def test_merged_periods_preserve_coverage_and_are_disjoint(spans):
    periods = [
        Period.of_dates(date(2025, 1, first_day), date(2025, 1, first_day + extra_days))
        for first_day, extra_days in spans
    ]
    result = merge_periods(periods)
    for ts in (midnight(date(2025, 1, day)) for day in range(1, 32)):
        covered = [
            any(p.start <= ts < p.end for p in group) for group in (periods, result)
        ]
        assert covered[0] == covered[1]
    assert all(earlier.end < later.start for earlier, later in zip(result, result[1:]))
