"""Tests for parsing raw feed responses. The malformed bodies are synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, spark_partition_id

from gridspark.sources import feeds
from gridspark.sources import responses as landed
from gridspark.sources.tables import FEED_RESPONSES, PRICE_AREAS
from tests.odd_market import BAD_BODIES
from tests.support import create_df, make_response, collect_rows, utc


def parse_feed_records(spark, feed, *responses):
    zones_df = create_df(spark, PRICE_AREAS, [("Z", "west", "sea", "east")])
    return feed.records(create_df(spark, FEED_RESPONSES, list(responses)), zones_df)


def collect_deduplicated_rows(spark, feed, *responses):
    deduplicated_df = feed.winners(
        landed.accepted(parse_feed_records(spark, feed, *responses))
    )
    return collect_rows(deduplicated_df, *feed.table.key, *feed.table.measures)


def make_co2_record(value, time="2025-11-01T00:05", zone="Z"):
    return {"Minutes5UTC": time, "PriceArea": zone, "CO2Emission": value}


def test_invalid_responses_and_records_get_rejection_reasons(spark):
    mixed_body = {
        "records": [
            make_co2_record(1),
            make_co2_record(2, time="soon"),
            make_co2_record(3, zone=None),
            make_co2_record(4, "2025-12-01T00:00"),
            None,
        ]
    }
    records_df = parse_feed_records(
        spark,
        feeds.CO2_FEED,
        *[make_response(1, feeds.CO2, mixed_body)] * 2,
        make_response(2, feeds.CO2, mixed_body, status=503),
        make_response(3, feeds.CO2, None, status=None),
        make_response(4, feeds.CO2, {"records": []}),
    )
    assert collect_rows(
        landed.get_rejected_records(records_df), "response_id", "position", "reason"
    ) == [
        (1, 1, landed.UNREADABLE_TIME),
        (1, 2, landed.MISSING_KEY),
        (1, 3, landed.OUTSIDE_WINDOW),
        (1, 4, landed.UNREADABLE_TIME),
        (2, None, landed.FAILED),
        (3, None, landed.FAILED),
    ]


@pytest.mark.parametrize(
    "tasks, repeats, rows", [(1, 3, 100), (512, 3, 103), (512, 60, 100)]
)
def test_responses_are_deduplicated_only_when_shuffle_is_worthwhile(
    spark, tasks, repeats, rows
):
    ids_df = spark.range(-repeats, 100, numPartitions=tasks).selectExpr(
        "greatest(id, 0) AS response_id"
    )
    repartitioned_df = landed.spread_for_parsing(ids_df)
    assert tuple(repartitioned_df.selectExpr("count(*)", "sum(copies)").first()) == (
        rows,
        100 + repeats,
    )


@pytest.mark.parametrize("copies", [1, 2])
def test_feed_skewed_into_one_file_is_parsed_in_bounded_partitions(
    spark, monkeypatch, copies
):
    monkeypatch.setattr(landed, "BODY_BYTES_PER_TASK", 5000)
    num_files = spark.sparkContext.defaultParallelism + 1
    rows_per_file = 2000 * copies
    source_df = spark.range(num_files * rows_per_file, numPartitions=num_files)
    feed_df = source_df.filter(f"id < {rows_per_file}").selectExpr(
        "id % 2000 AS response_id", "repeat(' ', 100) AS body"
    )
    partition_sizes_df = (
        landed.spread_for_parsing(feed_df)
        .groupBy(spark_partition_id())
        .agg(F.sum(length("body")).alias("size"))
    )
    sizes = [row.size for row in partition_sizes_df.collect()]
    assert sum(sizes) == 2000 * 100
    assert max(sizes) <= 2 * 5000


def test_evenly_distributed_duplicates_are_deduplicated_and_parsed_in_bounded_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(landed, "BODY_BYTES_PER_TASK", 5000)
    source_df = spark.range(
        4000, numPartitions=max(80, spark.sparkContext.defaultParallelism)
    )
    repartitioned_df = landed.spread_for_parsing(
        source_df.selectExpr("id % 2000 AS response_id", "repeat(' ', 100) AS body")
    )
    sizes = [
        size
        for _, size in repartitioned_df.groupBy(spark_partition_id())
        .agg(F.sum(length("body")))
        .collect()
    ]
    assert sum(sizes) == 2000 * 100
    assert max(sizes) <= 2 * 5000
    assert (
        int(repartitioned_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        >= 4000 * 100 / 5000
    )


def test_body_is_malformed_unless_it_is_one_complete_json_object(spark):
    truncated_body = (
        '{"records": [{"Minutes5UTC": "2025-11-01T00:05", "PriceArea": "Z"}, {"Minu'
    )
    responses = [
        make_response(response_id, feeds.CO2, body)
        for response_id, body in enumerate([*BAD_BODIES, truncated_body])
    ]
    reasons = collect_rows(
        parse_feed_records(spark, feeds.CO2_FEED, *responses), "reason"
    )
    assert reasons == [(landed.MALFORMED,)] * len(responses)


def test_deduplication_keeps_latest_by_fetch_time_id_and_position_even_if_null(spark):
    rows = collect_deduplicated_rows(
        spark,
        feeds.CO2_FEED,
        make_response(
            9, feeds.CO2, {"records": [make_co2_record(1)]}, fetched="2025-11-15T10:00"
        ),
        make_response(
            5,
            feeds.CO2,
            {"records": [make_co2_record(2), make_co2_record(None)]},
            fetched="2025-11-16T10:00",
        ),
        make_response(
            4,
            feeds.CO2,
            {"records": [make_co2_record(3), make_co2_record(3), make_co2_record(3)]},
            fetched="2025-11-16T10:00",
        ),
    )
    assert rows == [(utc("2025-11-01T00:05"), "Z", None)]


def test_prices_use_one_feed_per_timestamp_and_only_tracked_zones(spark):
    keys = [
        (time, zone)
        for time in ("2025-09-30T23:00", "2025-10-01T00:00")
        for zone in ("Z", "z")
    ]
    hourly = [
        {"HourUTC": time, "PriceArea": zone, "SpotPriceDKK": 1} for time, zone in keys
    ]
    quarter_hourly = [
        {"TimeUTC": time, "PriceArea": zone, "DayAheadPriceDKK": 2}
        for time, zone in keys
    ]
    rows = collect_deduplicated_rows(
        spark,
        feeds.PRICE_FEED,
        make_response(1, feeds.HOURLY_PRICES, {"records": hourly}),
        make_response(2, feeds.QUARTER_HOUR_PRICES, {"records": quarter_hourly}),
    )
    assert rows == [
        (utc("2025-09-30T23:00"), "Z", 1),
        (utc("2025-10-01T00:00"), "Z", 2),
    ]


def test_forecast_types_are_pivoted_to_columns(spark):
    forecasts = [
        (0, "Onshore Wind", 1),
        (0, "Onshore Wind", 2),
        (0, "Solar", 3),
        (1, "Hydro", 4),
    ]
    records = [
        {
            "HourUTC": f"2025-11-01T0{hour}:00",
            "PriceArea": "Z",
            "ForecastType": forecast_type,
            "ForecastDayAhead": mw,
        }
        for hour, forecast_type, mw in forecasts
    ]
    rows = collect_deduplicated_rows(
        spark,
        feeds.PRODUCTION_FEED,
        make_response(1, feeds.PRODUCTION, {"records": records}),
    )
    assert rows == [(utc("2025-11-01T00:00"), "Z", 2, None, 3)]


def test_weather_switches_from_archive_to_live_two_days_before_fetch(spark):
    times = [
        f"2025-11-{hour}:00" for hour in ("12T22", "12T23", "13T00", "16T23", "17T00")
    ]
    archive_body = {
        "hourly": {
            "time": times,
            "wind_speed_100m": [None, 1, 1, 1, 1],
            "temperature_2m": [5, 6],
        }
    }
    live_body = {"hourly": {"time": times, "wind_speed_100m": [2] * 5}}
    rows = collect_deduplicated_rows(
        spark,
        feeds.WEATHER_FEED,
        make_response(1, feeds.WEATHER_ARCHIVE, archive_body, location="sea"),
        make_response(2, feeds.WEATHER_LIVE, live_body, location="sea"),
        make_response(3, feeds.WEATHER_LIVE, live_body, location=None),
    )
    assert rows == [
        (utc("2025-11-12T23:00"), "sea", 1, None, 6),
        (utc("2025-11-13T00:00"), "sea", 2, None, None),
        (utc("2025-11-16T23:00"), "sea", 2, None, None),
    ]


def test_gas_closes_use_utc_dates_and_ignore_nulls(spark):
    def make_chart_body(closes, **extra_fields):
        return {
            "chart": {
                "result": [
                    {**extra_fields, "indicators": {"quote": [{"close": closes}]}}
                ]
            }
        }

    epoch_seconds = [
        int(utc(time).timestamp())
        for time in ("2022-08-26T00:00", "2022-08-26T23:59", "2022-08-27")
    ]
    rows = collect_deduplicated_rows(
        spark,
        feeds.GAS_FEED,
        make_response(
            1, feeds.GAS_CHART, make_chart_body([339.2, None], timestamp=epoch_seconds)
        ),
        make_response(2, feeds.GAS_CHART, make_chart_body([])),
        make_response(3, feeds.GAS_CHART, {"chart": {"result": None}}),
    )
    assert rows == [(date(2022, 8, 26), 339.2)]
