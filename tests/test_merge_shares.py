"""Tests that merge parallelism scales with row count, even when the session has few shuffle partitions."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import input_file_name

from gridspark.jobs import ingest
from gridspark.plans import briefings, loading
from gridspark.session import with_settings
from gridspark.sources import feeds
from tests.support import make_response, collect_rows, utc, write_tables

ROWS_PER_SHARE = 40
HOURS = [utc("2025-11-01") + timedelta(hours=hour) for hour in range(480)]
TIMES = [f"{hour:%Y-%m-%dT%H:%M}" for hour in HOURS]
ZONES = [("Z", "west", "sea", "east")]


@pytest.fixture
def narrow(spark):
    """Return a session with one shuffle partition and no AQE coalescing, so tiny partitions act like large ones."""
    settings = {
        "spark.sql.shuffle.partitions": 1,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return with_settings(spark, settings)


@pytest.fixture
def shares(monkeypatch):
    """Record the number of rows written by each merge task."""
    row_counts, original_count = [], ingest._count

    def spy_count(table, staged_df):
        row_counts.extend(
            count
            for _, count in staged_df.select(input_file_name().alias("f"))
            .groupBy("f")
            .count()
            .collect()
        )
        return original_count(table, staged_df)

    monkeypatch.setattr("gridspark.sources.warehouse.ROWS_PER_SORT", ROWS_PER_SHARE)
    monkeypatch.setattr(ingest, "_count", spy_count)
    return row_counts


def test_production_forecasts_are_merged_in_bounded_partitions(
    narrow, shares, tmp_path
):
    records = [
        {
            "HourUTC": time,
            "PriceArea": "Z",
            "ForecastType": "Solar",
            "ForecastDayAhead": 7,
        }
        for time in TIMES
    ]
    responses = [make_response(1, feeds.PRODUCTION, {"records": records})]
    data_dir = write_tables(tmp_path, price_areas=ZONES, feed_responses=responses)
    stored_df = loading.ingest_production_forecasts(narrow, data_dir)
    assert collect_rows(stored_df, "ts", "solar_mw") == [(hour, 7) for hour in HOURS]
    assert max(shares) <= 2 * ROWS_PER_SHARE


def test_prices_are_merged_in_bounded_partitions_before_briefing(
    narrow, shares, tmp_path
):
    records = [
        {"TimeUTC": time, "PriceArea": "Z", "DayAheadPriceDKK": 800} for time in TIMES
    ]
    responses = [make_response(1, feeds.QUARTER_HOUR_PRICES, {"records": records})]
    briefings_df = briefings.landing_to_briefing(
        narrow, write_tables(tmp_path, price_areas=ZONES, feed_responses=responses)
    )
    assert collect_rows(briefings_df, "hours", "avg_price") == [(24, 1)] * 3
    assert max(shares) <= 2 * ROWS_PER_SHARE


def test_merge_into_empty_table_uses_bounded_partitions(narrow, shares, tmp_path):
    body = {
        "hourly": {"time": TIMES, "wind_speed_100m_previous_day1": [9] * len(TIMES)}
    }
    responses = [make_response(1, feeds.WEATHER_VINTAGE, body, location="sea")]
    stored_df = loading.ingest_weather_vintage(
        narrow, write_tables(tmp_path, feed_responses=responses)
    )
    assert collect_rows(stored_df, "ts", "day_before_ms") == [
        (hour, 9) for hour in HOURS
    ]
    assert max(shares) <= 2 * ROWS_PER_SHARE


def test_small_upsert_into_large_table_uses_bounded_partitions(
    narrow, shares, tmp_path
):
    records = [
        {"Minutes5UTC": time, "PriceArea": "Z", "CO2Emission": 2}
        for time in (TIMES[0], TIMES[-1])
    ]
    existing_rows = [(hour, "Z", 1.0, hour) for hour in HOURS]
    responses = [make_response(1, feeds.CO2, {"records": records})]
    data_dir = write_tables(
        tmp_path, co2_emissions=existing_rows, feed_responses=responses
    )
    report_df = loading.nightly_ingest(narrow, data_dir, month=date(2025, 11, 1))
    assert ("co2_emissions", 2, 0, 2, len(HOURS)) in collect_rows(report_df)
    assert max(shares) <= 2 * ROWS_PER_SHARE


def test_aqe_does_not_coalesce_highly_compressible_partitions(spark, shares, tmp_path):
    body = {
        "hourly": {"time": TIMES, "wind_speed_100m_previous_day1": [9] * len(TIMES)}
    }
    data_dir = write_tables(
        tmp_path,
        feed_responses=[make_response(1, feeds.WEATHER_VINTAGE, body, location="sea")],
    )
    stored_df = loading.ingest_weather_vintage(
        with_settings(spark, {"spark.sql.shuffle.partitions": 1}), data_dir
    )
    assert collect_rows(stored_df, "ts", "day_before_ms") == [
        (hour, 9) for hour in HOURS
    ]
    assert max(shares) <= 2 * ROWS_PER_SHARE


def test_rejected_records_from_evenly_distributed_feed_are_written_in_bounded_partitions(
    narrow, tmp_path, monkeypatch
):
    monkeypatch.setattr(ingest, "ROWS_PER_SORT", ROWS_PER_SHARE, raising=False)
    monkeypatch.setattr("gridspark.sources.responses.spread_for_parsing", lambda df: df)
    records = [
        {"TimeUTC": time, "PriceArea": "untracked", "DayAheadPriceDKK": 800}
        for time in TIMES
    ]
    responses = [make_response(1, feeds.QUARTER_HOUR_PRICES, {"records": records})] * 2
    data_dir = write_tables(
        tmp_path / "snapshot", price_areas=ZONES, feed_responses=responses
    )
    loading.nightly_ingest(
        narrow, data_dir, month=date(2025, 11, 1), warehouse_dir=tmp_path / "warehouse"
    )
    rejected_df = narrow.read.parquet(f"{tmp_path}/warehouse/rejected/spot_prices/*")
    row_counts = [
        count
        for _, count in rejected_df.select(input_file_name().alias("f"))
        .groupBy("f")
        .count()
        .collect()
    ]
    assert sum(row_counts) == len(TIMES)
    assert max(row_counts) <= 2 * ROWS_PER_SHARE
