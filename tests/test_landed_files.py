"""Tests for reading and writing landing files. All responses, including malformed ones, are synthetic."""

import json
import os
import shutil
from datetime import date

import pytest

from gridspark.functions.periods import Period
from gridspark.jobs import ingest
from gridspark.operators.rollups import CO2_DAILY, ROLLUPS
from gridspark.plans import loading, loading_sql
from gridspark.sources import landed_files, tables
from gridspark.sources.feeds import CO2_FEED
from gridspark.sources.tables import CO2_EMISSIONS, FEED_RESPONSES, Snapshot
from gridspark.sources.warehouse import Warehouse
from tests.support import (
    assert_same_table,
    create_df,
    make_response,
    collect_rows,
    run_sql,
    stop,
    utc,
)

EXPECTED_TABLE_QUERIES = [
    (
        tables.SPOT_PRICES,
        f"SELECT * EXCLUDE (price_dkk_kwh) FROM ({loading_sql.LOADED_SPOT_PRICES})",
    ),
    (tables.PRODUCTION_FORECASTS, loading_sql.LOADED_PRODUCTION),
    (tables.CO2_EMISSIONS, loading_sql.LOADED_CO2),
    (tables.PRIVATE_CONSUMPTION, loading_sql.LOADED_CONSUMPTION),
    (tables.WEATHER_FORECASTS, loading_sql.LOADED_WEATHER),
    (tables.GAS_PRICES, loading_sql.LOADED_GAS),
]


def make_readings_body(*records):
    fields = ("Minutes5UTC", "PriceArea", "CO2Emission")
    return json.dumps(
        {"records": [dict(zip(fields, record, strict=True)) for record in records]},
        indent=2,
    ).encode()


def make_filename(response_id, day=15, status=200):
    return f"20210101T000000Z_20251201T000000Z_202511{day}T204500Z_{response_id}_{status}.json"


def write_landing_file(landing_dir, filename, content):
    """Write a landing file directly, as a downloader would, and backdate its modification time by years."""
    path = landing_dir / "dataset=CO2Emis" / filename
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    os.utime(path, (1e9, 1e9))


@pytest.fixture(scope="module")
def landed_dir(spark, odd_dir, tmp_path_factory):
    """Copy the edge-case dataset, replacing its ``feed_responses`` table with a landing directory."""
    data_dir = tmp_path_factory.mktemp("landed") / "a market"
    shutil.copytree(odd_dir, data_dir, ignore=shutil.ignore_patterns("feed_responses*"))
    landed_files.write_responses(
        Snapshot(spark, odd_dir).read(FEED_RESPONSES), data_dir / "landing"
    )
    return str(data_dir)


def test_responses_round_trip_through_landing_files(spark, tmp_path):
    locations = [None, "", "_sea", ".", "Ø 5%+/a=b,*[x]{y}?:#"]
    rows = [
        make_response(-i, "weather_live", '{\r\n"é😀": 1}\n', location=location)
        for i, location in enumerate(locations)
    ]
    rows += [
        make_response(
            2**63 - 1,
            "a/b c",
            None,
            "2025-11-15T20:45:01.000250",
            ("1969-12-31", "9999-01-01"),
            None,
        )
    ]
    assert (
        landed_files.write_responses(
            create_df(spark, FEED_RESPONSES, rows + rows[:1]), tmp_path
        )
        == len(rows) + 1
    )
    contents = sorted(
        path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()
    )
    assert contents == sorted((row[-1] or "").encode() for row in rows)
    responses_df = landed_files.read_responses(spark, tmp_path)
    assert collect_rows(responses_df, *FEED_RESPONSES.columns) == sorted(
        (*row[:-1], row[-1] or "") for row in rows
    )


def test_jobs_fall_back_to_landing_dir_when_responses_table_is_missing(
    spark, odd_dir, landed_dir
):
    assert_same_table(
        loading.nightly_ingest(spark, landed_dir).toArrow(),
        run_sql(odd_dir, loading_sql.NIGHTLY_COUNTS),
    )


def test_files_pruned_by_filename_are_not_opened(spark, tmp_path):
    write_landing_file(
        tmp_path / "landing",
        make_filename(1, day=16),
        make_readings_body(("2025-11-01T00:00", "DK1", 1.0)),
    )
    write_landing_file(tmp_path / "landing", make_filename(2, day=14), b" " * 2000)
    # Spark raises an error if it opens a file larger than this limit.
    spark.conf.set("spark.sql.sources.binaryFile.maxLength", 1000)
    try:
        report = ingest.load_feed(
            Warehouse(spark, tmp_path), CO2_FEED, fetched=Period(utc("2025-11-15"))
        )
    finally:
        spark.conf.unset("spark.sql.sources.binaryFile.maxLength")
    assert report.total.inserted == 1


def test_small_files_are_packed_into_few_partitions(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    for response_id in range(150 * parallelism):
        write_landing_file(tmp_path, make_filename(response_id), make_readings_body())
    responses_df = landed_files.read_responses(spark, tmp_path)
    assert responses_df.count() == 150 * parallelism
    assert (
        responses_df.selectExpr("spark_partition_id()").distinct().count()
        <= 2 * parallelism
    )
