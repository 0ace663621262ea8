"""Tests for physical plan properties that matter on a cluster but do not show up on small data."""

import re
from functools import partial

import pytest

from gridspark.plans import briefings, dashboard, evaluation, loading
from gridspark.sources import responses
from gridspark.sources.feeds import CONSUMPTION_FEED
from gridspark.sources.tables import FEED_RESPONSES, Snapshot

LAZY_QUERIES = [
    loading.consumption_revisions,
    loading.row_census,
    dashboard.kpi_summary,
    dashboard.latest_day_ahead,
    dashboard.price_trends,
    dashboard.renewable_mix,
    dashboard.top_municipalities,
    briefings.expensive_days,
    evaluation.spike_errors,
    evaluation.model_version_scorecard,
]


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    """Return a function that gets a query's physical plan, with auto-broadcast disabled to mimic large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")

    def explain(query, mode="simple"):
        query(session, small_dir).explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", LAZY_QUERIES, ids=lambda query: query.__name__)
def test_queries_avoid_cross_joins_and_python_udfs(plan_of, query):
    assert not re.search("Cartesian|NestedLoop|Python|InArrow", plan_of(query))


def find_table_scans(plan, table):
    scans = [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    ]
    assert scans
    return scans


@pytest.mark.parametrize(
    "query, table",
    [
        (loading.consumption_revisions, "private_consumption"),
        (dashboard.latest_day_ahead, "spot_prices"),
        (dashboard.renewable_mix, "production_forecasts"),
    ],
)
def test_data_dependent_time_filters_are_pushed_down(plan_of, query, table):
    assert all(
        "GreaterThanOrEqual(ts," in scan
        for scan in find_table_scans(plan_of(query), table)
    )


def test_kpi_summary_scans_are_filtered_by_time_or_zone(plan_of):
    scans = [
        scan
        for scan in plan_of(dashboard.kpi_summary).splitlines()
        if "FileScan parquet [ts#" in scan
    ]
    assert len(scans) >= 3
    assert all(
        re.search(r"GreaterThanOrEqual\(ts,|(In|EqualTo)\(price_area", scan)
        for scan in scans
    )


def test_weather_is_semi_joined_to_largest_errors_before_shuffle(plan_of):
    plan_above_scan = plan_of(evaluation.worst_misses).partition(
        "/weather_forecasts.parquet"
    )[0]
    assert re.search(
        "BroadcastHashJoin.*LeftSemi",
        plan_above_scan.rpartition("Exchange hashpartitioning")[2],
    )


@pytest.mark.parametrize(
    "query, choice, table, pushed",
    [
        (dashboard.duration_curve, {"zones": ["DK1"]}, "spot_prices", "price_area,DK1"),
        (
            dashboard.wind_price_fit,
            {"zones": ["DK1"]},
            "production_forecasts",
            "price_area,DK1",
        ),
        (
            dashboard.municipality_monthly,
            {"municipalities": [7]},
            "private_consumption",
            "municipality_code,7",
        ),
    ],
)
def test_zone_and_municipality_filters_are_pushed_down(
    plan_of, query, choice, table, pushed
):
    assert all(
        f"EqualTo({pushed})" in scan
        for scan in find_table_scans(plan_of(partial(query, **choice)), table)
    )


def test_response_bodies_are_parsed_once(plan_of):
    def get_deduplicated_records(spark, data_dir):
        records_df = CONSUMPTION_FEED.records(
            Snapshot(spark, data_dir).read(FEED_RESPONSES)
        )
        return CONSUMPTION_FEED.winners(responses.accepted(records_df))

    assert plan_of(get_deduplicated_records, "formatted").count("from_json") == 1
    assert "from_json" not in plan_of(loading.consumption_revisions, "formatted")


def test_small_reader_batch_size_applies_only_to_responses(spark, small_dir):
    batch_size_key = "spark.sql.parquet.columnarReaderBatchSize"
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    read_session = Snapshot(session, small_dir).read(FEED_RESPONSES).sparkSession
    assert (
        read_session.conf.get(batch_size_key),
        read_session.conf.get("spark.sql.shuffle.partitions"),
    ) == ("16", "3")
    assert session.conf.get(batch_size_key) == "4096"
