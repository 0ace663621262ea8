from datetime import date

import pytest

from gridspark.jobs import briefings, catch_up, daily, forecast
from gridspark.operators.rollups import CO2_DAILY, ROLLUPS
from gridspark.plans import briefings_sql, loading_sql
from gridspark.sources import feeds
from gridspark.sources.tables import (
    CO2_EMISSIONS,
    FEED_RESPONSES,
    PRIVATE_CONSUMPTION,
    PRODUCTION_FORECASTS,
    WEATHER_FORECASTS,
)
from gridspark.sources.warehouse import Warehouse, _write
from tests.support import (
    Stopped,
    assert_same_table,
    files_by_partition,
    append_file,
    make_response,
    collect_rows,
    run_sql,
    stop,
    utc,
)

SUNDAY = date(2025, 11, 16)
MONDAY = date(2025, 11, 17)
WEDNESDAY = date(2025, 11, 19)
LOADED_AT = utc("2025-11-10")


def assert_rollups_current(warehouse):
    for rollup in ROLLUPS:
        recomputed_df = rollup.of(warehouse.read(rollup.source))
        assert_same_table(
            warehouse.read(rollup.table).toArrow(), recomputed_df.toArrow()
        )


def make_co2_response(response_id, month_day, value, fetched):
    record = {
        "Minutes5UTC": f"2025-{month_day}T00:00",
        "PriceArea": "Z",
        "CO2Emission": value,
    }
    return make_response(response_id, feeds.CO2, {"records": [record]}, fetched)


def test_interrupted_cycle_resumes_and_tables_are_complete_after_two_days(
    spark, small_dir, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, tmp_path, small_dir)
    morning_counts = dict(
        collect_rows(
            daily.run_daily_cycle(warehouse, SUNDAY, morning_only=True), "step", "items"
        )
    )
    assert set(morning_counts) == {
        "weather",
        "gas",
        "missed_prices",
        "forecast",
        "morning_briefing",
    }
    assert morning_counts["forecast"] == 24 * morning_counts["morning_briefing"] > 0
    assert max(collect_rows(warehouse.read(WEATHER_FORECASTS), "created_at")) < (
        utc("2025-11-16T07:15"),
    )

    with monkeypatch.context() as completed_step_patch:
        completed_step_patch.setattr(forecast, "forecast_tomorrow", stop)
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            patch.setattr(briefings, "queue_evening_messages", stop)
            daily.run_daily_cycle(warehouse, SUNDAY)
        steps = collect_rows(daily.run_daily_cycle(warehouse, SUNDAY), "step")
    assert len(steps) == len(set(steps)) == 9
    assert daily.run_daily_cycle(warehouse, MONDAY).count() == 9

    reference_queries = [
        (CO2_EMISSIONS, loading_sql.LOADED_CO2),
        (PRIVATE_CONSUMPTION, loading_sql.LOADED_CONSUMPTION),
        (PRODUCTION_FORECASTS, loading_sql.LOADED_PRODUCTION),
    ]
    for table, sql in reference_queries:
        assert_same_table(warehouse.read(table).toArrow(), run_sql(small_dir, sql))

    assert_rollups_current(warehouse)

    tuesday_filter = "local_day = '2025-11-18' AND status = 'ok'"
    expected = run_sql(
        small_dir,
        f"FROM ({briefings_sql.BRIEFING_AFTER_LOADING}) WHERE {tuesday_filter}",
    )
    briefings_df = spark.read.parquet(
        f"{tmp_path}/{briefings.EVENING_BRIEFINGS}.parquet"
    ).filter(tuesday_filter)
    assert len(expected) > 0
    assert_same_table(briefings_df.select(expected.column_names).toArrow(), expected)


def test_no_data_loss_from_late_arrivals_rows_split_across_runs_or_missed_days(
    warehouse_with, monkeypatch
):
    def make_production_response(response_id, forecast_type, value, fetched):
        record = {
            "HourUTC": "2025-11-17T12:00",
            "PriceArea": "Z",
            "ForecastType": forecast_type,
        }
        return make_response(
            response_id,
            feeds.PRODUCTION,
            {"records": [record | {"ForecastDayAhead": value}]},
            fetched,
        )

    # Sunday's evening run is at 21:15 UTC, between these two fetch times.
    responses = [
        make_production_response(1, "Onshore Wind", 500, "2025-11-16T21:14"),
        make_production_response(2, "Solar", 70, "2025-11-16T21:16"),
    ]
    warehouse = warehouse_with(
        price_areas=[("Z", "west", "sea", "east")],
        co2_emissions=[
            (utc(f"2025-{month}-01"), "Z", 1.0, LOADED_AT)
            for month in ("09", "10", "11")
        ],
        feed_responses=responses,
    )
    empty_df = warehouse.spark.range(0)
    monkeypatch.setattr(forecast, "forecast_tomorrow", lambda *_: empty_df)
    monkeypatch.setattr(briefings, "queue_morning_messages", lambda *_: empty_df)
    monkeypatch.setattr(briefings, "queue_evening_messages", lambda *_: empty_df)
    daily.run_daily_cycle(warehouse, SUNDAY)
    files_before = files_by_partition(warehouse.root, CO2_DAILY.table)

    append_file(
        warehouse.snapshot,
        FEED_RESPONSES,
        [make_co2_response(3, "10-02", 9, "2025-11-16T21:10")],
    )
    step_counts = dict(
        collect_rows(daily.run_daily_cycle(warehouse, WEDNESDAY), "step", "items")
    )
    assert (step_counts["nightly_load"], step_counts["rollup_refresh"]) == (2, 1)
    assert collect_rows(warehouse.read(CO2_EMISSIONS), "co2_g_per_kwh") == [
        (1,),
        (1,),
        (1,),
        (9,),
    ]
    assert collect_rows(
        warehouse.read(PRODUCTION_FORECASTS), *PRODUCTION_FORECASTS.measures
    ) == [(500, None, 70)]
    assert_rollups_current(warehouse)
    files_after = files_by_partition(warehouse.root, CO2_DAILY.table)
    assert [
        month for month in files_after if files_after[month] != files_before[month]
    ] == ["2025-10-01"]


def test_changed_days_stay_pending_until_rollups_are_repaired(warehouse_with):
    warehouse = warehouse_with(co2_emissions=[(LOADED_AT, "Z", 1.0, LOADED_AT)])
    catch_up.repair_rollups(warehouse)
    for response_id, month_day in enumerate(("09-05", "11-10")):
        append_file(
            warehouse.snapshot,
            FEED_RESPONSES,
            [make_co2_response(response_id, month_day, 7, "2025-11-16T10:00")],
        )
        assert (
            catch_up.load_new_responses(warehouse, [feeds.CO2_FEED], utc("2025-11-17"))
            == 1
        )
    assert [catch_up.repair_rollups(warehouse) for _ in range(2)] == [1, 0]
    assert collect_rows(warehouse.read(CO2_DAILY.table), "avg_co2") == [(7,), (7,)]


def test_first_cycle_writes_historical_partitions_once_unless_updated_by_a_load(
    warehouse_with, monkeypatch
):
    written_months = []
    warehouse = warehouse_with(
        price_areas=[("Z", "west", "sea", "east")],
        co2_emissions=[
            (utc(f"2025-{month}-01"), "Z", 1.0, LOADED_AT)
            for month in ("08", "09", "11")
        ],
        feed_responses=[make_co2_response(1, "09-01", 9, "2025-11-16T10:00")],
    )

    def spy_write(table, df, *args, **kwargs):
        if table is CO2_EMISSIONS:
            written_months.extend(ts.month for (ts,) in collect_rows(df, "ts"))
        _write(table, df, *args, **kwargs)

    empty_df = warehouse.spark.range(0)
    monkeypatch.setattr("gridspark.sources.warehouse._write", spy_write)
    monkeypatch.setattr(daily, "_morning_steps", lambda *_: [])
    monkeypatch.setattr(briefings, "queue_evening_messages", lambda *_: empty_df)
    assert (
        dict(collect_rows(daily.run_daily_cycle(warehouse, SUNDAY), "step", "items"))[
            "compaction"
        ]
        == 2
    )
    assert [
        value
        for _, value in collect_rows(
            warehouse.read(CO2_EMISSIONS), "ts", "co2_g_per_kwh"
        )
    ] == [1, 9, 1]
    assert [
        warehouse.is_compact(CO2_EMISSIONS, date(2025, month, 1))
        for month in (8, 9, 11)
    ] == [True, True, False]
    assert written_months.count(8) == written_months.count(11) == 1
