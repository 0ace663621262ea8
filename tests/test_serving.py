"""Tests for serving dashboard requests from stored rollups plus the hours not yet materialized."""

from datetime import date
from pathlib import Path

import pytest

from gridspark.functions.periods import DAY
from gridspark.jobs import dashboard, rollups
from gridspark.operators.rollups import PRICES_HOURLY
from gridspark.plans import dashboard as queries
from gridspark.plans.inputs import AS_OF
from gridspark.sources.tables import SPOT_PRICES
from tests.support import append_file, collect_rows, utc

ZONES = [(zone, "west", "sea", "east") for zone in ("A", "Stopped")]


def make_price_rows(zone, prices_by_time):
    return [
        (utc(f"2025-{time}"), zone, price, utc("2025-11-01"))
        for time, price in prices_by_time.items()
    ]


@pytest.fixture
def warehouse(warehouse_with):
    active = make_price_rows("A", {"11-14T10:00": 800, "11-15T10:00": 1600})
    inactive = make_price_rows(
        "Stopped", {"03-30T10:00": 8, "03-31T10:00": 1600, "04-01T10:00": 800}
    )
    consumption = [
        (utc("2025-10-05"), code, "House", "Andet", code * 1e6, utc("2025-11-01"))
        for code in (1, 2, 3)
    ]
    warehouse = warehouse_with(
        price_areas=ZONES,
        spot_prices=active + inactive,
        private_consumption=consumption,
    )
    rollups.build_rollups(warehouse)
    return warehouse


def test_new_prices_are_served_without_refresh_and_requests_are_read_only(
    spark, warehouse
):
    def get_duration_curve(as_of):
        request = {
            "dataset": "duration_curve",
            "zones": ["A"],
            "as_of": as_of,
            "warehouse_dir": warehouse.root,
        }
        return collect_rows(
            queries.serve_dashboard(spark, warehouse.snapshot, **request), "avg_price"
        )

    def get_file_mtimes():
        return {
            file: file.stat().st_mtime_ns for file in Path(warehouse.root).rglob("*")
        }

    append_file(
        warehouse.snapshot, SPOT_PRICES, make_price_rows("A", {"11-16T10:00": 2400})
    )
    assert get_duration_curve(AS_OF + 5 * DAY) == [(1,), (2,), (3,)]
    rollups.refresh_rollups(warehouse, AS_OF, [PRICES_HOURLY])
    mtimes_before = get_file_mtimes()
    # The first row is behind the watermark, so the stored hourly value is served until the next refresh.
    append_file(
        warehouse.snapshot,
        SPOT_PRICES,
        make_price_rows("A", {"11-14T10:15": 0, "11-15T10:15": 4800}),
    )
    assert (
        get_duration_curve(AS_OF)
        == get_duration_curve(AS_OF + 5 * DAY)
        == [(1,), (3,), (4,)]
    )
    assert get_file_mtimes() == mtimes_before


def test_kpi_summary_includes_zone_inactive_for_months(warehouse, monkeypatch):
    expected = [("A", date(2025, 11, 15), 2, 1), ("Stopped", date(2025, 4, 1), 1, 2)]
    for stored_rollups, max_named_zones in ((True, 1000), (False, 1000), (False, 0)):
        monkeypatch.setattr(dashboard, "MAX_NAMED_ZONES", max_named_zones)
        kpi_df = dashboard.Dashboard(warehouse, AS_OF, stored_rollups).kpi_summary()
        assert (
            collect_rows(kpi_df, "price_area", "price_day", "price_now", "price_prev")
            == expected
        )


def test_filters_remove_rows_without_changing_values(warehouse):
    top_df = dashboard.query_dataset(
        warehouse, AS_OF, "top_municipalities", municipalities=[2], zones=["A"]
    )
    assert collect_rows(top_df, "place", "municipality_code", "gwh") == [(2, 2, 2)]
    assert dashboard.query_dataset(
        warehouse, AS_OF, "latest_day_ahead", zones=["Stopped"]
    ).isEmpty()
    with pytest.raises(ValueError, match="none of"):
        dashboard.query_dataset(warehouse, AS_OF, "rollup")
