from datetime import date

from gridspark.functions.periods import Period
from gridspark.jobs import rollups as jobs
from gridspark.jobs.dashboard import DATASETS
from gridspark.operators.rollups import (
    CONSUMPTION_BY_HEATING,
    PRICES_DAILY,
    PRICES_HOURLY,
)
from gridspark.plans import dashboard, dashboard_sql
from tests.support import (
    assert_same_table,
    files_by_partition,
    collect_rows,
    run_sql,
    utc,
)

NOW = utc("2025-11-15T08:30")


def test_refresh_window_covers_only_complete_buckets():
    assert PRICES_HOURLY.refresh_window(NOW) == Period(
        utc("2025-11-12T09:00"), utc("2025-11-15T07:00")
    )
    assert PRICES_DAILY.refresh_window(NOW) == Period(
        utc("2025-11-13"), utc("2025-11-15")
    )
    assert CONSUMPTION_BY_HEATING.refresh_window(NOW) == Period(
        utc("2025-11-06"), utc("2025-11-15")
    )


def test_refresh_preserves_older_buckets_and_is_idempotent(warehouse_with):
    days = ["2024-05-01", "2025-11-12", "2025-11-13"]
    initial_rows = [
        (utc(f"{day}T01:00"), "Z", 800.0, utc("2025-11-01")) for day in days
    ]
    late_rows = [
        (utc(f"{day}T02:00"), "Z", 2400.0, NOW)
        for day in (*days, "2025-11-14", "2025-11-15")
    ]
    warehouse = warehouse_with(spot_prices=initial_rows + late_rows)
    jobs.build_rollups(warehouse, [PRICES_DAILY], loaded=Period(end=NOW))
    old_partition_files = files_by_partition(warehouse.root, PRICES_DAILY.table)[
        "2024-05-01"
    ]
    for _ in range(2):
        jobs.refresh_rollups(warehouse, NOW, [PRICES_DAILY])
        assert collect_rows(warehouse.read(PRICES_DAILY.table), "day", "avg_price") == [
            (date(2024, 5, 1), 1.0),
            (date(2025, 11, 12), 1.0),
            (date(2025, 11, 13), 2.0),
            (date(2025, 11, 14), 3.0),
        ]
    assert (
        files_by_partition(warehouse.root, PRICES_DAILY.table)["2024-05-01"]
        == old_partition_files
    )


def test_publishing_from_stored_rollups_overwrites_previous_datasets(
    spark, small_dir, odd_dir, tmp_path
):
    dirs = {
        "output_dir": str(tmp_path / "site"),
        "warehouse_dir": str(tmp_path / "warehouse"),
    }
    dashboard.publish_dashboard(spark, small_dir, **dirs)
    dashboard.publish_dashboard(spark, odd_dir, **dirs)
    for name in DATASETS:
        published_df = spark.read.parquet(f"{dirs['output_dir']}/{name}.parquet")
        assert_same_table(
            published_df.toArrow(), run_sql(odd_dir, dashboard_sql.DATASETS[name])
        )
