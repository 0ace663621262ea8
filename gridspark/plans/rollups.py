"""Queries that build, refresh and serve the materialized rollups."""

from pyspark.sql import DataFrame, SparkSession

from gridspark.functions.periods import Period
from gridspark.jobs import rollups as jobs
from gridspark.operators import rollups
from gridspark.operators.series import union_by_name
from gridspark.plans.inputs import AS_OF, LAST_BUILD, open_warehouse


def prices_daily(
    spark: SparkSession, data_dir: str, *, warehouse_dir=None
) -> DataFrame:
    """Materialize the mean, minimum and maximum consumer price per UTC day and zone."""
    return _build_rollup(spark, data_dir, warehouse_dir, rollups.PRICES_DAILY)


def prices_hourly(
    spark: SparkSession, data_dir: str, *, warehouse_dir=None
) -> DataFrame:
    """Materialize the mean price per hour and zone, putting hourly and 15-minute prices on one grain."""
    return _build_rollup(spark, data_dir, warehouse_dir, rollups.PRICES_HOURLY)


def co2_daily(spark: SparkSession, data_dir: str, *, warehouse_dir=None) -> DataFrame:
    """Materialize the mean, minimum and maximum carbon intensity per UTC day and zone."""
    return _build_rollup(spark, data_dir, warehouse_dir, rollups.CO2_DAILY)


def consumption_daily_municipality(
    spark: SparkSession, data_dir: str, *, warehouse_dir=None
) -> DataFrame:
    """Materialize total household consumption per UTC day and municipality."""
    return _build_rollup(
        spark, data_dir, warehouse_dir, rollups.CONSUMPTION_BY_MUNICIPALITY
    )


def consumption_daily_heating(
    spark: SparkSession, data_dir: str, *, warehouse_dir=None
) -> DataFrame:
    """Materialize total household consumption per UTC day and heating category."""
    return _build_rollup(spark, data_dir, warehouse_dir, rollups.CONSUMPTION_BY_HEATING)


def refresh_rollups(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of=AS_OF,
    last_build=LAST_BUILD,
    warehouse_dir=None
) -> DataFrame:
    """Recompute the recent buckets of the five rollups and return all their rows in long format.

    Any rollup missing from the warehouse is first built from the rows loaded before ``last_build``.
    """
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    jobs.build_missing_rollups(warehouse, last_build)
    jobs.refresh_rollups(warehouse, as_of)
    return union_by_name(
        rollups.to_long_format(rollup, warehouse.read(rollup.table))
        for rollup in rollups.ROLLUPS
    )


def realtime_prices_hourly(
    spark: SparkSession, data_dir: str, *, watermark=LAST_BUILD, warehouse_dir=None
) -> DataFrame:
    """Materialize the hourly rollup as of the watermark, and compute later hours from raw rows."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    before_watermark = Period(end=watermark)
    jobs.build_rollups(
        warehouse,
        [rollups.PRICES_HOURLY],
        buckets=before_watermark,
        loaded=before_watermark,
    )
    return jobs.realtime_prices_hourly(warehouse, watermark)


def _build_rollup(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    rollup: rollups.Rollup,
):
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    jobs.build_rollups(warehouse, [rollup])
    return warehouse.read(rollup.table)
