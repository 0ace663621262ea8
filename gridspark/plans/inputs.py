"""Default timestamps and table access helpers shared by the predefined queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from gridspark.functions.periods import Period
from gridspark.operators.rollups import PRICES_HOURLY, Rollup
from gridspark.operators.series import price_series
from gridspark.session import new_scratch_path
from gridspark.sources.tables import Snapshot, Table
from gridspark.sources.warehouse import Warehouse

# Default as-of timestamp. No query reads the system clock, so results are reproducible.
AS_OF = datetime(2025, 11, 15, 8, tzinfo=UTC)
# Default timestamp of the last full rollup build.
LAST_BUILD = datetime(2025, 11, 13, tzinfo=UTC)


def read(
    spark: SparkSession, data_dir: str, table: Table, *periods: Period
) -> DataFrame:
    return Snapshot(spark, data_dir).read(table, *periods)


def compute_rollup(
    spark: SparkSession, data_dir: str, rollup: Rollup, *periods: Period
) -> DataFrame:
    return rollup.of(read(spark, data_dir, rollup.source, *periods))


def load_hourly_series(
    spark: SparkSession, data_dir: str, *periods: Period
) -> DataFrame:
    return price_series(compute_rollup(spark, data_dir, PRICES_HOURLY, *periods))


def open_warehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> Warehouse:
    return Warehouse(spark, warehouse_dir or new_scratch_path(spark), snapshot=data_dir)
