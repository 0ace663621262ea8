"""Streaming queries that process the files in the landing directory and return their output table."""

from pyspark.sql import DataFrame, SparkSession

from gridspark.operators.rollups import (
    PRICES_DAILY,
    PRICES_HOURLY,
    READINGS_BY_MUNICIPALITY,
)
from gridspark.plans.inputs import open_warehouse
from gridspark.sources.feeds import CONSUMPTION_FEED, PRICE_FEED
from gridspark.streaming import monitoring, rollups
from gridspark.streaming.batches import Landing
from gridspark.streaming.ingest import stream_feed


def stream_ingest_consumption(
    spark: SparkSession, data_dir: str, *, warehouse_dir=None
) -> DataFrame:
    """Upsert new, late and revised consumption records as they arrive; return the daily rollup."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    stream_feed(
        warehouse, Landing(data_dir), CONSUMPTION_FEED, [READINGS_BY_MUNICIPALITY]
    )
    return warehouse.read(READINGS_BY_MUNICIPALITY.table)


def stream_ingest_prices(
    spark: SparkSession, data_dir: str, *, warehouse_dir=None
) -> DataFrame:
    """Upsert records from both price feeds as they arrive; return the hourly rollup."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    stream_feed(warehouse, Landing(data_dir), PRICE_FEED, [PRICES_HOURLY])
    return warehouse.read(PRICES_HOURLY.table)


def stream_co2_daily(
    spark: SparkSession, data_dir: str, *, warehouse_dir=None
) -> DataFrame:
    """Maintain daily carbon intensity per zone, allowing three days of lateness."""
    return rollups.stream_co2_daily(
        open_warehouse(spark, data_dir, warehouse_dir), Landing(data_dir)
    )


def stream_consumption_heating(
    spark: SparkSession, data_dir: str, *, warehouse_dir=None
) -> DataFrame:
    """Maintain daily consumption per heating category, allowing ten days of lateness."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    return rollups.stream_consumption_heating(warehouse, Landing(data_dir))


def stream_prices_daily(
    spark: SparkSession, data_dir: str, *, warehouse_dir=None
) -> DataFrame:
    """Maintain the daily price rollup from a stream, deduplicating rows and tolerating out-of-order data."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    return rollups.stream_rollup(warehouse, Landing(data_dir), PRICES_DAILY)


def stream_forecast_errors(
    spark: SparkSession, data_dir: str, *, warehouse_dir=None
) -> DataFrame:
    """Maintain each zone's daily forecast error from the prediction and price streams."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    return monitoring.stream_forecast_errors(warehouse, Landing(data_dir))


def stream_price_alerts(
    spark: SparkSession, data_dir: str, *, warehouse_dir=None
) -> DataFrame:
    """Raise negative-price and expensive-day alerts as prices arrive; return the active alerts."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    return monitoring.stream_price_alerts(warehouse, Landing(data_dir))
