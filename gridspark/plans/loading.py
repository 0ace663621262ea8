"""Queries for feed ingestion, data quality audits and table maintenance."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridspark.functions.periods import utc_month_start
from gridspark.jobs import compaction, ingest, inspection
from gridspark.operators import audits, market
from gridspark.operators.rollups import LOOKBACK_DAYS, with_consumer_price
from gridspark.plans.inputs import AS_OF, load_hourly_series, open_warehouse, read
from gridspark.sources import feeds
from gridspark.sources.tables import MARKET_TABLES, PRIVATE_CONSUMPTION

CURRENT_MONTH = utc_month_start(AS_OF)


def ingest_spot_prices(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month=None,
    last_month=None,
    warehouse_dir=None,
) -> DataFrame:
    """Load the hourly and quarter-hourly price feeds; return all stored prices, with and without VAT."""
    spot_prices = _ingest(
        spark, data_dir, feeds.PRICE_FEED, first_month, last_month, warehouse_dir
    )
    prices = with_consumer_price(spot_prices)
    return prices.select(
        "ts", "price_area", "spot_price_dkk_mwh", "price_dkk_kwh", "created_at"
    )


def ingest_production_forecasts(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month=None,
    last_month=None,
    warehouse_dir=None,
) -> DataFrame:
    """Load wind and solar forecasts as one row per hour and zone; return the stored table."""
    return _ingest(
        spark, data_dir, feeds.PRODUCTION_FEED, first_month, last_month, warehouse_dir
    )


def ingest_co2(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month=None,
    last_month=None,
    warehouse_dir=None,
) -> DataFrame:
    """Load five-minute carbon intensity without filtering by zone; return the stored table."""
    return _ingest(
        spark, data_dir, feeds.CO2_FEED, first_month, last_month, warehouse_dir
    )


def ingest_consumption(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month=None,
    last_month=None,
    warehouse_dir=None,
) -> DataFrame:
    """Upsert late-arriving and revised household consumption; return the stored table."""
    return _ingest(
        spark, data_dir, feeds.CONSUMPTION_FEED, first_month, last_month, warehouse_dir
    )


def ingest_weather(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month=None,
    last_month=None,
    warehouse_dir=None,
) -> DataFrame:
    """Load archived and live weather forecasts per site; return the stored table."""
    return _ingest(
        spark, data_dir, feeds.WEATHER_FEED, first_month, last_month, warehouse_dir
    )


def ingest_weather_vintage(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month=None,
    last_month=None,
    warehouse_dir=None,
) -> DataFrame:
    """Load day-ahead wind forecasts per site; return the stored table."""
    return _ingest(
        spark, data_dir, feeds.VINTAGE_FEED, first_month, last_month, warehouse_dir
    )


def ingest_gas(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month=None,
    last_month=None,
    warehouse_dir=None,
) -> DataFrame:
    """Load daily gas closing prices; return the stored table."""
    return _ingest(
        spark, data_dir, feeds.GAS_FEED, first_month, last_month, warehouse_dir
    )


def nightly_ingest(
    spark: SparkSession, data_dir: str, *, month=CURRENT_MONTH, warehouse_dir=None
) -> DataFrame:
    """Reload one month of the four market feeds and count the inserted and updated rows."""
    return ingest.nightly_ingest(open_warehouse(spark, data_dir, warehouse_dir), month)


def backfill_history(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month=ingest.HISTORY_START,
    last_month=CURRENT_MONTH,
    warehouse_dir=None,
) -> DataFrame:
    """Backfill each feed and month with no successful load logged, and return the outcomes."""
    return ingest.backfill(
        open_warehouse(spark, data_dir, warehouse_dir), first_month, last_month
    )


def compact_history(
    spark: SparkSession, data_dir: str, *, as_of=AS_OF, warehouse_dir=None
) -> DataFrame:
    """Compress and cluster months past the compaction cutoff; return control totals for all months."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    compaction.compact_history(warehouse, as_of)
    return compaction.compute_control_totals(warehouse, as_of)


def response_audit(
    spark: SparkSession, data_dir: str, *, warehouse_dir=None
) -> DataFrame:
    """Count failed requests, malformed bodies, duplicates and invalid records per dataset."""
    return inspection.audit_responses(open_warehouse(spark, data_dir, warehouse_dir))


def consumption_revisions(
    spark: SparkSession, data_dir: str, *, warehouse_dir=None
) -> DataFrame:
    """List the consumption rows that loading the landed responses would insert or update."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    changes = inspection.preview_changes(warehouse, feeds.CONSUMPTION_FEED)
    return changes.select(
        *PRIVATE_CONSUMPTION.key,
        "change_type",
        col("old.consumption_kwh").alias("old_kwh"),
        col("new.consumption_kwh").alias("new_kwh"),
        col("new.origin.fetched_at"),
    )


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows that arrived after the rollup lookback window, and the resulting stale buckets."""
    source_tables = [table for table in MARKET_TABLES if table.name in LOOKBACK_DAYS]
    return audits.late_arrivals(
        [(table, read(spark, data_dir, table)) for table in source_tables]
    )


def price_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gaps in each zone's hourly prices, which shift the row-based lags used in training."""
    return audits.price_gaps(load_hourly_series(spark, data_dir))


def row_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for the four market tables, plus their total."""
    return market.count_table_rows(
        {table.name: read(spark, data_dir, table) for table in MARKET_TABLES}
    )


def _ingest(
    spark: SparkSession,
    data_dir: str,
    feed: feeds.Feed,
    first_month: date | None,
    last_month: date | None,
    warehouse_dir: str | None,
) -> DataFrame:
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    ingest.load_feed(warehouse, feed, first_month, last_month)
    return warehouse.read(feed.table)
