"""Queries for the evening and morning briefings, their components, and the full daily pipeline."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from gridspark.functions.periods import delivery_day
from gridspark.jobs import briefings as jobs
from gridspark.jobs import daily, ingest
from gridspark.operators import briefing
from gridspark.operators.evaluation import get_latest_predictions
from gridspark.operators.series import union_by_name
from gridspark.plans.inputs import AS_OF, open_warehouse, read
from gridspark.session import run_concurrently
from gridspark.sources.feeds import PRICE_FEED, PRODUCTION_FEED
from gridspark.sources.tables import (
    PRICE_PREDICTIONS,
    PRODUCTION_FORECASTS,
    SPOT_PRICES,
)

TOMORROW = delivery_day(AS_OF)
# Default time of the evening run that processes the backlog of responses landed since ``AS_OF``.
CATCH_UP_EVENING = datetime(2025, 11, 17, 21, 15, tzinfo=UTC)


def evening_briefing(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of=AS_OF,
    first_day=None,
    warehouse_dir=None
) -> DataFrame:
    """Store each zone's daily price extremes, cheapest and greenest hours, charging cost and alerts."""
    return jobs.build_evening_briefings(
        open_warehouse(spark, data_dir, warehouse_dir), as_of, first_day
    )


def forecast_briefing(
    spark: SparkSession, data_dir: str, *, warehouse_dir=None
) -> DataFrame:
    """Store briefing metrics based on the latest predictions, separately from official prices."""
    return jobs.build_morning_briefings(open_warehouse(spark, data_dir, warehouse_dir))


def briefing_messages(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of=AS_OF,
    first_day=None,
    warehouse_dir=None
) -> DataFrame:
    """Render both briefings as chat messages and queue them in the public and private outboxes."""
    job_args = (
        open_warehouse(spark, data_dir, warehouse_dir),
        first_day,
        delivery_day(as_of),
    )
    tasks = [
        lambda: jobs.queue_evening_messages(*job_args),
        lambda: jobs.queue_morning_messages(*job_args),
    ]
    return union_by_name(run_concurrently(spark, tasks))


def landing_to_briefing(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of=CATCH_UP_EVENING,
    first_day=TOMORROW,
    warehouse_dir=None
) -> DataFrame:
    """Ingest all landed prices and production forecasts, then build briefings for the newly published days."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    ingest.load_feeds(warehouse, [PRICE_FEED, PRODUCTION_FEED])
    return jobs.build_evening_briefings(warehouse, as_of, first_day)


def daily_cycle(
    spark: SparkSession,
    data_dir: str,
    *,
    day=TOMORROW,
    morning_only=False,
    warehouse_dir=None
) -> DataFrame:
    """Run one day's ingestion, forecast, briefings and maintenance, and return the step log."""
    return daily.run_daily_cycle(
        open_warehouse(spark, data_dir, warehouse_dir), day, morning_only
    )


def briefing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the evening briefing's hourly table: price, bar level, cheapest-window flag, wind and solar."""
    return briefing.evening_hour_table(
        _read_market_hours_with_production(spark, data_dir)
    )


def forecast_briefing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the morning briefing's hourly table for every day with complete predictions."""
    predictions = get_latest_predictions(read(spark, data_dir, PRICE_PREDICTIONS))
    return briefing.forecast_hour_table(briefing.predicted_hours(predictions))


def cheapest_window(
    spark: SparkSession, data_dir: str, *, hours=briefing.RUN_HOURS
) -> DataFrame:
    """Return the cheapest consecutive hours per zone and day, with the EV charging cost in that window."""
    return briefing.cheapest_windows(_read_market_hours(spark, data_dir), hours)


def greenest_window(
    spark: SparkSession, data_dir: str, *, hours=briefing.RUN_HOURS
) -> DataFrame:
    """Return the consecutive priced hours with the highest wind and solar output per zone and day."""
    return briefing.greenest_windows(
        _read_market_hours_with_production(spark, data_dir), hours
    )


def negative_price_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each day's consecutive negative-price hours into labelled ranges."""
    return briefing.negative_ranges(_read_market_hours(spark, data_dir))


def expensive_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's price with the zone's 30-day baseline and flag ratios of 1.5 or more."""
    return briefing.expensive_days(_read_market_hours(spark, data_dir))


def _read_market_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return briefing.market_hours(read(spark, data_dir, SPOT_PRICES))


def _read_market_hours_with_production(spark: SparkSession, data_dir: str) -> DataFrame:
    production = read(spark, data_dir, PRODUCTION_FORECASTS)
    return briefing.market_hours(read(spark, data_dir, SPOT_PRICES), production)
