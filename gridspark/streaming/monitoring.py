"""Streaming monitoring of forecast errors and price alerts, updated as new rows arrive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    isnotnull,
    struct,
    try_divide,
)

from gridspark.functions.clock import hour_start, utc_day
from gridspark.functions.numbers import consumer_price
from gridspark.functions.periods import DAY, merge_periods
from gridspark.operators import briefing
from gridspark.operators.series import union_by_name
from gridspark.sources.tables import PRICE_PREDICTIONS, SPOT_PRICES, Table
from gridspark.sources.warehouse import Warehouse
from gridspark.streaming.batches import LAST_BATCH, Landing, accumulate, added

_HOURLY_TOTAL_COLUMNS = {
    "ts": "timestamp",
    "price_area": "string",
    "price_sum": "double",
    "price_count": "bigint",
}
_PREDICTION_SCHEMA = (
    "struct<predicted_at: timestamp, model_version: string, predicted_price: double>"
)
_PRICE_MERGE_FUNCTIONS = {"price_sum": added, "price_count": added}

PRICE_HOURS = Table(
    "live_price_hours",
    _HOURLY_TOTAL_COLUMNS,
    key=("ts", "price_area"),
    time="ts",
    monthly=True,
    bookkeeping=LAST_BATCH,
)
MATCHED_HOURS = Table(
    "live_matched_hours",
    _HOURLY_TOTAL_COLUMNS | {"receipt": _PREDICTION_SCHEMA},
    key=("ts", "price_area"),
    time="ts",
    monthly=True,
    bookkeeping=LAST_BATCH,
)
FORECAST_ERRORS = Table(
    "live_forecast_errors",
    {
        "price_area": "string",
        "day": "date",
        "receipt_hours": "bigint",
        "scored_hours": "bigint",
        "mae": "double",
        "max_error": "double",
    },
    key=("price_area", "day"),
    time="day",
    monthly=True,
)
PRICE_ALERTS = Table(
    "live_price_alerts",
    {
        "price_area": "string",
        "local_day": "date",
        "alert": "string",
        "amount": "double",
    },
    key=("price_area", "local_day", "alert"),
    time="local_day",
    monthly=True,
)


def stream_forecast_errors(warehouse: Warehouse, landing: Landing) -> DataFrame:
    """Maintain the daily forecast error per zone from the prediction and price streams.

    Both streams are merged into one row per zone and hour. Unlike a stream-stream join, this allows either
    side to arrive arbitrarily late and lets a newer prediction or another quarter-hour price update its hour.
    """
    abs_error = F.abs(
        col("receipt.predicted_price") - try_divide("price_sum", "price_count")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_df = batch_df.groupBy(*MATCHED_HOURS.key).agg(
            *_price_aggregates(), F.max("receipt").alias("receipt")
        )
        merge_functions = _PRICE_MERGE_FUNCTIONS | {"receipt": greatest}
        if updated_periods := accumulate(
            warehouse, MATCHED_HOURS, totals_df, batch_id, merge_functions
        ):
            hourly_df = warehouse.read(MATCHED_HOURS, *updated_periods).filter(
                isnotnull("receipt")
            )
            daily_df = hourly_df.groupBy("price_area", utc_day("ts").alias("day")).agg(
                count("*").alias("receipt_hours"),
                count(abs_error).alias("scored_hours"),
                avg(abs_error).alias("mae"),
                F.max(abs_error).alias("max_error"),
            )
            warehouse.replace(FORECAST_ERRORS, daily_df, *updated_periods)

    prediction = struct("predicted_at", "model_version", "predicted_price").alias(
        "receipt"
    )
    predictions_df = landing.stream(warehouse.spark, PRICE_PREDICTIONS).select(
        "ts", "price_area", prediction
    )
    combined_df = union_by_name(
        [_read_price_stream(warehouse, landing), predictions_df]
    )
    landing.run(warehouse, FORECAST_ERRORS.name, combined_df, process_batch)
    return warehouse.read(FORECAST_ERRORS)


def stream_price_alerts(warehouse: Warehouse, landing: Landing) -> DataFrame:
    """Maintain the negative-price and expensive-day alerts, removing those that no longer apply.

    A price affects its own local day and the baseline of the next thirty days, so each micro-batch
    recomputes the alerts for those days.
    """
    # Pad by one day to cover the offset between UTC and local days.
    margin = briefing.BASELINE_SPAN + DAY

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_df = batch_df.groupBy(*PRICE_HOURS.key).agg(*_price_aggregates())
        if updated_periods := accumulate(
            warehouse, PRICE_HOURS, totals_df, batch_id, _PRICE_MERGE_FUNCTIONS
        ):
            alert_periods = merge_periods(
                period.widened(after=margin) for period in updated_periods
            )
            input_periods = [period.widened(before=margin) for period in alert_periods]
            alerts_df = briefing.price_alerts(
                briefing.hours_from_totals(warehouse.read(PRICE_HOURS, *input_periods))
            )
            warehouse.replace(
                PRICE_ALERTS,
                alerts_df.filter(PRICE_ALERTS.during(*alert_periods)),
                *alert_periods,
            )

    landing.run(
        warehouse,
        PRICE_ALERTS.name,
        _read_price_stream(warehouse, landing),
        process_batch,
    )
    return warehouse.read(PRICE_ALERTS)


def _read_price_stream(warehouse: Warehouse, landing: Landing) -> DataFrame:
    prices_df = landing.stream(warehouse.spark, SPOT_PRICES)
    return prices_df.select(
        hour_start("ts").alias("ts"), "price_area", consumer_price().alias("price")
    )


def _price_aggregates() -> list[Column]:
    return [F.sum("price").alias("price_sum"), count("price").alias("price_count")]
