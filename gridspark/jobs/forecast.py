"""Jobs that train the production model and forecast next-day prices."""

import logging
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    col,
    count,
    isnotnull,
    lit,
    when,
    zeroifnull,
)

from gridspark.functions.clock import forecastable_hours
from gridspark.functions.numbers import abs_error
from gridspark.functions.periods import ALL_TIME, DAY, Period, delivery_day
from gridspark.models import boosted
from gridspark.models.boosted import PRODUCTION_SETTINGS
from gridspark.models.registry import ModelRegistry
from gridspark.models.trees import BoostSettings
from gridspark.operators import features, upsert
from gridspark.operators.features import TARGET, ZONE_HOUR
from gridspark.operators.rollups import PRICES_HOURLY
from gridspark.operators.series import price_series
from gridspark.session import run_concurrently
from gridspark.sources.tables import (
    GAS_PRICES,
    PRICE_AREAS,
    PRICE_PREDICTIONS,
    SPOT_PRICES,
    WEATHER_FORECASTS,
    Snapshot,
)
from gridspark.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def read_feature_inputs(
    source: Snapshot | Warehouse, hours: Period = ALL_TIME
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the price series, zone weather and gas closing prices needed to build features for ``hours``."""
    prices = price_series(
        PRICES_HOURLY.of(source.read(SPOT_PRICES, features.lag_lookback_period(hours)))
    )
    weather = features.weather_by_zone(
        source.read(WEATHER_FORECASTS, hours), source.read(PRICE_AREAS)
    )
    return prices, weather, source.read(GAS_PRICES)


def build_labelled_rows(source: Snapshot | Warehouse) -> DataFrame:
    """Build the training rows that have a non-null target price."""
    return features.training_features(*read_feature_inputs(source)).filter(
        isnotnull(TARGET)
    )


def train(
    warehouse: Warehouse,
    version_date: date,
    settings: BoostSettings = PRODUCTION_SETTINGS,
) -> DataFrame:
    """Train on the full history, save the model versioned by date, and return training metrics per zone.

    If the version already exists, it is evaluated without being retrained.
    """
    version = version_date.isoformat()
    registry = ModelRegistry(warehouse)
    training_df = warehouse.publish("training/rows", build_labelled_rows(warehouse))
    if version in registry.versions():
        log.warning("Model version %s exists and is not fitted again", version)
    else:
        registry.save(
            version, boosted.fit_zone_models(training_df, settings=settings), settings
        )
    comparable_error = when(
        isnotnull("price_lag_24h"), abs_error("predicted_price", TARGET)
    )
    report = (
        registry.load(version)
        .score(training_df)
        .groupBy("price_area")
        .agg(
            lit(version).alias("model_version"),
            count("*").alias("train_rows"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            avg(abs_error("price_lag_24h", TARGET)).alias("naive_mae"),
            avg(comparable_error).alias("train_mae"),
        )
    )
    return warehouse.publish(f"training/report_{version}", report)


def train_if_missing(warehouse: Warehouse, version_date: date) -> None:
    """Train an initial model if none exists. An empty model saved under another version counts as missing."""
    registry = ModelRegistry(warehouse)
    version = version_date.isoformat()
    saved_versions = registry.versions()
    if not saved_versions or (
        version not in saved_versions and registry.load().zone_models.isEmpty()
    ):
        registry.save(
            version,
            boosted.fit_zone_models(build_labelled_rows(warehouse)),
            PRODUCTION_SETTINGS,
        )


def prepare_features(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Write and return the next day's features, and publish a report of zones with missing hours."""
    day = delivery_day(run_time)
    hours = Period.of_local_days(day, day)
    features_df = features.prediction_features(
        *read_feature_inputs(warehouse, hours), hours
    )
    features_df = warehouse.publish(f"forecast_runs/{day}/features", features_df)
    incomplete_zones = (
        warehouse.read(PRICE_AREAS)
        .join(features_df.groupBy("price_area").count(), "price_area", "left")
        .select(
            "price_area",
            lit(day).alias("local_day"),
            zeroifnull("count").alias("feature_hours"),
        )
        .filter(col("feature_hours") < forecastable_hours("local_day"))
    )
    warehouse.publish(f"forecast_runs/{day}/incomplete_zones", incomplete_zones)
    return features_df


def forecast_tomorrow(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Predict, store and return next-day prices for every zone with a complete day of features.

    Uses the latest saved model, training one first if none exists. The run's ``summary`` holds each
    zone's mean, minimum and maximum prediction, and ``borrowed_models`` lists the zones that were too
    new to have their own model and fell back to another zone's.
    """
    day = delivery_day(run_time)
    hours = Period.of_local_days(day, day)
    features_df, _ = run_concurrently(
        warehouse.spark,
        [
            lambda: prepare_features(warehouse, run_time),
            lambda: train_if_missing(warehouse, day - DAY),
        ],
    )
    model = ModelRegistry(warehouse).load()
    is_complete = count("*").over(
        Window.partitionBy("price_area")
    ) >= forecastable_hours(lit(day))
    scored = model.score(
        features_df.withColumn("complete", is_complete).filter("complete")
    ).select(
        *ZONE_HOUR,
        lit(model.version).alias("model_version"),
        "predicted_price",
        lit(run_time).alias("predicted_at"),
    )
    scored = warehouse.publish(f"forecast_runs/{day}/predictions", scored)
    predictions = scored.filter(isnotnull("predicted_price"))
    summary = scored.groupBy("price_area", "model_version").agg(
        *[
            bround(agg_func("predicted_price"), 3).alias(
                f"{agg_func.__name__}_predicted"
            )
            for agg_func in (avg, F.min, F.max)
        ]
    )
    fallback_zones = predictions.select("price_area", "model_version").distinct()
    fallback_zones = fallback_zones.join(model.zone_models, "price_area", "left_anti")
    merge_predictions = partial(upsert.merge_receipts, receipts=predictions)
    run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse.rewrite(PRICE_PREDICTIONS, [hours], merge_predictions),
            lambda: warehouse.publish(f"forecast_runs/{day}/summary", summary),
            lambda: warehouse.publish(
                f"forecast_runs/{day}/borrowed_models", fallback_zones
            ),
        ],
    )
    stored = warehouse.read(PRICE_PREDICTIONS, hours)
    return stored.join(predictions, list(PRICE_PREDICTIONS.key), "left_semi").select(
        *predictions.columns
    )
