"""Evaluation queries for the stored predictions and the naive baselines they must outperform."""

from pyspark.sql import DataFrame, SparkSession

from gridspark.functions.clock import utc_year
from gridspark.functions.periods import Period, add_months, utc_month_start
from gridspark.jobs import backtest, inspection
from gridspark.models.folds import TEST_MONTHS
from gridspark.operators import evaluation
from gridspark.plans.inputs import AS_OF, load_hourly_series, open_warehouse, read
from gridspark.session import new_scratch_path
from gridspark.sources.csv_files import CsvExport
from gridspark.sources.tables import PRICE_PREDICTIONS

SCORED_HOURS_EXPORT = CsvExport(
    "scored_hours",
    "price_area string, ts timestamp, actual double, naive double, seasonal double, "
    "predicted_price double, year int",
)


def naive_baselines(
    spark: SparkSession, data_dir: str, *, as_of=AS_OF, months=TEST_MONTHS
) -> DataFrame:
    """Return the MAE of the previous-day and previous-week baselines over the last full months."""
    current_month = utc_month_start(as_of)
    period = Period.of_months(
        add_months(current_month, -months), add_months(current_month, -1)
    )
    return evaluation.naive_baselines(
        load_hourly_series(spark, data_dir, Period(end=period.end)), period
    )


def latest_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored prediction for each zone and hour."""
    return evaluation.get_latest_predictions(read(spark, data_dir, PRICE_PREDICTIONS))


def model_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the MAE of the model and both baselines on the same hours, overall and per year."""
    scored = _load_scored_hours_with_baselines(spark, data_dir).withColumnRenamed(
        "predicted_price", "model"
    )
    return evaluation.mae_by_forecaster(scored, ["model", "naive", "seasonal"])


def error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact quantiles of the absolute forecast error per zone."""
    return evaluation.error_quantiles(_load_scored_hours(spark, data_dir))


def error_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate (sketch-based) error quantiles across all zones, per month and overall."""
    return evaluation.sketched_error_quantiles(_load_scored_hours(spark, data_dir))


def spike_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's MAE for the top 1% of hours by price and for the remaining hours."""
    return evaluation.spike_errors(_load_scored_hours_with_baselines(spark, data_dir))


def worst_misses(
    spark: SparkSession, data_dir: str, *, limit=10, warehouse_dir=None
) -> DataFrame:
    """Return each zone's largest errors, with the naive forecast and offshore wind speed as context."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    return backtest.misses_with_wind(
        warehouse, "audit", _load_scored_hours_with_baselines(spark, data_dir), limit
    )


def error_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the MAE by local hour of day, flagging each zone's four worst and four best hours."""
    return evaluation.error_by_hour(_load_scored_hours(spark, data_dir))


def model_version_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the MAE and bias per model version, flagging the latest version."""
    predictions = read(spark, data_dir, PRICE_PREDICTIONS)
    return evaluation.version_scorecard(
        predictions, load_hourly_series(spark, data_dir)
    )


def scored_hours_csv(
    spark: SparkSession, data_dir: str, *, output_dir=None
) -> DataFrame:
    """Export predictions with actual and baseline prices to CSV, then read the export back."""
    output_path = output_dir or new_scratch_path(spark)
    SCORED_HOURS_EXPORT.write(
        _load_scored_hours_with_baselines(spark, data_dir).withColumn(
            "year", utc_year("ts")
        ),
        output_path,
    )
    return SCORED_HOURS_EXPORT.read(spark, output_path)


def vintage_gap(spark: SparkSession, data_dir: str, *, warehouse_dir=None) -> DataFrame:
    """Compare the wind speed used in training with the day-ahead forecast, per site."""
    return inspection.measure_vintage_gap(
        open_warehouse(spark, data_dir, warehouse_dir)
    )


def _load_scored_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.join_actuals(
        latest_receipts(spark, data_dir), load_hourly_series(spark, data_dir)
    )


def _load_scored_hours_with_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions = latest_receipts(spark, data_dir)
    return evaluation.join_actuals_and_baselines(
        predictions, load_hourly_series(spark, data_dir)
    )
