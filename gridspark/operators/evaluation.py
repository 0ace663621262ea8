"""Forecast accuracy metrics. None of them require a fitted model.

``receipts`` are stored predictions. ``scored`` DataFrames have ``price_area``, ``ts``, ``actual``,
``predicted_price`` and the two baselines every model must beat: ``naive`` (yesterday's price) and
``seasonal`` (last week's). They have one row per zone and hour, so an exact per-zone percentile
buffers at most 8,784 values a year. Metrics across all zones use approximate percentiles instead.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bround,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    lag,
    lead,
    lit,
    lpad,
    max_by,
    percentile,
    percentile_approx,
    row_number,
    rpad,
    struct,
    substring,
    when,
    zeroifnull,
)

from gridspark.functions import clock
from gridspark.functions.filters import during
from gridspark.functions.joins import skew_safe_join
from gridspark.functions.numbers import abs_error, correlation, round_for_comparison
from gridspark.functions.periods import Period
from gridspark.operators.features import (
    HOURS_PER_DAY,
    HOURS_PER_WEEK,
    ZONE_HOUR,
    with_row_lags,
)
from gridspark.operators.series import lag_by_hours, scalar_aggregate, with_hour_index

QUANTILES = {"p50": 0.5, "p75": 0.75, "p90": 0.9, "p99": 0.99}
SPIKE_QUANTILE = 0.99
# This accuracy bounds the sketch's relative rank error at 0.0005.
ERROR_SKETCH_ACCURACY = 2000
VERSION_PATTERN = r"[0-9]{4}-[0-9]{2}(-[0-9]{2})?"


def get_latest_predictions(predictions: DataFrame) -> DataFrame:
    """Return the latest prediction per zone and hour, breaking ties by highest model version."""
    latest = F.max(struct("predicted_at", "model_version", "predicted_price")).alias(
        "newest"
    )
    return (
        predictions.groupBy("ts", "price_area")
        .agg(latest)
        .select(
            *ZONE_HOUR,
            "newest.model_version",
            "newest.predicted_price",
            "newest.predicted_at",
        )
    )


def forecast_vs_actual(receipts: DataFrame, series: DataFrame) -> DataFrame:
    """Left-join predictions to the actual price, which is null until the auction settles that hour."""
    joined_df = receipts.join(series, ZONE_HOUR, "left")
    return joined_df.select(
        *ZONE_HOUR, "predicted_price", col("price").alias("actual_price")
    )


def live_mae(zones: DataFrame, receipts: DataFrame, series: DataFrame) -> DataFrame:
    """Return each zone's count of settled hours with a prediction and their mean absolute error."""
    errors = (
        receipts.join(series, ZONE_HOUR)
        .groupBy("price_area")
        .agg(
            avg(abs_error("predicted_price", "price")).alias("mae"),
            count("*").alias("hours"),
        )
    )
    return zones.join(errors, "price_area", "left").select(
        "price_area",
        F.round(round_for_comparison("mae"), 3).alias("mae"),
        zeroifnull("hours").alias("hours"),
    )


def join_actuals(receipts: DataFrame, series: DataFrame) -> DataFrame:
    """Return the hours with both a prediction and an actual price, without baseline columns."""
    joined_df = receipts.join(series, ZONE_HOUR)
    return joined_df.select(
        *ZONE_HOUR, col("price").alias("actual"), "predicted_price"
    ).dropna()


def join_actuals_and_baselines(receipts: DataFrame, series: DataFrame) -> DataFrame:
    """Join predictions to actuals and the prices 24 and 168 hours earlier, even if those hours have no prediction.

    The join runs first, while both sides are still partitioned by zone and hour. The window then
    leaves the rows partitioned by zone for downstream reports.
    """
    joined_df = series.join(
        receipts.select(*ZONE_HOUR, "predicted_price"), ZONE_HOUR, "left"
    )
    return (
        with_hour_index(joined_df.filter(isnotnull("price")))
        .select(
            *ZONE_HOUR,
            col("price").alias("actual"),
            lag_by_hours("price", HOURS_PER_DAY).alias("naive"),
            lag_by_hours("price", HOURS_PER_WEEK).alias("seasonal"),
            "predicted_price",
        )
        .filter(isnotnull("predicted_price"))
    )


def naive_baselines(series: DataFrame, period: Period) -> DataFrame:
    """Compute both baselines' MAE per zone in the period. Lags are computed on the full series before filtering."""

    def mae(lag_col: str) -> Column:
        return F.round(round_for_comparison(avg(abs_error(lag_col, "price"))), 4)

    return (
        with_row_lags(series)
        .filter(during("ts", period))
        .groupBy("price_area")
        .agg(
            count("*").alias("hours_scored"),
            mae("price_lag_24h").alias("naive_mae"),
            mae("price_lag_168h").alias("seasonal_naive_mae"),
        )
    )


def mae_by_forecaster(scored: DataFrame, forecasters: list[str]) -> DataFrame:
    """Compute each forecaster's MAE per zone, overall and by UTC year, on the hours all forecasters cover."""
    return (
        scored.dropna(subset=["actual", *forecasters])
        .withColumn("year", clock.utc_year("ts"))
        .groupingSets([["price_area", "year"], ["price_area"]], "price_area", "year")
        .agg(
            count("*").alias("hours"),
            *[avg(abs_error(name)).alias(name) for name in forecasters],
        )
        .withColumn(
            "period", coalesce(lpad(col("year").cast("string"), 4, "0"), lit("all"))
        )
        .unpivot(["price_area", "period", "hours"], forecasters, "forecaster", "mae")
        .select("price_area", "period", "forecaster", "hours", "mae")
    )


def error_quantiles(scored: DataFrame) -> DataFrame:
    """Compute exact, linearly interpolated quantiles of each zone's absolute error."""
    return (
        _with_error(scored)
        .groupBy("price_area")
        .agg(*_distribution_columns(_exact_quantiles()))
    )


def sketched_error_quantiles(scored: DataFrame) -> DataFrame:
    """Compute approximate error quantiles across all zones, per UTC month and overall.

    Each task pre-aggregates its rows into one small sketch per period, so only the sketches are shuffled.
    """
    month = substring(clock.utc_day("ts").cast("string"), 1, 7)
    approx_quantiles = percentile_approx(
        "error", list(QUANTILES.values()), ERROR_SKETCH_ACCURACY
    )
    return (
        _with_error(scored)
        .withColumn("period", explode(array(month, lit("all"))))
        .groupBy("period")
        .agg(*_distribution_columns(approx_quantiles))
    )


def spike_errors(scored: DataFrame) -> DataFrame:
    """Compute model and naive MAE per zone for spike hours (top 1% by price) and normal hours."""
    segment = when(col("is_spike"), "spike").otherwise("normal").alias("segment")
    return (
        _with_spike_flag(_with_error(scored), ["price_area"])
        .groupBy("price_area", segment)
        .agg(
            F.max("threshold").alias("threshold"),
            count("*").alias("hours"),
            avg("error").alias("model_mae"),
            avg(abs_error("naive")).alias("naive_mae"),
        )
    )


def error_profile(scored: DataFrame, *variant_cols: str) -> DataFrame:
    """Return error quantiles and overall, spike and normal MAE, with one row per zone and optional variant."""
    is_spike = col("is_spike")
    group_cols = ["price_area", *variant_cols]
    mae_cols = [
        avg(when(condition, error)).alias(prefix + name)
        for name, error in (("mae", col("error")), ("naive_mae", abs_error("naive")))
        for prefix, condition in (
            ("", lit(True)),
            ("spike_", is_spike),
            ("normal_", ~is_spike),
        )
    ]
    return (
        _with_spike_flag(_with_error(scored), group_cols)
        .groupBy(*group_cols)
        .agg(
            *_distribution_columns(_exact_quantiles()),
            F.max("threshold").alias("spike_threshold"),
            count_if(is_spike).alias("spike_hours"),
            *mae_cols,
        )
    )


def largest_errors(scored: DataFrame, limit: int = 10) -> DataFrame:
    """Return each zone's largest errors, with the naive forecast for comparison."""
    rank_window = Window.partitionBy("price_area").orderBy(
        round_for_comparison("error").desc(), "ts"
    )
    error = col("error").alias("abs_error")
    return (
        _with_error(scored)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= limit)
        .select(
            "price_area", "place", "ts", "actual", "predicted_price", error, "naive"
        )
    )


def with_sea_wind(
    hours_df: DataFrame, zones: DataFrame, weather: DataFrame
) -> DataFrame:
    """Add ``wind_sea_ms`` to a small, materialized set of hours. A semi-join filters the weather during the scan."""
    join_keys = ["location", "ts"]
    hours_with_site = hours_df.join(
        zones.select("price_area", col("sea_site").alias("location")),
        "price_area",
        "left",
    )
    wind = skew_safe_join(
        weather, hours_with_site.select(*join_keys), join_keys, "left_semi"
    )
    return hours_with_site.join(wind, join_keys, "left").select(
        *hours_df.columns, wind.wind_speed_100m_ms.alias("wind_sea_ms")
    )


def error_by_hour(scored: DataFrame, top_n: int = 4) -> DataFrame:
    """Rank each zone's local hours of day by MAE and flag the ``top_n`` worst and best."""
    rank_window = Window.partitionBy("price_area").orderBy(desc("mae"), "hour_of_day")
    return (
        _with_error(scored)
        .groupBy("price_area", clock.local_hour("ts").alias("hour_of_day"))
        .agg(
            count("*").alias("hours"),
            bround(round_for_comparison(avg("error")), 3).alias("mae"),
        )
        .withColumns(
            {
                "place": row_number().over(rank_window),
                "is_worst": lag("hours", top_n).over(rank_window).isNull(),
                "is_best": lead("hours", top_n).over(rank_window).isNull(),
            }
        )
    )


def version_scorecard(predictions: DataFrame, series: DataFrame) -> DataFrame:
    """Compute each model version's MAE and bias over all its predictions, and flag the latest version."""
    signed_error = col("predicted_price") - col("price")
    version = col("model_version")
    parsed_date = rpad(version, 10, "-01").try_cast("date")
    metrics_df = (
        predictions.join(series, ZONE_HOUR, "left")
        .groupBy("model_version")
        .agg(
            count("*").alias("receipts"),
            count(signed_error).alias("scored"),
            avg(F.abs(signed_error)).alias("mae"),
            avg(signed_error).alias("bias"),
        )
    )
    version_date = when(version.rlike(rf"^{VERSION_PATTERN}\z"), parsed_date)
    sort_key = when(version_date.isNotNull(), struct(version_date, version))
    latest_version = scalar_aggregate(
        predictions.select(version).distinct(), max_by(version, sort_key)
    )
    return metrics_df.select(
        version,
        version_date.alias("version_date"),
        *metrics_df.columns[1:],
        version.eqNullSafe(latest_version).alias("is_newest"),
    )


def wind_forecast_gap(day_ahead_forecasts: DataFrame, weather: DataFrame) -> DataFrame:
    """Compare the stored wind speed with the previous day's forecast for each site."""
    wind_col = "wind_speed_100m_ms"
    abs_diff = abs_error("day_before_ms", wind_col)
    return (
        day_ahead_forecasts.join(
            weather.filter(isnotnull(wind_col)), ["ts", "location"]
        )
        .groupBy("location")
        .agg(
            count("*").alias("hours"),
            correlation("day_before_ms", wind_col).alias("correlation"),
            avg(abs_diff).alias("mean_abs_diff"),
            percentile(abs_diff, 0.9).alias("p90_abs_diff"),
        )
    )


def _with_error(scored: DataFrame) -> DataFrame:
    return scored.withColumn("error", abs_error("predicted_price"))


def _with_spike_flag(scored: DataFrame, group_cols: list[str]) -> DataFrame:
    threshold = percentile("actual", SPIKE_QUANTILE).over(
        Window.partitionBy(*group_cols)
    )
    return scored.withColumn("threshold", threshold).withColumn(
        "is_spike", round_for_comparison("actual") >= round_for_comparison("threshold")
    )


def _exact_quantiles() -> Column:
    return percentile("error", list(QUANTILES.values()))


def _distribution_columns(quantiles: Column) -> list[Column]:
    return [
        count("*").alias("hours"),
        *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        F.max("error").alias("max_error"),
    ]
