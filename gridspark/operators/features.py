"""Feature engineering for the price model. All model features are known before the day-ahead auction.

``series`` is always the hourly price series from ``series.price_series``. Training lags are
row-based and serving lags are time-based; the two match unless the series has gaps.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    date_sub,
    explode,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    month,
    sequence,
    weekday,
    when,
)

from gridspark.functions import clock
from gridspark.functions.filters import during
from gridspark.functions.joins import skew_safe_join
from gridspark.functions.periods import DAY, Period
from gridspark.operators.renewables import total_wind
from gridspark.operators.series import (
    lag_by_hours,
    scalar_aggregate,
    with_hour_index,
    zone_hour_window,
)

ZONE_HOUR = ["price_area", "ts"]
PRICE_FEATURES = ("price_lag_24h", "price_lag_168h", "price_avg_prev24h")
WEATHER_FEATURES = (
    "wind_west_ms",
    "wind_sea_ms",
    "wind_east_ms",
    "solar_rad_wm2",
    "temp_c",
)
GAS_FEATURE = "gas_eur_mwh"
NUMERIC_FEATURES = (*PRICE_FEATURES, *WEATHER_FEATURES, GAS_FEATURE)
# Calendar categories are fixed, so a single day gets the same encoding as the full history.
CALENDAR_VALUES = {
    "hour_of_day": range(24),
    "weekday": range(1, 8),
    "month": range(1, 13),
}
FEATURES = (*NUMERIC_FEATURES, *CALENDAR_VALUES)
POST_AUCTION_FEATURES = ("forecast_wind_mw", "forecast_solar_mw")
TARGET = "target_price"

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 168
# On the morning before delivery, the latest available gas close is from two days before delivery.
GAS_DELAY_DAYS = 2
SITE_ROLES = ("west", "sea", "east")


def with_row_lags(series: DataFrame) -> DataFrame:
    """Add the row-based training features: price lags of 24 and 168 rows, and the mean over lags 24 to 47."""
    return with_hour_index(series).withColumns(
        dict(zip(PRICE_FEATURES, _row_lag_columns()))
    )


def build_serving_lags(series: DataFrame) -> DataFrame:
    """Build time-based price features for every hour with price rows exactly 24 and 168 hours earlier.

    The target hour may not have a row of its own, so each input row produces the features for 24 hours later.
    """
    week_lag_offset = HOURS_PER_WEEK - HOURS_PER_DAY
    lags = [
        col("price"),
        lag_by_hours("price", week_lag_offset),
        avg("price").over(zone_hour_window().rangeBetween(1 - HOURS_PER_DAY, 0)),
    ]
    return (
        with_hour_index(series)
        .withColumns(
            {
                **dict(zip(PRICE_FEATURES, lags)),
                "week_ago": lag_by_hours("ts", week_lag_offset),
            }
        )
        .filter(isnotnull("week_ago"))
        .select(
            "price_area",
            clock.add_hours("ts", HOURS_PER_DAY).alias("ts"),
            *PRICE_FEATURES,
        )
    )


def compare_row_and_time_lags(series: DataFrame) -> DataFrame:
    """Return every hour with both its row-based and time-based lags."""
    time_lags = [
        lag_by_hours("price", HOURS_PER_DAY),
        lag_by_hours("price", HOURS_PER_WEEK),
        avg("price").over(
            zone_hour_window().rangeBetween(1 - 2 * HOURS_PER_DAY, -HOURS_PER_DAY)
        ),
    ]
    lags = {
        **dict(
            zip(("row_lag_24", "row_lag_168", "row_avg_prev24"), _row_lag_columns())
        ),
        **dict(zip(("time_lag_24h", "time_lag_168h", "time_avg_prev24h"), time_lags)),
    }
    return with_hour_index(series).withColumns(lags).select(*ZONE_HOUR, "price", *lags)


def weather_by_zone(weather: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate weather per zone and hour: wind speed per site, and mean radiation and temperature across sites."""
    sites = zones.withColumn(
        "location",
        explode(array_distinct(array(*[f"{role}_site" for role in SITE_ROLES]))),
    ).select(
        "price_area",
        "location",
        *[(col("location") == col(f"{role}_site")).alias(role) for role in SITE_ROLES],
    )
    site_weather = skew_safe_join(weather, sites, "location", "inner")
    return site_weather.groupBy(*ZONE_HOUR).agg(
        *[
            F.max(when(col(role), col("wind_speed_100m_ms"))).alias(f"wind_{role}_ms")
            for role in SITE_ROLES
        ],
        avg("shortwave_radiation_wm2").alias("solar_rad_wm2"),
        avg("temperature_2m_c").alias("temp_c"),
    )


def with_gas_price(df: DataFrame, gas: DataFrame) -> DataFrame:
    """Add ``local_day`` and, via an as-of join, the latest gas close known on the previous morning.

    Closes are forward-filled to every calendar day, which allows a broadcast hash join and avoids
    shuffling ``df``. There is one gas series with at most one close per date, so the calendar has
    at most 366 rows a year regardless of the size of the other tables.
    """
    next_trade_date = lead("trade_date").over(Window.orderBy("trade_date"))
    gas_calendar = gas.withColumn(
        "valid_to", coalesce(date_sub(next_trade_date, 1), "trade_date")
    ).select(
        explode(sequence("trade_date", "valid_to")).alias("gas_lookup_day"),
        col("trade_date").alias("gas_date"),
        col("close_eur_mwh").alias(GAS_FEATURE),
    )
    lookup_day = least(
        date_sub("local_day", GAS_DELAY_DAYS),
        scalar_aggregate(gas, F.max("trade_date")),
    )
    return (
        df.withColumn("local_day", clock.local_day("ts"))
        .withColumn("gas_lookup_day", lookup_day)
        .join(broadcast(gas_calendar), "gas_lookup_day", "left")
        .drop("gas_lookup_day")
    )


def training_features(
    series: DataFrame,
    zone_weather: DataFrame,
    gas: DataFrame,
    lags_by_time: bool = False,
) -> DataFrame:
    """Build the features and target price for every hour with a week of history and a weather row.

    ``lags_by_time`` uses the time-based serving lags, which differ from row-based lags only near gaps.
    """
    lagged = (
        series.join(build_serving_lags(series), ZONE_HOUR)
        if lags_by_time
        else with_row_lags(series)
    )
    features_df = _with_exogenous_features(
        lagged.filter(isnotnull("price_lag_168h")), zone_weather, gas
    )
    return features_df.select(*ZONE_HOUR, *FEATURES, col("price").alias(TARGET))


def lag_lookback_period(period: Period) -> Period:
    """Return the range of price history needed to compute lag features for ``period``."""
    return period.widened(before=timedelta(hours=HOURS_PER_WEEK), after=-DAY)


def prediction_features(
    series: DataFrame, zone_weather: DataFrame, gas: DataFrame, period: Period
) -> DataFrame:
    """Build serving features for the hours in ``period``, which need not have a price yet."""
    lagged = build_serving_lags(series).filter(during("ts", period))
    return _with_exogenous_features(lagged, zone_weather, gas).select(
        *ZONE_HOUR, *FEATURES
    )


def with_post_auction_features(df: DataFrame, production: DataFrame) -> DataFrame:
    """Add wind and solar forecasts, dropping hours missing either. They are published too late for serving."""
    forecast_cols = dict(zip(POST_AUCTION_FEATURES, (total_wind(), col("solar_mw"))))
    return df.join(
        production.withColumns(forecast_cols)
        .select(*ZONE_HOUR, *forecast_cols)
        .dropna(),
        ZONE_HOUR,
    )


def calendar_code(name: str) -> Column:
    """Return the zero-based category index of a calendar feature."""
    return col(name) - CALENDAR_VALUES[name].start


def encode_calendar(df: DataFrame) -> DataFrame:
    """Return the three calendar codes and their 43-element one-hot encoding, with no category dropped."""
    code_cols = dict(zip(CALENDAR_VALUES, ("hour_code", "weekday_code", "month_code")))
    one_hot_parts = []
    for name, code_col in code_cols.items():
        one_hot_parts += [
            array_repeat(lit(0), col(code_col)),
            array(lit(1)),
            array_repeat(lit(0), len(CALENDAR_VALUES[name]) - 1 - col(code_col)),
        ]
    encoded_df = df.select(
        *ZONE_HOUR,
        *[calendar_code(name).alias(code_col) for name, code_col in code_cols.items()],
    )
    return encoded_df.withColumn("one_hot", concat(*one_hot_parts))


def _row_lag_columns() -> list[Column]:
    window = zone_hour_window()
    return [
        lag("price", HOURS_PER_DAY).over(window),
        lag("price", HOURS_PER_WEEK).over(window),
        avg("price").over(window.rowsBetween(1 - 2 * HOURS_PER_DAY, -HOURS_PER_DAY)),
    ]


def _with_exogenous_features(
    lagged: DataFrame, zone_weather: DataFrame, gas: DataFrame
) -> DataFrame:
    """Add the weather, gas and local calendar features shared by training and serving."""
    return with_gas_price(lagged.join(zone_weather, ZONE_HOUR), gas).withColumns(
        {
            "hour_of_day": clock.local_hour("ts"),
            "weekday": weekday("local_day") + 1,
            "month": month("local_day"),
        }
    )
