"""Wind and solar forecast trends, and the effect of wind output on prices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    regr_intercept,
    regr_slope,
    try_divide,
    when,
    zeroifnull,
)

from gridspark.functions.clock import utc_day
from gridspark.functions.numbers import correlation, has_multiple_values
from gridspark.operators.series import moving_average

SOURCE_COLUMNS = {
    "onshore": "wind_onshore_mw",
    "offshore": "wind_offshore_mw",
    "solar": "solar_mw",
}


def total_wind(missing_as_zero: bool = False) -> Column:
    """Sum onshore and offshore wind. Analyses skip hours where either is null; briefings treat null as 0."""
    to_column = zeroifnull if missing_as_zero else col
    return to_column("wind_onshore_mw") + to_column("wind_offshore_mw")


def daily_output(production: DataFrame) -> DataFrame:
    """Return one row per UTC day and source. ``avg_mw`` is a mean per zone and hour, not a sum over zones."""
    return (
        production.groupBy(utc_day("ts").alias("day"))
        .agg(*[avg(column).alias(source) for source, column in SOURCE_COLUMNS.items()])
        .unpivot("day", list(SOURCE_COLUMNS), "source", "avg_mw")
    )


def output_trend(daily: DataFrame) -> DataFrame:
    return daily.withColumn("smoothed_mw", moving_average("avg_mw", "source"))


def renewable_mix(daily: DataFrame) -> DataFrame:
    """Compute each source's mean daily output and share of the total. Always returns three rows."""
    means = daily.select(
        *[
            avg(when(col("source") == name, col("avg_mw"))).alias(name)
            for name in SOURCE_COLUMNS
        ]
    )
    return (
        means.withColumn("total", sum(map(zeroifnull, SOURCE_COLUMNS)))
        .unpivot("total", list(SOURCE_COLUMNS), "source", "avg_mw")
        .select(
            "source", "avg_mw", (try_divide("avg_mw", "total") * 100).alias("share_pct")
        )
    )


def wind_vs_price(production: DataFrame, prices_daily: DataFrame) -> DataFrame:
    """Join daily mean wind output to daily prices. Both sides are aggregated by day before the join."""
    daily_wind = production.groupBy(utc_day("ts").alias("day"), "price_area").agg(
        avg(total_wind()).alias("wind_mw")
    )
    joined = daily_wind.join(prices_daily, ["day", "price_area"])
    return joined.select("price_area", "day", "wind_mw", "avg_price")


def wind_price_fit(daily_wind_prices: DataFrame) -> DataFrame:
    """Compute the correlation and least-squares regression of price on wind for each zone."""
    fits = (
        daily_wind_prices.dropna(subset=["wind_mw", "avg_price"])
        .groupBy("price_area")
        .agg(
            count("*").alias("days"),
            correlation("wind_mw", "avg_price").alias("correlation"),
            when(
                has_multiple_values("wind_mw"), regr_slope("avg_price", "wind_mw")
            ).alias("slope"),
            when(
                has_multiple_values("wind_mw"), regr_intercept("avg_price", "wind_mw")
            ).alias("intercept"),
            F.min("wind_mw").alias("min_wind_mw"),
            F.max("wind_mw").alias("max_wind_mw"),
        )
    )
    return fits.withColumns(
        {
            f"fit_at_{bound}": col("intercept") + col("slope") * col(f"{bound}_wind_mw")
            for bound in ("min", "max")
        }
    )
