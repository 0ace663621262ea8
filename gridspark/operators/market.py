"""Price and carbon analyses over the rollups, whether materialized or computed on the fly."""

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc_nulls_first,
    explode,
    expr,
    isnotnull,
    lit,
    max_by,
    percentile_approx,
    posexplode,
    row_number,
    when,
    year,
)

from gridspark.functions import clock
from gridspark.functions.filters import day_starts_during, during
from gridspark.functions.numbers import (
    change_direction,
    consumer_price,
    percent_change,
    round_for_comparison,
)
from gridspark.functions.periods import Period
from gridspark.operators.series import (
    previous_day_value,
    in_last_months,
    scalar_aggregate,
    moving_average,
    union_by_name,
)

ENERGY_CRISIS = Period.of_months(date(2021, 9, 1), date(2023, 6, 1))
NEGATIVE_HOURS_LOOKBACK_DAYS = 30
# This accuracy bounds the sketch's rank error at 0.1 percentage points.
CURVE_SKETCH_ACCURACY = 1000


def price_heatmap(hourly: DataFrame) -> DataFrame:
    """Compute the mean hourly price per zone, UTC month and local hour of day."""
    return hourly.groupBy(
        "price_area",
        clock.utc_month("hour").alias("month_start"),
        clock.local_hour("hour").alias("hour_of_day"),
    ).agg(avg("avg_price").alias("avg_price"))


def price_heatmap_grid(hourly: DataFrame) -> DataFrame:
    """Pivot the heatmap to one row per zone, UTC year and local hour, with month columns ``m01`` to ``m12``."""
    month_cols = [
        avg(when(col("month") == month, col("avg_price"))).alias(f"m{month:02d}")
        for month in range(1, 13)
    ]
    return (
        hourly.withColumn("month", F.month(clock.utc_day("hour")))
        .groupBy(
            "price_area",
            clock.utc_year("hour").alias("year"),
            clock.local_hour("hour").alias("hour_of_day"),
        )
        .agg(*month_cols)
    )


def hourly_profile_by_year(hourly: DataFrame) -> DataFrame:
    """Compute the mean hourly price per zone, local year and local hour of day."""
    return hourly.groupBy(
        "price_area",
        year(clock.local_day("hour")).alias("year"),
        clock.local_hour("hour").alias("hour_of_day"),
    ).agg(avg("avg_price").alias("avg_price"))


def negative_hours(hourly: DataFrame) -> DataFrame:
    """Filter to hours with a negative mean spot price. A negative 15-minute interval alone does not qualify."""
    return hourly.filter(round_for_comparison("avg_spot_mwh") < 0)


def negative_hours_by_month(hourly: DataFrame) -> DataFrame:
    return (
        negative_hours(hourly)
        .groupBy(clock.utc_month("hour").alias("month_start"), "price_area")
        .agg(count("*").alias("negative_hours"))
    )


def negative_hours_period(as_of: datetime) -> Period:
    """Return the lookback period used by ``recent_negative_hours``."""
    return Period.trailing_days(as_of, 2 * NEGATIVE_HOURS_LOOKBACK_DAYS)


def recent_negative_hours(
    zones: DataFrame, hourly: DataFrame, as_of: datetime
) -> DataFrame:
    """Count negative-price hours per zone in the last 30 days (including future hours) and the prior 30 days."""
    is_recent = during(
        "hour", Period.trailing_days(as_of, NEGATIVE_HOURS_LOOKBACK_DAYS)
    )
    counts = (
        negative_hours(hourly.filter(during("hour", negative_hours_period(as_of))))
        .groupBy("price_area")
        .agg(
            count_if(is_recent).alias("neg_last30"),
            count_if(~is_recent).alias("neg_prev30"),
        )
    )
    return (
        zones.select("price_area")
        .join(counts, "price_area", "left")
        .fillna(0)
        .withColumn("neg_diff", col("neg_last30") - col("neg_prev30"))
    )


def price_curve(spot_prices: DataFrame) -> DataFrame:
    """Return consumer prices at the market's native time resolution."""
    return spot_prices.select("ts", "price_area", consumer_price().alias("price"))


def duration_curve(hourly: DataFrame) -> DataFrame:
    """Rank each zone's hours by descending price, nulls first, with the cumulative percentage of hours."""
    rank_window = Window.partitionBy("price_area").orderBy(
        desc_nulls_first("avg_price")
    )
    zone_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = hourly.withColumns(
        {
            "seq": row_number().over(rank_window).cast("bigint"),
            "hours": count("*").over(zone_window),
        }
    )
    cumulative_pct = col("seq") / col("hours") * 100
    return ranked.select("price_area", "seq", "avg_price", cumulative_pct.alias("pct"))


def sketched_duration_curve(hourly: DataFrame) -> DataFrame:
    """Approximate the price met or exceeded in 1, 2, ... 99 percent of priced hours, per zone and UTC year."""
    quantiles = expr(f"array({', '.join(f'{pct}E-2' for pct in range(99, 0, -1))})")
    curves = (
        hourly.filter(isnotnull("avg_price"))
        .groupBy("price_area", clock.utc_year("hour").alias("year"))
        .agg(
            count("*").alias("hours"),
            percentile_approx("avg_price", quantiles, CURVE_SKETCH_ACCURACY).alias(
                "curve"
            ),
        )
    )
    points = curves.select(
        "price_area", "year", "hours", posexplode("curve").alias("step", "price")
    )
    return points.select(
        "price_area", "year", (col("step") + 1).alias("pct"), "hours", "price"
    )


def price_trends(daily: DataFrame) -> DataFrame:
    """Compute moving averages of daily prices for three periods, each using only the days within that period."""
    periods = array(
        lit("all"),
        when(in_last_months(daily, 12), "last_12_months"),
        when(day_starts_during("day", ENERGY_CRISIS), "crisis"),
    )
    return (
        daily.withColumn("periods", periods)
        .select(explode("periods").alias("period"), "price_area", "day", "avg_price")
        .filter(isnotnull("period"))
        .withColumn(
            "smoothed_price", moving_average("avg_price", "period", "price_area")
        )
    )


def daily_price_change(daily: DataFrame) -> DataFrame:
    """Compute the day-over-day price change. A decrease is labeled good, from the consumer's perspective."""
    direction = col("direction")
    verdict = (
        when(direction == "down", "good")
        .when(direction == "up", "bad")
        .otherwise("neutral")
    )
    return (
        daily.select(
            "price_area",
            "day",
            "avg_price",
            previous_day_value("avg_price").alias("prev_price"),
        )
        .withColumn("pct_change", percent_change("avg_price", "prev_price"))
        .withColumn("direction", change_direction("pct_change"))
        .withColumn("verdict", verdict)
    )


def co2_trend(co2_daily: DataFrame) -> DataFrame:
    trend = moving_average("avg_co2", "price_area").alias("smoothed_co2")
    return co2_daily.select("price_area", "day", "avg_co2", trend)


def latest_day_over_day(daily: DataFrame, value_col: str, prefix: str) -> DataFrame:
    """Return each zone's latest day-over-day change as ``<prefix>_day``, ``_now``, ``_prev`` and ``_pct``."""
    current_col = f"{prefix}_now"
    previous_col = f"{prefix}_prev"
    return (
        daily.withColumn("previous", previous_day_value(value_col))
        .groupBy("price_area")
        .agg(
            F.max("day").alias(f"{prefix}_day"),
            max_by(value_col, "day").alias(current_col),
            max_by("previous", "day").alias(previous_col),
        )
        .withColumn(f"{prefix}_pct", percent_change(current_col, previous_col))
    )


def count_table_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Count rows per table, plus a ``total``. Counts are exact, since counting Parquet only reads footers."""
    counts = union_by_name(
        df.select(lit(name).alias("table"), count("*").alias("rows"))
        for name, df in tables.items()
    )
    return (
        counts.select(explode(array("table", lit("total"))).alias("asset"), "rows")
        .groupBy("asset")
        .agg(F.sum("rows").alias("approx_rows"))
    )


def kpi_summary(
    zones: DataFrame,
    prices_daily: DataFrame,
    prices_hourly: DataFrame,
    complete_co2_days: DataFrame,
    tables_to_count: list[DataFrame],
    as_of: datetime,
) -> DataFrame:
    """Return one row of KPIs per zone, even without data. Daily inputs only need each zone's last two days."""
    price = latest_day_over_day(prices_daily, "avg_price", "price")
    co2 = latest_day_over_day(complete_co2_days, "avg_co2", "co2")
    negative_counts = recent_negative_hours(zones, prices_hourly, as_of)
    total_rows = scalar_aggregate(
        union_by_name(df.select() for df in tables_to_count), count("*")
    )
    return (
        negative_counts.join(price, "price_area", "left")
        .join(co2, "price_area", "left")
        .select(
            *price.columns,
            *co2.columns[1:],
            *negative_counts.columns[1:],
            total_rows.alias("total_rows"),
        )
    )
