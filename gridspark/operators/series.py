"""Shared transformations for hourly and daily time series."""

from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    collect_list,
    date_sub,
    datediff,
    explode,
    lag,
    lead,
    lit,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
)

from gridspark.functions.clock import epoch_hour
from gridspark.functions.filters import day_starts_during
from gridspark.functions.periods import Period

SMOOTHING_ROWS = 7


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def scalar_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return a global aggregate as a scalar subquery that other plans can use like a constant."""
    return df.select(aggregate).scalar()


def with_rank(top_n_df: DataFrame, sort_key: Column) -> DataFrame:
    """Prepend a 1-based ``place`` to a small top-N result, ordered by ``sort_key`` and then its columns."""
    entries = sort_array(
        collect_list(struct(sort_key.alias("order"), *top_n_df.columns))
    )
    ranked = top_n_df.select(posexplode(entries).alias("index", "entry"))
    return ranked.select((col("index") + 1).alias("place"), "entry.*").drop("order")


def moving_average(
    column: str, *partition_cols: str, window_size: int = SMOOTHING_ROWS
) -> Column:
    """Return the trailing mean over ``window_size`` daily rows, including the current one. Gaps are not filled."""
    return avg(column).over(
        Window.partitionBy(*partition_cols)
        .orderBy("day")
        .rowsBetween(1 - window_size, 0)
    )


def previous_day_value(column: str) -> Column:
    """Return the zone's value from exactly one day earlier, or null if that day is missing."""
    window = Window.partitionBy("price_area").orderBy("day")
    return when(datediff("day", lag("day").over(window)) == 1, lag(column).over(window))


def in_last_months(daily: DataFrame, months: int) -> Column:
    """Return whether ``day`` is within ``months`` months of the latest day in the whole DataFrame."""
    return col("day") >= scalar_aggregate(daily, add_months(F.max("day"), -months))


def price_series(prices_hourly: DataFrame) -> DataFrame:
    """Project the hourly rollup onto the forecasting schema: ``price_area``, ``ts`` and ``price``."""
    return prices_hourly.select(
        "price_area", col("hour").alias("ts"), col("avg_price").alias("price")
    )


def zone_hour_window() -> WindowSpec:
    """Return a window partitioned by zone and ordered by hour. Range frame offsets are in hours."""
    return Window.partitionBy("price_area").orderBy("epoch_hour")


def with_hour_index(series: DataFrame) -> DataFrame:
    """Add the ordering column for ``zone_hour_window``, so that all its frames share one sort."""
    return series.withColumn("epoch_hour", epoch_hour("ts"))


def lag_by_hours(column: str, hours: int) -> Column:
    """Return the zone's value from exactly ``hours`` hours earlier, or null if that hour is missing."""
    return F.max(column).over(zone_hour_window().rangeBetween(-hours, -hours))


def fill_missing_days(
    zones: DataFrame, daily: DataFrame, first_day: date | None, last_day: date
) -> DataFrame:
    """Return one row per zone and ``local_day`` through ``last_day``, with nulls for days not in ``daily``.

    If ``first_day`` is None, each zone starts on its own first day, or on ``last_day`` if it has no rows.
    Each row is exploded to cover the gap after it, so ``daily`` is computed once and no calendar
    join is needed.
    """
    day, end_day = col("local_day"), lit(last_day)
    window = Window.partitionBy("price_area").orderBy("local_day")
    start_day = coalesce(lit(first_day), day, end_day)
    fill_from = when(row_number().over(window) == 1, start_day).otherwise(day)
    fill_to = coalesce(date_sub(lead(day).over(window), 1), end_day)
    metrics = struct(
        *[name for name in daily.columns if name not in ("price_area", "local_day")]
    )
    in_range = day_starts_during("local_day", Period.of_dates(first_day, last_day))
    return (
        zones.select("price_area")
        .join(daily.filter(in_range), "price_area", "left")
        .select(
            "price_area",
            day,
            metrics.alias("figures"),
            sequence(fill_from, fill_to).alias("fill"),
        )
        .withColumn("filled_day", explode("fill"))
        .withColumn("figures", when(col("filled_day") == day, col("figures")))
        .select("price_area", col("filled_day").alias("local_day"), "figures.*")
    )
