"""The five time-bucketed rollups that feed all downstream analyses.

Each is a single hash aggregation with partial aggregation before the shuffle. The time bucket is
part of the grouping key, so a skewed zone or municipality is spread across its hours or days. Output
size is bounded at 8,784 hourly or 366 daily rows per series and year, which makes it safe for other
operators to use windows partitioned by zone.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, date_add, lit

from gridspark.functions.clock import hour_start, utc_day, utc_midnight
from gridspark.functions.numbers import consumer_price
from gridspark.functions.periods import DAY, HOUR, Period, ceil_to, floor_to
from gridspark.sources.tables import (
    CO2_EMISSIONS,
    PRIVATE_CONSUMPTION,
    SPOT_PRICES,
    Table,
)

# Refresh lookback per table, in days. Consumption is published about a week late.
LOOKBACK_DAYS = {
    SPOT_PRICES.name: 3,
    CO2_EMISSIONS.name: 3,
    PRIVATE_CONSUMPTION.name: 10,
}
# A refresh excludes buckets that ended less than this long ago.
REFRESH_MARGIN = HOUR


@dataclass(frozen=True)
class Rollup:
    """A rollup definition. ``measures`` maps each output column to an aggregate function and input column."""

    name: str
    source: Table
    bucket: str
    series: str
    measures: dict[str, tuple[Callable[[str], Column], str]]

    @property
    def step(self) -> timedelta:
        return HOUR if self.bucket == "hour" else DAY

    @property
    def table(self) -> Table:
        key_columns = {
            self.bucket: "timestamp" if self.bucket == "hour" else "date",
            self.series: self.source.columns[self.series],
        }
        columns = key_columns | {
            name: "bigint" if aggregate is count else "double"
            for name, (aggregate, _) in self.measures.items()
        }
        return Table(self.name, columns, tuple(key_columns), self.bucket, monthly=True)

    def of(self, df: DataFrame) -> DataFrame:
        """Aggregate source rows by time bucket and series."""
        if self.source is SPOT_PRICES:
            df = with_consumer_price(df)
        bucket = hour_start("ts") if self.bucket == "hour" else utc_day("ts")
        return df.groupBy(bucket.alias(self.bucket), self.series).agg(
            *[
                aggregate(column).alias(name)
                for name, (aggregate, column) in self.measures.items()
            ]
        )

    def refresh_window(self, as_of: datetime) -> Period:
        """Return the bucket-aligned period that a refresh at ``as_of`` recomputes."""
        as_of = as_of.astimezone(UTC)
        earliest = as_of - LOOKBACK_DAYS[self.source.name] * DAY
        return Period(
            ceil_to(earliest, self.step), floor_to(as_of - REFRESH_MARGIN, self.step)
        )


PRICES_DAILY = Rollup(
    "prices_daily",
    SPOT_PRICES,
    "day",
    "price_area",
    {
        "avg_price": (avg, "price_dkk_kwh"),
        "min_price": (F.min, "price_dkk_kwh"),
        "max_price": (F.max, "price_dkk_kwh"),
    },
)
PRICES_HOURLY = Rollup(
    "prices_hourly",
    SPOT_PRICES,
    "hour",
    "price_area",
    {"avg_price": (avg, "price_dkk_kwh"), "avg_spot_mwh": (avg, "spot_price_dkk_mwh")},
)
CO2_DAILY = Rollup(
    "co2_daily",
    CO2_EMISSIONS,
    "day",
    "price_area",
    {
        "avg_co2": (avg, "co2_g_per_kwh"),
        "min_co2": (F.min, "co2_g_per_kwh"),
        "max_co2": (F.max, "co2_g_per_kwh"),
    },
)
CONSUMPTION_BY_MUNICIPALITY = Rollup(
    "consumption_daily_municipality",
    PRIVATE_CONSUMPTION,
    "day",
    "municipality_code",
    {"consumption_kwh": (F.sum, "consumption_kwh")},
)
CONSUMPTION_BY_HEATING = Rollup(
    "consumption_daily_heating",
    PRIVATE_CONSUMPTION,
    "day",
    "heating_category",
    {"consumption_kwh": (F.sum, "consumption_kwh")},
)
# The municipality rollup plus a row count, which reveals late-arriving data.
READINGS_BY_MUNICIPALITY = Rollup(
    "consumption_daily_readings",
    PRIVATE_CONSUMPTION,
    "day",
    "municipality_code",
    {"row_count": (count, "ts"), "consumption_kwh": (F.sum, "consumption_kwh")},
)
ROLLUPS = (
    PRICES_DAILY,
    PRICES_HOURLY,
    CO2_DAILY,
    CONSUMPTION_BY_MUNICIPALITY,
    CONSUMPTION_BY_HEATING,
)


def with_consumer_price(spot_prices: DataFrame) -> DataFrame:
    return spot_prices.withColumn("price_dkk_kwh", consumer_price())


def is_late_arrival(table: Table) -> Column:
    """Return whether a row was loaded after its day left the refresh lookback window."""
    return col("created_at") > utc_midnight(
        date_add(utc_day("ts"), LOOKBACK_DAYS[table.name])
    )


def to_long_format(rollup: Rollup, df: DataFrame) -> DataFrame:
    """Project a rollup onto a schema shared by all five rollups, so they can be unioned."""
    bucket = col("hour") if rollup.bucket == "hour" else utc_midnight("day")
    columns_by_aggregate = {
        aggregate: col(name) for name, (aggregate, _) in rollup.measures.items()
    }
    null_double = lit(None).cast("double")
    return df.select(
        lit(rollup.name).alias("rollup_name"),
        bucket.alias("bucket"),
        col(rollup.series).cast("string").alias("series"),
        col(next(iter(rollup.measures))).alias("measure"),
        columns_by_aggregate.get(F.min, null_double).alias("min_measure"),
        columns_by_aggregate.get(F.max, null_double).alias("max_measure"),
    )
