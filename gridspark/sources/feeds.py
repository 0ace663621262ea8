"""Feed definitions and the parsers that convert each feed's responses into table rows."""

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    datediff,
    get,
    isnull,
    lit,
    max_by,
    timestamp_seconds,
    when,
)

from gridspark.functions.clock import parse_feed_timestamp, utc_day
from gridspark.functions.joins import skew_safe_join
from gridspark.sources import responses as landed
from gridspark.sources import tables
from gridspark.sources.tables import Table

# The market switched from hourly to 15-minute settlement at this time.
QUARTER_HOUR_START = datetime(2025, 10, 1, tzinfo=UTC)
GAS_HISTORY_START = date(2020, 12, 1)
VINTAGE_HISTORY_START = datetime(2024, 4, 1, tzinfo=UTC)
# The weather archive is final up to two days before a fetch. Live forecasts cover the period from
# then through the day after the fetch.
ARCHIVE_DELAY_DAYS = 2
LIVE_HORIZON_DAYS = 2

# Upstream dataset names.
HOURLY_PRICES = "Elspotprices"
QUARTER_HOUR_PRICES = "DayAheadPrices"
PRODUCTION = "Forecasts_Hour"
CO2 = "CO2Emis"
CONSUMPTION = "PrivateConsumptionHeatingHour"
WEATHER_ARCHIVE = "weather_archive"
WEATHER_LIVE = "weather_live"
WEATHER_VINTAGE = "weather_previous_day"
GAS_CHART = "gas_chart"

# The timestamp field of each dataset that is delivered as a list of records.
TIME_FIELDS = {
    HOURLY_PRICES: "HourUTC",
    QUARTER_HOUR_PRICES: "TimeUTC",
    PRODUCTION: "HourUTC",
    CO2: "Minutes5UTC",
    CONSUMPTION: "TimeUTC",
}
# Maps each production column to the ForecastType of its source records.
FORECAST_TYPES = {
    "wind_onshore_mw": "Onshore Wind",
    "wind_offshore_mw": "Offshore Wind",
    "solar_mw": "Solar",
}

UNTRACKED_ZONE = "untracked_zone"
OTHER_FEED_PERIOD = "time_belongs_to_other_feed"
UNKNOWN_TYPE = "unknown_forecast_type"
MISSING_VALUE = "missing_value"
BEFORE_HISTORY = "before_history_start"


@dataclass(frozen=True)
class Feed:
    """A source feed, with its datasets, parser and target table.

    ``parse`` returns the feed's records with the table's key, its measures and a rejection ``reason``.
    ``record_types`` applies to feeds that send each measure as a separate record, identified by
    ``record_type``. If ``windowed`` is set, records are valid only within their response's time window.
    """

    table: Table
    datasets: tuple[str, ...]
    parse: Callable[[DataFrame], DataFrame]
    tracked_zones_only: bool = False
    windowed: bool = True
    record_types: dict[str, str] = field(default_factory=dict)

    def own(self, responses: DataFrame) -> DataFrame:
        return responses.filter(col("dataset").isin(*self.datasets))

    def records(
        self, responses: DataFrame, zones_df: DataFrame | None = None
    ) -> DataFrame:
        """Select this feed's responses and parse them. ``zones_df`` lists the tracked ``price_area`` values."""
        records = self.parse(landed.spread_for_parsing(self.own(responses)))
        if not self.tracked_zones_only:
            return records
        tracked_zones_df = zones_df.select("price_area", lit(True).alias("tracked"))
        flagged_df = skew_safe_join(records, tracked_zones_df, "price_area", "left")
        return landed.reject(flagged_df, {UNTRACKED_ZONE: isnull("tracked")}).drop(
            "tracked"
        )

    def winners(self, accepted_df: DataFrame) -> DataFrame:
        """Deduplicate by key, returning the latest values, their ``origin`` and the key's first fetch time."""
        origins = {"origin": landed.origin()} | {
            self.table.origin_of(name): when(
                col("record_type") == record_type, landed.origin()
            )
            for name, record_type in self.record_types.items()
        }
        return accepted_df.groupBy(*self.table.key).agg(
            *[
                max_by(name, origins[self.table.origin_of(name)]).alias(name)
                for name in self.table.measures
            ],
            *[F.max(origin).alias(name) for name, origin in origins.items()],
            F.min("fetched_at").alias("first_fetched_at"),
        )


def unpack_records(responses: DataFrame, fields: str) -> DataFrame:
    """Unpack bodies of the form ``{"records": [...]}``."""
    return landed.unpack(
        responses, f"records: array<struct<{fields}>>", lambda body: body.records
    )


def _parse_spot_prices(responses: DataFrame) -> DataFrame:
    record = col("record")
    is_hourly = col("dataset") == HOURLY_PRICES
    records = unpack_records(
        responses,
        "HourUTC: string, TimeUTC: string, PriceArea: string, "
        "SpotPriceDKK: double, DayAheadPriceDKK: double",
    )
    raw_timestamp = when(is_hourly, record.HourUTC).otherwise(record.TimeUTC)
    price = when(is_hourly, record.SpotPriceDKK).otherwise(record.DayAheadPriceDKK)
    return (
        landed.add_key_columns(records, raw_timestamp, price_area=record.PriceArea)
        .withColumn("spot_price_dkk_mwh", price)
        .transform(
            landed.reject,
            {OTHER_FEED_PERIOD: is_hourly != (col("ts") < QUARTER_HOUR_START)},
        )
    )


def _parse_production(responses: DataFrame) -> DataFrame:
    record = col("record")
    records = unpack_records(
        responses,
        "HourUTC: string, PriceArea: string, ForecastType: string, ForecastDayAhead: double",
    )
    is_known_type = record.ForecastType.isin(*FORECAST_TYPES.values())
    return (
        landed.add_key_columns(records, record.HourUTC, price_area=record.PriceArea)
        .withColumn("record_type", record.ForecastType)
        .withColumns(dict.fromkeys(FORECAST_TYPES, record.ForecastDayAhead))
        .transform(landed.reject, {UNKNOWN_TYPE: ~is_known_type.eqNullSafe(True)})
    )


def _parse_co2(responses: DataFrame) -> DataFrame:
    record = col("record")
    records = unpack_records(
        responses, "Minutes5UTC: string, PriceArea: string, CO2Emission: double"
    )
    keyed_df = landed.add_key_columns(
        records, record.Minutes5UTC, price_area=record.PriceArea
    )
    return keyed_df.withColumn("co2_g_per_kwh", record.CO2Emission)


def _parse_consumption(responses: DataFrame) -> DataFrame:
    record = col("record")
    records = unpack_records(
        responses,
        "TimeUTC: string, MunicipalityCode: bigint, HousingCategory: string, "
        "HeatingCategory: string, ConsumptionkWh: double",
    )
    return landed.add_key_columns(
        records,
        record.TimeUTC,
        municipality_code=record.MunicipalityCode,
        housing_category=record.HousingCategory,
        heating_category=record.HeatingCategory,
    ).withColumn("consumption_kwh", record.ConsumptionkWh)


def _zip_arrays(**arrays: Column) -> Column:
    """Zip parallel arrays by position, padding short or null arrays with nulls."""
    return arrays_zip(
        *[coalesce(values, array()).alias(name) for name, values in arrays.items()]
    )


def _unpack_hourly_arrays(responses: DataFrame, *variables: str) -> DataFrame:
    """Unpack bodies of the form ``{"hourly": {"time": [...], <variable>: [...]}}``."""
    fields = ", ".join(f"{name}: array<double>" for name in variables)
    return landed.unpack(
        responses,
        f"hourly: struct<time: array<string>, {fields}>",
        lambda body: _zip_arrays(
            **{name: body.hourly[name] for name in ("time", *variables)}
        ),
    )


def _parse_weather(responses: DataFrame) -> DataFrame:
    record = col("record")
    records = _unpack_hourly_arrays(
        responses, "wind_speed_100m", "shortwave_radiation", "temperature_2m"
    )
    days_ahead = datediff(utc_day("ts"), utc_day("fetched_at"))
    expected_dataset = when(days_ahead < -ARCHIVE_DELAY_DAYS, WEATHER_ARCHIVE).when(
        days_ahead < LIVE_HORIZON_DAYS, WEATHER_LIVE
    )
    measures = {
        "wind_speed_100m_ms": record.wind_speed_100m,
        "shortwave_radiation_wm2": record.shortwave_radiation,
        "temperature_2m_c": record.temperature_2m,
    }
    checks = {
        OTHER_FEED_PERIOD: ~expected_dataset.eqNullSafe(col("dataset")),
        MISSING_VALUE: record.wind_speed_100m.isNull(),
    }
    keyed_df = landed.add_key_columns(records, record.time, location=col("location"))
    return landed.reject(keyed_df.withColumns(measures), checks)


def _parse_weather_vintage(responses: DataFrame) -> DataFrame:
    record = col("record")
    records = _unpack_hourly_arrays(
        responses, "wind_speed_100m_previous_day1"
    ).withColumns(
        {
            "ts": parse_feed_timestamp(record.time),
            "day_before_ms": record.wind_speed_100m_previous_day1,
        }
    )
    checks = {
        landed.UNREADABLE_TIME: isnull("ts"),
        landed.MISSING_KEY: isnull("location"),
        BEFORE_HISTORY: col("ts") < VINTAGE_HISTORY_START,
        MISSING_VALUE: isnull("day_before_ms"),
    }
    return landed.reject(records, checks)


def _parse_gas(responses: DataFrame) -> DataFrame:
    def extract_closing_prices(body: Column) -> Column:
        chart = get(body.chart.result, 0)
        return _zip_arrays(
            seconds=chart.timestamp, close=get(chart.indicators.quote, 0).close
        )

    schema = (
        "chart: struct<result: array<struct<timestamp: array<bigint>, "
        "indicators: struct<quote: array<struct<close: array<double>>>>>>>"
    )
    record = col("record")
    is_valid_timestamp = record.seconds.between(
        0, int(datetime(9999, 1, 1, tzinfo=UTC).timestamp())
    )
    trade_date = utc_day(timestamp_seconds(when(is_valid_timestamp, record.seconds)))
    records = landed.unpack(responses, schema, extract_closing_prices).withColumns(
        {"trade_date": trade_date, "close_eur_mwh": record.close}
    )
    checks = {
        landed.UNREADABLE_TIME: isnull("trade_date"),
        BEFORE_HISTORY: col("trade_date") < GAS_HISTORY_START,
        MISSING_VALUE: isnull("close_eur_mwh"),
    }
    return landed.reject(records, checks)


WIND_VINTAGES = Table(
    "wind_vintages",
    {
        "ts": "timestamp",
        "location": "string",
        "day_before_ms": "double",
        "created_at": "timestamp",
    },
    key=("ts", "location"),
    time="ts",
    monthly=True,
    bookkeeping=tables.FEED_METADATA_COLUMNS,
)

PRICE_FEED = Feed(
    tables.SPOT_PRICES,
    (HOURLY_PRICES, QUARTER_HOUR_PRICES),
    _parse_spot_prices,
    tracked_zones_only=True,
)
PRODUCTION_FEED = Feed(
    tables.PRODUCTION_FORECASTS,
    (PRODUCTION,),
    _parse_production,
    tracked_zones_only=True,
    record_types=FORECAST_TYPES,
)
CO2_FEED = Feed(tables.CO2_EMISSIONS, (CO2,), _parse_co2)
CONSUMPTION_FEED = Feed(tables.PRIVATE_CONSUMPTION, (CONSUMPTION,), _parse_consumption)
WEATHER_FEED = Feed(
    tables.WEATHER_FORECASTS, (WEATHER_ARCHIVE, WEATHER_LIVE), _parse_weather
)
VINTAGE_FEED = Feed(
    WIND_VINTAGES, (WEATHER_VINTAGE,), _parse_weather_vintage, windowed=False
)
GAS_FEED = Feed(tables.GAS_PRICES, (GAS_CHART,), _parse_gas, windowed=False)

MARKET_FEEDS = (PRICE_FEED, PRODUCTION_FEED, CO2_FEED, CONSUMPTION_FEED)
DAILY_FEEDS = (*MARKET_FEEDS, WEATHER_FEED, GAS_FEED)
