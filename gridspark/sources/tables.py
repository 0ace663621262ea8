"""Market table definitions: schemas, keys and time partitioning."""

import math
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trunc, unix_seconds

from gridspark.functions.clock import utc_day, utc_midnight
from gridspark.functions.filters import day_starts_during, during
from gridspark.functions.periods import ALL_TIME, Period, midnight, utc_month_start
from gridspark.session import with_small_batches
from gridspark.sources.files import HadoopFiles

PARTITION_COLUMN = "partition_start"


@dataclass(frozen=True)
class Table:
    """Definition of a Parquet table stored as ``<name>.parquet``.

    ``time`` names the event-time column, a timestamp or date. A ``monthly`` table is partitioned by
    UTC month in the warehouse. ``bookkeeping`` columns hold metadata for the jobs that maintain the
    table and are hidden from readers. A ``supplied`` table is an external input: no job creates it,
    so its absence is an error. Tables with ``large_rows`` are read in small batches.
    """

    name: str
    columns: dict[str, str]
    key: tuple[str, ...] = ()
    time: str | None = None
    monthly: bool = False
    bookkeeping: tuple[tuple[str, str], ...] = ()
    supplied: bool = False
    large_rows: bool = False

    @property
    def stored_columns(self) -> dict[str, str]:
        return self.columns | dict(self.bookkeeping)

    @property
    def schema(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.stored_columns.items()
        )

    @property
    def measures(self) -> list[str]:
        return [
            name for name, data_type in self.columns.items() if data_type == "double"
        ]

    def origin_of(self, measure: str) -> str:
        """Return the name of the metadata column that identifies a measure's source record."""
        return (
            origin_col
            if (origin_col := f"{measure}_origin") in self.stored_columns
            else "origin"
        )

    @property
    def series(self) -> str:
        """The first key column other than time: zone, site, municipality or category."""
        return next(name for name in self.key if name != self.time)

    def path(self, base_dir: str) -> str:
        return f"{str(base_dir).rstrip('/')}/{self.name}.parquet"

    def journal(self, base_dir: str) -> str:
        """Return the path of the journal file in which the warehouse records an incomplete write."""
        return f"{str(base_dir).rstrip('/')}/_journal/{self.name}"

    def reading_session(self, spark: SparkSession) -> SparkSession:
        return with_small_batches(spark) if self.large_rows else spark

    def day(self) -> Column:
        return (
            col(self.time) if self.columns[self.time] == "date" else utc_day(self.time)
        )

    def partition(self) -> Column:
        return trunc(self.day(), "month")

    def during(self, *periods: Period) -> Column:
        build_filter = (
            day_starts_during if self.columns[self.time] == "date" else during
        )
        return build_filter(self.time, *periods)

    def partition_span(self, start: date) -> Period:
        return Period.of_months(start, start)

    def partition_count(self, *periods: Period) -> float:
        """Return the number of partitions the periods overlap, or infinity if any period is unbounded."""
        if not all(period.start and period.end for period in periods):
            return math.inf
        return len({month for period in periods for month in period.months()})

    def from_partition_start(self, period: Period) -> Period:
        """Extend the period back to the start of its first partition."""
        return Period(
            period.start and midnight(utc_month_start(period.start)), period.end
        )


class IncompleteWriteError(RuntimeError):
    """Raised when a job is overwriting part of the table, or was interrupted while doing so."""


@dataclass(frozen=True)
class Snapshot:
    """A read-only directory of tables, each stored as a Parquet file or a directory of Parquet files."""

    spark: SparkSession
    folder: str

    def read(self, table: Table, *periods: Period) -> DataFrame:
        """Read the table's rows in the given periods (all by default), with partition pruning.

        Raises ``IncompleteWriteError`` if the directory is a warehouse in which the table is partially written.
        """
        if HadoopFiles(self.spark).read_text(table.journal(self.folder)):
            raise IncompleteWriteError(
                f"{table.path(self.folder)} may lack rows. Let its job finish, or rerun it."
            )
        return self.scan(table, *periods)

    def scan(self, table: Table, *periods: Period) -> DataFrame:
        """Like ``read``, but skip the incomplete-write check. The caller must know the table is complete."""
        df = (
            table.reading_session(self.spark)
            .read.schema(table.schema)
            .parquet(table.path(self.folder))
        )
        if periods and ALL_TIME not in periods:
            df = df.filter(table.during(*periods))
            if PARTITION_COLUMN in df.columns:
                df = df.filter(
                    day_starts_during(
                        PARTITION_COLUMN, *map(table.from_partition_start, periods)
                    )
                )
        return df.select(*table.columns)

    def newest(self, table: Table) -> datetime | None:
        """Return the table's latest timestamp, truncated to seconds, from its last non-empty partition."""
        months = sorted(
            parse_partition_starts(
                HadoopFiles(self.spark).names_in(table.path(self.folder))
            ),
            reverse=True,
        )
        max_ts = (
            utc_midnight(F.max(table.time))
            if table.columns[table.time] == "date"
            else F.max(table.time)
        )
        for period in [*map(table.partition_span, months)] or [ALL_TIME]:
            if (
                epoch_seconds := self.read(table, period)
                .select(unix_seconds(max_ts))
                .first()[0]
            ) is not None:
                return datetime.fromtimestamp(epoch_seconds, UTC)
        return None


def parse_partition_starts(names: list[str]) -> set[date]:
    prefix = f"{PARTITION_COLUMN}="
    return {
        date.fromisoformat(name.removeprefix(prefix))
        for name in names
        if name.startswith(prefix)
    }


# Lineage metadata: the source record of a row's values, and whether a feed (not an import) inserted its key.
ORIGIN_SCHEMA = "struct<fetched_at: timestamp, response_id: bigint, position: int>"
FEED_METADATA_COLUMNS = (("origin", ORIGIN_SCHEMA), ("added_by_feed", "boolean"))

SPOT_PRICES = Table(
    "spot_prices",
    {
        "ts": "timestamp",
        "price_area": "string",
        "spot_price_dkk_mwh": "double",
        "created_at": "timestamp",
    },
    key=("ts", "price_area"),
    time="ts",
    monthly=True,
    bookkeeping=FEED_METADATA_COLUMNS,
)
PRODUCTION_FORECASTS = Table(
    "production_forecasts",
    {
        "ts": "timestamp",
        "price_area": "string",
        "wind_onshore_mw": "double",
        "wind_offshore_mw": "double",
        "solar_mw": "double",
        "created_at": "timestamp",
    },
    key=("ts", "price_area"),
    time="ts",
    monthly=True,
    # Each measure arrives as a separate record, so each has its own origin column.
    bookkeeping=(
        *FEED_METADATA_COLUMNS,
        *(
            (f"{name}_origin", ORIGIN_SCHEMA)
            for name in ("wind_onshore_mw", "wind_offshore_mw", "solar_mw")
        ),
    ),
)
CO2_EMISSIONS = Table(
    "co2_emissions",
    {
        "ts": "timestamp",
        "price_area": "string",
        "co2_g_per_kwh": "double",
        "created_at": "timestamp",
    },
    key=("ts", "price_area"),
    time="ts",
    monthly=True,
    bookkeeping=FEED_METADATA_COLUMNS,
)
PRIVATE_CONSUMPTION = Table(
    "private_consumption",
    {
        "ts": "timestamp",
        "municipality_code": "bigint",
        "housing_category": "string",
        "heating_category": "string",
        "consumption_kwh": "double",
        "created_at": "timestamp",
    },
    key=("ts", "municipality_code", "housing_category", "heating_category"),
    time="ts",
    monthly=True,
    bookkeeping=FEED_METADATA_COLUMNS,
)
WEATHER_FORECASTS = Table(
    "weather_forecasts",
    {
        "ts": "timestamp",
        "location": "string",
        "wind_speed_100m_ms": "double",
        "shortwave_radiation_wm2": "double",
        "temperature_2m_c": "double",
        "created_at": "timestamp",
    },
    key=("ts", "location"),
    time="ts",
    monthly=True,
    bookkeeping=FEED_METADATA_COLUMNS,
)
GAS_PRICES = Table(
    "gas_prices",
    {"trade_date": "date", "close_eur_mwh": "double", "created_at": "timestamp"},
    key=("trade_date",),
    time="trade_date",
    bookkeeping=FEED_METADATA_COLUMNS,
)
PRICE_PREDICTIONS = Table(
    "price_predictions",
    {
        "ts": "timestamp",
        "price_area": "string",
        "model_version": "string",
        "predicted_price": "double",
        "predicted_at": "timestamp",
    },
    key=("ts", "price_area", "model_version"),
    time="ts",
    monthly=True,
)
PRICE_AREAS = Table(
    "price_areas",
    {
        "price_area": "string",
        "west_site": "string",
        "sea_site": "string",
        "east_site": "string",
    },
    key=("price_area",),
    supplied=True,
)
MUNICIPALITIES = Table(
    "municipalities",
    {"municipality_code": "bigint", "municipality": "string", "population": "bigint"},
    key=("municipality_code",),
    supplied=True,
)
LOAD_LOG = Table(
    "load_log", {"asset": "string", "month_start": "date", "status": "string"}
)
FEED_RESPONSES = Table(
    "feed_responses",
    {
        "response_id": "bigint",
        "dataset": "string",
        "location": "string",
        "window_start": "timestamp",
        "window_end": "timestamp",
        "fetched_at": "timestamp",
        "http_status": "int",
        "body": "string",
    },
    time="fetched_at",
    supplied=True,
    large_rows=True,
)

MARKET_TABLES = (SPOT_PRICES, PRODUCTION_FORECASTS, CO2_EMISSIONS, PRIVATE_CONSUMPTION)
