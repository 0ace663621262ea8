"""Dashboard datasets, which can be queried individually or published together."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat_ws, inline, lit, struct

from gridspark.functions.clock import format_iso_utc
from gridspark.functions.periods import ALL_TIME, DAY, Period, floor_to, local_date
from gridspark.jobs.rollups import (
    build_rollups,
    hourly_watermark,
    realtime_prices_hourly,
)
from gridspark.operators import consumption, evaluation, market, renewables, rollups
from gridspark.operators.rollups import Rollup
from gridspark.operators.series import price_series, union_by_name
from gridspark.session import create_report_df, run_concurrently
from gridspark.sources import tables
from gridspark.sources.tables import Snapshot, Table
from gridspark.sources.warehouse import Warehouse

# Maps each dataset name to its key columns.
DATASETS = {
    "kpi_summary": ("price_area",),
    "latest_day_ahead": ("ts", "price_area"),
    "forecast_vs_actual": ("price_area", "ts"),
    "live_mae": ("price_area",),
    "price_trends": ("period", "price_area", "day"),
    "price_heatmap": ("price_area", "month_start", "hour_of_day"),
    "negative_price_hours": ("month_start", "price_area"),
    "duration_curve": ("price_area", "seq"),
    "hourly_profile_by_year": ("price_area", "year", "hour_of_day"),
    "daily_wind_solar": ("day", "source"),
    "renewable_mix": ("source",),
    "co2_trend": ("price_area", "day"),
    "wind_vs_price": ("price_area", "day"),
    "wind_price_fit": ("price_area",),
    "consumption_per_resident": ("municipality_code",),
    "top_municipalities": ("place",),
    "municipality_monthly": ("municipality_code", "month_start"),
    "monthly_by_heating": ("month_start", "heating_category"),
}
# Lookback window for the KPI tiles. Older data is read only for zones with no rows in this window.
RECENT_WINDOW = 7 * DAY
# Maximum number of those stale zones to push down as an IN filter; above this, a semi join is used.
MAX_NAMED_ZONES = 1000


class Dashboard:
    """Builds the dashboard datasets as of a given run time, with one method per dataset.

    With ``stored_rollups``, methods read the warehouse's materialized rollup tables and supplement the
    hourly prices from raw rows. Otherwise they aggregate only the raw rows they need. Both modes give
    the same results when the rollups are up to date.
    """

    def __init__(
        self,
        source: Snapshot | Warehouse,
        as_of: datetime,
        stored_rollups: bool = False,
    ):
        self._source, self._read = source, source.read
        self._as_of = as_of
        self._stored_rollups = stored_rollups

    def rollup(self, rollup: Rollup, buckets: Period = ALL_TIME) -> DataFrame:
        """Return the rollup's time buckets that start within the given period."""
        if not self._stored_rollups:
            return rollup.of(
                self._read(rollup.source, buckets.bucket_starts(rollup.step))
            )
        if rollup is rollups.PRICES_HOURLY:
            watermark = hourly_watermark(self._source, self._as_of)
            return realtime_prices_hourly(self._source, watermark, buckets).drop(
                "origin"
            )
        return self._read(rollup.table, buckets)

    def kpi_summary(self) -> DataFrame:
        """Return KPIs per zone. The latest day is included for prices (complete) but not for CO2 (partial)."""
        prices, co2 = run_concurrently(
            self._source.spark,
            [
                partial(self._last_days, rollups.PRICES_DAILY, with_newest=True),
                partial(self._last_days, rollups.CO2_DAILY, with_newest=False),
            ],
        )
        return market.kpi_summary(
            self._read(tables.PRICE_AREAS),
            prices,
            self.rollup(
                rollups.PRICES_HOURLY, market.negative_hours_period(self._as_of)
            ),
            co2,
            [self._read(table) for table in tables.MARKET_TABLES],
            self._as_of,
        )

    def latest_day_ahead(self) -> DataFrame:
        day = local_date(self._newest(tables.SPOT_PRICES))
        return market.price_curve(
            self._read(tables.SPOT_PRICES, Period.of_local_days(day, day))
        )

    def forecast_vs_actual(self, days: int = 14) -> DataFrame:
        return evaluation.forecast_vs_actual(*self._receipts_and_prices(days))

    def live_mae(self, days: int = 30) -> DataFrame:
        return evaluation.live_mae(
            self._read(tables.PRICE_AREAS), *self._receipts_and_prices(days)
        )

    def price_trends(self) -> DataFrame:
        return market.price_trends(self.rollup(rollups.PRICES_DAILY))

    def price_heatmap(self) -> DataFrame:
        return market.price_heatmap(self.rollup(rollups.PRICES_HOURLY))

    def negative_price_hours(self) -> DataFrame:
        return market.negative_hours_by_month(self.rollup(rollups.PRICES_HOURLY))

    def duration_curve(self, months: int = 12) -> DataFrame:
        period = Period.trailing_months(self._as_of, months)
        return market.duration_curve(self.rollup(rollups.PRICES_HOURLY, period))

    def hourly_profile_by_year(self) -> DataFrame:
        return market.hourly_profile_by_year(self.rollup(rollups.PRICES_HOURLY))

    def daily_wind_solar(self) -> DataFrame:
        return renewables.output_trend(self._daily_output())

    def renewable_mix(self, months: int = 12) -> DataFrame:
        latest_day = floor_to(self._newest(tables.PRODUCTION_FORECASTS), DAY)
        return renewables.renewable_mix(
            self._daily_output(Period.trailing_months(latest_day, months))
        )

    def co2_trend(self) -> DataFrame:
        return market.co2_trend(self.rollup(rollups.CO2_DAILY))

    def wind_vs_price(self) -> DataFrame:
        production = self._read(tables.PRODUCTION_FORECASTS)
        return renewables.wind_vs_price(production, self.rollup(rollups.PRICES_DAILY))

    def wind_price_fit(self) -> DataFrame:
        return renewables.wind_price_fit(self.wind_vs_price())

    def municipality_totals(self, months: int = 12) -> DataFrame:
        period = Period.trailing_months(self._as_of, months)
        return consumption.municipality_totals(
            self.rollup(rollups.CONSUMPTION_BY_MUNICIPALITY, period)
        )

    def consumption_per_resident(self, months: int = 12) -> DataFrame:
        return consumption.per_resident(
            self.municipality_totals(months), self._read(tables.MUNICIPALITIES)
        )

    def top_municipalities(self, months: int = 12, limit: int = 15) -> DataFrame:
        municipalities = self._read(tables.MUNICIPALITIES)
        return consumption.top_municipalities(
            self.municipality_totals(months), municipalities, limit
        )

    def municipality_monthly(self) -> DataFrame:
        period = consumption.completed_months(self._as_of)
        return consumption.municipality_monthly(
            self.rollup(rollups.CONSUMPTION_BY_MUNICIPALITY, period)
        )

    def monthly_by_heating(self) -> DataFrame:
        period = consumption.completed_months(
            self._as_of, since=consumption.HEATING_HISTORY_START
        )
        return consumption.monthly_by_heating(
            self.rollup(rollups.CONSUMPTION_BY_HEATING, period)
        )

    def _daily_output(self, days: Period = ALL_TIME) -> DataFrame:
        return renewables.daily_output(self._read(tables.PRODUCTION_FORECASTS, days))

    def _newest(self, table: Table) -> datetime:
        return self._source.newest(table) or self._as_of

    def _last_days(self, rollup: Rollup, with_newest: bool) -> DataFrame:
        """Return daily rollup rows covering at least each tracked zone's last two days, regardless of age."""
        latest_day = floor_to(
            self._newest(rollup.table if self._stored_rollups else rollup.source), DAY
        )
        start = latest_day - RECENT_WINDOW
        end = None if with_newest else latest_day
        zones = self._read(tables.PRICE_AREAS).select("price_area")
        stale_zones = zones.join(
            self.rollup(rollup, Period(start + DAY, end)), "price_area", "left_anti"
        )
        recent = self.rollup(rollup, Period(start, end))
        older = self.rollup(rollup, Period(end=start))
        stale_names = [
            zone for (zone,) in stale_zones.limit(MAX_NAMED_ZONES + 1).collect()
        ]
        if len(stale_names) > MAX_NAMED_ZONES:
            return recent.unionByName(
                older.join(stale_zones, "price_area", "left_semi")
            )
        return (
            recent.unionByName(older.filter(col("price_area").isin(stale_names)))
            if stale_names
            else recent
        )

    def _receipts_and_prices(self, days: int) -> tuple[DataFrame, DataFrame]:
        period = Period.trailing_days(self._as_of, days)
        predictions = evaluation.get_latest_predictions(
            self._read(tables.PRICE_PREDICTIONS, period)
        )
        return predictions, price_series(self.rollup(rollups.PRICES_HOURLY, period))


def filter_by_area(
    rows: DataFrame,
    zones: Sequence[str] | None = None,
    municipalities: Sequence[int] | None = None,
) -> DataFrame:
    """Filter a dataset to the given zones and municipalities, leaving cross-area aggregates unchanged.

    Spark pushes the predicates down to the scans wherever that does not affect the results.
    """
    for column, allowed_values in (
        ("price_area", zones),
        ("municipality_code", municipalities),
    ):
        if allowed_values is not None and column in rows.columns:
            rows = rows.filter(col(column).isin(list(allowed_values)))
    return rows


def query_dataset(
    warehouse: Warehouse, as_of: datetime, dataset: str, **filters
) -> DataFrame:
    """Query one dataset from the stored rollups and real-time hourly prices, without writing anything."""
    if dataset not in DATASETS:
        raise ValueError(f"{dataset!r} is none of {', '.join(DATASETS)}.")
    return filter_by_area(
        getattr(Dashboard(warehouse, as_of, stored_rollups=True), dataset)(), **filters
    )


def query_all_datasets(warehouse: Warehouse, as_of: datetime, **filters) -> DataFrame:
    """Unpivot every dataset's numeric columns into rows of ``dataset``, ``row_key``, ``field`` and ``value``."""

    def unpivot_dataset(name: str, key_cols: tuple[str, ...]) -> DataFrame:
        df = query_dataset(warehouse, as_of, name, **filters)
        dtypes = dict(df.dtypes)
        key_parts = [
            format_iso_utc(c) if dtypes[c] == "timestamp" else col(c).cast("string")
            for c in key_cols
        ]
        fields = [
            struct(
                lit(column).alias("field"), col(column).cast("double").alias("value")
            )
            for column, dtype in dtypes.items()
            if column not in key_cols and dtype in ("int", "bigint", "double")
        ]
        row_key = concat_ws("|", *key_parts).alias("row_key")
        return df.select(lit(name).alias("dataset"), row_key, inline(array(*fields)))

    return union_by_name(
        run_concurrently(
            warehouse.spark,
            [partial(unpivot_dataset, *entry) for entry in DATASETS.items()],
        )
    )


def publish_dashboard(
    warehouse: Warehouse, as_of: datetime, output_dir: str | None = None, **filters
) -> DataFrame:
    """Rebuild the rollups, write every dataset from them, and return a manifest of what was written.

    Datasets are written to ``output_dir``, which defaults to ``dashboard/`` in the warehouse.
    """
    build_rollups(warehouse)
    output = Warehouse(warehouse.spark, output_dir or f"{warehouse.root}/dashboard")

    def publish_dataset(name: str) -> tuple[str, int, int]:
        published = output.publish(
            name, query_dataset(warehouse, as_of, name, **filters)
        )
        return name, published.count(), len(published.columns)

    manifest = run_concurrently(
        warehouse.spark, [partial(publish_dataset, name) for name in DATASETS]
    )
    return create_report_df(
        warehouse.spark, manifest, "dataset string, row_count bigint, column_count int"
    )
