"""Dashboard datasets: prices, carbon intensity, renewables and household consumption.

``zones`` and ``municipalities`` filter the results; by default all rows are returned.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gridspark.jobs import dashboard as jobs
from gridspark.jobs import rollups
from gridspark.operators import market
from gridspark.operators.rollups import PRICES_DAILY, PRICES_HOURLY
from gridspark.plans.inputs import AS_OF, LAST_BUILD, open_warehouse, compute_rollup
from gridspark.sources.tables import Snapshot


def publish_dashboard(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of=AS_OF,
    zones=None,
    municipalities=None,
    output_dir=None,
    warehouse_dir=None,
) -> DataFrame:
    """Materialize the rollups, publish the eighteen datasets from them, and return the manifest."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    return jobs.publish_dashboard(
        warehouse, as_of, output_dir, zones=zones, municipalities=municipalities
    )


def serve_dashboard(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of=AS_OF,
    dataset=None,
    zones=None,
    municipalities=None,
    last_build=LAST_BUILD,
    warehouse_dir=None,
) -> DataFrame:
    """Serve one dataset, or the numeric values of all, from stored rollups plus recent hourly data.

    Existing rollups are never modified. A missing rollup is first built from the rows loaded
    before ``last_build`` and then refreshed.
    """
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    rollups.refresh_rollups(
        warehouse, as_of, rollups.build_missing_rollups(warehouse, last_build)
    )
    filters = {"zones": zones, "municipalities": municipalities}
    if dataset:
        return jobs.query_dataset(warehouse, as_of, dataset, **filters)
    return jobs.query_all_datasets(warehouse, as_of, **filters)


def kpi_summary(
    spark: SparkSession, data_dir: str, *, as_of=AS_OF, zones=None
) -> DataFrame:
    """Return KPIs per zone: latest price and carbon intensity, negative-price hours, and rows loaded."""
    return jobs.filter_by_area(
        _create_dashboard(spark, data_dir, as_of).kpi_summary(), zones
    )


def latest_day_ahead(spark: SparkSession, data_dir: str, *, zones=None) -> DataFrame:
    """Return the price curve of the latest delivery day at the market's native granularity."""
    return jobs.filter_by_area(
        _create_dashboard(spark, data_dir).latest_day_ahead(), zones
    )


def forecast_vs_actual(
    spark: SparkSession, data_dir: str, *, as_of=AS_OF, days=14, zones=None
) -> DataFrame:
    """Return predicted and actual hourly prices for the last ``days`` days, plus future predictions."""
    return jobs.filter_by_area(
        _create_dashboard(spark, data_dir, as_of).forecast_vs_actual(days), zones
    )


def live_mae(
    spark: SparkSession, data_dir: str, *, as_of=AS_OF, days=30, zones=None
) -> DataFrame:
    """Return the live model's mean absolute error per zone over the last ``days`` days."""
    return jobs.filter_by_area(
        _create_dashboard(spark, data_dir, as_of).live_mae(days), zones
    )


def price_trends(spark: SparkSession, data_dir: str, *, zones=None) -> DataFrame:
    """Return smoothed daily prices per zone for all history, the last twelve months and the energy crisis."""
    return jobs.filter_by_area(_create_dashboard(spark, data_dir).price_trends(), zones)


def daily_price_change(spark: SparkSession, data_dir: str, *, zones=None) -> DataFrame:
    """Return each zone's day-over-day price change and whether it benefits consumers."""
    return jobs.filter_by_area(
        market.daily_price_change(compute_rollup(spark, data_dir, PRICES_DAILY)), zones
    )


def price_heatmap(spark: SparkSession, data_dir: str, *, zones=None) -> DataFrame:
    """Return the mean price per zone, month and local hour of day."""
    return jobs.filter_by_area(
        _create_dashboard(spark, data_dir).price_heatmap(), zones
    )


def price_heatmap_grid(spark: SparkSession, data_dir: str, *, zones=None) -> DataFrame:
    """Pivot the heatmap to one row per zone, year and hour of day, and one column per month."""
    return jobs.filter_by_area(
        market.price_heatmap_grid(compute_rollup(spark, data_dir, PRICES_HOURLY)), zones
    )


def negative_price_hours(
    spark: SparkSession, data_dir: str, *, zones=None
) -> DataFrame:
    """Count negative-price hours per zone and month."""
    return jobs.filter_by_area(
        _create_dashboard(spark, data_dir).negative_price_hours(), zones
    )


def duration_curve(
    spark: SparkSession, data_dir: str, *, as_of=AS_OF, months=12, zones=None
) -> DataFrame:
    """Rank each zone's recent hourly prices in descending order, with the cumulative share of hours."""
    return jobs.filter_by_area(
        _create_dashboard(spark, data_dir, as_of).duration_curve(months), zones
    )


def duration_curve_approx(
    spark: SparkSession, data_dir: str, *, zones=None
) -> DataFrame:
    """Approximate a 99-point duration curve per zone and year using a quantile sketch."""
    return jobs.filter_by_area(
        market.sketched_duration_curve(compute_rollup(spark, data_dir, PRICES_HOURLY)),
        zones,
    )


def hourly_profile_by_year(
    spark: SparkSession, data_dir: str, *, zones=None
) -> DataFrame:
    """Return the mean intraday price profile per zone and year, which shows the midday solar dip."""
    return jobs.filter_by_area(
        _create_dashboard(spark, data_dir).hourly_profile_by_year(), zones
    )


def co2_trend(spark: SparkSession, data_dir: str, *, zones=None) -> DataFrame:
    """Return daily and smoothed carbon intensity per zone."""
    return jobs.filter_by_area(_create_dashboard(spark, data_dir).co2_trend(), zones)


def daily_wind_solar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily and smoothed forecast output per renewable source, averaged over all zones."""
    return _create_dashboard(spark, data_dir).daily_wind_solar()


def renewable_mix(spark: SparkSession, data_dir: str, *, months=12) -> DataFrame:
    """Return each renewable source's mean output and share over the last ``months`` months."""
    return _create_dashboard(spark, data_dir).renewable_mix(months)


def wind_vs_price(spark: SparkSession, data_dir: str, *, zones=None) -> DataFrame:
    """Join each zone's daily wind forecast to its daily price."""
    return jobs.filter_by_area(
        _create_dashboard(spark, data_dir).wind_vs_price(), zones
    )


def wind_price_fit(spark: SparkSession, data_dir: str, *, zones=None) -> DataFrame:
    """Return the correlation and least-squares regression of price on wind for each zone."""
    return jobs.filter_by_area(
        _create_dashboard(spark, data_dir).wind_price_fit(), zones
    )


def consumption_per_resident(
    spark: SparkSession, data_dir: str, *, as_of=AS_OF, months=12, municipalities=None
) -> DataFrame:
    """Return each municipality's total and per-resident consumption over the last ``months`` months."""
    df = _create_dashboard(spark, data_dir, as_of).consumption_per_resident(months)
    return jobs.filter_by_area(df, municipalities=municipalities)


def top_municipalities(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of=AS_OF,
    months=12,
    limit=15,
    municipalities=None,
) -> DataFrame:
    """Return the municipalities with the highest consumption over the last ``months`` months."""
    df = _create_dashboard(spark, data_dir, as_of).top_municipalities(months, limit)
    return jobs.filter_by_area(df, municipalities=municipalities)


def municipality_monthly(
    spark: SparkSession, data_dir: str, *, as_of=AS_OF, municipalities=None
) -> DataFrame:
    """Return each municipality's consumption per complete month."""
    df = _create_dashboard(spark, data_dir, as_of).municipality_monthly()
    return jobs.filter_by_area(df, municipalities=municipalities)


def monthly_by_heating(spark: SparkSession, data_dir: str, *, as_of=AS_OF) -> DataFrame:
    """Return the consumption of electrically heated and other homes per complete month."""
    return _create_dashboard(spark, data_dir, as_of).monthly_by_heating()


def _create_dashboard(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> jobs.Dashboard:
    return jobs.Dashboard(Snapshot(spark, data_dir), as_of)
