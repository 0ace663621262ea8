"""Jobs that inspect raw responses without loading them."""

from pyspark.sql import DataFrame

from gridspark.operators import audits, evaluation, upsert
from gridspark.session import cached
from gridspark.sources import responses as landed
from gridspark.sources.feeds import VINTAGE_FEED, Feed
from gridspark.sources.tables import FEED_RESPONSES, PRICE_AREAS, WEATHER_FORECASTS
from gridspark.sources.warehouse import Warehouse, get_affected_periods


def audit_responses(warehouse: Warehouse) -> DataFrame:
    """Count data quality issues in each dataset's responses and write the details to ``rejected/audit``."""
    findings = audits.response_findings(warehouse.read(FEED_RESPONSES))
    findings = warehouse.publish("audit/response_findings", findings)
    warehouse.publish("rejected/audit", landed.get_rejected_records(findings))
    return audits.response_summary(findings)


def preview_changes(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Dry-run a load and return the keys it would insert or update, with old and new values.

    The deduplicated records are written under ``audit/``, and only the affected days of the table are read.
    """
    table = feed.table
    zones = warehouse.read(PRICE_AREAS) if feed.tracked_zones_only else None
    deduplicated = feed.winners(
        landed.accepted(feed.records(warehouse.read(FEED_RESPONSES), zones))
    )
    deduplicated = warehouse.publish(f"audit/{table.name}_winners", deduplicated)
    affected_periods = get_affected_periods(table, deduplicated)
    stored = (
        warehouse.read(table, *affected_periods)
        if affected_periods
        else warehouse.read(table).limit(0)
    )
    return upsert.get_pending_changes(stored, deduplicated, table)


def measure_vintage_gap(warehouse: Warehouse) -> DataFrame:
    """Compare the archived wind data used for training with the forecasts issued a day earlier.

    The archive holds forecasts with short lead times, so a large gap means backtests overstate accuracy.
    """
    with cached(VINTAGE_FEED.records(warehouse.read(FEED_RESPONSES))) as records:
        vintages = VINTAGE_FEED.winners(landed.accepted(records))
        gaps = evaluation.wind_forecast_gap(vintages, warehouse.read(WEATHER_FORECASTS))
        reports = {
            "audit/vintage_gap": gaps,
            "rejected/vintage_gap": landed.get_rejected_records(records),
        }
        return warehouse.publish_all(reports)["audit/vintage_gap"]
