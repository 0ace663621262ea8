"""Jobs that build and write briefings.

Tables under ``public/`` contain only official prices. Predictions and operational alerts are written to
``private/``, so a sender that reads one directory cannot publish them as market data.
"""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from gridspark.functions.periods import Period, delivery_day
from gridspark.operators import briefing, messages
from gridspark.operators.evaluation import get_latest_predictions
from gridspark.operators.series import union_by_name
from gridspark.session import run_concurrently
from gridspark.sources.tables import (
    PRICE_AREAS,
    PRICE_PREDICTIONS,
    PRODUCTION_FORECASTS,
    SPOT_PRICES,
    Table,
)
from gridspark.sources.warehouse import Warehouse

EVENING_BRIEFINGS = "public/evening_briefings"
NO_DATA_ALERTS = "private/no_data_alerts"
FORECAST_BRIEFINGS = "private/forecast_briefings"
INCOMPLETE_FORECASTS = "private/incomplete_forecasts"
PUBLIC_OUTBOX = "public/outbox"
PRIVATE_OUTBOX = "private/outbox"


def build_evening_briefings(
    warehouse: Warehouse, run_time: datetime, first_day: date | None = None
) -> DataFrame:
    """Build evening briefings from ``first_day`` (default: all history) through the day after the run."""
    days = first_day, delivery_day(run_time)
    return _write_evening_briefings(
        warehouse, _read_market_hours(warehouse, *days), *days
    ).drop("ratio")


def build_morning_briefings(
    warehouse: Warehouse, first_day: date | None = None, last_day: date | None = None
) -> DataFrame:
    """Build briefings from the latest predictions for the given days (default: all) and report incomplete forecasts."""
    return _write_morning_briefings(
        warehouse,
        _read_predicted_hours(warehouse, first_day, last_day),
        first_day,
        last_day,
    )


def queue_evening_messages(
    warehouse: Warehouse, first_day: date | None, last_day: date
) -> DataFrame:
    """Build evening briefings and queue them in the public outbox. No-data alerts go to the private outbox."""
    with warehouse.staged(_read_market_hours(warehouse, first_day, last_day)) as hours:
        briefings_df = _write_evening_briefings(warehouse, hours, first_day, last_day)
        messages_df = messages.evening_messages(
            briefings_df, briefing.evening_hour_table(hours)
        )
        outboxes = {
            f"{PUBLIC_OUTBOX}/{messages.EVENING_KIND}": messages_df,
            f"{PRIVATE_OUTBOX}/{messages.NO_DATA_KIND}": messages.no_data_messages(
                briefings_df
            ),
        }
        return _write_outboxes(
            warehouse, outboxes, Period.of_dates(first_day, last_day)
        )


def queue_morning_messages(
    warehouse: Warehouse, first_day: date | None, last_day: date
) -> DataFrame:
    """Build forecast briefings for the given days and queue the complete ones in the private outbox."""
    with warehouse.staged(
        _read_predicted_hours(warehouse, first_day, last_day)
    ) as hours:
        briefings_df = _write_morning_briefings(warehouse, hours, first_day, last_day)
        messages_df = messages.morning_messages(
            briefings_df, briefing.forecast_hour_table(hours)
        )
        outboxes = {f"{PRIVATE_OUTBOX}/{messages.MORNING_KIND}": messages_df}
        return _write_outboxes(
            warehouse, outboxes, Period.of_dates(first_day, last_day)
        )


def _read_market_hours(
    warehouse: Warehouse, first_day: date | None, last_day: date
) -> DataFrame:
    period = Period.of_local_days(first_day, last_day)
    prices_df = warehouse.read(
        SPOT_PRICES, period.widened(before=briefing.BASELINE_SPAN)
    )
    return briefing.market_hours(
        prices_df, warehouse.read(PRODUCTION_FORECASTS, period)
    )


def _read_predicted_hours(
    warehouse: Warehouse, first_day: date | None, last_day: date | None
) -> DataFrame:
    predictions_df = warehouse.read(
        PRICE_PREDICTIONS, Period.of_local_days(first_day, last_day)
    )
    return briefing.predicted_hours(get_latest_predictions(predictions_df))


def _write_evening_briefings(
    warehouse: Warehouse, hours: DataFrame, first_day: date | None, last_day: date
):
    briefings_df = briefing.evening_briefing(
        warehouse.read(PRICE_AREAS), hours, first_day, last_day
    )
    days = Period.of_dates(first_day, last_day)
    return _write_by_status(
        warehouse, briefings_df, days, EVENING_BRIEFINGS, NO_DATA_ALERTS
    )


def _write_morning_briefings(
    warehouse: Warehouse,
    hours: DataFrame,
    first_day: date | None,
    last_day: date | None,
):
    briefings_df = briefing.forecast_briefing(hours)
    days = Period.of_dates(first_day, last_day)
    return _write_by_status(
        warehouse, briefings_df, days, FORECAST_BRIEFINGS, INCOMPLETE_FORECASTS
    )


def _write_by_status(
    warehouse: Warehouse,
    briefings_df: DataFrame,
    days: Period,
    ok_table: str,
    alert_table: str,
):
    is_ok = col("status") == "ok"
    status_columns = briefings_df.columns[: briefings_df.columns.index("hours") + 1]
    with warehouse.staged(briefings_df) as staged_df:
        tables = {
            ok_table: staged_df.filter(is_ok),
            alert_table: staged_df.filter(~is_ok).select(*status_columns),
        }
        return union_by_name(_overwrite_days(warehouse, tables, days))


def _write_outboxes(
    warehouse: Warehouse, outboxes: dict[str, DataFrame], days: Period
) -> DataFrame:
    return union_by_name(
        queued_df.select(lit(name.partition("/")[0]).alias("audience"), "*")
        for name, queued_df in zip(outboxes, _overwrite_days(warehouse, outboxes, days))
    )


def _overwrite_days(
    warehouse: Warehouse, tables: dict[str, DataFrame], days: Period
) -> list[DataFrame]:
    """Overwrite the given days in each named table, then read those days back and return them."""

    def overwrite_table(name: str, df: DataFrame) -> DataFrame:
        table = Table(
            name, dict(df.dtypes), briefing.ZONE_DAY, time="local_day", monthly=True
        )
        warehouse.replace(table, df, days)
        return warehouse.read(table, days)

    return run_concurrently(
        warehouse.spark, [partial(overwrite_table, *entry) for entry in tables.items()]
    )
