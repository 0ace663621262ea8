"""Resumable daily pipeline for one market day, from the morning weather load to the nightly compaction."""

from collections.abc import Callable
from datetime import date, time
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gridspark.functions.periods import DAY, local_to_utc
from gridspark.jobs import briefings, catch_up, compaction, forecast
from gridspark.session import create_report_df, run_concurrently
from gridspark.sources.feeds import GAS_FEED, MARKET_FEEDS, PRICE_FEED, WEATHER_FEED
from gridspark.sources.tables import Table
from gridspark.sources.warehouse import Warehouse

# Local times. The forecast is made well before the noon auction; the evening run waits for the
# wind forecast, which is published late.
MORNING_RUN_TIME = time(8, 15)
EVENING_RUN_TIME = time(22, 15)

CYCLE_LOG = Table(
    "cycle_log",
    {
        "cycle_day": "date",
        "stage": "int",
        "step": "string",
        "items": "bigint",
        "unit": "string",
    },
    key=("cycle_day", "step"),
)


class Step(NamedTuple):
    """A pipeline step. ``action`` returns the count processed, in ``unit``. Steps in the same stage run concurrently."""

    stage: int
    name: str
    unit: str
    action: Callable[[], int]


def run_daily_cycle(
    warehouse: Warehouse, day: date, morning_only: bool = False
) -> DataFrame:
    """Run the day's steps that are not yet logged as complete, and return the day's log.

    Each load applies all unapplied responses fetched before its run time, including late-arriving
    ones. Steps are idempotent and are logged only on completion, so a rerun resumes where an
    interrupted run stopped. Market tables that exist only in the snapshot are compacted during
    import, so their history is written only once.
    """

    def read_day_log() -> DataFrame:
        return warehouse.read(CYCLE_LOG).filter(col("cycle_day") == day)

    def run_step(step: Step) -> None:
        log_row = (day, step.stage, step.name, step.action(), step.unit)
        warehouse.append(
            CYCLE_LOG, create_report_df(warehouse.spark, [log_row], CYCLE_LOG.schema)
        )

    steps = _morning_steps(warehouse, day)
    if not morning_only:
        imported = compaction.import_compacted(
            warehouse, local_to_utc(day, EVENING_RUN_TIME)
        )
        steps += _evening_steps(warehouse, day, imported)
    completed_steps = {row.step for row in read_day_log().select("step").collect()}
    for stage in sorted({step.stage for step in steps}):
        pending_steps = [
            step
            for step in steps
            if step.stage == stage and step.name not in completed_steps
        ]
        run_concurrently(
            warehouse.spark, [partial(run_step, step) for step in pending_steps]
        )
    return read_day_log().orderBy("stage", "step")


def _morning_steps(warehouse: Warehouse, day: date) -> list[Step]:
    run_time = local_to_utc(day, MORNING_RUN_TIME)
    tomorrow = day + DAY
    load_feeds = partial(
        catch_up.load_new_responses, warehouse, fetched_before=run_time
    )
    queue_messages = partial(
        briefings.queue_morning_messages, warehouse, tomorrow, tomorrow
    )
    return [
        Step(1, "weather", "rows upserted", partial(load_feeds, [WEATHER_FEED])),
        Step(1, "gas", "rows upserted", partial(load_feeds, [GAS_FEED])),
        # The forecast needs today's prices even if last night's load did not run.
        Step(1, "missed_prices", "rows upserted", partial(load_feeds, [PRICE_FEED])),
        Step(
            2,
            "forecast",
            "receipts",
            lambda: forecast.forecast_tomorrow(warehouse, run_time).count(),
        ),
        Step(3, "morning_briefing", "messages", lambda: queue_messages().count()),
    ]


def _evening_steps(
    warehouse: Warehouse, day: date, imported: dict[str, list[date]]
) -> list[Step]:
    run_time = local_to_utc(day, EVENING_RUN_TIME)
    tomorrow = day + DAY
    load_feeds = partial(
        catch_up.load_new_responses, warehouse, MARKET_FEEDS, fetched_before=run_time
    )
    queue_messages = partial(
        briefings.queue_evening_messages, warehouse, tomorrow, tomorrow
    )
    return [
        # The load must run after the forecast to avoid data leakage, but can run alongside the morning briefing.
        Step(3, "nightly_load", "rows upserted", load_feeds),
        Step(
            4, "rollup_refresh", "rollups", partial(catch_up.repair_rollups, warehouse)
        ),
        Step(4, "evening_briefing", "messages", lambda: queue_messages().count()),
        Step(
            5,
            "compaction",
            "months",
            partial(compaction.compact_history, warehouse, run_time, imported=imported),
        ),
    ]
