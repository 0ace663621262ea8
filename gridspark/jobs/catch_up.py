"""Incremental loading of newly landed responses and refresh of the rollups they invalidate.

Progress is tracked in state tables rather than by wall-clock time: one records the applied responses and another
the days with stale rollups. Late-arriving responses, missed runs and interruptions therefore cause no data loss.
"""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import functions as F
from pyspark.sql.functions import unix_seconds

from gridspark.functions.joins import skew_safe_join
from gridspark.functions.periods import Period, merge_periods, midnight
from gridspark.jobs import ingest, rollups
from gridspark.operators.rollups import ROLLUPS, Rollup
from gridspark.session import create_report_df, run_concurrently
from gridspark.sources.feeds import Feed
from gridspark.sources.tables import FEED_RESPONSES, Table
from gridspark.sources.warehouse import Warehouse

APPLIED_RESPONSES = Table(
    "applied_responses",
    {"dataset": "string", "response_id": "bigint", "fetched_at": "timestamp"},
)
# Ranges of UTC days; ``end_day`` is exclusive.
STALE_DAYS = Table(
    "stale_days", {"asset": "string", "start_day": "date", "end_day": "date"}
)


def load_new_responses(
    warehouse: Warehouse, feeds: Sequence[Feed], fetched_before: datetime
) -> int:
    """Load the responses that have not been applied yet and return the number of keys upserted."""
    return sum(
        run_concurrently(
            warehouse.spark,
            [partial(_load_feed, warehouse, f, fetched_before) for f in feeds],
        )
    )


def repair_rollups(warehouse: Warehouse) -> int:
    """Recompute stale days, build missing rollups, and return the number of rollups updated."""
    stale_rows = warehouse.read(STALE_DAYS).distinct().collect()

    def repair_rollup(rollup: Rollup) -> bool:
        if not warehouse.holds(rollup.table):
            rollups.build_rollups(warehouse, [rollup])
            return True
        stale_periods = [
            Period(*map(midnight, days))
            for asset, *days in stale_rows
            if asset == rollup.source.name
        ]
        rollups.recompute_buckets(warehouse, rollup, *merge_periods(stale_periods))
        return bool(stale_periods)

    updated = run_concurrently(
        warehouse.spark, [partial(repair_rollup, rollup) for rollup in ROLLUPS]
    )
    if stale_rows:
        warehouse.rewrite(STALE_DAYS, [], lambda df: df.limit(0))
    return sum(updated)


def _load_feed(warehouse: Warehouse, feed: Feed, fetched_before: datetime) -> int:
    landed_df = feed.own(warehouse.read(FEED_RESPONSES, Period(end=fetched_before)))
    applied_df = feed.own(warehouse.read(APPLIED_RESPONSES))
    pending_df = (
        landed_df.select(*APPLIED_RESPONSES.columns)
        .distinct()
        .join(applied_df, "response_id", "left_anti")
    )
    with warehouse.staged(pending_df) as staged_df:
        min_fetched_at = staged_df.select(unix_seconds(F.min("fetched_at"))).first()[0]
        if min_fetched_at is None:
            return 0
        fetch_period = Period(
            datetime.fromtimestamp(min_fetched_at, UTC), fetched_before
        )
        recent_df = landed_df.filter(FEED_RESPONSES.during(fetch_period))
        responses_df = skew_safe_join(
            recent_df, staged_df.select("response_id"), "response_id", "left_semi"
        )
        with ingest.parsed(warehouse, feed, responses_df) as records_df:
            report = ingest.load_records(
                warehouse, feed, records_df, f"fetched_{fetch_period.label}"
            )
        # Record stale days before marking responses as applied, so a failure in between only repeats the load.
        if stale_rows := [
            (feed.table.name, period.start.date(), period.end.date())
            for period in report.touched
        ]:
            warehouse.append(
                STALE_DAYS,
                create_report_df(warehouse.spark, stale_rows, STALE_DAYS.schema),
            )
        warehouse.append(APPLIED_RESPONSES, staged_df, all_or_none=False)
    return report.total.upserted
