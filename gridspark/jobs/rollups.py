"""Jobs that materialize and incrementally refresh rollups, plus a real-time view of hourly prices."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from gridspark.functions.filters import during
from gridspark.functions.periods import ALL_TIME, EPOCH, HOUR, Period, floor_to
from gridspark.operators.rollups import PRICES_HOURLY, ROLLUPS, Rollup
from gridspark.operators.series import union_by_name
from gridspark.session import run_concurrently
from gridspark.sources.warehouse import Warehouse


def build_rollups(
    warehouse: Warehouse,
    rollups: Sequence[Rollup] = ROLLUPS,
    buckets: Period = ALL_TIME,
    loaded: Period = ALL_TIME,
) -> None:
    """Rebuild rollups from scratch, optionally limited to some ``buckets`` or to rows ``loaded`` in a period."""

    def build(rollup: Rollup) -> None:
        source_df = warehouse.read(rollup.source, buckets.bucket_starts(rollup.step))
        warehouse.files.write_text(_watermark_path(warehouse, rollup), "")
        warehouse.save(
            rollup.table, rollup.of(source_df.filter(during("created_at", loaded)))
        )

    run_concurrently(warehouse.spark, [partial(build, rollup) for rollup in rollups])


def recompute_buckets(warehouse: Warehouse, rollup: Rollup, *periods: Period) -> None:
    """Recompute and overwrite the buckets in the given periods, which must align with bucket boundaries."""
    if periods:
        warehouse.replace(
            rollup.table, rollup.of(warehouse.read(rollup.source, *periods)), *periods
        )


def refresh_rollups(
    warehouse: Warehouse, as_of: datetime, rollups: Sequence[Rollup] = ROLLUPS
) -> None:
    """Recompute only the recent buckets, so that the cost does not grow with the history."""

    def refresh(rollup: Rollup) -> None:
        window = rollup.refresh_window(as_of)
        recompute_buckets(warehouse, rollup, window)
        warehouse.files.write_text(
            _watermark_path(warehouse, rollup), window.end.isoformat()
        )

    run_concurrently(warehouse.spark, [partial(refresh, rollup) for rollup in rollups])


def build_missing_rollups(warehouse: Warehouse, last_build: datetime) -> list[Rollup]:
    """Build any missing rollups from the rows loaded before ``last_build``, and return those rollups."""
    missing = [rollup for rollup in ROLLUPS if not warehouse.holds(rollup.table)]
    build_rollups(warehouse, missing, loaded=Period(end=last_build))
    return missing


def hourly_watermark(warehouse: Warehouse, as_of: datetime) -> datetime:
    """Return the hourly price watermark: the end of the last refresh, or else of the latest stored hour."""
    if saved_watermark := warehouse.files.read_text(
        _watermark_path(warehouse, PRICES_HOURLY)
    ):
        stored_until = datetime.fromisoformat(saved_watermark)
    else:
        latest_hour = warehouse.newest(PRICES_HOURLY.table)
        stored_until = latest_hour + HOUR if latest_hour else EPOCH
    return min(stored_until, PRICES_HOURLY.refresh_window(as_of).end)


def realtime_prices_hourly(
    warehouse: Warehouse, watermark: datetime, hours: Period = ALL_TIME
) -> DataFrame:
    """Return prices for hours starting in a period: stored before the watermark, computed on read from it on.

    Day-ahead prices have future timestamps outside the refresh window; this makes them visible immediately.
    """
    cutoff = floor_to(watermark, HOUR)
    hours = hours.bucket_starts(HOUR)
    stored_period = Period(hours.start, min(hours.end or cutoff, cutoff))
    fresh_period = Period(max(hours.start or cutoff, cutoff), hours.end)
    stored = warehouse.read(PRICES_HOURLY.table, stored_period)
    fresh = PRICES_HOURLY.of(warehouse.read(PRICES_HOURLY.source, fresh_period))
    return union_by_name(
        [
            stored.withColumn("origin", lit("stored")),
            fresh.withColumn("origin", lit("fresh")),
        ]
    )


def _watermark_path(warehouse: Warehouse, rollup: Rollup) -> str:
    return f"{warehouse.root}/_watermarks/{rollup.name}"
