"""Jobs that load raw responses into warehouse tables: single-feed loads, nightly ingestion and backfills."""

import logging
import math
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, field
from datetime import date, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    trunc,
    when,
    zeroifnull,
)

from gridspark.functions.clock import utc_midnight, utc_month
from gridspark.functions.filters import day_starts_during, overlaps
from gridspark.functions.periods import ALL_TIME, Period, merge_periods, month_range
from gridspark.operators import upsert
from gridspark.operators.series import union_by_name
from gridspark.session import (
    cached,
    create_report_df,
    run_concurrently,
    with_min_shuffle_partitions,
)
from gridspark.sources import responses as landed
from gridspark.sources.feeds import MARKET_FEEDS, Feed
from gridspark.sources.tables import FEED_RESPONSES, LOAD_LOG, PRICE_AREAS, Table
from gridspark.sources.warehouse import ROWS_PER_SORT, Warehouse, get_affected_periods

log = logging.getLogger(__name__)

HISTORY_START = date(2021, 1, 1)
OK = "OK"
FAIL = "FAIL"


class UpsertCounts(NamedTuple):
    """The number of keys upserted, and how many of those were inserted or had their values changed."""

    upserted: int = 0
    inserted: int = 0
    changed: int = 0


@dataclass(frozen=True)
class LoadReport:
    """The days affected by a load and its upsert counts per UTC month."""

    touched: list[Period] = field(default_factory=list)
    months: dict[date, UpsertCounts] = field(default_factory=dict)

    @property
    def total(self) -> UpsertCounts:
        return UpsertCounts(*map(sum, zip(*self.months.values())))


def load_feed(
    warehouse: Warehouse,
    feed: Feed,
    first_month: date | None = None,
    last_month: date | None = None,
    fetched: Period = ALL_TIME,
) -> LoadReport:
    """Load a feed's records for the given UTC months (default: all) from responses in the ``fetched`` period."""
    months = Period.of_months(first_month, last_month)
    with parsed(
        warehouse, feed, warehouse.read(FEED_RESPONSES, fetched), [months]
    ) as records:
        return load_records(
            warehouse,
            feed,
            records,
            f"of_{months.label}_fetched_{fetched.label}",
            [months],
        )


def load_feeds(
    warehouse: Warehouse, feeds: Sequence[Feed], **filters
) -> list[LoadReport]:
    """Run ``load_feed`` for several feeds concurrently. If one fails, the others still finish."""
    loads = [partial(load_feed, warehouse, feed, **filters) for feed in feeds]
    return run_concurrently(warehouse.spark, loads)


def parsed(
    warehouse: Warehouse,
    feed: Feed,
    responses: DataFrame,
    periods: Sequence[Period] = (ALL_TIME,),
) -> AbstractContextManager[DataFrame]:
    """Parse the feed's responses for the given periods, caching the records so each body is parsed once."""
    if feed.windowed:
        responses = responses.filter(overlaps("window_start", "window_end", *periods))
    records = feed.records(
        responses, warehouse.read(PRICE_AREAS) if feed.tracked_zones_only else None
    )
    return cached(
        records.withColumn("record", when(isnotnull("reason"), col("record")))
    )


def load_records(
    warehouse: Warehouse,
    feed: Feed,
    records: DataFrame,
    load_name: str,
    periods: Sequence[Period] = (ALL_TIME,),
) -> LoadReport:
    """Upsert the ``parsed`` records for the given periods into the feed's table.

    Only months with an accepted record are rewritten, and only their affected days are joined. Invalid
    records are written to ``rejected/<table>/<load_name>`` with the rejection reason.
    """
    table = feed.table
    accepted = landed.accepted(records).filter(table.during(*periods))
    affected_periods, _ = run_concurrently(
        warehouse.spark,
        [lambda: get_affected_periods(table, accepted), lambda: warehouse.adopt(table)],
    )

    def apply_upsert(stored: DataFrame) -> DataFrame:
        is_affected = table.during(*affected_periods)
        merged = upsert.upsert_records(
            stored.filter(is_affected), feed.winners(accepted), table
        )
        return union_by_name([merged, stored.filter(~is_affected)])

    def merge_accepted() -> dict[date, UpsertCounts]:
        if not affected_periods:
            return {}
        row_count = union_by_name(
            df.select(table.time)
            for df in (accepted, warehouse.read(table, *affected_periods))
        ).count()
        return warehouse.rewrite(
            table, affected_periods, apply_upsert, partial(_count, table), row_count
        )

    def write_rejected() -> None:
        # An entire feed can be rejected, so scale the deduplication shuffle by row count, as the merge does.
        num_partitions = math.ceil(
            records.filter(isnotnull("reason")).count() / ROWS_PER_SORT
        )
        warehouse.publish(
            f"rejected/{table.name}/{load_name}",
            landed.get_rejected_records(
                with_min_shuffle_partitions(records, num_partitions)
            ),
        )

    counts, _ = run_concurrently(warehouse.spark, [merge_accepted, write_rejected])
    report = LoadReport(affected_periods, counts)
    log.info("Loaded %s: %s", table.name, report.total)
    return report


def nightly_ingest(
    warehouse: Warehouse, month: date, fetched_before: datetime | None = None
) -> DataFrame:
    """Reload one month of the four market feeds, which also catches up on any missed runs in that month."""
    reports = load_feeds(
        warehouse,
        MARKET_FEEDS,
        first_month=month,
        last_month=month,
        fetched=Period(end=fetched_before),
    )
    return union_by_name(
        warehouse.read(feed.table).select(
            lit(feed.table.name).alias("asset"),
            *[
                lit(n).cast("bigint").alias(f"rows_{metric}")
                for metric, n in report.total._asdict().items()
            ],
            count("*").alias("rows_after"),
        )
        for feed, report in zip(MARKET_FEEDS, reports)
    )


def backfill(
    warehouse: Warehouse,
    first_month: date,
    last_month: date,
    feeds: Sequence[Feed] = MARKET_FEEDS,
) -> DataFrame:
    """Load every feed and month without an ``OK`` entry in the load log, then log and return the outcomes."""
    months = month_range(first_month, last_month)
    assets = [feed.table.name for feed in feeds]
    in_months = day_starts_during(
        "month_start", Period.of_months(first_month, last_month)
    )
    in_scope = in_months & col("asset").isin(assets)
    succeeded = warehouse.read(LOAD_LOG).filter(in_scope & (col("status") == OK))
    completed = {
        tuple(row)
        for row in succeeded.select("asset", "month_start").distinct().collect()
    }

    def backfill_feed(feed: Feed) -> DataFrame:
        pending = [
            month for month in months if (feed.table.name, month) not in completed
        ]
        outcomes = create_report_df(
            warehouse.spark,
            _load_and_log(warehouse, feed, pending) if pending else [],
            f"{LOAD_LOG.schema}, rows_upserted bigint, rows_inserted bigint",
        )
        stored = warehouse.read(feed.table, *_months_to_periods(pending))
        row_counts = stored.groupBy(utc_month("ts").alias("month_start")).count()
        joined = outcomes.join(row_counts, "month_start", "left")
        return joined.select(*outcomes.columns, zeroifnull("count").alias("rows_after"))

    return union_by_name(
        run_concurrently(
            warehouse.spark, [partial(backfill_feed, feed) for feed in feeds]
        )
    )


def _load_and_log(warehouse: Warehouse, feed: Feed, months: list[date]) -> list[tuple]:
    """Load the months in one pass and log their status. On failure, bisect to isolate the failing months."""
    load_name = f"backfill_{months[0]}_{months[-1]}"
    periods = _months_to_periods(months)
    responses = warehouse.read(FEED_RESPONSES)
    try:
        with parsed(warehouse, feed, responses, periods) as records:
            report = load_records(warehouse, feed, records, load_name, periods)
            covered_months = _months_with_responses(records, months)
    except Exception:
        log.exception(
            "Loading %s failed for %s to %s", feed.table.name, months[0], months[-1]
        )
        if len(months) > 1:
            halves = months[: len(months) // 2], months[len(months) // 2 :]
            return [
                outcome
                for half in halves
                for outcome in _load_and_log(warehouse, feed, half)
            ]
        report, covered_months = LoadReport(), set()
    statuses = [
        (feed.table.name, month, OK if month in covered_months else FAIL)
        for month in months
    ]
    warehouse.append(
        LOAD_LOG, create_report_df(warehouse.spark, statuses, LOAD_LOG.schema)
    )
    return [
        (*status, *report.months.get(month, UpsertCounts())[:2])
        for month, status in zip(months, statuses)
    ]


def _months_with_responses(records: DataFrame, months: list[date]) -> set[date]:
    """Return the months that overlap the request window of a usable response, even one with no records."""
    usable = records.filter(landed.is_usable() & landed.is_response_representative())
    month = col("month")
    overlaps_month = (col("window_end") > utc_midnight(month)) & (
        col("window_start") < utc_midnight(add_months(month, 1))
    )
    covered = usable.withColumn("month", explode(lit(months))).filter(overlaps_month)
    return {row.month for row in covered.select("month").distinct().collect()}


def _months_to_periods(months: list[date]) -> list[Period]:
    return merge_periods(Period.of_months(month, month) for month in months)


def _count(table: Table, merged_rows: DataFrame) -> dict[date, UpsertCounts]:
    outcome = col("outcome")
    monthly_counts = (
        merged_rows.filter(outcome.isNotNull())
        .groupBy(trunc(table.day(), "month"))
        .agg(
            count("*"),
            count_if(outcome == upsert.INSERTED),
            count_if(outcome == upsert.CHANGED),
        )
    )
    return {month: UpsertCounts(*counts) for month, *counts in monthly_counts.collect()}
