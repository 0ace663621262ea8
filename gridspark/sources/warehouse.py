"""A directory of Parquet tables updated with Spark's dynamic partition overwrite.

Overwrites are not atomic: a job that fails midway can leave a partition empty. New partitions are
therefore fully written to a staging directory and recorded in the table's journal first. The next job
to open the table replays any pending overwrite before proceeding. Only one job may write at a time.
"""

import json
import math
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, isnull, trunc

from gridspark.functions.periods import ALL_TIME, Period, merge_periods, midnight
from gridspark.session import (
    saturates_cluster,
    create_report_df,
    run_concurrently,
    with_settings,
)
from gridspark.sources.files import HadoopFiles, StagingFolder
from gridspark.sources.landed_files import read_responses
from gridspark.sources.tables import (
    FEED_RESPONSES,
    PARTITION_COLUMN,
    Snapshot,
    Table,
    parse_partition_starts,
)

INGEST_CODEC = "snappy"
COMPACT_CODEC = "zstd"
# Each task writes one file per output partition. Up to this many partitions, that is cheaper than a shuffle.
FEW_PARTITIONS = 4
# Maximum concurrent file writers per task, one per month. Beyond that, Spark sorts the remaining rows by month.
OPEN_PARTITIONS = 128
# Target rows sorted per task in compaction and merges, sized to fit in memory regardless of compression ratio.
ROWS_PER_SORT = 1_000_000
# Journal marker set while a derived table is being fully rebuilt.
_BUILD_IN_PROGRESS = "being built"


class Warehouse:
    """Reads and writes the tables under ``root``.

    ``snapshot`` is an optional read-only directory of tables. A table missing from the warehouse is
    read from there and imported on first write. If there is no responses table, jobs read the JSON
    files in the ``landing`` directory of the snapshot, or of the warehouse if no snapshot is set.
    """

    def __init__(self, spark: SparkSession, root: str, snapshot: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.snapshot = snapshot
        self.landing = f"{str(snapshot or root).rstrip('/')}/landing"
        self.files = HadoopFiles(spark)
        self._locks = {}

    def holds(self, table: Table) -> bool:
        """Replay any interrupted overwrite, then return whether the complete table is in the warehouse."""
        with self._lock(table):
            journal_entry = self.files.read_text(table.journal(self.root))
            if journal_entry == _BUILD_IN_PROGRESS:
                return False
            if journal_entry:
                self._overwrite(table, **json.loads(journal_entry))
            return self.files.exists(table.path(self.root))

    def folder_of(self, table: Table) -> str | None:
        """Return the root directory the table is read from, or ``None`` if the table does not exist yet."""
        if self.holds(table):
            return self.root
        if self.snapshot and self.files.exists(table.path(self.snapshot)):
            return self.snapshot
        return None

    def read(self, table: Table, *periods: Period) -> DataFrame:
        """Read the table, filtered to ``periods`` if given. A table no job has populated yet reads as empty."""
        if folder := self.folder_of(table):
            reader = Snapshot(self.spark, folder)
            return (
                reader.scan(table, *periods)
                if folder == self.root
                else reader.read(table, *periods)
            )
        if table is FEED_RESPONSES and self.files.exists(self.landing):
            responses_df = read_responses(self.spark, self.landing).filter(
                isnotnull("fetched_at")
            )
            return responses_df.filter(table.during(*periods or [ALL_TIME])).select(
                *table.columns
            )
        if table.supplied:
            raise FileNotFoundError(
                f"{table.name}.parquet is in neither {self.root} nor {self.snapshot}."
            )
        return self._scan(table, []).select(*table.columns)

    def newest(self, table: Table) -> datetime | None:
        """Return the table's latest timestamp, or ``None`` if it is empty."""
        folder = self.folder_of(table)
        return folder and Snapshot(self.spark, folder).newest(table)

    def adopt(self, table: Table, compact_before: date | None = None) -> None:
        """Import the table from the snapshot unless it is already in the warehouse.

        Partitions before the month of ``compact_before`` are compacted on import to avoid a later rewrite.
        """
        with self._lock(table):
            if self.folder_of(table) not in (self.root, None):
                self._commit(
                    table, table.path(self.snapshot), compact_before=compact_before
                )

    def create(self, table: Table) -> None:
        """Import the table as ``adopt`` does, or create it empty if it does not exist yet."""
        with self._lock(table):
            self.adopt(table)
            if not self.holds(table):
                self.save(table, self._scan(table, []))

    def partitions(self, table: Table, *periods: Period) -> list[date]:
        """Return the start dates of the stored partitions, limited to those overlapping ``periods`` if given."""
        names = self.files.names_in(table.path(self.root)) if self.holds(table) else []
        if table.monthly and any(name.endswith(".parquet") for name in names):
            raise ValueError(
                f"{table.path(self.root)} is not partitioned. Pass its folder as the snapshot."
            )
        return [
            start
            for start in sorted(parse_partition_starts(names))
            if any(
                table.partition_span(start).overlaps(period)
                for period in periods or [ALL_TIME]
            )
        ]

    def is_compact(self, table: Table, partition: date) -> bool:
        """Return whether the partition is unchanged since its last compaction."""
        names = self.files.names_in(self._partition_path(table, partition))
        return all(COMPACT_CODEC in name for name in names if name.endswith(".parquet"))

    def save(self, table: Table, rows: DataFrame) -> None:
        """Fully overwrite a derived table. If the write is interrupted, the table is treated as missing."""
        with self._lock(table):
            self.files.write_text(table.journal(self.root), _BUILD_IN_PROGRESS)
            _write(table, rows, table.path(self.root), whole_table=True, rebalance=True)
            self.files.write_text(table.journal(self.root), "")

    def append(self, table: Table, rows: DataFrame, all_or_none: bool = True) -> None:
        """Append rows to an unpartitioned log table. ``all_or_none`` writes one file, so keep the batch small."""
        rows = rows.coalesce(1) if all_or_none else rows
        with self._lock(table):
            self.adopt(table)
            rows.select(*table.columns).write.mode("append").parquet(
                table.path(self.root)
            )

    def replace(self, table: Table, rows: DataFrame, *periods: Period) -> None:
        """Replace the table's data in ``periods`` with ``rows``, preserving all other rows."""
        rows = rows.select(*table.columns)
        if self.folder_of(table) is None:
            self.save(table, rows)
        else:
            outside_periods = ~table.during(*periods)
            self.rewrite(
                table,
                periods,
                lambda existing_df: existing_df.filter(outside_periods).unionByName(
                    rows
                ),
            )

    def rewrite(
        self,
        table: Table,
        periods: Sequence[Period],
        transform: Callable[[DataFrame], DataFrame],
        inspect: Callable[[DataFrame], object] = lambda staged_df: None,
        shuffle_row_count: int = 0,
        compact: bool = False,
    ):
        """Overwrite the partitions overlapping ``periods`` with the result of applying ``transform`` to them.

        Other partitions are neither read nor written. ``inspect`` receives the staged rows, including any
        columns added by ``transform``, and its result is returned. ``shuffle_row_count`` is the number of
        rows that ``transform`` joins or aggregates, and is used to size its shuffles.
        """
        with self._lock(table):
            self.adopt(table)
            partitions = self.partitions(table, *periods)
            paths = [self._partition_path(table, start) for start in partitions]
            if not table.monthly and self.holds(table):
                paths = [table.path(self.root)]
            transformed_df = transform(
                self._scan(table, paths, self._shuffling_session(shuffle_row_count))
            )

            staging = StagingFolder(self.files, f"{self.root}/_staging")
            needs_rebalance = (
                not compact and table.partition_count(*periods) > FEW_PARTITIONS
            )
            _write(table, transformed_df, staging.path, rebalance=needs_rebalance)
            staged_partitions = parse_partition_starts(
                self.files.names_in(staging.path)
            )
            emptied = [
                start.isoformat()
                for start in partitions
                if start not in staged_partitions
            ]
            _, inspection_result = run_concurrently(
                self.spark,
                [
                    lambda: self._commit(table, staging.path, emptied, compact),
                    lambda: inspect(
                        self.spark.read.schema(transformed_df.schema).parquet(
                            staging.path
                        )
                    ),
                ],
            )
            staging.remove()
            return inspection_result

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a report, overwriting any previous version, and return a DataFrame over the written files."""
        path = f"{self.root}/{name}.parquet"
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def publish_all(self, reports: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Publish several reports concurrently."""
        writes = [partial(self.publish, name, df) for name, df in reports.items()]
        return dict(zip(reports, run_concurrently(self.spark, writes)))

    @contextmanager
    def staged(self, rows: DataFrame) -> Iterator[DataFrame]:
        """Materialize ``rows`` as a temporary Parquet table for reuse, so they survive executor loss."""
        staging = StagingFolder(self.files, f"{self.root}/_staging")
        try:
            rows.write.parquet(staging.path)
            yield self.spark.read.schema(rows.schema).parquet(staging.path)
        finally:
            staging.remove()

    def _commit(
        self,
        table: Table,
        source: str,
        emptied: Sequence[str] = (),
        compact: bool = False,
        compact_before: date | None = None,
    ) -> None:
        journal_entry = {"source": source, "emptied": emptied, "compact": compact}
        if compact_before:
            journal_entry["compact_before"] = f"{compact_before:%Y-%m-01}"
        self.files.write_text(table.journal(self.root), json.dumps(journal_entry))
        self._overwrite(table, **journal_entry)

    def _overwrite(
        self,
        table: Table,
        source: str,
        emptied: Sequence[str],
        compact: bool,
        compact_before: str | None = None,
    ) -> None:
        """Copy fully written partitions from ``source`` into the table. This operation is idempotent."""
        # Compacted rows are sorted before writing, so they need only one open file writer.
        df = (
            self.spark.read.schema(table.schema).parquet(source)
            if compact
            else self._scan(table, [source])
        )
        # Imports keep the source file layout unless there are too few files to saturate the cluster.
        needs_rebalance = PARTITION_COLUMN not in df.columns and not saturates_cluster(
            df
        )
        if compact_before:
            is_cold = table.during(
                Period(end=midnight(date.fromisoformat(compact_before)))
            )
            _write(
                table,
                self._scan(table, [source], self.spark).filter(is_cold),
                table.path(self.root),
                compact=True,
            )
            df = df.filter(~is_cold | isnull(table.time))
        _write(
            table, df, table.path(self.root), rebalance=needs_rebalance, compact=compact
        )
        for start in emptied:
            self._scan(table, []).write.mode("overwrite").parquet(
                self._partition_path(table, start)
            )
        self.files.write_text(table.journal(self.root), "")

    def _scan(
        self, table: Table, paths: list[str], session: SparkSession | None = None
    ) -> DataFrame:
        session = session or self._copying_session
        if not paths:
            return create_report_df(session, [], table.schema)
        return session.read.schema(table.schema).parquet(*paths)

    def _shuffling_session(self, rows: int) -> SparkSession:
        """Return a session sized to shuffle ``rows`` rows with at most ``ROWS_PER_SORT`` per task.

        Adaptive query execution never gives an aggregation or full join more shuffle partitions than configured.
        It also coalesces them by compressed size, down to one per core, regardless of row count.
        """
        session = self._copying_session
        tasks = math.ceil(rows / ROWS_PER_SORT)
        if tasks <= min(
            int(session.conf.get("spark.sql.shuffle.partitions")),
            session.sparkContext.defaultParallelism,
        ):
            return session
        settings = {
            "spark.sql.shuffle.partitions": tasks,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
        return with_settings(session, settings)

    @cached_property
    def _copying_session(self) -> SparkSession:
        """A session with concurrent output writers, which avoids the default per-task sort in partitioned writes."""
        return with_settings(
            self.spark, {"spark.sql.maxConcurrentOutputFileWriters": OPEN_PARTITIONS}
        )

    def _partition_path(self, table: Table, start: date | str) -> str:
        return f"{table.path(self.root)}/{PARTITION_COLUMN}={start}"

    def _lock(self, table: Table):
        return self._locks.setdefault(table.name, threading.RLock())


def get_affected_periods(table: Table, rows: DataFrame) -> list[Period]:
    """Return periods of whole UTC days covering ``rows``. Collects at most one date range per calendar month."""
    days_df = rows.select(table.day().alias("day"))
    date_ranges = (
        days_df.groupBy(trunc("day", "month")).agg(F.min("day"), F.max("day")).collect()
    )
    return merge_periods(Period.of_dates(first, last) for _, first, last in date_ranges)


def _write(
    table: Table,
    rows: DataFrame,
    path: str,
    whole_table=False,
    rebalance=False,
    compact=False,
):
    """Overwrite the partitions present in ``rows``, or the entire table if ``whole_table`` is set."""
    if table.monthly and PARTITION_COLUMN not in rows.columns:
        rows = rows.withColumn(PARTITION_COLUMN, table.partition())
    if table.monthly and rebalance:
        # Spark coalesces small partitions and splits large ones to produce well-sized files.
        rows = rows.hint("rebalance", PARTITION_COLUMN)
    if compact:
        # Include the time column in the range key so that even one very large series spans many tasks.
        sort_keys = [PARTITION_COLUMN, table.series, table.time]
        num_ranges = max(
            rows.sparkSession.sparkContext.defaultParallelism,
            math.ceil(rows.count() / ROWS_PER_SORT),
        )
        rows = rows.repartitionByRange(num_ranges, *sort_keys).sortWithinPartitions(
            *sort_keys
        )
    rows.write.option(
        "partitionOverwriteMode", "static" if whole_table else "dynamic"
    ).parquet(
        path,
        mode="overwrite",
        partitionBy=PARTITION_COLUMN if table.monthly else None,
        compression=COMPACT_CODEC if compact else INGEST_CODEC,
    )
