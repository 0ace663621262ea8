"""Compaction of old monthly partitions into compressed, clustered files, so single-series scans skip other data."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from gridspark.functions.clock import utc_month
from gridspark.functions.periods import Period, midnight, utc_month_start
from gridspark.operators.series import union_by_name
from gridspark.session import run_concurrently
from gridspark.sources.tables import MARKET_TABLES, Table
from gridspark.sources.warehouse import Warehouse

COMPACTION_MIN_AGE = timedelta(days=30)


def compaction_cutoff_month(as_of: datetime) -> date:
    """Return the first month too recent to compact. All earlier months ended at least ``COMPACTION_MIN_AGE`` ago."""
    return utc_month_start(as_of - COMPACTION_MIN_AGE)


def import_compacted(
    warehouse: Warehouse, as_of: datetime, tables: Sequence[Table] = MARKET_TABLES
) -> dict[str, list[date]]:
    """Import missing tables, compacting the months before the cutoff, and return those months by table name."""
    cutoff = compaction_cutoff_month(as_of)
    missing_tables = [table for table in tables if not warehouse.holds(table)]
    run_concurrently(
        warehouse.spark,
        [partial(warehouse.adopt, table, cutoff) for table in missing_tables],
    )
    return {
        table.name: warehouse.partitions(table, Period(end=midnight(cutoff)))
        for table in missing_tables
    }


def compact_history(
    warehouse: Warehouse,
    as_of: datetime,
    tables: Sequence[Table] = MARKET_TABLES,
    imported: dict[str, list[date]] | None = None,
) -> int:
    """Compact the uncompacted monthly partitions before the cutoff and return their count.

    ``imported`` is the result of ``import_compacted`` earlier in the same run. Those months are also counted, once each.
    """
    eligible_period = Period(end=midnight(compaction_cutoff_month(as_of)))

    def compact_table(table: Table) -> int:
        warehouse.adopt(table)
        pending = [
            month
            for month in warehouse.partitions(table, eligible_period)
            if not warehouse.is_compact(table, month)
        ]
        if pending:
            warehouse.rewrite(
                table,
                [*map(table.partition_span, pending)],
                lambda df: df,
                compact=True,
            )
        return len({*pending, *(imported or {}).get(table.name, ())})

    return sum(
        run_concurrently(
            warehouse.spark, [partial(compact_table, table) for table in tables]
        )
    )


def compute_control_totals(
    warehouse: Warehouse, as_of: datetime, tables: Sequence[Table] = MARKET_TABLES
) -> DataFrame:
    """Compute control totals per table and month. Compaction must not change them."""
    series_totals_df = union_by_name(
        warehouse.read(table)
        .groupBy(utc_month("ts").alias("month_start"), table.series)
        .agg(
            lit(table.name).alias("asset"),
            count("*").alias("rows"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.sum(table.measures[0]).alias("measure"),
        )
        .drop(table.series)
        for table in tables
    )
    is_before_cutoff = col("month_start") < compaction_cutoff_month(as_of)
    return series_totals_df.groupBy("asset", "month_start").agg(
        is_before_cutoff.alias("compacted"),
        F.sum("rows").alias("row_count"),
        count("*").alias("series_count"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("measure").alias("measure_sum"),
    )
