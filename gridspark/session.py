"""Spark session utilities: configuration, shared scratch paths and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_CONCURRENT_ACTIONS = 8
SMALL_BATCH_SIZE = 16
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Parquet stores no statistics for the default INT96 type, which prevents row group pruning on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing the Python call site of every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming jobs and the daily cycle reuse more generated classes than the default cache size of 100,
    # and cache hits require all sessions to share one class loader.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Listing a few years of monthly partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "gridspark", settings: dict | None = None
) -> SparkSession:
    """Get or create the Spark session. Master, memory and shuffle partitions are left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map=DEFAULT_SETTINGS | (settings or {})).getOrCreate()


def with_settings(spark: SparkSession, settings: dict) -> SparkSession:
    """Return a new session with the same configuration and the given overrides.

    A scan keeps the settings of the session that created it, so other tables in the same plan are not affected.
    """
    new_session = spark.newSession()
    for name, value in [
        *(spark.conf.getAll.items() - new_session.conf.getAll.items()),
        *settings.items(),
    ]:
        new_session.conf.set(name, value)
    return new_session


def with_min_shuffle_partitions(rows: DataFrame, min_partitions: int) -> DataFrame:
    """Return the same rows in a session with at least ``min_partitions`` shuffle partitions.

    This relies on a union running in the session of its first DataFrame.
    """
    if min_partitions <= int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ):
        return rows
    new_session = with_settings(
        rows.sparkSession, {"spark.sql.shuffle.partitions": min_partitions}
    )
    return create_report_df(new_session, [], rows.schema.toDDL()).union(rows)


def with_small_batches(spark: SparkSession) -> SparkSession:
    """Return a session with a small Parquet reader batch size.

    Spark's default batch of 4,096 rows takes gigabytes of memory when each row is megabytes in size.
    """
    return with_settings(
        spark, {"spark.sql.parquet.columnarReaderBatchSize": SMALL_BATCH_SIZE}
    )


def new_scratch_path(spark: SparkSession) -> str:
    """The name of a new folder under ``spark.checkpoint.dir``, which every executor can reach."""
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that the whole cluster shares."
            )
        shared_dir = tempfile.mkdtemp(prefix="gridspark-")
    return f"{shared_dir.rstrip('/')}/gridspark-{uuid.uuid4().hex}"


def enable_checkpoints(spark: SparkSession) -> None:
    """Set a checkpoint directory if there is none, so that iterative jobs can truncate their lineage."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(new_scratch_path(spark))


def run_concurrently(spark: SparkSession, actions: Iterable[Callable]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before the first failure is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within the context. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def saturates_cluster(scan_df: DataFrame) -> bool:
    """Return whether a file scan has at least one partition per core."""
    return (
        scan_df.rdd.getNumPartitions()
        >= scan_df.sparkSession.sparkContext.defaultParallelism
    )


def create_report_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small report DataFrame through Arrow, so that reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
