"""DataFrame helpers shared by the corpus operators. None of them run Python on executors."""

import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    transform,
    xxhash64,
    zeroifnull,
)

from gridspark.session import enable_checkpoints, new_scratch_path
from gridspark.sources.files import HadoopFiles, StagingFolder

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAX_BROADCAST_KEYS = 2_000_000
# A single row can be several megabytes, so keep the Parquet write buffers small and check their size after every row.
LARGE_ROW_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.enable.dictionary": "false",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}

_shuffle_cleanup_lock = threading.Lock()
_shuffle_cleanup_state: dict[SparkSession, list[str]] = {}


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup on query completion. Use for queries whose results are materialized.

    The setting is session-wide, so with concurrent threads the last one to exit restores the original value.
    """
    with _shuffle_cleanup_lock:
        _shuffle_cleanup_state.setdefault(spark, []).append(
            spark.conf.get(SHUFFLE_CLEANUP_CONF)
        )
        spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _shuffle_cleanup_lock:
            spark.conf.set(SHUFFLE_CLEANUP_CONF, _shuffle_cleanup_state[spark].pop())
            if not _shuffle_cleanup_state[spark]:
                del _shuffle_cleanup_state[spark]


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared checkpoint directory so it survives executor loss."""
    enable_checkpoints(df.sparkSession)
    with releasing_shuffles(df.sparkSession):
        # The cleanup setting is read when a DataFrame is created, so a new projection is needed to pick it up.
        return df.select("*").checkpoint()


def materialize_parquet(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize a DataFrame like ``checkpoint_df``, but as a new Parquet table for compression and column pruning."""
    spark = df.sparkSession
    path = path or new_scratch_path(spark)
    with releasing_shuffles(spark):
        df.write.options(**LARGE_ROW_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class WorkTables:
    """Context manager for a long-running job's intermediate tables. Deletes any remaining tables on exit."""

    def __init__(self, spark: SparkSession):
        self._files = HadoopFiles(spark)
        self._parent = new_scratch_path(spark)
        self._folders: dict[DataFrame, StagingFolder] = {}

    def __enter__(self) -> "WorkTables":
        return self

    def __exit__(self, *_) -> None:
        self.remove(*self._folders)

    def add(self, df: DataFrame) -> DataFrame:
        folder = StagingFolder(self._files, self._parent)
        self._folders[table := materialize_parquet(df, folder.path)] = folder
        return table

    def remove(self, *tables: DataFrame | None) -> None:
        for table in tables:
            if table is not None:
                self._folders.pop(table).remove()


def total(df: DataFrame, column: str) -> int | float:
    return df.select(zeroifnull(F.sum(column))).first()[0]


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def salted_left_join(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Left join to a lookup table with one row per key, salting hot keys to avoid skew.

    A key is hot if it has more rows than the average shuffle partition. There are fewer hot keys than
    partitions, which bounds the broadcast size. The salt is derived from row position, so ``df`` must be
    materialized.
    """
    num_partitions, hash_col, num_salts_col, salt_col = get_shuffle_partitions(
        df.sparkSession
    ), *(temp_column_name() for _ in range(3))
    rows_per_partition = max(df.count() / num_partitions, 1)
    salt_counts_df = df.groupBy(xxhash64(join_key).alias(hash_col)).agg(
        ceil(count("*") / rows_per_partition).alias(num_salts_col)
    )
    hot_keys_df = broadcast(
        checkpoint_df(salt_counts_df.filter(col(num_salts_col) > 1))
    )

    def add_salt(side_df: DataFrame, salt_fn: Callable[[Column], Column]) -> DataFrame:
        joined_df = side_df.join(
            hot_keys_df, xxhash64(join_key) == col(hash_col), "left"
        )
        return joined_df.withColumn(
            salt_col, salt_fn(coalesce(num_salts_col, lit(1)))
        ).drop(hash_col, num_salts_col)

    left_df = add_salt(
        df, lambda num_salts: pmod(xxhash64(monotonically_increasing_id()), num_salts)
    )
    right_df = add_salt(
        lookup_df, lambda num_salts: explode(sequence(lit(0), num_salts - 1))
    )
    return left_df.join(right_df, [join_key, salt_col], "left").drop(salt_col)


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table of keys if it has at most ``MAX_BROADCAST_KEYS`` rows."""
    return broadcast(keys_df) if keys_df.count() <= MAX_BROADCAST_KEYS else keys_df


def temp_column_name() -> str:
    """Return a unique temporary column name that cannot collide with the caller's columns."""
    return f"column_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing any existing columns with the same names.

    The struct is passed through ``explode`` so that filter pushdown on a field cannot re-evaluate it.
    """
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, explode(array(struct)))
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]
