"""A content-addressed archive of WARC records that deduplicates payloads and preserves headers byte for byte.

A payload's address is its SHA-256 hash. Payloads are bucketed by address, so reconstructing records
shuffles only the small headers, not the payloads. Later crawls append their headers and only the
payloads that are new::

    archive.json               the number of buckets; written last as the commit marker
    headers/, payloads/        the headers of the initial load, and the payloads of all records
    additions/<id>/            the headers of an appended batch
    batches/<name>             the batch's <id>; written last as its commit marker
"""

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    pmod,
    raise_error,
    sha2,
    size,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from gridspark.llm.frames import (
    LARGE_ROW_OPTIONS,
    checkpoint_df,
    releasing_shuffles,
    get_shuffle_partitions,
    materialize_parquet,
)
from gridspark.sources.files import HadoopFiles

HEADERS_SCHEMA = "header binary, address binary, payload_bytes long"
PAYLOADS_SCHEMA = "address binary, payload binary"
BATCH_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9._-]*")


def address_of(payload: Column | str) -> Column:
    return unhex(sha2(payload, 256))


@dataclass(frozen=True)
class Archive:
    """An append-only archive in a folder. It is committed once its ``archive.json`` has been written."""

    spark: SparkSession
    folder: str

    @classmethod
    def of_records(cls, records: DataFrame, folder: str) -> "Archive":
        """Create an archive in a new folder from binary ``header`` and ``payload`` columns.

        Nulls are treated as empty bytes, and duplicate records are preserved. Other columns are ignored,
        and an empty DataFrame creates an empty archive.
        """
        return cls.of_parts(*_split_records(records), folder)

    @classmethod
    def of_parts(
        cls, headers: DataFrame, payloads: DataFrame, folder: str
    ) -> "Archive":
        """Create an archive from ``HEADERS_SCHEMA`` rows and ``payload`` rows, which may contain duplicates.

        Payloads are deduplicated map-side before the shuffle. They are compared byte for byte, so a hash
        collision raises an error instead of overwriting a payload.
        """
        archive = cls(headers.sparkSession, str(folder).rstrip("/"))
        num_buckets = get_shuffle_partitions(archive.spark)
        with releasing_shuffles(archive.spark), archive._table_name() as table_name:
            _cast_headers(headers).write.parquet(
                f"{archive.folder}/headers", compression="zstd"
            )
            writer = _deduplicate_payloads(payloads).write.bucketBy(
                num_buckets, "address"
            )
            writer.saveAsTable(
                table_name,
                "parquet",
                path=f"{archive.folder}/payloads",
                **LARGE_ROW_OPTIONS,
            )
        HadoopFiles(archive.spark).write_text(
            f"{archive.folder}/archive.json", json.dumps({"buckets": num_buckets})
        )
        return archive

    def append(self, records: DataFrame, batch_name: str) -> bool:
        """Append rows in the ``of_records`` format unless the batch exists; return whether they were added.

        Only new payloads are written. A known payload is compared with the stored bytes without shuffling
        them, and a mismatch raises an error. The records are committed together at the end, so retrying after
        a failure completes the batch without duplicating payloads. Only one job may append at a time.
        """
        return self.append_parts(*_split_records(records), batch_name)

    def append_parts(
        self, headers: DataFrame, payloads: DataFrame, batch_name: str
    ) -> bool:
        """Like ``append``, but takes separate headers and payloads in the ``of_parts`` format."""
        if self.holds(batch_name):
            return False
        num_buckets = self._description()["buckets"]
        batch_id = uuid.uuid4().hex
        addresses = (
            materialize_parquet(
                _cast_headers(headers), f"{self.folder}/additions/{batch_id}"
            )
            .select("address")
            .distinct()
        )
        existing = self._unverified().join(
            addresses.hint("shuffle_hash"), "address", "semi"
        )
        existing = existing.withColumnRenamed("payload", "known").hint("merge")
        joined = _deduplicate_payloads(payloads).join(existing, "address", "left")
        is_new = (
            when(isnull("known"), True)
            .when(col("known") == col("payload"), False)
            .otherwise(_raise_hash_collision())
        )
        # Repartition by the bucket key so each task writes one file instead of one per bucket.
        new_payloads = (
            joined.filter(is_new)
            .select("address", "payload")
            .repartition(num_buckets, "address")
        )
        with releasing_shuffles(self.spark), self._payload_table() as table_name:
            new_payloads.write.insertInto(table_name)
        HadoopFiles(self.spark).write_text(
            f"{self.folder}/batches/{batch_name}", batch_id
        )
        return True

    def holds(self, batch_name: str) -> bool:
        """Return whether a batch with this name has been committed."""
        if not BATCH_NAME_PATTERN.fullmatch(batch_name):
            raise ValueError(
                "A batch's name starts with a letter or digit, followed by those, '.', '_' or '-'."
            )
        return bool(
            HadoopFiles(self.spark).read_text(f"{self.folder}/batches/{batch_name}")
        )

    def headers(self) -> DataFrame:
        """Return one row per record. ``payload_bytes`` is 0 for records with no payload, such as revisits."""
        self._description()
        files = HadoopFiles(self.spark)
        batches_dir = f"{self.folder}/batches"
        committed_ids = filter(
            None,
            (
                files.read_text(f"{batches_dir}/{name}")
                for name in files.names_in(batches_dir)
            ),
        )
        batch_paths = (
            f"{self.folder}/additions/{batch_id}" for batch_id in committed_ids
        )
        return self.spark.read.schema(HEADERS_SCHEMA).parquet(
            f"{self.folder}/headers", *batch_paths
        )

    def payloads(self) -> DataFrame:
        """Return one row per distinct payload. Reading a payload whose hash differs from its address raises."""
        checksum_error = raise_error(
            concat(lit("The payload is damaged at "), F.hex("address"))
        )
        verified = when(
            address_of("payload") == col("address"), col("payload")
        ).otherwise(checksum_error)
        return self._unverified().select("address", verified.alias("payload"))

    def records(self) -> DataFrame:
        """Reconstruct each record's original ``header`` and ``payload``. A missing or corrupt payload raises.

        To handle skew, addresses whose records exceed one partition's share of the total bytes are salted,
        and their payload is replicated for each salt. There are fewer such hot keys than shuffle partitions.
        """
        headers = self.headers()
        payloads = self.payloads()
        without_payload = headers.filter("payload_bytes = 0")
        with_payload = headers.filter("payload_bytes > 0")
        bytes_per_partition = max(
            with_payload.select(zeroifnull(F.sum("payload_bytes"))).first()[0]
            / get_shuffle_partitions(self.spark),
            1,
        )
        num_salts = least(
            ceil(F.sum("payload_bytes") / bytes_per_partition), count("*")
        )
        hot_keys = checkpoint_df(
            with_payload.groupBy("address")
            .agg(num_salts.alias("tasks"))
            .filter("tasks > 1")
        )

        joined = with_payload.join(broadcast(hot_keys), "address", "anti").join(
            payloads.hint("merge"), "address", "left"
        )
        if not hot_keys.isEmpty():
            position_hash = xxhash64("_metadata.file_name", "_metadata.row_index")
            salted = with_payload.withColumn("task", position_hash).join(
                broadcast(hot_keys), "address"
            )
            salted = salted.withColumn("task", pmod("task", "tasks"))
            replicas = payloads.join(broadcast(hot_keys), "address")
            replicas = replicas.select(
                "address",
                "payload",
                explode(expr("sequence(0, tasks - 1)")).alias("task"),
            )
            hot_joined = salted.join(
                replicas.hint("merge"), ["address", "task"], "left"
            )
            joined = joined.unionByName(hot_joined.select(*joined.columns))
        missing_error = raise_error(
            concat(lit("No payload is stored at "), F.hex("address"))
        )
        reconstructed = joined.select(
            "header", coalesce("payload", missing_error).alias("payload")
        )
        return reconstructed.unionByName(
            without_payload.select("header", lit(b"").alias("payload"))
        )

    def faults(self) -> DataFrame:
        """Check payload integrity without raising; return ``address``, ``fault`` and ``records`` for each failure.

        The fault is ``missing``, ``damaged``, ``repeated`` or ``unused`` (orphaned, for example by an
        uncommitted batch). Only addresses are shuffled. A valid or empty archive returns no rows.
        """
        is_intact = address_of("payload").eqNullSafe(col("address")).alias("intact")
        by_address = self._unverified().select("address", is_intact).groupBy("address")
        payload_stats = by_address.agg(
            count("*").alias("copies"), bool_and("intact").alias("intact")
        )
        ref_counts = self.headers().groupBy("address").agg(count("*").alias("records"))
        fault = when(isnull("copies"), "missing").when(~col("intact"), "damaged")
        fault = fault.when(col("copies") > 1, "repeated").when(
            isnull("records"), "unused"
        )
        faulty = (
            payload_stats.join(ref_counts, "address", "full")
            .withColumn("fault", fault)
            .filter(isnotnull("fault"))
        )
        return faulty.select("address", "fault", zeroifnull("records").alias("records"))

    def _unverified(self) -> DataFrame:
        with self._payload_table() as table_name:
            return self.spark.table(table_name)

    def _description(self) -> dict:
        if not (
            metadata_json := HadoopFiles(self.spark).read_text(
                f"{self.folder}/archive.json"
            )
        ):
            raise FileNotFoundError(f"{self.folder} holds no finished archive.")
        return json.loads(metadata_json)

    @contextmanager
    def _payload_table(self) -> Iterator[str]:
        options = ", ".join(
            f"'{option}' = '{value}'" for option, value in LARGE_ROW_OPTIONS.items()
        )
        bucket_clause = (
            f"CLUSTERED BY (address) INTO {self._description()['buckets']:d} BUCKETS"
        )
        location = f"{self.folder}/payloads".replace("\\", "\\\\").replace("'", "\\'")
        with self._table_name() as table_name:
            table_spec = (
                f"({PAYLOADS_SCHEMA}) USING parquet OPTIONS ({options}) {bucket_clause}"
            )
            self.spark.sql(
                f"CREATE TABLE {table_name} {table_spec} LOCATION '{location}'"
            )
            yield table_name

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name, as bucketing needs a catalog table. Dropping it on exit keeps its files."""
        table_name = f"payloads_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _split_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    header, payload = (coalesce(name, lit(b"")) for name in ("header", "payload"))
    headers = records.select(header, address_of(payload), length(payload).cast("long"))
    return headers.toDF("header", "address", "payload_bytes"), records.select(
        payload.alias("payload")
    )


def _cast_headers(headers: DataFrame) -> DataFrame:
    return headers.select("header", "address", col("payload_bytes").cast("long"))


def _deduplicate_payloads(payloads: DataFrame) -> DataFrame:
    grouped = payloads.groupBy(address_of("payload").alias("address")).agg(
        collect_set("payload").alias("all")
    )
    unique_payload = when(size("all") == 1, col("all")[0]).otherwise(
        _raise_hash_collision()
    )
    return grouped.select("address", unique_payload.alias("payload"))


def _raise_hash_collision() -> Column:
    return raise_error(
        concat(lit("Different payloads share the address "), F.hex("address"))
    )
