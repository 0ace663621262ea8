"""Parse landed HTTP responses into one row per record, tagging invalid records with a rejection reason.

A response may be delivered more than once. This does not affect results, because identical records
cannot change which values deduplication keeps for a key.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    count,
    from_json,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    octet_length,
    posexplode_outer,
    size,
    spark_partition_id,
    struct,
    to_json,
    when,
    zeroifnull,
)

from gridspark.functions.clock import parse_feed_timestamp
from gridspark.functions.filters import any_of
from gridspark.session import saturates_cluster, with_min_shuffle_partitions

FAILED = "failed_call"
MALFORMED = "malformed_body"
NO_RECORDS = "no_records"
UNREADABLE_TIME = "unreadable_time"
MISSING_KEY = "missing_key"
OUTSIDE_WINDOW = "outside_window"
# Up to this many rows per distinct response, parsing the duplicates is cheaper than removing them.
MAX_DUPLICATION_RATIO = 1.2
# Upper bound on the target JSON size per task; the parsed records take several times as much memory.
BODY_BYTES_PER_TASK = 16 * 2**20
# Repartition when the largest scan partition exceeds the target size by more than this factor.
MAX_SKEW_FACTOR = 2
# The columns that identify a rejected record's source and its rejection reason.
REJECTION_COLUMNS = (
    "dataset",
    "response_id",
    "fetched_at",
    "http_status",
    "position",
    "reason",
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}


def spread_for_parsing(responses: DataFrame) -> DataFrame:
    """Balance responses across partitions for parsing, adding the number of ``copies`` each row represents.

    Bodies are large, so the shuffle is skipped if the scan is already balanced. They are shuffled and
    deduplicated in two cases: skew, since JSON compresses so well that a few of a table's files can hold
    minutes of parsing work or an entire feed, and heavy duplication, since a downloader stuck in a loop
    can deliver the same response many times.
    """
    row_count, distinct_count, total_bytes, max_partition_bytes = (
        _collect_response_stats(responses)
    )
    num_cores = responses.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(num_cores, math.ceil(total_bytes / BODY_BYTES_PER_TASK))
    is_skewed = (
        max_partition_bytes > MAX_SKEW_FACTOR * total_bytes / num_partitions
        or not saturates_cluster(responses)
    )
    if row_count > distinct_count * MAX_DUPLICATION_RATIO:
        deduplicated_df = _deduplicate_responses(
            with_min_shuffle_partitions(responses, num_partitions)
        )
        # Deduplication can unbalance an even scan, because Spark sizes shuffle partitions by compressed bytes.
        return (
            deduplicated_df.repartition(num_partitions, "response_id")
            if is_skewed or total_bytes
            else deduplicated_df
        )
    if is_skewed:
        return _deduplicate_responses(
            responses.repartition(num_partitions, "response_id")
        )
    return responses.withColumn("copies", lit(1).cast("bigint"))


def parse_body(schema: str) -> Column:
    """Parse ``body`` as a JSON object with the given schema, for use by ``unpack``.

    Spark stops reading after the first JSON value, so the body is wrapped in an envelope whose
    final sentinel field confirms that there is no trailing content.
    """
    envelope = concat(lit('{"documents":['), "body", lit('],"closed":true}'))
    envelope_schema = (
        f"documents array<struct<{schema}>>, closed boolean, unparsed string"
    )
    return when(
        col("http_status") == 200,
        from_json(envelope, envelope_schema, _STRICT_JSON_OPTIONS),
    )


def unpack(
    responses: DataFrame, schema: str, records: Callable[[Column], Column]
) -> DataFrame:
    """Explode ``records(document)`` into one row per element, as ``record`` with its ``position``.

    A response with no records still produces one row, whose ``reason`` explains why. A ``fault``
    already set by the source takes precedence.
    """
    parsed = col("parsed")
    document = get(parsed.documents, 0)
    is_well_formed = (
        parsed.closed
        & parsed.unparsed.isNull()
        & (size(parsed.documents) == 1)
        & document.isNotNull()
    )
    is_successful = col("http_status").eqNullSafe(200)
    reason = when(~is_successful, FAILED).when(
        ~is_well_formed.eqNullSafe(True), MALFORMED
    )
    if "fault" in responses.columns:
        reason = coalesce("fault", reason)
    metadata_columns = [
        name for name in responses.columns if name not in ("body", "fault")
    ]
    return (
        responses.withColumn("parsed", parse_body(schema))
        .select(
            *metadata_columns,
            reason.alias("reason"),
            when(is_well_formed, records(document)).alias("all"),
        )
        .withColumn("record_count", array_size("all"))
        .select(
            *metadata_columns,
            "reason",
            "record_count",
            posexplode_outer("all").alias("position", "record"),
        )
        .transform(reject, {NO_RECORDS: isnull("position")})
    )


def reject(records: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """Set ``reason`` to the first check whose condition is true, unless the record is already rejected."""
    reasons = [when(condition, reason) for reason, condition in checks.items()]
    return records.withColumn("reason", coalesce("reason", *reasons))


def add_key_columns(
    records: DataFrame, raw_timestamp: Column, **key: Column
) -> DataFrame:
    """Add ``ts`` and the other key columns, rejecting invalid keys and timestamps outside the request window."""
    ts = col("ts")
    return records.withColumns(
        {"ts": parse_feed_timestamp(raw_timestamp), **key}
    ).transform(
        reject,
        {
            UNREADABLE_TIME: ts.isNull(),
            MISSING_KEY: any_of(map(isnull, key)),
            OUTSIDE_WINDOW: (ts < col("window_start")) | (ts >= col("window_end")),
        },
    )


def accepted(records: DataFrame) -> DataFrame:
    return records.filter(isnull("reason"))


def is_usable() -> Column:
    """Return whether a row comes from a successful, well-formed response, with or without records."""
    return isnull("reason") | ~col("reason").isin(FAILED, MALFORMED)


def is_response_representative() -> Column:
    """Return a condition that is true for exactly one row of each unpacked response."""
    return zeroifnull("position") == 0


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return rejected records and their reasons, deduplicated by response, position and, for files, ``path``."""
    rejected_df = records.filter(col("reason") != NO_RECORDS)
    path_columns = ["path"] if "path" in records.columns else []
    return rejected_df.select(
        *REJECTION_COLUMNS, to_json("record").alias("record"), *path_columns
    ).distinct()


def origin() -> Column:
    """Return the ordering key for deduplication: latest fetch, then highest response ID, then last position."""
    return struct("fetched_at", "response_id", "position")


def _collect_response_stats(responses: DataFrame) -> tuple[int, int, int, int]:
    """Return the row count, approximate distinct response count, and total and maximum per-partition body bytes.

    Landed files count as 0 bytes and are not opened, because Spark has already partitioned them by actual size.
    """
    has_compressed_bodies = (
        "body" in responses.columns and "path" not in responses.columns
    )
    partition_stats_df = responses.groupBy(spark_partition_id()).agg(
        count("*").alias("landings"),
        hll_sketch_agg("response_id").alias("ids"),
        F.sum(octet_length("body") if has_compressed_bodies else lit(0)).alias("size"),
    )
    aggregates = (
        F.sum("landings"),
        hll_sketch_estimate(hll_union_agg("ids")),
        F.sum("size"),
        F.max("size"),
    )
    return tuple(partition_stats_df.select(*map(zeroifnull, aggregates)).first())


def _deduplicate_responses(responses: DataFrame) -> DataFrame:
    return responses.groupBy(*responses.columns).agg(count("*").alias("copies"))
