"""Read and write raw feed responses in a landing directory, with one UTF-8 file per response body.

All response metadata is encoded in the file path, so files can be filtered without being opened, and
file order and modification times are irrelevant::

    dataset=<dataset>/[location=<site>/]<window start>_<window end>_<fetched at>_<response id>_<status>.json

Timestamps are UTC, formatted as ``20251115T204500Z`` with optional fractional seconds. The status is ``none``
if the connection dropped. Dataset and site are URL-encoded, and other directories, such as one per day, may
follow the dataset directory. Write each file under a dot-prefixed name, rename it once it is complete, and
never modify it afterwards.
"""

import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    get,
    isnull,
    length,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring,
    translate,
    try_url_decode,
    try_validate_utf8,
    unix_micros,
    url_encode,
    when,
    zeroifnull,
)

from gridspark.functions.clock import format_iso_utc
from gridspark.session import create_report_df, with_settings
from gridspark.sources.files import HadoopFiles, get_input_files
from gridspark.sources.responses import BODY_BYTES_PER_TASK

MISNAMED = "misnamed_file"
EMPTY = "empty_file"
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
READ_OPTIONS = {"recursiveFileLookup": True, "pathGlobFilter": "*.json"}
# Spark's default file open cost is 4 MB, which would create one task per 32 responses.
FILE_OPEN_COST_BYTES = 16 * 2**10

_TIMESTAMP_PATTERN = r"(\d{8}T\d{6}(?:\.\d{1,6})?Z)"
_FILENAME_PATTERN = rf"/{_TIMESTAMP_PATTERN}_{_TIMESTAMP_PATTERN}_{_TIMESTAMP_PATTERN}_(-?\d+)_(-?\d+|none)\.json\z"


def read_responses(
    spark: SparkSession, landing_dir: str, datasets: Sequence[str] | None = None
) -> DataFrame:
    """Read the files of the given datasets (all by default) with the schema of ``as_responses``.

    The directories of other datasets are not listed.
    """
    files, landing_dir = HadoopFiles(spark), str(landing_dir).rstrip("/")
    if not files.exists(landing_dir):
        raise FileNotFoundError(f"There is no landing folder {landing_dir}.")
    available = [
        name.removeprefix("dataset=")
        for name in files.names_in(landing_dir)
        if name.startswith("dataset=")
    ]
    paths = [
        f"{landing_dir}/dataset={name}"
        for name in available
        if datasets is None or name in datasets
    ]
    scan_df = _small_files_session(spark).read.load(
        paths, "binaryFile", BINARY_FILE_SCHEMA, **READ_OPTIONS
    )
    return with_empty_files(
        as_responses(scan_df),
        create_report_df(spark, zip(get_input_files(scan_df)), "path string"),
    )


def stream_responses(
    spark: SparkSession, landing_dir: str, datasets: Sequence[str], **options
) -> DataFrame:
    """Read landed responses as a stream, skipping empty files. Dataset directories may appear at any time."""
    path_glob = f"{str(landing_dir).rstrip('/')}/dataset={{{','.join(datasets)}}}"
    reader = _small_files_session(spark).readStream
    return as_responses(
        reader.load(
            path_glob, "binaryFile", BINARY_FILE_SCHEMA, **READ_OPTIONS, **options
        )
    )


def as_responses(scan_df: DataFrame) -> DataFrame:
    """Convert a file scan to the ``feed_responses`` columns, plus ``path`` and a ``fault`` if misnamed or empty.

    A misnamed file has a null status and a file with invalid UTF-8 has a null body, so neither is parsed.
    """
    return _parse_files(
        scan_df.select(_normalize_uri("_metadata.file_path"), "content")
    )


def with_empty_files(responses: DataFrame, paths_df: DataFrame) -> DataFrame:
    """Add a row for each JSON file in ``paths_df`` that produced none. Spark silently skips empty files."""
    skipped_df = paths_df.select(_normalize_uri("path")).join(
        responses.select("path"), "path", "left_anti"
    )
    empty_files_df = skipped_df.filter(col("path").endswith(".json")).withColumn(
        "content", lit(b"")
    )
    return responses.unionByName(_parse_files(empty_files_df))


def write_responses(responses: DataFrame, landing_dir: str) -> int:
    """Write ``feed_responses`` rows as files, in one directory per fetch date, and return the number written.

    Tasks write through Arrow, so the directory can be on a shared disk, HDFS, S3, GCS or Azure. File names
    are deterministic, so a duplicate row or retried task only overwrites a file with identical content.
    """
    files = HadoopFiles(responses.sparkSession)
    files.make_folder(str(landing_dir))
    root_uri = files.uri_of(str(landing_dir)).replace("s3a://", "s3://", 1)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = pyarrow.fs.FileSystem.from_uri(root_uri)
        for batch in batches:
            for subdir, filename, body in zip(*batch.columns, strict=True):
                parent_dir = f"{base_path.rstrip('/')}/{subdir}"
                fs.create_dir(parent_dir)
                with fs.open_output_stream(
                    temp_path := f"{parent_dir}/.{uuid.uuid4().hex}"
                ) as file:
                    file.write(body.as_py())
                fs.move(temp_path, f"{parent_dir}/{filename}")
            yield pa.record_batch({"files": [len(batch)]})

    subdir = concat_ws(
        "/",
        concat(lit("dataset="), _url_encode("dataset")),
        substring(format_iso_utc("fetched_at"), 1, 10),
        concat(lit("location="), _url_encode("location")),
    )
    timestamps = map(_format_timestamp, ("window_start", "window_end", "fetched_at"))
    stem = concat_ws(
        "_",
        *timestamps,
        "response_id",
        coalesce(col("http_status").cast("string"), lit("none")),
    )
    files_df = responses.select(
        subdir, concat(stem, lit(".json")), coalesce("body", lit("")).cast("binary")
    )
    counts_df = files_df.toDF("subfolder", "name", "body").mapInArrow(
        write_batches, "files long"
    )
    return counts_df.select(zeroifnull(F.sum("files"))).first()[0]


def _small_files_session(spark: SparkSession) -> SparkSession:
    """Return a session tuned so that listing and read task counts do not scale with the number of files."""
    settings = {
        "spark.sql.files.openCostInBytes": FILE_OPEN_COST_BYTES,
        "spark.sql.files.maxPartitionBytes": BODY_BYTES_PER_TASK,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism,
    }
    return with_settings(spark, settings)


def _parse_files(files_df: DataFrame) -> DataFrame:
    start, end, fetched_at, response_id, status = (
        regexp_extract("path", _FILENAME_PATTERN, i) for i in range(1, 6)
    )
    path_columns = {
        "response_id": response_id.try_cast("bigint"),
        "dataset": _decode_partition_value(r".*/dataset=([^/]*)/"),
        "location": _decode_partition_value(r"/location=([^/]*)/[^/]*\z"),
        "window_start": _parse_timestamp(start),
        "window_end": _parse_timestamp(end),
        "fetched_at": _parse_timestamp(fetched_at),
    }
    is_misnamed = (
        isnull("response_id")
        | isnull("window_start")
        | isnull("window_end")
        | isnull("fetched_at")
    )
    http_status = when(~is_misnamed, status.try_cast("int"))
    return files_df.withColumns(path_columns).select(
        *path_columns,
        http_status.alias("http_status"),
        try_validate_utf8(col("content").cast("string")).alias("body"),
        "path",
        when(is_misnamed, MISNAMED)
        .when((http_status == 200) & (length("content") == 0), EMPTY)
        .alias("fault"),
    )


def _normalize_uri(uri: str) -> Column:
    """Normalize URIs without a host, which have three slashes in file listings but one in scans."""
    return regexp_replace(uri, "^([^:/]+):///", "$1:/").alias("path")


def _url_encode(col_name: str) -> Column:
    return replace(url_encode(col_name), lit("*"), lit("%2A"))


def _decode_partition_value(pattern: str) -> Column:
    """Extract and decode a partition value, which is double-encoded in the path URI; null if absent."""
    encoded_value = get(regexp_extract_all("path", lit(pattern)), 0)
    return try_url_decode(try_url_decode(replace(encoded_value, lit("+"), lit("%2B"))))


def _format_timestamp(ts: str) -> Column:
    micros = pmod(unix_micros(ts), 1_000_000)
    suffix = when(micros > 0, format_string(".%06dZ", micros)).otherwise("Z")
    return concat(translate(format_iso_utc(ts), "-:Z", ""), suffix)


def _parse_timestamp(raw_timestamp: Column) -> Column:
    return regexp_replace(
        raw_timestamp, r"^(\d{4})(\d\d)(\d\dT\d\d)(\d\d)", "$1-$2-$3:$4:"
    ).try_cast("timestamp")
