"""Read and write WARC files using Spark's built-in data sources.

This works on any file system, and a failed task leaves no partial file behind. Reads are streamed,
so a task holds only a few records in memory regardless of file size.
"""

import gzip
import re
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gridspark.llm.frames import releasing_shuffles
from gridspark.session import with_settings
from gridspark.sources.files import HadoopFiles

BLANK_LINE = b"\r\n\r\n"
RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "header": pa.binary(),
        "payload": pa.binary(),
    }
)
BATCH_BYTES = 1 << 22
CONTENT_LENGTH_PATTERN = re.compile(rb"(?im)^Content-Length:[ \t]*([0-9]+)[ \t]*\r?$")
HTTP_CONTENT_TYPE_PATTERN = re.compile(rb"(?im)^Content-Type:[ \t]*application/http")
# Make the scan read each file in its own task, without splitting it.
NO_SPLIT_OPTIONS = dict.fromkeys(
    ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"], 1 << 38
)


def write_files(
    records: DataFrame, folder: str, *, level: int = 6, records_per_file: int = 50_000
) -> None:
    """Write ``header`` and ``payload`` rows to a new folder as ``.warc.gz`` files.

    Each record is a separate gzip member, so other tools can seek to it. An empty DataFrame produces
    a folder with no records.
    """
    spark = records.sparkSession
    folder = str(folder).rstrip("/")
    members = records.select("header", "payload").mapInArrow(
        partial(_compress_records, level), "member binary"
    )
    # The text writer appends a separator to each row, so use NUL to restore each member's stripped final zero byte.
    writer = members.select(col("member").cast("string")).write.option(
        "maxRecordsPerFile", records_per_file
    )
    with releasing_shuffles(spark):
        writer.text(folder, compression="none", lineSep="\0")
    fs = HadoopFiles(spark)
    for name in fs.names_in(folder):
        if name.endswith(".txt"):
            fs.rename(
                f"{folder}/{name}", f"{folder}/{name.removesuffix('.txt')}.warc.gz"
            )


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read records of any type and size from all ``.warc`` and ``.warc.gz`` files under a path.

    Each row has the file ``path``, the record's ``offset`` in the uncompressed file, and its unmodified
    ``header`` and ``payload``. A truncated or non-WARC file raises an error that reports the location.
    """
    options = {
        "recursiveFileLookup": True,
        "pathGlobFilter": "*.{warc,warc.gz}",
        "lineSep": BLANK_LINE.decode(),
    }
    chunks = with_settings(spark, NO_SPLIT_OPTIONS).read.text(str(path), **options)
    chunks = chunks.select("_metadata.file_path", col("value").cast("binary"))
    records = chunks.mapInArrow(
        _parse_files, "path string, offset long, header binary, payload binary"
    )
    # The scan keeps its own settings, while the union makes downstream operations use the caller's.
    return (
        spark.range(0)
        .select(*(lit(None).cast(f.dataType).alias(f.name) for f in records.schema))
        .union(records)
    )


def _compress_records(
    level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def compress_record(header: pa.Scalar, payload: pa.Scalar) -> bytes:
        compressed = gzip.compress(
            (header.as_py() or b"") + (payload.as_py() or b"") + BLANK_LINE,
            level,
            mtime=0,
        )
        # A gzip member ends with its uncompressed size in little-endian order. At 16 MiB and above the
        # last byte can be nonzero, so append an empty member to supply the trailing zero.
        return (
            compressed + gzip.compress(b"", mtime=0) if compressed[-1] else compressed
        )[:-1]

    for batch in batches:
        yield pa.record_batch(
            {"member": pa.array(map(compress_record, *batch.columns), pa.binary())}
        )


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        (path.as_py(), chunk.as_py())
        for batch in batches
        for path, chunk in zip(*batch.columns, strict=True)
    )
    buffer, buffer_bytes = [], 0
    for path, file_rows in groupby(rows, itemgetter(0)):
        for offset, header, payload in _parse_records(
            path, map(itemgetter(1), file_rows)
        ):
            buffer.append((path, offset, header, payload))
            if (
                buffer_bytes := buffer_bytes + len(header) + len(payload)
            ) >= BATCH_BYTES:
                yield pa.record_batch(
                    list(zip(*buffer, strict=True)), schema=RECORD_SCHEMA
                )
                buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer, strict=True)), schema=RECORD_SCHEMA)


def _parse_records(
    path: str, chunks: Iterator[bytes]
) -> Iterator[tuple[int, bytes, bytes]]:
    """Parse records from a file split on blank lines. Only Content-Length determines where a record ends."""
    offset, remainder = 0, b""
    while (chunk := remainder or next(chunks, None)) is not None:
        warc_header = chunk.lstrip(b"\r\n")
        offset = offset + len(chunk) - len(warc_header)
        remainder = b""
        if not warc_header:
            offset += len(BLANK_LINE)
            continue
        if not (
            warc_header.startswith(b"WARC/")
            and (length_match := CONTENT_LENGTH_PATTERN.search(warc_header))
        ):
            raise ValueError(f"{path} has no WARC record at byte {offset}.")
        length, block = int(length_match[1]), bytearray()
        while (
            len(block) < length + len(BLANK_LINE)
            and (chunk := next(chunks, None)) is not None
        ):
            block += chunk
            block += BLANK_LINE
        if not block.startswith(BLANK_LINE, length):
            raise ValueError(
                f"{path} has a record at byte {offset} that is not as long as it says."
            )
        # If the block ends in a line break, the delimiter matches early and the next header is read with it.
        remainder = bytes(block[length + len(BLANK_LINE) : -len(BLANK_LINE)])
        http_end = (
            block.find(BLANK_LINE, 0, length)
            if HTTP_CONTENT_TYPE_PATTERN.search(warc_header)
            else -1
        )
        payload_start = http_end + len(BLANK_LINE) if http_end >= 0 else 0
        yield offset, warc_header + BLANK_LINE + block[:payload_start], bytes(
            block[payload_start:length]
        )
        offset += len(warc_header) + length + 2 * len(BLANK_LINE)
