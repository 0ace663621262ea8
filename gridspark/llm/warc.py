"""Convert web pages to and from WARC 1.1 records.

A record is a row with two binary columns: ``header`` (everything before the payload, including the
HTTP header) and ``payload``. ``archive`` keeps these rows in content-addressed storage, and
``warc_files`` reads and writes them as WARC files for use with other tools.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    get,
    length,
    lit,
    lower,
    lpad,
    make_valid_utf8,
    nullif,
    octet_length,
    regexp_extract_all,
    replace,
    sha1,
    struct,
    transform,
    translate,
    uuid,
    when,
)

from gridspark.llm.archive import Archive, address_of
from gridspark.llm.frames import checkpoint_df, salted_left_join, materialize_parquet

RESPONSE, REVISIT = "response", "revisit"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_TIME = datetime(1970, 1, 1, tzinfo=UTC)
UNKNOWN_URL = "about:blank"
# Characters that would break a header line or be trimmed from it.
UNSAFE_URL_CHARS = "\t\n\r "
# Spark's base-32 alphabet, followed by the RFC 4648 alphabet.
BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def payload_digest(payload: Column | str) -> Column:
    """Return the Base32-encoded SHA-1 digest that WARC tools expect."""
    hex_chunks = regexp_extract_all(sha1(payload), lit(".{10}"), 0)
    base32_chunks = transform(
        hex_chunks, lambda chunk: lpad(conv(chunk, 16, 32), 8, "0")
    )
    return translate(array_join(base32_chunks, ""), *BASE32_DIGITS)


def field(name: str) -> Column:
    """Extract a WARC field from ``header``, or null if it is missing. The HTTP header is not searched."""
    pattern = rf"(?i)\A(?:[^\r\n]++\r\n)+?{name}:[ \t]*+([^\r\n]*?)[ \t]*\r\n"
    header_text = make_valid_utf8(col("header").cast("string"))
    return get(regexp_extract_all(header_text, lit(pattern)), 0)


def archive_pages(
    pages: DataFrame,
    folder: str,
    id_column: str = "page_id",
    url: str = "url",
    html: str = "html",
    *,
    captured_at: datetime = UNKNOWN_TIME,
    min_revisit_bytes: int = 0,
) -> Archive:
    """Create an archive with one record per row, using the full UTF-8 encoded HTML as the payload.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the smallest
    integer ID becomes the response and the rest become revisits. Null IDs sort last, and only one of
    several duplicate rows becomes the response. Null HTML is treated as empty, a null or empty URL
    becomes ``about:blank``, and whitespace in URLs is percent-encoded. Other columns are ignored, and
    an empty DataFrame produces an empty archive.
    """
    captures = _build_captures(pages, id_column, url, html)
    headers = _build_headers(
        captures,
        _find_first_captures(captures, min_revisit_bytes),
        captured_at,
        _warc_date(captured_at),
    )
    return Archive.of_parts(headers, pages.select(_payload(html)), folder)


def append_pages(
    archive: Archive,
    pages: DataFrame,
    batch: str,
    id_column: str = "page_id",
    url: str = "url",
    html: str = "html",
    *,
    captured_at: datetime = UNKNOWN_TIME,
    min_revisit_bytes: int = 0,
) -> bool:
    """Append pages from a later crawl, like ``Archive.append``, and return whether the batch was new.

    A page whose payload matches an archived response becomes a revisit of that record, regardless of page
    IDs, and references its URL and date. If several responses match, the oldest is used; responses without
    a record ID are skipped. All other pages, edge cases and empty input are handled as in ``archive_pages``.
    """
    if archive.holds(batch):
        return False
    captures = _build_captures(pages, id_column, url, html)
    candidate_addresses = (
        captures.filter(col("size") >= min_revisit_bytes).select("address").distinct()
    )
    archived_responses = checkpoint_df(
        _find_oldest_responses(archive.headers(), candidate_addresses)
    )
    new_responses = _find_first_captures(captures, min_revisit_bytes).join(
        archived_responses, "address", "anti"
    )
    first_captures = archived_responses.unionByName(
        new_responses.withColumn("first_date", _warc_date(captured_at))
    )
    headers = _build_headers(captures, first_captures, captured_at, col("first_date"))
    return archive.append_parts(headers, pages.select(_payload(html)), batch)


def index(records: DataFrame) -> DataFrame:
    """Build an index with one row per response or revisit record.

    The columns are ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes`` and
    ``payload_digest``. Other record types are dropped, and empty input gives an empty result. Size and
    digest are computed from the payload itself. A revisit inherits both from its original response, whose
    page ID is given in ``refers_to``; all three are null if that response is missing.
    """
    payload_columns = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": payload_digest("payload"),
    }
    return _resolve_revisits(records, payload_columns)


def extract_pages(records: DataFrame) -> DataFrame:
    """Return the same rows as ``index``, with ``html`` instead of size and digest. Invalid UTF-8 is replaced."""
    return _resolve_revisits(
        records, {"html": make_valid_utf8(col("payload").cast("string"))}
    )


def _resolve_revisits(
    records: DataFrame, payload_columns: dict[str, Column]
) -> DataFrame:
    payload_struct = struct(
        *(column.alias(name) for name, column in payload_columns.items())
    )
    captures = records.select(
        field("WARC-Page-ID").try_cast("long").alias("page_id"),
        field("WARC-Target-URI").alias("url"),
        lower(field("WARC-Type")).alias("record_type"),
        field("WARC-Record-ID").alias("record_id"),
        field("WARC-Refers-To").alias("original"),
        payload_struct.alias("measures"),
    )
    captures = materialize_parquet(
        captures.filter(col("record_type").isin(RESPONSE, REVISIT))
    )
    responses, revisits = (
        captures.filter(col("record_type") == record_type)
        for record_type in (RESPONSE, REVISIT)
    )
    originals = responses.select("record_id", "page_id", "measures").toDF(
        "original", "refers_to", "measures"
    )
    originals = originals.join(
        revisits.select("original").distinct(), "original", "semi"
    ).dropDuplicates(["original"])
    resolved = salted_left_join(revisits.drop("measures"), originals, "original")
    combined = responses.unionByName(resolved, allowMissingColumns=True)
    return combined.select("page_id", "url", "record_type", "refers_to", "measures.*")


def _payload(html: str) -> Column:
    return coalesce(col(html).cast("binary"), lit(b"")).alias("payload")


def _capture_key(page_id: Column, uri: Column, record_id: Column) -> Column:
    """Build a sortable record key. Among identical payloads, the smallest key becomes the response."""
    fields = {
        "unnamed": page_id.isNull(),
        "page_id": page_id,
        "uri": uri,
        "record_id": record_id,
    }
    return struct(*(value.alias(name) for name, value in fields.items()))


def _build_captures(pages: DataFrame, id_column: str, url: str, html: str) -> DataFrame:
    payload = _payload(html)
    record_id = concat(lit("<urn:uuid:"), uuid(), lit(">"))
    capture_key = _capture_key(
        col(id_column).cast("long"), _target_uri(col(url)), record_id
    )
    captures = pages.select(
        capture_key, address_of(payload), length(payload), payload_digest(payload)
    )
    # Record IDs are only read from the checkpoint, so a task retry cannot change them.
    return checkpoint_df(captures.toDF("capture", "address", "size", "digest"))


def _find_first_captures(captures: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return the ``first`` capture of each duplicated ``address``, which its revisits refer to."""
    grouped = captures.filter(col("size") >= min_revisit_bytes).groupBy("address")
    return (
        grouped.agg(F.min("capture").alias("first"), count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )


def _find_oldest_responses(headers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return the oldest archived response (``first``, ``first_date``) for each given address that has one."""
    record_id = field("WARC-Record-ID")
    date = field("WARC-Date")
    capture_key = _capture_key(
        field("WARC-Page-ID").try_cast("long"), field("WARC-Target-URI"), record_id
    )
    timestamp = date.try_cast("timestamp")
    sort_key = struct(
        timestamp.isNull(),
        timestamp,
        capture_key.alias("first"),
        date.alias("first_date"),
    )
    responses = headers.filter(
        (lower(field("WARC-Type")) == RESPONSE) & record_id.isNotNull()
    )
    # Aggregate before the join so that responses sharing a hot payload are combined map-side.
    oldest = (
        responses.groupBy("address")
        .agg(F.min(sort_key).alias("oldest"))
        .join(addresses, "address")
    )
    return oldest.select("address", "oldest.first", "oldest.first_date")


def _build_headers(
    captures: DataFrame,
    first_captures: DataFrame,
    captured_at: datetime,
    first_date: Column,
) -> DataFrame:
    is_revisit = coalesce(
        col("first.record_id") != col("capture.record_id"), lit(False)
    )
    headers = salted_left_join(captures, first_captures, "address").withColumn(
        "revisits", is_revisit
    )
    headers = headers.withColumn(
        "payload_bytes", when(col("revisits"), 0).otherwise(col("size"))
    )
    return headers.withColumn(
        "header", _record_header(_warc_date(captured_at), first_date)
    )


def _warc_date(timestamp: datetime) -> Column:
    return lit(f"{timestamp.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}")


def _target_uri(url: Column) -> Column:
    uri = coalesce(nullif(url, lit("")), lit(UNKNOWN_URL))
    for character in UNSAFE_URL_CHARS:
        uri = replace(uri, lit(character), lit(f"%{ord(character):02X}"))
    return uri


def _record_header(date: Column, first_date: Column) -> Column:
    is_revisit = col("revisits")
    http_header = _format_header_block(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": col("size")},
    )
    fields = {
        "WARC-Type": when(is_revisit, REVISIT).otherwise(RESPONSE),
        "WARC-Record-ID": col("capture.record_id"),
        "WARC-Date": date,
        "WARC-Target-URI": col("capture.uri"),
        "WARC-Page-ID": col("capture.page_id"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, col("first.record_id")),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("first.uri")),
        "WARC-Refers-To-Date": when(is_revisit, first_date),
        "WARC-Truncated": when(is_revisit, "length"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": octet_length(http_header) + col("payload_bytes").cast("long"),
    }
    return concat(_format_header_block("WARC/1.1", fields), http_header).cast("binary")


def _format_header_block(start_line: str, fields: dict[str, Column | str]) -> Column:
    """Format a header block, including its terminating blank line. Null fields are omitted."""
    field_lines = (
        concat(lit(f"{name}: "), lit(value).cast("string"))
        for name, value in fields.items()
    )
    return concat_ws("\r\n", lit(start_line), *field_lines, lit("\r\n"))
