"""Tests for WARC archiving. All pages, URLs and corrupt files are synthetic."""

import base64
import gzip
import hashlib
import io
import zlib
from collections import Counter
from datetime import UTC, datetime
from email.parser import BytesHeaderParser

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import substring

from gridspark.llm import archive, queries, queries_sql, warc, warc_files
from gridspark.llm.archive import Archive
from gridspark.sources.files import HadoopFiles
from tests.llm.support import (
    create_df,
    prose,
    records,
    run_sql,
    get_shuffled_columns,
    write_tables,
)
from tests.support import assert_same_table, collect_rows

PAGES = "page_id long, url string, html string"
RECORDS = "header binary, payload binary"
RECORD_LIKE_PAYLOAD = (
    "x\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 3\r\n\r\n"
)
EDGE_CASE_PAGES = [
    (5, "http://example.org/é", "<p>é😀\0</p>"),
    (-3, "http://example.org/copy", "<p>é😀\0</p>"),
    (None, "http://example.org/unnamed", "<p>é😀\0</p>"),
    (7, None, None),
    (8, "", ""),
    (9, "http://example.org/a b\r\nWARC-Type: revisit", RECORD_LIKE_PAYLOAD),
    *(
        (10 + count, "http://example.org/lines", "\r\n" * count + "\r" * (count % 3))
        for count in range(1, 7)
    ),
    *[(20, "http://example.org/twice", "twice")] * 2,
    *(
        (page_id, f"http://example.org/{page_id}", prose(1, 400))
        for page_id in range(100, 130)
    ),
]


def make_warc_record(record_type, block, extra_headers=b""):
    header = b"WARC/1.0\r\nwarc-type:  %s \r\n%scontent-length: %d\r\n\r\n" % (
        record_type,
        extra_headers,
        len(block),
    )
    return header + block + b"\r\n\r\n"


HTTP_CONTENT_TYPE = b"Content-Type: application/http;msgtype=response\r\n"
THIRD_PARTY_RECORDS = [
    make_warc_record(b"warcinfo", b"software: none\r\n"),
    make_warc_record(
        b"response",
        b"HTTP/1.0 200 OK\r\nX: \xff\r\n\r\n\x00\xfe\r\n",
        HTTP_CONTENT_TYPE + b"WARC-Record-ID: <a>\r\n",
    ),
    make_warc_record(
        b"response",
        b"HTTP/1.1 404 No\r\nWARC-Page-ID: 9\r\n\r\n\x00\xfe\r\n",
        HTTP_CONTENT_TYPE + b"X-Note: a\r\n b\r\n",
    ),
    make_warc_record(b"request", b"GET / HTTP/1.1\r\n\r\n", HTTP_CONTENT_TYPE),
    make_warc_record(b"revisit", b"", b"WARC-Refers-To: <a>\r\n"),
    make_warc_record(b"revisit", b"", b"WARC-Refers-To: <absent>\r\n"),
]


def reference_read_warc(directory):
    """Yield the header fields and content block of each gzip member, using only the standard library."""
    for file in directory.glob("*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            stream = io.BytesIO(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
            assert decompressor.eof
            if stream.readline():
                fields = BytesHeaderParser().parsebytes(
                    b"".join(iter(stream.readline, b"\r\n"))
                )
                yield fields, stream.read(int(fields["Content-Length"]))
                assert stream.read() == b"\r\n\r\n"


def test_pages_round_trip_through_archive_and_warc_files(spark, tmp_path):
    pages = [*EDGE_CASE_PAGES, (30, "http://example.org/long", "long " * 3_500_000)]
    store = warc.archive_pages(
        create_df(spark, pages, PAGES), tmp_path / "it's archived"
    )
    assert store.payloads().count() == len({html or "" for _, _, html in pages})
    warc_files.write_files(store.records(), tmp_path / "warc", records_per_file=4)
    actual = records(
        warc.extract_pages(warc_files.read_files(spark, tmp_path / "warc"))
    )
    assert Counter((row["page_id"], row["html"]) for row in actual) == Counter(
        (page_id, html or "") for page_id, _, html in pages
    )

    written = list(reference_read_warc(tmp_path / "warc"))
    payload_by_record_id = {
        fields["WARC-Record-ID"]: block.partition(b"\r\n\r\n")[2]
        for fields, block in written
    }
    assert len(payload_by_record_id) == len(pages)
    for fields, block in written:
        payload = payload_by_record_id[
            fields["WARC-Refers-To"] or fields["WARC-Record-ID"]
        ]
        assert (
            fields["WARC-Payload-Digest"]
            == f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"
        )
        assert fields.get_all("WARC-Type") == [
            "revisit" if fields["WARC-Refers-To"] else "response"
        ]
        assert block.endswith(
            b"Content-Length: %d\r\n\r\n" % len(payload)
            + payload * (not fields["WARC-Profile"])
        )


def test_small_payloads_are_deduplicated_without_revisit_records(spark, tmp_path):
    pages = create_df(
        spark,
        [(page_id, None, "abc" + "d" * (page_id % 2)) for page_id in range(4)],
        PAGES,
    )
    store = warc.archive_pages(pages, tmp_path, min_revisit_bytes=4)
    index_rows = collect_rows(
        warc.index(store.records()), "page_id", "record_type", "refers_to"
    )
    assert index_rows == [
        (0, "response", None),
        (1, "response", None),
        (2, "response", None),
        (3, "revisit", 1),
    ]
    assert store.payloads().count() == 2


def test_third_party_records_are_rebuilt_byte_for_byte(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS * 40))
    (tmp_path / "packed.warc.gz").write_bytes(
        b"".join(map(gzip.compress, THIRD_PARTY_RECORDS))
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", 500)
    try:
        records_df = warc_files.read_files(spark, tmp_path)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert all(
        b"".join(THIRD_PARTY_RECORDS * 40).startswith(row["header"], row["offset"])
        for row in records(records_df)
    )

    Archive.of_records(records_df, tmp_path / "archive")
    store = Archive(spark, f"{tmp_path}/archive")
    assert sorted(row["payload"] for row in records(store.payloads())) == [
        b"",
        b"\x00\xfe\r\n",
        b"software: none\r\n",
    ]
    rebuilt = [
        row["header"] + row["payload"] + b"\r\n\r\n" for row in records(store.records())
    ]
    assert Counter(rebuilt) == Counter(THIRD_PARTY_RECORDS * 41)
    index_counts = collect_rows(
        warc.index(records_df)
        .groupBy("page_id", "record_type", "payload_bytes")
        .count()
    )
    assert index_counts == [
        (None, "response", 4, 82),
        (None, "revisit", None, 41),
        (None, "revisit", 4, 41),
    ]


def test_rebuilding_records_does_not_shuffle_payloads(spark, tmp_path):
    records_df = create_df(
        spark, [(b"header", b"payload %d" % i) for i in range(50)], RECORDS
    )
    shuffles = get_shuffled_columns(Archive.of_records(records_df, tmp_path).records())
    assert shuffles and not any("payload" in columns for columns in shuffles)


@pytest.mark.parametrize(
    "payloads, message", [([b"changed"], "is damaged"), ([], "No payload is stored")]
)
def test_corrupt_or_missing_payload_raises(spark, tmp_path, payloads, message):
    store = Archive.of_records(
        create_df(spark, [(b"header", b"payload")], RECORDS), tmp_path
    )
    (file,) = (
        file
        for file in (tmp_path / "payloads").glob("*.parquet")
        if len(pq.read_table(file))
    )
    table = pq.read_table(file)[: len(payloads)]
    pq.write_table(
        table.set_column(1, "payload", pa.array(payloads, pa.binary())), file
    )
    file.with_name(f".{file.name}.crc").unlink()
    with pytest.raises(Exception, match=message):
        store.records().collect()
    address = hashlib.sha256(b"payload").digest()
    fault = "damaged" if payloads else "missing"
    assert records(store.faults()) == [
        {"address": address, "fault": fault, "records": 1}
    ]


def count_record_contents(store):
    return Counter((row["header"], row["payload"]) for row in records(store.records()))


def test_append_adds_all_records_and_only_new_payloads(spark, tmp_path):
    first_batch = [(b"first %d" % i, b"payload %d" % i) for i in range(30)]
    second_batch = [
        *((b"second %d" % i, b"payload %d" % i) for i in range(20, 45)),
        *[(b"hot", b"payload 3")] * 40,
    ]
    store = Archive.of_records(create_df(spark, first_batch, RECORDS), tmp_path)
    original_files = {file: file.read_bytes() for file in tmp_path.rglob("*.parquet")}

    assert store.append(
        create_df(spark, [*second_batch, (None, None)], RECORDS), "crawl-2"
    )
    assert not store.append(create_df(spark, second_batch, RECORDS), "crawl-2")
    assert store.append(create_df(spark, [], RECORDS), "crawl-3")
    assert count_record_contents(store) == Counter(
        [*first_batch, *second_batch, (b"", b"")]
    )
    assert store.payloads().count() == 46
    assert store.faults().isEmpty()
    assert all(file.read_bytes() == content for file, content in original_files.items())
    with pytest.raises(ValueError, match="batch's name"):
        store.append(create_df(spark, second_batch, RECORDS), "../outside")


def test_appended_revisits_refer_to_oldest_stored_response(spark, tmp_path):
    may, june, july = (datetime(2025, month, 1, tzinfo=UTC) for month in (5, 6, 7))
    first_batch = [
        (50, "http://example.org/old", "unchanged"),
        (51, None, "unchanged"),
        (52, None, None),
    ]
    second_batch = [
        (1, None, "unchanged"),
        (2, None, "brand new"),
        (3, None, "brand new"),
        (4, None, ""),
    ]
    third_batch = [
        *((page_id, None, "unchanged") for page_id in range(100, 140)),
        (0, None, "brand new"),
        (None, None, None),
    ]
    store = warc.archive_pages(
        create_df(spark, first_batch, PAGES), tmp_path / "archive", captured_at=may
    )
    assert warc.append_pages(
        store,
        create_df(spark, second_batch, PAGES),
        "june",
        captured_at=june,
        min_revisit_bytes=1,
    )
    assert not warc.append_pages(store, create_df(spark, third_batch, PAGES), "june")
    assert warc.append_pages(
        store, create_df(spark, third_batch, PAGES), "july", captured_at=july
    )
    assert warc.append_pages(store, create_df(spark, [], PAGES), "august")
    assert store.payloads().count() == 3 and store.faults().isEmpty()

    warc_files.write_files(store.records(), tmp_path / "warc")
    actual = records(
        warc.extract_pages(warc_files.read_files(spark, tmp_path / "warc"))
    )
    response_ids = {50, 52, 2, 4}
    original_id_by_html = {"unchanged": 50, "": 52, "brand new": 2}
    assert Counter(
        (row["page_id"], row["html"], row["refers_to"]) for row in actual
    ) == Counter(
        (
            page_id,
            html or "",
            None if page_id in response_ids else original_id_by_html[html or ""],
        )
        for page_id, _, html in first_batch + second_batch + third_batch
    )
    fields_by_record_id = {
        fields["WARC-Record-ID"]: fields
        for fields, _ in reference_read_warc(tmp_path / "warc")
    }
    for fields in fields_by_record_id.values():
        if fields["WARC-Type"] == "revisit":
            original = fields_by_record_id[fields["WARC-Refers-To"]]
            assert fields["WARC-Refers-To-Date"] == original["WARC-Date"]
            assert fields["WARC-Refers-To-Target-URI"] == original["WARC-Target-URI"]


def test_uncommitted_batch_is_invisible_until_retried(spark, tmp_path, monkeypatch):
    def fail_write(*_):
        raise OSError("stopped")

    store = Archive.of_records(create_df(spark, [], RECORDS), tmp_path)
    batch_df = create_df(spark, [(b"b", b"new")], RECORDS)
    with monkeypatch.context() as patched, pytest.raises(OSError, match="stopped"):
        patched.setattr(HadoopFiles, "write_text", fail_write)
        store.append(batch_df, "later")
    assert not count_record_contents(store)
    assert collect_rows(store.faults(), "fault", "records") == [("unused", 0)]
    assert store.append(batch_df, "later")
    assert count_record_contents(store) == {(b"b", b"new"): 1}
    assert store.faults().isEmpty()


def test_append_rejects_hash_collision_with_stored_payload(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(archive, "address_of", lambda payload: substring(payload, 1, 1))
    store = Archive.of_records(create_df(spark, [(b"", b"one")], RECORDS), tmp_path)
    with pytest.raises(Exception, match="share the address"):
        store.append(create_df(spark, [(b"", b"other")], RECORDS), "later")
    assert count_record_contents(store) == {(b"", b"one"): 1}


def test_hash_collision_within_batch_raises(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archive, "address_of", lambda payload: substring(payload, 1, 1))
    with pytest.raises(Exception, match="share the address"):
        Archive.of_records(
            create_df(spark, [(b"", b"one"), (b"", b"other")], RECORDS), tmp_path
        )
    with pytest.raises(FileNotFoundError):
        Archive(spark, str(tmp_path)).records()


@pytest.mark.parametrize(
    "content, message",
    [(THIRD_PARTY_RECORDS[1][:-7], "not as long"), (b"<html>", "no WARC record")],
)
def test_malformed_file_raises(spark, tmp_path, content, message):
    (tmp_path / "broken.warc").write_bytes(THIRD_PARTY_RECORDS[0] + content)
    with pytest.raises(Exception, match=f"broken.warc has .*{message}"):
        warc_files.read_files(spark, tmp_path).collect()


@pytest.mark.parametrize(
    "pages", [None, EDGE_CASE_PAGES, []], ids=["sample", "odd", "empty"]
)
def test_query_matches_sql(spark, small_dir, tmp_path, pages):
    data_dir = (
        small_dir
        if pages is None
        else write_tables(tmp_path, pages=create_df(spark, pages, PAGES))
    )
    expected = run_sql(data_dir, "pages", queries_sql.PAGE_RECORDS_SQL)
    assert_same_table(queries.archived_pages(spark, data_dir).toArrow(), expected)
