"""Tests that WARC archives round-trip and any byte-range split reads each record exactly once."""

import gzip
import hashlib
import io
from datetime import UTC, datetime

import pytest

from afterbell.llm import queries, statements
from afterbell.llm.warc import archives, records
from afterbell.llm.warc.ranges import read_records_in_range
from tests.comparing import assert_same_rows, connect_duckdb
from tests.llm.corpus import random_sentence


def pages(spark, rows):
    return spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(3)


def make_gzip_member(payload, level=6):
    digest = hashlib.sha1(payload).hexdigest()
    record = records.Record(
        "response", "urn:x", None, None, None, digest, len(payload), payload
    )
    return gzip.compress(records.to_bytes(record), level)


def read_payloads(archive, range_bytes):
    file, size = io.BytesIO(archive), len(archive)
    return [
        record.payload
        for start in range(0, size, range_bytes)
        for _, record in read_records_in_range(file, size, start, start + range_bytes)
    ]


def test_pages_round_trip_and_only_large_duplicates_become_revisits(spark, tmp_path):
    large = "é" * 500
    small = "x" * 999
    warc_like = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    htmls = [
        large,
        large,
        small,
        small,
        None,
        "",
        warc_like,
        random_sentence(1, 300_000),
        *[large] * 300,
    ]
    rows = [(i - 1, f"http://example.com/{i}", html) for i, html in enumerate(htmls)]
    path = str(tmp_path / "with space")
    archives.write_archives(pages(spark, rows), path)

    page_id_col, refers_to_col = map(archives.page_of, ("record_id", "refers_to"))
    actual_df = archives.read_archives(spark, path, range_bytes=50_000).select(
        page_id_col, "url", refers_to_col, "payload", "payload_bytes"
    )
    last_page_id = rows[-1][0]
    assert sorted(actual_df.collect()) == [
        (
            (page_id, url, last_page_id, None, 1000)
            if html == large and page_id != last_page_id
            else (page_id, url, None, (html or "").encode(), len((html or "").encode()))
        )
        for page_id, url, html in rows
    ]
    with pytest.raises(FileExistsError):
        archives.write_archives(pages(spark, rows), path)


def test_handles_null_ids_invalid_urls_and_duplicate_rows(spark, tmp_path):
    html = "x" * 1000
    # The URL is crafted to attempt header injection.
    rows = [(None, None, html), (1, "a\r\nWARC-Type: é", html)]
    rows += [(2, "b", html), (3, "c", html)] * 2
    archives.write_archives(
        pages(spark, rows), str(tmp_path), datetime(2026, 1, 2, tzinfo=UTC)
    )
    actual = archives.read_archives(spark, str(tmp_path)).collect()
    assert {row.captured_at for row in actual} == {"2026-01-02T00:00:00Z"}
    assert sorted((row.url, row.record_type) for row in actual) == [
        ("a%0D%0AWARC-Type:%20%C3%A9", "revisit"),
        ("about:blank", "response"),
        *[("b", "revisit")] * 2,
        *[("c", "response")] * 2,
    ]


def test_empty_input_yields_no_records_and_temp_files_are_ignored(spark, tmp_path):
    archives.write_archives(pages(spark, []), str(tmp_path))
    (tmp_path / ".part-000000.warc.gz.lost.draft").write_bytes(
        make_gzip_member(b"lost attempt")
    )
    assert archives.read_archives(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("range_bytes", [1, 2, 3, 97, 10**6])
def test_magic_bytes_and_nested_archives_are_not_parsed_as_records(range_bytes):
    payloads = [
        b"first",
        make_gzip_member(b"inner") * 3,
        b"\x1f\x8b\x08" * 20,
        b"",
        gzip.compress(b"other"),
    ]
    archive = b"".join(make_gzip_member(payload, level=0) for payload in payloads)
    assert read_payloads(archive, range_bytes) == payloads


def test_large_nested_archive_is_not_parsed_as_records():
    payloads = [make_gzip_member(b"inner") * 1000, b"last"]
    assert (
        read_payloads(
            b"".join(make_gzip_member(payload, level=0) for payload in payloads), 90_001
        )
        == payloads
    )


@pytest.mark.parametrize("range_bytes", [50, 300, 10**6])
def test_corrupt_archive_raises_error(range_bytes):
    member = make_gzip_member(b"sound")
    for archive in (
        member * 3 + member[:40] + member * 3,
        member * 3 + member[:-1],
        b"junk" + member,
    ):
        with pytest.raises(records.CorruptArchiveError):
            read_payloads(archive, range_bytes)


def test_parses_records_from_third_party_writers():
    header = b"WARC/1.0\r\nwarc-type: warcinfo\r\nWARC-Target-URI:\r\n <dns:x>\r\nContent-Length: 2"
    record = records.from_bytes(header + b"\r\n\r\nhi\r\n\r\n")
    assert record == ("warcinfo", None, None, "dns:x", None, None, 2, b"hi")


def test_round_trip_query_matches_reference_sql(spark, sample_dir):
    expected = (
        connect_duckdb(sample_dir)
        .sql(statements.WEB_ARCHIVE_ROUND_TRIP)
        .to_arrow_table()
    )
    assert_same_rows(
        queries.web_archive_round_trip(spark, sample_dir).toArrow(), expected
    )
