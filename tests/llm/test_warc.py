"""Tests for reading and writing WARC archives. All pages and corrupt archives are synthetic."""

import gzip
import zlib
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents
from tests.support import to_sorted_tuples
from touchline.llm.warc import read_archives, resolve_revisits, write_archives

SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2026, 1, 2, 3, 4, 5, tzinfo=UTC)


def members(archive: bytes) -> list[bytes]:
    gzip_members = []
    while archive:
        decompressor = zlib.decompressobj(wbits=31)
        gzip_members.append(decompressor.decompress(archive))
        assert decompressor.eof
        archive = decompressor.unused_data
    return gzip_members


def test_payloads_round_trip_and_large_duplicates_are_stored_once(spark, tmp_path):
    at_limit = "é" * 500
    below_limit = "x" * 999
    nested_record = "﻿\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\x00\n\r"
    expected = {
        (1, "http://a.example/", at_limit): ("revisit", 9),
        (9, None, at_limit): ("response", None),
        (None, "http://b.example/", at_limit): ("revisit", 9),
        (2, "http://a.example/", below_limit): ("response", None),
        (3, "http://a.example/", below_limit): ("response", None),
        (4, "http://c.example/a b\r\nWARC-Type: forged", nested_record): (
            "response",
            None,
        ),
        (5, "", None): ("response", None),
        (6, "http://d.example/", "y" * 2**24): ("response", None),
    }
    rows = [*expected, *list(expected)[:2]]
    pages_df = documents(spark, rows, SCHEMA).withColumn("digest", F.lit("mine"))
    write_archives(pages_df, f"{tmp_path}/out", CAPTURED_AT)

    records_df = resolve_revisits(read_archives(spark, f"{tmp_path}/out"), ["payload"])
    expected_counts = Counter(
        (row[0], (row[2] or "").encode(), *expected[row]) for row in rows
    )
    assert (
        Counter(
            to_sorted_tuples(
                records_df, "page_id", "payload", "record_type", "refers_to"
            )
        )
        == expected_counts
    )

    raw_records = [
        record
        for file in tmp_path.glob("out/part-*.warc.gz")
        for record in members(file.read_bytes())
        if record
    ]
    assert all(
        record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
        for record in raw_records
    )
    assert all(b"WARC-Date: 2026-01-02T03:04:05Z" in record for record in raw_records)
    assert not any(b"\nWARC-Type: forged" in record for record in raw_records)
    revisits = [record for record in raw_records if b"WARC-Type: revisit" in record]
    assert len(revisits) == 3 and not any(
        at_limit.encode() in record for record in revisits
    )


def test_empty_input_writes_no_records(spark, tmp_path):
    write_archives(documents(spark, [], SCHEMA), f"{tmp_path}/out", CAPTURED_AT)
    assert read_archives(spark, f"{tmp_path}/out").isEmpty()


def test_truncated_record_raises(spark, tmp_path):
    record = b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 500\r\n\r\nHTTP/1.1 200 OK\r\n\r\nhalf"
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(record))
    with pytest.raises(Exception, match="cut.warc.gz is damaged"):
        read_archives(spark, str(tmp_path)).collect()
