"""Read and write WARC 1.1 web archives with payload deduplication.

Only headers are shuffled by payload digest. Pages with a duplicate payload are joined to the
original response and written as revisit records, which have their own headers and no body.
"""

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator, Mapping, Sequence
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from string import punctuation
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.filesystem import FileSystem
from touchline.functions.columns import aliased_columns
from touchline.llm.batches import map_rows
from touchline.llm.words import text_or_empty
from touchline.operators.joins import null_safe_join, union_by_name
from touchline.scratch import ScratchSpace

# Constants defined by the WARC standard.
WARC_VERSION = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BLANK_LINE = b"\r\n\r\n"
ARCHIVE_SUFFIX = ".warc.gz"

UNKNOWN_URL = "about:blank"
COMPRESSION_LEVEL = 3

RECORD_SCHEMA = (
    "archive string, record_id string, record_type string, page_id long, url string, "
    "stated_digest string, refers_to_record string, payload binary"
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
) -> None:
    """Write one WARC record per row of `pages` (page_id, url, html) to the new directory `output_dir`.

    Among pages with identical payloads of at least `min_revisit_bytes`, the highest page_id is
    written as the response and the rest as revisits. Ties go to the greater URL, null ids sort
    lowest, and exact duplicate rows produce identical records. Null html becomes an empty payload,
    a null URL becomes `about:blank`, and invalid URL characters are percent-encoded. Other columns
    are ignored.

    Each record is a separate gzip member. Files are published by Spark's output committer, so task
    retries leave no partial output.
    """
    payload = text_or_empty("html").cast("binary")
    payload_cols = (F.sha1(payload).alias("digest"), payload.alias("payload"))
    captures = pages.select(F.col("page_id").cast("long"), "url", *payload_cols)
    warc_date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def serialize_partition(rows):
        for index, row in enumerate(rows):
            if not index:
                yield (
                    _compress_record_as_line(
                        _build_warcinfo_record(
                            _make_record_id("warcinfo", *row[:3]), warc_date
                        )
                    ),
                )
            yield (_compress_record_as_line(_build_page_record(*row, warc_date)),)

    with ScratchSpace(pages.sparkSession, "warc") as scratch:
        headers = scratch.keep(
            captures.filter(F.length("payload") >= min_revisit_bytes).drop("payload")
        )
        originals = headers.groupBy("digest").agg(
            *aliased_columns(original="max(struct(page_id, url))", n="count(*)")
        )
        revisits = null_safe_join(
            headers, originals.filter("n > 1").drop("n"), ["digest"], "inner"
        )
        revisits = scratch.keep(
            revisits.filter("struct(page_id, url) != original").distinct()
        )
        records = map_rows(
            null_safe_join(captures, revisits, headers.columns),
            serialize_partition,
            "value binary",
        )
        records.select(F.col("value").cast("string")).write.text(
            output_dir, compression="none", lineSep="\0"
        )

    fs = FileSystem(pages.sparkSession, output_dir)
    for name in fs.children(output_dir):
        if name.endswith(".txt"):
            fs.rename(
                f"{output_dir}/{name}",
                f"{output_dir}/{name.removesuffix('.txt')}{ARCHIVE_SUFFIX}",
            )


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the response and revisit records of all `.warc.gz` files in `input_dir` as `RECORD_SCHEMA`.

    Each file is streamed by a single task, one record at a time. Revisits have an empty payload.
    Raises an error if a record is truncated or does not match its SHA-1 block digest.
    """

    def parse_partition(rows):
        for archive, lines in groupby(rows, key=itemgetter(0)):
            stream = io.BufferedReader(_LineStream(map(itemgetter(1), lines)))
            for headers, block in _parse_records(stream, archive):
                if headers.get("warc-type") in ("response", "revisit"):
                    yield archive, *_extract_record_metadata(headers), block.partition(
                        BLANK_LINE
                    )[2]

    lines = spark.read.text(
        input_dir, lineSep="\n", pathGlobFilter=f"*{ARCHIVE_SUFFIX}"
    )
    return map_rows(
        lines.select("_metadata.file_name", F.col("value").cast("binary")),
        parse_partition,
        RECORD_SCHEMA,
    )


def resolve_revisits(records: DataFrame, inherited_cols: Sequence[str]) -> DataFrame:
    """Copy `inherited_cols` and page_id (as `refers_to`) from each response to its revisits.

    The values are null if the response is missing from `records`, which is scanned three times.
    Only revisits are joined, since all other records have a null join key and would cause skew.
    """
    responses = records.filter(
        "record_type = 'response' AND record_id IS NOT NULL"
    ).select(
        F.col("record_id").alias("refers_to_record"),
        F.struct("page_id", *inherited_cols).alias("_response"),
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    joined = null_safe_join(
        records.filter(is_revisit),
        responses.dropDuplicates(["refers_to_record"]),
        ["refers_to_record"],
    )
    inherited_values = {name: F.col("_response")[name] for name in inherited_cols}
    revisits = joined.withColumns(
        {**inherited_values, "refers_to": F.col("_response.page_id")}
    ).drop("_response")
    return union_by_name(revisits, records.filter(~is_revisit).drop("refers_to"))


def _build_page_record(
    page_id: int | None,
    url: str | None,
    digest: str,
    payload: bytes,
    original: dict | None,
    warc_date: str,
) -> bytes:
    http_headers = _serialize_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page_id, url, digest, warc_date),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _encode_target_uri(url),
        "WARC-Payload-Digest": _format_digest(bytes.fromhex(digest)),
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return _serialize_record(headers, http_headers + payload)
    revisit_headers = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(
            original["page_id"], original["url"], digest, warc_date
        ),
        "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
        "WARC-Refers-To-Date": warc_date,
    }
    return _serialize_record(headers | revisit_headers, http_headers)


def _build_warcinfo_record(record_id: str, warc_date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": record_id,
        "WARC-Date": warc_date,
    }
    fields = b"software: touchline\r\nformat: WARC File Format 1.1\r\n"
    return _serialize_record(
        headers | {"Content-Type": "application/warc-fields"}, fields
    )


def _serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    integrity_headers = {
        "WARC-Block-Digest": _format_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    return (
        _serialize_headers(WARC_VERSION, {**headers, **integrity_headers})
        + block
        + BLANK_LINE
    )


def _serialize_headers(first_line: str, headers: Mapping[str, object]) -> bytes:
    fields = (
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    return "\r\n".join([first_line, *fields]).encode() + BLANK_LINE


def _compress_record_as_line(record: bytes) -> bytes:
    """Gzip the record and drop the last byte, which the text writer restores as its line separator.

    That byte is the most significant byte of the record's size, so it is zero below 16 MiB. Larger
    records are followed by an empty gzip member, which readers skip.
    """
    member = gzip.compress(record, COMPRESSION_LEVEL, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _make_record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _encode_target_uri(url: str | None) -> str:
    return quote(url or UNKNOWN_URL, safe=punctuation)


def _format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


class _LineStream(io.RawIOBase):
    """A byte stream that reassembles a file from its lines."""

    def __init__(self, lines: Iterator[bytes]):
        self._lines, self._unread = lines, bytearray()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while (
            len(self._unread) < len(buffer)
            and (line := next(self._lines, None)) is not None
        ):
            self._unread += line + b"\n"
        size = min(len(buffer), len(self._unread))
        buffer[:size] = self._unread[:size]
        del self._unread[:size]
        return size


def _parse_records(
    stream: io.BufferedReader, archive: str
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers, keyed by lowercase name, and its content block."""
    for first_line in filter(bytes.strip, stream):
        fields = (
            line.decode(errors="replace").partition(":")
            for line in iter(lambda: stream.readline().strip(), b"")
        )
        headers = {name.lower(): value.strip() for name, _, value in fields}
        if not (
            first_line.startswith(b"WARC/")
            and headers.get("content-length", "").isdecimal()
        ):
            raise ValueError(f"{archive} holds something that is not a WARC record")
        block = stream.read(int(headers["content-length"]))
        expected = headers.get("warc-block-digest", "")
        actual = _format_digest(hashlib.sha1(block).digest())
        can_verify_digest = expected.startswith("sha1:") and len(expected) == len(
            actual
        )
        if len(block) < int(headers["content-length"]) or (
            can_verify_digest and expected != actual
        ):
            raise ValueError(
                f"record {headers.get('warc-record-id')} of {archive} is damaged"
            )
        yield headers, block


def _extract_record_metadata(headers: Mapping[str, str]) -> tuple:
    page_id = int(headers["page-id"]) if "page-id" in headers else None
    other_fields = (
        headers.get(name)
        for name in ("warc-target-uri", "warc-payload-digest", "warc-refers-to")
    )
    return headers.get("warc-record-id"), headers["warc-type"], page_id, *other_fields
