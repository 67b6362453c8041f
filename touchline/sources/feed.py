"""Read and parse the results feed: one CSV file per slice, each with its own header.

Each download is a row with the file contents in `body`. Normal-sized files are parsed in the task
that reads them, without a shuffle or a list of files or headers. Large files are first split into
blocks of lines and repartitioned across the cluster.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.filesystem import FileSystem
from touchline.functions.columns import (
    with_columns_evaluated_once,
    literal,
    aliased_columns,
)
from touchline.functions.csv_text import (
    csv_fields,
    csv_lines,
    has_more_fields,
    null_if_missing,
)
from touchline.functions.dates import parse_match_date, timestamp_literal
from touchline.schemas import DOWNLOAD_SCHEMA, FEED_COLUMNS, SLICE_COLUMNS
from touchline.session import get_int_conf, create_small_df

# A shorter response cannot contain both a header and a match row.
MIN_BODY_CHARACTERS = 100
IS_AVAILABLE = (
    f"coalesce(http_status = 200 AND length(body) >= {MIN_BODY_CHARACTERS}, false)"
)

LARGE_FILE_BYTES = 4_000_000
LINES_PER_BLOCK = 5_000

HAS_TEAMS = "(home_team IS NOT NULL AND away_team IS NOT NULL)"
# A line with too many fields indicates shifted columns, so the whole file is excluded.
IS_MATCH_LINE = f"(NOT is_malformed AND {HAS_TEAMS})"

# Sort key that orders a slice's downloads from oldest to newest.
DOWNLOAD_ORDER = ("fetched_at", "file_id")


def read_season_folder(
    spark: SparkSession, folder: str, season: str, request_id: int, fetched_at: datetime
) -> DataFrame:
    """Read the `<folder>/<season>/<division>.csv` files as the downloads of a single request."""
    path = f"{folder.rstrip('/')}/{season}"
    if not FileSystem(spark, path).exists(path):
        return create_small_df(spark, [], DOWNLOAD_SCHEMA)
    return spark.read.load(path, "binaryFile", pathGlobFilter="*.csv").select(
        *aliased_columns(
            file_id="xxhash64(path)",
            request_id=f"{request_id}L",
            season=literal(season),
            div_code=r"regexp_extract(path, r'([^/]*)\.csv\z', 1)",
            fetched_at=timestamp_literal(fetched_at),
            source_url="path",
            http_status="200",
            body="make_valid_utf8(CAST(content AS STRING))",
        )
    )


def parse_feed_headers(downloads: DataFrame) -> DataFrame:
    """Replace each download's `body` with `is_available`, `lines`, `header_no` and `header`.

    The header is the first non-empty line, at line `header_no`. Unavailable downloads have no lines.
    """
    files_df = with_columns_evaluated_once(
        downloads,
        is_available=IS_AVAILABLE,
        lines=f"if({IS_AVAILABLE}, {csv_lines('body')}, array())",
    ).drop("body")
    files_df = with_columns_evaluated_once(
        files_df, header_no="array_position(transform(lines, text -> text != ''), true)"
    )
    header_line_expr = "get(lines, CAST(header_no - 1 AS INT))"
    return with_columns_evaluated_once(
        files_df, header=f"coalesce({csv_fields(header_line_expr)}, array())"
    )


def parse_feed_lines(
    downloads: DataFrame, column_mapping: Mapping[str, str] = FEED_COLUMNS
) -> DataFrame:
    """Return one row per data line, with `match_date` and the feed columns mapped by the file's header.

    Duplicate headers use the first occurrence, unknown ones are ignored and missing ones yield nulls.
    `is_overlong` flags a line with more fields than the header; `is_malformed` flags every line of
    that file. A download with no data lines yields one row with a null `line`.
    """
    threshold_bytes = get_int_conf(
        downloads.sparkSession, "longFileBytes", LARGE_FILE_BYTES
    )
    is_large = f"coalesce(octet_length(body) > {threshold_bytes}, false)"
    small_files_df, large_files_df = (
        _extract_data_lines(downloads.filter(predicate), column_mapping)
        for predicate in (f"NOT {is_large}", is_large)
    )
    blocks_expr = f"transform(sequence(1, greatest(size(data), 1), {LINES_PER_BLOCK}), at -> slice(data, at, {LINES_PER_BLOCK}))"
    repartitioned_df = large_files_df.selectExpr(
        "* EXCEPT (data)", f"explode({blocks_expr}) AS data"
    ).repartition(F.expr("get(data, 0)"))
    lines_df = small_files_df.unionByName(repartitioned_df).selectExpr(
        "* EXCEPT (data)", "inline_outer(data)"
    )
    column_exprs = {
        column: null_if_missing(f"get(fields, places[{index}])")
        for index, column in enumerate(column_mapping.values())
    }
    parsed_df = with_columns_evaluated_once(lines_df, fields=csv_fields("line")).select(
        "*", *aliased_columns(is_overlong="array_size(fields) > width", **column_exprs)
    )
    return with_columns_evaluated_once(
        parsed_df.drop("fields", "places", "width"),
        match_date=parse_match_date("date_raw"),
    )


def scan_feed(
    downloads: DataFrame, column_mapping: Mapping[str, str] = FEED_COLUMNS
) -> DataFrame:
    """Parse available downloads into raw match rows, with leading `file_id` and `line_no` columns.

    Lines missing either team are dropped. Season and division come from the request, never the
    file contents. The download's timestamp and URL become the load metadata.
    """
    return (
        parse_feed_lines(downloads.filter(IS_AVAILABLE), column_mapping)
        .filter(IS_MATCH_LINE)
        .select(
            "file_id",
            "line_no",
            *column_mapping.values(),
            "match_date",
            *SLICE_COLUMNS,
            *aliased_columns(_loaded_at="fetched_at", _source_file="source_url"),
        )
    )


def raw_rows(downloads: DataFrame) -> DataFrame:
    """Return the matches from available downloads, with exactly the raw table's columns."""
    return scan_feed(downloads).drop("file_id", "line_no")


def _extract_data_lines(
    downloads: DataFrame, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Return each download with its numbered `data` lines, header width, column positions and malformed flag."""
    position_exprs = (
        f"CAST(array_position(header, {literal(name)}) - 1 AS INT)"
        for name in column_mapping
    )
    files_df = with_columns_evaluated_once(
        parse_feed_headers(downloads),
        width="array_size(header)",
        places=f"array({', '.join(position_exprs)})",
    )
    has_extra_fields = f"text != '' AND {has_more_fields('text', 'width')}"
    files_df = with_columns_evaluated_once(
        files_df, is_malformed=f"exists(lines, text -> {has_extra_fields})"
    )

    numbered_lines_expr = "transform(lines, (text, index) -> named_struct('line_no', index + 1, 'line', text))"
    data_lines_expr = f"filter({numbered_lines_expr}, entry -> entry.line_no > header_no AND entry.line != '')"
    return files_df.selectExpr(
        "* EXCEPT (lines, header, header_no)", f"{data_lines_expr} AS data"
    )
