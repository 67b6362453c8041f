"""Validate downloads before loading. A successful HTTP status does not guarantee valid data."""

from pyspark.sql import DataFrame

from touchline.functions.columns import literal, aliased_columns, is_in
from touchline.functions.dates import MICROS_PER_DAY, has_long_year
from touchline.functions.seasons import JULY_TO_JUNE, SeasonWindow, is_valid_season
from touchline.operators.joins import union_by_name
from touchline.operators.timelines import Timeline
from touchline.schemas import FEED_COLUMNS, SLICE_COLUMNS
from touchline.sources import feed

# Headers a file must have to yield usable results.
REQUIRED_HEADERS = ("Date", "HomeTeam", "AwayTeam", "FTHG", "FTAG", "FTR")

DIVISION_DOWNLOAD_TIMELINE = Timeline(
    "div_code", feed.DOWNLOAD_ORDER, day=f"unix_micros(fetched_at) / {MICROS_PER_DAY}"
)

# Date validation verdict for a file or load, based on the counts from `_date_count_exprs`.
_DATE_VERDICT_EXPR = """CASE WHEN dated_rows = 0 THEN 'no_dates'
                        WHEN outside_rows > 0 THEN 'out_of_season' ELSE 'accepted' END"""


def validate_downloads(
    downloads: DataFrame, window: SeasonWindow = JULY_TO_JUNE
) -> DataFrame:
    """Return one row per download, with its row counts and the first matching `verdict`.

    The verdicts are `bad_season`, `missing`, `malformed`, `no_dates`, `out_of_season` and
    `accepted`. A single out-of-season date rejects the whole file; rows with null dates do not.
    """
    verdict_expr = f"""CASE WHEN NOT {is_valid_season("season")} THEN 'bad_season'
                       WHEN NOT is_available THEN 'missing'
                       WHEN is_malformed THEN 'malformed' ELSE {_DATE_VERDICT_EXPR} END"""
    return (
        feed.parse_feed_lines(downloads)
        .groupBy(
            "file_id",
            "request_id",
            *SLICE_COLUMNS,
            "fetched_at",
            "is_available",
            "is_malformed",
        )
        .agg(*aliased_columns(**_date_count_exprs(feed.IS_MATCH_LINE, window)))
        .select("*", *aliased_columns(verdict=verdict_expr))
        .drop("is_available", "is_malformed")
    )


def validate_loads(
    parsed_df: DataFrame, window: SeasonWindow = JULY_TO_JUNE
) -> DataFrame:
    """Validate the dates of already parsed rows, returning one verdict per slice and load time."""
    verdict_expr = (
        f"if({is_valid_season('season')}, {_DATE_VERDICT_EXPR}, 'bad_season')"
    )
    counts_df = parsed_df.groupBy(*SLICE_COLUMNS, "_loaded_at").agg(
        *aliased_columns(**_date_count_exprs("true", window))
    )
    return counts_df.select("*", *aliased_columns(verdict=verdict_expr))


def _date_count_exprs(is_match: str, window: SeasonWindow) -> dict[str, str]:
    is_dated_match = f"{is_match} AND match_date IS NOT NULL"
    out_of_season_count_expr = (
        f"count_if({is_dated_match} AND NOT {window.contains('season', 'match_date')})"
    )
    return {
        "row_count": f"count_if({is_match})",
        "dated_rows": f"count_if({is_dated_match})",
        "outside_rows": f"if({is_valid_season('season')}, {out_of_season_count_expr}, NULL)",
    }


def audit_dates(parsed_df: DataFrame) -> DataFrame:
    """Profile each file's dates, counting four-digit years, two-digit years and unparseable values."""
    has_four_digit_year = has_long_year("date_raw")
    return parsed_df.groupBy("file_id").agg(
        *aliased_columns(
            long_year_rows=f"count_if(match_date IS NOT NULL AND {has_four_digit_year})",
            short_year_rows=f"count_if(match_date IS NOT NULL AND NOT {has_four_digit_year})",
            unparsed_rows="count_if(match_date IS NULL)",
            first_date="min(match_date)",
            last_date="max(match_date)",
            match_days="count(DISTINCT match_date)",
        )
    )


def audit_seasons(
    raw_df: DataFrame, *other_dfs: DataFrame, window: SeasonWindow = JULY_TO_JUNE
) -> DataFrame:
    """Return the validity, date range and raw row count of each season code in `raw_df` or `other_dfs`."""
    seasons_df = union_by_name(
        raw_df.selectExpr("season", "1 AS stored"),
        *(df.select("season") for df in other_dfs),
    )
    is_valid = is_valid_season("season")
    return (
        seasons_df.filter("season IS NOT NULL")
        .groupBy("season")
        .agg(
            *aliased_columns(
                is_valid=is_valid,
                first_day=f"if({is_valid}, {window.first_day('season')}, NULL)",
                last_day=f"if({is_valid}, {window.last_day('season')}, NULL)",
                stored_rows="count(stored)",
            )
        )
    )


def rejected_lines(downloads: DataFrame) -> DataFrame:
    """Return lines that invalidate their file or would be dropped before staging, each with a reason."""
    reason_expr = f"""CASE WHEN is_overlong THEN 'too_many_fields'
                      WHEN NOT {feed.HAS_TEAMS} THEN 'no_team'
                      WHEN match_date IS NULL THEN 'bad_date' END"""
    return (
        feed.parse_feed_lines(downloads.filter(feed.IS_AVAILABLE))
        .select(
            "file_id",
            "line_no",
            *SLICE_COLUMNS,
            *aliased_columns(reason=reason_expr),
            "line",
        )
        .filter("line IS NOT NULL AND reason IS NOT NULL")
    )


def detect_schema_drift(downloads: DataFrame) -> DataFrame:
    """Return one row for each `absent`, `repeated` or `unknown` header in each file.

    `is_new` is false if the division's previous file had the same finding, so that an alert fires
    once per change and not once per day.
    """
    expected_headers = f"array({', '.join(map(literal, FEED_COLUMNS))})"
    drift_exprs = {
        "absent": f"array_except({expected_headers}, header)",
        "repeated": f"filter({expected_headers}, name -> size(header) - size(array_remove(header, name)) > 1)",
        "unknown": f"array_except(array_remove(header, ''), {expected_headers})",
    }
    findings_sql = ", ".join(
        f"transform({headers_expr}, name -> named_struct('header', name, 'finding', '{finding}'))"
        for finding, headers_expr in drift_exprs.items()
    )
    files_df = feed.parse_feed_headers(downloads.filter(feed.IS_AVAILABLE)).select(
        *SLICE_COLUMNS,
        *feed.DOWNLOAD_ORDER,
        *aliased_columns(findings=f"concat({findings_sql})"),
    )
    files_df = DIVISION_DOWNLOAD_TIMELINE.sized_by(downloads).trailing(
        files_df, 1, previous="last(findings)"
    )
    return files_df.selectExpr(
        "file_id", *SLICE_COLUMNS, "previous", "explode(findings) AS found"
    ).select(
        "file_id",
        *SLICE_COLUMNS,
        "found.*",
        *aliased_columns(
            is_required=is_in("found.header", REQUIRED_HEADERS),
            is_new="NOT coalesce(array_contains(previous, found), false)",
        ),
    )
