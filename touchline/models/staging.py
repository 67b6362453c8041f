"""Staging: cast the raw strings and deduplicate to one keyed row per match."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from touchline.functions.casts import (
    clean_text,
    strict_int,
    tolerant_double,
    tolerant_int,
)
from touchline.functions.columns import parquet_table_ref
from touchline.functions.keys import surrogate_key
from touchline.operators.dedupe import desc_sort_exprs, deduplicate_by_precedence
from touchline.operators.joins import union_by_name
from touchline.operators.sieve import split_duplicate_candidates
from touchline.schemas import (
    LOAD_METADATA_COLUMNS,
    MATCH_KEY_COLUMNS,
    ODDS_COLUMNS,
    STATISTIC_COLUMNS,
)
from touchline.scratch import materialize
from touchline.storage import in_small_tasks, is_large

# SQL expression for each staged column. Every table depends on the score, so malformed full-time
# goals fail the job, whereas malformed statistics or odds become null.
STAGED_COLUMNS = {
    "season": "season",
    "div_code": "div_code",
    "match_date": "match_date",
    "kickoff_time": "nullif(time_raw, '')",
    "home_team": "trim(home_team)",
    "away_team": "trim(away_team)",
    "home_goals": strict_int("ft_home_goals"),
    "away_goals": strict_int("ft_away_goals"),
    "full_time_result": "ft_result",
    **{column: tolerant_int(column) for column in STATISTIC_COLUMNS},
    **{column: tolerant_double(column) for column in ODDS_COLUMNS},
    "referee": clean_text("referee"),
}

MATCH_KEY = surrogate_key(*MATCH_KEY_COLUMNS)

# Values for `through`. Ties between versions are broken column by column from left to right, so a job
# that needs only the leading columns gets the same values without reading or shuffling the rest.
LAST_SLICE_COLUMN = "div_code"
LAST_RESULT_COLUMN = "full_time_result"
LAST_STAGED_COLUMN = list(STAGED_COLUMNS)[-1]


def parse_match_versions(
    raw: DataFrame, through: str = LAST_STAGED_COLUMN
) -> DataFrame:
    """Drop undated rows and cast columns up to and including `through`. Does not deduplicate matches."""
    return raw.filter("match_date IS NOT NULL").selectExpr(
        *_typed_column_exprs(through)
    )


def get_precedence_columns(columns: Sequence[str]) -> list[str]:
    """Return the columns that rank a match's versions: latest load, then greatest source and values."""
    return [
        *LOAD_METADATA_COLUMNS,
        *(
            name
            for name in STAGED_COLUMNS
            if name in columns and name not in MATCH_KEY_COLUMNS
        ),
    ]


def get_latest_versions(versions: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the latest version of each match within each `per` group."""
    return deduplicate_by_precedence(
        versions, [*MATCH_KEY_COLUMNS, *per], get_precedence_columns(versions.columns)
    )


def with_match_key(versions: DataFrame) -> DataFrame:
    return versions.selectExpr(f"{MATCH_KEY} AS match_key", "*")


def stage_matches(raw: DataFrame, through: str = LAST_STAGED_COLUMN) -> DataFrame:
    """Return one typed, keyed row per date, home team and away team, regardless of season or division."""
    return with_match_key(get_latest_versions(parse_match_versions(raw, through)))


def stage_matches_for_write(
    raw: DataFrame, through: str = LAST_STAGED_COLUMN
) -> DataFrame:
    """Like `stage_matches`, but for jobs that write the result. Large tables shuffle only duplicate candidates.

    The candidates are found and deduplicated eagerly, so reading the result requires no shuffle.
    """
    if not is_large(raw):
        return stage_matches(raw, through)
    with in_small_tasks(raw.sparkSession):
        candidates, unique_matches = split_duplicate_candidates(
            parse_match_versions(raw, through), MATCH_KEY_COLUMNS
        )
        deduplicated = materialize(get_latest_versions(candidates))
    return with_match_key(union_by_name(unique_matches, deduplicated))


def staging_view_sql(raw_path: str, predicate: str = "true") -> str:
    """Return SQL equivalent to `stage_matches` on the Parquet table at `raw_path`, filtered by `predicate`.

    Unlike a DataFrame, a view defined by this SQL refreshes its file listing on every query, so it
    picks up later loads from any process.
    """
    order_by = ", ".join(desc_sort_exprs(get_precedence_columns(list(STAGED_COLUMNS))))
    return f"""
        FROM {parquet_table_ref(raw_path)}
        |> WHERE match_date IS NOT NULL
        |> SELECT {", ".join(_typed_column_exprs(LAST_STAGED_COLUMN))}
        |> SELECT *, row_number() OVER (PARTITION BY {", ".join(MATCH_KEY_COLUMNS)} ORDER BY {order_by}) AS place
        |> WHERE place = 1
        |> SELECT {MATCH_KEY} AS match_key, {", ".join([*STAGED_COLUMNS, *LOAD_METADATA_COLUMNS])}
        |> WHERE {predicate}
    """


def _typed_column_exprs(through: str) -> list[str]:
    last_index = list(STAGED_COLUMNS).index(through)
    typed_exprs = (
        f"{expr} AS {name}"
        for index, (name, expr) in enumerate(STAGED_COLUMNS.items())
        if index <= last_index or name in MATCH_KEY_COLUMNS
    )
    return [*typed_exprs, *LOAD_METADATA_COLUMNS]
