"""The warehouse's 40 data quality checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from touchline import settings
from touchline.functions.columns import literal, is_in
from touchline.functions.seasons import JULY_TO_JUNE, SeasonWindow
from touchline.quality import rules
from touchline.quality.checks import (
    WHOLE_TABLE,
    Check,
    CountInput,
    TableResolver,
    FailureCounter,
)
from touchline.quality.reconciliation import reconcile_standings
from touchline.schemas import (
    GOAL_COLUMNS,
    MATCH_KEY_COLUMNS,
    RESULT_CODES,
    SLICE_COLUMNS,
)

REQUIRED_STAGING_COLUMNS = (
    "season",
    *MATCH_KEY_COLUMNS,
    *GOAL_COLUMNS,
    "full_time_result",
)

FACT_RANGES = {"home_goals": settings.GOALS_RANGE, "odds_home": settings.ODDS_RANGE}

# Maps each foreign key of the match fact table to its (dimension table, primary key).
FACT_FOREIGN_KEYS = {
    "season": ("dim_season", "season_key"),
    "home_team_key": ("dim_team", "team_key"),
    "away_team_key": ("dim_team", "team_key"),
}


def is_out_of_season(window: SeasonWindow = JULY_TO_JUNE) -> str:
    """Return a SQL predicate for out-of-season dates, which suggest a file loaded under the wrong season."""
    return f"NOT {window.contains('season', 'match_date')}"


def check_season_sizes(
    fact_df: DataFrame,
    current_season: str = settings.CURRENT_SEASON,
    min_matches: int = settings.MIN_SEASON_MATCHES,
) -> DataFrame:
    """Return each season's match count and whether it meets the minimum for a completed season."""
    return rules.check_group_sizes(
        fact_df, "season", min_matches, exempt=current_season
    )


def find_unbalanced_leagues(standings: DataFrame) -> DataFrame:
    """Return league seasons where total wins differ from losses, or goals for from goals against."""
    return rules.find_unbalanced_groups(
        standings, SLICE_COLUMNS, {"won": "lost", "goals_for": "goals_against"}
    )


def build_staging_suite(window: SeasonWindow = JULY_TO_JUNE) -> list[Check]:
    """Build the 15 checks for the raw and staging tables."""
    staging_model = "stg_matches"

    def find_unknown_divisions(resolve_table: TableResolver) -> DataFrame:
        valid_codes_df = resolve_table("divisions").select("div_code")
        return rules.find_unexpected_values(
            resolve_table(staging_model), "div_code", valid_codes_df
        )

    unknown_division_counter = FailureCounter(
        [
            CountInput(staging_model, "div_code"),
            CountInput("divisions", "div_code", weight=0),
        ],
        "NOT is_known",
    )
    return [
        *_not_null_checks("raw_matches", "home_team", "away_team"),
        *_primary_key_checks(staging_model, "match_key"),
        *_not_null_checks(staging_model, *REQUIRED_STAGING_COLUMNS),
        Check(
            staging_model,
            "div_code",
            "accepted_values",
            find_unknown_divisions,
            unknown_division_counter,
            needs="divisions",
        ),
        _accepted_values_check(staging_model, "full_time_result", RESULT_CODES),
        Check(
            staging_model,
            "home_team",
            "not_same_team",
            rules.are_equal("home_team", "away_team"),
        ),
        Check(staging_model, "match_date", "in_season", is_out_of_season(window)),
    ]


def build_mart_suite(
    current_season: str = settings.CURRENT_SEASON,
    min_season_matches: int = settings.MIN_SEASON_MATCHES,
) -> list[Check]:
    """Build the 25 checks for the marts."""

    def find_incomplete_seasons(resolve_table: TableResolver) -> DataFrame:
        season_sizes_df = check_season_sizes(
            resolve_table("fct_match"), current_season, min_season_matches
        )
        return season_sizes_df.filter("status = 'fail'")

    def find_imbalances(resolve_table: TableResolver) -> DataFrame:
        return find_unbalanced_leagues(resolve_table("league_table"))

    def find_standings_mismatches(resolve_table: TableResolver) -> DataFrame:
        mismatches_df = reconcile_standings(
            *map(resolve_table, ("league_table", "dim_team", "official_standings"))
        )
        return mismatches_df.selectExpr(*SLICE_COLUMNS, "team_name AS value").distinct()

    is_incomplete = (
        f"value != {literal(current_season)} AND row_count < {min_season_matches}"
    )
    return [
        *_primary_key_checks("dim_season", "season_key"),
        *_primary_key_checks("dim_team", "team_key"),
        *_primary_key_checks("dim_team", "team_name"),
        *_primary_key_checks("fct_match", "match_key"),
        *_not_null_checks("fct_match", "home_team_key", "away_team_key"),
        *(
            _relationship_check("fct_match", column, *parent)
            for column, parent in FACT_FOREIGN_KEYS.items()
        ),
        *(
            Check("fct_match", column, "range", rules.is_out_of_range(column, bounds))
            for column, bounds in FACT_RANGES.items()
        ),
        Check(
            "fct_match",
            WHOLE_TABLE,
            "season_rows",
            find_incomplete_seasons,
            FailureCounter([CountInput("fct_match", "season")], is_incomplete),
        ),
        _row_count_check("fct_match", "equals_staging", "stg_matches", factor=1),
        *_primary_key_checks("fct_team_match", "team_match_key"),
        _accepted_values_check("fct_team_match", "result", ("W", "D", "L")),
        _row_count_check("fct_team_match", "is_double", "fct_match", factor=2),
        *_primary_key_checks("fct_team_form", "team_match_key"),
        Check("league_table", WHOLE_TABLE, "balance", find_imbalances),
        Check(
            "league_table",
            WHOLE_TABLE,
            "official",
            find_standings_mismatches,
            needs="official_standings",
        ),
    ]


def _not_null_checks(model: str, *columns: str) -> list[Check]:
    return [
        Check(model, column, "not_null", rules.is_null(column)) for column in columns
    ]


def _primary_key_checks(model: str, column: str) -> list[Check]:
    def find_duplicates(resolve_table: TableResolver) -> DataFrame:
        return rules.find_duplicate_values(resolve_table(model), column)

    failure_counter = FailureCounter([CountInput(model, column)], "row_count > 1")
    return [
        Check(model, column, "unique", find_duplicates, failure_counter),
        *_not_null_checks(model, column),
    ]


def _accepted_values_check(model: str, column: str, values: Sequence[str]) -> Check:
    def find_unexpected(resolve_table: TableResolver) -> DataFrame:
        return rules.find_unexpected_values(resolve_table(model), column, values)

    failure_counter = FailureCounter(
        [CountInput(model, column)], f"NOT {is_in('value', values)}"
    )
    return Check(model, column, "accepted_values", find_unexpected, failure_counter)


def _relationship_check(
    model: str, column: str, parent_model: str, parent_key: str
) -> Check:
    def find_orphans(resolve_table: TableResolver) -> DataFrame:
        return rules.find_orphaned_rows(
            resolve_table(model), column, resolve_table(parent_model), parent_key
        )

    failure_counter = FailureCounter(
        [CountInput(model, column), CountInput(parent_model, parent_key, weight=0)],
        "if(is_known, 0, row_count)",
    )
    return Check(model, column, "relationship", find_orphans, failure_counter)


def _row_count_check(model: str, rule: str, source_model: str, factor: int) -> Check:
    def find_mismatch(resolve_table: TableResolver) -> DataFrame:
        return rules.find_row_count_mismatch(
            resolve_table(model), resolve_table(source_model), factor
        )

    failure_counter = FailureCounter(
        [CountInput(model), CountInput(source_model, weight=-factor)], "row_count != 0"
    )
    return Check(model, WHOLE_TABLE, rule, find_mismatch, failure_counter)
