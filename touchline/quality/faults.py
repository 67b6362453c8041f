"""Detection of invalid, inconsistent or duplicate matches and misspelled team names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import matching_labels, aliased_columns, is_in
from touchline.functions.results import result_of_score
from touchline.functions.seasons import JULY_TO_JUNE, SeasonWindow
from touchline.models.dimensions import team_appearances
from touchline.models.staging import STAGED_COLUMNS
from touchline.operators.joins import null_safe_join
from touchline.operators.similarity import find_pairs_within_one_edit
from touchline.quality import rules
from touchline.quality.suite import is_out_of_season
from touchline.schemas import (
    GOAL_COLUMNS,
    MATCH_KEY_COLUMNS,
    RESULT_CODES,
    SLICE_COLUMNS,
    STATISTIC_COLUMNS,
)
from touchline.scratch import materialize

HAS_KNOWN_RESULT = is_in("full_time_result", RESULT_CODES)

# Broadcast the division lookup up to this many codes, to avoid shuffling the matches.
MAX_BROADCAST_DIVISIONS = 1_000_000


def quarantine_reasons_expr(
    is_known_division: str, window: SeasonWindow = JULY_TO_JUNE
) -> str:
    """Build a SQL array of the row-level checks a staged match fails. `is_known_division` is a SQL predicate."""
    return matching_labels(
        {
            "null_home_goals": rules.is_null("home_goals"),
            "null_away_goals": rules.is_null("away_goals"),
            "null_result": rules.is_null("full_time_result"),
            "bad_result": f"NOT {HAS_KNOWN_RESULT}",
            "unknown_division": f"({is_known_division}) IS NOT TRUE",
            "same_team": rules.are_equal("home_team", "away_team"),
            "out_of_season": is_out_of_season(window),
        }
    )


def split_quarantine(
    staged_df: DataFrame, divisions_df: DataFrame, window: SeasonWindow = JULY_TO_JUNE
) -> tuple[DataFrame, DataFrame]:
    """Split staged matches into those passing every row-level check and the rest, with all failure `reasons`."""
    reasons_expr = quarantine_reasons_expr("listed", window)
    known_divisions_df = divisions_df.selectExpr("div_code", "true AS listed")
    if known_divisions_df.count() <= MAX_BROADCAST_DIVISIONS:
        known_divisions_df = F.broadcast(known_divisions_df)
    checked_df = null_safe_join(staged_df, known_divisions_df, ["div_code"]).selectExpr(
        *staged_df.columns, f"array_join({reasons_expr}, ',') AS reasons"
    )
    return checked_df.filter("reasons = ''").drop("reasons"), checked_df.filter(
        "reasons != ''"
    )


def find_inconsistent_matches(staged_df: DataFrame) -> DataFrame:
    """Check result, goals and statistics for consistency, returning one row per match and violated `rule`."""

    def on_either_side(condition: str) -> str:
        return " OR ".join(condition.format(side=side) for side in ("home", "away"))

    expected_result = result_of_score(*GOAL_COLUMNS)
    violated_rules = matching_labels(
        {
            "result_vs_goals": f"{HAS_KNOWN_RESULT} AND full_time_result != {expected_result}",
            "half_time_above_full_time": on_either_side(
                "ht_{side}_goals > {side}_goals"
            ),
            "on_target_above_shots": on_either_side(
                "{side}_shots_on_target > {side}_shots"
            ),
            "negative_count": f"least({', '.join(GOAL_COLUMNS + STATISTIC_COLUMNS)}) < 0",
        }
    )
    return staged_df.selectExpr(
        "match_key", *SLICE_COLUMNS, "match_date", f"explode({violated_rules}) AS rule"
    )


def find_duplicate_matches(raw_df: DataFrame) -> DataFrame:
    """Return duplicate matches in the raw table, with their distinct load, slice and score counts.

    If `newest_scores` is greater than 1, load time alone cannot resolve the conflicting scores.
    """
    matches_df = raw_df.filter("match_date IS NOT NULL").select(
        *aliased_columns(
            **{column: STAGED_COLUMNS[column] for column in MATCH_KEY_COLUMNS}
        ),
        *aliased_columns(score="struct(ft_home_goals, ft_away_goals, ft_result)"),
        *SLICE_COLUMNS,
        "_loaded_at",
    )
    # Pre-aggregate identical rows so that a heavily duplicated match does not skew the join.
    version_counts_df = materialize(matches_df.groupBy(*matches_df.columns).count())
    # Duplicates are rare, so filter to them before computing the distinct counts.
    duplicate_keys_df = (
        version_counts_df.groupBy(*MATCH_KEY_COLUMNS)
        .agg(*aliased_columns(row_count="sum(count)", newest="max(_loaded_at)"))
        .filter("row_count > 1")
    )
    return (
        null_safe_join(version_counts_df, duplicate_keys_df, MATCH_KEY_COLUMNS, "inner")
        .groupBy(*MATCH_KEY_COLUMNS, "row_count")
        .agg(
            *aliased_columns(
                loads="count(DISTINCT _loaded_at)",
                slices="count(DISTINCT season, div_code)",
                scores="count(DISTINCT score)",
                newest_scores="count(DISTINCT if(_loaded_at = newest, score, NULL))",
            )
        )
    )


def find_name_variants(staged_df: DataFrame) -> DataFrame:
    """Return pairs of team names within a slice that differ only in case or by one character."""
    team_names_df = (
        team_appearances(staged_df, *SLICE_COLUMNS)
        .filter("team_name != ''")
        .groupBy(*SLICE_COLUMNS, "team_name")
        .agg(*aliased_columns(matches="count(*)", folded="lower(team_name)"))
    )
    return find_pairs_within_one_edit(
        team_names_df, SLICE_COLUMNS, "team_name", "folded"
    ).select(
        *SLICE_COLUMNS,
        *aliased_columns(name_a="a.team_name", name_b="b.team_name"),
        "distance",
        *aliased_columns(matches_a="a.matches", matches_b="b.matches"),
    )
