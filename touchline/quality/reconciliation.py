"""Reconciliation of the feed against the official league register, an independent source."""

from pyspark.sql import DataFrame

from touchline.functions.columns import aliased_columns
from touchline.models.dimensions import team_appearances, with_team_names
from touchline.models.register import official_scores, trimmed_fixtures
from touchline.quality.rules import find_mismatches
from touchline.schemas import GOAL_COLUMNS, MATCH_KEY_COLUMNS, SLICE_COLUMNS


def reconcile_standings(
    standings_df: DataFrame, teams_df: DataFrame, official_df: DataFrame
) -> DataFrame:
    """Return teams whose computed position, points or goal difference differs from the official standings.

    Slices without official standings are skipped. A null is treated as different from any number.
    """
    mismatches_df = find_mismatches(
        with_team_names(standings_df, teams_df),
        official_df,
        SLICE_COLUMNS,
        ["team_name"],
    )
    metric_exprs = {
        f"{prefix}_{column}": f"{side}.{column}"
        for column in ("position", "points", "goal_difference")
        for prefix, side in (("my", "new"), ("official", "old"))
    }
    issue_expr = _issue_label_expr(
        added="only_computed", removed="only_official", changed="differs"
    )
    return mismatches_df.select(
        *SLICE_COLUMNS, "team_name", *aliased_columns(issue=issue_expr, **metric_exprs)
    )


def reconcile_scores(staged_df: DataFrame, fixtures_df: DataFrame) -> DataFrame:
    """Return matches that differ between the feed and the register, for slices with official scores."""
    mismatches_df = find_mismatches(
        staged_df, official_scores(fixtures_df), SLICE_COLUMNS, MATCH_KEY_COLUMNS
    )
    goal_exprs = {
        f"{prefix}_{column}": f"{side}.{column}"
        for prefix, side in (("feed", "new"), ("register", "old"))
        for column in GOAL_COLUMNS
    }
    issue_expr = _issue_label_expr(
        added="only_feed", removed="only_register", changed="score_differs"
    )
    return mismatches_df.select(
        *SLICE_COLUMNS,
        *MATCH_KEY_COLUMNS,
        *aliased_columns(issue=issue_expr, **goal_exprs),
    )


def check_completeness(staged_df: DataFrame, fixtures_df: DataFrame) -> DataFrame:
    """Compare each slice's match count with the number of played or awarded fixtures in the calendar."""
    loaded_counts_df = (
        team_appearances(staged_df, *SLICE_COLUMNS)
        .groupBy(*SLICE_COLUMNS)
        .agg(
            *aliased_columns(
                matches="count(*) DIV 2", teams="count(DISTINCT team_name)"
            )
        )
    )
    completed_date_expr = "if(status IN ('played', 'awarded'), match_date, NULL)"
    expected_counts_df = (
        trimmed_fixtures(fixtures_df)
        .groupBy(*SLICE_COLUMNS)
        .agg(
            *aliased_columns(
                expected=f"count(DISTINCT {completed_date_expr}, home_team, away_team)",
                listed="true",
            )
        )
    )
    status_expr = """CASE WHEN listed IS NULL THEN 'no_calendar' WHEN matches = expected THEN 'complete'
                     WHEN matches = 0 THEN 'empty' WHEN matches < expected THEN 'short'
                     ELSE 'over' END"""
    joined_df = loaded_counts_df.join(
        expected_counts_df, list(SLICE_COLUMNS), "full"
    ).fillna(0)
    return joined_df.select(
        *SLICE_COLUMNS,
        "matches",
        "teams",
        "expected",
        *aliased_columns(status=status_expr),
    )


def _issue_label_expr(**labels: str) -> str:
    when_clauses = (
        f"WHEN '{change_type}' THEN '{label}'" for change_type, label in labels.items()
    )
    return f"CASE change {' '.join(when_clauses)} END"
