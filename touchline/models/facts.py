"""Fact tables at match and team-match grain."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from touchline.functions.keys import surrogate_key
from touchline.functions.results import match_points, result_label
from touchline.operators.sides import unpivot_mirrored
from touchline.schemas import (
    GOAL_COLUMNS,
    ODDS_COLUMNS,
    SLICE_COLUMNS,
    STATISTIC_COLUMNS,
)

SIDE_STATISTICS = ("shots", "shots_on_target", "corners", "yellows", "reds")

TEAM_MATCH_KEY = surrogate_key("match_key", "team_key")


def build_match_fact(staged: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build the match fact from staged matches, replacing team names with keys and adding league points.

    Points are derived from the result code, not the goals. Team keys are hashes of the team names,
    so they are computed here without joining the dimension. Statistics that were not staged are
    omitted, and the `keep` columns are passed through.
    """
    detail_cols = (*STATISTIC_COLUMNS, *ODDS_COLUMNS, "referee")
    return staged.selectExpr(
        "match_key",
        "match_date",
        "kickoff_time",
        *SLICE_COLUMNS,
        f"{surrogate_key('home_team')} AS home_team_key",
        f"{surrogate_key('away_team')} AS away_team_key",
        *GOAL_COLUMNS,
        "full_time_result",
        *(column for column in detail_cols if column in staged.columns),
        f"{match_points('full_time_result', 'H')} AS home_points",
        f"{match_points('full_time_result', 'A')} AS away_points",
        "_loaded_at",
        *keep,
    )


def build_team_match_fact(
    match_fact: DataFrame,
    keep: Sequence[str] = (),
    statistics: Sequence[str] = SIDE_STATISTICS,
) -> DataFrame:
    """Unpivot each match into exactly two rows, one for the home team and one for the away team."""
    team_metrics = (
        "points",
        *(name for name in statistics if f"home_{name}" in match_fact.columns),
    )
    team_matches = unpivot_mirrored(
        match_fact,
        shared=("match_key", "match_date", *SLICE_COLUMNS, *keep),
        mirrored={
            "team_key": ("home_team_key", "away_team_key"),
            "opponent_key": ("away_team_key", "home_team_key"),
            "is_home": ("true", "false"),
            "goals_for": ("home_goals", "away_goals"),
            "goals_against": ("away_goals", "home_goals"),
            **{name: (f"home_{name}", f"away_{name}") for name in team_metrics},
        },
    )
    return team_matches.selectExpr(
        f"{TEAM_MATCH_KEY} AS team_match_key",
        "*",
        f"{result_label('points')} AS result",
    )
