"""League tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from touchline.functions.columns import aliased_columns
from touchline.operators.ranking import rank_within
from touchline.operators.skew import find_hot_keys
from touchline.schemas import SLICE_COLUMNS
from touchline.scratch import materialize

# Ranking criteria in priority order. Head-to-head tiebreakers and points deductions are not applied.
RANKING_COLUMNS = ("points", "goal_difference", "goals_for")


def aggregate_standings(
    team_matches: DataFrame, group_cols: Sequence[str] = SLICE_COLUMNS
) -> DataFrame:
    """Aggregate each team's results per group. A goal total is null if all of its scores are null."""
    return team_matches.groupBy(*group_cols, "team_key").agg(
        *aliased_columns(
            played="count(*)",
            won="count_if(result = 'W')",
            drawn="count_if(result = 'D')",
            lost="count_if(result = 'L')",
            goals_for="sum(goals_for)",
            goals_against="sum(goals_against)",
            goal_difference="sum(goals_for) - sum(goals_against)",
            points="sum(points)",
        )
    )


def with_position(
    totals: DataFrame, group_cols: Sequence[str] = SLICE_COLUMNS
) -> DataFrame:
    """Add each team's `position`. Tied teams share a rank and leave a gap after it.

    `totals` is also scanned for hot keys, i.e. groups with too many teams for one task.
    """
    return rank_within(
        totals,
        group_cols,
        RANKING_COLUMNS,
        "position",
        find_hot_keys(totals, group_cols),
    )


def league_standings(
    team_matches: DataFrame, group_cols: Sequence[str] = SLICE_COLUMNS
) -> DataFrame:
    """Return the final or current standings for every season and division."""
    return with_position(
        materialize(aggregate_standings(team_matches, group_cols)), group_cols
    )
