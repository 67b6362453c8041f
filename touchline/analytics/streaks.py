"""Winning, unbeaten and losing streaks."""

from pyspark.sql import DataFrame

from touchline.functions.columns import aliased_columns, unpivot
from touchline.models.dimensions import with_team_names
from touchline.models.form import TEAM_TIMELINE, select_timeline_columns
from touchline.operators.timelines import Timeline

UNBEATEN = "'U'"


def find_streaks(
    team_matches: DataFrame, timeline: Timeline | None = None
) -> DataFrame:
    """Return every team's same-result streaks (`kind` W, D or L) and unbeaten streaks (U).

    Uses gaps-and-islands grouping: the running count of streak-ending results is constant within a
    streak, so it serves as the group key. `ends_at` is the team's match count at the end of the streak.
    """
    timeline = timeline or TEAM_TIMELINE.sized_by(team_matches)
    running_counts = timeline.running_sum(
        select_timeline_columns(team_matches, "result"),
        won="if(result = 'W', 1, 0)",
        drawn="if(result = 'D', 1, 0)",
        lost="if(result = 'L', 1, 0)",
    )
    other_result_count = "CASE result WHEN 'W' THEN drawn + lost WHEN 'D' THEN won + lost ELSE won + drawn END"
    streak_keys_expr = unpivot(
        [
            {"kind": "result", "run": other_result_count},
            {"kind": f"if(result = 'L', NULL, {UNBEATEN})", "run": "lost"},
        ]
    )
    return (
        running_counts.selectExpr("*", streak_keys_expr)
        .filter("kind IS NOT NULL")
        .groupBy("team_key", "kind", "run")
        .agg(
            *aliased_columns(
                matches="count(*)",
                first_date="min(match_date)",
                last_date="max(match_date)",
                ends_at="max(won + drawn + lost)",
            )
        )
        .drop("run")
    )


def find_longest_streaks(streaks: DataFrame, teams: DataFrame) -> DataFrame:
    """Return each team's longest streaks and its current streak. Ties resolve to the earliest streak."""

    def max_length_expr(kind: str) -> str:
        return f"max(if(kind = {kind}, matches, 0))"

    longest_unbeaten = f"max(struct(matches, -ends_at, first_date, last_date)) FILTER (WHERE kind = {UNBEATEN})"
    current_streak = (
        f"max(struct(ends_at, kind, matches)) FILTER (WHERE kind != {UNBEATEN})"
    )
    summary = streaks.groupBy("team_key").agg(
        *aliased_columns(
            longest_win_run=max_length_expr("'W'"),
            longest_unbeaten_run=max_length_expr(UNBEATEN),
            longest_losing_run=max_length_expr("'L'"),
            unbeaten_from=f"({longest_unbeaten}).first_date",
            unbeaten_to=f"({longest_unbeaten}).last_date",
            current_result=f"({current_streak}).kind",
            current_run=f"({current_streak}).matches",
        )
    )
    return with_team_names(summary, teams).select(
        "team_key", "team_name", *summary.columns[1:]
    )
