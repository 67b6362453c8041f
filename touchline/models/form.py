"""Pre-match rolling form and post-match season-to-date totals for each team."""

from dataclasses import replace

from pyspark.sql import DataFrame

from touchline.models.facts import TEAM_MATCH_KEY
from touchline.operators.ranking import rank_within
from touchline.operators.skew import find_hot_keys_by
from touchline.operators.timelines import Timeline
from touchline.schemas import SLICE_COLUMNS
from touchline.scratch import materialize
from touchline.settings import FORM_WINDOW_MATCHES

# A team's matches in chronological order. Match keys are uniformly distributed hex, so the first four
# digits give an offset within the day. `is_away` breaks the tie when a team is listed on both sides.
TEAM_TIMELINE = Timeline(
    key="team_key",
    order=("match_date", "match_key", "is_away"),
    day="unix_date(match_date) + CAST(conv(left(match_key, 4), 16, 10) AS INT) / 65536",
)

MATCH_DAY_COLUMNS = (*SLICE_COLUMNS, "match_date")


def select_timeline_columns(team_matches: DataFrame, *columns: str) -> DataFrame:
    """Select the columns required by `TEAM_TIMELINE`, followed by `columns`."""
    return team_matches.selectExpr(
        "team_key", "match_date", "match_key", "NOT is_home AS is_away", *columns
    )


def side_value_expr(side: str, value_expr: str) -> str:
    """Return an aggregate expression that picks the `home` or `away` value from a match's two rows."""
    return f"max({value_expr}) FILTER (WHERE is_away = {side == 'away'})"


def home_away_exprs(*columns: str) -> dict[str, str]:
    """Return aggregate expressions that pivot a match's two rows to `home_<column>` and `away_<column>`."""
    return {
        f"{side}_{column}": side_value_expr(side, column)
        for column in columns
        for side in ("home", "away")
    }


def team_form(team_matches: DataFrame) -> DataFrame:
    """Return one row per team and match, with pre-match form and post-match season totals.

    Form sums the previous five matches across seasons and divisions. It excludes the current match
    to avoid target leakage, so the sums are null for a team's first match. `position_on_date`
    ranks only the teams that played that day, and is not the league position.

    `team_matches` should be materialized, since it is also scanned for hot teams and match days.
    """
    hot_teams, hot_days = find_hot_keys_by(
        team_matches, ["team_key"], MATCH_DAY_COLUMNS
    )
    timeline = replace(TEAM_TIMELINE, hot=hot_teams)

    outcome_cols = ("goals_for", "goals_against", "points", "result")
    rolling_aggs = {
        f"{name}_last_5": f"sum({name})"
        for name in ("points", "goals_for", "goals_against")
    }
    cumulative_exprs = {
        "season_points": "points",
        "season_gd": "CAST(goals_for AS BIGINT) - goals_against",
        "played": "1",
    }

    def with_window_metrics(timeline: Timeline, df: DataFrame) -> DataFrame:
        df = timeline.trailing(
            df, FORM_WINDOW_MATCHES, **rolling_aggs, matches_in_window="count(*)"
        )
        return timeline.running_sum(df, SLICE_COLUMNS, **cumulative_exprs)

    # `team_match_key` is recomputed from the match and team keys at the end to avoid shuffling it.
    df = timeline.apply(
        select_timeline_columns(team_matches, *SLICE_COLUMNS, *outcome_cols),
        with_window_metrics,
    )
    if hot_days:
        # Counting rows to rank the hot days would otherwise recompute all the windows above.
        df = materialize(df)
    df = rank_within(
        df,
        MATCH_DAY_COLUMNS,
        ("season_points", "season_gd"),
        "position_on_date",
        hot_days,
    )
    return df.selectExpr(
        f"{TEAM_MATCH_KEY} AS team_match_key",
        "match_key",
        "team_key",
        "match_date",
        *SLICE_COLUMNS,
        "NOT is_away AS is_home",
        *outcome_cols,
        *rolling_aggs,
        "matches_in_window",
        "season_points",
        "season_gd",
        "CAST(played AS INT) AS matches_played_season",
        "position_on_date",
    )
