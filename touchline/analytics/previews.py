"""Pre-match features for both teams, for played matches and scheduled fixtures."""

from pyspark.sql import DataFrame

from touchline.functions.columns import aliased_columns
from touchline.functions.keys import surrogate_key, with_packed_keys
from touchline.models.form import (
    TEAM_TIMELINE,
    select_timeline_columns,
    home_away_exprs,
    side_value_expr,
)
from touchline.models.register import trimmed_fixtures
from touchline.operators.dedupe import deduplicate_by_precedence
from touchline.operators.joins import as_of_join, null_safe_join
from touchline.operators.sides import unpivot_mirrored
from touchline.operators.timelines import Timeline
from touchline.schemas import MATCH_KEY_COLUMNS, SLICE_COLUMNS
from touchline.settings import FORM_WINDOW_MATCHES


def preview_matches(
    team_matches: DataFrame, timeline: Timeline | None = None
) -> DataFrame:
    """Return each match with both teams' pre-match form, rest days and head-to-head record.

    The head-to-head record covers both venues, from the perspective of the current home team.
    """
    timeline = timeline or TEAM_TIMELINE.sized_by(team_matches)

    # Two teams meet at most twice a day, once at each venue, so the date range bounds the partition size.
    prior_window = """PARTITION BY team_key, opponent_key ORDER BY unix_date(match_date)
                 RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"""
    head_to_head_exprs = {
        "prior_meetings": f"count(*) OVER ({prior_window})",
        "prior_wins": f"count_if(result = 'W') OVER ({prior_window})",
        "prior_draws": f"count_if(result = 'D') OVER ({prior_window})",
        "prior_losses": f"count_if(result = 'L') OVER ({prior_window})",
    }

    def add_history_features(timeline: Timeline, df: DataFrame) -> DataFrame:
        df = timeline.trailing(
            df,
            FORM_WINDOW_MATCHES,
            points_last_5="sum(points)",
            last_played="max(match_date)",
        )
        # A second match on the same day gets the same rest days as the first.
        df = timeline.running_max(df, rested_since="nullif(last_played, match_date)")
        return df.select(
            "*",
            *aliased_columns(
                rest_days="datediff(match_date, rested_since)", **head_to_head_exprs
            ),
        )

    def pivot_home_away(sides: DataFrame) -> DataFrame:
        return sides.groupBy(
            "match_key", "match_date", "home_team_key", "away_team_key"
        ).agg(
            *aliased_columns(**home_away_exprs("points_last_5", "rest_days")),
            *aliased_columns(
                **{name: side_value_expr("home", name) for name in head_to_head_exprs}
            ),
        )

    team_key_columns = aliased_columns(
        home_team_key="if(is_away, opponent_key, team_key)",
        away_team_key="if(is_away, team_key, opponent_key)",
    )
    sides = timeline.apply(
        select_timeline_columns(team_matches, "opponent_key", "points", "result"),
        add_history_features,
    )
    return with_packed_keys(sides.select("*", *team_key_columns), pivot_home_away)


def preview_fixtures(
    fixtures: DataFrame,
    team_matches: DataFrame,
    standings: DataFrame,
    timeline: Timeline | None = None,
) -> DataFrame:
    """Return each scheduled fixture with both teams' league positions and form before the match date."""
    timeline = timeline or TEAM_TIMELINE.sized_by(team_matches)

    def compute_daily_form(timeline: Timeline, df: DataFrame) -> DataFrame:
        form_exprs = {"recent_matches": "count(*)", "points_last_5": "sum(points)"}
        post_match_form = timeline.trailing(
            df, FORM_WINDOW_MATCHES, include_current=True, **form_exprs
        )
        dedupe_keys = ("team_key", "match_date")
        return deduplicate_by_precedence(
            post_match_form, dedupe_keys, timeline.order
        ).select(*dedupe_keys, *form_exprs)

    daily_form = timeline.apply(
        select_timeline_columns(team_matches, "points"), compute_daily_form
    )

    scheduled = (
        trimmed_fixtures(fixtures)
        .filter("status = 'scheduled'")
        .dropna(subset=list(MATCH_KEY_COLUMNS))
    )
    sides = unpivot_mirrored(
        scheduled,
        shared=("fixture_id", *SLICE_COLUMNS, *MATCH_KEY_COLUMNS),
        mirrored={
            "team_key": (surrogate_key("home_team"), surrogate_key("away_team")),
            "is_away": ("false", "true"),
        },
    )
    sides = as_of_join(sides, daily_form, "team_key", "match_date").fillna(
        {"recent_matches": 0}
    )
    positions = standings.select(*SLICE_COLUMNS, "team_key", "position")
    return (
        null_safe_join(sides, positions, [*SLICE_COLUMNS, "team_key"])
        .groupBy("fixture_id", *MATCH_KEY_COLUMNS)
        .agg(
            *aliased_columns(
                **home_away_exprs("recent_matches", "points_last_5", "position")
            )
        )
    )
