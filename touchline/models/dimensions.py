"""The team and season dimensions."""

from pyspark.sql import DataFrame

from touchline.functions.columns import aliased_columns
from touchline.functions.keys import surrogate_key
from touchline.functions.seasons import season_label, season_start_year
from touchline.operators.joins import join_role_playing_dimension
from touchline.operators.sides import unpivot_participants


def team_appearances(matches: DataFrame, *shared_cols: str) -> DataFrame:
    """Unpivot to one row per match and side, with `team_name` and `shared_cols`."""
    return unpivot_participants(
        matches, ("home_team", "away_team"), "team_name", shared_cols
    )


def team_dimension(staged: DataFrame) -> DataFrame:
    """Return each distinct home or away team with its surrogate key and first and last match dates."""
    return (
        team_appearances(staged, "match_date")
        .groupBy("team_name")
        .agg(
            *aliased_columns(
                first_match_date="min(match_date)", last_match_date="max(match_date)"
            )
        )
        .select(*aliased_columns(team_key=surrogate_key("team_name")), "*")
    )


def season_dimension(staged: DataFrame) -> DataFrame:
    """Return each distinct season code, valid or not, with its start year and a label such as `2024/25`."""
    attributes = aliased_columns(
        season_key="season",
        season_start_year=season_start_year("season"),
        season_label=season_label("season"),
    )
    return staged.select("season").distinct().select(*attributes)


def with_team_names(df: DataFrame, teams: DataFrame, **roles: str) -> DataFrame:
    """Look up a team name per role, e.g. `opponent_key="opponent_name"`. Defaults to `team_key="team_name"`."""
    return join_role_playing_dimension(
        df, teams, "team_key", "team_name", roles or {"team_key": "team_name"}
    )
