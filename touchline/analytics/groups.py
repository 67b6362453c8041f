"""Connected components of the match graph, within which team records are comparable."""

from pyspark.sql import DataFrame

from touchline.functions.columns import aliased_columns
from touchline.operators.components import connected_components
from touchline.operators.joins import null_safe_join


def find_connected_teams(matches_df: DataFrame, teams_df: DataFrame) -> DataFrame:
    """Label each team with its component's minimum team name and size, ignoring edges with an empty name."""
    edges_df = matches_df.filter("home_team != '' AND away_team != ''")
    members_df = connected_components(edges_df, "home_team", "away_team").toDF(
        "team_name", "component"
    )
    components_df = members_df.groupBy("component").agg(
        *aliased_columns(least_name="min(team_name)", size="count(*)")
    )
    return teams_df.join(
        null_safe_join(members_df, components_df, ["component"]), "team_name", "left"
    ).select(
        "team_key",
        "team_name",
        *aliased_columns(
            group_name="coalesce(least_name, team_name)", group_size="coalesce(size, 1)"
        ),
    )
