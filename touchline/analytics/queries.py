"""Predefined report and rating queries. Each takes a SparkSession and a directory of input tables."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from touchline.analytics import (
    elo,
    groups,
    leagues,
    odds,
    previews,
    projection,
    schedule_strength,
    streaks,
)
from touchline.models.derived import Models, MaterializedModels
from touchline.sources.inputs import InputTables

# Default as-of timestamps for auditing the standings: the start of each of three calendar years.
AUDIT_MOMENTS = tuple(datetime(year, 1, 1, tzinfo=UTC) for year in (2024, 2025, 2026))


def weekly_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full league table after each week of play."""
    models = MaterializedModels(InputTables(spark, data_dir).raw)
    return leagues.compute_weekly_standings(models.team_matches)


def standings_as_loaded(
    spark: SparkSession, data_dir: str, timestamps: Sequence[datetime] = AUDIT_MOMENTS
) -> DataFrame:
    """Return point-in-time standings as of each timestamp, excluding later corrections."""
    return leagues.compute_standings_as_of(
        Models(InputTables(spark, data_dir).raw).versions, timestamps
    )


def division_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return promotions, relegations and other division changes, with the team's position before and after."""
    inputs = InputTables(spark, data_dir)
    models = Models(inputs.raw)
    return leagues.find_division_changes(
        models.standings, models.teams, inputs.divisions
    )


def league_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise results, scoring and home advantage per league season, with subtotals."""
    return leagues.summarise_leagues(Models(InputTables(spark, data_dir).raw).fact)


def referee_discipline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each referee's cards per match versus the league average, and the share given to away teams."""
    return leagues.summarise_referee_cards(
        Models(InputTables(spark, data_dir).raw, with_details=True).fact
    )


def match_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both teams' form, rest days and head-to-head record before each match."""
    models = MaterializedModels(InputTables(spark, data_dir).raw)
    return previews.preview_matches(models.team_matches, models.team_timeline)


def upcoming_fixture_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scheduled fixture with both teams' latest form and league position."""
    inputs = InputTables(spark, data_dir)
    models = MaterializedModels(inputs.raw)
    return previews.preview_fixtures(
        inputs.fixtures, models.team_matches, models.standings, models.team_timeline
    )


def team_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's longest winning, unbeaten and losing streaks, and its current streak."""
    models = MaterializedModels(InputTables(spark, data_dir).raw)
    all_streaks = streaks.find_streaks(models.team_matches, models.team_timeline)
    return streaks.find_longest_streaks(all_streaks, models.teams)


def odds_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well the odds predict results, by season, outcome and price band."""
    return odds.compute_calibration(
        Models(InputTables(spark, data_dir).raw, with_details=True).staged
    )


def biggest_upsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three biggest upsets of each league season."""
    return odds.find_upsets(
        Models(InputTables(spark, data_dir).raw, with_details=True).staged
    )


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's Elo rating at the end of every month in which it played."""
    return elo.compute_monthly_ratings(Models(InputTables(spark, data_dir).raw).staged)


def schedule_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return schedule-adjusted ratings for comparing teams in unfinished or unbalanced league seasons."""
    return schedule_strength.compute_adjusted_ratings(
        Models(InputTables(spark, data_dir).raw).staged
    )


def competition_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the graph of teams linked by matches."""
    models = Models(InputTables(spark, data_dir).raw)
    return groups.find_connected_teams(models.versions, models.teams)


def season_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's expected final points this season and its probabilities of finishing first or last."""
    inputs = InputTables(spark, data_dir)
    return projection.project_season(Models(inputs.raw).fact, inputs.fixtures)
