"""Entry points for the machine learning jobs. Each takes a SparkSession and a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from touchline.learning import (
    forecast,
    identities,
    official_names,
    styles,
    suspect_loads,
)
from touchline.models import staging
from touchline.models.derived import Models, MaterializedModels
from touchline.models.dimensions import with_team_names
from touchline.sources.inputs import InputTables

# By default, train on seasons up to and including 2024/25 and forecast the later ones.
FORECAST_FROM = date(2025, 7, 1)


def outcome_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = FORECAST_FROM
) -> DataFrame:
    """Predict home win, draw and away win probabilities for matches on or after the cutoff."""
    return forecast.forecast_outcomes(_match_features(spark, data_dir), cutoff)


def goals_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = FORECAST_FROM
) -> DataFrame:
    """Predict expected home and away goals for matches on or after the cutoff."""
    return forecast.forecast_goals(_match_features(spark, data_dir), cutoff)


def team_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster team seasons into four playing styles by shots, corners, fouls and yellow cards."""
    fact_df = Models(InputTables(spark, data_dir).raw, with_details=True).fact
    return styles.cluster_styles(styles.build_style_profiles(fact_df))


def suspect_load_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each landed load for anomalies against its division's stored seasons."""
    inputs = InputTables(spark, data_dir)
    return suspect_loads.score_loads(inputs.raw, inputs.landed)


def suspect_mirror_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each load from the unreliable mirror like a landed load, to identify which can be trusted."""
    inputs = InputTables(spark, data_dir)
    return suspect_loads.score_loads(inputs.raw, inputs.mirrored)


def team_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each team name in the feed and the register to its canonical club."""
    inputs = InputTables(spark, data_dir)
    staged_df = staging.stage_matches(inputs.raw, staging.LAST_SLICE_COLUMN)
    return identities.resolve_clubs(staged_df, inputs.fixtures)


def official_name_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each club in the published league tables to its team in the feed."""
    inputs = InputTables(spark, data_dir)
    models = Models(inputs.raw)
    return official_names.link_official_names(
        with_team_names(models.standings, models.teams), inputs.published
    )


def published_table_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the standings with the published tables after linking names, reporting each mismatch's cause."""
    return official_names.find_published_differences(
        official_name_links(spark, data_dir)
    )


def _match_features(spark: SparkSession, data_dir: str) -> DataFrame:
    models = MaterializedModels(InputTables(spark, data_dir).raw)
    return forecast.build_match_features(models.fact, models.team_timeline)
