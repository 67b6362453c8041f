"""Query entry points for the warehouse tables, each built independently from the raw table.

Tables that the warehouse persists are written to a new scratch target and read back from it.
"""

from pyspark.sql import DataFrame, SparkSession

from touchline.models.derived import Models, MaterializedModels
from touchline.models.facts import build_match_fact
from touchline.models.form import team_form
from touchline.models.staging import stage_matches_for_write, with_match_key
from touchline.plans.fact import build_fact
from touchline.plans.target import Target
from touchline.schemas import MATCH_KEY_COLUMNS
from touchline.sources.inputs import InputTables
from touchline.storage import repartition_by_range, in_small_tasks


def stg_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a typed view over the raw table, deduplicated to the latest load of each match."""
    return Target.in_scratch(spark).publish_staging(
        InputTables(spark, data_dir).raw_table.path
    )


def dim_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the team dimension, with a stable key and first and last match dates per team."""
    return Target.in_scratch(spark).store(
        "dim_team", Models(InputTables(spark, data_dir).raw).teams
    )


def dim_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the season dimension, with a start year and label per loaded season."""
    return Target.in_scratch(spark).store(
        "dim_season", Models(InputTables(spark, data_dir).raw).seasons
    )


def fct_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full match fact, clustered by date and division, and log the build."""
    target = Target.in_scratch(spark)
    build_fact(target, InputTables(spark, data_dir).raw)
    return target.fact.read()


def fct_team_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the team-match fact, with one row per match and side, clustered by date and team."""
    # Names are shorter than their surrogate keys, so the keys are derived after the shuffle.
    partitioned = repartition_by_range(
        stage_matches_for_write(InputTables(spark, data_dir).raw).drop("match_key"),
        MATCH_KEY_COLUMNS,
    )
    with in_small_tasks(spark):
        return Target.in_scratch(spark).store_team_matches(
            build_match_fact(with_match_key(partitioned))
        )


def fct_team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the team form fact, with pre-match form and post-match season totals and rank."""
    form = team_form(MaterializedModels(InputTables(spark, data_dir).raw).team_matches)
    return Target.in_scratch(spark).store("fct_team_form", form)


def league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the standings for every season and division."""
    standings = Models(InputTables(spark, data_dir).raw).standings
    return Target.in_scratch(spark).store("league_table", standings)
