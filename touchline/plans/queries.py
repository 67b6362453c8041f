"""Query entry points for the stateful jobs. Each takes a SparkSession and a directory of input tables.

Inputs are never modified. Each query creates its own warehouse in a new scratch directory, runs the
job there and returns the resulting report or table, so it also serves as a dry run.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from touchline.functions.columns import literal, aliased_columns
from touchline.models.derived import Models
from touchline.operators.incremental import compute_merge_metrics
from touchline.operators.joins import union_by_name
from touchline.plans.build import BuildOptions, Checks, build_warehouse
from touchline.plans.fact import build_fact
from touchline.plans.raw_zone import RawZone, preview_landed_loads
from touchline.plans.target import Target, compare_targets, publish_head_to_head
from touchline.scratch import materialize
from touchline.session import run_concurrently
from touchline.sources.feed_audit import validate_downloads
from touchline.sources.inputs import InputTables

# Default weekly runs for `run_history`, as (run time, lookback days) pairs.
SCHEDULE = (
    (datetime(2026, 12, 22, tzinfo=UTC), 3),
    (datetime(2026, 12, 29, tzinfo=UTC), 0),
)


def slice_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each landed slice with its latest load and return the resulting raw table."""
    inputs = InputTables(spark, data_dir)
    raw_zone = RawZone.in_scratch(spark, inputs.raw)
    raw_zone.apply_landed(inputs.landed)
    return raw_zone.matches.read()


def isolated_target_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build `ci` with the landed loads and `prod` without them, and return their differences."""
    inputs = InputTables(spark, data_dir)
    prod = Target.in_scratch(spark, "prod")
    ci = Target.in_scratch(spark, "ci")
    updated_raw_df = preview_landed_loads(inputs.raw, inputs.landed)
    # Build sequentially so that only one build's shuffle files are on disk at a time.
    build_warehouse(prod, inputs.raw_table)
    build_warehouse(ci, RawZone.in_scratch(spark, updated_raw_df).matches)
    return compare_targets(prod, ci)


def h2h_home_advantage_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the head-to-head and home-advantage tables from stored marts and return their sizes."""
    models = Models(InputTables(spark, data_dir).raw, with_details=True)
    target = Target.in_scratch(spark)
    run_concurrently(
        spark,
        lambda: target.store("fct_team_match", models.team_matches),
        lambda: target.store("dim_team", models.teams),
    )
    return publish_head_to_head(target)
