"""Predefined data quality checks and monitors. Each takes a Spark session and a directory of input tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from touchline.functions.columns import literal, aliased_columns
from touchline.models import staging
from touchline.models.derived import Models
from touchline.models.facts import build_match_fact, build_team_match_fact
from touchline.models.standings import aggregate_standings
from touchline.operators import incremental
from touchline.operators.joins import union_by_name
from touchline.plans.build import FAILED, PASSED, BuildOptions, Checks, build_warehouse
from touchline.plans.preview import MergePreview
from touchline.plans.raw_zone import get_latest_loads
from touchline.plans.target import Target
from touchline.quality import faults, profiling, reconciliation, rules, suite
from touchline.quality.checks import run_checks
from touchline.schemas import (
    LOAD_METADATA_COLUMNS,
    MATCH_KEY_COLUMNS,
    RESULT_CODES,
    SLICE_COLUMNS,
)
from touchline.scratch import materialize
from touchline.sources.inputs import RAW_AS_OF, InputTables


def staging_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure count for each of the fifteen raw and staging checks."""
    inputs = InputTables(spark, data_dir)
    tables = {
        "raw_matches": inputs.raw,
        "stg_matches": Models(inputs.raw).staged,
        "divisions": inputs.divisions,
    }
    return run_checks(suite.build_staging_suite(), tables.__getitem__)


def staging_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the staged matches that fail a row-level check."""
    inputs = InputTables(spark, data_dir)
    target = Target.in_scratch(spark)
    staged_df = materialize(staging.stage_matches(inputs.raw))
    target.store_quarantine(*faults.split_quarantine(staged_df, inputs.divisions))
    return target.quarantine.read().select(
        "match_key", *SLICE_COLUMNS, *MATCH_KEY_COLUMNS, "reasons"
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each null in a required column of a staged match."""
    staged_df = Models(InputTables(spark, data_dir).raw).staged
    return rules.find_null_values(
        staged_df,
        suite.REQUIRED_STAGING_COLUMNS,
        ["match_key", *SLICE_COLUMNS, *MATCH_KEY_COLUMNS],
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate keys in either fact table, such as those caused by a team playing itself."""
    models = Models(InputTables(spark, data_dir).raw)
    facts_by_key_column = {
        "match_key": models.fact,
        "team_match_key": models.team_matches,
    }
    violation_dfs = (
        rules.find_duplicate_values(df, column).select(
            *aliased_columns(column_name=literal(column)), "*"
        )
        for column, df in facts_by_key_column.items()
    )
    return union_by_name(*violation_dfs)


def check_columns_differ(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged matches with the same home and away team."""
    staged_df = staging.stage_matches(
        InputTables(spark, data_dir).raw, staging.LAST_SLICE_COLUMN
    )
    return staged_df.filter(rules.are_equal("home_team", "away_team")).select(
        "match_key", *SLICE_COLUMNS, *MATCH_KEY_COLUMNS
    )


def check_duplicate_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches loaded more than once: harmless reloads, conflicts and ties on load time."""
    return faults.find_duplicate_matches(InputTables(spark, data_dir).raw)


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unexpected division or result code in staging, with its match count."""
    inputs = InputTables(spark, data_dir)
    staged_df = Models(inputs.raw).staged
    accepted_values = {
        "div_code": inputs.divisions.select("div_code"),
        "full_time_result": RESULT_CODES,
    }
    violation_dfs = (
        rules.find_unexpected_values(staged_df, column, values).select(
            *aliased_columns(column_name=literal(column)), "*"
        )
        for column, values in accepted_values.items()
    )
    return union_by_name(*violation_dfs)


def check_date_in_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged matches dated outside their season."""
    staged_df = staging.stage_matches(
        InputTables(spark, data_dir).raw, staging.LAST_SLICE_COLUMN
    )
    return staged_df.filter(suite.is_out_of_season()).select(
        *SLICE_COLUMNS, *MATCH_KEY_COLUMNS
    )


def check_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-range home goals and home odds in the match fact."""
    fact_df = build_match_fact(
        staging.stage_matches(InputTables(spark, data_dir).raw, through="odds_home")
    )
    return rules.find_out_of_range_values(
        fact_df, suite.FACT_RANGES, ["match_key", *SLICE_COLUMNS, "match_date"]
    )


def check_season_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each completed season meets the minimum match count."""
    staged_df = staging.stage_matches(
        InputTables(spark, data_dir).raw, staging.LAST_SLICE_COLUMN
    )
    return suite.check_season_sizes(staged_df)


def check_league_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return league seasons where total wins and losses, or total goals for and against, differ."""
    team_matches_df = Models(InputTables(spark, data_dir).raw).team_matches
    return suite.find_unbalanced_leagues(aggregate_standings(team_matches_df))


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows whose season or team foreign key would be orphaned by the landed loads."""
    preview = _build_merge_preview(spark, data_dir)
    dimensions = {"dim_season": preview.after.seasons, "dim_team": preview.after.teams}
    parent_keys = {
        column: dimensions[name].select(key)
        for column, (name, key) in suite.FACT_FOREIGN_KEYS.items()
    }
    orphans_df = rules.find_orphaned_values(
        preview.merged, parent_keys, ["match_key", "match_date", "div_code"]
    )
    return orphans_df.select(
        "match_key", "column_name", "value", "match_date", "div_code"
    )


def check_row_count_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the fact and staging row counts if they would differ after merging the landed loads."""
    preview = _build_merge_preview(spark, data_dir)
    staged_df = staging.stage_matches(preview.raw, staging.LAST_SLICE_COLUMN)
    return rules.find_row_count_mismatch(preview.merged, staged_df).toDF(
        "fct_rows", "stg_rows"
    )


def check_layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts from raw through both fact tables after merging the landed loads."""
    preview = _build_merge_preview(spark, data_dir)
    fact_df = preview.merged
    staged_df = staging.stage_matches(preview.raw, staging.LAST_SLICE_COLUMN)
    return profiling.reconcile_layer_row_counts(
        preview.raw, staged_df, fact_df, build_team_match_fact(fact_df)
    )


def slice_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each slice's match count with the fixture calendar to detect partial loads."""
    inputs = InputTables(spark, data_dir)
    staged_df = staging.stage_matches(inputs.raw, staging.LAST_SLICE_COLUMN)
    return reconciliation.check_completeness(staged_df, inputs.fixtures)


def score_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches that differ between the feed and the official league register."""
    inputs = InputTables(spark, data_dir)
    return reconciliation.reconcile_scores(Models(inputs.raw).staged, inputs.fixtures)


def cast_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw values that would be cast to null or raise a cast error, per slice and column."""
    return profiling.profile_cast_failures(InputTables(spark, data_dir).raw)


def match_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches whose result code, goals and statistics are inconsistent."""
    staged_df = staging.stage_matches(
        InputTables(spark, data_dir).raw, through="away_reds"
    )
    return faults.find_inconsistent_matches(staged_df)


def team_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely misspellings that create duplicate teams within a league season."""
    staged_df = staging.stage_matches(
        InputTables(spark, data_dir).raw, staging.LAST_SLICE_COLUMN
    )
    return faults.find_name_variants(staged_df)


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every feed column per season to detect dropped or changed columns."""
    return profiling.profile_columns(InputTables(spark, data_dir).raw)


def season_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a build's size cheaply from approximate distinct counts of matches, teams and pairings."""
    return profiling.estimate_cardinalities(
        Models(InputTables(spark, data_dir).raw).versions
    )


def stat_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of goals, statistics and odds per season."""
    return profiling.compute_measure_quantiles(
        staging.stage_matches(InputTables(spark, data_dir).raw)
    )


def merge_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per slice that merging the landed loads would read, insert, update and change."""
    preview = _build_merge_preview(spark, data_dir, with_details=True)
    return incremental.compute_merge_metrics(
        preview.before.fact,
        preview.source,
        ["match_key"],
        by=SLICE_COLUMNS,
        ignore=LOAD_METADATA_COLUMNS,
    )


def _build_merge_preview(
    spark: SparkSession, data_dir: str, with_details: bool = False
) -> MergePreview:
    inputs = InputTables(spark, data_dir)
    return MergePreview(inputs.raw, inputs.landed, with_details=with_details)
