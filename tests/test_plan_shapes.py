"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.rows import at
from tests.support import assert_tables_equal
from touchline.cli import discover_queries
from touchline.models.derived import Models, MaterializedModels
from touchline.models.form import team_form
from touchline.operators.joins import null_safe_join
from touchline.operators.timelines import Timeline
from touchline.plans.fact import stage_recent
from touchline.scratch import ScratchSpace
from touchline.sources.feed import scan_feed
from touchline.sources.inputs import InputTables


@pytest.fixture
def inputs(spark, odd_data, configure) -> InputTables:
    configure("spark.sql.maxMetadataStringLength", 5000)
    return InputTables(spark, odd_data)


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, executed: bool = False) -> str:
        if executed:
            df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


def test_scan_feed_avoids_python_udfs_and_shuffles_only_large_files(
    inputs, plan_of, configure
):
    plan = plan_of(scan_feed(inputs.downloads))
    expected = scan_feed(inputs.downloads).toArrow()
    assert not re.search("Python|Pandas", plan)
    small_file_plan, large_file_plan = plan.split("Exchange")
    assert (
        small_file_plan.count("FileScan") == large_file_plan.count("FileScan") == 1
        and "NOT coalesce((octet_length" not in large_file_plan
    )

    configure("spark.touchline.longFileBytes", 150)
    assert_tables_equal(scan_feed(inputs.downloads), expected)


def test_staging_partially_deduplicates_before_single_shuffle(inputs, plan_of):
    plan = plan_of(Models(inputs.raw).fact)
    assert plan.count("Exchange") == 1 and "Join" not in plan
    assert re.search(r"Exchange.*WindowGroupLimit.*Partial", plan, re.DOTALL)
    assert "home_shots" not in plan


def test_watermark_filter_is_pushed_down_to_scan(inputs, plan_of):
    plan = plan_of(stage_recent(inputs.raw, at(0)))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThan\(_loaded_at", plan)


def test_non_skewed_slices_are_ranked_without_join(inputs, plan_of):
    plan = plan_of(Models(inputs.raw).standings)
    assert (
        plan.count("Exchange") == 1 and "Join" not in plan and "raw_matches" not in plan
    )


def test_form_reads_raw_once_even_with_hot_keys(spark, inputs, configure):
    configure("spark.touchline.hotKeyRows", 12)
    with ScratchSpace(spark, "test") as scratch:
        team_matches_df = MaterializedModels(scratch.keep(inputs.raw)).team_matches
    # The scratch copy of the raw data has been deleted, so a second scan would fail.
    assert len(team_form(team_matches_df).collect()) == team_matches_df.count()


def test_form_and_season_totals_share_one_shuffle(inputs, plan_of):
    assert plan_of(team_form(Models(inputs.raw).team_matches)).count("Exchange") == 3


def test_hot_key_is_distributed_across_partitions(spark, configure):
    configure("spark.touchline.hotKeyRows", 100)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = spark.range(8000).selectExpr("'hot' AS key", "id / 8000 AS time")
    timeline = Timeline("key", ("time",), day="time").sized_by(skewed_df)
    result_df = timeline.trailing(skewed_df, 1, include_current=True, seen="count(*)")
    partition_sizes = [
        size
        for _, size in result_df.groupBy(F.spark_partition_id()).sum("seen").collect()
    ]
    assert sum(partition_sizes) == 8000 and max(partition_sizes) < 2000


def test_aqe_splits_skewed_join_with_aggregate(spark, configure, plan_of):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = spark.range(0, 40000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, id, NULL) AS key", "id"
    )
    assert "skew=true" in plan_of(
        null_safe_join(df, df.groupBy("key").count(), ["key"]), executed=True
    )


@pytest.mark.parametrize("name", ["team_name_variants", "upcoming_fixture_form"])
def test_reports_avoid_cross_joins_and_python_udfs(spark, odd_data, plan_of, name):
    plan = plan_of(discover_queries()[name](spark, odd_data))
    assert not re.search("Cartesian|NestedLoop|Python|Pandas", plan)
