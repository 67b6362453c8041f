"""Tests that large-table code paths match small-table results without shuffling most rows."""

from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tests.costs import measured
from tests.rows import make_fixture, make_match, create_raw_df
from tests.support import assert_tables_equal, list_data_files, to_sorted_tuples
from touchline.cli import discover_queries
from touchline.models.derived import Models, MaterializedModels
from touchline.models.staging import stage_matches_for_write, stage_matches
from touchline.plans.build import BuildOptions, Checks, build_warehouse
from touchline.plans.fact import build_fact
from touchline.plans.raw_zone import RAW_TABLE_LAYOUT, RawZone, preview_landed_loads
from touchline.plans.target import FACT_LAYOUT, Target
from touchline.quality.faults import split_quarantine
from touchline.schemas import FIXTURE_SCHEMA
from touchline.scratch import materialize
from touchline.sources.inputs import InputTables
from touchline.sources.parquet import ParquetTable
from touchline.storage import in_small_tasks

MATCHES = 20_000

# Lower bound on the bytes needed to shuffle these rows once with all columns.
SINGLE_SHUFFLE_BYTES = 80 * MATCHES


@pytest.fixture(autouse=True)
def large_tables(configure):
    configure("spark.touchline.smallTableBytes", 0)


@pytest.fixture(scope="module")
def raw(spark) -> DataFrame:
    """Generate distinct matches across 50 divisions and 60 days."""
    stat_columns = (
        f"{side}_{name}"
        for side in ("home", "away")
        for name in ("shots", "corners", "fouls", "yellows")
    )
    column_exprs = {
        "home_team": "concat('Home ', id)",
        "away_team": "concat('Away ', id * 7919 % 20011)",
        "match_date": "date_add(match_date, int(id % 60))",
        "div_code": "concat('D', id DIV 400)",
        **{name: f"string(pmod(hash(id, '{name}'), 20))" for name in stat_columns},
    }
    template_df = create_raw_df(spark, make_match("Ash", "Birch"))
    df = spark.range(0, MATCHES, numPartitions=2).crossJoin(template_df)
    return materialize(
        df.selectExpr(
            *(
                f"{column_exprs.get(name, name)} AS {name}"
                for name in template_df.columns
            )
        )
    )


def build_full_fact(raw_df: DataFrame) -> DataFrame:
    return Models(raw_df, with_details=True).fact


def assert_sorted_files(directory: str | Path, sort_columns: tuple[str, ...]) -> None:
    assert list_data_files(directory)
    for file in list_data_files(directory):
        table = pq.ParquetFile(file).read(sort_columns).select(sort_columns)
        assert [tuple(row.values()) for row in table.to_pylist()] == to_sorted_tuples(
            table
        )


def test_merge_copies_unchanged_rows_in_order_without_shuffle(spark, raw):
    target = Target.in_scratch(spark)
    target.fact.overwrite(build_full_fact(raw))
    corrected_df = raw.replace("D7", "E7", "div_code")
    with measured(spark) as metrics:
        assert target.fact.merge(
            build_full_fact(corrected_df.filter("div_code = 'E7'"))
        ) == (400, 0, 400)
    assert metrics.shuffled_rows < MATCHES / 4
    assert_tables_equal(target.fact.read(), build_full_fact(corrected_df))
    assert_sorted_files(target.fact.path, FACT_LAYOUT.sort_by)


def test_in_small_tasks_restores_partition_count_on_exit(spark, raw, configure):
    def count_partitions() -> int:
        return raw.select("season").rdd.getNumPartitions()

    configure("spark.touchline.taskBytes", 10_000)
    baseline_count = count_partitions()
    with in_small_tasks(spark):
        assert count_partitions() > 2 * baseline_count
    assert count_partitions() == baseline_count


def test_build_stages_and_writes_fact_without_full_shuffle(spark, raw, tmp_path):
    table = ParquetTable(spark, f"{tmp_path}/raw")
    target = Target.in_scratch(spark)
    table.append(raw)
    table.append(raw.filter("div_code = 'D7'").replace("D7", "E7", "div_code"))
    with measured(spark) as metrics:
        build_warehouse(
            target, table, BuildOptions(models=["stg_matches", "fct_match"])
        )
    assert metrics.shuffled_bytes < SINGLE_SHUFFLE_BYTES / 2
    assert_tables_equal(
        target.fact.read(), build_full_fact(raw.replace("D7", "E7", "div_code"))
    )
    assert_sorted_files(target.fact.path, FACT_LAYOUT.sort_by)


def test_large_table_staging_selects_same_row_versions(spark, odd_data):
    extra_matches_df = create_raw_df(
        spark,
        make_match("Ash", "Elm"),
        make_match("Elm", "Ash"),
        make_match("Ash", "Elm", loaded=5),
    )
    df = InputTables(spark, odd_data).raw.union(extra_matches_df.replace("Ash", None))
    assert_tables_equal(stage_matches_for_write(df), stage_matches(df))


def assert_clustered_by_date_and_team(team_matches_df: DataFrame) -> None:
    directory = Path(team_matches_df.inputFiles()[0].removeprefix("file://")).parent
    assert_sorted_files(directory, ("match_date", "team_key", "match_key"))
    dates_per_file = (
        pq.read_table(file)["match_date"].to_pylist()
        for file in list_data_files(directory)
    )
    date_ranges = sorted((dates[0], dates[-1]) for dates in dates_per_file)
    assert len(date_ranges) > 1 and all(
        earlier[1] <= later[0] for earlier, later in pairwise(date_ranges)
    )


def test_team_match_build_shuffles_each_match_once(spark, raw, tmp_path, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    target = Target.in_scratch(spark)
    target.fact.overwrite(build_full_fact(raw))
    with measured(spark) as metrics:
        build_warehouse(
            target,
            ParquetTable(spark, str(tmp_path)),
            BuildOptions(models=["fct_team_match"]),
        )
    assert metrics.shuffled_rows < 1.1 * MATCHES
    assert_tables_equal(
        target.read("fct_team_match"), Models(raw, with_details=True).team_matches
    )
    assert_clustered_by_date_and_team(target.read("fct_team_match"))


def test_raw_table_is_copied_without_shuffle(spark, raw):
    with measured(spark) as metrics:
        zone = RawZone.in_scratch(spark, raw)
    assert metrics.shuffled_rows == 0
    assert_tables_equal(zone.matches.read(), raw)
    assert_sorted_files(zone.matches.path, RAW_TABLE_LAYOUT.sort_by)


def test_raw_table_with_many_buckets_writes_one_file_per_bucket(spark, raw, configure):
    configure("spark.touchline.bucketBytes", 20_000)
    files = list_data_files(RawZone.in_scratch(spark, raw).path)
    assert len(files) == len({file.parent for file in files}) > 8


def test_build_fact_from_raw_avoids_full_shuffle(spark, raw):
    target = Target.in_scratch(spark)
    with measured(spark) as metrics:
        build_fact(target, raw)
    assert metrics.shuffled_bytes < SINGLE_SHUFFLE_BYTES / 2
    assert_tables_equal(target.fact.read(), build_full_fact(raw))


def test_unparseable_goals_in_single_version_match_fail_build(spark, raw):
    invalid_df = create_raw_df(
        spark, {**make_match("Ash", "Birch"), "ft_home_goals": "3.0"}
    )
    target = Target.in_scratch(spark)
    with pytest.raises(Exception, match=r"3\.0"):
        build_fact(target, raw.union(materialize(invalid_df)))
    assert not target.fact.exists()


def test_logged_merge_shuffles_source_only_for_layout(spark, raw):
    target = Target.in_scratch(spark)
    with measured(spark) as overwrite_metrics:
        target.fact.overwrite(build_full_fact(raw))
    target.fact.overwrite(build_full_fact(raw.filter("div_code = 'D7'")))
    with measured(spark) as metrics:
        assert build_fact(target, raw)[1:] == (MATCHES, MATCHES - 400, 400)
    assert metrics.shuffled_bytes < 0.8 * overwrite_metrics.shuffled_bytes
    assert to_sorted_tuples(target.run_log.read(), "row_count") == [(MATCHES,)]


def test_upsert_replaces_slices_without_shuffling_rows(spark, raw):
    zone = RawZone.in_scratch(spark, raw.filter("div_code < 'D3'"))
    with measured(spark) as metrics:
        zone.matches.upsert(raw.filter("div_code >= 'D2'"))
    assert metrics.shuffled_rows < MATCHES / 20
    assert_tables_equal(zone.matches.read(), raw)
    assert_sorted_files(zone.matches.path, RAW_TABLE_LAYOUT.sort_by)


def test_quarantine_division_lookup_does_not_shuffle_matches(spark, raw, configure):
    staged_df = materialize(stage_matches(raw))
    divisions_df = materialize(
        raw.select("div_code").distinct().filter("div_code != 'D7'")
    )
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    with measured(spark) as metrics:
        assert [df.count() for df in split_quarantine(staged_df, divisions_df)] == [
            MATCHES - 400,
            400,
        ]
    assert metrics.shuffled_rows < MATCHES / 20


def test_team_matches_are_clustered_from_raw_without_shuffling_keys(
    spark, raw, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    raw.write.parquet(f"{tmp_path}/raw_matches.parquet")
    with measured(spark) as metrics:
        team_matches_df = discover_queries()["fct_team_match"](spark, str(tmp_path))
    assert metrics.shuffled_bytes < 1.5 * SINGLE_SHUFFLE_BYTES
    assert_tables_equal(team_matches_df, Models(raw, with_details=True).team_matches)
    assert_clustered_by_date_and_team(team_matches_df)


def test_initial_landing_upsert_does_not_shuffle(spark, raw):
    zone = RawZone.in_scratch(spark)
    with measured(spark) as metrics:
        zone.landing.upsert(raw)
    assert metrics.shuffled_rows == 0
    assert_tables_equal(zone.landing.read(), raw)


def test_build_with_quarantine_writes_fact_without_full_shuffle(
    spark, raw, tmp_path, configure
):
    table = ParquetTable(spark, f"{tmp_path}/raw")
    target = Target.in_scratch(spark)
    table.append(raw)
    checks = Checks(
        tables={
            "divisions": materialize(
                raw.select("div_code").distinct().filter("div_code != 'D7'")
            )
        }
    )
    options = BuildOptions(
        checks,
        stop_on_failure=True,
        quarantine=True,
        models=["stg_matches", "fct_match"],
    )
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    with measured(spark) as metrics:
        build_warehouse(target, table, options)
    assert metrics.shuffled_bytes < SINGLE_SHUFFLE_BYTES / 2
    assert_tables_equal(
        target.fact.read(), build_full_fact(raw.filter("div_code != 'D7'"))
    )


def test_materializing_fact_for_forecast_shuffles_only_hashes(spark, raw):
    with measured(spark) as metrics:
        fact_df = MaterializedModels(raw).fact
    assert metrics.shuffled_bytes < 20 * MATCHES
    assert_tables_equal(fact_df, Models(raw).fact)


def test_merging_large_source_shuffles_only_keys(spark, raw):
    target = Target.in_scratch(spark)
    source_df = materialize(build_full_fact(raw))
    target.fact.overwrite(source_df.filter("div_code = 'D7'").drop("referee"))
    with measured(spark) as metrics:
        assert target.fact.merge(source_df) == (MATCHES, MATCHES - 400, 400)
    assert metrics.shuffled_bytes < SINGLE_SHUFFLE_BYTES / 2
    assert_tables_equal(target.fact.read().select(*source_df.columns), source_df)
    assert_sorted_files(target.fact.path, FACT_LAYOUT.sort_by)


def test_preview_landed_loads_replaces_slices_without_shuffling_rows(
    spark, raw, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    with measured(spark) as metrics:
        preview_df = materialize(
            preview_landed_loads(
                raw.filter("div_code < 'D3'"), raw.filter("div_code >= 'D2'")
            )
        )
    assert metrics.shuffled_rows < MATCHES / 20
    assert_tables_equal(preview_df, raw)


def test_build_with_quarantine_writes_each_staged_match_once(spark, raw, tmp_path):
    table = ParquetTable(spark, f"{tmp_path}/raw")
    target = Target.in_scratch(spark)
    table.append(raw)
    table.append(raw.filter("div_code = 'D7'").replace("D7", "E7", "div_code"))
    checks = Checks(
        tables={"divisions": materialize(raw.select("div_code").distinct())}
    )
    with measured(spark) as metrics:
        build_warehouse(
            target, table, BuildOptions(checks, quarantine=True, models=["stg_matches"])
        )
    assert metrics.written_rows < 1.1 * MATCHES
    assert_tables_equal(
        target.clean.read(), stage_matches(raw.filter("div_code != 'D7'"))
    )
    assert (
        to_sorted_tuples(target.quarantine.read(), "div_code", "reasons")
        == [("E7", "unknown_division")] * 400
    )
