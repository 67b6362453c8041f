"""Tests for disk usage and file cleanup on write."""

from pathlib import Path

from tests.costs import measured
from tests.rows import make_match, create_raw_df
from tests.support import assert_tables_equal, list_data_files, to_sorted_tuples
from touchline.functions.keys import with_packed_keys
from touchline.plans.raw_zone import RawZone
from touchline.plans.target import Target
from touchline.quality.checks import run_checks
from touchline.quality.suite import build_mart_suite
from touchline.scratch import remove_if_scratch, new_scratch_path
from touchline.session import create_small_df
from touchline.sources.parquet import ParquetTable
from touchline.storage import SHUFFLE_CLEANUP_CONF, shuffle_cleanup


def test_key_packing_is_lossless(spark):
    keys = [
        None,
        "",
        "ab",
        "0f" * 16,
        "0F" * 16,
        "0f" * 8,
        "0f" * 17,
        "z" * 32,
        "é" * 16,
        "\0" * 16,
    ]
    df = create_small_df(
        spark, [(key, key) for key in keys], "match_key string, copy string"
    )
    assert_tables_equal(
        with_packed_keys(df, lambda packed_df: packed_df.repartition(2)), df
    )


def test_keys_are_smaller_than_hex_strings_in_shuffle_and_on_disk(spark, tmp_path):
    df = spark.range(20_000).selectExpr("md5(string(id)) AS match_key")
    with measured(spark) as metrics:
        stored_df = ParquetTable(spark, f"{tmp_path}/keys").overwrite(df, ["match_key"])
    assert metrics.shuffled_bytes < 28 * 20_000
    assert sum(file.stat().st_size for file in list_data_files(tmp_path)) < 22 * 20_000
    assert_tables_equal(stored_df, df)


def test_write_cleans_up_shuffle_files_and_restores_conf(spark, tmp_path):
    def list_shuffle_files() -> set[Path]:
        local_dirs = (
            spark.sparkContext._jsc.sc()
            .env()
            .blockManager()
            .diskBlockManager()
            .localDirsString()
        )
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).rglob("shuffle_*.data")
        }

    files_before = list_shuffle_files()
    conf_before = spark.conf.get(SHUFFLE_CLEANUP_CONF, None)
    ParquetTable(spark, f"{tmp_path}/numbers").overwrite(
        spark.range(1000).selectExpr("-id AS n"), ["n"]
    )
    assert list_shuffle_files() <= files_before
    with shuffle_cleanup(spark):
        with shuffle_cleanup(spark):
            pass
        assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == "true"
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF, None) == conf_before


def test_only_scratch_warehouse_deletes_replaced_data(spark, tmp_path):
    scratch_target = Target.in_scratch(spark)
    persistent_target = Target(spark, str(tmp_path))
    for target, file_count in ((scratch_target, 1), (persistent_target, 2)):
        for row_count in (1, 2):
            target.store("dim_team", spark.range(row_count).coalesce(1))
        assert len(list_data_files(target.path)) == file_count and to_sorted_tuples(
            target.read("dim_team")
        ) == [(0,), (1,)]

    zone = RawZone.in_scratch(spark, create_raw_df(spark, make_match("Ash", "Birch")))
    zone.matches.upsert(create_raw_df(spark, make_match("Elm", "Fir")))
    assert list_data_files(zone.path) == list_data_files(zone.matches.path)


def test_remove_if_scratch_ignores_paths_outside_scratch_dir(spark):
    scratch_dir = Path(new_scratch_path(spark, "test"))
    sibling_dir = Path(f"{scratch_dir}-neighbour")
    for directory in (scratch_dir, sibling_dir):
        directory.mkdir()
    remove_if_scratch(str(sibling_dir))
    remove_if_scratch(f"{scratch_dir}/../{sibling_dir.name}")
    assert sibling_dir.exists()


def test_uniqueness_check_shuffles_fewer_bytes_than_hex_keys(spark):
    fact_df = spark.range(20_003).selectExpr("md5(string(id % 20000)) AS match_key")
    uniqueness_checks = [
        check
        for check in build_mart_suite()
        if check.name == "fct_match.match_key.unique"
    ]
    with measured(spark) as metrics:
        assert to_sorted_tuples(
            run_checks(uniqueness_checks, lambda name: fact_df), "failures"
        ) == [(3,)]
    assert metrics.shuffled_bytes < 32 * 20_000
