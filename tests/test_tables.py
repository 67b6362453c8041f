"""Tests for table upserts, schema evolution, crash recovery, locking and seeds."""

import os
import time
from pathlib import Path

import pytest

from tests.rows import create_df, make_match, create_raw_df
from tests.stops import stopped_at
from tests.support import assert_tables_equal, list_data_files, to_sorted_tuples
from touchline.operators.incremental import SchemaConflictError
from touchline.plans.raw_zone import RAW_TABLE_LAYOUT
from touchline.schemas import OFFICIAL_STANDINGS_SCHEMA, RAW_SCHEMA
from touchline.sources import keyed_table
from touchline.sources.keyed_table import KeyedTable
from touchline.sources.lock import TableLockedError, WriterLock
from touchline.sources.seeds import read_seed, write_seed

UNTOUCHED = (
    make_match("Elm", "Fir", div_code="N2", referee=""),
    make_match("Oak", "Yew", season="0102"),
    make_match("Oak", "Yew", season="", div_code=""),
)
REPLACED = (
    make_match("Ash", "Birch"),
    make_match("Birch", "Ash"),
    make_match("Ash", "Birch", season="2526"),
)
RELOADED = (
    make_match("Ash", "Fir"),
    make_match("Ash", "Fir"),
    make_match("Ash", "Oak", season="2526"),
)


def open_table(spark, base_dir: Path) -> KeyedTable:
    return KeyedTable(spark, f"{base_dir}/matches", RAW_TABLE_LAYOUT)


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    matches_table = open_table(spark, tmp_path)
    matches_table.overwrite(create_raw_df(spark, *UNTOUCHED, *REPLACED))
    return matches_table


@pytest.mark.parametrize("broadcast_limit", [keyed_table.BROADCAST_KEY_BYTES, 0])
def test_upsert_rewrites_only_affected_partitions(
    spark, table, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(keyed_table, "BROADCAST_KEY_BYTES", broadcast_limit)
    unaffected_files = list_data_files(f"{table.path}/_period=2001")
    table.upsert(create_raw_df(spark, *RELOADED))
    assert_tables_equal(table.read(), create_raw_df(spark, *UNTOUCHED, *RELOADED))
    assert (
        unaffected_files
        and list_data_files(f"{table.path}/_period=2001") == unaffected_files
    )
    assert not list_data_files(f"{table.work_path}/staged")
    retired_df = spark.read.parquet(
        f"{table.work_path}/retired", recursiveFileLookup=True
    )
    assert_tables_equal(
        retired_df.filter("div_code = 'N1'"), create_raw_df(spark, *REPLACED)
    )


def test_bucket_count_is_fixed_until_table_is_overwritten(spark, table, configure):
    configure("spark.touchline.bucketBytes", 100)
    table.upsert(create_raw_df(spark, *RELOADED))
    assert_tables_equal(table.read(), create_raw_df(spark, *UNTOUCHED, *RELOADED))
    table.overwrite(table.read())
    assert_tables_equal(
        table.lookup(create_raw_df(spark, *RELOADED)), create_raw_df(spark, *RELOADED)
    )
    assert table.read().count() == 6
    assert len(list(Path(table.path, "_period=2026").iterdir())) == 2


def test_evolve_rejects_directory_with_unmanaged_files(spark, tmp_path):
    create_raw_df(spark, *REPLACED).write.parquet(f"{tmp_path}/matches")
    files_before = list_data_files(tmp_path)
    with pytest.raises(FileExistsError):
        open_table(spark, tmp_path).evolve(RAW_SCHEMA)
    assert list_data_files(tmp_path) == files_before


@pytest.mark.parametrize(
    ("step", "call", "survives"), [("_mark_ready", 1, False), ("_define", 2, True)]
)
def test_interrupted_initial_write_is_atomic(spark, tmp_path, step, call, survives):
    table = open_table(spark, tmp_path)
    with stopped_at(table, step, call=call):
        table.overwrite(create_raw_df(spark, *UNTOUCHED))
    reopened_table = open_table(spark, tmp_path)
    reopened_table.upsert(create_raw_df(spark, *RELOADED))
    assert_tables_equal(
        reopened_table.read(),
        create_raw_df(spark, *RELOADED, *(UNTOUCHED if survives else ())),
    )


def test_delete_can_empty_a_partition(spark, table):
    table.delete(create_raw_df(spark, *REPLACED))
    assert_tables_equal(table.read(), create_raw_df(spark, *UNTOUCHED))


def test_schema_evolution_is_additive_and_idempotent(spark, tmp_path, caplog):
    table = open_table(spark, tmp_path)
    table.overwrite(
        create_raw_df(spark, *REPLACED).selectExpr(
            "* EXCEPT (referee)", "'old' AS legacy"
        )
    )
    files_before = list_data_files(table.path)
    assert table.evolve(RAW_SCHEMA) == ["referee"]
    assert table.evolve(RAW_SCHEMA) == []
    assert caplog.text.count("added column referee") == 1
    assert list_data_files(table.path) == files_before
    assert (
        to_sorted_tuples(spark.read.parquet(table.path), "referee", "legacy")
        == [(None, "old")] * 3
    )
    with pytest.raises(SchemaConflictError):
        table.upsert(create_raw_df(spark, *RELOADED).selectExpr("*", "1 AS legacy"))


def test_upsert_interrupted_before_ready_marker_leaves_table_unchanged(
    spark, table, tmp_path
):
    with stopped_at(table, "_mark_ready"):
        table.upsert(create_raw_df(spark, *RELOADED))
    with open_table(spark, tmp_path).locked():
        assert_tables_equal(table.read(), create_raw_df(spark, *UNTOUCHED, *REPLACED))


def test_next_writer_completes_interrupted_commit_exactly_once(spark, table, tmp_path):
    # Worst-case crash point: one partition has been swapped, and another is retired but not yet replaced.
    with stopped_at(table, "_retire", "after", call=2):
        table.upsert(create_raw_df(spark, *RELOADED))
    assert not list_data_files(f"{table.path}/_period=2026")

    reopened_table = open_table(spark, tmp_path)
    with reopened_table.locked():
        assert_tables_equal(
            reopened_table.read(), create_raw_df(spark, *UNTOUCHED, *RELOADED)
        )
    reopened_table.upsert(create_raw_df(spark, *REPLACED))
    with reopened_table.locked():
        assert_tables_equal(
            reopened_table.read(), create_raw_df(spark, *UNTOUCHED, *REPLACED)
        )


def test_lock_rejects_concurrent_writer(spark, table, tmp_path, configure):
    configure("spark.touchline.lock.waitSeconds", 0)
    with table.locked(), pytest.raises(TableLockedError):
        open_table(spark, tmp_path).upsert(create_raw_df(spark, *RELOADED))
    with open_table(spark, tmp_path).locked():
        assert_tables_equal(table.read(), create_raw_df(spark, *UNTOUCHED, *REPLACED))


def test_stale_lease_expires_and_active_lease_is_renewed(spark, tmp_path, configure):
    configure("spark.touchline.lock.waitSeconds", 0)
    configure("spark.touchline.lock.leaseSeconds", 3)
    stale_lease = tmp_path / "abandoned"
    stale_lease.touch()
    os.utime(stale_lease, (0, time.time() - 60))
    with WriterLock(spark, str(tmp_path)) as lock:
        time.sleep(3.5)
        lock.confirm()
        with pytest.raises(TableLockedError), WriterLock(spark, str(tmp_path)):
            pass
    assert stale_lease.exists()


def test_lease_tolerates_transient_renewal_failure(
    spark, tmp_path, configure, monkeypatch
):
    def fail_once(path: str) -> None:
        monkeypatch.undo()
        raise OSError("the store is briefly away")

    configure("spark.touchline.lock.leaseSeconds", 4)
    with WriterLock(spark, str(tmp_path)) as lock:
        monkeypatch.setattr(lock._files, "touch", fail_once)
        time.sleep(4.5)
        lock.confirm()


def test_seed_round_trip_preserves_special_characters(spark, tmp_path):
    names = [
        'Elm, "B"',
        "Fir's \\",
        "",
        " padded\t",
        "Oak\nTown",
        "Oak\r\nTown",
        "#1",
        "null",
        "Ёлка",
    ]
    base_row = {
        "season": "0102",
        "div_code": "#N",
        "position": 1,
        "points": 3,
        "goal_difference": -2,
    }
    standings_df = create_df(
        spark,
        OFFICIAL_STANDINGS_SCHEMA,
        *({**base_row, "team_name": name} for name in names),
    )
    write_seed(standings_df, str(tmp_path / "seed"))
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_seed(standings_df.limit(1), str(tmp_path / "seed"))
    assert_tables_equal(
        read_seed(spark, str(tmp_path / "seed"), OFFICIAL_STANDINGS_SCHEMA),
        standings_df,
    )


def test_read_seed_rejects_reordered_columns(spark, tmp_path):
    seed_path = tmp_path / "seed.csv"
    seed_path.write_text(
        "season,div_code,points,team_name,position,goal_difference\n2425,N1,80,Ash,1,40\n"
    )
    with pytest.raises(Exception, match="CSV header does not conform|FAILED_READ_FILE"):
        read_seed(spark, str(seed_path), OFFICIAL_STANDINGS_SCHEMA).collect()
