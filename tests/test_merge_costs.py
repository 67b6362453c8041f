"""Tests that writes with too many keys to broadcast shuffle little more than the changed rows."""

import pytest

from tests.costs import measured
from tests.support import assert_tables_equal, to_sorted_tuples
from touchline.operators.sieve import split_by_bloom_filter
from touchline.sources import keyed_table
from touchline.sources.keyed_table import KeyedTable, TableLayout


@pytest.fixture(autouse=True)
def large_tables(monkeypatch, configure):
    monkeypatch.setattr(keyed_table, "BROADCAST_KEY_BYTES", 0)
    monkeypatch.setattr(keyed_table, "SMALL_TABLE_BYTES", 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


def create_versioned_df(spark, num_rows: int, version_expr: str):
    return spark.range(num_rows).selectExpr(
        "nullif(id, 0) AS id", f"{version_expr} AS version"
    )


def test_bloom_filter_split_preserves_rows_with_few_false_positives(spark):
    df = create_versioned_df(spark, 30_000, "0")
    keys_df = df.filter("id IS NULL OR id < 20000").selectExpr("int(id) AS id")
    candidates_df, unmatched_df = split_by_bloom_filter(df, keys_df, ["id"], 20_000)
    assert_tables_equal(candidates_df.union(unmatched_df), df)
    assert unmatched_df.filter("id >= 20000").count() == unmatched_df.count() > 9_000


@pytest.mark.parametrize("freedom", [{"bucket_by": "id"}, {"may_overlap": True}])
def test_merge_does_not_shuffle_unchanged_rows(spark, tmp_path, freedom):
    table = KeyedTable(
        spark, f"{tmp_path}/numbers", TableLayout(("id",), ("id",), **freedom)
    )
    table.overwrite(create_versioned_df(spark, 20_000, "0"))
    expected_df = create_versioned_df(spark, 20_001, "int(id % 100 = 0)")
    with measured(spark) as costs:
        assert table.merge(expected_df.filter("version = 1")) == (201, 1, 200)
    assert costs.shuffled_rows < 10_000
    assert_tables_equal(table.read(), expected_df)


def test_update_preserves_range_partitioning_with_one_shuffle(
    spark, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    table = KeyedTable(spark, f"{tmp_path}/numbers", TableLayout(("id",), ("id",)))
    table.overwrite(create_versioned_df(spark, 20_000, "0"))
    expected_df = create_versioned_df(spark, 20_000, "int(id % 100 = 0)")
    with measured(spark) as costs:
        table.update(
            expected_df.filter("version = 1"),
            lambda df: df.selectExpr("id", "version + 1 AS version"),
        )
    assert costs.shuffled_rows < 30_000
    assert_tables_equal(table.read(), expected_df)
    files_df = table.read().selectExpr(
        "input_file_name() AS file", "id AS low", "id AS high"
    )
    ranges = to_sorted_tuples(
        files_df.groupBy("file").agg({"low": "min", "high": "max"}),
        "min(low)",
        "max(high)",
    )
    assert len(ranges) > 1 and all(
        prev[1] < curr[0] for prev, curr in zip(ranges, ranges[1:], strict=False)
    )


def test_merge_does_not_shuffle_replaced_rows_and_preserves_unmatched_rows(
    spark, tmp_path
):
    table = KeyedTable(
        spark, f"{tmp_path}/numbers", TableLayout(("id",), ("id",), may_overlap=True)
    )
    long_text = "concat(sha2(string(id), 512), sha2(string(-id), 512))"
    table.overwrite(create_versioned_df(spark, 20_000, long_text))
    expected_df = create_versioned_df(
        spark, 20_010, f"if(id % 2 = 0 OR id >= 20000, 'new', {long_text})"
    )
    with measured(spark) as costs:
        assert table.merge(expected_df.filter("version = 'new'")) == (
            10_010,
            10,
            10_000,
        )
    assert costs.shuffled_bytes < 100 * 10_000
    assert_tables_equal(table.read(), expected_df)


@pytest.mark.parametrize("unique", [True, False])
def test_merge_counts_all_rows_with_duplicate_or_null_keys(spark, tmp_path, unique):
    table = KeyedTable(
        spark,
        f"{tmp_path}/numbers",
        TableLayout(("id",), ("id",), bucket_by="id", unique=unique),
    )
    table.overwrite(
        create_versioned_df(spark, 2, "0").union(create_versioned_df(spark, 2, "1"))
    )
    source_df = create_versioned_df(spark, 5, "2").union(
        create_versioned_df(spark, 5, "3")
    )
    assert table.merge(source_df) == (10, 6, 4)
    assert_tables_equal(table.read(), source_df)


def test_delete_with_different_key_type_removes_only_exact_matches(spark, tmp_path):
    table = KeyedTable(
        spark, f"{tmp_path}/numbers", TableLayout(("id",), ("id",), may_overlap=True)
    )
    table.overwrite(create_versioned_df(spark, 4, "0"))
    table.delete(spark.sql("SELECT explode(array(1.0D, 2.5D, 1e30D)) AS id"))
    assert_tables_equal(
        table.read(), create_versioned_df(spark, 4, "0").filter("NOT id <=> 1")
    )
