"""Generic data quality rules. Each identifies violations, so an empty result means a pass.

Row-level rules are SQL predicates, so all of a table's rules can be counted in one scan; use
`df.where(predicate)` to list the violations. The other rules return violations as a DataFrame.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from touchline.functions.columns import (
    matching_labels,
    literal,
    aliased_columns,
    is_in,
    unpivot,
    is_between,
)
from touchline.operators.incremental import compare_rows
from touchline.operators.joins import null_safe_join, union_by_name
from touchline.operators.sieve import split_by_bloom_filter
from touchline.scratch import materialize


def is_null(column: str) -> str:
    return f"{column} IS NULL"


def are_equal(column: str, other_column: str) -> str:
    return f"{column} = {other_column}"


def is_out_of_range(column: str, bounds: tuple[float, float]) -> str:
    """Build a predicate matching values outside the inclusive bounds. Nulls are not violations."""
    return f"NOT {is_between(column, bounds)}"


def find_null_values(
    df: DataFrame, required_columns: Sequence[str], keep_columns: Sequence[str]
) -> DataFrame:
    """Return `keep_columns` and `column_name` for each null in a required column."""
    null_columns_expr = matching_labels(
        {column: is_null(column) for column in required_columns}
    )
    return df.selectExpr(*keep_columns, f"explode({null_columns_expr}) AS column_name")


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return (value, row_count) for each non-null value of `column`."""
    non_null_df = df.filter(f"{column} IS NOT NULL")
    return non_null_df.groupBy(*aliased_columns(value=column)).agg(
        *aliased_columns(row_count="count(*)")
    )


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the non-null values that occur more than once, with their counts."""
    return value_counts(df, column).filter("row_count > 1")


def find_unexpected_values(
    df: DataFrame, column: str, accepted_values: Sequence[str] | DataFrame
) -> DataFrame:
    """Count each value not in `accepted_values`, a list or single-column DataFrame. Nulls are not violations."""
    if isinstance(accepted_values, DataFrame):
        return value_counts(df, column).join(
            accepted_values.toDF("value"), "value", "left_anti"
        )
    return value_counts(df.filter(f"NOT {is_in(column, accepted_values)}"), column)


def find_out_of_range_values(
    df: DataFrame,
    bounds_by_column: Mapping[str, tuple[float, float]],
    keep_columns: Sequence[str],
) -> DataFrame:
    """Return `keep_columns` and (column_name, value) for each value outside its column's bounds."""
    predicates = {
        column: is_out_of_range(column, bounds)
        for column, bounds in bounds_by_column.items()
    }
    violation_exprs = (
        {
            "column_name": literal(column),
            "value": f"if({predicate}, CAST({column} AS DOUBLE), NULL)",
        }
        for column, predicate in predicates.items()
    )
    invalid_df = df.filter(" OR ".join(predicates.values()))
    return invalid_df.selectExpr(*keep_columns, unpivot(violation_exprs)).filter(
        "value IS NOT NULL"
    )


def find_orphaned_rows(
    df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return rows whose non-null `foreign_key` has no matching `parent_key` in `parent_df`."""
    parent_keys_df = parent_df.select(*aliased_columns(**{foreign_key: parent_key}))
    return null_safe_join(
        df.filter(f"{foreign_key} IS NOT NULL"),
        parent_keys_df,
        [foreign_key],
        "left_anti",
    )


def find_orphaned_values(
    df: DataFrame, parent_keys: Mapping[str, DataFrame], keep_columns: Sequence[str]
) -> DataFrame:
    """Return `keep_columns` and (column_name, value) for each foreign key value missing from its parent.

    Each parent is a single-column DataFrame. `df` is computed once. Only its distinct values are checked
    against the parents, and a Bloom filter limits the shuffle to rows that may contain a missing key.
    """
    materialized_df = materialize(
        df.select(*dict.fromkeys([*keep_columns, *parent_keys]))
    )
    foreign_keys_df = materialized_df.selectExpr(
        *keep_columns,
        unpivot({"column_name": literal(name), "value": name} for name in parent_keys),
    )
    parent_keys_df = union_by_name(
        *(
            keys_df.toDF("value").select(
                "*", *aliased_columns(column_name=literal(name))
            )
            for name, keys_df in parent_keys.items()
        )
    )
    foreign_keys_df = foreign_keys_df.filter("value IS NOT NULL")
    join_keys = ["column_name", "value"]
    missing_keys_df = materialize(
        foreign_keys_df.select(*join_keys)
        .distinct()
        .join(parent_keys_df, join_keys, "left_anti")
    )
    candidates_df, _ = split_by_bloom_filter(
        foreign_keys_df, missing_keys_df, join_keys, missing_keys_df.count()
    )
    return null_safe_join(candidates_df, missing_keys_df, join_keys, "left_semi")


def check_group_sizes(
    df: DataFrame, column: str, min_rows: int, exempt: str
) -> DataFrame:
    """Return each group's `row_count` and `status`. Groups below `min_rows` fail, except the `exempt` group."""
    status_expr = f"""CASE WHEN {column} = {literal(exempt)} THEN 'exempt'
                      WHEN count(*) < {min_rows} THEN 'fail' ELSE 'pass' END"""
    return df.groupBy(column).agg(
        *aliased_columns(row_count="count(*)", status=status_expr)
    )


def find_row_count_mismatch(
    df: DataFrame, source_df: DataFrame, factor: int = 1
) -> DataFrame:
    """Return one row with both counts, unless `df` has exactly `factor` times as many rows as `source_df`."""
    tagged_df = union_by_name(
        df.selectExpr("false AS is_source"), source_df.selectExpr("true AS is_source")
    )
    count_exprs = aliased_columns(
        row_count="count_if(NOT is_source)", source_rows="count_if(is_source)"
    )
    return tagged_df.select(*count_exprs).filter(f"row_count != {factor} * source_rows")


def find_unbalanced_groups(
    df: DataFrame, group_columns: Sequence[str], column_pairs: Mapping[str, str]
) -> DataFrame:
    """Return groups where any pair of columns has unequal sums, along with all the sums."""
    sum_exprs = {
        column: f"sum({column})" for pair in column_pairs.items() for column in pair
    }
    is_unbalanced = " OR ".join(
        f"{left} != {right}" for left, right in column_pairs.items()
    )
    return (
        df.groupBy(*group_columns)
        .agg(*aliased_columns(**sum_exprs))
        .filter(is_unbalanced)
    )


def find_mismatches(
    df: DataFrame,
    reference_df: DataFrame,
    scope_columns: Sequence[str],
    keys: Sequence[str],
) -> DataFrame:
    """Return the keys where `df` differs from `reference_df`, within the scopes present in `reference_df`.

    The output has the schema of `compare_rows`, with `reference_df` as the `old` side.
    """
    in_scope_df = null_safe_join(
        df, reference_df.select(*scope_columns).distinct(), scope_columns, "left_semi"
    )
    diff_df = compare_rows(
        reference_df, in_scope_df.select(*reference_df.columns), [*scope_columns, *keys]
    )
    return diff_df.filter("change != 'same'")
