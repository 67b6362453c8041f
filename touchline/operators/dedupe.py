"""Deduplication and top-N selection by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def desc_sort_exprs(columns: Sequence[str]) -> list[str]:
    """Return descending sort expressions, with nulls last."""
    return [f"{column} DESC" for column in columns]


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first `n` rows per key according to `order_by`, numbered from 1 in `rank_col`.

    Spark applies the limit within each input partition before the shuffle, so even a heavily
    skewed key shuffles at most `n` rows per partition.
    """
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)})"
    return df.selectExpr("*", f"{row_number_expr} AS {rank_col}").filter(
        f"{rank_col} <= {n}"
    )


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key according to `order_by`."""
    return top_n_per_key(df, keys, order_by, 1, "_place").drop("_place")


def deduplicate_by_precedence(
    df: DataFrame, keys: Sequence[str], precedence_cols: Sequence[str]
) -> DataFrame:
    """Keep the row with the greatest `precedence_cols` values for each key, compared left to right."""
    return first_row_per_key(df, keys, desc_sort_exprs(precedence_cols))
