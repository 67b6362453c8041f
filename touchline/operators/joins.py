"""Joins that handle skewed keys."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import aliased_columns

# Broadcasting this many ids, slices or load timestamps takes a few tens of megabytes.
MAX_BROADCAST_KEYS = 500_000


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame of keys if it is small enough. Triggers an eager count.

    Spark considers only the size of `keys_df`, so it may otherwise shuffle a wide table just to filter it.
    """
    return F.broadcast(keys_df) if keys_df.count() <= MAX_BROADCAST_KEYS else keys_df


def null_safe_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `lookup` to `df` on `keys` using null-safe equality. The columns of `df` come first.

    Use this to join an aggregate back to its source rows. A plain join would reuse the aggregate's
    partitioning, and adaptive query execution splits a skewed key only when both sides come
    directly from a shuffle, which null-safe keys ensure.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    joined = df.join(lookup.withColumnsRenamed(aliases), F.expr(condition), how)
    return joined.drop(*aliases.values())


def join_role_playing_dimension(
    df: DataFrame,
    dimension: DataFrame,
    key_col: str,
    value_col: str,
    roles: Mapping[str, str],
) -> DataFrame:
    """Inner join `dimension` once per role, keeping only rows that match in every role.

    `roles` maps each foreign key in `df` that references the dimension's `key_col` to the output
    name for the dimension's `value_col`.
    """
    for foreign_key, output_col in roles.items():
        lookup = dimension.select(
            *aliased_columns(**{foreign_key: key_col, output_col: value_col})
        )
        df = null_safe_join(df, lookup, [foreign_key], "inner")
    return df


def as_of_join(
    df: DataFrame, states: DataFrame, key_col: str, date_col: str
) -> DataFrame:
    """Join each row to its key's latest state from a strictly earlier date, or nulls if there is none.

    `states` must have at most one row per key and date. `df` is deduplicated to the same grain
    before the union is sorted, so each key's window partition has at most two rows per date.
    """
    value_cols = [
        column for column in states.columns if column not in (key_col, date_col)
    ]
    timeline = union_by_name(
        states.select(key_col, date_col, F.struct(*value_cols).alias("_state")),
        df.select(key_col, date_col).distinct(),
    )
    window_spec = f"PARTITION BY {key_col} ORDER BY {date_col}, _state IS NOT NULL ROWS UNBOUNDED PRECEDING"
    prior_states = (
        timeline.selectExpr("*", f"last(_state, true) OVER ({window_spec}) AS _known")
        .filter("_state IS NULL")
        .select(key_col, date_col, "_known.*")
    )
    return null_safe_join(df, prior_states, [key_col, date_col])


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
