"""Competition ranking (1, 2, 2, 4) within groups of any size.

Score columns are compared left to right, descending with nulls last. A rank is one plus the number
of higher-scoring rows, so it can be derived from the group's row counts per distinct score. The
size of that aggregate depends on score cardinality rather than on the number of rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from touchline.functions.keys import with_packed_keys
from touchline.operators.dedupe import desc_sort_exprs
from touchline.operators.joins import null_safe_join, union_by_name
from touchline.operators.skew import HotKeys
from touchline.scratch import materialize


def rank_within(
    df: DataFrame,
    group_cols: Sequence[str],
    score_cols: Sequence[str],
    rank_col: str,
    hot_keys: HotKeys | None,
) -> DataFrame:
    """Rank rows within each group, using score counts for `hot_keys` and a window function for the rest."""
    rank_expr = f"rank() OVER (PARTITION BY {', '.join(group_cols)} ORDER BY {', '.join(desc_sort_exprs(score_cols))})"
    non_skewed_df = df.filter(f"NOT {hot_keys.predicate}") if hot_keys else df
    ranked_df = with_packed_keys(
        non_skewed_df,
        lambda packed_df: packed_df.selectExpr("*", f"{rank_expr} AS {rank_col}"),
    )
    if not hot_keys:
        return ranked_df

    skewed_df = df.filter(hot_keys.predicate)
    score_ranks = materialize(
        _rank_by_counts(skewed_df, group_cols, score_cols, rank_col)
    )
    return union_by_name(
        ranked_df, null_safe_join(skewed_df, score_ranks, [*group_cols, *score_cols])
    )


def _rank_by_counts(
    df: DataFrame, group_cols: Sequence[str], score_cols: Sequence[str], rank_col: str
) -> DataFrame:
    key_cols = [*group_cols, *score_cols]
    window = f"PARTITION BY {', '.join(group_cols)} ORDER BY {', '.join(desc_sort_exprs(score_cols))}"
    cumulative_count = f"sum(count) OVER ({window} RANGE UNBOUNDED PRECEDING)"
    tie_count = f"sum(count) OVER ({window} RANGE CURRENT ROW)"
    score_counts = df.groupBy(*key_cols).count()
    return score_counts.selectExpr(
        *key_cols, f"CAST({cumulative_count} - {tie_count} + 1 AS INT) AS {rank_col}"
    )
