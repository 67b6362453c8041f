"""Detect data skew by finding hot keys, which have too many rows for one task."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import groupby
from math import ceil, log2

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from touchline.session import get_int_conf

HOT_KEY_ROW_THRESHOLD = 50_000

# Only the most frequent keys are treated as hot. Any other key holds less than 0.01% of the table
# and gets the same exact result from the non-skewed path.
MAX_HOT_KEYS = 10_000


@dataclass(frozen=True)
class HotKeys:
    """SQL expressions for whether a row's key is hot (`predicate`) and roughly how many tasks it needs (`excess`)."""

    predicate: str
    excess: str


def find_hot_keys(df: DataFrame, key_cols: Sequence[str]) -> HotKeys | None:
    """The keys with more than `spark.touchline.hotKeyRows` rows, or None if there are none.

    The answer only steers how work is spread and never changes a result, so it may be taken from
    a cheaper table with about the same keys.
    """
    return find_hot_keys_by(df, key_cols)[0]


def find_hot_keys_by(df: DataFrame, *groupings: Sequence[str]) -> list[HotKeys | None]:
    """Find the hot keys for several groupings of `df` in a single pass. See `find_hot_keys`."""
    threshold = get_int_conf(df.sparkSession, "hotKeyRows", HOT_KEY_ROW_THRESHOLD)
    hash_exprs = [f"xxhash64({', '.join(key_cols)})" for key_cols in groupings]
    hashed_df = df.selectExpr(
        f"posexplode(array({', '.join(hash_exprs)})) AS (place, digest)"
    )
    key_counts = hashed_df.groupBy("place", "digest").agg(F.count("*").alias("size"))
    top_keys = (
        key_counts.filter(f"size > {threshold}")
        .orderBy(F.desc("size"))
        .take(MAX_HOT_KEYS * len(groupings))
    )
    return [
        _build_hot_key_exprs(
            hash_expr,
            [key for key in top_keys if key.place == grouping_index],
            threshold,
        )
        for grouping_index, hash_expr in enumerate(hash_exprs)
    ]


def _build_hot_key_exprs(
    hash_expr: str, top_keys: Sequence[Row], threshold: int
) -> HotKeys | None:
    if not top_keys:
        return None

    def build_in_predicate(keys: Iterable[Row]) -> str:
        return f"{hash_expr} IN ({', '.join(f'{key.digest}L' for key in keys)})"

    size_buckets = groupby(
        top_keys, key=lambda key: 2 ** ceil(log2(key.size / threshold))
    )
    when_clauses = " ".join(
        f"WHEN {build_in_predicate(bucket)} THEN {skew_factor}"
        for skew_factor, bucket in size_buckets
    )
    return HotKeys(
        predicate=build_in_predicate(top_keys), excess=f"CASE {when_clauses} END"
    )
