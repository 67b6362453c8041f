"""Find strings within an edit distance of one without comparing every pair."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from touchline.scratch import materialize


def find_pairs_within_one_edit(
    df: DataFrame, group_cols: Sequence[str], member: str, text: str
) -> DataFrame:
    """Return the pairs of members in each group whose `text` has a Levenshtein distance of at most one.

    An edit inserts, deletes or replaces one code point. `df` must have one row per group and member.
    The result has the group columns, the two rows as structs `a` and `b` (`a` has the smaller member)
    and their `distance`.

    Each text is indexed by every pattern formed by placing a wildcard on or between its characters.
    Two texts share a pattern if and only if they are within one edit, so the self-join produces only
    matching pairs and its size does not depend on the group size. The join shuffles only hashes, and
    the candidate pairs are verified afterwards.
    """
    group_sql = ", ".join(group_cols)
    records = materialize(df).selectExpr(
        "*", f"xxhash64({group_sql}, {member}) AS _id", "struct(*) AS _row"
    )

    def build_patterns_expr(last_position: str, wildcard_width: int) -> str:
        pattern_parts = f"left({text}, place), place, substring({text}, place + {1 + wildcard_width})"
        return f"transform(sequence(0, {last_position}), place -> xxhash64({group_sql}, {pattern_parts}))"

    substitution_patterns = build_patterns_expr(
        f"greatest(length({text}) - 1, 0)", wildcard_width=1
    )
    insertion_patterns = build_patterns_expr(f"length({text})", wildcard_width=0)
    pattern_index = records.selectExpr(
        "_id", f"explode(concat({substitution_patterns}, {insertion_patterns}))"
    )
    candidate_pairs = (
        pattern_index.toDF("first", "pattern")
        .join(pattern_index.toDF("second", "pattern"), "pattern")
        .filter("first != second")
        .drop("pattern")
        .distinct()
    )
    for id_col, struct_col in (("first", "a"), ("second", "b")):
        candidate_pairs = candidate_pairs.join(
            records.selectExpr(f"_id AS {id_col}", f"_row AS {struct_col}"), id_col
        )

    pair_predicate = " AND ".join(
        [
            *(f"a.{column} <=> b.{column}" for column in group_cols),
            f"a.{member} < b.{member}",
        ]
    )
    distance_expr = f"levenshtein(a.{text}, b.{text}, 1) AS distance"
    scored_pairs = candidate_pairs.filter(pair_predicate).selectExpr(
        *(f"a.{column}" for column in group_cols), "a", "b", distance_expr
    )
    return scored_pairs.filter("distance >= 0")
