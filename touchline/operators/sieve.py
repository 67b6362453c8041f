"""Prefilter rows against a large set of keys without shuffling the rows."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import aliased_columns
from touchline.functions.keys import with_packed_keys
from touchline.operators.joins import union_by_name
from touchline.scratch import materialize

# Bloom filter layout: each key sets four bits of one 64-bit word, and each row stores a block of words.
BITS_SET_PER_KEY = 4
KEYS_PER_WORD = 8
WORDS_PER_BLOCK = 1024
# The filter is broadcast, so it is capped at 64 MB. Beyond that, the false positive rate increases.
MAX_BLOCKS = 8192


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key_cols: Sequence[str], key_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that may match `keys_df` and rows that definitely do not. Matching is null-safe.

    The false positive rate is a few percent, so the candidates still need an exact join.
    """
    num_words = WORDS_PER_BLOCK * min(
        max(ceil(key_count / KEYS_PER_WORD / WORDS_PER_BLOCK), 1), MAX_BLOCKS
    )
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(df.schema[name].dataType) for name in key_cols)
    )
    word_index = f"shiftrightunsigned(_digest, {6 * BITS_SET_PER_KEY}) % {num_words}"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(_digest, {6 * bit}) & 63))"
        for bit in range(BITS_SET_PER_KEY)
    )

    key_masks = keys_df.select(key_hash.alias("_digest")).select(
        *aliased_columns(word=word_index, bits=mask)
    )
    zero_words = df.sparkSession.range(num_words).select(
        *aliased_columns(word="id", bits="0L")
    )
    filter_blocks = (
        union_by_name(key_masks, zero_words)
        .groupBy("word")
        .agg(*aliased_columns(bits="bit_or(bits)"))
        .groupBy(*aliased_columns(_block=f"word DIV {WORDS_PER_BLOCK}"))
        .agg(
            *aliased_columns(_words="sort_array(collect_list(struct(word, bits))).bits")
        )
    )
    might_contain = f"_block = ({word_index}) DIV {WORDS_PER_BLOCK} AND (({mask}) & ~_words[int({word_index} % {WORDS_PER_BLOCK})]) = 0"
    candidates_df, unmatched_df = (
        df.withColumn("_digest", key_hash)
        .join(F.broadcast(filter_blocks), F.expr(might_contain), join_type)
        .drop("_digest")
        for join_type in ("left_semi", "left_anti")
    )
    return candidates_df, unmatched_df


def find_unmatched_keys(
    df: DataFrame, keys_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the keys found in only one of `df` and `keys_df`, with their count in `keys_df` as `_listed`.

    Matching is null-safe. Only `key_cols` are shuffled, and they keep their data types from `df`.
    """
    for name in key_cols:
        if keys_df.schema[name].dataType != (data_type := df.schema[name].dataType):
            cast_col = F.col(name).try_cast(data_type)
            keys_df = keys_df.filter(cast_col.eqNullSafe(F.col(name))).withColumn(
                name, cast_col
            )
    combined_df = union_by_name(
        df.select(*key_cols, *aliased_columns(_listed="0")),
        keys_df.select(*key_cols, *aliased_columns(_listed="1")),
    )
    agg_cols = aliased_columns(
        _listed="sum(_listed)", _is_paired="min(_listed) != max(_listed)"
    )
    key_counts = with_packed_keys(
        combined_df, lambda packed_df: packed_df.groupBy(*key_cols).agg(*agg_cols)
    )
    return key_counts.filter("NOT _is_paired").drop("_is_paired")


def split_duplicate_candidates(
    df: DataFrame, key_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that may be duplicates on `key_cols` and rows that are definitely unique.

    Only key hashes are shuffled. `df` is rescanned for each output, so it should be materialized.
    """
    hashed_df = df.withColumn("_key_digest", F.xxhash64(*key_cols))
    duplicate_hashes = materialize(
        hashed_df.groupBy("_key_digest").count().filter("count > 1").drop("count")
    )
    candidates_df, unique_df = split_by_bloom_filter(
        hashed_df, duplicate_hashes, ["_key_digest"], duplicate_hashes.count()
    )
    return candidates_df.drop("_key_digest"), unique_df.drop("_key_digest")
