"""Deterministic surrogate keys that are stable across builds and targets."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NULL_SENTINEL = "<null>"

KEY_COLUMNS = (
    "match_key",
    "team_match_key",
    "team_key",
    "opponent_key",
    "home_team_key",
    "away_team_key",
)
KEY_BYTES = 16


def surrogate_key(*values: str) -> str:
    """Return SQL for the hex MD5 of `values` cast to strings and joined by `-`, using a sentinel for nulls."""
    parts = (
        f"coalesce(CAST({value} AS STRING), '{NULL_SENTINEL}')" for value in values
    )
    return f"md5(concat_ws('-', {', '.join(parts)}))"


def pack_key(key: str) -> str:
    """Return SQL that encodes a hex surrogate key as 16 bytes, preserving sort order.

    Any other string is padded to more than 16 bytes, so the encoding is lossless.
    """
    is_hex_key = (
        f"octet_length({key}) = {2 * KEY_BYTES} AND lower(hex(unhex({key}))) = {key}"
    )
    return f"if({is_hex_key}, unhex({key}), concat(binary({key}), X'{'00' * (KEY_BYTES + 1)}'))"


def unpack_key(packed_key: str) -> str:
    """Return SQL that decodes the output of `pack_key` back to the original string."""
    unpadded = (
        f"string(substring({packed_key}, 1, length({packed_key}) - {KEY_BYTES + 1}))"
    )
    return (
        f"if(length({packed_key}) = {KEY_BYTES}, lower(hex({packed_key})), {unpadded})"
    )


def get_key_columns(df: DataFrame) -> list[str]:
    """Return the names of the string-typed surrogate key columns in `df`."""
    return [
        name for name, dtype in df.dtypes if name in KEY_COLUMNS and dtype == "string"
    ]


def pack_keys(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.expr(pack_key(name)) for name in get_key_columns(df)}
    )


def with_packed_keys(
    df: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Pack the key columns, apply `transform`, and unpack the keys that remain.

    `transform` may compare, sort and drop keys. Packing halves their size, which matters because
    shuffle compression cannot shrink hex digits, so keys make up most of a shuffled row.
    """
    result_df = transform(pack_keys(df))
    remaining_keys = (name for name in get_key_columns(df) if name in result_df.columns)
    return result_df.withColumns(
        {name: F.expr(unpack_key(name)) for name in remaining_keys}
    )
