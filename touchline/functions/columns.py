"""Helpers for building aliased columns, literals and other SQL expressions from strings."""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aliased_columns(**expressions: str) -> list[Column]:
    """Build aliased columns for `select` or `agg`, such as `aliased_columns(won="count_if(result = 'W')")`."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def literal(text: str) -> str:
    """Return `text` as an escaped SQL string literal. Braces are escaped because Spark expands `${...}`."""
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", text) + "'"


def quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def parquet_table_ref(path: str) -> str:
    """Return a SQL table reference for the Parquet table at `path`."""
    return f"parquet.{quote_identifier(path)}"


def is_in(value: str, allowed: Iterable[str]) -> str:
    """Build a predicate that checks whether `value` is one of the `allowed` strings. Nulls propagate."""
    return f"({value} IN ({', '.join(map(literal, allowed))}))"


def is_between(value: str, bounds: tuple[float, float]) -> str:
    """Build a predicate that checks whether `value` is within the inclusive `bounds`. Nulls propagate."""
    return f"({value} BETWEEN {bounds[0]} AND {bounds[1]})"


def record(fields: Mapping[str, str]) -> str:
    """Build a struct expression from the given field names and expressions."""
    pairs = (f"{literal(name)}, {value}" for name, value in fields.items())
    return f"named_struct({', '.join(pairs)})"


def unpivot(projections: Iterable[Mapping[str, str]]) -> str:
    """Build a generator expression that expands each input row into one row per projection."""
    return f"inline(array({', '.join(map(record, projections))}))"


def matching_labels(conditions: Mapping[str, str]) -> str:
    """Build an array expression of the labels whose condition is true, preserving their order."""
    label_arrays = (
        f"if({condition}, array({literal(label)}), array())"
        for label, condition in conditions.items()
    )
    return f"concat({', '.join(label_arrays)})"


def with_columns_evaluated_once(df: DataFrame, **expressions: str) -> DataFrame:
    """Add expensive columns so that they are evaluated once per row.

    The optimizer inlines a regular projection into every filter and lambda that references it.
    A generator acts as an optimization barrier.
    """
    return df.selectExpr("*", unpivot([expressions]))
