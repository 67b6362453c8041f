"""Incremental load operators: watermarks, schema evolution, upserts and change detection."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from touchline.functions.columns import matching_labels, aliased_columns
from touchline.functions.dates import from_micros, timestamp_literal
from touchline.operators.joins import null_safe_join, union_by_name

# Used as the latest load timestamp when the target is empty.
INITIAL_WATERMARK = datetime(1900, 1, 1, tzinfo=UTC)


class SchemaConflictError(ValueError):
    """Raised when an incoming column's type differs from its stored type."""


def compute_watermark(
    target: DataFrame, timestamp_col: str, lookback_days: int
) -> datetime:
    """Return the target's maximum `timestamp_col` minus the lookback, independent of wall-clock time."""
    max_micros = target.selectExpr(f"unix_micros(max({timestamp_col}))").first()[0]
    max_timestamp = INITIAL_WATERMARK if max_micros is None else from_micros(max_micros)
    return max_timestamp - timedelta(days=lookback_days)


def filter_after_watermark(
    source: DataFrame, timestamp_col: str, watermark: datetime
) -> DataFrame:
    """Return rows strictly after `watermark`. The bound is a literal to allow predicate pushdown."""
    return source.filter(f"{timestamp_col} > {timestamp_literal(watermark)}")


def find_added_columns(
    stored_schema: StructType, incoming_schema: StructType
) -> list[StructField]:
    """Return incoming columns missing from the stored schema. Raises `SchemaConflictError` on a type change."""
    stored_types = {
        field.name: field.dataType.simpleString() for field in stored_schema
    }
    for field in incoming_schema:
        incoming_type = field.dataType.simpleString()
        if stored_types.get(field.name, incoming_type) != incoming_type:
            raise SchemaConflictError(
                f"column {field.name} is stored as {stored_types[field.name]} but arrives as {incoming_type}"
            )
    return [
        field
        for field in incoming_schema.toNullable()
        if field.name not in stored_types
    ]


def upsert_by_key(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return `target` with the rows of `source` upserted on `keys`. No keys are deleted.

    New source columns are appended, and are null for unmatched target rows.
    """
    find_added_columns(target.schema, source.schema)
    return union_by_name(
        null_safe_join(target, source.select(*keys), keys, "left_anti"), source
    )


def compare_rows(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    ignore: Sequence[str] = (),
    keep_removed: bool = True,
) -> DataFrame:
    """Diff two versions of a table by key.

    Returns the keys, each side's non-key columns as the structs `old` and `new`, `change` (`added`,
    `removed`, `changed` or `same`) and `changed_columns`. Value comparison is null-safe, and the
    `ignore` columns are passed through but not compared.
    """
    value_cols = [column for column in new_df.columns if column not in keys]
    diff_conditions = {
        name: f"NOT old.{name} <=> new.{name}"
        for name in value_cols
        if name not in ignore
    }
    struct_expr = f"struct({', '.join(value_cols)})"
    joined = new_df.select(*keys, *aliased_columns(new=struct_expr)).join(
        old_df.select(*keys, *aliased_columns(old=struct_expr)),
        list(keys),
        "full" if keep_removed else "left",
    )
    change_expr = f"""CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'
                      WHEN {" OR ".join(diff_conditions.values())} THEN 'changed' ELSE 'same' END"""
    return joined.select("*", *aliased_columns(change=change_expr)).select(
        "*",
        *aliased_columns(
            changed_columns=f"if(change = 'changed', {matching_labels(diff_conditions)}, NULL)"
        ),
    )


def compute_merge_metrics(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    by: Sequence[str],
    ignore: Sequence[str] = (),
) -> DataFrame:
    """Count the source rows an upsert reads, inserts, updates and actually changes, per `by` group."""
    evolved_target = union_by_name(target, source.limit(0))
    return (
        compare_rows(evolved_target, source, keys, ignore, keep_removed=False)
        .groupBy(*(f"new.{column}" for column in by))
        .agg(
            *aliased_columns(
                source_rows="count(*)",
                inserted="count_if(change = 'added')",
                updated="count_if(change != 'added')",
                changed="count_if(change = 'changed')",
            )
        )
    )
