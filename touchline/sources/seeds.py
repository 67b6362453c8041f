"""Seed tables: human-editable CSV files with headers, loaded with an explicit schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from touchline.functions.columns import literal, aliased_columns
from touchline.schemas import OFFICIAL_STANDINGS_SCHEMA, SLICE_COLUMNS

# Escape quotes by doubling them, and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_seed(df: DataFrame, path: str) -> None:
    """Write `df` as a new directory of CSV files with every value quoted. Fail if `path` already exists."""
    df.write.csv(path, quoteAll=True, **_CSV_OPTIONS)


def read_seed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Load a seed file or directory. A header mismatch or malformed value fails the job.

    CSV cannot distinguish nulls from empty strings, so string columns are never null.
    """
    df = spark.read.schema(schema).csv(
        path, multiLine=True, enforceSchema=False, mode="FAILFAST", **_CSV_OPTIONS
    )
    return df.fillna("")


def read_official_standings(
    spark: SparkSession, path: str, slice_values: Sequence[str] | None = None
) -> DataFrame:
    """Load a standings seed. `slice_values` supplies the season and division for a seed without those columns."""
    if not slice_values:
        return read_seed(spark, path, OFFICIAL_STANDINGS_SCHEMA)
    seed_schema = StructType(
        [
            field
            for field in OFFICIAL_STANDINGS_SCHEMA
            if field.name not in SLICE_COLUMNS
        ]
    )
    slice_columns = aliased_columns(
        **dict(zip(SLICE_COLUMNS, map(literal, slice_values), strict=True))
    )
    return read_seed(spark, path, seed_schema).select(*slice_columns, "*")
