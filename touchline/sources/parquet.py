"""Plain Parquet tables that support only full overwrites and appends."""

import uuid
from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from touchline.filesystem import FileSystem
from touchline.functions.columns import literal, aliased_columns
from touchline.operators.joins import union_by_name
from touchline.scratch import remove_if_scratch
from touchline.storage import repartition_by_range, write_table


class ParquetTable:
    """A Parquet file or directory. If `schema` is omitted, it is inferred from the files."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self.spark = spark
        self.path = path
        self._schema = schema

    def exists(self) -> bool:
        return FileSystem(self.spark, self.path).exists(self.path)

    def read(self) -> DataFrame:
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return reader.parquet(self.path)

    def locked(self) -> AbstractContextManager:
        """Return a no-op context manager, since a plain table has no lock or pending change to wait for."""
        return nullcontext()

    def overwrite(
        self,
        df: DataFrame,
        cluster_by: Sequence[str] = (),
        confirm: Callable[[], None] = lambda: None,
    ) -> DataFrame:
        """Overwrite the data and schema, and return the written table. `df` may be read from this table.

        The new table is staged next to the old one and swapped in only after the write completes and
        `confirm` returns without raising. The old table is retained in the sibling directory
        `.<name>.retired`, unless it is in one of this application's scratch directories.

        With `cluster_by`, each file covers a narrow range of those columns, so filters on them can
        skip most files. End the list with a unique column so that skewed values can span files.
        """
        if cluster_by:
            df = repartition_by_range(df, cluster_by).sortWithinPartitions(*cluster_by)
        fs = FileSystem(self.spark, self.path)
        staging_path = fs.reserve(self._beside("draft-"))
        try:
            write_table(df, staging_path)
            confirm()
        except BaseException:
            fs.remove(staging_path)
            raise
        self.finish_swap()
        fs.rename(staging_path, self._beside("ready"))
        self.finish_swap()
        return self.spark.read.schema(df.schema).parquet(self.path)

    def finish_swap(self) -> None:
        """Swap in a fully written replacement if one exists, including one left by an interrupted writer."""
        fs = FileSystem(self.spark, self.path)
        if fs.exists(self._beside("ready")):
            if fs.exists(self.path):
                fs.rename(self.path, self._beside(f"retired/{uuid.uuid4().hex}"))
            fs.rename(self._beside("ready"), self.path)
            remove_if_scratch(self._beside("retired"))

    def append(self, df: DataFrame) -> None:
        """Append `df` as new files, creating the table if it does not exist."""
        write_table(df, self.path, mode="append")

    def _beside(self, suffix: str) -> str:
        parent_dir, _, name = self.path.rstrip("/").rpartition("/")
        return f"{parent_dir or '.'}/.{name}.{suffix}"


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one (table_name, row_count) row per table, with a count of 0 for empty tables."""
    counts = (
        df.select(*aliased_columns(table_name=literal(name), row_count="count(*)"))
        for name, df in tables.items()
    )
    return union_by_name(*counts)
