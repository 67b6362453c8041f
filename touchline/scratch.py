"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates lineage, and gives the planner accurate
size statistics, so Spark broadcasts it exactly when it is small enough.
"""

import atexit
import shutil
import tempfile
import uuid
from contextlib import suppress
from functools import cache
from typing import Self

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from touchline.filesystem import FileSystem
from touchline.session import is_local_mode
from touchline.storage import write_table

_results_folders: dict[str, str] = {}
_scratch_filesystems: dict[str, FileSystem] = {}


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temp directory in local mode only."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_root()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Reserve a unique path under the scratch root."""
    root = get_scratch_root(spark)
    return _scratch_filesystems.setdefault(root, FileSystem(spark, root)).reserve(
        f"{root}/{label}-"
    )


def remove_if_scratch(path: str) -> None:
    """Delete `path` only if it is in a directory that this process reserved with `new_scratch_path`."""
    for files in list(_scratch_filesystems.values()):
        if files.owns(path):
            files.remove(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and return a stored copy that outlives the current job and is deleted at exit."""
    spark = df.sparkSession
    return _write_and_read(
        df, f"{_get_results_folder(spark, get_scratch_root(spark))}/{uuid.uuid4().hex}"
    )


class ScratchSpace:
    """A directory of intermediate tables that is deleted when the `with` block exits."""

    def __init__(self, spark: SparkSession, label: str):
        root = get_scratch_root(spark)
        self._files = FileSystem(spark, root)
        self._path = self._files.reserve(f"{root}/{label}-")
        self._tables: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self._files.remove(self._path)

    def keep(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Materialize `df` and return the stored copy."""
        if partition_by:
            df = df.hint("rebalance", partition_by)
        path = f"{self._path}/{uuid.uuid4().hex}"
        materialized_df = _write_and_read(df, path, partition_by)
        self._tables[materialized_df] = path
        return materialized_df

    def release(self, *materialized_dfs: DataFrame) -> None:
        """Delete tables returned by `keep`. They must not be read afterwards."""
        for df in materialized_dfs:
            self._files.remove(self._tables.pop(df))

    def supersede(self, previous_df: DataFrame, next_df: DataFrame) -> DataFrame:
        """Materialize `next_df` as the next iteration's state, then release `previous_df`."""
        materialized_df = self.keep(next_df)
        self.release(previous_df)
        return materialized_df


def _write_and_read(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    write_table(df, path, [partition_by] if partition_by else ())
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_results_folder(spark: SparkSession, root: str) -> str:
    if root not in _results_folders:
        files = FileSystem(spark, root)
        _results_folders[root] = folder = files.reserve(f"{root}/results-")
        atexit.register(_remove_if_reachable, files, folder)
    return _results_folders[root]


def _remove_if_reachable(files: FileSystem, folder: str) -> None:
    with suppress(OSError, Py4JError):
        files.remove(folder)


@cache
def _get_local_root() -> str:
    temp_dir = tempfile.mkdtemp(prefix="touchline-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
