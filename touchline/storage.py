"""Table write helpers that reduce disk usage through compact keys and eager shuffle file cleanup."""

from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from touchline.functions.keys import get_key_columns, with_packed_keys
from touchline.session import get_int_conf

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Tables up to this size are cheap to shuffle, and benefit from the resulting lower file count.
SMALL_TABLE_BYTES = 16 * 1024 * 1024

# Match rows are over 30x larger during a sort than in Parquet, so this takes about 400 MB of memory.
TASK_BYTES = 12 * 1024 * 1024
FILES_PER_TASK = 64

_settings_lock = Lock()
_override_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_settings: dict[tuple[SparkSession, str], str | None] = {}


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which each action's shuffle files are deleted as soon as it completes.

    Spark otherwise keeps them until the driver runs garbage collection, so a multi-step job would
    need enough disk space for all of its shuffles at once.
    """
    return _override_setting(spark, SHUFFLE_CLEANUP_CONF, "true")


@contextmanager
def in_small_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit the input partition size so that tasks can sort match rows without spilling."""
    task_bytes = get_int_conf(spark, "taskBytes", TASK_BYTES)
    with (
        _override_setting(spark, "spark.sql.files.maxPartitionBytes", str(task_bytes)),
        _override_setting(
            spark, "spark.sql.files.openCostInBytes", str(task_bytes // FILES_PER_TASK)
        ),
    ):
        yield


@contextmanager
def _override_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session setting, restoring it when the last active context across all threads exits."""
    override_key = spark, name
    with _settings_lock:
        if not _override_counts[override_key]:
            _original_settings[override_key] = spark.conf.get(name, None)
            spark.conf.set(name, value)
        _override_counts[override_key] += 1
    try:
        yield
    finally:
        with _settings_lock:
            _override_counts[override_key] -= 1
            if not _override_counts[override_key]:
                del _override_counts[override_key]
                if (original_value := _original_settings.pop(override_key)) is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, original_value)


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "error"
) -> None:
    """Write `rows` as Parquet. Tables with surrogate keys use Zstandard, since Snappy cannot compress hex digests."""
    with shuffle_cleanup(rows.sparkSession):
        rows.write.parquet(
            path,
            mode,
            list(partition_by) or None,
            "zstd" if get_key_columns(rows) else None,
        )


def repartition_by_range(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Range-partition `rows` by `columns`, packing surrogate keys for the shuffle."""
    return with_packed_keys(
        rows, lambda packed_df: packed_df.repartitionByRange(*columns)
    )


def file_bytes(rows: DataFrame) -> int:
    """Return the total size in bytes of the source tables of `rows`, ignoring any filters."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    relations = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    )
    return sum(leaf.relation().sizeInBytes() for leaf in relations)


def is_large(rows: DataFrame, default_threshold: int = SMALL_TABLE_BYTES) -> bool:
    """Whether `rows` is read from more than `spark.touchline.smallTableBytes`. It steers plans, never results."""
    return file_bytes(rows) > get_int_conf(
        rows.sparkSession, "smallTableBytes", default_threshold
    )
