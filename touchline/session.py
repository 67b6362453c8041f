"""Spark session setup, default configuration and concurrent job execution."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import Executor, Future, ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DEFAULT_SPARK_CONF = {
    # The default timestamp encoding has no statistics, which prevents data skipping on load time.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Match rows compress about 20x, so even a few megabytes are worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "128k",
    # The JVM won't JIT-compile larger methods; interpreting them is slower than skipping whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(
    master: str | None = None, extra_conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If `master` is omitted, the spark-submit setting applies."""
    builder = SparkSession.builder.appName("touchline").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # A build reuses a few hundred plans, which exceeds the default codegen cache size.
            "spark.sql.codegen.cache.maxEntries": "2000",
            **(extra_conf or {}),
        }
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_default_conf(spark)
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def apply_default_conf(spark: SparkSession) -> None:
    """Apply the default configuration without overriding values already set on the session."""
    defaults = dict(DEFAULT_SPARK_CONF)
    if is_local_mode(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
        # Listing a few hundred local partition directories is faster than launching a listing job.
        defaults["spark.sql.sources.parallelPartitionDiscovery.threshold"] = "1024"
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def get_int_conf(spark: SparkSession, name: str, default: int) -> int:
    """Read a `spark.touchline.*` setting as an integer."""
    return int(spark.conf.get(f"spark.touchline.{name}", str(default)))


def submit(spark: SparkSession, pool: Executor, job: Callable[[], Any]) -> Future:
    """Submit `job` to `pool` under the caller's job group, so that they are cancelled together."""
    return pool.submit(inheritable_thread_target(spark)(job))


def run_concurrently(
    spark: SparkSession, first_job: Callable[[], Any], *other_jobs: Callable[[], Any]
) -> list:
    """Run independent Spark jobs concurrently and return their results in order.

    `first_job` runs in the calling thread. Exceptions propagate only after all jobs have finished.
    """
    with ThreadPoolExecutor(max_workers=max(len(other_jobs), 1)) as pool:
        futures = [submit(spark, pool, job) for job in other_jobs]
        return [first_job(), *(future.result() for future in futures)]


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of report or parameter rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
