"""Shared streaming job logic: reading Parquet files from an input directory and resuming from a checkpoint."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchline.filesystem import FileSystem
from touchline.schemas import RAW_SCHEMA
from touchline.scratch import new_scratch_path

# Batch ID used for seed data. It precedes every micro-batch ID of the stream.
SEED_BATCH = -1

REPLAY_DELIVERIES = 3


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and tables under `job_dir`.

    After a restart, Spark replays the unfinished micro-batch with the same rows and batch ID, so
    `apply_batch` must be idempotent.
    """

    schema = RAW_SCHEMA

    def __init__(self, spark: SparkSession, job_dir: str):
        self.spark = spark
        self.folder = job_dir.rstrip("/")

    def seed(self, raw_df: DataFrame) -> None:
        """Initialize state from raw rows loaded before the stream started, if the job needs them."""

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last completed micro-batch."""

    def start(
        self,
        input_dir: str,
        trigger_interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Stream from `input_dir` at `trigger_interval`, or process the available files and stop if it is omitted."""
        reader = self.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            reader.parquet(input_dir)
            .writeStream.foreachBatch(self.apply_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def drain(self, input_dir: str, files_per_batch: int | None = None) -> None:
        """Process the files that have arrived since the last run, and stop."""
        self.start(input_dir, files_per_batch=files_per_batch).awaitTermination()


def replay(
    job: StreamJob, df: DataFrame, num_deliveries: int = REPLAY_DELIVERIES
) -> DataFrame:
    """Replay a table through a new job as a series of file deliveries, and return the job's result.

    Rows are hash-partitioned regardless of event time, so most of them arrive late. The stream stops
    after each delivery and resumes from its checkpoint for the next, as it would under a scheduler.
    """
    replay_dir = new_scratch_path(job.spark, "replay")
    fs = FileSystem(job.spark, replay_dir)
    deliveries_df = df.withColumn(
        "delivery", F.pmod(F.xxhash64("*"), F.lit(num_deliveries))
    )
    deliveries_df.write.partitionBy("delivery").parquet(f"{replay_dir}/outbox")
    pending_deliveries = sorted(
        name
        for name in fs.children(f"{replay_dir}/outbox")
        if name.startswith("delivery=")
    )

    fs.make_folder(f"{replay_dir}/inbox")
    for index, name in enumerate(pending_deliveries):
        fs.rename(f"{replay_dir}/outbox/{name}", f"{replay_dir}/inbox/{index}")
        job.drain(f"{replay_dir}/inbox")
    if not pending_deliveries:
        # Deliver an empty table as one empty file so that the job still creates its tables.
        df.write.parquet(f"{replay_dir}/inbox/0")
        job.drain(f"{replay_dir}/inbox")
    return job.result()
