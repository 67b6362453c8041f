"""Shuffle, output and driver result-size metrics for a block of Spark code."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class Costs:
    stages: int = 0
    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    written_rows: int = 0
    result_bytes: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[Costs]:
    """Yield a `Costs` object that is populated from stage metrics when the block exits."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    costs = Costs()
    first_job_id = context.dagScheduler().numTotalJobs()
    yield costs
    context.listenerBus().waitUntilEmpty()
    jobs = map(
        tracker.getJobInfo, range(first_job_id, context.dagScheduler().numTotalJobs())
    )
    for stage in map(
        context.statusStore().lastStageAttempt,
        {stage_id for job in jobs for stage_id in job.stageIds},
    ):
        costs.stages += stage.numCompleteTasks() > 0
        costs.shuffled_rows += stage.shuffleWriteRecords()
        costs.shuffled_bytes += stage.shuffleWriteBytes()
        costs.written_rows += stage.outputRecords()
        costs.result_bytes += stage.resultSize()
