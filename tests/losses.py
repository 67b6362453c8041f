"""Simulate worker loss by invalidating the shuffle output of running jobs."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Repeatedly notify the scheduler that the worker holding all shuffle files was lost.

    Each job is affected at most once, so no stage exhausts its retries.
    """
    scala_context = spark.sparkContext._jsc.sc()
    stop_event = Event()
    host = scala_context.env().blockManager().blockManagerId().host()

    def inject_worker_loss() -> set[int]:
        affected_job_ids = set()
        while not stop_event.wait(0.5 if affected_job_ids else 0.01):
            active_job_ids = set(spark.sparkContext.statusTracker().getActiveJobsIds())
            if active_job_ids and affected_job_ids.isdisjoint(active_job_ids):
                scala_context.dagScheduler().workerRemoved(
                    "worker", host, "lost for a test"
                )
                affected_job_ids |= active_job_ids
        return affected_job_ids

    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(inject_worker_loss)
        try:
            yield
        finally:
            stop_event.set()
    assert future.result(), "no job ran long enough to lose anything"
