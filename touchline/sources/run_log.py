"""The append-only log of fact table builds."""

import uuid
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.schemas import RUN_LOG_SCHEMA
from touchline.session import create_small_df
from touchline.sources.parquet import ParquetTable


@dataclass(frozen=True)
class Invocation:
    """A single job run. Retrying with the same `id` resumes that run."""

    id: str = field(default_factory=lambda: str(uuid.uuid4()))
    at: datetime = field(default_factory=lambda: datetime.now(UTC))


class AppendOnlyLog(ParquetTable):
    """An append-only table that reads as empty until the first entry is written."""

    def read(self) -> DataFrame:
        return (
            super().read().drop("entry")
            if self.exists()
            else create_small_df(self.spark, [], self._schema)
        )

    def append(self, df: DataFrame) -> None:
        # Use one directory per entry so that an append cannot commit files left by an interrupted write.
        df.write.parquet(f"{self.path}/entry={uuid.uuid4()}")


class RunLog(AppendOnlyLog):
    """A log with one row per build, recording the table's total row count after that build."""

    def __init__(self, spark: SparkSession, path: str, target: str):
        super().__init__(spark, path, RUN_LOG_SCHEMA)
        self.target = target

    def record(self, model: str, model_df: DataFrame, invocation: Invocation) -> None:
        """Log a completed build of `model`, where `model_df` is the table that was just written."""
        entry_df = model_df.select(
            F.lit(invocation.at),
            F.lit(self.target),
            F.lit(model),
            F.count("*"),
            F.lit(invocation.id),
        )
        self.append(entry_df.toDF(*RUN_LOG_SCHEMA.names))

    def finished(self, invocation_ids: list[str]) -> set[str]:
        """Return the subset of `invocation_ids` that have logged a build."""
        entries_df = self.read().filter(F.col("invocation_id").isin(invocation_ids))
        return {
            row.invocation_id
            for row in entries_df.select("invocation_id").distinct().collect()
        }
