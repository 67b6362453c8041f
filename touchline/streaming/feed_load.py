"""Streaming ingestion of feed downloads."""

from pyspark.sql import DataFrame, SparkSession

from touchline.functions.columns import aliased_columns
from touchline.operators.dedupe import deduplicate_by_precedence
from touchline.operators.joins import union_by_name
from touchline.plans.load import newest_accepted
from touchline.plans.raw_zone import RAW_TABLE_LAYOUT, RawZone
from touchline.schemas import DOWNLOAD_SCHEMA, SLICE_COLUMNS
from touchline.scratch import ScratchSpace
from touchline.sources.feed import DOWNLOAD_ORDER
from touchline.sources.feed_audit import validate_downloads
from touchline.sources.keyed_table import KeyedTable
from touchline.sources.parquet import ParquetTable
from touchline.streaming.job import StreamJob


class FeedLoadStream(StreamJob):
    """Loads each slice's latest accepted download into the raw zone, landing and archiving it as in a batch load.

    Every download's validation result is recorded. A state table tracks the current file for each
    slice, so a late-arriving older file never overwrites a newer one.
    """

    schema = DOWNLOAD_SCHEMA

    def __init__(self, spark: SparkSession, job_dir: str, zone: RawZone):
        super().__init__(spark, job_dir)
        self.zone = zone
        self.held_files = KeyedTable(
            spark, f"{self.folder}/held_files", RAW_TABLE_LAYOUT
        )

    def verdicts(self) -> DataFrame:
        """Return the validation results for all downloads so far, including missing and rejected ones."""
        return self.spark.read.parquet(f"{self.folder}/verdicts")

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        validation_table = ParquetTable(
            self.spark, f"{self.folder}/verdicts/batch={batch_id}"
        )
        accepted_df = newest_accepted(
            validation_table.overwrite(validate_downloads(batch_df))
        )
        candidates_df = (
            union_by_name(accepted_df, self.held_files.lookup(accepted_df))
            if self.held_files.exists()
            else accepted_df
        )
        with ScratchSpace(self.spark, "feed-batch") as scratch:
            latest_df = scratch.keep(
                deduplicate_by_precedence(
                    candidates_df, SLICE_COLUMNS, DOWNLOAD_ORDER
                ).intersect(accepted_df)
            )
            self.zone.load(batch_df, latest_df)
            self.held_files.upsert(latest_df)

    def result(self) -> DataFrame:
        """Return statistics for each slice of the raw table, with its current file ID if it was replaced."""
        agg_exprs = {
            "row_count": "count(*)",
            "dated_rows": "count(match_date)",
            "last_match_date": "max(match_date)",
            "last_loaded_at": "max(_loaded_at)",
        }
        slice_stats_df = (
            self.zone.matches.read()
            .groupBy(*SLICE_COLUMNS)
            .agg(*aliased_columns(**agg_exprs))
        )
        return slice_stats_df.join(
            self.held_files.read(), list(SLICE_COLUMNS), "left"
        ).select(*SLICE_COLUMNS, "file_id", *agg_exprs)
