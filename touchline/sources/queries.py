"""Predefined queries on the downloaded feed. Each takes a Spark session and a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from touchline.schemas import SLICE_COLUMNS
from touchline.scratch import new_scratch_path
from touchline.sources import feed, feed_audit
from touchline.sources.inputs import InputTables
from touchline.sources.parquet import ParquetTable


def csv_feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all match rows from the available downloads, parsing each file with its own header."""
    return feed.scan_feed(InputTables(spark, data_dir).downloads)


def match_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date formats and the number of unparseable dates in each file."""
    return feed_audit.audit_dates(csv_feed_scan(spark, data_dir))


def season_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every requested, downloaded or stored season code and return it with its date range."""
    inputs = InputTables(spark, data_dir)
    return feed_audit.audit_seasons(inputs.raw, inputs.requests, inputs.downloads)


def feed_file_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each download may replace its slice, with the reason for any rejection."""
    validation_df = feed_audit.validate_downloads(
        InputTables(spark, data_dir).downloads
    )
    return validation_df.select(
        "file_id", *SLICE_COLUMNS, "verdict", "row_count", "dated_rows", "outside_rows"
    )


def slice_date_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether all dates in each pending load in the landing area fall within its season."""
    return feed_audit.validate_loads(InputTables(spark, data_dir).landed)


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report file headers that deviate from the column contract, flagging new schema drift."""
    return feed_audit.detect_schema_drift(InputTables(spark, data_dir).downloads)


def feed_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected CSV lines and their rejection reasons to a quarantine table, and return it."""
    rejected_df = feed_audit.rejected_lines(InputTables(spark, data_dir).downloads)
    return ParquetTable(spark, new_scratch_path(spark, "rejected-lines")).overwrite(
        rejected_df
    )
