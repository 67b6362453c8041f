"""Query entry points for the streaming jobs. Each takes a SparkSession and a directory of input tables.

A query replays an input table through a new job in a scratch directory and returns the final result.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from touchline.plans.raw_zone import RawZone
from touchline.scratch import new_scratch_path
from touchline.sources.inputs import RAW_AS_OF, InputTables
from touchline.streaming.feed_load import FeedLoadStream
from touchline.streaming.form import FormStream
from touchline.streaming.job import replay
from touchline.streaming.match_upsert import MatchUpsertStream
from touchline.streaming.monitors import LoadGapStream, LoadVolumeStream
from touchline.streaming.standings import StandingsStream


def stream_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and load the downloads as a stream, and return the raw table's slices."""
    inputs = InputTables(spark, data_dir)
    raw_zone = RawZone.in_scratch(spark, inputs.raw)
    return replay(
        FeedLoadStream(spark, new_scratch_path(spark, "stream"), raw_zone),
        inputs.downloads,
    )


def stream_match_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed rows as a stream and return the resulting match fact table."""
    inputs = InputTables(spark, data_dir)
    job = MatchUpsertStream(spark, new_scratch_path(spark, "stream"))
    job.seed(inputs.raw)
    return replay(job, inputs.landed)


def stream_league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the landed results and corrections as a stream and return the final standings."""
    inputs = InputTables(spark, data_dir)
    job = StandingsStream(spark, new_scratch_path(spark, "stream"))
    job.seed(inputs.raw)
    return replay(job, inputs.landed)


def stream_team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw rows and return each team's form going into its next match."""
    raw_df = InputTables(spark, data_dir).raw
    return replay(FormStream(spark, new_scratch_path(spark, "stream")), raw_df)


def stream_load_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of landed rows, undated rows and invalid results per division and day."""
    landed_df = InputTables(spark, data_dir).landed
    return replay(LoadVolumeStream(spark, new_scratch_path(spark, "stream")), landed_df)


def stream_load_gaps(
    spark: SparkSession, data_dir: str, as_of: datetime = RAW_AS_OF
) -> DataFrame:
    """Return each division's load gaps that exceed the freshness thresholds."""
    raw_df = InputTables(spark, data_dir).raw
    return replay(
        LoadGapStream(spark, new_scratch_path(spark, "stream"), as_of), raw_df
    )
