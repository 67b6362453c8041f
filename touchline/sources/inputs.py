"""A folder of input tables, each stored as `<name>.parquet` and read with its declared schema."""

from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from touchline import schemas
from touchline.filesystem import FileSystem
from touchline.sources.keyed_table import PARTITION_COLUMNS
from touchline.sources.parquet import ParquetTable

# The predefined queries never read the system clock. By default they treat the raw table as a
# snapshot at RAW_AS_OF, and the landed loads and requests as having arrived by ARRIVALS_AS_OF.
RAW_AS_OF = datetime(2026, 12, 15, 6, tzinfo=UTC)
ARRIVALS_AS_OF = datetime(2026, 12, 29, 6, tzinfo=UTC)


class InputTables:
    """Read-only source tables for the predefined queries.

    `folder` may also be a warehouse, in which case its raw table is used as `raw_matches`.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = str(folder).rstrip("/")

    def _table(self, name: str, schema: StructType) -> ParquetTable:
        return ParquetTable(self.spark, f"{self._folder}/{name}.parquet", schema)

    @cached_property
    def raw_table(self) -> ParquetTable:
        """The raw table as a `ParquetTable`, for jobs that publish a view over it."""
        warehouse_raw_path = f"{self._folder}/raw/matches"
        if FileSystem(self.spark, warehouse_raw_path).exists(warehouse_raw_path):
            return ParquetTable(self.spark, warehouse_raw_path, schemas.RAW_SCHEMA)
        return self._table("raw_matches", schemas.RAW_SCHEMA)

    @cached_property
    def raw(self) -> DataFrame:
        """One row per loaded feed line, with feed values as strings."""
        return self.raw_table.read().drop(*PARTITION_COLUMNS)

    @cached_property
    def landed(self) -> DataFrame:
        """New full snapshots of slices, pending load into the raw table."""
        return self._table("landed_matches", schemas.RAW_SCHEMA).read()

    @cached_property
    def mirrored(self) -> DataFrame:
        """Additional landed loads, fetched from an unreliable mirror of the feed."""
        return self._table("mirror_matches", schemas.RAW_SCHEMA).read()

    @cached_property
    def published(self) -> DataFrame:
        """The final standings as published by the leagues."""
        return self._table("published_tables", schemas.PUBLISHED_TABLE_SCHEMA).read()

    @cached_property
    def requests(self) -> DataFrame:
        """One row per requested run of the loader."""
        return self._table("load_requests", schemas.REQUEST_SCHEMA).read()

    @cached_property
    def downloads(self) -> DataFrame:
        """One row per download attempt, with the response body."""
        return self._table("feed_files", schemas.DOWNLOAD_SCHEMA).read()

    @cached_property
    def fixtures(self) -> DataFrame:
        """The leagues' official fixture schedule and results."""
        return self._table("fixtures", schemas.FIXTURE_SCHEMA).read()

    @cached_property
    def divisions(self) -> DataFrame:
        """The accepted division codes and their tiers."""
        return self._table("divisions", schemas.DIVISION_SCHEMA).read()

    @cached_property
    def build_log(self) -> DataFrame:
        """The log of previous fact table builds."""
        return self._table("build_log", schemas.RUN_LOG_SCHEMA).read()
