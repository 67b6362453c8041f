"""The raw table, landing area and archive. All three are overwritten per slice (season and division)."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession

from touchline.functions.columns import aliased_columns
from touchline.functions.seasons import is_valid_season, season_start_year
from touchline.operators.joins import null_safe_join, broadcast_if_small, union_by_name
from touchline.schemas import RAW_SCHEMA, SLICE_COLUMNS
from touchline.scratch import materialize, new_scratch_path
from touchline.session import run_concurrently, create_small_df
from touchline.sources import feed
from touchline.sources.keyed_table import KeyedTable, TableLayout

# A slice has only a few hundred rows and the number of slices is unbounded, so partition by season
# and division bucket instead of by slice. Invalid season codes all map to year 0.
RAW_TABLE_LAYOUT = TableLayout(
    keys=SLICE_COLUMNS,
    sort_by=("div_code", "season"),
    period=f"if({is_valid_season('season')}, {season_start_year('season')}, 0)",
    bucket_by="div_code",
    unique=False,
)


class RawZone:
    """The `raw/` directory of the warehouse at `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/raw"
        self.matches = KeyedTable(spark, f"{self.path}/matches", RAW_TABLE_LAYOUT)
        self.landing = KeyedTable(spark, f"{self.path}/landing", RAW_TABLE_LAYOUT)
        self.archive = KeyedTable(spark, f"{self.path}/archive", RAW_TABLE_LAYOUT)

    @classmethod
    def in_scratch(cls, spark: SparkSession, raw_df: DataFrame | None = None) -> Self:
        """Create a zone in a new scratch directory, initializing its raw table from `raw_df` if given."""
        zone = cls(spark, new_scratch_path(spark, "warehouse"))
        if raw_df is not None:
            zone.matches.overwrite(raw_df, compact=False)
        return zone

    def land(self, downloads_df: DataFrame) -> None:
        """Upsert one download per slice into the landing area as typed rows, and archive its text byte for byte."""
        archive_df = downloads_df.select(
            *SLICE_COLUMNS, *feed.DOWNLOAD_ORDER, "source_url", "body"
        )
        run_concurrently(
            self.spark,
            lambda: self.landing.upsert(feed.raw_rows(downloads_df)),
            lambda: self.archive.upsert(archive_df),
        )

    def load(self, downloads_df: DataFrame, selected_files_df: DataFrame) -> None:
        """Land the selected downloads and overwrite their slices in the raw table.

        `selected_files_df` is a materialized table of (slice, file_id).
        """
        with self.matches.locked():
            self.matches.evolve(RAW_SCHEMA)
            self.land(
                downloads_df.join(
                    broadcast_if_small(selected_files_df.select("file_id")),
                    "file_id",
                    "left_semi",
                )
            )
            self.matches.upsert(self.landing.lookup(selected_files_df))

    def landing_manifest(self) -> DataFrame:
        """Return each slice's archived file ID, size, checksum and landed row count."""
        landed_counts_df = (
            self.landing.read()
            .groupBy(*SLICE_COLUMNS)
            .agg(*aliased_columns(landed_rows="count(*)"))
        )
        archive_df = self.archive.read().select(
            *SLICE_COLUMNS,
            "file_id",
            *aliased_columns(
                archive_bytes="CAST(octet_length(body) AS BIGINT)",
                archive_sha256="sha2(body, 256)",
            ),
        )
        manifest_df = archive_df.join(
            landed_counts_df, list(SLICE_COLUMNS), "left"
        ).fillna(0)
        return manifest_df.select(
            *SLICE_COLUMNS, "file_id", "landed_rows", "archive_bytes", "archive_sha256"
        )

    def apply_landed(self, landed_df: DataFrame) -> None:
        """Add any missing columns to the raw table, then overwrite each slice in `landed_df` with its latest load."""
        with self.matches.locked():
            self.matches.evolve(RAW_SCHEMA)
            self.matches.upsert(get_latest_loads(landed_df))


def read_slice(table: KeyedTable, season: str, div_code: str) -> DataFrame:
    """Read one slice of the raw table, landing area or archive, scanning only its partition."""
    return table.lookup(
        create_small_df(
            table.spark, [(season, div_code)], "season string, div_code string"
        )
    )


def get_latest_loads(landed_df: DataFrame) -> DataFrame:
    """Return the rows of each slice's latest load. Each load is a full snapshot that supersedes older ones."""
    return _filter_by_load_times(
        landed_df, broadcast_if_small(_get_latest_load_times(landed_df))
    )


def preview_landed_loads(raw_df: DataFrame, landed_df: DataFrame) -> DataFrame:
    """Return the rows the raw table would contain after `RawZone.apply_landed`."""
    load_times_df = broadcast_if_small(materialize(_get_latest_load_times(landed_df)))
    return union_by_name(
        null_safe_join(
            raw_df, load_times_df.select(*SLICE_COLUMNS), SLICE_COLUMNS, "left_anti"
        ),
        _filter_by_load_times(landed_df, load_times_df),
    )


def _get_latest_load_times(landed_df: DataFrame) -> DataFrame:
    return landed_df.groupBy(*SLICE_COLUMNS).agg(
        *aliased_columns(_loaded_at="max(_loaded_at)")
    )


def _filter_by_load_times(landed_df: DataFrame, load_times_df: DataFrame) -> DataFrame:
    return null_safe_join(
        landed_df, load_times_df, [*SLICE_COLUMNS, "_loaded_at"], "left_semi"
    )
