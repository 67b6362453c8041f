"""Streaming monitors for load volume and gaps between loads."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from touchline.functions import dates
from touchline.functions.columns import aliased_columns, is_in
from touchline.operators.joins import union_by_name
from touchline.schemas import RESULT_CODES
from touchline.scratch import ScratchSpace
from touchline.settings import FRESHNESS_ERROR_AFTER, FRESHNESS_WARN_AFTER
from touchline.sources.keyed_table import KeyedTable, TableLayout
from touchline.sources.parquet import ParquetTable
from touchline.streaming.job import SEED_BATCH, StreamJob

DIVISION_DAY_KEYS = ("div_code", "window_start")
DAY_LAYOUT = TableLayout(
    DIVISION_DAY_KEYS,
    sort_by=DIVISION_DAY_KEYS,
    period=f"unix_date(trunc({dates.utc_date('window_start')}, 'month'))",
    bucket_by="div_code",
)
LOAD_SESSION_LAYOUT = TableLayout(
    ("div_code",),
    sort_by=("div_code", "first_load"),
    bucket_by="div_code",
    unique=False,
)

VOLUME_COUNTS = {
    "row_count": "count(*)",
    "undated_rows": "count_if(match_date IS NULL)",
    "bad_result_rows": f"count_if({is_in('ft_result', RESULT_CODES)} IS NOT TRUE)",
}


class LoadVolumeStream(StreamJob):
    """Counts total rows, undated rows and invalid results per division and UTC load date.

    Late rows are always counted, so no watermark could evict a day from Spark's state store.
    Each batch is merged into the stored table instead, reading only the affected months. Each
    daily row records the ID of the last batch that updated it, so replayed batches are skipped.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self.days = KeyedTable(spark, f"{self.folder}/days", DAY_LAYOUT)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        counts_df = batch_df.groupBy(
            "div_code", *aliased_columns(window_start=dates.utc_day_start("_loaded_at"))
        ).agg(
            *aliased_columns(
                **VOLUME_COUNTS,
                latest_match_date="max(match_date)",
                batch=f"{batch_id}L",
            )
        )
        with self.days.locked(), ScratchSpace(self.spark, "volume-batch") as scratch:
            if not self.days.exists():
                self.days.overwrite(counts_df)
                return
            counts_df = scratch.keep(counts_df)
            existing_df = self.days.lookup(counts_df)
            if existing_df.filter(f"batch = {batch_id}").isEmpty():
                sum_exprs = {name: f"sum({name})" for name in VOLUME_COUNTS}
                agg_columns = aliased_columns(
                    **sum_exprs,
                    latest_match_date="max(latest_match_date)",
                    batch=f"{batch_id}L",
                )
                self.days.upsert(
                    union_by_name(existing_df, counts_df)
                    .groupBy(*DIVISION_DAY_KEYS)
                    .agg(*agg_columns)
                )

    def result(self) -> DataFrame:
        return self.days.read().drop("batch")


class LoadGapStream(StreamJob):
    """Detects each division's load gaps that exceed the freshness thresholds, up to `as_of` (default: now).

    `spells` stores each division's load sessions (runs of loads with no such gap), and `gaps` is
    rewritten after every batch with the gaps between them. State therefore grows with the number of
    gaps, not loads. A late row inside a gap splits or closes it, and the same checkpoint can be
    resumed with any `as_of`.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, as_of: datetime | None = None
    ):
        super().__init__(spark, base_dir)
        self.as_of = as_of
        self.spells = KeyedTable(spark, f"{self.folder}/spells", LOAD_SESSION_LAYOUT)
        self.gaps = ParquetTable(spark, f"{self.folder}/gaps")

    def seed(self, raw_df: DataFrame) -> None:
        if not self.spells.exists():
            self.apply_batch(raw_df, SEED_BATCH)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # The freshness thresholds exceed one day, so only a day's first and last load can bound a gap.
        sessions_df = (
            batch_df.filter("_loaded_at IS NOT NULL")
            .groupBy("div_code", *aliased_columns(day=dates.utc_date("_loaded_at")))
            .agg(
                *aliased_columns(
                    first_load="min(_loaded_at)", last_load="max(_loaded_at)"
                )
            )
            .drop("day")
        )
        with self.spells.locked(), ScratchSpace(self.spark, "gap-batch") as scratch:
            if self.spells.exists():
                sessions_df = scratch.keep(sessions_df)
                sessions_df = union_by_name(
                    sessions_df, self.spells.lookup(sessions_df)
                )
            self.spells.upsert(_merge_load_sessions(sessions_df))
            self.gaps.overwrite(self.result())

    def result(self) -> DataFrame:
        as_of = dates.timestamp_literal(self.as_of or datetime.now(UTC))
        next_start = "lead(first_load) OVER (PARTITION BY div_code ORDER BY first_load)"
        gap_columns = aliased_columns(
            gap_start="last_load",
            gap_end=f"coalesce({next_start}, {as_of})",
            is_open=f"{next_start} IS NULL",
        )
        gaps_df = (
            self.spells.read()
            .filter(f"first_load <= {as_of}")
            .select("div_code", *gap_columns)
        )
        is_warning, is_error = (
            _gap_exceeds("gap_start", "gap_end", threshold)
            for threshold in (FRESHNESS_WARN_AFTER, FRESHNESS_ERROR_AFTER)
        )
        return gaps_df.filter(is_warning).select(
            "*", *aliased_columns(status=f"if({is_error}, 'error', 'warn')")
        )


def _merge_load_sessions(sessions_df: DataFrame) -> DataFrame:
    """Merge sessions (div_code, first_load, last_load) that overlap or are at most the warning threshold apart."""
    window_spec = "PARTITION BY div_code ORDER BY first_load, last_load"
    max_previous_end = f"max(last_load) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        sessions_df.select(
            "*",
            *aliased_columns(
                follows_gap=_gap_exceeds(
                    max_previous_end, "first_load", FRESHNESS_WARN_AFTER
                )
            ),
        )
        .select(
            "*", *aliased_columns(spell=f"count_if(follows_gap) OVER ({window_spec})")
        )
        .groupBy("div_code", "spell")
        .agg(*aliased_columns(first_load="min(first_load)", last_load="max(last_load)"))
        .drop("spell")
    )


def _gap_exceeds(start_expr: str, end_expr: str, threshold: timedelta) -> str:
    return f"{dates.micros_between(start_expr, end_expr)} > {threshold // dates.MICROSECOND}"
