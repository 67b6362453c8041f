"""A build target: the staging view, marts and run log of one environment."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from math import ceil
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.filesystem import FileSystem
from touchline.functions.columns import quote_identifier, literal, aliased_columns
from touchline.functions.keys import pack_keys
from touchline.models.facts import build_team_match_fact
from touchline.models.head_to_head import head_to_head, venue_advantage
from touchline.models.staging import staging_view_sql
from touchline.operators.incremental import compare_rows
from touchline.operators.joins import union_by_name
from touchline.schemas import (
    LOAD_METADATA_COLUMNS,
    MATCH_KEY_COLUMNS,
    RUN_HISTORY_SCHEMA,
    SLICE_COLUMNS,
)
from touchline.scratch import materialize, new_scratch_path
from touchline.session import run_concurrently
from touchline.sources.keyed_table import KeyedTable, TableLayout
from touchline.sources.lock import WriterLock
from touchline.sources.parquet import ParquetTable, count_table_rows
from touchline.sources.run_log import AppendOnlyLog, RunLog
from touchline.sources.seeds import read_official_standings, write_seed
from touchline.storage import file_bytes

MODEL_KEYS = {
    "stg_matches": MATCH_KEY_COLUMNS,
    "dim_team": ("team_key",),
    "dim_season": ("season_key",),
    "fct_match": ("match_key",),
    "fct_team_match": ("match_key", "is_home"),
    "fct_team_form": ("match_key", "is_home"),
    "league_table": (*SLICE_COLUMNS, "team_key"),
}

# Every mart except the match fact is overwritten in full.
FULL_REFRESH_MARTS = (
    "dim_team",
    "dim_season",
    "fct_team_match",
    "fct_team_form",
    "league_table",
    "h2h",
    "home_advantage",
)

# Partition the fact by match month, so a correction rewrites only one month. The date is part of
# the key, whereas a correction can change the season code or division. Each file is sorted by date
# and division; file ranges within a large month may overlap until the fact is compacted.
FACT_LAYOUT = TableLayout(
    keys=("match_key",),
    sort_by=("match_date", "div_code", "match_key"),
    period="year(match_date) * 100 + month(match_date)",
    may_overlap=True,
)

CLUSTERING_COLUMNS = {"fct_team_match": ("match_date", "team_key", "match_key")}

# Large models are compared in multiple passes, one per hash bucket of the keys. Each pass rescans
# both tables, so the number of passes is capped.
COMPARED_BYTES = 256 * 1024 * 1024
MAX_PASSES = 4


class Target:
    """An environment stored under `<root>/<name>/`. Its staging view defaults to `<name>_stg_matches`."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str = "prod",
        staging_view: str | None = None,
    ):
        self.spark = spark
        self.name = name
        self.path = f"{root.rstrip('/')}/{name}"
        self.staging_view = staging_view or f"{name}_stg_matches"
        self.build_lock = WriterLock(spark, f"{self.path}/locks")
        self.fact = KeyedTable(spark, f"{self.path}/marts/fct_match", FACT_LAYOUT)
        self.clean = ParquetTable(spark, f"{self.path}/staging/clean")
        self.quarantine = ParquetTable(spark, f"{self.path}/staging/quarantine")
        self.accepted_divisions = ParquetTable(spark, f"{self.path}/staging/divisions")
        self.run_log = RunLog(spark, f"{self.path}/logs/runs", name)
        self.run_history = AppendOnlyLog(
            spark, f"{self.path}/logs/history", RUN_HISTORY_SCHEMA
        )
        self.audit_failures = ParquetTable(spark, f"{self.path}/audit/failures")
        self.check_log = ParquetTable(spark, f"{self.path}/logs/checks")

    @classmethod
    def in_scratch(cls, spark: SparkSession, name: str = "prod") -> Self:
        """Create an empty target in a new scratch directory, with a unique view name to avoid collisions."""
        return cls(
            spark,
            new_scratch_path(spark, "warehouse"),
            name,
            f"{name}_stg_matches_{uuid.uuid4().hex}",
        )

    @contextmanager
    def locked(self) -> Iterator[None]:
        """Hold the build lock, first completing any mart swap left pending by an interrupted writer."""
        with self.build_lock:
            for model in FULL_REFRESH_MARTS:
                self.mart(model).finish_swap()
            yield

    def mart(self, model: str) -> ParquetTable:
        """Return the table for one of the `FULL_REFRESH_MARTS`."""
        return ParquetTable(self.spark, f"{self.path}/marts/{model}")

    def read(self, model: str) -> DataFrame:
        if model == "stg_matches":
            return self.spark.sql(self.staging_sql())
        return (self.fact if model == "fct_match" else self.mart(model)).read()

    def store(self, model: str, rows: DataFrame) -> DataFrame:
        """Overwrite a mart's data and schema, and return the stored table."""
        return self.mart(model).overwrite(
            rows, CLUSTERING_COLUMNS.get(model, ()), self.build_lock.confirm
        )

    def store_team_matches(self, fact_by_date_df: DataFrame) -> DataFrame:
        """Overwrite `fct_team_match` from a match fact that is range-partitioned by date.

        The home and away rows of a match share its date, so sorting within partitions is sufficient.
        """
        team_matches_df = build_team_match_fact(fact_by_date_df).sortWithinPartitions(
            *CLUSTERING_COLUMNS["fct_team_match"]
        )
        return self.mart("fct_team_match").overwrite(
            team_matches_df, confirm=self.build_lock.confirm
        )

    def publish_staging(self, raw_path: str, predicate: str = "true") -> DataFrame:
        """Create the staging view over a raw table, filtered by `predicate`, and save its SQL for later sessions."""
        query = staging_view_sql(
            FileSystem(self.spark, raw_path).qualified(raw_path), predicate
        )
        self.spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {quote_identifier(self.staging_view)} AS {query}"
        )
        FileSystem(self.spark, self.path).write(
            f"{self.path}/staging/view.sql", query.encode()
        )
        return self.spark.table(quote_identifier(self.staging_view))

    def staging_sql(self) -> str:
        """Return the SQL of the most recently published staging view."""
        return (
            FileSystem(self.spark, self.path)
            .read(f"{self.path}/staging/view.sql")
            .decode()
        )

    def store_quarantine(
        self, clean_df: DataFrame, quarantined_df: DataFrame
    ) -> DataFrame:
        """Write the clean and quarantined matches, and return the stored clean table."""
        stored_clean_df, _ = run_concurrently(
            self.spark,
            lambda: self.clean.overwrite(clean_df),
            lambda: self.quarantine.overwrite(quarantined_df),
        )
        return stored_clean_df

    def seed_official_standings(self, standings: DataFrame) -> DataFrame:
        """Write the official standings as a new version of this target's CSV seed, and read them back."""
        path = FileSystem(self.spark, self.path).reserve(
            f"{self.path}/seeds/official_standings/"
        )
        write_seed(standings, path)
        return read_official_standings(self.spark, path)


def publish_head_to_head(
    target: Target, read_model: Callable[[str], DataFrame] | None = None
) -> DataFrame:
    """Build `h2h` and `home_advantage` from the stored marts and return their row counts.

    The marts are read with `read_model` if given, otherwise by path.
    """
    with target.locked():
        team_matches_df, teams_df = map(
            read_model or target.read, ("fct_team_match", "dim_team")
        )
        h2h_df, home_advantage_df = run_concurrently(
            target.spark,
            lambda: target.store("h2h", head_to_head(team_matches_df, teams_df)),
            lambda: target.store("home_advantage", venue_advantage(team_matches_df)),
        )
    return count_table_rows({"h2h": h2h_df, "home_advantage": home_advantage_df})


def compare_targets(base: Target, other: Target) -> DataFrame:
    """For each model, count the rows in each target, the rows in only one, and the rows that differ."""
    count_exprs = {
        f"{base.name}_rows": "count(old)",
        f"{other.name}_rows": "count(new)",
        f"only_{base.name}": "count_if(change = 'removed')",
        f"only_{other.name}": "count_if(change = 'added')",
        "changed": "count_if(change = 'changed')",
    }
    report_dfs = []
    for model, keys in MODEL_KEYS.items():
        model_dfs = base.read(model), other.read(model)
        num_passes = min(
            max(ceil(sum(map(file_bytes, model_dfs)) / COMPARED_BYTES), 1), MAX_PASSES
        )
        for bucket in range(num_passes):
            bucket_filter = (
                f"pmod(xxhash64({', '.join(keys)}), {num_passes}) = {bucket}"
            )
            old_df, new_df = (pack_keys(df.filter(bucket_filter)) for df in model_dfs)
            diff_df = compare_rows(old_df, new_df, keys, ignore=LOAD_METADATA_COLUMNS)
            report_dfs.append(
                materialize(
                    diff_df.select(
                        *aliased_columns(model=literal(model), **count_exprs)
                    )
                )
            )
    totals_df = (
        union_by_name(*report_dfs)
        .groupBy("model")
        .agg(
            *aliased_columns(
                **{name: f"sum({quote_identifier(name)})" for name in count_exprs}
            )
        )
    )
    return totals_df.orderBy(
        F.expr(f"array_position(array({', '.join(map(literal, MODEL_KEYS))}), model)")
    )
