"""Streaming upsert of individual match rows into a stored fact table."""

from pyspark.sql import DataFrame, SparkSession

from touchline.functions.keys import with_packed_keys
from touchline.models.facts import build_match_fact
from touchline.models.staging import (
    parse_match_versions,
    get_precedence_columns,
    with_match_key,
)
from touchline.operators.dedupe import deduplicate_by_precedence
from touchline.operators.joins import union_by_name
from touchline.plans.target import FACT_LAYOUT
from touchline.scratch import ScratchSpace
from touchline.sources.keyed_table import KeyedTable
from touchline.streaming.job import SEED_BATCH, StreamJob


class MatchUpsertStream(StreamJob):
    """Upserts matches, keeping the version that staging would select from all rows seen so far.

    `fact` is a target's match fact table and defaults to a table in the stream's folder. The
    `_source_file` column is added to it as a tie-breaker between loads.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, fact: KeyedTable | None = None
    ):
        super().__init__(spark, base_dir)
        self.fact = fact or KeyedTable(spark, f"{self.folder}/fct_match", FACT_LAYOUT)

    def seed(self, raw_df: DataFrame) -> None:
        if not self.fact.exists() or "_source_file" not in self.fact.read().columns:
            self.apply_batch(raw_df, SEED_BATCH)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        matches_df = _deduplicate_matches(
            build_match_fact(
                with_match_key(parse_match_versions(batch_df)), keep=["_source_file"]
            )
        )
        with self.fact.locked(), ScratchSpace(self.spark, "match-batch") as scratch:
            if not self.fact.exists():
                self.fact.overwrite(matches_df)
                return
            incoming_df = scratch.keep(matches_df)
            self.fact.evolve(incoming_df.schema)
            self.fact.update(
                incoming_df,
                lambda existing_df: _deduplicate_matches(
                    union_by_name(existing_df, incoming_df)
                ),
            )

    def result(self) -> DataFrame:
        return self.fact.read().drop("_source_file")


def _deduplicate_matches(versions_df: DataFrame) -> DataFrame:
    """Return one row per match key.

    Hyphens in team names can cause key collisions, so `home_team_key` is the final tie-breaker.
    """
    precedence_columns = [*get_precedence_columns(versions_df.columns), "home_team_key"]
    return with_packed_keys(
        versions_df,
        lambda packed_df: deduplicate_by_precedence(
            packed_df, ["match_key"], precedence_columns
        ),
    )
