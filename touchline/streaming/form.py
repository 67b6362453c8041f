"""Compute each team's current form from a stream of results that may be late, duplicated or corrected."""

from pyspark.sql import DataFrame, SparkSession

from touchline.functions.columns import aliased_columns
from touchline.functions.keys import with_packed_keys
from touchline.models import staging
from touchline.models.facts import build_match_fact, build_team_match_fact
from touchline.models.form import TEAM_TIMELINE, select_timeline_columns
from touchline.operators.dedupe import (
    desc_sort_exprs,
    deduplicate_by_precedence,
    top_n_per_key,
)
from touchline.operators.joins import union_by_name
from touchline.scratch import ScratchSpace
from touchline.settings import FORM_WINDOW_MATCHES
from touchline.sources.keyed_table import KeyedTable, TableLayout
from touchline.streaming.job import SEED_BATCH, StreamJob

TEAM_COLUMNS = ("team_key", "team_name")
TEAM_MATCH_KEYS = ("team_key", *TEAM_TIMELINE.order)
TEAM_LAYOUT = TableLayout(
    keys=("team_key",), sort_by=("team_key",), bucket_by="team_key"
)
OUTCOME_COLUMNS = ("goals_for", "goals_against", "points", "result")


class FormStream(StreamJob):
    """Maintains each team's form along with the last five matches it is computed from.

    No other state is needed. A correction changes a match's score but not its date or teams,
    so a match that has left a team's five-match window can never re-enter it.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.form = KeyedTable(spark, f"{self.folder}/team_form", TEAM_LAYOUT)

    def seed(self, raw_df: DataFrame) -> None:
        if not self.form.exists():
            self.apply_batch(raw_df, SEED_BATCH)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        recent_df = with_packed_keys(
            _build_team_matches(batch_df), _select_recent_matches
        )
        if not self.form.exists():
            self.form.overwrite(_compute_form(recent_df))
            return
        with ScratchSpace(self.spark, "form-batch") as scratch:
            incoming_df = scratch.keep(recent_df)

            def recompute_form(existing_df: DataFrame) -> DataFrame:
                candidates_df = union_by_name(
                    existing_df.selectExpr(*TEAM_COLUMNS, "inline(matches)"),
                    incoming_df,
                )
                # There are at most ten rows per team, so shuffle by team once and reuse that partitioning downstream.
                deduplicated_df = deduplicate_by_precedence(
                    candidates_df.repartition("team_key"), TEAM_MATCH_KEYS, ["version"]
                )
                return _compute_form(_select_recent_matches(deduplicated_df))

            self.form.update(incoming_df, recompute_form)

    def result(self) -> DataFrame:
        return self.form.read().drop("matches")


def _build_team_matches(raw_df: DataFrame) -> DataFrame:
    """Return a home and an away row for each match, with a `version` column for deduplication."""
    staged_df = staging.stage_matches(raw_df, staging.LAST_RESULT_COLUMN)
    versioned_df = staged_df.select(
        "*",
        *aliased_columns(
            version=f"struct({', '.join(staging.get_precedence_columns(staged_df.columns))})"
        ),
    )
    passthrough_columns = ("home_team", "away_team", "version")
    team_matches_df = build_team_match_fact(
        build_match_fact(versioned_df, passthrough_columns), passthrough_columns
    )
    return select_timeline_columns(
        team_matches_df,
        "if(is_home, home_team, away_team) AS team_name",
        "version",
        *OUTCOME_COLUMNS,
    )


def _select_recent_matches(team_matches_df: DataFrame) -> DataFrame:
    return top_n_per_key(
        team_matches_df,
        ["team_key"],
        desc_sort_exprs(TEAM_TIMELINE.order),
        FORM_WINDOW_MATCHES,
    ).drop("place")


def _compute_form(recent_df: DataFrame) -> DataFrame:
    match_fields = ", ".join([*TEAM_TIMELINE.order, "version", *OUTCOME_COLUMNS])
    team_stats_df = recent_df.groupBy(*TEAM_COLUMNS).agg(
        *aliased_columns(
            last_match_date="max(match_date)",
            matches_in_window="count(*)",
            points_last_5="sum(points)",
            goals_for_last_5="sum(goals_for)",
            goals_against_last_5="sum(goals_against)",
            matches=f"sort_array(collect_list(struct({match_fields})))",
        )
    )
    return team_stats_df.select(
        "*", *aliased_columns(form="array_join(matches.result, '')")
    )
