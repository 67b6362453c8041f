"""League tables updated incrementally from a stream of results, with retractions for corrections."""

from pyspark.sql import DataFrame, SparkSession

from touchline.functions.columns import aliased_columns
from touchline.models import staging
from touchline.models.facts import build_match_fact, build_team_match_fact
from touchline.models.standings import with_position
from touchline.operators.joins import union_by_name
from touchline.plans.raw_zone import RAW_TABLE_LAYOUT
from touchline.plans.target import FACT_LAYOUT
from touchline.schemas import MATCH_KEY_COLUMNS, SLICE_COLUMNS
from touchline.scratch import ScratchSpace
from touchline.sources.keyed_table import KeyedTable, TableLayout
from touchline.streaming.job import SEED_BATCH, StreamJob

# Each team-match row's contribution to the team's totals. Non-null scores are counted so that a
# goal total can revert to null when its last score is retracted.
MATCH_STAT_EXPRS = {
    "played": "1",
    "won": "if(result = 'W', 1, 0)",
    "drawn": "if(result = 'D', 1, 0)",
    "lost": "if(result = 'L', 1, 0)",
    "goals_for": "goals_for",
    "goals_against": "goals_against",
    "points": "points",
    "known_for": "if(goals_for IS NULL, 0, 1)",
    "known_against": "if(goals_against IS NULL, 0, 1)",
}
STANDINGS_COLUMNS = (
    "played",
    "won",
    "drawn",
    "lost",
    "goals_for",
    "goals_against",
    "goal_difference",
    "points",
)

VERSION_LAYOUT = TableLayout(
    keys=MATCH_KEY_COLUMNS,
    sort_by=MATCH_KEY_COLUMNS,
    period=FACT_LAYOUT.period,
    may_overlap=True,
)


class StandingsStream(StreamJob):
    """Adds each batch's results to the stored standings and retracts the versions they supersede.

    Only the current version of each match is stored for retraction lookups, and only the slices
    affected by a batch are re-ranked. Their rows record the batch ID so that a replayed batch can be
    detected. The versions table is upserted last, and that write is idempotent.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self.standings = KeyedTable(
            spark, f"{self.folder}/league_table", RAW_TABLE_LAYOUT
        )
        self.versions = KeyedTable(spark, f"{self.folder}/versions", VERSION_LAYOUT)

    def seed(self, raw_df: DataFrame) -> None:
        if not self.versions.exists():
            self.apply_batch(raw_df, SEED_BATCH)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with self.standings.locked(), self.versions.locked(), ScratchSpace(
            self.spark, "standings-batch"
        ) as scratch:
            latest_df = scratch.keep(
                staging.get_latest_versions(
                    staging.parse_match_versions(batch_df, staging.LAST_RESULT_COLUMN)
                )
            )
            previous_df = latest_df.limit(0)
            if self.versions.exists():
                previous_df = scratch.keep(self.versions.lookup(latest_df))
                latest_df = scratch.keep(
                    staging.get_latest_versions(union_by_name(previous_df, latest_df))
                )

            deltas_df = scratch.keep(_compute_team_deltas(previous_df, latest_df))
            if not self.standings.exists():
                self.standings.overwrite(_rank_standings(deltas_df, batch_id))
            elif self.standings.read().filter(f"batch = {batch_id}").isEmpty():
                self.standings.update(
                    deltas_df,
                    lambda existing_df: _rank_standings(
                        union_by_name(existing_df, deltas_df), batch_id
                    ),
                )
            self.versions.upsert(latest_df)

    def result(self) -> DataFrame:
        return self.standings.read().select(
            *SLICE_COLUMNS, "team_key", *STANDINGS_COLUMNS, "position"
        )


def _compute_team_deltas(previous_df: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Return the net change in each team's totals when the versions in `latest_df` replace `previous_df`."""
    signed_df = union_by_name(
        previous_df.selectExpr("*", "-1L AS sign"),
        latest_df.selectExpr("*", "1L AS sign"),
    )
    team_matches_df = build_team_match_fact(
        build_match_fact(staging.with_match_key(signed_df), ["sign"]), ["sign"]
    )
    sum_exprs = {name: f"sum(sign * {expr})" for name, expr in MATCH_STAT_EXPRS.items()}
    return team_matches_df.groupBy(*SLICE_COLUMNS, "team_key").agg(
        *aliased_columns(**sum_exprs)
    )


def _rank_standings(team_stats_df: DataFrame, batch_id: int) -> DataFrame:
    sum_exprs = {name: f"sum({name})" for name in MATCH_STAT_EXPRS}
    for suffix in ("for", "against"):
        sum_exprs[f"goals_{suffix}"] = (
            f"if(sum(known_{suffix}) > 0, sum(goals_{suffix}), NULL)"
        )
    totals_df = (
        team_stats_df.groupBy(*SLICE_COLUMNS, "team_key")
        .agg(*aliased_columns(**sum_exprs))
        .filter("played > 0")
    )
    ranked_df = with_position(
        totals_df.select(
            "*", *aliased_columns(goal_difference="goals_for - goals_against")
        )
    )
    return ranked_df.select("*", *aliased_columns(batch=f"{batch_id}L"))
