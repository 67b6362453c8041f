"""Record linkage between official club names in published league tables and the feed's teams.

String similarity is unreliable here: an official name can differ completely from the feed's, or
resemble another club's. Instead, candidates are feed teams missing from the published table that
have equal or similar points and goal difference. Each season splits one vote among the candidates,
and a name is linked to the team with the most votes across all seasons.
"""

from pyspark.sql import DataFrame

from touchline.functions.columns import aliased_columns
from touchline.operators.dedupe import deduplicate_by_precedence
from touchline.operators.joins import null_safe_join, union_by_name
from touchline.schemas import SLICE_COLUMNS
from touchline.scratch import ScratchSpace, materialize

# Tolerance on points and goal difference, allowing for a deduction or a few matches missing from the feed.
MAX_GAP = 9
# A candidate's weight halves for each point or goal of difference from the published record.
CLAIM_DECAY = 0.5
# The no-match option is weighted like a candidate at this distance.
NO_MATCH_DISTANCE = 8
MIN_VOTES = 0.5

_ENTRY_KEYS = [*SLICE_COLUMNS, "official_name"]
_TEAM_KEYS = [*SLICE_COLUMNS, "team_name"]


def link_official_names(standings_df: DataFrame, published_df: DataFrame) -> DataFrame:
    """Return one row per club in each published table, linked to its team in `standings_df`.

    `evidence` is `same_name`, `record` (with `votes`) or `unresolved` (with a null team). A team is
    linked to at most one club per table. Entries without a name are dropped, and duplicate entries
    for a club are deduplicated by keeping the one with the most points.
    """
    metrics = ("position", "points", "goal_difference")
    official_columns = {f"official_{metric}": metric for metric in metrics}
    entries_df = published_df.select(
        *SLICE_COLUMNS,
        *aliased_columns(official_name="trim(team_name)", **official_columns),
    )
    entries_df = materialize(
        deduplicate_by_precedence(
            entries_df.filter("official_name != ''"),
            _ENTRY_KEYS,
            ["official_points", *official_columns],
        )
    )
    teams_df = materialize(standings_df.select(*_TEAM_KEYS, "played", *metrics))

    with ScratchSpace(standings_df.sparkSession, "official-names") as scratch:
        keyed_entries_df = entries_df.selectExpr("*", "official_name AS team_name")
        exact_links_df = null_safe_join(
            keyed_entries_df, teams_df.select(*_TEAM_KEYS), _TEAM_KEYS, "left_semi"
        )
        unmatched_entries_df = scratch.keep(
            null_safe_join(
                keyed_entries_df, teams_df.select(*_TEAM_KEYS), _TEAM_KEYS, "left_anti"
            ).drop("team_name")
        )
        unmatched_teams_df = scratch.keep(
            null_safe_join(
                _drop_misspelled_teams(teams_df),
                keyed_entries_df.select(*_TEAM_KEYS),
                _TEAM_KEYS,
                "left_anti",
            )
        )
        record_links_df = materialize(
            _select_best_candidates(
                scratch.keep(
                    _compute_candidate_votes(unmatched_entries_df, unmatched_teams_df)
                ),
                unmatched_entries_df,
                unmatched_teams_df,
            )
        )

    links_df = union_by_name(
        exact_links_df.select(*_ENTRY_KEYS, "team_name"), record_links_df
    )
    evidence_expr = "CASE WHEN team_name IS NULL THEN 'unresolved' WHEN votes IS NULL THEN 'same_name' ELSE 'record' END"
    linked_df = entries_df.join(
        links_df.join(teams_df, _TEAM_KEYS), _ENTRY_KEYS, "left"
    )
    return linked_df.select(
        *_ENTRY_KEYS,
        "team_name",
        *aliased_columns(evidence=evidence_expr),
        "votes",
        *metrics,
        *official_columns,
    )


def find_published_differences(linked_df: DataFrame) -> DataFrame:
    """Return the `link_official_names` rows whose points or goal difference differ from the published values.

    `cause` is `points_deducted` if the only difference is fewer published points, `results` for any
    other mismatch, and `unresolved` if no team was linked. Null published values are not mismatches.
    """
    cause_expr = """CASE WHEN team_name IS NULL THEN 'unresolved'
                    WHEN official_goal_difference = goal_difference AND official_points < points THEN 'points_deducted'
                    WHEN official_goal_difference != goal_difference OR official_points != points THEN 'results' END"""
    return (
        linked_df.drop("evidence", "votes")
        .select("*", *aliased_columns(cause=cause_expr))
        .filter("cause IS NOT NULL")
    )


def _drop_misspelled_teams(teams_df: DataFrame) -> DataFrame:
    """Drop likely misspellings: teams with fewer than half their league season's average match count."""
    avg_played_df = teams_df.groupBy(*SLICE_COLUMNS).agg(
        *aliased_columns(usual="avg(played)")
    )
    return (
        null_safe_join(teams_df, avg_played_df, SLICE_COLUMNS)
        .filter("2 * played >= usual")
        .drop("usual")
    )


def _compute_candidate_votes(
    unmatched_entries_df: DataFrame, unmatched_teams_df: DataFrame
) -> DataFrame:
    """Split each entry's `vote` among the teams with similar records in its league season.

    A (points, goal difference) record shared by several teams is ambiguous and links to none of them.
    Each entry therefore joins to each distinct record once, regardless of the number of teams.
    """
    records_df = unmatched_teams_df.groupBy(
        *SLICE_COLUMNS, "points", "goal_difference"
    ).agg(*aliased_columns(team_name="if(count(*) = 1, min(team_name), NULL)"))
    candidate_points = f"explode(sequence(official_points - {MAX_GAP}L, official_points + {MAX_GAP}L)) AS points"
    goal_gap = (
        f"coalesce(abs(goal_difference - official_goal_difference), {MAX_GAP // 2})"
    )
    weighted_df = (
        null_safe_join(
            unmatched_entries_df.selectExpr("*", candidate_points),
            records_df,
            [*SLICE_COLUMNS, "points"],
            "inner",
        )
        .filter(f"{goal_gap} <= {MAX_GAP}")
        .select(
            "*",
            *aliased_columns(
                claim=f"pow({CLAIM_DECAY}, abs(points - official_points) + {goal_gap})"
            ),
        )
    )
    total_weight = f"sum(claim) OVER (PARTITION BY {', '.join(_ENTRY_KEYS)}) + pow({CLAIM_DECAY}, {NO_MATCH_DISTANCE})"
    return weighted_df.select(
        *_ENTRY_KEYS, "team_name", *aliased_columns(vote=f"claim / ({total_weight})")
    ).filter("team_name IS NOT NULL")


def _select_best_candidates(
    votes_df: DataFrame, unmatched_entries_df: DataFrame, unmatched_teams_df: DataFrame
) -> DataFrame:
    """Select the highest-voted team for each entry.

    A name's top team overall is also a candidate in seasons where it received no vote.
    """
    pair_keys = ["official_name", "team_name"]
    totals_df = (
        votes_df.groupBy(*pair_keys)
        .agg(*aliased_columns(votes="round(sum(vote), 6)"))
        .filter(f"votes >= {MIN_VOTES}")
    )
    top_teams_df = deduplicate_by_precedence(
        totals_df, ["official_name"], ["votes", "team_name"]
    )
    candidates_df = union_by_name(
        null_safe_join(votes_df.drop("vote"), totals_df, pair_keys, "inner"),
        null_safe_join(
            unmatched_entries_df.select(*_ENTRY_KEYS),
            top_teams_df,
            ["official_name"],
            "inner",
        ).join(unmatched_teams_df, _TEAM_KEYS, "left_semi"),
    )
    return deduplicate_by_precedence(
        deduplicate_by_precedence(candidates_df, _ENTRY_KEYS, ["votes", "team_name"]),
        _TEAM_KEYS,
        ["votes", "official_name"],
    )
