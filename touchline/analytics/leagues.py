"""Historical standings and league-level summaries."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from touchline.functions.columns import aliased_columns
from touchline.functions.dates import timestamp_literal, week_end
from touchline.functions.seasons import is_valid_season, season_start_year
from touchline.models import staging
from touchline.models.dimensions import with_team_names
from touchline.models.facts import build_match_fact, build_team_match_fact
from touchline.models.standings import (
    RANKING_COLUMNS,
    league_standings,
    aggregate_standings,
)
from touchline.operators.dedupe import first_row_per_key
from touchline.operators.joins import null_safe_join, union_by_name
from touchline.operators.ranking import rank_within
from touchline.operators.skew import HotKeys, find_hot_keys
from touchline.schemas import SLICE_COLUMNS


def compute_weekly_standings(team_matches_df: DataFrame) -> DataFrame:
    """Compute standings after each week in which a slice had a match, including teams idle that week.

    `team_matches_df` should be materialized, since it is also scanned to list weeks and detect hot keys.
    """
    matches_df = team_matches_df.select(
        "*", *aliased_columns(week_end=week_end("match_date"))
    )
    hot_keys = find_hot_keys(team_matches_df, SLICE_COLUMNS)
    non_skewed_df = (
        matches_df.filter(f"NOT {hot_keys.predicate}") if hot_keys else matches_df
    )
    # Keep each non-skewed slice in one partition throughout to avoid shuffling its many weekly rows.
    standings_df = _build_weekly_tables(non_skewed_df.repartition(*SLICE_COLUMNS), None)
    return (
        union_by_name(
            standings_df,
            _build_weekly_tables(matches_df.filter(hot_keys.predicate), hot_keys),
        )
        if hot_keys
        else standings_df
    )


def _build_weekly_tables(matches_df: DataFrame, hot_keys: HotKeys | None) -> DataFrame:
    """Build weekly standings for slices that are either all in `hot_keys` or all non-skewed."""
    group_columns = (*SLICE_COLUMNS, "week_end")

    # The window holds at most one row per team per week, regardless of match count.
    running_window = "PARTITION BY season, div_code, team_key ORDER BY week_end"
    metric_columns = ("played", "points", "goals_for", "goals_against")
    running_sums = {
        name: f"sum({name}) OVER ({running_window})" for name in metric_columns
    }
    cumulative_df = aggregate_standings(matches_df, group_columns).select(
        *SLICE_COLUMNS,
        "team_key",
        *aliased_columns(
            since="week_end",
            until=f"lead(week_end) OVER ({running_window})",
            **running_sums,
        ),
    )

    if hot_keys:
        cumulative_df = null_safe_join(
            cumulative_df,
            matches_df.groupBy(*SLICE_COLUMNS).agg(
                *aliased_columns(weeks="collect_set(week_end)")
            ),
            SLICE_COLUMNS,
        )
    else:
        cumulative_df = cumulative_df.select(
            "*",
            *aliased_columns(
                weeks="collect_set(since) OVER (PARTITION BY season, div_code)"
            ),
        )
    weekly_df = cumulative_df.selectExpr(
        *SLICE_COLUMNS,
        "explode(filter(weeks, week -> week >= since AND (until IS NULL OR week < until))) AS week_end",
        "team_key",
        "played",
        "points",
        "goals_for",
        "goals_for - goals_against AS goal_difference",
    )
    return rank_within(weekly_df, group_columns, RANKING_COLUMNS, "position", hot_keys)


def compute_standings_as_of(
    versions_df: DataFrame, cutoffs: Sequence[datetime]
) -> DataFrame:
    """Compute point-in-time standings from the rows loaded at or before each cutoff."""
    cutoff_literals = ", ".join(map(timestamp_literal, cutoffs))
    as_of_df = (
        versions_df.filter(f"_loaded_at <= {timestamp_literal(max(cutoffs))}")
        .selectExpr("*", f"explode(array({cutoff_literals})) AS known_at")
        .filter("_loaded_at <= known_at")
    )
    staged_df = staging.with_match_key(
        staging.get_latest_versions(as_of_df, per=["known_at"])
    )
    team_matches_df = build_team_match_fact(
        build_match_fact(staged_df, keep=["known_at"]), keep=["known_at"]
    )
    return league_standings(team_matches_df, ("known_at", *SLICE_COLUMNS))


def find_division_changes(
    standings_df: DataFrame, teams_df: DataFrame, divisions_df: DataFrame
) -> DataFrame:
    """Classify division changes between consecutive seasons as `promoted`, `relegated` or `other`.

    A team that appears in several divisions in a season is assigned to the one it played most matches in.
    """
    valid_df = standings_df.filter(is_valid_season("season"))
    primary_divisions_df = first_row_per_key(
        valid_df, ("team_key", "season"), ("played DESC", "div_code")
    )

    # There are only 100 valid seasons, which bounds the size of each window partition.
    start_year = season_start_year("season")
    previous_season_window = f"PARTITION BY team_key ORDER BY {start_year} RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    moves_df = primary_divisions_df.select(
        "team_key",
        "season",
        *aliased_columns(
            from_div=f"last(div_code) OVER ({previous_season_window})",
            to_div="div_code",
            from_position=f"last(position) OVER ({previous_season_window})",
            to_position="position",
        ),
    ).filter("from_div != to_div")

    enriched_df = with_team_names(moves_df, teams_df)
    for prefix in ("from", "to"):
        tiers_df = divisions_df.selectExpr(
            f"div_code AS {prefix}_div", f"tier AS {prefix}_tier"
        )
        enriched_df = null_safe_join(enriched_df, tiers_df, [f"{prefix}_div"])
    move_expr = """CASE WHEN to_tier < from_tier THEN 'promoted'
                   WHEN to_tier > from_tier THEN 'relegated' ELSE 'other' END"""
    return enriched_df.select(
        "team_key", "team_name", *moves_df.columns[1:], *aliased_columns(move=move_expr)
    )


def summarise_leagues(fact_df: DataFrame) -> DataFrame:
    """Aggregate results, scoring and home advantage by slice, division and season, with a grand total."""
    # Count each match once, on its home row. Away rows only contribute to the distinct team count.
    match_metrics = {
        "matches": "1",
        "home_wins": "if(full_time_result = 'H', 1, 0)",
        "draws": "if(full_time_result = 'D', 1, 0)",
        "away_wins": "if(full_time_result = 'A', 1, 0)",
        "goals": "CAST(goals_for AS BIGINT) + goals_against",
        "scores": "if(goals_for IS NULL OR goals_against IS NULL, 0, 1)",
        "margin": "home_points - away_points",
    }
    team_totals_df = (
        build_team_match_fact(
            fact_df, keep=("full_time_result", "home_points", "away_points")
        )
        .groupBy(*SLICE_COLUMNS, "team_key")
        .agg(
            *aliased_columns(
                **{
                    name: f"sum(if(is_home, {expr}, 0))"
                    for name, expr in match_metrics.items()
                }
            )
        )
    )
    level_expr = "element_at(array('slice', 'season', 'division', 'total'), CAST(grouping_id() AS INT) + 1)"
    count_exprs = {
        name: f"coalesce(sum({name}), 0)"
        for name in ("matches", "home_wins", "draws", "away_wins")
    }
    # Add an all-null row so the cube produces a grand total even for empty input.
    summary_df = (
        union_by_name(team_totals_df, fact_df.sparkSession.range(1).select())
        .cube(*SLICE_COLUMNS)
        .agg(
            *aliased_columns(
                level=level_expr, teams="count(DISTINCT team_key)", **count_exprs
            ),
            *aliased_columns(
                goals_per_match="try_divide(sum(goals), sum(scores))",
                home_advantage="try_divide(sum(margin), sum(matches))",
            ),
        )
    )
    leading_columns = ("level", *SLICE_COLUMNS, "matches", "teams")
    return summary_df.filter("teams > 0 OR level = 'total'").select(
        *leading_columns,
        *(column for column in summary_df.columns if column not in leading_columns),
    )


def summarise_referee_cards(fact_df: DataFrame) -> DataFrame:
    """Compare each referee's cards per match with the league average, using matches with four valid card counts."""
    card_columns = ("home_yellows", "away_yellows", "home_reds", "away_reds")
    referee_totals_df = (
        fact_df.filter(" AND ".join(f"{column} >= 0" for column in card_columns))
        .groupBy(*SLICE_COLUMNS, "referee")
        .agg(
            *aliased_columns(
                matches="count(*)",
                **{column: f"sum({column})" for column in card_columns},
            )
        )
    )
    total_cards = f"({' + '.join(card_columns)})"
    league_averages_df = referee_totals_df.groupBy(*SLICE_COLUMNS).agg(
        *aliased_columns(league_average=f"sum({total_cards}) / sum(matches)")
    )
    return null_safe_join(
        referee_totals_df.filter("referee IS NOT NULL"),
        league_averages_df,
        SLICE_COLUMNS,
    ).select(
        *SLICE_COLUMNS,
        "referee",
        "matches",
        *aliased_columns(
            yellows="home_yellows + away_yellows",
            reds="home_reds + away_reds",
            cards_per_match=f"{total_cards} / matches",
            league_cards_per_match="league_average",
            away_card_share=f"try_divide(away_yellows + away_reds, {total_cards})",
        ),
    )
