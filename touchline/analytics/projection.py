"""Monte Carlo projection of an in-progress season from its remaining matches.

Each simulated result is derived from a hash of the match and the simulation, so both sides get a
consistent result without being co-partitioned. An unskewed league is simulated within one task, so
its simulations are neither shuffled nor materialized. For a skewed league, every step is a sum, max
or min that supports partial aggregation, so no large league has to fit in a single task.
"""

from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame

from touchline.functions.columns import literal, aliased_columns
from touchline.functions.keys import surrogate_key
from touchline.models.facts import build_team_match_fact
from touchline.models.register import trimmed_fixtures
from touchline.operators.joins import null_safe_join, union_by_name
from touchline.operators.sides import unpivot_mirrored
from touchline.operators.skew import find_hot_keys
from touchline.schemas import RESULT_CODES
from touchline.scratch import ScratchSpace, materialize
from touchline.settings import CURRENT_SEASON

# 3,200 simulations keep each probability's standard error below 0.009. Each row holds one block of simulations.
SIMULATION_BLOCKS = 200
SIMULATION_INDICES = range(16)

# Each task holds one row per team and block.
TEAMS_PER_TASK = 1000

_POSITION_AGGREGATES = {"first": "max", "last": "min"}
_TEAM_KEYS = ["div_code", "team_key"]
_PAIRING_KEYS = ["div_code", "home_team_key", "away_team_key"]


def project_season(
    fact: DataFrame, fixtures: DataFrame, season: str = CURRENT_SEASON
) -> DataFrame:
    """Return each team's points, `remaining` matches, exact `expected_points`, `p_first` and `p_last`.

    Each result is weighted by its count in the home team's home matches and the away team's away matches
    so far, with add-one smoothing. Teams tied on final points share first or last place equally.
    """
    season_filter = f"season = {literal(season)}"
    with ScratchSpace(fact.sparkSession, "projection") as scratch:
        played = scratch.keep(fact.filter(season_filter))
        result_count_exprs = {
            f"{venue}_{code}": f"count_if(is_home = {venue == 'home'} AND full_time_result = '{code}')"
            for venue in ("home", "away")
            for code in RESULT_CODES
        }
        grouped_by_team = build_team_match_fact(
            played, keep=["full_time_result"]
        ).groupBy(*_TEAM_KEYS)
        teams = scratch.keep(
            grouped_by_team.agg(
                *aliased_columns(points="sum(points)", **result_count_exprs)
            )
        )
        sides = _get_remaining_sides(fixtures.filter(season_filter), played, teams)
        inputs = scratch.keep(union_by_name(teams.select(*_TEAM_KEYS, "points"), sides))

        team_totals = inputs.groupBy(*_TEAM_KEYS).agg(
            *aliased_columns(points="sum(points)", remaining="count(seed)"),
            *aliased_columns(
                expected_points="sum(coalesce(points, 3 * p_win + p_draw))"
            ),
        )
        hot_keys = find_hot_keys(inputs, ["div_code"])
        probabilities = _estimate_unskewed_probabilities(
            inputs.filter(f"NOT {hot_keys.predicate}") if hot_keys else inputs
        )
        if hot_keys:
            probabilities = union_by_name(
                probabilities,
                _estimate_skewed_probabilities(
                    inputs.filter(hot_keys.predicate), scratch
                ),
            )
        return materialize(team_totals.join(probabilities, _TEAM_KEYS))


def _get_remaining_sides(
    fixtures: DataFrame, played: DataFrame, teams: DataFrame
) -> DataFrame:
    """Return one row per side of each unplayed pairing between `teams`, with win and draw probabilities."""
    key_exprs = {
        f"{venue}_team_key": surrogate_key(f"{venue}_team")
        for venue in ("home", "away")
    }
    pending = trimmed_fixtures(fixtures).filter(
        "status IN ('scheduled', 'postponed') AND home_team != away_team"
    )
    matches = (
        pending.select("div_code", *aliased_columns(**key_exprs))
        .distinct()
        .join(played, _PAIRING_KEYS, "left_anti")
    )
    for venue in ("home", "away"):
        result_counts = teams.selectExpr(
            "div_code",
            f"team_key AS {venue}_team_key",
            *(f"{venue}_{c}" for c in RESULT_CODES),
        )
        matches = null_safe_join(
            matches, result_counts, ["div_code", f"{venue}_team_key"], "inner"
        )

    weights = [f"(1 + home_{code} + away_{code})" for code in RESULT_CODES]
    p_home_win, p_draw, p_away_win = (
        f"{weight} / ({' + '.join(weights)})" for weight in weights
    )
    return unpivot_mirrored(
        matches,
        shared=(
            "div_code",
            f"xxhash64({', '.join(_PAIRING_KEYS)}) AS seed",
            f"{p_draw} AS p_draw",
        ),
        mirrored={
            "team_key": tuple(key_exprs),
            "p_win": (p_home_win, p_away_win),
            "winning_end": ("0", "1"),
        },
    )


def _simulate_final_points(inputs: DataFrame, partition_keys: list[str]) -> DataFrame:
    """Return `finals`, the final points per simulation, for each team and `block`, partitioned by `partition_keys`."""

    def final_points_expr(simulation: int) -> str:
        sample = f"abs(winning_end - shiftrightunsigned(xxhash64(seed, block, {simulation}), 11) / pow(2, 53))"
        return f"sum(coalesce(points, CASE WHEN {sample} < p_win THEN 3 WHEN {sample} < p_win + p_draw THEN 1 END))"

    team_count = inputs.filter("seed IS NULL").count()
    num_partitions = max(
        ceil(team_count / TEAMS_PER_TASK),
        inputs.sparkSession.sparkContext.defaultParallelism,
    )
    blocks = inputs.repartition(num_partitions, *partition_keys).selectExpr(
        "*", f"explode(sequence(1, {SIMULATION_BLOCKS})) AS block"
    )
    return blocks.groupBy(*_TEAM_KEYS, "block").agg(
        *aliased_columns(
            finals=f"array({', '.join(map(final_points_expr, SIMULATION_INDICES))})"
        )
    )


def _estimate_unskewed_probabilities(inputs: DataFrame) -> DataFrame:
    def add_window_aggregates(df: DataFrame, aggregates: dict[str, str]) -> DataFrame:
        window = "OVER (PARTITION BY div_code, block)"
        array_exprs = {
            name: f"array({_expand_per_simulation(f'{expr} {window}')})"
            for name, expr in aggregates.items()
        }
        return df.select("*", *aliased_columns(**array_exprs))

    return _estimate_position_probabilities(
        _simulate_final_points(inputs, ["div_code"]), add_window_aggregates
    )


def _estimate_skewed_probabilities(
    inputs: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    def join_aggregates(df: DataFrame, aggregates: dict[str, str]) -> DataFrame:
        join_keys = ["div_code", "block"]
        array_exprs = {
            name: f"array({_expand_per_simulation(expr)})"
            for name, expr in aggregates.items()
        }
        return null_safe_join(
            df,
            scratch.keep(df.groupBy(*join_keys).agg(*aliased_columns(**array_exprs))),
            join_keys,
            "inner",
        )

    return _estimate_position_probabilities(
        scratch.keep(_simulate_final_points(inputs, _TEAM_KEYS)), join_aggregates
    )


def _estimate_position_probabilities(
    final_points: DataFrame,
    add_aggregates: Callable[[DataFrame, dict[str, str]], DataFrame],
) -> DataFrame:
    """Estimate each team's probability of finishing first and of finishing last.

    `add_aggregates` adds aggregates per league and block, as arrays with one value per simulation.
    """
    with_extremes = add_aggregates(
        final_points,
        {
            f"{position}_marks": f"{agg}(finals[{{n}}])"
            for position, agg in _POSITION_AGGREGATES.items()
        },
    )
    predicates = {
        position: f"finals[{{n}}] = {position}_marks[{{n}}]"
        for position in _POSITION_AGGREGATES
    }
    with_tie_counts = add_aggregates(
        with_extremes,
        {
            f"{position}_ties": f"count_if({predicates[position]})"
            for position in _POSITION_AGGREGATES
        },
    )
    share_exprs = {
        position: _expand_per_simulation(
            f"int({predicates[position]}) / {position}_ties[{{n}}]", " + "
        )
        for position in _POSITION_AGGREGATES
    }
    probability_exprs = {
        f"p_{position}": f"sum({share}) / {SIMULATION_BLOCKS * len(SIMULATION_INDICES)}"
        for position, share in share_exprs.items()
    }
    return with_tie_counts.groupBy(*_TEAM_KEYS).agg(
        *aliased_columns(**probability_exprs)
    )


def _expand_per_simulation(template: str, separator: str = ", ") -> str:
    return separator.join(
        template.format(n=simulation) for simulation in SIMULATION_INDICES
    )
