"""Team ratings adjusted for strength of schedule (Colley's method, 2002)."""

from pyspark.sql import DataFrame

from touchline.analytics.elo import IS_RATED, INITIAL_RATING
from touchline.functions.columns import aliased_columns
from touchline.functions.keys import surrogate_key
from touchline.operators.linear_system import solve_neighbour_system
from touchline.operators.sides import unpivot_mirrored
from touchline.schemas import SLICE_COLUMNS
from touchline.scratch import materialize

# Each team gets a prior of this many draws against an average opponent, which regularizes small samples.
PRIOR_MATCHES = 2
# A win's performance rating is this many points above the opponent's rating; a loss's is this many below.
WIN_MARGIN = 500


def compute_adjusted_ratings(staged: DataFrame) -> DataFrame:
    """Solve for ratings per slice such that each team's rating equals its mean performance rating.

    Ratings average 1500 in each slice. `schedule_strength` is the mean rating of the opponents played.
    """
    sides = unpivot_mirrored(
        staged.filter(IS_RATED),
        shared=SLICE_COLUMNS,
        mirrored={
            "node": ("home_team", "away_team"),
            "neighbour": ("away_team", "home_team"),
            "won": ("full_time_result = 'H'", "full_time_result = 'A'"),
            "lost": ("full_time_result = 'A'", "full_time_result = 'H'"),
        },
    )
    edges = materialize(
        sides.groupBy(*SLICE_COLUMNS, "node", "neighbour").agg(
            *aliased_columns(
                weight="count(*)", wins="count_if(won)", losses="count_if(lost)"
            )
        )
    )
    margin = f"{WIN_MARGIN} * (wins - losses)"
    rating_offsets = solve_neighbour_system(
        edges.select("*", *aliased_columns(load=margin)), SLICE_COLUMNS, PRIOR_MATCHES
    )

    team_totals = edges.groupBy(*SLICE_COLUMNS, "node").agg(
        *aliased_columns(matches="sum(weight)", wins="sum(wins)", losses="sum(losses)")
    )
    # Derive the sum of the opponents' rating offsets from the team's own equation to avoid another join.
    opponent_offset_sum = f"(({PRIOR_MATCHES} + matches) * value - {margin})"
    return team_totals.join(rating_offsets, [*SLICE_COLUMNS, "node"]).select(
        *SLICE_COLUMNS,
        *aliased_columns(team_key=surrogate_key("node")),
        "matches",
        "wins",
        "losses",
        *aliased_columns(
            rating=f"{INITIAL_RATING}D + value",
            schedule_strength=f"{INITIAL_RATING}D + {opponent_offset_sum} / matches",
        ),
    )
