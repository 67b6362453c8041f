"""Monthly Elo ratings.

Each month depends on the previous one, so months are processed sequentially. Each iteration is distributed:
matches are joined to the stored ratings and aggregated per team, so no team or league has to fit in one task.
Iterations use numeric team IDs, which are much cheaper to shuffle than names.
"""

from pyspark.sql import DataFrame

from touchline.functions.columns import aliased_columns
from touchline.functions.keys import surrogate_key
from touchline.operators.joins import union_by_name
from touchline.operators.sides import unpivot_participants, unpivot_mirrored
from touchline.scratch import ScratchSpace, materialize

INITIAL_RATING = 1500.0
# Rating difference that makes a team a ten-to-one favourite.
RATING_SCALE = 400.0
# Maximum rating change per match and per month, respectively.
MATCH_K_FACTOR = 20.0
MAX_MONTHLY_K_FACTOR = 700.0

IS_RATED = "full_time_result IN ('H', 'D', 'A') AND home_team != away_team"


def compute_monthly_ratings(staged_df: DataFrame) -> DataFrame:
    """Compute each team's rating after every month it played in, across seasons and divisions.

    Expected scores for all matches in a month use the ratings at the start of that month.
    """
    score_expr = "CASE full_time_result WHEN 'H' THEN 1D WHEN 'D' THEN 0.5D ELSE 0D END"
    month = "unix_date(trunc(match_date, 'month'))"
    rated_df = staged_df.filter(IS_RATED).select(
        "home_team", "away_team", *aliased_columns(score=score_expr, month=month)
    )
    with ScratchSpace(staged_df.sparkSession, "elo") as scratch:
        rated_df = scratch.keep(rated_df)
        names_df = unpivot_participants(
            rated_df, ("home_team", "away_team"), "team_name"
        ).distinct()
        team_ids_df = scratch.keep(
            names_df.select(
                "team_name", *aliased_columns(team="monotonically_increasing_id()")
            )
        ).hint("merge")
        for side in ("home", "away"):
            rated_df = rated_df.join(
                team_ids_df.toDF(f"{side}_team", side), f"{side}_team"
            )
        matches_df = scratch.keep(
            rated_df.select("home", "away", "score", "month"), partition_by="month"
        )
        ratings_df = matches_df.limit(0).select(
            *aliased_columns(team="home", matches="0L", rating="0D")
        )
        snapshots = [ratings_df.selectExpr("*", "0 AS month")]
        for (month,) in sorted(matches_df.select("month").distinct().collect()):
            ratings_df = scratch.keep(
                _apply_monthly_update(ratings_df, matches_df.filter(f"month = {month}"))
            )
            snapshots.append(ratings_df.selectExpr("*", f"{month} AS month"))
        return materialize(
            union_by_name(*snapshots).filter("matches > 0").join(team_ids_df, "team")
        ).select(
            *aliased_columns(team_key=surrogate_key("team_name")),
            "team_name",
            *aliased_columns(month="date_from_unix_date(month)"),
            "matches",
            "rating",
        )


def _apply_monthly_update(ratings_df: DataFrame, matches_df: DataFrame) -> DataFrame:
    """Return this month's match count and updated rating for every team that has played so far."""
    previous_df = ratings_df.select("team", "rating")
    for side in ("home", "away"):
        # Use a sort-merge join: a broadcast would collect all ratings on the driver in every iteration.
        matches_df = matches_df.join(
            previous_df.toDF(side, f"{side}_rating").hint("merge"), side, "left"
        )
    rating_diff = f"(coalesce(home_rating, {INITIAL_RATING}D) - coalesce(away_rating, {INITIAL_RATING}D))"
    residual = f"(score - 1 / (1 + pow(10, -{rating_diff} / {RATING_SCALE}D)))"
    residuals_df = unpivot_mirrored(
        matches_df,
        (),
        {"team": ("home", "away"), "surplus": (residual, f"-{residual}")},
    )

    k_factor = (
        f"least({MATCH_K_FACTOR}D, try_divide({MAX_MONTHLY_K_FACTOR}D, count(surplus)))"
    )
    new_rating = f"coalesce(max(rating), {INITIAL_RATING}D) + coalesce({k_factor} * sum(surplus), 0)"
    return (
        union_by_name(previous_df, residuals_df)
        .groupBy("team")
        .agg(*aliased_columns(matches="count(surplus)", rating=new_rating))
    )
