"""Forecast match results and goals from both teams' match history.

To avoid data leakage, features use only earlier matches and models are trained only on matches
before the cutoff. Odds are excluded so that they can serve as a benchmark for the forecasts.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import literal, aliased_columns, is_in, is_between
from touchline.functions.keys import with_packed_keys
from touchline.models.facts import build_team_match_fact
from touchline.models.form import (
    TEAM_TIMELINE,
    select_timeline_columns,
    home_away_exprs,
)
from touchline.operators.joins import union_by_name
from touchline.operators.timelines import Timeline
from touchline.schemas import GOAL_COLUMNS, RESULT_CODES, SLICE_COLUMNS
from touchline.scratch import materialize
from touchline.session import run_concurrently
from touchline.settings import GOALS_RANGE

# Rolling window of about one season. Season-to-date features capture form after a division change.
HISTORY_MATCHES = 30
# Pseudo-count of baseline matches, which shrinks short histories towards the baseline.
PRIOR_MATCHES = 10
BASELINE_GOALS = 1.3

REGULARISATION = 1e-4
MIN_PROBABILITY = 1e-6
MIN_EXPECTED_GOALS = 0.01

TEAM_FEATURES = ("attack", "leakiness", "season_attack", "season_leakiness")
FEATURES = tuple(home_away_exprs(*TEAM_FEATURES))

HAS_PLAUSIBLE_SCORE = " AND ".join(
    is_between(column, GOALS_RANGE) for column in GOAL_COLUMNS
)


def build_match_features(
    fact_df: DataFrame, timeline: Timeline | None = None
) -> DataFrame:
    """Build and materialize one row per match with its outcome and both teams' pre-match features.

    Features are goals scored and conceded per match relative to the baseline, or 0 with no history.
    """
    outcome_columns = ("full_time_result", *GOAL_COLUMNS)
    team_matches_df = build_team_match_fact(fact_df, keep=outcome_columns)
    timeline = timeline or TEAM_TIMELINE.sized_by(team_matches_df)

    # Ignore matches where a team plays itself, as the result would leak into the match's second row.
    is_valid = f"{HAS_PLAUSIBLE_SCORE} AND team_key != opponent_key"
    timeline_df = select_timeline_columns(
        team_matches_df,
        *SLICE_COLUMNS,
        *outcome_columns,
        f"if({is_valid}, 1, 0) AS played",
        f"if({is_valid}, goals_for, 0) AS scored",
        f"if({is_valid}, goals_against, 0) AS conceded",
    )
    measures = ("played", "scored", "conceded")

    def add_window_totals(timeline: Timeline, df: DataFrame) -> DataFrame:
        df = timeline.trailing(
            df,
            HISTORY_MATCHES,
            **{f"recent_{name}": f"sum({name})" for name in measures},
        )
        return timeline.running_sum(
            df, SLICE_COLUMNS, **{f"season_{name}": name for name in measures}
        )

    def rate_above_baseline(goals: str, played: str) -> str:
        return f"coalesce(({goals} - {BASELINE_GOALS}D * ({played})) / ({played} + {PRIOR_MATCHES}), 0)"

    team_features_df = timeline.apply(timeline_df, add_window_totals).select(
        "*",
        *aliased_columns(
            attack=rate_above_baseline("recent_scored", "recent_played"),
            leakiness=rate_above_baseline("recent_conceded", "recent_played"),
            season_attack=rate_above_baseline(
                "season_scored - scored", "season_played - played"
            ),
            season_leakiness=rate_above_baseline(
                "season_conceded - conceded", "season_played - played"
            ),
        ),
    )
    group_keys = ("match_key", "match_date", *outcome_columns)
    feature_aggs = aliased_columns(**home_away_exprs(*TEAM_FEATURES))
    return materialize(
        with_packed_keys(
            team_features_df, lambda df: df.groupBy(*group_keys).agg(*feature_aggs)
        )
    )


def forecast_outcomes(features_df: DataFrame, cutoff: date) -> DataFrame:
    """Predict home win, draw and away win probabilities for matches on or after `cutoff`."""
    history_df, holdout_df = _split_at_cutoff(features_df, cutoff)
    result_literals = ", ".join(map(literal, RESULT_CODES))
    train_df = _build_training_set(
        history_df.filter(is_in("full_time_result", RESULT_CODES)),
        label=f"array_position(array({result_literals}), full_time_result) - 1",
        prior_labels=range(len(RESULT_CODES)),
    )
    model = LogisticRegression(family="multinomial", regParam=REGULARISATION).fit(
        train_df
    )

    scale = 1 - len(RESULT_CODES) * MIN_PROBABILITY
    probability_exprs = {
        name: f"{MIN_PROBABILITY}D + {scale}D * chances[{index}]"
        for index, name in enumerate(("p_home", "p_draw", "p_away"))
    }
    scored_df = model.transform(_with_feature_vector(holdout_df)).withColumn(
        "chances", vector_to_array("probability")
    )
    return scored_df.select(
        "match_key",
        "match_date",
        "full_time_result",
        *aliased_columns(**probability_exprs),
    )


def forecast_goals(features_df: DataFrame, cutoff: date) -> DataFrame:
    """Predict expected home and away goals for matches on or after `cutoff` using Poisson regression."""
    history_df, holdout_df = _split_at_cutoff(features_df, cutoff)

    def fit_prediction_expr(goals_column: str) -> str:
        train_df = _build_training_set(
            history_df.filter(HAS_PLAUSIBLE_SCORE), goals_column, prior_labels=(1, 2)
        )
        model = GeneralizedLinearRegression(
            family="poisson", regParam=REGULARISATION, tol=1e-4
        ).fit(train_df)
        weights = zip(model.coefficients.toArray(), FEATURES, strict=True)
        terms = (f"{weight}D * {name}" for weight, name in weights)
        rate = f"exp({model.intercept}D + {' + '.join(terms)})"
        return f"least(greatest({rate}, {MIN_EXPECTED_GOALS}D), {GOALS_RANGE[1]})"

    home_expr, away_expr = run_concurrently(
        features_df.sparkSession,
        lambda: fit_prediction_expr("home_goals"),
        lambda: fit_prediction_expr("away_goals"),
    )
    prediction_columns = aliased_columns(
        expected_home_goals=home_expr, expected_away_goals=away_expr
    )
    return holdout_df.select(
        "match_key", "match_date", *GOAL_COLUMNS, *prediction_columns
    )


def _split_at_cutoff(
    features_df: DataFrame, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = f"match_date < DATE '{cutoff}'"
    return features_df.filter(is_before_cutoff), features_df.filter(
        f"NOT {is_before_cutoff}"
    )


def _build_training_set(
    matches_df: DataFrame, label: str, prior_labels: Iterable[int]
) -> DataFrame:
    """Build the training set, adding one baseline row per prior label so the fit is defined for any history."""
    priors_df = matches_df.sparkSession.range(0, 1, numPartitions=1).selectExpr(
        *(f"0D AS {name}" for name in FEATURES),
        f"explode(array({', '.join(map(str, prior_labels))})) AS label",
    )
    return _with_feature_vector(
        union_by_name(
            matches_df.select(*FEATURES, *aliased_columns(label=label)), priors_df
        )
    )


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.array(*FEATURES)))
