"""Tests for the ML jobs, evaluated on held-out matches and synthetic cases."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.rows import at, make_fixture, create_df, make_match, create_raw_df
from tests.support import run_duckdb_query, to_records, to_sorted_tuples
from touchline.learning import forecast, identities, queries, styles, suspect_loads
from touchline.models.derived import Models
from touchline.operators.joins import union_by_name
from touchline.plans.raw_zone import get_latest_loads
from touchline.schemas import FIXTURE_SCHEMA, SLICE_COLUMNS
from touchline.session import create_small_df
from touchline.sources.inputs import InputTables
from touchline.specs import load_spec_sql

CUTOFF = queries.FORECAST_FROM
GOALS = ["home_goals", "away_goals"]


@pytest.fixture(scope="module")
def data_dir(sample_data) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="module")
def features(spark, data_dir):
    return forecast.build_match_features(Models(InputTables(spark, data_dir).raw).fact)


@pytest.fixture(scope="module")
def fact(data_dir):
    return run_duckdb_query(load_spec_sql("fct_match"), data_dir).to_pandas()


def test_outcome_forecasts_beat_base_rates_on_holdout(features, fact):
    predictions = forecast.forecast_outcomes(features, CUTOFF).toPandas()
    assert sorted(predictions.match_key) == sorted(
        fact.match_key[fact.match_date >= CUTOFF]
    )
    probabilities = predictions[["p_home", "p_draw", "p_away"]].to_numpy()
    assert (probabilities > 0).all() and np.allclose(
        probabilities.sum(axis=1), 1, atol=1e-9
    )

    train_counts = fact.full_time_result[fact.match_date < CUTOFF].value_counts()[
        list("HDA")
    ]
    outcome_mask = np.column_stack(
        [predictions.full_time_result == code for code in "HDA"]
    )
    base_rates = np.broadcast_to(train_counts / train_counts.sum(), probabilities.shape)
    assert (
        np.log(probabilities[outcome_mask]).mean()
        / np.log(base_rates[outcome_mask]).mean()
        < 0.98
    )


def test_goal_forecasts_beat_mean_baseline_on_holdout(features, fact):
    def filter_valid_scores(matches):
        return matches[matches[GOALS].isin(range(16)).all(axis=1)]

    holdout = forecast.forecast_goals(features, CUTOFF).toPandas()
    assert len(holdout) == (fact.match_date >= CUTOFF).sum()
    holdout = filter_valid_scores(holdout)
    means = filter_valid_scores(fact[fact.match_date < CUTOFF])[GOALS].mean()
    errors = (
        holdout[GOALS].to_numpy()
        - holdout[["expected_home_goals", "expected_away_goals"]].to_numpy()
    )
    assert (errors**2).mean() / ((holdout[GOALS] - means) ** 2).to_numpy().mean() < 0.96


def test_match_result_does_not_leak_into_own_or_earlier_features(spark):
    def build_features(score: tuple[int, int]) -> list[tuple]:
        later_matches = [
            make_match("Ash", "Ash", on=1, score=score),
            make_match("Ash", "Birch", on=2, score=score),
        ]
        fact = Models(
            create_raw_df(
                spark, make_match("Ash", "Birch", on=0, score=(4, 0)), *later_matches
            )
        ).fact
        return to_sorted_tuples(
            forecast.build_match_features(fact), "match_date", *forecast.FEATURES
        )

    baseline = build_features((0, 0))
    assert baseline == build_features((9, 3))
    assert not any(baseline[0][1:]) and all(baseline[2][1:])


def test_forecasts_fall_back_to_priors_without_history(spark):
    features = forecast.build_match_features(
        Models(create_raw_df(spark, make_match("Ash", "Birch", ft_result=None))).fact
    )
    assert forecast.forecast_outcomes(features, CUTOFF).first()[3:] == pytest.approx(
        [1 / 3] * 3
    )
    assert forecast.forecast_goals(features, CUTOFF).first()[4:] == pytest.approx(
        [1.5, 1.5], abs=0.01
    )


def reference_kmeans_cost(points: np.ndarray, seed: int) -> float:
    centroids = np.random.default_rng(seed).choice(points, 4, replace=False)
    for _ in range(50):
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        labels = distances.argmin(axis=1)
        centroids = np.array(
            [points[labels == cluster].mean(axis=0) for cluster in np.unique(labels)]
        )
    return distances.min(axis=1).sum()


@pytest.mark.parametrize("source", ["data_dir", "odd_data"])
def test_style_clusters_are_converged_and_near_optimal(spark, request, source):
    teams = queries.team_style_clusters(
        spark, request.getfixturevalue(source)
    ).toPandas()
    means = teams.filter(like="mean_")
    points = ((means - means.mean()) / means.std(ddof=0)).to_numpy()
    labels = teams.cluster.to_numpy()
    assert set(labels) == {0, 1, 2, 3} and teams.matches.min() >= 5

    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    best_cost = min(reference_kmeans_cost(points, seed) for seed in range(20))
    assert distances[np.arange(len(points)), labels].sum() <= 1.2 * best_cost


def test_four_distinct_profiles_form_four_clusters_despite_constant_columns(spark):
    schema = ", ".join(f"mean_{name} double" for name in styles.STYLE_STATISTICS)
    means = [(shots, 5.0, 5.0, 1.0) for shots in [1.0] * 20 + [2.0, 3.0, 90.0]]
    profiles_df = create_small_df(spark, means, schema)
    assert (
        len(set(to_sorted_tuples(styles.cluster_styles(profiles_df), "cluster"))) == 4
    )
    assert styles.cluster_styles(profiles_df.limit(0)).isEmpty()


def test_flags_corrupted_loads_without_false_positives(spark, data_dir):
    inputs = InputTables(spark, data_dir)
    season_df = inputs.raw.where("season = '2526'")
    populated_df = season_df.where("home_shots IS NOT NULL AND odds_home IS NOT NULL")
    sizes = sorted(
        to_sorted_tuples(populated_df.groupBy("div_code").count(), "count", "div_code"),
        reverse=True,
    )
    slice_rows, other_league_rows = (
        to_records(season_df.where(f"div_code = '{code}'")) for _, code in sizes[:2]
    )

    def swap_columns(*pairs: tuple[str, str]) -> list[dict]:
        return [
            row | {a: row[b] for a, b in pairs} | {b: row[a] for a, b in pairs}
            for row in slice_rows
        ]

    # Synthetic test data: deliberately corrupted copies of one stored slice.
    faults = {
        "cut short": slice_rows[: len(slice_rows) // 2],
        "columns shifted": swap_columns(
            ("home_corners", "home_fouls"), ("away_corners", "away_fouls")
        ),
        "goals swapped": swap_columns(("ft_home_goals", "ft_away_goals")),
        "odds swapped": swap_columns(("odds_home", "odds_away")),
        "another league": [
            row | {"div_code": slice_rows[0]["div_code"]} for row in other_league_rows
        ],
    }
    corrupted_rows = [
        row | {"_loaded_at": at(100 + n)}
        for n, rows in enumerate(faults.values())
        for row in rows
    ]
    loads = to_records(
        suspect_loads.score_loads(
            inputs.raw, inputs.landed.union(create_raw_df(spark, *corrupted_rows))
        )
    )

    real_loads = [load for load in loads if load["_loaded_at"] < at(100)]
    assert (
        len(real_loads)
        == inputs.landed.select("season", "div_code", "_loaded_at").distinct().count()
    )
    assert [load for load in real_loads if load["is_suspect"]] == []
    assert [load["is_suspect"] for load in loads if load not in real_loads] == [
        True
    ] * len(faults)


def test_flags_corrupted_loads_across_slices_and_in_new_season(spark, data_dir):
    inputs = InputTables(spark, data_dir)
    latest_df = get_latest_loads(inputs.landed)

    def build_swap_map(stat_a: str, stat_b: str) -> dict[str, str]:
        pairs = [(f"{side}_{stat_a}", f"{side}_{stat_b}") for side in ("home", "away")]
        return dict(pairs) | {right: left for left, right in pairs}

    # Synthetic test data: deliberately corrupted copies of each slice's latest load.
    faults = [
        (latest_df.where("pmod(xxhash64(home_team, away_team), 10) = 0"), {}),
        (
            latest_df,
            {name: f"'Unknown ' || {name}" for name in ("home_team", "away_team")},
        ),
        (
            latest_df.join(
                latest_df.where("home_reds IS NOT NULL"), list(SLICE_COLUMNS), "semi"
            ),
            build_swap_map("shots_on_target", "reds"),
        ),
    ]
    corrupted_dfs = (
        df.withColumns(
            {name: F.expr(expr) for name, expr in overrides.items()}
            | {"_loaded_at": F.lit(at(100 + n))}
        )
        for n, (df, overrides) in enumerate(faults)
    )
    loads_df = suspect_loads.score_loads(
        inputs.raw, union_by_name(*corrupted_dfs)
    ).where("verdict = 'accepted'")
    recalls = to_sorted_tuples(
        loads_df.groupBy("_loaded_at", F.expr("season = '2021'")).agg(
            F.expr("avg(int(is_suspect))")
        )
    )
    assert len(recalls) == 2 * len(faults) and all(
        recall >= 0.9 for _, _, recall in recalls
    ), recalls


def test_resolves_clubs_by_spelling_typo_and_schedule_without_merging_opponents(spark):
    clubs = ["Atlético Ash", "Birchwood", "Elmstad", "Elmsted", "Firby United"]
    games = [(home, away) for home in clubs for away in clubs if home != away]
    # Synthetic misspellings.
    variants = ["ATLETICO ASH.", "Birchwod", "", "Oakport"]
    feed = [
        make_match(*teams, on=n)
        for n, teams in enumerate([*games, *((name, "Elmstad") for name in variants)])
    ]
    fixture_names = {"Atlético Ash": "Atlético Ash FC", "Firby United": "The Firs"}
    fixture_rows = [
        make_fixture(n, *map(fixture_names.get, teams, teams), on=n)
        for n, teams in enumerate(games)
    ]
    fixtures_df = create_df(
        spark, FIXTURE_SCHEMA, *fixture_rows, make_fixture(99, None, "Elmstad", on=None)
    )

    resolved_df = identities.resolve_clubs(
        Models(create_raw_df(spark, *feed)).staged, fixtures_df
    )
    assert to_sorted_tuples(
        resolved_df.where("evidence != 'own_name'"),
        "team_name",
        "club_name",
        "evidence",
    ) == [
        ("ATLETICO ASH.", "Atlético Ash", "spelling"),
        ("Atlético Ash FC", "Atlético Ash", "spelling"),
        ("Birchwod", "Birchwood", "typo"),
        ("The Firs", "Firby United", "schedule"),
    ]
    assert {name for (name,) in to_sorted_tuples(resolved_df, "club_name")} == {
        *clubs,
        "",
        "Oakport",
    }
