"""Tests comparing the ratings with single-machine reference implementations."""

from collections import defaultdict

import numpy as np
import pytest

from tests.rows import make_match, create_raw_df
from tests.support import run_duckdb_query, to_records, to_sorted_tuples
from touchline.analytics import elo, queries
from touchline.models.derived import Models
from touchline.specs import load_spec_sql

SCORES = {"H": 1.0, "D": 0.5, "A": 0.0}


def get_rated_sides(fact_rows: list[dict]):
    """Yield (match, team, opponent, score) for both sides of each match with a valid result and distinct teams."""
    for row in fact_rows:
        home = row["home_team_key"]
        away = row["away_team_key"]
        score = SCORES.get(row["full_time_result"])
        if score is not None and home != away:
            yield row, home, away, score
            yield row, away, home, 1 - score


def reference_elo(fact_rows: list[dict]) -> dict:
    games_by_month = defaultdict(lambda: defaultdict(list))
    for row, team, opponent, score in get_rated_sides(fact_rows):
        games_by_month[row["match_date"].replace(day=1)][team].append((opponent, score))
    ratings, history = defaultdict(lambda: 1500.0), {}
    for month in sorted(games_by_month):
        prior_ratings = ratings.copy()
        for team, games in games_by_month[month].items():
            expected = sum(
                1 / (1 + 10 ** ((prior_ratings[other] - prior_ratings[team]) / 400))
                for other, _ in games
            )
            residual = sum(score for _, score in games) - expected
            ratings[team] += min(20, 700 / len(games)) * residual
            history[team, month, len(games)] = ratings[team]
    return history


def assert_elo(ratings_df, fact_rows: list[dict]) -> None:
    rows = to_sorted_tuples(ratings_df, "team_key", "month", "matches", "rating")
    expected = reference_elo(fact_rows)
    assert len(rows) == len(expected)
    assert {row[:3]: row[3] for row in rows} == pytest.approx(expected, rel=1e-12)


def test_elo_ratings(spark, odd_data):
    assert_elo(
        queries.elo_ratings(spark, odd_data),
        to_records(run_duckdb_query(load_spec_sql("fct_match"), odd_data)),
    )


def test_elo_caps_k_factor_in_busy_months_and_preserves_inactive_team_ratings(spark):
    tour_matches = [
        make_match("Tourists", f"Host {n % 9}", on=n // 2, score=(n % 3, 1))
        for n in range(150)
    ]
    other_matches = [
        make_match("Host 1", "", on=200),
        make_match("Ash", "Birch"),
        make_match("Birch", "Ash", on=40, score=(0, 0)),
    ]
    models = Models(create_raw_df(spark, *tour_matches, *other_matches))
    assert_elo(elo.compute_monthly_ratings(models.staged), to_records(models.fact))


def test_schedule_adjusted_ratings_match_exact_solution(spark, odd_data):
    games = defaultdict(list)
    for row, team, opponent, score in get_rated_sides(
        to_records(run_duckdb_query(load_spec_sql("fct_match"), odd_data))
    ):
        slice_key = (row["season"], row["div_code"])
        games[*slice_key, team].append(((*slice_key, opponent), score))
    index = {team: i for i, team in enumerate(games)}
    matrix = 2 * np.eye(len(index))
    rhs = np.full(len(index), 3000.0)
    for team, team_games in games.items():
        for opponent, score in team_games:
            matrix[index[team], [index[team], index[opponent]]] += (1, -1)
            rhs[index[team]] += 1000 * (score - 0.5)
    solution = np.linalg.solve(matrix, rhs)

    rows = to_sorted_tuples(queries.schedule_adjusted_ratings(spark, odd_data))
    assert [row[:3] for row in rows] == sorted(games)
    for row in rows:
        opponents, scores = zip(*games[row[:3]], strict=True)
        assert row[3:6] == (len(scores), scores.count(1), scores.count(0))
        schedule_strength = np.mean(
            [solution[index[opponent]] for opponent in opponents]
        )
        assert row[6:] == pytest.approx(
            (solution[index[row[:3]]], schedule_strength), abs=1e-6
        )
