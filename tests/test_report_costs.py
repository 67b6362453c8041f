"""Tests that reports avoid unnecessary shuffles and return the same rows on every execution path."""

import pytest

from tests.costs import measured
from tests.rows import make_fixture, create_df, make_match, create_raw_df
from tests.support import assert_tables_equal, to_sorted_tuples
from touchline.analytics import elo, leagues, previews, projection, schedule_strength
from touchline.learning.forecast import build_match_features
from touchline.models.derived import MaterializedModels
from touchline.models.form import team_form
from touchline.plans import target
from touchline.quality.rules import find_orphaned_values
from touchline.schemas import FIXTURE_SCHEMA

TEAM_MATCH_ROWS = 2 * (2_000 + 150)


@pytest.fixture(scope="module")
def models(spark) -> MaterializedModels:
    """Build models for 100 small leagues and one skewed league where a touring team plays every match."""
    league_matches = (
        make_match(
            f"Team {league}/{n % 5}",
            f"Team {league}/{n % 4 + 5}",
            7 * n,
            (n % 3, 1),
            div_code=f"N{league}",
        )
        for league in range(100)
        for n in range(20)
    )
    tour_matches = (
        make_match("Tourists", f"Host {n % 9}", n, (n % 3, 1), div_code="Tour")
        for n in range(150)
    )
    materialized = MaterializedModels(
        create_raw_df(spark, *league_matches, *tour_matches)
    )
    assert materialized.team_matches.count() == TEAM_MATCH_ROWS
    return materialized


@pytest.fixture
def shuffled_with_hot_keys(spark, configure):
    """Return a function that counts a report's shuffled rows with the tour as a hot key and auto-broadcast disabled."""

    def count_shuffled_rows(build_report) -> int:
        expected = build_report().toArrow()
        configure("spark.touchline.hotKeyRows", 100)
        configure("spark.sql.autoBroadcastJoinThreshold", -1)
        with measured(spark) as costs:
            assert_tables_equal(build_report(), expected)
        return costs.shuffled_rows

    return count_shuffled_rows


def test_team_form_adds_no_shuffle_for_non_skewed_teams(models, shuffled_with_hot_keys):
    assert (
        shuffled_with_hot_keys(lambda: team_form(models.team_matches))
        < 4 * TEAM_MATCH_ROWS
    )


def test_simulations_of_non_skewed_leagues_are_not_shuffled(spark, models, configure):
    scheduled = (
        make_fixture(
            n, f"Team {n}/0", f"Team {n}/2", div_code=f"N{n}", status="scheduled"
        )
        for n in range(50)
    )
    fixtures_df = create_df(spark, FIXTURE_SCHEMA, *scheduled)
    with measured(spark) as costs:
        expected = projection.project_season(models.fact, fixtures_df).toArrow()
    assert costs.shuffled_rows < 100 * projection.SIMULATION_BLOCKS
    configure("spark.touchline.hotKeyRows", 10)
    assert_tables_equal(projection.project_season(models.fact, fixtures_df), expected)


def test_multi_pass_target_comparison_counts_each_row_once(spark, monkeypatch):
    monkeypatch.setattr(target, "COMPARED_BYTES", 1)
    monkeypatch.setattr(target, "MODEL_KEYS", {"dim_team": ("team_key",)})
    prod, ci = (target.Target.in_scratch(spark, name) for name in ("prod", "ci"))
    prod.store(
        "dim_team",
        spark.range(100).selectExpr("md5(string(id)) AS team_key", "false AS renamed"),
    )
    ci.store(
        "dim_team",
        spark.range(10, 120).selectExpr(
            "md5(string(id)) AS team_key", "id < 15 AS renamed"
        ),
    )
    assert to_sorted_tuples(target.compare_targets(prod, ci)) == [
        ("dim_team", 100, 110, 10, 20, 5)
    ]


def test_non_skewed_slices_are_rated_without_a_stage_per_iteration(
    spark, models, configure
):
    with measured(spark) as costs:
        expected = schedule_strength.compute_adjusted_ratings(models.staged).toArrow()
    assert costs.stages < 25
    configure("spark.touchline.hotKeyRows", 20)
    assert_tables_equal(
        schedule_strength.compute_adjusted_ratings(models.staged), expected
    )


def test_elo_does_not_collect_ratings_to_driver(spark):
    staged_df = spark.range(60_000).selectExpr(
        "md5(string(id % 20000)) AS home_team",
        "md5(string(-1 - id % 20000)) AS away_team",
        "'H' AS full_time_result",
        "add_months(DATE '2026-08-01', int(id DIV 20000)) AS match_date",
    )
    with measured(spark) as costs:
        assert elo.compute_monthly_ratings(staged_df).count() == 120_000
    assert costs.result_bytes < 40_000 * 50


def test_rows_with_valid_foreign_keys_are_not_shuffled(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    df = spark.range(20_000).selectExpr(
        "id", "CASE WHEN id < 2 THEN -1 WHEN id > 2 THEN id % 50 END AS parent"
    )
    with measured(spark) as costs:
        orphans = to_sorted_tuples(
            find_orphaned_values(df, {"parent": spark.range(50)}, ["id"])
        )
    assert (
        orphans == [(0, "parent", -1), (1, "parent", -1)]
        and costs.shuffled_rows < 5_000
    )


def test_previews_add_no_shuffle_for_non_skewed_teams(models, shuffled_with_hot_keys):
    assert (
        shuffled_with_hot_keys(lambda: previews.preview_matches(models.team_matches))
        < 3.5 * TEAM_MATCH_ROWS
    )


def test_weekly_standings_of_non_skewed_slices_are_not_shuffled(
    models, shuffled_with_hot_keys
):
    assert (
        shuffled_with_hot_keys(
            lambda: leagues.compute_weekly_standings(models.team_matches)
        )
        < 2 * TEAM_MATCH_ROWS
    )


def test_match_features_add_no_shuffle_for_non_skewed_teams(
    models, shuffled_with_hot_keys
):
    assert (
        shuffled_with_hot_keys(lambda: build_match_features(models.fact))
        < 3.5 * TEAM_MATCH_ROWS
    )
