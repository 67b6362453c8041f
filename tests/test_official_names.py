"""Tests for linking official club names to feed teams. All names and records here are synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.support import to_sorted_tuples
from touchline.learning.official_names import (
    link_official_names,
    find_published_differences,
)
from touchline.models.derived import Models
from touchline.models.dimensions import with_team_names
from touchline.session import create_small_df
from touchline.sources.inputs import InputTables


def tables(spark, *rows: tuple):
    df = create_small_df(
        spark, rows, "season string, team_name string, points int, goal_difference int"
    )
    return df.selectExpr(
        "*",
        "'N1' AS div_code",
        "1 AS position",
        "if(team_name = 'Elmm', 1, 20) AS played",
    )


@pytest.fixture(scope="module")
def linked(spark):
    standings_df = tables(
        spark,
        *[
            ("2324", "Ash", 40, 10),
            ("2324", "Birch", 39, 10),
            ("2324", "Elm", 20, -5),
            ("2324", "Elmm", 3, 1),
        ],
        *[("2425", "Ash", 30, 0), ("2425", "Birch", 30, 0), ("2425", "Elm", 10, -9)],
        *[("2526", "Ash", 50, 25), ("2526", "Fir", 9, -20), ("2526", "Oak", 9, -20)],
    )
    published_df = tables(
        spark,
        *[
            ("2324", "Birch FC", 40, 10),
            ("2324", "The Owls", 39, 10),
            ("2324", " Elm ", 17, -5),
        ],
        *[("2324", "Elm", 2, -5), ("2324", "Yew", 3, 1), ("2324", None, 20, -5)],
        *[
            ("2425", "Birch FC", 30, 0),
            ("2425", "The Owls", 30, 0),
            ("2425", "Elm", 13, -7),
        ],
        *[
            ("2526", "Birch FC", None, None),
            ("2526", "The Pines", 9, -20),
            ("2526", "The Owls", None, 0),
        ],
    )
    return link_official_names(standings_df, published_df)


def test_links_by_season_record_and_uses_other_seasons_for_ties_and_nulls(linked):
    assert to_sorted_tuples(
        linked, "official_name", "season", "team_name", "evidence"
    ) == [
        *(("Birch FC", season, "Ash", "record") for season in ("2324", "2425", "2526")),
        *(("Elm", season, "Elm", "same_name") for season in ("2324", "2425")),
        *(("The Owls", season, "Birch", "record") for season in ("2324", "2425")),
        ("The Owls", "2526", None, "unresolved"),
        ("The Pines", "2526", None, "unresolved"),
        ("Yew", "2324", None, "unresolved"),
    ]


def test_distinguishes_point_deductions_from_result_mismatches(linked):
    assert to_sorted_tuples(
        find_published_differences(linked), "season", "official_name", "cause"
    ) == [
        ("2324", "Elm", "points_deducted"),
        ("2324", "Yew", "unresolved"),
        ("2425", "Elm", "results"),
        ("2526", "The Owls", "unresolved"),
        ("2526", "The Pines", "unresolved"),
    ]


def test_empty_published_standings_produce_no_links(spark):
    assert link_official_names(
        tables(spark, ("2324", "Ash", 40, 10)), tables(spark)
    ).isEmpty()


def test_links_clubs_with_masked_names(spark, sample_data):
    inputs = InputTables(spark, sample_data / "sf0.01")
    models = Models(inputs.raw)
    masked_name = F.expr(
        "if(crc32(trim(team_name)) % 5 = 0, '?' || trim(team_name), team_name)"
    )
    standings_df = with_team_names(models.standings, models.teams)
    linked_df = link_official_names(
        standings_df, inputs.published.withColumn("team_name", masked_name)
    )
    expected_df = standings_df.selectExpr(
        "season", "div_code", "'?' || team_name AS official_name", "team_name AS meant"
    )
    comparison_df = linked_df.join(expected_df, ["season", "div_code", "official_name"])
    counts_df = comparison_df.selectExpr(
        "count(*)", "count_if(team_name = meant)", "count_if(team_name != meant)"
    )
    total, correct, incorrect = counts_df.first()
    assert total > 150 and correct >= 0.95 * total and incorrect <= 0.01 * total
