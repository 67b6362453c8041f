"""Tests for the data models, using inputs small enough to verify by hand."""

import pytest
from pyspark.errors import PySparkException

from tests.rows import day, make_match, create_raw_df
from tests.support import assert_tables_equal, to_sorted_tuples
from touchline.models import staging
from touchline.models.derived import Models
from touchline.models.dimensions import with_team_names
from touchline.models.form import team_form
from touchline.plans.raw_zone import RawZone
from touchline.schemas import RAW_SCHEMA
from touchline.sources.inputs import InputTables


def test_deduplication_keeps_latest_load_ignoring_padding_and_division(spark):
    raw_df = create_raw_df(
        spark,
        make_match("Ash", "Birch", score=(1, 1), loaded=0),
        make_match(" Ash", "Birch ", score=(2, 1), loaded=1, div_code="N2"),
        make_match("ash", "Birch", score=(0, 0), loaded=0),
        make_match("Ash", "Birch", on=None, score=(9, 9), loaded=2),
    )
    staged_df = staging.stage_matches(raw_df)
    assert to_sorted_tuples(staged_df, "home_team", "div_code", "home_goals") == [
        ("Ash", "N2", 2),
        ("ash", "N1", 0),
    ]


def test_deduplication_breaks_ties_by_typed_values_regardless_of_row_order(spark):
    rows = [
        make_match("Ash", "Birch", home_shots=shots)
        for shots in ("9", "10", None, "n.a.")
    ]
    for ordered_rows in (rows, rows[::-1]):
        assert to_sorted_tuples(
            staging.stage_matches(create_raw_df(spark, *ordered_rows)), "home_shots"
        ) == [(10,)]


def test_malformed_goals_raise_in_superseded_rows_but_not_in_undated_rows(spark):
    valid_row = make_match("Ash", "Birch", loaded=1)
    undated_row = make_match("Ash", "Fir", on=None, ft_home_goals="P")
    assert (
        staging.stage_matches(create_raw_df(spark, valid_row, undated_row)).count() == 1
    )
    with pytest.raises(PySparkException, match="ft_away_goals is not an integer: P"):
        staging.stage_matches(
            create_raw_df(
                spark, valid_row, make_match("Ash", "Birch", ft_away_goals="P")
            )
        ).count()


@pytest.mark.parametrize(
    "through", [staging.LAST_SLICE_COLUMN, staging.LAST_RESULT_COLUMN, "odds_home"]
)
def test_column_pruning_does_not_change_staged_values(spark, odd_data, through):
    raw_df = InputTables(spark, odd_data).raw
    pruned_df = staging.stage_matches(raw_df, through)
    assert_tables_equal(
        pruned_df, staging.stage_matches(raw_df).select(*pruned_df.columns)
    )


def test_staging_view_reflects_raw_table_updates(spark, tmp_path):
    raw_table = RawZone(spark, str(tmp_path)).matches
    raw_table.evolve(RAW_SCHEMA)
    spark.sql(
        f"CREATE TEMPORARY VIEW following AS {staging.staging_view_sql(raw_table.path)}"
    )
    assert spark.table("following").count() == 0
    for rows in (
        [make_match("Ash", "Birch"), make_match("Elm", "Fir")],
        [make_match("Ash", "Birch", score=(0, 4))],
    ):
        raw_table.upsert(create_raw_df(spark, *rows))
        assert_tables_equal(
            spark.table("following"), staging.stage_matches(create_raw_df(spark, *rows))
        )


def test_form_uses_five_match_rolling_window_excluding_current_match(spark):
    scores = [(2, 0), (1, 1), (0, 2), (3, 1), (2, 1), (0, 0), (1, 3)]
    rows = (
        make_match("Ash", f"Rival {n}", on=7 * n, score=score)
        for n, score in enumerate(scores)
    )
    form_df = team_form(Models(create_raw_df(spark, *rows)).team_matches).filter(
        "is_home"
    )
    by_date = to_sorted_tuples(
        form_df, "match_date", "points_last_5", "matches_in_window", "season_points"
    )
    assert [row[1:] for row in by_date] == [
        (None, 0, 3),
        (3, 1, 4),
        (4, 2, 4),
        (4, 3, 7),
        (7, 4, 10),
        (10, 5, 11),
        (8, 5, 11),
    ]


def test_form_spans_seasons_while_season_totals_reset(spark):
    models = Models(
        create_raw_df(
            spark,
            make_match("Ash", "Birch", on=-90, season="2526"),
            make_match("Ash", "Elm"),
        )
    )
    latest_df = team_form(models.team_matches).filter("is_home AND season = '2627'")
    assert to_sorted_tuples(
        latest_df, "points_last_5", "season_points", "matches_played_season"
    ) == [(3, 3, 1)]


def test_tied_teams_share_position_and_points_use_result_code(spark):
    models = Models(
        create_raw_df(
            spark,
            make_match("Ash", "Elm", score=(2, 0)),
            make_match("Birch", "Fir", score=(2, 0)),
            make_match("Oak", "Yew", score=(0, 1), ft_result="H"),
        )
    )
    standings_df = with_team_names(models.standings, models.teams)
    assert to_sorted_tuples(
        standings_df, "position", "team_name", "points", "goal_difference"
    ) == [
        (1, "Ash", 3, 2),
        (1, "Birch", 3, 2),
        (3, "Oak", 3, -1),
        (4, "Yew", 0, 1),
        (5, "Elm", 0, -2),
        (5, "Fir", 0, -2),
    ]
