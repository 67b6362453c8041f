"""Query tests on small synthetic inputs, with hand-computed results covering nulls, ties and boundaries."""

from collections.abc import Callable
from datetime import UTC, date, datetime, timedelta
from hashlib import md5

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from tests.rows import (
    HEADER,
    at,
    make_csv_body,
    day,
    make_download,
    make_fixture,
    make_match,
)
from tests.support import to_sorted_tuples
from touchline import schemas
from touchline.cli import discover_queries

TABLES = {
    "raw": ("raw_matches", schemas.RAW_SCHEMA),
    "landed": ("landed_matches", schemas.RAW_SCHEMA),
    "fixtures": ("fixtures", schemas.FIXTURE_SCHEMA),
    "divisions": ("divisions", schemas.DIVISION_SCHEMA),
    "files": ("feed_files", schemas.DOWNLOAD_SCHEMA),
    "requests": ("load_requests", schemas.REQUEST_SCHEMA),
    "published": ("published_tables", schemas.PUBLISHED_TABLE_SCHEMA),
}
TEAM_NAMES = {
    md5(name.encode()).hexdigest(): name for name in ("Ash", "Elm", "Fir", "Oak", "Yew")
}


@pytest.fixture
def run(spark, tmp_path) -> Callable[..., list[tuple]]:
    """Provide a query runner that returns the selected columns as sorted tuples, mapping team keys to names."""

    def run_query(name: str, columns: str, **inputs: list[dict]) -> list[tuple]:
        for input_name, (table_name, schema) in TABLES.items():
            arrow_table = pa.Table.from_pylist(
                inputs.get(input_name, []), to_arrow_schema(schema)
            )
            pq.write_table(arrow_table, tmp_path / f"{table_name}.parquet")
        return to_sorted_tuples(
            discover_queries()[name](spark, str(tmp_path)).replace(TEAM_NAMES),
            *columns.split(),
        )

    return run_query


def odds(home, draw, away) -> dict:
    return {"odds_home": home, "odds_draw": draw, "odds_away": away}


def test_weekly_standings_end_on_sunday_and_rerank_idle_teams(run):
    raw = [
        make_match("Ash", "Elm", on=1, score=(1, 1)),
        make_match("Fir", "Ash", on=2, score=(2, 0)),
    ]
    assert run(
        "weekly_standings",
        "week_end team_key played points goal_difference position",
        raw=raw,
    ) == [
        (day(1), "Ash", 1, 1, 0, 1),
        (day(1), "Elm", 1, 1, 0, 1),
        (day(8), "Ash", 2, 1, -2, 3),
        (day(8), "Elm", 1, 1, 0, 2),
        (day(8), "Fir", 1, 3, 2, 1),
    ]


def test_standings_as_loaded_use_inclusive_cutoff(run):
    first_cutoff, second_cutoff = (
        datetime(year, 1, 1, tzinfo=UTC) for year in (2025, 2026)
    )
    corrected_match = make_match(
        "Ash", "Elm", score=(0, 1), _loaded_at=first_cutoff + timedelta(microseconds=1)
    )
    raw = [make_match("Ash", "Elm", _loaded_at=first_cutoff), corrected_match]
    assert run("standings_as_loaded", "known_at team_key points position", raw=raw) == [
        (first_cutoff, "Ash", 3, 1),
        (first_cutoff, "Elm", 0, 2),
        (second_cutoff, "Ash", 0, 2),
        (second_cutoff, "Elm", 3, 1),
    ]


def test_division_moves_require_consecutive_seasons_and_break_ties_by_div_code(run):
    raw = [
        make_match("Ash", "Elm", on=-300, season="2526", div_code="N2"),
        make_match("Fir", "Yew", on=-300, season="2526"),
        make_match("Oak", "Yew", on=-600, season="2425"),
        make_match("Fir", "Ash", on=1, div_code="N2"),
        make_match("Oak", "Ash", on=2),
        make_match("Elm", "Oak", on=3, div_code="A9"),
    ]
    tiers = [{"div_code": "N1", "tier": 1}, {"div_code": "N2", "tier": 2}]
    columns = "team_name from_div to_div from_position to_position move"
    assert run("division_moves", columns, raw=raw, divisions=tiers) == [
        ("Ash", "N2", "N1", 1, 2, "promoted"),
        ("Elm", "N2", "A9", 2, 1, "other"),
        ("Fir", "N1", "N2", 1, 1, "relegated"),
    ]


def test_league_summary_computes_subtotals_over_matches(run):
    invalid_match = make_match(
        "Ash", "Fir", div_code="N2", ft_home_goals=None, ft_result="h"
    )
    raw = [
        make_match("Ash", "Elm", score=(3, 0)),
        make_match("Elm", "Ash", on=1, score=(1, 1)),
        invalid_match,
    ]
    columns = (
        "level div_code matches teams home_wins draws goals_per_match home_advantage"
    )
    n1_stats = (2, 2, 1, 1, 2.5, 1.5)
    n2_stats = (1, 2, 0, 0, None, 0.0)
    total_stats = (3, 3, 1, 1, 2.5, 1.0)
    assert run("league_summary", columns, raw=raw) == [
        ("division", "N1", *n1_stats),
        ("division", "N2", *n2_stats),
        ("season", None, *total_stats),
        ("slice", "N1", *n1_stats),
        ("slice", "N2", *n2_stats),
        ("total", None, *total_stats),
    ]


def test_referee_discipline_skips_invalid_cards_and_includes_null_referee_in_league_average(
    run,
):
    def make_match_with_cards(
        day_offset: int, referee: str | None, *cards: str | None
    ) -> dict:
        card_columns = ("home_yellows", "away_yellows", "home_reds", "away_reds")
        return make_match(
            "Ash",
            "Elm",
            on=day_offset,
            referee=referee,
            **dict(zip(card_columns, cards, strict=True)),
        )

    raw = [
        make_match_with_cards(0, " Kim", *"1201"),
        make_match_with_cards(1, "Lee", *"0000"),
        make_match_with_cards(2, None, *"1100"),
    ]
    raw += [
        make_match_with_cards(3, "Kim", "9", "9", "0", None),
        make_match_with_cards(4, "Kim", "9", "9", "0", "-1"),
    ]
    columns = "referee matches yellows reds cards_per_match league_cards_per_match away_card_share"
    expected = [("Kim", 1, 3, 1, 4.0, 2.0, 0.75), ("Lee", 1, 0, 0, 0.0, 2.0, None)]
    assert run("referee_discipline", columns, raw=raw) == expected


def test_match_preview_uses_only_earlier_dates(run):
    raw = [
        make_match("Ash", "Elm"),
        make_match("Elm", "Ash", on=3, score=(0, 0)),
        make_match("Fir", "Elm", on=5),
    ]
    raw += [make_match("Ash", "Elm", on=10, div_code="N2")]
    form_columns = "home_points_last_5 away_points_last_5 home_rest_days away_rest_days"
    assert run(
        "match_preview",
        f"match_date {form_columns} prior_wins prior_draws prior_losses",
        raw=raw,
    ) == [
        (day(0), None, None, None, None, 0, 0, 0),
        (day(3), 0, 3, 3, 3, 0, 0, 1),
        (day(5), None, 1, None, 2, 0, 0, 0),
        (day(10), 4, 1, 7, 5, 1, 1, 0),
    ]


def test_upcoming_fixture_form_uses_last_five_strictly_earlier_matches(run):
    entries = [
        (" Ash ", "Elm", 2),
        ("Ash", "Nobody", 9),
        ("Ash", None, 9),
        ("Ash", "Elm", None),
    ]
    fixtures = [
        make_fixture(n, *entry, status="scheduled") for n, entry in enumerate(entries)
    ]
    raw = [make_match("Ash", "Elm", on=day_offset) for day_offset in range(6)]
    form_columns = (
        "home_recent_matches away_recent_matches home_points_last_5 away_points_last_5"
    )
    assert run(
        "upcoming_fixture_form",
        f"fixture_id {form_columns} home_position away_position",
        raw=raw,
        fixtures=[*fixtures, make_fixture(9, "Ash", "Elm", 9)],
    ) == [(0, 2, 2, 6, 0, 1, 2), (1, 5, 0, 15, None, 1, None)]


def test_team_streaks_break_ties_by_earliest_and_treat_unknown_result_as_loss(run):
    raw = [
        make_match("Ash", "Elm", on=day_offset, ft_result=code)
        for day_offset, code in enumerate("HD?HH")
    ]
    raw += [make_match("Elm", "Fir", on=9)]
    streak_columns = "longest_win_run longest_unbeaten_run longest_losing_run unbeaten_from unbeaten_to"
    assert run(
        "team_streaks",
        f"team_name {streak_columns} current_result current_run",
        raw=raw,
    ) == [
        ("Ash", 2, 2, 1, day(0), day(1), "W", 2),
        ("Elm", 1, 1, 3, day(1), day(1), "W", 1),
        ("Fir", 0, 0, 1, None, None, "L", 1),
    ]


def test_odds_calibration_band_lower_bound_is_inclusive(run):
    raw = [
        make_match("Ash", "Elm", on=day_offset, ft_result=code, **odds("2", "4", "4"))
        for day_offset, code in enumerate("HA?")
    ]
    raw += [
        make_match("Fir", "Oak", **odds("2", None, "4")),
        make_match("Oak", "Fir", **odds("2", "4", "100.1")),
    ]
    columns = "outcome band_from quotes hits hit_rate implied_probability mean_payout"
    assert run("odds_calibration", columns, raw=raw) == [
        ("A", 3.0, 2, 1, 0.5, 0.25, 2.0),
        ("D", 3.0, 2, 0, 0.0, 0.25, 0.0),
        ("H", 2.0, 2, 1, 0.5, 0.5, 1.0),
    ]


def test_biggest_upsets_use_result_code_and_break_ties_by_date(run):
    prices = ["5", "5", "5", "101", "2", None]
    raw = [
        make_match("Ash", "Elm", on=day_offset, **odds(price, None, "2"))
        for day_offset, price in enumerate(prices)
    ]
    raw += [make_match("Fir", "Oak", on=9, ft_result="A", **odds("1", None, "100"))]
    assert run(
        "biggest_upsets", "place match_date winner winner_odds loser_odds", raw=raw
    ) == [
        (1, day(9), "Oak", 100.0, 1.0),
        (2, day(0), "Ash", 5.0, 2.0),
        (3, day(1), "Ash", 5.0, 2.0),
    ]


def test_slice_completeness_reports_all_five_statuses(run):
    raw = [
        make_match("Ash", "Elm", on=day_offset, div_code=code)
        for day_offset, code in enumerate("ABCD")
    ] * 2
    entries = [
        ("A", "Ash", 0),
        ("A", " Ash", 0),
        ("B", "Ash", 1),
        ("B", "Fir", 1),
        ("C", None, 2),
        ("E", "Ash", 4),
    ]
    fixtures = [
        make_fixture(n, home, "Elm", day_offset, div_code=code)
        for n, (code, home, day_offset) in enumerate(entries)
    ]
    assert run(
        "slice_completeness",
        "div_code matches teams expected status",
        raw=raw,
        fixtures=fixtures,
    ) == [
        ("A", 1, 2, 1, "complete"),
        ("B", 1, 2, 2, "short"),
        ("C", 1, 2, 0, "over"),
        ("D", 1, 2, 0, "no_calendar"),
        ("E", 0, 0, 1, "empty"),
    ]


def test_score_reconciliation_uses_latest_fixture_with_score(run):
    raw = [
        make_match("Ash", "Elm"),
        make_match("Fir", "Oak", on=1, ft_away_goals=None),
        make_match("Oak", "Fir", on=2),
    ]
    raw += [make_match("Ash", "Yew", div_code="N2")]
    fixtures = [
        make_fixture(n, "Ash ", "Elm", score=score)
        for n, score in enumerate([(5, 5), (1, 0), (None, 0)])
    ]
    fixtures += [
        make_fixture(5, "Fir", "Oak", 1, status="void"),
        make_fixture(6, "Oak", "Fir", 3),
    ]
    columns = "match_date issue feed_away_goals register_away_goals"
    assert run("score_reconciliation", columns, raw=raw, fixtures=fixtures) == [
        (day(1), "score_differs", None, 0),
        (day(2), "only_feed", 0, None),
        (day(3), "only_register", None, 0),
    ]


def test_cast_loss_fails_build_only_for_goals_in_dated_rows(run):
    raw = [
        make_match("Ash", "Elm", ft_home_goals="P", home_shots="3.0", odds_home="NaN"),
        make_match(
            "Fir", "Oak", on=None, ft_away_goals="?", home_shots="", odds_home="2.5"
        ),
        make_match("Oak", "Fir", home_shots="-3"),
    ]
    assert run(
        "cast_loss_report",
        "column_name filled_rows unreadable_rows example fails_build",
        raw=raw,
    ) == [
        ("ft_away_goals", 3, 1, "?", False),
        ("ft_home_goals", 3, 1, "P", True),
        ("home_shots", 3, 2, "", False),
        ("odds_home", 2, 1, "NaN", False),
    ]


def test_match_consistency_validates_one_side_when_the_other_is_null(run):
    raw = [
        make_match(
            "Ash", "Elm", on=0, ft_result="D", ht_home_goals="2", ht_away_goals="1"
        ),
        make_match(
            "Ash",
            "Elm",
            on=1,
            ft_result="?",
            away_shots="1",
            away_shots_on_target="2",
            home_reds="-1",
        ),
        make_match(
            "Ash",
            "Elm",
            on=2,
            ft_away_goals=None,
            ht_home_goals="1",
            home_shots_on_target="9",
        ),
    ]
    assert run("match_consistency", "match_date rule", raw=raw) == [
        (day(0), "half_time_above_full_time"),
        (day(0), "result_vs_goals"),
        (day(1), "negative_count"),
        (day(1), "on_target_above_shots"),
    ]


def test_duplicate_matches_count_null_as_distinct_score(run):
    raw = [
        make_match("Ash", "Elm", score=(2, 0)),
        make_match(" Ash", "Elm", loaded=1, div_code="N2"),
        make_match("ash", "Elm"),
    ]
    raw += [
        make_match("Ash", "Elm", loaded=1, ft_result=None),
        *[make_match("Fir", "Oak"), make_match("Oak", "Fir", on=None)] * 2,
    ]
    columns = "home_team row_count loads slices scores newest_scores"
    assert run("check_duplicate_matches", columns, raw=raw) == [
        ("Ash", 3, 2, 2, 3, 2),
        ("Fir", 2, 1, 1, 1, 1),
    ]


def test_layer_row_counts_detect_stale_row_from_rescheduled_match(run):
    raw = [make_match("Ash", "Elm"), make_match("Fir", "Oak", on=None, div_code="N2")]
    columns = "level div_code raw_rows undated_rows stg_rows fct_rows team_match_rows equals_staging is_double"
    assert run(
        "check_layer_row_counts",
        columns,
        raw=raw,
        landed=[make_match("Ash", "Elm", on=1, loaded=1)] * 2,
    ) == [
        ("slice", "N1", 2, 0, 1, 2, 4, False, True),
        ("slice", "N2", 1, 1, 0, 0, 0, True, True),
        ("total", None, 3, 1, 1, 2, 4, False, True),
    ]


def test_schema_drift_is_new_unless_in_previous_available_file(run):
    full_header = ",".join(schemas.FEED_COLUMNS)
    bodies = [
        f"{full_header},Extra,",
        None,
        f"{full_header.replace('FTR', 'Extra')},HS",
        full_header,
        f"{full_header},Extra",
    ]
    files = [make_download(file_id, body) for file_id, body in enumerate(bodies)]
    assert run(
        "feed_schema_drift", "file_id header finding is_required is_new", files=files
    ) == [
        (0, "Extra", "unknown", False, True),
        (2, "Extra", "unknown", False, False),
        (2, "FTR", "absent", True, True),
        (2, "HS", "repeated", False, True),
        (4, "Extra", "unknown", False, True),
    ]


def test_rejected_line_reports_first_matching_reason(run):
    too_many_fields = "," * len(HEADER.split(","))
    lines = [
        "N1,8/8/26,Ash,Elm",
        too_many_fields,
        "N1,never,NA,Elm",
        "N1,31/2/27,Ash,Elm",
        "N1,31/2/27,Ash,Elm",
    ]
    assert run(
        "feed_line_rejects",
        "reason line",
        files=[make_download(1, make_csv_body(*lines, ending="\r\n"))],
    ) == [
        ("bad_date", lines[3]),
        ("bad_date", lines[4]),
        ("no_team", lines[2]),
        ("too_many_fields", too_many_fields),
    ]


def test_two_digit_years_pivot_between_68_and_69(run):
    dates = [
        "31/12/68",
        "1/1/69",
        "\t03/04/2025",
        "3/4/25",
        "2025-04-03",
        "29/2/2025",
        "",
    ]
    files = [make_download(1, make_csv_body(*(f"N1,{text},Ash,Elm" for text in dates)))]
    assert run("match_date_audit", "", files=files) == [
        (1, 1, 3, 3, date(1969, 1, 1), date(2068, 12, 31), 3)
    ]


def test_slice_date_gate_season_bounds_are_inclusive(run):
    dates_by_load = [
        [date(2026, 7, 1), date(2027, 6, 30), None],
        [day(0), date(2027, 7, 1)],
        [None],
    ]
    landed = [
        make_match("Ash", "Elm", on=match_date, loaded=n)
        for n, dates in enumerate(dates_by_load)
        for match_date in dates
    ]
    landed += [make_match("Ash", "Elm", loaded=3, season="9999")]
    assert run(
        "slice_date_gate",
        "_loaded_at row_count dated_rows outside_rows verdict",
        landed=landed,
    ) == [
        (at(0), 3, 2, 0, "accepted"),
        (at(1), 2, 2, 1, "out_of_season"),
        (at(2), 1, 0, 0, "no_dates"),
        (at(3), 1, 1, None, "bad_season"),
    ]


def test_season_projection_simulates_only_unplayed_pairings_and_splits_ties(run):
    entries = [
        ("Elm", "Ash"),
        (" Elm", "Ash"),
        ("Ash", "Elm"),
        ("Ash", "Ash"),
        ("Ash", "Nobody"),
        (None, "Ash"),
    ]
    fixtures = [
        make_fixture(n, *teams, status="postponed") for n, teams in enumerate(entries)
    ]
    raw = [
        make_match("Ash", "Elm"),
        make_match("Elm", "Fir", on=1),
        make_match("Oak", "Yew", score=(0, 0), div_code="N2"),
    ]
    columns = "team_key points remaining expected_points p_first p_last"
    rows = run("season_projection", columns, raw=raw, fixtures=fixtures)
    # Elm has one home win, so its win, draw and loss probabilities against Ash are in the ratio 2:1:1.
    assert rows == [
        ("Ash", 3, 1, 4.0, pytest.approx(0.375, abs=0.03), 0.0),
        ("Elm", 3, 1, 4.75, pytest.approx(0.625, abs=0.03), 0.0),
        ("Fir", 0, 0, 0.0, 0.0, 1.0),
        ("Oak", 1, 0, 1.0, 0.5, 0.5),
        ("Yew", 1, 0, 1.0, 0.5, 0.5),
    ]
    assert sum(row[4] for row in rows) == pytest.approx(2)
