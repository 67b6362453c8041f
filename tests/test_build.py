"""Tests for building a target with data quality checks, and for the daily run's failure conditions."""

from pathlib import Path

import pytest

from tests.rows import at, create_df, make_match, create_raw_df
from tests.support import to_sorted_tuples
from touchline.models.form import team_form
from touchline.plans.build import (
    FULL_REFRESH_BUILDERS,
    BuildOptions,
    Checks,
    build_warehouse,
)
from touchline.plans.raw_zone import RawZone
from touchline.plans.target import Target
from touchline.quality.checks import Check
from touchline.schemas import DIVISION_SCHEMA

VALID_MATCHES = [
    make_match("Ash", "Birch"),
    make_match("Birch", "Elm", on=7, score=(2, 2)),
]


def build(spark, rows: list[dict], options: BuildOptions):
    zone = RawZone.in_scratch(spark, create_raw_df(spark, *rows))
    target = Target.in_scratch(spark)
    return target, build_warehouse(target, zone.matches, options)


def test_failed_check_skips_only_downstream_models(spark):
    failing_check = Check(
        "dim_team", "team_name", "long_enough", "length(team_name) < 4"
    )
    downstream_check = Check("league_table", "points", "not_negative", "points < 0")
    target, report = build(
        spark,
        VALID_MATCHES,
        BuildOptions(Checks([failing_check, downstream_check]), stop_on_failure=True),
    )

    assert report.outcome == "failed"
    statuses = [model.status for model in report.models]
    assert statuses == ["passed", "passed", "failed", "passed", *["skipped"] * 4]
    assert {mart_dir.name for mart_dir in Path(target.path, "marts").iterdir()} == {
        "dim_team",
        "dim_season",
    }
    assert to_sorted_tuples(target.check_log.read(), "rule", "failures", "status") == [
        ("long_enough", 2, "failed"),
        ("not_negative", None, "skipped"),
    ]


def test_quarantine_isolates_invalid_matches_so_build_passes(spark):
    checks = Checks.standard(
        create_df(spark, DIVISION_SCHEMA, {"div_code": "N1"}), official_standings=None
    )
    rows = [*VALID_MATCHES, make_match("Oak", "Oak", ft_result="?")]
    zone = RawZone.in_scratch(spark, create_raw_df(spark, *rows))
    target = Target.in_scratch(spark)
    report = build_warehouse(
        target,
        zone.matches,
        BuildOptions(checks, stop_on_failure=True, quarantine=True),
    )

    assert (report.outcome, len(report.checks)) == ("passed", 39)
    assert [model.row_count for model in report.models] == [3, 2, 3, 1, 2, 4, 4, 3]
    assert to_sorted_tuples(target.quarantine.read(), "reasons") == [
        ("bad_result,same_team",)
    ]
    assert target.read("stg_matches").count() == 2

    zone.apply_landed(
        create_raw_df(
            spark,
            *rows,
            make_match("Fir", "Yew"),
            make_match("Yew", "Fir", div_code="N9")
        )
    )
    assert to_sorted_tuples(spark.table(target.staging_view), "home_team") == [
        ("Ash",),
        ("Birch",),
        ("Fir",),
    ]


def test_duplicate_team_form_row_fails_only_its_uniqueness_check(spark, monkeypatch):
    monkeypatch.setitem(
        FULL_REFRESH_BUILDERS,
        "fct_team_form",
        lambda df: team_form(df).union(team_form(df).limit(1)),
    )
    _, report = build(spark, VALID_MATCHES, BuildOptions(Checks.standard(None, None)))
    failed_checks = [check[:4] for check in report.checks if check.failures]
    assert failed_checks == [("fct_team_form", "team_match_key", "unique", 1)]


def test_unparseable_goals_fail_build_before_any_mart_is_written(spark):
    zone = RawZone.in_scratch(
        spark, create_raw_df(spark, make_match("Ash", "Elm", ft_home_goals="P"))
    )
    target = Target.in_scratch(spark)
    with pytest.raises(Exception, match="ft_home_goals is not an integer"):
        build_warehouse(target, zone.matches)
    assert not Path(target.path, "marts").exists()
