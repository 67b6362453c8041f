"""End-to-end CLI tests, from CSV files on disk to published tables."""

from pathlib import Path

import pytest

from tests.rows import make_csv_body, make_match, create_raw_df
from tests.support import to_sorted_tuples
from touchline.cli import main, discover_queries
from touchline.plans.target import Target
from touchline.schemas import DIVISION_SCHEMA


def write_feed(feed_dir: Path, season: str, **csv_by_division: str) -> None:
    (feed_dir / season).mkdir(parents=True, exist_ok=True)
    for division, body in csv_by_division.items():
        (feed_dir / season / f"{division}.csv").write_text(body, encoding="utf-8")


def test_rejects_invalid_season_before_writing(tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(
            [
                "load",
                f"--warehouse={tmp_path}",
                f"--feed={tmp_path}",
                "--season=9999",
                "--divisions=N1",
            ]
        )
    assert exc_info.value.code == 2
    assert "not a season code" in capsys.readouterr().err
    assert not any(tmp_path.iterdir())


def test_load_fails_on_invalid_data_or_when_all_files_are_missing(
    spark, tmp_path, caplog
):
    write_feed(tmp_path, "2627", N1=make_csv_body("N1,8/8/26,Ash,Elm,1,0,H"))
    write_feed(tmp_path, "2627", N2=make_csv_body("N2,8/8/98,Oak,Yew,1,0,H"))
    load_args = [
        "load",
        f"--warehouse={tmp_path}/warehouse",
        f"--feed={tmp_path}",
        "--divisions",
        "N1",
        "N2",
    ]
    assert main(load_args) == 1
    assert (
        "2627/N1: loaded, 1 rows" in caplog.text and "2627/N2: rejected" in caplog.text
    )
    assert main([*load_args, "--season=2728"]) == 1
    assert "2728/N1: missing" in caplog.text


def test_build_maintenance_and_stream_commands_run_after_import(
    spark, tmp_path, capsys
):
    def run_cli(*args: str) -> int:
        return main([*args, f"--warehouse={tmp_path}/warehouse"])

    create_raw_df(
        spark, make_match("Ash", "Elm"), make_match("Oak", "Yew", season="9999")
    ).write.parquet(f"{tmp_path}/old")
    create_raw_df(spark, make_match("Ash", "Elm", on=7, loaded=1)).write.parquet(
        f"{tmp_path}/new"
    )
    assert run_cli("import", f"--rows={tmp_path}/old") == 0
    assert [
        run_cli("freshness", f"--as-of={day}") for day in ("2026-12-10", "2026-12-17")
    ] == [0, 1]
    assert run_cli("stream", "form", f"--inbox={tmp_path}/new") == 0
    assert "WW|" in capsys.readouterr().out

    assert run_cli("build") == 1
    assert run_cli("purge") == 0
    assert run_cli("build") == 0
    assert run_cli("catch-up", f"--rows={tmp_path}/new") == 0
    assert run_cli("repair") == 0
    assert "orphaned" in capsys.readouterr().out


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in discover_queries().values())
