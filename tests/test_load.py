"""Tests for the loader: which data it replaces or preserves, and how it restarts."""

import pytest

from tests.rows import make_csv_body, make_download, create_download_df, make_match
from tests.support import to_sorted_tuples
from touchline.functions.seasons import SeasonWindow
from touchline.schemas import FEED_COLUMNS
from touchline.sources.feed import scan_feed
from touchline.sources.feed_audit import validate_downloads

VALID_CSV = make_csv_body(
    "X,08/08/2026,Elm,Fir,2,1,H", "X,TBC,Fir,Elm,,,", ending="\r\n"
)
LAST_CENTURY_CSV = make_csv_body("X,15/08/98,Elm,Fir,2,1,H")

STORED = [make_match("Ash", "Birch", div_code=code) for code in ("N1", "N2", "N3")]
DOWNLOADS = [
    make_download(1, VALID_CSV, "N1"),
    make_download(2, LAST_CENTURY_CSV, "N2"),
    make_download(3, None, "N3", http_status=404),
]
EXPECTED_AFTER_LOAD = [("N1", "Elm"), ("N1", "Fir"), ("N2", "Ash"), ("N3", "Ash")]


def test_scan_feed_maps_columns_by_per_file_header(spark):
    reordered_csv = make_csv_body(
        "Fir,Elm,9/8/26,5000,NA", header="AwayTeam,HomeTeam,Date,Crowd,FTHG," + "x" * 80
    )
    downloads_df = create_download_df(
        spark, make_download(1, VALID_CSV), make_download(2, reordered_csv)
    )
    parsed_df = scan_feed(downloads_df, {**FEED_COLUMNS, "Crowd": "crowd"}).filter(
        "line_no = 2"
    )
    assert to_sorted_tuples(
        parsed_df, "file_id", "home_team", "ft_home_goals", "div_raw", "crowd"
    ) == [
        (1, "Elm", "2", "X", None),
        (2, "Elm", None, None, "5000"),
    ]


def test_wider_season_window_accepts_extended_season(spark):
    late_season_df = create_download_df(
        spark,
        make_download(1, make_csv_body("X,26/07/2020,Elm,Fir,2,1,H"), season="1920"),
    )
    assert validate_downloads(late_season_df).first().verdict == "out_of_season"
    assert (
        validate_downloads(late_season_df, SeasonWindow(closes=(8, 31))).first().verdict
        == "accepted"
    )
