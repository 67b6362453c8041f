"""Edge-case rows for every input table. The corrupted values are synthetic."""

import random
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.rows import (
    HEADER,
    make_csv_body,
    day,
    make_download,
    make_fixture,
    make_match,
    make_request,
)

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

TEAMS = (
    *(
        "Ash",
        " Ash ",
        "ash",
        "Ash\t",
        f"Ash{NO_BREAK_SPACE}",
        "Asp",
        "Birch",
        'Elm, "B"',
        "Fir's \\",
    ),
    *("", " ", "Oak\nTown", "Ёлка", "\N{SOCCER BALL}", "\N{GOAL NET}", "null"),
)
SLICES = (
    *[("2627", "N1")] * 4,
    *[("2526", "N2")] * 2,
    *(("2627", "n1"), ("2627", "a/b=c"), ("2627", "")),
    *(("0102", "N1"), ("9999", "N1"), ("", "N1"), ("x", "N2")),
)
GOALS = ("0", "1", "1", "2", "3", " 2\t", "+1", "01", "-1", "16", "2147483647", None)
COUNTS = (
    "0",
    "2",
    "5",
    "11",
    "12 ",
    "3.0",
    "",
    "n.a.",
    "-1",
    "2147483648",
    "2147483647",
    "\x011",
    "٣",
    None,
)
ODDS = ("1", "1.5", "2.", "3.25", " 5e0", "10", "100", "101", ".5")
UNPARSEABLE_ODDS = ("2,10", "NaN", "1e999", "2d", "0x1p1", None)


def edge_case_matches(
    seed: int, count: int, load_days: tuple[float, ...]
) -> list[dict]:
    """Sample matches from a small set of teams and dates to produce duplicates, ties and conflicts."""
    choice = random.Random(seed).choice
    rows = []
    for _ in range(count):
        season, div_code = choice(SLICES)
        row = make_match(
            choice(TEAMS),
            choice(TEAMS),
            choice([*range(0, 24, 4), day(-31), day(-32), date(2001, 9, 1), None]),
            loaded=choice(load_days),
            season=season,
            div_code=div_code,
            div_raw=choice([div_code, "", None]),
            time_raw=choice(["15:00", "", None]),
            ft_home_goals=choice(GOALS),
            ft_away_goals=choice(GOALS),
            ft_result=choice([*"HHHDDAAA", "h", "H ", "", None]),
            referee=choice(["A Judge", " A Judge", "B Judge", " ", None]),
            _source_file=choice(["https://feed.invalid/a", "https://feed.invalid/b"]),
        )
        for side in ("home", "away"):
            for statistic in (
                "shots",
                "shots_on_target",
                "corners",
                "fouls",
                "yellows",
                "reds",
            ):
                row[f"{side}_{statistic}"] = choice([*COUNTS, *["1", "4"] * 12])
            row[f"ht_{side}_goals"] = choice(COUNTS)
        for outcome in ("home", "draw", "away"):
            row[f"odds_{outcome}"] = choice(ODDS + UNPARSEABLE_ODDS)
        rows += [row] * choice([1, 1, 1, 2])
    return [
        *rows,
        make_match(
            "Ash",
            "Birch",
            None,
            loaded=load_days[0],
            ft_home_goals="P",
            div_code="UNDATED",
        ),
    ]


def edge_case_downloads() -> list[dict]:
    valid_line = "N1,08/08/2026,Ash,Birch,2,1,H"
    long_quoted_field = '"' + 'said ""no"", ' * 2000 + '"'
    bodies = [
        make_csv_body(
            valid_line,
            valid_line,
            "",
            ",,,,",
            "N1,9/8/26,Ash",
            f"N1,\t9/8/26 ,Birch,Ash,0,0,D,{long_quoted_field}",
        ),
        BYTE_ORDER_MARK
        + "\r\n\r\n"
        + make_csv_body(valid_line, 'N1,TBC,"Elm, ""B""","NA"', ending="\r\n").rstrip(),
        make_csv_body(
            'Birch,"",Ash,10/08/26,Fir',
            header=f'AwayTeam,FTHG,"HomeTeam",Date,HomeTeam,,{HEADER}',
        ),
        make_csv_body(valid_line, valid_line + "," * 20),
        make_csv_body(valid_line, "N1,01/07/2027,Ash,Birch,1,1,D"),
        make_csv_body(
            "N1,31/02/2027,Ash,Birch,1,1,D",
            "N1,2026-08-08,Ash,Birch",
            "N1,1/1/0000,Ash,Birch",
        ),
        make_csv_body("N1,15/08/69,Ash,Birch", "N1,15/08/68,Ash,Birch"),
        make_csv_body(),
        "\n" * 120,
        valid_line,
        None,
    ]
    downloads = [
        make_download(n, body, f"N{n}", fetched=20 + n % 2)
        for n, body in enumerate(bodies, start=1)
    ]
    return [
        *downloads,
        make_download(20, make_csv_body(valid_line), "N1", fetched=21, request_id=2),
        make_download(
            21,
            make_csv_body(valid_line),
            "N2",
            fetched=25,
            request_id=2,
            http_status=None,
        ),
        make_download(22, make_csv_body(valid_line), "N2", fetched=24, request_id=2),
        make_download(23, make_csv_body(valid_line), "a/b=c", fetched=24, request_id=2),
        make_download(
            24,
            make_csv_body("N1,1/9/01,Ash,Birch,4,4,D"),
            "N1",
            fetched=22,
            request_id=3,
            season="0102",
        ),
        make_download(
            25, make_csv_body(valid_line), "N1", fetched=22, request_id=4, season="9999"
        ),
        make_download(
            26, make_csv_body(valid_line), "UNASKED", fetched=22, request_id=99
        ),
    ]


def edge_case_requests() -> list[dict]:
    return [
        make_request(1, [f"N{n}" for n in range(1, 14)]),
        make_request(2, ["N1", "N1", None, "N2", "n1", "a/b=c"], season=""),
        make_request(3, ["N1"], season="0102"),
        make_request(4, ["N1"], season="9999"),
        make_request(5, [None], season="2627"),
        make_request(6, None, season=" 2627"),
        make_request(7, ["N1"], season="2728"),
    ]


def edge_case_fixtures(count: int) -> list[dict]:
    choice = random.Random(3).choice
    return [
        make_fixture(
            fixture_id,
            choice([*TEAMS, "Yew", None]),
            choice([*TEAMS, None]),
            choice([*range(0, 32, 4), 120, None]),
            score=(choice([0, 1, 2, 2147483647, None]), choice([0, 1, -1])),
            status=choice(
                [
                    "played",
                    "played",
                    "scheduled",
                    "awarded",
                    "void",
                    "postponed",
                    "Played",
                    None,
                ]
            ),
            div_code=choice(["N1", "N1", "N1", "", "CALENDAR"]),
        )
        for fixture_id in range(count)
    ]


def write_with_edge_case_rows(source: Path, destination: Path) -> None:
    extra_rows = {
        "raw_matches": edge_case_matches(
            1, 500, (-1000.5, -700, -334, -30, -22, -7, 10.5, 13.75, 14.5)
        ),
        "landed_matches": edge_case_matches(2, 300, (-5, 11.5, 14.5, 20.25))[::-1],
        "feed_files": edge_case_downloads(),
        "load_requests": edge_case_requests(),
        "fixtures": edge_case_fixtures(300),
        "divisions": [
            {"div_code": "N1", "tier": 1},
            {"div_code": "N2", "tier": 2},
            {"div_code": ""},
        ],
        "build_log": [],
    }
    # Leave some edge-case slices unchanged, and reload one with a timestamp older than the watermark.
    extra_rows["landed_matches"] = [
        row
        for row in extra_rows["landed_matches"]
        if row["div_code"] in ("N1", "UNDATED")
        or (row["div_code"] == "N2" and row["_loaded_at"].month == 11)
    ]
    for name, rows in extra_rows.items():
        table = pq.read_table(source / f"{name}.parquet")
        table = pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])
        pq.write_table(table, destination / f"{name}.parquet")
