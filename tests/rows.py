"""Factories for small test inputs. All teams, results and URLs are synthetic."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from touchline.schemas import DOWNLOAD_SCHEMA, RAW_SCHEMA, REQUEST_SCHEMA
from touchline.session import create_small_df

START = datetime(2026, 12, 1, tzinfo=UTC)

# Long enough for a header-only file to count as available.
HEADER = "Div,Date,HomeTeam,AwayTeam,FTHG,FTAG,FTR,Referee," + ",".join(
    f"Spare{n}" for n in range(8)
)


def at(days: float) -> datetime:
    return START + timedelta(days=days)


def day(offset: int) -> date:
    """Return the date `offset` days after 1 August 2026 (season 2627)."""
    return date(2026, 8, 1) + timedelta(days=offset)


def make_match(
    home: str,
    away: str,
    on: int | date = 0,
    score=(1, 0),
    loaded: float = 0,
    **overrides,
) -> dict:
    """Build a raw match row, deriving the result code from the score unless set in `overrides`."""
    home_goals, away_goals = score
    return {
        "home_team": home,
        "away_team": away,
        "ft_home_goals": str(home_goals),
        "ft_away_goals": str(away_goals),
        "ft_result": (
            "H" if home_goals > away_goals else "A" if home_goals < away_goals else "D"
        ),
        "match_date": day(on) if isinstance(on, int) else on,
        "season": "2627",
        "div_code": "N1",
        "_loaded_at": at(loaded),
        "_source_file": "https://feed.invalid/N1.csv",
        **overrides,
    }


def make_csv_body(*lines: str, header: str = HEADER, ending: str = "\n") -> str:
    return ending.join([header, *lines]) + ending


def make_download(
    file_id: int,
    body: str | None,
    div_code: str = "N1",
    fetched: float = 0,
    **overrides,
) -> dict:
    return {
        "file_id": file_id,
        "request_id": 1,
        "season": "2627",
        "div_code": div_code,
        "fetched_at": at(fetched),
        "source_url": f"https://feed.invalid/{file_id}.csv",
        "http_status": 200,
        "body": body,
        **overrides,
    }


def make_request(
    request_id: int, div_codes: list | None, season: str | None = None
) -> dict:
    return {
        "request_id": request_id,
        "requested_at": START,
        "run_type": "manual",
        "season": season,
        "div_codes": div_codes,
    }


def make_fixture(
    fixture_id: int, home, away, on: int | None = 0, score=(1, 0), **overrides
) -> dict:
    return {
        "fixture_id": fixture_id,
        "season": "2627",
        "div_code": "N1",
        "match_date": None if on is None else day(on),
        "home_team": home,
        "away_team": away,
        "status": "played",
        "home_goals": score[0],
        "away_goals": score[1],
        **overrides,
    }


def create_df(spark: SparkSession, schema: StructType, *rows: dict) -> DataFrame:
    assert all(row.keys() <= set(schema.names) for row in rows)
    return create_small_df(
        spark, ([row.get(name) for name in schema.names] for row in rows), schema
    )


def create_raw_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_df(spark, RAW_SCHEMA, *rows)


def create_download_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_df(spark, DOWNLOAD_SCHEMA, *rows)


def create_request_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_df(spark, REQUEST_SCHEMA, *rows)
