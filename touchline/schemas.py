"""Input table schemas and column groups shared across jobs."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Column contract: maps each CSV header in the feed to its raw table column.
FEED_COLUMNS = {
    "Div": "div_raw",
    "Date": "date_raw",
    "Time": "time_raw",
    "HomeTeam": "home_team",
    "AwayTeam": "away_team",
    "FTHG": "ft_home_goals",
    "FTAG": "ft_away_goals",
    "FTR": "ft_result",
    "HTHG": "ht_home_goals",
    "HTAG": "ht_away_goals",
    "HTR": "ht_result",
    "HS": "home_shots",
    "AS": "away_shots",
    "HST": "home_shots_on_target",
    "AST": "away_shots_on_target",
    "HC": "home_corners",
    "AC": "away_corners",
    "HF": "home_fouls",
    "AF": "away_fouls",
    "HY": "home_yellows",
    "AY": "away_yellows",
    "HR": "home_reds",
    "AR": "away_reds",
    "B365H": "odds_home",
    "B365D": "odds_draw",
    "B365A": "odds_away",
    "Referee": "referee",
}

# A slice is one division's season: the unit in which the feed is published and reloaded.
SLICE_COLUMNS = ("season", "div_code")
# Natural key of a match; there is no other identifier.
MATCH_KEY_COLUMNS = ("match_date", "home_team", "away_team")
# Load timestamp and source file. Ignored when comparing versions of a match.
LOAD_METADATA_COLUMNS = ("_loaded_at", "_source_file")

RESULT_CODES = ("H", "D", "A")
GOAL_COLUMNS = ("home_goals", "away_goals")
STATISTIC_COLUMNS = (
    "ht_home_goals",
    "ht_away_goals",
    *(
        f"{side}_{statistic}"
        for statistic in (
            "shots",
            "shots_on_target",
            "corners",
            "fouls",
            "yellows",
            "reds",
        )
        for side in ("home", "away")
    ),
)
ODDS_COLUMNS = ("odds_home", "odds_draw", "odds_away")


def _schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


RAW_SCHEMA = _schema(
    **dict.fromkeys(FEED_COLUMNS.values(), StringType()),
    match_date=DateType(),
    season=StringType(),
    div_code=StringType(),
    _loaded_at=TimestampType(),
    _source_file=StringType(),
)

REQUEST_SCHEMA = _schema(
    request_id=LongType(),
    requested_at=TimestampType(),
    run_type=StringType(),
    season=StringType(),
    div_codes=ArrayType(StringType()),
)

DOWNLOAD_SCHEMA = _schema(
    file_id=LongType(),
    request_id=LongType(),
    season=StringType(),
    div_code=StringType(),
    fetched_at=TimestampType(),
    source_url=StringType(),
    http_status=IntegerType(),
    body=StringType(),
)

FIXTURE_SCHEMA = _schema(
    fixture_id=LongType(),
    season=StringType(),
    div_code=StringType(),
    match_date=DateType(),
    home_team=StringType(),
    away_team=StringType(),
    status=StringType(),
    home_goals=IntegerType(),
    away_goals=IntegerType(),
)

DIVISION_SCHEMA = _schema(
    div_code=StringType(),
    division_name=StringType(),
    association=StringType(),
    tier=IntegerType(),
)

RUN_LOG_SCHEMA = _schema(
    logged_at=TimestampType(),
    target=StringType(),
    model=StringType(),
    row_count=LongType(),
    invocation_id=StringType(),
)

OFFICIAL_STANDINGS_SCHEMA = _schema(
    season=StringType(),
    div_code=StringType(),
    position=IntegerType(),
    team_name=StringType(),
    points=LongType(),
    goal_difference=LongType(),
)

PUBLISHED_TABLE_SCHEMA = _schema(
    season=StringType(),
    div_code=StringType(),
    position=IntegerType(),
    team_name=StringType(),
    points=IntegerType(),
    goal_difference=IntegerType(),
)

RUN_HISTORY_SCHEMA = _schema(
    run_at=TimestampType(),
    lookback_days=IntegerType(),
    **dict.fromkeys(("loaded", "missing", "rejected", "rows_loaded"), LongType()),
    watermark=TimestampType(),
    **dict.fromkeys(("source_rows", "inserted", "updated", "fact_rows"), LongType()),
)
