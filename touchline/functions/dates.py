"""SQL expression helpers for the feed's day-first dates and UTC load timestamps."""

from datetime import UTC, datetime, timedelta

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
MICROS_PER_DAY = timedelta(days=1) // MICROSECOND

# Supported year patterns, each mapped to its implied century prefix. The first match wins.
LONG_YEAR = "(?!0000)[0-9]{4}"
YEAR_FORMS = {LONG_YEAR: "", "69|[7-9][0-9]": "19", "[0-9]{2}": "20"}


def parse_match_date(date_str: str) -> str:
    """Return SQL that parses a day/month/year string to a date. Any other format yields null."""
    when_clauses = (
        f"WHEN {date_str} RLIKE {_date_pattern(year_pattern)} "
        f"THEN regexp_replace({date_str}, {_date_pattern(year_pattern)}, '{century}$3-$2-$1')"
        for year_pattern, century in YEAR_FORMS.items()
    )
    return f"try_cast(CASE {' '.join(when_clauses)} END AS DATE)"


def has_long_year(date_str: str) -> str:
    """Return SQL that checks whether `date_str` matches the date pattern with a four-digit year."""
    return f"({date_str} RLIKE {_date_pattern(LONG_YEAR)})"


def _date_pattern(year_pattern: str) -> str:
    whitespace = r"\p{IsWhite_Space}*"
    return rf"r'\A{whitespace}([0-9]{{1,2}})/([0-9]{{1,2}})/({year_pattern}){whitespace}\z'"


def timestamp_literal(timestamp: datetime) -> str:
    """Return a SQL literal for `timestamp`, which must be timezone-aware."""
    return f"timestamp_micros({(timestamp - EPOCH) // MICROSECOND}L)"


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds, as returned by `unix_micros`, to a UTC datetime."""
    return EPOCH + micros * MICROSECOND


def micros_between(start: str, end: str) -> str:
    return f"(unix_micros({end}) - unix_micros({start}))"


def seconds_between(start: str, end: str) -> str:
    """Return SQL for the whole seconds from `start` to `end`, floored even when negative."""
    return floor_div(micros_between(start, end), 1_000_000)


def utc_date(timestamp: str) -> str:
    return f"date_from_unix_date(CAST({floor_div(f'unix_micros({timestamp})', MICROS_PER_DAY)} AS INT))"


def utc_day_start(timestamp: str) -> str:
    micros = f"unix_micros({timestamp})"
    return f"timestamp_micros({micros} - pmod({micros}, {MICROS_PER_DAY}))"


def week_end(date_expr: str) -> str:
    """Return SQL for the last day of the Monday-to-Sunday week containing `date_expr`."""
    return f"date_add({date_expr}, 6 - weekday({date_expr}))"


def floor_div(dividend: str, divisor: int) -> str:
    """Return SQL for exact integer division, rounded towards negative infinity."""
    return f"(({dividend} - pmod({dividend}, {divisor})) DIV {divisor})"
