"""SQL expression helpers for season codes, such as `2425` for the 2024/25 season."""

from dataclasses import dataclass

from touchline.functions.columns import is_in

# All codes made of two consecutive years, from `0001` to `9900`.
VALID_SEASONS = tuple(f"{year:02}{(year + 1) % 100:02}" for year in range(100))


def is_valid_season(season_code: str) -> str:
    return f"coalesce({is_in(season_code, VALID_SEASONS)}, false)"


def season_start_year(season_code: str) -> str:
    """Return SQL for 2000 plus the code's first two digits, or null if it doesn't start with two digits."""
    return rf"if({season_code} RLIKE r'\A[0-9][0-9]', 2000 + try_cast(left({season_code}, 2) AS INT), NULL)"


def season_label(season_code: str) -> str:
    return f"format_string('20%s/%s', left({season_code}, 2), substring({season_code}, 3, 2))"


@dataclass(frozen=True)
class SeasonWindow:
    """A season's start and end dates as (month, day), with the end in the next calendar year.

    Both bounds are inclusive. Use a later end date to cover an extended season.
    """

    opens: tuple[int, int] = (7, 1)
    closes: tuple[int, int] = (6, 30)

    def first_day(self, season_code: str) -> str:
        month, day = self.opens
        return f"make_date({season_start_year(season_code)}, {month}, {day})"

    def last_day(self, season_code: str) -> str:
        month, day = self.closes
        return f"make_date({season_start_year(season_code)} + 1, {month}, {day})"

    def contains(self, season_code: str, date_expr: str) -> str:
        """Return SQL that checks whether `date_expr` is in the season. Null or unparseable input yields false."""
        return f"coalesce({date_expr} BETWEEN {self.first_day(season_code)} AND {self.last_day(season_code)}, false)"


JULY_TO_JUNE = SeasonWindow()
