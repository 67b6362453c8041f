"""Calibration and upset reports comparing pre-match odds with results."""

from pyspark.sql import DataFrame

from touchline.functions.columns import aliased_columns, is_in, unpivot, is_between
from touchline.operators.dedupe import top_n_per_key
from touchline.schemas import ODDS_COLUMNS, RESULT_CODES, SLICE_COLUMNS
from touchline.settings import ODDS_RANGE

# Inclusive lower bound of each price band, in decimal odds.
PRICE_BANDS = (1, 1.5, 2, 3, 5, 10)


def compute_calibration(staged_df: DataFrame) -> DataFrame:
    """Compare observed hit rates with implied probabilities by season, outcome and price band.

    `implied_probability` is normalised to remove the bookmaker's margin; `mean_payout` is per unit staked.
    """
    predicates = [
        is_in("full_time_result", RESULT_CODES),
        *(is_between(c, ODDS_RANGE) for c in ODDS_COLUMNS),
    ]
    quotes_df = staged_df.filter(" AND ".join(predicates)).selectExpr(
        "season",
        "full_time_result",
        f"{' + '.join(f'1 / {column}' for column in ODDS_COLUMNS)} AS book",
        unpivot(
            {"outcome": f"'{code}'", "odds": column}
            for code, column in zip(RESULT_CODES, ODDS_COLUMNS, strict=True)
        ),
    )
    band_clauses = " ".join(
        f"WHEN odds >= {lower_bound} THEN {lower_bound}D"
        for lower_bound in reversed(PRICE_BANDS)
    )
    is_hit = "outcome = full_time_result"
    return quotes_df.groupBy(
        "season", "outcome", *aliased_columns(band_from=f"CASE {band_clauses} END")
    ).agg(
        *aliased_columns(
            quotes="count(*)",
            hits=f"count_if({is_hit})",
            hit_rate=f"count_if({is_hit}) / count(*)",
            implied_probability="avg(1 / odds / book)",
            mean_payout=f"avg(if({is_hit}, odds, 0))",
        )
    )


def find_upsets(staged_df: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` underdog wins by odds in each league season. The result code determines the winner."""

    def select_by_result(if_home_win: str, if_away_win: str) -> str:
        return f"if(full_time_result = 'H', {if_home_win}, {if_away_win})"

    has_valid_odds = f"{is_between('odds_home', ODDS_RANGE)} AND {is_between('odds_away', ODDS_RANGE)}"
    wins_df = staged_df.filter(
        f"full_time_result IN ('H', 'A') AND {has_valid_odds}"
    ).select(
        *SLICE_COLUMNS,
        "match_key",
        "match_date",
        *aliased_columns(
            winner=select_by_result("home_team", "away_team"),
            loser=select_by_result("away_team", "home_team"),
            winner_odds=select_by_result("odds_home", "odds_away"),
            loser_odds=select_by_result("odds_away", "odds_home"),
        ),
    )
    order_by = ("winner_odds DESC", "match_date", "match_key")
    upsets_df = top_n_per_key(
        wins_df.filter("winner_odds > loser_odds"), SLICE_COLUMNS, order_by, top_n
    )
    return upsets_df.select(
        *SLICE_COLUMNS, "place", *wins_df.columns[len(SLICE_COLUMNS) :]
    )
