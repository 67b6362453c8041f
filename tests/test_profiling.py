"""Tests comparing approximate, sketch-based profiles with exact counts."""

from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import run_duckdb_query, to_records
from touchline.quality import queries
from touchline.quality.profiling import MEASURE_QUANTILES
from touchline.schemas import (
    FEED_COLUMNS,
    GOAL_COLUMNS,
    ODDS_COLUMNS,
    STATISTIC_COLUMNS,
)
from touchline.specs import load_spec_sql


@pytest.fixture(params=["odd rows", "sf0.01"])
def data_dir(request, odd_data, sample_data) -> str:
    return odd_data if request.param == "odd rows" else str(sample_data / request.param)


def group_records(rows: list[dict], column: str) -> dict[str, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[column]].append(row)
    return groups


def assert_estimates(estimate: int, values: set) -> None:
    assert abs(estimate - len(values)) <= (max(0.05 * len(values), 2) if values else 0)


def assert_quantiles(row: dict, quantiles: dict[str, float], values: list) -> None:
    values = np.array(values)
    for name, probability in quantiles.items():
        assert row[name] in values
        assert (values < row[name]).mean() <= probability + 0.005
        assert (values <= row[name]).mean() >= probability - 0.005


def test_column_profile(spark, data_dir):
    rows_by_season = group_records(
        to_records(pq.read_table(f"{data_dir}/raw_matches.parquet")), "season"
    )
    profile = to_records(queries.raw_column_profile(spark, data_dir))
    assert len(profile) == len(rows_by_season) * len(FEED_COLUMNS)
    for row in profile:
        values = [raw[row["column_name"]] for raw in rows_by_season[row["season"]]]
        non_null = [value for value in values if value is not None]
        assert (row["row_count"], row["null_rows"]) == (
            len(values),
            len(values) - len(non_null),
        )
        assert row["blank_rows"] == sum(not value.strip(" ") for value in non_null)
        assert row["max_length"] == max(map(len, non_null), default=None)
        assert_estimates(row["distinct_values"], set(non_null))


def test_cardinalities(spark, data_dir):
    typed_rows = to_records(run_duckdb_query(load_spec_sql("typed_rows"), data_dir))
    rows_by_season = {**group_records(typed_rows, "season"), None: typed_rows}
    estimates = to_records(queries.season_cardinalities(spark, data_dir))
    assert len(estimates) == len(rows_by_season)
    for row in estimates:
        matches = [
            (raw["match_date"], raw["home_team"], raw["away_team"])
            for raw in rows_by_season[row["season"]]
        ]
        pairings = {
            pair for _, home, away in matches for pair in ((home, away), (away, home))
        }
        assert row["level"] == ("total" if row["season"] is None else "season")
        assert row["dated_rows"] == len(matches)
        assert_estimates(row["matches"], set(matches))
        assert_estimates(row["teams"], {team for team, _ in pairings})
        assert_estimates(row["pairings"], pairings)


def test_measure_quantiles(spark, data_dir):
    measures = defaultdict(list)
    for row in to_records(run_duckdb_query(load_spec_sql("fct_match"), data_dir)):
        for column in GOAL_COLUMNS + STATISTIC_COLUMNS + ODDS_COLUMNS:
            if row[column] is not None:
                measures[row["season"], column].append(row[column])
    summaries = to_records(queries.stat_quantiles(spark, data_dir))
    assert len(summaries) == len(measures)
    for row in summaries:
        values = measures[row["season"], row["column_name"]]
        assert row["value_count"] == len(values)
        assert (row["min_value"], row["max_value"]) == (min(values), max(values))
        assert_quantiles(row, MEASURE_QUANTILES, values)
