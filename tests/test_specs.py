"""Check that every query with a SQL spec returns the same result as that spec."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.support import assert_tables_equal, run_duckdb_query
from touchline.cli import discover_queries
from touchline.specs import spec_files, load_spec_sql

QUERIES = discover_queries()

# Queries with skew handling, each with a row threshold low enough to produce some hot keys.
HOT_KEY_ROWS = {
    "fct_team_form": 12,
    "feed_schema_drift": 2,
    "match_preview": 12,
    "team_streaks": 12,
    "upcoming_fixture_form": 12,
    "weekly_standings": 300,
}

CASES = [(name, None) for name in QUERIES if name in spec_files()] + list(
    HOT_KEY_ROWS.items()
)


@pytest.fixture(scope="module")
def results(request, spark, odd_data) -> Iterator[dict[tuple, Future]]:
    """Yield a future per selected case. Cases run concurrently because each leaves most cores idle."""

    def run_query(name: str, hot_key_rows: int | None):
        session = spark
        if hot_key_rows:
            session = spark.newSession()
            session.conf.set("spark.touchline.hotKeyRows", hot_key_rows)
        return QUERIES[name](session, odd_data).toArrow()

    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    cases = [(params["name"], params["hot_key_rows"]) for params in selected_params]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {case: pool.submit(run_query, *case) for case in cases}


@pytest.mark.parametrize(("name", "hot_key_rows"), CASES)
def test_query_matches_sql_spec(results, odd_data, name, hot_key_rows):
    expected = run_duckdb_query(load_spec_sql(name), odd_data)
    assert expected.num_rows, "two empty results would prove nothing"
    assert_tables_equal(results[name, hot_key_rows].result(), expected)
