"""Tests that jobs which modify stored tables produce the same rows after losing shuffle output mid-run."""

import pytest

from tests.losses import losing_shuffles
from tests.support import assert_tables_equal, run_duckdb_query
from touchline.plans import queries
from touchline.specs import load_spec_sql


@pytest.mark.parametrize("job", [queries.slice_replace])
def test_job_recovers_from_lost_shuffle_output(spark, odd_data, job):
    with losing_shuffles(spark):
        actual = job(spark, odd_data).toArrow()
    assert_tables_equal(actual, run_duckdb_query(load_spec_sql(job.__name__), odd_data))
