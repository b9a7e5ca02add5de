"""Tests that each job with an equivalent SQL query returns the same columns, types and rows."""

from gridmart.equivalent_sql import sql_of
from gridmart.jobs import discover_jobs
from tests.support import assert_matches_sql, parametrize_runs


@parametrize_runs(filter(sql_of, discover_jobs().values()))
def test_job_matches_equivalent_sql(job, run):
    assert_matches_sql(run.result, run.data_dir, sql_of(job))
