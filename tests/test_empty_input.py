"""Tests that every job runs on empty input tables."""

from gridmart.jobs import discover_jobs
from tests.support import parametrize_runs

# These jobs return one row per table, column or day, regardless of their input.
FIXED_ROW_COUNTS = {
    "raw_to_warehouse": 5,
    "profile_feeds": 22,
    "calendar_dimension": 4018,
}


@parametrize_runs(discover_jobs().values(), ["empty"])
def test_job_runs_on_empty_tables(job, run):
    assert run.result.count() == FIXED_ROW_COUNTS.get(job.__name__, 0)
