"""Test that corpus jobs with a SQL equivalent return exactly the same results as that SQL."""

import pytest

from salesmart.llm import jobs, jobs_sql
from tests.compare import assert_matches_sql


@pytest.mark.parametrize("job", [jobs.measure_contamination, jobs.cut_repeated_bytes])
def test_job_matches_sql(spark, sample, job):
    assert_matches_sql(
        job(spark, sample), getattr(jobs_sql, job.__name__.upper()), sample
    )
