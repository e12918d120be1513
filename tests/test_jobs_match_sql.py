"""Test that every job with an SQL equivalent returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.helpers import assert_matches_sql
from tests.sql_equivalents import SQL_BY_JOB


@pytest.fixture(
    scope="module", params=["odd_dir", "sample_dir", "lopsided_dir", "empty_dir"]
)
def comparisons(spark, request):
    """Return a future per selected job. Comparisons run concurrently, as each needs only one core."""
    data_dir = request.getfixturevalue(request.param)
    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )

    def compare_to_sql(job):
        assert_matches_sql(job(spark, data_dir), data_dir, SQL_BY_JOB[job])

    with ThreadPoolExecutor(6) as pool:
        jobs = {item.callspec.params["job"] for item in selected_tests}
        return {job: pool.submit(compare_to_sql, job) for job in jobs}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_sql(comparisons, job):
    comparisons[job].result()
