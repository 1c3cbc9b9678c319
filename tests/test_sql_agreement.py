"""Test that every job with reference SQL matches it on sample, edge-case and empty datasets."""

from functools import partial

import pytest

from dealmill.jobs import JOBS
from dealmill.session import run_concurrently
from tests.builders import write_tables
from tests.compare import assert_matches_sql, run_sql, get_reference_sql

JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_reference_sql(job)]


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, sample, odd, empty, name):
    def check_dataset(source):
        assert_matches_sql(
            JOBS[name](spark, source), get_reference_sql(JOBS[name]), source
        )

    assert run_sql(get_reference_sql(JOBS[name]), odd)[
        1
    ], "The odd rows should give the job something to return."
    run_concurrently(
        spark,
        {source: partial(check_dataset, source) for source in (odd, sample, empty)},
    )
