"""Test every exact job against its reference SQL on typical, edge-case and empty tables."""

import re

import pytest

from tests.exact_jobs import EXACT_JOBS
from tests.helpers import assert_dataframes_equal, get_query_plan, run_sql

pytestmark = pytest.mark.parametrize("job", EXACT_JOBS, ids=lambda job: job.__name__)


def assert_job_matches_reference(spark, job, data_dir):
    expected = run_sql(data_dir, EXACT_JOBS[job])
    result = job(spark, data_dir)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython",
        get_query_plan(result),
    )
    assert_dataframes_equal(result.toArrow(), expected)
    return expected


def test_matches_reference_on_edge_case_tables(spark, job, awkward_dir):
    assert assert_job_matches_reference(spark, job, awkward_dir).num_rows


def test_matches_reference_on_typical_tables(spark, job, small_dir):
    assert_job_matches_reference(spark, job, small_dir)


def test_matches_reference_on_empty_tables(spark, job, empty_dir):
    assert_job_matches_reference(spark, job, empty_dir)


@pytest.mark.usefixtures("nothing_fits")
def test_matches_reference_with_broadcast_disabled(spark, job, awkward_dir):
    assert_job_matches_reference(spark, job, awkward_dir)
