"""Test merge and streaming commits when success markers are disabled or writes are not visible."""

import pytest

from habitlens.sources import commits
from habitlens.streaming import refresh, scoring
from tests.exact_jobs import EXACT_JOBS
from tests.helpers import assert_dataframes_equal, run_sql, settings

NO_SUCCESS_MARKERS_CONF = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
COMMITTING_JOBS = [
    job for job in EXACT_JOBS if job.__name__.startswith(("merge_", "stream_"))
]


@pytest.mark.parametrize("job", COMMITTING_JOBS, ids=lambda job: job.__name__)
def test_results_are_complete_without_success_markers(spark, job, awkward_dir):
    with settings(spark, NO_SUCCESS_MARKERS_CONF):
        assert_dataframes_equal(
            job(spark, awkward_dir).toArrow(), run_sql(awkward_dir, EXACT_JOBS[job])
        )


@pytest.mark.parametrize(
    "job", [refresh.stream_refresh_recommendations, scoring.stream_churn_scoring]
)
def test_ml_streaming_jobs_run_without_success_markers(spark, job, awkward_dir):
    with settings(spark, NO_SUCCESS_MARKERS_CONF):
        assert job(spark, awkward_dir).count()


def test_commit_raises_when_not_visible_after_write(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(commits, "write_bytes", lambda *_: None)
    with settings(spark, NO_SUCCESS_MARKERS_CONF), pytest.raises(
        OSError, match="cannot be seen"
    ):
        commits.AppendTable(spark, str(tmp_path), "id long").commit(1, spark.range(1))
