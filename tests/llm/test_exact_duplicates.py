"""Test streaming deduplication against a SQL reference, with hash collisions, and across batches and restarts."""

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from habitlens.llm import jobs
from habitlens.llm.exact_duplicates import (
    Deduplicator,
    drop_exact_duplicates,
    exact_duplicate_groups,
)
from habitlens.llm.jobs_sql import EXACT_DUPLICATES
from habitlens.sources.commits import CommittedTable
from tests.helpers import add_parquet_file, assert_dataframes_equal, run_sql
from tests.llm.helpers import create_documents_df, normalize_rows, make_edge_case_rows


def write_documents_parquet(directory, rows):
    add_parquet_file(
        directory, "documents", pa.table(dict(zip(("doc_id", "text"), zip(*rows))))
    )
    return f"{directory}/documents.parquet"


def test_duplicate_groups_match_sql_reference(spark, medium_dir):
    assert_dataframes_equal(
        jobs.exact_duplicate_report(spark, medium_dir).toArrow(),
        run_sql(medium_dir, EXACT_DUPLICATES),
    )


@pytest.mark.usefixtures("nothing_fits")
def test_hash_collisions_are_resolved_by_content_within_and_across_runs(
    spark, tmp_path
):
    def append_and_deduplicate(rows):
        source = write_documents_parquet(tmp_path / "a b%", rows)
        groups_df = (
            Deduplicator(spark, str(tmp_path / "work"), digest=F.length)
            .catch_up(source)
            .groups()
        )
        return sorted(groups_df.drop("digest").collect())

    assert append_and_deduplicate([(5, "aa"), (6, "bb"), (7, "bb")]) == [
        (5, 5, 1, True),
        (6, 7, 2, False),
        (7, 7, 2, True),
    ]
    assert append_and_deduplicate([(1, "bb"), (2, "AA"), (9, "aa")]) == [
        (1, 7, 3, False),
        (2, 2, 1, True),
        (5, 9, 2, False),
        (6, 7, 3, False),
        (7, 7, 3, True),
        (9, 9, 2, True),
    ]
    assert "RocksDB" in (tmp_path / "work" / "state" / "offsets" / "1").read_text()
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_batch_replay_after_failure_is_idempotent(spark, tmp_path, monkeypatch):
    source = write_documents_parquet(tmp_path, [(1, "same"), (2, "same")])
    original_commit = CommittedTable.commit

    def commit_then_fail(self, batch_id, batch_df):
        original_commit(self, batch_id, batch_df)
        raise InterruptedError("stopped by the test")

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patched.setattr(CommittedTable, "commit", commit_then_fail)
        Deduplicator(spark, str(tmp_path / "work")).catch_up(source)

    groups_df = Deduplicator(spark, str(tmp_path / "work")).catch_up(source).groups()
    assert sorted(groups_df.drop("digest").collect()) == [
        (1, 2, 2, False),
        (2, 2, 2, True),
    ]


def test_keeps_one_row_per_distinct_edge_case_text(spark):
    rows = [*make_edge_case_rows(), (8, "one id"), (None, "the last")]
    docs_df = create_documents_df(spark, rows)

    deduplicated_df = drop_exact_duplicates(docs_df)

    assert deduplicated_df.columns == docs_df.columns
    expected = set(rows) - {(1, None), (7, "one id"), (None, "the last")}
    assert normalize_rows(
        deduplicated_df.select("doc_id", "text").collect()
    ) == normalize_rows(expected)


def test_empty_input_returns_no_groups(spark):
    assert exact_duplicate_groups(create_documents_df(spark, [])).collect() == []
