"""Tests for text file I/O, commit-based tables and idempotent reruns. All file contents are synthetic."""

import gzip
import time
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from habitlens.plans import baskets, ingest, itemsets
from habitlens.sources.catalog import scan_catalog, scan_genres
from habitlens.sources.commits import MergeTable, SnapshotTable
from habitlens.sources.lines import scan_text
from habitlens.sources.logs import scan_event_log
from habitlens.sources.ratings import scan_ratings
from habitlens.sources.subscribers import scan_subscribers
from habitlens.sources.transactions import scan_baskets, write_baskets
from tests import awkward_tables
from tests.exact_jobs import EXACT_JOBS
from tests.helpers import (
    assert_dataframes_equal,
    make_line_rows,
    read,
    run_sql,
    settings,
    write_tables,
)


def read_text_lines(directory):
    return sorted(
        line
        for path in Path(directory).rglob("part-*")
        for line in path.read_text().splitlines()
    )


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    files = {
        "a b+c%.txt": [f"line {n}" * (n % 4) for n in range(2000)],
        "short.txt": ["", "é"],
        "z.gz": ["x", "y"],
    }
    for name, lines in files.items():
        content = "".join(f"{line}\r\n" for line in lines).encode()
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )

    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 1500,
            "spark.sql.files.openCostInBytes": 1,
        },
    ):
        lines_df = scan_text(spark, str(tmp_path))
        assert lines_df.rdd.getNumPartitions() > 10
        assert sorted(lines_df.collect()) == [
            row for name, lines in files.items() for row in make_line_rows(name, lines)
        ]
        assert lines_df.filter("raw_line = 'line 1997'").first().line_no == 1998


def test_scan_text_keeps_line_numbers_or_raises_when_splits_change(spark, tmp_path):
    (tmp_path / "long.txt").write_text("line\n" * 2000)
    default_splits_df = scan_text(spark, str(tmp_path))
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 2000
            // spark.sparkContext.defaultParallelism
        },
    ):
        assert sorted(row.line_no for row in default_splits_df.collect()) == list(
            range(1, 2001)
        )
        small_splits_df = scan_text(spark, str(tmp_path))
    with pytest.raises(PySparkException, match="changed"):
        small_splits_df.collect()


def test_scan_text_leaves_session_config_unchanged(spark, tmp_path):
    (tmp_path / "one.txt").write_text("line\n")
    assert scan_text(spark, str(tmp_path)).count() == 1
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


@pytest.mark.parametrize("feed", ["movie_lines", "genre_lines"])
def test_single_file_feed_rejects_multiple_files(spark, feed, tmp_path):
    for name, line in {"movie_lines": "1|One||||1", "genre_lines": "Heist|0"}.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "first").write_text(line)
    assert ingest.ingest_catalog_file(spark, str(tmp_path)).collect() == [
        (1, 1, "One", ["Heist"])
    ]
    (tmp_path / feed / "second").write_text("2|1")
    with pytest.raises(ValueError, match="must hold one file"):
        ingest.ingest_catalog_file(spark, str(tmp_path))


def test_long_subscriber_line_with_malformed_quoting_is_rejected_quickly(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        subscriber_lines=make_line_rows(
            "a.csv", ["header", f'1,{"x" * 1_000_000}"y"z']
        ),
    )
    start_time = time.monotonic()
    rows = ingest.ingest_subscriber_files(spark, data_dir).collect()
    assert sorted(row.status for row in rows) == ["header", "rejected"]
    assert time.monotonic() - start_time < 60


def test_strict_scan_reports_malformed_line_location(spark, tmp_path):
    (tmp_path / "day.tsv").write_text("5\t6\t3.5\t99\n5,6,3\n")
    assert scan_ratings(spark, str(tmp_path), strict=False).collect() == [
        ("day.tsv", 1, 5, 6, 3.5, 99)
    ]
    with pytest.raises(PySparkException, match="Malformed line at day.tsv:2"):
        scan_ratings(spark, str(tmp_path)).collect()


def test_scan_quarantines_malformed_lines_without_overwriting_rejects_dir(
    spark, tmp_path
):
    feed = tmp_path / "day.tsv"
    rejects_dir = str(tmp_path / "rejects")
    feed.write_text("5,6,3\n5\t6\t3.5\t99\n")
    assert scan_ratings(spark, str(feed), rejects_dir=rejects_dir).collect() == [
        ("day.tsv", 2, 5, 6, 3.5, 99)
    ]
    with pytest.raises(PySparkException, match="already exists"):
        scan_ratings(spark, str(feed), rejects_dir=rejects_dir)
    assert spark.read.parquet(rejects_dir).collect() == [("day.tsv", 1, "5,6,3")]


def test_parses_catalog_and_genre_files(spark, tmp_path):
    (tmp_path / "catalog").write_bytes(
        "3|Café (1999)|01-Jan-1999||u|0|1\n".encode("latin-1")
    )
    (tmp_path / "genres").write_text("Heist|0\n\nFarce|1\n")
    movie = scan_catalog(spark, str(tmp_path / "catalog")).first()
    assert (movie.movie_id, movie.title, movie.genre_flags) == (
        3,
        "Café (1999)",
        [0, 1],
    )
    assert sorted(scan_genres(spark, str(tmp_path / "genres")).collect()) == [
        (0, "Heist"),
        (1, "Farce"),
    ]


def test_header_is_skipped_in_each_subscriber_file(spark, tmp_path):
    for key in (1, 2):
        (tmp_path / f"{key}.csv").write_text(
            f'header\n"{key}","A, b",12,"z","no","yes",{"1.5," * 14}"no"\n'
        )
    df = scan_subscribers(spark, str(tmp_path)).select(
        "subscriber_id", "district", "account_length", "service_calls"
    )
    assert sorted(df.collect()) == [(1, "A, b", 12, 1.5), (2, "A, b", 12, 1.5)]


def test_log_field_positions_are_configurable(spark, tmp_path):
    (tmp_path / "log.csv").write_bytes(
        "品項,時間\n77,2015/6/1 下午 03:04:05\n".encode("big5")
    )
    (event,) = scan_event_log(
        spark, str(tmp_path), time_field=1, item_field=0
    ).collect()
    assert (event.ts, event.item) == (datetime(2015, 6, 1, 15, 4, 5), "77")


def test_baskets_round_trip_through_transaction_files(spark, tmp_path):
    rows = [([],), (["0412", "412"],), (["a\tb", "é"],)]
    write_baskets(
        spark.createDataFrame(rows, "items array<string>"), str(tmp_path / "out")
    )
    assert sorted(scan_baskets(spark, str(tmp_path / "out")).collect()) == rows


def test_job_reads_raw_logs_and_overwrites_only_its_own_output(
    spark, awkward_dir, tmp_path
):
    logs_dir = tmp_path / "log_lines"
    output_dir = tmp_path / "out"
    logs_dir.mkdir()
    output_dir.mkdir()
    (output_dir / "notes.txt").write_text("not the job's")
    for file_name, _, line in awkward_tables.build_tables()["log_lines"]:
        with open(logs_dir / file_name, "ab") as log_file:
            log_file.write(line + b"\n")

    baskets.log_files_to_basket_files(
        spark, str(tmp_path), str(output_dir), seconds=1, folder_per_log=True
    )
    assert read_text_lines(output_dir / "transactions" / "file_name=busy.csv")
    result = baskets.log_files_to_basket_files(
        spark, str(tmp_path), str(output_dir)
    ).toArrow()

    assert_dataframes_equal(
        result, run_sql(awkward_dir, EXACT_JOBS[baskets.log_files_to_basket_files])
    )
    assert read_text_lines(output_dir / "transactions") == sorted(
        result["basket"].to_pylist()
    )
    assert (output_dir / "notes.txt").exists()


def test_mining_resumes_from_saved_transactions_without_logs(
    spark, awkward_dir, tmp_path
):
    baskets.log_files_to_basket_files(spark, awkward_dir, str(tmp_path))
    resumed_df = itemsets.log_files_to_itemsets(
        spark, str(tmp_path / "no logs"), str(tmp_path), resume=True
    )
    assert_dataframes_equal(
        resumed_df.toArrow(),
        run_sql(awkward_dir, EXACT_JOBS[itemsets.log_files_to_itemsets]),
    )


def test_repeated_ingest_loads_or_rejects_each_line_exactly_once(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        ingest.ingest_rating_files(spark, awkward_dir, str(tmp_path))

    def read_line_keys(data_dir, *tables):
        return sorted(
            (row["file_name"], row["line_no"])
            for name in tables
            for row in read(data_dir, name).to_pylist()
        )

    assert read_line_keys(
        tmp_path, "delivered_ratings", "rejected_lines"
    ) == read_line_keys(awkward_dir, "rating_lines")


def test_rejected_file_loads_no_rows(spark, awkward_dir, tmp_path):
    ingest.audit_rating_files(spark, awkward_dir, str(tmp_path))
    loaded_file_names = read(tmp_path, "delivered_ratings")["file_name"].to_pylist()
    assert sorted(loaded_file_names) == ["clean.tsv"] * 300 + ["gaps.tsv"] * 7


def test_rating_upserts_apply_in_order_and_duplicate_batch_creates_no_commit(
    spark, tmp_path
):
    existing_ratings = [(1, 1, 5.0, 10), (1, 2, 5.0, 10), (1, 3, 5.0, None)]

    def upsert_batch(name, *lines):
        data_dir = write_tables(
            tmp_path / name,
            ratings=existing_ratings,
            rating_lines=make_line_rows(name, lines),
        )
        return sorted(
            ingest.merge_rating_updates(
                spark, data_dir, str(tmp_path / "out")
            ).collect()
        )

    first_result = upsert_batch("first", "1\t1\t4\t10", "1\t2\t1\t9", "1\t4\t3")
    assert first_result == [
        (1, 1, 4, 10, "updated"),
        (1, 2, 5, 10, "kept"),
        (1, 3, 5, None, "kept"),
        (1, 4, 3, None, "inserted"),
    ]
    commits = sorted((tmp_path / "out" / "merged_ratings").iterdir())
    assert upsert_batch("again", "1\t1\t4\t10", "1\t2\t1\t9", "1\t4\t3") == first_result
    assert sorted((tmp_path / "out" / "merged_ratings").iterdir()) == commits
    assert upsert_batch("second", "1\t1\t2\t10") == [
        (1, 1, 2, 10, "updated"),
        *first_result[1:],
    ]


def test_catalog_upserts_are_cumulative_and_idempotent(spark, tmp_path):
    def upsert_batch(name, *lines):
        existing_movies = [(1, "One", [1]), (2, None, None)]
        data_dir = write_tables(
            tmp_path / name,
            movies=existing_movies,
            movie_lines=enumerate(lines, start=1),
        )
        return sorted(
            ingest.merge_catalog_updates(
                spark, data_dir, str(tmp_path / "out")
            ).collect()
        )

    first_result = upsert_batch("first", b"1|Uno", b"3|Three")
    assert first_result == [
        (1, "Uno", [], "replaced"),
        (2, None, None, "kept"),
        (3, "Three", [], "inserted"),
    ]
    assert upsert_batch("again", b"1|Uno", b"3|Three") == first_result
    assert upsert_batch("second", b"3|Tres") == [
        *first_result[:2],
        (3, "Tres", [], "inserted"),
    ]


def test_merge_table_aggregates_and_compacts_commits(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    table = MergeTable(spark, str(tmp_path), "key long, n long", sum_by_key)
    for commit_no in range(1, 10):
        table.commit(
            commit_no, spark.range(commit_no).selectExpr("id AS key", "1L AS n")
        )
        assert dict(table.read().collect()) == {
            key: commit_no - key for key in range(commit_no)
        }
        assert table.read(as_of=commit_no - 1).count() == commit_no - 1
    assert sorted(path.name for path in tmp_path.iterdir()) == ["commit=8", "commit=9"]


def test_incomplete_commits_are_rewritten_and_completed_commits_are_skipped(
    spark, tmp_path
):
    def open_table():
        return SnapshotTable(spark, str(tmp_path), "id long")

    open_table().commit(1, spark.range(1))
    (tmp_path / "commit=2").mkdir()
    (tmp_path / "commit=2" / "part-torn.parquet").write_bytes(b"PAR1")
    table = open_table()
    assert table.last_commit() == 1

    table.commit(1, spark.range(99))
    assert table.read().count() == 1
    with pytest.raises(ValueError, match="does not follow"):
        table.commit(3, spark.range(3))
    for commit_no in (2, 3, 4, 5):
        table.commit(commit_no, spark.range(commit_no))
    assert table.read().count() == 5
    with pytest.raises(ValueError, match="does not follow"):
        table.commit(1, spark.range(1))
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "commit=1",
        "commit=2",
        "commit=4",
        "commit=5",
    ]
