"""Test license detection by diagonal voting against a SQL reference and on notices with synthetic edits."""

import pytest

from habitlens.llm import jobs
from habitlens.llm.jobs_sql import NAMED_LICENSES
from habitlens.llm.license_templates import NOTICES, LicenseTemplate
from habitlens.llm.licenses import find_licenses
from tests.helpers import assert_dataframes_equal, run_sql
from tests.llm.helpers import (
    create_documents_df,
    make_edge_case_rows,
    random_text,
    random_words,
)


def collect_license_matches(spark, rows, *templates):
    matches_df = find_licenses(create_documents_df(spark, rows), *templates)
    return sorted(
        matches_df.select(
            "doc_id", "template", "first_word", "n_words", "score"
        ).collect(),
        key=repr,
    )


def test_named_licenses_match_sql_reference(spark, medium_dir):
    report = jobs.license_report(spark, medium_dir).toArrow()
    assert_dataframes_equal(
        report.drop_columns(["labels", "score"]), run_sql(medium_dir, NAMED_LICENSES)
    )
    for row in report.to_pylist():
        assert set(row["base_labels"].split(",")) <= {"", *row["labels"].split(",")}
        assert (row["score"] > 0) == bool(row["labels"])
    assert "cc-by-nc" in report["labels"].to_pylist()


def test_license_names_match_every_occurrence_of_exact_phrase_only(spark):
    rows = [
        (1, "MIT license, mit_LICENSE; mit mit\n(License)"),
        (
            2,
            "permit license, mit licenses, MİT license, mit license, general license public, apache",
        ),
        (3, "general public general public license"),
    ]
    assert collect_license_matches(spark, rows) == [
        *((1, "mit-name", offset, 2, 1.0) for offset in (0, 2, 5)),
        (3, "gpl-name", 2, 3, 1.0),
    ]


def test_edited_notice_matches_across_adjacent_diagonals_with_lower_score(spark):
    words = random_words(40)
    edited_words = [
        *words[:10],
        "inserted",
        "twice",
        *words[10:20],
        "replaced",
        *words[21:30],
        *words[31:],
    ]
    rows = [
        (
            1,
            " ".join(
                [random_text(7, seed=1), *edited_words, random_text(50, seed=2), *words]
            ),
        ),
        (2, " ".join(words[4:])),
        (3, " ".join([*words[:20], random_text(30, seed=3)])),
        (4, " ".join(words[20:] + words[:20])),
    ]
    matches = collect_license_matches(
        spark, rows, [LicenseTemplate("own", "own", " ".join(words), min_score=0.75)]
    )
    assert matches == [
        (1, "own", 7, 41, 0.9),
        (1, "own", 98, 40, 1.0),
        (2, "own", 0, 36, 0.9),
    ]


def test_detects_each_standard_notice_inside_code_comment(spark):
    rows = [
        (n, "/* " + notice.text.upper().replace(", ", ",\n * "))
        for n, notice in enumerate(NOTICES)
    ]
    matches = [
        row[:2]
        for row in collect_license_matches(spark, rows, NOTICES)
        if row.score == 1
    ]
    assert matches == [(n, notice.name) for n, notice in enumerate(NOTICES)]


@pytest.mark.usefixtures("nothing_fits")
def test_handles_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (8, f"{random_text(60_000)} MIT License"),
        *[(None, "BSD license")] * 2,
    ]
    rows += [(9, "general public x"), (9, "x public license")]
    assert collect_license_matches(spark, rows) == [
        (8, "mit-name", 60_000, 2, 1.0),
        (None, "bsd-name", 0, 2, 1.0),
    ]
    assert collect_license_matches(spark, []) == []
