"""Test the CLI in-process, using the shared test SparkSession."""

import pytest

from habitlens.cli import discover_jobs, main
from tests.helpers import read

pytestmark = pytest.mark.usefixtures("spark")


def test_every_job_prints_help(capsys):
    for name in discover_jobs():
        with pytest.raises(SystemExit, match="0"):
            main([name, "--help"])
        assert "--input" in capsys.readouterr().out


def test_options_are_passed_to_job_that_writes_its_own_tables(awkward_dir, tmp_path):
    main(
        [
            "mine_basket_files",
            "--input",
            awkward_dir,
            "--output",
            str(tmp_path),
            "--min-size",
            "1",
        ]
    )
    assert 1 in read(tmp_path, "itemsets")["n_items"].to_pylist()


def test_returned_dataframe_is_written_under_job_name(awkward_dir, tmp_path):
    main(
        [
            "map_at_k",
            "--input",
            awkward_dir,
            "--output",
            str(tmp_path),
            "--ks",
            "1",
            "3",
        ]
    )
    assert read(tmp_path, "map_at_k")["k"].to_pylist() == [1, 3]


def test_result_is_printed_when_output_dir_is_omitted(awkward_dir, capsys):
    main(["stream_current_ratings", "--input", awkward_dir, "--files-per-batch", "1"])
    assert "rated_at" in capsys.readouterr().out


def test_train_refit_and_recommend_from_text_files_only(tmp_path):
    (tmp_path / "ratings").write_text("1\t10\t5\n1\t11\t1\n2\t10\t4\n2\t11\t2\n")
    (tmp_path / "movies").write_bytes("10|Café\n11|Other\n".encode("latin-1"))
    io_args = ["--input", str(tmp_path), "--output", str(tmp_path)]

    main(["train_rating_factors", *io_args, "--rank", "2", "--iterations", "2"])
    main(["refit_factors_warm_start", *io_args, "--iterations", "1"])
    main(["recommend_for_one_user", *io_args, "--user-id", "1", "--k", "1"])

    assert read(tmp_path, "recommend_for_one_user")["title"].to_pylist() == ["Café"]
