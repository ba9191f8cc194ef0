"""Test running the corpus jobs through the CLI."""

import pytest

from habitlens import cli
from habitlens.llm import jobs
from tests.helpers import read


@pytest.mark.parametrize(
    ("command", "table", "key"),
    [
        (["document_fingerprints", "--n-tuples", "4"], "documents", "doc_id"),
        (["chat_training_texts"], "conversations", "conv_id"),
        (["toxicity_report", "--max-examples", "50"], "documents", "doc_id"),
    ],
)
def test_writes_one_row_per_key_to_table_named_after_job(
    spark, command, table, key, small_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main([*command, "--input", small_dir, "--output", str(tmp_path)], [jobs])
    assert sorted(read(tmp_path, command[0])[key].to_pylist()) == sorted(
        set(read(small_dir, table)[key].to_pylist())
    )
