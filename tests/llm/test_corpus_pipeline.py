"""Test each corpus pipeline stage's output against its input."""

import os
from itertools import pairwise

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.helpers import add_parquet_file, read
from tests.llm.helpers import make_edge_case_rows
from tests.llm.test_near_duplicates import brute_force_near_duplicates


def test_pipeline_applies_every_stage(spark, small_dir, tmp_path):
    documents = read(small_dir, "documents")
    skewed_rows = [
        row | {"source": "large" if row["doc_id"] % 5 else "small"}
        for row in documents.to_pylist()
    ]
    add_parquet_file(
        tmp_path, "documents", pa.Table.from_pylist(skewed_rows, documents.schema)
    )
    add_parquet_file(tmp_path, "labels", read(small_dir, "labels"))

    encoded = corpus_pipeline.run_pipeline(
        spark, str(tmp_path), str(tmp_path)
    ).collect()

    tables = [
        read(tmp_path, name).to_pylist()
        for name in ("documents", *dict(corpus_pipeline.PIPELINE_STAGES[:-1]))
    ]
    for before, after in pairwise(tables):
        assert {tuple(row.items()) for row in after} < {
            tuple(row.items()) for row in before
        }
    texts = {row["doc_id"]: row["text"] for row in skewed_rows}
    _, non_toxic_ids, exact_dedup_ids, near_dedup_ids, mixed_ids = (
        [row["doc_id"] for row in table] for table in tables
    )

    labels = read(small_dir, "labels").to_pandas()
    assert labels[labels.toxic == 0].doc_id.isin(non_toxic_ids).all()
    assert labels[labels.toxic == 1].doc_id.isin(non_toxic_ids).mean() <= 0.5
    assert sorted(exact_dedup_ids) == sorted(
        {texts[doc_id]: doc_id for doc_id in sorted(non_toxic_ids)}.values()
    )
    assert sorted(near_dedup_ids) == [
        row[0]
        for row in brute_force_near_duplicates(
            [(doc_id, texts[doc_id]) for doc_id in exact_dedup_ids], 80
        )
        if row[3]
    ]
    assert {doc_id % 5 for doc_id in mixed_ids if mixed_ids.count(doc_id) > 1} == {0}
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    assert sorted((row.doc_id, row.ids) for row in encoded) == sorted(
        (doc_id, tokenizer.encode(texts[doc_id]).ids) for doc_id in mixed_ids
    )


@pytest.mark.parametrize(
    ("rows", "n_distinct"),
    [([], 0), (make_edge_case_rows(), 10)],
    ids=["no rows", "odd rows"],
)
def test_pipeline_runs_on_unlabeled_corpus(spark, rows, n_distinct, tmp_path):
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "source": pa.string(),
            "score": pa.string(),
        }
    )
    add_parquet_file(
        tmp_path,
        "documents",
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
    )
    add_parquet_file(
        tmp_path,
        "labels",
        pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}).empty_table(),
    )
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).count() == n_distinct
