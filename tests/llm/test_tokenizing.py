"""Test encoding, decoding and token counting against the ``tokenizers`` library."""

import hashlib
import os
import random
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from habitlens.llm import jobs
from habitlens.llm.bpe import BpeModel
from habitlens.llm.encoding import decode_ids, encode_documents, publish_lexicon
from habitlens.llm.pretokens import PreTokenizer, frequent_pretokens
from habitlens.llm.token_counts import TokenCountTable, count_tokens
from habitlens.llm.transducer import Transducer, compile_transducer
from tests.helpers import get_query_plan, read
from tests.llm.helpers import (
    create_documents_df,
    make_edge_case_rows,
    random_text,
    random_words,
    create_invalid_utf8_df,
)

EDGE_CASE_FRAGMENTS = [
    *"'''sStrevmld  \n.<|>9²½ⅧΣİßǅ가🙂",
    *map(chr, (0x1C, 0x85, 0xA0, 0x301, 0x307, 0x1100, 0x1161, 0x2000, 0x200D, 0x212A)),
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "'ll", "aaaa", "the"),
]


@pytest.fixture(scope="module")
def model():
    return BpeModel()


@pytest.fixture(scope="module")
def splitter(model):
    return PreTokenizer(model)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )


def encode_with_reference(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_with_model(model, pretokenizer, texts):
    words, word_indices, offsets = pretokenizer.split(pa.array(texts, pa.string()))
    encoded = model.encode(words)
    return [
        encoded.take(word_indices[start:end]).flatten().to_pylist()
        for start, end in zip(offsets, offsets[1:])
    ]


@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
@hypothesis_settings(max_examples=400, deadline=None, derandomize=True, database=None)
def test_encoding_matches_reference_for_arbitrary_text(model, splitter, library, texts):
    assert encode_with_model(model, splitter, texts) == [
        encode_with_reference(library, text) for text in texts
    ]


def test_encoding_matches_reference_for_first_two_unicode_planes(
    model, splitter, library
):
    characters = [
        chr(code_point)
        for code_point in range(0x20000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "a".join(characters[start : start + 512])
        for start in range(0, len(characters), 512)
    ]
    assert encode_with_model(model, splitter, texts) == [
        encode_with_reference(library, text) for text in texts
    ]


@pytest.mark.parametrize("passage_bytes", [1, 7, 100])
def test_chunking_preserves_token_ids(model, library, passage_bytes):
    rng = random.Random(passage_bytes)
    fragments = [*EDGE_CASE_FRAGMENTS, *" \t\r\v\f"]
    texts = [
        "",
        "x" * 300,
        *(
            "".join(rng.choices(fragments, k=rng.choice([0, 1, 200])))
            for _ in range(60)
        ),
        "",
    ]
    assert encode_with_model(model, PreTokenizer(model, passage_bytes), texts) == [
        encode_with_reference(library, text) for text in texts
    ]


def test_pretokenizing_long_text_has_bounded_peak_memory(model):
    texts = pa.array([f"{random_text(1000)} " * 500])
    pretokenizer = PreTokenizer(model, passage_bytes=50_000)
    tracemalloc.start()
    try:
        n_words = len(pretokenizer.split(texts).numbers)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert n_words == 500_000
    assert peak < 3 * texts.nbytes


def test_merge_order_matches_reference_for_long_words(model, splitter, library):
    rng = random.Random(0)
    texts = [
        "a" * 5001,
        "!" * 161,
        *(
            "".join(rng.choices("theand", k=n))
            for n in (60, 159, 160, 161, 400, 20_000)
        ),
    ]
    assert encode_with_model(model, splitter, texts) == [
        encode_with_reference(library, text) for text in texts
    ]


def build_transducer(entries, tmp_path):
    (tmp_path / "lexicon").write_bytes(compile_transducer(entries))
    return Transducer(str(tmp_path / "lexicon"))


def test_transducer_accepts_exactly_the_lexicon_words(model, tmp_path):
    words = sorted(set(random_words(6000)))
    entries = dict(zip(words[::2], model.encode(pa.array(words[::2])).to_pylist()))
    is_known, ids = build_transducer(entries, tmp_path).look_up(pa.array(words))
    assert is_known.tolist() == [word in entries for word in words]
    assert ids.to_pylist() == list(entries.values())


def test_words_with_equal_suffixes_and_outputs_share_states(tmp_path):
    prefixes = {"w": 1, "t": 2, "b": 3}
    suffixes = {"alking": 7, "alked": 8}
    entries = {
        prefix + suffix: [prefix_id, suffix_id]
        for prefix, prefix_id in prefixes.items()
        for suffix, suffix_id in suffixes.items()
    }
    states = (
        "start",
        "w",
        "wa",
        "wal",
        "walk",
        "walki",
        "walkin",
        "walke",
        "whole word",
        "final",
    )
    assert build_transducer(entries, tmp_path).n_states == len(states)


def test_token_count_cache_may_miss_but_never_returns_wrong_count():
    words = pa.array(sorted({*random_words(3000), "a", "a\x00", "b" * 15, "b" * 16}))
    token_counts = np.arange(len(words)) % 15 + 1
    for n_slots, min_hit_rate in ((100, 0.02), (20_000, 0.95)):
        cache = TokenCountTable(n_slots)
        cache.put(words, token_counts)
        cached_counts = cache.get(words)
        assert ((cached_counts == token_counts) | (cached_counts == 0)).all()
        assert (cached_counts > 0).mean() > min_hit_rate


def test_tree_aggregation_retains_most_frequent_pretokens(spark, model):
    docs_df = create_documents_df(
        spark,
        [(n, f"the The THE and and {random_text(5, seed=n)}") for n in range(200)],
    ).repartition(40)
    assert frequent_pretokens(docs_df, model, 10).to_pylist()[:2] == ["the", "and"]


def test_corpus_reports_match_reference(spark, library, medium_dir):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    texts = dict(
        zip(
            *read(medium_dir, "documents")
            .select(["doc_id", "text"])
            .to_pydict()
            .values()
        )
    )
    encoded = sorted(
        (doc_id, encode_with_reference(library, text)) for doc_id, text in texts.items()
    )
    assert sorted(jobs.encoding_report(spark, medium_dir).collect()) == [
        (
            doc_id,
            len(ids),
            sha256_hex(" ".join(map(str, ids))),
            sha256_hex(library.decode(ids, False)),
        )
        for doc_id, ids in encoded
    ]
    assert sorted(jobs.token_count_report(spark, medium_dir).collect()) == [
        (doc_id, len(texts[doc_id].encode()), len(ids), len(ids) > 2048)
        for doc_id, ids in encoded
    ]


def test_edge_case_rows_match_reference_with_minimal_lexicon(spark, model, library):
    rows = [*make_edge_case_rows(), (8, "".join(EDGE_CASE_FRAGMENTS))]
    docs_df = create_documents_df(spark, rows)
    expected = [(doc_id, encode_with_reference(library, text)) for doc_id, text in rows]

    encoded_df = encode_documents(
        docs_df, model, publish_lexicon(docs_df, model, n_words=3)
    )
    counts_df = count_tokens(docs_df, model, pa.array(["said"]), n_cache_slots=64)

    decoded_df = encoded_df.withColumn("text", decode_ids(F.col("ids"), model))
    assert decoded_df.collect() == [
        (doc_id, ids, library.decode(ids, False)) for doc_id, ids in expected
    ]
    assert counts_df.drop("n_bytes").collect() == [
        (doc_id, len(ids)) for doc_id, ids in expected
    ]
    assert "Exchange" not in get_query_plan(encoded_df) + get_query_plan(counts_df)


def test_invalid_utf8_is_read_as_replacement_character(spark, model, library):
    ids = encode_with_reference(library, "ok \ufffd ok")
    assert encode_documents(create_invalid_utf8_df(spark), model).collect() == [
        (1, ids)
    ]
    assert count_tokens(create_invalid_utf8_df(spark), model).first().n_tokens == len(
        ids
    )


def test_empty_input_returns_no_rows(spark, model):
    assert encode_documents(create_documents_df(spark, []), model).collect() == []
    assert count_tokens(create_documents_df(spark, []), model).collect() == []


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="word ends"):
        BpeModel(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
