"""Test toxicity features against hand-computed values and the model on held-out labels. All insults are synthetic."""

import pyarrow as pa
import pytest

from habitlens.llm.corpus import read_corpus
from habitlens.llm.toxicity import fit_toxicity, is_held_out
from habitlens.llm.toxicity_features import FEATURE_NAMES, dense_features
from habitlens.runtime import create_small_df
from tests.llm.helpers import (
    create_documents_df,
    make_edge_case_rows,
    random_text,
    create_invalid_utf8_df,
)


@pytest.fixture(scope="module")
def model(spark, large_dir):
    return fit_toxicity(
        read_corpus(spark, large_dir),
        read_corpus(spark, large_dir, "labels").where(~is_held_out()),
    )


def extract_features(*texts, lexicon=None):
    return [
        dict(zip(FEATURE_NAMES, row, strict=True))
        for row in dense_features(pa.array(texts), lexicon or {})
    ]


def create_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id long, toxic int")


def test_features_detect_obfuscated_insults_and_second_person_address():
    all_caps, elongated, empty = extract_features(
        "YOU “1 id1ot”, you m0r0n!!", "loser sooo far", ""
    )
    assert (all_caps["insult_density"], all_caps["second_person_density"]) == (
        2 / 5,
        2 / 5,
    )
    assert (all_caps["second_person_proximity"], all_caps["disguise_rate"]) == (
        1,
        3 / 5,
    )
    assert all_caps["capitals_rate"] > all_caps["exclamation_rate"] > 0
    assert (elongated["second_person_proximity"], elongated["elongation_rate"]) == (
        0,
        1 / 3,
    )
    assert set(empty.values()) == {0}


def test_stem_matches_prefix_and_trailing_space_requires_whole_word():
    (features,) = extract_features(
        "Grölen grölte angrölen bah bahn", lexicon={"gröl": 5.0, "bah ": 2.0}
    )
    assert (
        features["strong_density"],
        features["weak_density"],
        features["evidence_density"],
    ) == (2 / 5, 3 / 5, 12 / 5)


def test_classifies_held_out_documents_with_calibrated_scores(spark, model, large_dir):
    held_out_df = read_corpus(spark, large_dir, "labels").where(is_held_out())
    scored = (
        model.score(read_corpus(spark, large_dir).where(is_held_out()))
        .join(held_out_df, "doc_id")
        .toPandas()
    )

    is_flagged = scored.score >= 0.5
    assert is_flagged[scored.toxic == 1].mean() >= 0.85
    assert is_flagged[scored.toxic == 0].mean() <= 0.01
    assert scored.score.mean() == pytest.approx(scored.toxic.mean(), abs=0.02)


def test_drops_toxic_rows_including_abuse_at_end_of_long_text(spark, model):
    toxic_text = (
        "you pathetic idiot, stupid worthless clown, disgusting scum, moron, loser, trash "
        * 60
    )
    docs_df = create_documents_df(
        spark,
        [
            (1, f"{random_text(20_000)} {toxic_text}"),
            (None, toxic_text),
            (2, "The end of it."),
            (3, None),
        ],
    )
    filtered_df = model.drop_toxic(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [2, 3]


def test_fit_and_score_handle_edge_case_rows_and_labels(spark):
    docs_df = create_documents_df(spark, make_edge_case_rows())
    labels_df = create_labels_df(
        spark,
        [
            (1, 0),
            (3, 0),
            (4, 0),
            (5, None),
            (6, 0),
            (6, 1),
            (7, 1),
            (None, 1),
            (99, 1),
            (2, 7),
        ],
    )
    model = fit_toxicity(docs_df, labels_df, n_trees=2)

    rows = model.score(docs_df).collect()
    assert [row.doc_id for row in rows] == [
        doc_id for doc_id, _ in make_edge_case_rows()
    ]
    assert all(0 <= row.score <= 1 for row in rows)
    assert 0 <= model.score(create_invalid_utf8_df(spark)).first().score <= 1
    assert model.score(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(("labels", "score"), [([], 0), ([(1, 0)], 0), ([(1, 1)], 1)])
def test_score_falls_back_to_base_rate_when_a_class_is_missing(spark, labels, score):
    docs_df = create_documents_df(spark, [(1, "some text")])
    assert fit_toxicity(docs_df, create_labels_df(spark, labels)).score(
        docs_df
    ).collect() == [(1, score)]
