"""Test that temperature sampling weights meet their targets and that samples follow the weights."""

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from habitlens.llm import jobs
from habitlens.llm.mixing import MixtureConfig, mix_documents, mixing_schedule
from habitlens.runtime import create_small_df
from tests.helpers import read
from tests.llm.helpers import (
    normalize_rows,
    make_edge_case_rows,
    with_conflicting_columns,
)

SIZES = np.array([10.0, 200.0, 9000.0])
N_SOURCES = np.array([2.0, 1.0, 1.0])


def compute_expected_weights(config):
    raw_weights = np.repeat(SIZES, N_SOURCES.astype(int)) ** config.exponent(
        SIZES, N_SOURCES
    )
    return raw_weights / raw_weights.sum()


def create_documents_with_source(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "doc_id long, text string, source string")
    )


def create_skewed_df(spark):
    source = (
        F.when(F.col("id") < 150, "small")
        .when(F.col("id") < 700, "medium")
        .otherwise("large")
    )
    return spark.range(4000).select(
        F.col("id").alias("doc_id"),
        source.alias("source"),
        (F.col("id") % 9).alias("n"),
    )


def test_exponent_meets_entropy_target():
    weights = compute_expected_weights(
        MixtureConfig(target_entropy=0.8, max_epochs=1000)
    )
    assert -weights @ np.log(weights) == pytest.approx(0.8 * np.log(4))


def test_default_target_reduces_kl_divergence_from_uniform_to_one_fifth():
    natural = compute_expected_weights(MixtureConfig(target_entropy=0))
    mixed = compute_expected_weights(MixtureConfig(max_epochs=1000))
    assert mixed @ np.log(4 * mixed) == pytest.approx(natural @ np.log(4 * natural) / 5)


def test_max_epochs_takes_precedence_over_entropy_target():
    weights = compute_expected_weights(
        MixtureConfig(target_entropy=1, max_epochs=3, budget=0.5)
    )
    assert weights[0] * 0.5 * 9220 / 10 == pytest.approx(3)


def test_weights_are_unchanged_when_entropy_target_is_already_met():
    assert MixtureConfig(target_entropy=0.01).exponent(SIZES, N_SOURCES) == 1
    with pytest.raises(ValueError, match="budget"):
        MixtureConfig(budget=5, max_epochs=4)


def test_schedule_spreads_each_source_token_budget_evenly(spark):
    samples = mixing_schedule(
        create_skewed_df(spark),
        MixtureConfig(target_entropy=0.8, max_epochs=9),
        F.col("n"),
    ).toPandas()

    sizes = dict(create_skewed_df(spark).groupBy("source").sum("n").collect())
    raw_weights = {
        source: size ** samples.exponent[0] for source, size in sizes.items()
    }
    for source, group in samples.groupby("source"):
        weight = raw_weights[source] / sum(raw_weights.values())
        assert group.weight.tolist() == pytest.approx([weight] * len(group))
        assert group.n_tokens.sum() == pytest.approx(
            weight * sum(sizes.values()), abs=5
        )
        assert group[group.position < 0.2].n_tokens.sum() == pytest.approx(
            0.2 * group.n_tokens.sum(), abs=6
        )
        sample_counts = Counter(group[group.n_tokens > 0].doc_id).values()
        assert max(sample_counts) - min(sample_counts) <= 1
    assert (
        samples[samples.source == "small"].epoch.max() >= 2
        and samples[samples.source == "large"].epoch.max() == 0
    )


def test_shards_follow_schedule_and_each_match_target_weights(spark):
    config = MixtureConfig(target_entropy=0.8, max_epochs=9)
    schedule = mixing_schedule(create_skewed_df(spark), config, F.col("n")).toPandas()

    mixed_df = mix_documents(
        with_conflicting_columns(create_skewed_df(spark)),
        config,
        F.col("n"),
        n_shards=5,
    )

    rows = mixed_df.select(
        "doc_id", "source", "n", F.spark_partition_id().alias("shard")
    ).toPandas()
    assert (
        rows.doc_id.tolist()
        == schedule.sort_values(["position", "source", "doc_id"]).doc_id.tolist()
    )
    budgets = schedule.groupby("source").n_tokens.sum()
    assert rows.groupby(["shard", "source"]).n.sum().tolist() == pytest.approx(
        [*budgets / 5] * 5, abs=10
    )


@pytest.mark.usefixtures("nothing_fits")
def test_sampling_depends_on_seed_but_not_partitioning(spark):
    def collect_schedule(docs_df, seed):
        return sorted(
            mixing_schedule(
                docs_df, MixtureConfig(budget=0.3, seed=seed), F.col("n")
            ).collect()
        )

    assert (
        collect_schedule(create_skewed_df(spark), 0)
        == collect_schedule(create_skewed_df(spark).repartition(3), 0)
        != collect_schedule(create_skewed_df(spark), 1)
    )


def test_edge_case_rows_appear_once_per_epoch_with_all_columns(spark):
    rows = [
        (doc_id, text, None if i % 2 else "web")
        for i, (doc_id, text) in enumerate(make_edge_case_rows())
    ]
    docs_df = create_documents_with_source(spark, [*rows, (50, "", "without words")])

    mixed_df = mix_documents(docs_df, MixtureConfig(target_entropy=0, budget=2))

    assert mixed_df.columns == docs_df.columns
    assert normalize_rows(
        mixed_df.select("doc_id", "text", "source").collect()
    ) == normalize_rows(rows * 2)


def test_sources_can_be_weighted_by_tokenizer_token_counts(spark, small_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    docs = read(small_dir, "documents").to_pandas()
    docs["n_tokens"] = [
        len(tokenizer.encode(text, add_special_tokens=False))
        for text in docs.text.fillna("")
    ]

    samples = jobs.source_mixture(spark, small_dir, tokenizer=path).toPandas()

    raw_weights = docs.groupby("source").n_tokens.sum() ** samples.exponent[0]
    assert (
        samples.n_tokens.tolist()
        == docs.set_index("doc_id").n_tokens[samples.doc_id].tolist()
    )
    assert samples.weight.tolist() == pytest.approx(
        (raw_weights / raw_weights.sum())[samples.source].tolist()
    )


def test_empty_input_returns_no_samples(spark):
    assert mix_documents(create_documents_with_source(spark, [])).collect() == []


def test_max_entropy_target_gives_uniform_source_weights(spark, small_dir):
    samples = jobs.source_mixture(spark, small_dir, target_entropy=1).toPandas()
    assert samples.weight.tolist() == pytest.approx(
        [1 / samples.source.nunique()] * len(samples), rel=1e-5
    )
