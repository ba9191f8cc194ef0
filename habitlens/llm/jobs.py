"""Reports over the full corpus in a data directory, with one row per document unless stated otherwise."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from habitlens.llm.bpe import BpeModel
from habitlens.llm.chat import format_reply_trees, format_turn_log
from habitlens.llm.chosen_path import ForestConfig
from habitlens.llm.corpus import select_id_and_text, read_corpus
from habitlens.llm.encoding import decode_ids, encode_documents
from habitlens.llm.exact_duplicates import Deduplicator
from habitlens.llm.fingerprints import OrderMinHash, fingerprint_documents
from habitlens.llm.license_templates import FAMILY_NAMES
from habitlens.llm.licenses import count_words, find_licenses
from habitlens.llm.mixing import MixtureConfig, mixing_schedule
from habitlens.llm.near_duplicates import near_duplicate_components
from habitlens.llm.scratch import Scratch
from habitlens.llm.secret_scan import RULES, TAGGED, find_secrets
from habitlens.llm.token_counts import count_tokens
from habitlens.llm.toxicity import fit_toxicity, is_held_out
from habitlens.runtime import checkpoint, repartition_scan
from habitlens.sources.tables import table_path


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan for credentials and report match counts per rule, a match digest, and all spans as ``kind:start:end``."""
    secrets_df = find_secrets(repartition_scan(read_corpus(spark, data_dir), "doc_id"))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return secrets_df.select(
        "doc_id",
        *(count_matches(rule.kind) for rule in RULES),
        F.sha2(
            format_spans(F.filter("spans", lambda span: span["kind"] != TAGGED)), 256
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def exact_duplicate_report(
    spark: SparkSession, data_dir: str, *, state_dir: str | None = None
) -> DataFrame:
    """Group identical texts and keep the one with the largest id.

    If ``state_dir`` is set, state is persisted there and later runs process only new files.
    """
    # A streaming source rejects a single file path, but accepts a glob that matches a file or a directory.
    source_glob = table_path(data_dir, "{documents}")
    with Scratch(spark) as scratch:
        groups = (
            Deduplicator(spark, state_dir or scratch.folder)
            .catch_up(source_glob)
            .groups()
        )
        return checkpoint(groups.withColumnRenamed("digest", "text_sha256"))


def toxicity_report(
    spark: SparkSession, data_dir: str, *, max_examples: int = 12_000
) -> DataFrame:
    """Score every text for toxicity. Labels for a fixed 20% of ids are held out for evaluation."""
    docs = read_corpus(spark, data_dir)
    labels = read_corpus(spark, data_dir, "labels")
    scores = fit_toxicity(docs, labels.filter(~is_held_out()), max_examples).score(
        repartition_scan(docs, "doc_id")
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def document_fingerprints(
    spark: SparkSession, data_dir: str, *, n_tuples: int = OrderMinHash.n_tuples
) -> DataFrame:
    """Compute an Order MinHash signature for every text. Signature similarity tracks edit distance."""
    return fingerprint_documents(
        read_corpus(spark, data_dir), OrderMinHash(n_tuples=n_tuples)
    )


def near_duplicate_report(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.85
) -> DataFrame:
    """Cluster near-duplicate texts by five-word shingle similarity and keep the one with the smallest id."""
    return near_duplicate_components(
        read_corpus(spark, data_dir), ForestConfig(threshold)
    )


def source_mixture(
    spark: SparkSession,
    data_dir: str,
    *,
    target_entropy: float | None = None,
    max_epochs: float = MixtureConfig.max_epochs,
    budget: float = MixtureConfig.budget,
    tokenizer: str | None = None,
) -> DataFrame:
    """Sample documents to spread tokens more evenly across sources, returning one row per sample.

    Tokens are counted with the ``tokenizer`` file if given, otherwise as whitespace-separated words.
    """
    docs = read_corpus(spark, data_dir)
    config = MixtureConfig(target_entropy, max_epochs, budget)
    if tokenizer is None:
        return mixing_schedule(docs, config)
    token_counts = count_tokens(
        repartition_scan(docs, "doc_id"), BpeModel(tokenizer), carried=["source"]
    )
    return mixing_schedule(token_counts, config, F.col("n_tokens"))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label documents with the licenses they mention or grant, and the best match score.

    The base columns cover only exact matches of the MIT, Apache and GPL license names.
    """
    docs = read_corpus(spark, data_dir)
    is_base = F.col("template").isin([template.name for template in FAMILY_NAMES])
    summaries = (
        find_licenses(docs)
        .groupBy("doc_id")
        .agg(
            F.count_if(is_base).alias("n_base"),
            F.min(F.when(is_base, F.col("first_word"))).alias("first_word"),
            F.max(F.when(is_base, F.col("first_word"))).alias("last_word"),
            F.array_join(
                F.sort_array(F.collect_set(F.when(is_base, F.col("label")))), ","
            ).alias("base_labels"),
            F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"),
            F.max("score").alias("score"),
        )
    )
    word_counts = select_id_and_text(docs).select(
        "doc_id", count_words(F.col("text")).alias("n_words")
    )
    return word_counts.join(summaries, "doc_id", "left").fillna(
        {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    )


def encoding_report(
    spark: SparkSession, data_dir: str, *, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode every text, reporting the token count and digests of the ids and the decoded text."""
    model = BpeModel(tokenizer)
    return encode_documents(
        repartition_scan(read_corpus(spark, data_dir), "doc_id"), model
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2(decode_ids(F.col("ids"), model), 256).alias("decoded_sha256"),
    )


def token_count_report(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str | None = None,
    limit: int = 2048,
) -> DataFrame:
    """Count the bytes and tokens of every text, and flag those that exceed a context window of ``limit`` tokens."""
    counts = count_tokens(
        repartition_scan(read_corpus(spark, data_dir), "doc_id"), BpeModel(tokenizer)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def chat_training_texts(
    spark: SparkSession,
    data_dir: str,
    *,
    n_branches: int = 1,
    turns_per_part: int = 10_000,
) -> DataFrame:
    """Format the best branches of every conversation, with a loss mask over the responses.

    Each branch produces one row, or several numbered parts if it is longer than ``turns_per_part``.
    ``conversations`` is read as reply trees if it has a ``parent_id``, otherwise as one row per numbered ``turn``.
    """
    conversations = read_corpus(spark, data_dir, "conversations")
    if "parent_id" in conversations.columns:
        return format_reply_trees(
            conversations, n_branches, turns_per_part=turns_per_part
        )
    return format_turn_log(conversations, turns_per_part=turns_per_part)
