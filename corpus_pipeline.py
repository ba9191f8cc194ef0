"""Convert raw documents to token IDs: ``python corpus_pipeline.py DATA_DIR OUTPUT_DIR``.

Each stage takes the Spark session, the previous stage's output, and the data directory. All but the last preserve the
``documents`` schema. Each output is written to Parquet and read back, so losing an executor requires recomputing at
most part of one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitlens.llm.bpe import BpeModel
from habitlens.llm.corpus import read_corpus
from habitlens.llm.encoding import decode_ids, encode_documents
from habitlens.llm.exact_duplicates import drop_exact_duplicates
from habitlens.llm.mixing import mix_documents
from habitlens.llm.near_duplicates import drop_near_duplicates
from habitlens.llm.toxicity import fit_toxicity, is_held_out
from habitlens.runtime import session_settings
from habitlens.session import build_session
from habitlens.sources.outputs import Outputs

# At Spark's 64 MB default, the JVM and Python copies of one Arrow batch use about 200 MB per core outside the heap.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "2m"


def _use_small_batches(spark: SparkSession) -> None:
    """Lower the Arrow batch size limit unless it is already configured.

    Stage results are evaluated lazily, after the stage returns, so only :func:`run_pipeline` can restore this setting.
    """
    spark.conf.set(_BATCH_SETTING, spark.conf.get(_BATCH_SETTING, _BATCH_BYTES))


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled data in ``sf_dir`` and drop rows of ``docs`` scoring 0.5 or more."""
    _use_small_batches(spark)
    labels = read_corpus(spark, sf_dir, "labels").filter(~is_held_out())
    return fit_toxicity(read_corpus(spark, sf_dir), labels).drop_toxic(docs)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text match, keeping the one with the largest ID in each group."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (five-word shingle similarity >= 0.8), keeping the smallest ID in each cluster."""
    _use_small_batches(spark)
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance the corpus by downsampling large sources and upsampling small ones, preserving its total size."""
    return mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token IDs, with a SHA-256 digest of the decoded text so consumers can verify them."""
    _use_small_batches(spark)
    model = BpeModel()
    return encode_documents(docs, model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        F.sha2(decode_ids(F.col("ids"), model), 256).alias("decoded_sha256"),
    )


PIPELINE_STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output to ``output_dir`` under its stage name."""
    docs = read_corpus(spark, sf_dir)
    outputs = Outputs(spark, output_dir)
    with session_settings(
        spark, {_BATCH_SETTING: spark.conf.get(_BATCH_SETTING, _BATCH_BYTES)}
    ):
        for name, stage in PIPELINE_STAGES:
            docs = outputs.write(name, stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and encode a corpus."
    )
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="the folder to write each stage's table to")
    arguments = parser.parse_args()
    run_pipeline(build_session(), arguments.data_dir, arguments.output_dir)
