"""Toxicity scores from gradient-boosted trees over dense features, calibrated by isotonic regression."""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from habitlens.llm.corpus import select_id_and_valid_utf8
from habitlens.llm.joins import exclude_doc_ids
from habitlens.llm.scratch import Scratch
from habitlens.llm.shingles import shingle_sets
from habitlens.llm.slabs import iter_chunks
from habitlens.llm.toxicity_features import FEATURE_NAMES, dense_features
from habitlens.llm.toxicity_lexicon import N_FOLDS, learn_lexicons
from habitlens.operators.relational import sample_rows
from habitlens.runtime import broadcast_if_small, cached, checkpoint, create_small_df

# Weight of the raw GBT score in the final score, used to break ties between equal calibrated scores.
_TIE_BREAKER = 0.001

_EXAMPLES_PER_TASK = 2000


class ToxicityModel(NamedTuple):
    """A learned lexicon, GBT classifier and calibrator. Only ``base_rate`` is set if either class had no examples."""

    base_rate: float
    lexicon: dict[str, float] | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score`` (0 to 1) for every row, based only on its full text, with no shuffle.

        Null and empty texts are scored normally, with all features set to 0.
        """
        if self.trees is None:
            return select_id_and_valid_utf8(docs).select(
                "doc_id", F.lit(self.base_rate).alias("score")
            )
        features_df = _with_features(
            select_id_and_valid_utf8(docs, F.lit(0).alias("fold")), [self.lexicon]
        )
        calibrated_df = self.calibration.transform(
            _with_raw_score(features_df, self.trees)
        )
        score = (1 - _TIE_BREAKER) * F.col("calibrated") + _TIE_BREAKER * F.col(
            "raw_score"
        )
        return calibrated_df.select("doc_id", score.alias("score"))

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Drop all rows for any ``doc_id`` with a row scoring at least ``threshold``, preserving all columns."""
        return exclude_doc_ids(
            docs, checkpoint(self.score(docs).filter(F.col("score") >= threshold))
        )


def is_held_out() -> Column:
    """Flag a deterministic 20% of ids whose labels are held out from training for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 12_000,
    max_stems: int = 5000,
    n_trees: int = 20,
    max_depth: int = 3,
    seed: int = 0,
) -> ToxicityModel:
    """Fit on up to ``max_examples`` random documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    The sample is split 80/20 for training and calibration. Exact and near duplicates count once, so a heavily
    duplicated text cannot bias the lexicon. Other label values are ignored, and conflicting labels for an id or text
    resolve to toxic. The model does not depend on the partitioning or row order of either table.
    """
    with Scratch(docs.sparkSession) as scratch:
        valid_labels = scratch.save(_filter_valid_labels(docs, labels)).rows
        n_toxic = F.count_if(F.col("label") == 1)
        is_train = F.col("fold") > 0
        examples = scratch.save(
            _sample_training_examples(docs, valid_labels, max_examples, seed),
            n_toxic=n_toxic,
            n_grown_on=F.count_if(is_train),
        )
        base_rate = examples.measured["n_toxic"] / max(examples.n_rows, 1)
        if base_rate in (0, 1) or not examples.measured["n_grown_on"]:
            return ToxicityModel(base_rate)
        *fold_lexicons, lexicon = learn_lexicons(examples.rows, max_stems)

        # Use one sorted partition, since Spark ML samples split thresholds per partition. Each row is only a few numbers.
        features_df = (
            _with_features(examples.rows, fold_lexicons)
            .orderBy("family")
            .limit(max_examples)
        )
        with cached(features_df):
            gbt = GBTClassifier(
                maxIter=n_trees,
                maxDepth=max_depth,
                stepSize=0.2,
                maxBins=128,
                seed=seed,
            )
            gbt_model = (
                gbt.setFeatureSubsetStrategy("0.5")
                .setMinInstancesPerNode(3)
                .fit(features_df.filter(is_train))
            )
            calibration_df = _with_raw_score(
                features_df.filter(~is_train), gbt_model
            ).select("raw_score", "label")
            endpoints_df = create_small_df(
                scratch.spark,
                [(0.0, 0.0), (1.0, 1.0)],
                "raw_score double, label double",
            )
            isotonic = IsotonicRegression(
                featuresCol="raw_score", predictionCol="calibrated"
            )
            return ToxicityModel(
                base_rate,
                lexicon,
                gbt_model,
                isotonic.fit(calibration_df.union(endpoints_df)),
            )


def _filter_valid_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    label = F.col("toxic").cast("double")
    binary_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
    )
    return binary_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, seed: int
) -> DataFrame:
    """Sample and deduplicate examples, returning ``family``, ``text``, ``label`` and ``fold``.

    The deduplication key, ``family``, is the text's minimum shingle hash.
    """
    sampled_labels = sample_rows(labels, max_examples, ["doc_id"], seed)
    texts = select_id_and_valid_utf8(docs).join(
        broadcast_if_small(sampled_labels, max_examples), "doc_id"
    )

    keyed_df = texts.select("label", "text").mapInArrow(
        _with_family, "label double, text string, family long"
    )
    deduped_df = keyed_df.groupBy("family").agg(
        F.max(F.struct("label", "text")).alias("example")
    )
    fold = (
        F.pmod(F.xxhash64(F.lit(seed), "family"), F.lit(N_FOLDS))
        .cast("int")
        .alias("fold")
    )
    return deduped_df.select("family", "example.*", fold).coalesce(
        1 + max_examples // _EXAMPLES_PER_TASK
    )


def _with_family(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        min_hashes = np.array(
            [shingles[:1].sum() for shingles in shingle_sets(chunk["text"], 3)],
            np.uint64,
        )
        yield chunk.append_column("family", pa.array(min_hashes.view(np.int64)))


def _with_features(df: DataFrame, lexicons: list[dict[str, float]]) -> DataFrame:
    """Replace ``text`` with ``features``, computed using the lexicon for each row's ``fold``."""
    schema = f"{df.drop('text').schema.toDDL()}, features array<double>"
    features_df = df.mapInArrow(partial(_featurise, lexicons=lexicons), schema)
    return features_df.withColumn("features", array_to_vector("features"))


def _featurise(
    batches: Iterator[pa.RecordBatch], lexicons: list[dict[str, float]]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        folds = chunk["fold"].to_numpy()
        features = np.empty((chunk.num_rows, len(FEATURE_NAMES)))
        for fold in np.unique(folds):
            features[folds == fold] = dense_features(
                chunk["text"].filter(folds == fold), lexicons[fold]
            )
        offsets = np.arange(0, features.size + 1, len(FEATURE_NAMES), np.int32)
        yield chunk.drop_columns("text").append_column(
            "features", pa.ListArray.from_arrays(offsets, features.ravel())
        )


def _with_raw_score(
    features_df: DataFrame, gbt_model: GBTClassificationModel
) -> DataFrame:
    return gbt_model.transform(features_df).withColumn(
        "raw_score", vector_to_array("probability")[1]
    )
