"""Learn a lexicon of toxic word stems from labelled examples in any language.

Each text contributes one vote to a stem per distinct word starting with that stem. Repeated words therefore add
nothing, while a stem with many suffixes can be significant even in a small number of texts.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitlens.llm.slabs import CHUNK_BYTES, iter_chunks
from habitlens.llm.toxicity_features import LOG_ODDS_TIERS, NormalisedWords

N_FOLDS = 5

_MIN_TOXIC_TEXTS = 3

# Texts with more distinct words than this are down-weighted so that long texts do not dominate the counts.
_VOTES_PER_TEXT = 400

# Votes are rounded up to multiples of 1 / _VOTE_SCALE so that floating-point sums are order-independent.
_VOTE_SCALE = 1024

# Minimum log-likelihood ratio for a stem, to limit false positives among the many rare stems.
_MIN_SIGNIFICANCE_SCORE = 9.0

_REDUNDANT_STEM_RATIO = 0.9


def learn_lexicons(examples: DataFrame, max_stems: int) -> list[dict[str, float]]:
    """Return one out-of-fold lexicon (stem to log odds) per fold, followed by a lexicon learned from all folds.

    ``examples`` must have ``text``, ``label`` and ``fold`` columns. Out-of-fold lexicons limit target leakage: a model
    trained on the same texts as its lexicon would rely too heavily on the lexicon features.
    """
    cells_df = examples.select(
        "text", (F.col("label") * N_FOLDS + F.col("fold")).cast("int").alias("cell")
    )
    is_toxic = (F.col("cell") >= N_FOLDS).cast("int")
    cell_sums = (
        F.sum(F.when(F.col("cell") == cell, F.col("votes")).otherwise(0))
        for cell in range(2 * N_FOLDS)
    )
    stems = cells_df.mapInArrow(
        _count_votes, "stem string, cell int, votes double, n_texts long"
    ).groupBy("stem")
    stems = stems.agg(
        F.array(*cell_sums).alias("per_cell"),
        F.sum(is_toxic * F.col("n_texts")).alias("n_toxic_texts"),
        (
            F.sum(is_toxic * F.col("votes"))
            / (F.sum("votes") + _MIN_SIGNIFICANCE_SCORE)
        ).alias("toxic_share"),
    )
    # The empty stem matches every word, so it holds the total votes per cell. Sort it first.
    is_empty = F.col("stem") == ""
    candidates = stems.filter(is_empty | (F.col("n_toxic_texts") >= _MIN_TOXIC_TEXTS))
    top_stems = (
        candidates.orderBy(~is_empty, F.desc("toxic_share"), "stem")
        .limit(max_stems + 1)
        .toArrow()
    )

    votes = np.array(top_stems["per_cell"].to_pylist(), float).reshape(-1, 2, N_FOLDS)
    fold_masks = [
        np.arange(N_FOLDS) != held_out_fold for held_out_fold in range(N_FOLDS + 1)
    ]
    return [
        _compute_stem_log_odds(top_stems["stem"].to_pylist(), votes @ fold_mask)
        for fold_mask in fold_masks
    ]


def _count_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial vote sums and distinct text counts per stem and (label, fold) cell."""
    for chunk in iter_chunks(batches, 2 * CHUNK_BYTES):
        words = NormalisedWords(chunk["text"])
        word_text_pairs = pa.table({"word": words.numbers, "text": words.text_of})
        word_text_pairs = word_text_pairs.group_by(
            ["word", "text"], use_threads=False
        ).aggregate([])
        text_ids = word_text_pairs["text"].to_numpy()
        weights = np.minimum(_VOTES_PER_TEXT / np.bincount(text_ids)[text_ids], 1)
        votes = np.ceil(weights * _VOTE_SCALE) / _VOTE_SCALE
        word_votes = pa.table(
            {"cell": chunk["cell"].take(text_ids), "text": text_ids, "votes": votes}
        )
        for stems in (pa.repeat("", len(words.distinct)), *words.stems()):
            encoded = stems.dictionary_encode()
            stem_votes = word_votes.append_column(
                "stem", encoded.indices.take(word_text_pairs["word"])
            ).drop_null()
            aggregations = [("votes", "sum"), ("text", "count_distinct")]
            counts = stem_votes.group_by(["stem", "cell"], use_threads=False).aggregate(
                aggregations
            )
            yield from counts.set_column(
                0, "stem", encoded.dictionary.take(counts["stem"])
            ).to_batches()


def _compute_stem_log_odds(stems: list[str], votes: np.ndarray) -> dict[str, float]:
    """Return the log odds of stems that are significantly overrepresented in toxic texts.

    ``votes`` holds the clean and toxic votes per stem. Its first row, the empty stem, is the baseline.
    """
    if not stems or not (totals := votes[0]).all():
        return {}
    expected = votes.sum(axis=1, keepdims=True) * totals / totals.sum()
    log_likelihood_ratio = (
        votes
        * np.log(np.divide(votes, expected, out=np.ones_like(votes), where=votes > 0))
    ).sum(axis=1)
    clean_rate, toxic_rate = (votes / totals + 1 / totals.sum()).T
    log_odds = np.log(toxic_rate / clean_rate)
    selected = {
        stems[i]: i
        for i in np.flatnonzero(
            (log_likelihood_ratio >= _MIN_SIGNIFICANCE_SCORE)
            & (log_odds >= LOG_ODDS_TIERS[0])
        )
    }

    # Drop stems whose votes mostly come from one longer stem ("dis" from "disgusting"); they only add false positives.
    toxic_votes = {stem: votes[i, 1] for stem, i in selected.items()}
    redundant = {
        stem[:-1]
        for stem, n in toxic_votes.items()
        if n >= _REDUNDANT_STEM_RATIO * toxic_votes.get(stem[:-1], 0)
    }
    return {
        stem: float(log_odds[i])
        for stem, i in selected.items()
        if stem not in redundant
    }
