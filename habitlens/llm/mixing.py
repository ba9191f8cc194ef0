"""Temperature-based mixing: smooth the token distribution across sources and sample documents to match."""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from habitlens.llm.joins import narrow_row_equivalents, lookup_join
from habitlens.llm.scratch import MaterializedTable, Scratch
from habitlens.runtime import broadcast_if_small, checkpoint

_BISECTION_STEPS = 50


@dataclass(frozen=True)
class MixtureConfig:
    """Targets and constraints for a data mixture.

    A source's weight is its token share raised to an exponent between 0 (uniform) and 1 (original distribution). The
    largest exponent whose normalized weight entropy reaches ``target_entropy`` is used. The default target is 80% of
    the way from the corpus's entropy to the maximum. The exponent is then increased if needed so that no source
    exceeds ``max_epochs`` epochs. ``budget`` is the mixture size as a multiple of the corpus's token count.
    """

    target_entropy: float | None = None
    max_epochs: float = 4.0
    budget: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 <= (self.target_entropy or 0) <= 1 and 0 < self.budget <= self.max_epochs
        ):
            raise ValueError(
                f"{self} needs 0 <= target_entropy <= 1 and 0 < budget <= max_epochs."
            )

    def exponent(self, sizes: np.ndarray, n_sources: np.ndarray) -> float:
        """Compute the exponent for a corpus in which ``n_sources[i]`` sources have ``sizes[i]`` tokens each."""
        if len(sizes) < 2:
            return 1.0

        def weights(alpha: float) -> np.ndarray:
            return sizes**alpha / (n_sources @ sizes**alpha)

        def entropy(alpha: float) -> float:
            return (
                -n_sources
                @ (weights(alpha) * np.log(weights(alpha)))
                / math.log(n_sources.sum())
            )

        def is_below_target_entropy(alpha: float) -> bool:
            return entropy(alpha) < (
                (4 + entropy(1)) / 5
                if self.target_entropy is None
                else self.target_entropy
            )

        def is_within_max_epochs(alpha: float) -> bool:
            return (
                self.budget * (n_sources @ sizes) * weights(alpha) / sizes
            ).max() <= self.max_epochs

        return max(
            _bisect_exponent(is_below_target_entropy)[0],
            _bisect_exponent(is_within_max_epochs)[1],
        )


def _bisect_exponent(predicate: Callable[[float], bool]) -> tuple[float, float]:
    """Return tight bounds on the smallest exponent that satisfies ``predicate``, or (1, 1) if none does."""
    low, high = (0.0 if predicate(1.0) else 1.0), 1.0
    for _ in range(_BISECTION_STEPS):
        mid = (low + high) / 2
        low, high = (low, mid) if predicate(mid) else (mid, high)
    return low, high


def mixing_schedule(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    token_count: Column | None = None,
) -> DataFrame:
    """Return one row per sample: ``doc_id``, ``source``, ``n_tokens``, ``epoch``, ``position``, ``weight``, ``exponent``.

    Each source is sampled in epochs until its token budget is reached, to within half a document. Each epoch
    reshuffles the source's blocks and the documents within them, so no document repeats until all have been sampled.
    ``position`` is the fraction (0 to 1) of the source's budget consumed. When sorted by it, any contiguous range of
    the mixture has the target weights. Sampling depends on the ids and the seed, not on row order or partitioning.

    ``token_count`` is the document size and defaults to the word count. Zero-token documents are sampled normally and
    use no budget, but a source with no tokens has no weight and is never sampled. A null source is treated as its own
    source. Rows with the same source and id, including nulls, are sampled together and their token counts are summed.
    """
    size = F.regexp_count("text", F.lit(r"\S+")) if token_count is None else token_count
    row_sizes = docs.select(
        *_keys(), F.greatest(size.cast("long"), F.lit(0)).alias("n_tokens")
    )
    with Scratch(docs.sparkSession) as scratch:
        units = scratch.save(
            row_sizes.groupBy("origin", "unit").agg(F.sum("n_tokens").alias("n_tokens"))
        ).rows

        # Use sqrt(n) blocks for a source with n documents, so each window partition below has about sqrt(n) rows.
        source_aggs = F.sum("n_tokens").alias("source_tokens"), F.ceil(
            F.sqrt(F.count("*"))
        ).alias("n_blocks")
        sources = scratch.save(
            units.groupBy("origin").agg(*source_aggs).filter(F.col("source_tokens") > 0)
        )
        exponent, budgets = _compute_token_budgets(sources.rows, config)
        units = lookup_join(
            units, budgets, sources.n_rows, ["origin"], spread_by="unit", how="inner"
        )
        units = units.withColumn(
            "block", F.pmod(F.xxhash64(F.lit(config.seed), "unit"), F.col("n_blocks"))
        )
        samples = _sample_within_budget(
            units, scratch.save(_schedule_block_epochs(units, config.seed)), config.seed
        )
        columns = (
            "unit.doc_id",
            "origin.source",
            "n_tokens",
            "epoch",
            "position",
            "weight",
        )
        return checkpoint(samples.select(*columns, F.lit(exponent).alias("exponent")))


def mix_documents(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    token_count: Column | None = None,
    n_shards: int | None = None,
) -> DataFrame:
    """Return each row of ``docs``, with all columns, as many times as :func:`mixing_schedule` samples it.

    If ``n_shards`` is set, rows are returned in schedule order across that many partitions, each with the target
    weights and an even share of the tokens. This requires shuffling the document text.
    """
    if n_shards is not None and n_shards < 1:
        raise ValueError("A mixture needs at least one shard.")
    schedule = mixing_schedule(docs, config, token_count)
    size_estimate = schedule.agg(
        F.sum(narrow_row_equivalents(F.col("source").cast("string")))
    ).first()
    samples = broadcast_if_small(
        schedule.select(*_keys(), "position"), size_estimate[0] or 0
    )
    sampled_docs = docs.select(*_keys(), F.struct("*").alias("row")).join(
        samples, ["origin", "unit"]
    )
    if n_shards:
        shard = F.least(
            F.floor(F.col("position") * n_shards), F.lit(n_shards - 1)
        ).cast("int")
        sampled_docs = sampled_docs.repartitionById(
            n_shards, shard
        ).sortWithinPartitions("position", "origin", "unit")
    return sampled_docs.select("row.*")


def _keys() -> list[Column]:
    """Wrap ``source`` and ``doc_id`` in structs to make null-safe join keys."""
    return [F.struct("source").alias("origin"), F.struct("doc_id").alias("unit")]


def _compute_token_budgets(
    sources: DataFrame, config: MixtureConfig
) -> tuple[float, DataFrame]:
    # Safe to collect: t tokens allow fewer than sqrt(2t) distinct source sizes, regardless of the number of sources.
    histogram = (
        sources.groupBy("source_tokens").count().toArrow().sort_by("source_tokens")
    )
    sizes, n_sources = (column.to_numpy().astype(float) for column in histogram.columns)
    exponent = config.exponent(sizes, n_sources)
    weight = F.try_divide(
        F.pow("source_tokens", exponent), F.lit(float(n_sources @ sizes**exponent))
    )
    budget = F.round(weight * config.budget * float(n_sources @ sizes)).cast("long")
    return exponent, sources.withColumns({"weight": weight, "budget": budget}).filter(
        F.col("budget") > 0
    )


def _schedule_block_epochs(units: DataFrame, seed: int) -> DataFrame:
    """Return each (block, epoch) pair that starts within the budget, with its starting token offset."""
    blocks = units.groupBy("origin", "source_tokens", "budget", "block").agg(
        F.sum("n_tokens").alias("block_tokens")
    )
    last_epoch = F.expr("(budget - 1) div source_tokens").cast("int")
    block_epochs = blocks.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), last_epoch))
    )
    sort_key = F.xxhash64(F.lit(seed), "origin", "epoch", "block")
    running_total = F.sum("block_tokens").over(
        Window.partitionBy("origin", "epoch").orderBy(sort_key, "block")
    )
    block_epochs = block_epochs.withColumn(
        "before",
        F.col("epoch") * F.col("source_tokens") + running_total - F.col("block_tokens"),
    )
    within_budget = block_epochs.filter(F.col("before") <= F.col("budget"))
    return within_budget.select("origin", "block", "epoch", "before")


def _sample_within_budget(
    units: DataFrame, block_epochs: MaterializedTable, seed: int
) -> DataFrame:
    """Return the documents in each scheduled block whose token midpoint falls within the budget."""
    candidates = units.join(
        broadcast_if_small(block_epochs.rows, block_epochs.n_rows), ["origin", "block"]
    )
    sort_key = F.xxhash64(F.lit(seed), "epoch", "unit")
    running_total = F.sum("n_tokens").over(
        Window.partitionBy("origin", "block", "epoch").orderBy(sort_key, "unit")
    )
    midpoint = F.col("before") + running_total - F.col("n_tokens") / 2
    return candidates.withColumn("position", midpoint / F.col("budget")).filter(
        F.col("position") <= 1
    )
