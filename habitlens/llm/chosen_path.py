"""Chosen Path candidate generation for a set similarity join (Christiani, Pagh and Sivertsen, 2018).

Each tree node uses its hash to sample a few MinHash sketch positions and partitions its documents into children by
their tokens at those positions. Similar documents tend to share a node, and small nodes are compared exhaustively.
Documents are labelled with their known connected component, and only cross-component pairs are considered, so a
large cluster of near duplicates takes linear work once it has been connected.
"""

import itertools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from habitlens.llm.joins import lookup_join
from habitlens.llm.scratch import MaterializedTable, Scratch
from habitlens.llm.slabs import texts_to_buffers

N_TOKENS = 128

_MAX_TOKENS_PER_STEP = 8
_CLUSTERING_TREES = 3

# A document uses one leaf slot per this many shingles, which bounds the memory for a leaf's full shingle sets.
_SHINGLES_PER_SLOT = 2048

_MEMBER_COLUMNS = ("doc_id", "component", "n_shingles", "tokens")


@dataclass(frozen=True)
class ForestConfig:
    """Forest parameters for finding a pair of similarity ``threshold`` with probability ``recall``.

    A node is a leaf if at most ``leaf_size`` of its documents lie outside its largest component. Nodes that are
    still oversized after ``depth`` steps are also compared exhaustively, so neither setting drops pairs.
    """

    threshold: float = 0.8
    recall: float = 0.99999
    leaf_size: int = 192
    depth: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.recall < 1
            and self.leaf_size > 0
            and self.depth > 0
        ):
            raise ValueError(
                f"{self} needs 0 < threshold <= 1, 0 < recall < 1 and positive sizes."
            )

    @property
    def tokens_per_step(self) -> int:
        """Maximum tokens per split that give a pair at the threshold a collision probability of at least 0.5."""
        return max(
            [
                1,
                *(
                    n
                    for n in range(1, _MAX_TOKENS_PER_STEP + 1)
                    if self.threshold**n >= 0.5
                ),
            ]
        )

    @property
    def n_branches(self) -> int:
        """Number of branches per node needed for one expected collision of a pair at the threshold."""
        return math.ceil(self.threshold**-self.tokens_per_step)

    @property
    def n_trees(self) -> int:
        """Number of trees needed for the target recall, even if a pair must survive to the maximum depth."""
        collision_prob = survival_prob = self.threshold**self.tokens_per_step
        for _ in range(self.depth - 1):
            survival_prob = collision_prob * (
                1 - (1 - survival_prob) ** self.n_branches
            )
        return next(
            n
            for n in itertools.count(1)
            if (1 - survival_prob) ** n <= (1 - self.recall) / 2
        )

    @property
    def min_equal_tokens(self) -> int:
        """Minimum matching sketch tokens for a candidate pair, with the same false-negative budget as the trees."""
        p = self.threshold
        pmf = (
            math.comb(N_TOKENS, n) * p**n * (1 - p) ** (N_TOKENS - n)
            for n in range(N_TOKENS + 1)
        )
        return next(
            n
            for n, miss_prob in enumerate(itertools.accumulate(pmf))
            if miss_prob > (1 - self.recall) / 2
        )


def gathering_groups(
    sketches: DataFrame, forest: ForestConfig, scratch: Scratch
) -> DataFrame:
    """Run a cheap first pass to connect dense clusters, randomly splitting the top nodes of a few trees into leaves."""
    members = _build_root_level(sketches, _CLUSTERING_TREES, forest, scratch).rows
    n_blocks = F.ceil((F.col("n_inside") + F.col("n_outside")) / forest.leaf_size)
    return _screen_candidates(
        members.withColumn("tile", F.xxhash64("node", _random_block(n_blocks))), forest
    )


def candidate_groups(
    sketches: DataFrame,
    forest: ForestConfig,
    scratch: Scratch,
    thin_out: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return small groups of ``members`` (ID and component) that cover the similar pairs at the configured recall.

    ``sketches`` has ``doc_id``, ``component``, ``n_shingles`` and ``tokens``. ``thin_out`` receives the members of
    nodes still oversized at the maximum depth, and prunes those that cannot have a match in their node.
    """
    is_oversized = F.col("n_outside") > forest.leaf_size
    level = _build_root_level(sketches, forest.n_trees, forest, scratch)
    leaves = []
    for depth in range(1, forest.depth + 1):
        leaves.append(level.rows.filter(~is_oversized))
        if not level.measured["n_crowded"]:
            break
        oversized = level.rows.filter(is_oversized)
        if depth == forest.depth:
            leaves.append(
                _filter_unresolved_nodes(
                    thin_out(oversized).select("node", *_MEMBER_COLUMNS), scratch
                )
            )
        else:
            level = _save_level(
                _filter_unresolved_nodes(
                    _expand_to_children(oversized, forest.n_branches, forest), scratch
                ),
                forest,
                scratch,
            )
    return _screen_candidates(
        _build_tiles(reduce(DataFrame.unionByName, leaves), forest.leaf_size), forest
    )


def _build_root_level(
    sketches: DataFrame, n_trees: int, forest: ForestConfig, scratch: Scratch
) -> MaterializedTable:
    # Nearly all documents fall in singleton top-level nodes, so drop the sketches before shuffling the paths.
    paths = _expand_to_children(
        sketches.withColumn("node", F.lit(forest.seed)), n_trees, forest
    ).drop("tokens")
    members = _filter_unresolved_nodes(paths, scratch).join(
        sketches.drop("component"), ["doc_id", "n_shingles"]
    )
    return _save_level(members, forest, scratch)


def _save_level(
    members: DataFrame, forest: ForestConfig, scratch: Scratch
) -> MaterializedTable:
    return scratch.save(
        members, n_crowded=F.count_if(F.col("n_outside") > forest.leaf_size)
    )


def _expand_to_children(
    members: DataFrame, n_branches: int, forest: ForestConfig
) -> DataFrame:
    """Assign each member to one child node per branch.

    A node's branches sample sketch positions from a shared odd-stride permutation, so no position repeats until all
    have been used. A new permutation starts after that.
    """
    tokens = []
    for step in range(forest.tokens_per_step):
        sample_idx = F.col("branch") * forest.tokens_per_step + step
        permutation_seed = F.pmod(
            F.xxhash64("node", F.floor(sample_idx / N_TOKENS)), F.lit(N_TOKENS**2)
        )
        position = (
            permutation_seed
            + sample_idx * (2 * F.floor(permutation_seed / N_TOKENS) + 1)
        ) % N_TOKENS
        tokens.append(F.substring("tokens", (2 * position + 1).cast("int"), F.lit(2)))
    exploded = members.withColumn(
        "branch", F.explode(F.sequence(F.lit(0), F.lit(n_branches - 1)))
    )
    return exploded.select(
        F.xxhash64("node", "branch", *tokens).alias("node"), *_MEMBER_COLUMNS
    )


def _filter_unresolved_nodes(paths: DataFrame, scratch: Scratch) -> DataFrame:
    """Keep paths to multi-component nodes, adding each node's size inside and outside its largest component."""
    node_stats = (
        paths.groupBy("node", "component")
        .agg(F.sum(F.ceil(F.col("n_shingles") / _SHINGLES_PER_SLOT)).alias("count"))
        .groupBy("node")
        .agg(
            F.max_by("component", "count").alias("largest"),
            F.max("count").alias("n_inside"),
            (F.sum("count") - F.max("count")).alias("n_outside"),
        )
    )
    unresolved_nodes = scratch.save(node_stats.filter(F.col("n_outside") > 0))
    return lookup_join(
        paths,
        unresolved_nodes.rows,
        unresolved_nodes.n_rows,
        ["node"],
        spread_by="doc_id",
        how="inner",
    )


def _random_block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node", "doc_id"), n_blocks)


def _build_tiles(members: DataFrame, leaf_size: int) -> DataFrame:
    """Split nodes into blocks and pair the blocks into tiles, skipping pairs within the largest component."""
    n_outer, n_inner = (
        F.ceil(F.col(name) / leaf_size) for name in ("n_outside", "n_inside")
    )
    in_largest_component = F.col("component") == F.col("largest")
    block = F.when(in_largest_component, n_outer + _random_block(n_inner)).otherwise(
        _random_block(n_outer)
    )
    n_partners = F.when(in_largest_component, n_outer).otherwise(n_outer + n_inner)
    paired = members.select(
        "node", *_MEMBER_COLUMNS, block.alias("block"), n_partners.alias("n_partners")
    )
    paired = paired.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("n_partners") - 1))
    )
    tile_id = F.xxhash64(
        "node", F.least("block", "partner"), F.greatest("block", "partner")
    )
    return paired.filter(F.col("block") != F.col("partner")).withColumn("tile", tile_id)


def _screen_candidates(members: DataFrame, forest: ForestConfig) -> DataFrame:
    tiles = members.groupBy("tile").agg(
        F.sort_array(F.collect_list(F.struct(*_MEMBER_COLUMNS))).alias("members")
    )
    filter_fn = partial(
        _filter_by_sketch_similarity,
        threshold=forest.threshold,
        min_equal_tokens=forest.min_equal_tokens,
    )
    return (
        tiles.select("members")
        .mapInArrow(filter_fn, "members array<struct<doc_id long, component long>>")
        .distinct()
    )


def _filter_by_sketch_similarity(
    batches: Iterator[pa.RecordBatch], threshold: float, min_equal_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Compare sketches within each tile and keep members with a candidate match in another component."""
    for batch in batches:
        members = batch["members"].flatten()
        doc_ids, components, sizes = (
            members.field(name).to_numpy() for name in _MEMBER_COLUMNS[:3]
        )
        tokens = np.frombuffer(
            texts_to_buffers(members.field("tokens"))[0], "<u2"
        ).reshape(-1, N_TOKENS)
        offsets = batch["members"].offsets.to_numpy()
        keep_mask = np.zeros(len(doc_ids), bool)
        output_offsets = [0]
        for start, end in itertools.pairwise(offsets - offsets[0]):
            tile = slice(start, end)
            # Every cross-component pair has a member outside the middle row's component, so probe only those.
            probe_idx = start + np.flatnonzero(
                components[tile] != components[(start + end) // 2]
            )
            is_candidate = (tokens[probe_idx, None] == tokens[tile]).sum(
                axis=2, dtype=np.uint8
            ) >= min_equal_tokens
            is_candidate &= components[probe_idx, None] != components[tile]
            probe_sizes = sizes[probe_idx, None]
            tile_sizes = sizes[tile]
            is_candidate &= np.minimum(
                probe_sizes, tile_sizes
            ) + 1 > threshold * np.maximum(probe_sizes, tile_sizes)
            keep_mask[tile] = is_candidate.any(axis=0)
            keep_mask[probe_idx] |= is_candidate.any(axis=1)
            if n_candidates := np.count_nonzero(keep_mask[tile]):
                output_offsets.append(output_offsets[-1] + n_candidates)
        candidates = pa.StructArray.from_arrays(
            [doc_ids[keep_mask], components[keep_mask]], _MEMBER_COLUMNS[:2]
        )
        yield pa.record_batch(
            {
                "members": pa.ListArray.from_arrays(
                    pa.array(output_offsets, pa.int32()), candidates
                )
            }
        )
