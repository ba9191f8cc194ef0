"""Near-duplicate detection: cluster documents by the Jaccard similarity of their word shingles."""

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitlens.llm.chosen_path import (
    N_TOKENS,
    ForestConfig,
    candidate_groups,
    gathering_groups,
)
from habitlens.llm.components import EDGE_SCHEMA, connected_components, with_component
from habitlens.llm.corpus import select_id_and_text
from habitlens.llm.joins import lookup_join, exclude_doc_ids
from habitlens.llm.scratch import MaterializedTable, Scratch
from habitlens.llm.shingles import intersection_sizes, minhash_signatures, shingle_sets
from habitlens.llm.slabs import iter_chunks
from habitlens.runtime import broadcast_if_small, checkpoint, create_small_df


def near_duplicate_components(
    docs: DataFrame, config: ForestConfig = ForestConfig(), width: int = 5
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (minimum reachable id) and ``kept`` for each input row.

    Two documents share an edge if the Jaccard similarity of their ``width``-word shingle sets is at least
    ``config.threshold``. Identical sets are deduplicated first. Chosen Path trees then generate small candidate
    groups, and every edge is verified on the full sets. For a document with no similar documents, the scan emits
    only a 300-byte sketch.

    Rows with no words or a null id have no edges and are kept. Rows with the same id belong to the same component.
    Empty input produces empty output.
    """
    texts = select_id_and_text(docs)
    with Scratch(docs.sparkSession) as scratch:
        sketch_fn = partial(_compute_sketches, width=width, seed=config.seed)
        sketches = scratch.save(
            texts.mapInArrow(
                sketch_fn, "doc_id long, n_shingles long, digest binary, tokens binary"
            )
        )
        is_matchable = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
        has_duplicates = F.col("n_copies") > 1
        distinct_sets = scratch.save(
            sketches.rows.filter(is_matchable)
            .groupBy("digest", "n_shingles", "tokens")
            .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n_copies")),
            n_copied=F.count_if(has_duplicates),
        )

        components = MaterializedTable(
            create_small_df(scratch.spark, [], EDGE_SCHEMA), 0, {}
        )
        prune_fn = partial(
            _prune_unmatchable_docs,
            texts=texts,
            threshold=config.threshold,
            width=width,
            scratch=scratch,
        )
        for find_groups in (
            gathering_groups,
            partial(candidate_groups, thin_out=prune_fn),
        ):
            labeled_sets = with_component(
                distinct_sets.rows.drop("digest", "n_copies"), "doc_id", components
            )
            groups = scratch.save(
                find_groups(labeled_sets, config, scratch),
                n_members=F.sum(F.size("members")),
            )
            if groups.n_rows:
                edges = _confirmed_links(groups, texts, config.threshold, width)
                components = connected_components(
                    edges.unionByName(components.rows), scratch
                )

        canonical_ids = distinct_sets.rows.filter(has_duplicates).select(
            "digest", F.col("doc_id").alias("original")
        )
        df = lookup_join(
            sketches.rows,
            canonical_ids,
            distinct_sets.measured["n_copied"],
            ["digest"],
            spread_by="doc_id",
        )
        df = df.withColumn(
            "original", F.coalesce(F.when(is_matchable, F.col("original")), "doc_id")
        )
        return checkpoint(
            with_component(df, "original", components).select(
                "doc_id",
                "n_shingles",
                F.col("component").alias("component_id"),
                F.col("doc_id").eqNullSafe(F.col("component")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, config: ForestConfig = ForestConfig(), width: int = 5
) -> DataFrame:
    """Keep the rows of ``docs`` with the minimum id in each component, preserving all columns."""
    return exclude_doc_ids(
        docs, near_duplicate_components(docs, config, width).filter(~F.col("kept"))
    )


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], width: int, seed: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        sets = shingle_sets(chunk["text"], width)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": [len(shingles) for shingles in sets],
                "digest": [hashlib.sha256(shingles).digest() for shingles in sets],
                "tokens": [
                    signature.tobytes()
                    for signature in minhash_signatures(sets, N_TOKENS, seed)
                ],
            }
        )


def _confirmed_links(
    groups: MaterializedTable, texts: DataFrame, threshold: float, width: int
) -> DataFrame:
    """Compare full shingle sets within each group and return edges between the components of similar members."""
    members = groups.rows.select(
        F.xxhash64("members").alias("group"), F.inline("members")
    )
    sets = _load_shingle_sets(members, groups.measured["n_members"], texts, width)
    grouped = members.join(sets.hint("merge"), "doc_id").groupBy("group")
    grouped = grouped.agg(F.collect_set(F.struct("component", "set")).alias("members"))
    build_edges = partial(
        _build_similarity_edges,
        threshold=Fraction(threshold).limit_denominator(1_000_000),
    )
    return grouped.select("members").mapInArrow(build_edges, EDGE_SCHEMA)


def _prune_unmatchable_docs(
    members: DataFrame, texts: DataFrame, threshold: float, width: int, scratch: Scratch
) -> DataFrame:
    """Prune documents in oversized nodes that have too many unique shingles to reach the similarity threshold.

    A shingle is unique if no other document in any oversized node has it. Pages built from the same template can be
    too similar for tree splits to separate, yet still fall below the threshold. Counting shingles rules them out in
    linear time and avoids an all-pairs comparison.
    """
    doc_ids = scratch.save(members.select("doc_id").distinct())
    set_key = F.struct("doc_id", F.xxhash64("doc_id", "set").alias("mark")).alias(
        "holder"
    )
    # Append a unique sentinel to each set so that it is counted even if it has no unique shingles.
    shingles = _load_shingle_sets(doc_ids.rows, doc_ids.n_rows, texts, width).select(
        set_key, "set"
    )
    shingles = shingles.select(
        "holder.*",
        F.explode(F.array_append("set", F.col("holder.mark"))).alias("shingle"),
    )
    per_shingle = shingles.groupBy("shingle").agg(
        F.min("doc_id").alias("doc_id"), F.min("mark").alias("mark"), F.max("mark")
    )
    per_set = (
        per_shingle.filter(F.col("mark") == F.col("max(mark)"))
        .groupBy("doc_id", "mark")
        .count()
    )
    unique_counts = scratch.save(
        per_set.groupBy("doc_id").agg((F.min("count") - 1).alias("n_own"))
    )

    min_sizes = scratch.save(
        members.groupBy("node").agg(F.min("n_shingles").alias("smallest"))
    )
    members = lookup_join(
        members.join(unique_counts.rows, "doc_id"),
        min_sizes.rows,
        min_sizes.n_rows,
        ["node"],
        spread_by="doc_id",
    )
    min_union_size = F.greatest("n_shingles", F.col("smallest") + F.col("n_own"))
    return members.filter(
        F.col("n_shingles") - F.col("n_own") >= F.floor(threshold * min_union_size)
    )


def _load_shingle_sets(
    doc_ids: DataFrame, n_doc_ids: int, texts: DataFrame, width: int
) -> DataFrame:
    selected = texts.join(
        broadcast_if_small(doc_ids.select("doc_id"), n_doc_ids), "doc_id", "left_semi"
    )
    return selected.mapInArrow(
        partial(_shingle_batches, width=width), "doc_id long, set array<long>"
    )


def _shingle_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        sets = pa.array(
            [
                shingles.view(np.int64)
                for shingles in shingle_sets(chunk["text"], width)
            ],
            pa.list_(pa.int64()),
        )
        yield pa.record_batch({"doc_id": chunk["doc_id"], "set": sets})


def _build_similarity_edges(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Emit an edge from each member to the minimum component id reachable in its group, instead of all pairs."""
    for batch in batches:
        edges = set()
        for group in batch["members"]:
            components = group.values.field("component").to_numpy()
            intersection = intersection_sizes(
                [shingles.values.to_numpy() for shingles in group.values.field("set")]
            )
            union = (
                intersection.diagonal()[:, None]
                + intersection.diagonal()
                - intersection
            )
            is_similar = (
                intersection * threshold.denominator >= union * threshold.numerator
            )
            labels = components
            while not np.array_equal(
                labels,
                new_labels := np.where(is_similar, labels, labels[:, None]).min(axis=1),
            ):
                labels = new_labels
            edges.update(
                (high, low)
                for high, low in zip(components.tolist(), labels.tolist())
                if high != low
            )
        pairs = np.array(list(edges), np.int64).reshape(-1, 2)
        yield pa.record_batch({"high": pairs[:, 0], "low": pairs[:, 1]})
