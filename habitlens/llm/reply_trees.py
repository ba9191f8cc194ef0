"""Select the top-scoring root-to-leaf branches of reply trees using only self-joins."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitlens.llm.joins import lookup_join
from habitlens.llm.scratch import MaterializedTable, Scratch
from habitlens.operators.relational import with_running_totals, top_k_per_group
from habitlens.runtime import broadcast_if_small, checkpoint, task_count

MESSAGE_KEY = ("conv_id", "message_id")


def select_top_branches(messages: DataFrame, n_branches: int | None = 1) -> DataFrame:
    """Return one row per message in each top branch: ``conv_id``, ``branch``, ``score``, ``message_id`` and ``turn``.

    ``messages`` must have ``conv_id``, ``message_id``, ``parent_id`` and ``score``. A branch's score is the mean of
    its message scores, with null and NaN treated as 0. Branches are ranked from 1 by descending score, then by leaf
    id. The top ``n_branches`` per conversation are selected, or all of them if None. Turns are zero-based.

    Each self-join doubles the distance traversed (pointer jumping), so depth d takes about log2(d) joins on narrow
    rows, and only the selected branches are expanded. A message with a null or missing parent is a root. Messages
    with a null key column, and those in or descended from a cycle, are excluded. Rows with the same key are
    deduplicated by keeping the minimum (``parent_id``, ``score``).
    """
    message_score = F.coalesce(
        F.nanvl(F.col("score").cast("double"), F.lit(0.0)), F.lit(0.0)
    )
    min_record = F.min(F.struct("parent_id", message_score.alias("score"))).alias(
        "least"
    )
    deduplicated = (
        messages.dropna(subset=MESSAGE_KEY).groupBy(*MESSAGE_KEY).agg(min_record)
    )
    with Scratch(messages.sparkSession) as scratch:
        initial_paths = deduplicated.select(
            *MESSAGE_KEY, "least.parent_id", F.lit(1), "least.score"
        )
        ancestor_tables = _build_ancestor_tables(
            initial_paths.toDF(*MESSAGE_KEY, "above", "depth", "total"), scratch
        )
        top_leaves = _select_top_leaves(ancestor_tables, n_branches)
        return checkpoint(
            _expand_branches(scratch.save(top_leaves), ancestor_tables[:-1], scratch)
        )


def _build_ancestor_tables(
    initial_paths: DataFrame, scratch: Scratch
) -> list[MaterializedTable]:
    """Build ancestor lookup tables by pointer jumping.

    Table k holds the length and total score of the path of up to 2^k messages ending at each message, plus the next
    ancestor (``above``). Paths that reach their root are not extended again, so a few deep trees add no iterations
    for the shallow ones.
    """
    active_count = F.count("above")
    tables = [scratch.save(initial_paths, n_open=active_count)]
    while n_active := tables[-1].measured["n_open"]:
        active = tables[-1].rows.filter(F.col("above").isNotNull())
        join_keys = ["conv_id", "above"]
        ancestors = active.union(_completed_paths(tables)).toDF(
            *join_keys, "next_above", "more_depth", "more_total"
        )
        ancestors = ancestors.join(
            broadcast_if_small(active.select(join_keys).distinct(), n_active),
            join_keys,
            "left_semi",
        )
        extended = lookup_join(
            active, ancestors, n_active, join_keys, spread_by="message_id"
        ).select(
            *MESSAGE_KEY,
            F.col("next_above").alias("above"),
            (F.col("depth") + F.coalesce("more_depth", F.lit(0))).alias("depth"),
            (F.col("total") + F.coalesce("more_total", F.lit(0.0))).alias("total"),
        )
        tables.append(
            scratch.save(
                extended.coalesce(task_count(scratch.spark, n_active)),
                n_open=active_count,
            )
        )
        only_cycles_remain = tables[-1].measured["n_open"] == n_active
        if only_cycles_remain:
            break
    return tables


def _completed_paths(ancestor_tables: list[MaterializedTable]) -> DataFrame:
    """Return the messages whose path has reached the root, with the full path length and total score."""
    return reduce(DataFrame.union, (table.rows for table in ancestor_tables)).filter(
        F.col("above").isNull()
    )


def _select_top_leaves(
    ancestor_tables: list[MaterializedTable], n_branches: int | None
) -> DataFrame:
    """Rank the leaves of each tree without sending all leaves of a large tree to a single task."""
    parents = (
        ancestor_tables[0]
        .rows.select("conv_id", F.col("above").alias("message_id"))
        .distinct()
    )
    leaves = _completed_paths(ancestor_tables).join(
        parents, list(MESSAGE_KEY), "left_anti"
    )
    leaves = leaves.withColumns(
        {"score": F.col("total") / F.col("depth"), "turn": F.col("depth") - 1}
    )
    order = [F.desc("score"), "message_id"]
    if n_branches is None:
        ranked = with_running_totals(leaves, ["conv_id"], order, rank=F.lit(1))
    else:
        ranked = top_k_per_group(leaves, ["conv_id"], order, n_branches)
    return ranked.select(
        "conv_id",
        F.col("rank").cast("long").alias("branch"),
        "score",
        "message_id",
        "turn",
    )


def _expand_branches(
    members: MaterializedTable,
    ancestor_tables: list[MaterializedTable],
    scratch: Scratch,
) -> DataFrame:
    """Expand leaves into full branches. Iteration k adds the 2^k-th ancestor of every message collected so far."""
    for level, table in enumerate(ancestor_tables):
        pointers = table.rows.filter(F.col("above").isNotNull()).select(
            *MESSAGE_KEY, "above"
        )
        descendants = members.rows.filter(F.col("turn") >= 2**level)
        ancestors = lookup_join(
            descendants,
            pointers,
            table.measured["n_open"],
            MESSAGE_KEY,
            spread_by="branch",
            how="inner",
        )
        ancestors = ancestors.withColumns(
            {"message_id": F.col("above"), "turn": F.col("turn") - 2**level}
        ).drop("above")
        members = scratch.save(
            members.rows.unionByName(ancestors).coalesce(
                task_count(scratch.spark, 2 * members.n_rows)
            )
        )
    return members.rows
