"""Connected components of an edge table, computed by iterative hooking and pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitlens.llm.joins import lookup_join
from habitlens.llm.scratch import MaterializedTable, Scratch
from habitlens.runtime import task_count

EDGE_SCHEMA = "high long, low long"


def connected_components(edges: DataFrame, scratch: Scratch) -> MaterializedTable:
    """Rewire ``high`` to ``low`` edges until every node points only to the minimum id in its component.

    The minimum id has no row of its own. Each iteration treats a node's smallest neighbour as its parent, redirects
    the parent edge to the grandparent, and redirects every other edge to the parents of its endpoints. Path lengths
    halve, and the edge count never grows.
    """
    current = scratch.save(edges)
    while current.n_rows:
        n_tasks = task_count(scratch.spark, current.n_rows)
        current = scratch.save(
            _rewire_edges(current).coalesce(n_tasks), n_moved=F.count_if("moved")
        )
        if not current.measured["n_moved"]:
            break
    return current._replace(rows=current.rows.select("high", "low"))


def _rewire_edges(edges: MaterializedTable) -> DataFrame:
    parents = (
        edges.rows.groupBy("high")
        .agg(F.min("low"))
        .coalesce(task_count(edges.rows.sparkSession, edges.n_rows))
    )
    joined = lookup_join(
        edges.rows,
        parents.toDF("high", "high_parent"),
        edges.n_rows,
        ["high"],
        spread_by="low",
    )
    joined = lookup_join(
        joined,
        parents.toDF("low", "low_parent"),
        edges.n_rows,
        ["low"],
        spread_by="high",
    )

    is_parent_edge = F.col("low") == F.col("high_parent")
    src = F.when(is_parent_edge, F.col("high")).otherwise(F.col("high_parent"))
    dst = F.coalesce("low_parent", "low")
    rewired = joined.filter(src != dst).select(
        F.greatest(src, dst).alias("high"),
        F.least(src, dst).alias("low"),
        (~is_parent_edge | F.col("low_parent").isNotNull()).alias("moved"),
    )
    return rewired.groupBy("high", "low").agg(F.max("moved").alias("moved"))


def with_component(
    df: DataFrame, id_column: str, components: MaterializedTable
) -> DataFrame:
    """Add a ``component`` column with the minimum id reachable from ``id_column``. ``df`` must have a ``doc_id``."""
    lookup_df = components.rows.toDF(id_column, "component")
    joined = lookup_join(
        df, lookup_df, components.n_rows, [id_column], spread_by="doc_id"
    )
    return joined.withColumn("component", F.coalesce("component", id_column))
