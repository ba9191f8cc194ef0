"""Exact vector search: rank a table of item vectors for each row in a table of query vectors.

Both tables have two columns, an id and a vector. Pairs are scored by matrix multiplication within tasks, so the
cross join is never materialised as rows. Ties are broken by ascending id.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from habitlens.functions.vectors import dot
from habitlens.limits import MATRIX_ROWS
from habitlens.operators import block_search
from habitlens.operators.arrays import features_sorted_by_id, coalesce_batches
from habitlens.operators.block_search import (
    COUNTS_AHEAD_SCHEMA,
    MATCHES_SCHEMA,
    RANKED_ITEMS_SCHEMA,
    RANKS_SCHEMA,
    BlockSearch,
)
from habitlens.operators.relational import top_k_per_group
from habitlens.runtime import collect_if_small

# Round cosines to this precision before comparing, so that parallel vectors of different magnitudes tie.
COSINE_DECIMALS = 9

# A full ranking contains every item in the block, so only a few fit in one tile.
_RANKINGS_PER_TILE = 100


def build_vector_search(items: DataFrame) -> "VectorSearch":
    """Build a broadcast search if ``items`` fit in a single matrix, or a tiled search otherwise."""
    items = items.toDF("item_id", "features")
    collected_items = collect_if_small(items)
    return (
        _TiledSearch(items)
        if collected_items is None
        else _BroadcastSearch(items, collected_items)
    )


class VectorSearch(ABC):
    """Base class for search and ranking operations over a table of item vectors."""

    def best_items(
        self, queries: DataFrame, k: int, exclude: DataFrame | None = None
    ) -> DataFrame:
        """Return the top ``k`` items by dot product for each query, as ``query_id, rank, item_id, score``.

        ``exclude`` contains (query id, item id) pairs to omit from the results.
        """
        exclusions = (
            None
            if exclude is None
            else self._item_lists(exclude.toDF("query_id", "item_id"))
        )
        matches = self._scan(
            _as_queries(queries),
            partial(block_search.find_best_items, k=k),
            MATCHES_SCHEMA,
            exclusions,
        )
        return self._merge_best(matches, F.col("score"), k)

    def nearest_others(self, queries: DataFrame, k: int) -> DataFrame:
        """Like :meth:`best_items`, but rank by cosine and exclude self-matches. All vectors must be nonzero."""
        search = partial(
            block_search.find_nearest_others, k=k, decimals=COSINE_DECIMALS
        )
        return self._merge_best(
            self._scan(_as_queries(queries), search, MATCHES_SCHEMA),
            F.round("score", COSINE_DECIMALS),
            k,
        )

    def best_queries(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the top ``k`` queries by dot product for each item (the reverse of :meth:`best_items`)."""
        matches = self._scan(
            _as_queries(queries),
            partial(block_search.find_best_queries, k=k),
            MATCHES_SCHEMA,
        )
        return top_k_per_group(matches, ["item_id"], [F.desc("score"), "query_id"], k)

    def whole_order(self, queries: DataFrame) -> DataFrame:
        """Rank all items for each query by descending score, as ``query_id, item_ids, best_score, worst_score``."""
        return self._orders(_as_queries(queries)).select(
            "query_id",
            "item_ids",
            F.try_element_at("scores", F.lit(1)).alias("best_score"),
            F.try_element_at("scores", F.lit(-1)).alias("worst_score"),
        )

    def ranks_of(self, queries: DataFrame, pairs: DataFrame) -> DataFrame:
        """Return the ranks of each query's paired items in its full ranking, as ``query_id, n_pairs, ranks``.

        ``pairs`` must be distinct. ``ranks`` is sorted ascending; items without a vector count only in ``n_pairs``.
        """
        return self._ranks(
            _as_queries(queries), pairs.toDF("query_id", "item_id")
        ).select(
            "query_id",
            F.coalesce("n_pairs", F.lit(0)).alias("n_pairs"),
            F.sort_array(F.coalesce("ranks", F.array().cast("array<bigint>"))).alias(
                "ranks"
            ),
        )

    @abstractmethod
    def _scan(
        self,
        queries: DataFrame,
        search: BlockSearch,
        schema: str,
        item_lists: DataFrame | None = None,
    ) -> DataFrame:
        """Run ``search`` for every query and item block. ``item_lists`` supplies extra columns per query and block."""

    @abstractmethod
    def _item_lists(self, pairs: DataFrame) -> DataFrame:
        """Collect distinct paired ``item_ids`` per query and block, so that list size is bounded by block size."""

    @abstractmethod
    def _merge_best(self, matches: DataFrame, score: Column, k: int) -> DataFrame:
        """Merge per-block matches into each query's global top ``k``."""

    @abstractmethod
    def _orders(self, queries: DataFrame) -> DataFrame:
        """Return full rankings as ``RANKED_ITEMS_SCHEMA``, including at least the first and last scores."""

    @abstractmethod
    def _ranks(self, queries: DataFrame, pairs: DataFrame) -> DataFrame:
        """Return unsorted global ranks as ``RANKS_SCHEMA``, with nulls for queries that have no pairs."""


class _BroadcastSearch(VectorSearch):
    """Broadcast all items as a single block, so that queries are scored within their existing partitions."""

    def __init__(self, items: DataFrame, collected_items: pa.Table):
        self._ids = F.broadcast(items.select("item_id"))
        self._block = items.sparkSession.sparkContext.broadcast(
            features_sorted_by_id(collected_items, "item_id")
        )

    def _scan(self, queries, search, schema, item_lists=None):
        block = self._block
        batch_size = MATRIX_ROWS.of(queries.sparkSession)

        def search_partition(batches):
            for query_batch in coalesce_batches(batches, batch_size):
                for result in search(query_batch, *block.value):
                    yield from pa.table(result).to_batches()

        return (
            queries
            if item_lists is None
            else queries.join(item_lists, "query_id", "left")
        ).mapInArrow(search_partition, schema)

    def _item_lists(self, pairs):
        matched_pairs = pairs.join(self._ids, "item_id", "left_semi")
        return matched_pairs.groupBy("query_id").agg(
            F.collect_set("item_id").alias("item_ids")
        )

    def _merge_best(self, matches, score, k):
        return matches

    def _orders(self, queries):
        return self._scan(
            queries,
            partial(block_search.order_items, all_scores=False),
            RANKED_ITEMS_SCHEMA,
        )

    def _ranks(self, queries, pairs):
        targets = (
            pairs.join(
                self._ids.withColumn("known_id", F.col("item_id")), "item_id", "left"
            )
            .groupBy("query_id")
            .agg(
                F.count("*").alias("n_pairs"),
                F.collect_list("known_id").alias("item_ids"),
            )
        )
        return self._scan(
            queries, block_search.rank_listed_items, RANKS_SCHEMA, targets
        )


class _TiledSearch(VectorSearch):
    """Search each (item block, query bucket) pair as a separate tile, then merge the results."""

    def __init__(self, items: DataFrame):
        self._block_size = MATRIX_ROWS.of(items.sparkSession)
        self._n_blocks = math.ceil(items.count() / self._block_size)
        self._items = items.withColumn("block", hash_bucket("item_id", self._n_blocks))

    def _scan(
        self, queries, search, schema, item_lists=None, queries_per_tile=math.inf
    ):
        n_buckets = max(
            math.ceil(queries.count() / min(self._block_size, queries_per_tile)), 1
        )
        queries = queries.withColumn("block", explode_buckets(self._n_blocks))
        queries = (
            queries
            if item_lists is None
            else queries.join(item_lists, ["query_id", "block"], "left")
        )
        return search_tiles(
            queries.withColumn("bucket", hash_bucket("query_id", n_buckets)),
            self._items.withColumn("bucket", explode_buckets(n_buckets)),
            ["block", "bucket"],
            search,
            schema,
        )

    def _item_lists(self, pairs):
        matched_pairs = pairs.join(self._items.select("item_id", "block"), "item_id")
        return matched_pairs.groupBy("query_id", "block").agg(
            F.collect_set("item_id").alias("item_ids")
        )

    def _merge_best(self, matches, score, k):
        return top_k_per_group(matches, ["query_id"], [score.desc(), "item_id"], k)

    def _orders(self, queries):
        search = partial(block_search.order_items, all_scores=True)
        entries = F.zip_with(
            "scores",
            "item_ids",
            lambda s, i: F.struct((-s).alias("negated"), i.alias("id")),
        )
        return (
            self._scan(
                queries,
                search,
                RANKED_ITEMS_SCHEMA,
                queries_per_tile=_RANKINGS_PER_TILE,
            )
            .groupBy("query_id")
            .agg(F.sort_array(F.flatten(F.collect_list(entries))).alias("entries"))
            .withColumns(
                {
                    "item_ids": F.col("entries.id"),
                    "scores": F.transform("entries.negated", lambda s: -s),
                }
            )
        )

    def _ranks(self, queries, pairs):
        """Score the pairs using joins, count the higher-ranked items in each block, and sum the counts."""
        row_number = F.row_number().over(
            Window.partitionBy("query_id").orderBy("item_id")
        )
        targets = (
            pairs.join(queries, "query_id")
            .join(self._items.withColumnRenamed("features", "item"), "item_id")
            .select(
                "query_id",
                "item_id",
                dot("features", "item", unrolled=True).alias("score"),
            )
            .withColumn("portion", F.floor(row_number / self._block_size))
            .groupBy("query_id", "portion")
            .agg(F.collect_list(F.struct("item_id", "score")).alias("pairs"))
            .select(
                "query_id",
                F.col("pairs.item_id").alias("item_ids"),
                F.col("pairs.score").alias("scores"),
            )
        )
        ranks = (
            self._scan(
                queries.join(targets, "query_id"),
                block_search.count_items_ahead,
                COUNTS_AHEAD_SCHEMA,
            )
            .groupBy("query_id", "item_id")
            .agg((F.sum("ahead") + 1).alias("rank"))
            .groupBy("query_id")
            .agg(F.collect_list("rank").alias("ranks"))
        )
        pair_counts = pairs.groupBy("query_id").agg(F.count("*").alias("n_pairs"))
        return queries.join(pair_counts, "query_id", "left").join(
            ranks, "query_id", "left"
        )


def hash_bucket(id_column: str, n_buckets: Column | int) -> Column:
    """Hash an id uniformly into one of ``n_buckets`` buckets."""
    return F.pmod(F.xxhash64(id_column), F.lit(n_buckets)).cast("int")


def explode_buckets(n_buckets: Column | int) -> Column:
    """Replicate each row once per bucket that :func:`hash_bucket` can return."""
    return F.explode(F.sequence(F.lit(0), F.lit(n_buckets).cast("int") - 1))


def search_tiles(
    queries: DataFrame,
    items: DataFrame,
    tile_keys: Sequence[str],
    search: BlockSearch,
    schema: str,
) -> DataFrame:
    """Cogroup queries and items by ``tile_keys`` and run ``search`` on each tile. Callers must bound tile sizes."""
    empty_result = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

    def search_tile(tile_queries, tile_items):
        if not tile_queries.num_rows or not tile_items.num_rows:
            return empty_result
        results = search(tile_queries, *features_sorted_by_id(tile_items, "item_id"))
        return pa.concat_tables(
            pa.table(result, schema=empty_result.schema) for result in results
        )

    # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
    items = items.select(*(F.col(name).alias(name) for name in items.columns))
    return (
        queries.groupBy(*tile_keys)
        .cogroup(items.groupBy(*tile_keys))
        .applyInArrow(search_tile, schema)
    )


def _as_queries(vectors: DataFrame) -> DataFrame:
    return vectors.toDF("query_id", "features")
