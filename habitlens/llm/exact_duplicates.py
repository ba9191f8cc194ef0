"""Exact deduplication as a stateful stream over Parquet files.

The RocksDB state store holds one entry per digest, with no expiry: the id and locator (file and row index) of its
first occurrence. Text is never stored in state. A later row with the same digest is a candidate duplicate, so both
texts are fetched by locator and compared byte for byte. Results are appended to a ledger table, from which the
duplicate groups can be read at any time.
"""

import re
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from habitlens.llm.corpus import select_id_and_text, coalesce_to_empty
from habitlens.llm.joins import (
    narrow_row_equivalents,
    lookup_join,
    salted_join,
    exclude_doc_ids,
)
from habitlens.llm.scratch import MaterializedTable, Scratch
from habitlens.runtime import broadcast_if_small, checkpoint, session_settings
from habitlens.sources.commits import AppendTable

_DOCUMENT_SCHEMA = "doc_id long, text string"

# ``variant`` holds the text on a hash collision, and is null if the text matches the digest's first occurrence.
_LEDGER_SCHEMA = (
    "doc_id long, digest string, locator struct<file string, row long>, variant string"
)

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise RocksDB preallocates 4 MB of disk per partition, regardless of its size.
    f"{_STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
    # Batches are few and large, so executors need not keep the stores open between and after them.
    f"{_STATE_STORE_PREFIX}.unloadOnCommit": "true",
}


def sha256(text: Column) -> Column:
    """Return the SHA-256 hash as lowercase hex. This is the default digest."""
    return F.sha2(text, 256)


class Deduplicator:
    """Incremental deduplicator for one corpus, with its state and ledger in ``work_dir`` on shared storage.

    Source files must not be moved or deleted, since locators reference them. Any ``digest`` gives the same groups; a
    weak one only causes more comparisons.
    """

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str,
        digest: Callable[[Column], Column] = sha256,
    ):
        self._spark = spark
        self._state_dir = f"{work_dir}/state"
        self._ledger = AppendTable(spark, f"{work_dir}/ledger", _LEDGER_SCHEMA)
        self._digest = digest

    def catch_up(
        self, source_path: str, bytes_per_batch: int = 1 << 40
    ) -> "Deduplicator":
        """Process new files under a directory or glob pattern. An interrupted run resumes from its checkpoint."""
        reader = self._spark.readStream.schema(_DOCUMENT_SCHEMA)
        reader = reader.options(maxBytesPerTrigger=bytes_per_batch, maxFileAge="36500d")
        digest = self._digest(F.col("text")).cast("string").alias("digest")
        new_rows = _with_locator(reader.parquet(source_path)).select(
            "doc_id", digest, "locator"
        )

        # Order by batch timestamp first so the first occurrence never changes. Each task shuffles one row per digest.
        timestamped = new_rows.select(
            "digest",
            F.struct(F.now().alias("seen_at"), "doc_id", "locator").alias("entry"),
        )
        state_updates = timestamped.groupBy("digest").agg(
            F.min("entry").alias("first"), F.count("*").alias("n_seen")
        )
        writer = new_rows.unionByName(
            state_updates, allowMissingColumns=True
        ).writeStream.outputMode("update")
        writer = writer.foreachBatch(self._record).option(
            "checkpointLocation", self._state_dir
        )
        with session_settings(self._spark, _ROCKSDB_STATE_CONF):
            query = writer.trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for every processed row.

        Each group of identical texts keeps the row with the largest id; null and empty texts count as identical.
        Exactly one row per group is kept, even if entire rows are duplicated. A row with a null id is kept only if
        all ids in its group are null.
        """
        ledger_df = self._ledger.read().withColumn(
            "content", F.struct("digest", "variant")
        )
        canonical_row = F.max(F.struct("doc_id", "locator")).alias("keeper")
        group_stats = ledger_df.groupBy("content").agg(
            canonical_row, F.count("*").alias("size")
        )
        duplicate_groups = checkpoint(group_stats.filter(F.col("size") > 1))
        size_estimate = duplicate_groups.agg(
            F.sum(
                narrow_row_equivalents(
                    "content.digest", "content.variant", "keeper.locator.file"
                )
            )
        ).first()
        return lookup_join(
            ledger_df,
            duplicate_groups,
            size_estimate[0] or 0,
            ["content"],
            spread_by="locator",
        ).select(
            "doc_id",
            F.coalesce("keeper.doc_id", "doc_id").alias("keep_id"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
            F.coalesce(F.col("keeper.locator") == F.col("locator"), F.lit(True)).alias(
                "kept"
            ),
            "digest",
        )

    def _record(self, batch_df: DataFrame, batch_id: int) -> None:
        """Verify candidate duplicates and commit to the ledger. The batch holds new rows and their state updates."""
        with Scratch(self._spark) as scratch:
            is_repeated_digest = F.col("n_seen") > 1
            size_estimate = F.sum(
                F.when(
                    is_repeated_digest,
                    narrow_row_equivalents("digest", "first.locator.file"),
                )
            )
            saved = scratch.save(batch_df, weight=F.coalesce(size_estimate, F.lit(0)))
            originals = saved.rows.filter(is_repeated_digest).select(
                "digest", F.col("first.locator").alias("original")
            )
            new_rows = saved.rows.filter(F.col("n_seen").isNull()).select(
                "doc_id", "digest", "locator"
            )
            candidates = lookup_join(
                new_rows,
                originals,
                saved.measured["weight"],
                ["digest"],
                spread_by="locator",
                how="inner",
            )
            candidates = scratch.save(
                candidates.filter(F.col("locator") != F.col("original")).select(
                    "locator", "original"
                ),
                files=F.array_union(
                    F.collect_set("locator.file"), F.collect_set("original.file")
                ),
            )
            collisions = scratch.save(_find_hash_collisions(candidates, scratch))
            ledger_rows = new_rows.join(collisions.rows, "locator", "left")
            self._ledger.commit(batch_id + 1, ledger_rows)


def _with_locator(source_df: DataFrame) -> DataFrame:
    locator = F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )
    return select_id_and_text(source_df, locator.alias("locator"))


def _find_hash_collisions(candidates: MaterializedTable, scratch: Scratch) -> DataFrame:
    """Return candidates whose bytes differ from their original, reading only files that contain either row."""
    paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file))
        for file in candidates.measured["files"]
    ]
    source_df = _with_locator(
        scratch.spark.read.schema(_DOCUMENT_SCHEMA).parquet(*paths)
    )
    locator_hashes = candidates.rows.select(
        F.explode(F.array(F.xxhash64("locator"), F.xxhash64("original"))).alias(
            "wanted"
        )
    )
    locator_hashes = broadcast_if_small(
        locator_hashes.distinct(), 2 * candidates.n_rows
    )
    texts = source_df.join(
        locator_hashes, F.xxhash64("locator") == F.col("wanted"), "left_semi"
    ).select("locator", "text")
    texts = scratch.save(texts).rows

    candidate_texts = candidates.rows.join(texts, "locator")
    pairs = salted_join(
        candidate_texts,
        texts.toDF("original", "original_text"),
        ["original"],
        spread_by="locator",
        how="inner",
    )
    is_collision = F.col("text").cast("binary") != F.col("original_text").cast("binary")
    return pairs.filter(is_collision).select("locator", F.col("text").alias("variant"))


def exact_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Compute :meth:`Deduplicator.groups` for any DataFrame, temporarily staging its texts on shared storage."""
    with Scratch(docs.sparkSession) as scratch:
        staging_path = f"{scratch.folder}/texts"
        select_id_and_text(docs).write.parquet(staging_path)
        return checkpoint(
            Deduplicator(scratch.spark, scratch.folder).catch_up(staging_path).groups()
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by text, keeping the row with the largest id and preserving all columns."""
    groups = exact_duplicate_groups(docs)
    dropped = groups.filter(~F.col("kept"))

    # A non-unique id can have both kept and dropped rows, so use the text digest to tell them apart.
    dropped_ids = dropped.select(F.col("doc_id").alias("lost_id")).distinct()
    restore_keys = groups.filter("kept").join(
        dropped_ids, F.col("doc_id").eqNullSafe(F.col("lost_id")), "left_semi"
    )
    restore_keys = checkpoint(
        restore_keys.select(F.struct("doc_id", "digest").alias("key"))
    )
    join_key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        sha256(coalesce_to_empty("text")).alias("digest"),
    )
    keyed = docs.select(join_key.alias("key"), F.struct("*").alias("row"))
    restored = keyed.join(
        broadcast_if_small(restore_keys, restore_keys.count()), "key", "left_semi"
    ).dropDuplicates(["key"])
    return exclude_doc_ids(docs, dropped).union(restored.select("row.*"))
