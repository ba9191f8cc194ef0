"""Streaming query runner with exactly-once micro-batch semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from habitlens.sources.lines import with_line_numbers
from habitlens.sources.outputs import Outputs
from habitlens.sources.tables import stream_table


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings for a streaming query.

    ``files_per_batch`` limits the files in each micro-batch. If ``every`` is set, e.g. to "5 minutes", the stream
    keeps polling at that interval instead of stopping once all available input is processed.
    """

    files_per_batch: int | None = None
    every: str | None = None


AVAILABLE_NOW = Pace()


def run_stream(
    data_dir: str,
    table: str,
    outputs: Outputs,
    process_batch: Callable[[DataFrame, int], None],
    trigger_config: Pace,
) -> None:
    """Call ``process_batch`` with each new micro-batch of a table and its 1-based commit number.

    On restart, Spark replays the unfinished batch with the same commit number. Commits are idempotent, so
    tables that have already committed the batch skip it.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        process_batch(
            with_line_numbers(batch) if "split_start" in batch.columns else batch,
            batch_id + 1,
        )

    trigger = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    query = (
        stream_table(outputs.spark, data_dir, table, trigger_config.files_per_batch)
        .writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", outputs.path("stream_progress"))
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
