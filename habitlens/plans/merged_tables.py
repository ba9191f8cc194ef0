"""Upsert tables stored in a job's output directory. Call ``read()`` on a table to get its current rows."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from habitlens.operators.ratings import current_ratings
from habitlens.operators.relational import first_per_group
from habitlens.sources.commits import MergeTable
from habitlens.sources.outputs import Outputs
from habitlens.sources.tables import SCHEMAS


def merged_ratings(outputs: Outputs) -> MergeTable:
    """Return the table of latest ratings per user and movie, breaking timestamp ties by highest ``delivery``."""
    schema = f"{SCHEMAS['ratings']}, outcome string, delivery int"
    return MergeTable(
        outputs.spark,
        outputs.path("merged_ratings"),
        schema,
        lambda df: current_ratings(df, F.desc("delivery")),
    )


def streamed_ratings_table(outputs: Outputs) -> MergeTable:
    """Return the table of latest ratings per user and movie, independent of arrival order."""
    return MergeTable(
        outputs.spark,
        outputs.path("current_ratings"),
        SCHEMAS["ratings"],
        current_ratings,
    )


def streamed_baskets_table(outputs: Outputs) -> MergeTable:
    """Return the table of baskets keyed by account and start time.

    A row with null ``n_events`` is a tombstone for a basket invalidated by a late event.
    """
    schema = "account_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, n_events bigint, item_list array<string>"
    return _latest_batch_table(
        outputs,
        "baskets",
        schema,
        ["account_id", "started_at"],
        F.desc_nulls_last("n_events"),
    )


def vector_updates_table(outputs: Outputs, entity: str) -> MergeTable:
    """Return the table of "user" or "movie" factor vectors that are new or updated relative to the stored model."""
    return _latest_batch_table(
        outputs,
        f"{entity}_updates",
        f"{entity}_id bigint, features array<double>",
        [f"{entity}_id"],
    )


def published_lists_table(outputs: Outputs) -> MergeTable:
    """Return the table of each user's current recommendations, followed by a few backfill candidates."""
    schema = "user_id bigint, entries array<struct<rank: int, movie_id: bigint, score: double>>"
    return _latest_batch_table(outputs, "recommendations", schema, ["user_id"])


def _latest_batch_table(
    outputs: Outputs, name: str, schema: str, keys: Sequence[str], *tiebreakers: Column
) -> MergeTable:
    deduplicate = partial(
        first_per_group, keys=keys, order=[F.desc("batch_no"), *tiebreakers]
    )
    return MergeTable(
        outputs.spark, outputs.path(name), f"{schema}, batch_no int", deduplicate
    )
