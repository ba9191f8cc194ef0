"""Streaming rating jobs: running totals, current ratings and the stored model's daily error."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitlens.operators.metrics import compute_cell_errors
from habitlens.operators.ratings import filter_finite_ratings
from habitlens.plans.merged_tables import streamed_ratings_table
from habitlens.plans.steps import load_factor_model
from habitlens.sources.commits import AppendTable, SnapshotTable
from habitlens.sources.outputs import Outputs
from habitlens.sources.ratings import parse_rating_lines
from habitlens.sources.tables import SCHEMAS
from habitlens.streaming.runner import AVAILABLE_NOW, Pace, run_stream

# The last second of the year 9999, in epoch seconds.
_MAX_EPOCH_SECONDS = 253_402_300_799
_SECONDS_PER_DAY = 86_400


def stream_rating_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest rating files as they arrive and update running totals per movie.

    Maintains ``delivered_ratings``, ``rejected_lines`` and ``movie_totals``.
    """
    outputs = Outputs(spark, output_dir)
    delivered_schema = f"file_name string, line_no bigint, {SCHEMAS['ratings']}"
    delivered = AppendTable(spark, outputs.path("delivered_ratings"), delivered_schema)
    rejected = AppendTable(
        spark, outputs.path("rejected_lines"), SCHEMAS["rating_lines"]
    )
    totals = SnapshotTable(
        spark,
        outputs.path("movie_totals"),
        "movie_id bigint, n_ratings bigint, rating_sum double, mean_rating double, last_rated_at bigint",
    )

    def process_batch(lines: DataFrame, commit_no: int) -> None:
        with parse_rating_lines(lines).parsed_once() as parsed:
            delivered.commit(commit_no, parsed.valid)
            rejected.commit(commit_no, parsed.rejected)
        increments = delivered.added_by(commit_no).select(
            "movie_id",
            F.lit(1).alias("n_ratings"),
            F.col("rating").alias("rating_sum"),
            F.col("rated_at").alias("last_rated_at"),
        )
        updated_totals = (
            totals.read(as_of=commit_no - 1)
            .drop("mean_rating")
            .unionByName(increments)
            .groupBy("movie_id")
            .agg(
                F.sum("n_ratings").alias("n_ratings"),
                F.sum("rating_sum").alias("rating_sum"),
                F.max("last_rated_at").alias("last_rated_at"),
            )
        )
        totals.commit(
            commit_no,
            updated_totals.withColumn(
                "mean_rating", F.col("rating_sum") / F.col("n_ratings")
            ),
        )

    run_stream(data_dir, "rating_lines", outputs, process_batch, pace)
    return totals.read().drop("rating_sum")


def stream_current_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the latest rating per user and movie, handling late and duplicate records.

    Maintains ``current_ratings``.
    """
    outputs = Outputs(spark, output_dir)
    table = streamed_ratings_table(outputs)
    run_stream(
        data_dir,
        "ratings",
        outputs,
        lambda batch, commit_no: table.commit(commit_no, filter_finite_ratings(batch)),
        pace,
    )
    return table.read()


def stream_rating_error_daily(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Monitor the stored model for drift by scoring incoming ratings and aggregating the error per UTC day.

    Maintains ``daily_errors``.
    """
    outputs = Outputs(spark, output_dir)
    model = load_factor_model(spark, data_dir)
    sum_cols = ("n_ratings", "n_scored", "sq_error")
    daily_errors = SnapshotTable(
        spark,
        outputs.path("daily_errors"),
        "rated_on date, n_ratings bigint, n_scored bigint, sq_error double, mse double, rmse double",
    )

    def process_batch(ratings: DataFrame, commit_no: int) -> None:
        utc_date = F.date_from_unix_date(
            F.floor(F.col("rated_at") / _SECONDS_PER_DAY).cast("int")
        )
        dated_ratings = (
            filter_finite_ratings(ratings)
            .filter(F.col("rated_at").between(0, _MAX_EPOCH_SECONDS))
            .withColumn("rated_on", utc_date)
        )
        cell_errors = compute_cell_errors(
            dated_ratings, model, "rated_on"
        ).withColumnRenamed("n_rows", "n_ratings")
        increments = cell_errors.select("rated_on", *sum_cols)
        updated_totals = (
            daily_errors.read(as_of=commit_no - 1)
            .select("rated_on", *sum_cols)
            .unionByName(increments)
            .groupBy("rated_on")
            .agg(*(F.sum(name).alias(name) for name in sum_cols))
        )
        mse = F.try_divide("sq_error", "n_scored")
        daily_errors.commit(
            commit_no, updated_totals.withColumns({"mse": mse, "rmse": F.sqrt(mse)})
        )

    run_stream(data_dir, "ratings", outputs, process_batch, pace)
    return daily_errors.read().drop("sq_error")
