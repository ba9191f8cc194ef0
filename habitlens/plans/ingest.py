"""Jobs that ingest, validate and merge incoming text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitlens.operators.catalog import decode_genres, merge_catalog
from habitlens.operators.ratings import (
    RATING_KEY,
    current_ratings,
    filter_finite_ratings,
)
from habitlens.operators.relational import union_with_label, top_k_per_group
from habitlens.operators.skew import join_dimension
from habitlens.plans.merged_tables import merged_ratings
from habitlens.plans.steps import read_feed_lines, read_genres
from habitlens.sources.catalog import parse_catalog_lines
from habitlens.sources.commits import SnapshotTable
from habitlens.sources.lines import ParsedLines
from habitlens.sources.logs import parse_log_lines
from habitlens.sources.outputs import Outputs
from habitlens.sources.ratings import RATING_COLUMNS, parse_rating_lines
from habitlens.sources.subscribers import (
    PLAN_COLUMNS,
    USAGE_COLUMNS,
    parse_subscriber_lines,
)
from habitlens.sources.tables import SCHEMAS, read_table
from habitlens.sources.transactions import parse_basket_lines

TEXT_FEEDS = ("rating_lines", "subscriber_lines", "basket_lines")


def ingest_rating_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load rating files and return the validation result for each line.

    Writes ``delivered_ratings`` and ``rejected_lines``.
    """
    parsed = parse_rating_lines(read_table(spark, data_dir, "rating_lines"))
    valid, rejected = Outputs(spark, output_dir).load("delivered_ratings", parsed)
    validation_results = valid.withColumn("is_valid", F.lit(True)).unionByName(
        rejected.withColumn("is_valid", F.lit(False)), allowMissingColumns=True
    )
    return validation_results.select(
        "file_name", "line_no", "is_valid", *RATING_COLUMNS
    )


def ingest_catalog_file(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a catalog file, decoding its titles and genre flags.

    Writes ``delivered_movies`` and ``rejected_lines``.
    """
    with parse_catalog_lines(
        read_table(spark, data_dir, "movie_lines")
    ).parsed_once() as parsed:
        decoded = decode_genres(
            parsed.valid, read_genres(spark, data_dir), key="line_no"
        )
        valid, _ = Outputs(spark, output_dir).write_all(
            delivered_movies=decoded, rejected_lines=parsed.rejected
        )
    return valid.select("line_no", "movie_id", "title", "genres")


def ingest_subscriber_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load subscriber files and return each line with a status of "header", "valid" or "rejected".

    Writes ``delivered_subscribers`` and ``rejected_lines``.
    """
    parsed = parse_subscriber_lines(
        read_feed_lines(spark, data_dir, "subscriber_lines")
    )
    valid, rejected = Outputs(spark, output_dir).load("delivered_subscribers", parsed)
    headers = read_table(spark, data_dir, "subscriber_lines").filter(
        F.col("line_no") == 1
    )
    skipped_lines = union_with_label(
        "status", {"rejected": rejected, "header": headers}
    )
    validation_results = valid.withColumn("status", F.lit("valid")).unionByName(
        skipped_lines, allowMissingColumns=True
    )
    usage_values = F.when(F.col("status") == "valid", F.array(*USAGE_COLUMNS)).alias(
        "numbers"
    )
    return validation_results.select(
        "file_name",
        "line_no",
        "status",
        "subscriber_id",
        "district",
        *PLAN_COLUMNS,
        usage_values,
        "churn",
    )


def ingest_log_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load Big5-encoded shop logs as timestamped events.

    Writes ``delivered_events`` and ``rejected_lines``.
    """
    parsed = parse_log_lines(read_feed_lines(spark, data_dir, "log_lines"))
    return Outputs(spark, output_dir).load("delivered_events", parsed)[0]


def ingest_basket_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load transaction files as sorted, deduplicated item arrays for itemset mining.

    Writes ``baskets``.
    """
    baskets = parse_basket_lines(read_table(spark, data_dir, "basket_lines"))
    saved_baskets = Outputs(spark, output_dir).write(
        "baskets", baskets.withColumnRenamed("items", "item_list")
    )
    return saved_baskets.withColumn("n_items", F.size("item_list"))


def preview_input_files(
    spark: SparkSession, data_dir: str, *, n_lines: int = 5
) -> DataFrame:
    """Return the first ``n_lines`` lines and the line counts of each UTF-8 input file."""
    lines = union_with_label(
        "feed", {feed: read_table(spark, data_dir, feed) for feed in TEXT_FEEDS}
    )
    file_keys = ["feed", "file_name"]
    line_counts = lines.groupBy(file_keys).agg(
        F.count("*").alias("n_lines"),
        F.count_if(F.col("raw_line") != "").alias("n_nonempty"),
    )
    return (
        top_k_per_group(lines, file_keys, ["line_no"], n_lines)
        .drop("rank")
        .join(line_counts, file_keys)
    )


def audit_rating_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load only fully valid rating files and report the first invalid line of each rejected file.

    Writes ``file_audit`` and ``delivered_ratings``.
    """
    outputs = Outputs(spark, output_dir)
    with parse_rating_lines(
        read_table(spark, data_dir, "rating_lines")
    ).parsed_once() as parsed:
        audit = outputs.write("file_audit", _validate_files(parsed))
        accepted = audit.filter("accepted").select("file_name")
        outputs.write(
            "delivered_ratings",
            join_dimension(parsed.valid, accepted, accepted.count(), "file_name"),
        )
    return audit


def _validate_files(parsed: ParsedLines) -> DataFrame:
    line_counts = parsed.lines.groupBy("file_name").agg(F.count("*").alias("n_lines"))
    error_summary = parsed.rejected.groupBy("file_name").agg(
        F.count("*").alias("n_bad"),
        F.min("line_no").alias("first_bad_line_no"),
        F.min_by("raw_line", "line_no").alias("first_bad_line"),
    )
    validation_results = line_counts.join(error_summary, "file_name", "left").fillna(
        {"n_bad": 0}
    )
    return validation_results.withColumn("accepted", F.col("n_bad") == 0)


def merge_rating_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert rating files into the current ratings and return each rating with its latest merge outcome.

    The first run initialises ``merged_ratings`` from the stored ratings. Each run then commits only new
    or changed user-movie pairs, so reprocessing the same files creates no commit. Also writes
    ``last_changes`` and ``rejected_lines``.
    """
    outputs = Outputs(spark, output_dir)
    table = merged_ratings(outputs)
    if not table.last_commit():
        stored_ratings = filter_finite_ratings(read_table(spark, data_dir, "ratings"))
        table.commit(
            1,
            stored_ratings.withColumns(
                {"outcome": F.lit("kept"), "delivery": F.lit(1)}
            ),
        )

    with parse_rating_lines(
        read_table(spark, data_dir, "rating_lines")
    ).parsed_once() as parsed:
        changes, _ = outputs.write_all(
            last_changes=_get_rating_changes(
                table.read(), current_ratings(parsed.valid.select(*RATING_COLUMNS))
            ),
            rejected_lines=parsed.rejected,
        )
    if not changes.isEmpty():
        next_commit = table.last_commit() + 1
        table.commit(next_commit, changes.withColumn("delivery", F.lit(next_commit)))
    return table.read().drop("delivery")


def _get_rating_changes(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return incoming ratings that are new, or that differ from the current record and are at least as recent."""
    existing = current.select(*RATING_KEY, F.struct("rated_at", "rating").alias("held"))
    is_older = F.coalesce(
        F.col("rated_at") < F.col("held.rated_at"), F.col("held.rated_at").isNotNull()
    )
    return (
        incoming.join(existing, RATING_KEY, "left")
        .filter(~is_older & ~F.struct("rated_at", "rating").eqNullSafe(F.col("held")))
        .select(
            *RATING_COLUMNS,
            F.when(F.isnull("held"), "inserted").otherwise("updated").alias("outcome"),
        )
    )


def merge_catalog_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a catalog file into the stored catalog, keeping the last line for each movie ID.

    The first run initialises ``merged_movies`` from the stored catalog; later runs update the latest snapshot.
    ``outcome`` is relative to the stored catalog. Also writes ``rejected_lines``.
    """
    outputs = Outputs(spark, output_dir)
    table = SnapshotTable(
        spark, outputs.path("merged_movies"), f"{SCHEMAS['movies']}, outcome string"
    )
    last_commit = table.last_commit()
    current = (
        table.read()
        if last_commit
        else read_table(spark, data_dir, "movies").withColumn("outcome", F.lit("kept"))
    )
    with parse_catalog_lines(
        read_table(spark, data_dir, "movie_lines")
    ).parsed_once() as parsed:
        outputs.write("rejected_lines", parsed.rejected)
        table.commit(last_commit + 1, merge_catalog(current, parsed.valid))
    return table.read().select("movie_id", "title", "genre_flags", "outcome")
