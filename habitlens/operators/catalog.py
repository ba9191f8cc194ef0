"""Title and genre lookups. Spark broadcasts the catalog and genre dictionary when they are small enough."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitlens.operators.relational import first_per_group
from habitlens.operators.skew import join_lookup_table


def attach_titles(
    df: DataFrame, movies: DataFrame, on: str = "movie_id", name: str = "title"
) -> DataFrame:
    """Add the title for the movie id in column ``on``, or null if the movie is not in the catalog."""
    return join_lookup_table(
        df,
        movies.select(F.col("movie_id").alias(on), F.col("title").alias(name)),
        on,
        "left",
    )


def _join_genre_names(
    movies: DataFrame, genre_lookup: DataFrame, key: str
) -> DataFrame:
    flags = movies.select(key, F.posexplode("genre_flags").alias("genre_id", "flag"))
    return flags.filter(F.col("flag") == 1).join(genre_lookup, "genre_id")


def decode_genres(
    movies: DataFrame, genre_lookup: DataFrame, key: str = "movie_id"
) -> DataFrame:
    """Add a non-null ``genres`` array with the names of the genre flags set to 1, in flag order."""
    sorted_genres = F.sort_array(F.collect_list(F.struct("genre_id", "genre")))["genre"]
    genres_by_movie = (
        _join_genre_names(movies, genre_lookup, key)
        .groupBy(key)
        .agg(sorted_genres.alias("genres"))
    )
    empty_array = F.array().cast("array<string>")
    return movies.join(genres_by_movie, key, "left").withColumn(
        "genres", F.coalesce("genres", empty_array)
    )


def movie_genres(movies: DataFrame, genre_lookup: DataFrame) -> DataFrame:
    """Return one row per distinct (movie, genre name) pair."""
    return (
        _join_genre_names(movies, genre_lookup, "movie_id")
        .select("movie_id", "genre")
        .distinct()
    )


def merge_catalog(movies: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert parsed catalog lines, keeping the last line for each movie id, and update each row's ``outcome``."""
    value_columns = [
        name for name in movies.columns if name not in ("movie_id", "outcome")
    ]
    existing = movies.select(
        "movie_id", "outcome", F.struct(*value_columns).alias("stored")
    )
    latest_updates = first_per_group(updates, ["movie_id"], [F.desc("line_no")])
    incoming = latest_updates.select(
        "movie_id", F.struct(*value_columns).alias("delivered")
    )
    is_replaced = F.col("delivered").isNotNull() & (F.col("outcome") == "kept")
    outcome = F.coalesce(F.when(is_replaced, "replaced"), "outcome", F.lit("inserted"))
    return (
        existing.join(incoming, "movie_id", "full")
        .select(
            "movie_id",
            F.coalesce("delivered", "stored").alias("entry"),
            outcome.alias("outcome"),
        )
        .select("movie_id", "entry.*", "outcome")
    )
