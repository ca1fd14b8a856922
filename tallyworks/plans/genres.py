"""Genre-based reports: top movies per genre and similar movies by genre overlap."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.genres import (
    GENRE_COLUMNS,
    genre_flags,
    genre_mask,
    genre_string,
    known_genre_mask,
)
from tallyworks.operators.best_matches import top_k_matches
from tallyworks.operators.ranking import top_n_per_group
from tallyworks.plans.ratings import (
    GOOD_RATING_THRESHOLD,
    DEFAULT_TOP_N,
    get_current_ratings,
    likes,
)
from tallyworks.sources.tables import read_table
from tallyworks.storage.scratch import materialize

# One shared genre outweighs any like count, and the combined score is still exact as a double.
GENRE_WEIGHT = 2**44


def summarize_genres(movies: DataFrame) -> DataFrame:
    """Return each movie's genre flag string and genre count; both are null if a flag is unknown."""
    genre_count = F.bit_count(known_genre_mask()).alias("genre_count")
    return movies.select(
        "movie_id", "title", genre_string().alias("genres"), genre_count
    )


def top_movies_per_genre(
    ratings: DataFrame,
    movies: DataFrame,
    rater_threshold: int = 10,
    top_n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Return the ``top_n`` highest-rated movies in each genre.

    A movie needs more than ``rater_threshold`` raters and a mean above ``GOOD_RATING_THRESHOLD``.
    """
    eligible_movies = (
        get_current_ratings(ratings)
        .groupBy("movie_id")
        .agg(F.count("*").alias("raters"), F.avg("rating").alias("mean_rating"))
        .filter(
            (F.col("raters") > rater_threshold)
            & (F.col("mean_rating") > GOOD_RATING_THRESHOLD)
        )
    )
    movie_genres = (
        eligible_movies.join(movies, "movie_id")
        .select("*", F.posexplode(F.array(*GENRE_COLUMNS)).alias("index", "flag"))
        .filter(F.col("flag") == 1)
        .withColumn("genre_no", F.col("index") + 1)
    )
    order_by = [F.desc("mean_rating"), F.desc("raters"), "movie_id"]
    return top_n_per_group(movie_genres, ["genre_no"], order_by, top_n).select(
        "genre_no", "place", "movie_id", "title", "raters", "mean_rating"
    )


def find_similar_by_genre(
    movies: DataFrame, ratings: DataFrame, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return each movie's most similar movies, ranked by genre overlap and then by like count.

    The search scales with the number of distinct genre combinations rather than movies. Movies
    with the same genres share one list of ``top_n + 1`` candidates, from which self-matches are
    removed, and only the ``top_n + 1`` most-liked movies per combination can appear in any list.
    """
    like_counts = likes(ratings).groupBy("movie_id").agg(F.count("*").alias("likers"))
    masks = movies.select("movie_id", genre_mask().alias("mask"))
    movie_stats = masks.join(like_counts, "movie_id", "left").fillna({"likers": 0})
    top_per_mask = top_n_per_group(
        movie_stats, ["mask"], [F.desc("likers"), "movie_id"], top_n + 1
    )
    top_per_mask = materialize(top_per_mask, "leaders")

    # The dot product of these vectors is genre overlap * GENRE_WEIGHT + like count.
    flags = genre_flags(F.col("mask"))
    query_vector = F.array(*(flag * GENRE_WEIGHT for flag in flags), F.lit(1))
    mask_matches = top_k_matches(
        top_per_mask.filter(F.col("place") == 1).select("mask", query_vector),
        top_per_mask.select("movie_id", F.array(*flags, "likers")),
        top_n + 1,
    ).toDF("mask", "place", "similar_id", "score")

    score = F.col("score")
    is_candidate = (F.col("movie_id") != F.col("similar_id")) & (score >= GENRE_WEIGHT)
    candidates = masks.join(mask_matches, "mask").filter(is_candidate)
    return top_n_per_group(candidates, ["movie_id"], ["place"], top_n).select(
        "movie_id",
        "place",
        "similar_id",
        (score / GENRE_WEIGHT).cast("int").alias("genre_overlap"),
        (score % GENRE_WEIGHT).cast("long").alias("likers"),
    )


def movie_genre_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each movie's nineteen genre columns into one string."""
    return summarize_genres(read_table(spark, data_dir, "movies"))


def good_movies_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated movies per genre, among those with enough ratings."""
    ratings = read_table(spark, data_dir, "ratings")
    return top_movies_per_genre(ratings, read_table(spark, data_dir, "movies"))


def similar_movies_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten similar movies per movie by genre overlap, which also covers unrated movies."""
    movies = read_table(spark, data_dir, "movies")
    return find_similar_by_genre(movies, read_table(spark, data_dir, "ratings"))
