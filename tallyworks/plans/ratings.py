"""Shared definitions of current ratings, good ratings and likes for the movie jobs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.operators.cooccurrence import cooccurrence
from tallyworks.operators.joins import join_lookup
from tallyworks.operators.latest import get_latest_per_key

LOWEST_RATING, HIGHEST_RATING = 1, 5
# Ratings strictly above this threshold count as good.
GOOD_RATING_THRESHOLD = 3
# Default number of similar or recommended movies to return.
DEFAULT_TOP_N = 10

RATING_KEY = ["user_id", "movie_id"]
# Deduplication order per key: latest timestamp, then highest rating. Null timestamps are oldest.
RECENCY_COLUMNS = ["rated_at", "rating"]


def is_rating_in_range() -> Column:
    """Return whether both ``user_id`` and ``movie_id`` are non-null."""
    return F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()


def is_good_rating() -> Column:
    """Return whether a rating is between ``LOWEST_RATING`` and ``HIGHEST_RATING``, inclusive."""
    return F.col("rating").between(LOWEST_RATING, HIGHEST_RATING)


def is_good() -> Column:
    """Return whether a rating exceeds ``GOOD_RATING_THRESHOLD`` and so counts as a like."""
    return F.col("rating") > GOOD_RATING_THRESHOLD


def recency_key() -> Column:
    """Return a sort key that orders ratings by timestamp, then by rating value."""
    return F.struct(*RECENCY_COLUMNS)


def filter_usable_ratings(ratings: DataFrame) -> DataFrame:
    """Drop rows with a null user, movie or rating. Duplicates and out-of-range values are kept."""
    return ratings.filter(is_rating_in_range() & F.col("rating").isNotNull())


def good_ratings(ratings: DataFrame) -> DataFrame:
    """Return rows with non-null keys and a rating above ``GOOD_RATING_THRESHOLD``."""
    return ratings.filter(is_rating_in_range() & is_good())


def likes(ratings: DataFrame) -> DataFrame:
    """Return distinct user-movie pairs with a good rating, even if a later rating is low."""
    return good_ratings(ratings).select(RATING_KEY).distinct()


def shared_likers(user_likes: DataFrame, min_shared: int = 1) -> DataFrame:
    """Count ``shared`` users per movie pair ``item1 < item2`` in materialised :func:`likes`."""
    return cooccurrence(user_likes, "user_id", "movie_id", min_shared=min_shared)


def get_current_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest in-range rating for each user and movie."""
    valid_ratings = ratings.filter(is_rating_in_range() & is_good_rating()).select(
        *RATING_KEY, "rating", "rated_at"
    )
    return get_latest_per_key(valid_ratings, RATING_KEY, RECENCY_COLUMNS)


def mark_holdout(current_ratings: DataFrame, min_ratings: int) -> DataFrame:
    """Add ``held_out``: true for the latest rating of each user who has at least ``min_ratings``.

    A user has at most one current rating per movie, so catalogue size bounds each window partition.
    """
    user_window = Window.partitionBy("user_id").orderBy(
        F.desc("rated_at"), F.desc("movie_id")
    )
    unbounded_window = user_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_held_out = (F.row_number().over(user_window) == 1) & (
        F.count("*").over(unbounded_window) >= min_ratings
    )
    return current_ratings.withColumn("held_out", is_held_out)


def find_most_rated_movie(ratings: DataFrame) -> int | None:
    """Return the most frequent non-null movie ID (lowest on ties), or None if there is none."""
    counts = ratings.filter(F.col("movie_id").isNotNull()).groupBy("movie_id").count()
    top_movie = counts.orderBy(F.desc("count"), "movie_id").first()
    return top_movie.movie_id if top_movie else None


def with_titles(
    df: DataFrame,
    movies: DataFrame,
    join_key: str = "movie_id",
    title_column: str = "title",
) -> DataFrame:
    """Left join movie titles on ``join_key`` as ``title_column``; null for unknown movies."""
    return join_lookup(
        df,
        movies.select("movie_id", "title").toDF(join_key, title_column),
        join_key,
        "left",
    )
