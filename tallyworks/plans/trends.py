"""Trending movies, used as cold-start recommendations for users with no history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.scores import round_score
from tallyworks.functions.times import utc_date
from tallyworks.operators.joins import join_lookup
from tallyworks.operators.ranking import top_n_per_group
from tallyworks.plans.ratings import (
    DEFAULT_TOP_N,
    get_current_ratings,
    is_good,
    with_titles,
)
from tallyworks.sources.tables import read_table
from tallyworks.storage.scratch import materialize

# Epoch seconds for years 1 to 9999. Out-of-range timestamps, like nulls, have no calendar month.
EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)


def find_trending_movies(
    ratings: DataFrame,
    movies: DataFrame,
    top_n: int = DEFAULT_TOP_N,
    min_growth: float = 1.25,
) -> DataFrame:
    """Return the movies whose share of good current ratings grew most significantly per UTC month.

    A movie's share must exceed ``min_growth`` times its previous month's share, and ``score`` is
    the excess in standard deviations. This excludes movies that are always popular or only grow
    with overall traffic. A month is omitted if the previous month has no good ratings.
    """
    likes = get_current_ratings(ratings).filter(
        is_good() & F.col("rated_at").between(*EPOCH_SECONDS_RANGE)
    )
    month = F.trunc(utc_date(F.timestamp_seconds("rated_at")), "month").alias("month")
    counts = materialize(likes.groupBy(month, "movie_id").count(), "months")
    totals = counts.groupBy("month").agg(F.sum("count").alias("count"))

    def join_previous_month(df: DataFrame, join_keys: list[str], how: str) -> DataFrame:
        shifted = df.withColumn("month", F.add_months("month", 1))
        return df.join(
            shifted.withColumnRenamed("count", "month_before"), join_keys, how
        )

    current = F.col("count")
    previous = F.col("month_before")
    odds = F.col("odds")
    thresholds = join_previous_month(totals, ["month"], "inner")
    thresholds = thresholds.select(
        "month", (min_growth * current / previous).alias("odds")
    )
    compared = join_previous_month(counts, ["month", "movie_id"], "left").fillna(
        {"month_before": 0}
    )
    trending = (
        join_lookup(compared, materialize(thresholds, "hurdles"), "month")
        .withColumn(
            "score", (current - odds * previous) / F.sqrt(odds * (current + previous))
        )
        .filter(round_score("score") > 0)
    )
    ranked = top_n_per_group(
        trending, ["month"], [round_score("score").desc(), "movie_id"], top_n
    )
    return with_titles(ranked, movies).select(
        "month",
        "place",
        "movie_id",
        "title",
        current.alias("good_ratings"),
        "month_before",
        "score",
    )


def trending_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's ten movies with the most significant growth in share of good ratings."""
    ratings = read_table(spark, data_dir, "ratings")
    return find_trending_movies(ratings, read_table(spark, data_dir, "movies"))
