"""Segment users by the genres of the movies they like."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.genres import GENRE_COLUMNS
from tallyworks.operators.joins import join_lookup
from tallyworks.plans.ratings import get_current_ratings, is_good
from tallyworks.session import run_concurrently
from tallyworks.sources.tables import read_table
from tallyworks.storage.scratch import materialize

# K-means can converge to a poor local optimum, so keep the best of several runs.
KMEANS_RESTARTS = 4


def build_taste_profiles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return each user's ``like_count`` of known movies and their genre shares as ``profile``."""
    genre_flags = (
        F.col(genre).eqNullSafe(1).cast("int").alias(genre) for genre in GENRE_COLUMNS
    )
    likes = get_current_ratings(ratings).filter(is_good())
    genre_shares = F.array(*map(F.avg, GENRE_COLUMNS)).alias("profile")
    likes_with_genres = join_lookup(
        likes, movies.select("movie_id", *genre_flags), "movie_id"
    )
    return likes_with_genres.groupBy("user_id").agg(
        F.count("*").alias("like_count"), genre_shares
    )


def assign_taste_segments(
    ratings: DataFrame, movies: DataFrame, num_segments: int = 8, seed: int = 1
) -> DataFrame:
    """Add a 1-based k-means ``segment`` and its ``centre`` to :func:`build_taste_profiles`.

    Segments are never empty, so there are fewer than ``num_segments`` only if there are fewer
    distinct profiles. Many users share a profile, so each is clustered once, weighted by user count.
    """
    users = build_taste_profiles(ratings, movies).withColumn(
        "taste", F.col("profile").cast("string")
    )
    users = materialize(users, "profiles")
    profiles = materialize(users.groupBy("taste", "profile").count(), "tastes")
    clustered = _cluster_profiles(profiles, min(num_segments, profiles.count()), seed)
    segmented_users = join_lookup(users, clustered.select("taste", "segment"), "taste")
    return join_lookup(
        segmented_users, _compute_centroids(clustered), "segment"
    ).select(
        "user_id",
        "like_count",
        "profile",
        (F.col("segment") + 1).alias("segment"),
        "centre",
    )


def _cluster_profiles(profiles: DataFrame, num_segments: int, seed: int) -> DataFrame:
    if num_segments < 2:
        return profiles.withColumn("segment", F.lit(0))
    profiles = profiles.withColumn("features", array_to_vector("profile"))
    kmeans = KMeans(k=num_segments, weightCol="count", predictionCol="segment")
    fits = [
        partial(kmeans.fit, profiles, {kmeans.seed: seed + i})
        for i in range(KMEANS_RESTARTS)
    ]
    best_model = min(
        run_concurrently(profiles.sparkSession, fits),
        key=lambda m: m.summary.trainingCost,
    )
    clustered = materialize(best_model.transform(profiles).drop("features"), "segments")

    # Fill each empty segment with the profile that is farthest from its own centroid.
    used_segments = {
        row.segment for row in clustered.select("segment").distinct().collect()
    }
    for empty_segment in set(range(num_segments)) - used_segments:
        deviations = F.zip_with(
            "profile", "centre", lambda value, mean: F.abs(value - mean)
        )
        with_centroids = join_lookup(
            clustered, _compute_centroids(clustered), "segment"
        )
        farthest = (
            with_centroids.orderBy(F.array_max(deviations).desc(), "taste")
            .first()
            .taste
        )
        new_segment = F.when(F.col("taste") == farthest, empty_segment).otherwise(
            F.col("segment")
        )
        clustered = clustered.withColumn("segment", new_segment)
    return clustered


def _compute_centroids(clustered: DataFrame) -> DataFrame:
    weighted_sums = (
        F.sum(F.col("profile")[i] * F.col("count")) for i in range(len(GENRE_COLUMNS))
    )
    centroid = F.array(*(total / F.sum("count") for total in weighted_sums)).alias(
        "centre"
    )
    return materialize(clustered.groupBy("segment").agg(centroid), "centres")


def user_taste_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's genre profile and assign it to one of eight taste segments."""
    ratings = read_table(spark, data_dir, "ratings")
    return assign_taste_segments(ratings, read_table(spark, data_dir, "movies"))
