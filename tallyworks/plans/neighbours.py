"""Recommendations, clustering and random walks on the graph of movies linked by shared likes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyworks.functions.scores import round_score, jaccard, set_cosine
from tallyworks.operators.graph import (
    ENDS,
    connected_components,
    random_walk_with_restart,
)
from tallyworks.operators.hot_keys import apply_partitioned_by_key
from tallyworks.operators.joins import join_lookup
from tallyworks.operators.pairs import (
    ITEM_PAIR_COLUMNS,
    symmetrize_pairs,
    with_item_sizes,
)
from tallyworks.operators.ranking import top_n_per_group, with_running_totals
from tallyworks.plans.ratings import (
    DEFAULT_TOP_N,
    RATING_KEY,
    get_current_ratings,
    is_rating_in_range,
    is_good,
    likes,
    mark_holdout,
    find_most_rated_movie,
    shared_likers,
)
from tallyworks.session import run_concurrently, get_shuffle_partitions
from tallyworks.sources.tables import read_table
from tallyworks.storage.scratch import materialize

# Pairs with fewer shared likers than this are treated as noise.
MIN_SHARED_LIKERS = 3
# Approximate number of candidate rows a task can aggregate and rank without spilling.
VOTES_PER_TASK = 1_000_000


def _top_neighbours(pairs: DataFrame, count: int) -> DataFrame:
    """Materialize the top ``count`` neighbours by ``weight`` for each ``movie_id``."""
    edges = symmetrize_pairs(
        pairs.select(*ITEM_PAIR_COLUMNS, "weight"),
        ITEM_PAIR_COLUMNS,
        ("movie_id", "neighbour"),
    )
    top_edges = top_n_per_group(
        edges, ["movie_id"], [round_score("weight").desc(), "neighbour"], count
    )
    return materialize(top_edges.drop("place"), "neighbours")


def _recommend(
    seen: DataFrame, neighbours: DataFrame, count: int, min_partitions: int = 1
) -> DataFrame:
    """Return each user's top ``count`` unseen neighbours of the movies they like.

    ``seen`` has one row per user and movie, with a ``liked`` flag. It is repartitioned by user into
    at least ``min_partitions`` before the join fans out, so scores are aggregated and ranked without
    another shuffle. A seen movie joins to a self-edge with a null weight, which excludes it and
    avoids an anti-join. A ``held_out`` movie contributes only that self-edge, which flags it in the
    results instead of excluding it.
    """
    self_edges = neighbours.select(
        F.col("neighbour").alias("movie_id"), "neighbour"
    ).distinct()
    edges = neighbours.unionByName(self_edges, allowMissingColumns=True)
    seen_by_user = seen.repartition(
        max(min_partitions, get_shuffle_partitions(seen.sparkSession)), "user_id"
    )
    is_self_edge = F.col("weight").isNull()
    is_unseen = F.col("held_out").isNull()
    candidates = (
        join_lookup(seen_by_user, edges, "movie_id")
        .filter((F.col("liked") & ~F.col("held_out")) | is_self_edge)
        .groupBy("user_id", F.col("neighbour").alias("movie_id"))
        .agg(
            F.sum("weight").alias("score"),
            F.count("weight").alias("reasons"),
            F.bool_or(F.when(is_self_edge, F.col("held_out"))).alias("held_out"),
        )
        .filter(is_unseen | (F.col("held_out") & F.col("score").isNotNull()))
    )
    top_movies = top_n_per_group(
        candidates, ["user_id"], [round_score("score").desc(), "movie_id"], count
    )
    return top_movies.select(
        "user_id", "place", "movie_id", "score", "reasons", "held_out"
    )


def recommend_from_neighbours(
    ratings: DataFrame, min_shared: int = MIN_SHARED_LIKERS, count: int = DEFAULT_TOP_N
) -> DataFrame:
    """Recommend unrated movies to each user by set cosine similarity to the movies they like."""
    is_liked = F.bool_or(is_good()).alias("liked")
    seen = materialize(
        ratings.filter(is_rating_in_range()).groupBy(RATING_KEY).agg(is_liked), "seen"
    )
    likes_df = seen.filter("liked")
    pairs = with_item_sizes(
        shared_likers(likes_df, min_shared), likes_df, "movie_id"
    ).withColumn("weight", set_cosine(F.col("shared"), F.col("size1"), F.col("size2")))
    seen = seen.withColumn("held_out", F.lit(False))
    return _recommend(seen, _top_neighbours(pairs, count), count).drop("held_out")


def compare_hit_rates(ratings: DataFrame, count: int = DEFAULT_TOP_N) -> DataFrame:
    """Compare item-based and popularity hit rates, holding out each user's latest like."""
    split_df = materialize(
        apply_partitioned_by_key(ratings, "user_id", _split_likes), "likes"
    )
    is_training = ~F.col("held_out")
    likers = F.count_if(is_training).alias("training"), F.count_if("held_out").alias(
        "tested"
    )
    likers = materialize(split_df.groupBy("movie_id").agg(*likers), "likers")
    train_count, test_count = (
        total or 0 for total in likers.groupBy().sum("training", "tested").first()
    )

    def find_neighbour_hits() -> DataFrame:
        pairs = shared_likers(split_df.filter(is_training), 1).withColumnRenamed(
            "shared", "weight"
        )
        seen = split_df.select(*RATING_KEY, "held_out", F.lit(True).alias("liked"))
        min_partitions = train_count * count // VOTES_PER_TASK
        return _recommend(
            seen, _top_neighbours(pairs, count), count, min_partitions
        ).filter("held_out")

    recommenders = [
        lambda: _popularity_baseline_hits(split_df, likers, count),
        find_neighbour_hits,
    ]
    hit_dfs = run_concurrently(split_df.sparkSession, recommenders)
    tested_users = F.lit(test_count).cast("bigint").alias("tested_users")
    popularity_stats, neighbour_stats = (
        hits.agg(F.count("*").alias("hits")).select(
            F.lit(name).alias("recommender"), tested_users, "hits"
        )
        for name, hits in zip(("popular", "neighbours"), hit_dfs)
    )
    return popularity_stats.union(neighbour_stats).withColumn(
        "hit_rate", F.try_divide("hits", "tested_users")
    )


def _split_likes(ratings: DataFrame) -> DataFrame:
    """Return each current like with a ``held_out`` flag and its user's total ``likes``."""
    split_df = mark_holdout(
        get_current_ratings(ratings).filter(is_good()), min_ratings=2
    )
    user_like_count = F.count("*").over(Window.partitionBy("user_id"))
    return split_df.select(*RATING_KEY, "held_out", user_like_count.alias("likes"))


def _popularity_baseline_hits(
    split_df: DataFrame, likers: DataFrame, count: int
) -> DataFrame:
    """Return users whose held-out movie is among the ``count`` most popular they do not yet like.

    Avoids building per-user recommendation lists. A movie's rank for a user is its global rank minus
    the number of higher-ranked movies the user already likes. Its rank therefore improves by less
    than the user's number of ``likes``, so lower-ranked movies are filtered out before the shuffle.
    """
    train_counts = likers.filter(F.col("training") > 0).select("movie_id", "training")
    global_ranks = with_running_totals(
        train_counts, [F.desc("training"), "movie_id"], {"place": F.lit(1)}
    )
    ranked_likes = join_lookup(
        split_df, global_ranks.select("movie_id", "place"), "movie_id"
    )
    ranked_likes = ranked_likes.filter(F.col("place") < count + F.col("likes"))
    num_liked_above = (
        F.row_number().over(Window.partitionBy("user_id").orderBy("place")) - 1
    )
    user_ranks = ranked_likes.withColumn("place", F.col("place") - num_liked_above)
    return user_ranks.filter(F.col("held_out") & (F.col("place") <= count))


def cluster_movies(
    ratings: DataFrame, min_shared: int = MIN_SHARED_LIKERS, min_jaccard: float = 0.1
) -> DataFrame:
    """Cluster similar movies into connected components, each labelled by its lowest movie id."""
    likes_df = materialize(likes(ratings), "likes")
    pairs = with_item_sizes(shared_likers(likes_df, min_shared), likes_df, "movie_id")
    similar_pairs = pairs.filter(
        jaccard(F.col("shared"), F.col("size1"), F.col("size2")) >= min_jaccard
    )
    edges = materialize(similar_pairs.select(*ITEM_PAIR_COLUMNS).toDF(*ENDS), "links")

    components = materialize(connected_components(edges), "members")
    cluster_sizes = components.groupBy("component").agg(
        F.count("*").alias("cluster_size")
    )
    degrees = (
        symmetrize_pairs(edges, ENDS, ENDS)
        .groupBy("node")
        .agg(F.count("*").alias("links"))
    )
    return (
        join_lookup(components, cluster_sizes, "component")
        .join(degrees, "node")
        .withColumnsRenamed({"node": "movie_id", "component": "cluster_id"})
        .select("movie_id", "cluster_id", "cluster_size", "links")
    )


def score_by_random_walk(
    ratings: DataFrame,
    target: int | None,
    min_shared: int = MIN_SHARED_LIKERS,
    steps: int = 10,
    restart: float = 0.15,
) -> DataFrame:
    """Score movies by a random walk over shared likes from ``target``; empty if it is None."""
    edges = shared_likers(materialize(likes(ratings), "likes"), min_shared).toDF(
        *ENDS, "weight"
    )
    node_scores = random_walk_with_restart(edges, target, steps, restart)
    return node_scores.dropna(subset=["node"]).withColumnRenamed("node", "movie_id")


def item_based_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to ten unseen movies per user from the neighbours of the movies they like."""
    return recommend_from_neighbours(read_table(spark, data_dir, "ratings"))


def item_based_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hit rates of the item-based recommender and the popularity baseline."""
    return compare_hit_rates(read_table(spark, data_dir, "ratings"))


def movie_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clusters of movies connected directly or transitively by high similarity."""
    return cluster_movies(read_table(spark, data_dir, "ratings"))


def similar_movies_by_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score random walk proximity to the most rated movie, even for rarely co-rated movies."""
    ratings = read_table(spark, data_dir, "ratings")
    return score_by_random_walk(ratings, find_most_rated_movie(ratings))
