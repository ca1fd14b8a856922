"""Alternative similarity metrics for movies and users, and the agreement between metrics."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyworks.functions.chance import uniform
from tallyworks.functions.scores import (
    round_score,
    cosine,
    jaccard,
    pearson,
    scaled_covariance,
    set_cosine,
    snap_to_zero,
)
from tallyworks.operators.cooccurrence import Products, cooccurrence
from tallyworks.operators.joins import join_lookup
from tallyworks.operators.pairs import (
    ITEM_PAIR_COLUMNS,
    symmetrize_pairs,
    join_pair_details,
    with_item_sizes,
)
from tallyworks.operators.similar_sets import find_similar_sets
from tallyworks.plans.ratings import (
    DEFAULT_TOP_N,
    RATING_KEY,
    get_current_ratings,
    is_good,
    likes,
    shared_likers,
)
from tallyworks.sources.tables import read_table
from tallyworks.storage.scratch import materialize

PAIR_COLUMNS = ("movie1", "movie2")
# Correlations based on fewer co-raters than this are unreliable.
MIN_CO_RATERS = 5
# Sums over co-raters required by each metric, where x and y are the two movies' ratings.
COSINE_SUMS = {
    "xy": ("rating", "rating"),
    "xx": ("square", "one"),
    "yy": ("one", "square"),
}
PEARSON_SUMS = COSINE_SUMS | {"x": ("rating", "one"), "y": ("one", "rating")}


def compute_jaccard_pairs(ratings: DataFrame) -> DataFrame:
    """Compute the Jaccard similarity of liker sets for each movie pair with a shared liker."""
    likes_df = materialize(likes(ratings), "likes")
    pairs = with_item_sizes(shared_likers(likes_df), likes_df, "movie_id")
    similarity = jaccard(F.col("shared"), F.col("size1"), F.col("size2"))
    return pairs.select(
        *ITEM_PAIR_COLUMNS, "size1", "size2", "shared", similarity
    ).toDF(*PAIR_COLUMNS, "likers1", "likers2", "shared_likers", "jaccard")


def _co_rating_sums(
    ratings: DataFrame, products: Products, min_co_raters: int
) -> DataFrame:
    """Sum ``products`` over materialized ``ratings`` for movie pairs with enough co-raters."""
    rating = F.col("rating")
    factors = ratings.withColumns({"square": rating * rating, "one": F.lit(1)})
    return cooccurrence(factors, "user_id", "movie_id", products, min_co_raters)


def _stored(ratings: DataFrame) -> DataFrame:
    return materialize(ratings.select(*RATING_KEY, "rating"), "ratings")


def _rating_cosine() -> Column:
    return cosine(F.col("xy"), F.col("xx"), F.col("yy"))


def compute_pearson_pairs(
    ratings: DataFrame, min_co_raters: int = MIN_CO_RATERS
) -> DataFrame:
    """Compute each movie pair's Pearson correlation over its co-raters' current ratings."""
    sums = _co_rating_sums(
        _stored(get_current_ratings(ratings)), PEARSON_SUMS, min_co_raters
    )
    covariances = (
        scaled_covariance(*map(F.col, ("shared", a + b, a, b)))
        for a, b in ("xy", "xx", "yy")
    )
    correlation = snap_to_zero(pearson(*covariances))
    return sums.select(*ITEM_PAIR_COLUMNS, "shared", correlation).toDF(
        *PAIR_COLUMNS, "co_raters", "pearson"
    )


def compute_adjusted_cosine_pairs(
    ratings: DataFrame, min_co_raters: int = MIN_CO_RATERS
) -> DataFrame:
    """Compute each movie pair's cosine similarity on current ratings, mean-centred per user."""
    # A user has at most one current rating per movie, so the catalogue size bounds the window.
    user_mean = F.avg("rating").over(Window.partitionBy("user_id"))
    deviations = get_current_ratings(ratings).withColumn(
        "rating", F.col("rating") - user_mean
    )
    sums = _co_rating_sums(_stored(deviations), COSINE_SUMS, min_co_raters)
    score = snap_to_zero(_rating_cosine())
    return sums.select(*ITEM_PAIR_COLUMNS, "shared", score).toDF(
        *PAIR_COLUMNS, "co_raters", "score"
    )


def compute_metric_agreement(
    ratings: DataFrame, min_co_raters: int = MIN_CO_RATERS, count: int = DEFAULT_TOP_N
) -> DataFrame:
    """Compare each movie's top ``count`` neighbours by cosine and by Jaccard similarity."""
    positive_ratings = _stored(get_current_ratings(ratings).filter(is_good()))
    sums = _co_rating_sums(positive_ratings, COSINE_SUMS, min_co_raters)
    scored_pairs = with_item_sizes(sums, positive_ratings, "movie_id").select(
        *ITEM_PAIR_COLUMNS,
        round_score(_rating_cosine()).alias("cosine"),
        round_score(jaccard(F.col("shared"), F.col("size1"), F.col("size2"))).alias(
            "jaccard"
        ),
    )

    def rank_by(metric: str) -> Column:
        window = Window.partitionBy("movie_id").orderBy(F.desc(metric), "other_id")
        return F.row_number().over(window)

    cosine_rank = F.col("cosine_place")
    jaccard_rank = F.col("jaccard_place")
    return (
        symmetrize_pairs(scored_pairs, ITEM_PAIR_COLUMNS, ("movie_id", "other_id"))
        .withColumns(
            {"cosine_place": rank_by("cosine"), "jaccard_place": rank_by("jaccard")}
        )
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("candidates"),
            F.min_by("other_id", cosine_rank).alias("cosine_best"),
            F.min_by("other_id", jaccard_rank).alias("jaccard_best"),
            F.count_if(F.greatest(cosine_rank, jaccard_rank) <= count)
            .cast("int")
            .alias("in_both"),
        )
    )


def estimate_cosine_pairs(
    ratings: DataFrame,
    min_similarity: float = 0.2,
    min_likers: int = 10,
    sketch_size: int = 2000,
    seed: int = 1,
) -> DataFrame:
    """Return movie pairs whose liker sets have an estimated cosine of at least ``min_similarity``.

    Each movie's sketch samples about ``sketch_size`` of its likers, so the cost of pair generation
    stops growing with the number of users. All movies sample by the same user hash, so the
    intersection of two sketches is an unbiased sample of the shared likers. A movie with fewer
    likers keeps them all, and the result for two such movies is exact. Otherwise the relative
    standard error at similarity s is below 1 / (s * sqrt(sketch_size)).
    """
    likes_df = materialize(likes(ratings), "likes")
    liker_counts = likes_df.groupBy("movie_id").agg(F.count("*").alias("likers"))
    liker_counts = materialize(
        liker_counts.filter(F.col("likers") >= min_likers), "likers"
    )
    sketches = join_lookup(likes_df, liker_counts, "movie_id").filter(
        uniform(F.col("user_id"), seed) * F.col("likers") < sketch_size
    )

    min_size = F.least("likers1", "likers2")
    max_size = F.greatest("likers1", "likers2")
    estimated_shared = F.least(
        F.col("shared") * F.greatest(max_size / sketch_size, F.lit(1)), min_size
    )
    return (
        join_pair_details(
            shared_likers(sketches), ITEM_PAIR_COLUMNS, liker_counts, "movie_id"
        )
        .select(*ITEM_PAIR_COLUMNS, set_cosine(estimated_shared, min_size, max_size))
        .toDF(*PAIR_COLUMNS, "estimate")
        .filter(F.col("estimate") >= min_similarity)
    )


def find_similar_users(
    ratings: DataFrame, min_jaccard: float = 0.5, min_likes: int = 20
) -> DataFrame:
    """Find pairs of active users with similar likes. May miss a few, but has no false positives."""
    likes_df = materialize(likes(ratings).toDF("owner", "element"), "likes")
    pairs = find_similar_sets(likes_df, min_jaccard, min_likes)
    return pairs.toDF("user1", "user2", "shared_likes", "jaccard")


def movie_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Jaccard similarity of movie pairs, based on the users who like each movie."""
    return compute_jaccard_pairs(read_table(spark, data_dir, "ratings"))


def movie_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pearson correlation of ratings for movie pairs."""
    return compute_pearson_pairs(read_table(spark, data_dir, "ratings"))


def movie_adjusted_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the adjusted cosine similarity of movie pairs, which corrects for user rating bias."""
    return compute_adjusted_cosine_pairs(read_table(spark, data_dir, "ratings"))


def similarity_metric_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overlap between each movie's top ten neighbours by cosine and by Jaccard."""
    return compute_metric_agreement(read_table(spark, data_dir, "ratings"))


def movie_cosine_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return highly similar movie pairs, estimated from sketches of their likers."""
    return estimate_cosine_pairs(read_table(spark, data_dir, "ratings"))


def similar_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with near-identical likes, e.g. duplicate accounts that inflate similarities."""
    return find_similar_users(read_table(spark, data_dir, "ratings"))
