"""Holdout evaluation of the rating model, and baselines to compare it against."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce
from itertools import product
from math import inf

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tallyworks.operators.factorization import RatingModel, TrainingSet
from tallyworks.operators.joins import make_lookup_joiner
from tallyworks.operators.regression import rmse
from tallyworks.plans.ratings import (
    HIGHEST_RATING,
    DEFAULT_TOP_N,
    LOWEST_RATING,
    RATING_KEY,
    get_current_ratings,
    is_good,
    mark_holdout,
)
from tallyworks.plans.recommender import (
    NIGHTLY_FIT_SETTINGS,
    build_nightly_store,
    recommend_top_movies,
)
from tallyworks.session import run_concurrently, get_shuffle_partitions
from tallyworks.sources.feeds import RATINGS
from tallyworks.sources.tables import read_table, create_small_dataframe, table_path
from tallyworks.storage.scratch import cached, materialize, new_scratch_folder
from tallyworks.storage.store import Replace, Store

SEARCH_TABLE = "search"
SEARCH_SCHEMA = (
    "factor_rank int, reg_pct int, scored bigint, "
    "baseline_rmse double, rmse double, is_best boolean"
)


class Holdout:
    """Train/test split of the current ratings that holds out each active user's latest rating."""

    def __init__(self, ratings: DataFrame, min_ratings: int = 5):
        split = mark_holdout(get_current_ratings(ratings), min_ratings).drop("rated_at")
        split = materialize(split, "holdout")
        training = split.filter(~F.col("held_out"))
        self.training = TrainingSet(training)
        self._mean_rating = training.agg(F.avg("rating")).first()[0]
        self.held_out = split.filter("held_out")

    def predictions(self, model: RatingModel) -> DataFrame:
        """Predict held-out ratings, clipped to the rating scale, with a training-mean baseline."""
        prediction = F.col("prediction")
        clipped = F.when(prediction < LOWEST_RATING, LOWEST_RATING).when(
            prediction > HIGHEST_RATING, HIGHEST_RATING
        )
        return model.predict(self.held_out).select(
            *RATING_KEY,
            "rating",
            F.lit(self._mean_rating).cast("double").alias("baseline"),
            prediction.isNull().alias("is_cold"),
            clipped.otherwise(prediction).alias("prediction"),
        )

    def errors(self, model: RatingModel) -> Row:
        """Return the ``scored`` count, ``baseline_rmse`` and ``rmse``, excluding cold-start rows."""
        metrics = (
            self.predictions(model)
            .filter(~F.col("is_cold"))
            .agg(
                F.count("*").alias("scored"),
                rmse(F.col("baseline"), F.col("rating")).alias("baseline_rmse"),
                rmse(F.col("prediction"), F.col("rating")).alias("rmse"),
            )
        )
        return metrics.first()


def run_grid_search(
    spark: SparkSession,
    ratings_path: str,
    output_path: str,
    ranks: Sequence[int] = (5, 10),
    regularization_percents: Sequence[int] = (1, 10, 30),
    seed: int = NIGHTLY_FIT_SETTINGS.seed,
) -> Store:
    """Grid-search rank and regularisation, then save the best model and the ``search`` table."""
    holdout = Holdout(RATINGS.read(spark, ratings_path))
    grid = sorted(product(ranks, regularization_percents))
    settings = [
        replace(NIGHTLY_FIT_SETTINGS, rank=r, regularization=p / 100, seed=seed)
        for r, p in grid
    ]
    models = holdout.training.fit_together(settings)
    metrics = run_concurrently(
        spark, [partial(holdout.errors, model) for model in models]
    )
    best_index = min(
        range(len(grid)),
        key=lambda i: inf if metrics[i].rmse is None else metrics[i].rmse,
    )
    rows = [(*grid[i], *metrics[i], i == best_index) for i in range(len(grid))]
    store = Store(spark, output_path)
    models[best_index].save(
        store,
        **{SEARCH_TABLE: Replace(create_small_dataframe(spark, rows, SEARCH_SCHEMA))},
    )
    return store


def count_hits_at_k(model: RatingModel, seen: DataFrame, liked: DataFrame) -> DataFrame:
    """For each k, count the ``liked`` movies that are in their user's top-k unseen recommendations.

    ``liked`` holds one movie per test user, and those ratings must not be in the training data.
    """
    test_pairs = liked.select(RATING_KEY)
    ranked_hits = recommend_top_movies(model, test_pairs, seen).join(
        test_pairs, RATING_KEY
    )
    k_values = range(1, DEFAULT_TOP_N + 1)
    hit_counts = F.array(*(F.count_if(F.col("place") <= k) for k in k_values))
    return (
        ranked_hits.agg(hit_counts.alias("hits"))
        .select(F.posexplode("hits").alias("index", "hits"))
        .select(F.col("index") + 1, test_pairs.agg(F.count("*")).scalar(), "hits")
        .toDF("list_length", "tested_users", "hits")
        .withColumn("hit_rate", F.try_divide("hits", "tested_users"))
    )


def compute_model_hit_rates(
    ratings: DataFrame, min_rater_percents: Sequence[int] = (0, 1, 5)
) -> DataFrame:
    """Run :func:`count_hits_at_k` on held-out positive ratings at each popularity threshold.

    A movie is eligible if at least ``min_rater_pct`` percent of users have rated it.
    """
    spark = ratings.sparkSession
    holdout = Holdout(ratings)
    store = Store(spark, new_scratch_folder(spark, "model"))
    holdout.training.fit(NIGHTLY_FIT_SETTINGS).save(store)
    model = RatingModel.load(store)
    num_users = model.users.count()
    liked = holdout.held_out.filter(is_good())

    def evaluate_threshold(percent: int) -> DataFrame:
        filtered_model = model.with_known_movies(num_users * percent / 100)
        hit_rates = count_hits_at_k(filtered_model, holdout.training.ratings, liked)
        return hit_rates.select(F.lit(percent).alias("min_rater_pct"), "*")

    results = run_concurrently(
        spark, [partial(evaluate_threshold, percent) for percent in min_rater_percents]
    )
    return reduce(DataFrame.union, results)


def compute_recommendation_coverage(
    model: RatingModel, recommendations: DataFrame
) -> DataFrame:
    """Count how often each movie in the model is recommended, and how often it ranks first."""
    movie_counts = recommendations.groupBy("movie_id").agg(
        F.count("*").alias("lists"),
        F.count_if(F.col("place") == 1).alias("first_places"),
    )
    num_users = model.users.agg(F.count("*")).scalar()
    return (
        model.movies.select("movie_id", "rating_count")
        .join(movie_counts, "movie_id", "left")
        .fillna(0)
        .withColumn("user_share", F.col("lists") / num_users)
    )


def fit_rating_biases(
    ratings: DataFrame, iterations: int = 10, damping: float = 10
) -> DataFrame:
    """Estimate each movie's rating by an average user, and each user's rating of an average movie.

    Movie and user biases are fitted alternately, each regularised as if it had ``damping`` extra
    average ratings. Ratings are partitioned by user once. The user bias is then a window over
    co-located rows, at most one per movie, so each iteration shuffles only partial aggregates.
    """
    if iterations < 1:
        raise ValueError("at least one iteration is needed")
    num_partitions = get_shuffle_partitions(ratings.sparkSession)
    current = get_current_ratings(ratings).select(*RATING_KEY, "rating")
    user_window = Window.partitionBy("user_id")
    residual_sum = F.sum(F.col("rating") - F.col("bias"))
    user_bias = residual_sum.over(user_window) / (
        F.count("*").over(user_window) + damping
    )

    def fit_biases(df: DataFrame, key: str) -> DataFrame:
        bias = (residual_sum / (F.count("*") + damping)).alias("bias")
        return materialize(
            df.groupBy(key).agg(F.count("*").alias("rating_count"), bias), "bias"
        )

    with cached(
        current.repartition(num_partitions, "user_id").sortWithinPartitions("user_id")
    ) as by_user:
        global_mean = by_user.agg(F.avg("rating")).first()[0] or 0.0
        centred = by_user.withColumn("rating", F.col("rating") - global_mean)
        movie_biases = fit_biases(centred.withColumn("bias", F.lit(0.0)), "movie_id")
        join_biases = make_lookup_joiner(centred, movie_biases, "movie_id")
        for _ in range(iterations - 1):
            movie_biases = fit_biases(
                join_biases(movie_biases).withColumn("bias", user_bias), "movie_id"
            )
        user_biases = fit_biases(join_biases(movie_biases), "user_id")

    biases = user_biases.select(F.lit("user"), "*").union(
        movie_biases.select(F.lit("movie"), "*")
    )
    result = biases.toDF("kind", "entity_id", "rating_count", "expected_rating")
    return result.withColumn("expected_rating", global_mean + F.col("expected_rating"))


def rating_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each active user's latest rating with a model trained on the remaining ratings."""
    holdout = Holdout(read_table(spark, data_dir, "ratings"))
    return holdout.predictions(holdout.training.fit(NIGHTLY_FIT_SETTINGS))


def rating_model_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report holdout RMSE for six combinations of rank and regularisation, flagging the best."""
    ratings_path = table_path(data_dir, "ratings")
    return run_grid_search(
        spark, ratings_path, new_scratch_folder(spark, "model")
    ).read(SEARCH_TABLE)


def rating_model_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often a user's recommendations include the held-out movie they liked.

    This measures ranking quality, since a low rating error does not imply useful recommendations.
    """
    return compute_model_hit_rates(read_table(spark, data_dir, "ratings"))


def recommendation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the nightly model's catalogue coverage, to detect concentration on a few movies."""
    store = build_nightly_store(spark, data_dir)
    model = RatingModel.load(store)
    return compute_recommendation_coverage(
        model, recommend_top_movies(model, seen=store.read(RATINGS.name))
    )


def rating_bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report baseline expected ratings that separate movie bias from user bias."""
    return fit_rating_biases(read_table(spark, data_dir, "ratings"))
