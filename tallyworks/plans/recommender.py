"""Train the rating model and generate recommendations from a saved model."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.scores import dot
from tallyworks.operators.best_matches import top_k_matches
from tallyworks.operators.factorization import (
    MOVIE_FACTORS,
    USER_FACTORS,
    FitSettings,
    RatingModel,
    TrainingSet,
)
from tallyworks.operators.joins import (
    broadcast_if_small,
    join_lookup,
    prefilter_by_keys,
)
from tallyworks.plans.loads import valid_ratings, winning_ratings
from tallyworks.plans.ratings import (
    DEFAULT_TOP_N,
    RATING_KEY,
    get_current_ratings,
    is_good,
    filter_usable_ratings,
    with_titles,
)
from tallyworks.sources.feeds import MOVIES, RATINGS, REQUESTS
from tallyworks.sources.tables import read_table, table_path
from tallyworks.storage.scratch import materialize, new_scratch_folder
from tallyworks.storage.store import Append, Change, Replace, Store, Upsert

# A quick, lightly regularised fit for raw ratings, and a more stable fit for the nightly model.
QUICK_FIT_SETTINGS = FitSettings(rank=10, iterations=5, regularization=0.01)
NIGHTLY_FIT_SETTINGS = FitSettings(rank=10, iterations=10, regularization=0.1)
# Warm-starting from the saved factors needs fewer iterations.
REFIT_ITERATIONS = 3

RECOMMENDATIONS = "recommendations"
AUDIENCES = "audiences"
POPULARITY = "popularity"
ANSWERS, FOLDED_IN = "answers", "folded_in"


def recommend_top_movies(
    model: RatingModel,
    users: DataFrame | None = None,
    seen: DataFrame | None = None,
    count: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Return the top movies for each known user in ``users`` (default: all), excluding ``seen``."""
    user_factors = model.users.select("user_id", "factors")
    if users is not None:
        requested_users = broadcast_if_small(users.select("user_id").distinct())
        user_factors = materialize(
            user_factors.join(requested_users, "user_id", "left_semi"), "users"
        )
    excluded_pairs = None if seen is None else seen.select("user_id", "movie_id")
    top_movies = top_k_matches(
        user_factors, model.movies.select("movie_id", "factors"), count, excluded_pairs
    )
    return top_movies.toDF("user_id", "place", "movie_id", "score")


def recommend_top_users(
    model: RatingModel, seen: DataFrame, count: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return each movie's top users by predicted rating, excluding the pairs in ``seen``."""
    movie_factors = model.movies.select("movie_id", "factors")
    user_factors = model.users.select("user_id", "factors")
    top_users = top_k_matches(
        movie_factors, user_factors, count, seen.select("movie_id", "user_id")
    )
    return top_users.toDF("movie_id", "place", "user_id", "score")


def find_nearest_movies(
    model: RatingModel, min_ratings: int = 10, count: int = DEFAULT_TOP_N
) -> DataFrame:
    """Find nearest neighbours by factor cosine among movies with at least ``min_ratings``."""
    eligible_movies = model.with_known_movies(min_ratings).movies.select(
        "movie_id", "factors"
    )
    norm = F.sqrt(dot(F.col("factors"), F.col("factors"), model.settings.rank))
    unit_vector = F.transform(
        "factors", lambda x: F.coalesce(F.try_divide(x, "length"), F.lit(0.0))
    )
    normalized = eligible_movies.withColumn("length", norm).select(
        "movie_id", unit_vector
    )
    nearest_movies = top_k_matches(
        normalized, normalized, count, eligible_movies.select("movie_id", "movie_id")
    )
    return nearest_movies.toDF("movie_id", "place", "similar_id", "score").join(
        eligible_movies, "movie_id"
    )


def recommend_for_requests(
    store: Store, requests: DataFrame, movies: DataFrame, count: int = DEFAULT_TOP_N
) -> DataFrame:
    """Recommend movies per request from the stored model, or by popularity for cold-start users.

    Recommendations are computed once per user, regardless of the number of requests.
    """
    entry = F.struct("place", F.lit("model").alias("basis"), "movie_id", "score")
    personalized = recommend_top_movies(RatingModel.load(store), requests, count=count)
    personalized = personalized.groupBy("user_id").agg(
        F.collect_list(entry).alias("entries")
    )

    popular_movies = (
        store.read(POPULARITY).orderBy(F.desc("good_ratings"), "movie_id").take(count)
    )
    fallback = F.array(
        *(
            F.struct(
                *map(F.lit, (rank, "popular", row.movie_id, float(row.good_ratings)))
            )
            for rank, row in enumerate(popular_movies, start=1)
        )
    ).cast(personalized.schema["entries"].dataType.simpleString())

    enriched_requests = join_lookup(
        requests, materialize(personalized, "lists"), "user_id", "left"
    )
    recommendations = enriched_requests.select(
        "request_id", "user_id", F.inline(F.coalesce("entries", fallback))
    )
    return with_titles(recommendations, movies).select(
        "request_id", "user_id", "place", "basis", "movie_id", "title", "score"
    )


def refit_nightly_model(store: Store, incoming_ratings: DataFrame) -> None:
    """Upsert materialised ``incoming_ratings`` and refit the nightly model with a warm start.

    This is a no-op if no current rating changes.
    """
    existing_ratings = store.read(RATINGS.name)
    model = RatingModel.load(store)
    changes = materialize(
        winning_ratings(existing_ratings, incoming_ratings).select(
            existing_ratings.columns
        ),
        "changes",
    )
    if changes.isEmpty():
        return
    current_ratings = existing_ratings.join(
        changes, RATING_KEY, "left_anti"
    ).unionByName(changes)
    refit_settings = replace(model.settings, iterations=REFIT_ITERATIONS)
    refitted_model = replace(
        TrainingSet(current_ratings).fit(refit_settings, model.users),
        settings=model.settings,
    )
    _publish_nightly(
        store, refitted_model, current_ratings, Upsert(changes, RATING_KEY)
    )


def _publish_nightly(
    store: Store, model: RatingModel, current_ratings: DataFrame, ratings_change: Change
) -> None:
    """Save the current ratings, the model and movie popularity in a single commit."""
    popularity = current_ratings.groupBy("movie_id").agg(
        F.count_if(is_good()).alias("good_ratings")
    )
    model.save(store, **{RATINGS.name: ratings_change, POPULARITY: Replace(popularity)})


def train_quick_model(
    spark: SparkSession,
    ratings_path: str,
    output_path: str,
    settings: FitSettings = QUICK_FIT_SETTINGS,
) -> Store:
    """Train and save a model on usable ratings, including duplicates and out-of-range values."""
    store = Store(spark, output_path)
    TrainingSet(filter_usable_ratings(RATINGS.read(spark, ratings_path))).fit(
        settings
    ).save(store)
    return store


def train_nightly_model(
    spark: SparkSession,
    ratings_path: str,
    output_path: str,
    settings: FitSettings = NIGHTLY_FIT_SETTINGS,
) -> Store:
    """Train on the current ratings and save them with the model for the serving jobs."""
    store = Store(spark, output_path)
    current_ratings = materialize(
        get_current_ratings(RATINGS.read(spark, ratings_path)), "ratings"
    )
    _publish_nightly(
        store,
        TrainingSet(current_ratings).fit(settings),
        current_ratings,
        Replace(current_ratings),
    )
    return store


def recommend_to_users(
    spark: SparkSession,
    ratings_path: str,
    movies_path: str,
    output_path: str,
    user_ids: Sequence[int] = (),
    requests_path: str | None = None,
    settings: FitSettings = QUICK_FIT_SETTINGS,
) -> Store:
    """Train once, then write the top ten movies, with titles, for each requested known user."""
    users = spark.range(1).select(
        F.explode(F.lit(list(user_ids)).cast("array<bigint>"))
    )
    if requests_path:
        users = users.union(REQUESTS.read(spark, requests_path).select("user_id"))
    store = train_quick_model(spark, ratings_path, output_path, settings)
    top_movies = recommend_top_movies(RatingModel.load(store), users.toDF("user_id"))
    recommendations = with_titles(top_movies, MOVIES.read_current(spark, movies_path))
    recommendations = recommendations.select(
        "user_id", "place", "movie_id", "title", "score"
    )
    store.commit({RECOMMENDATIONS: Replace(recommendations)})
    return store


def recommend_unseen(
    spark: SparkSession, model_path: str, min_ratings: int = 1
) -> Store:
    """Save each user's top ten unrated movies with at least ``min_ratings`` to a nightly store."""
    store = Store(spark, model_path)
    model = RatingModel.load(store).with_known_movies(min_ratings)
    store.commit(
        {
            RECOMMENDATIONS: Replace(
                recommend_top_movies(model, seen=store.read(RATINGS.name))
            )
        }
    )
    return store


def write_movie_audiences(spark: SparkSession, model_path: str) -> Store:
    """Save each movie's top ten users who have not rated it to a nightly store."""
    store = Store(spark, model_path)
    store.commit(
        {
            AUDIENCES: Replace(
                recommend_top_users(RatingModel.load(store), store.read(RATINGS.name))
            )
        }
    )
    return store


def recommend_for_request_files(
    spark: SparkSession,
    model_path: str,
    requests_path: str,
    movies_path: str,
    output_path: str,
) -> Store:
    """Write recommendations for every request from a saved nightly model, without retraining."""
    requests = REQUESTS.read(spark, requests_path)
    movies = MOVIES.read_current(spark, movies_path)
    store = Store(spark, output_path)
    store.commit(
        {
            ANSWERS: Replace(
                recommend_for_requests(Store(spark, model_path), requests, movies)
            )
        }
    )
    return store


def fold_in_new_users(spark: SparkSession, input_path: str, model_path: str) -> Store:
    """Fold users from new rating files into a saved model without changing existing factors.

    Their ratings of known movies are appended to the stored ratings and written to ``folded_in``.
    Existing users are skipped, so a rerun adds no users.
    """
    store = Store(spark, model_path)
    model = RatingModel.load(store)
    incoming_ratings = get_current_ratings(
        valid_ratings(RATINGS.lines(spark, input_path))
    )
    incoming_ratings = materialize(incoming_ratings, "arrived")
    known_users = prefilter_by_keys(
        model.users, incoming_ratings.select("user_id").distinct()
    )
    new_user_ratings = incoming_ratings.join(known_users, "user_id", "left_anti")
    usable_ratings = join_lookup(
        new_user_ratings, model.movies.select("movie_id"), "movie_id"
    )
    usable_ratings = materialize(
        usable_ratings.select(RATINGS.schema.names), "first-ratings"
    )
    new_user_factors = TrainingSet(usable_ratings).solve_users(
        model.movies, model.settings
    )
    store.commit(
        {
            USER_FACTORS: Append(new_user_factors),
            RATINGS.name: Append(usable_ratings),
            FOLDED_IN: Replace(usable_ratings),
        }
    )
    return store


def build_nightly_store(spark: SparkSession, data_dir: str) -> Store:
    """Train a nightly model on the ratings in ``data_dir`` and save it to a scratch folder."""
    ratings_path = table_path(data_dir, "ratings")
    return train_nightly_model(spark, ratings_path, new_scratch_folder(spark, "model"))


def recommend_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten movies, with titles, for each known user with a request."""
    store = recommend_to_users(
        spark,
        table_path(data_dir, "ratings"),
        table_path(data_dir, "movies"),
        new_scratch_folder(spark, "model"),
        requests_path=table_path(data_dir, "user_requests"),
    )
    return store.read(RECOMMENDATIONS)


def rating_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quick model and return the saved latent factors of every user and movie."""
    ratings_path = table_path(data_dir, "ratings")
    store = train_quick_model(spark, ratings_path, new_scratch_folder(spark, "model"))
    model = RatingModel.load(store)
    user_factors = model.users.select(F.lit("user"), "*")
    movie_factors = model.movies.select(F.lit("movie"), "*")
    return user_factors.union(movie_factors).toDF(
        "kind", "entity_id", "rating_count", "factors"
    )


def recommend_unseen_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly batch and return each user's top ten unrated movies."""
    return recommend_unseen(spark, build_nightly_store(spark, data_dir).root).read(
        RECOMMENDATIONS
    )


def recommend_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recommendations for every request, with a popularity fallback for cold-start users."""
    requests = read_table(spark, data_dir, "user_requests")
    movies = read_table(spark, data_dir, "movies")
    return recommend_for_requests(
        build_nightly_store(spark, data_dir), requests, movies
    )


def movie_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's top ten users by predicted rating, excluding those who have rated it."""
    return write_movie_audiences(spark, build_nightly_store(spark, data_dir).root).read(
        AUDIENCES
    )


def similar_movies_by_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours in factor space for each movie with enough ratings."""
    return find_nearest_movies(RatingModel.load(build_nightly_store(spark, data_dir)))


def new_user_fold_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold in new users and return their ratings with latent factors and fitted values."""
    lines_path = table_path(data_dir, "rating_lines")
    store = fold_in_new_users(
        spark, lines_path, build_nightly_store(spark, data_dir).root
    )
    predictions = RatingModel.load(store).predict(store.read(FOLDED_IN))
    return predictions.select(
        *RATING_KEY,
        "rating",
        MOVIE_FACTORS,
        USER_FACTORS,
        F.col("prediction").alias("fitted")
    )
