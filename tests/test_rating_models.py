"""Test the rating model and its derived reports against brute-force NumPy results."""

from collections import Counter, defaultdict
from statistics import fmean
from unittest import mock

import numpy as np
import pytest

from tallyworks.operators.factorization import FitSettings, RatingModel, TrainingSet
from tallyworks.plans import evaluation, recommender
from tallyworks.plans.ratings import filter_usable_ratings
from tallyworks.plans.ratings_sql import CURRENT_RATINGS, current_ratings_sql
from tallyworks.sources.feeds_sql import VALID_RATINGS
from tallyworks.sources.tables import read_table, create_small_dataframe, table_path
from tallyworks.storage.store import Store
from tests.support import (
    Crash,
    assert_rows,
    write_file_atomically,
    read_rows,
    collect_rows,
    run_sql,
)

RAW_RATINGS = "(SELECT * FROM ratings WHERE COLUMNS(['user_id', 'movie_id', 'rating']) IS NOT NULL)"
SPLIT_RATINGS = f"""(
    SELECT *, count(*) OVER (PARTITION BY user_id) >= 5 AND 1 = row_number() OVER (
        PARTITION BY user_id ORDER BY rated_at DESC NULLS LAST, movie_id DESC
    ) AS held_out FROM {CURRENT_RATINGS}
)"""


def read_rating_triples(data_dir, relation):
    return collect_rows(
        run_sql(data_dir, f"SELECT user_id, movie_id, rating FROM {relation}")
    )


def collect_factor_vectors(factors):
    return {key: np.array(vector) for key, _, vector in collect_rows(factors)}


def solve_user_vectors(ratings, movies, regularization):
    histories = defaultdict(list)
    for user, movie, rating in ratings:
        histories[user].append((movies[movie], rating))
    user_vectors = {}
    for user, history in histories.items():
        x, y = map(np.array, zip(*history))
        user_vectors[user] = np.linalg.solve(
            x.T @ x + regularization * len(y) * np.eye(10), x.T @ y
        )
    return user_vectors


def compute_rmse_and_objective(ratings, users, movies, regularization):
    squared_error = sum(
        (users[u] @ movies[m] - rating) ** 2 for u, m, rating in ratings
    )
    penalty = sum(users[u] @ users[u] + movies[m] @ movies[m] for u, m, _ in ratings)
    return (
        squared_error / len(ratings)
    ) ** 0.5, squared_error + regularization * penalty


def compute_mean_ratings(ratings, key_index):
    ratings_by_key = defaultdict(list)
    for row in ratings:
        ratings_by_key[row[key_index]].append(row[2])
    return {key: fmean(values) for key, values in ratings_by_key.items()}


def compute_lift(selected_ids, means):
    return fmean(means[key] for key in selected_ids) - fmean(means.values())


def assert_top_k_matches_brute_force(rows, queries, candidates, excluded=frozenset()):
    """Check (query, rank, candidate, score) rows against brute-force scores for all pairs."""
    matches = defaultdict(list)
    ids = list(candidates)
    matrix = np.array(list(candidates.values()))
    for query, *entry in sorted(rows):
        matches[query].append(entry)
    excluded_indices = defaultdict(list)
    index_by_id = {key: n for n, key in enumerate(ids)}
    for query, candidate in excluded:
        excluded_indices[query].append(index_by_id[candidate])
    assert set(matches) <= set(queries)
    for query, vector in queries.items():
        scores = matrix @ vector
        top_scores = np.sort(np.delete(scores, excluded_indices[query]))[::-1][:10]
        ranks, actual_ids, actual_scores = (
            zip(*matches[query]) if matches[query] else ((), (), ())
        )
        assert ranks == tuple(range(1, len(top_scores) + 1)) and len(
            set(actual_ids)
        ) == len(top_scores)
        assert np.allclose(actual_scores, top_scores) and np.allclose(
            actual_scores, [scores[index_by_id[c]] for c in actual_ids]
        )
        assert not any((query, candidate) in excluded for candidate in actual_ids)


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir"])
def nightly(spark, request, tmp_path_factory):
    data_dir = request.getfixturevalue(request.param)
    model_dir = str(tmp_path_factory.mktemp("model"))
    store = recommender.train_nightly_model(
        spark, table_path(data_dir, "ratings"), model_dir
    )
    model = RatingModel.load(store)
    return (
        data_dir,
        model_dir,
        collect_factor_vectors(model.users),
        collect_factor_vectors(model.movies),
    )


def test_factors_cover_all_ids_and_fit_ratings(spark, sample_dir):
    ratings = read_rating_triples(sample_dir, RAW_RATINGS)
    factors = recommender.rating_factors(spark, sample_dir)
    counts = Counter(
        entity for u, m, _ in ratings for entity in (("user", u), ("movie", m))
    )
    assert_rows(
        factors.drop("factors"), [(*entity, count) for entity, count in counts.items()]
    )
    users = collect_factor_vectors(factors.filter("kind = 'user'").drop("kind"))
    movies = collect_factor_vectors(factors.filter("kind = 'movie'").drop("kind"))
    rmse, objective = compute_rmse_and_objective(ratings, users, movies, 0.01)
    _, best_objective = compute_rmse_and_objective(
        ratings, solve_user_vectors(ratings, movies, 0.01), movies, 0.01
    )
    assert rmse < 1.2 and best_objective > 0.999 * objective


@pytest.mark.parametrize("max_block_ratings", [1_000_000, 100])
def test_factors_match_reference_als_for_any_block_count(spark, max_block_ratings):
    rng = np.random.default_rng(2)
    users = {
        int(user): rng.random(10, np.float32) for user in rng.integers(0, 2**63, 300)
    }
    # One movie accounts for a third of the rows, and one rating is an extreme outlier.
    rated_pairs = [
        (user, movie) for user in users for movie in (-7, *rng.integers(40, size=2))
    ]
    ratings = [
        (user, int(movie), int(rng.integers(1, 6))) for user, movie in rated_pairs
    ]
    ratings.append((min(users), 2**40, 10**6))
    initial_factors = create_small_dataframe(
        spark, list(users.items()), "user_id long, factors array<float>"
    )
    ratings_df = create_small_dataframe(
        spark, ratings, "user_id long, movie_id long, rating int"
    )
    model = TrainingSet(ratings_df, max_block_ratings).fit(
        FitSettings(iterations=6), initial_factors
    )

    users = {user: vector.astype(float) for user, vector in users.items()}
    for _ in range(6):
        movies = solve_user_vectors(
            [(m, u, rating) for u, m, rating in ratings], users, 0.1
        )
        users = solve_user_vectors(ratings, movies, 0.1)
    for actual, expected in (
        (collect_factor_vectors(model.users), users),
        (collect_factor_vectors(model.movies), movies),
    ):
        assert actual.keys() == expected.keys()
        for key, vector in expected.items():
            assert np.linalg.norm(actual[key] - vector) < 1e-4 * np.linalg.norm(vector)
    assert users[min(users)] @ movies[2**40] > 0.9e6


def test_fit_together_matches_individual_fits(spark):
    ratings = spark.range(600).selectExpr("id % 47", "id * id % 13", "1 + id % 5")
    training = TrainingSet(
        ratings.toDF("user_id", "movie_id", "rating"), max_block_ratings=200
    )
    param_grid = [FitSettings(2, 2, 0.3), FitSettings(3, 2, 0.01, seed=9)]
    for batch_model in training.fit_together(param_grid):
        single_model = training.fit(batch_model.settings)
        for side in ("users", "movies"):
            actual, expected = (
                sorted(collect_rows(getattr(m, side)))
                for m in (batch_model, single_model)
            )
            assert actual == [
                (*row[:2], pytest.approx(row[2], abs=1e-5)) for row in expected
            ]
    with pytest.raises(ValueError, match="equally many"):
        training.fit_together([FitSettings(iterations=1), FitSettings(iterations=2)])


def test_training_crash_preserves_ratings_of_previous_model_version(spark, tmp_path):
    model_dir = str(tmp_path / "model")
    recommender.train_nightly_model(
        spark, write_file_atomically(tmp_path / "old", "r", ["1\t1\t5\t0"]), model_dir
    )
    new_ratings_dir = write_file_atomically(tmp_path / "new", "r", ["2\t2\t4\t0"])
    with mock.patch.object(TrainingSet, "fit", side_effect=Crash), pytest.raises(Crash):
        recommender.train_nightly_model(spark, new_ratings_dir, model_dir)
    assert_rows(Store(spark, model_dir).read("ratings"), [(1, 1, 5, 0)])


def test_refit_warm_starts_and_runs_only_when_ratings_change(spark, odd_dir, tmp_path):
    store = recommender.train_nightly_model(
        spark, table_path(odd_dir, "ratings"), str(tmp_path)
    )
    users, (user, movie, *_) = (
        collect_factor_vectors(RatingModel.load(store).users),
        store.read("ratings").first(),
    )
    recommender.refit_nightly_model(store, read_table(spark, odd_dir, "ratings"))
    assert store.notes["edition"] == 1

    schema = "user_id long, movie_id long, rating int, rated_at long"
    recommender.refit_nightly_model(
        store, create_small_dataframe(spark, [(user, movie, 1, 10**9)], schema)
    )
    ratings = collect_rows(store.read("ratings").drop("rated_at"))
    for _ in range(recommender.REFIT_ITERATIONS):
        movies = solve_user_vectors(
            [(m, u, rating) for u, m, rating in ratings], users, 0.1
        )
        users = solve_user_vectors(ratings, movies, 0.1)
    actual = collect_factor_vectors(RatingModel.load(store).users)
    assert (user, movie, 1) in ratings
    assert all(
        np.allclose(actual[key], vector, atol=1e-5) for key, vector in users.items()
    )


def test_save_and_load_preserve_settings_and_predictions(spark, odd_dir, tmp_path):
    ratings_df = filter_usable_ratings(read_table(spark, odd_dir, "ratings")).filter(
        "rating <= 10"
    )
    model = TrainingSet(ratings_df).fit(FitSettings(rank=3, iterations=2, seed=9))
    model.save(Store(spark, tmp_path))
    loaded = RatingModel.load(Store(spark, tmp_path))
    assert loaded.settings == model.settings
    assert_rows(loaded.predict(ratings_df), collect_rows(model.predict(ratings_df)))


def test_requested_users_get_top_ten_movies_with_titles(spark, sample_dir, tmp_path):
    paths = [
        table_path(sample_dir, name) for name in ("ratings", "movies", "user_requests")
    ]
    store = recommender.recommend_to_users(
        spark, *paths[:2], str(tmp_path), [1, -7], paths[2]
    )
    model = RatingModel.load(store)
    rows = collect_rows(store.read(recommender.RECOMMENDATIONS))
    requested_ids = {
        1,
        *(request["user_id"] for request in read_rows(sample_dir, "user_requests")),
    }
    users = {
        user: vector
        for user, vector in collect_factor_vectors(model.users).items()
        if user in requested_ids
    }
    assert_top_k_matches_brute_force(
        [(u, rank, m, s) for u, rank, m, _, s in rows],
        users,
        collect_factor_vectors(model.movies),
    )
    titles = {
        movie["movie_id"]: movie["title"] for movie in read_rows(sample_dir, "movies")
    }
    assert all(title == titles.get(movie) for _, _, movie, title, _ in rows)
    assert (
        compute_lift(
            [row[2] for row in rows],
            compute_mean_ratings(read_rating_triples(sample_dir, RAW_RATINGS), 1),
        )
        >= 0.1
    )


def test_unseen_recommendations_exclude_rated_movies(spark, nightly, sample_dir):
    data_dir, model_dir, users, movies = nightly
    ratings = read_rating_triples(data_dir, CURRENT_RATINGS)
    rows = collect_rows(
        recommender.recommend_unseen(spark, model_dir).read(recommender.RECOMMENDATIONS)
    )
    assert_top_k_matches_brute_force(
        rows, users, movies, {(user, movie) for user, movie, _ in ratings}
    )
    if data_dir == sample_dir:
        assert (
            compute_lift([row[2] for row in rows], compute_mean_ratings(ratings, 1))
            >= 0.4
        )


def test_audiences_exclude_existing_raters(spark, nightly, sample_dir):
    data_dir, model_dir, users, movies = nightly
    ratings = read_rating_triples(data_dir, CURRENT_RATINGS)
    rows = collect_rows(
        recommender.write_movie_audiences(spark, model_dir).read(recommender.AUDIENCES)
    )
    assert_top_k_matches_brute_force(
        rows, movies, users, {(movie, user) for user, movie, _ in ratings}
    )
    if data_dir == sample_dir:
        assert (
            compute_lift([row[2] for row in rows], compute_mean_ratings(ratings, 0))
            >= 0.2
        )


def test_coverage_counts_recommendations_per_movie(spark, nightly):
    data_dir, model_dir, users, _ = nightly
    model = RatingModel.load(Store(spark, model_dir))
    recommendations = recommender.recommend_top_movies(model)
    entries = [(movie, rank) for _, rank, movie, _ in collect_rows(recommendations)]
    movie_counts = Counter(movie for movie, _ in entries)
    rank_counts = Counter(entries)
    rater_counts = Counter(
        movie for _, movie, _ in read_rating_triples(data_dir, CURRENT_RATINGS)
    )
    expected = [
        (
            m,
            rater_counts[m],
            movie_counts[m],
            rank_counts[m, 1],
            movie_counts[m] / len(users),
        )
        for m in rater_counts
    ]
    assert_rows(
        evaluation.compute_recommendation_coverage(model, recommendations), expected
    )


def test_hits_are_counted_at_every_k(spark, nightly):
    data_dir, model_dir, users, movies = nightly
    seen = {
        (user, movie)
        for user, movie, _ in read_rating_triples(data_dir, CURRENT_RATINGS)
    }
    # Twelve users have a held-out like at recommendation rank 1, 2, ... 12; one more user is unknown.
    liked = [(-77, 1)]
    for index, user in enumerate(sorted(users)[5:17]):
        ranked = sorted(
            (-users[user] @ movies[m], m) for m in movies if (user, m) not in seen
        )
        liked.append((user, ranked[index][1]))
    store = Store(spark, model_dir)
    held_out_df = create_small_dataframe(spark, liked, "user_id long, movie_id long")
    actual = evaluation.count_hits_at_k(
        RatingModel.load(store), store.read("ratings"), held_out_df
    )
    assert_rows(actual, [(k, 13, k, k / 13) for k in range(1, 11)])


def test_nearest_movies_match_cosine_similarity_of_factors(spark, nightly):
    data_dir, model_dir, _, movies = nightly
    counts = Counter(
        movie for _, movie, _ in read_rating_triples(data_dir, CURRENT_RATINGS)
    )
    unit_vectors = {
        m: vector / np.linalg.norm(vector)
        for m, vector in movies.items()
        if counts[m] >= 10
    }
    rows = collect_rows(
        recommender.find_nearest_movies(RatingModel.load(Store(spark, model_dir)))
    )
    assert_top_k_matches_brute_force(
        [row[:4] for row in rows],
        unit_vectors,
        unit_vectors,
        {(movie, movie) for movie in unit_vectors},
    )
    assert all(np.array_equal(row[4], movies[row[0]]) for row in rows)


def test_every_request_uses_model_or_popularity_fallback(spark, nightly, tmp_path):
    data_dir, model_dir, users, movies = nightly
    paths = [table_path(data_dir, name) for name in ("user_requests", "movies")]
    store = recommender.recommend_for_request_files(
        spark, model_dir, *paths, str(tmp_path)
    )
    responses = store.read(recommender.ANSWERS)
    requests = [
        tuple(request.values()) for request in read_rows(data_dir, "user_requests")
    ]
    expected = [
        (n, user, "model" if user in users else "popular", 10) for n, user in requests
    ]
    assert_rows(responses.groupBy("request_id", "user_id", "basis").count(), expected)

    personalized = responses.filter("basis = 'model'").select(
        "user_id", "place", "movie_id", "score"
    )
    requested_users = {user: users[user] for _, user in requests if user in users}
    assert_top_k_matches_brute_force(
        collect_rows(personalized.distinct()), requested_users, movies
    )
    like_counts = Counter(
        movie
        for _, movie, rating in read_rating_triples(data_dir, CURRENT_RATINGS)
        if rating > 3
    )
    top_movies = sorted(like_counts, key=lambda movie: (-like_counts[movie], movie))[
        :10
    ]
    popular = (
        responses.filter("basis = 'popular'")
        .select("place", "movie_id", "score")
        .distinct()
    )
    assert_rows(
        popular,
        [
            (rank, m, float(like_counts[m]))
            for rank, m in enumerate(top_movies, start=1)
        ],
    )


def test_fold_in_solves_new_users_and_preserves_existing_factors(
    spark, odd_dir, tmp_path
):
    model_dir = str(tmp_path)
    lines_path = table_path(odd_dir, "rating_lines")
    initial_store = recommender.train_nightly_model(
        spark, table_path(odd_dir, "ratings"), model_dir
    )
    before = RatingModel.load(initial_store)
    users = collect_factor_vectors(before.users)
    movies = collect_factor_vectors(before.movies)
    incoming_ratings = read_rating_triples(odd_dir, current_ratings_sql(VALID_RATINGS))
    new_user_ratings = [
        (u, m, rating)
        for u, m, rating in incoming_ratings
        if u not in users and m in movies
    ]

    store = recommender.fold_in_new_users(spark, lines_path, model_dir)
    assert_rows(store.read(recommender.FOLDED_IN).drop("rated_at"), new_user_ratings)
    after = RatingModel.load(
        recommender.fold_in_new_users(spark, lines_path, model_dir)
    )
    new_users = solve_user_vectors(new_user_ratings, movies, 0.1)
    actual = collect_factor_vectors(after.users)
    assert new_users and after.users.count() == len(users) + len(new_users)
    assert all(
        np.allclose(actual[user], vector, atol=1e-5)
        for user, vector in new_users.items()
    )
    assert all(np.array_equal(actual[user], vector) for user, vector in users.items())
    assert_rows(after.movies, collect_rows(before.movies))


def test_holdout_is_excluded_from_training_and_model_beats_mean_baseline(
    spark, sample_dir
):
    training = read_rating_triples(sample_dir, f"{SPLIT_RATINGS} WHERE NOT held_out")
    holdout = evaluation.Holdout(read_table(spark, sample_dir, "ratings"))
    assert_rows(holdout.training.ratings, training)

    result = evaluation.rating_holdout_predictions(spark, sample_dir)
    mean = fmean(rating for *_, rating in training)
    known_movies = {movie for _, movie, _ in training}
    held_out = read_rating_triples(sample_dir, f"{SPLIT_RATINGS} WHERE held_out")
    assert_rows(
        result.drop("prediction"),
        [(*row, mean, row[1] not in known_movies) for row in held_out],
    )
    rows = collect_rows(result.select("rating", "is_cold", "prediction"))
    assert all(pred is None if is_cold else 1 <= pred <= 5 for _, is_cold, pred in rows)
    scored = [(rating, pred) for rating, is_cold, pred in rows if not is_cold]
    assert sum((r - pred) ** 2 for r, pred in scored) < sum(
        (r - mean) ** 2 for r, _ in scored
    )


def test_grid_search_saves_model_with_lowest_rmse(spark, sample_dir, tmp_path):
    store = evaluation.run_grid_search(
        spark, table_path(sample_dir, "ratings"), str(tmp_path)
    )
    rows = store.read(evaluation.SEARCH_TABLE).collect()
    model = RatingModel.load(store)
    assert sorted(row[:2] for row in rows) == [
        (r, p) for r in (5, 10) for p in (1, 10, 30)
    ]
    (best,) = [row for row in rows if row.is_best]
    assert best.rmse == min(row.rmse for row in rows) < best.baseline_rmse
    assert model.settings.rank == best.factor_rank
    assert model.settings.regularization == best.reg_pct / 100

    users = collect_factor_vectors(model.users)
    movies = collect_factor_vectors(model.movies)
    held_out = read_rating_triples(sample_dir, f"{SPLIT_RATINGS} WHERE held_out")
    errors = [
        np.clip(users[u] @ movies[m], 1, 5) - r for u, m, r in held_out if m in movies
    ]
    assert best.scored == len(errors)
    assert best.rmse == pytest.approx(np.sqrt(np.mean(np.square(errors))))


@pytest.mark.parametrize(
    "report",
    [
        recommender.recommend_movies,
        recommender.rating_factors,
        recommender.recommend_unseen_all_users,
        recommender.recommend_with_fallback,
        recommender.movie_audiences,
        recommender.similar_movies_by_factors,
        recommender.new_user_fold_in,
        evaluation.rating_holdout_predictions,
        evaluation.recommendation_coverage,
    ],
    ids=lambda report: report.__name__,
)
def test_reports_are_finite_for_edge_cases_and_empty_for_empty_input(
    spark, odd_dir, empty_dir, report
):
    rows = collect_rows(report(spark, odd_dir))
    numbers = [
        value for row in rows for value in row if isinstance(value, float | list)
    ]
    assert numbers and np.isfinite(np.hstack(numbers)).all()
    assert_rows(report(spark, empty_dir), [])


def test_hit_rate_evaluates_every_positive_held_out_rating(
    spark, sample_dir, empty_dir
):
    liked = read_rating_triples(
        sample_dir, f"{SPLIT_RATINGS} WHERE held_out AND rating > 3"
    )
    param_grid = [(percent, k) for percent in (0, 1, 5) for k in range(1, 11)]
    rows = sorted(collect_rows(evaluation.rating_model_hit_rate(spark, sample_dir)))
    assert [row[:3] for row in rows] == [(*params, len(liked)) for params in param_grid]
    hits = {(percent, k): hit_count for percent, k, _, hit_count, _ in rows}
    assert hits[0, 10] < hits[1, 10] < hits[5, 10]
    expected_for_empty = [(*params, 0, 0, None) for params in param_grid]
    assert_rows(evaluation.rating_model_hit_rate(spark, empty_dir), expected_for_empty)


def test_grid_search_returns_null_metrics_for_empty_input(spark, empty_dir):
    expected = [
        (r, p, 0, None, None, (r, p) == (5, 1)) for r in (5, 10) for p in (1, 10, 30)
    ]
    assert_rows(evaluation.rating_model_search(spark, empty_dir), expected)
