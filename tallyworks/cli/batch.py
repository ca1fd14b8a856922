"""Subcommands for the batch jobs."""

import datetime
from argparse import Namespace

from pyspark.sql import SparkSession

from tallyworks.cli.commands import (
    INPUT,
    MODEL,
    MOVIES,
    OUTPUT,
    RATINGS,
    Argument,
    Commands,
    argument,
    number,
    path,
    switch,
)
from tallyworks.operators.factorization import FitSettings
from tallyworks.plans import (
    evaluation,
    houses,
    loads,
    pair_tables,
    people,
    recommender,
    similarity,
    spend,
    weblogs,
)
from tallyworks.storage.store import Store

commands = Commands()

SEED = number("--seed", 1, "seed of all random choices")

LOADERS = {
    "orders": loads.load_orders,
    "ratings": loads.load_ratings,
    "movies": loads.load_movies,
    "sales": loads.load_sales,
}
# Maps each table kind to its (initial load, incremental merge) jobs.
INCREMENTAL_TABLES = {
    "totals": (spend.store_totals, spend.merge_order_files),
    "people": (people.store_people, people.merge_profiles),
    "ratings": (loads.store_current_ratings, loads.merge_ratings),
    "movies": (loads.store_movies, loads.merge_movies),
    "pairs": (pair_tables.store_pair_sums, pair_tables.refresh_pair_sums),
}
INCREMENTAL_TABLE_KIND = argument(
    "kind", "what the stored table holds", choices=INCREMENTAL_TABLES
)


def _fit_arguments(defaults: FitSettings) -> list[Argument]:
    return [
        number("--rank", defaults.rank, "length of each factor vector"),
        number("--iterations", defaults.iterations, "passes of the solver"),
        number(
            "--regularization",
            defaults.regularization,
            "penalty per rating on a vector",
        ),
        SEED,
    ]


def _fit_settings(args: Namespace) -> FitSettings:
    return FitSettings(args.rank, args.iterations, args.regularization, args.seed)


@commands.command(
    INPUT, OUTPUT, switch("--strict", "fail on a bad line, not quarantine it")
)
def spend_lines(spark: SparkSession, args: Namespace) -> Store:
    """Compute total spend per customer from order lines parsed by field position."""
    return spend.total_order_lines(spark, args.input, args.output, args.strict)


@commands.command(INPUT, OUTPUT)
def spend_records(spark: SparkSession, args: Namespace) -> Store:
    """Compute total spend per customer, to the cent, from order files read with a schema."""
    return spend.total_order_records(spark, args.input, args.output)


@commands.command(INPUT, OUTPUT)
def friends(spark: SparkSession, args: Namespace) -> Store:
    """Compute the average number of friends by age."""
    return people.write_friend_averages(spark, args.input, args.output)


@commands.command(
    argument("feed", "what the files hold", choices=LOADERS), INPUT, OUTPUT
)
def load(spark: SparkSession, args: Namespace) -> Store:
    """Load input files into a typed table."""
    return LOADERS[args.feed](spark, args.input, args.output)


@commands.command(INCREMENTAL_TABLE_KIND, INPUT, OUTPUT)
def start(spark: SparkSession, args: Namespace) -> Store:
    """Run the initial load of an incremental table."""
    initial_load, _ = INCREMENTAL_TABLES[args.kind]
    return initial_load(spark, args.input, args.output)


@commands.command(INCREMENTAL_TABLE_KIND, INPUT, OUTPUT)
def merge(spark: SparkSession, args: Namespace) -> Store:
    """Merge new input files into an incremental table."""
    _, merge_files = INCREMENTAL_TABLES[args.kind]
    return merge_files(spark, args.input, args.output)


@commands.command(
    RATINGS,
    MOVIES,
    OUTPUT,
    argument(
        "--movie",
        "the movie's id; without it, the most rated movie",
        type=int,
        metavar="ID",
    ),
    number(
        "--score-over",
        similarity.SimilarityThresholds.score,
        "cosine that a pair must exceed",
    ),
    number(
        "--pairs-over",
        similarity.SimilarityThresholds.pairs,
        "co-ratings that a pair must exceed",
    ),
    number(
        "--genres-over",
        similarity.SimilarityThresholds.genres,
        "shared genres that a pair must exceed",
    ),
)
def similar(spark: SparkSession, args: Namespace) -> Store:
    """List the ten movies most similar to a given movie."""
    thresholds = similarity.SimilarityThresholds(
        args.score_over, args.pairs_over, args.genres_over
    )
    return similarity.write_similar_movies(
        spark, args.ratings, args.movies, args.output, args.movie, thresholds
    )


@commands.command(RATINGS, MOVIES, OUTPUT)
def pair_table(spark: SparkSession, args: Namespace) -> Store:
    """Build the table of all movie pairs with score, strength and genre overlap."""
    return pair_tables.build_pair_table(spark, args.ratings, args.movies, args.output)


@commands.command(
    RATINGS,
    MOVIES,
    OUTPUT,
    argument(
        "--users",
        "the users to recommend to",
        type=int,
        nargs="+",
        default=[],
        metavar="ID",
    ),
    argument("--requests", "a table or files of request and user ids", metavar="PATH"),
    *_fit_arguments(recommender.QUICK_FIT_SETTINGS),
)
def recommend(spark: SparkSession, args: Namespace) -> Store:
    """Train a model and recommend ten movies, with titles, to each of the given users."""
    return recommender.recommend_to_users(
        spark,
        args.ratings,
        args.movies,
        args.output,
        args.users,
        args.requests,
        _fit_settings(args),
    )


@commands.command(RATINGS, MODEL, *_fit_arguments(recommender.NIGHTLY_FIT_SETTINGS))
def train_model(spark: SparkSession, args: Namespace) -> Store:
    """Fit the nightly rating model on the current ratings and save it."""
    return recommender.train_nightly_model(
        spark, args.ratings, args.model, _fit_settings(args)
    )


@commands.command(
    MODEL, number("--min-ratings", 1, "ratings that a movie needs to be offered")
)
def recommend_unseen(spark: SparkSession, args: Namespace) -> Store:
    """Recommend ten unrated movies per user using a nightly model."""
    return recommender.recommend_unseen(spark, args.model, args.min_ratings)


@commands.command(MODEL)
def audiences(spark: SparkSession, args: Namespace) -> Store:
    """Recommend ten likely new viewers per movie using a nightly model."""
    return recommender.write_movie_audiences(spark, args.model)


@commands.command(MODEL, path("--requests", "request and user ids"), MOVIES, OUTPUT)
def answer(spark: SparkSession, args: Namespace) -> Store:
    """Serve requests from a nightly model, using top-rated movies for cold-start users."""
    return recommender.recommend_for_request_files(
        spark, args.model, args.requests, args.movies, args.output
    )


@commands.command(INPUT, MODEL)
def fold_in(spark: SparkSession, args: Namespace) -> Store:
    """Fold new users from rating files into a nightly model without retraining it."""
    return recommender.fold_in_new_users(spark, args.input, args.model)


@commands.command(RATINGS, OUTPUT, SEED)
def search_model(spark: SparkSession, args: Namespace) -> Store:
    """Grid-search rank and regularization on held-out ratings and save the best model."""
    return evaluation.run_grid_search(spark, args.ratings, args.output, seed=args.seed)


@commands.command(
    INPUT, OUTPUT, SEED, number("--test-share", 0.5, "share of sales held out")
)
def predict_prices(spark: SparkSession, args: Namespace) -> Store:
    """Fit a regression tree on a training split of sales and predict prices for the test split."""
    return houses.predict_prices(
        spark, args.input, args.output, args.seed, args.test_share
    )


@commands.command(
    INPUT, MODEL, SEED, number("--max-depth", 5, "levels of splits in the tree")
)
def train_tree(spark: SparkSession, args: Namespace) -> Store:
    """Fit the price regression tree on all sales and save it."""
    return houses.train_price_tree(
        spark, args.input, args.model, args.max_depth, args.seed
    )


@commands.command(
    INPUT,
    OUTPUT,
    argument(
        "--dates",
        "the UTC dates to replace; without them, all that occur",
        type=datetime.date.fromisoformat,
        nargs="+",
        default=[],
        metavar="YYYY-MM-DD",
    ),
)
def backfill(spark: SparkSession, args: Namespace) -> Store:
    """Backfill request counts by event time from stored access logs."""
    return weblogs.backfill_counts(spark, args.input, args.output, args.dates)
