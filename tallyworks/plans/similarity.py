"""Find similar movies using cosine similarity of good co-ratings and genre overlap.

Ratings are not deduplicated, so a user who rated one movie twice and another three times adds six
rating pairs. To avoid enumerating them, ratings are first aggregated into one user-movie cell
holding the count, sum and sum of squares. Each pair's sums are then derived from its two cells.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.genres import genre_mask, genre_overlap, known_genre_mask
from tallyworks.functions.scores import round_score, cosine
from tallyworks.operators.cooccurrence import cooccurrence
from tallyworks.operators.joins import join_lookup
from tallyworks.operators.pairs import (
    ITEM_PAIR_COLUMNS,
    symmetrize_pairs,
    generate_tiled_pairs,
    join_pair_details,
)
from tallyworks.operators.ranking import top_n_per_group
from tallyworks.plans.ratings import (
    DEFAULT_TOP_N,
    RATING_KEY,
    good_ratings,
    find_most_rated_movie,
    filter_usable_ratings,
    with_titles,
)
from tallyworks.sources.feeds import MOVIES, RATINGS
from tallyworks.sources.tables import read_table, create_small_dataframe, table_path
from tallyworks.storage.scratch import materialize, new_scratch_folder
from tallyworks.storage.store import Replace, Store

SIMILAR_TABLE = "similar"
PAIR_COLUMNS = ("movie1", "movie2")
DIRECTED_PAIR_COLUMNS = ("movie_id", "similar_id")
SIMILAR_MOVIE_COLUMNS = (
    "place",
    "similar_id",
    "similar_title",
    "score",
    "num_pairs",
    "genre_overlap",
)
CELL_SUM_COLUMNS = ("count", "total", "squares")
# Maps each pair aggregate to the two cell columns, one per movie, whose product is summed over users.
PAIR_PRODUCTS = {
    "num_pairs": ("count", "count"),
    "sum_xy": ("total", "total"),
    "sum_xx": ("squares", "count"),
    "sum_yy": ("count", "squares"),
}
PAIR_SUM_COLUMNS = tuple(PAIR_PRODUCTS)
# Up to this many duplicate ratings are paired as a single chunk.
MIN_COPIES_PER_CHUNK = 16


@dataclass(frozen=True)
class SimilarityThresholds:
    """Exclusive lower bounds on the score, co-rating count and genre overlap of similar movies."""

    score: float = 0.97
    pairs: int = 100
    genres: int = 2

    def passed(self) -> Column:
        """Return whether a scored pair exceeds all three thresholds."""
        return (
            (F.col("num_pairs") > self.pairs)
            & (F.col("genre_overlap") > self.genres)
            & (round_score("score") > self.score)
        )


def aggregate_rating_cells(ratings: DataFrame) -> DataFrame:
    """Compute the count, sum and sum of squares of ratings for each user and movie."""
    rating = F.col("rating").cast("double")
    return ratings.groupBy(RATING_KEY).agg(
        F.count("*").alias("count"),
        F.sum(rating).alias("total"),
        F.sum(rating * rating).alias("squares"),
    )


def pair_score() -> Column:
    """Compute a movie pair's cosine similarity from its ``PAIR_SUM_COLUMNS``."""
    return cosine(F.col("sum_xy"), F.col("sum_xx"), F.col("sum_yy"))


def pair_sums(cells: DataFrame) -> DataFrame:
    """Compute ``PAIR_SUM_COLUMNS`` and the cosine ``score`` for each co-rated pair in ``cells``."""
    sums = cooccurrence(cells, "user_id", "movie_id", PAIR_PRODUCTS)
    return sums.select(*ITEM_PAIR_COLUMNS, *PAIR_SUM_COLUMNS, pair_score()).toDF(
        *PAIR_COLUMNS, *PAIR_SUM_COLUMNS, "score"
    )


def _score_pairs(ratings: DataFrame) -> DataFrame:
    cells = materialize(aggregate_rating_cells(ratings), "cells")
    return pair_sums(cells).select(*PAIR_COLUMNS, "score", "num_pairs")


def _genre_masks(
    movies: DataFrame, mask: Column, overlap_threshold: int | None
) -> DataFrame:
    """Return genre bitmasks, limited to movies with over ``overlap_threshold`` genres if set."""
    masks = movies.select("movie_id", mask.alias("mask"))
    return (
        masks
        if overlap_threshold is None
        else masks.filter(F.bit_count("mask") > overlap_threshold)
    )


def _with_genre_overlap(
    pairs: DataFrame, pair_columns: tuple[str, str], masks: DataFrame
) -> DataFrame:
    overlap = genre_overlap(F.col("mask1"), F.col("mask2")).alias("genre_overlap")
    return join_pair_details(pairs, pair_columns, masks, "movie_id").select(
        *pairs.columns, overlap
    )


def compute_cosine_pairs(ratings: DataFrame) -> DataFrame:
    """Compute ``score`` and ``num_pairs`` for each co-rated movie pair, including low ratings."""
    return _score_pairs(filter_usable_ratings(ratings))


def compute_genre_pairs(
    ratings: DataFrame,
    movies: DataFrame,
    overlap_threshold: int | None = None,
    null_flag_is_zero: bool = False,
) -> DataFrame:
    """Compute ``score``, ``num_pairs`` and ``genre_overlap`` for known movies with good co-ratings.

    A null genre flag makes the overlap null unless ``null_flag_is_zero`` is set. If given, pairs
    must exceed ``overlap_threshold``, and movies with too few genres are pruned before pairing.
    """
    mask = genre_mask() if null_flag_is_zero else known_genre_mask()
    masks = _genre_masks(movies, mask, overlap_threshold)
    positive_ratings = good_ratings(ratings)
    if overlap_threshold is None:
        return _with_genre_overlap(_score_pairs(positive_ratings), PAIR_COLUMNS, masks)
    pairs = _score_pairs(
        join_lookup(positive_ratings, masks.select("movie_id"), "movie_id")
    )
    return _with_genre_overlap(pairs, PAIR_COLUMNS, masks).filter(
        F.col("genre_overlap") > overlap_threshold
    )


def generate_good_rating_pairs(ratings: DataFrame) -> DataFrame:
    """Return one row per pair of good ratings that a user gave to different movies.

    Duplicates are collapsed into a row with a count and exploded after pairing. To mitigate skew,
    a large group of n duplicates is split into about sqrt(n) chunks, spreading output across tasks.
    """
    occurrences = F.col("copies")
    chunk_size = F.greatest(F.ceil(F.sqrt(occurrences)), F.lit(MIN_COPIES_PER_CHUNK))
    chunks = (
        good_ratings(ratings)
        .groupBy(*RATING_KEY, "rating")
        .agg(F.count("*").alias("copies"))
        .withColumn(
            "taken", F.explode(F.sequence(F.lit(0), occurrences - 1, chunk_size))
        )
        .withColumn("copies", F.least(chunk_size, occurrences - F.col("taken")))
    )
    return (
        generate_tiled_pairs(materialize(chunks, "pieces"), "user_id", "movie_id")
        .withColumn("copy1", F.explode(F.sequence(F.lit(1), "a.copies")))
        .withColumn("copy2", F.explode(F.sequence(F.lit(1), "b.copies")))
        .select("user_id", "a.movie_id", "b.movie_id", "a.rating", "b.rating")
        .toDF("user_id", *PAIR_COLUMNS, "rating1", "rating2")
    )


def find_similar_to_movie(
    ratings: DataFrame,
    movies: DataFrame,
    target_id: int | None,
    thresholds: SimilarityThresholds = SimilarityThresholds(),
    count: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Return the movies most similar to ``target_id``, with both movies' titles.

    Only the target's cells are joined to each user's other cells, and only for movies with enough
    genre overlap, so the cost is linear in a small subset of the ratings.
    """
    is_target = F.col("movie_id") == F.lit(target_id)
    target_row = movies.filter(is_target).select("title", known_genre_mask()).first()
    target_title, target_mask = target_row or (None, None)
    overlap = genre_overlap(known_genre_mask(), F.lit(target_mask).cast("int")).alias(
        "genre_overlap"
    )
    eligible_movies = movies.filter(~is_target).select("movie_id", "title", overlap)
    eligible_movies = eligible_movies.filter(F.col("genre_overlap") > thresholds.genres)

    positive_ratings = good_ratings(ratings)
    target_cells = aggregate_rating_cells(positive_ratings.filter(is_target)).alias(
        "target"
    )
    other_cells = aggregate_rating_cells(
        join_lookup(positive_ratings, eligible_movies.select("movie_id"), "movie_id")
    )
    sum_exprs = (
        F.sum(F.col(f"target.{target_column}") * F.col(f"other.{other_column}")).alias(
            name
        )
        for name, (target_column, other_column) in PAIR_PRODUCTS.items()
    )
    candidates = (
        target_cells.join(other_cells.alias("other"), "user_id")
        .groupBy(F.col("target.movie_id").alias("target_id"), "other.movie_id")
        .agg(*sum_exprs)
        .withColumns(
            {"score": pair_score(), "target_title": F.lit(target_title).cast("string")}
        )
        .join(eligible_movies, "movie_id")
        .filter(thresholds.passed())
        .withColumnsRenamed({"movie_id": "similar_id", "title": "similar_title"})
    )
    top_movies = top_n_per_group(
        candidates, ["target_id"], similarity_sort_order("score"), count
    )
    return top_movies.select(
        "target_id", "target_title", *SIMILAR_MOVIE_COLUMNS
    ).orderBy("place")


def find_similar_for_all_movies(
    ratings: DataFrame,
    movies: DataFrame,
    thresholds: SimilarityThresholds = SimilarityThresholds(),
    count: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Return each movie's most similar movies, with titles, omitting movies with no matches."""
    candidates = compute_genre_pairs(ratings, movies, thresholds.genres).filter(
        thresholds.passed()
    )
    top_movies = with_titles(
        _top_pairs_per_movie(candidates, "score", count),
        movies,
        "similar_id",
        "similar_title",
    )
    return top_movies.select("movie_id", *SIMILAR_MOVIE_COLUMNS)


def similarity_sort_order(score_column: str) -> list[Column | str]:
    """Return the sort order for similar movies: rounded score descending, then ID ascending."""
    return [round_score(score_column).desc(), "similar_id"]


def _top_pairs_per_movie(pairs: DataFrame, score_column: str, count: int) -> DataFrame:
    """Return the top ``count`` pairs per movie. Each pair is a candidate for both its movies."""
    candidates = symmetrize_pairs(pairs, PAIR_COLUMNS, DIRECTED_PAIR_COLUMNS)
    return top_n_per_group(
        candidates, ["movie_id"], similarity_sort_order(score_column), count
    )


def rank_with_genre_boost(
    ratings: DataFrame,
    movies: DataFrame,
    pair_threshold: int = 10,
    genre_weight: float = 0.1,
    count: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Return each movie's top matches, scaling scores by ``1 + genre_weight * genre_overlap``."""
    candidates = (
        compute_genre_pairs(ratings, movies, null_flag_is_zero=True)
        .filter(F.col("num_pairs") > pair_threshold)
        .withColumn(
            "boosted_score",
            F.col("score") * (1 + genre_weight * F.col("genre_overlap")),
        )
    )
    return _top_pairs_per_movie(candidates, "boosted_score", count).select(
        "movie_id",
        "place",
        "similar_id",
        "score",
        "num_pairs",
        "genre_overlap",
        "boosted_score",
    )


def sweep_thresholds(
    ratings: DataFrame,
    movies: DataFrame,
    score_pct_thresholds: Sequence[int] = (97, 98, 99),
    pair_thresholds: Sequence[int] = (10, 50, 100),
    overlap_thresholds: Sequence[int] = (0, 1, 2),
) -> DataFrame:
    """Count the pairs and movies retained by each threshold combination, computing pairs once."""
    grid = list(product(score_pct_thresholds, pair_thresholds, overlap_thresholds))
    pass_flags = F.array(
        *(
            SimilarityThresholds(pct / 100, *other_thresholds).passed()
            for pct, *other_thresholds in grid
        )
    )
    retained_counts = (
        compute_genre_pairs(ratings, movies, min(overlap_thresholds))
        .filter(F.col("num_pairs") > min(pair_thresholds))
        .select(*PAIR_COLUMNS, F.posexplode(pass_flags).alias("choice", "passed"))
        .filter("passed")
        .select("choice", F.posexplode(F.array(*PAIR_COLUMNS)).alias("end", "movie_id"))
        .groupBy("choice")
        .agg(
            F.count_if(F.col("end") == 0).alias("kept_pairs"),
            F.count_distinct("movie_id").alias("covered_movies"),
        )
    )
    grid_df = create_small_dataframe(
        ratings.sparkSession,
        [(index, *combination) for index, combination in enumerate(grid)],
        "choice int, score_pct int, pairs_over int, overlap_over int",
    )
    return grid_df.join(retained_counts, "choice", "left").drop("choice").fillna(0)


def write_similar_movies(
    spark: SparkSession,
    ratings_path: str,
    movies_path: str,
    output_path: str,
    movie_id: int | None = None,
    thresholds: SimilarityThresholds = SimilarityThresholds(),
) -> Store:
    """Write the ten movies most similar to ``movie_id`` (default: the most rated movie)."""
    ratings = RATINGS.read(spark, ratings_path)
    movies = MOVIES.read_current(spark, movies_path)
    target_id = find_most_rated_movie(ratings) if movie_id is None else movie_id
    store = Store(spark, output_path)
    store.commit(
        {
            SIMILAR_TABLE: Replace(
                find_similar_to_movie(ratings, movies, target_id, thresholds)
            )
        }
    )
    return store


def _read_ratings_and_movies(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies")


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most rated movie's top ten matches with score, pair count and genre overlap."""
    ratings_path = table_path(data_dir, "ratings")
    movies_path = table_path(data_dir, "movies")
    store = write_similar_movies(
        spark, ratings_path, movies_path, new_scratch_folder(spark, "similar")
    )
    return store.read(SIMILAR_TABLE).orderBy("place")


def similar_movies_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most similar movies for each movie."""
    return find_similar_for_all_movies(*_read_ratings_and_movies(spark, data_dir))


def similar_movies_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's top ten matches, using genre overlap as a score boost, not a filter."""
    return rank_with_genre_boost(*_read_ratings_and_movies(spark, data_dir))


def similarity_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pairs and movies retained by each of 27 threshold combinations, for tuning."""
    return sweep_thresholds(*_read_ratings_and_movies(spark, data_dir))


def corating_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movie pairs with good ratings from the same user, including both ratings."""
    return generate_good_rating_pairs(read_table(spark, data_dir, "ratings"))


def movie_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cosine similarity and co-rating count of each co-rated movie pair."""
    return compute_cosine_pairs(read_table(spark, data_dir, "ratings"))
