"""Persisted movie pair tables: one fully rebuilt for serving, one updated incrementally."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.cooccurrence import cooccurrence
from tallyworks.operators.joins import join_lookup, prefilter_by_keys
from tallyworks.operators.pairs import ITEM_PAIR_COLUMNS, symmetrize_pairs
from tallyworks.plans.loads import CHANGES, check_ratings
from tallyworks.plans.ratings import RATING_KEY, good_ratings
from tallyworks.plans.similarity import (
    CELL_SUM_COLUMNS,
    DIRECTED_PAIR_COLUMNS,
    PAIR_COLUMNS,
    PAIR_PRODUCTS,
    PAIR_SUM_COLUMNS,
    similarity_sort_order,
    compute_genre_pairs,
    pair_score,
    pair_sums,
    aggregate_rating_cells,
)
from tallyworks.sources.deliveries import (
    accepted,
    find_new_delivery,
    filter_rejected_lines,
    stage_checked_lines,
)
from tallyworks.sources.feeds import MOVIES, RATINGS
from tallyworks.sources.tables import table_path
from tallyworks.storage.scratch import materialize, new_scratch_folder
from tallyworks.storage.store import Append, Replace, Store, Upsert

PAIRS = "pairs"
CELLS = "cells"
PAIR_SUMS = "pair_sums"


def compute_pair_sum_deltas(stored_cells: DataFrame, new_cells: DataFrame) -> DataFrame:
    """Compute the deltas that ``new_cells`` add to each movie pair's ``PAIR_SUM_COLUMNS``.

    Only pairs involving a new cell are computed. Each delta is the updated sum minus the old sum.
    """
    existing_cells = join_lookup(
        stored_cells, new_cells.select("user_id").distinct(), "user_id"
    )
    cells = (
        existing_cells.withColumns(
            {f"old_{name}": F.col(name) for name in CELL_SUM_COLUMNS}
        )
        .unionByName(
            new_cells.withColumns(
                {f"old_{name}": F.lit(0) for name in CELL_SUM_COLUMNS}
            )
        )
        .groupBy(RATING_KEY)
        .agg(
            *(
                F.sum(prefix + name).alias(prefix + name)
                for prefix in ("", "old_")
                for name in CELL_SUM_COLUMNS
            )
        )
    )
    old_products = {
        f"old_{name}": (f"old_{a}", f"old_{b}")
        for name, (a, b) in PAIR_PRODUCTS.items()
    }
    cells = materialize(cells, "cells")
    has_new_ratings = F.col("count") > F.col("old_count")
    sums = cooccurrence(
        cells,
        "user_id",
        "movie_id",
        PAIR_PRODUCTS | old_products,
        involving=has_new_ratings,
    )
    deltas = sums.select(
        *ITEM_PAIR_COLUMNS,
        *(F.col(name) - F.col(f"old_{name}") for name in PAIR_SUM_COLUMNS),
    )
    return deltas.toDF(*PAIR_COLUMNS, *PAIR_SUM_COLUMNS)


def apply_pair_deltas(stored_sums: DataFrame, deltas: DataFrame) -> DataFrame:
    """Return each pair in ``deltas`` with new sums and score, plus old ``num_pairs`` and score."""
    old_names = {name: f"old_{name}" for name in (*PAIR_SUM_COLUMNS, "score")}
    old_sums = prefilter_by_keys(
        stored_sums, deltas.select(*PAIR_COLUMNS)
    ).withColumnsRenamed(old_names)
    return (
        deltas.join(old_sums, list(PAIR_COLUMNS), "left")
        .fillna({old_names[name]: 0 for name in PAIR_SUM_COLUMNS})
        .withColumns(
            {name: F.col(name) + F.col(old_names[name]) for name in PAIR_SUM_COLUMNS}
        )
        .select(
            *PAIR_COLUMNS,
            "old_num_pairs",
            "old_score",
            *PAIR_SUM_COLUMNS,
            pair_score().alias("score"),
        )
    )


def build_pair_table(
    spark: SparkSession, ratings_path: str, movies_path: str, output_path: str
) -> Store:
    """Overwrite the pair table with all scored pairs, without applying thresholds."""
    pairs = compute_genre_pairs(
        RATINGS.read(spark, ratings_path), MOVIES.read_current(spark, movies_path)
    )
    store = Store(spark, output_path)
    store.commit({PAIRS: Replace(pairs)})
    return store


def read_movie_pairs(store: Store, movie_id: int) -> DataFrame:
    """Read one movie's pairs from the :func:`build_pair_table` output, highest score first."""
    pairs = store.read(PAIRS).filter(
        (F.col("movie1") == movie_id) | (F.col("movie2") == movie_id)
    )
    movie_pairs = symmetrize_pairs(pairs, PAIR_COLUMNS, DIRECTED_PAIR_COLUMNS).filter(
        F.col("movie_id") == movie_id
    )
    return movie_pairs.orderBy(similarity_sort_order("score"))


def store_pair_sums(spark: SparkSession, ratings_path: str, output_path: str) -> Store:
    """Initialize the cell and pair sum tables maintained by :func:`refresh_pair_sums`."""
    cells = materialize(
        aggregate_rating_cells(good_ratings(RATINGS.read(spark, ratings_path))), "cells"
    )
    store = Store(spark, output_path)
    store.start({CELLS: cells, PAIR_SUMS: pair_sums(cells)})
    return store


def refresh_pair_sums(spark: SparkSession, input_path: str, output_path: str) -> Store:
    """Merge each new rating file into the stored pairs exactly once, matching a full rebuild.

    The ``changes`` table is overwritten with the affected pairs and their old and new values.
    """
    store = Store(spark, output_path)
    delivery = find_new_delivery(store, RATINGS, input_path)
    checked_lines = stage_checked_lines(
        check_ratings(delivery.lines), RATINGS.schema.names
    )
    new_cells = aggregate_rating_cells(good_ratings(accepted(checked_lines)))
    deltas = materialize(compute_pair_sum_deltas(store.read(CELLS), new_cells), "added")
    updated_pairs = materialize(
        apply_pair_deltas(store.read(PAIR_SUMS), deltas), "pairs"
    )
    writes = {
        CELLS: Append(new_cells),
        PAIR_SUMS: Upsert(
            updated_pairs.select(*PAIR_COLUMNS, *PAIR_SUM_COLUMNS, "score"),
            PAIR_COLUMNS,
        ),
        CHANGES: Replace(
            updated_pairs.select(
                *PAIR_COLUMNS, "old_num_pairs", "old_score", "num_pairs", "score"
            )
        ),
    }
    delivery.commit(writes, filter_rejected_lines(checked_lines))
    return store


def movie_similarity_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the full pair table used to serve similar-movie lookups."""
    ratings_path = table_path(data_dir, "ratings")
    movies_path = table_path(data_dir, "movies")
    return build_pair_table(
        spark, ratings_path, movies_path, new_scratch_folder(spark, "pairs")
    ).read(PAIRS)


def similarity_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new values of the pairs changed by the incoming ratings."""
    store_path = new_scratch_folder(spark, "pairs")
    store_pair_sums(spark, table_path(data_dir, "ratings"), store_path)
    return refresh_pair_sums(
        spark, table_path(data_dir, "rating_lines"), store_path
    ).read(CHANGES)
