"""Exact top-k dot product search between two tables of vectors.

Both tables are hash-partitioned into blocks of bounded size. A task scores one tile (a query block
against a candidate block) by matrix multiplication and emits only each query's local top k, which
are then merged. Neither table is broadcast, and other pairs are never materialized as rows.

The number of vectors in a tile is bounded, but the number of excluded pairs is not. Spark therefore
sorts the exclusions after the vectors, by query, and the task streams them in batches as it scores.
"""

import math
import sys
from collections.abc import Iterator
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.ranking import top_n_per_group
from tallyworks.session import run_concurrently, get_shuffle_partitions

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_BLOCK_ROWS = 32_768
# Approximate number of scores computed per chunk, sized to fit in the CPU cache.
SCORES_PER_CHUNK = 1 << 17
# Tiles with this few scores are not split further just to increase parallelism.
MIN_TILE_SCORES = 1 << 22
# Above this replication factor, repartition first so a few scan tasks do not do all the copying.
MAX_LOCAL_REPLICAS = 16

QUERY, CANDIDATE, EXCLUSION = range(3)
MATCH_SCHEMA = "query_id bigint, place int, candidate_id bigint, score double"


def top_k_matches(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    excluded: DataFrame | None = None,
    max_block_rows: int = MAX_BLOCK_ROWS,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, ``place``, ``candidate_id`` and ``score``.

    ``queries`` and ``candidates`` each have two columns: a unique id and a vector. Both are
    counted first, so pass materialized DataFrames. ``excluded`` holds any number of pairs that
    must not match, as two columns: query id and candidate id. Ties are broken by the lower id.
    """
    spark = queries.sparkSession
    queries = queries.toDF("id", "vector")
    candidates = candidates.toDF("id", "vector")
    row_counts = run_concurrently(spark, [queries.count, candidates.count])
    cores = spark.sparkContext.defaultParallelism
    query_blocks, candidate_blocks = _choose_grid_size(
        *row_counts, max_block_rows, cores
    )

    def assign_tiles(
        df: DataFrame, role: int, query_key: str | None, candidate_key: str | None
    ) -> DataFrame:
        replicas = (1 if query_key else query_blocks) * (
            1 if candidate_key else candidate_blocks
        )
        if replicas > MAX_LOCAL_REPLICAS:
            df = df.repartition(min(replicas, get_shuffle_partitions(spark)), "id")
        return (
            df.withColumn("role", F.lit(role))
            .withColumn("query_block", _assign_block(query_key, query_blocks))
            .withColumn(
                "candidate_block", _assign_block(candidate_key, candidate_blocks)
            )
        )

    tiled = assign_tiles(queries, QUERY, "id", None).union(
        assign_tiles(candidates, CANDIDATE, None, "id")
    )
    tiled = tiled.withColumn("other_id", F.lit(None).cast("long"))
    if excluded is not None:
        # Use empty arrays: Spark takes quadratic time to convert a run of null arrays to Arrow.
        exclusions = excluded.toDF("id", "other_id").withColumn("vector", F.array())
        tiled = tiled.unionByName(assign_tiles(exclusions, EXCLUSION, "id", "other_id"))

    def match_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tile_batches in groupby(
            _rebatch_by_tile_and_role(batches), lambda b: b["tile"][0].as_py()
        ):
            yield from _top_k_in_tile(tile_batches, k).to_batches()

    tile_id = F.col("query_block") * candidate_blocks + F.col("candidate_block")
    matches = (
        tiled.select(
            tile_id.cast("int").alias("tile"), "role", "id", "other_id", "vector"
        )
        .repartitionById(
            min(query_blocks * candidate_blocks, get_shuffle_partitions(spark)), "tile"
        )
        .sortWithinPartitions("tile", "role", "id")
        .mapInArrow(match_tiles, MATCH_SCHEMA)
    )
    if candidate_blocks == 1:
        return matches
    return top_n_per_group(matches, ["query_id"], [F.desc("score"), "candidate_id"], k)


def _choose_grid_size(
    n_queries: int, n_candidates: int, max_block_rows: int, cores: int
) -> tuple[int, int]:
    """Choose query and candidate block counts that bound tile size and keep all cores busy."""
    query_blocks = max(1, math.ceil(n_queries / max_block_rows))
    candidate_blocks = max(1, math.ceil(n_candidates / max_block_rows))
    full_wave_tiles = math.ceil(query_blocks * candidate_blocks / cores) * cores
    n_tiles = min(full_wave_tiles, n_queries * n_candidates // MIN_TILE_SCORES)
    # Splitting the larger side further replicates only the smaller side.
    if candidate_blocks > query_blocks:
        return query_blocks, max(candidate_blocks, n_tiles // query_blocks)
    return max(query_blocks, n_tiles // candidate_blocks), candidate_blocks


def _assign_block(key: str | None, n_blocks: int) -> Column:
    """Hash ``key`` to a block id, or replicate the row to every block if ``key`` is None."""
    if key is None:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1)))
    return F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(n_blocks))


def _rebatch_by_tile_and_role(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches sorted by tile and role so that each holds a single tile and role."""
    for batch in filter(len, batches):
        changes = np.diff(batch["tile"].to_numpy()) | np.diff(batch["role"].to_numpy())
        for start, end in pairwise([0, *np.flatnonzero(changes) + 1, len(batch)]):
            yield batch[start:end]


def _split_tile(
    tile: Iterator[pa.RecordBatch],
) -> tuple[pa.Table, Iterator[pa.RecordBatch]]:
    """Split a sorted tile into a table of vectors and a lazy iterator of exclusion batches."""
    vector_batches = []
    for batch in tile:
        if batch["role"][0].as_py() == EXCLUSION:
            return pa.Table.from_batches(vector_batches, batch.schema), chain(
                [batch], tile
            )
        vector_batches.append(batch)
    return pa.Table.from_batches(vector_batches), iter([])


def _top_k_in_tile(tile: Iterator[pa.RecordBatch], k: int) -> pa.Table:
    vectors, exclusion_batches = _split_tile(tile)
    query_ids, queries = _extract_vectors(vectors, QUERY)
    candidate_ids, candidates = _extract_vectors(vectors, CANDIDATE)
    exclusions = (
        _exclusion_indices(pairs, query_ids, candidate_ids)
        for pairs in exclusion_batches
    )
    pending = next(exclusions, None)

    k = min(k, len(candidate_ids))
    top_indices = np.zeros((len(query_ids), k), dtype=np.intp)
    top_scores = np.full(top_indices.shape, -np.inf)
    chunk_rows = max(1, SCORES_PER_CHUNK // max(1, len(candidate_ids)))
    for start in range(0, len(query_ids) if k else 0, chunk_rows):
        chunk = slice(start, start + chunk_rows)
        scores = queries[chunk] @ candidates.T
        while pending is not None:
            n_in_chunk = np.searchsorted(pending[0], chunk.stop)
            scores[pending[0, :n_in_chunk] - start, pending[1, :n_in_chunk]] = -np.inf
            pending = pending[:, n_in_chunk:]
            if pending.size:
                break
            pending = next(exclusions, None)
        rows = np.arange(len(scores))
        for rank in range(k):
            best_cols = scores.argmax(axis=1)
            top_indices[chunk, rank], top_scores[chunk, rank] = (
                best_cols,
                scores[rows, best_cols],
            )
            scores[rows, best_cols] = -np.inf

    rows, ranks = np.nonzero(top_scores > -np.inf)
    return pa.table(
        {
            "query_id": query_ids[rows],
            "place": ranks.astype(np.int32) + 1,
            "candidate_id": candidate_ids[top_indices[rows, ranks]],
            "score": top_scores[rows, ranks],
        }
    )


def _extract_vectors(tile: pa.Table, role: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted ids for ``role`` in a tile and a matrix with one vector per row."""
    side = tile.filter(pc.equal(tile["role"], role)).sort_by("id")
    values = pc.list_flatten(side["vector"]).to_numpy().astype(np.float64)
    return side["id"].to_numpy(), values.reshape(len(side), -1 if len(side) else 0)


def _exclusion_indices(
    pairs: pa.RecordBatch, query_ids: np.ndarray, candidate_ids: np.ndarray
) -> np.ndarray:
    """Return the row (ascending) and column indices of the excluded pairs in the score matrix."""
    rows = pc.index_in(pairs["id"], pa.array(query_ids))
    columns = pc.index_in(pairs["other_id"], pa.array(candidate_ids))
    cells = pa.table({"row": rows, "column": columns}).drop_null()
    return np.array([cells["row"].to_numpy(), cells["column"].to_numpy()], np.intp)
