"""The rating model: alternating least squares for any number of 64-bit ids and any skew.

Users are hashed into blocks, and ratings stay with their users. A movie's normal equations are sums
over its raters, so each block sends one partial sum for each of its movies, and the solved vector
comes back to the blocks that sent one. A movie that everyone rates thus costs one message per
block, and the result is that of solving every vector in one place. Several models can be fitted in
the same passes, with their numbers side by side in each message.
"""

import math
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyworks.functions.scores import dot
from tallyworks.operators.joins import join_lookup
from tallyworks.session import run_concurrently, get_shuffle_partitions
from tallyworks.storage.scratch import materialize
from tallyworks.storage.store import Change, Replace, Store

# The task code travels with the job, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

USER, MOVIE = "user_id", "movie_id"
USER_FACTORS = "user_factors"
MOVIE_FACTORS = "movie_factors"

# A block holds between these numbers of ratings, aiming at one block for each core.
MIN_BLOCK_RATINGS = 75_000
MAX_BLOCK_RATINGS = 1_000_000
# A task forms the equations of this many ratings at a time, however large its block is.
SLAB_RATINGS = 8192
# Solving movies from finished sums is the lighter half, and needs fewer tasks.
USER_BLOCKS_PER_MOVIE_BLOCK = 4
# The plan is written out after this many iterations, so that a lost executor repeats no more.
ITERATIONS_PER_PLAN = 5

# For the ``block`` that receives it: some movies, and a row of doubles for each, packed.
_MESSAGE_SCHEMA = "block int, sender int, ids binary, numbers binary"


@dataclass(frozen=True)
class FitSettings:
    """How a model is fitted. A vector's penalty is ``regularization`` times its rating count."""

    rank: int = 10
    iterations: int = 10
    regularization: float = 0.1
    seed: int = 1


@dataclass(frozen=True)
class RatingModel:
    """Two stored tables of id, ``rating_count`` and ``factors``. A prediction is a dot product."""

    users: DataFrame
    movies: DataFrame
    settings: FitSettings

    @classmethod
    def load(cls, store: Store) -> "RatingModel":
        """The model last saved in ``store``."""
        users = store.read(USER_FACTORS)
        movies = store.read(MOVIE_FACTORS)
        return cls(users, movies, FitSettings(**store.notes["settings"]))

    def save(self, store: Store, **other_tables: Change) -> None:
        """Publish factors, settings and ``other_tables`` as the store's next ``edition``."""
        factors = {
            USER_FACTORS: Replace(self.users),
            MOVIE_FACTORS: Replace(self.movies),
        }
        edition = store.notes.get("edition", 0) + 1
        store.commit(
            factors | other_tables, settings=asdict(self.settings), edition=edition
        )

    def with_known_movies(self, min_ratings: float) -> "RatingModel":
        """This model without the movies of fewer ratings, whose factors are mostly noise."""
        return replace(
            self, movies=self.movies.filter(F.col("rating_count") >= min_ratings)
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add both sides' factors and the unclipped ``prediction``, null if either is unknown."""
        users = self.users.select(USER, F.col("factors").alias(USER_FACTORS))
        movies = self.movies.select(MOVIE, F.col("factors").alias(MOVIE_FACTORS))
        both = join_lookup(
            join_lookup(pairs, users, USER, "left"), movies, MOVIE, "left"
        )
        prediction = dot(F.col(USER_FACTORS), F.col(MOVIE_FACTORS), self.settings.rank)
        return both.withColumn("prediction", prediction)


class TrainingSet:
    """Ratings made ready for the solver once, so that any number of models can be fitted.

    ``ratings`` has non-null ``user_id``, ``movie_id`` and ``rating``, and is read once. Repeats are
    added up, so a user has one row for each movie at most.
    """

    def __init__(self, ratings: DataFrame, max_block_ratings: int = MAX_BLOCK_RATINGS):
        self.ratings = ratings.select(USER, MOVIE, "rating")
        pairs = self.ratings.groupBy(
            *(F.col(key).cast("long").alias(key) for key in (USER, MOVIE))
        )
        total = F.sum(F.col("rating").cast("double")).alias("total")
        self._cells = materialize(
            pairs.agg(F.count("*").alias("count"), total), "cells"
        )
        size = self._cells.count()
        cores = ratings.sparkSession.sparkContext.defaultParallelism
        for_all_cores = min(cores, math.ceil(size / MIN_BLOCK_RATINGS))
        self._blocks = max(1, for_all_cores, math.ceil(size / max_block_ratings))

    def fit(
        self, settings: FitSettings, start_users: DataFrame | None = None
    ) -> RatingModel:
        """Fit a model: each iteration solves all movies and then all users.

        Users begin with their ``factors`` in ``start_users``, or else with a random vector that
        depends only on their id and the seed.
        """
        return self.fit_together([settings], start_users)[0]

    def fit_together(
        self, models: Sequence[FitSettings], start_users: DataFrame | None = None
    ) -> list[RatingModel]:
        """:meth:`fit` for ``models`` of equally many iterations, in the stages that one takes."""
        iterations = models[0].iterations
        if iterations < 1 or any(
            settings.iterations != iterations for settings in models
        ):
            raise ValueError(
                "at least one iteration is needed, and equally many for all models"
            )
        if start_users is None:
            no_factors = F.array().cast("array<float>").alias("factors")
            start_users = self._cells.select(USER, no_factors).limit(0)
        by_user = self._grouped(self._cells, USER)
        known = self._grouped(start_users.select(USER, "factors"), USER)
        movie_blocks = math.ceil(self._blocks / USER_BLOCKS_PER_MOVIE_BLOCK)
        for done in range(1, iterations + 1):
            send = _make_sum_sender(models, movie_blocks, is_first=done == 1)
            sums = by_user.cogroup(known).applyInArrow(send, _MESSAGE_SCHEMA)
            solved = self._grouped(sums).applyInArrow(
                _make_movie_solver(models), _MESSAGE_SCHEMA
            )
            if done % ITERATIONS_PER_PLAN == 0 or done == iterations:
                solved = materialize(solved, "movie-vectors")
            known = self._grouped(solved)

        movies = solved.groupBy("sender").applyInArrow(
            _movie_factors, _factor_schema(MOVIE)
        )
        sides = self._solved_users(solved, models), movies
        writes = [partial(materialize, side, "factors") for side in sides]
        sides = run_concurrently(movies.sparkSession, writes)

        def model(settings: FitSettings, columns: slice) -> RatingModel:
            own = F.slice("factors", columns.start + 1, settings.rank)
            return RatingModel(
                *(side.withColumn("factors", own) for side in sides), settings
            )

        return list(map(model, models, _factor_slices(models)))

    def solve_users(self, movies: DataFrame, settings: FitSettings) -> DataFrame:
        """Each user's best vector, given stored ``movies`` with factors for all rated ones."""
        wanted = self._cells.select(
            self._block_of(USER).alias("block"), MOVIE
        ).distinct()
        vectors = self._grouped(join_lookup(wanted, movies, MOVIE))
        return self._solved_users(
            vectors.applyInArrow(_factors_to_messages, _MESSAGE_SCHEMA), [settings]
        )

    def _solved_users(
        self, movie_vectors: DataFrame, models: Sequence[FitSettings]
    ) -> DataFrame:
        both = self._grouped(self._cells, USER).cogroup(self._grouped(movie_vectors))
        return both.applyInArrow(_make_user_solver(models), _factor_schema(USER))

    def _block_of(self, key: str) -> Column:
        return F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(self._blocks)).cast(
            "int"
        )

    def _grouped(self, rows: DataFrame, key: str | None = None) -> GroupedData:
        """``rows`` by their ``block``, or by that of their ``key``."""
        rows = rows.withColumn("block", self._block_of(key)) if key else rows
        tasks = min(self._blocks, get_shuffle_partitions(rows.sparkSession))
        return rows.repartitionById(tasks, "block").groupBy("block")


def _factor_schema(key: str) -> str:
    return f"{key} bigint, rating_count bigint, factors array<float>"


def _factor_slices(models: Sequence[FitSettings]) -> list[slice]:
    """Where each model's factors lie in a vector that holds those of all."""
    return _consecutive_slices([settings.rank for settings in models])


def _equation_slices(models: Sequence[FitSettings]) -> list[slice]:
    """Where each model's equations lie in a row that holds those of all."""
    return _consecutive_slices([math.comb(settings.rank + 2, 2) for settings in models])


def _consecutive_slices(widths: list[int]) -> list[slice]:
    return [slice(end - width, end) for width, end in zip(widths, accumulate(widths))]


class _RatingBlock:
    """One block's ratings as a sparse matrix of its users by its movies."""

    def __init__(self, cells: pa.Table):
        self.number = cells["block"][0].as_py()
        self.ids = {}
        self._index = {}
        for key in (USER, MOVIE):
            # Arrow's default pool would hold on to this memory, where NumPy cannot reuse it.
            encoded = pc.dictionary_encode(
                cells[key], memory_pool=pa.system_memory_pool()
            ).chunks
            self.ids[key] = encoded[-1].dictionary
            self._index[key] = np.concatenate(
                [chunk.indices.to_numpy() for chunk in encoded]
            )
        self._counts, self._totals = (
            np.concatenate([chunk.to_numpy() for chunk in cells[name].chunks])
            for name in ("count", "total")
        )

    def equations(
        self, key: str, others: np.ndarray, models: Sequence[FitSettings]
    ) -> Iterator[np.ndarray]:
        """A row for each id, a few at a time: every model's count, right-hand side and triangle."""
        own = self._index[key]
        partners = self._index[USER if key == MOVIE else MOVIE]
        order, carried = np.argsort(own), 0
        for start in range(0, len(order), SLAB_RATINGS):
            end = start + SLAB_RATINGS
            slab = order[start:end]
            starts = np.flatnonzero(np.diff(own[slab], prepend=-1))
            by_id = partial(np.add.reduceat, indices=starts, axis=-1)
            counts, totals = self._counts[slab].astype(float), self._totals[slab]
            vectors = np.ascontiguousarray(others[partners[slab]].T)
            sums = []
            for columns in _factor_slices(models):
                factors = vectors[columns]
                sums += by_id(counts), by_id(factors * totals)
                sums += (
                    by_id(factor * counts * factors[n:])
                    for n, factor in enumerate(factors)
                )
            rows = np.vstack(sums).T
            rows[0] += carried
            last_goes_on = end < len(order) and own[order[end]] == own[slab[-1]]
            finished, carried = (rows[:-1], rows[-1]) if last_goes_on else (rows, 0)
            yield finished

    def solve_users(
        self, messages: pa.Table, models: Sequence[FitSettings]
    ) -> np.ndarray:
        """Each user's rating count and best vector, given the movies' vectors."""
        ids, movies = _unpack_messages(messages)
        in_own_order = movies[
            pc.index_in(self.ids[MOVIE], pa.array(ids)).to_numpy(), 1:
        ]
        solved = (
            _solve_all_models(rows, models)
            for rows in self.equations(USER, in_own_order, models)
        )
        return _stack_chunks(solved, len(self.ids[USER]))

    def start_users(self, given: pa.Table, models: Sequence[FitSettings]) -> np.ndarray:
        """Each user's ``given`` vector, or a random one."""
        ids = self.ids[USER].to_numpy()
        slabs = np.array_split(ids, math.ceil(len(ids) / SLAB_RATINGS))
        drawn = (
            np.hstack([_random_vectors(slab, each) for each in models])
            for slab in slabs
        )
        users = _stack_chunks(drawn, len(ids))
        places = pc.index_in(given[USER], self.ids[USER]).fill_null(-1).to_numpy()
        vectors = (
            pc.list_flatten(given["factors"]).to_numpy().reshape(-1, users.shape[1])
        )
        users[places[places >= 0]] = vectors[places >= 0]
        return users


def _stack_chunks(slabs: Iterator[np.ndarray], rows: int) -> np.ndarray:
    """The ``rows`` of all ``slabs`` as one matrix, without ever holding them twice."""
    matrix, filled = None, 0
    for slab in slabs:
        if matrix is None:
            matrix = np.empty((rows, slab.shape[1]))
        matrix[filled : filled + len(slab)] = slab
        filled += len(slab)
    return matrix


def _make_sum_sender(
    models: Sequence[FitSettings], blocks: int, is_first: bool
) -> Callable:
    def send_sums(cells: pa.Table, known: pa.Table) -> pa.Table:
        """Work out a block's users, and address their share of each movie's equations."""
        if not cells:
            return pa.table({})
        block = _RatingBlock(cells)
        if is_first:
            users = block.start_users(known, models)
        else:
            users = block.solve_users(known, models)[:, 1:]
        ids = block.ids[MOVIE].to_numpy()
        receivers = (_splitmix64(ids.view(np.uint64)) % np.uint64(blocks)).astype(
            np.int32
        )
        sums = _stack_chunks(block.equations(MOVIE, users, models), len(ids))
        return pa.table(_pack_messages(receivers, block.number, ids, sums))

    return send_sums


def _make_user_solver(models: Sequence[FitSettings]) -> Callable:
    def solve_users(cells: pa.Table, movies: pa.Table) -> pa.Table:
        block = _RatingBlock(cells)
        return _factor_table(USER, block.ids[USER], block.solve_users(movies, models))

    return solve_users


def _make_movie_solver(models: Sequence[FitSettings]) -> Callable:
    def solve_movies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add up the messages as they come, and answer each with its movies' counts and vectors."""
        known = np.zeros(0, np.int64)
        asked = []
        senders = []
        sums = np.zeros((0, _equation_slices(models)[-1].stop))
        for batch in batches:
            for sender, movies, numbers in zip(
                batch["sender"], batch["ids"], batch["numbers"]
            ):
                # The ids are copied, since a view of them would keep the whole batch alive.
                ids = np.frombuffer(movies.as_py(), np.int64)
                asked.append(ids)
                senders.append(np.full(len(ids), sender.as_py(), np.int32))
                new = np.setdiff1d(ids, known)
                if len(new):
                    places = np.searchsorted(known, new)
                    known = np.insert(known, places, new)
                    sums = np.insert(sums, places, 0, axis=0)
                parts = np.frombuffer(numbers.as_buffer()).reshape(len(ids), -1)
                sums[np.searchsorted(known, ids)] += parts
        ids = np.concatenate(asked)
        own = batch["block"][0].as_py()
        vectors = _solve_all_models(sums, models)
        yield _pack_messages(
            np.concatenate(senders), own, ids, vectors[np.searchsorted(known, ids)]
        )

    return solve_movies


def _solve_all_models(
    equations: np.ndarray, models: Sequence[FitSettings]
) -> np.ndarray:
    """Each row's rating count, followed by its vector in every model."""
    of_each = (equations[:, columns] for columns in _equation_slices(models))
    first, *others = map(_solve_normal_equations, of_each, models)
    return np.hstack([first, *(solved[:, 1:] for solved in others)])


def _solve_normal_equations(equations: np.ndarray, settings: FitSettings) -> np.ndarray:
    """Each row's rating count, followed by the solution of its penalised normal equations."""
    rank = settings.rank
    counts, targets, triangles = np.split(equations, [1, 1 + rank], axis=1)
    rows, columns = np.triu_indices(rank)
    matrices = np.empty((len(equations), rank, rank))
    matrices[:, rows, columns] = matrices[:, columns, rows] = triangles
    # A penalty below the rounding noise of the sums would leave a matrix singular.
    noise = 64 * np.finfo(float).eps * np.trace(matrices, axis1=1, axis2=2)[:, None]
    matrices[:, range(rank), range(rank)] += np.maximum(
        settings.regularization * counts, noise
    )
    return np.hstack([counts, np.linalg.solve(matrices, targets[:, :, None])[:, :, 0]])


def _random_vectors(ids: np.ndarray, settings: FitSettings) -> np.ndarray:
    salts = np.random.SeedSequence(settings.seed % 2**64).generate_state(
        settings.rank, np.uint64
    )
    vectors = _splitmix64(ids.view(np.uint64)[:, None] + salts) / 2.0**64
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _splitmix64(numbers: np.ndarray) -> np.ndarray:
    """The mixing function of the SplitMix64 generator."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        numbers = (numbers ^ numbers >> np.uint64(shift)) * np.uint64(factor)
    return numbers


def _pack_messages(
    receivers: np.ndarray, sender: int, ids: np.ndarray, numbers: np.ndarray
) -> pa.RecordBatch:
    order = np.argsort(receivers)
    blocks, starts = np.unique(receivers[order], return_index=True)
    shares = np.split(order, starts[1:])
    return pa.record_batch(
        {
            "block": blocks,
            "sender": np.full_like(blocks, sender),
            "ids": [ids[share].tobytes() for share in shares],
            "numbers": [numbers[share].tobytes() for share in shares],
        }
    )


def _unpack_messages(
    messages: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(b"".join(messages["ids"].to_pylist()), np.int64)
    return ids, np.frombuffer(b"".join(messages["numbers"].to_pylist())).reshape(
        len(ids), -1
    )


def _factors_to_messages(movies: pa.Table) -> pa.Table:
    factors = pc.list_flatten(movies["factors"]).to_numpy().reshape(len(movies), -1)
    numbers = np.column_stack([movies["rating_count"].to_numpy(), factors])
    return pa.table(
        _pack_messages(movies["block"].to_numpy(), 0, movies[MOVIE].to_numpy(), numbers)
    )


def _movie_factors(messages: pa.Table) -> pa.Table:
    ids, solved = _unpack_messages(messages)
    ids, firsts = np.unique(ids, return_index=True)
    return _factor_table(MOVIE, ids, solved[firsts])


def _factor_table(key: str, ids: pa.Array | np.ndarray, solved: np.ndarray) -> pa.Table:
    factors = solved[:, 1:].astype(np.float32)
    offsets = np.arange(0, factors.size + 1, factors.shape[1], dtype=np.int32)
    lists = pa.ListArray.from_arrays(offsets, factors.ravel())
    return pa.table(
        {key: ids, "rating_count": solved[:, 0].astype(np.int64), "factors": lists}
    )
