"""Tests that factorization uses little task memory and chunking does not change the factors."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import PandasCogroupedOps

from tallyworks.operators import factorization
from tallyworks.operators.factorization import FitSettings, TrainingSet
from tests.support import collect_rows
from tests.task_memory import trace_tasks


def test_task_does_not_materialize_a_factor_vector_per_rating(
    spark, monkeypatch, tmp_path
):
    num_ratings = 400_000
    settings = FitSettings(iterations=2)
    monkeypatch.setattr(factorization, "MIN_BLOCK_RATINGS", num_ratings)
    get_peak_bytes = trace_tasks(
        monkeypatch, PandasCogroupedOps, "applyInArrow", tmp_path
    )
    ratings_df = spark.range(num_ratings).selectExpr(
        "id div 10", "id % 997", "1 + id % 5"
    )
    model = TrainingSet(ratings_df.toDF("user_id", "movie_id", "rating")).fit(settings)
    assert model.users.where("rating_count = 10").count() == num_ratings // 10
    assert get_peak_bytes() < num_ratings * settings.rank * 8


def test_factors_are_unchanged_when_ids_span_chunks(spark, monkeypatch):
    ratings_df = spark.range(600).selectExpr("id % 47", "id * id % 13", "1 + id % 5")
    training_set = TrainingSet(ratings_df.toDF("user_id", "movie_id", "rating"))
    baseline_model = training_set.fit(FitSettings(3, 2))
    monkeypatch.setattr(factorization, "SLAB_RATINGS", 3)
    chunked_model = training_set.fit(baseline_model.settings)
    for attr in ("users", "movies"):
        actual, expected = (
            sorted(collect_rows(getattr(model, attr)))
            for model in (chunked_model, baseline_model)
        )
        assert actual == [
            (*row[:2], pytest.approx(row[2], abs=1e-5)) for row in expected
        ]


def test_multi_model_solver_aggregates_without_copying_all_messages():
    model_settings = [FitSettings(rank=10, regularization=0.5)] * 6
    num_senders = 30
    # A single rating whose regularized normal equations are 1.5 x = 3 for every factor.
    model_sums = np.concatenate([[1], np.full(10, 3), np.eye(10)[np.triu_indices(10)]])
    ids_by_sender = [
        np.arange(200, 0, -1) + sender * 7 % 11 for sender in range(num_senders)
    ]
    sums = np.tile(model_sums, (200, len(model_settings)))
    receivers = np.zeros(200, np.int32)
    messages = pa.concat_batches(
        [
            factorization._pack_messages(receivers, sender, ids, sums)
            for sender, ids in enumerate(ids_by_sender)
        ]
    )
    tracemalloc.start()
    (responses,) = factorization._make_movie_solver(model_settings)(
        iter([messages[:2], messages[2:]])
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    rating_counts = np.bincount(np.concatenate(ids_by_sender))
    assert responses["block"].to_pylist() == list(range(num_senders))
    for sender, expected_ids in enumerate(ids_by_sender):
        ids, solutions = factorization._unpack_messages(responses[sender : sender + 1])
        assert sorted(ids) == sorted(expected_ids)
        assert np.array_equal(solutions[:, 0], rating_counts[ids]) and np.allclose(
            solutions[:, 1:], 2
        )
    assert peak_bytes < messages.nbytes / 2
