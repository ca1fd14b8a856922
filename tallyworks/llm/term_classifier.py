"""Sparse logistic regression on binary term features, trained on hard or soft labels."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.chance import uniform
from tallyworks.llm.arrays import list_array, lengths_to_offsets
from tallyworks.llm.documents import checkpoint_table
from tallyworks.llm.shards import Columns, map_shards
from tallyworks.llm.terms import extract_terms, match_known_terms
from tallyworks.storage.scratch import scratch_scope

# Training holds about this many (text, term) pairs on the driver at once; the rest stay in Spark.
BLOCK_PAIRS = 4_000_000
# Minimum lift (positive to negative frequency ratio) and G statistic for a candidate term.
MIN_LIFT, MIN_EVIDENCE = 4.0, 12.0
# L1 penalty for a term with the minimum G statistic; it decreases as the statistic grows.
L1_PENALTY = 0.5
SWEEPS, MIN_WEIGHT = 12, 0.01

# Each call yields one posting list (indices of the rows containing the term) per term, in order.
RowsByTerm = Callable[[], Iterator[np.ndarray]]


@dataclass(frozen=True)
class TermClassifier:
    """Terms that predict the positive class and their weights, by descending G statistic."""

    terms: pa.Array
    weights: np.ndarray
    intercept: float
    # Positive rate among the texts containing each term, smoothed towards zero for rare terms.
    precisions: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of the positive class for each text."""
        row_ids, term_ids = match_known_terms(texts, self.terms)
        return logistic(
            self.intercept + np.bincount(row_ids, self.weights[term_ids], len(texts))
        )


def logistic(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return (1 + np.tanh(logits / 2)) / 2


def fit_term_classifier(
    examples: DataFrame, class_counts: tuple[int, int], max_examples: int
) -> TermClassifier:
    """Fit a classifier that predicts ``target`` (0 to 1) from ``text``.

    Trains on a stratified sample of up to roughly ``max_examples`` rows. ``class_counts`` holds the
    number of targets < 0.5 and >= 0.5. Each class is allocated half the sample, so the minority
    class is well represented, and is reweighted by its inverse sampling rate. Duplicate examples
    count once. Terms are counted in Spark, and all that meet the lift and G statistic thresholds
    become features. Their posting lists are collected one block at a time.
    """
    neg_rate, pos_rate = (
        min(1.0, max_examples / 2 / max(1, count)) for count in class_counts
    )
    sampling_rate = F.when(F.col("target") >= 0.5, pos_rate).otherwise(neg_rate)
    hashed = examples.select("text", "target", F.xxhash64("text").alias("hash"))
    selected = hashed.filter(uniform(F.col("hash"), seed=1) < sampling_rate).distinct()
    with scratch_scope(examples.sparkSession):
        sample = checkpoint_table(
            selected.withColumn("weight", 1 / sampling_rate), "sample"
        )
        terms, g_stats, doc_freqs = _select_predictive_terms(sample)
        schema = "terms array<int>, target double, weight double, hash long"
        features = checkpoint_table(
            map_shards(sample, partial(_with_terms, terms), schema), "term-lists"
        )
        rows = _collect_sorted(features, "weight")
        targets = rows["target"].to_numpy()
        row_weights = rows["weight"].to_numpy()
        iter_postings = _build_inverted_index(features, doc_freqs)
        penalties = L1_PENALTY * MIN_EVIDENCE / g_stats
        weights, intercept = _coordinate_descent(
            iter_postings, targets, row_weights, penalties
        )
        precisions = [
            row_weights[ids] @ targets[ids] / (row_weights[ids].sum() + 1)
            for ids in iter_postings()
        ]
    mask = weights > MIN_WEIGHT
    return TermClassifier(
        terms.filter(mask), weights[mask], intercept, np.array(precisions)[mask]
    )


def _select_predictive_terms(
    sample: DataFrame,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    n_examples, n_positives = sample.agg(F.count("*"), F.sum("target")).first()
    if not 0 < (n_positives or 0) < n_examples:
        return pa.array([], pa.string()), np.zeros(0), np.zeros(0, dtype=np.int64)
    term_counts = (
        map_shards(sample, _count_terms, "term string, texts long, hits double")
        .groupBy("term")
        .agg(F.sum("texts").alias("texts"), F.sum("hits").alias("hits"))
    )
    doc_freq = F.col("texts")
    hits = F.col("hits")
    prior = n_positives / n_examples

    def g_component(observed: Column, expected: Column) -> Column:
        return F.coalesce(2 * observed * F.log(observed / expected), F.lit(0.0))

    g_stat = g_component(hits, doc_freq * prior) + g_component(
        doc_freq - hits, doc_freq * (1 - prior)
    )
    has_min_lift = hits / prior >= MIN_LIFT * (doc_freq - hits) / (1 - prior)
    candidates = term_counts.filter(has_min_lift & (g_stat >= MIN_EVIDENCE))
    scored = candidates.select("term", "texts", F.round(g_stat, 6).alias("evidence"))
    # Break ties on the G statistic by ranking whole words before their stems.
    sort_keys = (
        F.desc("evidence"),
        F.col("term").endswith("*"),
        -F.length("term"),
        "term",
    )
    table = checkpoint_table(scored, "terms").orderBy(*sort_keys).toArrow()
    return (
        table["term"].combine_chunks(),
        table["evidence"].to_numpy(),
        table["texts"].to_numpy(),
    )


def _count_terms(shard: pa.RecordBatch) -> Columns:
    row_ids, term_ids, terms = extract_terms(shard["text"])
    hits = np.bincount(term_ids, shard["target"].to_numpy()[row_ids])
    return {"term": terms, "texts": np.bincount(term_ids), "hits": hits}


def _with_terms(terms: pa.Array, shard: pa.RecordBatch) -> Columns:
    row_ids, term_ids = match_known_terms(shard["text"], terms)
    term_lists = list_array(
        np.searchsorted(row_ids, np.arange(len(shard) + 1)), term_ids
    )
    return shard.append_column("terms", term_lists)


def _collect_sorted(features: DataFrame, column: Column | str) -> pa.Table:
    # Sort so that floating-point rounding, and hence the model, is independent of partitioning.
    rows = features.select("hash", "target", column).toArrow()
    return rows.sort_by([("hash", "ascending"), ("target", "ascending")])


def _build_inverted_index(features: DataFrame, doc_freqs: np.ndarray) -> RowsByTerm:
    """Build posting lists one block of terms at a time. A single-block index is read only once."""
    _, starts = np.unique(
        lengths_to_offsets(doc_freqs)[:-1] // BLOCK_PAIRS, return_index=True
    )
    bounds = [*starts.tolist(), len(doc_freqs)]

    @lru_cache(maxsize=1)
    def load_block(start: int, end: int) -> list[np.ndarray]:
        block_terms = F.filter(
            "terms", lambda term: term.between(start, end - 1)
        ).alias("terms")
        term_lists = _collect_sorted(features, block_terms)["terms"].combine_chunks()
        sort_idx = np.argsort(term_lists.flatten().to_numpy(), kind="stable")
        row_ids = pc.list_parent_indices(term_lists).to_numpy()[sort_idx]
        return np.split(row_ids, np.cumsum(doc_freqs[start:end]))[:-1]

    return lambda: (
        row_ids for start, end in pairwise(bounds) for row_ids in load_block(start, end)
    )


def _coordinate_descent(
    iter_postings: RowsByTerm,
    targets: np.ndarray,
    row_weights: np.ndarray,
    penalties: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and an intercept by coordinate descent with Newton steps."""
    # A mostly negative pseudo-observation keeps the intercept finite when a class is missing.
    targets, row_weights = np.append(targets, 0.1), np.append(row_weights, 1.0)
    prior = np.average(targets, weights=row_weights)
    weights = np.zeros(len(penalties))
    intercept = np.log(prior / (1 - prior))
    logits = np.full(len(targets), intercept)

    def update_coef(
        coef: float, rows: np.ndarray | slice, penalty: float, minimum: float
    ) -> float:
        for _ in range(8):
            predicted = logistic(logits[rows])
            weight = row_weights[rows]
            gradient = weight @ (targets[rows] - predicted) - penalty
            step = gradient / (weight @ (predicted * (1 - predicted)) + 1e-9)
            step = max(minimum - coef, -1.5, min(step, 1.5))
            logits[rows] += step
            coef += step
            if abs(step) < 1e-3:
                break
        return coef

    for _ in range(SWEEPS):
        for term_id, row_ids in enumerate(iter_postings()):
            weights[term_id] = update_coef(
                weights[term_id], row_ids, penalties[term_id], 0.0
            )
        intercept = update_coef(intercept, slice(None), 0.0, -np.inf)
    return weights, float(intercept)
