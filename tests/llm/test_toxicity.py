"""Tests for weakly supervised toxicity scoring. All votes and abusive phrases are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyworks.llm import term_classifier
from tallyworks.llm.label_model import LabelModel
from tallyworks.llm.reports import toxicity_scores
from tallyworks.llm.toxicity import is_held_out, train_toxicity_model
from tallyworks.llm.voters import Voters
from tallyworks.sources.tables import read_table, create_small_dataframe, table_path
from tests.llm.corpus import create_docs_df, make_edge_case_docs, generate_text, records
from tests.support import assert_rows, collect_rows

LABELS_SCHEMA = "doc_id long, toxic int"


def make_toxic_corpus(toxic_terms):
    """Build a corpus in which every fifth document contains one to three of ``toxic_terms``."""
    rng = random.Random(9)
    terms_per_doc = (
        rng.choices(toxic_terms, k=rng.randint(1, 3) * (n % 5 == 0)) for n in range(800)
    )
    return [
        (n, " ".join([generate_text(n, 30), *terms]))
        for n, terms in enumerate(terms_per_doc)
    ]


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(1)
    true_labels = rng.random(200_000) < 0.2
    vote_rates = np.where(
        true_labels[:, None], [0.7, 0.6, 0.5, 0.6, 0.3], [0.01, 0.05, 0.02, 0.1, 0.2]
    )
    votes = rng.random(vote_rates.shape) < vote_rates
    votes = np.column_stack([votes, votes[:, 4]])
    patterns, counts = np.unique(votes @ (1 << np.arange(6)), return_counts=True)
    model = LabelModel.fit(patterns, counts, np.full(len(patterns), np.nan), 6)

    assert model.prior == pytest.approx(0.2, abs=0.03)
    assert model.accuracies == pytest.approx(
        [true_labels[vote_mask].mean() for vote_mask in votes.T], abs=0.08
    )
    assert model.correlations[4, 5] > 0.99 and abs(model.correlations[0, 1]) < 0.1
    correlated_pair_posterior, accurate_pair_posterior = model.posteriors(
        np.array([0b110000, 0b000101])
    )
    assert correlated_pair_posterior < 0.2 and accurate_pair_posterior > 0.9


def test_voters_match_whole_words_stems_and_phrases():
    voters = Voters()
    texts = ["“IDIOTS”, shut up", "a skill in the trashcan", "sh*t, I'll kill you", ""]
    matched_voters = [
        {name for bit, name in enumerate(voters.names) if votes >> bit & 1}
        for votes in voters.votes(pa.array(texts))
    ]
    expected_threat_voters = {"masked_swearing", "threat", "violence"}
    assert matched_voters == [
        {"stupidity", "dismissal"},
        set(),
        expected_threat_voters,
        set(),
    ]


def test_training_with_labels_learns_new_terms_and_downweights_noisy_voter(spark):
    docs = make_toxic_corpus(
        ["moron", *(f"grumb{suffix}" for suffix in "aeiou"), "zarkish"]
    )
    docs = [(n, text + " kill the process" * (n % 7 == 0)) for n, text in docs]
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (None, 1),
        (1, None),
        (2, 7),
        (3, 0),
    ]
    docs_df = create_docs_df(spark, docs + make_edge_case_docs())
    model = train_toxicity_model(
        docs_df, create_small_dataframe(spark, labels, LABELS_SCHEMA)
    )

    eval_docs = [
        *docs[400:],
        (1000, generate_text(1, 5000) + " Grumbette!"),
        (1001, None),
    ]
    scored_rows = records(model.score(create_docs_df(spark, eval_docs)))
    assert all(row["predicted"] == (row["doc_id"] % 5 == 0) for row in scored_rows)
    accuracies = dict(zip(model.voters.names, model.label_model.accuracies))
    assert accuracies["violence"] < 0.3 and accuracies["stupidity"] > 0.9


def test_near_duplicates_of_long_toxic_document_do_not_affect_recall(spark):
    docs = make_toxic_corpus(
        ["moron", *(f"grumb{suffix}" for suffix in "aeiou"), "zarkish"]
    )
    words = generate_text(5000, 2499).split()
    near_duplicates = [
        (1000 + n, " ".join([*words[:n], "zarkish", *words[n:]])) for n in range(300)
    ]
    eval_texts = pa.array([text for n, text in docs[400:] if n % 5 == 0])

    def train_model(extra_docs):
        labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
            (n, 1) for n, _ in extra_docs[::2]
        ]
        return train_toxicity_model(
            create_docs_df(spark, docs + extra_docs),
            create_small_dataframe(spark, labels, LABELS_SCHEMA),
        )

    baseline_model = train_model(near_duplicates[:1])
    duplicates_model = train_model(near_duplicates)
    recalls = [
        np.mean(model.classifier.scores(eval_texts) >= 0.5)
        for model in (baseline_model, duplicates_model)
    ]
    assert recalls == [1, 1]
    assert duplicates_model.label_model.prior == pytest.approx(
        baseline_model.label_model.prior
    )
    assert duplicates_model.classifier.terms == baseline_model.classifier.terms


def test_classifier_fits_all_predictive_terms_regardless_of_block_size(
    spark, monkeypatch
):
    words = [np.base_repr(36**2 + n, 36) for n in range(2100)]
    rows = [
        (f"text{n} {word * target}", float(target))
        for n, word in enumerate(words * 10)
        for target in (0, 1)
    ]
    train_df = create_small_dataframe(spark, rows, "text string, target double")
    baseline_model = term_classifier.fit_term_classifier(
        train_df, (21_000, 21_000), 50_000
    )
    assert np.sum(baseline_model.scores(pa.array(words)) >= 0.5) == len(words)

    monkeypatch.setattr(term_classifier, "BLOCK_PAIRS", 12_345)
    small_block_model = term_classifier.fit_term_classifier(
        train_df, (21_000, 21_000), 50_000
    )
    assert small_block_model.terms == baseline_model.terms and np.array_equal(
        small_block_model.weights, baseline_model.weights
    )


def test_default_voters_train_accurate_model_without_labels(spark):
    docs_df = create_docs_df(
        spark, make_toxic_corpus(["moron", "loser", "scum", "shut up"])
    )
    model = train_toxicity_model(
        docs_df, create_small_dataframe(spark, [], LABELS_SCHEMA)
    )
    scored_rows = records(model.score(docs_df))
    assert (
        np.mean([row["predicted"] == (row["doc_id"] % 5 == 0) for row in scored_rows])
        > 0.95
    )


def test_held_out_f1_is_high_without_label_leakage(spark, test_data, tmp_path):
    data_dir = str(test_data / "sf0.1")
    scores_df = toxicity_scores(spark, data_dir)
    labels_df = read_table(spark, data_dir, "labels")
    held_out_rows = records(scores_df.filter("held_out").join(labels_df, "doc_id"))
    true_positives = sum(row["predicted"] & row["toxic"] for row in held_out_rows)
    assert (
        2
        * true_positives
        / sum(row["predicted"] + row["toxic"] for row in held_out_rows)
        > 0.9
    )

    (tmp_path / "documents.parquet").symlink_to(table_path(data_dir, "documents"))
    flipped_label = F.when(is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        table_path(str(tmp_path), "labels")
    )
    assert_rows(toxicity_scores(spark, str(tmp_path)), collect_rows(scores_df))
