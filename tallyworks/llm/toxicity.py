"""Weakly supervised toxicity scoring with voters, a label model and a linear classifier."""

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.llm.documents import checkpoint_table, text_or_empty
from tallyworks.llm.label_model import LabelModel
from tallyworks.llm.near_dedup import group_near_duplicates
from tallyworks.llm.shards import append_shard_columns
from tallyworks.llm.term_classifier import TermClassifier, fit_term_classifier
from tallyworks.llm.voters import Voters
from tallyworks.operators.joins import join_lookup

MINED_LEXICONS, MIN_MINED_PRECISION = 6, 0.6
# Limits the number of distinct vote patterns collected to the driver.
MAX_VOTERS = 22
FOLDS = 5


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier together with the voters and label model used to train it."""

    voters: Voters
    label_model: LabelModel
    classifier: TermClassifier

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5, else 0).

        Scores depend only on the text. Empty text scores the same as text with no known terms.
        """
        score_fn = self.classifier.scores
        scored = append_shard_columns(
            docs,
            lambda shard: {"score": score_fn(shard[0])},
            "score double",
            text_or_empty(),
        )
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def is_held_out() -> Column:
    """Return whether a row's ``doc_id`` is in the 20% holdout set reserved for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(0)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    voters: Voters = Voters(),
    max_examples: int = 50_000,
) -> ToxicityModel:
    """Train a toxicity model from a corpus and a possibly empty ``labels`` DataFrame.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1) columns. Other values and nulls are ignored,
    and labels for the same ID are averaged. Labels are used to mine additional lexicons in the
    corpus's languages and to anchor the label model. The voters (labelling functions) are then
    applied to all documents, and the classifier is fitted to the label model's posteriors.

    Each group of exact or near duplicates counts as one example throughout. Otherwise, every rare
    word in a heavily duplicated text would appear predictive of its class. Lexicon mining and
    classifier training each sample up to roughly ``max_examples`` of these examples.
    """
    if len(voters.names) + MINED_LEXICONS > MAX_VOTERS:
        raise ValueError(f"at most {MAX_VOTERS - MINED_LEXICONS} voters can be given")
    toxic = F.col("toxic").cast("double")
    targets = (
        labels.filter(toxic.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(toxic).alias("target"))
    )
    texts = docs.select("doc_id", text_or_empty())
    corpus = _deduplicate_examples(texts, checkpoint_table(targets, "labels"))
    mined_lexicons = _mine_lexicons(
        corpus.filter(F.col("target").isNotNull()), max_examples
    )
    voters = replace(voters, lexicons={**voters.lexicons, **mined_lexicons})

    with_votes = append_shard_columns(
        corpus, lambda shard: {"votes": voters.votes(shard[0])}, "votes long", "text"
    )
    vote_counts = (
        with_votes.groupBy("votes", F.round("target").alias("label")).count().toArrow()
    )
    vote_counts = vote_counts.sort_by([("votes", "ascending"), ("label", "ascending")])
    patterns, known_labels, counts = (
        column.to_numpy() for column in vote_counts.columns
    )
    label_model = LabelModel.fit(patterns, counts, known_labels, len(voters.names))

    def get_weak_labels(shard):
        return {"target": label_model.posteriors(voters.votes(shard[0]))}

    class_counts = np.bincount(label_model.posteriors(patterns) >= 0.5, counts, 2)
    examples = append_shard_columns(
        corpus.select("text"), get_weak_labels, "target double", "text"
    )
    classifier = fit_term_classifier(examples, class_counts.tolist(), max_examples)
    return ToxicityModel(voters, label_model, classifier)


def _deduplicate_examples(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one ``text`` and ``target`` (null if unlabelled) per near-duplicate group.

    Labelled documents take priority. If labels conflict within a group, one representative per
    class is kept, since the few words that differ may be the toxic content.
    """
    # Document IDs may be null or duplicated, so they cannot be used directly as group IDs.
    surrogate_key = {"doc_id": F.xxhash64("doc_id", "text")}
    duplicates = group_near_duplicates(texts.withColumns(surrogate_key)).filter(
        F.col("group_size") > 1
    )
    groups = checkpoint_table(
        duplicates.select("doc_id", "component_id").distinct(), "copies"
    )
    labelled = join_lookup(texts, labels, "doc_id", "left").withColumns(surrogate_key)
    with_groups = join_lookup(labelled, groups, "doc_id", "left")

    is_unique = F.col("component_id").isNull()
    representatives = (
        with_groups.filter(~is_unique)
        .groupBy("component_id", F.round("target").alias("label"))
        .agg(F.min_by(F.struct("text", "target"), "doc_id").alias("member"))
        .withColumn(
            "classes", F.count("label").over(Window.partitionBy("component_id"))
        )
        .filter(F.col("label").isNotNull() | (F.col("classes") == 0))
        .select("member.*")
    )
    return (
        with_groups.filter(is_unique)
        .select("text", "target")
        .union(checkpoint_table(representatives, "members"))
    )


def _mine_lexicons(labelled: DataFrame, max_examples: int) -> dict[str, list[str]]:
    """Select high-precision terms that predict the labels and assign them to voters round-robin."""
    is_toxic = F.col("target") >= 0.5
    class_counts = labelled.agg(F.count_if(~is_toxic), F.count_if(is_toxic)).first()
    classifier = fit_term_classifier(labelled, class_counts, max_examples)
    terms = classifier.terms.filter(
        classifier.precisions >= MIN_MINED_PRECISION
    ).to_pylist()
    return {f"mined_{n + 1}": terms[n::MINED_LEXICONS] for n in range(MINED_LEXICONS)}
