"""Tests for word- and byte-level substring deduplication, checked against brute-force results."""

import random
from collections import Counter
from unittest import mock

import pytest

from tallyworks.llm import fingerprints
from tallyworks.llm.byte_dedup import remove_repeated_bytes
from tallyworks.llm.shards import map_shards
from tallyworks.llm.window_dedup import remove_repeated_windows
from tallyworks.session import session_settings
from tests.llm.corpus import (
    create_docs_df,
    make_edge_case_docs,
    generate_text,
    records,
    flags_to_spans,
    split_words,
)
from tests.support import NO_BROADCASTS


def make_corpus_with_duplicates():
    """Build a corpus with exact duplicates, near-duplicates and repeats within a document.

    About a third of the documents share one passage.
    """
    rng = random.Random(1)
    passage = generate_text(-1000, 45)
    docs = [(doc_id, generate_text(doc_id, rng.randrange(90))) for doc_id in range(40)]
    docs += [
        (
            100 + n,
            f"{generate_text(100 + n, n)}\n{passage}  {generate_text(200 + n, 9)}",
        )
        for n in range(30)
    ]
    docs += [(200 + n, generate_text(300, 120)) for n in range(12)]
    docs += [
        (300 + n, generate_text(300, 120).replace(" ", " x ", n))
        for n in range(1, 100, 13)
    ]
    docs += [
        (400, f"{generate_text(400, 50)} and {generate_text(400, 50)}"),
        (401, "0123456789" * 11),
    ]
    docs += [
        (402, " ".join(passage.split()[:20])),
        (403, " ".join(passage.split()[20:])),
    ]
    rng.shuffle(docs)
    return docs + make_edge_case_docs()


@pytest.mark.parametrize("window, settings", [(35, {}), (2, NO_BROADCASTS)])
def test_removes_all_repeated_windows(spark, window, settings):
    docs = make_corpus_with_duplicates()

    def extract_ngrams(words):
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    counts = Counter(
        ngram for _, text in docs for ngram in extract_ngrams(split_words(text))
    )
    with session_settings(spark, settings):
        result = records(
            remove_repeated_windows(
                create_docs_df(spark, docs), window, shard_bytes=4000
            )
        )
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(docs)
    for row in result:
        words = split_words(row["text"])
        removal_mask = [False] * len(words)
        for start, ngram in enumerate(extract_ngrams(words)):
            if counts[ngram] > 1:
                removal_mask[start : start + window] = [True] * window
        assert (row["n_words"], row["n_removed"]) == (len(words), sum(removal_mask))
        assert row["removed_spans"] == flags_to_spans(removal_mask)
        assert split_words(row["clean_text"]) == [
            word for word, is_removed in zip(words, removal_mask) if not is_removed
        ]


def test_frequent_passage_is_shuffled_once_per_task(spark):
    docs_df = create_docs_df(
        spark, [(n, generate_text(n if n % 3 else -1000, 40)) for n in range(300)]
    ).coalesce(1)
    with mock.patch.object(
        fingerprints, "map_shards", wraps=map_shards
    ) as map_shards_spy:
        result = records(remove_repeated_windows(docs_df, shard_bytes=4000))
    assert all(row["n_removed"] == (0 if row["doc_id"] % 3 else 40) for row in result)
    n_shuffled_hashes = sum(
        len(batch["hashes"]) // 8
        for batch in records(map_shards(*map_shards_spy.call_args.args))
    )
    assert n_shuffled_hashes == (200 + 1) * 6


def test_preserves_whitespace_around_remaining_words(spark):
    docs = [(1, " one\ta b c\ntwo  three\n"), (2, "four\n\na  b c")]
    result = records(
        remove_repeated_windows(create_docs_df(spark, docs), 3).orderBy("doc_id")
    )
    assert [row["clean_text"] for row in result] == [" one\ttwo  three\n", "four\n\n"]


@pytest.mark.parametrize(
    "min_bytes, crowd, settings",
    [(100, 1024, {}), (100, 8, NO_BROADCASTS), (9, 64, {})],
)
def test_byte_dedup_removes_later_occurrences_across_shards(
    spark, min_bytes, crowd, settings
):
    docs = [doc for doc in make_corpus_with_duplicates() if doc[0] != 905]
    seen, expected = set(), {}
    for doc in sorted(set(docs), key=lambda doc: (doc[0] is None, doc[0])):
        data = (doc[1] or "").encode()
        expected[doc] = removal_mask = [False] * len(data)
        for start in range(len(data) - min_bytes + 1):
            if data[start : start + min_bytes] in seen:
                removal_mask[start : start + min_bytes] = [True] * min_bytes
            seen.add(data[start : start + min_bytes])

    with session_settings(spark, settings):
        result = records(
            remove_repeated_bytes(create_docs_df(spark, docs), min_bytes, crowd, 3000)
        )
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(docs)
    for row in result:
        data, removal_mask = (row["text"] or "").encode(), expected[
            row["doc_id"], row["text"]
        ]
        assert (row["n_bytes"], row["n_removed"]) == (len(data), sum(removal_mask))
        assert row["removed_spans"] == flags_to_spans(removal_mask)
        assert row["kept_bytes"] == bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def test_byte_dedup_keeps_one_occurrence_when_documents_share_an_id(spark):
    docs = [(1, "A" + generate_text(1, 30)), (1, "B" + generate_text(1, 30))]
    result = records(remove_repeated_bytes(create_docs_df(spark, docs)))
    assert sorted(len(row["clean_text"]) for row in result) == [1, len(docs[0][1])]
