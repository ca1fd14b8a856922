"""Test benchmark decontamination against a brute-force n-gram search."""

import re
from collections import Counter

import pytest

from tallyworks.llm.decontamination import decontaminate
from tallyworks.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    create_docs_df,
    make_edge_case_docs,
    generate_text,
    records,
    flags_to_spans,
)

BENCHMARK_ITEMS = [
    (2, generate_text(1, 30)),
    (10, generate_text(1, 20) + " " + generate_text(2, 20)),
    (3, "Short, question?"),
    (3, "Short, question?"),
    (4, "short question two"),
    (5, "to be " * 7),
    (6, None),
    (7, " ... "),
    (None, generate_text(3, 13)),
]
DOCS = [
    (
        1,
        generate_text(50, 40)
        + " "
        + generate_text(1, 30).replace(" ", ",\n").replace("k", "K"),
    ),
    (2, generate_text(1, 12)),
    (3, " ".join(generate_text(1, 24).split()[12:])),
    (4, generate_text(3, 13) + " " + generate_text(51, 247)),
    (5, generate_text(3, 13) + " " + generate_text(52, 248)),
    (6, "A SHORT_QUESTION: two. Then a short question"),
    (7, generate_text(1, 30).upper()),
    *make_edge_case_docs(),
]


def extract_normalized_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_hits_match_brute_force_ngram_search(spark, block_bytes):
    benchmark = create_small_dataframe(
        spark, BENCHMARK_ITEMS, "item_id long, text string"
    )
    result = records(
        decontaminate(create_docs_df(spark, DOCS), benchmark, block_bytes=block_bytes)
    )
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(DOCS)
    for row in result:
        words = extract_normalized_words(row["text"])
        hit_mask, matched_ids = [False] * len(words), set()
        for item_id, text in BENCHMARK_ITEMS:
            item_words = extract_normalized_words(text)
            n = min(13, len(item_words))
            ngrams = [
                item_words[i : i + n] for i in range(len(item_words) - n + 1) if n
            ]
            for i in range(len(words)):
                if words[i : i + n] in ngrams:
                    hit_mask[i : i + n] = [True] * n
                    matched_ids.add(item_id)
        assert (row["n_words"], row["n_hit"]) == (len(words), sum(hit_mask))
        assert row["hit_spans"] == flags_to_spans(hit_mask)
        assert row["item_ids"] == sorted(map(str, matched_ids - {None}))
        assert extract_normalized_words(row["clean_text"]) == [
            w for w, is_hit in zip(words, hit_mask) if not is_hit
        ]
    assert {row["doc_id"] for row in result if row["contaminated"]} == {
        1,
        4,
        6,
        -(2**63),
    }


def test_empty_benchmark_produces_no_hits(spark):
    benchmark = create_small_dataframe(spark, [], "item_id long, text string")
    result = records(decontaminate(create_docs_df(spark, DOCS), benchmark))
    assert [row["n_hit"] for row in result] == [0] * len(DOCS)
