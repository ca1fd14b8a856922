"""Tests for the repetition quality filters, checked against brute-force n-gram counts."""

import random
from collections import Counter

from tallyworks.llm.repetition import judge_repetition
from tests.llm.corpus import (
    create_docs_df,
    make_edge_case_docs,
    generate_text,
    records,
    flags_to_spans,
    split_words,
)


def flag_repeated_words(words, ngram_size):
    ngrams = [
        tuple(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    ]
    counts = Counter(ngrams)
    repeat_mask = [False] * len(words)
    for start, ngram in enumerate(ngrams):
        if counts[ngram] > 1:
            repeat_mask[start : start + ngram_size] = [True] * ngram_size
    return repeat_mask


def test_metrics_match_brute_force_counts(spark):
    rng = random.Random(2)
    fragments = ["a ", "é ", "<b> ", "a\n", "\n", " \n", "a é #\n", "a é #\r\n"]
    docs = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(120)))) for n in range(60)
    ]
    result = records(
        judge_repetition(create_docs_df(spark, docs + make_edge_case_docs()))
    )
    assert len(result) == len(docs + make_edge_case_docs())
    for row in result:
        text = row["text"] or ""
        words = split_words(text)
        lines = [line for line in text.split("\n") if split_words(line)]
        assert (row["n_words"], row["word_chars"]) == (len(words), len("".join(words)))
        assert row["n_symbols"] == sum(char in "#*$%&|<>" for char in text)
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_repeat_words"] == sum(flag_repeated_words(words, 3))
        assert row["n_passage_words"] == sum(flag_repeated_words(words, 10))
        assert row["repeat_spans"] == flags_to_spans(flag_repeated_words(words, 10))
        longest_repeat = row["longest_repeat"]
        assert not longest_repeat or any(flag_repeated_words(words, longest_repeat))
        assert not any(flag_repeated_words(words, longest_repeat + 1))


def test_each_rule_rejects_just_past_its_threshold(spark):
    def make_repeated_text(passage_length, gap_length):
        return f"{generate_text(1, passage_length)} {generate_text(2, gap_length)} {generate_text(1, passage_length)}"

    cases = [
        (generate_text(1, 50), False, True),
        (generate_text(1, 49), True, False),
        (make_repeated_text(15, 70), False, True),
        (make_repeated_text(15, 69), False, False),
        (make_repeated_text(25, 50), False, False),
        (make_repeated_text(25, 49), True, False),
        (make_repeated_text(200, 2000), False, True),
        (make_repeated_text(201, 2000), False, False),
    ]
    result_df = judge_repetition(
        create_docs_df(spark, [(n, case[0]) for n, case in enumerate(cases)])
    )
    actual = records(result_df.orderBy("doc_id").select("text", "base_failed", "kept"))
    assert [tuple(row.values()) for row in actual] == cases
