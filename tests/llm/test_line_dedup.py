"""Test the distributed suffix array and line deduplication against brute-force references."""

import random
from collections import Counter
from os.path import commonprefix
from unittest import mock

import pytest

from tallyworks.llm.line_dedup import remove_repeated_lines
from tallyworks.llm.line_suffixes import suffix_array
from tallyworks.session import session_settings
from tallyworks.sources.tables import create_small_dataframe
from tallyworks.storage.scratch import materialize
from tests.llm.corpus import (
    create_docs_df,
    make_edge_case_docs,
    generate_text,
    records,
    split_words,
)
from tests.support import NO_BROADCASTS, plan_of, collect_rows


@pytest.mark.parametrize("doublings_per_round", [1, 2])
def test_suffix_array_matches_sorted_suffixes(spark, doublings_per_round):
    rng = random.Random(7)
    sequences = [rng.choices([0, 1], k=rng.randint(1, 12)) for _ in range(30)]
    sequences += [
        [0] * 16,
        [0] * 17,
        [0] * 15 + [1],
        [0] * 4,
        [1, 0] * 9,
        [1, 0] * 8 + [2],
    ]
    suffixes = [
        tuple(sequence[i:]) for sequence in sequences for i in range(len(sequence))
    ]
    rows = [
        (position, suffix[0], len(suffix)) for position, suffix in enumerate(suffixes)
    ]
    symbols = create_small_dataframe(
        spark, rows, "position long, symbol long, remaining int"
    )

    sorted_suffixes = sorted(set(suffixes))
    expected = [
        (
            suffixes.index(suffix),
            suffixes.count(suffix),
            len(commonprefix([previous, suffix])),
        )
        for previous, suffix in zip([(), *sorted_suffixes], sorted_suffixes)
    ]
    actual = suffix_array(symbols, doublings_per_round).orderBy("slot")
    assert collect_rows(actual.select("position", "copies", "lcp")) == expected


@pytest.mark.parametrize("min_lines, settings", [(2, {}), (5, NO_BROADCASTS)])
def test_duplicate_run_removal_matches_brute_force(spark, min_lines, settings):
    rng = random.Random(8)
    common_lines = [
        "{",
        "}",
        "",
        " \r",
        "yes",
        generate_text(1, 12),
        generate_text(2, 12),
    ]
    texts = [
        "\n".join(
            rng.choice([*common_lines, f"only {rng.random()}"]) for _ in range(length)
        )
        for length in rng.choices(range(15), k=70)
    ]
    docs = [*enumerate(texts + texts[:5]), *make_edge_case_docs()]

    def list_line_runs(text):
        lines = [
            (n, line)
            for n, line in enumerate((text or "").split("\n"))
            if split_words(line)
        ]
        spans = (
            (a, b) for a in range(len(lines)) for b in range(a + 1, len(lines) + 1)
        )
        return [tuple(zip(*lines[a:b])) for a, b in spans]

    counts = Counter(run for _, text in set(docs) for _, run in list_line_runs(text))
    seen, expected = set(), {}
    for doc in sorted(set(docs), key=lambda doc: (doc[0] is None, doc[0])):
        expected[doc] = set()
        for line_numbers, run in list_line_runs(doc[1]):
            is_removable_line = (
                len(run[0]) >= 50 or counts[run] >= 10 and any(map(str.isalnum, run[0]))
            )
            if run in seen and (
                len(run) >= min_lines or len(run) == 1 and is_removable_line
            ):
                expected[doc].update(range(line_numbers[0], line_numbers[-1] + 1))
            seen.add(run)

    with session_settings(spark, settings):
        result = records(remove_repeated_lines(create_docs_df(spark, docs), min_lines))
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(docs)
    for row in result:
        removed, lines = expected[row["doc_id"], row["text"]], (
            row["text"] or ""
        ).split("\n")
        assert row["removed_lines"] == sorted(removed)
        assert row["clean_text"] == "\n".join(
            x for n, x in enumerate(lines) if n not in removed
        )
        repeat_lengths = (
            len(run) for _, run in list_line_runs(row["text"]) if counts[run] > 1
        )
        assert row["longest_run"] == max(repeat_lengths, default=0)


def test_removes_short_single_line_when_frequent(spark):
    def make_page(n, notice):
        return "\n".join(["}", f"top {n}", *notice, f"end {n}", *["The."] * (n < 9)])

    ids = [*range(10), 1]
    notice = ["All rights reserved."]
    result = remove_repeated_lines(
        create_docs_df(spark, [(n, make_page(n, notice)) for n in ids])
    )
    expected = [(n, make_page(n, notice * (n == 0))) for n in ids]
    assert sorted(collect_rows(result.select("doc_id", "clean_text"))) == sorted(
        expected
    )


def test_query_plans_contain_no_python_udfs(spark):
    with mock.patch(
        "tallyworks.llm.documents.materialize", wraps=materialize
    ) as materialize_spy:
        result = remove_repeated_lines(
            create_docs_df(spark, [(1, "a\nb"), (2, "a\nb\nc")])
        )
    plans = "".join(
        map(
            plan_of,
            [result, *(call.args[0] for call in materialize_spy.call_args_list)],
        )
    )
    assert not any(keyword in plans for keyword in ("Python", "Pandas", "Arrow"))
    assert sorted(collect_rows(result.select("clean_text"))) == [("a\nb",), ("c",)]
