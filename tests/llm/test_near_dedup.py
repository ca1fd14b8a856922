"""Groups of near duplicates, against a comparison of all pairs."""

import random
from collections import Counter
from itertools import combinations
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from tallyworks.llm import lsh_forest
from tallyworks.llm.group_overlap import count_cross_component_shingles
from tallyworks.llm.minhash import Similarity
from tallyworks.llm.near_dedup import drop_near_duplicates, group_near_duplicates
from tallyworks.session import session_settings
from tallyworks.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    create_docs_df,
    make_edge_case_docs,
    generate_text,
    records,
    split_words,
)
from tests.support import NO_BROADCASTS, collect_rows


def shingle_set(text, width):
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[at : at + width])
        for at in range(max(len(words) - width + 1, 1))
        if words
    }


def meets_jaccard_threshold(one, other, percent):
    return bool(one) and 100 * len(one & other) >= percent * len(one | other)


def apply_random_edits(chance, text, edits):
    words = text.split()
    for _ in range(edits):
        words[chance.randrange(len(words))] = f"x{chance.randrange(3)}"
    return " ".join(words)


def make_near_duplicate_docs():
    """A crowd around the threshold, a chain, pages of one template, and short texts."""
    chance = random.Random(6)
    texts = [
        apply_random_edits(chance, generate_text(1, 120), chance.randint(1, 6))
        for _ in range(400)
    ]
    texts += [
        " ".join(generate_text(2, 400).split()[start : start + 130])
        for start in range(0, 200, 8)
    ]
    texts += [f"{generate_text(3, 80)} {generate_text(100 + n, 30)}" for n in range(60)]
    texts += [generate_text(4, 50)] * 30 + [
        "Two WORDS",
        "two\nwords",
        "words two",
        "É",
        "é",
    ]
    chance.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_docs()]


@pytest.mark.parametrize(
    "similarity, leaf_sets, settings",
    [(Similarity(3, 85), 16, {}), (Similarity(), 2, NO_BROADCASTS)],
)
def test_groups_match_a_comparison_of_all_pairs(spark, similarity, leaf_sets, settings):
    docs = make_near_duplicate_docs()
    sets = [shingle_set(text, similarity.shingle_words) for _, text in docs]
    group_of = list(range(len(docs)))
    for one, other in combinations(range(len(docs)), 2):
        kept, merged = group_of[one], group_of[other]
        if kept != merged and meets_jaccard_threshold(
            sets[one], sets[other], similarity.min_percent
        ):
            group_of = [kept if group == merged else group for group in group_of]
    expected = Counter()
    for (doc_id, _), own, group in zip(docs, sets, group_of):
        ids = [doc[0] for doc, other in zip(docs, group_of) if other == group]
        expected[doc_id, len(own), min(set(ids) - {None}, default=None), len(ids)] += 1

    with session_settings(spark, settings):
        groups = group_near_duplicates(
            create_docs_df(spark, docs), similarity, leaf_sets
        )
        found = collect_rows(
            groups.select("doc_id", "n_shingles", "component_id", "group_size")
        )
    assert Counter(found) == expected


def test_shingles_in_other_groups_are_counted_as_by_sets(spark):
    rows = [
        (node, node % 3, text or "")
        for node, (_, text) in enumerate(make_near_duplicate_docs()[-120:])
    ]
    sets = [shingle_set(text, 3) for *_, text in rows]
    of_others = [
        set().union(*(sets[n] for n, own, _ in rows if own != c)) for c in range(3)
    ]
    texts = create_small_dataframe(
        spark, rows, "node long, component long, text string"
    )
    found = collect_rows(
        count_cross_component_shingles(texts, Similarity(3, 85), block_bytes=2000)
    )
    assert sorted(found) == [
        (node, len(sets[node] & of_others[own])) for node, own, _ in rows
    ]


@pytest.mark.parametrize("is_bridged", [False, True])
def test_two_large_groups_are_compared_only_where_they_come_close(spark, is_bridged):
    common = generate_text(1, 170)
    tails = [generate_text(2, 30).split(), generate_text(3, 30).split()]
    texts = [" ".join([common, *tails[n % 2], f"copy{n}"]) for n in range(700)]
    if is_bridged:
        texts += [" ".join([common, *tail[:10]]) for tail in tails]
    compared = set()

    def without_the_bridge(members, *settings):
        """Withhold the bridge from the proposals, so that only the exact search can find it."""
        ends = [
            row.node for row in members.filter("size < 190").select("node").collect()
        ]
        pairs = lsh_forest.neighbour_pairs(members, *settings)
        return pairs.filter(~(pairs.node.isin(ends) | pairs.neighbour.isin(ends)))

    def watched(members, similarity):
        compared.update(
            collect_rows(members.filter("NOT is_apart").select("root", "node"))
        )
        rival_roots = {
            root
            for root, _ in collect_rows(lsh_forest.find_colliding_components(members))
        }
        assert rival_roots
        compared.intersection_update(
            {entry for entry in compared if entry[0] in rival_roots}
        )
        return lsh_forest.remaining_pairs(members, similarity)

    with mock.patch.multiple(
        "tallyworks.llm.near_dedup",
        neighbour_pairs=without_the_bridge,
        remaining_pairs=watched,
    ):
        groups = group_near_duplicates(
            create_docs_df(spark, [*enumerate(texts)]), Similarity(3, 85)
        )
    expected = [(n, 0 if is_bridged else n % 2) for n in range(len(texts))]
    assert sorted(collect_rows(groups.select("doc_id", "component_id"))) == expected
    assert len({node for _, node in compared}) == len(texts) - 700


def test_the_bound_rules_out_most_unlinked_pairs_and_no_linked_one():
    similarity = Similarity(3, 85)
    texts = [text for _, text in make_near_duplicate_docs()[:200]]
    sketch = similarity.sketch(pa.record_batch({"text": texts}))
    sets = [shingle_set(text, 3) for text in texts]
    left, right = np.triu_indices(len(texts), 1)
    linked = np.array(
        [
            meets_jaccard_threshold(sets[one], sets[other], 85)
            for one, other in zip(left, right)
        ]
    )
    may = similarity.may_link(sketch["size"], sketch["parity"], left, right)
    assert linked.any() and may[linked].all() and may[~linked].mean() < 0.03


def test_a_pair_exactly_at_the_threshold_is_linked():
    whole = pa.array([generate_text(1, 22)] * 2)
    shorter = pa.array([generate_text(1, 19), generate_text(1, 18)])
    assert Similarity(3, 85).links(whole, shorter).tolist() == [True, False]


def test_one_row_of_each_group_stays(spark):
    first = (3, generate_text(1, 100))
    near = (5, generate_text(1, 99))
    docs = [
        near,
        first,
        first,
        (None, generate_text(1, 98)),
        (7, generate_text(2, 100)),
        (8, None),
        (9, ""),
    ]
    result = records(
        drop_near_duplicates(create_docs_df(spark, docs)).orderBy("doc_id")
    )
    assert [tuple(row.values()) for row in result] == [first, *docs[-3:]]
