"""Test the shared operators against brute-force results on inputs with hot keys."""

import random
from collections import defaultdict
from itertools import accumulate, combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyworks.operators import cooccurrence as cooccurrence_module
from tallyworks.operators.best_matches import top_k_matches
from tallyworks.operators.cooccurrence import cooccurrence
from tallyworks.operators.graph import connected_components, random_walk_with_restart
from tallyworks.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    fits_broadcast,
    join_lookup,
)
from tallyworks.operators.pairs import generate_tiled_pairs
from tallyworks.operators.quantiles import approximate_percentiles
from tallyworks.operators.ranking import with_running_totals
from tallyworks.operators.similar_sets import choose_lsh_bands, find_similar_sets
from tallyworks.session import session_settings
from tallyworks.sources.tables import create_small_dataframe
from tests.support import NO_BROADCASTS, assert_rows, collect_rows

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def largest_partition_share(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("chunk_size", [1, 4, 100])
def test_tiled_pairs_contain_each_pair_once(spark, chunk_size):
    groups = {1: range(23), 2: [5], 3: [2**40, -1, 7, 8]}
    rows = [(group, item, -item) for group, items in groups.items() for item in items]
    members = create_small_dataframe(
        spark, rows, "owner int, item bigint, value bigint"
    )
    pairs = generate_tiled_pairs(members, "owner", "item", chunk_size)
    expected = [
        (group, a, b, -b)
        for group, items in groups.items()
        for a, b in combinations(sorted(items), 2)
    ]
    assert_rows(pairs.select("owner", "a.item", "b.item", "b.value"), expected)


def test_tiled_pairs_distribute_large_group_across_partitions(spark):
    members = spark.range(2000).select(F.lit(1).alias("owner"), "id")
    assert largest_partition_share(generate_tiled_pairs(members, "owner", "id")) < 0.25


@pytest.mark.parametrize(
    "limits",
    [
        {},
        {"SHARD_MEMBERS": 100},
        {"SHARD_MEMBERS": 10},
        {"BLOCK_MEMBERS": 8, "MAX_PARTITIONS": 7},
        {
            "SHARD_MEMBERS": 150,
            "BLOCK_MEMBERS": 10,
            "SLAB_TERMS": 7,
            "DENSE_SLOTS_PER_TERM": 0,
        },
    ],
    ids=["one shard", "some shards", "many shards", "large groups", "sparse slabs"],
)
def test_cooccurrence_equals_brute_force(spark, monkeypatch, limits):
    for name, limit in limits.items():
        monkeypatch.setattr(cooccurrence_module, name, limit)
    rng = random.Random(2)
    items = [*range(-3, 55), 2**40, 2**62]
    groups = {
        owner: [0, *rng.sample(items[4:20], rng.randint(0, 6))] for owner in range(60)
    }
    groups |= {-1: items, 2**50: items[5:50]}
    # The counts are too large for their products to be summed exactly as doubles.
    values = {
        (owner, item): (rng.randrange(2**28), rng.uniform(-2, 2))
        for owner, group_items in groups.items()
        for item in group_items
    }
    terms = defaultdict(list)
    for owner, group_items in groups.items():
        for a, b in combinations(sorted(group_items), 2):
            (count_a, weight_a), (count_b, _) = values[owner, a], values[owner, b]
            terms[a, b].append((1, count_a * count_b, weight_a * count_b))

    rows = [(*key, *value) for key, value in values.items()]
    members = create_small_dataframe(
        spark, rows, "owner bigint, thing bigint, count int, weight double"
    )
    products = {"counts": ("count", "count"), "mixed": ("weight", "count")}
    actual = cooccurrence(members, "owner", "thing", products, min_shared=2)
    assert_rows(
        actual,
        [(*pair, *map(sum, zip(*t))) for pair, t in terms.items() if len(t) >= 2],
    )


def test_large_group_is_partitioned_into_bounded_tiles(spark, monkeypatch):
    monkeypatch.setattr(cooccurrence_module, "BLOCK_MEMBERS", 50)
    members = spark.range(500).select(
        F.lit(1).alias("group"), F.col("id").alias("item")
    )
    tiled = cooccurrence_module.partition_into_tiles(members).members
    tile_sizes = [
        size for _, size in tiled.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(tile_sizes) == 55 and max(tile_sizes) < 3 * 50


def test_infrequent_items_are_pruned_before_pairing(spark):
    large_group = spark.range(100_000).select(
        F.lit(0).alias("group"), F.col("id").alias("item")
    )
    small_groups = create_small_dataframe(
        spark, [(1, 5), (1, 7), (1, 8), (2, 5), (2, 7)], "group int, item long"
    )
    members = large_group.union(small_groups)
    assert (
        cooccurrence_module.partition_into_tiles(members, min_shared=3).members.count()
        < 100
    )
    assert_rows(cooccurrence(members, "group", "item", min_shared=3), [(5, 7, 3)])


def test_lsh_band_size_grows_with_set_count_and_preserves_recall():
    layouts = [choose_lsh_bands(num_sets, 0.7) for num_sets in (0, 50_000, 10**9 - 1)]
    assert [hashes for _, hashes in layouts] == [4, 5, 9]
    assert all(1 - (1 - 0.7**hashes) ** bands > 0.99 for bands, hashes in layouts)


def test_running_totals_continue_across_range_partitions(spark):
    values = [random.Random(n).randint(-(2**40), 2**40) for n in range(300)]
    df = create_small_dataframe(
        spark, list(enumerate(values)), "id int, value bigint"
    ).repartition(5)
    with session_settings(spark, NO_COALESCING):
        sums = {"n": F.lit(1), "sum": F.col("value")}
        totals = with_running_totals(df, [F.desc("value")], sums)
    descending = sorted(values, reverse=True)
    assert len(totals.inputFiles()) > 1
    assert_rows(
        totals.drop("id"), zip(descending, range(1, 301), accumulate(descending))
    )


def test_fits_broadcast_uses_actual_data_size(spark):
    lookup = create_small_dataframe(
        spark, [(1, ["x" * 5000])], "key int, texts array<string>"
    )
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: "1000"}):
        assert fits_broadcast(lookup.select("key")) and not fits_broadcast(lookup)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_lookup_salts_hot_key_when_too_large_to_broadcast(spark, how):
    key = F.when(F.col("id") % 2 == 0, 7).when(F.col("id") % 5 != 0, F.col("id"))
    facts = spark.range(4000).withColumn("key", key)
    lookup = spark.range(3000).select(
        F.col("id").alias("key"), F.explode(F.lit(["a", "b"]))
    )
    with session_settings(spark, NO_BROADCASTS | NO_COALESCING):
        joined = join_lookup(facts, lookup, "key", how)
        assert largest_partition_share(joined) < 0.35
        assert_rows(joined, collect_rows(facts.join(lookup, "key", how)))


@pytest.mark.parametrize("links_per_task", [1000, 100])
def test_connected_components_of_chain_star_and_cycle(spark, links_per_task):
    chain = random.Random(5).sample(range(1000, 1400), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((900, n) for n in range(50)),
        (-5, -6),
        (-6, -7),
        (-7, -5),
    ]
    edges_df = create_small_dataframe(spark, edges, "node bigint, neighbour bigint")
    actual = connected_components(edges_df, links_per_task)
    components = [chain, [900, *range(50)], [-5, -6, -7]]
    assert_rows(
        actual,
        [(node, min(component)) for component in components for node in component],
    )


@pytest.mark.parametrize("settings", [{}, NO_BROADCASTS], ids=["broadcast", "shuffled"])
def test_random_walk_matches_power_iteration(spark, settings):
    edges = [(0, 1, 3), (0, 2, 1), (1, 2, 2), *((n, n + 1, 1) for n in range(2, 11))]
    weights = np.zeros((12, 12))
    for a, b, weight in edges:
        weights[a, b] = weights[b, a] = weight
    mass = start = np.eye(12)[0]
    for _ in range(7):
        mass = 0.8 * mass @ (weights / weights.sum(axis=1, keepdims=True)) + 0.2 * start
    edges_df = create_small_dataframe(
        spark, edges, "node bigint, neighbour bigint, weight bigint"
    )
    with session_settings(spark, settings):
        walk = random_walk_with_restart(edges_df, start=0, steps=7, restart=0.2)
        assert_rows(walk, zip(range(9), [0, 1, 1, 2, 3, 4, 5, 6, 7], mass.tolist()))
        assert_rows(
            random_walk_with_restart(edges_df, start=99, steps=7, restart=0.2),
            [(99, 0, 1.0)],
        )


def test_similar_sets_are_exact_and_include_duplicate_sets(spark):
    rng = random.Random(3)
    universe = [*range(150), *(2**33 * n for n in range(1, 50))]
    sets = {owner: {0, *rng.sample(universe, 25)} for owner in range(40)}
    sets |= {100 + owner: set(sorted(sets[owner])[2:]) | {-1} for owner in range(10)}
    sets |= {200 + i: sets[0] for i in range(30)} | {300: {0, 1}, 301: {0, 1}}
    rows = [
        (owner, element) for owner, elements in sets.items() for element in elements
    ]
    actual = find_similar_sets(
        create_small_dataframe(spark, rows, "owner int, element bigint"),
        0.5,
        min_size=20,
    )
    eligible_sets = {
        owner: elements for owner, elements in sets.items() if len(elements) >= 20
    }
    pairs = [
        (m, n, len(a & b), len(a & b) / len(a | b))
        for (m, a), (n, b) in combinations(eligible_sets.items(), 2)
    ]
    assert_rows(actual, [pair for pair in pairs if pair[3] >= 0.5])


@pytest.mark.parametrize("max_block_rows", [4, 1000])
def test_top_k_matches_equal_brute_force(spark, max_block_rows):
    rng = np.random.default_rng(1)
    queries = {2**40 + n: rng.integers(-3, 4, 3).astype(float) for n in range(15)}
    candidates = {n - 5: rng.integers(-3, 4, 3).astype(float) for n in range(30)}
    queries[0] = np.zeros(3)
    # One query has no candidates left, another only two; some exclusions reference unknown IDs.
    excluded = [(2**40, c) for c in candidates] + [
        (2**40 + 1, c) for c in range(-3, 99)
    ]
    excluded += [(2**40 + 2, 3), (2**40 + 2, 3), (77, 3)]

    def to_vector_df(vectors_by_id):
        rows = [(key, vector.tolist()) for key, vector in vectors_by_id.items()]
        return create_small_dataframe(spark, rows, "key bigint, vector array<float>")

    excluded_df = create_small_dataframe(spark, excluded, "q bigint, c bigint")
    actual = top_k_matches(
        to_vector_df(queries), to_vector_df(candidates), 5, excluded_df, max_block_rows
    )
    expected = []
    for q, query in queries.items():
        allowed = (c for c in candidates if (q, c) not in excluded)
        ranked = sorted((-float(query @ candidates[c]), c) for c in allowed)
        expected += [
            (q, rank, c, -score) for rank, (score, c) in enumerate(ranked[:5], start=1)
        ]
    assert_rows(actual, expected)


def test_approximate_percentiles_return_input_values_within_rank_tolerance(spark):
    df = spark.range(60_000).select(F.col("id") % 3 == 0, "id").toDF("third", "value")
    actual = approximate_percentiles(
        df, ["third"], "value", [10, 50, 99], accuracy=1000
    )
    assert actual.count() == 6
    for is_multiple_of_3, count, pct, value in collect_rows(actual):
        assert (
            count == (20_000 if is_multiple_of_3 else 40_000)
            and (value % 3 == 0) == is_multiple_of_3
        )
        assert value / 60_000 == pytest.approx(pct / 100, abs=0.002)
