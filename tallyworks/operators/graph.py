"""Connected components and random walks over edge lists."""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.joins import join_lookup, make_lookup_joiner
from tallyworks.operators.pairs import symmetrize_pairs
from tallyworks.sources.tables import create_small_dataframe
from tallyworks.storage.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENDS = ("node", "neighbour")
LINKS_PER_TASK = 1_000_000
# Materialize a random walk after this many steps to keep its query plan small.
STEPS_PER_PLAN = 5


def connected_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Label each ``node`` with its ``component``, the minimum node id reachable from it.

    ``edges`` has ``node`` and ``neighbour`` columns. Each task first reduces its partition of the
    edges to stars. Then the large-star and small-star steps of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014), alternate until every component is a single star
    centred on its minimum id. The number of passes is logarithmic in the longest path, the edge
    list never grows, and the edges of a high-degree node are spread across many tasks.
    """
    edge_df = materialize(
        edges.select(*(F.col(name).cast("long") for name in ENDS)), "links"
    )
    partitioned = edge_df.repartition(
        max(1, math.ceil(edge_df.count() / links_per_task))
    )
    edge_df = materialize(
        partitioned.mapInArrow(_local_star_edges, "node long, neighbour long"),
        "components",
    )
    while not _is_star_forest(edge_df):
        edge_df = materialize(
            _small_star(materialize(_large_star(edge_df), "links")), "components"
        )
    endpoints = F.explode(F.array(*ENDS)).alias("node")
    return edge_df.select(endpoints, F.col("neighbour").alias("component")).distinct()


def _local_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Connect each node to the minimum node reachable within the partition, omitting self-loops."""
    edge_arrays = [
        np.array([batch[name].to_numpy() for name in ENDS]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, edges = np.unique(np.hstack(edge_arrays), return_inverse=True)
    edges = edges.reshape(2, -1)
    parent = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    yield pa.record_batch([nodes, nodes[parent]], list(ENDS)).filter(
        nodes != nodes[parent]
    )


def _with_lowest_neighbour(edges: DataFrame) -> DataFrame:
    min_ids = edges.groupBy("node").agg(F.min(F.least(*ENDS)).alias("lowest"))
    return join_lookup(edges, materialize(min_ids, "lowest"), "node")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher-id neighbours to the minimum id among it and its neighbours."""
    neighbours = _with_lowest_neighbour(symmetrize_pairs(edges, ENDS, ENDS))
    higher_neighbours = neighbours.filter(F.col("neighbour") > F.col("node"))
    return higher_neighbours.select("neighbour", "lowest").toDF(*ENDS)


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower-id neighbours to the minimum id among them.

    All edges point from the higher id to the lower id.
    """
    new_edges = (
        _with_lowest_neighbour(edges)
        .select(F.explode(F.array(*ENDS)), "lowest")
        .toDF(*ENDS)
    )
    return new_edges.filter(F.col("node") != F.col("neighbour")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has either only incoming edges or just one edge, an outgoing one."""
    nodes = (
        symmetrize_pairs(edges, ENDS, ENDS)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("neighbour").alias("lowest"))
    )
    return nodes.filter(
        (F.col("lowest") < F.col("node")) & (F.col("degree") > 1)
    ).isEmpty()


def random_walk_with_restart(
    edges: DataFrame, start: int, steps: int, restart: float
) -> DataFrame:
    """Return ``node``, ``hops`` and ``mass`` after ``steps`` of a walk restarting at ``start``.

    ``edges`` has one row per undirected edge, with ``node``, ``neighbour`` and a positive
    ``weight``. At each step, every node sends the fraction ``restart`` of its probability mass to
    the start node and splits the rest among its neighbours by weight. ``hops`` is the unweighted
    shortest-path distance from the start node. An isolated start node keeps all the mass.
    """
    directed_edges = symmetrize_pairs(materialize(edges, "links"), ENDS, ENDS)
    strengths = materialize(
        directed_edges.groupBy("node").agg(F.sum("weight").alias("strength")), "nodes"
    )
    start_df = create_small_dataframe(
        edges.sparkSession, [(start, 0)], "node bigint, hops int"
    )
    visited = start_df.withColumn("mass", F.lit(1.0))
    if strengths.filter(F.col("node") == start).isEmpty():
        return visited

    probability = (F.col("weight") / F.col("strength")).alias("share")
    transitions = materialize(
        join_lookup(directed_edges, strengths, "node").select(*ENDS, probability),
        "moves",
    )
    # The walk has at most one row per node, so a single broadcast size check covers every step.
    join_transitions = make_lookup_joiner(
        transitions, strengths.withColumn("hops", F.lit(0)), "node"
    )
    for step in range(steps):
        if step and step % STEPS_PER_PLAN == 0:
            visited = materialize(visited, "walk")
        propagated = join_transitions(visited).select(
            "neighbour",
            F.col("hops") + 1,
            (1 - restart) * F.col("mass") * F.col("share"),
        )
        # Every visited node has an edge, so no mass is lost and the restart mass is constant.
        visited = (
            start_df.withColumn("mass", F.lit(restart))
            .union(propagated)
            .groupBy("node")
            .agg(F.min("hops").alias("hops"), F.sum("mass").alias("mass"))
        )
    return visited.filter(F.col("mass") > 0)
