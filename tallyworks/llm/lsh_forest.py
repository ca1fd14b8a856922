"""Candidate pair generation with an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree sorts all sets by a different signature, so sets with a long common prefix are adjacent.
Sets that share a root form a region (an LSH bucket), which is split only as deep as needed to keep
its leaves small. Pairs are emitted as ``node`` and ``neighbour``, lower ID first. Pairs ruled out
by the parity bitmaps are filtered within the task.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.arrays import (
    list_lengths,
    lengths_to_offsets,
    group_start_mask,
    parent_indices,
    expand_ranges,
)
from tallyworks.llm.documents import checkpoint_table
from tallyworks.llm.minhash import PATH_DEPTH, Similarity
from tallyworks.llm.shards import Columns, map_groups, map_shards
from tallyworks.operators.joins import join_lookup
from tallyworks.session import get_shuffle_partitions

# Larger regions are split into random slices of this size for sorting. Slices differ per tree.
SETS_PER_SLICE = 1024
SETS_PER_BLOCK = 256

PAIR_SCHEMA = "node long, neighbour long"


def regions(sets: DataFrame) -> DataFrame:
    """Return ``root``, ``node`` and ``path`` for sets that share a root with another set.

    Each row also includes its region's set count (``members``) and minimum set size (``smallest``).
    """
    root_and_path = F.inline(F.arrays_zip("roots", "paths")).alias("root", "path")
    entries = sets.select("node", "size", root_and_path)
    agg_exprs = F.count("*").alias("members"), F.min("size").alias("smallest")
    shared_roots = entries.groupBy("root").agg(*agg_exprs).filter(F.col("members") > 1)
    return join_lookup(
        entries.drop("size"), checkpoint_table(shared_roots, "regions"), "root"
    )


def neighbour_pairs(
    members: DataFrame, similarity: Similarity, leaf_size: int
) -> DataFrame:
    """Find candidate pairs in the output of :func:`regions` joined with ``size`` and ``parity``.

    A single-leaf region yields all of its candidate pairs. A deeper region yields, for each set,
    the candidate with the longest common prefix.
    """
    slice_index = F.pmod(
        F.xxhash64("root", "node"), F.ceil(F.col("members") / SETS_PER_SLICE)
    )
    sliced = members.withColumn("slice", F.xxhash64("root", slice_index)).repartition(
        "slice"
    )
    return map_groups(
        sliced, "slice", partial(_pair_neighbours, similarity, leaf_size), PAIR_SCHEMA
    )


def find_colliding_components(members: DataFrame) -> DataFrame:
    """Return ``root`` and ``component`` where multiple components in a region exceed block size."""
    component_sizes = members.groupBy("root", "component").count()
    oversized = component_sizes.filter(F.col("count") > SETS_PER_BLOCK).drop("count")
    return oversized.join(
        oversized.groupBy("root").count().filter(F.col("count") > 1),
        "root",
        "left_semi",
    )


def remaining_pairs(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Find all candidate pairs with the same ``root`` but a different ``component``.

    A region's largest component is never compared with itself, so an already connected group of
    near duplicates adds no comparisons. A member flagged ``is_apart`` has no edge to that component
    or to a flagged member of any other. The remaining members are compared with the whole region
    block by block.
    """
    largest_component = F.max(F.struct("count", "component", "open"))
    unresolved_regions = (
        members.groupBy("root", "component")
        .agg(F.count("*").alias("count"), F.count_if(~F.col("is_apart")).alias("open"))
        .groupBy("root")
        .agg(
            largest_component["component"].alias("largest"),
            F.ceil((F.sum("open") - largest_component["open"]) / SETS_PER_BLOCK).alias(
                "row"
            ),
            F.ceil(F.sum("count") / SETS_PER_BLOCK).alias("column"),
        )
        .filter(F.col("row") > 0)
    )
    members = join_lookup(
        members, checkpoint_table(unresolved_regions, "crowds"), "root"
    )

    def partition_into_tiles(df: DataFrame, axis: str, other_axis: str) -> DataFrame:
        block_id = F.pmod(F.xxhash64("node"), F.col(axis)).alias(axis)
        sets = F.collect_list(F.struct("node", "component", "size", "parity"))
        blocks = df.groupBy("root", block_id, other_axis).agg(
            sets.alias(f"{axis}_sets")
        )
        return blocks.withColumn(
            other_axis, F.explode(F.sequence(F.lit(0), F.col(other_axis) - 1))
        )

    row_blocks = partition_into_tiles(
        members.filter("component != largest AND NOT is_apart"), "row", "column"
    )
    tiles = row_blocks.join(
        partition_into_tiles(members, "column", "row"), ["root", "row", "column"]
    )
    repartitioned = tiles.select("row_sets", "column_sets").repartition(
        get_shuffle_partitions(tiles.sparkSession)
    )
    return map_shards(
        repartitioned,
        partial(_pair_across_components, similarity),
        PAIR_SCHEMA,
        16 * SETS_PER_BLOCK,
    )


def _pair_neighbours(
    similarity: Similarity, leaf_size: int, shard: pa.RecordBatch
) -> Columns:
    shard = shard.sort_by([(name, "ascending") for name in ("slice", "path", "node")])
    slices = shard["slice"].to_numpy()
    paths = shard["path"].to_numpy()
    is_leaf_start = group_start_mask(slices)
    for depth in range(1, PATH_DEPTH + 1):
        leaf_ids = np.cumsum(is_leaf_start)
        is_oversized = np.bincount(leaf_ids)[leaf_ids] > leaf_size
        is_leaf_start |= is_oversized & group_start_mask(
            paths >> 8 * (PATH_DEPTH - depth)
        )

    # Pair adjacent sets across leaf boundaries too, so that no set is isolated in a deep region.
    leaf_ids = np.cumsum(is_leaf_start)
    left = []
    right = []
    for distance in range(1, leaf_size):
        group_ids = slices if distance == 1 else leaf_ids
        left.append(np.flatnonzero(group_ids[:-distance] == group_ids[distance:]))
        right.append(left[-1] + distance)
    left = np.concatenate(left)
    right = np.concatenate(right)
    is_candidate = similarity.may_link(
        shard["size"].to_numpy(), shard["parity"], left, right
    )
    left, right = np.append(left[is_candidate], right[is_candidate]), np.append(
        right[is_candidate], left[is_candidate]
    )

    closest_first = np.lexsort([right < left, paths[left] ^ paths[right], left])
    left = left[closest_first]
    right = right[closest_first]
    is_selected = group_start_mask(left) | (
        shard["members"].to_numpy()[left] <= leaf_size
    )
    return _to_distinct_pairs(
        shard["node"].to_numpy(), left[is_selected], right[is_selected]
    )


def _pair_across_components(similarity: Similarity, tiles: pa.RecordBatch) -> Columns:
    row_sets, column_sets = tiles.columns
    sets = pa.concat_arrays([row_sets.flatten(), column_sets.flatten()])
    nodes, components, sizes, parity = sets.flatten()
    tile_indices = parent_indices(list_lengths(row_sets))
    widths = list_lengths(column_sets)
    left = parent_indices(widths[tile_indices])
    right = len(tile_indices) + expand_ranges(
        lengths_to_offsets(widths)[tile_indices], widths[tile_indices]
    )
    is_cross_component = components.to_numpy()[left] != components.to_numpy()[right]
    left = left[is_cross_component]
    right = right[is_cross_component]
    is_candidate = similarity.may_link(sizes.to_numpy(), parity, left, right)
    return _to_distinct_pairs(nodes.to_numpy(), left[is_candidate], right[is_candidate])


def _to_distinct_pairs(
    nodes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> Columns:
    min_ids, max_ids = np.sort([nodes[left], nodes[right]], axis=0)
    order = np.lexsort([max_ids, min_ids])
    distinct_indices = order[group_start_mask(min_ids[order], max_ids[order])]
    return {"node": min_ids[distinct_indices], "neighbour": max_ids[distinct_indices]}
