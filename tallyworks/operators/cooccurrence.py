"""Co-occurrence aggregates for items that share a group, such as movies rated by the same user.

Every similarity measure needs the product of two items' values, summed over their common groups.
This is a sparse matrix multiplication. A self-join would produce a row for every term, shuffle most
of those rows, and send all terms of a large group to a single task.

This module computes the product in tiles instead. Groups are hashed into shards of bounded size and
items into blocks; a tile is a pair of blocks within one shard. Spark partitions the members (group
and item rows) by tile, NumPy sums their terms, and only the aggregates become rows. A large group
gets its own shard with more blocks, so the work per tile is independent of group or item skew.

Spark also sorts each tile by group, so a task can stream it in batches and retain only a few bytes
per member. Terms are computed in evenly sized chunks, even for high-frequency items.
"""

import math
import sys
from collections.abc import Iterator, Mapping
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallyworks.operators.joins import join_lookup
from tallyworks.operators.ranking import with_running_totals
from tallyworks.storage.scratch import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of members per shard. A tile is never larger than its shard.
SHARD_MEMBERS = 6_000_000
# Blocks spread a shard across idle cores, at the cost of shuffling each member once per block.
MAX_BLOCKS = 4
# A group is large if it exceeds this many members per block even with MAX_BLOCKS blocks.
BLOCK_MEMBERS = 2048
# With more tiles than this, a task processes several tiles sequentially.
MAX_PARTITIONS = 50_021
# Approximate number of members a task sorts by item in one pass.
PASS_MEMBERS = 1 << 17
# Approximate number of terms computed per chunk, sized to fit in the CPU cache.
SLAB_TERMS = 1 << 16
# Aggregate in a dense array if it needs at most this many slots per term.
DENSE_SLOTS_PER_TERM = 32

_INVOLVED = "is_involved"

Products = Mapping[str, tuple[str, str]]


class Tiling(NamedTuple):
    """Members partitioned by tile. With one shard, each tile's sums are already final."""

    members: DataFrame
    tiles: int
    is_one_shard: bool


class _TileMembers(NamedTuple):
    """Columnar tile members. Partners are contiguous, at ``partner_offset`` from each member."""

    item: np.ndarray
    partner_offset: np.ndarray
    partner_count: np.ndarray
    values: dict[str, np.ndarray]


def cooccurrence(
    members: DataFrame,
    group_col: str,
    item_col: str,
    products: Products | None = None,
    min_shared: int = 1,
    involving: Column | None = None,
) -> DataFrame:
    """Return pairs ``item1`` < ``item2`` with their ``shared`` group count and ``products`` sums.

    ``members`` has one row per integer ``group_col`` and ``item_col``, and no nulls. It is counted
    first, so pass a materialized DataFrame. Each entry in ``products`` names the two columns to
    multiply: one from the first item and one from the second. Integer sums are exact. Pairs that
    share fewer than ``min_shared`` groups are dropped. If ``involving`` is given, two members are
    paired only if at least one satisfies that condition.
    """
    products = dict(products or {})
    value_types = {
        name: (
            "bigint"
            if isinstance(members.schema[name].dataType, IntegralType)
            else "double"
        )
        for factors in products.values()
        for name in factors
    }
    sum_types = {"shared": "bigint"} | {
        name: (
            "bigint"
            if value_types[left_col] == value_types[right_col] == "bigint"
            else "double"
        )
        for name, (left_col, right_col) in products.items()
    }
    members = members.select(
        F.col(group_col).cast("bigint").alias("group"),
        F.col(item_col).cast("bigint").alias("item"),
        *(F.col(name).cast(data_type) for name, data_type in value_types.items()),
        *([] if involving is None else [involving.alias(_INVOLVED)]),
    )
    tiled, n_tiles, is_one_shard = partition_into_tiles(members, min_shared)

    def aggregate_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tile in groupby(
            _rebatch_by_group(batches), lambda b: b["tile"][0].as_py()
        ):
            for sums in _aggregate_tile(tile, products):
                yield (
                    sums.filter(sums["shared"].to_numpy() >= min_shared)
                    if is_one_shard
                    else sums
                )

    schema = ", ".join(
        ["item1 bigint, item2 bigint", *map(" ".join, sum_types.items())]
    )
    # With one tile per partition, a faster single-key sort is sufficient.
    sort_cols = ["group"] if n_tiles <= MAX_PARTITIONS else ["tile", "group"]
    tile_sums = tiled.sortWithinPartitions(sort_cols).mapInArrow(
        aggregate_tiles, schema
    )
    if is_one_shard:
        return tile_sums
    # Pairs are unique within a tile, so map-side aggregation would have nothing to combine.
    by_pair = tile_sums.repartition("item1", "item2").groupBy("item1", "item2")
    totals = by_pair.agg(*(F.sum(name).alias(name) for name in sum_types))
    return totals.filter(F.col("shared") >= min_shared)


def partition_into_tiles(members: DataFrame, min_shared: int = 1) -> Tiling:
    """Replicate each member to every ``tile`` that needs it, tagged with its ``side`` there."""
    n_members, n_items = members.agg(
        F.count("*"), F.approx_count_distinct("item")
    ).first()
    n_shards = max(1, math.ceil(n_members / SHARD_MEMBERS))
    blocks_per_shard = _choose_block_count(
        members.sparkSession.sparkContext.defaultParallelism / n_shards
    )
    tiles_per_shard = math.comb(blocks_per_shard + 1, 2)
    first_tile = F.pmod(F.xxhash64("group"), F.lit(n_shards)) * tiles_per_shard
    prepared = members
    n_blocks = F.lit(blocks_per_shard)
    n_extra_tiles = 0

    # Group size is bounded by the number of items, so skip skew handling when there are few items.
    if n_items > MAX_BLOCKS * BLOCK_MEMBERS:
        prepared = _drop_rare_items(members, min_shared)
        large_groups, n_extra_tiles = _find_large_groups(prepared)
        prepared = join_lookup(prepared, large_groups, "group", "left")
        first_tile = F.coalesce(
            F.col("first_tile") + n_shards * tiles_per_shard, first_tile
        )
        n_blocks = F.coalesce("blocks", n_blocks)

    own_block = F.col("own_block")
    other_block = F.col("other_block")
    # Diagonal tiles (a block paired with itself) are half the work, so they come last in a shard.
    tile_row = F.when(own_block == other_block, n_blocks).otherwise(
        F.greatest(own_block, other_block)
    )
    tile_id = first_tile + _tile_count(tile_row - 1) + F.least(own_block, other_block)
    n_tiles = n_shards * tiles_per_shard + n_extra_tiles
    tiled = (
        prepared.withColumn("own_block", F.pmod(F.xxhash64("item"), n_blocks))
        .withColumn("other_block", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .select(
            tile_id.cast("int"),
            F.signum(own_block - other_block).cast("tinyint"),
            *members.columns,
        )
        .toDF("tile", "side", *members.columns)
        .repartitionById(min(n_tiles, MAX_PARTITIONS), "tile")
    )
    return Tiling(tiled, n_tiles, is_one_shard=n_tiles == tiles_per_shard)


def _choose_block_count(cores_per_shard: float) -> int:
    """Choose a block count that keeps a shard's cores busy: n blocks yield n^2 / 2 full tiles."""
    return min(MAX_BLOCKS, max(1, round(math.sqrt(2 * cores_per_shard))))


def _tile_count(n_blocks: Column) -> Column:
    return F.shiftright(n_blocks * (n_blocks + 1), 1)


def _drop_rare_items(members: DataFrame, min_shared: int) -> DataFrame:
    """Drop items in fewer than ``min_shared`` groups, since they cannot form a qualifying pair."""
    if min_shared <= 1:
        return members
    frequent = (
        members.groupBy("item")
        .count()
        .filter(F.col("count") >= min_shared)
        .select("item")
    )
    return materialize(
        join_lookup(members, materialize(frequent, "items"), "item"), "members"
    )


def _find_large_groups(members: DataFrame) -> tuple[DataFrame, int]:
    """Return each large group's ``blocks`` and ``first_tile``, plus their total tile count."""
    block_counts = members.groupBy("group").agg(
        F.ceil(F.count("*") / BLOCK_MEMBERS).alias("blocks")
    )
    n_tiles = _tile_count(F.col("blocks"))
    large_groups = block_counts.filter(F.col("blocks") > MAX_BLOCKS)
    large_groups = with_running_totals(large_groups, ["group"], {"end": n_tiles})
    layout = large_groups.select(
        "group", "blocks", (F.col("end") - n_tiles).alias("first_tile")
    )
    return layout, large_groups.agg(F.sum(n_tiles)).first()[0] or 0


def _rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch input sorted by tile and group so each batch holds complete groups from one tile."""
    pending = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending, batch])
        tile = table["tile"].to_numpy()
        group = table["group"].to_numpy()
        last_group_start = np.argmax((tile == tile[-1]) & (group == group[-1]))
        for start, end in pairwise(
            sorted({0, *np.flatnonzero(np.diff(tile)) + 1, last_group_start})
        ):
            yield table[start:end]
        pending = table[last_group_start:].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _aggregate_tile(
    tile: Iterator[pa.Table], products: Products
) -> Iterator[pa.RecordBatch]:
    """Yield a tile's sums in batches of a few ``item1`` values, emitting each pair once."""
    item_ids, members, dtypes = _pack_tile(
        tile, {name for cols in products.values() for name in cols}
    )
    item_codes = members.item
    values = members.values
    n_items = len(item_ids)
    # Carry over the sums of a chunk's last item, since its terms may continue in the next chunk.
    carry_keys = np.zeros(0, np.int64)
    carry_sums = dict.fromkeys(["shared", *products], 0)

    def build_batch(keys: np.ndarray, sums: dict[str, np.ndarray]) -> pa.RecordBatch:
        item1, item2 = np.divmod(keys, n_items)
        return pa.record_batch(
            {"item1": item_ids[item1], "item2": item_ids[item2], **sums}
        )

    for left_rows in _chunk_members(members, n_items):
        counts = members.partner_count[left_rows].astype(np.int64)
        right_rows = _expand_ranges(
            left_rows + members.partner_offset[left_rows], counts
        )
        key_offsets = item_codes[left_rows].astype(np.int64) * n_items
        base_key = carry_keys.min(initial=key_offsets[0])
        term_keys = np.repeat(key_offsets - base_key, counts) + item_codes[right_rows]
        keys, slots, shared = _unique_with_counts(
            np.append(carry_keys - base_key, term_keys)
        )
        carry_slots, slots = np.split(slots, [len(carry_keys)])
        shared[carry_slots] += carry_sums["shared"] - 1
        sums = {"shared": shared}
        for name, (left_col, right_col) in products.items():
            factors = values[left_col][left_rows].astype(
                np.result_type(dtypes[left_col], dtypes[right_col])
            )
            sums[name] = np.zeros(len(keys), factors.dtype)
            sums[name][carry_slots] = carry_sums[name]
            np.add.at(
                sums[name],
                slots,
                np.repeat(factors, counts) * values[right_col][right_rows],
            )
        keys += base_key
        n_final = np.searchsorted(keys, key_offsets[-1])
        carry_keys = keys[n_final:]
        carry_sums = {name: col[n_final:] for name, col in sums.items()}
        if n_final:
            yield build_batch(
                keys[:n_final], {name: col[:n_final] for name, col in sums.items()}
            )
    if len(carry_keys):
        yield build_batch(carry_keys, carry_sums)


def _pack_tile(
    tile: Iterator[pa.Table], value_cols: set[str]
) -> tuple[np.ndarray, _TileMembers, dict[str, np.dtype]]:
    """Return a tile's sorted item ids, its downcast members and the original value dtypes."""
    columns = [np.zeros(0, np.int8) for _ in range(3 + len(value_cols))]
    for batch in tile:
        item_ids, item_codes = _encode_ids(batch["item"])
        order, first_partner, partner_count = _partner_ranges(
            batch, item_codes, len(item_ids)
        )
        values = {name: batch[name].to_numpy()[order] for name in value_cols}
        partner_offset = first_partner - np.arange(len(order))
        batch_columns = (
            item_ids[item_codes[order]],
            partner_offset,
            partner_count,
            *values.values(),
        )
        columns = list(map(_extend_column, columns, batch_columns))

    ids, partner_offset, partner_count, *packed_values = columns
    item_ids = np.unique(ids)
    item_codes = np.zeros(0, np.int8)
    for start in range(0, len(ids), PASS_MEMBERS):
        item_codes = _extend_column(
            item_codes, np.searchsorted(item_ids, ids[start : start + PASS_MEMBERS])
        )
    members = _TileMembers(
        item_codes, partner_offset, partner_count, dict(zip(values, packed_values))
    )
    return (
        item_ids.astype(np.int64),
        members,
        {name: values[name].dtype for name in values},
    )


def _extend_column(column: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Append ``numbers`` to ``column``, in place unless a wider dtype is needed to stay exact."""
    for dtype in (np.int8, np.int16, np.int32, numbers.dtype):
        with np.errstate(invalid="ignore"):
            downcast = numbers.astype(np.promote_types(column.dtype, dtype))
        if np.array_equal(downcast, numbers):
            break
    column, old_length = column.astype(downcast.dtype, copy=False), len(column)
    column.resize(old_length + len(downcast), refcheck=False)
    column[old_length:] = downcast
    return column


def _chunk_members(members: _TileMembers, n_items: int) -> Iterator[np.ndarray]:
    """Yield indices of members with partners in item order, about ``SLAB_TERMS`` terms at a time."""
    item_codes = members.item
    item_counts = np.zeros(n_items, np.int64)
    for start in range(0, len(item_codes), PASS_MEMBERS):
        item_counts += np.bincount(
            item_codes[start : start + PASS_MEMBERS], minlength=n_items
        )
    for item_start, item_end in _chunk_bounds(item_counts, PASS_MEMBERS):
        left_rows = np.flatnonzero((item_codes >= item_start) & (item_codes < item_end))
        left_rows = left_rows[members.partner_count[left_rows] > 0]
        left_rows = left_rows[np.argsort(item_codes[left_rows], kind="stable")]
        for start, end in _chunk_bounds(members.partner_count[left_rows], SLAB_TERMS):
            yield left_rows[start:end]


def _chunk_bounds(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Return (start, end) bounds splitting ``sizes`` into chunks of about ``target_size`` total."""
    chunk_ids = np.cumsum(sizes, dtype=np.int64) // target_size
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    )


def _encode_ids(ids: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``ids``, returning the sorted distinct values and each id's index."""
    distinct = ids.unique().sort()
    return distinct.to_numpy(), pc.index_in(ids, distinct).to_numpy().astype(np.int64)


def _partner_ranges(
    tile: pa.Table, item_codes: np.ndarray, n_items: int
) -> tuple[np.ndarray, ...]:
    """Return the members' sort order and the start and length of each partner range within it.

    A member's partners are the members of its group on the opposite ``side`` with a higher item
    id. A tile's two blocks are sides -1 and 1; a block paired with itself is side 0.
    """
    _, group_codes = _encode_ids(tile["group"])
    side = tile["side"].to_numpy()
    rows = np.arange(len(item_codes))
    bucket = 8 * group_codes + side
    probe = 8 * group_codes - side
    if _INVOLVED in tile.column_names:
        # Copy involved members to bucket + 3, which uninvolved members probe for partners.
        # The copies themselves probe a bucket that is always empty.
        is_involved = tile[_INVOLVED].to_numpy()
        rows = np.append(rows, rows[is_involved])
        bucket = np.append(bucket, bucket[is_involved] + 3)
        probe = np.append(probe + 3 * ~is_involved, 8 * group_codes[is_involved] + 5)
    sort_keys = bucket * n_items + item_codes[rows]
    order = np.argsort(sort_keys)
    rows = rows[order]
    sort_keys = sort_keys[order]
    probe = probe[order] * n_items
    starts = np.searchsorted(sort_keys, probe + item_codes[rows], side="right")
    return rows, starts, np.searchsorted(sort_keys, probe + n_items) - starts


def _expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1]) + np.repeat(starts - (ends - lengths), lengths)


def _unique_with_counts(numbers: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the distinct values of ``numbers``, the inverse indices and the value counts."""
    if numbers.max() > DENSE_SLOTS_PER_TERM * len(numbers):
        return np.unique(numbers, return_inverse=True, return_counts=True)
    slots = np.bincount(numbers)
    distinct = np.flatnonzero(slots > 0)
    counts = slots[distinct]
    slots[distinct] = np.arange(len(distinct))
    return distinct, slots[numbers], counts
