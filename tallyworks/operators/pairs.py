"""Generate item pairs within groups and enrich them with details of both items.

Use :func:`generate_tiled_pairs` only when the pairs themselves are the output. For sums over pairs,
use :func:`tallyworks.operators.cooccurrence.cooccurrence`, which avoids generating these rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.joins import fits_broadcast, join_lookup
from tallyworks.session import get_shuffle_partitions
from tallyworks.storage.scratch import materialize

ITEM_PAIR_COLUMNS = ("item1", "item2")
CHUNK_SIZE = 256


def generate_tiled_pairs(
    members: DataFrame, group_col: str, item_col: str, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Return all pairs within each group, as ``group_col`` and the structs ``a`` and ``b``.

    The structs hold the remaining columns, and ``a`` has the lower ``item_col``.

    A plain self-join would send all of a group's pairs to a single task. Instead, large groups are
    hashed into chunks of about ``chunk_size`` rows, and the join key is a tile: a pair of chunks.
    ``members`` is read several times, so it should be materialized. Deduplicate it first.
    """
    chunk_counts = members.groupBy(group_col).agg(
        F.ceil(F.count("*") / chunk_size).alias("chunks")
    )
    large_groups = materialize(chunk_counts.filter(F.col("chunks") > 1), "large-groups")
    with_chunk_counts = join_lookup(members, large_groups, group_col, "left").fillna(
        {"chunks": 1}
    )
    member = F.struct(*(name for name in members.columns if name != group_col))

    def build_join_side(side: str, other_side: str) -> DataFrame:
        return with_chunk_counts.select(
            group_col,
            member.alias(side),
            F.pmod(F.xxhash64(member), "chunks").alias(f"chunk_{side}"),
            F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias(
                f"chunk_{other_side}"
            ),
        )

    join_keys = [group_col, "chunk_a", "chunk_b"]
    # Fix the partition count, because AQE would size this stage by its input, not its output.
    left_df = build_join_side("a", "b").repartition(
        get_shuffle_partitions(members.sparkSession), *join_keys
    )
    pairs = left_df.join(build_join_side("b", "a"), join_keys).filter(
        F.col("a")[item_col] < F.col("b")[item_col]
    )
    return pairs.select(group_col, "a", "b")


def join_pair_details(
    pairs: DataFrame, pair_cols: tuple[str, str], details: DataFrame, key: str
) -> DataFrame:
    """Inner-join materialized ``details`` to both items of each pair, with suffixes 1 and 2."""
    can_broadcast = fits_broadcast(details)
    for suffix, pair_col in enumerate(pair_cols, start=1):
        renames = {
            name: pair_col if name == key else f"{name}{suffix}"
            for name in details.columns
        }
        item_details = details.withColumnsRenamed(renames)
        if can_broadcast:
            pairs = pairs.join(F.broadcast(item_details), pair_col)
        else:
            pairs = join_lookup(materialize(pairs, "pairs"), item_details, pair_col)
    return pairs


def with_item_sizes(pairs: DataFrame, members: DataFrame, item_col: str) -> DataFrame:
    """Add ``size1`` and ``size2``, the row counts of ``item1`` and ``item2`` in ``members``."""
    sizes = materialize(
        members.groupBy(item_col).agg(F.count("*").alias("size")), "sizes"
    )
    return join_pair_details(pairs, ITEM_PAIR_COLUMNS, sizes, item_col)


def symmetrize_pairs(
    pairs: DataFrame, pair_cols: tuple[str, str], output_cols: tuple[str, str]
) -> DataFrame:
    """Emit each unordered pair in both directions, renaming ``pair_cols`` to ``output_cols``."""

    def make_pair(source: str, target: str) -> Column:
        return F.struct(
            F.col(source).alias(output_cols[0]), F.col(target).alias(output_cols[1])
        )

    other_cols = [name for name in pairs.columns if name not in pair_cols]
    return pairs.select(
        F.inline(F.array(make_pair(*pair_cols), make_pair(*reversed(pair_cols)))),
        *other_cols,
    )
