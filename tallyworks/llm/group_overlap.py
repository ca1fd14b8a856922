"""Count the shingles each text shares with other components, without pairwise comparisons.

Texts are hash-partitioned into blocks of bounded size, and each block emits its distinct shingles.
A shingle common to an entire component therefore produces only one row per block.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.arrays import lengths_to_offsets, group_start_mask, segment_sums
from tallyworks.llm.documents import checkpoint_table
from tallyworks.llm.minhash import Similarity
from tallyworks.operators.joins import join_lookup

BLOCK_BYTES = 1 << 20


def count_cross_component_shingles(
    texts: DataFrame, similarity: Similarity, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Count the shingles in each node's ``text`` that also occur in another ``component``.

    Returns ``node`` and ``shared``. ``texts`` is scanned three times, so pass a checkpointed table.
    """

    def aggregate_shingles(block: pa.Table) -> pa.Table:
        shingle_counts, hashes, _ = similarity.shingles(block["text"].combine_chunks())
        order = np.argsort(hashes)
        group_starts = np.flatnonzero(group_start_mask(hashes[order]))
        components = np.repeat(block["component"].to_numpy(), shingle_counts)[order]
        return pa.table(
            {
                "block": pa.repeat(block["block"][0], len(group_starts)),
                "hash": hashes[order[group_starts]].view(np.int64),
                "lowest": np.minimum.reduceat(components, group_starts),
                "highest": np.maximum.reduceat(components, group_starts),
            }
        )

    def count_shared_shingles(block: pa.Table, shared_shingles: pa.Table) -> pa.Table:
        shingle_counts, hashes, _ = similarity.shingles(block["text"].combine_chunks())
        is_shared = np.isin(hashes.view(np.int64), shared_shingles["hash"].to_numpy())
        shared_counts = segment_sums(is_shared, lengths_to_offsets(shingle_counts))
        return pa.table({"node": block["node"], "shared": shared_counts})

    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    block_id = F.pmod(F.xxhash64("node"), F.lit(math.ceil(total_bytes / block_bytes)))
    blocks = texts.withColumn("block", block_id).groupBy("block")
    block_shingles = blocks.applyInArrow(
        aggregate_shingles, "block long, hash long, lowest long, highest long"
    )
    block_shingles = checkpoint_table(block_shingles, "shingles")
    shingle_flags = block_shingles.groupBy("hash").agg(
        (F.min("lowest") < F.max("highest")).alias("differ")
    )
    shared_hashes = checkpoint_table(
        shingle_flags.filter("differ").select("hash"), "common-shingles"
    )
    shared_by_block = join_lookup(
        block_shingles.select("block", "hash"), shared_hashes, "hash"
    ).groupBy("block")
    return blocks.cogroup(shared_by_block).applyInArrow(
        count_shared_shingles, "node long, shared long"
    )
