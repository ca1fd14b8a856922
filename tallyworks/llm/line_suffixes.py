"""Suffix array construction for sequences of any total length, using only DataFrame operations.

Prefix doubling ranks each suffix by its first ``width`` symbols. The ranks at multiples of
``width`` form the sort key for a longer prefix, and sorting those keys yields the next ranks. A
sequence is dropped once the width covers it, so later rounds process only the long sequences.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.llm.documents import checkpoint_table
from tallyworks.operators.ranking import with_running_totals
from tallyworks.session import get_shuffle_partitions

_END_SENTINEL = -1


def suffix_array(symbols: DataFrame, doublings_per_round: int = 2) -> DataFrame:
    """Return the distinct suffixes of all sequences, with ``slot`` giving their sorted order.

    ``symbols`` must be materialized and have a consecutive ``position``, a non-negative ``symbol``,
    and ``remaining``, the number of symbols from that position to the end of the sequence.

    Identical suffixes are merged into one row with their minimum ``position``, their count
    (``copies``), ``symbol``, ``remaining``, and ``lcp``: the length of the longest common prefix
    with the suffix in the preceding slot, whose position is ``previous``.

    The number of shuffles per round is independent of ``doublings_per_round``.
    """
    rank_cols = [f"part{i}" for i in range(2**doublings_per_round)]
    levels = _rank_prefixes(symbols, rank_cols)
    fully_ranked = (
        level.filter(F.col("length") <= width) for width, level in levels.items()
    )
    suffixes = (
        reduce(DataFrame.unionByName, fully_ranked)
        .groupBy("names", "remaining")
        .agg(F.min("position").alias("position"), F.count("*").alias("copies"))
        .withColumn("symbol", F.col("names")[0])
    )
    with_slots = with_running_totals(suffixes, ["symbol", "names"], {"slot": F.lit(1)})
    suffixes = checkpoint_table(with_slots.drop("names"), "suffixes")

    predecessors = suffixes.select(F.col("slot") + 1, "symbol", "position", "remaining")
    predecessors = predecessors.toDF("slot", "symbol", "previous", "limit")
    adjacent_pairs = suffixes.join(predecessors, ["slot", "symbol"]).select(
        "slot", "position", "previous", F.least("remaining", "limit").alias("limit")
    )
    lcp_df = _add_lcp(adjacent_pairs, levels, rank_cols).select(
        "slot", "previous", "lcp"
    )
    return checkpoint_table(
        suffixes.join(lcp_df, "slot", "left").fillna({"lcp": 0}), "suffix-array"
    )


def _rank_prefixes(symbols: DataFrame, rank_cols: list[str]) -> dict[int, DataFrame]:
    """Map each width to the suffixes processed in that round, with sort keys in ``rank_cols``.

    Each suffix accumulates ranks in ``names`` until one covers its full length, so these arrays
    sort in the same order as the suffixes.
    """
    max_length = symbols.agg(F.max("remaining")).first()[0] or 0
    sequence_window = Window.partitionBy(
        F.col("position") + F.col("remaining")
    ).orderBy("position")
    ranked = symbols.select("position", "remaining", F.array("symbol"), "symbol")
    ranked = ranked.toDF("position", "remaining", "names", "name")
    levels, width = {}, 1
    while True:
        rank_exprs = {
            rank_col: F.lead("name", i * width, _END_SENTINEL).over(sequence_window)
            for i, rank_col in enumerate(rank_cols)
        }
        prefixes = ranked.withColumns(
            {**rank_exprs, "length": F.first("remaining").over(sequence_window)}
        )
        levels[width] = checkpoint_table(prefixes.drop("name"), "prefixes")
        if width >= max_length:
            return levels
        ranked = _assign_ranks(levels[width].filter(F.col("length") > width), rank_cols)
        extended_ranks = F.when(
            F.col("remaining") > width, F.array_append("names", F.col("name"))
        )
        ranked = ranked.withColumn("names", extended_ranks.otherwise(F.col("names")))
        width *= len(rank_cols)


def _assign_ranks(prefixes: DataFrame, rank_cols: list[str]) -> DataFrame:
    """Replace ``rank_cols`` with one order-preserving rank (``name``), salting to reduce skew."""
    num_salts = get_shuffle_partitions(prefixes.sparkSession)
    salted = prefixes.withColumn("salt", F.pmod(F.hash("position"), F.lit(num_salts)))
    ranks = (
        salted.groupBy(*rank_cols)
        .agg(F.collect_set("salt").alias("salt"))
        .orderBy(*rank_cols)
        .withColumn("name", F.monotonically_increasing_id())
        .withColumn("salt", F.explode("salt"))
    )
    return salted.join(ranks, [*rank_cols, "salt"]).drop(*rank_cols, "salt")


def _add_lcp(
    pairs: DataFrame, levels: dict[int, DataFrame], rank_cols: list[str]
) -> DataFrame:
    """Add ``lcp`` by advancing both suffixes past equal-rank blocks, from the widest level down."""
    pairs = pairs.withColumn("lcp", F.lit(0))
    for width in sorted(levels, reverse=True)[1:]:
        joined = pairs
        for side in ("position", "previous"):
            prefix_ranks = (
                levels[width]
                .select("position", F.array(*rank_cols))
                .toDF("at", f"of_{side}")
            )
            with_offset = joined.withColumn("at", F.col(side) + F.col("lcp"))
            joined = with_offset.join(prefix_ranks, "at", "left")
        matching_blocks = F.lit(len(rank_cols))
        for i in reversed(range(len(rank_cols))):
            is_equal = F.col("of_position")[i] == F.col("of_previous")[i]
            matching_blocks = F.when(is_equal, matching_blocks).otherwise(i)
        lcp = F.least(F.col("lcp") + width * matching_blocks, "limit")
        pairs = joined.withColumn("lcp", lcp).select(pairs.columns)
    return pairs
