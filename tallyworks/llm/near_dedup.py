"""Near-duplicate grouping and deduplication, keeping one document per group.

1. Documents with identical shingle sets are collapsed into a single node.
2. An LSH forest generates candidate pairs. A few per node are verified against the full sets, which
   connects nearly every group at a cost linear in its size.
3. Pairs that could still merge two groups are also verified: the remaining candidates, plus all
   cross-group candidates in regions that exceed the leaf size. Shared shingle counts first prune
   members that cannot have such an edge, so no edge is lost to a cap on candidates.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.documents import (
    KEY,
    key_columns,
    temp_column_name,
    checkpoint_table,
    checkpoint_with_cleanup,
    text_or_empty,
    join_results,
    join_texts,
)
from tallyworks.llm.fingerprints import find_duplicate_ranges
from tallyworks.llm.group_overlap import count_cross_component_shingles
from tallyworks.llm.lsh_forest import (
    PAIR_SCHEMA,
    SETS_PER_SLICE,
    neighbour_pairs,
    regions,
    remaining_pairs,
    find_colliding_components,
)
from tallyworks.llm.minhash import SKETCH_SCHEMA, Similarity
from tallyworks.llm.shards import Columns, append_shard_columns, map_shards
from tallyworks.llm.words import WORDS_PER_BYTE
from tallyworks.operators.graph import ENDS, connected_components
from tallyworks.operators.joins import join_lookup
from tallyworks.operators.pairs import symmetrize_pairs
from tallyworks.operators.ranking import top_n_per_group

# This many random edges per node connect a dense group with high probability.
INITIAL_CANDIDATES = 3
SKETCH_SHARD_BYTES = 1 << 20


def group_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), leaf_size: int = 16
) -> DataFrame:
    """Return each row's ``doc_id``, key and near-duplicate group, dropping other input columns.

    Two documents share an edge if their shingle sets meet the Jaccard threshold in ``similarity``,
    and each group is a connected component. Texts with no words have no edges.

    ``n_shingles`` is the shingle set size, ``component_id`` is the smallest ID in the group (null
    if all IDs are null), ``group_size`` is the group's row count, and ``kept`` flags its first
    document. ``leaf_size`` shifts work between steps 2 and 3 without affecting the result.
    """
    if not 2 <= leaf_size <= SETS_PER_SLICE:
        raise ValueError(f"a leaf holds 2 to {SETS_PER_SLICE} sets")
    return checkpoint_with_cleanup(
        partial(_assign_groups, docs, similarity, leaf_size),
        docs.sparkSession,
        "groups",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the first row of each near-duplicate group, preserving the columns of ``docs``.

    Rows with the same ID and text are deduplicated to one. Texts with no words are always kept.
    """
    is_first_col = temp_column_name("is_first")
    duplicates = group_near_duplicates(docs, similarity).filter(F.col("group_size") > 1)
    key_counts = duplicates.groupBy(*KEY, F.col("kept").alias(is_first_col)).count()
    duplicate_keys = key_counts.filter(
        ~F.col(is_first_col) | (F.col("count") > 1)
    ).drop("count")
    flagged_docs = join_results(docs, checkpoint_table(duplicate_keys, "surplus"))

    row = F.struct("*")
    repeated_first_rows = (
        flagged_docs.filter(is_first_col).drop(is_first_col).groupBy(*key_columns())
    )
    deduplicated = repeated_first_rows.agg(
        F.min_by(row, row.cast("string")).alias("row")
    ).select("row.*")
    return (
        flagged_docs.filter(F.col(is_first_col).isNull())
        .drop(is_first_col)
        .union(deduplicated)
    )


def _assign_groups(
    docs: DataFrame, similarity: Similarity, leaf_size: int
) -> DataFrame:
    texts = docs.select("doc_id", text_or_empty(), *key_columns())
    sketches = append_shard_columns(
        texts, similarity.sketch, SKETCH_SCHEMA, "text", shard_bytes=SKETCH_SHARD_BYTES
    )
    sketches = checkpoint_table(sketches.drop("text"), "sketches")

    document = F.struct(*KEY, "doc_id")
    sketches_by_digest = sketches.filter(F.col("size") > 0).groupBy("digest")
    nodes = sketches_by_digest.agg(
        F.min(document).alias("first"),
        F.count("*").alias("rows"),
        *(F.first(name).alias(name) for name in ("size", "roots", "paths", "parity")),
    )
    nodes = checkpoint_table(
        nodes.withColumn("node", F.monotonically_increasing_id()), "nodes"
    )
    sets = nodes.select("node", "first.*", "size", "roots", "paths", "parity")
    components = _find_components(sets, docs, similarity, leaf_size)
    labelled_nodes = _with_component(
        nodes.select("node", "digest", "first", "rows"), components, "node"
    )
    groups = labelled_nodes.groupBy("component").agg(
        F.min("first").alias("leader"), F.sum("rows").alias("group_size")
    )
    duplicates = join_lookup(
        labelled_nodes,
        checkpoint_table(groups.filter("group_size > 1"), "groups"),
        "component",
    )
    group_lookup = checkpoint_table(
        duplicates.select("digest", "leader", "group_size"), "members"
    )

    representative = F.coalesce("leader", document)
    doc_digests = sketches.select(*KEY, "doc_id", "size", "digest")
    return join_lookup(doc_digests, group_lookup, "digest", "left").select(
        "doc_id",
        *KEY,
        F.col("size").alias("n_shingles"),
        representative["doc_id"].alias("component_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (representative == document).alias("kept"),
    )


def _find_components(
    sets: DataFrame, docs: DataFrame, similarity: Similarity, leaf_size: int
) -> DataFrame:
    """Return ``node`` and ``component`` for the distinct ``sets`` that have at least one edge."""
    members = checkpoint_table(regions(sets), "forest")
    candidate_sets = sets.drop("roots", "paths").join(
        members.select("node").distinct(), "node"
    )
    candidate_sets = checkpoint_table(candidate_sets, "involved")
    texts = checkpoint_table(
        join_texts(candidate_sets.select("node", *KEY), docs), "texts"
    )

    member_sketches = members.join(
        candidate_sets.select("node", "size", "parity"), "node"
    )
    candidate_pairs = checkpoint_table(
        neighbour_pairs(member_sketches, similarity, leaf_size).distinct(), "proposed"
    )
    symmetric_pairs = symmetrize_pairs(candidate_pairs, ENDS, ENDS)
    sampled_pairs = top_n_per_group(
        symmetric_pairs, ["node"], [F.xxhash64(*ENDS)], INITIAL_CANDIDATES
    )
    edges = _verify_pairs(
        sampled_pairs.select(F.least(*ENDS), F.greatest(*ENDS)).toDF(*ENDS),
        texts,
        similarity,
    )
    components = checkpoint_table(connected_components(edges), "components")

    oversized_regions = members.filter(F.col("members") > leaf_size)
    if not oversized_regions.isEmpty():
        eligible_members = _filter_by_shared_shingles(
            oversized_regions, candidate_sets, texts, similarity
        )
        labelled_members = checkpoint_table(
            _with_component(eligible_members, components, "node"), "crowded"
        )
        labelled_members = _flag_separated_components(
            labelled_members, texts, similarity
        )
        candidate_pairs = candidate_pairs.union(
            remaining_pairs(labelled_members, similarity)
        )
    labelled_pairs = _with_component(
        candidate_pairs, components, "node"
    ).withColumnRenamed("component", "own")
    cross_component_pairs = _with_component(
        labelled_pairs, components, "neighbour"
    ).filter("own != component")
    new_edges = _verify_pairs(cross_component_pairs.select(*ENDS), texts, similarity)
    return (
        components
        if new_edges.isEmpty()
        else checkpoint_table(connected_components(edges.union(new_edges)), "all")
    )


def _filter_by_shared_shingles(
    members: DataFrame, sets: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Keep ``members`` that could match if one set in their region had all their shared shingles.

    Shingles unique to a member lower its similarity to every other member. This prunes pages that
    only share a template, as well as heavily edited copies, in linear time.
    """
    member_texts = texts.join(members.select("node").distinct(), "node")
    duplicate_ranges = find_duplicate_ranges(
        member_texts, similarity.shingles, WORDS_PER_BYTE
    )
    num_shared = F.aggregate(
        "ranges", F.lit(0), lambda acc, span: acc + span.end - span.start
    )
    shared_counts = sets.join(
        duplicate_ranges.select(*KEY, num_shared.cast("long").alias("shared")), KEY
    )
    eligible_members = members.join(shared_counts, "node").filter(
        _can_reach_threshold(similarity)
    )
    return eligible_members.select("root", "node", "size", "parity", "smallest")


def _flag_separated_components(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Add ``is_apart``, flagging large-component members that cannot match another large component.

    Two heavily duplicated versions of a page collide in many regions. Counting the shingles each
    copy shares with the other version takes linear time and avoids an all-pairs comparison.
    """
    collisions = checkpoint_table(find_colliding_components(members), "rivals")
    if collisions.isEmpty():
        return members.withColumn("is_apart", F.lit(False))
    join_key = F.concat_ws(" ", "root", "component").alias("place")
    colliding_members = join_lookup(
        members.select("*", join_key), collisions.select(join_key), "place"
    )
    member_texts = texts.join(
        colliding_members.select("node", "component").distinct(), "node"
    )
    shared_counts = count_cross_component_shingles(
        checkpoint_table(member_texts, "rival-texts"), similarity
    )
    separated_members = colliding_members.join(shared_counts, "node").filter(
        ~_can_reach_threshold(similarity)
    )
    separated_members = separated_members.select(
        "root", "node", F.lit(True).alias("is_apart")
    )
    return checkpoint_table(
        members.join(separated_members, ["root", "node"], "left").fillna(False),
        "parted",
    )


def _can_reach_threshold(similarity: Similarity) -> Column:
    """Check the Jaccard upper bound given ``shared``, ``size`` and the region's ``smallest``."""
    min_union_size = F.col("size") + F.greatest("smallest", "shared") - F.col("shared")
    return 100 * F.col("shared") >= similarity.min_percent * min_union_size


def _with_component(df: DataFrame, components: DataFrame, node_col: str) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", node_col), node_col, "left")
    return joined.withColumn("component", F.coalesce("component", node_col))


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return a checkpointed table of the ``pairs`` whose exact similarity meets the threshold."""
    pairs = pairs.distinct()
    for node_col in ENDS:
        pairs = pairs.join(
            texts.select("node", "text").toDF(node_col, f"{node_col}_text"), node_col
        )
    pairs = pairs.select("node_text", "neighbour_text", *ENDS)
    verify_batch = partial(_verify_pair_batch, similarity)
    return checkpoint_table(
        map_shards(pairs, verify_batch, PAIR_SCHEMA, SKETCH_SHARD_BYTES), "links"
    )


def _verify_pair_batch(similarity: Similarity, pairs: pa.RecordBatch) -> Columns:
    return pairs.select([2, 3]).filter(similarity.links(pairs[0], pairs[1]))
