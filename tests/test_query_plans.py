"""Test the query plan properties that determine how jobs scale: scans and shuffles."""

from pyspark.sql import functions as F

from tallyworks.operators.best_matches import top_k_matches
from tallyworks.operators.cooccurrence import cooccurrence
from tallyworks.operators.pairs import join_pair_details
from tallyworks.plans import neighbours, quality, similarity, weblogs
from tallyworks.plans.ratings import likes
from tallyworks.session import session_settings
from tallyworks.sources.feeds import PEOPLE, RATINGS
from tallyworks.sources.tables import read_table
from tests.support import NO_BROADCASTS, assert_rows, write_file_atomically, plan_of

# Small test tables would otherwise be broadcast where large ones would be shuffled.
NO_AUTOMATIC_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = plan_of(likes(read_table(spark, odd_dir, "ratings")))
    assert "GreaterThan(rating,3)" in plan
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint,rating:int>" in plan


def test_endpoint_counts_evaluate_only_request_regex(spark, odd_dir):
    counts = weblogs.sliding_endpoint_counts(read_table(spark, odd_dir, "access_log"))
    assert plan_of(counts).count("regexp_") == 1


def test_neighbour_scores_are_aggregated_and_ranked_without_shuffle(spark, odd_dir):
    with session_settings(spark, NO_AUTOMATIC_BROADCASTS):
        plan = plan_of(neighbours.item_based_recommendations(spark, odd_dir))
    post_join_plan, _ = plan.split("BroadcastHashJoin")
    assert "Window" in post_join_plan and "Exchange" not in post_join_plan


def test_csv_files_with_headers_are_read_without_shuffle(spark, tmp_path):
    write_file_atomically(tmp_path, "a.csv", ["userID,name,age,friends", "1,Ann,30,5"])
    input_dir = write_file_atomically(tmp_path, "b.csv", ["age,userID", "40,2"])
    assert "partitioning" not in plan_of(PEOPLE.read(spark, input_dir))


def test_heavily_replicated_side_is_repartitioned_first(spark):
    vectors = spark.range(100).select("id", F.array(F.col("id").cast("float")))
    matches = top_k_matches(vectors, vectors.filter("id < 2"), 1, max_block_rows=4)
    _, pre_union_plan = plan_of(matches).split("Union")
    assert pre_union_plan.count("hashpartitioning(id") == 1


def test_skewed_joins_are_salted_when_broadcast_is_disabled(spark, odd_dir):
    pairs = spark.range(9).select(F.lit(1).alias("a"), F.col("id").alias("b"))
    with session_settings(spark, NO_BROADCASTS):
        reports = (
            quality.house_double_entries,
            similarity.corating_pairs,
            neighbours.movie_clusters,
        )
        joins = [report(spark, odd_dir) for report in reports]
        joins.append(join_pair_details(pairs, ("a", "b"), spark.range(9), "id"))
        assert all("_salt" in plan_of(joined) for joined in joins)


def test_cooccurrence_returns_only_pairs_involving_selected_items(spark):
    members = spark.range(4).select(F.lit(0).alias("user"), "id")
    pairs = cooccurrence(members, "user", "id", involving=F.col("id") == 2)
    assert_rows(pairs, [(0, 2, 1), (1, 2, 1), (2, 3, 1)])
