"""Hit rates stay exact with minimal shuffling, even with a hot user key. All ratings are synthetic."""

import pytest
from pyspark.sql import functions as F

from tallyworks.operators.hot_keys import apply_partitioned_by_key
from tallyworks.plans import neighbours
from tallyworks.session import session_settings
from tests.odd_tables import write_table
from tests.support import NO_BROADCASTS, assert_rows, plan_of


def test_hit_rate_shuffles_ratings_once_and_avoids_sort_merge_join(
    spark, monkeypatch, tmp_path
):
    write_table(tmp_path, "ratings", [(n // 3, n % 7, 5, n) for n in range(3000)])
    plans, materialize = {}, neighbours.materialize

    def materialize_spy(df, label):
        plans[label] = plan_of(df)
        return materialize(df, label)

    monkeypatch.setattr(neighbours, "materialize", materialize_spy)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(neighbours.item_based_hit_rate(spark, str(tmp_path)))
    assert plans["likes"].count("Exchange") == 1
    assert "SortMergeJoin" not in plan


def test_only_hot_keys_span_multiple_partitions(spark):
    key = F.when(F.col("id") % 5 == 0, -1).when(F.col("id") % 5 > 1, F.col("id") % 1000)
    df = spark.range(0, 10_000, numPartitions=4).select(key.alias("key"))
    partitioned = apply_partitioned_by_key(
        df, "key", lambda part: part.withColumn("at", F.spark_partition_id())
    )
    actual = partitioned.groupBy("key").agg(F.count("*"), F.count_distinct("at"))
    assert_rows(
        actual, [(-1, 2000, 4), *((n, 10, 1) for n in range(1000) if n % 5 > 1)]
    )


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCASTS], ids=["broadcasts", "no broadcasts"]
)
def test_hit_rates_handle_edge_case_ratings_and_hit_at_rank_cutoff(
    spark, tmp_path, settings
):
    # The popularity ranking is 10, 20, 30. User 1 already likes both movies above the held-out one.
    ratings = [
        (1, 10, 5, None),
        (1, 20, 4, 1),
        (1, 20, 4, 1),
        (1, 30, 5, 1),
        (1, 30, 9, 2),
    ]
    # No other user likes user 2's held-out movie, and user 3's only training movie has no neighbours.
    ratings += [
        (2, 10, 5, 1),
        (2, 30, 5, 2),
        (2, 99, 5, 3),
        (3, 40, 5, 1),
        (3, 20, 5, 2),
    ]
    # User 4 overwrites a like with a low rating and so is excluded from the test set.
    ratings += [
        (4, 20, 5, 1),
        (4, 10, 5, 2),
        (4, 10, 1, 3),
        (4, None, 5, 4),
        (4, 30, None, 5),
    ]
    # Both recommenders predict user 5's latest like.
    ratings += [(5, 10, 5, 1), (5, 20, 5, 2)]
    ratings += [(None, 40, 5, 1), (None, 10, 5, 2)] * 20
    ratings_df = spark.read.parquet(write_table(tmp_path, "ratings", ratings))
    with session_settings(spark, settings):
        actual = neighbours.compare_hit_rates(ratings_df, count=1)
        assert_rows(actual, [("popular", 4, 2, 0.5), ("neighbours", 4, 1, 0.25)])
