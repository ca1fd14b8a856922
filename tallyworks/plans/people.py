"""Friend count statistics by age."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.amounts import rounded_mean
from tallyworks.operators.quantiles import summarize_integers
from tallyworks.sources.deliveries import (
    VERDICT_OK,
    accepted,
    find_new_delivery,
    filter_rejected_lines,
    stage_checked_lines,
)
from tallyworks.sources.feeds import PEOPLE
from tallyworks.sources.tables import read_table, table_path
from tallyworks.storage.scratch import materialize, new_scratch_folder
from tallyworks.storage.store import Replace, Store, Upsert

AVERAGES_TABLE = "averages"


def average_friends(people: DataFrame) -> DataFrame:
    """Return the number of people and mean friend count (two decimals) per age, sorted by age."""
    mean = rounded_mean(F.col("friends")).alias("friends_avg")
    return people.groupBy("age").agg(F.count("*").alias("persons"), mean).orderBy("age")


def compute_friend_statistics(people: DataFrame) -> DataFrame:
    """Compute the unrounded mean, exact median and maximum friend count per age, sorted by age."""
    column_names = (
        "age",
        "persons",
        "answers",
        "friends_mean",
        "friends_median",
        "friends_max",
    )
    return (
        summarize_integers(people, ["age"], "friends")
        .toDF(*column_names)
        .orderBy("age")
    )


def write_friend_averages(
    spark: SparkSession, input_path: str, output_path: str
) -> Store:
    """Write the average friend count per age, using every record without deduplication."""
    store = Store(spark, output_path)
    store.commit(
        {AVERAGES_TABLE: Replace(average_friends(PEOPLE.read(spark, input_path)))}
    )
    return store


def store_people(spark: SparkSession, input_path: str, output_path: str) -> Store:
    """Initialize the people and averages tables maintained by :func:`merge_profiles`."""
    people = PEOPLE.read_current(spark, input_path)
    store = Store(spark, output_path)
    store.start({PEOPLE.name: people, AVERAGES_TABLE: average_friends(people)})
    return store


def merge_profiles(spark: SparkSession, input_path: str, output_path: str) -> Store:
    """Upsert whole profiles from new people files, using the last record for each user.

    The averages are refreshed in the same commit, so the two tables stay consistent.
    """
    store = Store(spark, output_path)
    delivery = find_new_delivery(store, PEOPLE, input_path)
    verdict = F.when(F.col("user_id").isNull(), "bad_id").otherwise(VERDICT_OK)
    checked_lines = PEOPLE.records(delivery.lines).withColumn("verdict", verdict)
    checked_lines = stage_checked_lines(
        checked_lines, ["line_order", *PEOPLE.schema.names]
    )
    new_profiles = materialize(PEOPLE.last_per_id(accepted(checked_lines)), "profiles")
    stored_profiles = store.read(PEOPLE.name, or_empty=PEOPLE.schema)
    merged = stored_profiles.join(new_profiles, "user_id", "left_anti").unionByName(
        new_profiles
    )
    delivery.commit(
        {
            PEOPLE.name: Upsert(new_profiles, ["user_id"]),
            AVERAGES_TABLE: Replace(average_friends(merged)),
        },
        filter_rejected_lines(checked_lines),
    )
    return store


def friends_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average friend count per age in the incoming people files, sorted by age."""
    input_path = table_path(data_dir, "people_lines")
    store = write_friend_averages(
        spark, input_path, new_scratch_folder(spark, "friends")
    )
    return store.read(AVERAGES_TABLE).select("age", "friends_avg").orderBy("age")


def friends_stats_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and median friend count per age, to show where outliers skew the mean."""
    return compute_friend_statistics(read_table(spark, data_dir, "people"))


def friends_by_age_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of people per age before and after the upsert, with the new average."""
    store_path = new_scratch_folder(spark, "people")
    before = store_people(spark, table_path(data_dir, "people"), store_path).read(
        AVERAGES_TABLE
    )
    after = merge_profiles(
        spark, table_path(data_dir, "people_lines"), store_path
    ).read(AVERAGES_TABLE)
    return before.join(after, before.age.eqNullSafe(after.age), "full").select(
        F.coalesce(before.age, after.age).alias("age"),
        F.coalesce(before.persons, F.lit(0)).alias("persons_before"),
        F.coalesce(after.persons, F.lit(0)).alias("persons_after"),
        after.friends_avg,
    )
