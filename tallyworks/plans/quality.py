"""Data quality reports for reviewing the inputs before downstream jobs use them."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from tallyworks.functions.fields import is_blank, parse_as
from tallyworks.functions.genres import genres_known
from tallyworks.operators.joins import join_lookup
from tallyworks.plans.ratings import is_rating_in_range, is_good_rating
from tallyworks.session import run_concurrently
from tallyworks.sources.feeds import PEOPLE, SALES, Feed
from tallyworks.sources.tables import read_table, table_path
from tallyworks.storage.scratch import materialize

TYPED_TABLES = ("ratings", "movies", "customer_orders", "people", "real_estate")
# Candidate types for schema inference, ordered from narrowest to widest.
INFERRED_TYPES = ["int", "bigint", "double", "string"]


def profile_column_completeness(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, non-null and NaN counts for every column, scanning each table once."""

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        def build_column_stats(column: str, is_floating: bool) -> Column:
            nan_count = (
                F.count_if(F.isnan(column)) if is_floating else F.lit(0).cast("long")
            )
            return F.struct(
                F.lit(column).alias("column_name"),
                F.count("*").alias("row_count"),
                F.count(column).alias("filled_count"),
                nan_count.alias("nan_count"),
            )

        column_stats = [
            build_column_stats(column, dtype in ("float", "double"))
            for column, dtype in df.dtypes
        ]
        profile = df.agg(F.array(*column_stats).alias("columns"))
        return profile.select(
            F.lit(table_name).alias("table_name"), F.inline("columns")
        )

    return reduce(DataFrame.union, (profile_table(*item) for item in tables.items()))


def count_rating_issues(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count the ratings affected by each issue that would break or distort recommendations.

    A single scan is aggregated in stages: by distinct row, by user and movie, and then by movie,
    so the catalogue is joined to one row per movie.
    """
    occurrences = F.col("copies")

    def sum_if(value: Column, condition: Column = F.lit(True)) -> Column:
        return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))

    distinct_rows = ratings.groupBy(ratings.columns).agg(F.count("*").alias("copies"))
    movie_stats = distinct_rows.groupBy("movie_id").agg(
        sum_if(occurrences).alias("rows"),
        sum_if(occurrences, ~is_rating_in_range()).alias("null_id"),
        sum_if(occurrences, F.col("rating").isNull()).alias("null_rating"),
        sum_if(occurrences, ~is_good_rating()).alias("off_scale"),
        sum_if(occurrences - 1).alias("exact_repeat"),
        F.count_distinct("user_id").alias("users"),
    )

    row_count = F.col("rows")
    has_movie_id = F.col("movie_id").isNotNull()
    issue_counts = {
        "null_id": sum_if(F.col("null_id")),
        "null_rating": sum_if(F.col("null_rating")),
        "off_scale": sum_if(F.col("off_scale")),
        "unlisted_movie": sum_if(
            row_count, has_movie_id & F.col("genres_known").isNull()
        ),
        "null_genre": sum_if(row_count, ~F.col("genres_known")),
        "exact_repeat": sum_if(F.col("exact_repeat")),
        "repeated_key": sum_if(
            row_count - F.col("null_id") - F.col("users"), has_movie_id
        ),
    }
    catalogue = movies.select("movie_id", genres_known().alias("genres_known"))
    return (
        movie_stats.join(catalogue, "movie_id", "left")
        .agg(
            sum_if(row_count).alias("total_rows"),
            *(count.alias(name) for name, count in issue_counts.items())
        )
        .unpivot("total_rows", list(issue_counts), "problem", "bad_rows")
        .select("problem", "bad_rows", "total_rows")
    )


def find_duplicate_sales(sales: DataFrame) -> DataFrame:
    """Return sales that match a lower-numbered sale, ``first_sale_no``, on all other columns.

    Nulls compare as equal. ``entries`` is the number of occurrences, including the first.
    """
    # A single string key can be counted and salted. Adding 0 normalises -0.0 to 0.0.
    normalized_values = F.struct(
        *(F.col(name) + 0 for name in sales.columns if name != "sale_no")
    )
    keyed_sales = sales.select(
        "sale_no", normalized_values.cast("string").alias("values")
    )
    sale_groups = keyed_sales.groupBy("values").agg(
        F.min("sale_no").alias("first_sale_no"), F.count("*").alias("entries")
    )
    duplicate_groups = materialize(sale_groups.filter(F.col("entries") > 1), "repeated")
    return (
        join_lookup(keyed_sales, duplicate_groups, "values")
        .filter(F.col("sale_no") > F.col("first_sale_no"))
        .drop("values")
    )


def _narrowest_type(text: Column) -> Column:
    """Return the index of the narrowest type in ``INFERRED_TYPES`` that can represent a value."""
    long_value = parse_as(text, LongType())
    type_index = INFERRED_TYPES.index
    return (
        F.when(long_value.between(-(2**31), 2**31 - 1), type_index("int"))
        .when(long_value.isNotNull(), type_index("bigint"))
        .when(parse_as(text, DoubleType()).isNotNull(), type_index("double"))
        .otherwise(type_index("string"))
    )


def infer_column_types(feed: Feed, lines: DataFrame) -> DataFrame:
    """Infer the narrowest type of each header column, per file and across the feed.

    Values are not sampled, so a single outlier is enough to widen ``file_type``.
    """
    headers = feed.headers(lines)
    values = (
        feed.data_lines(lines)
        .select(
            "file_name",
            F.posexplode(feed.split(F.col("raw_line"))).alias("index", "field"),
        )
        .select("file_name", "index", feed.content(F.col("field")).alias("value"))
        .filter(~is_blank(F.col("value")))
    )
    observed_types = (
        values.withColumn("width", _narrowest_type(F.col("value")))
        .groupBy("file_name", "index")
        .agg(F.count("*").alias("value_count"), F.max("width").alias("file_width"))
    )
    columns = headers.select(
        "file_name", F.posexplode("names").alias("index", "column_name")
    )
    file_types = materialize(
        columns.join(observed_types, ["file_name", "index"], "left"), "types"
    )
    feed_types = file_types.groupBy("index").agg(
        F.max("file_width").alias("feed_width")
    )

    def get_type_name(index_column: str) -> Column:
        return F.coalesce(F.get(F.lit(INFERRED_TYPES), index_column), F.lit("string"))

    return file_types.join(feed_types, "index").select(
        "file_name",
        (F.col("index") + 1).alias("ordinal"),
        "column_name",
        F.coalesce("value_count", F.lit(0)).alias("value_count"),
        get_type_name("file_width").alias("file_type"),
        get_type_name("feed_width").alias("feed_type"),
    )


def column_fill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report column completeness for the five typed input tables."""
    return profile_column_completeness(
        {name: read_table(spark, data_dir, name) for name in TYPED_TABLES}
    )


def ratings_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings with nulls, out-of-range values, unknown movies or duplicates."""
    ratings = read_table(spark, data_dir, "ratings")
    return count_rating_issues(ratings, read_table(spark, data_dir, "movies"))


def house_double_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate sales, which can inflate price model metrics through train/test leakage."""
    return find_duplicate_sales(read_table(spark, data_dir, "real_estate"))


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report column types per file and per feed to show which files would cause schema drift."""

    def infer_feed_schema(feed_name: str, feed: Feed) -> DataFrame:
        column_types = infer_column_types(
            feed, feed.lines(spark, table_path(data_dir, feed_name))
        )
        return column_types.select(F.lit(feed_name).alias("feed"), "*")

    feeds = {"people_lines": PEOPLE, "estate_lines": SALES}
    reports = run_concurrently(
        spark, [partial(infer_feed_schema, *item) for item in feeds.items()]
    )
    return reduce(DataFrame.union, reports)
