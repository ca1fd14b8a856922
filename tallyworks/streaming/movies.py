"""Streaming jobs over movie ratings: running averages and a continuously retrained recommender."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyworks.plans.loads import valid_ratings, winning_ratings
from tallyworks.plans.ratings import GOOD_RATING_THRESHOLD, RATING_KEY, is_good
from tallyworks.plans.recommender import recommend_for_requests, refit_nightly_model
from tallyworks.sources.feeds import RATINGS
from tallyworks.sources.tables import table_path
from tallyworks.storage.scratch import materialize
from tallyworks.storage.store import Store, Upsert
from tallyworks.streaming.sink import Sink, StreamJob

AVERAGES_TABLE = "movie_averages"
AVERAGES_SCHEMA = "movie_id bigint, raters bigint, good_ratings bigint, stars bigint, mean_rating double"
RECOMMENDATION_SCHEMA = (
    "request_id bigint, user_id bigint, place int, basis string, "
    "movie_id bigint, title string, score double, edition int"
)


def start_movie_averages(ratings: DataFrame, sink: Sink) -> StreamJob:
    """Maintain each movie's rater count, good rating count and mean over the current ratings.

    Late data is never dropped: a newer rating replaces the user's earlier one whenever it arrives.
    Current ratings are stored alongside the averages, and each batch upserts only changed rows.
    """
    schema = StructType.fromDDL(AVERAGES_SCHEMA)

    def build_upserts(batch_df: DataFrame, _: int, store: Store) -> dict[str, Upsert]:
        current = store.read(RATINGS.name, or_empty=RATINGS.schema)
        updates = materialize(
            winning_ratings(current, materialize(batch_df, "arrived")), "winners"
        )
        averages = _update_movie_averages(
            store.read(AVERAGES_TABLE, or_empty=schema), updates
        )
        return {
            RATINGS.name: Upsert(updates.select(current.columns), RATING_KEY),
            AVERAGES_TABLE: Upsert(averages, ["movie_id"]),
        }

    def read() -> DataFrame:
        return (
            Store(ratings.sparkSession, sink.root)
            .read(AVERAGES_TABLE, or_empty=schema)
            .drop("stars")
        )

    return StreamJob(
        [sink.update_tables(ratings, AVERAGES_TABLE, "append", build_upserts)], read
    )


def _update_movie_averages(averages: DataFrame, updates: DataFrame) -> DataFrame:
    """Return affected movies' aggregates, adding ``updates`` and subtracting replaced ratings."""
    old_rating = F.coalesce("displaced", F.lit(0))
    deltas = updates.groupBy("movie_id").agg(
        F.count_if(F.col("displaced").isNull()).alias("raters"),
        (F.count_if(is_good()) - F.count_if(old_rating > GOOD_RATING_THRESHOLD)).alias(
            "good_ratings"
        ),
        F.sum(F.col("rating") - old_rating).alias("stars"),
    )
    totals = (
        (deltas[c] + F.coalesce(averages[c], F.lit(0))).alias(c)
        for c in deltas.columns[1:]
    )
    merged = deltas.join(averages, "movie_id", "left").select("movie_id", *totals)
    return merged.withColumn("mean_rating", F.col("stars") / F.col("raters"))


def start_retraining(rating_lines: DataFrame, model_sink: Sink) -> StreamJob:
    """Merge each batch of rating lines into a nightly model's ratings and publish a new model.

    ``model_sink`` points to the model directory, and its trigger interval sets how often the model
    is retrained. A batch that changes no ratings, such as a replayed one, publishes nothing.
    """
    store = Store(rating_lines.sparkSession, model_sink.root)

    def retrain(batch_df: DataFrame, _: int) -> None:
        refit_nightly_model(store, materialize(batch_df, "arrived"))

    query = model_sink.for_each_batch(
        valid_ratings(rating_lines), "retraining", "append", retrain
    )
    return StreamJob([query], lambda: store.read(RATINGS.name))


def start_serving(
    requests: DataFrame, movies: DataFrame, model_path: str, sink: Sink
) -> StreamJob:
    """Append recommendations for each request from the latest model, tagged with its ``edition``.

    Each batch reloads the model. Models are published atomically, so serving never blocks on
    training and never mixes factors from two model versions.
    """

    def recommend_batch(batch_df: DataFrame) -> DataFrame:
        model = Store(requests.sparkSession, model_path)
        model_version = F.lit(model.notes["edition"])
        return recommend_for_requests(model, batch_df, movies).withColumn(
            "edition", model_version
        )

    return sink.append_batches(
        requests, "answers", StructType.fromDDL(RECOMMENDATION_SCHEMA), recommend_batch
    )


def start_recommender(
    requests: DataFrame,
    rating_lines: DataFrame,
    movies: DataFrame,
    model_sink: Sink,
    sink: Sink,
) -> StreamJob:
    """Run serving and retraining concurrently, from the nightly model in ``model_sink``."""
    retraining_job = start_retraining(rating_lines, model_sink)
    return start_serving(requests, movies, model_sink.root, sink).alongside(
        retraining_job
    )


def movie_ratings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available ratings and return each movie's rating counts and mean rating."""
    ratings = RATINGS.stream(spark, table_path(data_dir, "ratings"))
    return start_movie_averages(ratings, Sink.scratch(spark, "averages")).wait().read()
