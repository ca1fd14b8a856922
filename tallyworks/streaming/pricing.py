"""Streaming house price prediction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyworks.operators.regression import TREE_MODEL_NAME, RegressionTree, all_finite
from tallyworks.plans.houses import (
    FEATURES,
    finite_price,
    train_price_tree,
    with_predicted_price,
)
from tallyworks.sources.deliveries import QUARANTINE_TABLE
from tallyworks.sources.feeds import SALES
from tallyworks.sources.tables import table_path
from tallyworks.storage.scratch import materialize, new_scratch_folder
from tallyworks.streaming.sink import Sink, StreamJob

PREDICTIONS_TABLE = "predictions"
PREDICTION_SCHEMA = "sale_no bigint, label double, prediction double"


def start_pricing(
    sales: DataFrame, tree: RegressionTree | None, sink: Sink
) -> StreamJob:
    """Append a predicted price for every sale with finite features, and quarantine the others.

    ``sales`` is a stream of the sales feed, whose column order may vary between files.
    """
    spark = sales.sparkSession
    has_finite_features = all_finite(FEATURES)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        records = materialize(SALES.batch_records(batch_df), "sales")
        scored = with_predicted_price(tree, records.filter(has_finite_features))
        predictions = scored.select(
            "sale_no", finite_price().alias("label"), "prediction"
        )
        sink.append_once(PREDICTIONS_TABLE, batch_id, predictions)
        sink.append_once(
            QUARANTINE_TABLE, batch_id, records.filter(~has_finite_features)
        )

    def read() -> DataFrame:
        return sink.read_appended(
            spark, PREDICTIONS_TABLE, StructType.fromDDL(PREDICTION_SCHEMA)
        )

    return StreamJob(
        [sink.for_each_batch(sales, PREDICTIONS_TABLE, "append", score_batch)], read
    )


def house_price_scoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score labeled and unlabeled sales with a regression tree that was saved and reloaded."""
    sales_path = table_path(data_dir, "real_estate")
    model_store = train_price_tree(spark, sales_path, new_scratch_folder(spark, "tree"))
    tree = RegressionTree.load(model_store) if TREE_MODEL_NAME in model_store else None
    job = start_pricing(
        SALES.stream(spark, sales_path), tree, Sink.scratch(spark, "prices")
    )
    return job.wait().read()
