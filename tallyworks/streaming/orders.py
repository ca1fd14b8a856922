"""Streaming aggregation of orders into running spend totals per customer."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.spend import TOTALS, customer_totals
from tallyworks.sources.feeds import ORDERS
from tallyworks.sources.tables import table_path
from tallyworks.streaming.sink import Sink, StreamJob


def start_spend_totals(orders: DataFrame, sink: Sink) -> StreamJob:
    """Maintain a table of customer totals, upserting only the customers changed by each batch."""
    return sink.upsert(customer_totals(orders), TOTALS, ["cust_id"])


def spend_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available orders and return each customer's order count and total in cents."""
    orders = ORDERS.stream(spark, table_path(data_dir, "customer_orders"))
    return start_spend_totals(orders, Sink.scratch(spark, "spend")).wait().read()
