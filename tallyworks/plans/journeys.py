"""Clickstream analysis of the access log: transitions between endpoints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions import weblog
from tallyworks.functions.times import SECONDS_PER_MINUTE, seconds_between
from tallyworks.operators.columns import with_columns_no_pushdown
from tallyworks.operators.ranking import top_n_per_group, with_next_row
from tallyworks.sources.tables import read_table
from tallyworks.storage.scratch import materialize


def find_top_next_endpoints(
    lines: DataFrame, gap_minutes: int = 30, count: int = 10
) -> DataFrame:
    """Return the ``count`` most frequent next endpoints for each endpoint.

    Lines with a host, an endpoint and a timestamp are ordered by time within each host. A null
    ``next_endpoint`` represents a session exit: no further request within ``gap_minutes``.
    """
    line = F.col("raw_line")
    parsed = with_columns_no_pushdown(
        lines,
        host=weblog.host(line),
        endpoint=weblog.endpoint(line),
        at=weblog.logged_at(line),
    )
    requests = parsed.filter("host != '' AND endpoint != '' AND at IS NOT NULL")
    sort_cols = ["host", "at", "line_id"]
    with_next = with_next_row(
        materialize(requests.select(*sort_cols, "endpoint"), "requests"), sort_cols
    )

    next_row = F.col("following")
    gap_seconds = seconds_between(F.col("at"), next_row["at"])
    same_session = (next_row["host"] == F.col("host")) & (
        gap_seconds <= gap_minutes * SECONDS_PER_MINUTE
    )
    next_endpoint = F.when(same_session, next_row["endpoint"]).alias("next_endpoint")
    transitions = with_next.groupBy("endpoint", next_endpoint).agg(
        F.count("*").alias("moves")
    )
    transitions = materialize(transitions, "moves")
    totals = transitions.groupBy("endpoint").agg(F.sum("moves").alias("total"))
    top_transitions = top_n_per_group(
        transitions, ["endpoint"], [F.desc("moves"), "next_endpoint"], count
    )
    share = (F.col("moves") / F.col("total")).alias("move_share")
    with_totals = top_transitions.join(totals, "endpoint")
    return with_totals.select("endpoint", "place", "next_endpoint", "moves", share)


def endpoint_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent transitions from each endpoint, including session exits."""
    return find_top_next_endpoints(read_table(spark, data_dir, "access_log"))
