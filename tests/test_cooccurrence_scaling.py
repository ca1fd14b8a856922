"""Tests that tile aggregation uses little task memory and downcasts columns losslessly."""

import math

from tallyworks.operators import cooccurrence as cooccurrence_module
from tallyworks.operators.cooccurrence import cooccurrence
from tallyworks.session import session_settings
from tallyworks.sources.tables import create_small_dataframe
from tests.support import assert_rows
from tests.task_memory import trace_tasks


def test_task_memory_per_row_is_bounded_with_skewed_item(spark, monkeypatch, tmp_path):
    num_rows = 1_500_000
    members_df = spark.range(num_rows).selectExpr(
        "id div 10 AS owner",
        "if(id % 10 = 0, 0, 1 + id % 199) AS thing",
        "1d + id % 5 AS value",
    )
    monkeypatch.setattr(cooccurrence_module, "MAX_BLOCKS", 1)
    get_peak_bytes = trace_tasks(monkeypatch, type(members_df), "mapInArrow", tmp_path)
    sums_df = cooccurrence(
        members_df, "owner", "thing", {"product": ("value", "value")}
    )
    num_groups = num_rows // 10
    assert_rows(
        sums_df.selectExpr("sum(shared)", "sum(product)"),
        [(45 * num_groups, 395.0 * num_groups)],
    )
    assert get_peak_bytes() < 25 * num_rows


def test_values_stay_exact_when_later_batches_need_wider_types(spark, monkeypatch):
    counts = [100, -128, 30_000, 2**31 - 1, -(2**31) - 1, 2**55 + 1, 7]
    weights = [100.0, -0.0, 70_000.0, 0.1, 1e300, math.inf, 2.0]
    item_ids = [1, 127, 128, 2**15, 2**31, 2**63 - 1, 2]
    rows = [(group_id, -128, 100, 100.0) for group_id in range(7)]
    rows += zip(range(7), item_ids, counts, weights)
    members_df = create_small_dataframe(
        spark, rows, "owner int, thing long, count long, weight double"
    )
    products = {"counts": ("count", "count"), "weights": ("count", "weight")}
    monkeypatch.setattr(cooccurrence_module, "MAX_BLOCKS", 1)
    monkeypatch.setattr(cooccurrence_module, "PASS_MEMBERS", 2)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert_rows(
            cooccurrence(members_df, "owner", "thing", products),
            [
                (-128, item_id, 1, 100 * count, 100 * weight)
                for _, item_id, count, weight in rows[7:]
            ],
        )
