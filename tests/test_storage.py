"""Tests for the versioned table store and scratch tables."""

import os
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyworks.session import run_concurrently, session_settings
from tallyworks.sources.tables import create_small_dataframe
from tallyworks.storage import store as store_module
from tallyworks.storage.files import publish_parquet
from tallyworks.storage.scratch import materialize, scratch_scope, get_shared_folder
from tallyworks.storage.store import (
    DELETED_COLUMN,
    Append,
    MultiTableAppend,
    Replace,
    ReplacePartitions,
    Store,
    Upsert,
)
from tests.support import Crash, assert_rows, crash_before_publishing


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_small_dataframe(spark, rows, "key int, value string")


def test_replace_and_append_are_visible_to_new_reader(spark, tmp_path, pairs):
    store = Store(spark, tmp_path)
    store.commit(
        {"a": Replace(pairs((1, "old"))), "b": Append(pairs((1, "x")))}, owner="me"
    )
    store.commit({"a": Replace(pairs((2, "new"))), "b": Append(pairs((1, "x")))})
    reader = Store(spark, tmp_path)
    assert (reader.version, reader.notes, reader.table_names) == (
        2,
        {"owner": "me"},
        ["a", "b"],
    )
    assert_rows(reader.read("a"), [(2, "new")])
    assert_rows(reader.read("b"), [(1, "x"), (1, "x")])


def test_reading_missing_table_raises_unless_schema_is_given(spark, tmp_path, pairs):
    with pytest.raises(LookupError):
        Store(spark, tmp_path).read("a")
    assert_rows(Store(spark, tmp_path).read("a", or_empty=pairs().schema), [])


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PENDING_UPSERTS", 2)
    store, expected = Store(spark, tmp_path), {}
    for step in range(7):
        rows = [
            (step % 3, step, False),
            (10 + step, None, False),
            (8 + step, 0, step % 2 == 0),
        ]
        changes_df = create_small_dataframe(
            spark, rows, f"key int, value int, {DELETED_COLUMN} boolean"
        )
        store.commit({"a": Upsert(changes_df, ["key"])})
        expected |= {key: (value, is_deleted) for key, value, is_deleted in rows}
        active_rows = [
            (key, value)
            for key, (value, is_deleted) in expected.items()
            if not is_deleted
        ]
        assert_rows(store.read("a"), active_rows)
        assert len(store.folders("a")) <= 3


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PENDING_UPSERTS", 2)
    store = Store(spark, tmp_path)
    store.start({"a": spark.range(50_000).withColumn("value", F.xxhash64("id"))})
    (base_dir,) = store.folders("a")
    for step in range(6):
        rows = [(0, step, False), (1 + step, None, True)]
        changes_df = create_small_dataframe(
            spark, rows, f"id long, value long, {DELETED_COLUMN} boolean"
        )
        store.commit({"a": Upsert(changes_df, ["id"])})
    assert store.folders("a")[0] == base_dir and len(store.folders("a")) <= 3
    assert_rows(store.read("a").filter("id <= 6"), [(0, 5)])
    assert store.read("a").count() == 50_000 - 6


def test_appended_folder_count_is_bounded(spark, tmp_path, pairs, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_APPENDED_FOLDERS", 2)
    store = Store(spark, tmp_path)
    for step in range(5):
        batch_df = pairs((step, "b"))
        store.commit(
            {
                "a": Append(batch_df),
                "b": MultiTableAppend(batch_df, F.col("value"), {"b": ["key"]}),
            }
        )
    for table_name in "ab":
        assert len(store.folders(table_name)) <= 2
        assert_rows(
            store.read(table_name).select("key"), [(step,) for step in range(5)]
        )


def test_append_after_upsert_does_not_restore_replaced_rows(spark, tmp_path, pairs):
    store = Store(spark, tmp_path)
    store.commit({"a": Replace(pairs((1, "old")))})
    store.commit({"a": Upsert(pairs((1, "new")), ["key"])})
    store.commit({"a": Append(pairs((2, "more")))})
    assert_rows(store.read("a"), [(1, "new"), (2, "more")])


def test_replace_partitions_overwrites_only_affected_partitions(spark, tmp_path, pairs):
    store = Store(spark, tmp_path)
    store.commit({"a": ReplacePartitions(pairs((1, "x"), (2, "x"), (3, "x")), "key")})
    store.commit(
        {"a": ReplacePartitions(pairs((2, "y"), (4, "y")), "key", values=["3"])}
    )
    assert_rows(store.read("a"), [(1, "x"), (2, "y"), (4, "y")])


def test_multi_table_append_handles_target_with_no_rows(spark, tmp_path, pairs):
    store = Store(spark, tmp_path)
    columns_by_table = {"a": ["key"], "b": ["value", "key"]}
    for batch_df in (pairs((1, "a")), pairs((2, "a"), (3, "b"))):
        store.commit(
            {"a": MultiTableAppend(batch_df, F.col("value"), columns_by_table)}
        )
    assert_rows(store.read("a"), [(1,), (2,)])
    assert_rows(store.read("b"), [("b", 3)])
    assert store.unused_folders() == []


def test_folders_of_replaced_versions_are_listed_as_unused(spark, tmp_path, pairs):
    previous_writer = Store(spark, tmp_path)
    previous_writer.commit({"a": Replace(pairs((1, "old")))})
    Store(spark, tmp_path).commit({"a": Replace(pairs((1, "new")))})
    assert Store(spark, tmp_path).unused_folders() == previous_writer.folders("a")


def test_failed_commit_leaves_all_tables_unchanged(spark, tmp_path, pairs):
    Store(spark, tmp_path).commit({"a": Replace(pairs((1, "old")))})
    with crash_before_publishing(), pytest.raises(Crash):
        Store(spark, tmp_path).commit(
            {"a": Replace(pairs((1, "new"))), "b": Append(pairs())}
        )
    assert Store(spark, tmp_path).table_names == ["a"]
    assert_rows(Store(spark, tmp_path).read("a"), [(1, "old")])


def test_concurrent_writer_cannot_overwrite_committed_version(spark, tmp_path, pairs):
    first_writer = Store(spark, tmp_path)
    second_writer = Store(spark, tmp_path)
    first_writer.commit({"a": Replace(pairs((1, "first")))})
    with pytest.raises(FileExistsError):
        second_writer.commit({"a": Replace(pairs((1, "second")))})
    with pytest.raises(FileExistsError):
        Store(spark, tmp_path).start({"a": pairs()})
    assert_rows(Store(spark, tmp_path).read("a"), [(1, "first")])


def test_writer_removes_only_its_own_expired_versions(
    spark, tmp_path, pairs, monkeypatch
):
    monkeypatch.setattr(store_module, "KEPT_VERSIONS", 2)
    previous_writer = Store(spark, tmp_path)
    previous_writer.commit({"a": Replace(pairs((0, "x")))})
    store, written_dirs = Store(spark, tmp_path), []
    for step in range(4):
        store.commit(
            {"a": Replace(pairs((step, "x"))), "log": Append(pairs((step, "x")))}
        )
        written_dirs += store.folders("a")
    assert [os.path.exists(path) for path in written_dirs] == [False, False, True, True]
    assert_rows(previous_writer.read("a"), [(0, "x")])
    assert store.read("log").count() == 4


def test_publish_parquet_is_atomic_and_never_overwrites(spark, tmp_path, pairs):
    output_dir = str(tmp_path / "batch")
    with pytest.raises(PySparkException):
        publish_parquet(
            spark.range(3).filter(F.assert_true(F.col("id") < 2).isNull()), output_dir
        )
    assert os.listdir(tmp_path) == []
    publish_parquet(pairs((1, "first")), output_dir)
    with pytest.raises(FileExistsError):
        publish_parquet(pairs((1, "second")), output_dir)
    assert os.listdir(tmp_path) == ["batch"]
    assert_rows(spark.read.parquet(output_dir), [(1, "first")])


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    def get_first_input_file(df):
        return Path(df.inputFiles()[0].removeprefix("file://"))

    unscoped_file = get_first_input_file(materialize(spark.range(3), "test"))
    with scratch_scope(spark):
        scoped_dfs = run_concurrently(
            spark, [lambda: materialize(spark.range(3), "test")] * 2
        )
        scoped_files = [get_first_input_file(df) for df in scoped_dfs]
    assert unscoped_file.is_relative_to(get_shared_folder(spark).removeprefix("file:"))
    assert unscoped_file.exists() and not any(path.exists() for path in scoped_files)


def test_shared_folder_must_be_configured_on_cluster():
    cluster_session = mock.Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_temporary_settings_are_restored(spark):
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "spark.tallyworks.x": "1"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.tallyworks.x", None) is None
