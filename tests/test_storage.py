"""Commits are atomic, and temporary data is written to the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from ratecraft import runtime
from ratecraft.sources import store as store_module
from ratecraft.sources.store import Store
from tests.comparison import assert_rows, prune

TABLE_SCHEMA = "key int, value string"


def test_failed_commit_leaves_tables_unchanged(spark, frame, tmp_path):
    initial_df = frame(TABLE_SCHEMA, [(1, "old")])
    store = Store(spark, str(tmp_path))
    store.commit({"a": initial_df, "b": initial_df}, facts={"run": 1})
    failing_df = spark.range(3).select(
        raise_error("stopped").cast("string").alias("value")
    )
    with pytest.raises(PySparkException, match="stopped"):
        store.commit(
            {"a": frame(TABLE_SCHEMA, [(2, "new")]), "b": failing_df}, facts={"run": 2}
        )
    reopened = Store(spark, str(tmp_path))
    assert reopened.facts == {"run": 1}
    assert_rows(reopened.read("a"), "key value", [(1, "old")])


def test_upserts_keep_latest_value_across_compaction(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PARTS", 3)
    store = Store(spark, str(tmp_path), {"keyed": ["key"]})
    for batch_id in range(1, 6):
        batch_df = frame(TABLE_SCHEMA, [(0, f"v{batch_id}"), (batch_id, None)])
        store.commit(add={"keyed": batch_df, "log": batch_df})
    reader = Store(spark, str(tmp_path))
    assert_rows(
        reader.read("keyed"),
        "key value",
        [(0, "v5"), *((n, None) for n in range(1, 6))],
    )
    assert reader.read("log").count() == 10
    assert len({Path(file).parent for file in reader.read("log").inputFiles()}) <= 3


def test_pruned_store_keeps_latest_version_and_accepts_commits(spark, frame, tmp_path):
    store = Store(spark, str(tmp_path))
    for batch_id in range(1, 6):
        batch_df = frame(TABLE_SCHEMA, [(batch_id, None)])
        store.commit(
            {"model": batch_df}, add={"log": batch_df}, facts={"run": batch_id}
        )
    prune(store, keep=2)
    assert [
        len([*(tmp_path / name).glob("[!.]*")]) for name in ("commits", "model")
    ] == [2, 2]
    pruned = Store(spark, str(tmp_path))
    assert (pruned.version, pruned.facts, pruned.read("model").first().key) == (
        5,
        {"run": 5},
        5,
    )
    pruned.commit(add={"log": batch_df})
    assert Store(spark, str(tmp_path)).read("log").count() == 6


def test_small_batches_avoid_full_table_scan_and_rewrite(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PARTS", 3)
    monkeypatch.setattr(store_module, "BUCKET_BYTES", 60_000)
    store = Store(spark, str(tmp_path), {"keyed": ["key"]})
    store.commit(
        {
            "keyed": spark.range(20_000).selectExpr(
                "int(id) key", "md5(string(id)) value"
            )
        }
    )
    keys_df = frame("key bigint", [(7,)])
    bucket_files = []
    for batch_id in range(5):
        store.commit(add={"keyed": frame(TABLE_SCHEMA, [(7, f"v{batch_id}")])})
        bucket_files.append(
            {f for f in store.read("keyed").inputFiles() if "bucket=" in f}
        )
    assert bucket_files[0] and all(files == bucket_files[0] for files in bucket_files)
    scanned = dict(store.read("keyed", near=keys_df).collect())
    assert (
        scanned[7] == "v4"
        and len(scanned) < 2500
        and store.read("keyed").count() == 20_000
    )


def test_static_table_is_bucketed_once_and_only_if_large(
    spark, frame, tmp_path, monkeypatch
):
    store = Store(spark, str(tmp_path), {"pairs": ["key", "value"]})
    pairs_df = spark.range(20_000).selectExpr(
        "int(id % 1000) key", "md5(string(id)) value"
    )
    store.commit({"pairs": pairs_df}, facts={"run": 1})
    store.divide("pairs")
    assert store.version == 1
    monkeypatch.setattr(store_module, "BUCKET_BYTES", 60_000)
    for _ in range(2):
        store.divide("pairs")
    reopened = Store(spark, str(tmp_path))
    assert (reopened.version, reopened.facts) == (2, {"run": 1})
    assert_rows(reopened.read("pairs"), "key value", pairs_df.collect())
    keys = [
        row.key
        for row in reopened.read("pairs", near=frame("key int", [(7,)])).collect()
    ]
    assert keys.count(7) == 20 and len(keys) < 3000


def test_rejects_conflicting_commit_from_concurrent_writer(spark, tmp_path):
    first = Store(spark, str(tmp_path))
    second = Store(spark, str(tmp_path))
    first.commit(facts={"by": "first"})
    with pytest.raises(FileExistsError):
        second.commit(facts={"by": "second"})
    assert Store(spark, str(tmp_path)).facts == {"by": "first"}


def test_scratch_scope_deletes_only_its_own_files(spark):
    unscoped_df = runtime.materialize(spark.range(3))
    with runtime.scratch_scope(spark):
        (scoped_df,) = runtime.materialize_all(spark.range(3))
        path = Path(scoped_df.inputFiles()[0].removeprefix("file://"))
        assert path.exists() and path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not path.exists()
    assert unscoped_df.count() == 3


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_local_session_creates_checkpoint_dir_when_unset(spark):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(
        conf={}, sparkContext=context, _jvm=spark._jvm, _jsc=spark._jsc
    )
    assert [runtime.get_shared_dir(session)] == checkpoint_dirs
    assert Path(checkpoint_dirs[0].removeprefix("file://")).is_dir()
