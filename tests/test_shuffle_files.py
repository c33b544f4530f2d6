"""Shuffle files are cleaned up as soon as a step's result is materialized."""

import os
import time

import pytest

from ratecraft.runtime import materialize, materialize_all
from ratecraft.sources.store import Store

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def list_shuffle_files(spark) -> set[str]:
    disk_block_manager = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    )
    walks = (os.walk(local_dir) for local_dir in disk_block_manager.localDirsString())
    return {
        name
        for walk in walks
        for _, _, names in walk
        for name in names
        if "shuffle" in name
    }


@pytest.mark.parametrize("into_store", [False, True])
def test_materialized_result_leaves_no_shuffle_files(spark, tmp_path, into_store):
    existing_files = list_shuffle_files(spark)
    df = spark.range(1000).repartition(3)
    if into_store:
        (store := Store(spark, str(tmp_path))).commit({"rows": df})
    stored = store.read("rows") if into_store else materialize(df)
    deadline = time.monotonic() + 10
    while list_shuffle_files(spark) - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files(spark) - existing_files
    assert sorted(row.id for row in stored.collect()) == list(range(1000))


@pytest.mark.parametrize("choice", [None, "false", "true"])
def test_materialize_preserves_session_cleanup_setting(spark, choice):
    session = spark.newSession()
    if choice:
        session.conf.set(SHUFFLE_CLEANUP_KEY, choice)
    materialize_all(session.range(5), session.range(7).repartition(2))
    assert session.conf.get(SHUFFLE_CLEANUP_KEY, None) == choice
