"""Runtime helpers for scratch storage, materialization, task sizing and concurrent execution."""

import math
import tempfile
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, partial
from threading import Lock
from typing import Any
from uuid import uuid4

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

import ratecraft
from ratecraft.sources.folders import ScratchDirectory

# Pickle this package by value so it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(ratecraft)

MAX_TASKS = 200_000
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_active_writes: Counter[SparkSession] = Counter()
_writes_lock = Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = ScratchDirectory(spark, f"file://{tempfile.gettempdir()}").path
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


@cache
def _get_run_dir(spark: SparkSession, parent: str) -> str:
    return ScratchDirectory(spark, parent).path


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, valid until the application or scope ends."""
    parent = _scratch_scope.get() or _get_run_dir(spark, get_shared_dir(spark))
    return f"{parent}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch files on exit so they don't accumulate in long-running jobs."""
    with closing(ScratchDirectory(spark, get_shared_dir(spark))) as scratch_dir:
        token = _scratch_scope.set(scratch_dir.path)
        try:
            yield
        finally:
            _scratch_scope.reset(token)


def lazy_once(func: Callable[[], Any]) -> Callable[[], Any]:
    """Memoize `func`, running it on first use in the scratch scope active when it was wrapped."""
    context = copy_context()
    return cache(lambda: context.copy().run(func))


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files as soon as each write inside the block finishes.

    Otherwise they remain until driver garbage collection, so a multi-step job needs disk space
    for all of them at once. An explicit `SHUFFLE_CLEANUP_KEY` session setting is left unchanged.
    """
    with _writes_lock:
        manages_conf = (
            spark in _active_writes or spark.conf.get(SHUFFLE_CLEANUP_KEY, None) is None
        )
        if manages_conf:
            spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
            _active_writes[spark] += 1
    try:
        yield
    finally:
        if manages_conf:
            with _writes_lock:
                _active_writes[spark] -= 1
                if not _active_writes[spark]:
                    del _active_writes[spark]
                    spark.conf.unset(SHUFFLE_CLEANUP_KEY)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `rows` to the shared directory as Parquet and read them back, using `spark` if given.

    This truncates lineage, makes the result resilient to executor loss, and gives the optimizer
    accurate size statistics.
    """
    spark = spark or rows.sparkSession
    path = scratch_path(spark, "table")
    with freeing_shuffles(rows.sparkSession):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


def get_column_type(rows: DataFrame, col_name: str) -> str:
    """Return a column's data type as a DDL string."""
    return rows.schema[col_name].dataType.simpleString()


def get_schema_ddl(rows: DataFrame, *col_names: str) -> str:
    """Return the DDL schema of the given columns, so task output keeps the caller's ID types."""
    return ", ".join(f"{name} {get_column_type(rows, name)}" for name in col_names)


def create_metrics_df(
    spark: SparkSession, metrics: Mapping[str, int | float | None]
) -> DataFrame:
    """Create a single-row metrics DataFrame, with integers as bigint and other values as double."""
    columns = (
        lit(value).cast("bigint" if isinstance(value, int) else "double").alias(name)
        for name, value in metrics.items()
    )
    return spark.range(0, 1, numPartitions=1).select(*columns)


def estimate_task_count(
    spark: SparkSession, total_work: float = 0, work_per_task: float = 1
) -> int:
    """Return enough tasks to use every core at about `work_per_task` each, up to `MAX_TASKS`."""
    return min(
        max(
            spark.sparkContext.defaultParallelism, math.ceil(total_work / work_per_task)
        ),
        MAX_TASKS,
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps concurrently and return their results in input order."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
