"""Distributed ranking and row numbering that never move a whole table or group to one task."""

from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from ratecraft.runtime import materialize

# Up to this rank, Spark applies the per-group limit on the map side before shuffling.
MAP_SIDE_RANK_LIMIT = 1000

SortOrder = Sequence[Column | str]


def get_latest_rows(
    rows: DataFrame, keys: Sequence[str], order: str, *extra_aggs: Column
) -> DataFrame:
    """Return the row with the highest `order` per key, plus any `extra_aggs` over the key's rows.

    Rows with the same key and `order` value must be exact duplicates.
    """
    latest_values = [
        max_by(name, order).alias(name) for name in rows.columns if name not in keys
    ]
    return rows.groupBy(*keys).agg(*latest_values, *extra_aggs)


def top_k(rows: DataFrame, keys: Sequence[str], order: SortOrder, k: int) -> DataFrame:
    """Return the first `k` rows of each group with a 1-based `rank`."""
    if k > MAP_SIDE_RANK_LIMIT:
        numbered = with_group_position(rows, keys, order).filter(col("position") < k)
        return numbered.select(
            *rows.columns, (col("position") + 1).cast("int").alias("rank")
        )
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank", rank).filter(col("rank") <= k)


def number_rows(
    rows: DataFrame, order: SortOrder, name: str = "position"
) -> tuple[DataFrame, int]:
    """Add a global 0-based row number in the given order. Returns the rows and their count."""
    partitioned = _sort_into_range_partitions(rows, order)
    partition_sizes = [
        size or 0 for size in _collect_partition_aggregates(partitioned, count("*"))
    ]
    *start_offsets, total = accumulate(partition_sizes, initial=0)
    position = _value_for_partition(start_offsets) + col("_offset")
    return partitioned.select(*rows.columns, position.alias(name)), total


def with_group_position(
    rows: DataFrame, keys: Sequence[str], order: SortOrder
) -> DataFrame:
    """Add each row's 0-based `position` within its group, and the `group_size`.

    A large group spans multiple range partitions; only its per-partition row counts are shuffled
    to a single task.
    """
    partitioned = _sort_into_range_partitions(rows, [*keys, *order]).withColumn(
        "_group", struct(*keys)
    )
    group_window = Window.partitionBy("_group")
    rows_before = F.sum("_size").over(group_window.orderBy("_slice")) - col("_size")
    group_offsets = (
        partitioned.groupBy("_group", "_slice")
        .agg(count("*").alias("_size"), F.min("_offset").alias("_first"))
        .select(
            "_group",
            "_slice",
            (rows_before - col("_first")).alias("_shift"),
            F.sum("_size").over(group_window).alias("group_size"),
        )
    )
    position = col("_offset") + col("_shift")
    return partitioned.join(group_offsets, ["_group", "_slice"]).select(
        *rows.columns, position.alias("position"), "group_size"
    )


def with_exclusive_prefix_max(
    rows: DataFrame, value_column: str, order: SortOrder, name: str
) -> DataFrame:
    """Add the maximum of an integer column over all preceding rows, or null if there are none."""
    partitioned = _sort_into_range_partitions(rows, order)
    partition_prefix_maxima = accumulate(
        [None, *_collect_partition_aggregates(partitioned, F.max(value_column))],
        _null_safe_max,
    )
    preceding_window = (
        Window.partitionBy("_slice")
        .orderBy("_offset")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_max = greatest(
        F.max(value_column).over(preceding_window),
        _value_for_partition(partition_prefix_maxima),
    )
    return partitioned.select(*rows.columns, prefix_max.alias(name))


def with_exclusive_prefix_sum(
    rows: DataFrame, value_column: str, order: SortOrder, name: str
) -> tuple[DataFrame, int]:
    """Add the sum of an integer column over all preceding rows.

    Returns the materialized rows and the grand total.
    """
    partitioned = _sort_into_range_partitions(rows, order)
    *partition_prefix_sums, total = accumulate(
        (
            n or 0
            for n in _collect_partition_aggregates(partitioned, F.sum(value_column))
        ),
        initial=0,
    )
    running_sum = F.sum(value_column).over(
        Window.partitionBy("_slice").orderBy("_offset")
    )
    prefix_sum = (
        _value_for_partition(partition_prefix_sums) + running_sum - col(value_column)
    )
    return materialize(partitioned.select(*rows.columns, prefix_sum.alias(name))), total


def _sort_into_range_partitions(rows: DataFrame, order: SortOrder) -> DataFrame:
    """Sort and materialize rows with their range partition id (`_slice`) and `_offset` within it."""
    # The low 33 bits of a monotonically increasing id hold the row number within the partition.
    offset = monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    position_columns = {"_slice": spark_partition_id(), "_offset": offset}
    return materialize(rows.orderBy(*order).withColumns(position_columns))


def _collect_partition_aggregates(partitioned: DataFrame, aggregate: Column) -> list:
    """Collect one aggregate value per range partition, in partition order."""
    values = dict(partitioned.groupBy("_slice").agg(aggregate).collect())
    return [
        values.get(partition_id) for partition_id in range(max(values, default=0) + 1)
    ]


def _value_for_partition(values: Iterable[int | None]) -> Column:
    """Build an expression that indexes `values` by the row's partition id (`_slice`)."""
    literals = ", ".join("NULL" if value is None else f"{value:d}L" for value in values)
    return expr(f"CAST(array({literals}) AS array<bigint>)[_slice]")


def _null_safe_max(left: int | None, right: int | None) -> int | None:
    return max((value for value in (left, right) if value is not None), default=None)
