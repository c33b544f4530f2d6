"""Pair each document with the next one by id, shuffling the texts only once."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    conv,
    explode,
    expr,
    get,
    lead,
    lit,
    pmod,
    rpad,
    substring,
    when,
)

from ratecraft.operators.ordering import number_rows
from ratecraft.runtime import estimate_task_count

ROWS_PER_BLOCK = 8192
SORT_COLUMNS = ["is_guest", "key", "text"]


def with_successors(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame], *names: str
) -> DataFrame:
    """Return `doc_id`, `text`, the columns `transform` adds and the next row's `names` as `next_*`.

    Rows are ordered by ascending `doc_id`, and the last row wraps around to the first. Null ids
    sort first, ties are broken by text, and null text is treated as empty. Other input columns are
    dropped, and empty input gives empty output. `transform` must operate row by row. It runs after
    the shuffle so that the columns it adds are never shuffled.
    """
    text = coalesce("text", lit(""))
    text_prefix = conv(
        rpad(F.hex(substring(text.cast("binary"), 1, 7)), 14, "0"), 16, 10
    )
    key = array(coalesce("doc_id", lit(-(1 << 63))), text_prefix.cast("bigint"))
    blocks = _partition_with_overlap(
        docs.select("doc_id", text.alias("text"), key.alias("key"))
    )
    window = Window.partitionBy("block").orderBy(*SORT_COLUMNS)
    lead_cols = {f"next_{name}": lead(name).over(window) for name in names}
    paired = transform(blocks.sortWithinPartitions("block", *SORT_COLUMNS)).withColumns(
        lead_cols
    )
    return paired.filter("NOT is_guest").drop("block", "is_guest", "key")


def _partition_with_overlap(docs: DataFrame) -> DataFrame:
    """Range-partition the rows by key into evenly sized, overlapping blocks.

    Each block's first row is also copied to the previous block, flagged with `is_guest`.
    """
    keys, n_rows = number_rows(docs.select("key"), ["key"])
    block_size = max(
        math.ceil(
            n_rows / estimate_task_count(docs.sparkSession, n_rows, ROWS_PER_BLOCK)
        ),
        1,
    )
    boundary_rows = (
        keys.filter(col("position") % block_size == 0).select("key").collect()
    )
    start_keys = sorted({tuple(key) for (key,) in boundary_rows}) or [(0, 0)]
    bounds = expr(f"array({', '.join(f'array({a}L, {b}L)' for a, b in start_keys)})")

    def bisect_step(block: Column, step: Column) -> Column:
        return when(get(bounds, block + step) <= col("key"), block + step).otherwise(
            block
        )

    steps = lit([1 << bit for bit in reversed(range(len(start_keys).bit_length()))])
    assigned = docs.withColumn("block", aggregate(steps, lit(0), bisect_step))
    is_first = get(bounds, "block") == col("key")
    copy_flags = when(is_first, lit([False, True])).otherwise(lit([False]))
    target = pmod(col("block") - col("is_guest").cast("int"), lit(len(start_keys)))
    exploded = assigned.withColumn("is_guest", explode(copy_flags)).withColumn(
        "block", target
    )
    return exploded.repartitionById(len(start_keys), "block")
