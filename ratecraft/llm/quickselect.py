"""Distributed quickselect for ranking the top k rows without a full sort."""

from itertools import count

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, xxhash64

from ratecraft.llm.columns import temp_column_name
from ratecraft.operators.ordering import number_rows
from ratecraft.runtime import materialize, get_column_type

N_PIVOTS = 31


def kth_smallest(
    rows: DataFrame, key: Column, k: int, n_pivots: int = N_PIVOTS
) -> Column:
    """Return the `k`-th smallest value (1-based) of the struct `key` as a literal.

    Each pass samples random pivots and counts the keys less than and equal to each. If the result
    is not a pivot, only the keys between the two enclosing pivots are materialized for the next
    pass. The total cost is little more than that of the first pass, and the pivots are the only
    keys collected to the driver.
    """
    candidates = rows.select(key.alias("key"))
    key, key_type = col("key"), get_column_type(candidates, "key")

    def to_literal(value: Row) -> Column:
        return struct(*map(lit, value)).cast(key_type)

    for iteration in count():
        sample = candidates.orderBy(xxhash64(lit(iteration), key)).take(n_pivots)
        if k < 1 or not sample:
            raise ValueError("k must lie between 1 and the number of rows.")
        pivots = [to_literal(row.key) for row in sample]
        counts = candidates.agg(
            *(struct(count_if(key < p), count_if(key == p)) for p in pivots)
        )
        sorted_pivots = sorted(zip(counts.first(), pivots), key=lambda pair: pair[0])

        above_lower = lit(True)
        below_upper = lit(True)
        n_skipped = 0
        for (n_less, n_equal), pivot in sorted_pivots:
            if k <= n_less:
                below_upper = key < pivot
                break
            if k <= n_less + n_equal:
                return pivot
            above_lower = key > pivot
            n_skipped = n_less + n_equal
        candidates = materialize(candidates.filter(above_lower & below_upper))
        k = k - n_skipped


def rank_k_smallest(
    rows: DataFrame, key: Column, k: int, rank_col: str = "rank"
) -> DataFrame:
    """Add or replace `rank_col`: 1 to `k` for the rows with the smallest `key`, otherwise null.

    `key` must be a struct that is unique per row, or null to exclude the row from ranking. `rows`
    is scanned multiple times, so materialize it first. Only the selected rows are sorted.
    """
    null_rank = lit(None).cast("bigint")
    if not k:
        return rows.withColumn(rank_col, null_rank)
    is_top_k = coalesce(
        key <= kth_smallest(rows.filter(key.isNotNull()), key, k), lit(False)
    )
    index_col = temp_column_name()
    top_k = rows.filter(is_top_k).select(struct("*").alias("row"), key.alias("key"))
    numbered = number_rows(top_k, ["key"], index_col)[0].select("row.*", index_col)
    ranked = numbered.withColumn(rank_col, col(index_col) + 1).drop(index_col)
    return ranked.union(rows.filter(~is_top_k).withColumn(rank_col, null_rank))
