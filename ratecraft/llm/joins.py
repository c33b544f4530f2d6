"""Joins between corpus rows and lookup tables with one row per join key."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from ratecraft.operators.joins import lookup_join
from ratecraft.runtime import materialize

MAX_BROADCAST_ROWS = 500_000
ROWS_PER_SALT = 2000


def join_lookup(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join wide `rows` to a `lookup` table with a few fixed-width columns.

    The lookup table is counted first. A small one is broadcast to avoid shuffling the texts; a
    larger one uses a shuffle join that salts the hot keys.
    """
    lookup = materialize(lookup)
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(lookup), key, how)
    return lookup_join(rows, lookup, key, how)


def join_skewed(
    rows: DataFrame, lookup: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Join `rows` to a `lookup` table whose `count` column holds each key's frequency in `rows`.

    Hot keys are salted by a hash of the `salt_by` column. If there are too many hot keys to
    broadcast, each unsalted key holds less than `1 / MAX_BROADCAST_ROWS` of the rows.
    """
    lookup = materialize(lookup)
    hot_keys = materialize(
        lookup.filter(col("count") > ROWS_PER_SALT)
        .orderBy(desc("count"))
        .limit(MAX_BROADCAST_ROWS)
        .select(key, ceil(col("count") / ROWS_PER_SALT).alias("salts"))
    )
    n_salts = coalesce("salts", lit(1))
    rows, lookup = (df.join(broadcast(hot_keys), key, "left") for df in (rows, lookup))
    rows = rows.withColumn("salt", pmod(xxhash64(salt_by), n_salts))
    lookup = lookup.withColumn("salt", explode(sequence(lit(0), n_salts - 1)))
    return rows.drop("salts").join(lookup.drop("salts"), [key, "salt"]).drop("salt")
