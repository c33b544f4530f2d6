"""Skew-aware joins that distribute hot keys across multiple tasks."""

from collections.abc import Callable, Iterable, Sequence
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    get,
    inline,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import IntegralType, StringType

from ratecraft.runtime import materialize, estimate_task_count
from ratecraft.sources.sizes import is_broadcastable

MAX_HOT_KEYS = 1000
MIN_HOT_ROWS = 5000
GROUP_SLICE = 512
MATCHES_PER_LANE = 250_000

JoinKeys = str | Sequence[str]
HotKeyProvider = Callable[[tuple[str, ...]], DataFrame | None]


def make_hot_key_provider(rows: DataFrame) -> HotKeyProvider:
    """Return a provider that lazily computes and caches the hot keys of `rows` per join key."""
    return cache(partial(_hot_keys, rows))


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: JoinKeys,
    how: str = "inner",
    hot_keys: HotKeyProvider | None = None,
) -> DataFrame:
    """Join potentially skewed `rows` to a lookup table with few rows per key.

    A small lookup table is joined directly, and Spark broadcasts it after checking its size.
    Otherwise, rows with hot keys are salted, and only the lookup rows for those keys are
    replicated per salt. `how` is "inner", "left", "left_semi" or "left_anti". The columns of `rows`
    come first in the result.

    Detecting hot keys requires a scan of `rows`. To join a DataFrame or its subsets repeatedly,
    reuse one provider from `make_hot_key_provider` as `hot_keys`. Hot keys affect only
    partitioning, never the result.
    """
    return lookup_join_all(rows, [(lookup_df, on)], how, hot_keys)


def lookup_join_all(
    rows: DataFrame,
    tables: Iterable[tuple[DataFrame, JoinKeys]],
    how: str = "inner",
    hot_keys: HotKeyProvider | None = None,
) -> DataFrame:
    """Join `rows` to several lookup tables, as in `lookup_join`.

    Hot keys are computed on `rows` rather than on intermediate results, so no join runs twice.
    """
    hot_keys = hot_keys or make_hot_key_provider(rows)
    joined = rows
    for lookup_df, on in tables:
        keys = [on] if isinstance(on, str) else list(on)
        columns = joined.columns
        if (
            is_broadcastable(lookup_df)
            or (hot_keys_df := hot_keys(tuple(keys))) is None
        ):
            joined = joined.join(lookup_df, keys, how)
        else:
            joined = _salted_join(joined, lookup_df, keys, how, hot_keys_df)
        joined = joined.select(*dict.fromkeys([*columns, *joined.columns]))
    return joined


def with_membership_flags(rows: DataFrame, **flags: tuple[DataFrame, str]) -> DataFrame:
    """Add a boolean column per `name=(table, key)` indicating whether the row's key is in the table.

    The key must be unique in its table.
    """
    flag_tables = (
        (table.select(key, lit(True).alias(name)), key)
        for name, (table, key) in flags.items()
    )
    return lookup_join_all(rows, flag_tables, "left").fillna(False, list(flags))


def with_group_sizes(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add the per-key row counts `left_size` and `right_size` to both sides for `join_groups`."""
    tagged_keys = left.select(*keys, lit(True).alias("is_left")).unionByName(
        right.select(*keys, lit(False).alias("is_left"))
    )
    sizes = (
        tagged_keys.groupBy(*keys)
        .agg(
            count_if("is_left").alias("left_size"),
            count_if(~col("is_left")).alias("right_size"),
        )
        .filter("left_size > 0 AND right_size > 0")
    )
    return lookup_join(left, sizes, keys), lookup_join(right, sizes, keys)


def join_groups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    ids: tuple[str, str],
    n_tasks: int,
) -> DataFrame:
    """Run a many-to-many equi-join, splitting large groups into blocks of bounded output size.

    Both sides must have `left_size` and `right_size` columns with group sizes or upper bounds.
    `ids` names one column per side that uniquely identifies a row within its group.
    """
    n_left_slices = ceil(col("left_size") / GROUP_SLICE)
    n_right_slices = ceil(col("right_size") / GROUP_SLICE)
    block_keys = [*keys, "_left_slice", "_right_slice"]

    def partition_by_block(
        df: DataFrame, left_slice: Column, right_slice: Column
    ) -> DataFrame:
        salted = df.select(
            "*", left_slice.alias(block_keys[-2]), right_slice.alias(block_keys[-1])
        )
        return salted.drop("left_size", "right_size").repartition(n_tasks, *block_keys)

    left = partition_by_block(
        left, _hash_salt([ids[0]], n_left_slices), _explode_salts(n_right_slices)
    )
    right = partition_by_block(
        right, _explode_salts(n_left_slices), _hash_salt([ids[1]], n_right_slices)
    )
    return left.join(right, block_keys).drop(*block_keys[-2:])


def self_join_groups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    ids: tuple[str, str],
    n_tasks: int,
) -> DataFrame:
    """Return each unordered pair of rows in a group once, using a triangular grid of bounded blocks.

    Both sides must hold the same rows, with `group_size` and distinct names for other non-key columns.
    """
    n_slices = ceil(col("group_size") / GROUP_SLICE).cast("int")
    block_keys = [*keys, "_low", "_high"]
    left = left.withColumn("_low", _hash_salt([ids[0]], n_slices))
    left = left.withColumn("_high", explode(sequence("_low", n_slices - 1)))
    right = right.withColumn("_high", _hash_salt([ids[1]], n_slices))
    right = right.withColumn("_low", explode(sequence(lit(0), "_high")))
    left, right = (
        df.drop("group_size").repartition(n_tasks, *block_keys) for df in (left, right)
    )
    is_canonical_pair = expr(f"_low < _high OR {ids[0]} < {ids[1]}")
    return left.join(right, block_keys).filter(is_canonical_pair).drop("_low", "_high")


def join_partitioned_by_left_id(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    ids: tuple[str, str],
    n_tasks: int,
    keep: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Join like `join_groups`, but co-locate all matches for each pair of `ids` and drop `keys`.

    Each left row is shuffled by its id with its matches packed into arrays. This shuffles far
    fewer bytes than one row per match, and grouping by the left id and `lane` needs no further
    shuffle. A left id with many matches is split into lanes (hash buckets of the right id). `keep`
    filters the right rows, passed as structs, before that shuffle. `left` is read twice.
    """
    left_id, right_id = ids
    right_columns = [
        name for name in right.columns if name not in (*keys, "left_size", "right_size")
    ]
    left_columns = [
        name for name in left.columns if name not in (*keys, "left_size", "right_size")
    ]
    n_lanes = lane_count(F.sum("right_size")).alias("_lanes")
    skewed_ids = materialize(left.groupBy(left_id).agg(n_lanes).filter("_lanes > 1"))
    n_left_slices, n_right_slices = (
        ceil(col(c) / GROUP_SLICE) for c in ("left_size", "right_size")
    )
    block_keys = [*keys, "_left_slice", "_right_slice"]
    packed_right = (
        right.groupBy(
            *keys,
            "left_size",
            _hash_salt([right_id], n_right_slices).alias(block_keys[-1]),
        )
        .agg(collect_list(struct(*right_columns)).alias("_rows"))
        .select(
            *keys,
            _explode_salts(n_left_slices).alias(block_keys[-2]),
            block_keys[-1],
            "_rows",
        )
    )
    salted_left = lookup_join(left, skewed_ids, left_id, "left").select(
        "*",
        _hash_salt([left_id], n_left_slices).alias(block_keys[-2]),
        _explode_salts(n_right_slices).alias(block_keys[-1]),
    )
    joined = salted_left.repartition(n_tasks, *block_keys).join(
        packed_right.repartition(n_tasks, *block_keys), block_keys
    )
    matches = F.filter("_rows", keep) if keep else col("_rows")
    singleton_batches = transform(matches, lambda row: array(row))
    batches = explode(
        when(isnull("_lanes"), array(matches)).otherwise(singleton_batches)
    )
    lane = zeroifnull(pmod(xxhash64(get("_parcel", 0)[right_id]), "_lanes")).cast("int")
    return (
        joined.select(*left_columns, "_lanes", batches.alias("_parcel"))
        .select(
            *left_columns,
            lane.alias("lane"),
            *(f"_parcel.{name}" for name in right_columns),
        )
        .repartition(n_tasks, left_id, "lane")
        .select(*left_columns, "lane", inline(arrays_zip(*right_columns)))
    )


def lane_count(n_matches: Column) -> Column:
    """Return the number of lanes `join_partitioned_by_left_id` uses for an id with `n_matches`."""
    return ceil(n_matches / MATCHES_PER_LANE)


def _salted_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str, hot: DataFrame
) -> DataFrame:
    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.join(broadcast(hot), struct(*keys) == col("_key"), "left")
        return with_salt_counts.select(*df.columns, salt.alias("_salt"))

    n_salts = coalesce("_salts", lit(1))
    # Hash only integer and string columns so that salts are deterministic across task retries.
    hash_columns = [
        f.name
        for f in rows.schema
        if isinstance(f.dataType, (IntegralType, StringType))
    ]
    salted = with_salt(rows, _hash_salt(hash_columns, n_salts))
    return salted.join(
        with_salt(lookup_df, _explode_salts(n_salts)), [*keys, "_salt"], how
    ).drop("_salt")


def _hash_salt(columns: Sequence[str], count: Column) -> Column:
    return pmod(xxhash64(*columns), count).cast("int")


def _explode_salts(count: Column) -> Column:
    return explode(sequence(lit(0), count.cast("int") - 1))


def _hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return up to `MAX_HOT_KEYS` hot keys with their salt counts, or None if there are none."""
    n_salts = least(
        ceil(col("count") / MIN_HOT_ROWS),
        lit(4 * estimate_task_count(rows.sparkSession)),
    )
    hot_keys_df = materialize(
        rows.groupBy(*keys)
        .count()
        .filter(col("count") > MIN_HOT_ROWS)
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
        .select(struct(*keys).alias("_key"), n_salts.alias("_salts"))
    )
    return None if hot_keys_df.isEmpty() else hot_keys_df
