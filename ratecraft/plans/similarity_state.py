"""Incrementally maintain an item similarity table from the rating feed.

A new rating changes its item's mean, and therefore every similarity of that item. The state
instead stores raw rating sums per item pair, which change only when a common rater's ratings do,
plus per-item means and norms. Mean-centring is applied at read time.

The initial "sums" table is by far the largest, so updates never rewrite it. They are written to
"shifts", which holds the cumulative delta of each pair's sums.

Both tables are sorted by item and then by sums. Most pairs have one common rater, so the sorted
sums form long runs that compress very well, both on disk and as arrays in a shuffle.
"""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    inline_outer,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from ratecraft.functions.scores import is_valid_rating
from ratecraft.operators.cleaning import RATING_KEY, filter_ratings_by_key
from ratecraft.operators.joins import (
    make_hot_key_provider,
    join_partitioned_by_left_id,
    lane_count,
    lookup_join_all,
    with_group_sizes,
)
from ratecraft.operators.similarity import PRODUCTS_PER_TASK, round_cosine
from ratecraft.operators.tiles import hash_to_block
from ratecraft.operators.updates import (
    accepted_updates,
    added_up,
    as_stored,
    rating_change,
)
from ratecraft.operators.vectors import rating_moments
from ratecraft.runtime import (
    materialize,
    get_schema_ddl,
    scratch_scope,
    estimate_task_count,
    get_column_type,
)
from ratecraft.sources.store import Store

ITEM_PAIR_KEY = ["item_a", "item_b"]
SUM_COLUMNS = ["n_common", "sum_a", "sum_b", "sum_ab"]
PAIRS_PER_TASK = 1_000_000
# Up to this many items, broadcasting their moments is cheaper than two more shuffles of all pairs.
MAX_BROADCAST_ITEMS = 1_000_000


def saved_state(spark: SparkSession, folder: str) -> Store:
    """Return a snapshot of the current state. Reads from it are unaffected by later updates."""
    keys = {
        "ratings": RATING_KEY,
        "items": ["item_id"],
        "sums": ITEM_PAIR_KEY,
        "shifts": ITEM_PAIR_KEY,
    }
    return Store(spark, folder, keys)


def init_similarity_state(ratings: DataFrame, folder: str) -> None:
    """Build and save the initial state from clean, materialised ratings."""
    inserts = ratings.selectExpr(
        *RATING_KEY, "CAST(NULL AS double) AS old", "rating AS new"
    )
    with scratch_scope(ratings.sparkSession):
        saved_state(ratings.sparkSession, folder).commit(
            {
                "ratings": as_stored(ratings),
                "items": ratings.groupBy("item_id").agg(*rating_moments()),
                "sums": _sort_for_compression(_compute_sum_deltas(inserts)),
            }
        )


def apply_updates(updates: DataFrame, folder: str) -> None:
    """Apply a batch to the state. The cost scales with the rating histories of its users."""
    with scratch_scope(updates.sparkSession):
        _apply_batch(updates, saved_state(updates.sparkSession, folder))


def _apply_batch(updates: DataFrame, store: Store) -> None:
    stored = store.read("ratings")
    accepted = materialize(accepted_updates(stored, updates, RATING_KEY))
    changes = accepted.select(*RATING_KEY, *rating_change())

    def get_affected_histories(key: str) -> DataFrame:
        """Return the changes plus all other ratings of the affected users or items."""
        existing = filter_ratings_by_key(
            stored.filter(is_valid_rating("rating")), changes, key
        )
        unchanged = existing.join(changes, RATING_KEY, "left_anti")
        return changes.unionByName(
            unchanged.selectExpr(*RATING_KEY, "rating AS old", "rating AS new")
        )

    deltas = _compute_sum_deltas(materialize(get_affected_histories("user_id")))
    by_item = (
        get_affected_histories("item_id")
        .withColumnRenamed("new", "rating")
        .groupBy("item_id")
    )
    if "shifts" in store:
        deltas = materialize(deltas)
        deltas = added_up(store.read("shifts", near=deltas), deltas, ITEM_PAIR_KEY)
    store.commit(
        add={
            "ratings": accepted.drop("previous"),
            "items": by_item.agg(*rating_moments()),
            "shifts": _sort_for_compression(deltas),
        }
    )


def read_similarity(
    spark: SparkSession, folder: str, before: Store | None = None
) -> DataFrame:
    """Return `n_common` and `similarity` for every pair `item_a < item_b` with a common rater.

    Pass an earlier `saved_state` snapshot as `before` to add `old_similarity`, which is null if
    the pair had no common rater then. Sums shared by both states are shuffled only once.
    """
    states = {"new": saved_state(spark, folder), **({"old": before} if before else {})}
    partial_sums = _read_partial_sums(states)
    totals = (
        F.sum(when(col(version), col(name))).alias(f"{version}_{name}")
        for version in states
        for name in SUM_COLUMNS
    )
    pairs = (
        _repartition_by_item(partial_sums)
        .groupBy(*ITEM_PAIR_KEY, "lane")
        .agg(*totals)
        .filter("new_n_common > 0")
    )

    items = _read_item_moments(states)
    lookups = [(items.toDF(f"item_{side}", side), f"item_{side}") for side in "ab"]
    if items.count() <= MAX_BROADCAST_ITEMS:
        for table, key in lookups:
            pairs = pairs.join(broadcast(table), key)
    else:
        pairs = lookup_join_all(
            pairs, lookups, hot_keys=make_hot_key_provider(partial_sums)
        )
    columns = [
        col("new_n_common").alias("n_common"),
        _similarity("new").alias("similarity"),
    ]
    if before:
        columns.append(_similarity("old").alias("old_similarity"))
    return pairs.select(*ITEM_PAIR_KEY, *columns)


def _sort_for_compression(sums: DataFrame) -> DataFrame:
    return sums.sortWithinPartitions("item_a", "sum_a", "sum_b")


def _repartition_by_item(parts: DataFrame) -> DataFrame:
    """Repartition by `item_a` and the salt column `lane`, packing rows into arrays for the shuffle.

    To limit skew, an item with very many pairs is salted by a hash of `item_b`.
    """
    counts = materialize(parts.groupBy("item_a").count())
    (n_pairs,) = counts.agg(zeroifnull(F.sum("count"))).first()
    salt_counts = counts.select("item_a", lane_count(col("count")).alias("n_lanes"))
    salt = zeroifnull(hash_to_block("item_b", "n_lanes")).alias("lane")
    salted = parts.join(broadcast(salt_counts.filter("n_lanes > 1")), "item_a", "left")
    salted = salted.select(*parts.columns, salt)
    value_cols = ["item_b", *SUM_COLUMNS]
    key_cols = [name for name in salted.columns if name not in value_cols]

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(key_cols, use_threads=False)
            packed = groups.aggregate([(name, "list") for name in value_cols])
            yield from packed.rename_columns([*key_cols, *value_cols]).to_batches()

    array_fields = (
        f"{name} array<{get_column_type(parts, name)}>" for name in value_cols
    )
    return (
        salted.mapInArrow(
            pack_batches, ", ".join([get_schema_ddl(salted, *key_cols), *array_fields])
        )
        .repartition(
            estimate_task_count(parts.sparkSession, n_pairs, PAIRS_PER_TASK),
            "item_a",
            "lane",
        )
        .select(*key_cols, inline_outer(arrays_zip(*value_cols)))
    )


def _read_partial_sums(states: dict[str, Store]) -> DataFrame:
    """Read the partial sums per item pair, flagging which states each row belongs to."""
    tables_by_files = {}
    for version, state in states.items():
        for df in (state.read(name) for name in ("sums", "shifts") if name in state):
            tables_by_files.setdefault(frozenset(df.inputFiles()), (df, []))[1].append(
                version
            )
    flagged = (
        df.withColumns({version: lit(version in versions) for version in states})
        for df, versions in tables_by_files.values()
    )
    return reduce(DataFrame.unionByName, flagged)


def _read_item_moments(states: dict[str, Store]) -> DataFrame:
    """Materialise one row per `item_id` with a struct of its `mean_rating` and `norm` per state."""
    tables = (
        state.read("items").select(
            "item_id", struct("mean_rating", "norm").alias(version)
        )
        for version, state in states.items()
    )
    joined = reduce(lambda left, right: left.join(right, "item_id", "left"), tables)
    return materialize(joined.select("item_id", struct(*states).alias("moments")))


def _similarity(version: str) -> Column:
    n_common, sum_a, sum_b, sum_ab = (col(f"{version}_{name}") for name in SUM_COLUMNS)
    a = col(f"a.{version}")
    b = col(f"b.{version}")
    dot = (
        sum_ab
        - b.mean_rating * sum_a
        - a.mean_rating * (sum_b - n_common * b.mean_rating)
    )
    return when(
        n_common > 0, coalesce(round_cosine(try_divide(dot, a.norm * b.norm)), lit(0.0))
    )


def _compute_sum_deltas(histories: DataFrame) -> DataFrame:
    """Compute sum deltas per item pair from full user histories with `old` and `new` ratings."""

    def build_sum_terms(version: str) -> dict[str, Column]:
        """Return a user's contribution to each sum in `version`: 0 unless they rated both items."""
        a = col(f"{version}_a")
        b = col(f"{version}_b")
        has_both = a.isNotNull() & b.isNotNull()
        terms = {"n_common": lit(1), "sum_a": a, "sum_b": b, "sum_ab": a * b}
        return {name: when(has_both, term).otherwise(0) for name, term in terms.items()}

    old = build_sum_terms("old")
    new = build_sum_terms("new")
    return (
        _find_changed_pairs(histories)
        .groupBy(*ITEM_PAIR_KEY, "lane")
        .agg(*(F.sum(new[name] - old[name]).alias(name) for name in SUM_COLUMNS))
        .drop("lane")
    )


def _find_changed_pairs(histories: DataFrame) -> DataFrame:
    """Return each user's unique rating pairs, `item_a < item_b`, in which either rating changed.

    A changed rating is joined to all of its user's ratings, an unchanged one only to changed ones.
    """
    is_changed = expr("old IS DISTINCT FROM new")
    join_keys = ["user_id", "meets_all"]
    match_flags = explode(when(is_changed, lit([True, False])).otherwise(lit([True])))

    def build_join_side(side: str, matches_all: Column) -> DataFrame:
        df = histories.select("user_id", matches_all, "item_id", "old", "new")
        return df.toDF(*join_keys, f"item_{side}", f"old_{side}", f"new_{side}")

    left, right = with_group_sizes(
        build_join_side("a", is_changed), build_join_side("b", match_flags), join_keys
    )
    left = materialize(left)
    n_pairs = left.agg(F.sum("right_size")).first()[0] or 0
    n_tasks = estimate_task_count(histories.sparkSession, n_pairs, PRODUCTS_PER_TASK)
    return join_partitioned_by_left_id(
        left,
        right,
        join_keys,
        ITEM_PAIR_KEY,
        n_tasks,
        lambda row: row["item_b"] > col("item_a"),
    )
