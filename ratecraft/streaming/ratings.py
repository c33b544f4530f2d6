"""Streaming jobs that maintain statistics and evaluation splits for incoming ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, expr, lit
from pyspark.sql.streaming import StreamingQuery

from ratecraft.operators.cleaning import RATING_KEY
from ratecraft.operators.joins import lookup_join
from ratecraft.operators.ordering import with_group_position
from ratecraft.operators.splits import union_splits
from ratecraft.operators.updates import (
    accepted_updates,
    added_up,
    as_stored,
    rating_change,
)
from ratecraft.runtime import materialize
from ratecraft.sources.store import Store, Tables
from ratecraft.streaming.feeds import commit_each_batch

# Decimal sums avoid floating-point drift as ratings are repeatedly added and retracted.
EXACT_DECIMAL_TYPE = "decimal(31, 16)"


def start_item_means(
    ratings: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain each item's count and sum of current ratings, regardless of arrival order.

    A newer rating for a user-item pair replaces the previous one, or deletes it if invalid.
    """

    def process_batch(batch: DataFrame, store: Store) -> Tables:
        stored = store.read("ratings", like=as_stored(batch), near=batch)
        accepted = materialize(accepted_updates(stored, batch, RATING_KEY))
        increments = (
            accepted.select("item_id", *rating_change())
            .groupBy("item_id")
            .agg(
                (count("new") - count("old")).alias("n_ratings"),
                expr(
                    f"sum(CAST(zeroifnull(new) AS {EXACT_DECIMAL_TYPE}) - CAST(zeroifnull(old) AS {EXACT_DECIMAL_TYPE}))"
                ).alias("total"),
            )
        )
        previous_totals = store.read("totals", like=increments, near=accepted)
        totals = added_up(previous_totals, increments, ["item_id"])
        return {"ratings": accepted.drop("previous"), "totals": totals}

    keys = {"ratings": RATING_KEY, "totals": ["item_id"]}
    return commit_each_batch(
        ratings.select(*RATING_KEY, "seq", "rating"),
        folder,
        process_batch,
        keys,
        interval,
    )


def read_item_means(spark: SparkSession, folder: str) -> DataFrame:
    """Return `n_ratings` and `mean_rating` for each item with at least one current rating."""
    totals = Store(spark, folder).read("totals").filter("n_ratings > 0")
    return totals.selectExpr(
        "item_id", "n_ratings", "double(total) / n_ratings AS mean_rating"
    )


def start_holdout_routing(
    ratings: DataFrame, folder: str, start: int, stop: int, interval: str | None = None
) -> StreamingQuery:
    """Append each user's rows `start` through `stop` to table "test" and all others to "base".

    Batches must arrive in `seq` order; rows within a batch may be unordered. Adds `user_row_no`.
    """

    def process_batch(batch: DataFrame, store: Store) -> Tables:
        user_ratings = batch.filter("user_id IS NOT NULL")
        increments = user_ratings.groupBy("user_id").agg(count("*").alias("n_rows"))
        counts = materialize(
            added_up(
                store.read("counts", like=increments, near=batch),
                increments,
                ["user_id"],
            )
        )
        ranked = lookup_join(
            with_group_position(user_ratings, ["user_id"], ["seq"]), counts, "user_id"
        )
        row_no = expr("n_rows - group_size + position + 1").alias("user_row_no")
        rows = ranked.select(*batch.columns, row_no).unionByName(
            batch.filter("user_id IS NULL"), allowMissingColumns=True
        )
        is_test = coalesce(col("user_row_no").between(start, stop), lit(False))
        return {
            "base": rows.filter(~is_test),
            "test": rows.filter(is_test),
            "counts": counts,
        }

    return commit_each_batch(
        ratings, folder, process_batch, {"counts": ["user_id"]}, interval
    )


def read_routed_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return all rows routed so far, labeled with their `split`."""
    store = Store(spark, folder)
    return union_splits(base=store.read("base"), test=store.read("test"))
