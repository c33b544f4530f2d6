"""Incrementally merge change feeds into the clean ratings and catalogue tables.

A merge writes only the rows changed by its batch, in a single commit. Merges are idempotent, and
the result does not depend on batch order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ratecraft.functions.scores import is_valid_rating
from ratecraft.operators.cleaning import (
    RATING_KEY,
    find_invalid_updates,
    filter_valid_listings,
)
from ratecraft.operators.updates import accepted_updates, as_stored
from ratecraft.sources.store import Store


def _open(spark: SparkSession, folder: str) -> Store:
    return Store(
        spark,
        folder,
        {"ratings": RATING_KEY, "catalog": ["item_id"], "quarantine": ["seq"]},
    )


def init_ratings_table(ratings: DataFrame, folder: str) -> None:
    """Initialise the merge target table from clean ratings."""
    _open(ratings.sparkSession, folder).commit({"ratings": as_stored(ratings)})


def merge_ratings(updates: DataFrame, folder: str) -> None:
    """Upsert or delete each rating in the batch. Updates with a missing id go to "quarantine"."""
    store = _open(updates.sparkSession, folder)
    rejected = updates.filter("user_id IS NULL OR item_id IS NULL").distinct()
    accepted = accepted_updates(
        store.read("ratings", near=updates), updates, RATING_KEY
    )
    store.commit(
        add={
            "ratings": accepted.drop("previous"),
            "quarantine": rejected.withColumn("reason", lit("missing_id")),
        }
    )


def read_merged_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current ratings, each with its `origin`: "kept", "updated" or "inserted"."""
    return _open(spark, folder).read("ratings").filter(is_valid_rating("rating"))


def init_catalog_table(catalog: DataFrame, folder: str) -> None:
    """Initialise the merge target table from a clean catalogue."""
    _open(catalog.sparkSession, folder).commit({"catalog": as_stored(catalog)})


def merge_catalog(updates: DataFrame, folder: str) -> None:
    """Upsert each listing in the batch.

    Updates with a missing id, price or duration go to "quarantine". If such an update is an item's
    latest, the item is removed from the catalogue, as it would be in a full rebuild.
    """
    store = _open(updates.sparkSession, folder)
    accepted = accepted_updates(
        store.read("catalog", near=updates), updates, ["item_id"]
    )
    rejected = find_invalid_updates(updates)
    store.commit(add={"catalog": accepted.drop("previous"), "quarantine": rejected})


def read_merged_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current listings, each with its `origin`: "kept", "updated" or "inserted"."""
    return filter_valid_listings(_open(spark, folder).read("catalog"))
