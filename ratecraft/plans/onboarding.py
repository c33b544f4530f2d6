"""Merge the listing feed into a saved content model, so updates are served without retraining."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ratecraft.models.content import ContentModel
from ratecraft.operators.cleaning import find_invalid_updates, filter_valid_listings
from ratecraft.operators.ordering import number_rows
from ratecraft.operators.updates import accepted_updates, as_stored
from ratecraft.runtime import materialize, scratch_scope
from ratecraft.sources.store import Store

FEED_KEYS = {"feed": ["item_id"], "quarantine": ["seq"]}


def onboard_items(model_folder: str, updates: DataFrame) -> None:
    """Upsert or delete the items in a batch, using the model's saved preprocessors.

    The item features, item map and item count are updated in a single commit; user models are
    unchanged. Feed items are indexed after the training catalogue, in feed order. Batches may be
    replayed or arrive out of order. Updates with a missing id, price or duration go to the
    "quarantine" table.
    """
    spark = updates.sparkSession
    model = ContentModel.load(spark, model_folder)
    store = Store(spark, model_folder, FEED_KEYS)
    with scratch_scope(spark):
        origins = read_item_origins(spark, model_folder)
        accepted = materialize(
            accepted_updates(origins, updates, ["item_id"]).drop("previous")
        )

        def apply_changes(target: DataFrame, changes: DataFrame) -> DataFrame:
            unchanged = target.join(accepted, "item_id", "left_anti")
            return unchanged.unionByName(changes.select(target.columns))

        vectors = apply_changes(
            model.items, model.featurizer.transform(filter_valid_listings(accepted))
        )
        with_origins = vectors.drop("seq").join(
            apply_changes(origins, accepted), "item_id"
        )
        items, n_items = number_rows(
            with_origins, [col("origin") != "kept", "seq"], "item_idx"
        )
        serving_tables = {
            "items": items.withColumn("seq", col("item_idx")).select(
                model.items.columns
            ),
            "item_map": items.selectExpr("item_id", "item_idx AS seq", "item_idx"),
        }
        log_tables = {
            "feed": accepted.select(origins.columns),
            "quarantine": find_invalid_updates(updates),
        }
        facts = {"n_items": n_items, "n_feeds": store.facts["n_feeds"] + 1}
        # The first batch after training overwrites both log tables.
        if store.facts["n_feeds"]:
            store.commit(serving_tables, add=log_tables, facts=facts)
        else:
            store.commit(serving_tables | log_tables, facts=facts)


def read_item_origins(spark: SparkSession, model_folder: str) -> DataFrame:
    """Return `seq` and `origin` for each item in the model or its feed, including deleted items."""
    store = Store(spark, model_folder)
    model_items = as_stored(store.read("items").select("item_id", "seq"))
    if not store.facts["n_feeds"]:
        return model_items
    feed = store.read("feed")
    return model_items.join(feed, "item_id", "left_anti").unionByName(feed)
