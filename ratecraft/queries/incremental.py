"""Queries that apply incremental rating and catalog updates to stored tables and models."""

from pyspark.sql import DataFrame, SparkSession

from ratecraft.operators.cleaning import RATING_KEY
from ratecraft.plans import merging, refitting, similarity_state
from ratecraft.queries import inputs
from ratecraft.queries import sql_parts as sql
from ratecraft.runtime import materialize, scratch_path
from ratecraft.sources.tables import rename_to_activity_id, read_table
from ratecraft.streaming.feeds import deliveries

FEED_BATCHES = 3


def merge_rating_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the cleaned ratings, then apply the change feed's upserts and deletes in batches."""
    table_dir = scratch_path(spark, "ratings")
    merging.init_ratings_table(inputs.load_shop_ratings(spark, data_dir), table_dir)
    for batch_df in deliveries(
        read_table(spark, data_dir, "rating_updates"), "seq", FEED_BATCHES
    ):
        merging.merge_ratings(batch_df, table_dir)
    merged_df = merging.read_merged_ratings(spark, table_dir)
    return rename_to_activity_id(
        merged_df.select(*RATING_KEY, "seq", "rating", "rated_at", "origin")
    )


MERGE_RATING_UPDATES_SQL = f"""
WITH {sql.RATINGS_CTE}, {sql.MERGED_RATINGS_CTE}
SELECT user_id, item_id AS activity_id, seq, rating, rated_at, origin FROM merged"""


def merge_catalog_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the cleaned catalog, then upsert new and updated listings."""
    table_dir = scratch_path(spark, "catalog")
    merging.init_catalog_table(inputs.load_shop_catalog(spark, data_dir), table_dir)
    merging.merge_catalog(read_table(spark, data_dir, "activity_updates"), table_dir)
    return merging.read_merged_catalog(spark, table_dir)


MERGE_CATALOG_UPDATES_SQL = f"""
WITH {sql.CATALOG_CTE}, {sql.latest_listings_cte("incoming", "activity_updates")}
SELECT item_id, seq, category, destination, price, duration, description, origin
FROM (SELECT *, 'kept' AS origin FROM catalog ANTI JOIN activity_updates USING (item_id)
      UNION ALL
      SELECT *, if(item_id IN (SELECT item_id FROM catalog), 'updated', 'inserted')
      FROM incoming)"""


def update_item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the saved activity similarities; the result matches a full rebuild."""
    state_dir = scratch_path(spark, "similarity")
    similarity_state.init_similarity_state(
        materialize(inputs.load_shop_ratings(spark, data_dir)), state_dir
    )
    previous_state = similarity_state.saved_state(spark, state_dir)
    similarity_state.apply_updates(
        read_table(spark, data_dir, "rating_updates"), state_dir
    )
    pairs_df = similarity_state.read_similarity(spark, state_dir, previous_state)
    return pairs_df.withColumnsRenamed({"item_a": "activity_a", "item_b": "activity_b"})


UPDATE_ITEM_SIMILARITY_SQL = f"""
WITH {sql.RATINGS_CTE}, {sql.MERGED_RATINGS_CTE},
earlier AS (WITH {sql.similarity("item", "ratings")} FROM item_similarity),
later AS (WITH {sql.similarity("item", "merged")} FROM item_similarity)
SELECT entity AS activity_a, neighbor AS activity_b, later.n_common, later.similarity,
       earlier.similarity AS old_similarity
FROM later LEFT JOIN earlier USING (entity, neighbor) WHERE entity < neighbor"""


def refit_changed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply rating updates and refit models only for users whose ratings changed."""
    model_dir = scratch_path(spark, "user-models")
    items_df = inputs.fit_featured_catalog(spark, data_dir).items
    refitting.init_user_models(
        inputs.load_shop_ratings(spark, data_dir), items_df, model_dir
    )
    refitting.refit_from_updates(
        read_table(spark, data_dir, "rating_updates"), model_dir
    )
    models_df = refitting.read_user_models(spark, model_dir)
    return models_df.select(
        "user_id", "n_train", "kind", "intercept", "mean_score", "refitted"
    )
