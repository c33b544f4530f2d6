"""Popularity-based recommendations, used as a baseline for personalised models."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc_nulls_last, explode, lit, sequence

from ratecraft.operators.cleaning import RATING_KEY
from ratecraft.operators.joins import lookup_join
from ratecraft.operators.ordering import number_rows, top_k


def recommend_popular_items(
    users: DataFrame, catalog: DataFrame, train: DataFrame, k: int
) -> DataFrame:
    """Return the `k` most rated catalogue items that each distinct user hasn't rated.

    A user's recommendations fall within the first `k` positions of the popularity ranking, or
    within `k` positions after an item they rated, so only those positions are considered.
    """
    item_counts = catalog.select("item_id").join(
        train.groupBy("item_id").count(), "item_id", "left"
    )
    ranked_items, _ = number_rows(item_counts, [desc_nulls_last("count"), "item_id"])
    ranked_items = ranked_items.drop("count")
    rated_items = lookup_join(train.select(*RATING_KEY), ranked_items, "item_id")
    rated_positions = (
        lookup_join(rated_items, train.groupBy("user_id").count(), "user_id")
        .filter(col("position") < col("count") + k)
        .select("user_id", "position")
    )
    sentinel_positions = users.select(
        "user_id", lit(-1).cast("bigint").alias("position")
    )
    next_positions = explode(sequence(col("position") + 1, col("position") + k))
    unrated_positions = (
        lookup_join(rated_positions, users, "user_id", "left_semi")
        .unionByName(sentinel_positions)
        .withColumn("position", next_positions)
        .distinct()
        .join(rated_positions, ["user_id", "position"], "left_anti")
    )
    recommendations = lookup_join(
        top_k(unrated_positions, ["user_id"], ["position"], k), ranked_items, "position"
    )
    return recommendations.select("user_id", "rank", "item_id")
