"""Explain hybrid scores by neighbour and feature contributions and the most influential rating."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.functions.scores import (
    SIMILARITY_DECIMALS,
    blend,
    clip_rating,
    round_half_even,
)
from ratecraft.models.recommender import DEFAULT_BETA, Recommender
from ratecraft.operators.cleaning import filter_ratings_by_key
from ratecraft.runtime import materialize, scratch_scope


def explain(
    recommender: Recommender, pairs: DataFrame, beta: float = DEFAULT_BETA
) -> DataFrame:
    """Return the `score` and its contributions for each pair whose item is in the catalogue.

    `baseline` and the `from_*` columns sum to the unclipped score. There is one `from_*` column for
    similar users, one for similar items, and one per feature block. `because_id` is the item whose
    rating by the user contributes most to the item-based score, if any.
    """
    collaborative = recommender.collaborative
    content = recommender.content
    catalog_pairs = materialize(filter_ratings_by_key(pairs, content.items, "item_id"))
    explained = content.explain(collaborative.explain(catalog_pairs))
    cf_contributions = {
        "from_users": beta * collaborative.alpha * F.col("user_shift"),
        "from_items": beta * (1 - collaborative.alpha) * F.col("item_shift"),
    }
    contributions = {
        name: round_half_even(col, SIMILARITY_DECIMALS)
        for name, col in cf_contributions.items()
    }
    for block in explained.schema["blocks"].dataType.names:
        contributions[f"from_{block}"] = (1 - beta) * F.col("blocks")[block]
    unclipped = blend(beta, "cf_score", "content_score")
    return explained.select(
        *pairs.columns,
        clip_rating(unclipped).alias("score"),
        (unclipped - sum(contributions.values())).alias("baseline"),
        *(col.alias(name) for name, col in contributions.items()),
        "because_id",
    )


def write_explanations(
    cf_folder: str,
    content_folder: str,
    pairs: DataFrame,
    path: str,
    beta: float = DEFAULT_BETA,
) -> DataFrame:
    """Run `explain` with the saved models, write to a new Parquet folder and return its rows."""
    spark = pairs.sparkSession
    recommender = Recommender.load(spark, cf_folder, content_folder)
    with scratch_scope(spark):
        explain(recommender, pairs, beta).write.parquet(path)
    return spark.read.parquet(path)
