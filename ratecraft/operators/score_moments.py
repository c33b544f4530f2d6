"""Mean and standard deviation of linear model scores over the whole catalogue.

Scores are linear in the features, so their moments can be derived from the feature moments without
scoring any user against the catalogue. Models have an `intercept` and sparse `weights`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr

from ratecraft.operators.features import explode_sparse_vector
from ratecraft.operators.joins import lookup_join
from ratecraft.runtime import estimate_task_count

MEAN_SCORE_EXPR = "intercept + zeroifnull(lift) AS mean_score"


def with_mean_score(
    models: DataFrame, items: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add each model's `mean_score` over `items`."""
    feature_means = (
        explode_sparse_vector(items, "features")
        .groupBy("feature_idx")
        .agg((F.sum("value") / items.count()).alias("mean"))
    )
    weights = explode_sparse_vector(
        models.select(*keys, "weights"), "weights", "weight"
    )
    weighted_sums = (
        lookup_join(weights, feature_means, "feature_idx")
        .groupBy(*keys)
        .agg(expr("sum(weight * mean) AS lift"))
    )
    return models.join(weighted_sums, list(keys), "left").selectExpr(
        *models.columns, MEAN_SCORE_EXPR
    )


def compute_feature_moments(items: DataFrame) -> DataFrame:
    """Compute `mean_product` over `items` for each co-occurring feature pair `first <= second`.

    On the diagonal (`first = second`), `mean` is the mean of that feature.
    """
    n_items = items.count()
    vectors = items.select("features").repartition(
        estimate_task_count(items.sparkSession)
    )
    return (
        _explode_outer_product(vectors, "features")
        .groupBy("first", "second")
        .agg(
            (F.sum(col("first_value") * col("second_value")) / n_items).alias(
                "mean_product"
            ),
            (F.sum("first_value") / n_items).alias("mean"),
        )
    )


def with_score_stddev(
    models: DataFrame, moments: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add `mean_score` and `spread`, the population standard deviation of each model's scores.

    `moments` is the output of `compute_feature_moments`.
    """
    second_moment_term = (
        "if(first = second, 1, 2) * first_value * second_value * mean_product"
    )
    weight_pairs = _explode_outer_product(models.select(*keys, "weights"), "weights")
    weighted_sums = (
        lookup_join(weight_pairs, moments, ["first", "second"])
        .groupBy(*keys)
        .agg(
            expr("sum(if(first = second, first_value * mean, 0)) AS lift"),
            expr(f"sum({second_moment_term}) AS mean_square"),
        )
    )
    stddev_expr = "sqrt(greatest(mean_square - lift * lift, 0D)) AS spread"
    return models.join(weighted_sums, list(keys), "left").selectExpr(
        *models.columns, MEAN_SCORE_EXPR, stddev_expr
    )


def _explode_outer_product(df: DataFrame, vector_col: str) -> DataFrame:
    """Explode the upper triangle of each short, sparse vector's outer product with itself."""
    return (
        df.select("*", explode(vector_col).alias("first", "first_value"))
        .select("*", explode(vector_col).alias("second", "second_value"))
        .filter("first <= second")
        .drop(vector_col)
    )
