"""User and item biases, fitted jointly so that users who rate highly don't inflate item biases."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from ratecraft.operators.cleaning import RATING_KEY
from ratecraft.operators.joins import HotKeyProvider, make_hot_key_provider, lookup_join
from ratecraft.operators.profiling import mean_rating
from ratecraft.runtime import materialize

MAX_ITERATIONS = 500


class Biases(NamedTuple):
    """The global mean rating, plus `n_ratings` and the bias (`offset`) for each user and item."""

    mean: float | None
    users: DataFrame
    items: DataFrame


def fit_biases(
    ratings: DataFrame, damping: float = 10.0, tolerance: float = 1e-9
) -> Biases:
    """Fit biases minimising `sum((rating - mean - user_bias - item_bias)^2) + damping * sum(bias^2)`."""
    mean = mean_rating(ratings)
    centered = ratings.select(*RATING_KEY, (col("rating") - lit(mean)).alias("value"))
    hot_keys = make_hot_key_provider(ratings)
    item_biases = _solve_item_biases(centered, damping, tolerance, hot_keys)
    with_item_biases = lookup_join(
        centered, item_biases.select("item_id", "offset"), "item_id", hot_keys=hot_keys
    )
    residuals = with_item_biases.selectExpr("user_id", "value - offset AS value")
    return Biases(mean, _solve_user_biases(residuals, damping), item_biases)


def _solve_user_biases(values: DataFrame, damping: float) -> DataFrame:
    """Compute each user's bias as the damped mean of `value`."""
    return values.groupBy("user_id").agg(
        count("*").alias("n_ratings"),
        (F.sum("value") / (count("*") + damping)).alias("offset"),
    )


def _compute_item_residuals(
    values: DataFrame, damping: float, hot_keys: HotKeyProvider
) -> DataFrame:
    """Subtract the fitted user biases from `value` and sum the residuals per item as `rest`."""
    user_biases = _solve_user_biases(values, damping).select("user_id", "offset")
    return (
        lookup_join(values, user_biases, "user_id", hot_keys=hot_keys)
        .groupBy("item_id")
        .agg(count("*").alias("n_ratings"), expr("sum(value - offset) AS rest"))
    )


def _solve_item_biases(
    centered: DataFrame, damping: float, tolerance: float, hot_keys: HotKeyProvider
) -> DataFrame:
    """Solve the linear system for item biases that remains after eliminating user biases.

    Preconditioned conjugate gradient needs far fewer passes than alternating least squares.
    This variant (Chronopoulos and Gear, 1989) takes one pass and one reduction per iteration. The
    per-item state holds the `residual`, the search `direction`, and the product of the system
    matrix and that direction (`response`).
    """
    item_residuals = _compute_item_residuals(centered, damping, hot_keys)
    state = materialize(item_residuals.withColumnRenamed("rest", "residual"))
    state = state.withColumns(
        dict.fromkeys(["offset", "direction", "response"], lit(0.0))
    )
    precond_residual = col("residual") / (col("n_ratings") + damping)
    matvec = col("rest") + damping * precond_residual
    prev_norm_sq, prev_alpha = float("inf"), 1.0

    for _ in range(MAX_ITERATIONS):
        item_values = state.select("item_id", precond_residual.alias("value"))
        values_per_rating = lookup_join(
            centered.select(*RATING_KEY), item_values, "item_id", hot_keys=hot_keys
        )
        item_residuals = _compute_item_residuals(values_per_rating, damping, hot_keys)
        state = materialize(
            state.join(item_residuals.select("item_id", "rest"), "item_id")
        )
        norm_sq, curvature, max_residual = state.agg(
            F.sum(precond_residual * col("residual")),
            F.sum(precond_residual * matvec),
            F.max(F.abs(precond_residual)),
        ).first()
        if norm_sq:
            beta = norm_sq / prev_norm_sq
            alpha = norm_sq / (curvature - beta * norm_sq / prev_alpha)
            prev_norm_sq, prev_alpha = norm_sq, alpha
            state = (
                state.withColumn(
                    "direction", precond_residual + beta * col("direction")
                )
                .withColumn("response", matvec + beta * col("response"))
                .withColumn("offset", col("offset") + alpha * col("direction"))
                .withColumn("residual", col("residual") - alpha * col("response"))
                .drop("rest")
            )
        if not norm_sq or max_residual < tolerance:
            return state.select("item_id", "n_ratings", "offset")
    raise ArithmeticError(f"The offsets didn't settle within {MAX_ITERATIONS} steps.")
