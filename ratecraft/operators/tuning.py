"""Tuning of blend weights and penalties. Each grid is evaluated in one pass over the scores."""

from collections.abc import Sequence
from itertools import chain, combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    inline,
    isnull,
    lit,
    struct,
)

from ratecraft.functions.scores import blend, clip_rating, rmse

DEFAULT_WEIGHT_GRID = tuple(step / 10 for step in range(11))


def sweep_weight(
    scored: DataFrame,
    first_score: str,
    second_score: str,
    weight_column: str,
    grid: Sequence[float] = DEFAULT_WEIGHT_GRID,
) -> DataFrame:
    """Evaluate the clipped blend of two scores for each weight of `first_score` in `grid`.

    Returns `weight_column`, `rmse`, `n_test` and `is_best`, with one row per weight even if there
    are no test ratings.
    """
    weights = explode(lit([float(weight) for weight in grid])).alias(weight_column)
    trials = scored.select("rating", first_score, second_score, weights)
    placeholders = scored.sparkSession.range(1).select(weights)
    errors = (
        trials.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(weight_column)
        .agg(
            rmse(
                clip_rating(blend(col(weight_column), first_score, second_score))
            ).alias("rmse"),
            count("rating").alias("n_test"),
        )
    )
    return mark_best(errors, "rmse", weight_column)


def mark_best(trials: DataFrame, error_column: str, param_column: str) -> DataFrame:
    """Flag the grid point with the lowest error as `is_best`; ties go to the lowest parameter."""
    best_param = F.min(struct(isnull(error_column), error_column, param_column))[
        param_column
    ]
    aggregated = trials.agg(
        collect_list(struct(*trials.columns)).alias("rows"), best_param.alias("best")
    )
    exploded = aggregated.select("best", inline("rows"))
    return exploded.select(
        *trials.columns, (col(param_column) == col("best")).alias("is_best")
    )


def fit_convex_weights(
    scored: DataFrame, score_columns: Sequence[str]
) -> tuple[list, int, float | None]:
    """Fit non-negative weights that sum to 1 and minimize the RMSE of the blended scores.

    The blend's error is the weighted sum of the individual errors, so the RMSE depends only on
    their mean pairwise products (the Gram matrix). Returns the weights, the row count and the
    RMSE. For empty input, each weight and the RMSE are None.
    """

    def compute_error(score_column: str) -> Column:
        return col(score_column) - col("rating")

    mean_products = (
        avg(compute_error(a) * compute_error(b))
        for a in score_columns
        for b in score_columns
    )
    n_rows, *gram = scored.agg(count("*"), *mean_products).first()
    if None in gram:
        return [None] * len(score_columns), n_rows, None
    gram = np.reshape(gram, (len(score_columns), -1))
    indices = range(len(score_columns))
    supports = chain.from_iterable(combinations(indices, size + 1) for size in indices)
    weights = min(
        (_solve_weights_on_support(list(support), gram) for support in supports),
        key=lambda weights: weights @ gram @ weights,
    )
    return weights.tolist(), n_rows, float(np.sqrt(max(weights @ gram @ weights, 0)))


def _solve_weights_on_support(support: list[int], gram: np.ndarray) -> np.ndarray:
    """Solve for the optimal weights on `support`, then clip negatives to zero and normalize."""
    submatrix = gram[np.ix_(support, support)] + 1e-12 * np.eye(len(support))
    weights = np.zeros(len(gram))
    weights[support] = np.maximum(np.linalg.solve(submatrix, np.ones(len(support))), 0)
    return weights / weights.sum()
