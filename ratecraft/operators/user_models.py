"""One regularised linear model per user, fitted on the features of the items they rated."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, lit

from ratecraft.functions import user_fits
from ratecraft.functions.regression import Penalty
from ratecraft.operators.joins import lookup_join
from ratecraft.operators.score_moments import compute_feature_moments, with_score_stddev
from ratecraft.operators.tiles import TILE_KEY, Tiling, hash_to_block
from ratecraft.runtime import (
    run_concurrently,
    materialize,
    get_schema_ddl,
    estimate_task_count,
)

# Each item's features are shuffled once per task, so larger tasks mean less replication.
RATINGS_PER_TASK = 1_500_000


@dataclass(frozen=True)
class FitSettings:
    """Settings for fitting per-user models.

    Attributes:
        penalty: Elastic net regularisation strength, relative to half the mean squared error.
        l1_ratio: The fraction of that penalty applied to the L1 norm of the weights.
        ridge_penalty: Ridge fallback regularisation strength, relative to the summed squared error.
        flat_below: Fall back to ridge if the standard deviation of an elastic net's scores over
            the whole catalogue is below this, because near-constant scores cannot rank items.
        min_ratings: Users with fewer training ratings get no model.
        max_direct_ratings: Users with more ratings are fitted from moments aggregated in chunks.
    """

    penalty: float = 0.1
    l1_ratio: float = 0.5
    ridge_penalty: float = 0.01
    flat_below: float = 0.01
    min_ratings: int = 3
    max_direct_ratings: int = 4096

    def __post_init__(self):
        if not (self.penalty > 0 and 0 <= self.l1_ratio < 1 and self.ridge_penalty > 0):
            raise ValueError(
                "A unique fit needs positive penalties and an l1_ratio below 1."
            )

    @property
    def elastic_net(self) -> Penalty:
        return Penalty(
            self.penalty * self.l1_ratio, self.penalty * (1 - self.l1_ratio), True
        )

    @property
    def ridge(self) -> Penalty:
        return Penalty(0.0, self.ridge_penalty, False)


def find_eligible_users(
    train: DataFrame, min_ratings: int = FitSettings.min_ratings
) -> DataFrame:
    """Return the users with at least `min_ratings` training ratings, with the count as `n_train`."""
    counts = train.groupBy("user_id").agg(count("*").alias("n_train"))
    return counts.filter(col("n_train") >= min_ratings)


def solve_users(
    train: DataFrame,
    items: DataFrame,
    problems: Sequence[Penalty],
    settings: FitSettings,
) -> DataFrame:
    """Fit one model per eligible user and penalty; column `problem` indexes into `problems`."""
    users = find_eligible_users(train, settings.min_ratings)
    n_ratings, max_history_length = users.agg(
        F.sum("n_train"), F.max("n_train")
    ).first()
    ratings = lookup_join(
        train.select("user_id", "item_id", "rating"), users, "user_id"
    )
    item_features = items.select("item_id", "features")

    limit = settings.max_direct_ratings
    n_tasks = estimate_task_count(train.sparkSession, n_ratings or 0, RATINGS_PER_TASK)
    short_histories = ratings.filter(col("n_train") <= limit).drop("n_train")
    solutions = _solve_directly(short_histories, item_features, problems, n_tasks)
    if (max_history_length or 0) <= limit:
        return solutions
    long_histories = lookup_join(
        ratings.filter(col("n_train") > limit), item_features, "item_id"
    )
    return solutions.unionByName(_solve_from_moments(long_histories, problems, limit))


def fit_users(
    train: DataFrame,
    items: DataFrame,
    settings: FitSettings,
    penalties: Sequence[float] = (),
) -> DataFrame:
    """Fit an elastic net per eligible user, falling back to ridge if its scores are near-constant.

    Returns `user_id`, `penalty`, `n_train`, `kind`, `intercept` and sparse `weights`, once for
    each of `penalties`, which default to the one in `settings`. Ridge models are much denser, with
    a weight for every feature in a user's history, so they are fitted only where needed.
    """
    penalties = [float(penalty) for penalty in penalties or [settings.penalty]]
    elastic_net_penalties = [
        replace(settings, penalty=penalty).elastic_net for penalty in penalties
    ]
    solutions, moments = run_concurrently(
        train.sparkSession,
        lambda: materialize(solve_users(train, items, elastic_net_penalties, settings)),
        lambda: materialize(compute_feature_moments(items)),
    )
    solutions_with_stddev = materialize(
        with_score_stddev(solutions, moments, ["user_id", "problem"])
    )
    needs_fallback = col("spread") < settings.flat_below
    fallback_keys = solutions_with_stddev.filter(needs_fallback).select(
        "user_id", "problem"
    )
    fallback_train = materialize(
        lookup_join(
            train, fallback_keys.select("user_id").distinct(), "user_id", "left_semi"
        )
    )
    ridge_solutions = solve_users(
        fallback_train, items, [settings.ridge], settings
    ).drop("problem")

    def to_model_rows(df: DataFrame, kind: str) -> DataFrame:
        penalty = lit(penalties)[col("problem")].alias("penalty")
        kind_column = lit(kind).alias("kind")
        return df.select(
            "user_id", penalty, "n_train", kind_column, "intercept", "weights"
        )

    fallback_models = to_model_rows(
        ridge_solutions.join(fallback_keys, "user_id"), "ridge"
    )
    return to_model_rows(
        solutions_with_stddev.filter(~needs_fallback), "elastic_net"
    ).unionByName(fallback_models)


def _solve_directly(
    ratings: DataFrame,
    item_features: DataFrame,
    problems: Sequence[Penalty],
    n_tasks: int,
) -> DataFrame:
    """Fit many users per task, because passing a group to Python costs more than a single fit.

    Item features are much larger than ratings, so they are shuffled once per task, not per rating.
    """
    tiled_ratings = ratings.withColumns(
        {"cell": lit(0), "tile": hash_to_block("user_id", n_tasks)}
    )
    required_items = (
        tiled_ratings.select(*TILE_KEY, "item_id")
        .distinct()
        .repartition(n_tasks, "item_id")
    )
    tiling = Tiling(
        {
            "ratings": tiled_ratings,
            "items": required_items.join(item_features, "item_id"),
        },
        n_tasks,
    )
    solutions_schema = (
        f"{get_schema_ddl(ratings, 'user_id')}, {user_fits.SOLUTIONS_SCHEMA}"
    )
    return tiling.map(
        lambda tile: user_fits.fit_from_ratings(**tile, problems=problems),
        solutions_schema,
    )


def _solve_from_moments(
    ratings: DataFrame, problems: Sequence[Penalty], size: int
) -> DataFrame:
    """Fit from aggregated moments, whose size depends on the feature count, not history length."""
    user_ddl = get_schema_ddl(ratings, "user_id")
    moments_schema = f"{user_ddl}, {user_fits.MOMENTS_SCHEMA}"
    solutions_schema = f"{user_ddl}, {user_fits.SOLUTIONS_SCHEMA}"
    return (
        ratings.withColumn(
            "piece", hash_to_block("item_id", ceil(col("n_train") / size))
        )
        .groupBy("user_id", "piece")
        .applyInArrow(user_fits.moments_of, moments_schema)
        .groupBy("user_id", "row", "column")
        .agg(F.sum("total").alias("total"))
        .groupBy("user_id")
        .applyInArrow(
            lambda moments: user_fits.fit_from_moments(moments, problems),
            solutions_schema,
        )
    )
