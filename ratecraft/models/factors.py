"""Matrix factorisation with user and item biases: a baseline that scales linearly with ratings."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from ratecraft.functions.scores import clip_rating
from ratecraft.operators.cleaning import project_ratings
from ratecraft.operators.joins import lookup_join_all
from ratecraft.operators.offsets import fit_biases
from ratecraft.operators.ordering import number_rows
from ratecraft.operators.vectors import ITEM, SIDES, USER
from ratecraft.runtime import run_concurrently, materialize, estimate_task_count
from ratecraft.sources.store import Store

MODEL_KIND = "factor model"
RATINGS_PER_BLOCK = 5_000_000
MAX_IDS = 2**31
# One in this many training ratings is held out to estimate the shrinkage coefficient.
CHECKPOINT_INTERVAL = 10


@dataclass(frozen=True)
class FactorModel:
    """Scores a pair as `mean + user bias + item bias + trust * dot(user factors, item factors)`.

    Attributes:
        sides: For "user" and "item", each trained id with its bias (`offset`) and `factors`.
        trust: Shrinkage coefficient from 0 to 1. Low when the factors overfit, limiting their effect.
    """

    mean_rating: float | None
    sides: Mapping[str, DataFrame]
    trust: float

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        rank: int = 8,
        penalty: float = 0.15,
        damping: float = 4.0,
        iterations: int = 8,
        seed: int = 42,
        tolerance: float = 1e-3,
    ) -> "FactorModel":
        """Fit the biases to `tolerance`, then factorise the residuals by alternating least squares.

        A separate fit with a holdout set estimates the shrinkage. The final factors use all ratings.
        """
        spark = ratings.sparkSession
        ratings = project_ratings(ratings)
        mean, *biases = fit_biases(ratings, damping, tolerance)
        index_tasks = (partial(_with_dense_id, *pair) for pair in zip(biases, SIDES))
        indexed = dict(zip(SIDES, run_concurrently(spark, *index_tasks)))
        residual = col("rating") - lit(mean) - col("user.offset") - col("item.offset")
        residuals = materialize(
            _with_user_item_structs(ratings, indexed).select(
                *(col(f"{side}.id").alias(side) for side in SIDES),
                residual.alias("rating"),
            )
        )

        is_holdout = pmod(xxhash64(*SIDES), CHECKPOINT_INTERVAL) == 0
        n_ratings, n_holdout = residuals.agg(count("*"), count_if(is_holdout)).first()
        if n_holdout == n_ratings:
            null_factors = lit(None).cast("array<float>")
            return cls(
                mean,
                {s: indexed[s].withColumn("factors", null_factors) for s in SIDES},
                0.0,
            )

        def fit_als(df: DataFrame) -> ALSModel:
            als = ALS(rank=rank, regParam=penalty, maxIter=iterations, seed=seed)
            als.setNumBlocks(estimate_task_count(spark, n_ratings, RATINGS_PER_BLOCK))
            return als.setCheckpointInterval(5).setColdStartStrategy("drop").fit(df)

        als_model, shrinkage = run_concurrently(
            spark,
            lambda: fit_als(residuals),
            lambda: _fit_shrinkage(
                fit_als(residuals.filter(~is_holdout)), residuals.filter(is_holdout)
            ),
        )
        factors = {USER: als_model.userFactors, ITEM: als_model.itemFactors}
        sides = {
            s: indexed[s].join(factors[s].toDF("id", "factors"), "id", "left")
            for s in SIDES
        }
        return cls(mean, sides, shrinkage)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "FactorModel":
        store = Store.holding(spark, folder, MODEL_KIND)
        sides = {side: store.read(f"{side}s") for side in SIDES}
        return cls(store.facts["mean_rating"], sides, store.facts["trust"])

    def save(self, folder: str) -> None:
        tables = {f"{side}s": table for side, table in self.sides.items()}
        metadata = {
            "kind": MODEL_KIND,
            "mean_rating": self.mean_rating,
            "trust": self.trust,
        }
        Store(self.sides[USER].sparkSession, folder).commit(tables, facts=metadata)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add the clipped `score`. Unseen items are flagged as `cold` and get the mean rating."""
        products = "zip_with(user.factors, item.factors, (a, b) -> a * b)"
        dot_product = expr(
            f"zeroifnull(aggregate({products}, 0D, (total, p) -> total + p))"
        )
        offset = (
            col("item.offset") + zeroifnull("user.offset") + self.trust * dot_product
        )
        return _with_user_item_structs(pairs, self.sides).select(
            *pairs.columns,
            isnull(ITEM).alias("cold"),
            clip_rating(lit(self.mean_rating) + zeroifnull(offset)).alias("score"),
        )


def _with_dense_id(offsets: DataFrame, side: str) -> DataFrame:
    """Add the dense `id` that ALS needs."""
    indexed, n_ids = number_rows(
        offsets.select(f"{side}_id", "offset"), [f"{side}_id"], "id"
    )
    if n_ids > MAX_IDS:
        raise ValueError(f"Spark's ALS takes at most {MAX_IDS} {side}s, not {n_ids}.")
    return indexed


def _with_user_item_structs(
    pairs: DataFrame, sides: Mapping[str, DataFrame]
) -> DataFrame:
    """Add the `user` and `item` structs, which are null for ids not seen in training."""
    tables = (
        (sides[s].select(f"{s}_id", struct("*").alias(s)), f"{s}_id") for s in SIDES
    )
    return lookup_join_all(pairs, tables, "left")


def _fit_shrinkage(als_model: ALSModel, holdout: DataFrame) -> float:
    """Return the least-squares scale factor for the holdout predictions, clipped to [0, 1]."""
    slope = "try_divide(sum(rating * prediction), sum(prediction * prediction))"
    return min(
        max(als_model.transform(holdout).selectExpr(slope).first()[0] or 0.0, 0.0), 1.0
    )
