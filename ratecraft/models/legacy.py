"""Reproduce the scores of a legacy system with known defects.

Do not serve these scores. They help teams migrating from such a system trace why its metrics
and predictions differ from the corrected ones.

`user_number` and `item_number` hold an id's index in the model's id maps or, without maps, the
id itself.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, when

from ratecraft.functions.scores import NEUTRAL_RATING, blend, clip_rating
from ratecraft.models.collaborative import CollaborativeModel
from ratecraft.models.recommender import DEFAULT_BETA, Recommender
from ratecraft.operators.ids import decode_ids, encode_ids
from ratecraft.operators.joins import lookup_join
from ratecraft.operators.vectors import ITEM, SIDES, USER
from ratecraft.runtime import run_concurrently

INDEX_COLUMNS = ["user_number", "item_number"]


@dataclass(frozen=True)
class Defects:
    """Flags selecting which legacy defects to reproduce.

    Attributes:
        transposed: For user index `u` and item index `i`, the item-based score is computed for user
            index `i` and item index `u`.
        feature_mean: Users without a content model get the mean of the feature matrix as a score.
        cold_zero: Ids not seen in training have mean 0. If either side looks up an index above its
            largest trained index, the whole neighbourhood score is neutral.
    """

    transposed: bool = False
    feature_mean: bool = False
    cold_zero: bool = False


def with_legacy_scores(
    cf_folder: str, content_folder: str, pairs: DataFrame, **variants: Defects
) -> DataFrame:
    """Add one hybrid score column per variant, using the saved models with that variant's defects.

    If no variants are given, add a single `score` column with no defects.
    """
    variants = variants or {"score": Defects()}
    recommender = Recommender.load(pairs.sparkSession, cf_folder, content_folder)
    cf_model = recommender.collaborative
    content_model = recommender.content
    scored, feature_mean = run_concurrently(
        pairs.sparkSession,
        lambda: content_model.predict(_with_variant_scores(cf_model, pairs, variants)),
        lambda: content_model.with_feature_mean_fallback().fallback,
    )

    def score_variant(name: str, defects: Defects) -> Column:
        cf_score = blend(cf_model.alpha, f"{name}.user_score", f"{name}.item_score")
        use_feature_mean = (col("source") == "mean") & lit(defects.feature_mean)
        content_score = when(use_feature_mean, feature_mean).otherwise(
            col("content_score")
        )
        hybrid = clip_rating(blend(DEFAULT_BETA, cf_score, content_score))
        return (
            when(col("source") == "none", NEUTRAL_RATING).otherwise(hybrid).alias(name)
        )

    return scored.select(
        *pairs.columns, *(score_variant(*variant) for variant in variants.items())
    )


def with_transposed_scores(model: CollaborativeModel, pairs: DataFrame) -> DataFrame:
    """Add `user_score` and `item_score` with the `transposed` and `cold_zero` defects enabled."""
    defects = Defects(transposed=True, cold_zero=True)
    return _with_variant_scores(model, pairs, {"sides": defects}).select(
        *pairs.columns, "sides.*"
    )


def _with_variant_scores(
    model: CollaborativeModel, pairs: DataFrame, variants: Mapping[str, Defects]
) -> DataFrame:
    """Add a struct of `user_score` and `item_score` per variant, computing each vote only once."""
    # Disable the fallback mean so that ids not seen in training keep a null score.
    raw_model = replace(model, mean_rating=None)
    transpose_flags = {defects.transposed for defects in variants.values()}

    def with_index(df: DataFrame, side: str) -> DataFrame:
        if side in model.id_maps:
            return encode_ids(
                df, **{f"{side}_number": (model.id_maps[side], f"{side}_id")}
            )
        return df.withColumn(f"{side}_number", col(f"{side}_id"))

    def with_id(df: DataFrame, side: str, index_column: str) -> DataFrame:
        if side in model.id_maps:
            return decode_ids(df, model.id_maps[side], f"{side}_id", index_column)
        return df.withColumn(f"{side}_id", col(index_column))

    def score_transposed_pairs() -> DataFrame:
        transposed = with_id(
            indexed_pairs.select(INDEX_COLUMNS).distinct(), USER, "item_number"
        )
        scored = raw_model.with_side_scores(
            with_id(transposed, ITEM, "user_number"), [ITEM]
        )
        return scored.select(*INDEX_COLUMNS, col("item_score").alias("mirrored_score"))

    def get_max_trained_index(side: str) -> int | None:
        return (
            with_index(model.entities[side], side)
            .agg(F.max(f"{side}_number"))
            .first()[0]
        )

    def score_sides(defects: Defects) -> Column:
        is_scorable = isnotnull("user_number") & isnotnull("item_number")
        if defects.cold_zero:
            lookup_idx = col("user_number" if defects.transposed else "item_number")
            is_scorable &= (col("user_number") <= max_user_idx) & (
                lookup_idx <= max_item_idx
            )
        columns = {
            USER: "user_score",
            ITEM: "mirrored_score" if defects.transposed else "item_score",
        }
        cold_start_mean = lit(0.0 if defects.cold_zero else model.mean_rating)
        scores = (
            when(is_scorable, coalesce(column, cold_start_mean)).otherwise(
                NEUTRAL_RATING
            )
            for column in columns.values()
        )
        return struct(
            *(score.alias(f"{side}_score") for side, score in zip(columns, scores))
        )

    indexed_pairs = with_index(with_index(pairs, USER), ITEM)
    scored, transposed, max_user_idx, max_item_idx = run_concurrently(
        pairs.sparkSession,
        lambda: raw_model.with_side_scores(
            indexed_pairs, SIDES if False in transpose_flags else [USER]
        ),
        lambda: score_transposed_pairs() if True in transpose_flags else None,
        lambda: get_max_trained_index(USER),
        lambda: get_max_trained_index(ITEM),
    )
    if transposed is not None:
        scored = lookup_join(scored, transposed, INDEX_COLUMNS, "left")
    return scored.select(
        *pairs.columns, *(score_sides(d).alias(name) for name, d in variants.items())
    )
