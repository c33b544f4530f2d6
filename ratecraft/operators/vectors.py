"""Ratings as mean-centred vectors of unit length, one per user and one per item."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    desc,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from ratecraft.operators.joins import lookup_join_all
from ratecraft.runtime import run_concurrently

USER, ITEM = SIDES = ("user", "item")
OPPOSITE_SIDE = {USER: ITEM, ITEM: USER}

WEIGHT_COLUMNS = [f"{side}_{name}" for side in SIDES for name in ("residual", "weight")]

MAX_HUBS = 8
MIN_HUB_SIZE = 2000
# Minimum fraction of all pairwise products that justifies storing a hub's weight in every row.
MIN_HUB_SHARE = 0.01


@dataclass(frozen=True)
class SideStats:
    """Skew statistics for the ids of one side. They affect query plans, never results.

    Attributes:
        hubs: The hot keys, i.e. the few ids with the most ratings.
        n_products: The sum of squared rating counts over all other ids.
        n_hub_products: The same sum over the hubs.
    """

    hubs: list
    n_products: float
    n_hub_products: float


def rating_moments() -> list[Column]:
    """Return aggregates for `n_ratings`, `mean_rating` and `norm`, the L2 norm of the residuals.

    `norm` is null when all ratings are equal, regardless of floating-point error in the variance.
    """
    norm = sqrt(var_pop("rating") * F.count("rating"))
    return [
        F.count("rating").alias("n_ratings"),
        avg("rating").alias("mean_rating"),
        when(F.min("rating") < F.max("rating"), norm).alias("norm"),
    ]


def side_shape(
    moments: DataFrame, side: str, min_hub_size: int = MIN_HUB_SIZE
) -> SideStats:
    """Compute a side's skew statistics from the `rating_moments` of its ids."""
    rating_counts = moments.select(f"{side}_id", "n_ratings")
    hub_candidates = rating_counts.filter(col("n_ratings") >= min_hub_size)
    top_counts, (n_products,) = run_concurrently(
        moments.sparkSession,
        hub_candidates.orderBy(desc("n_ratings"), f"{side}_id").limit(MAX_HUBS).collect,
        rating_counts.agg(zeroifnull(F.sum(F.pow("n_ratings", 2)))).first,
    )
    hubs = {
        hub: count**2
        for hub, count in top_counts
        if count**2 >= MIN_HUB_SHARE * n_products
    }
    return SideStats(list(hubs), n_products - sum(hubs.values()), sum(hubs.values()))


def with_hub_weights(
    moments: DataFrame, ratings: DataFrame, side: str, hubs: Sequence
) -> DataFrame:
    """Add `hub_weights`: each id's weights for the opposite side's hubs, in the order of `hubs`."""
    if not hubs:
        return moments.withColumn("hub_weights", array().cast("array<double>"))
    opposite_id = col(f"{OPPOSITE_SIDE[side]}_id")
    rating_array = array(
        *(F.max(when(opposite_id == hub, col("rating"))) for hub in hubs)
    )
    hub_ratings = (
        ratings.filter(opposite_id.isin(*hubs))
        .groupBy(f"{side}_id")
        .agg(rating_array.alias("of_hubs"))
    )
    residuals = (col("of_hubs")[i] - col("mean_rating") for i in range(len(hubs)))
    weights = array(*(_unit_weight(residual, col("norm")) for residual in residuals))
    joined = moments.join(hub_ratings, f"{side}_id", "left")
    return joined.select(*moments.columns, weights.alias("hub_weights"))


def build_rating_cells(
    ratings: DataFrame, moments_by_side: Mapping[str, DataFrame]
) -> DataFrame:
    """Join each rating, a cell of the rating matrix, with its user and item vector statistics.

    For each side, adds the vector's `center`, `norm` (0 if null), rating `count` and
    `hub_weights`.
    """

    def get_side_columns(side: str) -> list[Column]:
        stats = col(side)
        return [
            stats["mean_rating"].alias(f"{side}_center"),
            zeroifnull(stats["norm"]).alias(f"{side}_norm"),
            stats["n_ratings"].alias(f"{side}_count"),
            stats["hub_weights"].alias(f"{side}_hub_weights"),
        ]

    lookups = [
        (moments_by_side[s].select(f"{s}_id", struct("*").alias(s)), f"{s}_id")
        for s in SIDES
    ]
    return lookup_join_all(ratings, lookups).select(
        *ratings.columns, *get_side_columns(USER), *get_side_columns(ITEM)
    )


def with_weights(cells: DataFrame) -> DataFrame:
    """Add `WEIGHT_COLUMNS`: the mean-centred `residual` and normalized `weight` for each side."""
    new_columns = {}
    for side in SIDES:
        new_columns[f"{side}_residual"] = residual = col("rating") - col(
            f"{side}_center"
        )
        new_columns[f"{side}_weight"] = _unit_weight(residual, col(f"{side}_norm"))
    return cells.withColumns(new_columns)


def _unit_weight(residual: Column, norm: Column) -> Column:
    return coalesce(try_divide(residual, norm), lit(0.0))
