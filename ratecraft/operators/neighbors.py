"""Nearest-neighbour search, either across all entities or among the raters of a target."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    expr,
    inline_outer,
    lit,
    zeroifnull,
)

from ratecraft.functions.voting import SIMILARITY_SCALE
from ratecraft.operators.hub_search import search_pools
from ratecraft.operators.joins import (
    join_groups,
    lookup_join,
    with_membership_flags,
    with_group_sizes,
)
from ratecraft.operators.ordering import top_k
from ratecraft.operators.prefix_search import search_by_prefixes
from ratecraft.operators.similarity import (
    RatingVectors,
    rename_as_neighbors,
    by_similarity,
    round_cosine,
    join_weight_products,
    compute_similarity_lists,
)
from ratecraft.operators.tiles import TileSize
from ratecraft.runtime import materialize

TARGET_KEY = ["entity", "other"]


def most_similar(
    vectors: RatingVectors, k: int, size: TileSize = TileSize()
) -> DataFrame:
    """Return each entity's top `k` other entities by positive `similarity`, as `neighbor` and `rank`.

    Prefix filtering skips most products in large groups, but shuffles a weight with every cell.
    Item vectors don't need those weights, so they use it only if large groups produce most products.
    """
    if vectors.supply is None or _is_dominated_by_large_groups(vectors, size):
        return search_by_prefixes(vectors, k, size).neighbors.drop("pool")
    entries = inline_outer(arrays_zip("neighbor", "units"))
    candidates = (
        compute_similarity_lists(vectors, size, k=k)
        .select("entity", entries)
        .filter("units > 0")
    )
    scored = candidates.withColumn("similarity", col("units") / SIMILARITY_SCALE)
    nearest = top_k(scored, ["entity"], by_similarity(), k)
    return nearest.select("entity", "rank", "neighbor", "similarity")


def find_nearest_voters(
    vectors: RatingVectors, targets: DataFrame, k: int, size: TileSize
) -> DataFrame:
    """Find the `k` voters of `other` most similar to `entity` for each distinct target pair.

    Similarity is signed, so voters with no overlap rank above those with negative similarity.
    An entity that is itself a voter is ranked like any other. Returns the target with `rank`,
    `neighbor`, `similarity` and the neighbour's `residual`. Unknown ids produce no rows.
    """
    hub_weights = vectors.entities.select("entity", "hub_weights")
    in_large_group = vectors.at_hub | (col("group_size") > size.candidates)
    large_groups = vectors.voters.filter(in_large_group).select("other").distinct()
    flagged = with_membership_flags(targets, crowded=(large_groups, "other"))
    targets = materialize(lookup_join(flagged, hub_weights, "entity"))
    large_group_targets, small_group_targets = (
        targets.filter(condition).drop("crowded")
        for condition in ("crowded", "NOT crowded")
    )
    if large_group_targets.isEmpty():
        return _find_nearest_brute_force(vectors, small_group_targets, k)
    nearest = _find_nearest_in_large_groups(vectors, large_group_targets, k, size)
    return (
        nearest
        if small_group_targets.isEmpty()
        else nearest.unionByName(
            _find_nearest_brute_force(vectors, small_group_targets, k)
        )
    )


def find_voter_candidates(vectors: RatingVectors, targets: DataFrame) -> DataFrame:
    """Return all voters of each target's `other`, with their `similarity` to the target's `entity`.

    `targets` must include the entity's `hub_weights`.
    """
    join_inputs = with_group_sizes(
        targets, rename_as_neighbors(vectors.voters), ["other"]
    )
    candidates = join_groups(
        *join_inputs, ["other"], ("entity", "neighbor"), vectors.tasks()
    ).select(
        *TARGET_KEY,
        "neighbor",
        "residual",
        vectors.hub_dot.alias("hub_dot"),
        *_canonical_pair_columns(),
    )
    joined = _join_dot_products(
        candidates, _compute_sparse_dot_products(vectors, targets), vectors.giants
    )
    similarity = round_cosine(coalesce("dot", lit(0.0)) + col("hub_dot"))
    return joined.select(
        *TARGET_KEY, "neighbor", similarity.alias("similarity"), "residual"
    )


def aggregate_votes(
    nearest: DataFrame, keys: Sequence[str], sides: Sequence[str], counts: Sequence[int]
) -> DataFrame:
    """Compute the similarity-weighted mean residual of the top neighbours per key and side.

    Each `{side}_shifts` array has one entry per neighbour count in `counts`. An entry is null if
    no neighbour has non-zero similarity.
    """

    def build_shift_sql(side: str, count: int) -> str:
        weight = f"if(side = '{side}' AND rank <= {count}, similarity, NULL)"
        return f"try_divide(sum({weight} * residual), sum(abs({weight})))"

    return nearest.groupBy(*keys).agg(
        *(
            array(*(expr(build_shift_sql(side, count)) for count in counts)).alias(
                f"{side}_shifts"
            )
            for side in sides
        )
    )


def _is_dominated_by_large_groups(vectors: RatingVectors, size: TileSize) -> bool:
    large_group_cells = vectors.cells.filter(
        vectors.at_hub | (col("group_size") > size.candidates)
    )
    (n_products,) = large_group_cells.agg(zeroifnull(F.sum("group_size"))).first()
    return 2 * n_products > vectors.n_products + vectors.n_hub_products


def _find_nearest_brute_force(
    vectors: RatingVectors, targets: DataFrame, k: int
) -> DataFrame:
    return top_k(
        find_voter_candidates(vectors, targets), TARGET_KEY, by_similarity(), k
    )


def _find_nearest_in_large_groups(
    vectors: RatingVectors, targets: DataFrame, k: int, size: TileSize
) -> DataFrame:
    """Find the nearest voters in large groups, pruning most candidates without scoring them."""
    target_groups = targets.select("other").distinct()
    voters = materialize(
        lookup_join(vectors.voters, target_groups, "other", "left_semi").drop(
            "group_size"
        )
    )
    queries, candidates = (
        df.withColumnRenamed("other", "pool") for df in (targets, voters)
    )
    nearest = search_pools(vectors, queries, candidates, k, size).withColumnRenamed(
        "pool", "other"
    )
    residuals = voters.selectExpr("entity AS neighbor", "other", "residual")
    return lookup_join(nearest, residuals, ["neighbor", "other"])


def _canonical_pair_columns() -> list[Column]:
    return [
        expr("least(entity, neighbor) AS low"),
        expr("greatest(entity, neighbor) AS high"),
    ]


def _compute_sparse_dot_products(
    vectors: RatingVectors, targets: DataFrame
) -> DataFrame:
    """Compute non-hub dot products once per overlapping pair that includes a target entity."""
    target_entities = targets.select("entity", lit(True).alias("is_wanted")).distinct()
    cells = lookup_join(
        vectors.sparse_cells.drop("hub_weights"), target_entities, "entity", "left"
    )
    return (
        join_weight_products(
            cells.filter("is_wanted").drop("is_wanted"), cells, vectors.tasks()
        )
        .filter("entity <= neighbor OR is_wanted IS NULL")
        .groupBy(*_canonical_pair_columns())
        .agg(F.sum("product").alias("dot"))
    )


def _join_dot_products(
    candidates: DataFrame, dot_products: DataFrame, giants: Sequence
) -> DataFrame:
    pair_keys = ["low", "high"]
    if not giants:
        return candidates.join(dot_products, pair_keys, "left")
    # Pairs of high-degree entities (`giants`) occur in a large share of targets and skew the join.
    # There are few such pairs, so broadcast their dot products to avoid shuffling their candidates.
    is_hot_pair = col("low").isin(list(giants)) & col("high").isin(list(giants))
    return (
        candidates.filter(~is_hot_pair)
        .join(dot_products, pair_keys, "left")
        .unionByName(
            candidates.filter(is_hot_pair).join(
                broadcast(dot_products.filter(is_hot_pair)), pair_keys, "left"
            )
        )
    )
