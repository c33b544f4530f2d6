"""Exact nearest neighbour search in pools that are too large for brute-force comparison.

A pool contains all raters of a popular item, including those with negative similarity. There are
two kinds of candidate for a query entity. Members that share a non-hub group with it are found by
the regular join. For the rest, similarity comes from the hubs alone; the best of them rank first
when the pool is sorted by a hub's weight, so only a prefix of each posting list is scanned.

The last entries of the prefixes give an upper bound on the similarity of all unseen members. A
query is resolved once its k-th neighbour beats that bound; the others are retried at a greater
depth. This is the threshold algorithm of Fagin, Lotem and Naor (2001), batched over all entities.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    posexplode_outer,
    signum,
    when,
)

from ratecraft.functions.crowd_search import LEVEL_DECIMALS
from ratecraft.functions.scores import round_half_even
from ratecraft.operators.joins import lookup_join
from ratecraft.operators.ordering import top_k
from ratecraft.operators.partners import QUERY_KEY, best_partners
from ratecraft.operators.similarity import RatingVectors, round_cosine
from ratecraft.operators.tiles import TileSize
from ratecraft.runtime import materialize, materialize_all, get_column_type

POSTING_LIST_KEY = ["pool", "hub", "direction"]
INITIAL_DEPTH_PER_NEIGHBOR = 4
DEPTH_GROWTH_FACTOR = 8


def search_pools(
    vectors: RatingVectors,
    queries: DataFrame,
    members: DataFrame,
    k: int,
    tile_size: TileSize,
) -> DataFrame:
    """Find the `k` pool members most similar to each query's entity.

    `queries` and `members` hold distinct (`entity`, `pool`) pairs with the entity's `hub_weights`.
    Adds `rank`, `neighbor` and `similarity` to the queries.
    """

    def get_sparse_cells(entities: DataFrame) -> DataFrame:
        return lookup_join(vectors.sparse_cells, entities.select(*QUERY_KEY), "entity")

    def find_top_neighbors(
        query_cells: DataFrame, candidate_cells: DataFrame
    ) -> DataFrame:
        return best_partners(
            vectors,
            query_cells,
            candidate_cells,
            k,
            positive_others=False,
            size=tile_size,
        )

    member_cells = get_sparse_cells(members)
    posting_lists = _build_posting_lists(members)
    id_type = get_column_type(vectors.cells, "other")
    depth = INITIAL_DEPTH_PER_NEIGHBOR * k
    resolved_dfs = []
    while True:
        prefixes = materialize(
            top_k(posting_lists, POSTING_LIST_KEY, [desc("level"), "entity"], depth)
        )
        neighbors, bounds = materialize_all(
            find_top_neighbors(
                get_sparse_cells(queries).unionByName(
                    _lists_to_cell_groups(_build_probes(queries), depth, id_type)
                ),
                member_cells.unionByName(
                    _lists_to_cell_groups(prefixes, depth, id_type)
                ),
            ),
            _compute_unseen_bounds(queries, posting_lists, prefixes, depth),
        )
        unresolved = _find_unresolved_queries(bounds, neighbors, k)
        if unresolved.isEmpty():
            return reduce(DataFrame.unionByName, resolved_dfs, neighbors)
        queries = materialize(queries.join(unresolved, QUERY_KEY, "left_semi"))
        resolved_dfs.append(neighbors.join(queries, QUERY_KEY, "left_anti"))
        depth *= DEPTH_GROWTH_FACTOR


def _explode_hub_weights(entities: DataFrame) -> DataFrame:
    """Explode to one row per `hub` and `hub_weight`, or a zero-weight placeholder if none exist."""
    exploded = posexplode_outer("hub_weights").alias("hub", "hub_weight")
    return entities.select("*", exploded).fillna(0, ["hub", "hub_weight"])


def _build_posting_lists(members: DataFrame) -> DataFrame:
    """Build three posting lists per hub, with `level` as each member's sort key.

    The lists rank members by descending weight, ascending weight and ascending id.
    """
    return (
        _explode_hub_weights(members)
        .withColumn("direction", explode(lit([-1, 0, 1])))
        .withColumn(
            "level",
            round_half_even(col("direction") * col("hub_weight"), LEVEL_DECIMALS),
        )
    )


def _build_probes(queries: DataFrame) -> DataFrame:
    """Select the posting list to scan per query and hub, using the sign of the query's weight."""
    return _explode_hub_weights(queries).withColumn(
        "direction", signum("hub_weight").cast("int")
    )


def _lists_to_cell_groups(list_rows: DataFrame, depth: int, id_type: str) -> DataFrame:
    """Convert each posting list to a group of zero-weight cells, so queries join to its prefix.

    Zero weights don't affect similarity, so a synthetic group id can safely collide with a real id.
    """
    return list_rows.selectExpr(
        *QUERY_KEY,
        "hub_weights",
        f"CAST(-3 * hub - direction - 2 AS {id_type}) AS other",
        "0D AS weight",
        f"{depth}L AS group_size",
    )


def _compute_unseen_bounds(
    queries: DataFrame, posting_lists: DataFrame, prefixes: DataFrame, depth: int
) -> DataFrame:
    """Compute similarity upper bounds for unseen members. Queries on fully scanned pools get no row.

    An unseen member either ties with the last entry of every prefix, giving it similarity `level`
    and an id above `last_id`, or has a lower level in some list and a similarity of at most `below`.
    """
    cutoffs = prefixes.filter(col("rank") == depth).selectExpr(
        *POSTING_LIST_KEY, "level AS end_level", "entity AS end_id"
    )
    gap = when(col("level") < col("end_level"), col("end_level") - col("level"))
    min_gaps = (
        lookup_join(posting_lists, cutoffs, POSTING_LIST_KEY)
        .groupBy(*POSTING_LIST_KEY, "end_level", "end_id")
        .agg(F.min(gap).alias("step"))
    )
    abs_weight = F.abs("hub_weight")
    upper_bound = F.sum(abs_weight * (col("end_level") + 10.0**-LEVEL_DECIMALS))
    return (
        lookup_join(_build_probes(queries), min_gaps, POSTING_LIST_KEY)
        .groupBy(*QUERY_KEY)
        .agg(
            round_cosine(upper_bound).alias("level"),
            F.max("end_id").alias("last_id"),
            round_cosine(upper_bound - F.min(abs_weight * col("step"))).alias("below"),
        )
    )


def _find_unresolved_queries(
    bounds: DataFrame, neighbors: DataFrame, k: int
) -> DataFrame:
    """Return the queries for which an unseen member could still outrank the k-th neighbour."""
    is_resolved = expr(
        "similarity > level OR "
        "(similarity = level AND neighbor <= last_id AND (below IS NULL OR similarity > below))"
    )
    joined = bounds.join(neighbors.filter(col("rank") == k), QUERY_KEY, "left")
    return joined.filter(~coalesce(is_resolved, lit(False))).select(*QUERY_KEY)
