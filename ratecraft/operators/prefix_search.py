"""Top-k similarity search within a pool that scales to any number of large groups.

Each vector is ordered by ascending group size. Its *prefix* covers the small groups, where all
pairs are compared; its *tail* covers the large (`crowded`) groups. Two vectors with no prefix
overlap can gain similarity only from the first large group in which their signs agree. By
Cauchy-Schwarz, that similarity is at most the product of their suffix norms (`reach`) at that
group. This is the L2-norm prefix filter of Anastasiu and Karypis, "L2Knng", 2015.

Each large group is therefore split into two posting lists, one per sign, sorted by suffix norm.
Only the head of each list is scanned, and its last entry gives an upper bound for the rest. A
query scans deeper only while an unread entry could displace its k-th neighbour.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    lit,
    max_by,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from ratecraft.functions.scores import round_half_even
from ratecraft.operators.joins import HotKeyProvider, make_hot_key_provider, lookup_join
from ratecraft.operators.ordering import top_k
from ratecraft.operators.partners import QUERY_KEY, Tails, best_partners
from ratecraft.operators.similarity import RatingVectors, by_similarity, round_cosine
from ratecraft.operators.tiles import TileSize
from ratecraft.runtime import (
    run_concurrently,
    materialize,
    materialize_all,
    get_column_type,
)

log = logging.getLogger(__name__)

POSTING_LIST_KEY = ["pool", "other", "is_positive"]
INITIAL_DEPTH_PER_NEIGHBOR = 4
DEPTH_GROWTH_FACTOR = 4
# Suffix norms are rounded before sorting so that floating-point noise does not break ties.
LEVEL_DECIMALS = 13


@dataclass(frozen=True)
class Found:
    """Search result: each query's ranked `neighbors` and the number of postings `read`."""

    neighbors: DataFrame
    read: int


def search_by_prefixes(
    vectors: RatingVectors,
    k: int,
    size: TileSize = TileSize(),
    asks: DataFrame | None = None,
    candidates: DataFrame | None = None,
    early_stop_condition: Column | None = None,
) -> Found:
    """Find the `k` candidates in each query's pool with the highest positive `similarity`.

    A group counts as large if it is a hub or exceeds the number of candidates per tile.

    Args:
        asks: Queries as distinct (`entity`, `pool`) pairs. Defaults to all entities, in pool 0.
        candidates: Eligible neighbours, in the same format. Defaults to all entities except the
            query entity itself.
        early_stop_condition: Predicate that lets a query stop with approximate results. It may
            reference the query's columns, the `similarities` found so far, and the upper `bound`
            for a posting list's unread entries.
    """
    is_crowded = vectors.at_hub | (col("group_size") > size.candidates)
    cells = vectors.cells.filter("weight != 0")
    prefixes = cells.filter(~is_crowded)
    crowded = materialize(_with_reach(cells.filter(is_crowded)))
    # Exclude hubs from the tails because every cell already includes its hub weights.
    tails = Tails.of(crowded.filter(~vectors.at_hub))

    def with_pool(df: DataFrame, entity_pools: DataFrame | None) -> DataFrame:
        if entity_pools is None:
            return df.withColumn("pool", lit(0).cast("bigint"))
        return lookup_join(df, entity_pools, "entity")

    def find_neighbors(asks: DataFrame | None, *lists: DataFrame) -> DataFrame:
        sides = [
            with_pool(prefixes, pools)[[*cells.columns, "pool"]]
            for pools in (asks, candidates)
        ]
        if lists:
            sides = [
                side.unionByName(list_cells) for side, list_cells in zip(sides, lists)
            ]
        neighbors = best_partners(vectors, *sides, k, candidates is None, size, tails)
        return neighbors.filter("similarity > 0")

    if crowded.isEmpty():
        return Found(find_neighbors(asks), 0)

    probes, lists = with_pool(crowded, asks), with_pool(crowded, candidates)
    # Both only shrink as the search deepens, so hot keys can be counted once and reused.
    probe_hot_keys = make_hot_key_provider(probes)
    list_hot_keys = make_hot_key_provider(lists)
    id_type = get_column_type(cells, "other")
    start, stop, n_read, neighbors = 0, INITIAL_DEPTH_PER_NEIGHBOR * k, 0, None
    while True:
        heads = materialize(
            top_k(lists, POSTING_LIST_KEY, [desc("reach"), "entity"], stop)
        )
        new_postings = heads.filter(col("rank") > start)
        groups = [
            _lists_to_cell_groups(df, stop - start, id_type)
            for df in (probes, new_postings)
        ]
        neighbors, bounded = run_concurrently(
            cells.sparkSession,
            lambda: materialize(
                _merge_top_k(neighbors, find_neighbors(asks, *groups), k)
            ),
            lambda: materialize(
                _with_bounds(probes, lists, heads, probe_hot_keys, list_hot_keys)
            ),
        )
        unresolved = _find_unresolved_probes(
            bounded.filter(col("length") == stop), neighbors, k, early_stop_condition
        )
        probes, (n_new,) = run_concurrently(
            cells.sparkSession,
            lambda: materialize(unresolved.select(probes.columns)),
            bounded.agg(zeroifnull(F.sum(col("length") - start))).first,
        )
        n_read += n_new
        if probes.isEmpty():
            log.info(
                "Read %d entries of crowded groups, %d deep at most.", n_read, stop
            )
            return Found(neighbors, n_read)
        active_lists = lookup_join(
            lists,
            probes.select(*POSTING_LIST_KEY).distinct(),
            POSTING_LIST_KEY,
            "left_semi",
            list_hot_keys,
        )
        asks, lists = materialize_all(
            probes.select(*QUERY_KEY).distinct(), active_lists
        )
        start, stop = stop, stop * DEPTH_GROWTH_FACTOR


def _with_reach(crowded: DataFrame) -> DataFrame:
    suffix_window = Window.partitionBy("entity").orderBy(desc("group_size"), "other")
    suffix_norm = sqrt(F.sum(F.pow("weight", 2)).over(suffix_window))
    return crowded.withColumns(
        {
            "reach": round_half_even(suffix_norm, LEVEL_DECIMALS),
            "is_positive": col("weight") > 0,
            "tail_length": count("*").over(Window.partitionBy("entity")),
        }
    )


def _lists_to_cell_groups(postings: DataFrame, length: int, id_type: str) -> DataFrame:
    """Convert each posting list to a group of zero-weight cells.

    These cells pair queries with the list's head without contributing to the dot product, so hash
    collisions with other group ids are harmless.
    """
    return postings.selectExpr(
        *QUERY_KEY,
        "hub_weights",
        f"CAST(hash(other, is_positive) AS {id_type}) AS other",
        "0D AS weight",
        f"least(group_size, {length}L) AS group_size",
    )


def _merge_top_k(previous: DataFrame | None, current: DataFrame, k: int) -> DataFrame:
    if previous is None:
        return current
    similarity = F.max("similarity").alias("similarity")
    merged = previous.union(current).groupBy(*QUERY_KEY, "neighbor").agg(similarity)
    return top_k(merged, QUERY_KEY, by_similarity(), k).select(current.columns)


def _with_bounds(
    probes: DataFrame,
    lists: DataFrame,
    heads: DataFrame,
    probe_hot_keys: HotKeyProvider,
    list_hot_keys: HotKeyProvider,
) -> DataFrame:
    """Add each probe's scanned `length` and similarity upper bounds for the unread entries.

    An unread entry with the same suffix norm as the last scanned one has a similarity of at most
    `bound` and an id above `last_id`. One with a lower norm has a similarity of at most `below`.
    """
    cutoffs = heads.groupBy(*POSTING_LIST_KEY).agg(
        count("*").alias("length"),
        F.min("reach").alias("end_reach"),
        max_by("entity", "rank").alias("last_id"),
    )
    lower_norm = when(col("reach") < col("end_reach"), col("reach"))
    with_cutoffs = lookup_join(lists, cutoffs, POSTING_LIST_KEY, hot_keys=list_hot_keys)
    list_stats = with_cutoffs.groupBy(*cutoffs.columns).agg(
        F.max(lower_norm).alias("lower_reach")
    )

    def upper_bound(norm_col: str) -> Column:
        return round_cosine(col("reach") * col(norm_col) + 2 * 10.0**-LEVEL_DECIMALS)

    bounds = {"bound": upper_bound("end_reach"), "below": upper_bound("lower_reach")}
    return lookup_join(
        probes, list_stats, POSTING_LIST_KEY, hot_keys=probe_hot_keys
    ).withColumns(bounds)


def _find_unresolved_probes(
    bounded: DataFrame,
    neighbors: DataFrame,
    k: int,
    early_stop_condition: Column | None,
) -> DataFrame:
    """Return the probes whose unread postings could still displace the k-th neighbour."""
    kth_neighbor = F.max(
        when(col("rank") == k, struct("similarity", "neighbor"))
    ).alias("last")
    query_stats = neighbors.groupBy(*QUERY_KEY).agg(
        kth_neighbor, collect_list("similarity").alias("similarities")
    )
    is_resolved = expr(
        "bound <= 0 OR last.similarity > bound OR (last.similarity = bound"
        " AND last.neighbor <= last_id AND (below IS NULL OR last.similarity > below))"
    )
    if early_stop_condition is not None:
        is_resolved |= early_stop_condition
    return bounded.join(query_stats, QUERY_KEY, "left").filter(
        ~coalesce(is_resolved, lit(False))
    )
