"""Top-k similarity search among entities that share at least one group.

The number of pairwise products is quadratic in group size, but few contribute to a top-k list.
Groups are therefore packed into arrays and shuffled once to each entity tile that references them,
and each task emits only the top neighbours. Entities too large for a tile fall back to salted joins.

With many tiles, a group is replicated for nearly every member, shuffling one cell per product.
A grid of query and candidate vector blocks is used instead whenever it shuffles fewer cells.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    first,
    flatten,
    inline,
    lit,
    posexplode,
    sort_array,
    when,
    zeroifnull,
)

from ratecraft.functions.arrays import (
    top_k_per_group,
    lookup_indices,
    sparse_product,
    flatten_list_columns,
)
from ratecraft.functions.voting import SIMILARITY_SCALE, SparseEntries
from ratecraft.operators.joins import lookup_join
from ratecraft.operators.ordering import top_k
from ratecraft.operators.similarity import (
    RatingVectors,
    rename_as_neighbors,
    by_similarity,
    round_cosine,
    join_weight_products,
)
from ratecraft.operators.tiles import (
    ROWS_PER_PACK,
    TILE_KEY,
    TILES_PER_CORE,
    Tile,
    TileSize,
    Tiling,
    hash_to_block,
    pack_rows,
    build_tile_grid,
)
from ratecraft.runtime import (
    materialize,
    materialize_all,
    get_schema_ddl,
    estimate_task_count,
    get_column_type,
)

QUERY_KEY = ["entity", "pool"]
CELL_COLUMNS = ["entity", "other", "weight"]


@dataclass(frozen=True)
class Tails:
    """Packed cells that are excluded from candidate generation but included in scoring."""

    packs: DataFrame
    mean_length: float

    @classmethod
    def of(cls, cells: DataFrame) -> "Tails | None":
        """Build tails from materialized `cells`, or return None if there are none.

        The `tail_length` column must hold an upper bound on the entity's number of tail cells.
        """
        (mean_length,) = cells.selectExpr(
            "try_divide(count(*), sum(1 / tail_length))"
        ).first()
        packs = pack_rows(cells, ["entity"], "tail_length", ["other", "weight"])
        return None if mean_length is None else cls(packs, mean_length)


class TileSide(NamedTuple):
    """A tile's query or candidate side: `cells`, `hub_weights` per id in `owners`, packed `tails`."""

    cells: SparseEntries
    owners: pa.Array
    hub_weights: pa.ListArray
    tails: pa.StructArray | None

    def hub_matrix(self, entities: pa.Array) -> np.ndarray:
        matrix = np.zeros((len(entities), len(self.hub_weights[0])))
        flat_weights = self.hub_weights.flatten().to_numpy()
        matrix[lookup_indices(self.owners, entities)] = flat_weights.reshape(
            len(self.owners), matrix.shape[1]
        )
        return matrix


def best_partners(
    profiles: RatingVectors,
    asking: DataFrame,
    offered: DataFrame,
    k: int,
    positive_others: bool,
    size: TileSize,
    tails: Tails | None = None,
) -> DataFrame:
    """Find the `k` most similar matching candidates for each query (`entity`, `pool`).

    `asking` (queries) and `offered` (candidates) hold non-hub cells as in `RatingVectors`, plus a
    `pool` column, and are matched on `pool` and `other`. If `positive_others` is set, self-matches
    and non-positive similarities are excluded. Adds `rank`, `neighbor` and `similarity`.
    """
    size_aggs = F.sum("group_size").alias("load"), count("*").alias("length")
    asking = materialize(
        lookup_join(asking, asking.groupBy(*QUERY_KEY).agg(*size_aggs), QUERY_KEY)
    )
    fits_in_tile = col("load") <= size.row_load
    tiled_load = zeroifnull(F.sum(when(fits_in_tile, col("group_size"))))
    load, n_oversized = asking.agg(tiled_load, count_if(~fits_in_tile)).first()

    n_tiles = estimate_task_count(
        asking.sparkSession, load * (tails.mean_length if tails else 1), size.load
    )
    schema = f"{get_schema_ddl(asking, *QUERY_KEY)}, neighbor array<{get_column_type(offered, 'entity')}>"
    schema += ", units array<int>"
    if grid := _grid_if_lighter(
        asking.filter(fits_in_tile), offered, load, size, tails
    ):
        top_k_lists = _merge_top_k_lists(
            grid.map(partial(_search_grid_tile, k, positive_others), schema),
            k,
            grid.n_tasks,
        )
    else:
        tiling = _build_entity_tiles(
            asking.filter(fits_in_tile), offered, n_tiles, tails
        )
        top_k_lists = tiling.map(partial(_search_tile, k, positive_others), schema)
    nearest = top_k_lists.select(
        *QUERY_KEY, posexplode(arrays_zip("neighbor", "units"))
    ).select(
        *QUERY_KEY,
        (col("pos") + 1).alias("rank"),
        "col.neighbor",
        (col("col.units") / SIMILARITY_SCALE).alias("similarity"),
    )
    if not n_oversized:
        return nearest

    dot_products = (
        join_weight_products(
            asking.filter(~fits_in_tile), offered, profiles.tasks(), ["pool", "other"]
        )
        .groupBy(*QUERY_KEY, "neighbor")
        .agg((F.sum("product") + F.max(profiles.hub_dot)).alias("dot"))
    )
    if tails:
        dot_products = _with_tail_dot_products(materialize(dot_products), tails)
    scored = dot_products.select(
        *QUERY_KEY, "neighbor", round_cosine(col("dot")).alias("similarity")
    )
    if positive_others:
        scored = scored.filter("similarity > 0 AND entity != neighbor")
    return nearest.unionByName(top_k(scored, QUERY_KEY, by_similarity(), k))


def _with_tail_dot_products(dot_products: DataFrame, tails: Tails) -> DataFrame:
    """Add tail contributions by joining each neighbour's tail cells to the oversized entity's."""
    cells = materialize(
        tails.packs.select("entity", inline(arrays_zip("other", "weight")))
    )
    neighbor_cells = lookup_join(
        dot_products.drop("dot"), rename_as_neighbors(cells), "neighbor"
    )
    terms = lookup_join(neighbor_cells, cells, ["entity", "other"]).selectExpr(
        *QUERY_KEY, "neighbor", "weight * neighbor_weight AS dot"
    )
    return (
        dot_products.union(terms)
        .groupBy(*QUERY_KEY, "neighbor")
        .agg(F.sum("dot").alias("dot"))
    )


def _build_entity_tiles(
    asking: DataFrame, offered: DataFrame, n_tiles: int, tails: Tails | None
) -> Tiling:
    """Hash-partition query entities into tiles and attach the packed groups each tile references."""
    tile_columns = {"cell": col("pool"), "tile": hash_to_block("entity", n_tiles)}
    query_cells = asking.withColumns(tile_columns).drop("load", "length", "group_size")
    tiling = Tiling({"asking": query_cells}, n_tiles)
    candidate_cells = offered.withColumnRenamed("pool", "cell")
    groups = pack_rows(
        candidate_cells,
        ["cell", "other"],
        "group_size",
        ["entity", "weight", "hub_weights"],
    )
    tables = {"groups": tiling.packs_for(query_cells, groups, "cell", "other")}
    if tails:
        candidates = tables["groups"].select(
            *TILE_KEY, explode("entity").alias("entity")
        )
        tile_entities = candidates.union(query_cells.select(candidates.columns))
        tables["tails"] = tiling.packs_for(tile_entities, tails.packs, "entity")
    return tiling.adding(tables)


def _grid_if_lighter(
    asking: DataFrame,
    offered: DataFrame,
    load: int,
    size: TileSize,
    tails: Tails | None,
) -> Tiling | None:
    """Build a query-by-candidate block grid per pool, if it shuffles fewer than `load` cells."""
    spark = asking.sparkSession
    if load <= estimate_task_count(spark) * size.load:
        return None
    lengths = materialize(offered.groupBy(*QUERY_KEY).agg(count("*").alias("length")))
    n_candidate_cells, max_length = lengths.agg(
        F.sum("length"), F.max("length")
    ).first()
    if not n_candidate_cells or max_length > size.load:
        return None
    n_query_cells = asking.count()
    n_columns = math.ceil(n_candidate_cells / size.load)
    n_rows = math.ceil(
        max(
            n_query_cells / size.load,
            TILES_PER_CORE * estimate_task_count(spark) / n_columns,
        )
    )
    n_shuffled_cells = n_query_cells * n_columns + n_candidate_cells * n_rows
    if n_shuffled_cells >= load:
        return None

    long_vectors = materialize(lengths.filter(col("length") > ROWS_PER_PACK))
    offered = lookup_join(offered, long_vectors, QUERY_KEY, "left").fillna(
        {"length": 1}
    )
    vectors = materialize_all(
        *(_pack_vectors(cells, tails) for cells in (asking, offered))
    )
    n_replication_tasks = estimate_task_count(spark, n_shuffled_cells, 2 * size.load)
    sides = (
        packs.repartition(n_replication_tasks, *QUERY_KEY).withColumn(
            name, col("entity")
        )
        for packs, name in zip(vectors, ("query_id", "candidate_id"))
    )
    grid = build_tile_grid(*sides, TileSize(size.load, size.load, size.load))
    unused_columns = "query_id", "candidate_id", "load"
    return grid.adding(
        {name: df.drop(*unused_columns) for name, df in grid.tables.items()}
    )


def _pack_vectors(cells: DataFrame, tails: Tails | None) -> DataFrame:
    """Pack each entity's cells into arrays and append its packed tail, flagged with `is_tail`."""
    hub_weights = first("hub_weights").alias("hub_weights")
    packs = pack_rows(cells, QUERY_KEY, "length", ["other", "weight"], hub_weights)
    packs = packs.withColumn("is_tail", lit(False))
    if tails:
        tail_packs = lookup_join(
            cells.select(*QUERY_KEY).distinct(), tails.packs, "entity"
        )
        tail_columns = {
            "hub_weights": array().cast("array<double>"),
            "is_tail": lit(True),
        }
        packs = packs.unionByName(tail_packs.withColumns(tail_columns))
    return packs.withColumns({"cell": col("pool"), "load": F.size("other")})


def _merge_top_k_lists(lists: DataFrame, k: int, n_tasks: int) -> DataFrame:
    """Merge each query's partial results from the candidate blocks into a single top-`k` list."""
    entries = expr(
        "zip_with(units, neighbor, (u, n) -> named_struct('lack', -u, 'neighbor', n))"
    )
    top_entries = F.slice(sort_array(flatten(collect_list(entries))), 1, k).alias(
        "best"
    )
    merged = lists.repartition(n_tasks, *QUERY_KEY).groupBy(*QUERY_KEY).agg(top_entries)
    return merged.selectExpr(
        *QUERY_KEY, "best.neighbor", "transform(best.lack, lack -> -lack) AS units"
    )


def _prepare_tail_dot_products(
    asking: TileSide, offered: TileSide, entities: pa.Array, candidate_ids: pa.Array
) -> tuple[np.ndarray, Callable[[int, np.ndarray], np.ndarray] | None]:
    """Return a mask of entities with tails and a function for query-candidate tail dot products."""
    if not (asking.tails and offered.tails):
        return np.zeros(len(entities), bool), None
    query_tails, candidate_tails = (
        SparseEntries(*flatten_list_columns(side.tails, *CELL_COLUMNS))
        for side in (asking, offered)
    )
    dimensions = pc.unique(pa.concat_arrays([query_tails.other, candidate_tails.other]))
    query_tails, candidate_tails = query_tails.by_entity(
        entities, dimensions
    ), candidate_tails.by_entity(candidate_ids, dimensions)
    dense_buffer = np.zeros(len(dimensions))

    def compute_tail_dots(row: int, candidate_indices: np.ndarray) -> np.ndarray:
        query_dimensions, weights = query_tails.row(row)
        entries, lengths = candidate_tails.entries(candidate_indices)
        dense_buffer[query_dimensions] = weights
        terms = (
            dense_buffer[candidate_tails.columns[entries]]
            * candidate_tails.values[entries]
        )
        dense_buffer[query_dimensions] = 0
        return np.bincount(
            np.arange(len(candidate_indices)).repeat(lengths),
            terms,
            len(candidate_indices),
        )

    return query_tails.lengths > 0, compute_tail_dots


def _search_tile(k: int, positive_others: bool, tile: Tile) -> Iterator[pa.RecordBatch]:
    queries, tails = tile["asking"], tile.get("tails")
    query_cells = SparseEntries(*map(queries.field, CELL_COLUMNS))
    *candidate_columns, candidate_hubs = flatten_list_columns(
        tile["groups"], *CELL_COLUMNS, "hub_weights"
    )
    if len(candidate_hubs):
        query_side = TileSide(
            query_cells, query_cells.entity, queries.field("hub_weights"), tails
        )
        candidate_side = TileSide(
            SparseEntries(*candidate_columns),
            candidate_columns[0],
            candidate_hubs,
            tails,
        )
        yield from _build_top_k_lists(
            k, positive_others, queries.field("pool")[0], query_side, candidate_side
        )


def _search_grid_tile(
    k: int, positive_others: bool, tile: Tile
) -> Iterator[pa.RecordBatch]:
    def unpack_side(packs: pa.StructArray) -> TileSide:
        is_tail = packs.field("is_tail")
        packs, tails = packs.filter(pc.invert(is_tail)), packs.filter(is_tail)
        cells = SparseEntries(*flatten_list_columns(packs, *CELL_COLUMNS))
        return TileSide(cells, packs.field("entity"), packs.field("hub_weights"), tails)

    queries = tile["queries"]
    candidates = tile["candidates"]
    if len(queries) and len(candidates):
        pool = queries.field("pool")[0]
        yield from _build_top_k_lists(
            k, positive_others, pool, unpack_side(queries), unpack_side(candidates)
        )


def _build_top_k_lists(
    k: int, positive_others: bool, pool: pa.Scalar, asking: TileSide, offered: TileSide
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per query: top `neighbor` ids and scaled similarities (`units`)."""
    query_ids = pc.unique(asking.owners)
    dimensions = pc.unique(asking.cells.other)
    # Sort candidates by id so that breaking ties by lowest index also selects the lowest id.
    candidate_ids = pc.unique(offered.owners).sort()
    query_vectors = asking.cells.by_entity(query_ids, dimensions)
    inverted_index = offered.cells.by_other(dimensions, candidate_ids)
    query_hubs = asking.hub_matrix(query_ids)
    candidate_hubs = offered.hub_matrix(candidate_ids)
    has_tail, compute_tail_dots = _prepare_tail_dot_products(
        asking, offered, query_ids, candidate_ids
    )
    self_indices = lookup_indices(query_ids, candidate_ids)

    for batch, rows, candidate_indices, sparse_dots in sparse_product(
        query_vectors, inverted_index
    ):
        n_rows = batch.stop - batch.start
        dot_products = (
            np.einsum(
                "ij,ij->i", query_hubs[batch][rows], candidate_hubs[candidate_indices]
            )
            + sparse_dots
        )
        for row in np.flatnonzero(has_tail[batch]):
            row_slice = slice(*rows.searchsorted([row, row + 1]))
            dot_products[row_slice] += compute_tail_dots(
                batch.start + row, candidate_indices[row_slice]
            )
        scores = np.rint(dot_products * SIMILARITY_SCALE)
        if positive_others:
            valid_indices = np.flatnonzero(
                (scores > 0) & (candidate_indices != self_indices[batch][rows])
            )
            rows = rows[valid_indices]
            candidate_indices = candidate_indices[valid_indices]
            scores = scores[valid_indices]
        rows, _, top_indices = top_k_per_group(
            scores, np.bincount(rows, minlength=n_rows), k
        )
        offsets = rows.searchsorted(np.arange(n_rows + 1)).astype(np.int32)
        yield pa.record_batch(
            {
                "entity": query_ids[batch],
                "pool": pa.repeat(pool, n_rows),
                "neighbor": pa.ListArray.from_arrays(
                    offsets, candidate_ids.take(candidate_indices[top_indices])
                ),
                "units": pa.ListArray.from_arrays(
                    offsets, scores[top_indices].astype(np.int32)
                ),
            }
        )
