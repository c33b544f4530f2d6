"""User-based prediction for popular items whose raters' vectors don't fit in a single tile.

Raters are partitioned into blocks of whole vectors and paired with blocks of query users in a
grid. Ratings are shuffled in their `RatingCode` encoding. Each block emits its top-k raters per
user, and a second step merges these partial results. The cost per user scales with their rating
overlaps, not with the item's number of raters.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, lit

from ratecraft.functions.arrays import top_k_per_group, lookup_indices
from ratecraft.functions.crowd_search import HubRaterSearch
from ratecraft.functions.voting import SIMILARITY_SCALE
from ratecraft.operators.rating_codes import RatingCode
from ratecraft.operators.tile_votes import TileSupply, to_voter_rows, voter_schema
from ratecraft.operators.tiles import (
    Tile,
    TileSize,
    Tiling,
    hash_to_block,
    build_tile_grid,
)
from ratecraft.operators.vectors import USER
from ratecraft.runtime import get_schema_ddl, estimate_task_count, get_column_type

# Each block emits a list per user. Above this limit, one cell per overlap shuffles fewer bytes.
MAX_CROWD_BLOCKS = 64


def nearest_in_crowds(
    supply: TileSupply,
    pairs: DataFrame,
    k: int,
    size: TileSize,
    counts: Sequence[int] = (),
) -> DataFrame | None:
    """Compute the user side of `nearest_in_tiles` for stored pairs with any `item_load`.

    Returns None if there are no pairs.
    """
    n_lists = pairs.agg(F.sum(ceil(col("item_load") / size.load))).first()[0]
    if not n_lists:
        return None
    item_ids = pairs.select("item_id").distinct()
    item_ratings = supply.ballots.join(item_ids, "item_id", "left_semi")
    item_raters = item_ratings.select(
        "item_id", explode("user_id").alias("user_id")
    ).distinct()

    def join_vectors(
        user_items: DataFrame, packed_vectors: DataFrame, role: str
    ) -> DataFrame:
        encoded = packed_vectors.select(supply.coded_columns()).withColumnRenamed(
            "length", "load"
        )
        keyed = user_items.selectExpr("item_id AS cell", "item_id AS crowd", "user_id")
        return keyed.join(encoded, "user_id").withColumnRenamed("user_id", f"{role}_id")

    grid = build_tile_grid(
        join_vectors(pairs, supply.histories, "query"),
        join_vectors(item_raters, supply.raters, "candidate"),
        TileSize(queries=max(size.load // k, 1), candidates=size.load, load=size.load),
        tiles_per_core=1,
    )
    renames = {"query_id": "user_id", "candidate_id": "user_id"}
    grid = grid.adding(
        {name: df.withColumnsRenamed(renames) for name, df in grid.tables.items()}
    )
    block_neighbors = grid.map(
        partial(_top_k_in_block, supply.code, k),
        f"{get_schema_ddl(pairs, 'user_id', 'item_id')}, "
        f"neighbor array<{get_column_type(pairs, 'user_id')}>, units array<int>, residual array<double>",
    )
    n_tiles = estimate_task_count(pairs.sparkSession, n_lists * k, size.load / 2)
    tiled = block_neighbors.withColumns(
        {"cell": lit(0), "tile": hash_to_block("user_id", n_tiles)}
    )
    merge_fn = partial(_merge_block_neighbors, k, counts)
    return Tiling({"lists": tiled}, n_tiles).map(merge_fn, voter_schema(pairs, [USER]))


def _top_k_in_block(code: RatingCode, k: int, tile: Tile) -> Iterator[pa.RecordBatch]:
    histories = tile["queries"]
    raters = tile["candidates"]
    if not len(histories) or not len(raters):
        return
    item_id = histories.field("crowd")[0]
    search = HubRaterSearch(item_id, histories, raters, code.unfold)
    for batch, top_indices, scaled_sims in search.nearest(k):
        offsets = np.arange(
            0, top_indices.size + 1, top_indices.shape[1], dtype=np.int32
        )
        flat_cols = {
            "neighbor": search.raters.ids.take(top_indices.ravel()),
            "units": scaled_sims.ravel().astype(np.int32),
            "residual": search.residuals[top_indices.ravel()],
        }
        list_cols = {
            name: pa.ListArray.from_arrays(offsets, values)
            for name, values in flat_cols.items()
        }
        key_cols = {
            "user_id": search.users.ids[batch],
            "item_id": pa.repeat(item_id, len(top_indices)),
        }
        yield pa.record_batch({**key_cols, **list_cols})


def _merge_block_neighbors(
    k: int, counts: Sequence[int], tile: Tile
) -> Iterator[pa.RecordBatch]:
    def dense_rank(ids: pa.Array) -> np.ndarray:
        return lookup_indices(ids, pc.unique(ids).sort()).astype(np.int64)

    block_neighbors = tile["lists"]
    keys = dense_rank(block_neighbors.field("user_id")) << 32 | dense_rank(
        block_neighbors.field("item_id")
    )
    _, first_indices, pair_idx = np.unique(keys, return_index=True, return_inverse=True)
    pair_idx = pair_idx.repeat(
        block_neighbors.field("units").value_lengths().to_numpy()
    )
    neighbor, scaled_sims, residual = (
        block_neighbors.field(c).flatten() for c in ("neighbor", "units", "residual")
    )
    scaled_sims = scaled_sims.to_numpy()
    order = np.argsort(pair_idx << 32 | dense_rank(neighbor))
    pair_idx, rank, top_indices = top_k_per_group(
        scaled_sims[order], np.bincount(pair_idx), k
    )
    top_indices = order[top_indices]
    voters = (
        neighbor.take(top_indices),
        scaled_sims[top_indices] / SIMILARITY_SCALE,
        residual.to_numpy()[top_indices],
    )
    yield to_voter_rows(
        block_neighbors,
        USER,
        (first_indices[pair_idx], rank, *voters),
        counts,
        as_text=False,
    )
