"""Item-item similarities, computed in the tile that holds each item's raters.

Ratings are shuffled in an encoding of a few bytes each, and dot products are accumulated inside
the task, so the individual products are never materialized as rows.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, zeroifnull

from ratecraft.functions.arrays import (
    top_k_per_group,
    lookup_indices,
    sparse_product,
    flatten_list_columns,
)
from ratecraft.functions.voting import SIMILARITY_SCALE, SparseEntries
from ratecraft.operators.tile_votes import TileSupply
from ratecraft.operators.tiles import Tile, TileSize, Tiling, hash_to_block
from ratecraft.operators.vectors import ITEM
from ratecraft.runtime import estimate_task_count, get_column_type


def compute_tiled_similarity_lists(
    supply: TileSupply,
    items: DataFrame,
    tile_size: TileSize,
    n_buckets: int,
    k: int | None,
) -> DataFrame:
    """Return a row in the `compute_similarity_lists` format for each `item_id` in `items`.

    `items` must be materialized, and each item's `load` must fit in a tile. If `k` is set, only
    the top `k` positive similarities per item are returned.
    """
    (total_load,) = items.agg(zeroifnull(F.sum("load"))).first()
    n_tiles = n_buckets * math.ceil(
        estimate_task_count(items.sparkSession, total_load, tile_size.load / 2)
        / n_buckets
    )
    tile_columns = lit(0).alias("cell"), hash_to_block("item_id", n_tiles).alias("tile")
    tiling = Tiling({"items": items.select("item_id", *tile_columns)}, n_tiles)
    id_type = get_column_type(items, "item_id")
    return supply.stock_items(tiling, "items", [ITEM]).map(
        partial(_similarity_lists_kernel, supply.unpack, k),
        f"entity {id_type}, lane int, neighbor array<{id_type}>, units array<int>",
    )


def _similarity_lists_kernel(
    unpack: Callable[[Tile], Tile], k: int | None, tile: Tile
) -> Iterator[pa.RecordBatch]:
    item_ids = tile["items"].field("item_id")
    entries = SparseEntries(
        *flatten_list_columns(
            unpack(tile)["raters"], "user_id", "item_id", "item_weight"
        )
    )
    user_ids = pc.unique(entries.entity)
    neighbor_ids = pc.unique(entries.other).sort().cast(item_ids.type)
    item_vectors = entries.by_other(item_ids, user_ids)
    user_vectors = entries.by_entity(user_ids, neighbor_ids)
    self_indices = lookup_indices(item_ids, neighbor_ids)
    for chunk, rows, cols, dot_products in sparse_product(item_vectors, user_vectors):
        units = np.where(
            cols == self_indices[chunk][rows],
            0,
            np.rint(dot_products * SIMILARITY_SCALE),
        )
        selected = np.flatnonzero(units > 0 if k else units)
        if k:
            selected = selected[
                top_k_per_group(units[selected], np.bincount(rows[selected]), k)[-1]
            ]
        nonempty_rows = np.flatnonzero(np.bincount(rows[selected]))
        offsets = np.append(
            rows[selected].searchsorted(nonempty_rows), len(selected)
        ).astype(np.int32)
        yield pa.record_batch(
            {
                "entity": item_ids[chunk].take(nonempty_rows),
                "lane": np.zeros(len(nonempty_rows), np.int32),
                "neighbor": pa.ListArray.from_arrays(
                    offsets, neighbor_ids.take(cols[selected])
                ),
                "units": pa.ListArray.from_arrays(
                    offsets, units[selected].astype(np.int32)
                ),
            }
        )
