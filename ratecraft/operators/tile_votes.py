"""Tiled nearest-neighbour rating prediction.

Both the user-based and the item-based prediction for user `u` and item `i` need only the ratings
of `u` and the ratings of every user who rated `i`. Each tile receives exactly these, once for all
its pairs, which avoids shuffling a table of similarities or candidate neighbours.

In a large catalogue, a user's ratings are replicated for nearly every item they rated. To reduce
shuffle size, each rating is encoded in a few bytes with `RatingCode` and weights are computed in
the tile. Item centres and norms are broadcast up to a size limit; above it they are shuffled with
the ratings.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
)

from ratecraft.functions.arrays import column_to_numpy, flatten_list_columns
from ratecraft.functions.pair_votes import PairScorer, Neighbors
from ratecraft.functions.voting import SIMILARITY_SCALE, SparseEntries, NeighborScorer
from ratecraft.operators.joins import lookup_join
from ratecraft.operators.rating_codes import MAX_SHARED_ITEMS, ItemMoments, RatingCode
from ratecraft.operators.tiles import (
    ROWS_PER_PACK,
    TILE_KEY,
    Tile,
    TileSize,
    Tiling,
    hash_to_block,
    pack_rows,
)
from ratecraft.operators.vectors import ITEM, OPPOSITE_SIDE, USER
from ratecraft.runtime import (
    materialize,
    materialize_all,
    get_schema_ddl,
    estimate_task_count,
    get_column_type,
)

# Scoring this many pairs for one item takes about as long as shuffling that item's raters.
PAIRS_PER_BATCH = 256
# SQL expression, per side, for the weight of rating `r` at index `n` of a user's pack.
PACKED_WEIGHT_EXPRS = {
    USER: "zeroifnull(try_divide(r - center, norm))",
    ITEM: "zeroifnull(try_divide(r - item_center[n], item_norm[n]))",
}


def pack_cells(
    cells: DataFrame, side: str, value_columns: Sequence[str], *constant_columns: str
) -> DataFrame:
    """Collect each user's or item's cells into parallel arrays. Long vectors span several rows.

    A pack's `load` is the number of ratings it adds to a tile: a user's own ratings, or all
    ratings by an item's raters. Its `swing` is the largest absolute residual, which bounds how far
    a prediction can deviate from the mean. `constant_columns` names the side's columns that are
    constant within a vector; these are stored once per pack.
    """
    load = (count("*") if side == USER else F.sum("user_count")).alias("load")
    max_abs_residual = F.max(F.abs(f"{OPPOSITE_SIDE[side]}_residual")).alias("swing")
    columns = [f"{OPPOSITE_SIDE[side]}_id", *value_columns]
    constant_aggs = (F.max(f"{side}_{name}").alias(name) for name in constant_columns)
    return pack_rows(
        cells,
        [f"{side}_id"],
        f"{side}_count",
        columns,
        load,
        max_abs_residual,
        *constant_aggs,
    )


def transpose_packs(similarities: DataFrame) -> DataFrame:
    """Transpose a packed similarity matrix by swapping `item_id` and `neighbor_id` and repacking."""
    entries = similarities.select("item_id", inline(arrays_zip("neighbor_id", "units")))
    entries = entries.toDF("neighbor_id", "item_id", "units")
    oversized_groups = (
        entries.groupBy("item_id").count().filter(col("count") > ROWS_PER_PACK)
    )
    with_counts = lookup_join(
        entries, materialize(oversized_groups), "item_id", "left"
    ).fillna({"count": 1})
    return pack_rows(
        with_counts,
        ["item_id"],
        "count",
        ["neighbor_id", "units"],
        count("*").alias("load"),
    )


@dataclass(frozen=True)
class TileSupply:
    """The packed rating tables used to populate tiles.

    Attributes:
        histories: Packs of the users to predict for. Same schema as `raters`, or with only
            `item_residual` if `similarities` is set.
        raters: Packs of all training users, with `rating`, `item_center` and `item_norm`, and
            with the user's own `center` and `norm`.
        ballots: Packs of each item's raters, with their `user_residual`, and with the item's own
            `center` and `norm`.
        similarities: Precomputed packs of each item's `neighbor_id` and `units`, used instead of
            `raters` for purely item-based prediction.
    """

    histories: DataFrame
    raters: DataFrame
    ballots: DataFrame
    similarities: DataFrame | None = None

    @classmethod
    def of(cls, cells: DataFrame) -> "TileSupply":
        by_user, by_item = materialize_all(
            pack_cells(
                cells, USER, ["rating", "item_center", "item_norm"], "center", "norm"
            ),
            pack_cells(cells, ITEM, ["user_residual"], "center", "norm"),
        )
        return cls(by_user, by_user, by_item)

    @cached_property
    def code(self) -> RatingCode:
        return RatingCode.of(self.raters) if self.similarities is None else RatingCode()

    @cached_property
    def moments(self) -> ItemMoments | None:
        return ItemMoments.of(self.ballots) if self.code.width else None

    def measures(self, side: str) -> DataFrame:
        """Return the total `load`, maximum `swing` and total pack `length` per user or item."""
        packs, array_column = (
            (self.histories, "item_id") if side == USER else (self.ballots, "user_id")
        )
        if side == ITEM and self.similarities is not None:
            packs = self.similarities
            array_column = "neighbor_id"
        return packs.groupBy(f"{side}_id").agg(
            F.sum("load").alias("load"),
            F.max("swing").alias("swing"),
            F.sum(F.size(array_column)).alias("length"),
        )

    def stock(
        self, tiling: Tiling, user_table: str, item_table: str, sides: Sequence[str]
    ) -> Tiling:
        """Add the ratings needed for the users in `user_table` and the items in `item_table`."""
        if self.similarities is not None:
            histories = self.histories.select("user_id", "item_id", "item_residual")
            tables = {
                "histories": tiling.packs_for(
                    tiling.tables[user_table], histories, "user_id"
                )
            }
            return self.stock_items(tiling.adding(tables), item_table, sides)
        encoded_columns = self.coded_columns()
        item_columns = (
            ["item_center", "item_norm"] if ITEM in sides and not self.moments else []
        )
        histories = self.histories.select(*encoded_columns, *item_columns)
        item_packs = tiling.packs_for(
            tiling.tables[item_table], self.ballots, "item_id"
        )
        item_raters = item_packs.withColumn("user_id", explode("user_id"))
        tables = {
            "histories": tiling.packs_for(
                tiling.tables[user_table], histories, "user_id"
            ),
            "raters": tiling.packs_for(
                item_raters, self.raters.select(encoded_columns), "user_id"
            ),
            "items": item_packs.select(*TILE_KEY, "item_id", "center", "norm"),
        }
        return tiling.adding(tables)

    def stock_items(
        self, tiling: Tiling, item_table: str, sides: Sequence[str]
    ) -> Tiling:
        """Add only the ratings needed for the items in `item_table`. Decode them with `unpack`."""
        if self.similarities is not None:
            packs = self.similarities.select("item_id", "neighbor_id", "units")
            required_items = materialize(
                tiling.tables[item_table].select(*TILE_KEY, "item_id").distinct()
            )
            # Broadcast the item list to avoid shuffling the much larger similarity table.
            if required_items.count() <= MAX_SHARED_ITEMS:
                return tiling.adding(
                    {"similarities": packs.join(broadcast(required_items), "item_id")}
                )
            return tiling.adding(
                {"similarities": tiling.packs_for(required_items, packs, "item_id")}
            )
        weight_exprs = (
            f"transform(rating, (r, n) -> {PACKED_WEIGHT_EXPRS[s]}) AS {s}_weight"
            for s in sides
        )
        weighted_columns = ["user_id", "item_id", *map(expr, weight_exprs)]
        raters = self.raters.select(
            self.coded_columns() if self.moments else weighted_columns
        )
        item_packs = tiling.packs_for(
            tiling.tables[item_table], self.ballots, "item_id"
        )
        item_raters = item_packs.withColumn("user_id", explode("user_id"))
        tables = {"raters": tiling.packs_for(item_raters, raters, "user_id")}
        return tiling.adding(
            {**tables, "ballots": item_packs} if USER in sides else tables
        )

    @property
    def unpack(self) -> Callable[[Tile], Tile]:
        """Executor-side function that decodes the "raters" of `stock_items` to ids and weights."""
        return partial(_with_weights, self.code, self.moments) if self.moments else dict

    def coded_columns(self) -> list[Column | str]:
        """Return the columns of a user's pack, encoded for the shuffle."""
        return [
            "user_id",
            "center",
            "norm",
            col("load").alias("length"),
            *self.code.columns(),
        ]


def nearest_in_tiles(
    supply: TileSupply,
    pairs: DataFrame,
    sides: Sequence[str],
    k: int,
    size: TileSize,
    counts: Sequence[int] = (),
) -> DataFrame:
    """Find the `k` nearest neighbours per side for distinct pairs with `user_load` and `item_load`.

    Pairs are partitioned by item, so each item's raters are shuffled once. Skewed item blocks are
    split further by user. If `counts` is given, the neighbours ranked between consecutive counts
    are aggregated into one row.
    """
    item_loads = pairs.select("item_id", "item_load").distinct()
    total_load = item_loads.agg(F.sum("item_load")).first()[0] or 0
    n_blocks = estimate_task_count(pairs.sparkSession, total_load, size.load / 2)
    blocked_pairs = pairs.withColumn("block", hash_to_block("item_id", n_blocks))
    block_cost = F.sum(1 + col("user_load") + col("item_load") / PAIRS_PER_BATCH)
    splits = blocked_pairs.groupBy("block").agg(
        ceil(block_cost / size.load).alias("n_splits")
    )
    tile = col("block") + (n_blocks + 1) * hash_to_block("user_id", "n_splits")
    tiled_pairs = lookup_join(blocked_pairs, splits, "block").select(
        "user_id", "item_id", lit(0).alias("cell"), tile.alias("tile")
    )

    id_type = neighbor_id_type(pairs, sides)
    code = supply.code
    moments = supply.moments.at if ITEM in sides and supply.moments else None

    def kernel(tile: Tile) -> Iterator[pa.RecordBatch]:
        if "similarities" in tile:
            neighbors_by_side = {ITEM: [_nearest_by_similarities(tile, k)]}
        else:
            scorer = PairScorer(**tile, unfold=code.unfold, moments=moments)
            neighbors_by_side = {
                USER: scorer.nearest_users(k),
                ITEM: scorer.nearest_items(k),
            }
        for side in sides:
            for neighbors in neighbors_by_side[side]:
                yield to_voter_rows(
                    tile["pairs"], side, neighbors, counts, id_type == "string"
                )

    tiling = supply.stock(
        Tiling({"pairs": tiled_pairs}, n_blocks), "pairs", "pairs", sides
    )
    return tiling.map(kernel, voter_schema(pairs, sides))


def voter_schema(pairs: DataFrame, sides: Sequence[str]) -> str:
    """Return the output schema of `to_voter_rows` as a DDL string."""
    return (
        f"side string, {get_schema_ddl(pairs, 'user_id', 'item_id')}, "
        f"rank int, neighbor_id {neighbor_id_type(pairs, sides)}, similarity double, residual double"
    )


def neighbor_id_type(pairs: DataFrame, sides: Sequence[str]) -> str:
    """Return the id type shared by all `sides`, or string if their types differ."""
    types = {get_column_type(pairs, f"{side}_id") for side in sides}
    return types.pop() if len(types) == 1 else "string"


def _with_weights(code: RatingCode, moments: ItemMoments, tile: Tile) -> Tile:
    packs = tile["raters"]
    lengths, item_ids, ratings = code.unfold(packs)
    offsets = np.append(0, lengths.cumsum()).astype(np.int32)

    def normalize_ratings(center: np.ndarray, norm: np.ndarray) -> np.ndarray:
        return np.divide(
            ratings - center, norm, out=np.zeros(len(ratings)), where=norm > 0
        )

    entries = {
        "item_id": item_ids,
        "user_weight": normalize_ratings(
            *(column_to_numpy(packs, c).repeat(lengths) for c in ("center", "norm"))
        ),
        "item_weight": normalize_ratings(*moments.at(item_ids)),
    }
    arrays = (pa.ListArray.from_arrays(offsets, values) for values in entries.values())
    raters = pa.StructArray.from_arrays(
        [packs.field("user_id"), *arrays], ["user_id", *entries]
    )
    return {**tile, "raters": raters}


def to_voter_rows(
    pairs: pa.StructArray,
    side: str,
    neighbors: Neighbors,
    counts: Sequence[int],
    as_text: bool,
) -> pa.RecordBatch:
    """Return one row per pair and neighbour, or per pair and rank range if `counts` is given."""
    user_ids = pairs.field("user_id")
    item_ids = pairs.field("item_id")
    pair_indices, ranks, neighbor_ids, similarity, residual = neighbors
    if counts:
        starts = np.flatnonzero(np.isin(ranks - 1, [0, *counts]))
        weighted_sums = np.add.reduceat(similarity * residual, starts)
        similarity = np.add.reduceat(np.abs(similarity), starts)
        residual = weighted_sums / np.where(similarity > 0, similarity, 1)
        pair_indices = pair_indices[starts]
        ranks = ranks[starts]
        neighbor_ids = neighbor_ids.take(starts)
    return pa.record_batch(
        {
            "side": pa.repeat(side, len(pair_indices)),
            "user_id": user_ids.take(pair_indices),
            "item_id": item_ids.take(pair_indices),
            "rank": ranks,
            "neighbor_id": neighbor_ids.cast(
                pa.string() if as_text else pairs.field(f"{side}_id").type
            ),
            "similarity": similarity + 0.0,
            "residual": residual,
        }
    )


def _nearest_by_similarities(tile: Tile, k: int) -> Neighbors:
    # Dot products with one-hot vectors reproduce the precomputed similarities.
    *id_arrays, values = flatten_list_columns(
        tile["similarities"], "item_id", "neighbor_id", "units"
    )
    precomputed = SparseEntries(
        *id_arrays, pa.array(values.to_numpy() / SIMILARITY_SCALE)
    )
    neighbor_ids = pc.unique(precomputed.other)
    one_hot = SparseEntries(
        neighbor_ids, neighbor_ids, pa.repeat(1.0, len(neighbor_ids))
    )
    residual_entries = SparseEntries(
        *flatten_list_columns(tile["histories"], "item_id", "user_id", "item_residual")
    )
    pair_ids = tile["pairs"].field("item_id"), tile["pairs"].field("user_id")
    scorer = NeighborScorer(
        *map(pc.unique, pair_ids), precomputed, one_hot, residual_entries
    )
    pair_indices, ranks, neighbor_indices, similarity, residual = scorer.nearest(
        *pair_ids, k
    )
    return (
        pair_indices,
        ranks,
        scorer.voters.take(neighbor_indices),
        similarity,
        residual,
    )
