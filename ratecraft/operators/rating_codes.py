"""Compact binary encoding of (item, rating) pairs for vectors replicated across many tiles."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    arrays_zip,
    col,
    inline,
    lit,
    lpad,
    unhex,
    zip_with,
)
from pyspark.sql.types import IntegralType

MAX_LEVELS = 1024
MAX_WIDTH = 7
# At 24 bytes per item, this keeps the item moments broadcast under 50 MB.
MAX_SHARED_ITEMS = 2_000_000


@dataclass(frozen=True)
class RatingCode:
    """Lossless encoding of an item id and a level of the rating `scale` as a single integer.

    Each code takes `width` bytes. A width of 0 disables encoding, which is the fallback for string
    ids, very wide id ranges, and ratings that are not on a discrete scale.
    """

    first_id: int = 0
    scale: tuple[float, ...] = ()
    width: int = 0

    @classmethod
    def of(cls, vectors: DataFrame) -> "RatingCode":
        """Infer the narrowest encoding for vectors with parallel `item_id` and `rating` arrays."""
        if not isinstance(vectors.schema["item_id"].dataType.elementType, IntegralType):
            return cls()
        ratings = vectors.select(inline(arrays_zip("item_id", "rating")))
        levels = ratings.groupBy("rating").agg(F.min("item_id"), F.max("item_id"))
        levels = levels.orderBy("rating").limit(MAX_LEVELS + 1).collect()
        if not 0 < len(levels) <= MAX_LEVELS or levels[0].rating is None:
            return cls()
        scale, min_ids, max_ids = zip(*levels)
        width = (((max(max_ids) - min(min_ids) + 1) * len(scale)).bit_length() + 7) // 8
        return cls(min(min_ids), scale, width) if width <= MAX_WIDTH else cls()

    def columns(self) -> list[Column]:
        """Return the column expressions that encode a vector's `item_id` and `rating` arrays."""
        if not self.width:
            return [col("item_id"), col("rating")]

        def encode_hex(item_id: Column, rating: Column) -> Column:
            level = array_position(lit(list(self.scale)), rating) - 1
            code = (item_id.cast("bigint") - self.first_id) * len(self.scale) + level
            return lpad(F.hex(code), 2 * self.width, "0")

        return [
            unhex(array_join(zip_with("item_id", "rating", encode_hex), "")).alias(
                "codes"
            )
        ]

    def unfold(
        self, vectors: pa.StructArray
    ) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        """Decode the output of `columns` into vector lengths and flattened item ids and ratings."""
        if not self.width:
            items = vectors.field("item_id")
            ratings = vectors.field("rating")
            return (
                items.value_lengths().to_numpy(),
                items.flatten(),
                ratings.flatten().to_numpy(),
            )
        codes = vectors.field("codes")
        lengths = pc.binary_length(codes).to_numpy() // self.width
        padded = b"".join([*codes.to_pylist(), bytes(8)])
        words = np.ndarray(lengths.sum(), ">u8", padded, strides=self.width).astype(
            np.uint64
        )
        words >>= np.uint64(64 - 8 * self.width)
        levels = words.view(np.int64)
        ids = levels // len(self.scale)
        levels -= ids * len(self.scale)
        ids += self.first_id
        return lengths, pa.array(ids), np.array(self.scale)[levels]


@dataclass(frozen=True)
class ItemMoments:
    """Item centres and norms, broadcast to avoid shuffling them with every rating."""

    shared: Broadcast

    @classmethod
    def of(cls, items: DataFrame) -> "ItemMoments | None":
        """Broadcast `center` and `norm` by integer `item_id`, or return None if too large."""
        if items.count() > MAX_SHARED_ITEMS:
            return None
        table = items.select("item_id", "center", "norm").toArrow().sort_by("item_id")
        return cls(
            items.sparkSession.sparkContext.broadcast(
                [c.to_numpy() for c in table.columns]
            )
        )

    def at(self, ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Look up the centre and norm for each id. Duplicate ids are allowed."""
        (sorted_ids, center, norm), encoded_ids = (
            self.shared.value,
            ids.dictionary_encode(),
        )
        indices = sorted_ids.searchsorted(encoded_ids.dictionary.to_numpy())[
            encoded_ids.indices.to_numpy()
        ]
        return center[indices], norm[indices]
