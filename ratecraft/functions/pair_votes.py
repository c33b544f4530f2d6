"""Vectorised nearest-neighbour search for all user-item pairs in a tile, from raw ratings.

For a pair of user `u` and item `i`, every user-user and item-item similarity term comes from a
rater of `i` who also rated an item `j` in `u`'s history. The raters' ratings and the users'
histories are therefore joined once on the key (`i`, `j`), called a *link*, and both searches
aggregate the same matches.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratecraft.functions.arrays import (
    ENTRIES_PER_CHUNK,
    SparseRows,
    top_k_per_group,
    column_to_numpy,
    chunk_slices,
    lookup_indices,
    find_sparse_matches,
)
from ratecraft.functions.voting import SIMILARITY_SCALE

FlattenFn = Callable[[pa.StructArray], tuple[np.ndarray, pa.Array, np.ndarray]]
MomentsFn = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
# Parallel arrays: pair index, rank, neighbour id, similarity and residual.
Neighbors = tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray, np.ndarray]


class Owners(NamedTuple):
    """User or item centres and norms, sorted by id so ties broken by index favour the lower id."""

    ids: pa.Array
    center: np.ndarray
    norm: np.ndarray

    @classmethod
    def of(
        cls, ids: pa.Array, center: np.ndarray, norm: np.ndarray
    ) -> tuple["Owners", np.ndarray]:
        """Deduplicate `ids` and return the new instance with each input id's index in it."""
        unique_ids = pc.unique(ids).sort()
        indices = lookup_indices(ids, unique_ids)
        moments = np.empty((2, len(unique_ids)))
        moments[:, indices] = center, np.where(norm > 0, norm, np.inf)
        return cls(unique_ids, *moments), indices

    def residuals(self, places: np.ndarray, ratings: np.ndarray) -> np.ndarray:
        return ratings - self.center[places]

    def weights(self, places: np.ndarray, ratings: np.ndarray) -> np.ndarray:
        return self.residuals(places, ratings) / self.norm[places]


class PairScorer:
    """Finds the user-based and item-based neighbours for the `pairs` in a tile.

    Args:
        histories: Packed ratings of the pairs' users. Item-based search requires `item_center` and
            `item_norm` per rating unless `moments` is given.
        raters: Packed ratings of every user who rated one of the pairs' items.
        items: The pairs' items. Like all packed rows, each has its own `center` and `norm`.
        unfold: Returns the lengths of packed rows and their flattened item ids and ratings.
        moments: Returns the centres and norms for the given item ids.
    """

    def __init__(
        self,
        pairs: pa.StructArray,
        histories: pa.StructArray,
        raters: pa.StructArray,
        items: pa.StructArray,
        unfold: FlattenFn,
        moments: MomentsFn | None = None,
    ):
        def get_item_moment(name: str) -> np.ndarray:
            if histories.type.get_field_index(f"item_{name}") < 0:
                return np.full(len(all_item_ids), np.nan)
            history_values = histories.field(f"item_{name}").flatten().to_numpy()
            return np.concatenate([history_values, column_to_numpy(items, name)])

        def index_users(packed_rows: pa.StructArray) -> tuple[Owners, np.ndarray]:
            user_moments = column_to_numpy(packed_rows, "center"), column_to_numpy(
                packed_rows, "norm"
            )
            return Owners.of(packed_rows.field("user_id"), *user_moments)

        lengths, item_ids, ratings = unfold(histories)
        all_item_ids = pa.concat_arrays(
            [item_ids, items.field("item_id").cast(item_ids.type)]
        )
        if moments:
            unique_ids = pa.array(
                np.unique(all_item_ids.to_numpy(), return_counts=True)[0]
            )
            center, norm = moments(unique_ids)
            self._items = Owners(unique_ids, center, np.where(norm > 0, norm, np.inf))
            columns = lookup_indices(all_item_ids, unique_ids)
        else:
            self._items, columns = Owners.of(
                all_item_ids, *map(get_item_moment, ("center", "norm"))
            )
        users, indices = index_users(histories)
        by_user = SparseRows(
            len(users.ids), indices.repeat(lengths), columns[: len(ratings)], ratings
        )

        # Join each pair to its user's full rating history.
        user_idx = lookup_indices(pairs.field("user_id"), users.ids)
        self._item = lookup_indices(pairs.field("item_id"), self._items.ids).astype(
            np.int64
        )
        entries, self._lengths = by_user.entries(user_idx)
        self._bounds = np.append(0, self._lengths.cumsum())
        self._rated = by_user.columns[entries]
        self._ratings = by_user.values[entries]
        self._weights = users.weights(user_idx.repeat(self._lengths), self._ratings)
        join_keys = pa.array(
            self._item.repeat(self._lengths) << 32 | self._rated
        ).dictionary_encode()
        self._links = join_keys.indices.to_numpy()
        self._n_links = len(join_keys.dictionary)

        # `_seats` holds the candidate neighbours: one entry per (target item, rater).
        # Sorting makes each rater's ratings contiguous.
        raters = raters.sort(by="user_id")
        lengths, item_ids, ratings = unfold(raters)
        self._raters, indices = index_users(raters)
        columns = lookup_indices(item_ids, self._items.ids)
        valid_idx = np.flatnonzero(columns >= 0)
        rows = indices.repeat(lengths)[valid_idx]
        columns = columns[valid_idx]
        is_target = np.bincount(self._item, minlength=len(self._items.ids)) > 0
        target_idx = np.flatnonzero(is_target[columns])
        candidates = (
            columns[target_idx],
            rows[target_idx],
            ratings[valid_idx[target_idx]],
        )
        self._seats = SparseRows(len(self._items.ids), *candidates)
        self._seat_item = np.arange(len(self._items.ids)).repeat(self._seats.lengths)

        counts = np.bincount(rows, minlength=len(self._raters.ids))
        lengths = counts[self._seats.columns]
        candidate_idx = np.arange(len(lengths)).repeat(lengths)
        entries = (counts.cumsum()[self._seats.columns] - lengths.cumsum()).repeat(
            lengths
        )
        entries += np.arange(len(entries))
        probe_keys = (self._seat_item << 32).repeat(lengths) | columns[entries]
        matched, key_idx = find_sparse_matches(
            probe_keys, join_keys.dictionary.to_numpy()
        )
        # Sort matches by candidate and item so sums don't depend on the order within a packed row.
        candidate_idx = candidate_idx[matched]
        entries = entries[matched]
        order = np.argsort(candidate_idx << 32 | columns[entries])
        entries = entries[order]
        self._matches = (
            key_idx[order],
            candidate_idx[order],
            columns[entries],
            ratings[valid_idx[entries]],
        )

    def nearest_users(self, k: int) -> Iterator[Neighbors]:
        """For each pair, yield the `k` raters of its item who are most similar to its user."""
        (key_idx, candidate_idx, _, ratings), candidates = self._matches, self._seats
        weights = self._raters.weights(candidates.columns[candidate_idx], ratings)
        offsets = candidate_idx - candidates.bounds[self._seat_item[candidate_idx]]
        by_key = SparseRows(self._n_links, key_idx, offsets, weights)
        n_terms = np.add.reduceat(by_key.lengths[self._links], self._bounds[:-1])
        for chunk in chunk_slices(
            n_terms + candidates.lengths[self._item], ENTRIES_PER_CHUNK
        ):
            history_slice = slice(self._bounds[chunk.start], self._bounds[chunk.stop])
            slots, terms = by_key.scaled(
                self._links[history_slice],
                self._weights[history_slice] * SIMILARITY_SCALE,
            )
            entries, lengths = candidates.entries(self._item[chunk])
            slots += (lengths.cumsum() - lengths).repeat(n_terms[chunk])
            scores = np.rint(np.bincount(slots, terms, len(entries)))
            pair_idx, rank, top_idx = top_k_per_group(scores, lengths, k)
            neighbors = (
                candidates.columns[entries[top_idx]],
                candidates.values[entries[top_idx]],
            )
            yield _gather_neighbors(
                chunk.start + pair_idx, rank, scores[top_idx], self._raters, *neighbors
            )

    def nearest_items(self, k: int) -> Iterator[Neighbors]:
        """For each pair, yield the `k` items its user rated that are most similar to its item."""
        key_idx, candidate_idx, rated_items, ratings = self._matches
        target_weights = (
            self._items.weights(self._seat_item, self._seats.values) * SIMILARITY_SCALE
        )
        terms = target_weights[candidate_idx] * self._items.weights(
            rated_items, ratings
        )
        scores_by_key = np.rint(np.bincount(key_idx, terms, self._n_links))
        for chunk in chunk_slices(self._lengths, ENTRIES_PER_CHUNK):
            history_slice = slice(self._bounds[chunk.start], self._bounds[chunk.stop])
            scores = scores_by_key[self._links[history_slice]]
            pair_idx, rank, top_idx = top_k_per_group(scores, self._lengths[chunk], k)
            neighbors = (
                self._rated[history_slice][top_idx],
                self._ratings[history_slice][top_idx],
            )
            yield _gather_neighbors(
                chunk.start + pair_idx, rank, scores[top_idx], self._items, *neighbors
            )


def _gather_neighbors(
    pair_idx: np.ndarray,
    rank: np.ndarray,
    scaled_similarity: np.ndarray,
    entities: Owners,
    places: np.ndarray,
    ratings: np.ndarray,
) -> Neighbors:
    similarity = scaled_similarity / SIMILARITY_SCALE
    return (
        pair_idx,
        rank,
        entities.ids.take(places),
        similarity,
        entities.residuals(places, ratings),
    )
