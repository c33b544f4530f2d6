"""Nearest-neighbour search over one block of a hub (popular) item's raters, avoiding a full scan.

Raters who share another item with a user are found through that item. For all other raters,
similarity depends only on the hub item, so the best candidates are a prefix of the raters sorted
by hub item weight.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratecraft.functions.arrays import (
    SparseRows,
    top_k_per_group,
    top_k_indices,
    column_to_numpy,
    lookup_indices,
    sparse_product,
)
from ratecraft.functions.pair_votes import Owners, FlattenFn
from ratecraft.functions.voting import SIMILARITY_SCALE

HEAD_PER_NEIGHBOR = 4
# Round weights before sorting so that those differing only by floating-point noise count as tied.
LEVEL_DECIMALS = 13
# A scaled user weight below this magnitude rounds to zero similarity with any rater's weight.
MIN_CONTRIBUTION = 0.25


class HubRaterSearch:
    """Finds neighbours for the users in `histories` among the packed `raters` of a hub item."""

    def __init__(
        self,
        hub_id: pa.Scalar,
        histories: pa.StructArray,
        raters: pa.StructArray,
        unfold: FlattenFn,
    ):
        def build_vectors(packed_rows: pa.StructArray) -> tuple:
            lengths, item_ids, ratings = unfold(packed_rows)
            moments = column_to_numpy(packed_rows, "center"), column_to_numpy(
                packed_rows, "norm"
            )
            users, user_idx = Owners.of(packed_rows.field("user_id"), *moments)
            rows = user_idx.repeat(lengths)
            weights = users.weights(rows, ratings)
            is_hub = pc.equal(item_ids, hub_id).to_numpy(zero_copy_only=False)
            hub_values = np.zeros((2, len(users.ids)))
            hub_values[:, rows[is_hub]] = weights[is_hub], ratings[is_hub]
            mask = ~is_hub & (weights != 0)
            return users, hub_values, rows[mask], item_ids.filter(mask), weights[mask]

        self.users, (user_weights, _), *self._own = build_vectors(histories)
        self.raters, (self._weights, ratings), *self._theirs = build_vectors(raters)
        self.residuals = ratings - self.raters.center
        self._pulls = user_weights * SIMILARITY_SCALE
        self._list = (
            np.where(
                np.abs(self._pulls) < MIN_CONTRIBUTION, 0, np.sign(user_weights)
            ).astype(int)
            + 1
        )
        self._levels = np.outer([-1, 0, 1], self._weights).round(LEVEL_DECIMALS)

    def nearest(self, k: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield (user slice, top-k rater indices, scaled similarities), with one row per user."""
        n_raters = len(self._weights)
        k = min(k, n_raters)
        prefixes = np.argsort(-self._levels, kind="stable")[:, : HEAD_PER_NEIGHBOR * k]
        by_user, by_item = self._matrices(prefixes)
        last_rater, last_bound, next_bound = self._ends(prefixes)
        for chunk, row, rater_idx, dots in sparse_product(by_user, by_item):
            user_weights, list_idx = self._pulls[chunk], self._list[chunk]
            scores = np.rint(dots + user_weights[row] * self._weights[rater_idx])
            top_idx = top_k_per_group(scores, np.bincount(row), k)[2].reshape(-1, k)
            rater_idx = rater_idx[top_idx]
            scores = scores[top_idx]
            if prefixes.shape[1] < n_raters:
                # Raters past the prefix have a lower signed weight than its last entry, or tie
                # with it and have a higher id.
                last_score, next_score = (
                    np.rint(np.abs(user_weights) * bound[list_idx])
                    for bound in (last_bound, next_bound)
                )
                kth_score = scores[:, -1]
                has_no_next = np.isnan(next_score)
                wins_tiebreak = (kth_score == last_score) & (
                    rater_idx[:, -1] <= last_rater[list_idx]
                )
                is_exact = (kth_score > last_score) | wins_tiebreak & (
                    has_no_next | (kth_score > next_score)
                )
                for i in np.flatnonzero(~is_exact):
                    overlap_terms = by_item.scaled(*by_user.row(chunk.start + i))
                    all_scores = np.rint(
                        np.bincount(*overlap_terms, n_raters)
                        + user_weights[i] * self._weights
                    )
                    rater_idx[i] = top_k_indices(all_scores, np.arange(n_raters), k)
                    scores[i] = all_scores[rater_idx[i]]
            yield chunk, rater_idx, scores

    def _matrices(self, prefixes: np.ndarray) -> tuple[SparseRows, SparseRows]:
        """Build the user-item and item-rater matrices, adding each prefix as a zero-weight item."""
        (users, user_items, user_weights), (raters, rater_items, rater_weights) = (
            self._own,
            self._theirs,
        )
        items = pc.unique(user_items)
        n_users = len(self._list)
        dummy_items = len(items) + np.arange(len(prefixes)).repeat(prefixes.shape[1])
        by_user = SparseRows(
            n_users,
            np.append(users, np.arange(n_users)),
            np.append(lookup_indices(user_items, items), len(items) + self._list),
            np.append(user_weights * SIMILARITY_SCALE, np.zeros(n_users)),
        )
        by_item = SparseRows(
            len(items) + len(prefixes),
            np.append(lookup_indices(rater_items, items), dummy_items),
            np.append(raters, prefixes),
            np.append(rater_weights, np.zeros(prefixes.size)),
        )
        return by_user, by_item

    def _ends(self, prefixes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each prefix's last rater and upper bounds on its weight and the next lower one.

        The second bound is NaN if there is no lower weight.
        """
        last_rater = prefixes[:, -1]
        last_weight = self._levels[np.arange(len(last_rater)), last_rater]
        lower_weights = np.where(
            self._levels < last_weight[:, None], self._levels, np.nan
        )
        epsilon = 10.0**-LEVEL_DECIMALS
        return (
            last_rater,
            last_weight + epsilon,
            np.fmax.reduce(lower_weights, axis=1) + epsilon,
        )
