"""Neighbourhood scores for one panel of items: user and item means plus sparse k-NN offsets.

A user and an item are *linked* if someone has rated both that item and one of the user's non-hub
items. For unlinked pairs, only hubs can produce non-zero user-user or item-item similarities.
"""

from collections.abc import Mapping, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratecraft.functions.arrays import (
    SparseRows,
    column_to_numpy,
    chunk_slices,
    lookup_indices,
    ranks_within_groups,
    flatten_list_columns,
)
from ratecraft.functions.feature_index import BLOCK_SIZE
from ratecraft.functions.scores import NEUTRAL_RATING
from ratecraft.functions.vote_bounds import CoRatingPaths, UserOffsetBounds
from ratecraft.functions.voting import (
    SIMILARITY_SCALE,
    SparseEntries,
    average_top_k_residuals,
)

VALUES_PER_BATCH = 4_000_000
VOTES_PER_BATCH = 1 << 14
WIDTH_GROWTH = 1.4


class NeighborhoodIndex:
    """Index built once from the ratings in `panel_data` and reused to score all users.

    Items must have `item_mean`, `item_known` and `lifts`. Users must have `user_mean`,
    `user_known` and the columns added by `routing.with_histories`.
    """

    def __init__(
        self,
        panel_data: Mapping[str, pa.StructArray],
        alpha: float,
        k: int,
        hubs: Sequence,
    ):
        items = panel_data["candidates"]
        item_ids = items.field("item_id")
        self.alpha = alpha
        self.k = k
        self.n_items = len(items)
        self.means = column_to_numpy(items, "item_mean")
        self.known = column_to_numpy(items, "item_known")
        self.lifts = (
            items.field("lifts").flatten().to_numpy().reshape(len(items), -1).T.copy()
        )
        if "similarities" in panel_data:
            *id_columns, similarities = flatten_list_columns(
                panel_data["similarities"], "item_id", "neighbor_id", "units"
            )
            precomputed = SparseEntries(
                *id_columns, pa.array(similarities.to_numpy() / SIMILARITY_SCALE)
            )
            self.axes = pc.unique(precomputed.other).sort()
            self.links = precomputed.by_other(self.axes, item_ids)
        else:
            ratings = SparseEntries(
                *flatten_list_columns(
                    panel_data["raters"], "user_id", "item_id", "item_weight"
                )
            )
            self.axes = pc.unique(ratings.other).sort()
            self.links, path_links = _item_similarities(ratings, self.axes, item_ids)
        self.links.values = np.rint(self.links.values * SIMILARITY_SCALE)

        self.is_hub = np.asarray(pc.is_in(self.axes, pa.array(hubs, self.axes.type)))
        self.hub_axes = np.flatnonzero(self.is_hub)
        self.hub_links = self.links.dense(self.hub_axes, len(items))
        self.voters = RaterIndex(panel_data, self) if alpha else None
        self.breadth = max(len(items), self.voters.width // 3 if self.voters else 0)
        if rater_index := self.voters:
            paths = _build_co_rating_paths(panel_data, path_links)
            self.shift_bounds = UserOffsetBounds(
                paths, rater_index.ballots, rater_index.hub_groups, k
            )

    def demands(self, users: pa.StructArray) -> np.ndarray:
        """Return the maximum number of array elements that `meet` needs for each user."""
        lengths = pc.list_value_length(users.field("rated")).to_numpy().astype(np.int64)
        n_links = np.minimum(lengths * self.n_items, len(self.links.values))
        return np.maximum(n_links, self.breadth)

    def meet(self, users: pa.StructArray) -> "NeighborScores":
        return NeighborScores(self, users)

    def matrix(self, users: pa.StructArray) -> np.ndarray:
        """Return the full score matrix, with a row per user and a column per item."""
        scores = (
            self.alpha * column_to_numpy(users, "user_mean")[:, None]
            + (1 - self.alpha) * self.means
        )
        for chunk in chunk_slices(self.demands(users), VALUES_PER_BATCH):
            scores[chunk] += (1 - self.alpha) * self.meet(
                users[chunk]
            ).all_item_shifts()
        if self.voters:
            scores += self.alpha * self.voters.all_shifts(History.of(users, self))
        scores[~column_to_numpy(users, "user_known")] = scores[:, ~self.known] = (
            NEUTRAL_RATING
        )
        return scores


class History(NamedTuple):
    """Ratings of a batch of users (rows), mapped to index axes and sorted by row, then item id."""

    lengths: np.ndarray
    row: np.ndarray
    axis: np.ndarray
    weight: np.ndarray
    residual: np.ndarray

    @classmethod
    def of(cls, users: pa.StructArray, index: NeighborhoodIndex) -> "History":
        rated = users.field("rated")
        axis = lookup_indices(rated.flatten(), index.axes)
        values = (
            users.field(name).flatten() for name in ("user_weight", "item_residual")
        )
        columns = pc.list_parent_indices(rated), axis, *values
        lengths = pc.list_value_length(rated).to_numpy()
        return cls(lengths, *(np.asarray(column)[axis >= 0] for column in columns))

    def at_hubs(self, values: np.ndarray, hub_axes: np.ndarray) -> np.ndarray:
        """Pivot `values` into a dense hub-by-user matrix, filling missing entries with 0."""
        matrix = np.zeros((len(hub_axes), len(self.lengths)))
        hub_rows, entries = np.nonzero(self.axis == hub_axes[:, None])
        matrix[hub_rows, self.row[entries]] = values[entries]
        return matrix


class NeighborScores:
    """Neighbourhood scores for a batch of users (rows) and the items (columns) of an index.

    The item-based component is aggregated over the links up front. The user-based component is far
    more expensive, so `bounds` substitutes an upper bound and `values` computes it on demand.
    """

    def __init__(self, index: NeighborhoodIndex, users: pa.StructArray):
        self._index = index
        self._history = History.of(users, index)
        self._known = column_to_numpy(users, "user_known")
        self._own_parts = index.alpha * column_to_numpy(users, "user_mean")
        self._stances = np.minimum(
            column_to_numpy(users, "stance"), len(index.lifts) - 1
        )

        # With at most k ratings, all are neighbours, so hub terms can be added per pair later.
        lengths, row, axis, weight, residual = self._history
        is_deferred = index.is_hub[axis] & (lengths <= index.k)[row]
        self._hub_counts = self._history.at_hubs(is_deferred, index.hub_axes)
        self._hub_residuals = self._history.at_hubs(
            is_deferred * residual, index.hub_axes
        )
        row, axis, weight, residual = (
            arr[~is_deferred] for arr in (row, axis, weight, residual)
        )

        entries, counts = index.links.entries(axis)
        pairs = (row * index.n_items).repeat(counts) + index.links.columns[entries]
        similarities = index.links.values[entries]
        self._walk = pairs, entries, (weight * ~index.is_hub[axis]).repeat(counts)
        self.linked = np.zeros((len(users), index.n_items), bool)
        if lengths.max() <= index.k:
            self.linked.ravel()[pairs] = True
        else:
            self.linked.ravel()[pairs[~index.is_hub[axis].repeat(counts)]] = True
            similarities *= _nearest_neighbor_mask(
                pairs, similarities, lengths[row].repeat(counts), index.k
            )
        self._totals = np.bincount(
            pairs, similarities * residual.repeat(counts), self.linked.size
        )
        self._weights = np.bincount(pairs, np.abs(similarities), self.linked.size)

    @property
    def block_bounds(self) -> np.ndarray:
        """Upper bound on each user's scores in each item block."""
        return np.fmax.reduce(self._ceilings, axis=2)

    def bounds_within(self, rows: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        """Return per-item upper bounds, with one row per requested (user, block) pair."""
        return self._ceilings[rows, blocks]

    def bounds(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        return self._ceilings.take(rows * self._ceilings[0].size + columns)

    def values(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        index = self._index
        scores = self._without_users[rows, columns]
        if index.voters:
            scores += index.alpha * index.voters.shifts(self._history, rows, columns)
        return np.where(
            self._known[rows] & index.known[columns], scores, NEUTRAL_RATING
        )

    def all_item_shifts(self) -> np.ndarray:
        shape = self.linked.shape
        hub_links = self._index.hub_links
        totals = self._totals.reshape(shape) + self._hub_residuals.T @ hub_links
        weights = self._weights.reshape(shape) + self._hub_counts.T @ np.abs(hub_links)
        return totals / np.maximum(weights, 1)

    @cached_property
    def _without_users(self) -> np.ndarray:
        """Scores excluding the user-based offset, valid for known users and items."""
        index = self._index
        return self._own_parts[:, None] + (1 - index.alpha) * (
            index.means + self.all_item_shifts()
        )

    @cached_property
    def _ceilings(self) -> np.ndarray:
        """Upper bounds indexed by user, block and item; the last block is padded with NaN."""
        index, n_users = self._index, len(self._known)
        padded_bounds = np.full(
            (n_users, -(-index.n_items // BLOCK_SIZE) * BLOCK_SIZE), np.nan
        )
        bounds = padded_bounds[:, : index.n_items]
        bounds[:] = self._without_users
        if index.voters:
            item_bounds = np.where(
                self.linked, index.lifts[1], index.lifts[self._stances]
            )
            hub_weights = self._history.at_hubs(self._history.weight, index.hub_axes)
            link_bounds = index.shift_bounds.of_users(hub_weights, *self._walk)
            bounds += index.alpha * np.fmin(item_bounds, link_bounds)
        bounds[~self._known] = bounds[:, ~index.known] = NEUTRAL_RATING
        return padded_bounds.reshape(n_users, -1, BLOCK_SIZE)


class RaterIndex:
    """Index of the users who rated a panel's items, used for user-based k-NN scoring."""

    def __init__(
        self, panel_data: Mapping[str, pa.StructArray], index: NeighborhoodIndex
    ):
        residuals = SparseEntries(
            *flatten_list_columns(
                panel_data["ballots"], "user_id", "item_id", "user_residual"
            )
        )
        rater_vectors = SparseEntries(
            *flatten_list_columns(
                panel_data["raters"], "user_id", "item_id", "user_weight"
            )
        )
        # Sort raters by id so that positional tie-breaking favours the lower id. Two sentinel
        # raters serve as padding: one with similarity 0, and one that ranks below any real rater.
        rater_ids = pc.unique(residuals.entity).sort()
        self.width, self._k = len(rater_ids) + 2, index.k
        self._is_hub = index.is_hub
        self._hub_axes = index.hub_axes
        self._groups = rater_vectors.by_other(index.axes, rater_ids)
        self._groups.values *= SIMILARITY_SCALE
        self.hub_groups = self._groups.dense(index.hub_axes, self.width)
        self.ballots = residuals.by_other(
            panel_data["candidates"].field("item_id"), rater_ids
        )
        self._dots = np.zeros((0, self.width))
        self._dots_of = None
        self._filled = []

        lengths = np.maximum(self.ballots.lengths, 1)
        exponents = np.ceil(np.log(lengths / self._k) / np.log(WIDTH_GROWTH)).clip(
            min=-1
        )
        self._widths = np.maximum(self._k * WIDTH_GROWTH**exponents, lengths).astype(
            np.intp
        )
        self._lines = np.zeros(index.n_items, np.intp)
        self._sheets = {width: self._sheet(width) for width in np.unique(self._widths)}

    def shifts(
        self, history: History, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        """Compute each pair's offset from the user's mean using the item's `k` nearest raters."""
        self._fill_dots(history)
        hub_weights = history.at_hubs(history.weight, self._hub_axes)
        offsets = np.empty(len(rows))
        widths = self._widths[columns]
        for width, (bucket_raters, bucket_residuals) in self._sheets.items():
            bucket, batch_size = np.flatnonzero(widths == width), max(
                VOTES_PER_BATCH // width, 1
            )
            for pairs in (
                bucket[start : start + batch_size]
                for start in range(0, len(bucket), batch_size)
            ):
                user_rows = rows[pairs, None]
                item_rows = self._lines[columns[pairs]]
                raters = bucket_raters[item_rows]
                similarities = self._dots.take(user_rows * self.width + raters)
                for user_weights, rater_weights in zip(hub_weights, self.hub_groups):
                    similarities += user_weights[user_rows] * rater_weights.take(raters)
                offsets[pairs] = self._vote_by_row(
                    np.rint(similarities, out=similarities), bucket_residuals[item_rows]
                )
        return offsets

    def all_shifts(self, history: History) -> np.ndarray:
        """Compute the user-based offset for every user (row) and item (column)."""
        n_users = len(history.lengths)
        hub_weights = history.at_hubs(history.weight, self._hub_axes)
        similarities = np.empty((self.width, n_users), np.int32)
        for chunk in chunk_slices(np.full(n_users, self.width), VALUES_PER_BATCH // 8):
            in_chunk = (history.row >= chunk.start) & (history.row < chunk.stop)
            flat_indices, products = self._products(history, in_chunk)
            dots = hub_weights[:, chunk].T @ self.hub_groups
            np.add.at(dots.ravel(), flat_indices - chunk.start * self.width, products)
            similarities[:, chunk] = np.rint(dots, out=dots).T
        offsets = np.zeros((len(self.ballots.lengths), n_users))
        for item in np.flatnonzero(self.ballots.lengths):
            raters, residuals = self.ballots.row(item)
            offsets[item] = average_top_k_residuals(
                similarities[raters].T, residuals, self._k
            )
        return offsets.T

    def _fill_dots(self, history: History) -> None:
        """Cache this batch's non-hub dot products, clearing only the previous batch's entries."""
        if history is self._dots_of:
            return
        self._dots.ravel()[self._filled] = 0
        if len(self._dots) < len(history.lengths):
            self._dots = np.zeros((len(history.lengths), self.width))
            self._dots[:, -1] = -2 * SIMILARITY_SCALE
        self._filled, products = self._products(history, True)
        np.add.at(self._dots.ravel(), self._filled, products)
        self._dots_of = history

    def _products(
        self, history: History, mask: np.ndarray | bool
    ) -> tuple[np.ndarray, ...]:
        """Return flat indices into the user-rater matrix and their non-hub similarity terms."""
        entries = np.flatnonzero(mask & ~self._is_hub[history.axis])
        axes = history.axis[entries]
        raters, products = self._groups.scaled(axes, history.weight[entries])
        starts = history.row[entries] * self.width
        return starts.repeat(self._groups.lengths[axes]) + raters, products

    def _sheet(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Build padded rater and residual matrices with one row per item in this width bucket."""
        items = np.flatnonzero(self._widths == width)
        self._lines[items] = np.arange(len(items))
        entries, counts = self.ballots.entries(items)
        raters = np.full(
            (len(items), width), self.width - (1 if width > self._k else 2)
        )
        residuals = np.zeros(raters.shape)
        is_valid = np.arange(width) < counts[:, None]
        raters[is_valid] = self.ballots.columns[entries]
        residuals[is_valid] = self.ballots.values[entries]
        return raters, residuals

    def _vote_by_row(
        self, similarities: np.ndarray, residuals: np.ndarray
    ) -> np.ndarray:
        width = similarities.shape[1]
        if width > self._k:
            sort_keys = similarities - np.arange(width) / (1 << width.bit_length())
            similarities *= (
                sort_keys >= np.partition(sort_keys, -self._k, axis=1)[:, [-self._k]]
            )
        return np.einsum("ij,ij->i", similarities, residuals) / np.maximum(
            np.abs(similarities).sum(axis=1), 1
        )


def _item_similarities(
    ratings: SparseEntries, axes: pa.Array, item_ids: pa.Array
) -> tuple[SparseRows, np.ndarray]:
    """Compute sparse similarities between the `axes` (rows) and `item_ids` that share a rater.

    Also return the link index of each path. A path pairs a rating with one of its rater's items.
    """
    users = pc.unique(ratings.entity)
    user_items = ratings.by_entity(users, item_ids)
    user_rows = lookup_indices(ratings.entity, users)
    columns, products = user_items.scaled(user_rows, ratings.value.to_numpy())
    starts = lookup_indices(ratings.other, axes).astype(np.int64) * len(item_ids)
    links, path_links = np.unique(
        starts.repeat(user_items.lengths[user_rows]) + columns, return_inverse=True
    )
    similarities = np.bincount(path_links, products) + 0.0
    return (
        SparseRows(len(axes), *np.divmod(links, len(item_ids)), similarities),
        path_links,
    )


def _build_co_rating_paths(
    panel_data: Mapping[str, pa.StructArray], path_links: np.ndarray
) -> CoRatingPaths:
    """Attach user weights and residuals to the paths from `_item_similarities`, in order."""
    rater_ids, weights = flatten_list_columns(
        panel_data["raters"], "user_id", "user_weight"
    )
    users = pc.unique(rater_ids)
    residual_columns = flatten_list_columns(
        panel_data["ballots"], "user_id", "item_id", "user_residual"
    )
    residuals = SparseEntries(*residual_columns).by_entity(
        users, panel_data["candidates"].field("item_id")
    )
    entries, counts = residuals.entries(lookup_indices(rater_ids, users))
    return CoRatingPaths(
        path_links, weights.to_numpy().repeat(counts), residuals.values[entries]
    )


def _nearest_neighbor_mask(
    pairs: np.ndarray, similarities: np.ndarray, n_candidates: np.ndarray, k: int
) -> np.ndarray:
    """Return a mask of the entries that rank in the top `k` of their pair's `n_candidates`.

    Each pair's candidate neighbours must be in id order. Omitted candidates have similarity 0.
    """
    is_positive = similarities > 0
    is_negative = similarities < 0
    n_positive = np.bincount(pairs, is_positive)[pairs]
    n_negative = np.bincount(pairs, is_negative)[pairs]
    # Positive similarities can fill all k slots; negative ones only get those left after the zeros.
    n_slots = np.where(is_positive, k, k - n_candidates + n_negative)
    in_top_k = np.where(is_positive, n_positive, n_negative) <= n_slots
    to_rank = np.flatnonzero(~in_top_k & (n_slots > 0) & (similarities != 0))
    sort_keys = (pairs[to_rank] << 32) - similarities[to_rank].astype(np.int64)
    to_rank = to_rank[np.argsort(sort_keys, kind="stable")]
    in_top_k[to_rank] = ranks_within_groups(pairs[to_rank]) < n_slots[to_rank]
    return in_top_k
