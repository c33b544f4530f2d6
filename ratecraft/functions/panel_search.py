"""Exhaustive scoring and top-k search over the blended scores of one panel of items.

The search is a threshold algorithm. Item blocks, and the user-item pairs within them, are visited
in descending order of upper bound. Each pair's bound is tightened incrementally, and its
neighbourhood score is computed only if that bound still beats the last entry of the top-k list.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratecraft.functions.arrays import (
    column_to_numpy,
    chunk_slices,
    lookup_indices,
    ranks_within_groups,
)
from ratecraft.functions.feature_index import BLOCK_SIZE, FeatureIndex, block_maxima
from ratecraft.functions.scores import (
    BOUND_TOLERANCE,
    MAX_RATING,
    MIN_RATING,
    NEUTRAL_RATING,
)
from ratecraft.functions.vote_index import VALUES_PER_BATCH, NeighborhoodIndex

MAX_USERS_PER_BATCH = 256
MAX_SCORE_LEVEL = 1 << 42
INITIAL_BLOCKS = 6
INITIAL_PAIRS_PER_RANK = 3
SEARCH_GROWTH_FACTOR = 3


class TopKLists:
    """Running top-k lists for a batch of users (rows), each with a `size` and optional `last` score.

    Pairs are ranked by an integer sort key (see `merits`): rounded score first, then `precedence`.
    """

    def __init__(self, users: pa.StructArray, precedence: np.ndarray, decimals: int):
        self.sizes = column_to_numpy(users, "size")
        self.precedence = precedence
        self._scale = 10.0**decimals
        self.rows = self.columns = np.zeros(0, np.intp)
        self.scores = np.zeros(0)
        self.n_bounded = self.n_scored = 0
        thresholds = self.merits(column_to_numpy(users, "last"), len(precedence) - 1)
        self.bars = np.where(
            users.field("last").is_valid(), thresholds, np.iinfo(np.int64).min
        )

    def merits(self, scores: np.ndarray, precedence: np.ndarray | int) -> np.ndarray:
        levels = np.fmin(
            np.fmax(np.rint(scores * self._scale), -MAX_SCORE_LEVEL), MAX_SCORE_LEVEL
        )
        return levels.astype(np.int64) * len(self.precedence) + precedence

    def best_first(
        self, rows: np.ndarray, sort_keys: np.ndarray, depths: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the indices of entries above their row's threshold, in batches of growing depth.

        The thresholds (`bars`) may rise between batches.
        """
        pending = np.flatnonzero(sort_keys > self.bars[rows])
        pending = pending[
            np.argsort(
                (rows[pending] << 53) - sort_keys[pending].clip(-1 << 51, 1 << 51)
            )
        ]
        ranks = ranks_within_groups(rows[pending])
        while len(pending):
            in_batch = ranks < depths[rows[pending]]
            yield pending[in_batch]
            is_pending = ~in_batch & (sort_keys[pending] > self.bars[rows[pending]])
            pending = pending[is_pending]
            ranks = ranks[is_pending]
            depths = depths * SEARCH_GROWTH_FACTOR

    def admit(self, rows: np.ndarray, columns: np.ndarray, scores: np.ndarray) -> None:
        to_merge = zip((self.rows, self.columns, self.scores), (rows, columns, scores))
        rows, columns, scores = map(np.concatenate, to_merge)
        sort_keys = self.merits(scores, self.precedence[columns])
        is_existing = np.arange(len(rows)) < len(self.rows)
        order = np.flatnonzero(is_existing | (sort_keys > self.bars[rows]))
        order = order[np.lexsort((-sort_keys[order], rows[order]))]
        slots_left = self.sizes[rows[order]] - ranks_within_groups(rows[order])
        top_k = order[slots_left > 0]
        kth = order[slots_left == 1]
        self.rows, self.columns, self.scores = (
            rows[top_k],
            columns[top_k],
            scores[top_k],
        )
        self.bars[rows[kth]] = sort_keys[kth]


class PanelIndex:
    """Blend the content and neighbourhood scores of `items` using each user's `beta`.

    Either of the two indexes may be None.
    """

    def __init__(
        self,
        items: pa.StructArray,
        content: FeatureIndex | None,
        neighborhood: NeighborhoodIndex | None,
        clip: bool,
    ):
        self.items, self._clip = items, clip
        self._indexes = [index for index in (content, neighborhood) if index]
        self._listed = (
            column_to_numpy(items, "listed") if content else np.ones(len(items), bool)
        )

    def all_scores(self, users: pa.StructArray) -> Iterator[tuple]:
        """Yield each batch of users, its score matrix and a mask of the pairs not `excluded`."""
        costs = np.full(len(users), max(index.breadth for index in self._indexes))
        for batch in (users[chunk] for chunk in chunk_slices(costs, VALUES_PER_BATCH)):
            components = [index.matrix(batch) for index in self._indexes]
            scores = self._blend(components, column_to_numpy(batch, "beta")[:, None])
            scores[:, ~self._listed] = NEUTRAL_RATING
            yield batch, scores, ~self._excluded(batch)

    def best(
        self, users: pa.StructArray, decimals: int
    ) -> Iterator[tuple[pa.StructArray, TopKLists]]:
        """Yield each batch of users with the pairs from this panel that make their top-k lists."""
        precedence = len(self.items) - pc.rank(
            self.items.field("tie_order")
        ).to_numpy().astype(int)
        min_cost = VALUES_PER_BATCH // MAX_USERS_PER_BATCH
        costs = np.max([index.demands(users) for index in self._indexes], axis=0)
        order = np.argsort(costs, kind="stable")
        for chunk in chunk_slices(np.maximum(costs[order], min_cost), VALUES_PER_BATCH):
            batch = users.take(order[chunk])
            self._search(batch, top_k := TopKLists(batch, precedence, decimals))
            yield batch, top_k

    def _search(self, users: pa.StructArray, top_k: TopKLists) -> None:
        scorers = [index.meet(users) for index in self._indexes]
        betas = column_to_numpy(users, "beta")
        is_allowed = ~self._excluded(users)
        precedence = block_maxima(top_k.precedence)
        unlisted = block_maxima(np.where(self._listed, np.nan, NEUTRAL_RATING))
        bounds = self._ceiling(
            [scorer.block_bounds for scorer in scorers], betas[:, None]
        )
        block_keys = top_k.merits(np.fmax(bounds, unlisted), precedence)
        candidates = np.nonzero(block_keys > top_k.bars[:, None])
        depths = top_k.sizes // BLOCK_SIZE + INITIAL_BLOCKS
        for selected in top_k.best_first(candidates[0], block_keys[candidates], depths):
            rows, blocks = (indices[selected] for indices in candidates)
            component_bounds = [
                scorer.bounds_within(rows, blocks) for scorer in scorers
            ]
            bounds = self._ceiling(component_bounds, betas[rows, None])
            pair_keys = top_k.merits(
                np.fmax(bounds, unlisted[blocks, None]), precedence[blocks, None]
            )
            columns = blocks[:, None] * BLOCK_SIZE + np.arange(BLOCK_SIZE)
            is_candidate = (pair_keys > top_k.bars[rows, None]) & (
                columns < len(self.items)
            )
            rows, columns = rows.repeat(is_candidate.sum(axis=1)), columns[is_candidate]
            is_eligible = is_allowed[rows, columns]
            self._try_pairs(
                scorers, betas, top_k, rows[is_eligible], columns[is_eligible]
            )

    def _try_pairs(
        self,
        scorers: list,
        betas: np.ndarray,
        top_k: TopKLists,
        rows: np.ndarray,
        columns: np.ndarray,
    ) -> None:
        """Score pairs into `top_k`, pruning those that can no longer qualify.

        Each component's upper bound is replaced by its exact score, cheapest component first.
        """
        estimates = np.array([scorer.bounds(rows, columns) for scorer in scorers])
        top_k.n_bounded += len(rows)

        def get_bound_keys(pairs: np.ndarray | slice) -> np.ndarray:
            bounds = self._ceiling(estimates[:, pairs], betas[rows[pairs]])
            bounds = np.where(self._listed[columns[pairs]], bounds, NEUTRAL_RATING)
            return top_k.merits(bounds, top_k.precedence[columns[pairs]])

        depths = INITIAL_PAIRS_PER_RANK * top_k.sizes.astype(np.int64)
        for pairs in top_k.best_first(rows, get_bound_keys(slice(None)), depths):
            for i, scorer in enumerate(scorers):
                if i:
                    pairs = pairs[get_bound_keys(pairs) > top_k.bars[rows[pairs]]]
                estimates[i, pairs] = scorer.values(rows[pairs], columns[pairs])
            scores = self._blend(estimates[:, pairs], betas[rows[pairs]])
            scores[~self._listed[columns[pairs]]] = NEUTRAL_RATING
            top_k.n_scored += len(pairs)
            top_k.admit(rows[pairs], columns[pairs], scores)

    def _blend(self, components, betas: np.ndarray) -> np.ndarray:
        scores = (
            components[0] + (components[1] - components[0]) * betas
            if len(components) > 1
            else components[0]
        )
        return scores.clip(MIN_RATING, MAX_RATING) if self._clip else scores

    def _ceiling(self, bounds, betas: np.ndarray) -> np.ndarray:
        """Return an upper bound on the blended score.

        Blending the component bounds is only valid if neither component has a negative weight.
        """
        upper_bound = self._blend(bounds, betas) + BOUND_TOLERANCE
        has_negative_weight = ((betas < 0) | (betas > 1)) & (len(bounds) > 1)
        return np.where(
            has_negative_weight, MAX_RATING if self._clip else np.inf, upper_bound
        )

    def _excluded(self, users: pa.StructArray) -> np.ndarray:
        excluded = users.field("excluded")
        rows = pc.list_parent_indices(excluded).to_numpy()
        mask = np.zeros((len(users), len(self.items)), bool)
        mask[
            rows, lookup_indices(excluded.flatten(), self.items.field("candidate_id"))
        ] = True
        return mask
