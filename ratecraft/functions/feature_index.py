"""Content-based scoring for one panel of items, with per-block upper bounds on the scores."""

from functools import cached_property

import numpy as np
import pyarrow as pa

from ratecraft.functions.arrays import (
    SparseRows,
    sparse_vectors_to_coo,
    column_to_numpy,
    lookup_indices,
    ranks_within_groups,
)

BLOCK_SIZE = 32
# Scoring this fraction of a panel pair by pair costs as much as a dense product over all of it.
DENSITY_THRESHOLD = 0.05


def block_maxima(values: np.ndarray) -> np.ndarray:
    """Return the maximum of each block of `BLOCK_SIZE` values along the last axis."""
    return np.fmax.reduceat(values, np.arange(0, values.shape[-1], BLOCK_SIZE), axis=-1)


class FeatureIndex:
    """An index of a panel's item `features`, with each feature's min and max per block.

    Categorical and numeric features, with keys below `first_term`, are *plain*: each item has only
    a few, so they are summed exactly. Text terms are numerous and non-negative, so an upper bound
    is computed for them first.
    """

    def __init__(self, items: pa.StructArray, first_term: int):
        item, key, value = sparse_vectors_to_coo(items.field("features"))
        self.keys, feature = np.unique(key, return_inverse=True)
        self.n_items, self.n_plain = len(items), self.keys.searchsorted(first_term)
        self.n_blocks, self.breadth = -(-len(items) // BLOCK_SIZE), max(
            len(items), len(self.keys)
        )
        is_term = feature >= self.n_plain
        self._index_plain(item[~is_term], feature[~is_term], value[~is_term])

        item = item[is_term]
        feature = feature[is_term]
        value = value[is_term]
        self.terms = SparseRows(len(items), item, feature, value)
        self.term_matrix = np.zeros((len(self.keys) - self.n_plain, len(items)))
        self.term_matrix[feature - self.n_plain, item] = value
        self.term_maxima = block_maxima(self.term_matrix)
        self.text_lengths = block_maxima(
            np.sqrt(np.bincount(item, value * value, len(items)))
        )

    def _index_plain(
        self, item: np.ndarray, feature: np.ndarray, value: np.ndarray
    ) -> None:
        """Index the plain features. Each gets two `postings` rows: block maxima, then minima."""
        slot = ranks_within_groups(item)
        shape = slot.max(initial=-1) + 1, self.n_items
        self.plain_features, self.plain_values = np.zeros(shape, np.intp), np.zeros(
            shape
        )
        self.plain_features[slot, item], self.plain_values[slot, item] = feature, value

        group_key = feature * self.n_blocks + item // BLOCK_SIZE
        order = np.lexsort((value, group_key))
        groups, starts, counts = np.unique(
            group_key[order], return_index=True, return_counts=True
        )
        minima = value[order][starts]
        maxima = value[order][starts + counts - 1]
        features, blocks = np.divmod(groups, self.n_blocks)
        has_zero = counts < np.minimum(self.n_items - blocks * BLOCK_SIZE, BLOCK_SIZE)
        maxima[has_zero & (maxima < 0)] = minima[has_zero & (minima > 0)] = 0
        rows = np.concatenate([2 * features, 2 * features + 1])
        extremes = np.concatenate([maxima, minima])
        self.postings = SparseRows(
            2 * len(self.keys), rows, np.tile(blocks, 2), extremes
        )

    def demands(self, users: pa.StructArray) -> np.ndarray:
        """Return the maximum number of array elements needed to score each user with `meet`."""
        return np.full(len(users), self.breadth)

    def meet(self, users: pa.StructArray) -> "ContentScores":
        return ContentScores(self, users)

    def matrix(self, users: pa.StructArray) -> np.ndarray:
        """Return the dense score matrix, with a row per user and a column per item."""
        scorer = self.meet(users)
        scores = scorer.text_weights @ self.term_matrix + scorer.intercepts[:, None]
        for features, values in zip(self.plain_features, self.plain_values):
            scores += scorer.weights.take(features, axis=1) * values
        return scores


class ContentScores:
    """Applies the linear models of a batch of users (rows) to the items (columns) of an index."""

    def __init__(self, index: FeatureIndex, users: pa.StructArray):
        row, key, weight = sparse_vectors_to_coo(users.field("weights"))
        feature = lookup_indices(pa.array(key), pa.array(index.keys))
        self.weights = np.zeros((len(users), len(index.keys)))
        self.weights[row[feature >= 0], feature[feature >= 0]] = weight[feature >= 0]
        self.text_weights = self.weights[:, index.n_plain :]
        self.intercepts = column_to_numpy(users, "intercept")
        self._index, self._reads_text = index, self.text_weights.any(axis=1)

    @cached_property
    def block_bounds(self) -> np.ndarray:
        """Score upper bounds per user and block. Only postings for non-zero weights are read."""
        index = self._index
        shape = self._text_bounds.shape
        row, feature = np.nonzero(self.weights[:, : index.n_plain])
        weight = self.weights[row, feature]
        posting_rows = 2 * feature + (weight < 0)
        blocks, contributions = index.postings.scaled(posting_rows, weight)
        flat_idx = (row * index.n_blocks).repeat(
            index.postings.lengths[posting_rows]
        ) + blocks
        plain_bounds = np.bincount(
            flat_idx, contributions, self._text_bounds.size
        ).reshape(shape)
        return self.intercepts[:, None] + plain_bounds + self._text_bounds

    def bounds_within(self, rows: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        """Return a row per (user, block) pair, with one upper bound for all the block's items."""
        return self.block_bounds[rows, blocks, None]

    def bounds(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        text_bounds = self._text_bounds.take(
            rows * self._index.n_blocks + columns // BLOCK_SIZE
        )
        return self._plain(rows, columns) + text_bounds

    def values(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        index = self._index
        scores = self._plain(rows, columns)
        is_dense = (
            np.bincount(rows, minlength=len(self.weights))
            > DENSITY_THRESHOLD * index.n_items
        )
        is_dense &= self._reads_text
        dense_idx = np.flatnonzero(is_dense[rows])
        products = self.text_weights[is_dense] @ index.term_matrix
        scores[dense_idx] += products[
            (np.cumsum(is_dense) - 1)[rows[dense_idx]], columns[dense_idx]
        ]

        sparse_idx = np.flatnonzero((self._reads_text & ~is_dense)[rows])
        entries, counts = index.terms.entries(columns[sparse_idx])
        flat_idx = (rows[sparse_idx] * len(index.keys)).repeat(
            counts
        ) + index.terms.columns[entries]
        terms = self.weights.take(flat_idx) * index.terms.values[entries]
        return scores + np.bincount(sparse_idx.repeat(counts), terms, len(scores))

    def _plain(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        scores = self.intercepts[rows]
        row_offsets = rows * self.weights.shape[1]
        for features, values in zip(
            self._index.plain_features, self._index.plain_values
        ):
            scores += (
                self.weights.take(row_offsets + features[columns]) * values[columns]
            )
        return scores

    @cached_property
    def _text_bounds(self) -> np.ndarray:
        """Text score upper bounds per user and block.

        Uses the tighter of the block-max and Cauchy-Schwarz bounds over positively weighted terms.
        """
        positive_weights = np.maximum(self.text_weights[self._reads_text], 0)
        maxima = self._index.term_maxima
        norm_bounds = (
            np.sqrt(np.square(positive_weights) @ np.sign(maxima))
            * self._index.text_lengths
        )
        bounds = np.zeros((len(self.weights), self._index.n_blocks))
        bounds[self._reads_text] = np.minimum(positive_weights @ maxima, norm_bounds)
        return bounds
