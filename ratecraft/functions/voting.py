"""Vectorised k-NN scoring within one tile of users and items."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratecraft.functions.arrays import (
    SparseRows,
    top_k_mask,
    top_k_indices,
    lookup_indices,
    flatten_ranked_lists,
)
from ratecraft.functions.scores import SIMILARITY_DECIMALS

SIMILARITY_SCALE = 10.0**SIMILARITY_DECIMALS
MIN_DENSE_GROUP = 1000


class SparseEntries(NamedTuple):
    """Sparse matrix entries in coordinate (COO) format."""

    entity: pa.Array
    other: pa.Array
    value: pa.Array

    def by_entity(self, entities: pa.Array, others: pa.Array) -> SparseRows:
        """Build a sparse matrix with `entities` as rows and `others` as columns."""
        rows = lookup_indices(self.entity, entities)
        columns = lookup_indices(self.other, others)
        return SparseRows(len(entities), rows, columns, self.value.to_numpy())

    def by_other(self, others: pa.Array, entities: pa.Array) -> SparseRows:
        """Build a sparse matrix with `others` as rows and `entities` as columns."""
        return SparseEntries(self.other, self.entity, self.value).by_entity(
            others, entities
        )


class NeighborScorer:
    """User-based or item-based neighbour search for pairs of `entities` and `others` in a tile.

    Args:
        entity_vectors: Unit vectors of `entities`.
        neighbor_vectors: Unit vectors of the candidate neighbours, covering at least the
            dimensions they share with `entity_vectors`.
        ballots: The candidate neighbours' residuals for `others`.
    """

    def __init__(
        self,
        entities: pa.Array,
        others: pa.Array,
        entity_vectors: SparseEntries,
        neighbor_vectors: SparseEntries,
        ballots: SparseEntries,
    ):
        self.entities, self.others = entities, others
        # Sort candidates by id so that positional tie-breaking favours the lower id.
        self.voters = pc.unique(ballots.entity).sort()
        axes = pc.unique(entity_vectors.other)
        self._vectors = entity_vectors.by_entity(entities, axes)
        self._groups = neighbor_vectors.by_other(axes, self.voters)
        self._ballots = ballots.by_other(others, self.voters)
        # Dimensions shared by many candidates are cheaper to add as dense vectors.
        self._is_dense = self._groups.lengths > max(
            len(self.voters) // 4, MIN_DENSE_GROUP
        )
        self._dense = {
            axis: np.bincount(*self._groups.row(axis), len(self.voters))
            for axis in np.flatnonzero(self._is_dense)
        }

    def nearest(
        self, entity_ids: pa.Array, other_ids: pa.Array, k: int
    ) -> list[np.ndarray]:
        """Find the `k` nearest neighbours for each pair.

        Returns:
            Parallel arrays of pair index, rank, neighbour index, similarity and residual.
        """
        pairs = SparseEntries(
            entity_ids, other_ids, pa.array(np.arange(len(entity_ids)))
        )
        queries = pairs.by_entity(self.entities, self.others)
        neighbors = []
        for entity in np.flatnonzero(queries.lengths):
            dots = self._dots(entity)
            for other, pair in zip(*queries.row(entity)):
                candidates, residuals = self._ballots.row(other)
                similarities = np.rint(dots[candidates])
                top_k = top_k_indices(similarities, candidates, k)
                neighbors.append(
                    (
                        pair,
                        candidates[top_k],
                        similarities[top_k] / SIMILARITY_SCALE,
                        residuals[top_k],
                    )
                )
        return flatten_ranked_lists(neighbors)

    def _dots(self, entity: int) -> np.ndarray:
        """Return an entity's unrounded similarity to each candidate, times `SIMILARITY_SCALE`."""
        axes, weights = self._vectors.row(entity)
        weights = weights * SIMILARITY_SCALE
        is_dense = self._is_dense[axes]
        terms = self._groups.scaled(axes[~is_dense], weights[~is_dense])
        dots = np.bincount(*terms, len(self.voters))
        for axis, weight in zip(axes[is_dense], weights[is_dense]):
            dots = dots + weight * self._dense[axis]
        return dots


def average_top_k_residuals(
    similarities: np.ndarray, residuals: np.ndarray, k: int
) -> np.ndarray:
    """Return the mean of `residuals` weighted by each row's `k` highest similarities."""
    if len(residuals) <= k:
        return _weighted_mean(similarities, residuals)
    # In most rows zeros fill the remaining top-k slots, so only positive similarities contribute.
    means = _weighted_mean(np.maximum(similarities, 0), residuals)
    n_positive = (similarities > 0).sum(axis=1, dtype=np.int32)
    n_negative = (similarities < 0).sum(axis=1, dtype=np.int32)
    needs_ranking = (n_positive > k) | (n_negative > len(residuals) - k)
    if needs_ranking.any():
        to_rank = np.ascontiguousarray(similarities[needs_ranking])
        means[needs_ranking] = _weighted_mean(
            to_rank * top_k_mask(to_rank, k), residuals
        )
    return means


def _weighted_mean(similarities: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    weights = similarities.astype(np.float64)
    totals = weights @ residuals
    return totals / np.maximum(
        np.abs(weights, out=weights) @ np.ones(len(residuals)), 1
    )
