"""Upper bounds on the user-based offset from a user's mean, without scanning individual raters.

A user-rater similarity is a sum with one term per co-rated item. The possible contribution of
these terms to the offset is pre-aggregated per item pair (link), so a query only traverses the
links of the user's rated items, which item-based scoring already does.
"""

from typing import NamedTuple

import numpy as np

from ratecraft.functions.arrays import SparseRows, ranks_within_groups
from ratecraft.functions.voting import SIMILARITY_SCALE

# Candidate pivots, in standard deviations above an item's mean residual. Each item uses the best.
PIVOT_DEVIATIONS = np.array([0.5, 0.9, 1.3, 1.7])
# Comfortably covers the rounding error from storing link statistics as float32.
FLOAT32_SAFETY_FACTOR = 1 + 1e-6


class CoRatingPaths(NamedTuple):
    """One entry per co-rater of an item pair: `link` index, source `weight`, target `residual`."""

    link: np.ndarray
    weight: np.ndarray
    residual: np.ndarray


class UserOffsetBounds:
    """Upper bounds on the user-based offset for the items of one panel.

    A user with no hub items is similar only to linked raters, so the offset is at most their
    largest signed residual (the residual times the sign of its similarity term). With one hub,
    most of the weight comes from that hub's top raters. The offset then exceeds a pivot by at most
    the weighted excess of all signed residuals over the pivot, divided by the weight that linked
    raters cannot cancel out.

    Args:
        ballots: Rater residuals, one row per item.
        rater_hub_weights: Rater weights scaled by `SIMILARITY_SCALE`, one row per hub.
    """

    def __init__(
        self,
        paths: CoRatingPaths,
        ballots: SparseRows,
        rater_hub_weights: np.ndarray,
        k: int,
    ):
        weight_sums = np.bincount(paths.link, np.abs(paths.weight)) * SIMILARITY_SCALE
        self._masses = (weight_sums * FLOAT32_SAFETY_FACTOR).astype(np.float32)
        self._pulls = np.zeros((2, len(weight_sums)), np.float32)
        signed_residuals = (
            np.sign(paths.weight) * paths.residual * FLOAT32_SAFETY_FACTOR
        ).astype(np.float32)
        np.maximum.at(self._pulls[0], paths.link, signed_residuals)
        np.maximum.at(self._pulls[1], paths.link, -signed_residuals)

        items = np.arange(len(ballots.lengths)).repeat(ballots.lengths)
        residuals = ballots.values

        def sum_by_item(values: np.ndarray) -> np.ndarray:
            return np.bincount(items, values, len(ballots.lengths))

        def sum_guaranteed_weights(weights: np.ndarray) -> np.ndarray:
            ordered = weights[np.lexsort((-weights, items))]
            in_top_k = (ballots.lengths <= k)[items] | (ordered > 0) & (
                ranks_within_groups(items) < k
            )
            return sum_by_item(np.abs(ordered) * in_top_k)

        means, mean_squares = (
            sum_by_item(residuals**n) / np.maximum(ballots.lengths, 1) for n in (1, 2)
        )
        pivots = means + PIVOT_DEVIATIONS[:, None] * np.sqrt(
            np.abs(mean_squares - means**2)
        )

        def compute_bound_stats(weights: np.ndarray) -> list[np.ndarray]:
            diffs = (
                weights * residuals - np.abs(weights) * pivot[items] for pivot in pivots
            )
            excesses = [sum_by_item(diff.clip(min=0)) for diff in diffs]
            min_weight = sum_guaranteed_weights(weights)
            best = np.argmin(pivots * min_weight + excesses, axis=0)
            return [best.choose(pivots), best.choose(excesses), min_weight]

        signed_weights = (
            sign * hub_row[ballots.columns]
            for hub_row in rater_hub_weights
            for sign in (1, -1)
        )
        self._k, self._n_items = k, len(means)
        stats = np.reshape(
            [*map(compute_bound_stats, signed_weights)], (-1, 3, self._n_items)
        )
        self._pivots, self._excesses, self._sure_weights = stats.swapaxes(0, 1)

    def of_users(
        self,
        hub_weights: np.ndarray,
        pairs: np.ndarray,
        links: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Return an upper bound per user (row) and item (column), or infinity if none is known.

        Args:
            hub_weights: User weights, one row per hub.
            pairs: Flat index into the user-item matrix for each of the traversed `links`.
            weights: The user's weight for each link's source item; 0 for hubs.
        """
        shape = hub_weights.shape[1], self._n_items
        max_residuals = np.zeros(shape, np.float32)
        link_residuals = self._pulls.take(links + (weights < 0) * self._pulls.shape[1])
        np.maximum.at(max_residuals.ravel(), pairs, link_residuals * (weights != 0))
        bounds = max_residuals.astype(np.float64)
        n_hubs = np.count_nonzero(hub_weights, axis=0)
        bounds[n_hubs > 1] = np.inf

        hubs, rows = np.nonzero(hub_weights * (n_hubs == 1))
        if len(rows):
            hub_weight = hub_weights[hubs, rows, None]
            stat_rows = 2 * hubs + (hub_weights[hubs, rows] < 0)
            weight_sums = np.bincount(
                pairs, np.abs(weights) * self._masses[links], max_residuals.size
            )
            weight_sums = weight_sums.reshape(shape)[rows]
            # Rounding changes each of the top-k scaled similarities by at most 0.5, and every
            # signed residual is within 10 of the pivot.
            excess = np.abs(hub_weight) * self._excesses[stat_rows] + 5 * self._k
            pivots = self._pivots[stat_rows]
            excess += weight_sums * np.maximum(bounds[rows] - pivots, 0)
            min_weight = (
                np.abs(hub_weight) * self._sure_weights[stat_rows]
                - weight_sums
                - self._k
            )
            bounds[rows] = pivots + excess / np.maximum(min_weight, 1e-9)
        return bounds
