"""Per-island evolution for an island-model grouping genetic algorithm for bin packing.

Each gene is a whole bin, as in Falkenauer, "A hybrid grouping genetic algorithm for bin packing",
1996. A *packing* is an array that maps each item to its bin index.
"""

from collections.abc import Sequence

import numpy as np

UNASSIGNED = -1
MAX_INJECTED_BINS = 3
MAX_EMPTIED_BINS = 4


class Island:
    """Evolves packings of items with the given `sizes`. Deterministic for a given `seed`."""

    def __init__(self, sizes: np.ndarray, capacity: int, seed: Sequence[int]):
        self.sizes = sizes.astype(np.int32)
        self.capacity = capacity
        self._random = np.random.default_rng(seed)

    def founders(self, count: int) -> list[np.ndarray]:
        """Build the initial population: best-fit decreasing, plus variants with perturbed order."""
        empty_packing = np.full(len(self.sizes), UNASSIGNED, np.int32)
        jitters = self._random.normal(
            0, np.linspace(0, 0.1, count), (len(self.sizes), count)
        ).T
        orders = (
            np.argsort(-self.sizes * (1 + jitter), kind="stable") for jitter in jitters
        )
        return [self._best_fit(empty_packing.copy(), order) for order in orders]

    def evolve(
        self, packings: list[np.ndarray], population_size: int, n_children: int
    ) -> list[np.ndarray]:
        """Generate up to `n_children` offspring and return the fittest packings, best first."""
        ranked = sorted(
            ((self.cost(packing), packing) for packing in packings), key=lambda r: r[0]
        )
        for _ in range(n_children):
            if np.count_nonzero(self._room(ranked[0][1])) <= 1:
                break
            # Choose each parent by binary tournament selection.
            parents = self._random.integers(len(ranked), size=(2, 2)).min(axis=1)
            child = self.mutate(self.cross(*(ranked[parent][1] for parent in parents)))
            if (cost := self.cost(child)) not in (
                existing_cost for existing_cost, _ in ranked
            ):
                ranked = sorted([*ranked, (cost, child)], key=lambda r: r[0])[
                    :population_size
                ]
        return [packing for _, packing in ranked[:population_size]]

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a sort key that prefers fewer bins, then free space concentrated in few bins."""
        free_space = self._room(packing).astype(np.int64)
        return len(free_space), -int(free_space @ free_space)

    def cross(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Perform crossover by injecting some of the donor's well-filled bins into the receiver.

        A donor bin is a candidate if one of its items is in a less full bin in the receiver.
        Receiver bins that contain an injected item are removed and their other items reassigned.
        """
        free_space = self._room(donor)[donor]
        is_well_filled = free_space <= np.median(free_space)
        candidates = np.unique(
            donor[is_well_filled & (free_space < self._room(receiver)[receiver])]
        )
        is_injected = np.isin(donor, self._some(candidates, MAX_INJECTED_BINS))
        child = np.where(np.isin(receiver, receiver[is_injected]), UNASSIGNED, receiver)
        child[is_injected] = receiver.max() + 1 + donor[is_injected]
        return self._repair(child)

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Empty the least full bin and a few random non-full bins, then reassign their items."""
        free_space = self._room(packing)
        emptied = [
            free_space.argmax(),
            *self._some(np.flatnonzero(free_space), MAX_EMPTIED_BINS),
        ]
        return self._repair(np.where(np.isin(packing, emptied), UNASSIGNED, packing))

    def _repair(self, packing: np.ndarray) -> np.ndarray:
        """Renumber bins contiguously and place unassigned items using best-fit decreasing."""
        is_assigned = packing != UNASSIGNED
        in_use = np.bincount(packing[is_assigned]) > 0
        packing[is_assigned] = (np.cumsum(in_use) - 1)[packing[is_assigned]]
        self._trade_up(packing)
        return self._best_fit(packing, self._loose(packing))

    def _trade_up(self, packing: np.ndarray) -> None:
        """Swap unassigned items with smaller ones to fill bins and leave easier items to place."""
        # The trailing zero is a sentinel for unassigned items (index -1).
        free_space = np.append(self._room(packing), np.int32(0))
        for item in self._loose(packing):
            gains = self.sizes[item] - self.sizes
            remaining = np.where(gains > 0, free_space[packing] - gains, -1)
            if remaining[evicted := _best_fit_index(remaining)] >= 0:
                free_space[packing[evicted]] = remaining[evicted]
                packing[item], packing[evicted] = packing[evicted], UNASSIGNED

    def _best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each item to the fullest bin it fits in, opening a new bin if necessary."""
        free_space = np.append(
            self._room(packing), np.full(len(items), self.capacity, np.int32)
        )
        for item, size in zip(items.tolist(), self.sizes[items].tolist()):
            packing[item] = best_bin = _best_fit_index(free_space - size)
            free_space[best_bin] -= size
        return packing

    def _room(self, packing: np.ndarray) -> np.ndarray:
        return self.capacity - np.bincount(packing - UNASSIGNED, self.sizes)[1:].astype(
            np.int32
        )

    def _loose(self, packing: np.ndarray) -> np.ndarray:
        unassigned = np.flatnonzero(packing == UNASSIGNED)
        return unassigned[np.argsort(-self.sizes[unassigned], kind="stable")]

    def _some(self, bins: np.ndarray, max_count: int) -> np.ndarray:
        return self._random.permutation(bins)[: self._random.integers(1, max_count + 1)]


def _best_fit_index(remaining: np.ndarray) -> int:
    """Return the index of the tightest fit. The unsigned view ranks negative values last."""
    return remaining.view(np.uint32).argmin()
