"""Longest common extension (LCE) queries backed by a sparse suffix array.

Suffixes are sampled with a difference cover, so any two positions reach sampled positions after
the same small shift (Burkhardt and Kärkkäinen, "Fast lightweight suffix array construction and
checking", 2003). Symbols within the shift are compared directly. The rest of the match is a range
minimum query over the sample's longest common prefix (LCP) array, which a sparse table answers in
constant time.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# A perfect difference set: every nonzero residue is the difference of exactly one pair of elements.
COVER_MODULUS = 31
DIFFERENCE_COVER = np.array([0, 1, 3, 8, 12, 18])
# For each distance d, a residue r such that both r and (r + d) % COVER_MODULUS are in the cover.
ANCHORS = np.array(
    [
        DIFFERENCE_COVER[
            np.isin((DIFFERENCE_COVER + d) % COVER_MODULUS, DIFFERENCE_COVER)
        ][0]
        for d in range(COVER_MODULUS)
    ]
)


class ExtensionIndex:
    """LCE index over non-negative `symbols`, which must end with a unique sentinel."""

    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols
        positions = (
            np.arange(0, len(symbols), COVER_MODULUS)[:, None] + DIFFERENCE_COVER
        ).ravel()
        self.sampled = positions[positions < len(symbols)]
        *prefix_ranks, self._ranks = self._rank_suffixes()
        self._minima = _build_sparse_table(self._neighbor_overlaps(prefix_ranks))

    def extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common extension length for each pair of distinct positions."""
        shifts = (ANCHORS[(right - left) % COVER_MODULUS] - left) % COVER_MODULUS
        lengths = self._compare(left, right, shifts)
        matched = np.flatnonzero(lengths == shifts)
        ranks = [
            self._ranks[_sample_index((starts + shifts)[matched])]
            for starts in (left, right)
        ]
        low, high = np.minimum(*ranks), np.maximum(*ranks)
        level = np.frexp(high - low)[1] - 1
        range_minima = (
            self._minima[level, low],
            self._minima[level, high - (1 << level)],
        )
        lengths[matched] += np.minimum(*range_minima)
        return lengths

    def _compare(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Compute match lengths by direct symbol comparison, up to each pair's limit."""
        lengths, step = np.zeros(len(left), np.int64), 0
        active = np.flatnonzero(limits)
        while len(active):
            active = active[
                self.symbols[left[active] + step] == self.symbols[right[active] + step]
            ]
            lengths[active] = step = step + 1
            active = active[limits[active] > step]
        return lengths

    def _rank_suffixes(self) -> list[np.ndarray]:
        """Rank the sampled suffixes by prefix doubling and return the ranks at each level.

        The prefix length starts at `COVER_MODULUS` and doubles until all ranks are unique. Sampled
        positions repeat with period `COVER_MODULUS`, so doubling only needs sampled suffixes.
        """
        padded = np.concatenate(
            [self.symbols + 1, np.zeros(COVER_MODULUS, np.int32)]
        ).astype(">u4")
        prefixes = (
            sliding_window_view(padded, COVER_MODULUS)[self.sampled]
            .view(f"S{4 * COVER_MODULUS}")
            .ravel()
        )
        levels = [np.unique(prefixes, return_inverse=True)[1]]
        while (ranks := levels[-1]).max() < len(ranks) - 1:
            shifted_ranks = ranks[len(DIFFERENCE_COVER) << len(levels) - 1 :]
            pair_keys = ranks * (len(ranks) + 1)
            pair_keys[: len(shifted_ranks)] += shifted_ranks + 1
            levels.append(np.unique(pair_keys, return_inverse=True)[1])
        return levels

    def _neighbor_overlaps(self, levels: list[np.ndarray]) -> np.ndarray:
        """Compute the LCP length of each sampled suffix and its successor in sorted order."""
        order = np.argsort(self._ranks)
        left, right = order[:-1], order[1:]
        for level, ranks in reversed(list(enumerate(levels))):
            skip = (ranks[left] == ranks[right]) * (len(DIFFERENCE_COVER) << level)
            left, right = left + skip, right + skip
        tail_lengths = self._compare(
            self.sampled[left], self.sampled[right], np.full(len(left), COVER_MODULUS)
        )
        return self.sampled[left] - self.sampled[order[:-1]] + tail_lengths


def _sample_index(places: np.ndarray) -> np.ndarray:
    periods, residues = np.divmod(places, COVER_MODULUS)
    return periods * len(DIFFERENCE_COVER) + DIFFERENCE_COVER.searchsorted(residues)


def _build_sparse_table(values: np.ndarray) -> np.ndarray:
    """Build a sparse table where `table[level, i]` is the minimum of `values[i : i + 2**level]`."""
    table = np.tile(values.astype(np.int32), (len(values).bit_length(), 1))
    for level in range(1, len(table)):
        half = 1 << level - 1
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    return table
