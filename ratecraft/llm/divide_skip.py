"""T-occurrence search over the inverted lists of one tile.

Li, Lu and Lu, "Efficient merging and filtering algorithms for approximate string searches", 2008.
"""

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np

# The paper's coefficient that balances merging short lists against probing long ones.
MU = 0.0085
BITS_PER_SHINGLE = 6


class ParityBitmaps:
    """Encodes each set as a bitmap in which every shingle toggles one bit.

    The Hamming distance between two bitmaps is at most the size of their sets' symmetric
    difference (Sandes et al., "Bitmap filter: speeding up exact set similarity joins with bitwise
    operations", 2020).
    """

    def __init__(self, shingles: np.ndarray, offsets: np.ndarray):
        self._sizes = np.diff(offsets)
        n_words = math.ceil(BITS_PER_SHINGLE * self._sizes.mean() / 64)
        words, bits = np.divmod(shingles.view(np.uint64) >> 16, 64)
        self._words = np.zeros((len(self._sizes), n_words), np.uint64)
        set_ids = np.repeat(np.arange(len(self._sizes)), self._sizes)
        np.bitwise_xor.at(
            self._words, (set_ids, (words % n_words).astype(np.intp)), 1 << bits
        )

    def most_shared(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Return an upper bound on the overlap between set `query` and each candidate set."""
        distances = np.bitwise_count(self._words[candidates] ^ self._words[query]).sum(
            1, np.int64
        )
        return (self._sizes[query] + self._sizes[candidates] - distances) // 2


class InvertedLists:
    """Inverted index from each shingle to the sorted IDs of the sets that contain it.

    Set `n` consists of `shingles[offsets[n]:offsets[n + 1]]` and is indexed only if `listed[n]` is
    true. All posting lists are stored contiguously in one array.
    """

    def __init__(self, shingles: np.ndarray, offsets: np.ndarray, listed: np.ndarray):
        n_sets = len(listed)
        set_ids = np.repeat(np.arange(n_sets), np.diff(offsets))
        self._offsets = offsets
        self._bases = np.unique(shingles, return_inverse=True)[1] * n_sets
        self._postings = np.sort((self._bases + set_ids)[listed[set_ids]])
        self._entries = memoryview(self._postings % n_sets)

    def search(
        self, query: int, candidates: np.ndarray, min_overlap: np.ndarray
    ) -> Iterator[int]:
        """Yield the candidates that share at least `min_overlap[set_id]` shingles with `query`.

        `candidates` must be in ascending order. A set that appears in T of the query's posting
        lists appears in at least T - L after the L longest are excluded. Only the short lists are
        therefore merged, and the long lists are probed for each result.
        """
        if not len(candidates):
            return
        bases = self._bases[self._offsets[query] : self._offsets[query + 1]]
        starts = np.searchsorted(self._postings, bases + candidates[0])
        ends = np.searchsorted(self._postings, bases + candidates[-1], "right")
        lengths = ends - starts
        by_length = np.argsort(-lengths)[: np.count_nonzero(lengths)]
        candidates = candidates[min_overlap[candidates] <= len(by_length)]
        if not len(candidates):
            return
        threshold = int(min_overlap[candidates].min())
        n_long = min(int(threshold / (MU * math.log(lengths.max()) + 1)), threshold - 1)
        long_bases = bases[by_length[:n_long]]
        short_indices = by_length[n_long:]
        spans = zip(starts[short_indices].tolist(), ends[short_indices].tolist())
        for set_id, count in merge_skip(
            self._entries, spans, threshold - n_long, candidates.data
        ):
            if count + self._probe(long_bases, set_id) >= min_overlap[set_id]:
                yield set_id

    def _probe(self, bases: np.ndarray, set_id: int) -> int:
        """Count how many of the given posting lists contain `set_id`, using binary search."""
        keys = bases + set_id
        positions = np.searchsorted(self._postings, keys)
        return np.count_nonzero(self._postings.take(positions, mode="clip") == keys)


def merge_skip(
    entries: Sequence[int],
    spans: Iterable[tuple[int, int]],
    threshold: int,
    candidates: Sequence[int],
) -> Iterator[tuple[int, int]]:
    """Yield `(value, count)` for each candidate that occurs in at least `threshold` lists.

    Each list is a non-empty ascending span of `entries`, and a min-heap tracks the list heads. No
    value below the `threshold`-th smallest head can qualify, so lists with smaller heads skip ahead.
    """
    heap = [(entries[start], start, end) for start, end in spans]
    heapify(heap)
    while len(heap) >= threshold:
        smallest = heap[0][0]
        popped = [heappop(heap) for _ in range(threshold - 1)]
        position = bisect_left(candidates, heap[0][0])
        if position == len(candidates):
            return
        meets_threshold = candidates[position] == smallest
        target = candidates[position] + meets_threshold
        while heap and heap[0][0] < target:
            popped.append(heappop(heap))
        if meets_threshold:
            yield smallest, len(popped)
        for _, start, end in popped:
            start = bisect_left(entries, target, start, end)
            if start < end:
                heappush(heap, (entries[start], start, end))
