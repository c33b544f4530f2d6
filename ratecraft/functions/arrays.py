"""Arrow-to-NumPy conversion, sparse matrix products and top-k selection."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A dense matrix product does this many multiplications in the time of one scatter-add.
DENSE_SPEEDUP = 200
# Large enough to amortise NumPy call overhead, small enough to fit in the CPU cache.
ENTRIES_PER_CHUNK = 1 << 16
# Above this size, selecting a group's top k separately is cheaper than sorting it with the rest.
MAX_SORTED_RUN = 256
# Filling this many lookup table slots costs less than hashing one id.
SLOTS_PER_ID = 16
# Fibonacci hashing: an odd number near 2**64 / golden ratio, which distributes keys evenly.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def column_to_numpy(rows: pa.StructArray, name: str) -> np.ndarray:
    """Convert a column to a NumPy array; nulls become NaN."""
    return rows.field(name).to_numpy(zero_copy_only=False)


def lookup_indices(ids: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return the index of each id's first occurrence in `value_set`, or -1 if it is missing.

    Integers in a narrow range use a direct lookup table; all other ids are hashed.
    """
    if len(value_set) and all(map(_is_non_null_integer, (ids, value_set))):
        known_ids = value_set.to_numpy().astype(np.int64, copy=False)
        min_id = known_ids.min()
        span = int(known_ids.max()) - int(min_id) + 1
        if span <= SLOTS_PER_ID * (len(ids) + len(known_ids)):
            table = np.full(span + 1, -1, np.int32)
            table[known_ids[::-1] - min_id] = np.arange(len(known_ids))[::-1]
            slots = (ids.to_numpy().astype(np.int64, copy=False) - min_id).view(
                np.uint64
            )
            return table[np.minimum(slots, span, out=slots).view(np.int64)]
    return pc.index_in(ids, value_set).fill_null(-1).to_numpy()


def find_sparse_matches(
    keys: np.ndarray, value_set: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Match 64-bit `keys` against `value_set` and return the matching indices in each array.

    Optimised for a low match rate: a single-hash Bloom filter rejects most misses before lookup.
    """
    n_bits = max(SLOTS_PER_ID * len(value_set) // 2, 1).bit_length()

    def hash_to_slots(values: np.ndarray) -> np.ndarray:
        hashes = values.view(np.uint64) * HASH_MULTIPLIER
        hashes >>= np.uint64(64 - n_bits)
        return hashes.view(np.int64)

    bloom_filter = np.zeros(1 << n_bits, bool)
    bloom_filter[hash_to_slots(value_set)] = True
    candidates = np.flatnonzero(bloom_filter[hash_to_slots(keys)])
    indices = lookup_indices(pa.array(keys[candidates]), pa.array(value_set))
    return candidates[indices >= 0], indices[indices >= 0]


def flatten_list_columns(packed_rows: pa.StructArray, *names: str) -> list[pa.Array]:
    """Explode parallel list columns, repeating scalar columns for each list element."""
    columns = [packed_rows.field(name) for name in names]
    parent_idx = pc.list_parent_indices(
        next(c for c in columns if pa.types.is_nested(c.type))
    )
    return [
        c.flatten() if pa.types.is_nested(c.type) else c.take(parent_idx)
        for c in columns
    ]


def runs(sorted_keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the start and end offsets of each run of equal keys."""
    starts = np.flatnonzero(sorted_keys[1:] != sorted_keys[:-1]) + 1
    return zip([0, *starts], [*starts, len(sorted_keys)])


def ranks_within_groups(sorted_keys: np.ndarray) -> np.ndarray:
    """Return each entry's 0-based position within its group of equal keys."""
    indices = np.arange(len(sorted_keys))
    is_first = np.ones(len(indices), bool)
    is_first[1:] = sorted_keys[1:] != sorted_keys[:-1]
    return indices - np.maximum.accumulate(indices * is_first)


def chunk_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Return consecutive slices whose `sizes` each sum to roughly `target_size`."""
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // target_size, prepend=-1)
    )
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


class SparseRows:
    """A compressed sparse row (CSR) matrix. Entries with a negative row or column are dropped."""

    def __init__(
        self, n_rows: int, row: np.ndarray, column: np.ndarray, value: np.ndarray
    ):
        valid_idx = np.flatnonzero((row >= 0) & (column >= 0))
        order = valid_idx[
            np.argsort(row[valid_idx].astype(np.int64) << 32 | column[valid_idx])
        ]
        self.bounds = np.searchsorted(row[order], np.arange(n_rows + 1))
        self.lengths = np.diff(self.bounds)
        self.columns = column[order].astype(np.intp)
        self.values = value[order]

    def row(self, row_idx: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a row's column indices, in ascending order, and its values."""
        entries = slice(self.bounds[row_idx], self.bounds[row_idx + 1])
        return self.columns[entries], self.values[entries]

    def entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated entry indices of the given rows and the length of each row."""
        lengths = self.lengths[rows]
        entries = (self.bounds[rows + 1] - lengths.cumsum()).repeat(lengths)
        entries += np.arange(len(entries))
        return entries, lengths

    def scaled(
        self, rows: np.ndarray, factors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the columns and values of the given rows, scaling each row by its factor."""
        entries, lengths = self.entries(rows)
        return self.columns[entries], self.values[entries] * factors.repeat(lengths)

    def dense(self, rows: np.ndarray, n_columns: int) -> np.ndarray:
        """Return the given rows as a dense matrix."""
        matrix = np.zeros((len(rows), n_columns))
        for dense_row, row in zip(matrix, rows):
            dense_row.put(*self.row(row))
        return matrix


def sparse_product(left: SparseRows, right: SparseRows) -> Iterator[tuple]:
    """Multiply two sparse matrices in chunks of rows. `left` must have no empty rows.

    Yields (row slice, row indices within the slice, columns, values), sorted by row and column.
    """
    n_terms = np.add.reduceat(right.lengths[left.columns], left.bounds[:-1])
    for chunk in chunk_slices(n_terms + 1, ENTRIES_PER_CHUNK):
        left_entries = slice(*left.bounds[[chunk.start, chunk.stop]])
        columns, terms = right.scaled(
            left.columns[left_entries], left.values[left_entries]
        )
        keys = (
            np.arange(chunk.stop - chunk.start).repeat(n_terms[chunk]) << 32 | columns
        )
        keys, inverse = np.unique(keys, return_inverse=True)
        yield chunk, keys >> 32, keys & 0xFFFFFFFF, np.bincount(
            inverse, terms, len(keys)
        )


def sparse_vectors_to_coo(
    vectors: pa.MapArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert a column of sparse vectors to COO arrays of (row, key, value)."""
    offsets = vectors.offsets.to_numpy()
    entries = slice(offsets[0], offsets[-1])
    rows = np.repeat(np.arange(len(vectors)), np.diff(offsets))
    return rows, vectors.keys.to_numpy()[entries], vectors.items.to_numpy()[entries]


def dot_products(left: pa.MapArray, right: pa.MapArray) -> np.ndarray:
    """Compute pairwise dot products between two blocks of sparse vectors.

    Keys that are frequent on both sides use a single dense matrix product. Rare keys are
    accumulated only for the vectors that contain them.
    """
    shape = len(left), len(right)
    coo = [sparse_vectors_to_coo(left), sparse_vectors_to_coo(right)]
    keys = np.union1d(coo[0][1], coo[1][1])
    by_key = [
        SparseRows(len(keys), keys.searchsorted(key), row, value)
        for row, key, value in coo
    ]
    pair_counts = by_key[0].lengths * by_key[1].lengths
    is_common = pair_counts * DENSE_SPEEDUP > shape[0] * shape[1]

    dense = [
        side.dense(np.flatnonzero(is_common), size) for side, size in zip(by_key, shape)
    ]
    dots = dense[0].T @ dense[1]
    for key in np.flatnonzero(~is_common & (pair_counts > 0)):
        (rows, left_values), (columns, right_values) = (
            side.row(key) for side in by_key
        )
        dots[rows[:, None], columns] += left_values[:, None] * right_values
    return dots


def top_k_indices(values: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top `k` values, largest first, breaking ties by lowest id."""
    if len(values) <= 2 * k:
        return np.lexsort((ids, -values))[:k]
    candidates = np.flatnonzero(values >= np.partition(values, -k)[-k])
    return candidates[np.lexsort((ids[candidates], -values[candidates]))[:k]]


def top_k_per_group(
    values: np.ndarray, lengths: np.ndarray, k: int
) -> list[np.ndarray]:
    """Return the group, 1-based rank and index of the top `k` values in each contiguous group.

    Values must be whole numbers that fit in 32 bits. Ties are broken by lowest index.
    """
    is_large = lengths > max(k, MAX_SORTED_RUN)
    thresholds = np.full(len(lengths), -np.inf)
    ends = lengths.cumsum()
    for group in np.flatnonzero(is_large):
        thresholds[group] = np.partition(
            values[ends[group] - lengths[group] : ends[group]], -k
        )[-k]
    candidates = np.flatnonzero(values >= thresholds.repeat(lengths))
    group = ends.searchsorted(candidates, "right")
    order = np.argsort(
        (group << 32) - values[candidates].astype(np.int64), kind="stable"
    )
    ranks = ranks_within_groups(group) + 1
    in_top_k = ranks <= k
    return [
        group[in_top_k],
        ranks[in_top_k].astype(np.int32),
        candidates[order[in_top_k]],
    ]


def top_k_mask(values: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the top `k` values in each row, breaking ties by lowest column index."""
    if k >= values.shape[1]:
        return np.ones(values.shape, bool)
    cutoff = np.partition(values, -k, axis=1)[:, [-k]]
    mask = values >= cutoff
    n_excess = np.count_nonzero(mask, axis=1) - k
    excess_rows = np.flatnonzero(n_excess > 0)
    is_tied = values[excess_rows] == cutoff[excess_rows]
    rank_from_right = np.cumsum(is_tied[:, ::-1], axis=1, dtype=np.int32)[:, ::-1]
    mask[excess_rows] &= ~(is_tied & (rank_from_right <= n_excess[excess_rows, None]))
    return mask


def flatten_ranked_lists(ranked_lists: list[tuple]) -> list[np.ndarray]:
    """Flatten (key, *parallel arrays) tuples into columns: key, 1-based rank, *arrays."""
    keys, *columns = zip(*ranked_lists)
    lengths = np.array([len(entries) for entries in columns[0]])
    ranks = np.arange(1, lengths.sum() + 1) - (lengths.cumsum() - lengths).repeat(
        lengths
    )
    return [
        np.repeat(keys, lengths),
        ranks.astype(np.int32),
        *map(np.concatenate, columns),
    ]


def _is_non_null_integer(ids: pa.Array) -> bool:
    return pa.types.is_signed_integer(ids.type) and not ids.null_count
