"""Utilities for running Arrow UDFs over size-bounded text slices and hashing words with NumPy."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

SLICE_BYTES = 1 << 20

# Odd multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def map_texts(
    text: Column, func: Callable[[list[bytes]], Iterable], return_type: pa.DataType
) -> Column:
    """Apply `func` to a text column as an Arrow UDF, in slices of about 1 MiB.

    `func` takes a list of UTF-8 encoded texts and returns one value per text. Nulls are passed as
    empty bytes, and texts larger than the slice size are never split.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in iter_text_slices(batch):
                yield pa.array(list(func(texts)), return_type)

    # Mark the UDF as nondeterministic so the optimizer does not evaluate it again in a filter.
    return arrow_udf(
        process_batches, from_arrow_type(return_type)
    ).asNondeterministic()(text.cast("string"))


def iter_text_slices(texts: pa.Array) -> Iterator[list[bytes]]:
    """Yield the texts of an Arrow batch as lists of bytes, about `SLICE_BYTES` per list."""
    for text_slice in iter_array_slices(texts):
        yield [text or b"" for text in text_slice.cast(pa.large_binary()).to_pylist()]


def iter_array_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Split an Arrow batch into slices of about `target_bytes`, without splitting any text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(lengths) - lengths) // target_bytes, prepend=-1)
    )
    return (texts[start:stop] for start, stop in pairwise([*starts, len(texts)]))


def word_hashes(texts: list[bytes]) -> list[np.ndarray]:
    """Return an array of 64-bit word hashes for each text, in word order."""
    joined = b" " + b" ".join(texts) + b" " * 8
    data = np.frombuffer(joined, np.uint8)
    is_space = (data == 32) | (data - np.uint8(9) < 5)
    word_bounds = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts, ends = word_bounds[::2], word_bounds[1::2]

    # Hash each 8-byte chunk with its distance to the end of the word, then sum per word.
    n_chunks = (ends - starts + 7) >> 3
    first_chunk = np.cumsum(n_chunks) - n_chunks
    offsets = np.repeat(starts - 8 * first_chunk, n_chunks) + 8 * np.arange(
        n_chunks.sum()
    )
    remaining_bytes = (np.repeat(ends, n_chunks) - offsets).view(np.uint64)
    chunks = np.ndarray(len(joined) - 7, "<u8", joined, strides=1)[offsets]
    chunks <<= 64 - 8 * np.minimum(remaining_bytes, 8)
    hashes = np.add.reduceat(_mix(_mix(chunks) + remaining_bytes), first_chunk)

    text_bounds = np.searchsorted(
        starts, np.cumsum([1, *(len(text) + 1 for text in texts)])
    )
    return [hashes[start:stop] for start, stop in pairwise(text_bounds.tolist())]


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` values. Shorter inputs return an empty array."""
    n_windows = max(len(hashes) - width + 1, 0)
    windows = hashes[:n_windows].copy()
    for offset in range(1, width):
        windows *= GOLDEN_RATIO_64
        windows += hashes[offset : offset + n_windows]
    return windows


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def byte_counts(text: bytes) -> np.ndarray:
    return np.bincount(np.frombuffer(text, np.uint8), minlength=256)


def build_byte_class_matrix(*classes: Iterable[int]) -> np.ndarray:
    """Build an indicator matrix that maps `byte_counts` to counts per byte class."""
    return np.array(
        [np.isin(np.arange(256), list(members)) for members in classes], np.int64
    )


def _mix(values: np.ndarray) -> np.ndarray:
    for multiplier in MIX_MULTIPLIERS:
        values ^= values >> 31
        values *= multiplier
    return values ^ (values >> 31)
