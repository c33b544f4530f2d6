"""Detection and collapsing of periodic runs (tandem repeats) in text.

A *run* is a maximal periodic span of words, reported with its smallest period. A qualifying run has
a known minimum number of consecutive words that match the word one period later, so each period
only needs to be sampled at that stride. The sample counts over all periods form a harmonic series,
and an `ExtensionIndex` looks up the longest common extension at each sampled position.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    expr,
    format_string,
    get,
    sha2,
    size,
    transform,
    when,
)

from ratecraft.llm.batches import map_texts
from ratecraft.llm.columns import with_fields
from ratecraft.llm.extensions import ExtensionIndex

POSITIONS_PER_BATCH = 1 << 16
RUN_TYPE = pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})
DETECTION_TYPE = pa.struct(
    {"n_words": pa.int64(), "runs": pa.list_(RUN_TYPE), "collapsed": pa.string()}
)


@dataclass(frozen=True)
class RunDetector:
    """Detects runs with at least `min_words` words and `min_repeats` full periods."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self):
        if self.min_repeats < 2:
            raise ValueError("A run has at least two periods.")

    def detect(self, docs_df: DataFrame) -> DataFrame:
        """Add or replace `n_words`, `runs` and `collapsed`, computed over each row's full `text`.

        Words are split on ASCII whitespace and compared exactly. `runs` holds each run's `start`
        (zero-based word index), `length` and `period`, sorted by start and period; runs may overlap.
        `collapsed` drops the words after each run's first period and joins the rest with spaces.

        Null or blank text has no words or runs and collapses to an empty string. A text of n words
        takes O(n log n) time, however repetitive it is. Rows, including duplicates, are processed
        independently without a shuffle. Empty input returns empty output.
        """
        return with_fields(
            docs_df, map_texts(col("text"), self._detect_all, DETECTION_TYPE)
        )

    def _detect_all(self, texts: list[bytes]) -> Iterator[tuple[int, list[tuple], str]]:
        tokenized = [text.split() for text in texts]
        word_counts = np.array([len(words) for words in tokenized])
        text_offsets = np.cumsum(word_counts + 1) - (word_counts + 1)
        index = ExtensionIndex(_encode_words(tokenized, word_counts))
        starts, stops, periods = self._runs(index, text_offsets, word_counts)

        boundary_counts = (
            np.bincount(pos, minlength=len(index.symbols))
            for pos in (starts + periods, stops)
        )
        keep_mask = np.cumsum(np.subtract(*boundary_counts)) == 0
        bounds = pairwise([*starts.searchsorted(text_offsets), len(starts)])
        for words, offset, (low, high) in zip(tokenized, text_offsets, bounds):
            text_runs = zip(starts[low:high], stops[low:high], periods[low:high])
            runs = [
                (start - offset, stop - start, period)
                for start, stop, period in text_runs
            ]
            retained_words = (
                compress(words, keep_mask[offset : offset + len(words)].tolist())
                if runs
                else words
            )
            yield len(words), runs, b" ".join(retained_words).decode(errors="replace")

    def _runs(
        self, index: ExtensionIndex, text_offsets: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the starts, stops and periods of all runs, sorted by start and period."""
        run_batches = [
            _find_runs_at(index, *batch)
            for batch in self._grid(index, text_offsets, word_counts)
        ]
        runs = np.unique(
            np.concatenate([np.empty((0, 3), np.int64), *run_batches]), axis=0
        )
        # Runs also match at multiples of their period. Deduplicate; the smallest period sorts first.
        runs = runs[np.unique(runs[:, :2], axis=0, return_index=True)[1]]
        return runs[np.lexsort((runs[:, 2], runs[:, 0]))].T

    def _grid(
        self, index: ExtensionIndex, text_offsets: np.ndarray, word_counts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (positions, periods, strides) batches for sampled words that recur a period later.

        The stride is the minimum number of matches in a run, so no run falls between two samples.
        """
        text_idx, periods = _expand_counts(word_counts // self.min_repeats)
        strides = np.maximum(self.min_words, self.min_repeats * periods) - periods
        sample_counts = (word_counts[text_idx] - periods) // strides
        batch_starts = np.flatnonzero(
            np.diff(np.cumsum(sample_counts) // POSITIONS_PER_BATCH, prepend=-1)
        )
        for low, high in pairwise([*batch_starts, len(sample_counts)]):
            grid_idx, sample_number = _expand_counts(sample_counts[low:high])
            period = periods[low:high][grid_idx]
            stride = strides[low:high][grid_idx]
            positions = (
                text_offsets[text_idx[low:high]][grid_idx] + sample_number * stride - 1
            )
            match_idx = np.flatnonzero(
                index.symbols[positions] == index.symbols[positions + period]
            )
            yield positions[match_idx], period[match_idx], stride[match_idx]


def most_repeated_run(runs: Column) -> Column:
    """Return the run with the highest `length / period` (first on ties), or null if none exist."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        has_more_repeats = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return when(has_more_repeats, run).otherwise(best)

    return aggregate(runs, get(runs, 0), pick_more_repeated)


def summarize_runs(detected_df: DataFrame) -> DataFrame:
    """Summarize each `detect` row as `doc_id`, `n_runs`, the most repeated run and result hashes.

    `start`, `length`, `period` and `exponent_milli` are null for documents without runs.
    """

    def format_run(run: Column) -> Column:
        return format_string("%d,%d,%d\n", run["start"], run["length"], run["period"])

    return detected_df.withColumn("strongest", most_repeated_run(col("runs"))).select(
        "doc_id",
        size("runs").cast("bigint").alias("n_runs"),
        "strongest.*",
        expr("1000 * strongest.length DIV strongest.period AS exponent_milli"),
        sha2(array_join(transform("runs", format_run), ""), 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def _encode_words(tokenized: list[list[bytes]], word_counts: np.ndarray) -> np.ndarray:
    """Dictionary-encode words as integers, appending a unique sentinel after each text."""
    encoded = pa.array(
        list(chain.from_iterable(tokenized)), pa.large_binary()
    ).dictionary_encode()
    sentinels = len(encoded.dictionary) + np.arange(len(tokenized))
    return np.insert(encoded.indices.to_numpy(), np.cumsum(word_counts), sentinels)


def _expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays pairing each index `i` with the numbers 1 through `counts[i]`."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return (
        indices,
        np.arange(1, len(indices) + 1) - (np.cumsum(counts) - counts)[indices],
    )


def _find_runs_at(
    index: ExtensionIndex, places: np.ndarray, periods: np.ndarray, strides: np.ndarray
) -> np.ndarray:
    """Return a (start, stop, period) row for each run whose last matching sample is in `places`."""
    ends = places + index.extension(places, places + periods)
    is_last = ends - places <= strides
    ends, periods, high = ends[is_last], periods[is_last], (ends - strides)[is_last]
    is_long_enough = high + index.extension(high, high + periods) == ends
    ends = ends[is_long_enough]
    periods = periods[is_long_enough]
    high = high[is_long_enough]

    # Binary search for the first position that extends to the same end, avoiding a backward index.
    low = np.full_like(high, -1)
    while (high - low > 1).any():
        mid = (high + low + 1) // 2
        reaches_end = mid + index.extension(mid, mid + periods) == ends
        high = np.where(reaches_end, mid, high)
        low = np.where(reaches_end, low, mid)
    return np.column_stack([high, ends + periods, periods])
