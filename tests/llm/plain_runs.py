"""Brute-force reference implementation of periodic run detection."""

from hashlib import sha256

import numpy as np

SUMMARY_COLUMNS = (
    "doc_id n_runs start length period exponent_milli runs_sha256 collapsed_sha256"
)


def find_runs(words, min_words=6, min_repeats=4):
    """Find each run's (start, length, period) by comparing the text with shifts of itself."""
    word_ids = {word: index for index, word in enumerate(words)}
    symbols = np.array([word_ids[word] for word in words])
    min_periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        edges = np.flatnonzero(
            np.diff(symbols[period:] == symbols[:-period], prepend=0, append=0)
        )
        starts = edges[::2]
        lengths = edges[1::2] - edges[::2] + period
        is_long_enough = lengths >= max(min_words, min_repeats * period)
        for span in zip(
            starts[is_long_enough].tolist(), lengths[is_long_enough].tolist()
        ):
            min_periods.setdefault(span, period)
    return sorted(
        ((*span, p) for span, p in min_periods.items()), key=lambda r: (r[0], r[2])
    )


def collapsed(words, runs):
    dropped = {
        n
        for start, length, period in runs
        for n in range(start + period, start + length)
    }
    return b" ".join(word for n, word in enumerate(words) if n not in dropped)


def summary(doc_id, words):
    runs = find_runs(words)
    top_run = max(runs, key=lambda run: run[1] / run[2], default=None)
    top_run_stats = (*top_run, 1000 * top_run[1] // top_run[2]) if runs else (None,) * 4
    payloads = b"".join(b"%d,%d,%d\n" % run for run in runs), collapsed(words, runs)
    return (
        doc_id,
        len(runs),
        *top_run_stats,
        *(sha256(payload).hexdigest() for payload in payloads),
    )
