"""Tests that periodic runs and longest common extensions match brute-force implementations."""

from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratecraft.llm.extensions import DIFFERENCE_COVER, COVER_MODULUS, ExtensionIndex
from ratecraft.llm.periodic_runs import RunDetector, summarize_runs
from tests.comparison import assert_rows
from tests.llm import made_up, plain_runs
from tests.llm.made_up import DOCUMENTS_SCHEMA, to_sorted_tuples


def make_repetitive_words(rng, depth=3):
    """Generate a word list with nested periodic runs from a small vocabulary."""
    if not depth:
        return rng.choices(["a", "A", "b"], k=rng.randint(1, 3))
    parts = (
        make_repetitive_words(rng, depth - 1) * rng.choice([1, 1, 4, 7])
        for _ in range(2)
    )
    return [word for part in parts for word in part[rng.randint(0, 1) :]]


@pytest.fixture(scope="module")
def rows():
    rng = Random(12)
    previous = ["a"]
    fibonacci = ["a", "b"]
    while len(fibonacci) < 900:
        previous, fibonacci = fibonacci, fibonacci + previous
    texts = [" ".join(make_repetitive_words(rng, 1 + n % 3)) for n in range(150)]
    texts += ["x " * n for n in range(9)] + [
        " ".join(fibonacci),
        "a\tb\n" * 4 + "c d " * 4,
    ]
    texts += [(made_up.prose(rng, 70) + " ") * 4] * 5
    return list(enumerate(texts))


def test_difference_cover_generates_all_residues():
    assert set(
        np.subtract.outer(DIFFERENCE_COVER, DIFFERENCE_COVER).ravel() % COVER_MODULUS
    ) == set(range(COVER_MODULUS))


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 2), min_size=1), st.integers(1, 60)),
        min_size=1,
    )
)
def test_extensions_match_common_prefix_lengths(segments):
    symbols = [
        symbol for pattern, n_repeats in segments for symbol in pattern * n_repeats
    ] + [3]
    index = ExtensionIndex(np.array(symbols))
    left, right = np.random.default_rng(0).integers(len(symbols), size=(2, 300))
    left, right = left[left != right], right[left != right]
    expected = [
        len(commonprefix([symbols[a:], symbols[b:]])) for a, b in zip(left, right)
    ]
    assert index.extension(left, right).tolist() == expected
    assert len(index.sampled) <= len(symbols) / 5 + len(DIFFERENCE_COVER)


@pytest.mark.parametrize("limits", [(6, 4), (2, 2), (20, 3)])
def test_runs_and_collapsed_texts_match_reference(frame, rows, limits):
    detected = RunDetector(*limits).detect(frame(DOCUMENTS_SCHEMA, rows)).collect()
    assert len(detected) == len(rows)
    for row in detected:
        words = row.text.encode().split()
        assert row.runs == plain_runs.find_runs(words, *limits)
        assert row.collapsed.encode() == plain_runs.collapsed(words, row.runs)


def test_summarize_runs_handles_edge_cases_and_ties(frame, rows):
    rows = rows + [row for row in made_up.make_edge_case_documents() if row[0] != 2**62]
    docs = made_up.with_conflicting_columns(frame(DOCUMENTS_SCHEMA, rows))
    docs = docs.selectExpr(
        "*", "1 AS runs", "2 AS collapsed", "3 AS strongest", "4 AS length"
    )
    expected = [
        plain_runs.summary(doc_id, (text or "").encode().split())
        for doc_id, text in rows
    ]
    assert to_sorted_tuples(
        summarize_runs(RunDetector().detect(docs)).collect()
    ) == to_sorted_tuples(expected)
    assert_rows(
        summarize_runs(RunDetector().detect(docs.limit(0))),
        plain_runs.SUMMARY_COLUMNS,
        [],
    )


def test_long_texts_are_not_truncated(frame):
    unique_words = " ".join(map(str, range(60_000)))
    docs = frame(
        DOCUMENTS_SCHEMA,
        [(1, "la " * 300_000), (2, f"{unique_words} " * 4 + "end " * 6)],
    )
    assert to_sorted_tuples(
        RunDetector().detect(docs).select("doc_id", "runs", "collapsed").collect()
    ) == [
        (1, [(0, 300_000, 1)], "la"),
        (2, [(0, 240_000, 60_000), (240_000, 6, 1)], f"{unique_words} end"),
    ]
