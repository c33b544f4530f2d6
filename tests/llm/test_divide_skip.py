"""Tests that MergeSkip and inverted list search match brute-force counting."""

from collections import Counter
from itertools import accumulate, chain, pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ratecraft.llm.divide_skip import InvertedLists, merge_skip

SETS_STRATEGY = st.lists(
    st.sets(st.integers(0, 25), min_size=1), min_size=1, max_size=14
)


@settings(deadline=None)
@given(SETS_STRATEGY, st.integers(1, 8), st.sets(st.integers(0, 25)))
def test_merge_skip_finds_values_meeting_threshold(lists, threshold, excluded):
    entries = [value for values in lists for value in sorted(values)]
    spans = pairwise(accumulate(map(len, lists), initial=0))
    candidates = sorted(set(range(26)) - excluded)
    counts = Counter(entries)
    expected = [
        (value, counts[value]) for value in candidates if counts[value] >= threshold
    ]
    assert list(merge_skip(entries, spans, threshold, candidates)) == expected


@settings(deadline=None)
@given(SETS_STRATEGY, st.randoms())
def test_search_finds_sets_meeting_min_overlap(sets, rng):
    is_indexed = np.array([rng.random() < 0.8 for _ in sets])
    min_overlap = np.array([rng.randint(1, 6) for _ in sets])
    offsets = np.cumsum([0, *map(len, sets)])
    index = InvertedLists(np.array(list(chain(*sets))), offsets, is_indexed)
    candidates = np.flatnonzero(is_indexed)
    for query, query_set in enumerate(sets):
        expected = [i for i in candidates if len(query_set & sets[i]) >= min_overlap[i]]
        assert list(index.search(query, candidates, min_overlap)) == expected
