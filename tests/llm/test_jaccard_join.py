"""Tests that the Jaccard join's edges and connected components match an all-pairs comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from ratecraft.llm import jaccard_join, joins
from ratecraft.llm.batches import distinct, window_hashes, word_hashes
from ratecraft.llm.divide_skip import ParityBitmaps
from ratecraft.llm.jaccard_join import JaccardJoin
from tests.llm import made_up
from tests.llm.made_up import DOCUMENTS_SCHEMA, to_sorted_tuples


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def brute_force(rows, percent=75, width=5):
    """Return the shingle set sizes, index pairs of similar rows, and each row's component."""
    sets = [shingles(text, width) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    edges = []
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(sets[a] & sets[b])
        if overlap and 100 * overlap >= percent * (
            len(sets[a]) + len(sets[b]) - overlap
        ):
            edges.append((a, b))
            if components[a] is not components[b]:
                for member in (merged := components[a] | components[b]):
                    components[member] = merged
    return list(map(len, sets)), edges, components


def smallest_id(rows, indices):
    return min((rows[i][0] for i in indices if rows[i][0] is not None), default=None)


def expected_components(rows, **kwargs):
    sizes, _, components = brute_force(rows, **kwargs)
    return to_sorted_tuples(
        (row[0], size, smallest_id(rows, component))
        for row, size, component in zip(rows, sizes, components)
    )


def apply_random_edits(rng, words, n_edits):
    words = words[: rng.choice([len(words), len(words), int(0.85 * len(words))])]
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = rng.choice(["the", "of", *made_up.words(rng, 1)])
    return words


@pytest.fixture(scope="module")
def rows():
    rng = Random(4)
    base, chain, boilerplate = (made_up.words(rng, count) for count in (90, 400, 30))
    texts = [apply_random_edits(rng, base, rng.randint(0, 4)) for _ in range(150)]
    texts += [chain[start : start + 60] for start in range(0, 340, 7)]
    texts += [boilerplate + made_up.words(rng, rng.randint(1, 12)) for _ in range(60)]
    texts += [made_up.words(rng, 50) for _ in range(30)]
    texts += [
        "a b c d e f g h".split(),
        "A b  C d e f\ng".split(" "),
        "b c d e f g z".split(),
    ]
    texts += [["É", "x"], ["é", "x"], ["É", "X"], ["ONE"], ["one", "one"]]
    ids = rng.sample(range(10, 10_000), len(texts))
    edge_cases = made_up.make_edge_case_documents()
    return [
        *zip(ids, map(" ".join, texts)),
        *edge_cases,
        (9, edge_cases[-2][1] + " and more"),
    ]


@pytest.fixture(scope="module")
def docs(frame, rows):
    return made_up.with_conflicting_columns(frame(DOCUMENTS_SCHEMA, rows))


@pytest.fixture(scope="module")
def join(docs):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "ROWS_PER_SALT", 20)
        return JaccardJoin.index(docs)


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(jaccard_join, "SLICE_WEIGHT", 2500)


def test_components_match_brute_force_across_tiles(join, rows, small_tiles):
    assert to_sorted_tuples(join.components().collect()) == expected_components(rows)


def test_links_and_membership_match_brute_force(join, rows, small_tiles):
    sizes, edges, _ = brute_force(rows)
    canonical_ids = [
        (
            smallest_id(rows, [i for i, other in enumerate(rows) if other[1] == text])
            if size
            else doc_id
        )
        for (doc_id, text), size in zip(rows, sizes)
    ]
    near_duplicates = [(a, b) for a, b in edges if rows[a][1] != rows[b][1]]
    expected = {
        tuple(sorted([canonical_ids[a], canonical_ids[b]])) for a, b in near_duplicates
    }
    assert to_sorted_tuples(join.links().collect()) == to_sorted_tuples(expected)
    assert to_sorted_tuples(join.membership().collect()) == to_sorted_tuples(
        zip(next(zip(*rows)), canonical_ids)
    )


def test_keeps_one_row_per_component_without_broadcast(join, docs, rows, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 1)
    deduplicated_df = join.keep_one_per_group(docs)
    components = set(map(frozenset, brute_force(rows)[2]))
    assert deduplicated_df.columns == docs.columns
    expected = to_sorted_tuples(
        [smallest_id(rows, component)] for component in components
    )
    assert to_sorted_tuples(deduplicated_df.select("doc_id").collect()) == expected


def test_custom_threshold_with_heavily_overlapping_sets(frame):
    rng = Random(5)
    rows = [
        (n, " ".join(rng.sample("abcdefghijklmnopqrst", 3 + n % 9))) for n in range(150)
    ]
    actual_df = JaccardJoin.index(
        frame(DOCUMENTS_SCHEMA, rows), percent=60, width=1
    ).components()
    assert to_sorted_tuples(actual_df.collect()) == expected_components(
        rows, percent=60, width=1
    )


def test_empty_input_returns_no_rows(frame):
    assert JaccardJoin.index(frame(DOCUMENTS_SCHEMA, [])).components().collect() == []


def test_bitmap_filter_has_few_false_positives_on_templated_texts():
    rng = Random(6)
    template = [f"word{position}" for position in range(200)]
    variants = [
        [w + rng.choice("abcd") * w.endswith("5") for w in template] for _ in range(300)
    ]
    variants += [
        [*variant[:-40], *rng.choice(variants)[-40:]] for variant in variants[:20]
    ]
    rows = list(enumerate(map(" ".join, variants)))
    sets = [
        distinct(window_hashes(hashes, 5))
        for hashes in word_hashes([t.encode() for _, t in rows])
    ]
    bitmaps = ParityBitmaps(np.concatenate(sets), np.cumsum([0, *map(len, sets)]))
    candidates = {
        (other, query)
        for query in range(len(sets))
        for other in np.flatnonzero(
            7 * bitmaps.most_shared(query, np.arange(query)) >= 6 * 196
        )
    }
    edges = set(brute_force(rows)[1])
    assert (
        len(edges) >= 20 and edges <= candidates and len(candidates) < len(edges) + 10
    )
