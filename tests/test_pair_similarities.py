"""Pair similarity uses whole vectors, falling back to per-element rows only for long vectors."""

import pytest

from ratecraft.models.collaborative import CollaborativeModel
from ratecraft.operators import similarity
from ratecraft.operators.vectors import ITEM
from ratecraft.runtime import materialize
from tests.test_similarity_packs import ROWS


@pytest.mark.parametrize(("limit", "walks"), [(256, False), (10, True)])
def test_elementwise_fallback_is_used_only_for_long_vectors(
    frame, monkeypatch, limit, walks
):
    monkeypatch.setattr(similarity, "MAX_FOLDED_CELLS", limit, raising=False)
    ratings = frame("user_id bigint, item_id bigint, rating double", ROWS)
    profiles = CollaborativeModel.fit(ratings).profiles(ITEM)
    all_pairs = [(a, b) for b in range(40) for a in range(b)]
    pairs = materialize(frame("entity bigint, neighbor bigint", all_pairs))
    actual = similarity.with_pair_similarity(profiles, pairs)
    expected = similarity.compute_similarity_table(profiles).drop("n_common")
    assert sorted(actual.collect()) == sorted(expected.collect())
    assert (
        "longer_weight" in actual._jdf.queryExecution().analyzed().toString()
    ) == walks
