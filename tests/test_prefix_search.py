"""Searches over many popular items stay exact or near-exact without scanning all their raters."""

from dataclasses import replace

import numpy as np
import pytest

from ratecraft.models.collaborative import CollaborativeModel
from ratecraft.operators import joins
from ratecraft.operators.crowd_votes import approx_nearest_voters
from ratecraft.operators.prefix_search import search_by_prefixes
from ratecraft.operators.similarity import compute_similarity_table
from ratecraft.operators.tiles import TileSize
from ratecraft.operators.vectors import USER
from tests import brute_force as brute
from tests.comparison import assert_rows

RATINGS_SCHEMA = "user_id bigint, item_id bigint, rating double"
TILE_SIZE = TileSize(candidates=30)


def make_clustered_ratings(n_users, n_popular, per_user):
    """Generate each user's ratings for `per_user` popular items and 5 of their cluster's 8."""
    rng = np.random.default_rng(n_users)
    return [
        (user, int(item), float(rng.integers(2, 11) / 2))
        for user in range(n_users)
        for item in [
            *rng.choice(n_popular, per_user, replace=False),
            *(1000 + user // 12 * 8 + rng.choice(8, 5, replace=False)),
        ]
    ]


def test_prefix_search_is_exact_without_scanning_all_raters(frame):
    rows = make_clustered_ratings(4000, n_popular=100, per_user=4)
    result = search_by_prefixes(
        CollaborativeModel.fit(frame(RATINGS_SCHEMA, rows)).profiles(USER), 3, TILE_SIZE
    )
    reference = brute.UserBasedPredictor(rows)
    expected = [
        (user, *entry)
        for user in reference.ids
        for entry in reference.most_similar(user, 3)
    ]
    assert_rows(
        result.neighbors.drop("pool"), "entity rank neighbor similarity", expected
    )
    rater_counts = np.bincount([item for _, item, _ in rows])[:100]
    assert result.read < (rater_counts**2).sum() / 3


def test_query_cost_stays_flat_when_raters_grow_tenfold(frame):
    pairs = [(user, item) for user in range(100) for item in (0, 1)]
    read_counts = []
    for n_users in (400, 4000):
        rows = make_clustered_ratings(n_users, n_popular=2, per_user=1)
        model = CollaborativeModel.fit(frame(RATINGS_SCHEMA, rows), k=10, alpha=1)
        targets = frame("entity bigint, other bigint", pairs)
        read_counts.append(
            approx_nearest_voters(
                model.profiles(USER), targets, 10, TILE_SIZE, 0.07
            ).read
        )
    assert 0 < read_counts[1] <= 1.2 * read_counts[0]


@pytest.mark.parametrize("max_error", [0, 0.07])
def test_approximate_predictions_stay_within_error_bound(frame, max_error):
    # The last user dislikes an item that all its other raters like, so all candidate neighbors
    # have negative similarity.
    rows = make_clustered_ratings(600, n_popular=12, per_user=4)
    rows += [(user, 50, 5.0) for user in range(100)] + [(999, 50, 1.0), (999, 51, 5.0)]
    pairs = [
        (user, item)
        for user in [*range(0, 600, 9), 999, -1]
        for item in (0, 1, 50, 1000, -1)
    ]
    model = CollaborativeModel.fit(frame(RATINGS_SCHEMA, rows), k=10, alpha=1)
    model = replace(model, crowd_size=30, vote_error=max_error, tile_size=TILE_SIZE)
    scored = model.predict(frame("user_id bigint, item_id bigint", pairs))
    reference = brute.UserBasedPredictor(rows, 10)
    errors = {
        (row.user_id, row.item_id): row.cf_score
        - reference.scores([row.user_id], [row.item_id])[0, 0]
        for row in scored.collect()
    }
    assert len(errors) == len(pairs) and errors[999, 50] == pytest.approx(0, abs=1e-7)
    assert brute.rmse(errors.values()) <= max_error + 1e-7


def test_triangular_self_join_emits_each_pair_once(frame, monkeypatch):
    monkeypatch.setattr(joins, "GROUP_SLICE", 7)
    rows = make_clustered_ratings(60, n_popular=3, per_user=2)
    reference = brute.UserBasedPredictor(rows)
    user_ratings = brute.group_by_user(rows)
    expected = [
        (user_a, user_b, n_common, reference.similarity[user_a, user_b])
        for user_a in user_ratings
        for user_b in user_ratings
        if user_a < user_b
        and (n_common := len(user_ratings[user_a].keys() & user_ratings[user_b].keys()))
    ]
    actual = compute_similarity_table(
        CollaborativeModel.fit(frame(RATINGS_SCHEMA, rows)).profiles(USER)
    )
    assert_rows(actual, "entity neighbor n_common similarity", expected)
