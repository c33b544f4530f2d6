"""Upper bounds on candidate scores always hold, and they tighten as the dataset grows."""

import numpy as np
import pyarrow as pa
import pytest

from ratecraft.functions.vote_index import NeighborhoodIndex
from tests import brute_force as brute


def make_synthetic_ratings(seed, n_users, n_items, n_hubs):
    rng = np.random.default_rng(seed)
    return [
        (user, int(item), float(rng.integers(1, 6)))
        for user in range(n_users)
        for item in [
            *np.flatnonzero(rng.random(n_hubs) < 0.7),
            *(n_hubs + rng.choice(n_items, rng.integers(1, 9), replace=False)),
        ]
    ]


def build_panel_and_user_inputs(reference, hubs, k):
    """Build an index of all items and records for all users from the dense model, without Spark."""
    users = reference.user_side
    items = reference.item_side

    def get_entries(side, entity, other_ids):
        residuals = side.residuals[side.rows[entity]]
        selected = residuals[[side.columns[other] for other in other_ids]]
        return selected, selected / (np.sqrt(np.nansum(residuals**2)) or 1)

    def get_observed_ids(side, entity):
        row = side.residuals[side.rows[entity]]
        return sorted(
            other for other, column in side.columns.items() if not np.isnan(row[column])
        )

    def build_user_record(user):
        rated = get_observed_ids(users, user)
        residuals, weights = np.hstack(
            [get_entries(items, item, [user]) for item in rated]
        )
        stats = {
            "user_mean": users.means[users.rows[user]],
            "user_known": True,
            "stance": 1,
        }
        arrays = dict(
            item_id=rated, rated=rated, item_weight=weights, item_residual=residuals
        )
        return {
            "user_id": user,
            "user_weight": get_entries(users, user, rated)[1],
            **arrays,
            **stats,
        }

    def build_candidate_record(item):
        raters = get_observed_ids(items, item)
        residuals = users.residuals[
            [users.rows[rater] for rater in raters], users.columns[item]
        ]
        stats = {"item_mean": items.means[items.rows[item]], "item_known": True}
        lifts = [0.0, np.abs(residuals).max()]
        return dict(
            item_id=item, user_id=raters, user_residual=residuals, lifts=lifts, **stats
        )

    user_records = pa.array([*map(build_user_record, users.ids)])
    candidates = pa.array([*map(build_candidate_record, items.ids)])
    tables = {"candidates": candidates, "ballots": candidates, "raters": user_records}
    return NeighborhoodIndex(tables, 0.6, k, hubs), user_records


def compute_bound_slack(ratings, n_hubs, k):
    reference = brute.Neighborhood(ratings, k)
    index, user_records = build_panel_and_user_inputs(reference, list(range(n_hubs)), k)
    expected = np.array(
        [
            reference.scores(user, reference.item_side.ids, 0.6)
            for user in reference.user_side.ids
        ]
    )
    scorer = index.meet(user_records)
    pairs = np.indices(expected.shape).reshape(2, -1)
    np.testing.assert_allclose(scorer.values(*pairs), expected.ravel(), atol=1e-7)
    np.testing.assert_allclose(index.matrix(user_records), expected, atol=1e-7)
    return scorer.bounds(*pairs) - expected.ravel()


@pytest.mark.parametrize("k", [1, 4, 30])
@pytest.mark.parametrize("n_hubs", [0, 1, 3])
def test_no_score_exceeds_its_bound(n_hubs, k):
    assert (
        compute_bound_slack(make_synthetic_ratings(k, 200, 60, n_hubs), n_hubs, k).min()
        > -1e-9
    )


def test_bounds_tighten_as_sparsity_increases():
    dense_slack, sparse_slack = (
        compute_bound_slack(make_synthetic_ratings(0, 4 * n, n, 1), 1, 30).mean()
        for n in (30, 300)
    )
    assert sparse_slack < 0.7 * dense_slack
