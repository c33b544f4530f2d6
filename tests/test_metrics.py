"""Metrics, tuning and baselines checked against hand-computed examples."""

import pytest
from ratecraft.operators import clusters, popularity, tuning
from tests.comparison import assert_rows

RATINGS_SCHEMA = "user_id bigint, item_id bigint, rating double"


def test_sweep_breaks_ties_by_lowest_weight(frame):
    scored = frame("a double, b double, rating double", [(3.3, 3.3, 4), (6, 7, 5)])
    best = tuning.sweep_weight(scored, "a", "b", "alpha").filter("is_best")
    assert [row.alpha for row in best.collect()] == [0.0]


def test_convex_weights_ignore_bad_predictor_and_handle_duplicate_columns(frame):
    rows = [(4, 4, 1, 9, 3), (3, 3, 6, 9, 4)]
    scored = frame("a double, twin double, b double, bad double, rating double", rows)
    (w_a, w_duplicate, w_b, w_bad), n_rows, error = tuning.fit_convex_weights(
        scored, ["a", "twin", "b", "bad"]
    )
    assert (w_a + w_duplicate, w_b, w_bad, n_rows, error) == pytest.approx(
        (2 / 3, 1 / 3, 0, 2, 0), abs=1e-6
    )


def test_popular_recommendations_skip_long_runs_of_rated_items(frame):
    train = frame(
        RATINGS_SCHEMA,
        [(1, item, 3) for item in range(40) if item != 17] + [(2, 39, 3)],
    )
    catalog = frame("item_id bigint", [(item,) for item in range(41)])
    recommendations = popularity.recommend_popular_items(
        frame("user_id bigint", [(1,), (3,)]), catalog, train, 3
    )
    expected = [(1, 1, 17), (1, 2, 40), (3, 1, 39), (3, 2, 0), (3, 3, 1)]
    assert_rows(recommendations, "user_id rank item_id", expected)


def test_long_chain_forms_one_connected_component(frame):
    chain = [node * 37 % 101 for node in range(101)]
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [(201, 200)]
    entities = frame("entity bigint", [(node,) for node in [*chain, 200, 201, 300]])
    assert_rows(
        clusters.find_connected_components(
            entities, frame("entity bigint, neighbor bigint", edges)
        ),
        "entity cluster_id cluster_size",
        [
            *((node, 0, 101) for node in chain),
            (200, 200, 2),
            (201, 200, 2),
            (300, 300, 1),
        ],
    )
