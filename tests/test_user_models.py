"""Per-user regressions converge to the optimum, whether fitted from rows or from moments."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from ratecraft.functions.arrays import top_k_mask
from ratecraft.functions.regression import Penalty, Sample
from ratecraft.operators import user_models
from ratecraft.operators.tiles import Tiling
from ratecraft.operators.user_models import FitSettings, fit_users
from tests.comparison import assert_rows

PENALTIES = [
    Penalty(0.05, 0.05, True),
    Penalty(0.002, 0.0005, True),
    Penalty(0.0, 0.01, False),
]


@st.composite
def problems(draw):
    shape = draw(st.integers(1, 12)), draw(st.integers(1, 20))
    design = draw(arrays(float, shape, elements=st.sampled_from([0, 0, 1, 0.25, 0.6])))
    return design, draw(
        arrays(float, shape[0], elements=st.sampled_from([1, 2.5, 3.3, 5]))
    )


@settings(deadline=None, max_examples=300, database=None)
@given(problems(), st.sampled_from(PENALTIES), st.booleans())
def test_solutions_meet_the_optimality_conditions(problem, penalty, from_moments):
    design, target = problem
    extended = np.column_stack([np.ones(len(target)), target, design])
    sample = (
        Sample.of_moments(extended.T @ extended)
        if from_moments
        else Sample.of_rows(*problem)
    )
    intercept, weights = sample.solve(penalty)

    residuals = target - intercept - design @ weights
    neg_grad = (
        residuals @ design / (len(target) if penalty.per_row else 1)
        - penalty.l2 * weights
    )
    assert abs(residuals.sum()) < 1e-6
    assert np.all(np.abs(neg_grad) <= penalty.l1 + 1e-6)
    assert np.allclose(
        neg_grad[weights != 0], penalty.l1 * np.sign(weights[weights != 0]), atol=1e-6
    )


@settings(deadline=None, database=None)
@given(arrays(np.int32, (4, 9), elements=st.integers(-2, 2)), st.integers(1, 10))
def test_top_k_mask_matches_stable_sort(values, k):
    ranks = np.argsort(np.argsort(-values, axis=1, kind="stable"), axis=1)
    assert np.array_equal(top_k_mask(values, k), ranks < k)


@pytest.mark.parametrize(
    "max_direct_ratings", [2, 4096], ids=["from moments", "direct"]
)
def test_falls_back_to_ridge_when_elastic_net_weights_are_zero(
    frame, max_direct_ratings
):
    vectors = [{}, {0: 0.05}, {0: 0.1}, {0: 0.5}, {0: 1.0}]
    ratings = [
        (1, 0, 1),
        (1, 3, 3),
        (1, 4, 5),
        (2, 0, 3),
        (2, 1, 3),
        (2, 2, 4),
        (3, 0, 2),
        (3, 4, 2),
    ]
    models = fit_users(
        frame("user_id bigint, item_id bigint, rating double", ratings),
        frame("item_id bigint, features map<int, double>", enumerate(vectors)),
        FitSettings(max_direct_ratings=max_direct_ratings),
    )
    assert_rows(
        models.selectExpr(
            "user_id", "n_train", "kind", "intercept", "weights[0] AS weight"
        ),
        "user_id n_train kind intercept weight",
        [
            (1, 3, "elastic_net", 1.576923, 2.846154),
            (2, 3, "ridge", 3.166667, 3.333333),
        ],
    )


def test_fits_ridge_only_for_users_with_zero_elastic_net_weights(frame, monkeypatch):
    settings = FitSettings()
    original_solve = user_models.solve_users
    ridge_user_ids = set()

    def spy_solve_users(train, items, problems, settings):
        if settings.ridge in problems:
            ridge_user_ids.update(row.user_id for row in train.collect())
        return original_solve(train, items, problems, settings)

    monkeypatch.setattr(user_models, "solve_users", spy_solve_users)
    ratings = [(1, 0, 1), (1, 1, 3), (1, 2, 5), (2, 0, 3), (2, 1, 3), (2, 2, 3)]
    models = fit_users(
        frame("user_id bigint, item_id bigint, rating double", ratings),
        frame(
            "item_id bigint, features map<int, double>",
            enumerate([{}, {0: 0.5}, {0: 1.0}]),
        ),
        settings,
    )
    assert_rows(
        models["user_id", "kind"], "user_id kind", [(1, "elastic_net"), (2, "ridge")]
    )
    assert ridge_user_ids == {2}


def test_item_features_are_sent_at_most_once_per_task(spark, frame, monkeypatch):
    map_calls, original_map = [], Tiling.map

    def spy_map(tiling, kernel, schema):
        map_calls.append((tiling.tables["items"].count(), tiling.n_tasks))
        return original_map(tiling, kernel, schema)

    monkeypatch.setattr(Tiling, "map", spy_map)
    ratings = spark.range(4000).selectExpr(
        "id DIV 4 user_id", "id % 4 item_id", "1D + id % 5 rating"
    )
    items = frame(
        "item_id int, features map<int, double>", [(n, {n: 1.0}) for n in range(3)]
    )
    solutions = user_models.solve_users(
        ratings, items, [FitSettings().ridge], FitSettings()
    )
    assert_rows(solutions.groupBy("n_train").count(), "n_train count", [(3, 1000)])
    [(n_vectors, n_tasks)] = map_calls
    assert n_vectors <= 3 * n_tasks


def test_rejects_settings_without_unique_solution():
    with pytest.raises(ValueError, match="unique"):
        FitSettings(l1_ratio=1.0)
