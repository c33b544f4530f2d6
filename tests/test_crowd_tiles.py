"""Neighbor search for a hot item whose raters span several tiles."""

import random
from dataclasses import replace

import pytest

from ratecraft.functions import crowd_search
from ratecraft.models.collaborative import CollaborativeModel
from ratecraft.operators import neighbors
from ratecraft.operators.tiles import TileSize
from ratecraft.operators.vectors import ITEM, USER
from tests import brute_force as brute
from tests.comparison import assert_rows, assert_same_rows

K, POPULAR, N_USERS = 3, 0, 400
NEIGHBOR_COLUMNS = "user_id item_id rank neighbor_id similarity residual"


def make_hot_item_ratings() -> list[tuple]:
    """Generate short rating histories on a coarse scale, so many similarities tie or are 0."""
    rng = random.Random(7)
    return [
        (user, item, float(rng.choice([1, 3, 5])))
        for user in range(N_USERS)
        for item in [POPULAR] * (user % 4 > 0)
        + rng.sample(range(1, 90), rng.randint(0, 3))
    ]


def fit_model_with_expected(frame, rows: list[tuple], id_type: str = "bigint") -> tuple:
    ratings = frame(f"user_id {id_type}, item_id {id_type}, rating double", rows)
    model = CollaborativeModel.fit(ratings, k=K, min_hub_size=100)
    pairs = sorted({(user, model.hubs[0]) for user, _, _ in rows})
    reference = brute.UserBasedPredictor(rows, K)
    expected = [
        (*pair, rank, *neighbor)
        for pair in pairs
        for rank, neighbor in enumerate(reference.nearest(*pair), 1)
    ]
    pairs_df = frame(f"user_id {id_type}, item_id {id_type}", pairs)
    return replace(model, tile_size=TileSize(load=300)), pairs_df, expected


@pytest.fixture(scope="module")
def crowded(frame):
    return fit_model_with_expected(frame, make_hot_item_ratings())


@pytest.fixture(autouse=True)
def without_a_cell_per_overlap(monkeypatch):
    def fail_if_called(*_):
        raise AssertionError("The crowd was searched cell by cell.")

    monkeypatch.setattr(neighbors, "search_pools", fail_if_called)


@pytest.mark.parametrize("head", [1, 4], ids=["heads too short", "usual heads"])
def test_block_search_finds_exact_neighbors(crowded, monkeypatch, head):
    model, pairs_df, expected = crowded
    monkeypatch.setattr(crowd_search, "HEAD_PER_NEIGHBOR", head)
    assert_rows(
        model.neighbors(pairs_df, [USER]).drop("side"), NEIGHBOR_COLUMNS, expected
    )


def test_block_search_supports_string_ids(frame):
    rows = [
        (f"u{user}", f"i{item}", rating)
        for user, item, rating in make_hot_item_ratings()
    ]
    model, pairs_df, expected = fit_model_with_expected(frame, rows, "string")
    assert_rows(
        model.neighbors(pairs_df, [USER]).drop("side"), NEIGHBOR_COLUMNS, expected
    )


def test_block_search_scores_match_single_tile(crowded):
    model, pairs_df, _ = crowded
    scores = (
        variant.with_scores_by_count(pairs_df, [1, 2, 7], [USER]).selectExpr(
            "user_id", "posexplode(user_scores)"
        )
        for variant in (model, replace(model, tile_size=TileSize()))
    )
    assert_same_rows(*scores)


def test_item_neighbor_search_does_not_replicate_raters_per_long_history(crowded):
    model, pairs_df, _ = crowded
    reference = brute.Neighborhood(make_hot_item_ratings(), k=K).item_side
    expected = [
        (user, item, rank, *neighbor)
        for user, item in pairs_df.collect()
        for rank, neighbor in enumerate(reference.nearest(item, user), 1)
    ]
    actual = replace(model, tile_size=TileSize(load=300, candidates=2)).neighbors(
        pairs_df, [ITEM]
    )
    assert_rows(actual.drop("side"), NEIGHBOR_COLUMNS, expected)
