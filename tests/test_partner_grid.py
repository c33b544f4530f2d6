"""A grid of vector blocks finds the same neighbors as grouped search with far less shuffling."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratecraft.functions.arrays import top_k_per_group
from ratecraft.models.collaborative import CollaborativeModel
from ratecraft.operators import partners
from ratecraft.operators.neighbors import most_similar
from ratecraft.operators.tiles import TileSize, Tiling
from ratecraft.operators.vectors import USER
from tests import brute_force as brute
from tests.comparison import assert_rows
from tests.test_prefix_search import RATINGS_SCHEMA, make_clustered_ratings

ROWS = make_clustered_ratings(600, n_popular=12, per_user=4)


@pytest.fixture
def always_in_a_grid(monkeypatch):
    original_planner = partners._grid_if_lighter

    def force_grid(queries, candidates, load, size, tails):
        assert (
            grid := original_planner(
                queries, candidates, 10**12, replace(size, load=2000), tails
            )
        )
        return grid

    monkeypatch.setattr(partners, "_grid_if_lighter", force_grid)


@pytest.fixture(scope="module")
def hubbed(frame):
    """Fit a model where eight of the twelve popular items are hubs and four form the tails."""
    return CollaborativeModel.fit(frame(RATINGS_SCHEMA, ROWS), min_hub_size=100)


def assert_most_similar(actual, k):
    reference = brute.UserBasedPredictor(ROWS)
    expected = [
        (user, *entry)
        for user in reference.ids
        for entry in reference.most_similar(user, k)
    ]
    assert_rows(actual, "entity rank neighbor similarity", expected)


def test_many_tiles_shuffle_fewer_elements_than_pairwise_products(frame, monkeypatch):
    tables, original_map = [], Tiling.map
    monkeypatch.setattr(
        Tiling,
        "map",
        lambda self, *args: tables.extend(self.tables.values())
        or original_map(self, *args),
    )
    profiles = CollaborativeModel.fit(frame(RATINGS_SCHEMA, ROWS)).profiles(USER)
    assert_most_similar(most_similar(profiles, 3, TileSize(load=4000)), 3)
    packed_dfs = (df for df in tables if dict(df.dtypes)["weight"].startswith("array"))
    n_shuffled = sum(df.agg(F.sum(F.size("weight"))).first()[0] for df in packed_dfs)
    assert n_shuffled < (np.bincount([item for _, item, _ in ROWS]) ** 2).sum() / 3


@pytest.mark.usefixtures("always_in_a_grid")
def test_grid_similarity_includes_hubs_and_tails(hubbed):
    assert_most_similar(
        most_similar(hubbed.profiles(USER), 40, TileSize(candidates=30)), 40
    )


@pytest.mark.usefixtures("always_in_a_grid")
def test_grid_keeps_candidate_pools_separate(hubbed, frame):
    pairs = [(user, item) for user in range(50) for item in (0, 1)]
    reference = brute.UserBasedPredictor(ROWS, 150)
    expected = [
        (*pair, rank, *neighbor)
        for pair in pairs
        for rank, neighbor in enumerate(reference.nearest(*pair), 1)
    ]
    model = replace(hubbed, k=150, crowd_size=30, tile_size=TileSize(candidates=30))
    actual = model.neighbors(
        frame("user_id bigint, item_id bigint", pairs), [USER]
    ).drop("side")
    assert_rows(
        actual, "user_id item_id rank neighbor_id similarity residual", expected
    )


def test_top_k_handles_small_large_and_empty_groups():
    group_sizes = np.array([0, 2, 700, 0, 40])
    values = np.random.default_rng(0).integers(-2, 3, group_sizes.sum()) * 5e8
    expected = [
        (group, rank, index)
        for group, indices in enumerate(
            np.split(np.arange(len(values)), group_sizes.cumsum())
        )
        for rank, index in enumerate(
            sorted(indices, key=lambda index: -values[index])[:3], 1
        )
    ]
    assert list(zip(*top_k_per_group(values, group_sizes, 3))) == expected
