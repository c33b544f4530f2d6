"""Ratings are losslessly encoded in a few bytes each before being shuffled to tiles."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from ratecraft.models.collaborative import CollaborativeModel
from ratecraft.models.recommender import Recommender
from ratecraft.operators import rating_codes
from ratecraft.operators.rating_codes import RatingCode
from ratecraft.operators.tile_votes import pack_cells
from ratecraft.operators.tiles import Tiling
from ratecraft.operators.vectors import ITEM, SIDES, USER
from ratecraft.sources.store import Store
from tests.comparison import assert_same_rows

ROWS = [
    (user, item, 1.0 + user * item % 5) for user in range(9) for item in range(user, 40)
]


@pytest.fixture(scope="module")
def model(frame):
    return CollaborativeModel.fit(
        frame("user_id bigint, item_id bigint, rating double", ROWS)
    )


@pytest.mark.parametrize(
    ("kind", "items", "ratings", "width"),
    [
        ("int", [-5, 0, 1_000_000], [0.1, 4.5, 0.1], 3),
        ("bigint", [2**62, 2**62 + 2**52], [1.0, 5.0], 7),
        ("bigint", [-(2**63), 2**63 - 1], [1.0, 5.0], 0),
        ("bigint", list(range(2000)), [1 + n / 500 for n in range(2000)], 0),
        ("string", ["b", "a"], [1.0, 5.0], 0),
    ],
)
def test_ids_and_ratings_round_trip(frame, kind, items, ratings, width):
    rows = [(items[:1], ratings[:1]), (items[1:], ratings[1:])]
    packs = frame(f"item_id array<{kind}>, rating array<double>", rows)
    codec = RatingCode.of(packs)
    encoded = packs.select(codec.columns()).toArrow().to_struct_array().combine_chunks()
    decoded = [column.tolist() for column in codec.unfold(encoded)]
    assert codec.width == width and decoded == [[1, len(items) - 1], items, ratings]


def test_raters_are_shuffled_to_tiles_without_weights(spark, model):
    pairs = spark.range(3).selectExpr(
        "0 AS cell", "id AS tile", "id user_id", "id + 20 item_id"
    )
    tiling = model.supply().stock(Tiling({"pairs": pairs}, 3), "pairs", "pairs", SIDES)
    raters = tiling.tables["raters"]
    assert not any(dtype.startswith("array") for _, dtype in raters.dtypes)
    assert raters.agg(F.sum(length("codes"))).first()[0] == 3 * len(ROWS)


def test_legacy_model_saved_with_weights_still_predicts(spark, model, frame, tmp_path):
    model.save(str(tmp_path))
    legacy_tables = {
        "cells": model.cells.drop(
            "user_center", "user_norm", "item_center", "item_norm"
        ),
        "user_packs": pack_cells(
            model.cells, USER, ["user_weight", "item_weight", "item_residual"]
        ),
        "item_packs": pack_cells(model.cells, ITEM, ["user_residual"]),
    }
    Store(spark, str(tmp_path)).commit(legacy_tables)
    pairs = frame("user_id bigint, item_id bigint", [(8, 3), (7, 2), (1, 30)])
    loaded = CollaborativeModel.load(spark, str(tmp_path))
    assert_same_rows(loaded.predict(pairs), model.predict(pairs))


def test_histories_are_shuffled_without_item_moments(spark, model):
    pairs = spark.range(3).selectExpr(
        "0 AS cell", "id AS tile", "id user_id", "id + 20 item_id"
    )
    tiling = model.supply().stock(Tiling({"pairs": pairs}, 3), "pairs", "pairs", SIDES)
    assert not any(
        dtype.startswith("array") for _, dtype in tiling.tables["histories"].dtypes
    )


def test_scores_match_when_catalog_is_too_large_to_broadcast(model, frame, monkeypatch):
    pairs = frame("user_id bigint, item_id bigint", [(8, 3), (7, 2), (1, 30)])
    expected = model.predict(pairs)
    monkeypatch.setattr(rating_codes, "MAX_SHARED_ITEMS", 39)
    no_broadcast_model = CollaborativeModel.fit(model.cells)
    assert model.supply().moments and not no_broadcast_model.supply().moments
    assert_same_rows(no_broadcast_model.predict(pairs), expected)


def test_raters_are_shuffled_to_panels_without_weights(spark, model):
    items = spark.range(3).selectExpr("0 AS cell", "id AS tile", "id + 20 item_id")
    tiling = model.supply().stock_items(Tiling({"items": items}, 3), "items", SIDES)
    assert not any(
        dtype.startswith("array") for _, dtype in tiling.tables["raters"].dtypes
    )


@pytest.mark.parametrize("limit", [39, 40])
def test_panel_scores_match_with_and_without_broadcast(frame, monkeypatch, limit):
    monkeypatch.setattr(rating_codes, "MAX_SHARED_ITEMS", limit)
    ratings = frame("user_id int, item_id int, rating double", ROWS)
    recommender = Recommender(CollaborativeModel.fit(ratings))
    users = frame("user_id int", [(5,), (8,)])
    items = frame("item_id int", [(3,), (5,), (99,)])
    expected = recommender.predict(users.crossJoin(items)).drop("cf_score")
    assert_same_rows(recommender.score_all(users, items), expected)
