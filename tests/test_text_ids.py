"""IDs may be strings, and user and item IDs may have different types."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import expr

from ratecraft.models.collaborative import CollaborativeModel
from ratecraft.operators.neighbors import most_similar
from ratecraft.operators.tiles import TileSize
from ratecraft.operators.vectors import ITEM
from tests import brute_force as brute
from tests.comparison import assert_rows
from tests.made_up import make_skewed_ratings


def to_string_id(numeric_id):
    """Convert a numeric ID to a zero-padded string that preserves sort order."""
    return f"id{numeric_id + 10:020d}"


def with_string_ids(df):
    id_cols = {"user_id", "item_id"}.intersection(df.columns)
    return df.withColumns(
        {name: expr(f"'id' || lpad({name} + 10, 20, '0')") for name in id_cols}
    )


def test_int_user_ids_and_string_item_ids_work_on_all_execution_paths(frame):
    ratings = [
        (user, to_string_id(item), rating)
        for user, item, rating in make_skewed_ratings()
    ]
    reference = brute.Neighborhood(ratings)
    df = frame("user_id int, item_id string, rating double", ratings)
    model = replace(
        CollaborativeModel.fit(df, min_hub_size=50), tile_size=TileSize(load=400)
    )

    pairs = [(user, to_string_id(item)) for user in range(20) for item in (0, 9, 200)]
    scored_df = model.predict(frame("user_id int, item_id string", pairs)).drop("known")
    expected = [(user, item, *reference.scores(user, [item])) for user, item in pairs]
    assert_rows(scored_df, "user_id item_id cf_score", expected)

    items = reference.item_side
    expected = [
        (item, *entry) for item in items.ids for entry in items.most_similar(item, 30)
    ]
    assert_rows(
        most_similar(model.profiles(ITEM), 30),
        "entity rank neighbor similarity",
        expected,
    )
