"""Tiled and join-based neighborhood prediction, with and without hubs."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from ratecraft.models.collaborative import CollaborativeModel
from ratecraft.models.legacy import with_transposed_scores
from ratecraft.operators import prefix_search
from ratecraft.operators.approximate import approx_similarity_join
from ratecraft.operators.neighbors import most_similar
from ratecraft.operators.similarity import compute_similarity_table
from ratecraft.operators.tiles import TileSize, Tiling, pack_rows
from ratecraft.operators.vectors import ITEM, USER
from tests import brute_force as brute
from tests.comparison import assert_rows, assert_same_rows
from tests.made_up import make_skewed_ratings

RATINGS_SCHEMA = "user_id bigint, item_id bigint, rating double"
PAIRS_SCHEMA = "user_id bigint, item_id bigint"
EXAMPLE_RATINGS = {
    1: {1: 5, 2: 3},
    2: {1: 5, 2: 2, 3: 5},
    3: {1: 1, 2: 4, 3: 4},
    4: {3: 2, 4: 4},
    5: {4: 3, 5: 3},
}


@pytest.fixture(scope="module")
def small(frame):
    rows = [
        (user, *entry)
        for user, ratings in EXAMPLE_RATINGS.items()
        for entry in ratings.items()
    ]
    return CollaborativeModel.fit(frame(RATINGS_SCHEMA, rows))


@pytest.fixture(scope="module")
def hubbed(frame):
    model = CollaborativeModel.fit(
        frame(RATINGS_SCHEMA, make_skewed_ratings()), k=5, min_hub_size=50
    )
    assert (model.shapes[USER].hubs, sorted(model.shapes[ITEM].hubs)) == (
        [0],
        [0, 1, 2],
    )
    return model


@pytest.fixture(scope="module")
def hubless(frame):
    return CollaborativeModel.fit(frame(RATINGS_SCHEMA, make_skewed_ratings()), k=5)


def test_similarity_uses_full_vector_norms(small):
    actual = compute_similarity_table(small.profiles(USER)).filter("entity = 1")
    expected = [(1, 2, 2, 0.866025), (1, 3, 2, -0.866025)]
    assert_rows(actual, "entity neighbor n_common similarity", expected)


def test_zero_similarity_ranks_above_negative_similarity(small, frame):
    scored = small.with_scores_by_count(
        frame(PAIRS_SCHEMA, [(1, 3), (1, 4), (5, 1)]), [2, 3], [USER]
    )
    actual = {(user, item): scores for user, item, scores in scored.collect()}
    assert actual == {(1, 3): pytest.approx([5, 4]), (1, 4): [4, 4], (5, 1): [3, 3]}


def test_transposed_lookup_scores_swapped_pair(small, frame):
    pairs = frame(PAIRS_SCHEMA, [(1, 3), (6, 1)])
    columns = "user_id item_id user_score item_score"
    global_mean = 41 / 12
    expected = [(1, 3, 4.0, 4.037235), (6, 1, global_mean, 11 / 3)]
    assert_rows(small.with_side_scores(pairs), columns, expected)
    assert_rows(
        with_transposed_scores(small, pairs),
        columns,
        [(1, 3, 4.0, 1.914321), (6, 1, 3, 3)],
    )


def test_save_overwrites_previous_model_and_preserves_predictions(
    spark, small, frame, tmp_path
):
    pairs = frame(PAIRS_SCHEMA, [(1, 3), (1, 3), (9, 3), (None, 1), (2, None)])
    small.save(str(tmp_path))
    tuned = replace(small, alpha=0.3, k=2, id_maps=small.entities)
    tuned.save(str(tmp_path))
    predictions = CollaborativeModel.load(spark, str(tmp_path)).predict(pairs)
    assert_same_rows(predictions, tuned.predict(pairs))
    assert [row.cf_score for row in predictions.filter("NOT known").collect()] == [
        3.0
    ] * 3


@pytest.mark.parametrize(
    ("model", "size"),
    [
        ("hubbed", TileSize(load=1)),
        ("hubbed", TileSize(load=400, candidates=6)),
        ("hubbed", TileSize(load=4000)),
        ("hubless", TileSize(load=400, candidates=50)),
    ],
    ids=["joins", "mixed", "tiles", "crowds that are no hubs"],
)
def test_all_search_strategies_find_same_neighbors(request, frame, model, size):
    pairs = [
        (user, item)
        for user in [*range(0, 120, 3), 200, 239, 999]
        for item in (0, 1, 2, 5, 9, 200)
    ]
    reference = brute.Neighborhood(make_skewed_ratings(), k=5)
    expected = [
        (side, *pair, rank, *neighbor)
        for pair in pairs
        for side, neighbors in [
            (USER, reference.user_side.nearest(*pair)),
            (ITEM, reference.item_side.nearest(*pair[::-1])),
        ]
        for rank, neighbor in enumerate(neighbors, 1)
    ]
    actual = replace(request.getfixturevalue(model), tile_size=size).neighbors(
        frame(PAIRS_SCHEMA, pairs)
    )
    assert_rows(
        actual, "side user_id item_id rank neighbor_id similarity residual", expected
    )


@pytest.mark.parametrize(("side", "load"), [(USER, 240), (ITEM, 400)])
def test_most_similar_is_exact_with_hubs_and_oversized_entities(hubbed, side, load):
    reference = getattr(brute.Neighborhood(make_skewed_ratings()), f"{side}_side")
    expected = [
        (entity, *entry)
        for entity in reference.ids
        for entry in reference.most_similar(entity, 3)
    ]
    actual = most_similar(hubbed.profiles(side), 3, TileSize(load=load))
    assert_rows(actual, "entity rank neighbor similarity", expected)


def test_thousands_of_tied_users_are_resolved_in_one_pass(frame, monkeypatch):
    rows = [
        (user, *entry)
        for user in range(1, 3001)
        for entry in [(0, 5.0), (user, 1.0 + user % 3)]
    ]
    calls = []
    original_search = prefix_search.best_partners
    monkeypatch.setattr(
        prefix_search,
        "best_partners",
        lambda *args: calls.append(1) or original_search(*args),
    )
    actual = most_similar(
        CollaborativeModel.fit(frame(RATINGS_SCHEMA, rows)).profiles(USER), 2
    )
    expected = [
        (user, rank, neighbor, 0.5)
        for user in range(1, 3001)
        for rank, neighbor in zip(
            (1, 2), (other for other in (1, 2, 3) if other != user)
        )
    ]
    assert_rows(actual, "entity rank neighbor similarity", expected)
    assert len(calls) == 1


def test_pruned_search_of_hot_items_matches_exact_predictions(hubbed, frame):
    reference = brute.UserBasedPredictor(make_skewed_ratings(), k=999)
    pairs = frame(
        PAIRS_SCHEMA, [(user, item) for user in range(120) for item in (0, 1, 9)]
    )
    approx_model = replace(hubbed, crowd_size=30)
    for row in approx_model.neighbors(pairs, [USER]).collect():
        neighbors = {
            neighbor: rest
            for neighbor, *rest in reference.nearest(row.user_id, row.item_id)
        }
        assert [row.similarity, row.residual] == pytest.approx(
            neighbors[row.neighbor_id]
        )
    assert_same_rows(
        *(model.with_side_scores(pairs, [USER]) for model in (approx_model, hubbed))
    )


def test_undersized_samples_grow_until_similar_pairs_are_found(hubless):
    similarities = brute.Neighborhood(make_skewed_ratings()).item_side.similarity
    n_similar_pairs = (
        (similarities >= 0.3).sum() - (similarities.diagonal() >= 0.3).sum()
    ) / 2
    actual = approx_similarity_join(hubless.profiles(ITEM), 0.3, sample_size=2, depth=4)
    assert actual.count() >= 0.95 * n_similar_pairs


@pytest.mark.usefixtures("as_if_large")
def test_replication_of_hot_user_packs_is_spread_across_tasks(spark):
    ratings = spark.range(10_000).selectExpr(
        "if(id < 9000, 0, id % 10 + 1) AS user_id",
        "if(id < 9000, 9000, 100) AS n",
        "id AS item_id",
    )
    packs = pack_rows(ratings, ["user_id"], "n", ["item_id"])
    tile_users = spark.range(11 * 48).selectExpr(
        "0 AS cell", "id DIV 11 AS tile", "id % 11 AS user_id"
    )
    replicated = Tiling({}, 48).packs_for(tile_users, packs, "user_id")
    by_task = (
        replicated.groupBy(spark_partition_id()).agg(F.sum(F.size("item_id"))).collect()
    )
    loads = [load for _, load in by_task]
    assert sum(loads) == 48 * 10_000 and max(loads) < 0.5 * sum(loads)
