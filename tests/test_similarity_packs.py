"""Item similarities are built, stored and shuffled as packed arrays, never as one row per pair."""

import pytest
from pyspark.sql.functions import arrays_zip, col, inline

from ratecraft.models.collaborative import CollaborativeModel
from ratecraft.models.recommender import Recommender
from ratecraft.operators import joins, neighbors
from ratecraft.operators.similarity import symmetrize_pairs, compute_similarity_table
from ratecraft.operators.vectors import ITEM
from ratecraft.runtime import materialize
from ratecraft.sources.store import Store
from tests.comparison import assert_same_rows

ROWS = [
    (user, item, 1.0 + (user * user + 3 * item + user * item) % 5)
    for user in range(40)
    for item in {0, *((user + step * step) % 40 for step in range(6))}
]


@pytest.fixture(scope="module")
def model(frame):
    ratings = frame("user_id bigint, item_id bigint, rating double", ROWS)
    return CollaborativeModel.fit(ratings, alpha=0)


def test_packed_similarities_are_complete_when_sliced_and_sharded(model, monkeypatch):
    monkeypatch.setattr(joins, "GROUP_SLICE", 3)
    monkeypatch.setattr(joins, "MATCHES_PER_LANE", 60)
    packs = materialize(model.item_similarities())
    entries = packs.select("item_id", inline(arrays_zip("neighbor_id", "units")))
    similarities = symmetrize_pairs(
        compute_similarity_table(model.profiles(ITEM))
    ).filter("similarity != 0")
    expected = [
        (a, b, round(similarity * 1e9))
        for a, b, _, similarity in similarities.collect()
    ]
    assert sorted(entries.collect()) == sorted(expected)
    assert packs.filter("item_id = 0").count() > 1 and packs.count() < 50


@pytest.mark.parametrize(("n_users", "as_stored"), [(1, False), (40, True)])
def test_stored_similarities_are_repacked_only_for_small_batches(
    spark, model, n_users, as_stored
):
    packs = materialize(model.item_similarities())
    ratings = model.cells
    batch_model = model.with_histories(ratings.filter(col("user_id") < n_users), packs)
    assert (
        set(batch_model.supply().similarities.inputFiles()) == set(packs.inputFiles())
    ) == as_stored
    inputs = (
        spark.range(n_users).toDF("user_id"),
        spark.range(40).toDF("item_id"),
        ratings,
    )
    expected = materialize(Recommender(model).score_all(*inputs))
    assert_same_rows(Recommender(batch_model).score_all(*inputs), expected)
    assert_same_rows(
        Recommender(batch_model).predict(expected.drop("score")).drop("cf_score"),
        expected,
    )


def test_empty_similarity_buckets_are_readable(spark, frame, tmp_path):
    ratings = frame(
        "user_id int, item_id int, rating double", [(1, 1, 4.0), (1, 2, 3.0)]
    )
    store = Store(spark, str(tmp_path), {"similarities": ["item_id", "lane"]})
    packs = CollaborativeModel.fit(ratings).item_similarities(3)
    store.commit({"similarities": packs}, buckets={"similarities": 3})
    assert store.read("similarities", near=ratings).isEmpty()


@pytest.mark.parametrize("matches_per_lane", [60, 1000])
def test_nearest_items_are_computed_from_encoded_ratings(
    model, monkeypatch, matches_per_lane
):
    monkeypatch.setattr(joins, "MATCHES_PER_LANE", matches_per_lane)
    expected = neighbors.search_by_prefixes(model.profiles(ITEM), 3).neighbors.drop(
        "pool"
    )
    monkeypatch.delattr(neighbors, "search_by_prefixes")
    actual = neighbors.most_similar(model.profiles(ITEM), 3)
    assert actual.dtypes == expected.dtypes
    assert sorted(actual.collect()) == sorted(expected.collect())
