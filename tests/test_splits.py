"""Train/test split sizes and boundaries, and ID encoding."""

from datetime import datetime

import pytest

from ratecraft.operators import ids, splits
from tests.comparison import assert_rows, assert_same_rows


def test_random_split_has_exact_sizes_regardless_of_partitioning(frame):
    ratings = frame("user_id bigint, item_id bigint", [(n % 3, n) for n in range(11)])
    split = splits.split_random(ratings)
    assert dict(split.groupBy("split").count().collect()) == {"train": 8, "test": 3}
    assert_same_rows(splits.split_random(ratings.repartition(5)), split)
    assert sorted(splits.split_random(ratings, seed=1).collect()) != sorted(
        split.collect()
    )


def test_time_split_trains_on_earliest_80_percent(frame):
    rows = [
        (n, item, datetime(2024, 1, 20 - item))
        for n in (1, 2, 4, 5, 10)
        for item in range(n)
    ]
    split = splits.split_by_time(
        frame("user_id int, item_id int, rated_at timestamp_ntz", rows)
    )
    n_test = {1: 1, 2: 1, 4: 1, 5: 1, 10: 2}
    expected = [(*row, "test" if row[1] < n_test[row[0]] else "train") for row in rows]
    assert_rows(split, "user_id item_id rated_at split", expected)


def test_folds_follow_input_order(frame):
    folds = splits.assign_folds(frame("seq bigint", [(n * n,) for n in range(10)]))
    assert_rows(folds, "seq fold", [(n * n, n // 2 + 1) for n in range(10)])


@pytest.mark.parametrize(
    ("max_test", "held"), [(0, {3, 4, 5, 6}), (3, {3, 4, 5}), (9, {3, 4, 5, 6})]
)
def test_holdout_respects_max_test_size(frame, max_test, held):
    rows = list(enumerate([1, 2, 1, 1, 2, 2, 1, None, None], 1))
    split = splits.split_holdout(frame("seq int, user_id int", rows), 2, 3, max_test)
    assert_rows(
        split,
        "seq user_id split",
        [(*r, "test" if r[0] in held else "base") for r in rows],
    )


def test_rejects_invalid_parameters(frame):
    empty_df = frame("seq int, user_id int, item_id int, rated_at timestamp_ntz", [])
    with pytest.raises(ValueError, match="share"):
        splits.split_by_time(empty_df, 1.5)
    with pytest.raises(ValueError, match="folds"):
        splits.assign_folds(empty_df, 1)


def test_string_ids_round_trip(frame):
    users = frame("user_id string", [("b",), ("a",), ("b",), ("é",)])
    id_map, size = ids.dense_id_map(users, "user_id")
    encoded = ids.encode_ids(users, user_idx=(id_map, "user_id"))
    assert size == 3
    assert_rows(encoded, "user_id user_idx", [("a", 0), ("b", 1), ("b", 1), ("é", 2)])
    decoded = ids.decode_ids(encoded.drop("user_id"), id_map, "user_id", "user_idx")
    assert_same_rows(decoded.select(encoded.columns), encoded)


def test_random_split_does_not_store_hash_columns(spark):
    ratings = spark.range(50).selectExpr(
        "id AS user_id", "id % 7 AS item_id", "3D AS rating"
    )
    split = splits.split_random(ratings)
    assert split.filter("split = 'test'").count() == 10
    stored = spark.read.parquet(*split.inputFiles())
    assert not {"string", "binary"} & {dtype for _, dtype in stored.dtypes}
