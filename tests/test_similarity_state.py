"""Updates do not modify the large sums table, and comparing two snapshots scans it once."""

import re

import pytest

from ratecraft.operators import joins
from ratecraft.plans import similarity_state
from ratecraft.plans.similarity_state import ITEM_PAIR_KEY, read_similarity
from ratecraft.sources.store import Store
from tests.comparison import assert_same_rows

RATINGS_SCHEMA = "seq bigint, user_id bigint, item_id bigint, rating double"
INITIAL_RATINGS = [
    (1, 1, 5.0),
    (1, 2, 3.0),
    (2, 1, 2.0),
    (2, 2, 4.0),
    (2, 3, 1.0),
    (3, 3, 4.5),
    (3, 4, 2.0),
]
UPDATE_BATCHES = [[(1, 2, 1.0), (3, 1, 4.0)], [(3, 4, None), (1, 5, 2.0), (1, 2, 4.5)]]


@pytest.fixture(scope="module")
def states(spark, frame, tmp_path_factory):
    """Return state snapshots taken after initialization and after each update batch."""
    state_dir = str(tmp_path_factory.mktemp("similarity"))
    similarity_state.init_similarity_state(
        frame(RATINGS_SCHEMA, [(0, *row) for row in INITIAL_RATINGS]), state_dir
    )
    snapshots = [Store(spark, state_dir)]
    for seq, batch in enumerate(UPDATE_BATCHES, 1):
        similarity_state.apply_updates(
            frame(RATINGS_SCHEMA, [(seq, *row) for row in batch]), state_dir
        )
        snapshots.append(Store(spark, state_dir))
    return snapshots


def test_updates_do_not_modify_sums_table(states):
    assert len({frozenset(state.read("sums").inputFiles()) for state in states}) == 1


@pytest.mark.parametrize("limit", [0, 100])
def test_snapshots_are_compared_in_one_pass(spark, states, monkeypatch, limit):
    monkeypatch.setattr(similarity_state, "MAX_BROADCAST_ITEMS", limit)
    previous_state = states[1]
    state_dir = states[1].folder
    actual = read_similarity(spark, state_dir, previous_state)
    current_df = read_similarity(spark, state_dir)
    monkeypatch.setattr(similarity_state, "saved_state", lambda *_: previous_state)
    previous_df = read_similarity(spark, state_dir).selectExpr(
        *ITEM_PAIR_KEY, "similarity AS old_similarity"
    )
    assert_same_rows(actual, current_df.join(previous_df, ITEM_PAIR_KEY, "left"))
    pairs = actual.selectExpr(
        *ITEM_PAIR_KEY, "n_common", "isnull(old_similarity)"
    ).collect()
    existing_pairs = {(1, 2, 2, False), (1, 3, 2, False), (2, 3, 1, False)}
    assert set(pairs) == existing_pairs | {(1, 5, 1, True), (2, 5, 1, True)}


def test_sums_are_shuffled_by_item_shard_instead_of_by_pair(spark, states, capsys):
    read_similarity(spark, states[0].folder, states[0]).explain()
    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*), \d+\), (\w+)", capsys.readouterr().out
    )
    keys, origin = shuffles[0]
    assert (re.sub(r"#\w+", "", keys), origin) == ("item_a, lane", "REPARTITION_BY_NUM")


def test_sharding_an_item_preserves_its_pairs(spark, states, monkeypatch):
    expected = read_similarity(spark, states[0].folder, states[0])
    monkeypatch.setattr(joins, "MATCHES_PER_LANE", 1)
    assert_same_rows(read_similarity(spark, states[0].folder, states[0]), expected)
