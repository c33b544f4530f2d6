"""The all-pairs summary replicates users to a limited number of panels per pass."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from ratecraft.models.collaborative import CollaborativeModel
from ratecraft.models.recommender import Recommender
from ratecraft.operators import panels
from ratecraft.operators.panels import Panels, PanelSize

ROWS = [
    (user, item, 1.0 + user * item % 5)
    for user in range(8)
    for item in range(user, user + 4)
]


def test_passes_are_bounded_and_cover_every_pair_once(spark, frame, monkeypatch):
    ratings = frame("user_id bigint, item_id bigint, rating double", ROWS)
    recommender = Recommender(
        CollaborativeModel.fit(ratings), panel_size=PanelSize(items=4)
    )
    inputs = spark.range(10).toDF("user_id"), spark.range(12).toDF("item_id"), ratings
    score = F.round("score", 6)
    summary_aggs = count("*"), avg(score), F.min(score), F.max(score)
    expected = recommender.score_all(*inputs).agg(*summary_aggs).first()
    batch_sizes, original_receive = [], Panels.receive

    def receive_spy(self, queries, assignments, *args):
        batch_sizes.append(assignments.count())
        return original_receive(self, queries, assignments, *args)

    monkeypatch.setattr(panels, "VISITS_PER_PASS", 20, raising=False)
    monkeypatch.setattr(Panels, "receive", receive_spy)
    actual = recommender.summarize_all(*inputs, beta=0.5, decimals=6).first()
    assert tuple(actual) == pytest.approx(tuple(expected))
    assert batch_sizes == [18, 9]
