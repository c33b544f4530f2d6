"""Tests for ranking documents from pairwise preferences and thresholding at a quantile."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import avg

from ratecraft.llm.quality_ranker import (
    QualityRanker,
    fit_to_labels,
    preferences_from_labels,
    with_features,
)
from ratecraft.runtime import materialize
from tests.llm import made_up
from tests.llm.made_up import DOCUMENTS_SCHEMA, LABELS_SCHEMA

PREFERENCES_SCHEMA = "winner_id bigint, loser_id bigint"


def is_high_quality(doc_id):
    return int(doc_id % 4 > 0)


@pytest.fixture(scope="module")
def docs(frame):
    rng = Random(2)
    text_generators = made_up.junk, made_up.prose
    rows = [
        (n, text_generators[is_high_quality(n)](rng, rng.randint(15, 400)))
        for n in range(400)
    ]
    return materialize(with_features(frame(DOCUMENTS_SCHEMA, rows)))


@pytest.fixture(scope="module")
def ranker(frame, docs):
    return fit_to_labels(
        docs, frame(LABELS_SCHEMA, [(n, is_high_quality(n)) for n in range(150)])
    )


def test_accuracy_on_held_out_documents(docs, ranker):
    scored = ranker.score(docs.filter("doc_id >= 150")).collect()
    assert sum(
        row.predicted == is_high_quality(row.doc_id) for row in scored
    ) >= 0.98 * len(scored)


def test_inverted_preferences_invert_ranking(frame, docs):
    inverted_preferences = frame(
        PREFERENCES_SCHEMA,
        [(n, n + 1) for n in range(0, 200, 4)] + [(7, None), (1, 999)],
    )
    scored_df = (
        QualityRanker.fit(docs, inverted_preferences, max_pairs=40)
        .cut_at(docs, 0.75)
        .score(docs)
    )
    assert (
        sum(row.predicted != is_high_quality(row.doc_id) for row in scored_df.collect())
        >= 392
    )


@pytest.mark.parametrize("quantile", [0, 0.1, 0.6, 1])
def test_threshold_matches_quantile(docs, ranker, quantile):
    positive_rate = (
        ranker.cut_at(docs, quantile).score(docs).agg(avg("predicted")).first()[0]
    )
    assert positive_rate == pytest.approx(1 - quantile, abs=0.006)


def test_preferences_exclude_invalid_and_conflicting_labels(frame):
    labels = [
        (1, 1),
        (1, 1),
        (2, 1),
        (3, 0),
        (4, 0),
        (4, 1),
        (5, None),
        (None, 0),
        (6, 7),
    ]
    assert sorted(preferences_from_labels(frame(LABELS_SCHEMA, labels)).collect()) == [
        (1, 3),
        (2, 3),
    ]


def test_scores_edge_case_documents(frame, ranker):
    rows = made_up.make_edge_case_documents()
    docs = with_features(
        made_up.with_conflicting_columns(frame(DOCUMENTS_SCHEMA, rows))
    )
    scored = ranker.score(docs).collect()
    assert len(scored) == len(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    assert len({(row.text or "", row.score) for row in scored}) == len(
        {t or "" for _, t in rows}
    )


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, 1)], [(0, 0)]])
def test_missing_class_gives_constant_score_and_keeps_all_documents(
    frame, docs, labels
):
    scored_df = fit_to_labels(docs, frame(LABELS_SCHEMA, labels)).score(docs)
    assert scored_df.select("score", "predicted").distinct().collect() == [(0.5, 1)]


def test_empty_input_returns_no_scores(frame):
    docs = with_features(frame(DOCUMENTS_SCHEMA, []))
    assert (
        fit_to_labels(docs, frame(LABELS_SCHEMA, [(1, 1), (2, 0)]))
        .score(docs)
        .collect()
        == []
    )


def test_best_quantile_uses_midpoint_between_labeled_documents(frame):
    logits = [-4.5, -1.5, -1.4, -1.3, -1.2]
    docs = frame(
        "doc_id bigint, features array<double>",
        [(n, [x]) for n, x in enumerate(logits)],
    )
    assert (
        QualityRanker((1.0,)).best_quantile(
            docs, frame(LABELS_SCHEMA, [(0, 0), (4, 1)])
        )
        == 0.2
    )


def test_scores_match_newtons_method(frame, docs):
    pairs = [(n + 1, n) for n in range(0, 200, 4)] + [(8, 3), (16, 7)]
    penalty = 0.01
    ranker = QualityRanker.fit(docs, frame(PREFERENCES_SCHEMA, pairs), penalty=penalty)
    features = {row.doc_id: np.array(row.features) for row in docs.collect()}
    feature_diffs = np.array(
        [features[winner] - features[loser] for winner, loser in pairs]
    )
    weights, ridge = np.zeros(feature_diffs.shape[1]), penalty * len(pairs) * np.eye(
        feature_diffs.shape[1]
    )
    for _ in range(30):
        error_probs = 1 / (1 + np.exp(feature_diffs @ weights))
        hessian = (
            feature_diffs.T * (error_probs * (1 - error_probs)) @ feature_diffs + ridge
        )
        weights += np.linalg.solve(
            hessian, error_probs @ feature_diffs - ridge @ weights
        )
    expected = {
        doc_id: 1 / (1 + np.exp(-vector @ weights))
        for doc_id, vector in features.items()
    }
    actual = dict(ranker.score(docs).select("doc_id", "score").collect())
    assert actual == pytest.approx(expected, abs=2e-3)
