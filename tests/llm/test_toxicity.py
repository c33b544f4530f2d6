"""Tests that the toxicity classifier detects variants of known synthetic insults in unseen text."""

import re
from collections import Counter
from math import exp, log
from random import Random

import pytest

from ratecraft.llm.batches import GOLDEN_RATIO_64
from ratecraft.llm.toxicity import BUCKET_BITS, ToxicityClassifier, cross_validate
from tests.llm import made_up
from tests.llm.made_up import DOCUMENTS_SCHEMA, LABELS_SCHEMA

TOXIC_STEMS = ["blorg", "snuff", "жмых"]


def is_toxic(doc_id):
    return int(doc_id % 5 == 0)


def reference_buckets(text):
    def hash_to_bucket(ngram):
        hash_value = 0
        for char in ngram:
            hash_value = (hash_value + ord(char)) * int(GOLDEN_RATIO_64) % 2**64
        return hash_value >> 64 - BUCKET_BITS

    normalized = re.sub(r"[^0-9A-Za-z\x80-\uffff]", " ", f" {text or ''} ").casefold()
    return {
        hash_to_bucket(normalized[i : i + n])
        for n in (4, 5, 6)
        for i in range(len(normalized) - n + 1)
    }


@pytest.fixture(scope="module")
def docs(frame):
    rng, rows = Random(8), []
    for doc_id in range(600):
        words = made_up.prose(rng, rng.randint(10, 200)).split(" ")
        if is_toxic(doc_id):
            insult = rng.choice(TOXIC_STEMS) + rng.choice(made_up.SYLLABLES)
            words.insert(rng.randrange(len(words)), insult)
        rows.append((doc_id, " ".join(words)))
    return made_up.with_conflicting_columns(
        frame(DOCUMENTS_SCHEMA, [*rows, rows[0], (601, None)])
    )


@pytest.fixture(scope="module")
def labels(frame):
    edge_cases = [(601, 0), (None, 1), (1, None), (0, 1), (9999, 1)]
    return frame(
        LABELS_SCHEMA,
        [*((doc_id, is_toxic(doc_id)) for doc_id in range(400)), *edge_cases],
    )


@pytest.fixture(scope="module")
def classifier(docs, labels):
    return ToxicityClassifier.fit(docs, labels)


def held_out_accuracy(classifier, docs):
    scored = classifier.score(docs.filter("doc_id >= 400")).collect()
    return sum(row.predicted == is_toxic(row.doc_id) for row in scored) / len(scored)


def test_accuracy_on_held_out_documents(classifier, docs):
    assert held_out_accuracy(classifier, docs) >= 0.99


def test_accuracy_with_low_training_limits(docs, labels):
    model = ToxicityClassifier.fit(
        docs, labels, 250, max_entries=500, features_per_round=100
    )
    assert len(model.buckets) <= 100 and held_out_accuracy(model, docs) >= 0.95


def test_feature_selection_converges_with_few_features_per_round(docs, labels):
    model = ToxicityClassifier.fit(
        docs.filter("doc_id < 400"), labels, features_per_round=4
    )
    assert len(model.buckets) > 4 and held_out_accuracy(model, docs) >= 0.99
    counts_by_class = [Counter(), Counter()]
    residuals = Counter()
    train_df = docs.filter("doc_id < 400").select("doc_id", "text").distinct()
    for row in model.score(train_df).collect():
        counts_by_class[is_toxic(row.doc_id)].update(
            buckets := reference_buckets(row.text)
        )
        residuals.update(dict.fromkeys(buckets, is_toxic(row.doc_id) - row.score))
    totals = [counts.total() for counts in counts_by_class]

    def log_count_ratio(bucket):
        clean_freq, toxic_freq = (
            counts[bucket] / n + 2 / sum(totals)
            for counts, n in zip(counts_by_class, totals)
        )
        return log(toxic_freq / clean_freq)

    assert (
        max(
            residual * log_count_ratio(bucket) for bucket, residual in residuals.items()
        )
        <= 1.15 * 0.5
    )


def test_cross_validation_evaluates_each_labeled_row_once(docs, labels):
    report = cross_validate(docs, labels, n_folds=2).first()
    assert (report.n_documents, report.n_toxic, report.n_false_alarms) == (402, 81, 0)
    assert report.n_found >= 78 and report.log_loss < 0.05


def test_detects_single_insult_at_end_of_long_text(frame, classifier):
    long_text = made_up.prose(Random(9), 100_000)
    scored_df = classifier.score(
        frame(DOCUMENTS_SCHEMA, [(0, long_text), (1, f"{long_text} **BLORGISH!!")])
    )
    assert dict(scored_df.select("doc_id", "predicted").collect()) == {0: 0, 1: 1}


def test_edge_case_documents_are_classified_as_non_toxic(frame, classifier):
    rows = made_up.make_edge_case_documents()
    scored = classifier.score(frame(DOCUMENTS_SCHEMA, rows), threshold=0.3).collect()
    assert [(0 <= row.score < 0.3, row.predicted) for row in scored] == [
        (True, 0)
    ] * len(rows)


def test_missing_class_gives_constant_score(frame, docs):
    scored_df = ToxicityClassifier.fit(docs, frame(LABELS_SCHEMA, [(1, 0)])).score(docs)
    assert scored_df.select("score").distinct().collect() == [(pytest.approx(0.05),)]


def test_handles_empty_input_and_blank_texts(frame, labels):
    blank_df = frame(DOCUMENTS_SCHEMA, [(0, ""), (2, None)])
    scored = ToxicityClassifier.fit(blank_df, labels).score(blank_df).collect()
    assert [row.score for row in scored] == pytest.approx([0.5, 0.5], abs=0.01)
    assert (
        ToxicityClassifier.fit(blank_df.limit(0), labels)
        .score(blank_df.limit(0))
        .collect()
        == []
    )


def test_scores_match_reference_sum_over_distinct_ngrams(classifier, docs):
    weights = dict(zip(classifier.buckets, classifier.effects))
    for row in classifier.score(docs.filter("doc_id > 570")).collect():
        margin = classifier.bias + sum(
            weights.get(bucket, 0) for bucket in reference_buckets(row.text)
        )
        assert row.score == pytest.approx(1 / (1 + exp(-margin)))
