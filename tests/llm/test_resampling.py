"""Tests that importance resampling weights, scores and ranks match a pure-Python reference."""

import os
import re
from collections import Counter
from hashlib import sha256
from math import floor, log
from random import Random
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, struct

from ratecraft.llm import queries, quickselect
from ratecraft.llm.resampling import ImportanceModel, rank_top_percent
from tests.comparison import assert_rows, table_to_rows
from tests.llm import made_up
from tests.llm.made_up import DOCUMENTS_SCHEMA

COLUMNS = "doc_id n_features weight score rank"


def tokenize(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def hash_ngrams(text):
    words = tokenize(text)
    ngrams = (
        words[start : start + n]
        for n in (1, 2, 3)
        for start in range(len(words) - n + 1)
    )
    return [crc32(" ".join(ngram).encode()) % 10_000 for ngram in ngrams]


def reference_resample(docs, targets, percent):
    features = [hash_ngrams(text) for _, text in docs]
    raw_counts = Counter(bucket for buckets in features for bucket in buckets)
    target_counts = Counter(bucket for text in targets for bucket in hash_ngrams(text))
    n_raw = raw_counts.total() + 10_000
    n_target = target_counts.total() + 10_000
    ratios = (
        (target_counts[b] + 1) * n_raw / ((raw_counts[b] + 1) * n_target)
        for b in range(10_000)
    )
    log_ratios = [floor(1000 * log(ratio)) for ratio in ratios]
    rows, eligible = [], []
    for (doc_id, text), buckets in zip(docs, features):
        id_hash = int(
            sha256(b"42" if doc_id is None else b"42:%d" % doc_id).hexdigest()[:8], 16
        )
        weight = sum(log_ratios[bucket] for bucket in buckets)
        score = weight + floor(-1000 * log(-log((id_hash + 0.5) / 2**32)))
        rows.append([doc_id, len(buckets), weight, score, None])
        eligible += rows[-1:] * (len(tokenize(text)) >= 20)
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0] or 0))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], 1):
        row[4] = rank
    return rows


def test_importance_sample_matches_reference(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = table_to_rows(
        pq.read_table(f"{folder}/documents.parquet", columns=["doc_id", "text"])
    )
    targets = pq.read_table(f"{folder}/benchmark.parquet")["text"].to_pylist()
    assert_rows(
        queries.importance_sample(spark, folder),
        COLUMNS,
        reference_resample(docs, targets, 5),
    )


@pytest.mark.parametrize("percent", [0, 50, 100])
def test_handles_edge_cases_and_many_duplicates(frame, percent):
    rng = Random(13)
    rows = made_up.make_edge_case_documents() + [(7, made_up.prose(rng, 30))] * 200
    rows += [
        (8, "Don't_split ÄÖ-A1 b"),
        *((n, made_up.prose(rng, n)) for n in range(9, 40)),
    ]
    targets = [None, "", made_up.prose(rng, 500)]
    docs = made_up.with_conflicting_columns(frame(DOCUMENTS_SCHEMA, rows)).withColumn(
        "rank", lit("mine")
    )
    model = ImportanceModel.fit(docs, frame("text string", zip(targets)))
    ranked_df = rank_top_percent(model.score(docs), percent)
    assert_rows(
        ranked_df.select(COLUMNS.split()),
        COLUMNS,
        reference_resample(rows, targets, percent),
    )
    assert ranked_df.filter(
        "`a.b c` = 'mine' AND row = 'mine' AND key = 'mine'"
    ).count() == len(rows)


def test_handles_empty_documents_or_targets(frame):
    rows = [(1, "some words")]
    docs = frame(DOCUMENTS_SCHEMA, rows)
    no_targets_df = rank_top_percent(
        ImportanceModel.fit(docs, docs.limit(0)).score(docs)
    )
    assert_rows(
        no_targets_df.select(COLUMNS.split()), COLUMNS, reference_resample(rows, [], 5)
    )
    assert (
        rank_top_percent(
            ImportanceModel.fit(docs.limit(0), docs).score(docs.limit(0))
        ).collect()
        == []
    )


@pytest.mark.parametrize("k", [1, 400, 1500])
def test_quickselect_handles_duplicate_keys(spark, k):
    df = spark.range(1500).selectExpr(
        "if(id % 3 = 0, 50, id * 37 % 401) AS a", "id % 2 AS b"
    )
    kth_key = quickselect.kth_smallest(df, struct("a", "b"), k, n_pivots=5)
    assert df.select(kth_key).first()[0] == sorted(df.collect())[k - 1]


def test_sorts_only_k_smallest_rows(spark, monkeypatch):
    sorted_row_counts = []
    number_rows = quickselect.number_rows

    def number_rows_spy(df, *args):
        sorted_row_counts.append(df.count())
        return number_rows(df, *args)

    monkeypatch.setattr(quickselect, "number_rows", number_rows_spy)
    ranked_df = quickselect.rank_k_smallest(spark.range(5000), struct(-col("id")), 3)
    assert_rows(ranked_df.dropna(), "id rank", [(4999, 1), (4998, 2), (4997, 3)])
    assert sorted_row_counts == [3]
    with pytest.raises(ValueError, match="number of rows"):
        quickselect.kth_smallest(spark.range(5), struct("id"), 6)
