"""Tests for consistent shingle sampling, sketch merging and containment across text sizes."""

from random import Random

import pytest
from pyspark.sql.functions import col, spark_partition_id

from ratecraft.llm import successors
from ratecraft.llm.sketches import (
    ScaledSketcher,
    containment,
    merge_sketches,
    estimate_jaccard,
)
from tests.llm import made_up
from tests.llm.made_up import DOCUMENTS_SCHEMA

SKETCHER = ScaledSketcher()
EVERYTHING = ScaledSketcher(scale=1)
WORDS = made_up.words(Random(3), 30_000)


def make_passage(start, stop):
    return " ".join(WORDS[start:stop])


def shingles(text):
    words = (text or "").lower().encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def test_containment_and_jaccard_are_exact_at_scale_one(frame):
    part = make_passage(0, 54)
    whole = make_passage(20, 200).upper()
    sketches = [EVERYTHING.sketch(col(name)) for name in ("part", "whole")]
    texts_df = frame("part string, whole string", [(part, whole)])
    actual = texts_df.select(
        containment(*sketches), estimate_jaccard(*sketches)
    ).first()
    assert tuple(actual) == pytest.approx((30 / 50, 30 / 196))


def test_estimates_containment_in_100x_longer_text(frame):
    parts = [
        make_passage(500, 700),
        make_passage(19_000, 21_000),
        make_passage(25_000, 25_200),
    ]
    texts_df = frame(
        "part string, whole string", [(part, make_passage(0, 20_000)) for part in parts]
    )
    estimate = containment(*(SKETCHER.sketch(col(name)) for name in ("part", "whole")))
    actual = sorted(score for (score,) in texts_df.select(estimate).collect())
    assert actual == [0, pytest.approx(0.5, abs=0.1), 1]


def test_merged_and_downsampled_sketches_match_direct_sketch(frame):
    texts = [(make_passage(0, 604), make_passage(600, 1000), make_passage(0, 1000))]
    first, second, combined = (SKETCHER.sketch(col(name)) for name in "abc")
    sketches = (
        merge_sketches(first, second),
        SKETCHER.thin(EVERYTHING.sketch(col("c"))),
        combined,
    )
    merged, downsampled, direct = (
        frame("a string, b string, c string", texts).select(*sketches).first()
    )
    assert merged == downsampled == direct and len(direct) == pytest.approx(
        1000 / 8, rel=0.3
    )


def test_containment_in_merged_corpus_sketch(frame):
    corpus_df = frame(
        DOCUMENTS_SCHEMA,
        [(1, make_passage(0, 300)), (2, make_passage(296, 600)), (3, None)],
    )
    query_df = frame(
        DOCUMENTS_SCHEMA,
        [(7, make_passage(200, 400))] * 2 + [(8, make_passage(700, 900)), (None, "")],
    )
    actual = SKETCHER.containment_in(query_df, SKETCHER.merge_all(corpus_df)).collect()
    assert {row.doc_id: row.containment for row in actual} == {7: 1, 8: 0, None: None}


def test_distinct_edge_case_texts_have_distinct_fingerprints(frame):
    docs = made_up.with_conflicting_columns(
        frame(DOCUMENTS_SCHEMA, made_up.make_edge_case_documents())
    )
    fingerprinted_df = EVERYTHING.fingerprint(
        SKETCHER.fingerprint(docs), prefix="full_"
    )
    rows = fingerprinted_df.collect()
    assert [len(row.full_sketch) for row in rows] == [
        len(shingles(row.text)) for row in rows
    ]
    pairs = {(row.text or "", row.fingerprint) for row in rows}
    assert (
        len(pairs) == len(dict(pairs)) == len({fingerprint for _, fingerprint in pairs})
    )
    assert made_up.has_no_python_udfs(fingerprinted_df)
    assert SKETCHER.fingerprint(docs.limit(0)).collect() == []


def test_compare_with_next_crosses_block_boundaries(frame, monkeypatch):
    monkeypatch.setattr(successors, "ROWS_PER_BLOCK", 4)
    rows = [
        (None if n % 3 else n + 10, make_passage(7 * n, 7 * n + 40)) for n in range(45)
    ]
    rows += made_up.make_edge_case_documents()
    sorted_rows = sorted(
        (-(2**63) if n is None else n, (text or "").encode()) for n, text in rows
    )
    texts = [text.decode() for _, text in sorted_rows]

    def exact_containment(text, other):
        text_shingles = shingles(text)
        return float(text == other) or len(text_shingles & shingles(other)) / max(
            len(text_shingles), 1
        )

    expected = [
        (*pair, exact_containment(*pair)) for pair in zip(texts, texts[1:] + texts[:1])
    ]
    docs = made_up.with_conflicting_columns(frame(DOCUMENTS_SCHEMA, rows))
    actual_df = EVERYTHING.compare_with_next(docs).select(
        "text", "next_text", "near_next"
    )
    assert made_up.to_sorted_tuples(actual_df.collect()) == made_up.to_sorted_tuples(
        expected
    )
    assert made_up.has_no_python_udfs(actual_df)
    assert (
        max(n for _, n in actual_df.groupBy(spark_partition_id()).count().collect())
        <= 5
    )
    assert EVERYTHING.compare_with_next(docs.limit(0)).collect() == []
