"""Tests that source targets follow the mixture weights and documents are sampled in key order."""

from random import Random

import pytest
from pyspark.sql.functions import col

from ratecraft.llm import joins
from ratecraft.llm.inputs import source_weights
from ratecraft.llm.mixing import Mixture
from tests.llm.made_up import (
    to_sorted_tuples,
    has_no_python_udfs,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id bigint, source string, tokens bigint, merit double"
WEIGHTS_SCHEMA = "source string, weight double"


def plan_mixture(docs, weights, **kwargs):
    return Mixture.plan(docs, weights, col("tokens"), col("merit"), **kwargs)


@pytest.fixture(scope="module")
def docs(frame):
    rng = Random(6)
    sources = ["hot"] * 3000 + ["small"] * 20 + ["middling"] * 500 + [None] * 300
    rows = [
        (n, source, rng.randint(1, 99), [1.0, 5.0][n % 2])
        for n, source in enumerate(sources)
    ]
    return frame(DOCUMENTS_SCHEMA, rows)


@pytest.fixture(scope="module")
def weights(frame):
    return frame(
        WEIGHTS_SCHEMA,
        [("hot", 2), ("small", 5), ("middling", 1), (None, 2), ("absent", 9)],
    )


@pytest.fixture(scope="module")
def mixture(docs, weights):
    return plan_mixture(docs, weights)


def test_redistributes_excess_budget_from_capped_sources(docs, mixture):
    rows = (
        mixture.allocate(docs)
        .select("source", "source_size", "target")
        .distinct()
        .collect()
    )
    sizes = {row.source: row.source_size for row in rows}
    remaining_budget = sum(sizes.values()) - 3 * (sizes["small"] + sizes[None])
    expected = {"hot": remaining_budget * 2 / 3, "middling": remaining_budget / 3}
    expected |= {source: 3 * sizes[source] for source in ("small", None)}
    assert {row.source: row.target for row in rows} == pytest.approx(expected)


def test_allocation_matches_reference_running_sum(docs, mixture):
    allocated_df = mixture.allocate(docs)
    rows = allocated_df.withColumn("key", mixture.ticket[0]["key"]).collect()
    remaining = {row.source: row.target % row.source_size for row in rows}
    for row in sorted(rows, key=lambda row: row.key):
        is_sampled = remaining[row.source] >= row.size / 2
        remaining[row.source] -= row.size
        assert row.n_copies == row.target // row.source_size + is_sampled
        assert row.taken == row.n_copies * row.tokens
    assert has_no_python_udfs(allocated_df)


def test_samples_documents_in_proportion_to_quality(docs, weights):
    sampled_df = (
        plan_mixture(docs, weights, budget=60_000).sample(docs).filter("source = 'hot'")
    )
    counts = dict(sampled_df.groupBy("merit").count().collect())
    assert 3 < counts[5.0] / counts[1.0] < 6


def test_sample_depends_on_seed_but_not_partitioning(
    docs, weights, mixture, monkeypatch
):
    baseline = to_sorted_tuples(mixture.sample(docs).collect())
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 1)
    shuffled_df = docs.repartition(5)
    assert (
        to_sorted_tuples(
            plan_mixture(shuffled_df, weights).sample(shuffled_df).collect()
        )
        == baseline
    )
    assert (
        to_sorted_tuples(plan_mixture(docs, weights, seed=1).sample(docs).collect())
        != baseline
    )


def test_handles_edge_case_rows(frame):
    rows = [
        (1, "a", 10, 1.0),
        (1, "a", 10, 1.0),
        (2, "a", 10, None),
        (None, "a", 10, float("nan")),
    ]
    rows += [(3, "blank", None, 1.0), (4, "blank", -3, 1.0), (5, "unweighted", 7, 1.0)]
    docs = with_conflicting_columns(frame(DOCUMENTS_SCHEMA, rows))
    weights = frame(
        WEIGHTS_SCHEMA, [("a", 1), ("a", 1), ("blank", 1), ("unweighted", None)]
    )
    mixture = plan_mixture(docs, weights, budget=60)
    allocations = to_sorted_tuples(
        mixture.allocate(docs).select("doc_id", "taken").collect()
    )
    assert allocations == [
        (1, 20),
        (1, 20),
        (2, 10),
        (3, 0),
        (4, 0),
        (5, 0),
        (None, 10),
    ]
    sampled_df = mixture.sample(docs)
    assert sampled_df.columns == docs.columns
    assert [row.size for row in sampled_df.collect()] == ["mine"] * 6
    assert plan_mixture(docs.limit(0), weights).sample(docs.limit(0)).collect() == []


def test_default_weights_cycle_in_code_point_order(frame):
    names = [
        "B",
        "a",
        "src10",
        "src2",
        "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
        "\N{SUNRISE}",
        None,
    ]
    weights = source_weights(
        frame("source string", [(name,) for name in names[::-1] * 2])
    )
    assert dict(weights.collect()) == dict(zip(names, [5, 2, 1, 5, 2, 1, 5]))


@pytest.mark.parametrize("tied_id", [None, 7])
def test_sample_with_tied_ids_is_within_one_row_of_target(frame, tied_id):
    rows = [(n, "a", 10, 1.0, n) for n in range(1000)]
    rows += [(tied_id, "b", 10, 1.0, n // 2) for n in range(1000)]
    docs = frame(f"{DOCUMENTS_SCHEMA}, note int", rows)
    weights = frame(WEIGHTS_SCHEMA, [("a", 5), ("b", 2)])
    sampled_df, rerun_df = (
        plan_mixture(df, weights).sample(df) for df in (docs, docs.repartition(5))
    )
    assert dict(sampled_df.groupBy("source").sum("tokens").collect()) == {
        "a": 14_290,
        "b": 5710,
    }
    assert to_sorted_tuples(sampled_df.collect()) == to_sorted_tuples(
        rerun_df.collect()
    ) and has_no_python_udfs(sampled_df)
