"""Score blending, fallbacks, and recommendations that are independent of partitioning."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, expr
from ratecraft.models.catalog_search import Effort
from ratecraft.models.content import ContentModel, FeaturedCatalog
from ratecraft.models.recommender import Recommender, candidates_in_catalog_order
from ratecraft.operators.waves import rank_in_rounds
from ratecraft.sources.tables import LISTINGS_SCHEMA, read_table
from tests import brute_force as brute
from tests.comparison import assert_rows

RECOMMENDATION_COLUMNS = "user_id rank item_id score"


def test_scored_pair_fraction_decreases_as_catalog_grows(frame):
    rng = np.random.default_rng(5)
    n_items = 3200
    n_users = 100
    categories, destinations, prices = rng.integers(
        0, [[6], [60], [4]], (3, n_items)
    ).tolist()
    listings = [
        (n, n, f"{categories[n]}", f"{destinations[n]:02}", prices[n], 1, "")
        for n in range(n_items)
    ]
    catalog = FeaturedCatalog.fit(
        frame(LISTINGS_SCHEMA, listings), frame("word string", [])
    )
    user_weights = [
        {
            int(rng.integers(6)): 0.3,
            6 + int(rng.integers(60)): 0.8,
            66: rng.normal() / 5,
        }
        for _ in range(n_users)
    ]
    users = frame(
        "user_id bigint, kind string, intercept double, weights map<int, double>",
        [
            (user, "elastic_net", 3.5, weights)
            for user, weights in enumerate(user_weights)
        ],
    )
    model = ContentModel(catalog.featurizer, catalog.items, users, 3.0)
    fractions = []
    for catalog_size in (200, 800, n_items):
        metrics = Effort.start(users.sparkSession)
        recommender = Recommender(
            content=model, clip=False, first_wave=200, effort=metrics
        )
        candidates = candidates_in_catalog_order(
            catalog.items.filter(col("seq") < catalog_size)
        )
        recommendations = recommender.recommend_to_users(
            users.select("user_id"), candidates
        ).toArrow()
        fractions.append(metrics.counts["scored"] / (n_users * catalog_size))
    expected = []
    items = list(zip(categories, destinations, prices))
    for user, w in enumerate(user_weights):
        dot_products = [
            w.get(category, 0) + w.get(6 + dest, 0) + w[66] * price / 3
            for category, dest, price in items
        ]
        expected += [
            (user, *entry)
            for entry in brute.best(range(n_items), np.add(dot_products, 3.5), 5)
        ]
    assert_rows(recommendations, RECOMMENDATION_COLUMNS, expected)
    assert (
        fractions[0] > fractions[1] > fractions[2]
        and fractions[1] < 0.1
        and fractions[2] < 0.03
    )


def test_later_rounds_prune_candidates_that_cannot_reach_top_k(spark, frame):
    queries = frame(
        "query_id bigint, size int, lift double, cell int", [(1, 2, 9, 0), (2, 2, 0, 0)]
    )
    candidates = spark.range(400).selectExpr(
        "id AS candidate_id",
        "id AS tie_order",
        "0 AS cell",
        "id * 37 % 400 / 100 AS potential",
    )
    score = expr("least(lift + potential, 5D)")
    n_scored = Counter()

    def score_candidates(round_queries, round_candidates):
        pairs = round_queries.drop("potential").join(
            round_candidates.drop("potential"), "cell"
        )
        n_scored.update(row.query_id for row in pairs.collect())
        exact_potentials = candidates.select("candidate_id", "potential")
        return pairs.join(exact_potentials, "candidate_id").withColumn("score", score)

    ranked = rank_in_rounds(
        queries, candidates, score_candidates, score, 6, first_wave=25
    )
    expected = [(1, 1, 0), (1, 2, 1), (2, 1, 227), (2, 2, 54)]
    assert_rows(
        ranked["query_id", "rank", "candidate_id"],
        "query_id rank candidate_id",
        expected,
    )
    assert n_scored[1] == 25 and n_scored[2] < 60


def test_load_error_identifies_missing_model(spark, tmp_path):
    with pytest.raises(
        FileNotFoundError, match=f"no saved neighbourhood model in {tmp_path}"
    ):
        Recommender.load(spark, str(tmp_path), str(tmp_path))
