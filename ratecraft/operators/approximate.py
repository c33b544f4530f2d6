"""Approximate similarity search that trades some recall for a cost unaffected by hot keys.

High similarity requires large weights of the same sign. Each cell is therefore joined only to the
largest same-sign cells in its group, and the top pairs by these partial sums are then rescored
exactly, so every returned similarity is exact. The required scan depth depends on the data, so
both searches estimate their recall and increase the depth until the target is met.
"""

import logging
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, least, lit, pmod, xxhash64

from ratecraft.operators.joins import lookup_join
from ratecraft.operators.ordering import top_k
from ratecraft.operators.partners import QUERY_KEY, best_partners
from ratecraft.operators.prefix_search import search_by_prefixes
from ratecraft.operators.similarity import (
    PRODUCTS_PER_TASK,
    RatingVectors,
    rename_as_neighbors,
    by_similarity,
    round_cosine,
    join_weight_products,
    with_pair_similarity,
)
from ratecraft.operators.tiles import TileSize
from ratecraft.operators.widening import (
    GROWTH,
    N_PROBES,
    least_effort,
    probes_of,
    widened,
)
from ratecraft.runtime import materialize, estimate_task_count

log = logging.getLogger(__name__)

SHORTLIST_MARGIN = 15
MIN_GROUND_TRUTH_PAIRS = 200
CANONICAL_PAIR_EXPRS = [
    "least(entity, neighbor) AS entity",
    "greatest(entity, neighbor) AS neighbor",
]


def approx_most_similar(
    vectors: RatingVectors,
    k: int,
    depth: int = 64,
    recall: float = 0.94,
    coverage: float = 0.98,
) -> DataFrame:
    """Approximate `most_similar`, starting at `depth` products per rating.

    The search is tuned on a sample of probe entities. It must recover a `recall` fraction of their
    total exact similarity and find a neighbour for a `coverage` fraction of those that have one.
    """
    all_entities = vectors.entities.selectExpr("entity", "0L AS pool")
    probes = probes_of(all_entities, "entity")
    cells = _split_cells_by_sign(vectors).selectExpr("*", "0L AS pool")

    def summarize(neighbors: DataFrame) -> tuple[float, int]:
        return neighbors.selectExpr(
            "zeroifnull(sum(similarity))", "count_if(rank = 1)"
        ).first()

    def search(query_cells: DataFrame, scale: int) -> DataFrame:
        # Groups are truncated to the scan depth, so none needs to be treated as a hub.
        empty_hub_weights = array().cast("array<double>")
        group_metadata = {
            "group_size": lit(depth * scale),
            "hub_weights": empty_hub_weights,
        }
        candidates = best_partners(
            replace(vectors, hubs=[]),
            query_cells.withColumns(group_metadata),
            _top_cells_by_weight(cells, depth * scale).withColumns(group_metadata),
            k + SHORTLIST_MARGIN * scale,
            positive_others=True,
            size=TileSize(),
        )
        rescored = with_pair_similarity(
            vectors, materialize(candidates.select(*QUERY_KEY, "neighbor"))
        )
        return top_k(rescored.filter("similarity > 0"), QUERY_KEY, by_similarity(), k)

    def compute_loss(scale: int) -> float:
        approx_sum, n_covered = summarize(
            search(lookup_join(cells, probes, "entity", "left_semi"), scale)
        )
        return (
            (exact_sum - approx_sum) / (exact_sum or 1)
            if n_covered >= coverage * n_with_neighbors
            else 1.0
        )

    exact_sum, n_with_neighbors = summarize(
        search_by_prefixes(vectors, k, asks=probes).neighbors
    )
    exhaustive_scale = all_entities.count() / min(depth, SHORTLIST_MARGIN)
    result = search(cells, least_effort(compute_loss, 1 - recall, exhaustive_scale))
    return result.select("entity", "rank", "neighbor", "similarity")


def approx_similarity_join(
    vectors: RatingVectors,
    threshold: float,
    sample_size: int = 32,
    depth: int = 256,
    recall: float = 0.95,
) -> DataFrame:
    """Find most pairs `entity < neighbor` with `similarity >= threshold`, without false positives.

    About `sample_size` cells are sampled per vector, with probability proportional to the squared
    weight. All vectors share one hash value per group, so similar vectors sample the same cells
    (threshold sampling; Daliri et al., 2024). Pairs estimated to reach half the threshold are
    scored exactly. The sample size and `depth` grow until recall on the probes reaches `recall`.
    """
    ground_truth = _sample_ground_truth_pairs(vectors, threshold)

    def search(scale: int) -> DataFrame:
        candidates = _generate_candidate_pairs(
            vectors, threshold / 2, sample_size * scale, depth * scale
        )
        return with_pair_similarity(vectors, candidates).filter(
            col("similarity") >= threshold
        )

    def meets_recall_target(pairs: DataFrame) -> bool:
        n_found = ground_truth.join(pairs, ["entity", "neighbor"], "left_semi").count()
        log.info(
            "Found %d of the probes' %d strong pairs.",
            n_found,
            n_expected := ground_truth.count(),
        )
        return n_found >= recall * n_expected

    return widened(search, meets_recall_target, vectors.cells.count())


def _sample_ground_truth_pairs(vectors: RatingVectors, threshold: float) -> DataFrame:
    """Return all pairs at or above `threshold` for a sample of probe entities.

    The sample grows until it yields enough pairs to estimate recall or includes every entity.
    """
    fraction = N_PROBES / max(vectors.entities.count(), 1)
    while True:
        probe_cells = vectors.cells.filter(
            pmod(xxhash64("entity"), 1 << 30) < fraction * (1 << 30)
        )
        pairs = materialize(
            join_weight_products(probe_cells, vectors.cells, vectors.tasks())
            .groupBy("entity", "neighbor")
            .agg(round_cosine(F.sum("product")).alias("similarity"))
            .filter(
                (col("similarity") >= threshold) & (col("entity") != col("neighbor"))
            )
            .selectExpr(*CANONICAL_PAIR_EXPRS)
        )
        if fraction >= 1 or pairs.count() >= MIN_GROUND_TRUTH_PAIRS:
            return pairs
        fraction *= GROWTH


def _generate_candidate_pairs(
    vectors: RatingVectors, min_estimate: float, sample_size: int, depth: int
) -> DataFrame:
    def inclusion_prob(weight_col: str) -> Column:
        return least(lit(1.0), sample_size * F.pow(weight_col, 2))

    uniform_hash = pmod(xxhash64("other"), 1 << 30) / (1 << 30)
    sampled = _split_cells_by_sign(vectors).filter(
        uniform_hash < inclusion_prob("weight")
    )
    n_products = min(
        sampled.count() * depth, vectors.n_products + vectors.n_hub_products
    )
    n_tasks = estimate_task_count(sampled.sparkSession, n_products, PRODUCTS_PER_TASK)
    top_cells = rename_as_neighbors(_top_cells_by_weight(sampled, depth))
    joint_prob = least(inclusion_prob("weight"), inclusion_prob("neighbor_weight"))
    return materialize(
        lookup_join(sampled.repartition(n_tasks, "entity"), top_cells, "other")
        .filter("entity != neighbor")
        .groupBy("entity", "neighbor")
        .agg(
            F.sum(col("weight") * col("neighbor_weight") / joint_prob).alias("estimate")
        )
        .filter(col("estimate") >= min_estimate)
        .selectExpr(*CANONICAL_PAIR_EXPRS)
        .distinct()
    )


def _split_cells_by_sign(vectors: RatingVectors) -> DataFrame:
    """Split each group's nonzero cells by weight sign, i.e. ratings above or below their mean."""
    cells = vectors.cells.filter("weight != 0")
    return cells.selectExpr("entity", "xxhash64(other, weight > 0) AS other", "weight")


def _top_cells_by_weight(cells: DataFrame, depth: int) -> DataFrame:
    top_cells = top_k(cells, ["other"], [F.abs("weight").desc(), "entity"], depth)
    return materialize(top_cells.drop("rank"))
