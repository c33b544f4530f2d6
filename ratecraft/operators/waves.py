"""Exact top-k search over a large catalogue, using upper bounds to prune candidates.

Candidates are processed in `tie_order`, in rounds of increasing size, so a later candidate must
score strictly higher than a list's last entry. Each round is split into bands by `potential`, the
candidate's term in an upper bound on its scores, and a query is scored only against the bands that
could improve its list. The larger the catalogue, the higher the thresholds rise and the smaller
the fraction of each round that is scored. A list filled with maximum scores is final.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, count, explode, isnull, lit, xxhash64

from ratecraft.functions.scores import BOUND_TOLERANCE, round_half_even
from ratecraft.operators.ordering import number_rows
from ratecraft.operators.ranking import SCORED_CANDIDATE_COLUMNS, merge_top_candidates
from ratecraft.runtime import run_concurrently, materialize

FIRST_ROUND_SIZE = 4096
ROUND_GROWTH_FACTOR = 4
# Of the rows in or above a band, the fraction that lies above it.
BAND_SHRINK_FACTOR = 2 / 3

SearchFn = Callable[[DataFrame, DataFrame], DataFrame | None]


def search_in_rounds(
    queries: DataFrame,
    candidates: DataFrame,
    initial_search: SearchFn,
    incremental_search: SearchFn,
    decimals: int,
    first_wave: int,
) -> DataFrame:
    """Search the candidates in rounds and combine the results with `merge_top_candidates`.

    After the first round, queries have a `last` column: the score a new candidate must exceed, or
    null if the list is not yet full. `incremental_search` returns None if there is nothing to score.
    """
    n_candidates, (max_size,) = run_concurrently(
        queries.sparkSession, candidates.count, queries.agg(F.max("size")).first
    )
    if n_candidates <= first_wave or max_size is None:
        return merge_top_candidates(
            initial_search(queries, candidates), decimals, max_size or 1
        )

    numbered, _ = number_rows(candidates, ["tie_order"])

    def slice_candidates(start: int, stop: int) -> DataFrame:
        return numbered.filter(col("position").between(start, stop - 1)).drop(
            "position"
        )

    top_k = materialize(
        merge_top_candidates(
            initial_search(queries, slice_candidates(0, first_wave)), decimals, max_size
        )
    )
    start = first_wave
    while start < n_candidates:
        # Merge a small final round into this one to avoid the overhead of another shuffle.
        stop = (
            start * ROUND_GROWTH_FACTOR
            if 2 * start * ROUND_GROWTH_FACTOR < n_candidates
            else n_candidates
        )
        thresholds = top_k.filter("rank = size").selectExpr("query_id", "score AS last")
        new_candidates = incremental_search(
            queries.join(thresholds, "query_id", "left"), slice_candidates(start, stop)
        )
        if new_candidates is not None:
            combined = top_k.drop("rank").unionByName(
                new_candidates.select(SCORED_CANDIDATE_COLUMNS)
            )
            top_k = materialize(merge_top_candidates(combined, decimals, max_size))
        start = stop
    return top_k


def rank_in_rounds(
    queries: DataFrame,
    candidates: DataFrame,
    score_candidates: SearchFn,
    upper_bound: Column,
    decimals: int,
    first_wave: int = FIRST_ROUND_SIZE,
) -> DataFrame:
    """Compute `merge_top_candidates` of `score_candidates(queries, candidates)` with pruning.

    `upper_bound` bounds a pair's score. It is an expression over the query's columns and the
    candidate's `potential`, and must be non-decreasing in `potential`. Each band is its own `cell`.
    """

    def assign_cells(df: DataFrame) -> DataFrame:
        keys = [name for name in ("cell", "potential") if name in df.columns]
        return df.withColumn("cell", xxhash64(*keys))

    def search_bands(
        queries: DataFrame, round_candidates: DataFrame
    ) -> DataFrame | None:
        band_bounds = band_upper_bounds(
            round_candidates, first_wave / ROUND_GROWTH_FACTOR
        )
        banded_queries = queries.withColumn("potential", explode(band_bounds))
        banded_queries = materialize(
            banded_queries.filter(can_improve(upper_bound, decimals))
        )
        if banded_queries.isEmpty():
            return None
        banded_candidates = round_candidates.withColumn(
            "potential", assign_band(band_bounds)
        )
        return score_candidates(
            assign_cells(banded_queries), assign_cells(banded_candidates)
        )

    return search_in_rounds(
        queries, candidates, score_candidates, search_bands, decimals, first_wave
    )


def can_improve(upper_bound: Column, decimals: int) -> Column:
    """Return whether a score of `upper_bound` would enter a top-k list with threshold `last`."""
    return isnull("last") | (
        round_half_even("last", decimals)
        < round_half_even(upper_bound + BOUND_TOLERANCE, decimals)
    )


def band_upper_bounds(candidates: DataFrame, min_top_band_rows: float) -> Column:
    """Return the upper bounds of `potential` quantile bands that shrink towards the top."""
    n_rows, max_potential = candidates.agg(
        count("potential"), F.max("potential")
    ).first()
    probabilities = []
    while (
        fraction_above := BAND_SHRINK_FACTOR ** (len(probabilities) + 1)
    ) * n_rows >= min_top_band_rows:
        probabilities.append(1 - fraction_above)
    quantiles = (
        candidates.approxQuantile("potential", probabilities, 1e-4)
        if probabilities
        else []
    )
    return lit(sorted({*quantiles, float(max_potential or 0)}))


def assign_band(band_bounds: Column) -> Column:
    """Return the upper bound of the band that contains a row's `potential`."""
    return array_min(F.filter(band_bounds, lambda bound: bound >= col("potential")))
