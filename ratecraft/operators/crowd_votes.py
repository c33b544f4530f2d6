"""Approximate nearest voter search for large groups, at a cost independent of group size.

The raters of each popular item are indexed as described in `prefix_search`. A voter is confirmed
once its similarity exceeds the upper bound for unscanned raters. Unconfirmed voters may still be
replaced by raters whose residuals are unknown but distributed like those of the whole group. The
scan for a target stops early once the resulting standard error of its vote is small enough.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    size,
    sqrt,
    stddev_pop,
    try_divide,
)

from ratecraft.operators.joins import lookup_join
from ratecraft.operators.partners import QUERY_KEY
from ratecraft.operators.prefix_search import search_by_prefixes
from ratecraft.operators.similarity import RatingVectors
from ratecraft.operators.tiles import TileSize
from ratecraft.runtime import materialize


class ApproxVoterResult(NamedTuple):
    """Result of an approximate nearest voter search.

    Attributes:
        voters: The voters found, in the format returned by `find_nearest_voters`.
        unanswered: Targets that the search could not resolve.
        read: Number of index entries scanned.
    """

    voters: DataFrame
    unanswered: DataFrame
    read: int


def approx_nearest_voters(
    vectors: RatingVectors,
    targets: DataFrame,
    k: int,
    tile_size: TileSize,
    max_error: float,
) -> ApproxVoterResult:
    """Find the voters for each distinct (`entity`, `other`), within standard error `max_error`.

    Only voters with positive similarity are returned. If there are fewer than `k`, the rest of the
    top k have zero similarity and don't affect the vote, unless nearly all raters have negative
    similarity to the entity. Targets for which that cannot be ruled out are returned in
    `unanswered`.
    """
    queries = targets.selectExpr("entity", "other AS pool")
    voters = vectors.voters.selectExpr("entity", "other AS pool", "residual")
    voters = materialize(
        lookup_join(voters, queries.select("pool").distinct(), "pool", "left_semi")
    )
    pool_stats = voters.groupBy("pool").agg(
        count("*").alias("n_voters"), stddev_pop("residual").alias("spread")
    )
    queries = materialize(lookup_join(queries, materialize(pool_stats), "pool"))
    members = voters.select(*QUERY_KEY)
    result = search_by_prefixes(
        vectors, k, tile_size, queries, members, _vote_standard_error(k) <= max_error
    )
    neighbors = materialize(result.neighbors)

    incomplete_queries = queries.join(
        neighbors.filter(col("rank") == k), QUERY_KEY, "left_anti"
    )
    unresolved = materialize(
        _find_queries_with_few_positive_voters(vectors, incomplete_queries, members, k)
    )
    residuals = voters.withColumnRenamed("entity", "neighbor")
    resolved = lookup_join(
        neighbors.join(unresolved, QUERY_KEY, "left_anti"),
        residuals,
        ["neighbor", "pool"],
    )
    renamed = (df.withColumnRenamed("pool", "other") for df in (resolved, unresolved))
    return ApproxVoterResult(*renamed, result.read)


def _vote_standard_error(k: int) -> Column:
    """Estimate the vote's standard error if each unconfirmed voter is replaced by one at `bound`."""
    bound = col("bound")
    confirmed = F.filter("similarities", lambda similarity: similarity > bound)
    n_unconfirmed = k - size(confirmed)
    total_weight = aggregate(confirmed, n_unconfirmed * bound, lambda acc, x: acc + x)
    return try_divide(col("spread") * sqrt(2 * n_unconfirmed) * bound, total_weight)


def _find_queries_with_few_positive_voters(
    vectors: RatingVectors, queries: DataFrame, members: DataFrame, k: int
) -> DataFrame:
    """Return the queries that may have fewer than `k` voters with non-negative similarity.

    The count of opposite-sign cells across a query's groups is an upper bound on its number of
    voters with negative similarity.
    """
    signs = vectors.cells.filter("weight != 0").selectExpr(
        "entity", "other", "weight > 0 AS likes"
    )
    sign_key = ["pool", "other", "likes"]
    sign_counts = materialize(
        lookup_join(signs, members, "entity").groupBy(*sign_key).count()
    )
    flipped = lookup_join(
        signs.withColumn("likes", ~col("likes")), materialize(queries), "entity"
    )
    mismatches = (
        lookup_join(flipped, sign_counts, sign_key)
        .groupBy(*QUERY_KEY, "n_voters")
        .agg(F.sum("count").alias("n"))
    )
    return mismatches.filter(col("n") > col("n_voters") - k).select(*QUERY_KEY)
