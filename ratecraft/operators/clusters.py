"""Cluster entities by connected components of the mutual nearest neighbour graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, least

from ratecraft.operators.joins import lookup_join
from ratecraft.operators.similarity import symmetrize_pairs
from ratecraft.runtime import materialize


def find_mutual_edges(neighbors: DataFrame) -> DataFrame:
    """Return the edges that occur in both directions, oriented so that `entity > neighbor`."""
    undirected = neighbors.selectExpr(
        "greatest(entity, neighbor) AS entity", "least(entity, neighbor) AS neighbor"
    )
    return (
        undirected.groupBy("entity", "neighbor")
        .count()
        .filter("count = 2")
        .drop("count")
    )


def find_connected_components(entities: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each `entity` with the minimum id and the size of its connected component.

    Edges must satisfy `entity > neighbor`. Large-star and small-star steps alternate until each
    component is a star centred on its minimum id. The iteration count grows with the logarithm of
    the longest path (Kiveris et al., "Connected components in MapReduce and beyond", 2014).
    """
    edges = materialize(edges)
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    members = entities.join(edges, "entity", "left").select(
        "entity", coalesce("neighbor", "entity").alias("cluster_id")
    )
    sizes = members.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    return lookup_join(members, sizes, "cluster_id").select(
        "entity", "cluster_id", "cluster_size"
    )


def _with_min_neighbor(edges: DataFrame) -> DataFrame:
    min_ids = edges.groupBy("entity").agg(
        least("entity", F.min("neighbor")).alias("lowest")
    )
    return lookup_join(edges, min_ids, "entity")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each entity's higher-id neighbours to the minimum id in its neighbourhood."""
    higher_neighbors = _with_min_neighbor(symmetrize_pairs(edges)).filter(
        "neighbor > entity"
    )
    return higher_neighbors.selectExpr("neighbor AS entity", "lowest AS neighbor")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each entity and its lower-id neighbours to the minimum id among them."""
    entity_expr = "if(neighbor = lowest, entity, neighbor) AS entity"
    return (
        _with_min_neighbor(edges)
        .selectExpr(entity_expr, "lowest AS neighbor")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every entity with an edge to a lower id has degree 1."""
    degrees = (
        symmetrize_pairs(edges)
        .groupBy("entity")
        .agg(count("*").alias("n_links"), F.min("neighbor").alias("lowest"))
    )
    return degrees.filter("n_links > 1 AND lowest < entity").isEmpty()
