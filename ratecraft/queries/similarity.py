"""Queries for rating-based user and item similarity."""

from pyspark.sql import DataFrame, SparkSession

from ratecraft.models.collaborative import CollaborativeModel
from ratecraft.operators import approximate, clusters
from ratecraft.operators.neighbors import most_similar
from ratecraft.operators.similarity import compute_similarity_table
from ratecraft.operators.vectors import ITEM, USER
from ratecraft.queries import inputs
from ratecraft.queries import sql_parts as sql

N_SIMILAR_USERS = 30
N_SIMILAR_ACTIVITIES = 10
N_CLUSTER_NEIGHBORS = 3
SIMILARITY_THRESHOLD = 0.3


def _nearest_sql(entity_type: str, k: int) -> str:
    return f"""
{sql.RATINGS_CTE}, {sql.similarity(entity_type, "ratings")},
nearest AS (
    SELECT entity,
           row_number() OVER (PARTITION BY entity ORDER BY similarity DESC, neighbor)::INT AS rank,
           neighbor AS neighbor_id, similarity
    FROM {entity_type}_similarity WHERE entity <> neighbor AND similarity > 0 QUALIFY rank <= {k})"""


def user_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the similarity of each pair of film dataset users with a co-rated film."""
    model = CollaborativeModel.fit(inputs.film_ratings(spark, data_dir))
    return compute_similarity_table(model.profiles(USER)).toDF(
        "user_a", "user_b", "n_common", "similarity"
    )


USER_SIMILARITY_SQL = f"""
WITH {sql.similarity("user", "film_ratings")}
SELECT entity AS user_a, neighbor AS user_b, n_common, similarity
FROM user_similarity WHERE entity < neighbor"""


def item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the similarity of each pair of activities with a rater in common."""
    similarity_df = compute_similarity_table(
        inputs.fit_shop_model(spark, data_dir).profiles(ITEM)
    )
    return similarity_df.toDF("activity_a", "activity_b", "n_common", "similarity")


ITEM_SIMILARITY_SQL = f"""
WITH {sql.RATINGS_CTE}, {sql.similarity("item", "ratings")}
SELECT entity AS activity_a, neighbor AS activity_b, n_common, similarity
FROM item_similarity WHERE entity < neighbor"""


def similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop user's exact 30 nearest neighbors, regardless of activity popularity."""
    neighbors_df = most_similar(
        inputs.fit_shop_model(spark, data_dir).profiles(USER), N_SIMILAR_USERS
    )
    return neighbors_df.toDF("user_id", "rank", "neighbor_id", "similarity")


SIMILAR_USERS_SQL = f"""
WITH {_nearest_sql("user", N_SIMILAR_USERS)}
SELECT entity AS user_id, rank, neighbor_id, similarity FROM nearest"""


def similar_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each activity's ten nearest neighbors for related-activity recommendations."""
    neighbors_df = most_similar(
        inputs.fit_shop_model(spark, data_dir).profiles(ITEM), N_SIMILAR_ACTIVITIES
    )
    return neighbors_df.toDF("activity_id", "rank", "neighbor_id", "similarity")


SIMILAR_ACTIVITIES_SQL = f"""
WITH {_nearest_sql("item", N_SIMILAR_ACTIVITIES)}
SELECT entity AS activity_id, rank, neighbor_id, similarity FROM nearest"""


def mutual_knn_activity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster activities by the connected components of their mutual k-nearest-neighbor graph."""
    profiles = inputs.fit_shop_model(spark, data_dir).profiles(ITEM)
    edges_df = clusters.find_mutual_edges(most_similar(profiles, N_CLUSTER_NEIGHBORS))
    components_df = clusters.find_connected_components(
        profiles.entities.select("entity"), edges_df
    )
    return components_df.withColumnRenamed("entity", "activity_id")


MUTUAL_KNN_ACTIVITY_CLUSTERS_SQL = f"""
WITH RECURSIVE {_nearest_sql("item", N_CLUSTER_NEIGHBORS)},
links AS (
    SELECT entity, neighbor_id FROM nearest INTERSECT SELECT neighbor_id, entity FROM nearest),
reached (entity, member) AS (
    SELECT entity, entity FROM item_means
    UNION SELECT reached.entity, neighbor_id FROM reached JOIN links ON links.entity = member)
SELECT entity AS activity_id, min(member) AS cluster_id, count(*) AS cluster_size
FROM reached GROUP BY ALL"""


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each user's 30 nearest neighbors from each activity's highest-weight raters."""
    profiles = inputs.fit_shop_model(spark, data_dir).profiles(USER)
    neighbors_df = approximate.approx_most_similar(profiles, N_SIMILAR_USERS)
    return neighbors_df.toDF("user_id", "rank", "neighbor_id", "similarity")


def approx_item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find film pairs with similarity of at least 0.3 using an approximate similarity join.

    This avoids computing the full similarity table but may miss a few pairs.
    """
    model = CollaborativeModel.fit(inputs.film_ratings(spark, data_dir))
    pairs_df = approximate.approx_similarity_join(
        model.profiles(ITEM), SIMILARITY_THRESHOLD
    )
    return pairs_df.toDF("item_a", "item_b", "similarity")
