"""Baseline models for comparison with the neighbourhood and content models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ratecraft.models.factors import FactorModel
from ratecraft.operators import metrics
from ratecraft.operators.cleaning import RATING_KEY, project_ratings
from ratecraft.operators.offsets import fit_biases
from ratecraft.operators.popularity import recommend_popular_items
from ratecraft.operators.splits import unpack_train_test
from ratecraft.queries import inputs
from ratecraft.queries import sql_parts as sql
from ratecraft.queries.preparation import union_users_and_activities
from ratecraft.runtime import materialize, scratch_path


def popularity_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking metrics for recommending the most-rated activities to every user."""
    train, test = unpack_train_test(
        materialize(inputs.build_temporal_split(spark, data_dir))
    )
    users = metrics.relevant_items(test).select("user_id").distinct()
    recommendations = recommend_popular_items(
        users, inputs.load_shop_catalog(spark, data_dir), train, metrics.CUTOFF
    )
    return metrics.ranking_summary(metrics.ranking_by_user(recommendations, test))


POPULARITY_RANKING_METRICS_SQL = f"""
WITH {sql.RATINGS_CTE}, {sql.CATALOG_CTE}, {sql.TEMPORAL_SPLIT_CTE},
chart AS (
    SELECT item_id, count(rating) AS n FROM catalog LEFT JOIN train USING (item_id) GROUP BY ALL),
lists AS (
    SELECT user_id, item_id,
           row_number() OVER (PARTITION BY user_id ORDER BY n DESC, item_id) AS rank
    FROM (FROM (SELECT DISTINCT user_id FROM test), chart) ANTI JOIN train USING (user_id, item_id)
    QUALIFY rank <= 10),
{sql.USER_RANKING_METRICS_CTE}
SELECT count(*) AS n_users, avg("precision") AS "precision", avg(recall) AS recall,
       avg(ndcg) AS ndcg
FROM by_user"""


def bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's and activity's baseline rating from jointly fitted biases."""
    ratings = materialize(project_ratings(inputs.load_shop_ratings(spark, data_dir)))
    global_mean, user_biases, item_biases = fit_biases(ratings)
    baseline = (lit(global_mean) + col("offset")).alias("baseline")
    biases = union_users_and_activities(user_biases, item_biases, "entity_id")
    return biases.select("kind", "entity_id", "n_ratings", baseline)


def latent_factor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload a latent factor model, then score the film study's held-out ratings."""
    train, test = inputs.build_film_holdout(spark, data_dir)
    folder = scratch_path(spark, "factors")
    FactorModel.fit(train).save(folder)
    return FactorModel.load(spark, folder).predict(test.select(*RATING_KEY, "rating"))
