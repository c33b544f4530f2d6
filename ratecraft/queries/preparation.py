"""Queries that clean, profile, index and split the shop data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ratecraft.operators import cleaning, ids, profiling, splits
from ratecraft.plans import ingest
from ratecraft.queries import inputs
from ratecraft.queries import sql_parts as sql
from ratecraft.runtime import run_concurrently, materialize, scratch_path
from ratecraft.sources.store import Store
from ratecraft.sources.tables import rename_to_activity_id, read_table


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest rating per user and activity, if valid, and quarantine all other rows."""
    raw_df = read_table(spark, data_dir, "activity_ratings")
    store = ingest.store_clean_ratings(raw_df, scratch_path(spark, "clean-ratings"))
    return rename_to_activity_id(store.read("ratings"))


CLEAN_RATINGS_SQL = f"""
WITH {sql.RATINGS_CTE}
SELECT user_id, item_id AS activity_id, seq, rating, rated_at, n_versions FROM ratings"""


def clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep and index the latest listing per activity, if valid, and quarantine all other rows."""
    raw_df = read_table(spark, data_dir, "activities")
    store = ingest.store_clean_catalog(raw_df, scratch_path(spark, "clean-catalog"))
    return store.read("catalog").select(
        "item_id",
        "item_idx",
        "category",
        "destination",
        "price",
        "duration",
        "description",
    )


CLEAN_CATALOG_SQL = f"""
WITH {sql.CATALOG_CTE}
SELECT item_id, row_number() OVER (ORDER BY seq) - 1 AS item_idx,
       category, destination, price, duration, description
FROM catalog"""


def audit_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues in the raw ratings before they are used for training."""
    ratings_df, listings_df, _ = inputs.load_raw_shop_tables(spark, data_dir)
    return profiling.audit_raw_ratings(ratings_df, listings_df)


AUDIT_RATINGS_SQL = """
WITH flags AS (
    SELECT user_id IS NULL AS no_user, activity_id IS NULL AS no_activity,
           rated_at IS NULL AS no_time, rating IS NULL OR isnan(rating) AS no_rating,
           NOT no_rating AND rating NOT BETWEEN 1 AND 5 AS out_of_range,
           NOT no_activity AND NOT EXISTS (FROM activities WHERE item_id = activity_id)
               AS unknown_activity,
           NOT no_user AND NOT no_activity
               AND seq < max(seq) OVER (PARTITION BY user_id, activity_id) AS superseded,
           rated_at + INTERVAL 24 HOUR < max(rated_at) OVER (ORDER BY seq) AS late
    FROM activity_ratings)
SELECT problem, n_rows, n_rows / nullif((SELECT count(*) FROM flags), 0) AS share
FROM (UNPIVOT (SELECT count(nullif(COLUMNS(*), false)) AS "\\0" FROM flags)
      ON COLUMNS(*) INTO NAME problem VALUE n_rows)"""


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts, maximum IDs and mean rating overall and for the random train and test sets."""
    return profiling.profile_splits(
        inputs.build_random_split(spark, data_dir)
    ).withColumnsRenamed({"n_items": "n_activities", "max_item_id": "max_activity_id"})


DATASET_PROFILE_SQL = f"""
WITH {sql.RATINGS_CTE}, {sql.RANDOM_SPLIT_CTE}
SELECT name AS split, count(rating) AS n_ratings, count(DISTINCT user_id) AS n_users,
       count(DISTINCT item_id) AS n_activities, max(user_id) AS max_user_id,
       max(item_id) AS max_activity_id, avg(rating) AS mean_rating
FROM (VALUES ('all'), ('train'), ('test')) AS names (name) LEFT JOIN sides ON name IN ('all', split)
GROUP BY name"""


def approx_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users, activities and pairs per month to size a training run cheaply."""
    estimates_df = profiling.estimate_monthly_counts(
        read_table(spark, data_dir, "activity_ratings")
    )
    return estimates_df.withColumnRenamed("n_items", "n_activities")


def dense_id_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map sorted user and activity IDs to dense zero-based indexes and save both mappings."""
    _, user_map_df, item_map_df = _load_ratings_and_id_maps(spark, data_dir)
    store = Store(spark, scratch_path(spark, "id-maps"))
    store.commit({"user_map": user_map_df, "item_map": item_map_df})
    return union_users_and_activities(
        store.read("user_map"), store.read("item_map"), "raw_id"
    )


DENSE_ID_MAPS_SQL = f"""
WITH {sql.RATINGS_CTE}
SELECT *, row_number() OVER (PARTITION BY kind ORDER BY raw_id) - 1 AS idx
FROM (SELECT 'user' AS kind, user_id AS raw_id FROM ratings
      UNION SELECT 'activity', item_id FROM ratings)"""


def encode_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add dense user and activity indexes and the activity's catalog index to each rating."""
    (ratings_df, user_map_df, item_map_df), (catalog_df, _) = run_concurrently(
        spark,
        lambda: _load_ratings_and_id_maps(spark, data_dir),
        lambda: ids.with_catalog_index(
            inputs.load_shop_catalog(spark, data_dir).select("item_id", "seq")
        ),
    )
    encoded_df = ids.encode_ids(
        ratings_df,
        user_idx=(user_map_df, "user_id"),
        activity_idx=(item_map_df, "item_id"),
        item_idx=(catalog_df.withColumnRenamed("item_idx", "idx"), "item_id"),
    )
    return rename_to_activity_id(encoded_df)


ENCODE_RATINGS_SQL = f"""
WITH {sql.RATINGS_CTE}, {sql.CATALOG_CTE}
SELECT user_id, item_id AS activity_id, rating,
       dense_rank() OVER (ORDER BY user_id) - 1 AS user_idx,
       dense_rank() OVER (ORDER BY item_id) - 1 AS activity_idx, item_idx
FROM ratings
LEFT JOIN (SELECT item_id, row_number() OVER (ORDER BY seq) - 1 AS item_idx FROM catalog)
    USING (item_id)"""


def user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating history of each user who requested recommendations."""
    requests_df = read_table(spark, data_dir, "list_requests")
    user_ratings_df = cleaning.filter_ratings_by_key(
        read_table(spark, data_dir, "activity_ratings"), requests_df, "user_id"
    )
    histories_df = profiling.histories(
        cleaning.current_ratings(user_ratings_df), requests_df
    )
    return histories_df.withColumnRenamed("item_ids", "activity_ids")


USER_HISTORIES_SQL = f"""
WITH {sql.RATINGS_CTE}
SELECT user_id, count(rating) AS n_ratings,
       coalesce(list(item_id ORDER BY seq) FILTER (rating IS NOT NULL), []) AS activity_ids,
       coalesce(list(rating ORDER BY seq) FILTER (rating IS NOT NULL), []) AS ratings
FROM (SELECT DISTINCT user_id FROM list_requests WHERE user_id IS NOT NULL)
LEFT JOIN ratings USING (user_id) GROUP BY user_id"""


def split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a seeded, deterministic 80/20 train/test split with exact sizes."""
    return rename_to_activity_id(inputs.build_random_split(spark, data_dir))


SPLIT_RANDOM_SQL = f"""
WITH {sql.RATINGS_CTE}, {sql.RANDOM_SPLIT_CTE}
SELECT user_id, item_id AS activity_id, rating, split FROM sides"""


def split_temporal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the earliest 80% of each user's ratings to train and the rest to test.

    Incomplete rows and activities missing from the catalog are dropped after splitting.
    """
    return rename_to_activity_id(inputs.build_temporal_split(spark, data_dir))


SPLIT_TEMPORAL_SQL = f"""
WITH {sql.RATINGS_CTE}, {sql.CATALOG_CTE}, {sql.TEMPORAL_SPLIT_CTE}
SELECT user_id, item_id AS activity_id, rating, split FROM sides"""


def split_holdout_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out each user's raw rows 11 to 20, capped at 10% of all rows, and write both splits."""
    raw_df = read_table(spark, data_dir, "activity_ratings")
    split_df = splits.split_holdout(
        raw_df, *inputs.SECOND_HOLDOUT, max_test=raw_df.count() // 10
    )
    train_df, test_df = splits.unpack_train_test(rename_to_activity_id(split_df))
    store = Store(spark, scratch_path(spark, "holdout"))
    store.commit({"base": train_df, "test": test_df})
    stored_df = splits.union_splits(base=store.read("base"), test=store.read("test"))
    return stored_df.select("seq", "user_id", "activity_id", "split")


SPLIT_HOLDOUT_CAPPED_SQL = """
WITH marked AS (
    SELECT *, count(*) OVER () // 10 AS budget, user_id IS NOT NULL
              AND row_number() OVER (PARTITION BY user_id ORDER BY seq) BETWEEN 11 AND 20 AS held
    FROM activity_ratings)
SELECT seq, user_id, activity_id,
       if(held AND (budget = 0 OR row_number() OVER (PARTITION BY held ORDER BY seq) <= budget),
          'test', 'base') AS split
FROM marked"""


def rating_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating per user and per activity."""
    ratings_df = inputs.load_shop_ratings(spark, data_dir)
    user_means_df, item_means_df = (
        profiling.compute_entity_means(ratings_df, key) for key in cleaning.RATING_KEY
    )
    return union_users_and_activities(user_means_df, item_means_df, "entity_id")


RATING_MEANS_SQL = f"""
WITH {sql.RATINGS_CTE}
SELECT kind, entity_id, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM (SELECT 'user' AS kind, user_id AS entity_id, rating FROM ratings
      UNION ALL SELECT 'activity', item_id, rating FROM ratings)
GROUP BY ALL"""


def centered_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-center each rating, separately by user and by activity."""
    ratings_df = materialize(
        cleaning.project_ratings(inputs.load_shop_ratings(spark, data_dir))
    )
    centered_df = profiling.with_residuals(ratings_df).drop("rating")
    return rename_to_activity_id(
        centered_df.withColumnRenamed("item_residual", "activity_residual")
    )


CENTERED_RATINGS_SQL = f"""
WITH {sql.RATINGS_CTE}
SELECT user_id, item_id AS activity_id,
       rating - avg(rating) OVER (PARTITION BY user_id) AS user_residual,
       rating - avg(rating) OVER (PARTITION BY item_id) AS activity_residual
FROM ratings"""


def union_users_and_activities(
    users_df: DataFrame, items_df: DataFrame, id_col: str
) -> DataFrame:
    """Union user and item rows, prepending a `kind` column and renaming the ID to `id_col`."""

    def with_kind(df: DataFrame, kind: str, key: str) -> DataFrame:
        return df.select(lit(kind).alias("kind"), "*").withColumnRenamed(key, id_col)

    return with_kind(users_df, "user", "user_id").unionByName(
        with_kind(items_df, "activity", "item_id")
    )


def _load_ratings_and_id_maps(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the shop ratings and their dense user and item ID mappings."""
    ratings_df = materialize(
        cleaning.project_ratings(inputs.load_shop_ratings(spark, data_dir))
    )
    (user_map_df, _), (item_map_df, _) = run_concurrently(
        spark,
        lambda: ids.dense_id_map(ratings_df, "user_id"),
        lambda: ids.dense_id_map(ratings_df, "item_id"),
    )
    return ratings_df, user_map_df, item_map_df
