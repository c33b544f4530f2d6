"""Schemas and readers for input tables, each stored as one Parquet file or directory."""

from pyspark.sql import DataFrame, SparkSession

RATINGS_SCHEMA = "seq bigint, user_id bigint, activity_id bigint, rating double, rated_at timestamp_ntz"
LISTINGS_SCHEMA = (
    "seq bigint, item_id bigint, category string, destination string, "
    "price double, duration double, description string"
)
SCORE_REQUESTS_SCHEMA = (
    "request_id bigint, user_id bigint, activity_id bigint, requested_at timestamp_ntz"
)

SCHEMAS = {
    "activity_ratings": RATINGS_SCHEMA,
    "rating_updates": RATINGS_SCHEMA,
    "activities": LISTINGS_SCHEMA,
    "activity_updates": LISTINGS_SCHEMA,
    "score_requests": SCORE_REQUESTS_SCHEMA,
    "list_requests": "request_id bigint, user_id bigint, list_size int, beta double",
    "list_exclusions": "request_id bigint, activity_id bigint",
    "stop_words": "word string",
    "film_ratings": "seq bigint, user_id bigint, item_id bigint, rating int, unix_time bigint",
    "film_users": "user_id bigint, age int, gender string, occupation string, zip_code string",
    "source_files": "file_id bigint, kind string, file_text string",
}


def rename_to_item_id(df: DataFrame) -> DataFrame:
    """Rename the source column `activity_id`, if present, to `item_id`, which all operators use."""
    if "activity_id" not in df.columns:
        return df
    return df.drop("item_id").withColumnRenamed("activity_id", "item_id")


def rename_to_activity_id(df: DataFrame) -> DataFrame:
    """Rename `item_id` back to the source column name `activity_id`."""
    return df.withColumnRenamed("item_id", "activity_id")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema and the item column named `item_id`."""
    return rename_to_item_id(
        spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    )
