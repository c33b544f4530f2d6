"""Publish a shop's ratings as a benchmark dataset in the film study's format."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from ratecraft.operators.cleaning import (
    RATING_KEY,
    current_ratings,
    filter_ratings_by_key,
)
from ratecraft.operators.ids import dense_id_map
from ratecraft.operators.joins import lookup_join_all
from ratecraft.runtime import (
    run_concurrently,
    materialize,
    create_metrics_df,
    scratch_scope,
)
from ratecraft.sources import delimited
from ratecraft.sources.store import Store

log = logging.getLogger(__name__)

STORE_KIND = "study"
MIN_RATINGS = 20
STUDY_ID_COLUMNS = {"user_id": "user_no", "item_id": "item_no"}


def publish_study(
    raw_ratings: DataFrame, folder: str, min_ratings: int = MIN_RATINGS, seed: int = 42
) -> str:
    """Write the clean, timestamped ratings of users with at least `min_ratings`, in random order.

    Returns the folder of tab-separated files read by the fold, holdout and benchmark jobs. Ids are
    replaced with 1-based surrogate keys. The "user_map", "item_map" and "counts" tables are kept
    in the parent store, so the data can be shared without them. A rerun replaces everything
    atomically.
    """
    spark = raw_ratings.sparkSession
    store = Store(spark, folder)
    with scratch_scope(spark):
        timestamped = materialize(
            current_ratings(raw_ratings).filter("rated_at IS NOT NULL")
        )
        active_users = (
            timestamped.groupBy("user_id").count().filter(col("count") >= min_ratings)
        )
        eligible_ratings = materialize(
            filter_ratings_by_key(timestamped, active_users, "user_id")
        )
        (user_map, n_users), (item_map, n_items), n_ratings = run_concurrently(
            spark,
            lambda: _build_study_id_map(eligible_ratings, "user_id"),
            lambda: _build_study_id_map(eligible_ratings, "item_id"),
            eligible_ratings.count,
        )
        rows = lookup_join_all(
            eligible_ratings, [(user_map, "user_id"), (item_map, "item_id")]
        ).selectExpr(
            *(
                f"{study_col} AS {id_col}"
                for id_col, study_col in STUDY_ID_COLUMNS.items()
            ),
            "rating",
            "unix_date(date(rated_at)) * 86400L + hour(rated_at) * 3600 + minute(rated_at) * 60"
            " + second(rated_at) AS unix_time",
        )
        data_folder = store.new_folder("data")
        shuffled = rows.orderBy(xxhash64(lit(seed), *RATING_KEY), *RATING_KEY)
        delimited.write_ratings_tsv(shuffled, f"{folder}/{data_folder}")
        counts = {"n_users": n_users, "n_items": n_items, "n_ratings": n_ratings}
        tables = {
            "user_map": user_map,
            "item_map": item_map,
            "counts": create_metrics_df(spark, counts),
        }
        store.commit(
            tables, facts={"kind": STORE_KIND, "data": data_folder, "seed": seed}
        )
    log.info("Published %s in %s/%s", counts, folder, data_folder)
    return get_study_data_path(spark, folder)


def get_study_data_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the most recently published folder of tab-separated files."""
    return f"{folder}/{Store.holding(spark, folder, STORE_KIND).facts['data']}"


def read_study(spark: SparkSession, folder: str) -> DataFrame:
    """Read the published rows with their 1-based `line_no` and original user and item ids."""
    store = Store.holding(spark, folder, STORE_KIND)
    lines = delimited.in_file_order(
        delimited.read_ratings_tsv(spark, get_study_data_path(spark, folder))
    )
    id_maps = [(store.read("user_map"), "user_no"), (store.read("item_map"), "item_no")]
    return lookup_join_all(
        lines.withColumnsRenamed(STUDY_ID_COLUMNS), id_maps
    ).selectExpr(
        *RATING_KEY,
        *STUDY_ID_COLUMNS.values(),
        "rating",
        "unix_time",
        "seq + 1 AS line_no",
    )


def _build_study_id_map(ratings: DataFrame, key: str) -> tuple[DataFrame, int]:
    ids, count = dense_id_map(ratings, key)
    return ids.selectExpr(key, f"idx + 1 AS {STUDY_ID_COLUMNS[key]}"), count
