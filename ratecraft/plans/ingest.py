"""Ingest uploads and raw exports into typed, clean tables and quarantine rejected records."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from ratecraft.operators import cleaning
from ratecraft.operators.ids import with_catalog_index
from ratecraft.runtime import run_concurrently, materialize, scratch_scope
from ratecraft.sources import delimited, uploads
from ratecraft.sources.delimited import CsvOptions
from ratecraft.sources.store import Store

PARSERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "ratings": uploads.parse_rating_files,
    "catalog": uploads.parse_catalog_files,
    "film": uploads.parse_film_files,
}


def load_uploads(files: DataFrame, kind: str, folder: str) -> Store:
    """Parse uploads of one `kind`, appending valid rows to "records" and the rest to "quarantine".

    File ids are committed with their records, so loading a file is idempotent.
    """
    store = Store(files.sparkSession, folder)
    files = files.filter(col("kind") == kind)
    if "files" in store:
        files = files.join(store.read("files"), "file_id", "left_anti")
    parsed = materialize(PARSERS[kind](files))
    rejected = parsed.filter("reason IS NOT NULL")
    store.commit(
        add={
            "records": parsed.filter("reason IS NULL").drop("reason", "text"),
            "quarantine": rejected.select("file_id", "record_no", "reason", "text"),
            "files": files.select("file_id"),
        }
    )
    return store


def store_clean_ratings(raw: DataFrame, folder: str) -> Store:
    """Write each user-item pair's current rating to "ratings" and other rows to "quarantine"."""
    store = Store(raw.sparkSession, folder)
    ratings = cleaning.current_ratings(raw, count("*").alias("n_versions"))
    store.commit({"ratings": ratings, "quarantine": cleaning.rejected_ratings(raw)})
    return store


def store_clean_catalog(raw: DataFrame, folder: str) -> Store:
    """Write each item's current valid listing to "catalog" and other rows to "quarantine"."""
    store = Store(raw.sparkSession, folder)
    catalog, _ = with_catalog_index(cleaning.current_catalog(raw))
    store.commit({"catalog": catalog, "quarantine": cleaning.rejected_listings(raw)})
    return store


def import_files(
    spark: SparkSession,
    catalog_path: str,
    ratings_path: str,
    folder: str,
    id_type: str = "bigint",
) -> Store:
    """Import the shop's two CSV exports into clean "catalog" and "ratings" tables in one commit.

    `seq` is a record's 1-based position in its file, and deduplication keeps the latest record.
    All other records go to "catalog_quarantine" or "ratings_quarantine" with their `seq` and
    `reason`. Malformed records also keep their raw text in `record`.
    """
    store = Store(spark, folder)
    options = CsvOptions(id_type)

    def split_records(
        name: str, records: DataFrame, clean_fn: Callable, reject_fn: Callable
    ) -> dict:
        numbered = records.withColumn("seq", col("seq") + 1)
        parsed = numbered.filter("problem IS NULL").drop("problem")
        malformed = numbered.filter("problem IS NOT NULL").select(
            *parsed.columns, "problem.*"
        )
        quarantine = malformed.unionByName(reject_fn(parsed), allowMissingColumns=True)
        return {name: clean_fn(parsed), f"{name}_quarantine": quarantine}

    with scratch_scope(spark):
        listings, ratings = run_concurrently(
            spark,
            lambda: delimited.catalog_records(
                spark, catalog_path, options, by_position=True
            ),
            lambda: delimited.rating_records(
                spark, ratings_path, options, by_position=True
            ),
        )
        store.commit(
            split_records(
                "catalog",
                listings,
                cleaning.current_catalog,
                cleaning.rejected_listings,
            )
            | split_records(
                "ratings", ratings, cleaning.current_ratings, cleaning.rejected_ratings
            )
        )
    return store
