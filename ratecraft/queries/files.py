"""Queries that ingest uploads, read delimited files and write evaluation splits."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ratecraft.plans import ingest, split_files, study
from ratecraft.queries import inputs
from ratecraft.queries import sql_parts as sql
from ratecraft.runtime import run_concurrently, scratch_path
from ratecraft.sources import delimited
from ratecraft.sources.tables import rename_to_activity_id, read_table


def read_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load uploaded rating CSVs with varying headers; `ok` is false for malformed records."""
    return _load_uploaded_records(spark, data_dir, "ratings")


def read_catalog_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load uploaded catalog CSVs, including quoted, multi-line descriptions."""
    return _load_uploaded_records(spark, data_dir, "catalog")


def read_film_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load uploaded film rating TSVs, converting IDs to zero-based indexes."""
    return _load_uploaded_records(spark, data_dir, "film")


READ_FILM_FILES_SQL = r"""
WITH split AS (
    SELECT file_id, regexp_split_to_array(file_text, '\r?\n') AS texts
    FROM source_files WHERE kind = 'film'),
lines AS (SELECT file_id, unnest(texts) AS text, generate_subscripts(texts, 1) AS line FROM split),
records AS (
    SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line) AS record_no,
           regexp_full_match(text, '[0-9]{1,18}(\t[0-9]{1,18}){3}') AS ok,
           string_split(if(ok, text, NULL), chr(9))::BIGINT[] AS fields
    FROM lines WHERE text <> '')
SELECT file_id, record_no, fields[1] - 1 AS user_idx, fields[2] - 1 AS item_idx,
       fields[3]::DOUBLE AS rating, fields[4] AS unix_time, ok
FROM records"""


def scan_ratings_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the film ratings as TSV and read them back."""
    path = scratch_path(spark, "film-ratings")
    delimited.write_ratings_tsv(inputs.film_ratings(spark, data_dir), path)
    return delimited.read_ratings_tsv(spark, path)


SCAN_RATINGS_TSV_SQL = """
SELECT user_id, item_id, rating::DOUBLE AS rating, unix_time FROM film_ratings"""


def scan_ratings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw shop ratings as CSV and read them back, matching columns by header name."""
    return rename_to_activity_id(
        delimited.read_ratings_csv(spark, inputs.export_ratings_csv(spark, data_dir))
    )


SCAN_RATINGS_CSV_SQL = (
    "SELECT seq, user_id, activity_id, rating, rated_at FROM activity_ratings"
)


def scan_items_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw catalog as CSV and read it back, preserving free-text fields."""
    return delimited.read_catalog_csv(spark, inputs.export_catalog_csv(spark, data_dir))


SCAN_ITEMS_CSV_SQL = """
SELECT seq, item_id, category, destination, price, duration, description FROM activities"""


def write_fold_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write five cross-validation folds of the film ratings and return the written test sets."""
    output_dir = scratch_path(spark, "folds")
    split_files.write_folds(inputs.film_ratings(spark, data_dir), output_dir)
    folds_df = delimited.read_ratings_tsv(
        spark, output_dir, "int", ["fold int", "split string"]
    )
    return folds_df.filter("split = 'test'").drop("split")


WRITE_FOLD_FILES_SQL = f"""
WITH {sql.FILM_FOLDS_CTE} SELECT user_id, item_id, rating, unix_time, fold FROM folds"""


def write_holdout_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write two disjoint holdouts of ten ratings per user and return both split labels per row."""

    def write_and_read_holdout(split_col: str, start: int, stop: int) -> DataFrame:
        output_dir = scratch_path(spark, split_col)
        split_files.write_holdout(
            inputs.film_ratings(spark, data_dir), output_dir, start, stop
        )
        split_df = delimited.read_ratings_tsv(
            spark, output_dir, "int", ["split string"]
        )
        return split_df.withColumnRenamed("split", split_col)

    split_a_df, split_b_df = run_concurrently(
        spark,
        partial(write_and_read_holdout, "split_a", *inputs.FIRST_HOLDOUT),
        partial(write_and_read_holdout, "split_b", *inputs.SECOND_HOLDOUT),
    )
    return split_a_df.join(split_b_df, delimited.TSV_COLUMNS)


WRITE_HOLDOUT_FILES_SQL = """
SELECT user_id, item_id, rating, unix_time,
       if(row_number() OVER viewer BETWEEN 1 AND 10, 'test', 'base') AS split_a,
       if(row_number() OVER viewer BETWEEN 11 AND 20, 'test', 'base') AS split_b
FROM film_ratings WINDOW viewer AS (PARTITION BY user_id ORDER BY seq)"""


def publish_study_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the shop ratings in the film dataset's format and return the records with raw IDs."""
    output_dir = scratch_path(spark, "study")
    study.publish_study(read_table(spark, data_dir, "activity_ratings"), output_dir)
    return rename_to_activity_id(study.read_study(spark, output_dir))


def _load_uploaded_records(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    files_df = read_table(spark, data_dir, "source_files")
    store = ingest.load_uploads(files_df, kind, scratch_path(spark, f"{kind}-uploads"))
    valid_df = store.read("records").withColumn("ok", lit(True))
    quarantined_df = store.read("quarantine").select(
        "file_id", "record_no", lit(False).alias("ok")
    )
    return valid_df.unionByName(quarantined_df, allowMissingColumns=True)
