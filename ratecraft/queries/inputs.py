"""Cleaned inputs, train/test splits and saved models shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from ratecraft.models.collaborative import CollaborativeModel
from ratecraft.models.content import ContentModel, FeaturedCatalog
from ratecraft.operators import cleaning, splits
from ratecraft.plans import training
from ratecraft.runtime import run_concurrently, materialize, scratch_path
from ratecraft.sources import delimited
from ratecraft.sources.tables import read_table

# The film dataset's two standard holdouts: rows 1 to 10 and rows 11 to 20 of each user.
FIRST_HOLDOUT = (1, 10)
SECOND_HOLDOUT = (11, 20)


def load_shop_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.current_ratings(read_table(spark, data_dir, "activity_ratings"))


def load_shop_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.current_catalog(read_table(spark, data_dir, "activities"))


def load_incoming_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.current_catalog(read_table(spark, data_dir, "activity_updates"))


def stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stop_words")


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_requests").drop("requested_at").distinct()


def load_raw_shop_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Return the raw ratings, raw listings and stop words, in that order."""
    table_names = ("activity_ratings", "activities", "stop_words")
    return [read_table(spark, data_dir, name) for name in table_names]


def export_ratings_csv(spark: SparkSession, data_dir: str) -> str:
    """Export the raw ratings as CSV and return the output path."""
    path = scratch_path(spark, "ratings-csv")
    delimited.write_ratings_csv(read_table(spark, data_dir, "activity_ratings"), path)
    return path


def export_catalog_csv(spark: SparkSession, data_dir: str) -> str:
    """Export the raw catalog as CSV and return the output path."""
    path = scratch_path(spark, "catalog-csv")
    delimited.write_csv(read_table(spark, data_dir, "activities"), path)
    return path


def film_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "film_ratings")


def build_film_holdout(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the training and test sets for the film dataset's second holdout."""
    split_df = splits.split_holdout(film_ratings(spark, data_dir), *SECOND_HOLDOUT)
    return splits.unpack_train_test(materialize(split_df))


def build_random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.split_random(
        cleaning.project_ratings(load_shop_ratings(spark, data_dir))
    )


def build_temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_df = read_table(spark, data_dir, "activity_ratings")
    return splits.split_catalog_ratings_by_time(
        raw_df, load_shop_catalog(spark, data_dir)
    )


def fit_shop_model(
    spark: SparkSession, data_dir: str, alpha: float = 0.5
) -> CollaborativeModel:
    """Fit the collaborative filtering model on all cleaned shop ratings."""
    ratings_df = materialize(
        cleaning.project_ratings(load_shop_ratings(spark, data_dir))
    )
    return CollaborativeModel.fit(ratings_df, alpha=alpha)


def fit_featured_catalog(spark: SparkSession, data_dir: str) -> FeaturedCatalog:
    return FeaturedCatalog.fit(
        load_shop_catalog(spark, data_dir), stop_words(spark, data_dir)
    )


def fit_content_model(
    spark: SparkSession, data_dir: str
) -> tuple[ContentModel, DataFrame]:
    """Fit the content model on the temporal training set and return the model and full split."""
    return training.fit_content(*load_raw_shop_tables(spark, data_dir))


def train_and_save_collaborative(spark: SparkSession, data_dir: str) -> str:
    """Train, tune and save the shop's collaborative filtering model and return its directory."""
    model_dir = scratch_path(spark, "collaborative")
    training.train_collaborative(
        read_table(spark, data_dir, "activity_ratings"), model_dir
    )
    return model_dir


def train_and_save_content(spark: SparkSession, data_dir: str) -> str:
    """Train and save the shop's content model and return its directory."""
    model_dir = scratch_path(spark, "content")
    fit_content_model(spark, data_dir)[0].save(model_dir)
    return model_dir


def train_and_save_models(spark: SparkSession, data_dir: str) -> list[str]:
    """Train and save both models concurrently and return their directories."""
    return run_concurrently(
        spark,
        lambda: train_and_save_collaborative(spark, data_dir),
        lambda: train_and_save_content(spark, data_dir),
    )
