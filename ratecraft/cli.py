"""Command-line interface with one subcommand per job.

Each job is a function whose parameters become CLI arguments. Parameters without a default are
positional, and the rest are options. A `csv` parameter expands to the CSV reader options.
"""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from ratecraft.models.legacy import Defects, with_legacy_scores
from ratecraft.models.recommender import DEFAULT_BETA, DEFAULT_LIST_SIZE
from ratecraft.operators.cleaning import current_ratings
from ratecraft.operators.features import english_stop_words
from ratecraft.operators.metrics import CUTOFF, RELEVANT_FROM
from ratecraft.operators.user_models import FitSettings
from ratecraft.plans import (
    erasure,
    explanation,
    export,
    ingest,
    onboarding,
    promotion,
    refresh,
    split_files,
    study,
    training,
)
from ratecraft.runtime import scratch_scope
from ratecraft.session import build_session
from ratecraft.sources import delimited
from ratecraft.sources.delimited import CsvOptions
from ratecraft.sources.store import Store
from ratecraft.sources.tables import SCHEMAS, rename_to_item_id

log = logging.getLogger(__name__)


def import_files(
    spark: SparkSession,
    catalog_csv: str,
    ratings_csv: str,
    folder: str,
    text_ids: bool = False,
) -> None:
    """Load the catalog and ratings CSVs into clean tables and quarantine rejected records."""
    ingest.import_files(
        spark, catalog_csv, ratings_csv, folder, "string" if text_ids else "bigint"
    )


def publish_study(
    spark: SparkSession,
    ratings_csv: str,
    folder: str,
    csv: CsvOptions,
    min_ratings: int = study.MIN_RATINGS,
    seed: int = 42,
) -> None:
    """Publish ratings as a shuffled, renumbered benchmark dataset and print its path."""
    ratings = delimited.read_ratings_csv(spark, ratings_csv, csv, needs_time=True)
    print(study.publish_study(ratings, folder, min_ratings, seed))


def write_folds(
    spark: SparkSession, ratings_tsv: str, output: str, folds: int = 5
) -> None:
    """Split ratings into cross-validation folds by line order and write the sorted splits."""
    split_files.write_folds(_read_raw_ratings(spark, ratings_tsv), output, folds)


def write_holdout(
    spark: SparkSession,
    ratings_tsv: str,
    output: str,
    start: int,
    stop: int,
    max_test: int = 0,
) -> None:
    """Hold out each user's ratings at positions START to STOP and write the sorted splits."""
    split_files.write_holdout(
        _read_raw_ratings(spark, ratings_tsv), output, start, stop, max_test
    )


def benchmark(
    spark: SparkSession,
    base_tsv: str,
    test_tsv: str,
    k: int = 30,
    transposed: bool = False,
) -> None:
    """Report the neighbourhood model's error for each user/item blend weight."""
    training.benchmark_files(spark, base_tsv, test_tsv, k, transposed)


def train_collaborative(
    spark: SparkSession, ratings_csv: str, model: str, csv: CsvOptions, k: int = 30
) -> None:
    """Tune the neighbourhood model on a random split and save it."""
    training.train_collaborative_from_csv(spark, ratings_csv, model, k, csv)


def promote(
    spark: SparkSession, model: str, ratings_csv: str, feed_csv: str, csv: CsvOptions
) -> None:
    """Retrain the neighbourhood model and promote it if it predicts the new feed better."""
    tables = (
        delimited.read_ratings_csv(spark, path, csv) for path in (ratings_csv, feed_csv)
    )
    promotion.promote(model, *tables)


def train_content(
    spark: SparkSession,
    catalog_csv: str,
    ratings_csv: str,
    model: str,
    csv: CsvOptions,
    stop_words: str = "",
    penalty: float = FitSettings.penalty,
    l1_ratio: float = FitSettings.l1_ratio,
    min_ratings: int = FitSettings.min_ratings,
    cutoff: int = CUTOFF,
    threshold: float = RELEVANT_FROM,
) -> None:
    """Fit, evaluate and save per-user content models using a time-based split."""
    settings = FitSettings(penalty, l1_ratio, min_ratings=min_ratings)
    stop_words_df = _load_stop_words(spark, stop_words)
    training.train_content_from_csv(
        spark,
        catalog_csv,
        ratings_csv,
        model,
        stop_words_df,
        settings,
        csv,
        cutoff,
        threshold,
    )


def evaluate_content(
    spark: SparkSession,
    model: str,
    held_out_csv: str,
    csv: CsvOptions,
    cutoffs: Sequence[int] = (CUTOFF,),
    thresholds: Sequence[float] = (RELEVANT_FROM,),
) -> None:
    """Report a saved content model's precision, recall and NDCG on held-out ratings."""
    test_df = current_ratings(delimited.read_ratings_csv(spark, held_out_csv, csv))
    for row in training.evaluate_saved_content(
        model, test_df, cutoffs, thresholds
    ).collect():
        log.info("%s", row.asDict())


def onboard(spark: SparkSession, model: str, feed_csv: str, csv: CsvOptions) -> None:
    """Apply catalog inserts, updates and deletes to a saved content model."""
    onboarding.onboard_items(model, delimited.read_catalog_csv(spark, feed_csv, csv))


def recommend(
    spark: SparkSession,
    collaborative_model: str,
    content_model: str,
    ratings_csv: str,
    output: str,
    csv: CsvOptions,
    size: int = DEFAULT_LIST_SIZE,
    beta: float = DEFAULT_BETA,
) -> None:
    """Publish each user's top unrated items using the saved models."""
    ratings = delimited.read_ratings_csv(spark, ratings_csv, csv)
    refresh.publish_lists(
        collaborative_model, content_model, ratings, output, size, beta
    )


def score_requests(
    spark: SparkSession,
    collaborative_model: str,
    content_model: str,
    requests_parquet: str,
    output: str,
    transposed: bool = False,
    feature_mean: bool = False,
    cold_zero: bool = False,
) -> None:
    """Write user-item scores to a new Parquet folder. Each option reproduces a legacy defect."""
    requests = rename_to_item_id(spark.read.parquet(requests_parquet))
    defects = Defects(transposed, feature_mean, cold_zero)
    scored = with_legacy_scores(
        collaborative_model, content_model, requests, score=defects
    )
    scored.write.parquet(output)


def explain(
    spark: SparkSession,
    collaborative_model: str,
    content_model: str,
    requests_parquet: str,
    output: str,
    beta: float = DEFAULT_BETA,
) -> None:
    """Write a score breakdown for each user-item pair to a new Parquet folder."""
    requests = rename_to_item_id(spark.read.parquet(requests_parquet))
    explanation.write_explanations(
        collaborative_model, content_model, requests, output, beta
    )


def erase_users(
    spark: SparkSession,
    ratings_folder: str,
    collaborative_model: str,
    content_model: str,
    users_parquet: str,
) -> None:
    """Delete users from the stored ratings and both models; print the old versions to remove."""
    users = spark.read.parquet(users_parquet)
    result = erasure.erase_users(
        ratings_folder, collaborative_model, content_model, users
    )
    for path in result.old_versions:
        print(path)


def export_scores(
    spark: SparkSession,
    collaborative_model: str,
    content_model: str,
    ratings_csv: str,
    catalog_csv: str,
    output: str,
    csv: CsvOptions,
    beta: float = export.EXPORT_BETA,
) -> None:
    """Predict every unrated pair with both saved models and write the predictions as CSV."""
    models = collaborative_model, content_model
    export.export_scores(spark, *models, ratings_csv, catalog_csv, output, beta, csv)


def refresh_lists(
    spark: SparkSession,
    ratings_csv: str,
    catalog_csv: str,
    folder: str,
    run: str,
    csv: CsvOptions,
    stop_words: str = "",
    size: int = DEFAULT_LIST_SIZE,
    beta: float = DEFAULT_BETA,
) -> None:
    """Train both models and publish recommendations. Reuse RUN to resume an interrupted run."""
    ratings = delimited.read_ratings_csv(spark, ratings_csv, csv, needs_time=True)
    listings = delimited.read_catalog_csv(spark, catalog_csv, csv)
    refresh.refresh(
        ratings, listings, _load_stop_words(spark, stop_words), folder, run, size, beta
    )


def list_obsolete(spark: SparkSession, folder: str, keep: int = 2) -> None:
    """Print store paths that the latest commits no longer need, for a retention job."""
    for path in export.obsolete_ranges(spark, folder) + Store(
        spark, folder
    ).obsolete_paths(keep):
        print(path)


def load_uploads(spark: SparkSession, uploads_parquet: str, folder: str) -> None:
    """Incrementally load new uploads into a typed table and a quarantine table per kind."""
    files = spark.read.schema(SCHEMAS["source_files"]).parquet(uploads_parquet)
    for kind in ingest.PARSERS:
        ingest.load_uploads(files, kind, f"{folder}/{kind}")


JOBS = (
    import_files,
    publish_study,
    write_folds,
    write_holdout,
    benchmark,
    train_collaborative,
    promote,
    train_content,
    evaluate_content,
    onboard,
    recommend,
    score_requests,
    explain,
    erase_users,
    export_scores,
    refresh_lists,
    list_obsolete,
    load_uploads,
)


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(_parser().parse_args(argv))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("ratecraft").setLevel(logging.INFO)
    job, spark = arguments.pop("job"), build_session()
    if "id_type" in arguments:
        arguments["csv"] = CsvOptions(
            *(arguments.pop(field.name) for field in fields(CsvOptions))
        )
    with scratch_scope(spark):
        job(spark, **arguments)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ratecraft")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            _add_argument(subparser, parameter)
    return parser


def _add_argument(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    option = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    default_kwargs = {"default": default, "help": f"default: {default!r}"}
    if parameter.annotation is CsvOptions:
        subparser.add_argument(
            "--id-type", choices=["bigint", "string"], default="bigint"
        )
        subparser.add_argument(
            "--multiline",
            action=argparse.BooleanOptionalAction,
            help="insist that quoted fields are closed, or end every field with its line",
        )
        subparser.add_argument("--quarantine", help="a folder for unreadable records")
    elif default is parameter.empty:
        subparser.add_argument(parameter.name, type=parameter.annotation)
    elif default is False:
        subparser.add_argument(option, action="store_true")
    elif isinstance(default, tuple):
        subparser.add_argument(
            option, type=type(default[0]), nargs="+", **default_kwargs
        )
    else:
        subparser.add_argument(option, type=parameter.annotation, **default_kwargs)


def _read_raw_ratings(spark: SparkSession, path: str) -> DataFrame:
    return delimited.in_file_order(
        delimited.read_ratings_tsv(spark, path, rating_type="string")
    )


def _load_stop_words(spark: SparkSession, path: str) -> DataFrame:
    """Load stop words from a text file (one per line), defaulting to Spark's English list."""
    return spark.read.text(path).toDF("word") if path else english_stop_words(spark)
