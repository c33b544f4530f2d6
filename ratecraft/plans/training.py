"""Train, tune, evaluate and save the collaborative and content models."""

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ratecraft.functions.scores import accuracy, rmse
from ratecraft.models.collaborative import CollaborativeModel
from ratecraft.models.content import ContentModel, FeaturedCatalog
from ratecraft.models.legacy import with_transposed_scores
from ratecraft.models.recommender import Recommender, candidates_in_id_order
from ratecraft.operators import cleaning, metrics, splits
from ratecraft.operators.ids import dense_id_map
from ratecraft.operators.tuning import sweep_weight
from ratecraft.operators.user_models import FitSettings
from ratecraft.operators.vectors import ITEM, USER
from ratecraft.runtime import (
    run_concurrently,
    materialize,
    materialize_all,
    create_metrics_df,
    scratch_scope,
)
from ratecraft.sources import delimited
from ratecraft.sources.delimited import CsvOptions
from ratecraft.sources.store import Store

log = logging.getLogger(__name__)


def sweep_alpha(
    model: CollaborativeModel, test: DataFrame, transposed: bool = False
) -> DataFrame:
    """Compute the RMSE for each user/item blend weight `alpha`, scoring the test set only once."""
    scored = (
        with_transposed_scores(model, test)
        if transposed
        else model.with_side_scores(test)
    )
    return sweep_weight(scored, "user_score", "item_score", "alpha")


def benchmark_files(
    spark: SparkSession,
    base_path: str,
    test_path: str,
    k: int = 30,
    transposed: bool = False,
) -> DataFrame:
    """Fit the neighbourhood model on one tab-separated file and evaluate it on another.

    Duplicate user-item pairs in the base file are resolved by keeping the last line.
    """
    base = delimited.in_file_order(delimited.read_ratings_tsv(spark, base_path))
    test = delimited.read_ratings_tsv(spark, test_path)
    train, test = materialize_all(
        cleaning.get_latest_ratings(base.drop("unix_time")), test
    )
    return _report_sweep(
        sweep_alpha(CollaborativeModel.fit(train, k), test, transposed)
    )[0]


def train_collaborative(
    raw: DataFrame,
    folder: str,
    k: int = 30,
    test_share: float = 0.2,
    seed: int = 42,
    **facts
) -> DataFrame:
    """Randomly split the raw ratings, tune `alpha` on the test set and save the model.

    The model is fitted on the training set only, but its id maps cover both sets. Returns the RMSE
    for each `alpha`, with `n_train` and `n_test`.
    """
    ratings = cleaning.project_ratings(cleaning.current_ratings(raw))
    split = splits.split_random(ratings, test_share, seed)
    train, test = splits.unpack_train_test(split)

    def fit_and_tune() -> tuple[CollaborativeModel, DataFrame]:
        model = CollaborativeModel.fit(train, k)
        sweep, alpha = _report_sweep(sweep_alpha(model, test))
        return replace(model, alpha=alpha), sweep

    (model, sweep), (user_map, n_users), (item_map, n_items), n_test = run_concurrently(
        raw.sparkSession,
        fit_and_tune,
        lambda: dense_id_map(split, "user_id"),
        lambda: dense_id_map(split, "item_id"),
        test.count,
    )
    counts = {
        "n_users": n_users,
        "n_items": n_items,
        "n_train": model.n_ratings,
        "n_test": n_test,
    }
    log.info("Neighbourhood model: %s", counts)
    replace(model, id_maps={USER: user_map, ITEM: item_map}).save(
        folder, **counts, **facts
    )
    n_train = lit(model.n_ratings).cast("bigint").alias("n_train")
    return sweep.select("alpha", "rmse", n_train, "n_test", "is_best")


def train_collaborative_from_csv(
    spark: SparkSession,
    ratings_path: str,
    model_folder: str,
    k: int = 30,
    options: CsvOptions = CsvOptions(),
) -> DataFrame:
    """Run `train_collaborative` on a ratings CSV with a header."""
    ratings = delimited.read_ratings_csv(spark, ratings_path, options)
    return train_collaborative(ratings, model_folder, k)


def prepare_content_inputs(
    raw_ratings: DataFrame, raw_listings: DataFrame, stop_words: DataFrame
) -> tuple[FeaturedCatalog, DataFrame]:
    """Return the featurised catalogue and a temporal train/test split of its items' ratings."""
    catalog = cleaning.current_catalog(raw_listings)
    return run_concurrently(
        raw_ratings.sparkSession,
        lambda: FeaturedCatalog.fit(catalog, stop_words),
        lambda: materialize(splits.split_catalog_ratings_by_time(raw_ratings, catalog)),
    )


def fit_content(
    raw_ratings: DataFrame,
    raw_listings: DataFrame,
    stop_words: DataFrame,
    settings: FitSettings = FitSettings(),
) -> tuple[ContentModel, DataFrame]:
    """Fit the content model on each user's earlier ratings. Also returns the split."""
    catalog, split = prepare_content_inputs(raw_ratings, raw_listings, stop_words)
    return (
        ContentModel.fit(splits.unpack_train_test(split)[0], catalog, settings),
        split,
    )


def recommend_by_content(
    model: ContentModel, users: DataFrame, size: int = metrics.CUTOFF
) -> DataFrame:
    """Return each user's top catalogue items by unclipped content score, including rated items."""
    ranker = Recommender(content=model, clip=False)
    users = users.select("user_id").distinct()
    return ranker.recommend_to_users(
        users, candidates_in_id_order(model.items), size=size
    )


def evaluate_content_ranking(model: ContentModel, test: DataFrame) -> DataFrame:
    """Compute ranking metrics of `recommend_by_content` per user with a relevant test rating."""
    return metrics.ranking_by_user(
        recommend_by_content(model, metrics.relevant_items(test)), test
    )


def evaluate_content_ranking_grid(
    model: ContentModel,
    test: DataFrame,
    cutoffs: Sequence[int],
    thresholds: Sequence[float],
) -> DataFrame:
    """Evaluate `recommend_by_content` at each cut-off and relevance threshold.

    Returns the mean precision, recall and NDCG for each combination.
    """
    if not thresholds or min(cutoffs, default=0) < 1:
        raise ValueError("Give at least one threshold, and cut-offs of 1 or more.")
    recommendations = recommend_by_content(
        model, metrics.relevant_items(test, min(thresholds)), max(cutoffs)
    )
    return metrics.ranking_grid(recommendations, test, cutoffs, thresholds)


def evaluate_saved_content(
    model_folder: str,
    test: DataFrame,
    cutoffs: Sequence[int] = (metrics.CUTOFF,),
    thresholds: Sequence[float] = (metrics.RELEVANT_FROM,),
) -> DataFrame:
    """Run `evaluate_content_ranking_grid` for a saved model on clean held-out ratings.

    The model is not refitted.
    """
    model = ContentModel.load(test.sparkSession, model_folder)
    return evaluate_content_ranking_grid(model, materialize(test), cutoffs, thresholds)


def evaluate_content(
    model: ContentModel, split: DataFrame, cutoff: int, threshold: float
) -> dict[str, float | None]:
    """Compute RMSE and accuracy on the train and test sets, and ranking metrics on the test set."""
    test = splits.unpack_train_test(split)[1]
    metric_exprs = [
        *metrics.by_side(rmse, "content_score"),
        *metrics.by_side(accuracy, "content_score"),
    ]
    errors, ranking = run_concurrently(
        split.sparkSession,
        lambda: model.predict(split).agg(*metric_exprs).first(),
        lambda: evaluate_content_ranking_grid(
            model, test, [cutoff], [threshold]
        ).first(),
    )
    return errors.asDict() | {
        name: ranking[name] for name in ("precision", "recall", "ndcg")
    }


def train_content_from_csv(
    spark: SparkSession,
    catalog_path: str,
    ratings_path: str,
    model_folder: str,
    stop_words: DataFrame,
    settings: FitSettings = FitSettings(),
    options: CsvOptions = CsvOptions(),
    cutoff: int = metrics.CUTOFF,
    threshold: float = metrics.RELEVANT_FROM,
) -> DataFrame:
    """Fit, evaluate and save the content model. Returns one row of metrics and model sizes.

    Rejected listings and their rejection reasons are saved in the model's "set_aside" table.
    """
    with scratch_scope(spark):
        listings, ratings = run_concurrently(
            spark,
            lambda: delimited.read_catalog_csv(spark, catalog_path, options),
            lambda: delimited.read_ratings_csv(
                spark, ratings_path, options, needs_time=True
            ),
        )
        model, split = fit_content(ratings, listings, stop_words, settings)
        eval_metrics, _ = run_concurrently(
            spark,
            lambda: evaluate_content(model, split, cutoff, threshold),
            lambda: model.save(
                model_folder, {"set_aside": cleaning.rejected_listings(listings)}
            ),
        )
    store = Store(spark, model_folder)
    sizes = {name: store.facts[name] for name in ("n_models", "n_items", "n_features")}
    reason_counts = dict(store.read("set_aside").groupBy("reason").count().collect())
    log.info(
        "Content model: %s; listings set aside: %s",
        {**eval_metrics, **sizes},
        reason_counts,
    )
    return create_metrics_df(spark, {**eval_metrics, **sizes})


def _report_sweep(sweep: DataFrame) -> tuple[DataFrame, float]:
    """Log a sweep (one row per grid point) and return it materialised, with the best alpha."""
    sweep = materialize(sweep)
    trials = sorted(sweep.collect())
    for trial in trials:
        log.info(
            "alpha %.1f: RMSE %s%s",
            trial.alpha,
            trial.rmse,
            " (best)" if trial.is_best else "",
        )
    return sweep, next(trial.alpha for trial in trials if trial.is_best)
