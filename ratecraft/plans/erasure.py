"""Erase users from the stored ratings and both saved models, so they no longer affect scores."""

import logging
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide

from ratecraft.models.collaborative import CollaborativeModel
from ratecraft.models.content import ContentModel
from ratecraft.operators.cleaning import filter_ratings_by_key
from ratecraft.operators.ids import dense_id_map
from ratecraft.operators.joins import lookup_join
from ratecraft.operators.vectors import ITEM, SIDES, USER
from ratecraft.runtime import run_concurrently, materialize, scratch_scope
from ratecraft.sources.store import Store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ErasureResult:
    """Counts of the data erased by one call, and the `old_versions` that may still contain it.

    Those paths are no longer read. Stores never delete files, so the erasure is complete on disk
    only once a retention job has removed them; every call lists the remaining paths.
    """

    n_users: int
    n_ratings: int
    n_models: int
    old_versions: list[str]


def erase_users(
    ratings_folder: str, cf_folder: str, content_folder: str, users: DataFrame
) -> ErasureResult:
    """Delete all rows whose `user_id` is in `users` from the three stores.

    Null, duplicate and unknown ids are ignored. Means and similarities are recomputed from the
    remaining training rows; `alpha`, the features and other users' content models are unchanged.
    Each store is updated in a single commit, and only if it contains one of the users. An
    interrupted run therefore leaves both models loadable, a rerun completes the erasure, and
    further runs are no-ops.
    """
    spark = users.sparkSession
    ratings = Store(spark, ratings_folder).read("ratings")
    collaborative = CollaborativeModel.load(spark, cf_folder)
    content = ContentModel.load(spark, content_folder)
    if content.rating_totals is None:
        raise ValueError(
            f"The model in {content_folder} lacks its rating totals; train it again."
        )
    with scratch_scope(spark):
        erased = materialize(users.select("user_id").dropna().distinct())
        user_tables = ratings, _known(collaborative, USER), content.rating_totals
        all_user_ids = reduce(
            DataFrame.union, (df.select("user_id") for df in user_tables)
        )
        counts = run_concurrently(
            spark,
            filter_ratings_by_key(all_user_ids, erased, "user_id").distinct().count,
            filter_ratings_by_key(ratings, erased, "user_id").count,
            filter_ratings_by_key(content.users, erased, "user_id").count,
        )
        run_concurrently(
            spark,
            partial(
                _erase_from_collaborative, collaborative, cf_folder, ratings, erased
            ),
            partial(_erase_from_content, content, content_folder, erased),
            partial(_erase_from_tables, ratings_folder, erased),
        )
    stores = (
        Store(spark, folder) for folder in (ratings_folder, cf_folder, content_folder)
    )
    result = ErasureResult(
        *counts, [path for store in stores for path in store.obsolete_paths()]
    )
    log.info("Erased %d users, %d ratings and %d user models.", *counts)
    if result.old_versions:
        log.warning(
            "%d paths of old versions still await removal.", len(result.old_versions)
        )
    return result


def _erase_from_collaborative(
    model: CollaborativeModel, folder: str, ratings: DataFrame, erased: DataFrame
) -> None:
    """Refit without the erased users, retaining ids that still have a training or stored rating."""
    if filter_ratings_by_key(_known(model, USER), erased, "user_id").isEmpty():
        return
    train = materialize(
        _exclude_users(model.cells.select("user_id", "item_id", "rating"), erased)
    )
    rated_items = train.select("item_id").union(
        _exclude_users(ratings, erased).select("item_id")
    )
    retained_ids = {
        USER: _exclude_users(_known(model, USER), erased),
        ITEM: _known(model, ITEM).join(rated_items.distinct(), "item_id", "left_semi"),
    }
    refitted, *id_map_results = run_concurrently(
        erased.sparkSession,
        partial(CollaborativeModel.fit, train, model.k, model.alpha),
        *(partial(dense_id_map, retained_ids[side], f"{side}_id") for side in SIDES),
    )
    id_maps = {
        side: ids
        for side, (ids, _) in zip(SIDES, id_map_results)
        if side in model.id_maps
    }
    counts = {f"n_{side}s": count for side, (_, count) in zip(SIDES, id_map_results)}
    replace(refitted, id_maps=id_maps).save(
        folder, even_if_empty=True, n_train=refitted.n_ratings, **counts
    )


def _erase_from_content(model: ContentModel, folder: str, erased: DataFrame) -> None:
    totals = _exclude_users(model.rating_totals, erased)
    (fallback,) = totals.agg(try_divide(F.sum("total"), F.sum("n_ratings"))).first()
    n_models = _exclude_users(model.users, erased).count()
    _erase_from_tables(folder, erased, fallback=fallback, n_models=n_models)


def _erase_from_tables(folder: str, erased: DataFrame, **facts) -> None:
    """Rewrite each table in the store that contains an erased user, including quarantine tables."""
    store = Store(erased.sparkSession, folder)
    tables = {name: store.read(name) for name in store.names}
    rewritten = {
        name: _exclude_users(df, erased)
        for name, df in tables.items()
        if "user_id" in df.columns
        and not filter_ratings_by_key(df, erased, "user_id").isEmpty()
    }
    if rewritten:
        store.commit(rewritten, facts=facts)


def _known(model: CollaborativeModel, side: str) -> DataFrame:
    return model.id_maps.get(side, model.entities[side]).select(f"{side}_id")


def _exclude_users(df: DataFrame, erased: DataFrame) -> DataFrame:
    return lookup_join(df, erased, "user_id", "left_anti")
