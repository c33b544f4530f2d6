"""Update per-user content models from the rating feed, refitting only the affected users."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ratecraft.functions.scores import is_valid_rating
from ratecraft.operators.cleaning import RATING_KEY, filter_ratings_by_key
from ratecraft.operators.score_moments import with_mean_score
from ratecraft.operators.updates import accepted_updates, as_stored, rating_change
from ratecraft.operators.user_models import FitSettings, fit_users
from ratecraft.runtime import materialize
from ratecraft.sources.store import Store


def _open(spark: SparkSession, folder: str) -> Store:
    return Store(spark, folder, {"ratings": RATING_KEY, "users": ["user_id"]})


def init_user_models(
    ratings: DataFrame,
    items: DataFrame,
    folder: str,
    settings: FitSettings = FitSettings(),
) -> None:
    """Fit a model per user on all their clean ratings of featurised `items`, and save the state."""
    train = materialize(filter_ratings_by_key(ratings, items, "item_id"))
    users = fit_users(train, items, settings).withColumn("refitted", lit(False))
    _open(ratings.sparkSession, folder).commit(
        {"ratings": as_stored(train), "items": items, "users": users},
        facts={"settings": asdict(settings)},
    )


def refit_from_updates(updates: DataFrame, folder: str) -> None:
    """Merge a batch of updates and refit the models of users whose ratings changed."""
    store = _open(updates.sparkSession, folder)
    stored = store.read("ratings", near=updates)
    items = store.read("items")
    accepted = materialize(
        accepted_updates(
            stored, filter_ratings_by_key(updates, items, "item_id"), RATING_KEY
        )
    )
    changes = accepted.select("user_id", *rating_change()).filter(
        "old IS DISTINCT FROM new"
    )
    changed_users = changes.select("user_id").distinct()
    accepted = accepted.drop("previous")

    merged = stored.join(accepted, RATING_KEY, "left_anti").unionByName(accepted)
    train = materialize(
        filter_ratings_by_key(
            merged.filter(is_valid_rating("rating")), changed_users, "user_id"
        )
    )
    models = fit_users(train, items, FitSettings(**store.facts["settings"]))
    # A user left with too few ratings gets a tombstone row that supersedes their old model.
    users = changed_users.join(models, "user_id", "left").withColumn(
        "refitted", lit(True)
    )
    store.commit(add={"ratings": accepted, "users": users})


def read_user_models(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current models with their `mean_score` and whether the feed `refitted` them."""
    store = _open(spark, folder)
    users = store.read("users").filter("kind IS NOT NULL")
    return with_mean_score(users, store.read("items"), ["user_id"])
