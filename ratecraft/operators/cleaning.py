"""Deduplicate and validate raw rating and listing exports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnan, isnull, lit, when

from ratecraft.functions.scores import is_finite, is_valid_rating
from ratecraft.operators.joins import lookup_join
from ratecraft.operators.ordering import get_latest_rows

RATING_KEY = ["user_id", "item_id"]


def project_ratings(ratings: DataFrame) -> DataFrame:
    """Select the training columns: `user_id`, `item_id` and `rating` cast to double."""
    return ratings.select(*RATING_KEY, col("rating").cast("double").alias("rating"))


def get_latest_ratings(raw: DataFrame, *extra: Column) -> DataFrame:
    """Return each pair's latest row by `seq`, valid or not. Rows missing either id are dropped."""
    return get_latest_rows(raw.filter(_has_ids()), RATING_KEY, "seq", *extra)


def current_ratings(raw: DataFrame, *extra: Column) -> DataFrame:
    """Return each pair's latest rating, dropping the pair if that rating is invalid."""
    return get_latest_ratings(raw, *extra).filter(is_valid_rating("rating"))


def rejected_ratings(raw: DataFrame) -> DataFrame:
    """Return the rows dropped by `current_ratings`, with a rejection `reason`."""
    reason = (
        when(~_has_ids(), "missing_id")
        .when(col("_is_latest").isNull(), "superseded")
        .when(col("rating").isNull() | isnan("rating"), "no_rating")
        .when(~is_valid_rating("rating"), "out_of_range")
    )
    return _get_rejected_rows(raw, get_latest_ratings(raw), reason)


def has_valid_numeric_fields() -> Column:
    """Check that a listing's price and duration are finite, as feature extraction requires."""
    return is_finite("price") & is_finite("duration")


def get_latest_listings(raw: DataFrame) -> DataFrame:
    """Return each item's latest listing by `seq`, valid or not."""
    return get_latest_rows(raw.filter(col("item_id").isNotNull()), ["item_id"], "seq")


def filter_valid_listings(listings: DataFrame) -> DataFrame:
    """Keep listings with valid numeric fields and fill null descriptions with an empty string."""
    return listings.filter(has_valid_numeric_fields()).fillna({"description": ""})


def current_catalog(raw: DataFrame) -> DataFrame:
    """Return each item's latest listing if it is valid, keeping `seq` as the catalogue order."""
    return filter_valid_listings(get_latest_listings(raw))


def rejected_listings(raw: DataFrame) -> DataFrame:
    """Return the rows dropped by `current_catalog`, with a rejection `reason`."""
    reason = (
        when(col("item_id").isNull(), "missing_id")
        .when(col("_is_latest").isNull(), "superseded")
        .when(~is_finite("price"), "no_price")
        .when(~is_finite("duration"), "no_duration")
    )
    return _get_rejected_rows(raw, get_latest_listings(raw), reason)


def find_invalid_updates(updates: DataFrame) -> DataFrame:
    """Return distinct listing updates with a null id or invalid numeric field, with a `reason`."""
    reason = (
        when(isnull("item_id"), "missing_id")
        .when(~is_finite("price"), "no_price")
        .when(~is_finite("duration"), "no_duration")
    )
    return updates.withColumn("reason", reason).filter("reason IS NOT NULL").distinct()


def filter_ratings_by_key(
    ratings: DataFrame, keys_df: DataFrame, key: str
) -> DataFrame:
    """Keep the ratings whose user or item `key` appears in `keys_df`."""
    return lookup_join(ratings, keys_df.select(key).distinct(), key, "left_semi")


def _has_ids() -> Column:
    return col("user_id").isNotNull() & col("item_id").isNotNull()


def _get_rejected_rows(raw: DataFrame, latest: DataFrame, reason: Column) -> DataFrame:
    # Join on `seq` rather than the ids to avoid skew from heavily duplicated keys.
    flagged = raw.join(
        latest.select("seq", lit(True).alias("_is_latest")), "seq", "left"
    )
    return flagged.select(*raw.columns, reason.alias("reason")).filter(
        "reason IS NOT NULL"
    )
