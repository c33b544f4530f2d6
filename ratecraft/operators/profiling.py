"""Summary statistics and data quality reports for rating data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    date_format,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnan,
    lit,
    size,
    sort_array,
    struct,
    to_date,
    trunc,
    try_divide,
    when,
    xxhash64,
)

from ratecraft.functions.scores import is_valid_rating
from ratecraft.operators.cleaning import RATING_KEY
from ratecraft.operators.joins import lookup_join_all, with_membership_flags
from ratecraft.operators.ordering import with_exclusive_prefix_max

LATE_THRESHOLD_MICROS = 24 * 3600 * 1_000_000
# 2^14 registers give a standard error of 0.8%.
SKETCH_BITS = 14


def mean_rating(ratings: DataFrame) -> float | None:
    """Return the global mean rating, or None if there are no ratings."""
    return ratings.agg(avg("rating")).first()[0]


def compute_entity_means(ratings: DataFrame, key: str) -> DataFrame:
    """Compute `n_ratings` and `mean_rating` for each user or item."""
    return ratings.groupBy(key).agg(
        F.count("*").alias("n_ratings"), avg("rating").alias("mean_rating")
    )


def with_residuals(ratings: DataFrame) -> DataFrame:
    """Add `user_residual` and `item_residual`: the rating minus the user's or item's mean."""
    means = (
        (
            compute_entity_means(ratings, key).selectExpr(
                key, f"mean_rating AS {key}_mean"
            ),
            key,
        )
        for key in RATING_KEY
    )
    return lookup_join_all(ratings, means).selectExpr(
        *ratings.columns,
        "rating - user_id_mean AS user_residual",
        "rating - item_id_mean AS item_residual",
    )


def histories(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Return one row per user with their `item_ids` and `ratings` ordered by `seq`.

    Ratings must be unique per user-item pair, which bounds each array by the number of items.
    Filter them to `users` first, for example with `filter_ratings_by_key`.
    """
    users = users.select("user_id").dropna().distinct()
    entries = sort_array(collect_list(struct("seq", "item_id", "rating")))
    user_histories = ratings.groupBy("user_id").agg(entries.alias("entries"))
    entries = coalesce("entries", array())
    return users.join(user_histories, "user_id", "left").select(
        "user_id",
        size(entries).cast("bigint").alias("n_ratings"),
        entries["item_id"].alias("item_ids"),
        entries["rating"].alias("ratings"),
    )


def profile_splits(split_ratings: DataFrame) -> DataFrame:
    """Compute counts, maximum ids and mean rating for "train", "test" and "all", even if empty."""
    exploded = split_ratings.withColumn("split", explode(array("split", lit("all"))))
    placeholders = split_ratings.sparkSession.sql(
        "VALUES ('all'), ('train'), ('test') AS sides (split)"
    )
    return (
        exploded.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("split")
        .agg(
            F.count("rating").alias("n_ratings"),
            count_distinct("user_id").alias("n_users"),
            count_distinct("item_id").alias("n_items"),
            F.max("user_id").alias("max_user_id"),
            F.max("item_id").alias("max_item_id"),
            avg("rating").alias("mean_rating"),
        )
    )


def estimate_monthly_counts(raw_ratings: DataFrame) -> DataFrame:
    """Compute exact row counts and approximate distinct counts per month and for period "all".

    The data is scanned once; overall distinct counts come from merging the monthly HLL sketches.
    """
    has_ids = col("user_id").isNotNull() & col("item_id").isNotNull()
    sketch_inputs = {
        "n_users": col("user_id"),
        "n_items": col("item_id"),
        "n_pairs": when(has_ids, xxhash64(*RATING_KEY)),
    }
    monthly = raw_ratings.groupBy(
        trunc(to_date("rated_at"), "month").alias("month")
    ).agg(
        F.count("*").alias("n_rows"),
        *(
            hll_sketch_agg(value, SKETCH_BITS).alias(name)
            for name, value in sketch_inputs.items()
        ),
    )
    period = coalesce(date_format("month", "yyyy-MM"), lit("unknown"))
    placeholder = raw_ratings.sparkSession.sql("SELECT 'all' AS period, 0L AS n_rows")
    return (
        monthly.withColumn("period", explode(array(period, lit("all"))))
        .unionByName(placeholder, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in sketch_inputs
            ),
        )
    )


def audit_raw_ratings(raw_ratings: DataFrame, listings: DataFrame) -> DataFrame:
    """Report the count and `share` of rows with each quality `problem`. A row may have several."""
    with_micros = raw_ratings.select(
        *RATING_KEY, "seq", "rating", _wall_clock_micros("rated_at").alias("micros")
    )
    flagged = with_membership_flags(
        with_micros, listed=(listings.select("item_id").distinct(), "item_id")
    )
    with_running_max = with_exclusive_prefix_max(flagged, "micros", ["seq"], "newest")
    has_user = col("user_id").isNotNull()
    has_item = col("item_id").isNotNull()
    is_rating_missing = col("rating").isNull() | isnan("rating")
    row_checks = {
        "no_time": col("micros").isNull(),
        "no_rating": is_rating_missing,
        "out_of_range": ~is_rating_missing & ~is_valid_rating("rating"),
        "late": col("newest") - col("micros") > LATE_THRESHOLD_MICROS,
        "no_user": ~has_user,
        "no_activity": ~has_item,
        "unknown_activity": has_item & ~col("listed"),
    }
    pair_counts = with_running_max.groupBy(*RATING_KEY).agg(
        F.count("*").alias("n"),
        *(count_if(flag).alias(name) for name, flag in row_checks.items()),
    )
    counts = {name: col(name) for name in row_checks}
    counts["superseded"] = when(has_user & has_item, col("n") - 1)
    problems = [
        struct(
            lit(name).alias("problem"), coalesce(F.sum(count), lit(0)).alias("n_rows")
        )
        for name, count in counts.items()
    ]
    return (
        pair_counts.agg(F.sum("n").alias("total"), array(*problems).alias("problems"))
        .select("total", inline("problems"))
        .select("problem", "n_rows", try_divide("n_rows", "total").alias("share"))
    )


def _wall_clock_micros(timestamp_col: str) -> Column:
    """Convert a TIMESTAMP_NTZ column to epoch microseconds, ignoring the session time zone."""
    seconds = (col(timestamp_col) - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast(
        "decimal(24, 6)"
    )
    return (seconds * 1_000_000).cast("bigint")
