"""Train/test splits for evaluation. Results are independent of partitioning and row order."""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat_ws,
    expr,
    lit,
    md5,
    unhex,
    when,
)

from ratecraft.functions.scores import is_valid_rating
from ratecraft.operators.cleaning import RATING_KEY, get_latest_ratings
from ratecraft.operators.joins import lookup_join
from ratecraft.operators.ordering import number_rows, with_group_position, top_k


def split_random(
    ratings: DataFrame, test_fraction: float = 0.2, seed: int = 42
) -> DataFrame:
    """Label exactly `ceil(test_fraction * n)` rows as "test" and the rest as "train".

    Rows are ordered by a seeded hash of their ids, without stratification.
    """
    # The hash is wider than the row, so compute it during the sort instead of storing it.
    sort_key = unhex(md5(concat_ws(":", lit(seed), *RATING_KEY)))
    numbered, total = number_rows(ratings, [sort_key])
    is_test = col("position") < math.ceil(_to_fraction(test_fraction) * total)
    return numbered.select(*ratings.columns, _split_label(is_test, "train"))


def split_by_time(ratings: DataFrame, train_fraction: float = 0.8) -> DataFrame:
    """Label each user's earliest `floor(train_fraction * n)` rows "train" and the rest "test"."""
    fraction = _to_fraction(train_fraction)
    numbered = with_group_position(
        ratings, ["user_id"], [asc_nulls_last("rated_at"), "item_id"]
    )
    is_test = (col("position") + 1) * fraction.denominator > col(
        "group_size"
    ) * fraction.numerator
    return numbered.select(*ratings.columns, _split_label(is_test, "train"))


def split_catalog_ratings_by_time(
    raw_ratings: DataFrame, catalog: DataFrame, train_fraction: float = 0.8
) -> DataFrame:
    """Build the temporal split used to train content models.

    Invalid rows and items missing from the catalogue are dropped after splitting, so that a
    catalogue change does not move a user's other ratings between train and test.
    """
    split_ratings = split_by_time(
        get_latest_ratings(raw_ratings).drop("seq"), train_fraction
    )
    valid_ratings = split_ratings.filter(
        col("rated_at").isNotNull() & is_valid_rating("rating")
    )
    catalog_ratings = lookup_join(
        valid_ratings, catalog.select("item_id"), "item_id", "left_semi"
    )
    return catalog_ratings.select(*RATING_KEY, "rating", "split")


def assign_folds(df: DataFrame, n_folds: int = 5) -> DataFrame:
    """Add each row's 1-based test `fold`, using evenly sized contiguous ranges of `seq`."""
    if n_folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds, not {n_folds}.")
    numbered, total = number_rows(df, ["seq"])
    fold = expr(f"position * {n_folds} DIV {max(total, 1)} + 1").cast("int")
    return numbered.select(*df.columns, fold.alias("fold"))


def split_holdout(df: DataFrame, start: int, stop: int, max_test: int = 0) -> DataFrame:
    """Label each user's rows `start` through `stop` (1-based, by `seq`) "test" and the rest "base".

    A positive `max_test` caps the total number of test rows, keeping the earliest.
    """
    user_rows = df.filter(col("user_id").isNotNull()).select("user_id", "seq")
    holdout = (
        top_k(user_rows, ["user_id"], ["seq"], stop)
        .filter(col("rank") >= start)
        .select("seq")
    )
    if max_test > 0:
        holdout = number_rows(holdout, ["seq"])[0].filter(col("position") < max_test)
    flagged = df.join(holdout.select("seq", lit(True).alias("_held")), "seq", "left")
    return flagged.select(*df.columns, _split_label(col("_held"), "base"))


def unpack_train_test(split_ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the train and test DataFrames, without the `split` column."""
    is_test = col("split") == "test"
    return split_ratings.filter(~is_test).drop("split"), split_ratings.filter(
        is_test
    ).drop("split")


def union_splits(**splits: DataFrame) -> DataFrame:
    """Union the DataFrames, labelling each with its keyword in `split`. Duplicates are kept."""
    labelled = (df.withColumn("split", lit(name)) for name, df in splits.items())
    return reduce(DataFrame.unionByName, labelled)


def _split_label(is_test: Column, default_label: str) -> Column:
    return when(is_test, "test").otherwise(default_label).alias("split")


def _to_fraction(value: float) -> Fraction:
    if not 0 <= value <= 1:
        raise ValueError(f"A share lies from 0 to 1, not at {value}.")
    return Fraction(value).limit_denominator(1_000_000)
