"""Export evaluation splits as sorted, tab-separated files for use by external tools."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit, sequence

from ratecraft.operators.cleaning import RATING_KEY
from ratecraft.operators.splits import assign_folds, split_holdout
from ratecraft.sources.delimited import write_ratings_tsv


def write_folds(ratings: DataFrame, folder: str, n_folds: int = 5) -> None:
    """Write `fold=N/split=base` and `fold=N/split=test` for each fold, sorted by user and item.

    The ratings are sorted once; each task then writes its key range to every output partition.
    """
    with_test_fold = assign_folds(ratings, n_folds).withColumnRenamed(
        "fold", "tested_in"
    )
    fold_splits = (
        with_test_fold.repartitionByRange(*RATING_KEY, "seq")
        .withColumn("fold", explode(sequence(lit(1), lit(n_folds))))
        .withColumn("split", expr("if(fold = tested_in, 'test', 'base')"))
    )
    write_ratings_tsv(
        fold_splits.sortWithinPartitions("fold", "split", *RATING_KEY),
        folder,
        ["fold", "split"],
    )


def write_holdout(
    ratings: DataFrame, folder: str, start: int, stop: int, max_test: int = 0
) -> None:
    """Write each user's rows `start` to `stop` to `split=test` and the rest to `split=base`."""
    partitioned = split_holdout(ratings, start, stop, max_test).repartitionByRange(
        *RATING_KEY, "seq"
    )
    write_ratings_tsv(
        partitioned.sortWithinPartitions("split", *RATING_KEY), folder, ["split"]
    )
