"""Estimate a DataFrame's size from its input files without running a Spark job."""

import re
from functools import lru_cache
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from ratecraft.sources.folders import HadoopPath

# Each size lookup is a file system call, so DataFrames with more files are treated as large.
MAX_FILES = 1000
# Unit prefixes in Spark's byte-size settings, in increasing powers of 1024.
SIZE_UNITS = ["", "k", "m", "g", "t", "p"]


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the total size of the input files is within the broadcast threshold.

    A DataFrame without input files has an unknown size and is treated as too large.
    """
    spark, files = df.sparkSession, df.inputFiles()
    threshold = get_broadcast_threshold(spark)
    cumulative_sizes = accumulate(_file_size(spark, file) for file in files)
    return 0 < len(files) <= MAX_FILES and all(
        size <= threshold for size in cumulative_sizes
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes; negative if disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** SIZE_UNITS.index(unit)


@lru_cache(maxsize=10 * MAX_FILES)
def _file_size(spark: SparkSession, uri: str) -> int:
    return HadoopPath(spark, unquote(uri)).size()
