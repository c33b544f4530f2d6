"""Column expressions for ratings, predictions and error metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    greatest,
    least,
    lit,
    map_entries,
    rint,
    size,
    sqrt,
    try_element_at,
    when,
    zeroifnull,
)

MIN_RATING = 1.0
MAX_RATING = 5.0
NEUTRAL_RATING = 3.0
SIMILARITY_DECIMALS = 9
# A different floating-point summation order can push a score above its upper bound by this much.
BOUND_TOLERANCE = 1e-12

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing Columns through unchanged."""
    return col(value) if isinstance(value, str) else value


def is_valid_rating(value: ColumnOrName) -> Column:
    """Check whether a value is within the rating scale; false for null and NaN."""
    return coalesce(to_column(value).between(MIN_RATING, MAX_RATING), lit(False))


def is_finite(value: ColumnOrName) -> Column:
    """Check that a value is not null, NaN or infinite."""
    return coalesce(F.abs(value) < float("inf"), lit(False))


def clip_rating(score: ColumnOrName) -> Column:
    """Clamp a score to the rating scale, preserving nulls."""
    score = to_column(score)
    clamped = least(greatest(score, lit(MIN_RATING)), lit(MAX_RATING))
    return when(score.isNotNull(), clamped)


def round_half_even(value: ColumnOrName, decimals: int) -> Column:
    """Round half to even in floating point. Matches NumPy and is much cheaper than `bround`."""
    scale = 10.0**decimals
    # Adding zero turns -0.0 into 0.0.
    return rint(to_column(value) * scale) / scale + 0.0


def blend(weight: Column | float, first: ColumnOrName, second: ColumnOrName) -> Column:
    """Compute `weight * first + (1 - weight) * second` in a form that is exact for equal scores."""
    return to_column(second) + (to_column(first) - to_column(second)) * weight


def sparse_dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute the dot product of two sparse vectors stored as index-to-value maps."""

    def sum_products(shorter: ColumnOrName, longer: ColumnOrName) -> Column:
        def add_product(acc: Column, entry: Column) -> Column:
            return acc + entry["value"] * zeroifnull(
                try_element_at(longer, entry["key"])
            )

        return aggregate(map_entries(shorter), lit(0.0), add_product)

    return when(size(left) <= size(right), sum_products(left, right)).otherwise(
        sum_products(right, left)
    )


def rmse(score: ColumnOrName) -> Column:
    """Aggregate the root mean squared error against `rating`; null for empty input."""
    error = to_column(score) - col("rating")
    return sqrt(avg(error * error))


def is_accurate(score: ColumnOrName) -> Column:
    """Check whether a score is within one star of `rating`, ignoring noise past three decimals."""
    return round_half_even(F.abs(to_column(score) - col("rating")), 3) <= 1


def accuracy(score: ColumnOrName) -> Column:
    """Aggregate the percentage of scores within one star of `rating`; null for empty input."""
    return 100 * avg(is_accurate(score).cast("double"))
