"""Column expressions shared by the corpus operators."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    sha2,
    size,
    substring,
    transform,
    unhex,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """Split text into words, returning an empty array for null."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD), 0)


def word_count(text: Column) -> Column:
    return size(words(text)).cast("bigint")


def digest(text: Column) -> Column:
    """Hash a string to a 16-byte join key. Null maps to empty bytes, so joins are null-safe."""
    return unhex(coalesce(substring(sha2(text, 256), 1, 32), lit("")))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it per array element."""
    return transform(array(value), lambda bound: body(bound))[0]


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Compute `struct` once and add its fields as columns, replacing columns of the same name."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def temp_column_name() -> str:
    """Generate a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid4().hex}"
