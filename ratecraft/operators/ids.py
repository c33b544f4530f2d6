"""Dense, zero-based indexes for raw ids. The models join on raw ids and don't need these indexes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ratecraft.operators.joins import lookup_join, lookup_join_all
from ratecraft.operators.ordering import number_rows


def dense_id_map(rows: DataFrame, key: str) -> tuple[DataFrame, int]:
    """Map the sorted distinct `key` values to a zero-based `idx`. Returns the map and its size."""
    return number_rows(rows.select(key).dropna().distinct(), [key], "idx")


def with_catalog_index(catalog: DataFrame) -> tuple[DataFrame, int]:
    """Add each listing's position in catalogue order as `item_idx`. Also returns the row count."""
    return number_rows(catalog, ["seq"], "item_idx")


def encode_ids(rows: DataFrame, **indexes: tuple[DataFrame, str]) -> DataFrame:
    """Add an index column for each `name=(id_map, key)`; keys missing from the map get null."""
    lookups = (
        (id_map.selectExpr(key, f"idx AS {name}"), key)
        for name, (id_map, key) in indexes.items()
    )
    return lookup_join_all(rows, lookups, "left")


def decode_ids(
    rows: DataFrame, id_map: DataFrame, key: str, index_col: str
) -> DataFrame:
    """Add the raw id column `key` by looking up `index_col`; unmatched indexes get null."""
    return lookup_join(
        rows, id_map.select(key, col("idx").alias(index_col)), index_col, "left"
    )


def rebase_ids(ratings: DataFrame) -> DataFrame:
    """Convert one-based ids to zero-based `user_idx` and `item_idx`."""
    zero_based = ratings.withColumns(
        {name: col(name) - 1 for name in ("user_id", "item_id")}
    )
    return zero_based.withColumnsRenamed({"user_id": "user_idx", "item_id": "item_idx"})
