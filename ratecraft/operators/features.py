"""Item features: one-hot encoded categories, min-max scaled numerics and description TF-IDF."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract_all,
    sort_array,
    split,
    sqrt,
    struct,
)

from ratecraft.operators.joins import lookup_join
from ratecraft.operators.ordering import number_rows
from ratecraft.runtime import materialize

CATEGORICAL_COLUMNS = ("category", "destination")
NUMERIC_COLUMNS = ("price", "duration")
VOCABULARY_SIZE = 300
# A token is a run of two or more letters, numbers or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def english_stop_words(spark: SparkSession) -> DataFrame:
    """Return Spark's default English stop words, for callers without a custom list."""
    words = StopWordsRemover.loadDefaultStopWords("english")
    return spark.range(1).select(
        explode(split(lit(" ".join(words)), " ")).alias("word")
    )


def count_terms(listings: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Count occurrences (`n`) of each lower-cased description `term` per item, except stop words."""
    stop_terms = stop_words.select(col("word").alias("term"))
    terms = lookup_join(_tokenize(listings), stop_terms, "term", "left_anti")
    return terms.groupBy("item_id", "term").agg(count("*").alias("n"))


def explode_sparse_vector(
    df: DataFrame, vector_col: str, value_col: str = "value"
) -> DataFrame:
    """Explode a sparse vector column into one row per entry, with `feature_idx` and `value_col`."""
    return df.select("*", explode(vector_col).alias("feature_idx", value_col)).drop(
        vector_col
    )


@dataclass(frozen=True)
class LabelEncoder:
    """Assigns an index to each categorical value; null is its own category and sorts last.

    `values` has the columns `field`, `value` and `position`.
    """

    values: DataFrame
    width: int
    fields: Sequence[str] = CATEGORICAL_COLUMNS

    @classmethod
    def fit(
        cls, catalog: DataFrame, fields: Sequence[str] = CATEGORICAL_COLUMNS
    ) -> "LabelEncoder":
        labels = catalog.select(
            posexplode(array(*fields)).alias("number", "value")
        ).distinct()
        indexed, width = number_rows(labels, ["number", asc_nulls_last("value")])
        field = lit(list(fields))[col("number")].alias("field")
        return cls(
            indexed.select(field, "value", col("position").cast("int")), width, fields
        )

    @property
    def columns(self) -> list[str]:
        """Names of the columns added by `transform`."""
        return [f"{field}_idx" for field in self.fields]

    def transform(self, listings: DataFrame) -> DataFrame:
        """Add `{field}_idx` for each field; values not seen during `fit` map to null."""
        for field in self.fields:
            # Wrap the join key in a struct to make the join null-safe.
            label_index = self.values.filter(col("field") == field).select(
                struct("value").alias("_label"), col("position").alias(f"{field}_idx")
            )
            keyed = listings.withColumn("_label", struct(col(field).alias("value")))
            listings = lookup_join(keyed, label_index, "_label", "left").drop("_label")
        return listings


@dataclass(frozen=True)
class RangeScaler:
    """Min-max scales numeric columns to 0..1 using the fitted range; new values are not clamped."""

    ranges: Mapping[str, Sequence[float | None]]

    @classmethod
    def fit(
        cls, catalog: DataFrame, fields: Sequence[str] = NUMERIC_COLUMNS
    ) -> "RangeScaler":
        bounds = catalog.agg(
            *(array(F.min(field), F.max(field)) for field in fields)
        ).first()
        return cls(dict(zip(fields, bounds)))

    @property
    def width(self) -> int:
        return len(self.ranges)

    def scaled(self, field: str) -> Column:
        low, high = self.ranges[field]
        if low is None:
            return lit(None).cast("double")
        return (col(field) - low) / (high - low or 1.0)

    def is_outside(self) -> Column:
        """Check whether any numeric field of a listing is outside the fitted range."""
        out_of_range = (
            ~col(field).between(*bounds) for field, bounds in self.ranges.items()
        )
        return greatest(lit(False), *out_of_range)


@dataclass(frozen=True)
class TermWeigher:
    """TF-IDF vectorizer over the most frequent terms, with smoothed IDF and L2 normalization.

    `vocabulary` has the columns `term`, `term_idx`, `n_total`, `n_items` and `idf`.
    """

    vocabulary: DataFrame
    width: int

    @classmethod
    def fit(
        cls, catalog: DataFrame, stop_words: DataFrame, max_terms: int = VOCABULARY_SIZE
    ) -> "TermWeigher":
        top_terms = (
            count_terms(catalog, stop_words)
            .groupBy("term")
            .agg(F.sum("n").alias("n_total"), count("*").alias("n_items"))
            .orderBy(desc("n_total"), "term")
            .limit(max_terms)
        )
        sorted_terms = sort_array(collect_list(struct("term", "n_total", "n_items")))
        indexed = top_terms.agg(sorted_terms.alias("terms")).select(
            posexplode("terms").alias("term_idx", "entry")
        )
        idf = log((1 + catalog.count()) / (1 + col("entry.n_items"))) + 1
        vocabulary = materialize(
            indexed.select(
                "entry.term",
                "term_idx",
                "entry.n_total",
                "entry.n_items",
                idf.alias("idf"),
            )
        )
        return cls(vocabulary, vocabulary.count())

    def transform(self, listings: DataFrame) -> DataFrame:
        """Return each item's TF-IDF vector as `terms`, an array of (`term_idx`, `term`, `weight`).

        Items with no vocabulary terms are omitted.
        """
        weighted = (
            lookup_join(
                _tokenize(listings),
                self.vocabulary.select("term", "term_idx", "idf"),
                "term",
            )
            .groupBy("item_id", "term_idx", "term")
            .agg((count("*") * F.max("idf")).alias("weight"))
        )
        terms = sort_array(collect_list(struct("term_idx", "term", "weight")))
        l2_norm = sqrt(F.sum(F.pow("weight", 2)))
        normalized = F.transform(
            "terms", lambda t: t.withField("weight", t["weight"] / col("length"))
        )
        return (
            weighted.groupBy("item_id")
            .agg(terms.alias("terms"), l2_norm.alias("length"))
            .select("item_id", normalized.alias("terms"))
        )


def _tokenize(listings: DataFrame) -> DataFrame:
    terms = regexp_extract_all(lower("description"), lit(TOKEN_PATTERN), 0)
    return listings.select("item_id", explode(terms).alias("term"))
