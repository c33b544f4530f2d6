"""The three fitted preprocessors that together turn a listing into a feature vector."""

from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    inline,
    isnull,
    lit,
    map_from_entries,
    struct,
    try_divide,
    when,
)

from ratecraft.operators.features import (
    LabelEncoder,
    RangeScaler,
    TermWeigher,
    count_terms,
    explode_sparse_vector,
)
from ratecraft.operators.joins import with_membership_flags
from ratecraft.runtime import run_concurrently
from ratecraft.sources.store import Store

STORE_KIND = "featurizer"


@dataclass(frozen=True)
class Featurizer:
    """Assembles a vector of one-hot labels, scaled numerics and description terms, in that order."""

    encoder: LabelEncoder
    scaler: RangeScaler
    weigher: TermWeigher

    @classmethod
    def fit(
        cls,
        catalog: DataFrame,
        stop_words: DataFrame,
        encoder: LabelEncoder | None = None,
        scaler: RangeScaler | None = None,
        vectorizer: TermWeigher | None = None,
    ) -> "Featurizer":
        """Fit on a clean, materialized catalogue. Preprocessors passed in are not refitted."""
        preprocessors = run_concurrently(
            catalog.sparkSession,
            lambda: encoder or LabelEncoder.fit(catalog),
            lambda: scaler or RangeScaler.fit(catalog),
            lambda: vectorizer or TermWeigher.fit(catalog, stop_words),
        )
        return cls(*preprocessors)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Featurizer":
        return cls.from_store(Store.holding(spark, folder, STORE_KIND))

    @classmethod
    def from_store(cls, store: Store) -> "Featurizer":
        metadata = store.facts
        return cls(
            LabelEncoder(
                store.read("labels"), metadata["n_labels"], metadata["label_fields"]
            ),
            RangeScaler(metadata["ranges"]),
            TermWeigher(store.read("vocabulary"), metadata["n_terms"]),
        )

    def save(self, folder: str, **extra_tables: DataFrame) -> Store:
        store = Store(self.encoder.values.sparkSession, folder)
        store.commit(
            {**extra_tables, **self.tables}, facts={"kind": STORE_KIND, **self.facts}
        )
        return store

    @property
    def tables(self) -> dict[str, DataFrame]:
        return {"labels": self.encoder.values, "vocabulary": self.weigher.vocabulary}

    @property
    def facts(self) -> dict[str, Any]:
        return {
            "label_fields": list(self.encoder.fields),
            "n_labels": self.encoder.width,
            "ranges": self.scaler.ranges,
            "n_terms": self.weigher.width,
            "n_features": self.width,
        }

    @property
    def width(self) -> int:
        return self.encoder.width + self.scaler.width + self.weigher.width

    @property
    def first_term(self) -> int:
        return self.encoder.width + self.scaler.width

    def transform(self, listings: DataFrame) -> DataFrame:
        """Return `item_id`, `seq`, each label's `{field}_idx` and the sparse vector `features`."""

        def make_entry(index: Column, value: Column) -> Column:
            return struct(index.alias("key"), value.alias("value"))

        label_columns = self.encoder.columns
        labels = (make_entry(col(name), lit(1.0)) for name in label_columns)
        numerics = (
            make_entry(lit(index), self.scaler.scaled(field))
            for index, field in enumerate(self.scaler.ranges, self.encoder.width)
        )
        first_term = self.first_term
        terms = F.transform(
            "terms", lambda t: make_entry(t["term_idx"] + first_term, t["weight"])
        )
        entries = concat(array(*labels, *numerics), coalesce(terms, array()))
        nonzero = F.filter(entries, lambda e: e["key"].isNotNull() & (e["value"] != 0))
        return (
            self.encoder.transform(listings.drop("description"))
            .join(self.weigher.transform(listings), "item_id", "left")
            .select(
                "item_id",
                "seq",
                *label_columns,
                map_from_entries(nonzero).alias("features"),
            )
        )

    def drift(self, listings: DataFrame, stop_words: DataFrame) -> DataFrame:
        """Report unseen labels, out-of-range values and out-of-vocabulary terms per listing."""
        terms = with_membership_flags(
            count_terms(listings, stop_words), known=(self.weigher.vocabulary, "term")
        )
        counts = terms.groupBy("item_id").agg(
            F.sum("n").alias("n_terms"),
            F.sum(when(~col("known"), col("n"))).alias("n_unknown_terms"),
        )
        flags = self.encoder.transform(listings).select(
            "item_id",
            *(
                isnull(f"{field}_idx").alias(f"new_{field}")
                for field in self.encoder.fields
            ),
            self.scaler.is_outside().alias("out_of_range"),
        )
        return flags.join(counts, "item_id", "left").fillna(
            0, ["n_terms", "n_unknown_terms"]
        )

    def blocks(self) -> dict[str, range]:
        """Return the feature index range for each label field, "number" and "text"."""
        label_counts = dict(self.encoder.values.groupBy("field").count().collect())
        widths = {field: label_counts.get(field, 0) for field in self.encoder.fields}
        widths |= {"number": self.scaler.width, "text": self.weigher.width}
        bounds = pairwise(accumulate(widths.values(), initial=0))
        return {name: range(*endpoints) for name, endpoints in zip(widths, bounds)}

    def profile(self, items: DataFrame) -> DataFrame:
        """Return the feature matrix's shape, nonzero count and mean, per `block` and for "all"."""
        n_items = items.count()

        def profile_block(name: str, indices: range) -> Column:
            first, width = indices.start, len(indices)
            value = when(
                col("feature_idx").between(first, first + width - 1), col("value")
            )
            total = coalesce(F.sum(value), lit(0.0))
            return struct(
                lit(name).alias("block"),
                lit(n_items).cast("bigint").alias("n_items"),
                lit(width).cast("bigint").alias("n_features"),
                count(value).alias("n_nonzero"),
                try_divide(total, lit(n_items * width)).alias("cell_mean"),
            )

        stats = [
            profile_block(*block)
            for block in {**self.blocks(), "all": range(self.width)}.items()
        ]
        summary = explode_sparse_vector(items, "features").agg(
            array(*stats).alias("blocks")
        )
        return summary.select(inline("blocks"))
