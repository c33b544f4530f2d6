"""Content-based model: item features and a linear preference model per user."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_prepend,
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    map_entries,
    map_filter,
    map_keys,
    sqrt,
    struct,
    transform,
    when,
    zeroifnull,
)

from ratecraft.functions.scores import sparse_dot
from ratecraft.models.featurizer import Featurizer
from ratecraft.operators.features import explode_sparse_vector
from ratecraft.operators.ids import with_catalog_index
from ratecraft.operators.joins import lookup_join, lookup_join_all
from ratecraft.operators.profiling import mean_rating
from ratecraft.operators.routing import CATCH_ALL_BUCKET, RoutingBuckets
from ratecraft.operators.score_moments import with_mean_score
from ratecraft.operators.user_models import FitSettings, fit_users, solve_users
from ratecraft.runtime import run_concurrently, materialize
from ratecraft.sources.store import Store, Tables

MODEL_KIND = "content model"
ZERO_VECTOR = "CAST(map() AS map<int, double>)"


@dataclass(frozen=True)
class FeaturedCatalog:
    """A fitted featurizer and the transformed catalogue `items`."""

    featurizer: Featurizer
    items: DataFrame

    @classmethod
    def fit(cls, catalog: DataFrame, stop_words: DataFrame) -> "FeaturedCatalog":
        """Fit on a clean catalogue."""
        catalog = materialize(catalog)
        featurizer = Featurizer.fit(catalog, stop_words)
        return cls(featurizer, materialize(featurizer.transform(catalog)))


@dataclass(frozen=True)
class ContentModel:
    """Scores an item as `intercept + dot(weights, features)` using a per-user model.

    Attributes:
        items: `item_id`, `seq`, label indices and the sparse vector `features`.
        users: `user_id`, `n_train`, `kind`, `intercept` and sparse `weights` of users with a model.
        fallback: The score for users without a model: the mean training rating.
        rating_totals: `n_ratings` and their `total` per training `user_id`, used to recompute the
            fallback with some users excluded.
    """

    featurizer: Featurizer
    items: DataFrame
    users: DataFrame
    fallback: float | None
    rating_totals: DataFrame | None = None

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        catalog: FeaturedCatalog,
        settings: FitSettings = FitSettings(),
    ) -> "ContentModel":
        """Fit on materialized ratings of catalogue items, deduplicated by user-item pair."""
        users, fallback = run_concurrently(
            train.sparkSession,
            lambda: materialize(
                fit_users(train, catalog.items, settings).drop("penalty")
            ),
            lambda: mean_rating(train),
        )
        totals = train.groupBy("user_id").agg(
            count("rating").alias("n_ratings"), F.sum("rating").alias("total")
        )
        return cls(catalog.featurizer, catalog.items, users, fallback, totals)

    @classmethod
    def fit_ridge(
        cls,
        train: DataFrame,
        catalog: FeaturedCatalog,
        settings: FitSettings = FitSettings(),
    ) -> "ContentModel":
        """Fit the ridge fallback for every eligible user."""
        ridge_models = solve_users(train, catalog.items, [settings.ridge], settings)
        users = materialize(
            ridge_models.drop("problem").withColumn("kind", lit("ridge"))
        )
        return cls(catalog.featurizer, catalog.items, users, mean_rating(train))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ContentModel":
        store = Store.holding(spark, folder, MODEL_KIND)
        tables = store.read("items"), store.read("users")
        totals = store.read("rating_totals") if store.facts.get("has_totals") else None
        return cls(
            Featurizer.from_store(store), *tables, store.facts["fallback"], totals
        )

    def save(
        self, folder: str, extra_tables: Tables | None = None, **extra_metadata
    ) -> None:
        """Save to `folder`. Any existing model remains active until the write completes."""
        spark = self.items.sparkSession
        store = Store(spark, folder)
        if store.facts.get("fallback") is not None and self.fallback is None:
            raise ValueError(
                f"A model without ratings must not replace the one in {folder}."
            )
        (item_map, n_items), n_models = run_concurrently(
            spark,
            lambda: with_catalog_index(self.items.select("item_id", "seq")),
            self.users.count,
        )
        tables = {"items": self.items, "item_map": item_map, "users": self.users}
        metadata = {
            "kind": MODEL_KIND,
            "fallback": self.fallback,
            "n_items": n_items,
            "n_models": n_models,
        }
        metadata["has_totals"] = self.rating_totals is not None
        if metadata["has_totals"]:
            tables["rating_totals"] = self.rating_totals
        store.commit(
            {**(extra_tables or {}), **self.featurizer.tables, **tables},
            facts={**extra_metadata, **self.featurizer.facts, **metadata, "n_feeds": 0},
        )

    def with_feature_mean_fallback(self) -> "ContentModel":
        """Return a copy that uses the mean of the feature matrix as the fallback score.

        This value is not a rating. It exists only to reconcile scores with legacy systems.
        """
        overall_stats = (
            self.featurizer.profile(self.items).filter("block = 'all'").first()
        )
        return replace(self, fallback=overall_stats["cell_mean"])

    def with_user_model(self, df: DataFrame) -> DataFrame:
        """Add `kind`, `intercept` and `weights`; users without a model get kind "mean"."""
        return self._with_default_model(
            lookup_join(df, self.users.drop("n_train"), "user_id", "left")
        )

    def with_features(self, df: DataFrame) -> DataFrame:
        """Add each item's `features` and a `listed` flag for whether it is in the catalogue."""
        return _flag_and_fill_features(
            lookup_join(df, self.items["item_id", "features"], "item_id", "left")
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add the unclipped `content_score` and its `source`: "model", "mean" or "none"."""
        source = expr("if(listed, if(kind = 'mean', 'mean', 'model'), 'none')")
        return self._scored(pairs).select(
            *pairs.columns, source.alias("source"), "content_score"
        )

    def explain(self, pairs: DataFrame) -> DataFrame:
        """Add `content_score` and a `blocks` struct with each feature block's contribution."""

        def score_block(block: range) -> Column:
            first, last = block.start, block.stop - 1
            block_features = map_filter(
                "features", lambda key, _: key.between(first, last)
            )
            return sparse_dot(block_features, "weights")

        scores = (
            score_block(block).alias(name)
            for name, block in self.featurizer.blocks().items()
        )
        blocks = struct(*scores).alias("blocks")
        return self._scored(pairs).select(*pairs.columns, "content_score", blocks)

    def describe(self, users: DataFrame) -> DataFrame:
        """Add `kind`, `intercept` and the catalogue-wide `mean_score` to distinct users."""
        return with_mean_score(
            self.with_user_model(users), self.items, ["user_id"]
        ).drop("weights")

    def shelves(self, items: DataFrame) -> RoutingBuckets:
        """Build routing buckets that bound a user's scores for `items` by positively weighted label.

        The upper bounds assume one label per field, numeric and term values within the ranges
        observed in `items`, and unit-norm term vectors. Each item is covered by the bucket of its
        highest-weighted label.
        """
        encoder = self.featurizer.encoder
        first_term = self.featurizer.first_term
        non_labels = explode_sparse_vector(items, "features").filter(
            col("feature_idx") >= encoder.width
        )
        field_starts, ranges = run_concurrently(
            items.sparkSession,
            encoder.values.groupBy("field").min("position").collect,
            non_labels.groupBy("feature_idx")
            .agg(F.min("value"), F.max("value"))
            .collect,
        )
        ranges_sql = ", ".join(
            f"{idx}, array({low!r}D, {high!r}D)" for idx, low, high in ranges
        )
        range_map = expr(f"CAST(map({ranges_sql}) AS map<int, array<double>>)")
        weights = map_entries("weights")
        zero = lit(0.0)

        def sum_block(
            start: int, stop: int, value_fn: Callable[[Column, Column], Column]
        ) -> Column:
            entries = F.filter(weights, lambda w: w["key"].between(start, stop - 1))
            return aggregate(
                entries, zero, lambda acc, w: acc + value_fn(w["key"], w["value"])
            )

        def max_contrib(feature: Column, weight: Column) -> Column:
            return greatest(
                weight * range_map[feature][0], weight * range_map[feature][1], zero
            )

        def max_label_score(cap: Column) -> Column:
            """Return the maximum total contribution of labels whose weights are at most `cap`."""

            def max_field_weight(start: int, stop: int) -> Column:
                values = F.filter(
                    preferred, lambda w: w["key"].between(start, stop - 1)
                )["value"]
                return zeroifnull(array_max(F.filter(values, lambda w: w <= cap)))

            boundaries = sorted([encoder.width, *(start for _, start in field_starts)])
            return sum(
                (max_field_weight(*field) for field in pairwise(boundaries)), zero
            )

        def build_buckets(base_bound: Column) -> Column:
            def make_bucket(label: Column, label_bound: Column) -> Column:
                return struct(
                    label.alias("shelf"), (base_bound + label_bound).alias("reach")
                )

            buckets = transform(
                preferred, lambda w: make_bucket(w["key"], max_label_score(w["value"]))
            )
            return array_prepend(buckets, make_bucket(lit(CATCH_ALL_BUCKET), zero))

        preferred = F.filter(
            weights, lambda w: (w["key"] < encoder.width) & (w["value"] > 0)
        )
        term_range = first_term, self.featurizer.width
        norm = sqrt(
            sum_block(*term_range, lambda _, weight: F.pow(greatest(weight, zero), 2))
        )
        text_bound = least(sum_block(*term_range, max_contrib), norm)
        base_bound = (
            col("intercept")
            + sum_block(encoder.width, first_term, max_contrib)
            + text_bound
        )
        labels = F.filter(map_keys("features"), lambda feature: feature < encoder.width)
        # Wrap the label-independent bound in a one-element array to evaluate it once for all buckets.
        query_buckets = transform(array(base_bound), build_buckets)[0]
        return RoutingBuckets(query_buckets, array_prepend(labels, CATCH_ALL_BUCKET))

    def _scored(self, pairs: DataFrame) -> DataFrame:
        items = self.items["item_id", "features"]
        users = self.users.drop("n_train")
        joined = lookup_join_all(
            pairs, [(users, "user_id"), (items, "item_id")], "left"
        )
        score = when(
            col("listed"), col("intercept") + sparse_dot("features", "weights")
        )
        return self._with_default_model(_flag_and_fill_features(joined)).withColumn(
            "content_score", score
        )

    def _with_default_model(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                "kind": coalesce("kind", lit("mean")),
                "intercept": coalesce("intercept", lit(self.fallback)),
                "weights": coalesce("weights", expr(ZERO_VECTOR)),
            }
        )


def _flag_and_fill_features(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "listed": isnotnull("features"),
            "features": coalesce("features", expr(ZERO_VECTOR)),
        }
    )
