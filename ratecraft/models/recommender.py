"""Blended scoring of user-item pairs and top-N recommendations over a full catalogue."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when, zeroifnull

from ratecraft.functions.scores import (
    NEUTRAL_RATING,
    blend,
    clip_rating,
    round_half_even,
)
from ratecraft.models.catalog_search import CatalogSearch, Effort
from ratecraft.models.collaborative import CollaborativeModel
from ratecraft.models.content import ContentModel
from ratecraft.operators.joins import join_groups, lookup_join, with_group_sizes
from ratecraft.operators.panels import PanelSize
from ratecraft.operators.ranking import SCORED_CANDIDATE_COLUMNS, merge_top_candidates
from ratecraft.operators.routing import with_histories
from ratecraft.operators.vectors import ITEM, USER
from ratecraft.operators.waves import FIRST_ROUND_SIZE
from ratecraft.runtime import (
    run_concurrently,
    materialize,
    materialize_all,
    estimate_task_count,
    get_column_type,
)

DEFAULT_BETA = 0.5
DEFAULT_LIST_SIZE = 5
PAIRS_PER_TASK = 2_000_000
PAIR_COLUMNS = [*SCORED_CANDIDATE_COLUMNS, "user_id", "item_id", "beta"]


@dataclass(frozen=True)
class Recommender:
    """Blends a collaborative filtering model and a content model; at least one is required.

    The score is `beta * cf + (1 - beta) * content`, where `beta` is an input column that
    defaults to 0.5. Items missing from the content model's catalogue get the neutral rating.

    Attributes:
        clip: Whether to clamp the score to the rating scale. Applied once, after blending.
        decimals: When ranking, scores equal to this many decimal places are treated as ties.
        first_wave: Number of candidates searched for every request before routing starts.
            Defaults to a few thousand, or one panel if there are no ratings to send with them.
        effort: Optional counters for the work done by the recommendation search.
    """

    collaborative: CollaborativeModel | None = None
    content: ContentModel | None = None
    clip: bool = True
    decimals: int = 6
    first_wave: int | None = None
    panel_size: PanelSize = PanelSize()
    effort: Effort | None = None

    def __post_init__(self):
        if not (self.collaborative or self.content):
            raise ValueError("A recommender needs at least one model.")

    @classmethod
    def load(
        cls, spark: SparkSession, cf_folder: str, content_folder: str
    ) -> "Recommender":
        collaborative = CollaborativeModel.load(spark, cf_folder)
        return cls(collaborative, ContentModel.load(spark, content_folder))

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add `score`, plus `cf_score` and `content_score` for whichever models are configured."""
        scored = _with_default_column(pairs, "beta", DEFAULT_BETA)
        score_cols = []
        if self.collaborative:
            scored = self.collaborative.predict(scored)
            score_cols.append("cf_score")
        if self.content:
            scored = self.content.predict(scored)
            score_cols.append("content_score")
        in_catalog = col("source") != "none" if self.content else lit(True)
        score = self._clipped(blend(col("beta"), score_cols[0], score_cols[-1]))
        return scored.select(
            *pairs.columns,
            *(when(in_catalog, col(name)).alias(name) for name in score_cols),
            when(in_catalog, score).otherwise(NEUTRAL_RATING).alias("score"),
        )

    def recommend(
        self,
        requests: DataFrame,
        candidates: DataFrame,
        exclusions: DataFrame | None = None,
    ) -> DataFrame:
        """Return the exact top candidates per request: `request_id`, `rank`, `item_id`, `score`.

        Args:
            requests: One row per `request_id`, with `user_id`, `size` and an optional `beta`.
            candidates: One row per `item_id`, with a unique `tie_order`; lower values win ties.
            exclusions: (`request_id`, `item_id`) pairs to exclude from the results.
        """
        default_round_size = (
            FIRST_ROUND_SIZE if self.collaborative else self.panel_size.items
        )
        first_round_size = self.first_wave or default_round_size

        def search_top_n(
            search: CatalogSearch, queries: DataFrame, items: DataFrame
        ) -> DataFrame:
            return search.lists(
                queries, items, self.decimals, first_round_size, self.effort
            )

        requests = requests.filter("size > 0")
        recommendations, oversized = self._divided(
            requests, candidates, exclusions, search_top_n
        )
        if oversized is not None:
            (max_size,) = requests.agg(F.max("size")).first()
            scored_candidates = _union_optional(recommendations.drop("rank"), oversized)
            recommendations = merge_top_candidates(
                scored_candidates, self.decimals, max_size
            )
        return recommendations.selectExpr(
            "query_id AS request_id", "rank", "candidate_id AS item_id", "score"
        )

    def recommend_to_users(
        self,
        users: DataFrame,
        candidates: DataFrame,
        seen: DataFrame | None = None,
        size: int = DEFAULT_LIST_SIZE,
    ) -> DataFrame:
        """Return recommendations for each distinct user, excluding the pairs in `seen`."""
        requests = users.withColumns({"request_id": col("user_id"), "size": lit(size)})
        recommendations = self.recommend(requests, candidates, _key_seen_by_user(seen))
        return recommendations.withColumnRenamed("request_id", "user_id")

    def score_all(
        self, users: DataFrame, items: DataFrame, seen: DataFrame | None = None
    ) -> DataFrame:
        """Score every pair of distinct users and items, excluding the pairs in `seen`.

        Returns `user_id`, `item_id` and `score`.
        """
        requests = users.withColumn("request_id", col("user_id"))
        score_dfs = self._divided(
            requests, items, _key_seen_by_user(seen), CatalogSearch.scores
        )
        return _union_optional(*score_dfs).toDF("user_id", "item_id", "score")

    def summarize_all(
        self,
        users: DataFrame,
        items: DataFrame,
        seen: DataFrame,
        beta: float,
        decimals: int,
    ) -> DataFrame:
        """Compute the `score_summary` of the rounded `score_all` scores.

        Only oversized pairs are materialized as rows. Cold-start users, unknown to both models,
        all get the same scores, so one representative is scored and weighted accordingly.
        """

        def aggregate_scores(
            search: CatalogSearch, queries: DataFrame, items: DataFrame
        ) -> DataFrame:
            cold_queries = queries.filter("is_stranger")
            n_cold_queries, representative_id = cold_queries.agg(
                count("*"), F.min("query_id")
            ).first()
            cold_exclusions = lookup_join(
                search.exclusions, cold_queries[["query_id"]], "query_id", "left_semi"
            )
            exclusion_counts = (
                cold_exclusions.distinct().groupBy("candidate_id").count()
            )
            weighted_items = items.join(
                exclusion_counts, "candidate_id", "left"
            ).select(
                *items.columns,
                (n_cold_queries - zeroifnull("count")).alias("n_stood_in"),
            )
            flagged = queries.withColumn(
                "stands_in", col("query_id").eqNullSafe(representative_id)
            )
            return search.totals(
                flagged.filter("stands_in OR NOT is_stranger"), weighted_items, decimals
            )

        requests = users.withColumns(
            {"request_id": col("user_id"), "beta": lit(float(beta))}
        )
        totals, oversized = self._divided(
            requests, items, _key_seen_by_user(seen), aggregate_scores
        )
        if oversized is not None:
            score = round_half_even("score", decimals)
            agg_exprs = (
                count("*"),
                count(score),
                F.sum(score),
                F.min(score),
                F.max(score),
            )
            totals = totals.union(oversized.agg(*agg_exprs))
        return totals.selectExpr(
            "zeroifnull(sum(n)) AS n_predictions",
            "try_divide(sum(total), sum(n_scored)) AS mean_rating",
            "min(low) FILTER (WHERE n_scored > 0) AS min_rating",
            "max(high) FILTER (WHERE n_scored > 0) AS max_rating",
        )

    def _clipped(self, score: Column) -> Column:
        return clip_rating(score) if self.clip else score

    def _described(self, requests: DataFrame, items: DataFrame) -> list[DataFrame]:
        """Return queries and candidates enriched with the columns needed for panel scoring."""
        requests = _with_default_column(requests, "beta", DEFAULT_BETA)
        queries = requests.withColumnRenamed("request_id", "query_id")
        candidates = items.withColumn("candidate_id", col("item_id"))
        is_cold_start = lit(True)
        if self.content:
            queries = self.content.with_user_model(queries)
            candidates = self.content.with_features(candidates)
            is_cold_start &= col("kind") == "mean"
        if model := self.collaborative:
            queries, candidates = model.described(queries, USER), model.described(
                candidates, ITEM
            )
            short_histories = model.histories.filter(
                col("user_count") <= model.tile_size.row_load
            )
            queries = with_histories(queries, requests, short_histories, model.hubs)
            is_cold_start &= (col("load") == 0) & (
                col("user_known") == (not model.id_maps)
            )
            is_cold_start &= col("user_mean").eqNullSafe(model.mean_rating)
        queries = queries.withColumn("is_stranger", is_cold_start).drop("kind")
        return materialize_all(
            *(_with_default_column(df, "load", 0) for df in (queries, candidates))
        )

    def _divided(
        self,
        requests: DataFrame,
        items: DataFrame,
        exclusions: DataFrame | None,
        search_fn: Callable[[CatalogSearch, DataFrame, DataFrame], DataFrame],
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the `search_fn` result for pairs that fit a panel, and any oversized pair scores."""
        queries, candidates = self._described(requests, items)
        if exclusions is None:
            exclusions = requests.selectExpr("request_id", "NULL AS item_id").limit(0)
        exclusions = exclusions.select(
            col("request_id")
            .cast(get_column_type(queries, "query_id"))
            .alias("query_id"),
            col("item_id")
            .cast(get_column_type(candidates, "candidate_id"))
            .alias("candidate_id"),
        ).dropna()
        model = self.collaborative
        search = CatalogSearch(
            model, self.content, self.clip, exclusions, self.panel_size
        )
        if not model:
            return search_fn(search, queries, candidates), None
        fits_panel = col("load") <= model.tile_size.row_load

        def score_oversized() -> DataFrame | None:
            pairs = _oversized_pairs(queries, candidates, fits_panel)
            if pairs is None:
                return None
            eligible_pairs = pairs.join(
                exclusions.distinct(), exclusions.columns, "left_anti"
            )
            return self.predict(materialize(eligible_pairs))

        panel_inputs = queries.filter(fits_panel), candidates.filter(fits_panel)
        return run_concurrently(
            items.sparkSession,
            lambda: search_fn(search, *panel_inputs),
            score_oversized,
        )


def candidates_in_catalog_order(catalog: DataFrame) -> DataFrame:
    """Convert listings to candidates, breaking ties by catalogue order."""
    return catalog.select("item_id", col("seq").alias("tie_order"))


def candidates_in_id_order(items: DataFrame) -> DataFrame:
    """Convert distinct items to candidates, breaking ties by ascending id."""
    return items.select("item_id", col("item_id").alias("tie_order"))


def _oversized_pairs(
    queries: DataFrame, candidates: DataFrame, fits_panel: Column
) -> DataFrame | None:
    """Return pairs whose query or candidate is too large for a panel, or None if there are none."""
    spark = queries.sparkSession
    count_jobs = (
        df.agg(count("*"), count_if(~fits_panel)).first for df in (queries, candidates)
    )
    (n_queries, n_large_queries), (n_candidates, n_large_candidates) = run_concurrently(
        spark, *count_jobs
    )
    n_pairs = n_large_queries * n_candidates + n_queries * n_large_candidates
    if not n_pairs:
        return None

    def select_pair_columns(df: DataFrame) -> DataFrame:
        columns = (name for name in df.columns if name in PAIR_COLUMNS)
        return df.select(*columns, lit(0).alias("cell"))

    def cross_join(left: DataFrame, right: DataFrame) -> DataFrame:
        sized = with_group_sizes(
            *materialize_all(select_pair_columns(left), select_pair_columns(right)),
            ["cell"],
        )
        n_tasks = estimate_task_count(spark, n_pairs, PAIRS_PER_TASK)
        return join_groups(*sized, ["cell"], ("query_id", "candidate_id"), n_tasks)

    return cross_join(queries.filter(~fits_panel), candidates).unionByName(
        cross_join(queries.filter(fits_panel), candidates.filter(~fits_panel))
    )


def _with_default_column(df: DataFrame, name: str, value) -> DataFrame:
    return df if name in df.columns else df.withColumn(name, lit(value))


def _union_optional(df: DataFrame, other: DataFrame | None) -> DataFrame:
    return df if other is None else df.unionByName(other.select(df.columns))


def _key_seen_by_user(seen: DataFrame | None) -> DataFrame | None:
    return None if seen is None else seen.selectExpr("user_id AS request_id", "item_id")
