"""Score a full catalogue in panels, returning each user's top items, all pairs or summary stats."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    expr,
    greatest,
    lit,
    map_keys,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from ratecraft.functions.arrays import column_to_numpy
from ratecraft.functions.feature_index import FeatureIndex
from ratecraft.functions.panel_search import PanelIndex
from ratecraft.functions.scores import NEUTRAL_RATING, blend, clip_rating
from ratecraft.functions.vote_index import NeighborhoodIndex
from ratecraft.models.collaborative import CollaborativeModel
from ratecraft.models.content import ContentModel
from ratecraft.operators import routing, waves
from ratecraft.operators.panels import Panels, PanelSize
from ratecraft.operators.ranking import CANDIDATE_COLUMNS, QUERY_COLUMNS
from ratecraft.operators.tiles import Tile, TileSize, Tiling
from ratecraft.operators.vectors import ITEM, SIDES
from ratecraft.runtime import (
    run_concurrently,
    materialize,
    materialize_all,
    get_schema_ddl,
)

# Limits panel size, because a panel stores its items' terms as a single dense matrix.
MAX_TERM_CELLS = 10_000_000
TOTALS_SCHEMA = "n bigint, n_scored bigint, total double, low double, high double"

QueryBatches = Iterator[pa.StructArray]


@dataclass(frozen=True)
class Effort:
    """Search metrics: query-to-panel `visits`, pairs `bounded` individually and pairs `scored`."""

    counters: Mapping[str, Accumulator]

    @classmethod
    def start(cls, spark: SparkSession) -> "Effort":
        names = "visits", "bounded", "scored"
        return cls({name: spark.sparkContext.accumulator(0) for name in names})

    def add(self, **counts: int) -> None:
        for name, count in counts.items():
            self.counters[name].add(count)

    @property
    def counts(self) -> dict[str, int]:
        """Accumulator totals over all completed tasks. A task that runs twice is counted twice."""
        return {name: counter.value for name, counter in self.counters.items()}


@dataclass(frozen=True)
class CatalogSearch:
    """Scores queries against candidates. Both need the models' columns, and none may be oversized.

    `exclusions` holds the (`query_id`, `candidate_id`) pairs to skip.
    """

    collaborative: CollaborativeModel | None
    content: ContentModel | None
    clip: bool
    exclusions: DataFrame
    size: PanelSize

    def lists(
        self,
        queries: DataFrame,
        candidates: DataFrame,
        decimals: int,
        first_round_size: int,
        effort: Effort | None = None,
    ) -> DataFrame:
        """Return each query's exact top candidates, in the format of `merge_top_candidates`."""
        kernel = partial(_search_panel, self._indexer, decimals, effort)
        columns = get_schema_ddl(queries, *QUERY_COLUMNS), get_schema_ddl(
            candidates, *CANDIDATE_COLUMNS
        )
        schema = ", ".join([*columns, "score double"])

        def search_first_round(queries: DataFrame, items: DataFrame) -> DataFrame:
            queries = queries.withColumn("last", lit(None).cast("double"))
            return self._visit_all(queries, items, kernel, schema)

        def search_later_round(
            queries: DataFrame, items: DataFrame
        ) -> DataFrame | None:
            buckets = (
                self.content.shelves(items)
                if self.content
                else routing.single_routing_bucket()
            )
            improvable = queries.where(
                waves.can_improve(self._ceiling(items, buckets), decimals)
            )
            improvable, items = materialize_all(
                improvable, self._with_lifts(items, by_hub=True)
            )
            if improvable.isEmpty():
                return None
            panels = self._panels(
                self._with_bands(items, first_round_size / waves.ROUND_GROWTH_FACTOR),
                "band",
            )
            visits = self._routed_visits(improvable, panels.items, buckets, decimals)
            return panels.receive(
                improvable, visits, self.exclusions, self._stock, kernel, schema
            )

        search_fns = search_first_round, search_later_round
        return waves.search_in_rounds(
            queries, candidates, *search_fns, decimals, first_round_size
        )

    def scores(self, queries: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return `query_id`, `candidate_id` and `score` for every pair."""
        id_fields = get_schema_ddl(queries, "query_id"), get_schema_ddl(
            candidates, "candidate_id"
        )
        schema = ", ".join([*id_fields, "score double"])
        return self._visit_all(
            queries, candidates, partial(_scores, self._indexer), schema
        )

    def totals(
        self, queries: DataFrame, candidates: DataFrame, decimals: int
    ) -> DataFrame:
        """Return partial aggregates (`TOTALS_SCHEMA`) of all rounded scores, computed within tasks.

        A query flagged `stands_in` is weighted by each candidate's `n_stood_in`. Panels are
        processed in sequential passes, so only one pass's shuffled queries are on disk at a time.
        """
        kernel = partial(_totals, self._indexer, decimals)
        passes = self._panels(self._with_lifts(candidates, by_hub=False)).passes(
            queries.count()
        )
        totals = (
            materialize(self._visit(queries, panels, kernel, TOTALS_SCHEMA))
            for panels in passes
        )
        return reduce(DataFrame.union, totals)

    def _visit_all(
        self, queries: DataFrame, candidates: DataFrame, kernel: Callable, schema: str
    ) -> DataFrame:
        panels = self._panels(self._with_lifts(candidates, by_hub=False))
        return self._visit(queries, panels, kernel, schema)

    def _visit(
        self, queries: DataFrame, panels: Panels, kernel: Callable, schema: str
    ) -> DataFrame:
        visits = panels.all_visits(queries)
        return panels.receive(
            queries, visits, self.exclusions, self._stock, kernel, schema
        )

    def _routed_visits(
        self,
        queries: DataFrame,
        items: DataFrame,
        buckets: routing.RoutingBuckets,
        decimals: int,
    ) -> DataFrame:
        can_improve = waves.can_improve(self._unlinked_ceiling(items), decimals)
        jobs = [partial(routing.promising_visits, queries, items, buckets, can_improve)]
        if model := self.collaborative:
            jobs.append(
                partial(routing.linked_visits, queries, items, model.cells, model.hubs)
            )
        first, *rest = run_concurrently(queries.sparkSession, *jobs)
        return first.union(*rest) if rest else first

    def _panels(self, candidates: DataFrame, *leading_keys: str) -> Panels:
        """Partition items into panels, clustered by label to keep block and panel bounds tight."""
        size, labels = self.size, []
        if self.content:
            featurizer = self.content.featurizer
            max_items = min(
                size.items, MAX_TERM_CELLS // max(featurizer.weigher.width, 1)
            )
            size = PanelSize(max(max_items, 1), size.visitors)
            labels = [
                F.filter(
                    map_keys("features"), lambda key: key < featurizer.encoder.width
                )
            ]
        sort_keys = [*leading_keys, *labels, xxhash64("candidate_id")]
        if "tie_order" in candidates.columns:
            sort_keys[-1] = "tie_order"
        load = (
            self.collaborative.tile_size.load if self.collaborative else TileSize.load
        )
        return Panels.cut(candidates, sort_keys, size, load)

    def _stock(self, tiling: Tiling) -> Tiling:
        if not (model := self.collaborative):
            return tiling
        return model.supply().stock_items(
            tiling, "candidates", SIDES if model.alpha else [ITEM]
        )

    @property
    def _indexer(self) -> Callable[[Tile], PanelIndex]:
        model = self.collaborative
        first_term = self.content and self.content.featurizer.first_term
        knn_params = model and (model.alpha, model.k, model.hubs)
        return partial(
            _build_panel_index,
            knn_params,
            model and model.supply().unpack,
            first_term,
            self.clip,
        )

    def _with_lifts(self, items: DataFrame, by_hub: bool) -> DataFrame:
        if not (model := self.collaborative):
            return items
        n_hubs = len(model.hubs) if by_hub and model.alpha else 0
        return routing.with_lifts(items, model.cells, n_hubs, model.k)

    def _with_bands(self, items: DataFrame, min_band_size: float) -> DataFrame:
        """Add `band`, a coarse summary of the item attributes that `_unlinked_ceiling` uses."""
        known, bound = lit(False), lit(0.0)
        if model := self.collaborative:
            max_lift = array_max(
                F.filter("lifts", lambda _, idx: idx != routing.ANY_HUBS)
            )
            known = col("item_known")
            item_bound = blend(model.alpha, max_lift, "item_mean")
            items = items.withColumn("potential", when(known, item_bound))
            bound = zeroifnull(
                waves.assign_band(waves.band_upper_bounds(items, min_band_size))
            )
        listed = col("listed") if self.content else lit(True)
        band = struct(
            listed.alias("listed"), known.alias("known"), bound.alias("potential")
        )
        return items.withColumn("band", band)

    def _ceiling(self, items: DataFrame, buckets: routing.RoutingBuckets) -> Column:
        """Return an upper bound on a query's score for any of the `items`."""
        cf_bound = lit(NEUTRAL_RATING)
        if self.collaborative:
            best_case = col("user_potential") + _max_as_literal(items, "item_potential")
            cf_bound = greatest(when(col("user_known"), best_case), cf_bound)
        upper_bound = self._blended(cf_bound, array_max(buckets.of_query["reach"]))
        return greatest(upper_bound, lit(NEUTRAL_RATING))

    def _unlinked_ceiling(self, items: DataFrame) -> Column:
        """Return an upper bound on a query's score for items it has no link to.

        The bound depends on the items' `band` and the routing bucket's content bound, `reach`.
        """
        cf_bound = lit(NEUTRAL_RATING)
        if model := self.collaborative:
            has_many_hubs = col("stance") == routing.ANY_HUBS
            item_bound = when(has_many_hubs, _max_as_literal(items, "item_potential"))
            user_bound = blend(model.alpha, "user_mean", "hub_swing")
            best_case = user_bound + item_bound.otherwise(col("band.potential"))
            cf_bound = when(expr("user_known AND band.known"), best_case).otherwise(
                cf_bound
            )
        upper_bound = self._blended(cf_bound, col("reach"))
        return when(col("band.listed"), upper_bound).otherwise(NEUTRAL_RATING)

    def _blended(self, cf_bound: Column, content_bound: Column) -> Column:
        """Combine the collaborative filtering and content bounds into a score upper bound."""
        upper_bound = cf_bound if self.collaborative else content_bound
        if self.collaborative and self.content:
            beta = col("beta")
            blended_bound = when(
                beta.between(0, 1), blend(beta, cf_bound, content_bound)
            )
            upper_bound = blended_bound.otherwise(float("inf"))
        return clip_rating(upper_bound) if self.clip else upper_bound


def _max_as_literal(df: DataFrame, col_name: str) -> Column:
    return lit(df.agg(F.max(col_name)).first()[0]).cast("double")


def _build_panel_index(
    votes: tuple | None,
    unpack: Callable | None,
    first_term: int | None,
    clip: bool,
    stock: Tile,
) -> PanelIndex:
    items = stock["candidates"].sort(by="place")
    content_index = None if first_term is None else FeatureIndex(items, first_term)
    knn_index = votes and NeighborhoodIndex(
        {**unpack(stock), "candidates": items}, *votes
    )
    return PanelIndex(items, content_index, knn_index, clip)


def _search_panel(
    index: Callable,
    decimals: int,
    effort: Effort | None,
    stock: Tile,
    visitors: QueryBatches,
) -> Iterator[pa.RecordBatch]:
    panel = index(stock)
    for users, top_k in (
        result for batch in visitors for result in panel.best(batch, decimals)
    ):
        if effort:
            effort.add(
                visits=len(users), bounded=top_k.n_bounded, scored=top_k.n_scored
            )
        yield pa.record_batch(
            {
                **{name: users.field(name).take(top_k.rows) for name in QUERY_COLUMNS},
                **{
                    name: panel.items.field(name).take(top_k.columns)
                    for name in CANDIDATE_COLUMNS
                },
                "score": pa.array(top_k.scores, from_pandas=True),
            }
        )


def _scores(
    index: Callable, stock: Tile, visitors: QueryBatches
) -> Iterator[pa.RecordBatch]:
    panel = index(stock)
    for users, scores, allowed in (
        part for batch in visitors for part in panel.all_scores(batch)
    ):
        rows, columns = np.nonzero(allowed)
        yield pa.record_batch(
            {
                "query_id": users.field("query_id").take(rows),
                "candidate_id": panel.items.field("candidate_id").take(columns),
                "score": pa.array(scores[allowed], from_pandas=True),
            }
        )


def _totals(
    index: Callable, decimals: int, stock: Tile, visitors: QueryBatches
) -> Iterator[pa.RecordBatch]:
    panel, scale = index(stock), 10.0**decimals
    for users, scores, allowed in (
        part for batch in visitors for part in panel.all_scores(batch)
    ):
        weights = allowed.astype(np.int64)
        weights[column_to_numpy(users, "stands_in")] = column_to_numpy(
            panel.items, "n_stood_in"
        )
        is_scored = (weights > 0) & ~np.isnan(scores)
        rounded = np.rint(scores[is_scored] * scale) / scale
        stats = {"n": weights.sum(), "n_scored": weights[is_scored].sum()}
        stats["total"] = rounded @ weights[is_scored]
        stats["low"], stats["high"] = rounded.min(initial=np.inf), rounded.max(
            initial=-np.inf
        )
        yield pa.RecordBatch.from_pylist([stats])
