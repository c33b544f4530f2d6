"""Neighbourhood collaborative filtering: user-based and item-based prediction, and their blend."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    forall,
    greatest,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from ratecraft.functions.scores import NEUTRAL_RATING, blend, round_half_even
from ratecraft.operators import vectors
from ratecraft.operators.cleaning import RATING_KEY, project_ratings
from ratecraft.operators.crowd_tiles import MAX_CROWD_BLOCKS, nearest_in_crowds
from ratecraft.operators.crowd_votes import approx_nearest_voters
from ratecraft.operators.joins import lookup_join, lookup_join_all
from ratecraft.operators.neighbors import find_nearest_voters, aggregate_votes
from ratecraft.operators.similarity import RatingVectors, compute_similarity_lists
from ratecraft.operators.tile_votes import (
    TileSupply,
    nearest_in_tiles,
    neighbor_id_type,
    pack_cells,
    transpose_packs,
)
from ratecraft.operators.tiles import TileSize
from ratecraft.operators.vectors import ITEM, OPPOSITE_SIDE, SIDES, USER, SideStats
from ratecraft.runtime import run_concurrently, materialize, materialize_all, lazy_once
from ratecraft.sources.store import Store

MODEL_KIND = "neighbourhood model"
PARAMETERS = ("mean_rating", "n_ratings", "k", "alpha")
CONTRIBUTION_DECIMALS = 6
# Regrouping similarities shuffles about this many times more bytes than sending them packed.
REGROUPING_COST = 4


@dataclass(frozen=True)
class CollaborativeModel:
    """Predicts a rating from similar users who rated the item, and similar items the user rated.

    The model stores rating vectors rather than similarities. Each job computes only the
    similarities it needs, because the full table grows quadratically with the data. Most pairs
    are scored in tiles. The raters of an item that is too large for a tile are searched in blocks,
    and the remaining pairs use salted joins.

    Attributes:
        entities: Per side, each trained id with `n_ratings`, `mean_rating` and `hub_weights`.
        cells: One row per training rating, from `vectors.build_rating_cells` and `with_weights`.
        supply: Returns the same ratings as tile inputs, packed lazily.
        mean_rating: Fallback mean for ids without training ratings.
        k: Number of neighbours per prediction.
        alpha: Weight of the user-based score; the item-based score has weight `1 - alpha`.
        id_maps: Per side, the known ids. Pairs with an unknown id get the neutral rating.
            Without id maps every pair is scored.
        voters: In an item-based model, the ratings used for voting instead of the training ratings.
        crowd_size: If set, items with more raters use the bound-pruned search instead of tiles.
        vote_error: If set, that search stops once the vote's standard error is at most this value.
    """

    entities: Mapping[str, DataFrame]
    cells: DataFrame
    supply: Callable[[], TileSupply]
    shapes: Mapping[str, SideStats]
    mean_rating: float | None
    n_ratings: int
    k: int = 30
    alpha: float = 0.5
    id_maps: Mapping[str, DataFrame] = field(default_factory=dict)
    voters: DataFrame | None = None
    crowd_size: int | None = None
    vote_error: float | None = None
    tile_size: TileSize = TileSize()

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        k: int = 30,
        alpha: float = 0.5,
        min_hub_size: int = vectors.MIN_HUB_SIZE,
    ) -> "CollaborativeModel":
        """Fit on ratings deduplicated by pair. Materialize them first; they are read repeatedly."""
        ratings = project_ratings(ratings)
        per_id = (
            ratings.groupBy(f"{side}_id").agg(*vectors.rating_moments())
            for side in SIDES
        )
        moments = dict(zip(SIDES, materialize_all(*per_id)))
        *stats, global_stats = run_concurrently(
            ratings.sparkSession,
            *(
                partial(vectors.side_shape, moments[side], side, min_hub_size)
                for side in SIDES
            ),
            ratings.agg(avg("rating"), count("*")).first,
        )
        stats = dict(zip(SIDES, stats))
        entities = {
            side: vectors.with_hub_weights(
                moments[side], ratings, side, stats[other].hubs
            )
            for side, other in OPPOSITE_SIDE.items()
        }
        cells = vectors.with_weights(
            materialize(vectors.build_rating_cells(ratings, entities))
        )
        get_tile_inputs = lazy_once(partial(TileSupply.of, cells))
        return cls(entities, cells, get_tile_inputs, stats, *global_stats, k, alpha)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "CollaborativeModel":
        store = Store.holding(spark, folder, MODEL_KIND)
        entities = {side: store.read(f"{side}s") for side in SIDES}
        cells = store.read("cells")
        user_packs = store.read("user_packs")
        if "rating" in user_packs.columns:
            cells = vectors.with_weights(cells)
            get_tile_inputs = partial(
                TileSupply, user_packs, user_packs, store.read("item_packs")
            )
        else:
            # The older format stores weights, not centres and norms; rebuild from the entity tables.
            cells = vectors.with_weights(
                vectors.build_rating_cells(project_ratings(cells), entities)
            )
            get_tile_inputs = partial(TileSupply.of, cells)
        return cls(
            entities=entities,
            cells=cells,
            supply=lazy_once(get_tile_inputs),
            shapes={
                side: SideStats(**stats)
                for side, stats in store.facts["shapes"].items()
            },
            id_maps={
                side: store.read(f"{side}_map") for side in store.facts["id_maps"]
            },
            **{name: store.facts[name] for name in PARAMETERS},
        )

    def save(self, folder: str, even_if_empty: bool = False, **extra_metadata) -> None:
        """Save to `folder`. Any existing model remains active until the write completes."""
        store = Store(self.cells.sparkSession, folder)
        if store.facts.get("n_ratings") and not (self.n_ratings or even_if_empty):
            raise ValueError(
                f"A model without ratings must not replace the one in {folder}."
            )
        tables = {
            "cells": self.cells.drop(*vectors.WEIGHT_COLUMNS),
            "user_packs": self.supply().raters,
            "item_packs": self.supply().ballots,
            **{f"{side}s": table for side, table in self.entities.items()},
            **{f"{side}_map": table for side, table in self.id_maps.items()},
        }
        metadata = {
            "kind": MODEL_KIND,
            "shapes": {side: asdict(stats) for side, stats in self.shapes.items()},
            "id_maps": list(self.id_maps),
            **{name: getattr(self, name) for name in PARAMETERS},
        }
        store.commit(tables, facts={**extra_metadata, **metadata})

    def item_similarities(self, n_buckets: int = 1) -> DataFrame:
        """Return item similarity lists with `item_id`, `neighbor_id` and list length as `load`."""
        lists = compute_similarity_lists(self.profiles(ITEM), self.tile_size, n_buckets)
        renamed = lists.withColumnsRenamed(
            {"entity": "item_id", "neighbor": "neighbor_id"}
        )
        return renamed.withColumn("load", F.size("units").cast("bigint"))

    def with_histories(
        self,
        ratings: DataFrame,
        similarities: DataFrame,
        pruned: DataFrame | None = None,
    ) -> "CollaborativeModel":
        """Return an item-based model that scores unrated items from `ratings` and the fitted means.

        The stored `item_similarities` are filtered to the items in `ratings` before being sent to
        tiles, unless regrouping would shuffle more data than the filter saves. `pruned` is an
        optional subset of `similarities` that has all rows for those items and is cheaper to read.
        """
        ratings = project_ratings(ratings)
        counts = ratings.groupBy("user_id").agg(count("*").alias("user_count"))
        with_items = lookup_join_all(
            ratings, [(counts, "user_id"), (self.entities[ITEM], "item_id")]
        )
        voters = materialize(
            with_items.selectExpr(
                *RATING_KEY,
                "user_count",
                "rating - mean_rating AS item_residual",
                "hub_weights AS item_hub_weights",
            )
        )
        rated = materialize(voters.select("item_id").distinct())
        needed = (similarities if pruned is None else pruned).join(
            rated, "item_id", "left_semi"
        )
        count_tasks = (
            df.agg(zeroifnull(F.sum("load"))).first for df in (needed, similarities)
        )
        (n_needed,), (n_stored,) = run_concurrently(ratings.sparkSession, *count_tasks)
        if n_needed * REGROUPING_COST < n_stored:
            similarities = materialize(transpose_packs(needed))
        histories = pack_cells(voters, USER, ["item_residual"])
        packs = similarities.withColumn("swing", lit(0.0))
        tile_inputs = replace(self.supply(), histories=histories, similarities=packs)
        return replace(self, alpha=0.0, voters=voters, supply=lambda: tile_inputs)

    def profiles(self, side: str) -> RatingVectors:
        """Return the user or item rating vectors."""
        other = OPPOSITE_SIDE[side]
        common_columns = [
            f"{side}_id AS entity",
            f"{other}_id AS other",
            f"{other}_count AS group_size",
            f"{side}_hub_weights AS hub_weights",
        ]
        voters = self.cells if self.voters is None else self.voters
        return RatingVectors(
            entities=self.entities[side].withColumnRenamed(f"{side}_id", "entity"),
            cells=self.cells.selectExpr(*common_columns, f"{side}_weight AS weight"),
            voters=voters.selectExpr(*common_columns, f"{side}_residual AS residual"),
            giants=self.shapes[side].hubs,
            **asdict(self.shapes[other]),
            supply=self.supply if side == ITEM and self.voters is None else None,
        )

    def neighbors(
        self,
        pairs: DataFrame,
        sides: Sequence[str] = SIDES,
        k_values: Sequence[int] = (),
    ) -> DataFrame:
        """Find the nearest neighbours for each distinct pair.

        Adds `side`, `rank`, `neighbor_id`, `similarity` and the neighbour's `residual`. If given,
        `k_values` overrides `k`, and neighbours ranked between consecutive values may be
        pre-aggregated into a single row with an equivalent vote.
        """
        k = max(k_values, default=self.k)
        size = self.tile_size
        inputs = self.supply()
        loads = [
            (
                inputs.measures(USER).selectExpr("user_id", "load AS user_load"),
                "user_id",
            ),
            (
                inputs.measures(ITEM).selectExpr(
                    "item_id", "load AS item_load", "length"
                ),
                "item_id",
            ),
        ]
        queries = materialize(
            lookup_join_all(pairs.select(*RATING_KEY).distinct(), loads)
        )

        fits = greatest("user_load", "item_load") <= size.row_load
        if self.crowd_size is not None:
            fits &= col("length") <= self.crowd_size
        oversized = dict.fromkeys(sides, queries.filter(~fits))
        tasks = []
        if USER in sides and self.crowd_size is None and not oversized[USER].isEmpty():
            block_pairs, oversized[USER] = self._split_by_crowds(oversized[USER])
            tasks.append(
                partial(nearest_in_crowds, inputs, block_pairs, k, size, k_values)
            )
        # The bound-pruned search replicates the item's full vector for each user, so any
        # history that fits in a tile is scanned in full instead, regardless of its length.
        sizes = dict.fromkeys(SIDES, size)
        if self.vote_error is None:
            sizes[ITEM] = replace(size, candidates=max(size.candidates, size.row_load))
        search_fns = {
            side: partial(self._outside_tiles, k, sizes[side]) for side in sides
        }
        tasks += [
            partial(self._search, search_fns[side], oversized[side], side)
            for side in sides
        ]
        tile_task = partial(
            nearest_in_tiles, inputs, queries.filter(fits), sides, k, size, k_values
        )
        results = run_concurrently(pairs.sparkSession, tile_task, *tasks)
        neighbor_id = col("neighbor_id").cast(neighbor_id_type(queries, sides))
        parts = (
            df.withColumn("neighbor_id", neighbor_id)
            for df in results
            if df is not None
        )
        return reduce(DataFrame.unionByName, parts)

    def with_scores_by_count(
        self, pairs: DataFrame, k_values: Sequence[int], sides: Sequence[str] = SIDES
    ) -> DataFrame:
        """Add `user_scores` and `item_scores`: arrays with one score per value in `k_values`."""
        scores = (
            array(*(_side_score(side, i) for i in range(len(k_values)))).alias(
                f"{side}_scores"
            )
            for side in sides
        )
        return self._with_votes(pairs, k_values, sides).select(*pairs.columns, *scores)

    def with_side_scores(
        self, pairs: DataFrame, sides: Sequence[str] = SIDES
    ) -> DataFrame:
        """Add the unclipped `user_score` and `item_score` to user-item pairs."""
        scores = (_side_score(side).alias(f"{side}_score") for side in sides)
        return self._with_votes(pairs, [self.k], sides).select(*pairs.columns, *scores)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add `known` and `cf_score`: the unclipped blend, or neutral if either id is unknown."""
        sides = self.blended_sides
        scored = self._blended(self._with_votes(pairs, [self.k], sides), sides)
        return scored.select(*pairs.columns, "known", "cf_score")

    def explain(self, pairs: DataFrame) -> DataFrame:
        """Add `cf_score` and each side's offset from its mean, as `user_shift` and `item_shift`.

        Also adds `because_id`: the other item rated by the user with the largest positive
        contribution to the item-based score. Unknown pairs get zero offsets and a null `because_id`.
        """
        nearest = materialize(self.neighbors(pairs))
        neighbor = col("neighbor_id").try_cast(pairs.schema["item_id"].dataType)
        contrib = round_half_even(
            col("similarity") * col("residual"), CONTRIBUTION_DECIMALS
        )
        raises_item_score = (
            (col("side") == ITEM) & (col("similarity") > 0) & (contrib > 0)
        )
        reasons = (
            nearest.filter(raises_item_score & (neighbor != col("item_id")))
            .groupBy(*RATING_KEY)
            .agg(min_by(neighbor, struct(-contrib, neighbor)).alias("because_id"))
        )
        votes = aggregate_votes(nearest, RATING_KEY, SIDES, [self.k]).join(
            reasons, RATING_KEY, "left"
        )
        offsets = (
            f"if(known, zeroifnull({side}_shifts[0]), 0) AS {side}_shift"
            for side in SIDES
        )
        return self._blended(self._with_standings(pairs, votes), SIDES).selectExpr(
            *pairs.columns,
            "cf_score",
            *offsets,
            "if(known, because_id, NULL) AS because_id",
        )

    def described(self, df: DataFrame, side: str) -> DataFrame:
        """Add the user or item columns needed for tiling: `{side}_mean`, `{side}_known` and `load`.

        Also adds `{side}_swing`, the largest offset its ratings can contribute to a mean, and
        `{side}_potential`. The sum of a known pair's two potentials is an upper bound on its score.
        """
        stats = self.supply().measures(side).drop("length")
        lookup = self._standing(side).join(stats, f"{side}_id", "full")
        side_weight = self.alpha if side == USER else 1 - self.alpha
        upper_bound = blend(side_weight, f"{side}_mean", zeroifnull("swing"))
        return self._with_defaults(
            lookup_join(df, lookup, f"{side}_id", "left"), side
        ).select(
            *df.columns,
            f"{side}_mean",
            f"{side}_known",
            zeroifnull("load").alias("load"),
            zeroifnull("swing").alias(f"{side}_swing"),
            upper_bound.alias(f"{side}_potential"),
        )

    @property
    def blended_sides(self) -> tuple[str, ...]:
        """The sides with nonzero weight in the blend."""
        return {1: (USER,), 0: (ITEM,)}.get(self.alpha, SIDES)

    @property
    def hubs(self) -> list:
        """Hot keys: the few items with so many raters that they are excluded from joins."""
        return self.shapes[ITEM].hubs

    @property
    def histories(self) -> DataFrame:
        """The rating histories of the users being scored, with the columns each side needs."""
        if self.voters is None:
            return self.cells
        return self.voters.withColumn("user_weight", lit(0.0))

    def _standing(self, side: str) -> DataFrame:
        """Return `{side}_mean` and `{side}_known` for each id known to the model."""
        means = self.entities[side].selectExpr(
            f"{side}_id", f"mean_rating AS {side}_mean"
        )
        if side in self.id_maps:
            means = (
                self.id_maps[side]
                .select(f"{side}_id")
                .join(means, f"{side}_id", "left")
            )
        return means.withColumn(f"{side}_known", lit(True))

    def _with_defaults(self, df: DataFrame, side: str) -> DataFrame:
        """Fill nulls in `{side}_mean` and `{side}_known` with their defaults."""
        defaults = {
            f"{side}_mean": self.mean_rating,
            f"{side}_known": side not in self.id_maps,
        }
        return df.withColumns(
            {c: coalesce(c, lit(value)) for c, value in defaults.items()}
        )

    def _with_votes(
        self, pairs: DataFrame, k_values: Sequence[int], sides: Sequence[str]
    ) -> DataFrame:
        """Materialize the pairs with each id's mean and known flag, and the vote offsets."""
        votes = aggregate_votes(
            self.neighbors(pairs, sides, k_values), RATING_KEY, sides, k_values
        )
        return self._with_standings(pairs, votes)

    def _with_standings(self, pairs: DataFrame, votes: DataFrame) -> DataFrame:
        mean_lookups = ((self._standing(side), f"{side}_id") for side in SIDES)
        joined = lookup_join_all(
            pairs, [(materialize(votes), RATING_KEY), *mean_lookups], "left"
        )
        return reduce(self._with_defaults, SIDES, materialize(joined))

    def _blended(self, df: DataFrame, sides: Sequence[str]) -> DataFrame:
        known = col("user_known") & col("item_known")
        score = blend(self.alpha, _side_score(sides[0]), _side_score(sides[-1]))
        cf_score = when(known, score).otherwise(NEUTRAL_RATING)
        return df.withColumns({"known": known, "cf_score": cf_score})

    def _split_by_crowds(self, pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split pairs into those eligible for `nearest_in_crowds` and the rest.

        A user who rated a hub other than the target item overlaps with many of the item's raters.
        Those pairs use the bound-pruned search, which skips most of the raters.
        """
        size = self.tile_size
        hub_cells = self.cells.filter(
            col("item_id").isin(self.hubs) & (col("user_weight") != 0)
        )
        hubs = hub_cells.groupBy("user_id").agg(collect_set("item_id").alias("hubs"))
        eligible = (
            (col("user_load") <= size.row_load)
            & (col("item_load") <= MAX_CROWD_BLOCKS * size.load)
            & coalesce(forall("hubs", lambda hub: hub == col("item_id")), lit(True))
        )
        flagged = pairs.join(hubs, "user_id", "left").select(
            *pairs.columns, eligible.alias("suits")
        )
        flagged = materialize(flagged)
        return flagged.filter("suits"), flagged.filter("NOT suits")

    def _outside_tiles(
        self, k: int, size: TileSize, rating_vectors: RatingVectors, targets: DataFrame
    ) -> DataFrame:
        if self.vote_error is None:
            return find_nearest_voters(rating_vectors, targets, k, size)
        approx = approx_nearest_voters(
            rating_vectors, targets, k, size, self.vote_error
        )
        if approx.unanswered.isEmpty():
            return approx.voters
        exact = find_nearest_voters(rating_vectors, approx.unanswered, k, size)
        return approx.voters.unionByName(exact)

    def _search(
        self,
        search: Callable[[RatingVectors, DataFrame], DataFrame],
        pairs: DataFrame,
        side: str,
    ) -> DataFrame | None:
        """Find one side's neighbours using `search`, or return None if `pairs` is empty."""
        if pairs.isEmpty():
            return None
        names = {"entity": f"{side}_id", "other": f"{OPPOSITE_SIDE[side]}_id"}
        nearest = search(
            self.profiles(side), pairs.select(*names.values()).toDF(*names)
        )
        renamed = nearest.withColumnsRenamed({**names, "neighbor": "neighbor_id"})
        return renamed.withColumn("side", lit(side))


def _side_score(side: str, k_index: int = 0) -> Column:
    return expr(f"{side}_mean + zeroifnull({side}_shifts[{k_index}])")
