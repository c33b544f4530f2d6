"""Cosine similarity of mean-centred rating vectors.

These operators work for both users and items. `entity` identifies a vector and `other` one of its
dimensions: for user similarity, the entity is a user and `other` is an item they rated.
A *group* is the set of entities that share a value of `other`.

Vectors overlap only within groups, so dot products are computed with a join on `other`. That join
is quadratic in group size, so the few largest groups, the *hubs*, are excluded from it. Instead,
each entity stores its hub weights in a short array, and their contribution to a dot product is
computed with column arithmetic.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    asc,
    col,
    collect_list,
    count,
    desc,
    expr,
    greatest,
    inline,
    least,
    map_from_entries,
    map_keys,
    rint,
    struct,
)

from ratecraft.functions.scores import SIMILARITY_DECIMALS, round_half_even
from ratecraft.functions.voting import SIMILARITY_SCALE
from ratecraft.operators.joins import (
    join_partitioned_by_left_id,
    join_groups,
    self_join_groups,
    lane_count,
    lookup_join,
    lookup_join_all,
)
from ratecraft.operators.tile_similarities import compute_tiled_similarity_lists
from ratecraft.operators.tile_votes import TileSupply
from ratecraft.operators.tiles import TileSize
from ratecraft.operators.vectors import ITEM
from ratecraft.runtime import materialize, estimate_task_count

PRODUCTS_PER_TASK = 2_000_000
MAX_FOLDED_CELLS = 256


@dataclass(frozen=True)
class RatingVectors:
    """The rating vectors of all users, or of all items.

    Attributes:
        entities: `entity`, `n_ratings`, `mean_rating`, `hub_weights`.
        cells: `entity`, `other`, `weight` (the L2-normalised residual),
            `group_size`, `hub_weights`.
        voters: The ratings used for prediction; like `cells`, with `residual` instead of `weight`.
        hubs: The value of `other` for each position in `hub_weights`.
        giants: The entities with the most ratings, which are the hubs of the opposite side.
        n_products: The sum of squared group sizes, excluding hubs.
        n_hub_products: The sum of squared hub group sizes.
        supply: For item vectors, a callable that returns their ratings as tile input.
    """

    entities: DataFrame
    cells: DataFrame
    voters: DataFrame
    hubs: Sequence
    giants: Sequence
    n_products: float
    n_hub_products: float
    supply: Callable[[], TileSupply] | None = None

    @property
    def at_hub(self) -> Column:
        return col("other").isin(list(self.hubs))

    @property
    def sparse_cells(self) -> DataFrame:
        """The non-zero cells that are not covered by `hub_weights`."""
        return self.cells.filter(~self.at_hub & (col("weight") != 0))

    @property
    def hub_dot(self) -> Column:
        """The hub contribution to the dot product of `entity` and `neighbor`."""
        terms = (
            f"hub_weights[{i}] * neighbor_hub_weights[{i}]"
            for i in range(len(self.hubs))
        )
        return expr(" + ".join(terms) or "0D")

    def tasks(self, with_hubs: bool = False) -> int:
        """Estimate the number of tasks for a join within groups."""
        total_products = self.n_products + (self.n_hub_products if with_hubs else 0)
        return estimate_task_count(
            self.cells.sparkSession, total_products, PRODUCTS_PER_TASK
        )


def round_cosine(dot: Column) -> Column:
    """Round a cosine similarity so floating-point noise cannot break ties or count as a vote."""
    return round_half_even(dot, SIMILARITY_DECIMALS)


def by_similarity() -> list[Column]:
    """Return sort keys for descending similarity, with ties broken by ascending neighbour id."""
    return [desc("similarity"), asc("neighbor")]


def rename_as_neighbors(rows: DataFrame) -> DataFrame:
    """Rename an entity's columns for the right side of a self-join."""
    return rows.withColumnsRenamed(
        {
            "entity": "neighbor",
            "weight": "neighbor_weight",
            "hub_weights": "neighbor_hub_weights",
        }
    )


def join_weight_products(
    left: DataFrame, right: DataFrame, n_tasks: int, keys: Sequence[str] = ("other",)
) -> DataFrame:
    """Join cells in the same group and add the `product` of their weights."""

    def with_group_sizes(cells: DataFrame) -> DataFrame:
        cells = cells.withColumnRenamed("group_size", "left_size")
        return cells.withColumn("right_size", col("left_size"))

    matched = join_groups(
        with_group_sizes(left),
        with_group_sizes(rename_as_neighbors(right)),
        keys,
        ("entity", "neighbor"),
        n_tasks,
    )
    return matched.withColumn("product", col("weight") * col("neighbor_weight"))


def compute_similarity_table(vectors: RatingVectors) -> DataFrame:
    """Compute `n_common` and `similarity` for each pair `entity < neighbor` that shares a group."""
    cells = vectors.cells.select("entity", "other", "weight", "group_size")
    id_cols = ("entity", "neighbor")
    n_tasks = vectors.tasks(with_hubs=True)
    matched = self_join_groups(
        cells, rename_as_neighbors(cells), ["other"], id_cols, n_tasks
    )
    dot = F.sum(col("weight") * col("neighbor_weight"))
    return matched.groupBy(
        least(*id_cols).alias("entity"), greatest(*id_cols).alias("neighbor")
    ).agg(count("*").alias("n_common"), round_cosine(dot).alias("similarity"))


def compute_similarity_lists(
    vectors: RatingVectors,
    size: TileSize = TileSize(),
    n_buckets: int = 1,
    k: int | None = None,
) -> DataFrame:
    """Compute all non-zero similarities in both directions, with one row per `entity` and `lane`.

    Each row has the parallel arrays `neighbor` and `units` (similarity times `SIMILARITY_SCALE`).
    Single-lane items are processed in tiles, each within one of `n_buckets` id hash buckets.
    If `k` is set, entries outside an entity's top `k` positive similarities may be omitted.
    """
    if vectors.supply is None:
        return _similarity_lists_via_joins(
            vectors.cells, vectors.cells, vectors.tasks(with_hubs=True)
        )
    tile_inputs = vectors.supply()
    items = materialize(tile_inputs.measures(ITEM).select("item_id", "load"))
    fits_in_tile = (lane_count(col("load")) == 1) & (col("load") <= size.row_load)
    tiled_lists = compute_tiled_similarity_lists(
        tile_inputs, items.filter(fits_in_tile), size, n_buckets, k
    )
    oversized_items = items.filter(~fits_in_tile).withColumnRenamed("item_id", "entity")
    if not (load := oversized_items.agg(F.sum("load")).first()[0]):
        return tiled_lists
    query_cells = lookup_join(
        vectors.cells, materialize(oversized_items), "entity", "left_semi"
    )
    n_tasks = estimate_task_count(items.sparkSession, load, PRODUCTS_PER_TASK)
    return tiled_lists.unionByName(
        _similarity_lists_via_joins(query_cells, vectors.cells, n_tasks)
    )


def _similarity_lists_via_joins(
    asking: DataFrame, candidate_cells: DataFrame, n_tasks: int
) -> DataFrame:
    columns = (
        "entity",
        "other",
        "weight",
        "group_size AS left_size",
        "group_size AS right_size",
    )
    left, right = (
        cells.filter("weight != 0").selectExpr(*columns)
        for cells in (asking, candidate_cells)
    )
    dot = F.sum(col("weight") * col("neighbor_weight"))
    return (
        join_partitioned_by_left_id(
            left, rename_as_neighbors(right), ["other"], ("entity", "neighbor"), n_tasks
        )
        .groupBy("entity", "lane", "neighbor")
        .agg(rint(round_cosine(dot) * SIMILARITY_SCALE).cast("int").alias("units"))
        .filter("units != 0 AND entity != neighbor")
        .groupBy("entity", "lane")
        .agg(collect_list(struct("neighbor", "units")).alias("entries"))
        .select("entity", "lane", "entries.neighbor", "entries.units")
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each row twice: once unchanged and once with `entity` and `neighbor` swapped."""
    directed_pairs = array(
        struct("entity", "neighbor"),
        struct(col("neighbor").alias("entity"), col("entity").alias("neighbor")),
    )
    value_cols = [name for name in pairs.columns if name not in ("entity", "neighbor")]
    return pairs.select(inline(directed_pairs), *value_cols)


def with_pair_similarity(vectors: RatingVectors, pairs: DataFrame) -> DataFrame:
    """Add `similarity` to distinct rows whose `entity` and `neighbor` share a group.

    The shorter vector is packed into a map and joined to the longer one. If the longer vector has
    more than `MAX_FOLDED_CELLS` cells, each cell of the shorter one is looked up in it instead.
    """
    lengths = vectors.entities.select("entity", "n_ratings")
    neighbor_lengths = lengths.toDF("neighbor", "neighbor_n_ratings")
    with_lengths = lookup_join_all(
        pairs, [(lengths, "entity"), (neighbor_lengths, "neighbor")]
    )
    oriented_pairs = materialize(
        with_lengths.selectExpr(
            *pairs.columns,
            "if(n_ratings <= neighbor_n_ratings, entity, neighbor) AS shorter",
            "if(n_ratings <= neighbor_n_ratings, neighbor, entity) AS longer",
            f"greatest(n_ratings, neighbor_n_ratings) <= {MAX_FOLDED_CELLS} AS folds",
        )
    )
    cells = vectors.cells.select("entity", "other", "weight")
    packable_cells = lookup_join(
        cells, lengths.filter(col("n_ratings") <= MAX_FOLDED_CELLS), "entity"
    )
    dot_products = _dot_products_from_packed(
        packable_cells, oriented_pairs.filter("folds"), pairs.columns, vectors.tasks()
    )
    if not (oversized_pairs := oriented_pairs.filter("NOT folds")).isEmpty():
        dot_products = dot_products.unionByName(
            _dot_products_from_exploded(
                cells, oversized_pairs, pairs.columns, vectors.tasks()
            )
        )
    return dot_products.select(
        *pairs.columns, round_cosine(col("dot")).alias("similarity")
    )


def _dot_products_from_packed(
    cells: DataFrame, oriented_pairs: DataFrame, keys: Sequence[str], n_tasks: int
) -> DataFrame:
    vectors = materialize(
        cells.filter("other IS NOT NULL")
        .repartition(n_tasks, "entity")
        .groupBy("entity", "other")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("entity")
        .agg(map_from_entries(collect_list(struct("other", "weight"))).alias("vector"))
    )
    lookups = [
        (vectors.toDF(side, f"{side}_vector"), side) for side in ("shorter", "longer")
    ]
    common_keys = array_intersect(map_keys("shorter_vector"), map_keys("longer_vector"))
    dot = "aggregate(common, 0D, (dot, id) -> dot + shorter_vector[id] * longer_vector[id]) AS dot"
    joined = lookup_join_all(oriented_pairs, lookups).withColumn("common", common_keys)
    return joined.filter("size(common) > 0").selectExpr(*keys, dot)


def _dot_products_from_exploded(
    cells: DataFrame, oriented_pairs: DataFrame, keys: Sequence[str], n_tasks: int
) -> DataFrame:
    oriented_pairs = oriented_pairs.repartition(n_tasks, "entity", "neighbor")
    shorter_cells = lookup_join(
        oriented_pairs, cells.toDF("shorter", "other", "weight"), "shorter"
    )
    return (
        lookup_join(
            shorter_cells,
            cells.toDF("longer", "other", "longer_weight"),
            ["longer", "other"],
        )
        .groupBy(*keys)
        .agg(F.sum(col("weight") * col("longer_weight")).alias("dot"))
    )
