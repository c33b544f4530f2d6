"""Route each user to the item panels that must be scored for an exact top-k result.

A score is a baseline from means and content, plus neighbour votes. A vote needs a two-hop path from
one of the user's items to the candidate through a shared rater, so for most of a large catalogue
votes are zero or come only from hubs. Each user is therefore routed to the panels linked by such a
path, and to those whose baseline plus the small hub contribution could improve their top-k. Both
sets are found without a cross join of users and panels.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    flatten,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from ratecraft.functions.voting import SIMILARITY_SCALE
from ratecraft.operators.joins import lookup_join
from ratecraft.operators.ordering import top_k
from ratecraft.runtime import materialize

CATCH_ALL_BUCKET = -1
PANELS_PER_WORD = 64
# A user's `stance` indexes an item's `lifts` to bound the vote from its unlinked raters. Each hub
# adds two more values, for users who rated only that hub: above or below their own mean.
NO_HUB, ANY_HUBS = 0, 1
# Hub weights below NO_WEIGHT are numerical noise. At or above CLEAR_WEIGHT, rounding similarities
# can only reorder raters whose own weights are within WEIGHT_TOLERANCE of each other.
NO_WEIGHT, CLEAR_WEIGHT = 1e-12, 1e-3
WEIGHT_TOLERANCE = 2 / SIMILARITY_SCALE / CLEAR_WEIGHT


class RoutingBuckets(NamedTuple):
    """Bucket arrays for queries and candidates, both starting with `CATCH_ALL_BUCKET`.

    `of_candidate` lists the ids (`shelf`) of a candidate's buckets. `of_query` lists structs of
    `shelf` and `reach`. Every candidate must belong to at least one of the query's buckets whose
    `reach` gives a valid upper bound for it.
    """

    of_query: Column
    of_candidate: Column


def single_routing_bucket() -> RoutingBuckets:
    bucket = lit(CATCH_ALL_BUCKET).alias("shelf")
    return RoutingBuckets(array(struct(bucket, lit(0.0).alias("reach"))), array(bucket))


def with_histories(
    df: DataFrame, users: DataFrame, ratings: DataFrame, hubs: Sequence
) -> DataFrame:
    """Add the rating histories of `users` to `df`. Each history must fit in a single row.

    Histories are the arrays `rated`, `user_weight` and `item_residual`, sorted by item id. Also
    adds `hub_swing`, the most that the user's rated hubs can shift an item's mean, and `stance`,
    the user's index into an item's `lifts`.
    """
    hub_position = array_position(lit(list(hubs)), col("item_id")) if hubs else lit(0)
    abs_hub_weight = when(hub_position > 0, F.abs("user_weight")).otherwise(0.0)
    hub_lift_index = 2 * hub_position + (col("user_weight") < 0).cast("int")
    single_hub_index = F.max(when(abs_hub_weight >= CLEAR_WEIGHT, hub_lift_index))
    n_hubs = count_if(abs_hub_weight > NO_WEIGHT)
    lift_index = when(n_hubs == 0, NO_HUB).when(n_hubs == 1, single_hub_index)
    sorted_history = sort_array(
        collect_list(struct("item_id", "user_weight", "item_residual"))
    )
    histories = (
        lookup_join(ratings, users.select("user_id").distinct(), "user_id", "left_semi")
        .groupBy("user_id")
        .agg(
            sorted_history.alias("history"),
            F.max(when(hub_position > 0, F.abs("item_residual"))).alias("hub_swing"),
            coalesce(lift_index, lit(ANY_HUBS)).alias("stance"),
        )
    )
    return lookup_join(df, histories, "user_id", "left").selectExpr(
        *df.columns,
        "coalesce(history.item_id, array()) AS rated",
        "coalesce(history.user_weight, array()) AS user_weight",
        "coalesce(history.item_residual, array()) AS item_residual",
        "zeroifnull(hub_swing) AS hub_swing",
        f"coalesce(stance, {NO_HUB}) AS stance",
    )


def with_lifts(items: DataFrame, cells: DataFrame, n_hubs: int, k: int) -> DataFrame:
    """Add `lifts`: per `stance`, the most that an item's raters can shift an unlinked user's mean.

    For a user with a single hub, similarity to each rater is proportional to the rater's weight
    for that hub. All such users therefore share the same neighbours and shift, up to rounding.
    `ANY_HUBS` falls back to `item_swing`, which also covers all higher indices when `n_hubs` is 0.
    """
    default_bounds = array(lit(0.0), "item_swing")
    if not n_hubs:
        return items.withColumn("lifts", default_bounds)
    signed_weights = flatten(
        transform("user_hub_weights", lambda weight: array(weight, -weight))
    )
    raters = lookup_join(cells, items["item_id", "item_swing"], "item_id").select(
        "item_id",
        "item_swing",
        "item_count",
        "user_residual",
        posexplode(signed_weights),
    )
    group_keys = ["item_id", "pos"]
    hub_weight = col("col")
    max_shift = col("item_swing")
    top_raters = top_k(raters, group_keys, [hub_weight.desc()], k)
    # A rater at the top-k cutoff could be replaced by any other with the same similarity.
    is_at_cutoff = (
        hub_weight
        <= F.min(hub_weight).over(Window.partitionBy(*group_keys)) + WEIGHT_TOLERANCE
    )
    contribution = when(
        is_at_cutoff & (col("item_count") > k), F.abs(hub_weight) * max_shift
    )
    total_weight = F.sum(F.abs(hub_weight))
    rounding_margin = 4 * k * WEIGHT_TOLERANCE * F.max(max_shift)
    lift = when(
        total_weight > 0,
        least((F.sum("pull") + rounding_margin) / total_weight, F.max(max_shift)),
    )
    lifts = (
        top_raters.withColumn(
            "pull", contribution.otherwise(hub_weight * col("user_residual"))
        )
        .groupBy(*group_keys)
        .agg(lift.otherwise(0.0).alias("lift"))
        .groupBy("item_id")
        .agg(expr("sort_array(collect_list(struct(pos, lift))).lift AS lifts"))
    )
    hub_bounds = coalesce("lifts", lit([0.0] * 2 * n_hubs))
    return items.join(lifts, "item_id", "left").withColumn(
        "lifts", concat(default_bounds, hub_bounds)
    )


def linked_visits(
    queries: DataFrame, items: DataFrame, cells: DataFrame, hubs: Sequence
) -> DataFrame:
    """Return (`query_id`, `panel`) pairs where a panel item shares a rater with a `rated` item.

    Panel sets are propagated as bitmaps: from items to their raters, then to those raters' other
    items, and finally to the users who rated them. Propagation skips intermediate hub items.
    """

    def propagate_bitmaps(
        bitmaps: DataFrame, edges: DataFrame, source: str, target: str
    ) -> DataFrame:
        joined = lookup_join(edges.select(source, target), bitmaps, source)
        return joined.groupBy(target, "word").agg(bit_or("bits").alias("bits"))

    is_non_hub = ~col("item_id").isin(list(hubs))
    initial_bitmaps = items.selectExpr(
        "item_id",
        f"panel DIV {PANELS_PER_WORD} AS word",
        f"shiftleft(1L, int(panel % {PANELS_PER_WORD})) AS bits",
    )
    rater_bitmaps = materialize(
        propagate_bitmaps(initial_bitmaps, cells, "item_id", "user_id")
    )
    item_bitmaps = materialize(
        propagate_bitmaps(rater_bitmaps, cells.filter(is_non_hub), "user_id", "item_id")
    )
    rated = queries.select("query_id", explode("rated").alias("item_id")).filter(
        is_non_hub
    )
    set_bits = (
        f"filter(sequence(0, {PANELS_PER_WORD - 1}), bit -> bit_get(bits, bit) = 1)"
    )
    return (
        propagate_bitmaps(item_bitmaps, rated, "item_id", "query_id")
        .selectExpr("query_id", "word", f"explode({set_bits}) AS bit")
        .selectExpr("query_id", f"word * {PANELS_PER_WORD} + bit AS panel")
    )


def promising_visits(
    queries: DataFrame, items: DataFrame, shelves: RoutingBuckets, can_improve: Column
) -> DataFrame:
    """Return (`query_id`, `panel`) pairs with a `band` and bucket that could improve the top-k.

    `band` is a low-cardinality struct. The `can_improve` predicate may reference it, the query's
    columns and a bucket's `reach`. A query's specific buckets are used only when the catch-all
    bucket has been pruned for that band.
    """
    routes = items.select("band", explode(shelves.of_candidate).alias("shelf"), "panel")
    routes = materialize(routes.distinct())
    band_type = routes.schema["band"].dataType.simpleString()
    bands = (
        struct(*map(lit, band))
        for (band,) in routes.select("band").distinct().collect()
    )
    query_buckets = (
        queries.withColumn("shelves", shelves.of_query)
        .selectExpr(
            "* EXCEPT (shelves)", "shelves[0].reach AS general_reach", "inline(shelves)"
        )
        .withColumn("band", explode(array(*bands).cast(f"array<{band_type}>")))
        .filter(can_improve)
        .withColumn("reach", col("general_reach"))
        .filter((col("shelf") == CATCH_ALL_BUCKET) | ~can_improve)
    )
    query_buckets = materialize(query_buckets.select("query_id", "band", "shelf"))
    return lookup_join(query_buckets, routes, ["band", "shelf"]).select(
        "query_id", "panel"
    )
