"""Partition the item catalogue and score batches of user queries against each partition.

Scoring an item requires all ratings from all its raters, so items cost far more to shuffle than
users. The catalogue is therefore split into partitions of bounded load, called *panels*. A task
indexes one panel once, then processes the queries routed to it in batches. A panel with many
queries has several replicas, called *lanes*.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    sequence,
)

from ratecraft.operators.joins import lookup_join
from ratecraft.operators.ordering import SortOrder, with_exclusive_prefix_sum
from ratecraft.operators.tiles import (
    MIN_QUERIES_PER_TILE,
    TILES_PER_CORE,
    StreamKernel,
    Tiling,
    hash_to_block,
)
from ratecraft.runtime import estimate_task_count

# Processing this many queries takes longer than shuffling and indexing their panel.
VISITORS_PER_BATCH = 16_384
# Each query-panel pair carries a user's history and model, so this many shuffle a few gigabytes.
VISITS_PER_PASS = 8_000_000


@dataclass(frozen=True)
class PanelSize:
    """The maximum number of `items` per panel and queries (`visitors`) per lane."""

    items: int = 32_768
    visitors: int = 2_000_000


@dataclass(frozen=True)
class Panels:
    """Materialized `items`, each with its `panel` id and cumulative load offset (`place`)."""

    items: DataFrame
    count: int
    size: PanelSize

    @classmethod
    def cut(
        cls, candidates: DataFrame, order: SortOrder, size: PanelSize, load: int
    ) -> "Panels":
        """Partition candidates by `order` into balanced panels, each capped at roughly `load`."""
        effective_load = greatest("load", lit(max(load // size.items, 1)))
        with_offsets, total_load = with_exclusive_prefix_sum(
            candidates.withColumn("bulk", effective_load), "bulk", order, "place"
        )
        n_panels = max(math.ceil(total_load / load), 1)
        panel = expr(f"place DIV {max(math.ceil(total_load / n_panels), 1)}")
        return cls(with_offsets.withColumn("panel", panel).drop("bulk"), n_panels, size)

    def passes(self, n_queries: int) -> Iterator["Panels"]:
        """Yield batches of panels, sized to bound the shuffle of `n_queries` to every panel."""
        panels_per_pass = max(VISITS_PER_PASS // max(n_queries, 1), 1)
        for start in range(0, self.count, panels_per_pass):
            n_panels = min(panels_per_pass, self.count - start)
            items = self.items.withColumn("panel", col("panel") - start)
            yield Panels(
                items.filter(col("panel").between(0, n_panels - 1)), n_panels, self.size
            )

    def all_visits(self, queries: DataFrame) -> DataFrame:
        """Return the Cartesian product of `query_id` and `panel`."""
        panel = explode(sequence(lit(0), lit(self.count - 1).cast("bigint")))
        return queries.select("query_id", panel.alias("panel"))

    def receive(
        self,
        queries: DataFrame,
        visits: DataFrame,
        exclusions: DataFrame,
        add_tables: Callable[[Tiling], Tiling],
        kernel: StreamKernel,
        schema: str,
    ) -> DataFrame:
        """Run `kernel` on each lane's queries, panel "candidates" and tables from `add_tables`.

        Each query row gains an `excluded` column listing its exclusions among the panel's items.
        `visits` routes queries to panels and may contain duplicates.
        """
        spark = queries.sparkSession
        n_lanes = self._lane_count(queries.count(), estimate_task_count(spark))
        first_tile = col("panel") * n_lanes
        panel_exclusions = lookup_join(
            exclusions, self.items["candidate_id", "panel"], "candidate_id"
        )
        routed_queries = (
            visits.unionByName(panel_exclusions, allowMissingColumns=True)
            .groupBy("query_id", "panel")
            .agg(
                collect_set("candidate_id").alias("excluded"),
                bool_or(isnull("candidate_id")).alias("visits"),
            )
            .filter("visits")
            .join(queries, "query_id")
            .withColumns(
                {
                    "cell": lit(0),
                    "tile": first_tile + hash_to_block("query_id", n_lanes),
                }
            )
            .drop("panel", "visits")
        )
        candidates = self.items.withColumnRenamed("panel", "tile").withColumn(
            "cell", lit(0)
        )
        panel_tiling = add_tables(
            Tiling({"candidates": candidates}, estimate_task_count(spark, self.count))
        )
        lane_tiles = expr(
            f"explode(sequence(tile * {n_lanes}, (tile + 1) * {n_lanes} - 1))"
        )
        tables = {
            name: df.withColumn("tile", lane_tiles)
            for name, df in panel_tiling.tables.items()
        }
        tiling = Tiling(tables, estimate_task_count(spark, self.count * n_lanes))
        return tiling.stream(routed_queries, kernel, schema)

    def _lane_count(self, n_queries: int, n_cores: int) -> int:
        """Return the number of lanes per panel, adding extra lanes if cores would otherwise idle."""
        lanes_for_parallelism = min(
            math.ceil(n_cores / self.count), n_queries // MIN_QUERIES_PER_TILE
        )
        lanes_for_balance = math.ceil(TILES_PER_CORE * n_cores / self.count)
        min_lanes = math.ceil(n_queries / self.size.visitors)
        return max(
            1,
            min_lanes,
            lanes_for_parallelism,
            min(lanes_for_balance, n_queries // VISITORS_PER_BATCH),
        )
