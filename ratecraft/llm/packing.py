"""Sequence packing for training data. Only documents longer than one sequence are split.

Chunks are sorted by length and assigned round-robin to bounded-size shards, so all shards have a
similar length distribution. Each shard is bin-packed by an island-model genetic algorithm whose
islands run in parallel tasks. After each epoch the populations are materialized, and a shuffle
migrates each island's elites to the next island. The optimization uses only chunk lengths.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    explode_outer,
    flatten,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    struct,
    substr,
    transform,
)

from ratecraft.llm.bin_evolution import Island
from ratecraft.llm.columns import let, with_fields
from ratecraft.operators.ordering import number_rows
from ratecraft.runtime import materialize, estimate_task_count

ID_BYTES = 4
ISLANDS_PER_TASK = 256
ISLANDS_SCHEMA = "shard bigint, island int, packings array<binary>, cost array<bigint>"


@dataclass(frozen=True)
class EvolutionConfig:
    """Settings for the island-model genetic algorithm that packs each shard.

    Attributes:
        population: Number of candidate packings retained per island.
        n_children: Number of offspring generated per island in each epoch.
        n_elites: Number of top packings migrated to the next island between epochs.
    """

    n_islands: int = 3
    population: int = 4
    n_epochs: int = 3
    n_children: int = 10
    n_elites: int = 1
    seed: int = 0

    def __post_init__(self):
        if min(self.n_islands, self.population, self.n_epochs) < 1:
            raise ValueError(
                "There must be at least one island, one packing and one epoch."
            )

    def run_epoch(
        self, epoch: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Evolve each island's `packings` for one epoch, initializing the population if empty."""
        for row in (row for batch in batches for row in batch.to_struct_array()):
            seed = self.seed, epoch, row["shard"].as_py(), row["island"].as_py()
            island = Island(
                row["length"].values.to_numpy(), row["capacity"].as_py(), seed
            )
            candidates = [
                np.frombuffer(packing, np.int32) for packing in row["packings"].as_py()
            ]
            parents = candidates or island.founders(self.population)
            packings = island.evolve(parents, self.population, self.n_children)
            yield pa.record_batch(
                {
                    "shard": [row["shard"]],
                    "island": [row["island"]],
                    "packings": [[packing.tobytes() for packing in packings]],
                    "cost": [island.cost(packings[0])],
                }
            )

    def migrate(self, islands_df: DataFrame) -> DataFrame:
        """Merge each island's elites into the next island's `packings`, using a ring topology."""
        next_island = (col("island") + 1) % self.n_islands
        elites_df = islands_df.select(
            "shard", next_island, F.slice("packings", 1, self.n_elites)
        )
        distinct_packings = sort_array(
            array_distinct(flatten(collect_list("packings")))
        )
        combined_df = islands_df.select("shard", "island", "packings").union(elites_df)
        return combined_df.groupBy("shard", "island").agg(
            distinct_packings.alias("packings")
        )


@dataclass(frozen=True)
class SequencePacker:
    """Packs chunks into sequences of at most `capacity` tokens, in shards of up to `shard_size`."""

    capacity: int = 4096
    shard_size: int = 4096
    evolution: EvolutionConfig = EvolutionConfig()

    def cut(self, docs_df: DataFrame, token_ids: Column, end_id: int) -> DataFrame:
        """Append `end_id` to each document's binary `token_ids` and split into one row per chunk.

        Adds or replaces `piece` (zero-based), `start`, `length` and the chunk's `ids`. Every chunk
        but a document's last fills a sequence. Null or empty IDs produce one chunk of length 1.
        """

        def split_into_chunks(all_ids: Column) -> Column:
            n_tokens = (F.length(all_ids) / ID_BYTES).cast("bigint")

            def build_chunk(start: Column, index: Column) -> Column:
                length = least(n_tokens - start, lit(self.capacity))
                chunk_ids = substr(all_ids, start * ID_BYTES + 1, length * ID_BYTES)
                fields = {
                    "piece": index,
                    "start": start,
                    "length": length,
                    "ids": chunk_ids,
                }
                return struct(*(value.alias(name) for name, value in fields.items()))

            starts = sequence(lit(0), n_tokens - 1, lit(self.capacity))
            return transform(starts, build_chunk)

        terminated_ids = concat(
            coalesce(token_ids, lit(b"")), lit(end_id.to_bytes(ID_BYTES, "little"))
        )
        return with_fields(
            docs_df, explode_outer(let(terminated_ids, split_into_chunks))
        )

    def pack(self, chunks_df: DataFrame) -> DataFrame:
        """Add or replace `sequence_id` and `offset`, placing chunks contiguously from offset 0.

        Only `length` is read; rows where it is null or outside 1 to `capacity` stay unassigned.
        Duplicate rows are assigned separately, and empty input returns empty output. Rows of equal
        length are interchangeable, so the sequence count is independent of row order. Full rows
        are materialized and shuffled once, so drop unneeded columns first.
        """
        item_id = monotonically_increasing_id()
        length = col("length")
        input_df = materialize(
            chunks_df.select(struct("*").alias("row"), item_id.alias("item"), length)
        )
        items_df = input_df.select("item", "length")
        full_length_df = items_df.filter(length == self.capacity).withColumn(
            "sequence_id", col("item")
        )
        packed_df = full_length_df.unionByName(
            self._packed(items_df.filter(length.between(1, self.capacity - 1)))
        )

        offset = (
            F.sum(length).over(Window.partitionBy("sequence_id").orderBy("item"))
            - length
        )
        assignments_df = packed_df.select("item", "sequence_id", offset.alias("offset"))
        row = col("row")
        for name in ("sequence_id", "offset"):
            row = row.withField(name, col(name))
        return (
            input_df.join(assignments_df, "item", "left")
            .select(row.alias("row"))
            .select("row.*")
        )

    def _packed(self, items_df: DataFrame) -> DataFrame:
        """Assign `sequence_id` per shard, then try repacking the shards' least-filled sequences."""
        ranked_df, n_items = number_rows(items_df, [desc("length"), "item"])
        n_shards = max(math.ceil(n_items / self.shard_size), 1)
        packed_df = materialize(self._packed_in_shards(ranked_df, n_shards))
        if n_shards == 1:
            return packed_df.drop("shard")
        token_counts_df = packed_df.groupBy("shard", "sequence_id").agg(
            F.sum("length").alias("fill")
        )
        least_filled_id = F.min(struct("fill", "sequence_id"))["sequence_id"].alias(
            "sequence_id"
        )
        least_filled_df = materialize(
            token_counts_df.groupBy("shard").agg(least_filled_id)
        )
        to_repack_df = packed_df.join(
            least_filled_df, "sequence_id", "left_semi"
        ).select("item", "length")
        if 2 * to_repack_df.count() > n_items:
            return packed_df.drop("shard")
        repacked_df = self._packed(to_repack_df)
        if repacked_df.select("sequence_id").distinct().count() >= n_shards:
            return packed_df.drop("shard")
        return (
            packed_df.join(least_filled_df, "sequence_id", "left_anti")
            .drop("shard")
            .unionByName(repacked_df)
        )

    def _packed_in_shards(self, ranked_df: DataFrame, n_shards: int) -> DataFrame:
        """Assign each item a `shard` and a `sequence_id`, the smallest item ID in its bin."""
        members = sort_array(collect_list(struct("position", "item", "length")))
        by_shard = ranked_df.groupBy((col("position") % n_shards).alias("shard"))
        shards_df = materialize(
            by_shard.agg(members.alias("members")).select(
                "shard", "members.item", "members.length"
            )
        )
        best_packing = F.min(struct("cost", col("packings")[0].alias("packing")))[
            "packing"
        ]
        best_df = (
            self._evolved(shards_df, n_shards)
            .groupBy("shard")
            .agg(best_packing.alias("packing"))
        )
        exploded = posexplode(arrays_zip("item", "length")).alias("slot", "member")
        bin_id = substr("packing", col("slot") * 4 + 1, lit(4)).alias("bin")
        binned_df = (
            shards_df.join(best_df, "shard")
            .select("*", exploded)
            .select("shard", "member.*", bin_id)
        )
        min_item_id = F.min("item").over(Window.partitionBy("shard", "bin"))
        return binned_df.withColumn("sequence_id", min_item_id).drop("bin")

    def _evolved(self, shards_df: DataFrame, n_shards: int) -> DataFrame:
        """Run all epochs and return each island's `packings` (best first) and best `cost`."""
        evolution = self.evolution
        n_tasks = estimate_task_count(
            shards_df.sparkSession, n_shards * evolution.n_islands, ISLANDS_PER_TASK
        )
        problems_df = shards_df.select(
            "shard", "length", lit(self.capacity).alias("capacity")
        )
        populations_df = shards_df.select(
            "shard",
            explode(lit(list(range(evolution.n_islands)))).alias("island"),
            array().cast("array<binary>").alias("packings"),
        )
        for epoch in range(evolution.n_epochs):
            partitioned_df = populations_df.join(problems_df, "shard").repartition(
                n_tasks, "shard", "island"
            )
            islands_df = materialize(
                partitioned_df.mapInArrow(
                    partial(evolution.run_epoch, epoch), ISLANDS_SCHEMA
                )
            )
            populations_df = evolution.migrate(islands_df)
        return islands_df


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate `ids` per `sequence_id`, with chunk offsets in `starts` for attention masks."""
    sorted_chunks = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    sequences_df = (
        packed_df.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_chunks)
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    return sequences_df.select(
        "sequence_id", token_ids.alias("ids"), col("pieces.offset").alias("starts")
    )
