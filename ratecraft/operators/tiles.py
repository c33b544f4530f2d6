"""Partition matrix computations into tiles of bounded size and run one task per tile.

Some jobs score far more pairs than they return, such as ranking a catalogue for every user. With
tiling, Spark shuffles each side's vectors once per tile instead of once per pair, and each task
emits only the scores that are needed.

Each *query* is scored against *candidates*. If they have a `cell` column, only rows in the same
cell are paired. Each cell is split into as many tiles as its size requires.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from ratecraft.functions.arrays import runs
from ratecraft.operators.joins import lookup_join
from ratecraft.runtime import materialize, estimate_task_count, get_column_type
from ratecraft.sources.sizes import is_broadcastable

TILE_KEY = ["cell", "tile"]
TILES_PER_CORE = 3
MIN_QUERIES_PER_TILE = 256
ROWS_PER_PACK = 4096
MAX_LANES = 64
TILES_PER_REPLICATION_TASK = 4

Tile = Mapping[str, pa.StructArray]
StreamKernel = Callable[[Tile, Iterator[pa.StructArray]], Iterator[pa.RecordBatch]]


@dataclass(frozen=True)
class TileSize:
    """Upper limits on average tile size. A row's *load* is the number of ratings it requires."""

    queries: int = 16_384
    candidates: int = 1024
    load: int = 4_000_000

    @property
    def row_load(self) -> int:
        """The maximum load of a single query or candidate that fits in a tile."""
        return self.load // 4


@dataclass(frozen=True)
class Tiling:
    """Named tables whose rows are assigned to tiles by the columns in `TILE_KEY`."""

    tables: Mapping[str, DataFrame]
    n_tasks: int

    def adding(self, tables: Mapping[str, DataFrame]) -> "Tiling":
        return replace(self, tables={**self.tables, **tables})

    def packs_for(self, df: DataFrame, packs: DataFrame, *join_keys: str) -> DataFrame:
        """Replicate `packs` to every tile that has a row in `df` with matching `join_keys`.

        Long vectors are needed by many tiles, which skews the join. Their packs are salted with
        a `lane` column, each value covering some of the tiles, to spread replication across tasks.

        The join writes far more than it reads, and tasks buffer their output. The partition count
        is therefore based on the number of tiles, whereas Spark would use the size of the packs.
        """
        required_keys = (
            df.select(*TILE_KEY, join_keys[-1])
            .repartition(self.n_tasks, "tile", join_keys[-1])
            .distinct()
        )
        if is_broadcastable(packs):
            return required_keys.join(packs, list(join_keys))
        is_long = _pack_length(packs) > ROWS_PER_PACK // 4
        n_salts = min(math.isqrt(self.n_tasks) + 1, MAX_LANES)
        salts = lit(list(range(n_salts))).cast(f"array<{get_column_type(df, 'tile')}>")
        salted_packs = packs.filter(is_long).withColumn("lane", explode(salts))
        n_partitions = estimate_task_count(
            df.sparkSession, self.n_tasks, TILES_PER_REPLICATION_TASK
        )
        salted_packs = salted_packs.repartition(n_partitions, *join_keys, "lane")
        short_packs = packs.filter(~is_long).repartition(n_partitions, *join_keys)
        salted_join = required_keys.withColumn("lane", col("tile") % n_salts).join(
            salted_packs, [*join_keys, "lane"]
        )
        return required_keys.join(short_packs, list(join_keys)).unionByName(
            salted_join.drop("lane")
        )

    def map(
        self, kernel: Callable[[Tile], Iterator[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        """Call `kernel` once per tile with that tile's rows from every table."""
        names = list(self.tables)

        def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(batches)
            yield from kernel(
                {name: table[name].combine_chunks().flatten() for name in names}
            )

        return (
            self._dealt().groupBy("task", *TILE_KEY).applyInArrow(process_tile, schema)
        )

    def stream(
        self, streamed_df: DataFrame, kernel: StreamKernel, schema: str
    ) -> DataFrame:
        """Like `map`, but also pass `streamed_df` to `kernel` in batches, without buffering it.

        All tiles must belong to one cell. Tiles with no rows in `streamed_df` are skipped.
        """
        names = list(self.tables)

        def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            buffered = []
            for batch in batches:
                buffered.append(batch)
                if len(batch["visitors"].flatten()):
                    tile = {
                        n: pa.concat_arrays([b[n].flatten() for b in buffered])
                        for n in names
                    }
                    buffered.clear()
                    streamed_batches = (
                        b["visitors"].flatten() for b in chain([batch], batches)
                    )
                    yield from kernel(tile, streamed_batches)

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            slices = (
                b[start:stop]
                for b in batches
                for start, stop in runs(b["tile"].to_numpy())
            )
            for _, tile_batches in groupby(
                filter(len, slices), lambda batch: batch["tile"][0]
            ):
                yield from process_tile(tile_batches)

        partitioned_df = self.adding({"visitors": streamed_df})._dealt()
        sorted_df = partitioned_df.sortWithinPartitions(
            2 * col("tile") + size("visitors")
        )
        return sorted_df.mapInArrow(process_partition, schema)

    def _dealt(self) -> DataFrame:
        """Wrap each row in an array named after its table, then union and repartition by tile."""
        names = list(self.tables)
        wrapped = (
            df.selectExpr(*TILE_KEY, f"array(struct(* EXCEPT (cell, tile))) AS {name}")
            for name, df in self.tables.items()
        )
        # Assign tiles to tasks round-robin; hash collisions would give some tasks several tiles.
        task_expr = f"int((pmod(xxhash64(cell), {self.n_tasks}) + tile) % {self.n_tasks}) AS task"
        # Replace nulls with empty arrays: Arrow takes quadratic time to write a run of null arrays.
        payload = (f"coalesce({name}, array()) AS {name}" for name in names)
        return (
            reduce(partial(DataFrame.unionByName, allowMissingColumns=True), wrapped)
            .selectExpr(task_expr, *TILE_KEY, *payload)
            .repartitionById(self.n_tasks, "task")
        )


def hash_to_block(key: str, n_blocks: Column | str | int) -> Column:
    """Hash the `key` column to a block index in `[0, n_blocks)`."""
    return pmod(xxhash64(key), n_blocks)


def pack_rows(
    df: DataFrame,
    keys: Sequence[str],
    count_column: str,
    columns: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Collect each group's `columns` into a *pack*: one row of parallel arrays plus `extra_aggs`.

    A group with more than `ROWS_PER_PACK` rows, according to `count_column`, is split into several
    packs by hashing the id in the first of `columns`.
    """
    pack_id = hash_to_block(columns[0], ceil(col(count_column) / ROWS_PER_PACK)).alias(
        "_pack"
    )
    packs = df.groupBy(*keys, pack_id).agg(
        collect_list(struct(*columns)).alias("_rows"), *extra_aggs
    )
    return packs.selectExpr(
        "* EXCEPT (_pack, _rows)", *(f"_rows.{name}" for name in columns)
    )


def build_tile_grid(
    queries: DataFrame,
    candidates: DataFrame,
    tile_size: TileSize = TileSize(),
    tiles_per_core: int = TILES_PER_CORE,
) -> Tiling:
    """Build a tiling in which each query-candidate pair of a cell occurs in exactly one tile.

    Args:
        queries: `query_id`, optional `cell` and `load`, and any columns the kernel needs.
        candidates: Like `queries`, but with `candidate_id`.
        tiles_per_core: Target parallelism for small inputs. Each split replicates the candidates.
    """
    cell_stats = _measure_cells(queries, candidates, tile_size)
    with_block_counts, n_tasks = _plan_blocks(cell_stats, tiles_per_core)
    row_start = hash_to_block("query_id", "n_rows") * col("n_columns")
    column_index = hash_to_block("candidate_id", "n_columns")
    row_tiles = sequence(row_start, row_start + col("n_columns") - 1)
    column_tiles = sequence(column_index, expr("n_rows * n_columns - 1"), "n_columns")

    def assign_tiles(df: DataFrame, tile: Column) -> DataFrame:
        return (
            with_block_counts(df).withColumn("tile", tile).drop("n_rows", "n_columns")
        )

    tables = {
        "queries": assign_tiles(queries, explode(row_tiles)),
        "candidates": assign_tiles(candidates, explode(column_tiles)),
    }
    return Tiling(tables, n_tasks)


def _pack_length(packs: DataFrame) -> Column:
    """Return a pack's entry count: its `length` column if present, otherwise its array size."""
    if "length" in packs.columns:
        return col("length")
    return size(next(name for name, dtype in packs.dtypes if dtype.startswith("array")))


def _cell_key(df: DataFrame) -> list[str]:
    return ["cell"] if "cell" in df.columns else []


def _measure_cells(
    queries: DataFrame, candidates: DataFrame, tile_size: TileSize
) -> DataFrame:
    """Compute each cell's `n_queries`, and its `height` and `width` in units of full tiles."""

    def select_load(df: DataFrame, side: str) -> DataFrame:
        load = col("load") if "load" in df.columns else lit(0)
        return df.select(*_cell_key(df), load.alias(side))

    def estimate_tiles(side: str, max_rows: int) -> Column:
        return greatest(count(side) / max_rows, F.sum(side) / tile_size.load)

    return (
        select_load(queries, "query")
        .unionByName(select_load(candidates, "candidate"), allowMissingColumns=True)
        .groupBy(*_cell_key(queries))
        .agg(
            count("query").alias("n_queries"),
            estimate_tiles("query", tile_size.queries).alias("height"),
            estimate_tiles("candidate", tile_size.candidates).alias("width"),
        )
    )


def _plan_blocks(
    cell_stats: DataFrame, tiles_per_core: int
) -> tuple[Callable[[DataFrame], DataFrame], int]:
    """Return a function that adds `cell` and its `_block_counts` to rows, and the task count."""
    spark = cell_stats.sparkSession
    min_tiles = tiles_per_core * estimate_task_count(spark)

    if not _cell_key(cell_stats):
        totals = cell_stats.first()
        area = totals.height * totals.width
        counts = _block_counts(*map(lit, totals), min_tiles / (area or 1))
        n_tasks = max(min_tiles, estimate_task_count(spark, area))
        return lambda df: df.withColumns({"cell": lit(0), **counts}), n_tasks

    cell_stats = materialize(cell_stats.filter("height > 0 AND width > 0"))
    area = cell_stats.selectExpr("sum(height * width)").first()[0] or 1
    counts = _block_counts(
        col("n_queries"), col("height"), col("width"), min_tiles / area
    )
    counts_by_cell = cell_stats.withColumns(counts).select("cell", *counts)
    # Tiles of different cells map to tasks at random; extra tasks reduce collisions of full tiles.
    n_tasks = max(min_tiles, estimate_task_count(spark, TILES_PER_CORE * area))
    return lambda df: lookup_join(df, counts_by_cell, "cell"), n_tasks


def _block_counts(
    n_queries: Column, height: Column, width: Column, tiles_per_area: float
) -> dict[str, Column]:
    """Return a cell's number of query blocks (`n_rows`) and candidate blocks (`n_columns`)."""
    n_columns = greatest(ceil(width), lit(1))
    # Split the queries more finely than the size limits require if cores would otherwise be idle.
    target_blocks = least(
        height * width * tiles_per_area / n_columns, n_queries / MIN_QUERIES_PER_TILE
    )
    n_rows = greatest(ceil(height), floor(target_blocks + 0.5), lit(1))
    return {"n_rows": n_rows, "n_columns": n_columns}
