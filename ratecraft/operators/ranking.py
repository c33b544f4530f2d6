"""Top-k candidates per query, selected within each tile and then merged across tiles."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ratecraft.functions.arrays import top_k_mask, column_to_numpy
from ratecraft.functions.scores import round_half_even
from ratecraft.operators.ordering import top_k
from ratecraft.operators.tiles import Tile, Tiling
from ratecraft.runtime import get_schema_ddl

QUERY_COLUMNS = ["query_id", "size"]
CANDIDATE_COLUMNS = ["candidate_id", "tie_order"]
SCORED_CANDIDATE_COLUMNS = [*QUERY_COLUMNS, *CANDIDATE_COLUMNS, "score"]
QUERIES_PER_BATCH = 256

TileScorer = Callable[[Tile], np.ndarray]


def top_candidates_per_tile(
    tiling: Tiling, scorer: TileScorer, decimals: int
) -> DataFrame:
    """Select each query's top `size` candidates per tile, as input to `merge_top_candidates`.

    `scorer` returns a tile's score matrix, with a row per query and a column per candidate. Scores
    are compared to `decimals` places, and ties are broken by ascending `tie_order`.
    """

    def kernel(tile: Tile) -> Iterator[pa.RecordBatch]:
        candidates = tile["candidates"].sort(by="tie_order")
        if not (len(tile["queries"]) and len(candidates)):
            return
        all_scores = scorer({**tile, "candidates": candidates})
        for start in range(0, len(all_scores), QUERIES_PER_BATCH):
            batch = slice(start, start + QUERIES_PER_BATCH)
            queries, scores = tile["queries"][batch], all_scores[batch]
            rows, columns = np.nonzero(
                _top_k_per_row(scores, column_to_numpy(queries, "size"), decimals)
            )
            yield pa.record_batch(
                {
                    **{name: queries.field(name).take(rows) for name in QUERY_COLUMNS},
                    **{
                        name: candidates.field(name).take(columns)
                        for name in CANDIDATE_COLUMNS
                    },
                    "score": pa.array(scores[rows, columns], from_pandas=True),
                }
            )

    schema = [
        get_schema_ddl(tiling.tables["queries"], *QUERY_COLUMNS),
        get_schema_ddl(tiling.tables["candidates"], *CANDIDATE_COLUMNS),
        "score double",
    ]
    return tiling.map(kernel, ", ".join(schema))


def merge_top_candidates(
    candidates: DataFrame, decimals: int, max_size: int
) -> DataFrame:
    """Add a per-query `rank` and keep the top `size` candidates, capped at `max_size`."""
    order = [round_half_even("score", decimals).desc(), "tie_order"]
    ranked = top_k(
        candidates.select(SCORED_CANDIDATE_COLUMNS), ["query_id"], order, max_size
    )
    return ranked.where("rank <= size")


def _top_k_per_row(scores: np.ndarray, sizes: np.ndarray, decimals: int) -> np.ndarray:
    quantized = np.rint(scores * 10.0**decimals)
    quantized[np.isnan(quantized)] = -np.inf
    mask = np.empty(scores.shape, bool)
    for size in np.unique(sizes):
        mask[sizes == size] = top_k_mask(quantized[sizes == size], size)
    return mask
