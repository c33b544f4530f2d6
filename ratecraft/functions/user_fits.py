"""Fit per-user regression weights from Arrow batches of ratings and item features in a task."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ratecraft.functions.arrays import (
    ENTRIES_PER_CHUNK,
    sparse_vectors_to_coo,
    chunk_slices,
    runs,
)
from ratecraft.functions.regression import Penalty, Sample

# Output schemas, excluding the leading `user_id` column.
SOLUTIONS_SCHEMA = (
    "problem int, n_train bigint, intercept double, weights map<int, double>"
)
MOMENTS_SCHEMA = "row int, column int, total double"
# Reserved indices in the moments table for the constant (all-ones) column and the rating.
CONSTANT, RATING = -2, -1


class _UserSample(NamedTuple):
    first_row: int
    features: np.ndarray
    sample: Sample


def fit_from_ratings(
    ratings: pa.StructArray, items: pa.StructArray, problems: Sequence[Penalty]
) -> Iterator[pa.RecordBatch]:
    """Regress all of each user's `ratings` on item `features`, yielding `SOLUTIONS_SCHEMA` rows."""
    item_positions = pa.table(
        {"item_id": items.field("item_id"), "place": np.arange(len(items))}
    )
    joined = pa.Table.from_struct_array(ratings).join(
        item_positions, "item_id", join_type="inner", use_threads=False
    )
    if not len(joined):
        return
    joined = joined.sort_by(
        [("user_id", "ascending"), ("item_id", "ascending")]
    ).combine_chunks()
    starts, stops = np.array([*runs(joined["user_id"].to_numpy())]).T
    for user_slice in chunk_slices(stops - starts, ENTRIES_PER_CHUNK):
        batch = joined[starts[user_slice][0] : stops[user_slice][-1]]
        batch = batch.append_column(
            "features", items.field("features").take(batch["place"])
        )
        yield from _fit_users(batch, _iter_user_samples(batch), problems).to_batches()


def moments_of(ratings: pa.Table) -> pa.Table:
    """Compute the Gram matrix for a batch of one user's ratings, as `MOMENTS_SCHEMA` rows."""
    features, design = _build_design_matrix(ratings["features"].combine_chunks())
    column_ids = np.concatenate([[CONSTANT, RATING], features]).astype(np.int32)
    augmented = np.column_stack(
        [np.ones(len(design)), ratings["rating"].to_numpy(), design]
    )
    gram = augmented.T @ augmented
    rows, columns = np.nonzero(gram)
    return pa.table(
        {
            "user_id": pa.repeat(ratings["user_id"][0], len(rows)),
            "row": column_ids[rows],
            "column": column_ids[columns],
            "total": gram[rows, columns],
        }
    )


def fit_from_moments(moments: pa.Table, problems: Sequence[Penalty]) -> pa.Table:
    """Fit one user from moments summed over all their ratings; return `SOLUTIONS_SCHEMA` rows."""
    column_ids, rows = np.unique(moments["row"].to_numpy(), return_inverse=True)
    gram = np.zeros((len(column_ids), len(column_ids)))
    gram[rows, column_ids.searchsorted(moments["column"].to_numpy())] = moments[
        "total"
    ].to_numpy()
    user_sample = _UserSample(0, column_ids[column_ids >= 0], Sample.of_moments(gram))
    return _fit_users(moments, [user_sample], problems)


def _build_design_matrix(vectors: pa.MapArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct features in `vectors` and a dense matrix with a column for each."""
    rows, keys, values = sparse_vectors_to_coo(vectors)
    features, columns = np.unique(keys, return_inverse=True)
    design = np.zeros((len(vectors), len(features)))
    design[rows, columns] = values
    return features, design


def _iter_user_samples(ratings: pa.Table) -> Iterator[_UserSample]:
    user_ids = ratings["user_id"].to_numpy()
    targets = ratings["rating"].to_numpy()
    vectors = ratings["features"].combine_chunks()
    for start, stop in runs(user_ids):
        features, design = _build_design_matrix(vectors[start:stop])
        yield _UserSample(start, features, Sample.of_rows(design, targets[start:stop]))


def _fit_users(
    source: pa.Table, user_samples: Iterable[_UserSample], problems: Sequence[Penalty]
) -> pa.Table:
    rows = []
    for first_row, features, sample in user_samples:
        for problem_id, penalty in enumerate(problems):
            intercept, weights = sample.solve(penalty)
            nonzero = weights != 0
            rows.append(
                (
                    first_row,
                    problem_id,
                    sample.n_rows,
                    intercept,
                    features[nonzero],
                    weights[nonzero],
                )
            )
    first_rows, problem_ids, n_train, intercepts, keys, values = zip(*rows)
    offsets = np.cumsum([0, *map(len, keys)], dtype=np.int32)
    weights = pa.MapArray.from_arrays(
        offsets, np.concatenate(keys), np.concatenate(values)
    )
    return pa.table(
        {
            "user_id": source["user_id"].take(np.array(first_rows)),
            "problem": np.array(problem_ids, np.int32),
            "n_train": np.array(n_train, np.int64),
            "intercept": np.array(intercepts),
            "weights": weights,
        }
    )
