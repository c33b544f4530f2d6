"""Helpers for query tests and order-insensitive table comparison."""

import shutil
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def checks_queries(*queries):
    """Parametrize a test over `queries`; its `result` fixture holds each query's rows."""
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


def prune(store, keep: int = 1) -> None:
    """Delete a test store's obsolete paths, as a retention job would."""
    for path in map(Path, store.obsolete_paths(keep)):
        shutil.rmtree(path) if path.is_dir() else path.unlink()


def table_to_rows(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table)))


def assert_same_rows(actual, expected, tolerance: float = 1e-7) -> None:
    """Assert equal columns, types and rows in any row order; floats may differ by `tolerance`."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    if not actual.num_rows:
        return
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    scalar_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in scalar_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_nested(actual_col.type) or pa.types.is_null(expected_col.type):
            assert actual_col.to_pylist() == expected_col.to_pylist(), name
            continue
        assert actual_col.type == expected_col.type, name
        assert actual_col.is_null().equals(expected_col.is_null()), name
        actual_col = actual_col.drop_null().to_numpy()
        expected_col = expected_col.drop_null().to_numpy()
        if actual_col.dtype.kind == "f":
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=0, atol=tolerance, err_msg=name
            )
        else:
            np.testing.assert_array_equal(actual_col, expected_col, err_msg=name)


def assert_rows(actual, columns: str, rows, tolerance: float = 1e-6) -> None:
    """Assert that `actual` has the space-separated `columns` and matches the tuples in `rows`."""
    names, rows = columns.split(), list(rows)
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert actual.column_names == names
    arrays = [
        pa.array([row[index] for row in rows], field.type, from_pandas=True)
        for index, field in enumerate(actual.schema)
    ]
    assert_same_rows(actual, pa.table(arrays, names), tolerance)
