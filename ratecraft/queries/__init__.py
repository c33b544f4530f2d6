"""Predefined jobs and reports over a folder of input tables.

Each query takes `(spark, data_dir)` and returns a DataFrame. Queries that write files or models
use the session's shared scratch folder; call the functions in `ratecraft.plans` to choose the
paths. Where a result can be expressed in SQL, a `*_SQL` constant beside the query provides a
DuckDB reference implementation, written for clarity over speed, which the tests compare against.
"""
