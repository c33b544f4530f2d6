"""A directory of Parquet tables with atomic multi-table commits."""

import json
import math
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from ratecraft.operators.ordering import get_latest_rows
from ratecraft.runtime import run_concurrently, freeing_shuffles
from ratecraft.sources.folders import HadoopPath

MAX_PARTS = 16
BUCKET_BYTES = 256 << 20
MAX_BUCKETS = 1 << 14

Tables = Mapping[str, DataFrame]
ManifestEntry = dict[str, Any]


class Store:
    """Versioned storage for saved models, merged tables and streaming outputs.

    A commit writes new Parquet directories (parts), then a small versioned manifest listing the
    parts of each table. Files are immutable, so a job that fails midway leaves the previous
    commit readable, and DataFrames read earlier stay valid. Only one job may write at a time.

    Tables named in `keys` support upserts: a commit writes only the changed rows, and reads return
    the latest row per key. All other tables support only append and overwrite. Commits periodically
    compact a table's recent parts. An older, larger part is not rewritten until the newer ones
    reach its size. Large parts of keyed tables are bucketed by the first key column.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Mapping[str, Sequence[str]] | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.version = max(self._versions(), default=0)
        self._head = (
            self._commit(self.version) if self.version else {"tables": {}, "facts": {}}
        )
        stored_keys = {
            name: table["keys"] for name, table in self._head["tables"].items()
        }
        self.keys = {**stored_keys, **(keys or {})}

    @classmethod
    def holding(cls, spark: SparkSession, folder: str, kind: str) -> "Store":
        """Open an existing store, raising unless its committed metadata has the given `kind`."""
        store = cls(spark, folder)
        if store.facts.get("kind") != kind:
            raise FileNotFoundError(f"There is no saved {kind} in {folder}.")
        return store

    @property
    def facts(self) -> dict[str, Any]:
        """Metadata committed with the tables: parameters, counts and progress markers."""
        return self._head["facts"]

    @property
    def names(self) -> list[str]:
        return list(self._head["tables"])

    def __contains__(self, name: str) -> bool:
        return name in self._head["tables"]

    def read(
        self, name: str, like: DataFrame | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read a table's latest snapshot, or an empty DataFrame with `like`'s schema if missing.

        If `near` is given, prune buckets using its values of the first key column.
        """
        if name not in self:
            if like is None:
                raise FileNotFoundError(f"There is no table {name!r} in {self.folder}.")
            return like.limit(0)
        return self._read(name, self._head["tables"][name]["parts"], near)

    def commit(
        self,
        replace: Tables | None = None,
        add: Tables | None = None,
        facts: Mapping[str, Any] | None = None,
        buckets: Mapping[str, int] | None = None,
    ) -> None:
        """Overwrite the `replace` tables, append or upsert to the `add` tables, and record `facts`.

        `buckets` gives bucket counts for overwritten keyed tables, which are written without a
        shuffle. Each input partition should map to a single bucket to avoid many small files.
        """
        writes = {
            name: partial(self._write, name, rows)
            for name, rows in (replace or {}).items()
        }
        for name, n_buckets in (buckets or {}).items():
            writes[name] = partial(writes[name], n_buckets=n_buckets, is_dealt=True)
        writes |= {
            name: partial(self._add, name, rows) for name, rows in (add or {}).items()
        }
        entries = run_concurrently(self.spark, *writes.values())
        self._record(dict(zip(writes, entries)), facts or {})

    def divide(self, name: str) -> None:
        """Bucket a keyed table if an unbucketed part is too large to scan for key lookups."""
        parts = self._head["tables"][name]["parts"]
        if any(
            part["n_buckets"] == 1 and part["bytes"] > BUCKET_BYTES for part in parts
        ):
            n_buckets = bucket_count(_size(parts))
            self._record({name: self._write(name, self.read(name), (), n_buckets)}, {})

    def new_folder(self, label: str) -> str:
        """Return a unique path, relative to the store, for files referenced by commit metadata."""
        return f"{label}-{self.version + 1}-{uuid4().hex}"

    def obsolete_paths(self, keep: int = 1) -> list[str]:
        """List paths not needed by the last `keep` commits, for a retention job to delete.

        The store itself never deletes files. Uncommitted parts left by failed writers are included,
        so do not call this while a job is writing.
        """
        if keep < 1:
            raise ValueError("The last commit must be kept.")

        def get_part_paths(versions: list[int]) -> set[str]:
            tables = (
                item for v in versions for item in self._commit(v)["tables"].items()
            )
            return {
                self._path(name, part)
                for name, table in tables
                for part in table["parts"]
            }

        versions = self._versions()
        expired = versions[:-keep]
        retained = versions[-keep:]
        table_dirs = (
            HadoopPath(self.spark, f"{self.folder}/{name}") for name in self.names
        )
        all_paths = {
            f"{table_dir.path}/{part}"
            for table_dir in table_dirs
            for part in table_dir.names()
        }
        return [
            *sorted(all_paths - get_part_paths(retained)),
            *(self._commit_file(v).path for v in expired),
        ]

    def _record(
        self, tables: Mapping[str, ManifestEntry], facts: Mapping[str, Any]
    ) -> None:
        manifest = {
            "tables": {**self._head["tables"], **tables},
            "facts": {**self.facts, **facts},
        }
        self._commit_file(self.version + 1).create_text(json.dumps(manifest))
        self._head = manifest
        self.version += 1

    def _read(
        self, name: str, parts: list[ManifestEntry], near: DataFrame | None = None
    ) -> DataFrame:
        table = self._head["tables"][name]
        schema = StructType.fromJson(table["schema"])
        keys = table["keys"]
        if not keys:
            return self.spark.read.schema(schema).parquet(
                *(self._path(name, p) for p in parts)
            )

        def read_part(part: ManifestEntry) -> DataFrame:
            rows = self.spark.read.schema(schema).parquet(self._path(name, part))
            if near is not None and "_bucket" in rows.columns:
                key = col(keys[0]).cast(schema[keys[0]].dataType)
                buckets = (
                    near.select(_bucket(key, part["n_buckets"])).distinct().collect()
                )
                rows = rows.filter(
                    col("_bucket").isin([bucket for (bucket,) in buckets])
                )
            return rows.drop("_bucket")

        return _upsert_parts([read_part(part) for part in parts], keys)

    def _add(self, name: str, rows: DataFrame) -> ManifestEntry:
        parts = self._head["tables"].get(name, {}).get("parts", [])
        keys = self.keys.get(name)
        n_retained = _count_retained_parts(parts, bool(keys))
        if not (parts_to_compact := parts[n_retained:]):
            return self._write(name, rows, parts)
        existing = self._read(name, parts_to_compact)
        if not keys:
            return self._write(
                name, existing.unionByName(rows).hint("rebalance"), parts[:n_retained]
            )
        n_buckets = bucket_count(_size(parts_to_compact))
        return self._write(
            name, _upsert_parts([existing, rows], keys), parts[:n_retained], n_buckets
        )

    def _write(
        self,
        name: str,
        rows: DataFrame,
        retained_parts: Sequence[ManifestEntry] = (),
        n_buckets: int = 1,
        is_dealt: bool = False,
    ) -> ManifestEntry:
        part = {"folder": uuid4().hex, "n_buckets": n_buckets}
        keys = self.keys.get(name, ())
        writer = rows.write
        if n_buckets > 1:
            bucketed = rows.withColumn("_bucket", _bucket(col(keys[0]), n_buckets))
            bucketed = bucketed if is_dealt else bucketed.hint("rebalance", "_bucket")
            writer = bucketed.write.partitionBy("_bucket")
        with freeing_shuffles(rows.sparkSession):
            writer.parquet(self._path(name, part))
        part["bytes"] = HadoopPath(self.spark, self._path(name, part)).size()
        return {
            "schema": rows.schema.jsonValue(),
            "keys": list(keys),
            "parts": [*retained_parts, part],
        }

    def _path(self, name: str, part: ManifestEntry) -> str:
        return f"{self.folder}/{name}/{part['folder']}"

    def _commit_file(self, version: int) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.folder}/commits/{version:010d}.json")

    def _commit(self, version: int) -> ManifestEntry:
        return json.loads(self._commit_file(version).read_text())

    def _versions(self) -> list[int]:
        names = HadoopPath(self.spark, f"{self.folder}/commits").names()
        return [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]


def bucket_count(n_bytes: float) -> int:
    """Return the number of buckets for a keyed table of the given size."""
    return min(max(math.ceil(n_bytes / BUCKET_BYTES), 1), MAX_BUCKETS)


def _count_retained_parts(parts: list[ManifestEntry], is_keyed: bool) -> int:
    """Return how many of a table's oldest parts the next commit excludes from compaction."""
    if (
        is_keyed
        and parts
        and parts[-1]["n_buckets"] == 1
        and _size(parts[-1:]) > BUCKET_BYTES
    ):
        return len(parts) - 1
    if len(parts) < MAX_PARTS:
        return len(parts)
    n_retained = len(parts) - 2
    while n_retained and parts[n_retained - 1]["bytes"] <= _size(parts[n_retained:]):
        n_retained -= 1
    return n_retained


def _size(parts: list[ManifestEntry]) -> int:
    return sum(part["bytes"] for part in parts)


def _bucket(key: Column, n_buckets: int) -> Column:
    return pmod(xxhash64(key), lit(n_buckets)).cast("int")


def _upsert_parts(parts: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Upsert later parts into the first, which is usually far larger and is only anti-joined."""
    base, *deltas = parts
    if not deltas:
        return base
    versioned = (
        part.withColumn("_part", lit(index)) for index, part in enumerate(deltas)
    )
    changes = get_latest_rows(
        reduce(DataFrame.unionByName, versioned), keys, "_part"
    ).drop("_part")
    return (
        base.join(changes, list(keys), "left_anti")
        .unionByName(changes)
        .select(base.columns)
    )
