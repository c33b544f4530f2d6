"""Importance resampling of a corpus to match a target distribution.

The corpus and target are each modelled as a bag of hashed word n-grams. A document's weight is its
target-to-corpus log-likelihood ratio. Adding Gumbel noise and taking the top scores gives a weighted
sample without replacement (Xie et al., "Data selection for language models via importance
resampling", 2023). Weights are fixed-point integers (thousandths), so sums are order-independent.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    floor,
    isnull,
    lit,
    log,
    monotonically_increasing_id,
    sha2,
    struct,
    substring,
    when,
)

from ratecraft.llm.batches import map_texts, iter_text_slices
from ratecraft.llm.columns import temp_column_name, with_fields
from ratecraft.llm.quickselect import rank_k_smallest
from ratecraft.runtime import run_concurrently, materialize

MILLI = 1000
IMPORTANCE_TYPE = pa.struct(
    {"n_words": pa.int64(), "n_features": pa.int64(), "weight": pa.int64()}
)
# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()


@dataclass(frozen=True)
class HashedNgrams:
    """A feature hasher that buckets space-joined n-grams of 1 to `longest` words by CRC-32."""

    n_buckets: int = 10_000
    longest: int = 3

    def buckets(self, words: list[bytes]) -> np.ndarray:
        """Return each n-gram's bucket, computing its CRC incrementally from the (n-1)-gram."""
        prefixed_words = [b" " + word for word in words]
        ngram_checksums = list(map(crc32, words))
        checksums = ngram_checksums.copy()
        for offset in range(1, self.longest):
            ngram_checksums = list(map(crc32, prefixed_words[offset:], ngram_checksums))
            checksums += ngram_checksums
        return np.array(checksums, np.uint32) % self.n_buckets

    def histogram(self, docs: DataFrame) -> np.ndarray:
        """Count the n-grams in each bucket over the full text of all documents."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(self.n_buckets, np.int64)
            for batch in batches:
                for texts in iter_text_slices(batch["text"]):
                    bucket_ids = np.concatenate(
                        [self.buckets(_words(text)) for text in texts]
                    )
                    counts += np.bincount(bucket_ids, minlength=self.n_buckets)
            yield pa.record_batch(
                {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
            )

        texts = docs.select(col("text").cast("string"))
        totals = (
            texts.mapInArrow(count_partition, "bucket bigint, n bigint")
            .groupBy("bucket")
            .sum("n")
        )
        counts = np.zeros(self.n_buckets, np.int64)
        for bucket, total in totals.collect():
            counts[bucket] = total
        return counts


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log-likelihood ratios (`gains`), summed over a document's n-grams to weight it."""

    features: HashedNgrams
    gains: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, target: DataFrame, features: HashedNgrams = HashedNgrams()
    ) -> "ImportanceModel":
        """Fit on n-gram counts from the `text` of both DataFrames, including duplicate rows.

        Uses add-one smoothing, so either DataFrame may be empty.
        """
        corpus_counts, target_counts = run_concurrently(
            docs.sparkSession,
            lambda: features.histogram(docs) + 1.0,
            lambda: features.histogram(target) + 1.0,
        )
        ratios = (
            target_counts * corpus_counts.sum() / (corpus_counts * target_counts.sum())
        )
        return cls(features, np.floor(MILLI * np.log(ratios)).astype(np.int64))

    def score(self, docs: DataFrame, seed: int = 42) -> DataFrame:
        """Add or replace `n_words`, `n_features`, `weight` and `score` (weight plus Gumbel noise).

        Texts are never truncated; a text that is null or has no words gets weight 0. The noise
        depends only on `seed` and `doc_id`, so duplicate rows get the same score and all null ids
        get the same noise.
        """
        weighted = with_fields(
            docs, map_texts(col("text"), self._weigh, IMPORTANCE_TYPE)
        )
        return weighted.withColumn("score", col("weight") + _gumbel_noise(seed))

    def _weigh(self, texts: list[bytes]) -> Iterator[tuple[int, int, int]]:
        for words in map(_words, texts):
            buckets = self.features.buckets(words)
            yield len(words), len(buckets), self.gains.take(buckets).sum()


def rank_top_percent(
    scored: DataFrame, percent: int = 5, min_words: int = 20
) -> DataFrame:
    """Add or replace a 1-based `rank` for the top `percent` of rows with `min_words` or more words.

    The sample size is rounded down, and all other rows get a null rank. Score ties are broken by
    `doc_id` (nulls last), then by read order, so ranks are unique. Empty input gives empty output.
    The input is materialized once, so drop unneeded columns first.
    """
    if not 0 <= percent <= 100:
        raise ValueError(f"Cannot draw {percent} percent.")
    row_id_col = temp_column_name()
    materialized = materialize(
        scored.withColumn(row_id_col, monotonically_increasing_id())
    )
    is_eligible = col("n_words") >= min_words
    sort_key = when(
        is_eligible, struct(-col("score"), isnull("doc_id"), "doc_id", row_id_col)
    )
    return rank_k_smallest(
        materialized,
        sort_key,
        percent * materialized.filter(is_eligible).count() // 100,
    ).drop(row_id_col)


def _words(text: bytes) -> list[bytes]:
    return text.translate(NORMALIZATION_TABLE).split()


def _gumbel_noise(seed: int) -> Column:
    hash_prefix = substring(sha2(concat_ws(":", lit(str(seed)), "doc_id"), 256), 1, 8)
    uniform = (conv(hash_prefix, 16, 10).cast("bigint") + 0.5) / float(1 << 32)
    return floor(-MILLI * log(-log(uniform)))
