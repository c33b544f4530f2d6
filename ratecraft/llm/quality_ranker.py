"""A document quality classifier trained on pairwise preferences (Bradley and Terry, 1952).

A document's raw score is a weighted sum of its features. The probability that one document is
preferred to another is the sigmoid of their raw score difference. Pairwise preferences do not
determine an intercept, so the decision threshold is set at a quantile of the corpus's raw scores.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    lit,
    sequence,
    try_mod,
    when,
    xxhash64,
    zip_with,
)

from ratecraft.llm.batches import (
    build_byte_class_matrix,
    byte_counts,
    distinct,
    map_texts,
    window_hashes,
    word_hashes,
)
from ratecraft.llm.fitting import bounded_sample, clean_labels, minimize, sigmoid
from ratecraft.operators.ordering import number_rows

SCORE_STEP = 1 / 1024
# Long texts naturally repeat words and short phrases, so count repeats only within fixed spans.
WORD_SPAN, PHRASE_SPAN = 128, 1024

CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": " \t",
    "line_breaks": "\n",
    "stops_and_commas": ".,;:",
    "exclamations": "!?",
    "separators": "|/\\_=~",
    "symbols": "#*$%&^",
    "brackets": "<>{}[]",
}
BYTE_CLASS_MATRIX = build_byte_class_matrix(
    *(chars.encode() for chars in CHARACTER_CLASSES.values())
)
REPETITION_FEATURES = [
    "repeated_words",
    "doubled_words",
    "repeated_phrases",
    "repeated_passages",
]
FEATURES = [*CHARACTER_CLASSES, *REPETITION_FEATURES, "brevity"]


def with_features(docs: DataFrame) -> DataFrame:
    """Add or replace `features`, an array of ratio-based features computed over the full `text`.

    Values range from 0 to 1, follow the order of `FEATURES`, and apply to any whitespace-delimited
    language. Null text is treated as empty. A very long text has roughly the same values as its
    parts unless it repeats whole passages.
    """
    return docs.withColumn(
        "features", map_texts(col("text"), _extract_features, pa.list_(pa.float64()))
    )


def preferences_from_labels(labels: DataFrame, pairs_per_doc: int = 4) -> DataFrame:
    """Pair each labelled document with up to `pairs_per_doc` documents of the opposite label.

    Returns `winner_id` (label 1) and `loser_id` (label 0), or no rows if either class is missing.
    """
    sort_keys = ["label", xxhash64("doc_id"), "doc_id"]
    numbered, total = number_rows(clean_labels(labels), sort_keys, "seat")
    n_negative = numbered.filter("label = 0").count()
    is_positive = col("label") == 1
    opposite_start = when(is_positive, 0).otherwise(n_negative)
    n_opposite = when(is_positive, n_negative).otherwise(total - n_negative)
    exploded = numbered.withColumn(
        "bout", explode(sequence(lit(1), lit(pairs_per_doc)))
    )
    opposite_index = opposite_start + try_mod(
        col("seat") * pairs_per_doc + col("bout"), n_opposite
    )
    pairs = exploded.withColumn("seat", opposite_index).join(
        numbered.selectExpr("seat", "doc_id AS rival_id"), "seat"
    )
    return pairs.selectExpr(
        "if(label = 1, doc_id, rival_id) AS winner_id",
        "if(label = 1, rival_id, doc_id) AS loser_id",
    ).distinct()


@dataclass(frozen=True)
class QualityRanker:
    """A linear ranking model with a raw score threshold. Expects `with_features` output."""

    weights: tuple[float, ...]
    threshold: float = 0.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        preferences: DataFrame,
        max_pairs: int = 50_000,
        penalty: float = 1e-4,
    ) -> "QualityRanker":
        """Minimize logistic loss on winner-minus-loser feature differences, with an L2 `penalty`.

        At most `max_pairs` pairs are sampled by hash and collected to the driver. Pairs that
        reference a missing document are ignored, and only one row is used per duplicate `doc_id`.
        With no pairs, all documents score 0.5 and are kept.
        """
        features_by_id = docs.groupBy("doc_id").agg(F.min("features"))
        pairs = (
            bounded_sample(preferences, max_pairs, "winner_id", "loser_id")
            .select("winner_id", "loser_id")
            .join(features_by_id.toDF("winner_id", "winner"), "winner_id")
            .join(features_by_id.toDF("loser_id", "loser"), "loser_id")
            .select(
                "winner_id", "loser_id", zip_with("winner", "loser", lambda a, b: a - b)
            )
            .toArrow()
            .sort_by([("winner_id", "ascending"), ("loser_id", "ascending")])
        )
        differences = (
            pairs[2].combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
        )
        l2_strength = penalty * len(differences)

        def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
            margins = differences @ weights
            loss = (
                np.logaddexp(0, -margins).sum() + l2_strength * (weights @ weights) / 2
            )
            return loss, l2_strength * weights - sigmoid(-margins) @ differences

        return cls(tuple(minimize(loss_and_gradient, np.zeros(len(FEATURES))).tolist()))

    def cut_at(self, docs: DataFrame, quantile: float) -> "QualityRanker":
        """Return a ranker whose threshold rejects the fraction `quantile` of `docs`.

        Uses the nearest fraction that does not split ties. Raw scores are grouped into bins of
        width `SCORE_STEP`; because the features are bounded, so is the number of bins.
        """
        bin_starts, (counts,) = self._histogram(docs, count("*"))
        n_rejected = np.concatenate([[0], np.cumsum(counts)])
        cutoff_index = np.abs(n_rejected - quantile * n_rejected[-1]).argmin()
        return replace(
            self, threshold=float(_candidate_thresholds(bin_starts)[cutoff_index])
        )

    def best_quantile(self, docs: DataFrame, labels: DataFrame) -> float:
        """Return the fraction of all `docs` to reject that minimizes errors on `labels`."""
        labelled = docs.select("doc_id", "features").join(
            clean_labels(labels), "doc_id", "left"
        )
        label = col("label")
        bin_starts, (counts, negatives, positives) = self._histogram(
            labelled, count("*"), count_if(label == 0), count_if(label == 1)
        )
        if not (negatives.any() and positives.any()):
            return 0.0
        errors = np.concatenate([[0], np.cumsum(positives - negatives)])
        best_indices = np.flatnonzero(errors == errors.min())
        # Break ties by choosing the cutoff midway between the surrounding labelled documents.
        midpoint = bin_starts.take(
            [best_indices[0] - 1, best_indices[-1]], mode="clip"
        ).mean()
        cutoff_index = best_indices[
            np.abs(best_indices - np.searchsorted(bin_starts, midpoint)).argmin()
        ]
        return float(counts[:cutoff_index].sum() / counts.sum())

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace `score` and `predicted`, scoring each row independently.

        `score` is the probability of being preferred to a document at the threshold. `predicted`
        is 1 if `score` is at least 0.5.
        """
        scored = docs.withColumn("score", 1 / (1 + exp(self.threshold - self._merit())))
        return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))

    def _merit(self) -> Column:
        return sum(
            col("features")[index] * weight for index, weight in enumerate(self.weights)
        )

    def _histogram(
        self, docs: DataFrame, *count_exprs: Column
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower edges of the non-empty raw score bins and `count_exprs` for each bin."""
        bins = (
            docs.groupBy(floor(self._merit() / SCORE_STEP)).agg(*count_exprs).collect()
        )
        histogram = np.array(
            sorted(map(tuple, bins)) or [[0] * (len(count_exprs) + 1)]
        ).T
        return histogram[0] * SCORE_STEP, histogram[1:]


def fit_to_labels(docs: DataFrame, labels: DataFrame) -> QualityRanker:
    """Fit a ranker and tune its threshold on binary labels. Scans `docs` multiple times."""
    ranker = QualityRanker.fit(docs, preferences_from_labels(labels))
    return ranker.cut_at(docs, ranker.best_quantile(docs, labels))


def _candidate_thresholds(bin_starts: np.ndarray) -> np.ndarray:
    """Return candidate thresholds below, between and above the score bins."""
    bin_ends = bin_starts + SCORE_STEP
    return np.concatenate(
        [bin_starts[:1], (bin_ends[:-1] + bin_starts[1:]) / 2, bin_ends[-1:]]
    )


def _extract_features(texts: list[bytes]) -> Iterator[np.ndarray]:
    for text, words in zip(texts, word_hashes(texts)):
        repeat_counts = [
            _count_repeats(words, WORD_SPAN),
            np.count_nonzero(words[1:] == words[:-1]),
            _count_repeats(window_hashes(words, 3), PHRASE_SPAN),
            _count_repeats(window_hashes(words, 8), len(words)),
            1,
        ]
        char_ratios = BYTE_CLASS_MATRIX @ byte_counts(text) / (len(text) + 1)
        # The square root spreads out small ratios, where prose and low-quality text already differ.
        yield np.sqrt(
            np.concatenate([char_ratios, np.divide(repeat_counts, len(words) + 1)])
        )


def _count_repeats(hashes: np.ndarray, span_size: int) -> int:
    """Count hashes that duplicate an earlier hash within the same non-overlapping span."""
    span_ids = np.arange(len(hashes), dtype=np.uint64) // span_size
    return len(hashes) - len(distinct(hashes + span_ids))
