"""A toxicity classifier on character n-grams scaled by naive Bayes log-count ratios.

Based on Wang and Manning, "Baselines and bigrams", 2012. Features are binary: an n-gram counts once
however often it occurs, so an insult has the same weight in a long text as in a short one.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, log, pmod, xxhash64

from ratecraft.llm.batches import GOLDEN_RATIO_64, distinct, map_texts, iter_text_slices
from ratecraft.llm.fitting import bounded_sample, clean_labels, minimize, sigmoid
from ratecraft.llm.joins import join_lookup
from ratecraft.runtime import run_concurrently, materialize

NGRAM_LENGTHS = range(4, 7)
BUCKET_BITS = 22
SMOOTHING = 1.0
# An n-gram enters the active set once its negative gradient exceeds the penalty by this fraction.
TOLERANCE = 0.1

ProbabilityFn = Callable[[list[bytes]], np.ndarray]
PUNCTUATION_TO_SPACE = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
)


@dataclass(frozen=True)
class ToxicityClassifier:
    """A sparse linear model: n-gram hash buckets and their coefficients (weight times ratio)."""

    buckets: np.ndarray
    effects: np.ndarray
    bias: float
    lengths: range = NGRAM_LENGTHS

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 40_000,
        max_entries: int = 5_000_000,
        penalty: float = 0.5,
        lengths: range = NGRAM_LENGTHS,
        features_per_round: int = 20_000,
    ) -> "ToxicityClassifier":
        """Train on the full `text` of the `docs` whose `doc_id` has a `label` of 0 or 1.

        The model is a logistic regression on all n-grams of the given `lengths`. The L1 `penalty`
        keeps the weights sparse, so long clean texts don't accumulate noise and the problem can be
        solved on an active set. This set starts with the most informative n-grams. After each fit,
        Spark computes the gradient for the remaining n-grams and adds up to `features_per_round`
        that would get a nonzero weight, until none qualify.

        Only the labelled rows are capped. Ratios are computed on at most `max_examples` ids,
        sampled by hash. The regression uses a subsample of these with about `max_entries` nonzero
        entries for the active features.

        Examples are deduplicated by text and label, and null text is treated as empty. Unless both
        classes are present, every text gets the same score: the smoothed fraction of toxic
        examples.
        """
        sampled_labels = bounded_sample(clean_labels(labels), max_examples, "doc_id")
        labelled = join_lookup(docs.select("doc_id", "text"), sampled_labels, "doc_id")
        examples = labelled.selectExpr("CAST(text AS string)", "label").distinct()
        examples = materialize(examples.withColumn("key", xxhash64("text", "label")))
        n_examples, n_toxic = examples.selectExpr(
            "count(*)", "count_if(label = 1)"
        ).first()
        prior = float(np.log((n_toxic + 0.1) / (n_examples - n_toxic + 0.9)))
        if n_toxic in (0, n_examples):
            return cls(np.zeros(0, np.int64), np.zeros(0), prior, lengths)
        ratios = _log_count_ratios(examples, lengths)
        active_set = materialize(_top_buckets(ratios, "evidence", features_per_round))
        while True:
            table = active_set.toArrow().sort_by("bucket")
            buckets = table["bucket"].to_numpy()
            examples, features, targets = _sample_within_budget(
                examples, buckets, lengths, max_entries
            )
            coefs, bias = _fit_logistic_regression(
                features, targets, table["ratio"].to_numpy(), prior, penalty
            )
            is_selected = np.abs(coefs) > 1e-3
            model = cls(buckets[is_selected], coefs[is_selected], bias, lengths)
            inactive = join_lookup(
                ratios, active_set.select("bucket"), "bucket", "left_anti"
            )
            candidates = _select_by_gradient(
                model, examples, len(targets), inactive, penalty
            )
            new_features = materialize(
                _top_buckets(candidates, "pull", features_per_round)
            )
            if new_features.isEmpty():
                return model
            active_set = active_set.union(new_features)

    @property
    def chances(self) -> ProbabilityFn:
        """A function from texts to toxicity probabilities that can be serialized to tasks."""
        buckets = self.buckets
        coefs = self.effects
        bias = self.bias
        lengths = self.lengths

        def predict_proba(texts: list[bytes]) -> np.ndarray:
            logits = [
                bias + coefs[indices].sum()
                for indices in _extract_features(texts, buckets, lengths)
            ]
            return sigmoid(np.array(logits))

        return predict_proba

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add or replace `score`, the probability that the full `text` is toxic, and `predicted`.

        `predicted` is 1 when the score is at least `threshold`. Null and empty texts have no
        n-grams, so their score depends only on the bias. Rows are scored independently, including
        duplicates.
        """
        scored = docs.withColumn(
            "score", map_texts(col("text"), self.chances, pa.float64())
        )
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def cross_validate(
    docs: DataFrame,
    labels: DataFrame,
    n_folds: int = 3,
    threshold: float = 0.5,
    **fit_params,
) -> DataFrame:
    """Run k-fold cross-validation on the labelled documents with the given `fit_params`.

    Returns one row: `n_documents`, `n_toxic`, `n_found` (true positives), `n_false_alarms` (false
    positives) and `log_loss`. Folds are assigned by text hash, so duplicates can't leak between the
    training and validation sets.
    """
    labelled = join_lookup(
        docs.select("doc_id", "text"), clean_labels(labels), "doc_id"
    )
    examples = materialize(
        labelled.withColumn("fold", pmod(xxhash64("text"), lit(n_folds)))
    )

    def score_fold(fold: int) -> DataFrame:
        train_df = examples.filter(col("fold") != fold)
        model = ToxicityClassifier.fit(
            train_df, train_df.select("doc_id", "label"), **fit_params
        )
        return model.score(examples.filter(col("fold") == fold), threshold)

    folds = run_concurrently(
        docs.sparkSession, *(partial(score_fold, fold) for fold in range(n_folds))
    )
    return reduce(DataFrame.union, folds).selectExpr(
        "count(*) AS n_documents",
        "count_if(label = 1) AS n_toxic",
        "count_if(label = 1 AND predicted = 1) AS n_found",
        "count_if(label = 0 AND predicted = 1) AS n_false_alarms",
        "-avg(ln(greatest(if(label = 1, score, 1 - score), 1e-15))) AS log_loss",
    )


def ngram_buckets(text: bytes, lengths: range) -> Iterator[np.ndarray]:
    """Yield a text's n-gram hash buckets, one array per length, ignoring case and punctuation."""
    normalized = (
        f" {text.translate(PUNCTUATION_TO_SPACE).decode(errors='replace').casefold()} "
    )
    codepoints = np.frombuffer(normalized.encode("utf-32-le"), "<u4").astype(np.uint64)
    hashes = codepoints * GOLDEN_RATIO_64
    for length in range(1, lengths.stop):
        if length > 1:
            hashes = (hashes[:-1] + codepoints[length - 1 :]) * GOLDEN_RATIO_64
        if length in lengths:
            yield (hashes >> (64 - BUCKET_BITS)).view(np.int64)


def _extract_features(
    texts: list[bytes], buckets: np.ndarray, lengths: range
) -> Iterator[np.ndarray]:
    """Yield each text's feature indices into `buckets`, which must be sorted ascending."""
    is_feature = np.zeros(1 << BUCKET_BITS, bool)
    is_feature[buckets] = True
    for text in texts:
        matched = np.concatenate(
            [ids[is_feature[ids]] for ids in ngram_buckets(text, lengths)]
        )
        yield np.searchsorted(buckets, distinct(matched)).astype(np.int32)


def _count_ngrams(
    lengths: range, examples: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count each bucket's document frequency in a partition's clean and toxic examples."""
    counts = np.zeros((2, 1 << BUCKET_BITS), np.int32)
    for batch in examples:
        texts = chain.from_iterable(iter_text_slices(batch["text"]))
        for text, label in zip(texts, batch["label"].to_pylist()):
            # NumPy fancy indexing increments a repeated index only once.
            counts[label][np.concatenate(list(ngram_buckets(text, lengths)))] += 1
    seen = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        {"bucket": seen, "clean": counts[0, seen], "toxic": counts[1, seen]}
    )


def _log_count_ratios(examples: DataFrame, lengths: range) -> DataFrame:
    """Return each `bucket` with its log-count `ratio` and `evidence`, a feature selection score."""
    count_partition = partial(_count_ngrams, lengths)
    counts = materialize(
        examples.mapInArrow(count_partition, "bucket bigint, clean int, toxic int")
        .groupBy("bucket")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )
    totals = counts.agg(F.sum("clean"), F.sum("toxic")).first()
    n_clean, n_toxic = (total or 1 for total in totals)
    # Split the smoothing in proportion to class size, so an unseen n-gram favours neither class.
    smoothing = 2 * SMOOTHING / (n_clean + n_toxic)
    p_clean = col("clean") / n_clean + smoothing
    p_toxic = col("toxic") / n_toxic + smoothing
    p_pooled = (col("clean") + col("toxic")) / (n_clean + n_toxic) + smoothing
    gain = col("toxic") * log(p_toxic / p_pooled) + col("clean") * log(
        p_clean / p_pooled
    )
    ratio = log(p_toxic / p_clean)
    return counts.select(
        "bucket", ratio.alias("ratio"), (gain * F.abs(ratio)).alias("evidence")
    )


def _top_buckets(ratios: DataFrame, order_by: str, limit: int) -> DataFrame:
    return (
        ratios.orderBy(desc(order_by), "bucket").limit(limit).select("bucket", "ratio")
    )


def _sample_within_budget(
    examples: DataFrame, buckets: np.ndarray, lengths: range, max_entries: int
) -> tuple[DataFrame, pa.ListArray, np.ndarray]:
    """Downsample by hash to about `max_entries` entries; return examples, features and labels."""
    extract = partial(_extract_features, buckets=buckets, lengths=lengths)
    features = map_texts(col("text"), extract, pa.list_(pa.int32()))
    df = materialize(examples.select("key", "label", features.alias("features")))
    n_rows, n_entries = df.selectExpr("count(*)", "sum(size(features))").first()
    if n_entries > max_entries:
        df = materialize(
            bounded_sample(df, max(n_rows * max_entries // n_entries, 1), "key")
        )
        examples = join_lookup(examples, df.select("key"), "key", "left_semi")
    table = df.toArrow().sort_by("key")
    return examples, table["features"].combine_chunks(), table["label"].to_numpy()


def _select_by_gradient(
    model: ToxicityClassifier,
    examples: DataFrame,
    n_rows: int,
    ratios: DataFrame,
    penalty: float,
) -> DataFrame:
    """Return the rows of `ratios` whose negative loss gradient (`pull`) exceeds the penalty."""
    max_abs_ratio = ratios.agg(F.max(F.abs("ratio"))).first()[0] or 1
    # Quantize residuals to integers so the sums don't depend on summation order. The total
    # rounding error shifts a gradient by less than half the tolerance.
    resolution = TOLERANCE * penalty / (max_abs_ratio * n_rows)
    predict_proba = model.chances
    lengths = model.lengths

    def sum_residuals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            labels = iter(batch["label"].to_pylist())
            for texts in iter_text_slices(batch["text"]):
                for text, probability, label in zip(
                    texts, predict_proba(texts), labels
                ):
                    buckets = np.concatenate(list(ngram_buckets(text, lengths)))
                    sums[buckets] += round((label - probability) / resolution)
        nonzero_buckets = np.flatnonzero(sums)
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "error": sums[nonzero_buckets]}
        )

    residuals = examples.mapInArrow(sum_residuals, "bucket bigint, error bigint")
    combined = residuals.unionByName(
        ratios.select("bucket", "ratio"), allowMissingColumns=True
    )
    neg_gradient = (F.sum("error") * resolution * F.max("ratio")).alias("pull")
    gradients = combined.groupBy("bucket").agg(
        F.max("ratio").alias("ratio"), neg_gradient
    )
    return gradients.filter(col("pull") > (1 + TOLERANCE) * penalty)


def _fit_logistic_regression(
    features: pa.ListArray,
    targets: np.ndarray,
    ratios: np.ndarray,
    prior: float,
    penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit on binary features scaled by `ratios`; return the weights times ratios, and the bias.

    Each weight is the square of an unconstrained parameter. This forces an n-gram's coefficient to
    have the same sign as its ratio, and makes the L1 penalty smooth.
    """
    rows = features.value_parent_indices().to_numpy()
    columns = features.flatten().to_numpy().astype(np.int64)

    def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        theta, bias = params[:-1], params[-1]
        logits = bias + np.bincount(rows, (theta**2 * ratios)[columns], len(targets))
        errors = sigmoid(logits) - targets
        weight_grad = np.bincount(columns, errors[rows], len(ratios)) * ratios + penalty
        value = (np.logaddexp(0, logits) - targets * logits).sum() + penalty * (
            theta @ theta
        )
        return value, np.append(2 * theta * weight_grad, errors.sum())

    params = minimize(loss, np.append(np.full(len(ratios), 0.03), prior), max_steps=100)
    return params[:-1] ** 2 * ratios, float(params[-1])
