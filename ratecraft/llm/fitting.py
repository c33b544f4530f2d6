"""Shared training utilities for corpus models: label cleaning, bounded sampling and L-BFGS."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit, pmod, xxhash64

HASH_RANGE = 1 << 40


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 `label` per `doc_id`, dropping nulls, other values and conflicting labels."""
    valid_labels = labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .filter("label IN (0, 1)")
    )
    return consistent_labels.withColumn("label", col("label").cast("int"))


def bounded_sample(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Return a deterministic sample of at most `max_rows` rows, selected by a hash of `keys`."""
    n_rows = df.count()
    if n_rows <= max_rows:
        return df
    sample_hash = pmod(xxhash64(*keys), lit(HASH_RANGE))
    # Prefilter so that each task does not send its own `max_rows` rows to the final task.
    candidates = df.filter(sample_hash < HASH_RANGE * (1.2 * max_rows + 100) / n_rows)
    return candidates.orderBy(sample_hash, *keys).limit(max_rows)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def minimize(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
    max_steps: int = 200,
) -> np.ndarray:
    """Minimise `loss_fn`, which returns the loss and its gradient, using L-BFGS (Nocedal, 1980)."""
    params, (loss, gradient) = initial_params, loss_fn(initial_params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    for _ in range(max_steps):
        step = -_apply_inverse_hessian(gradient, history)
        for _ in range(40):
            next_loss, next_gradient = loss_fn(params + step)
            if next_loss <= loss + 1e-4 * (gradient @ step):
                break
            step /= 2
        if loss - next_loss <= 1e-7 * abs(loss):
            break
        if step @ (gradient_delta := next_gradient - gradient) > 0:
            history.append((step, gradient_delta))
        params = params + step
        loss = next_loss
        gradient = next_gradient
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    direction *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for step, gradient_delta in history:
        direction += (
            alphas.pop() - gradient_delta @ direction / (step @ gradient_delta)
        ) * step
    return direction
