"""Brute-force reference implementations of the models, using dense matrices instead of Spark."""

import re
from collections import defaultdict
from functools import cached_property
from hashlib import md5
from math import ceil, isfinite, log

import numpy as np
import pyarrow.parquet as pq

ALPHAS = np.arange(11) / 10


def mean(values):
    values = list(values)
    return float(np.mean(values)) if values else np.nan


def rmse(errors):
    return np.sqrt(mean(np.square(list(errors))))


def accuracy(errors):
    return 100 * mean(np.abs(list(errors)).round(3) <= 1)


def clip(scores):
    return np.clip(scores, 1, 5)


def group_by_user(triples):
    grouped = defaultdict(dict)
    for user, item, value in triples:
        grouped[user][item] = value
    return grouped


def get_latest_by_key(rows, n_keys):
    """Return the latest `(seq, *key, ...)` row per key, skipping keys that contain a null."""
    sorted_rows = sorted(rows, key=lambda row: row[0])
    return {
        row[1 : 1 + n_keys]: row
        for row in sorted_rows
        if None not in row[1 : 1 + n_keys]
    }


def is_valid_rating(row):
    return row[3] is not None and 1 <= row[3] <= 5


def is_valid_listing(listing):
    return all(value is not None and isfinite(value) for value in listing[4:6])


def get_latest_valid_rows(rows, n_keys, is_valid):
    return sorted(
        filter(is_valid, get_latest_by_key(rows, n_keys).values()),
        key=lambda row: row[0],
    )


def upsert_rows(stored, updates, n_keys, is_valid):
    """Upsert `updates` into `stored` and return the valid rows with their change type appended."""
    existing = get_latest_by_key(stored, n_keys)
    merged = {key: (*row, "kept") for key, row in existing.items()}
    for key, row in get_latest_by_key(updates, n_keys).items():
        merged[key] = (*row, "updated" if key in existing else "inserted")
    return list(filter(is_valid, merged.values()))


def best(ids, scores, size, decimals=6, excluded=()):
    """Return (rank, id, score) for the top `size` ids. Ties preserve the order of `ids`."""
    order = np.argsort(-np.round(scores, decimals), kind="stable")[
        : max(size, 0) + len(excluded)
    ]
    top_indices = [index for index in order if ids[index] not in excluded][
        : max(size, 0)
    ]
    return [
        (rank, ids[index], scores[index]) for rank, index in enumerate(top_indices, 1)
    ]


def ranking_metrics(recommended, test_ratings, k=10, threshold=4):
    """Compute hits, precision, recall and NDCG at `k` for one user's recommendations."""

    def dcg(ratings):
        return sum(
            rating / np.log2(rank + 1) for rank, rating in enumerate(ratings[:k], 1)
        )

    relevant = {item for item, rating in test_ratings.items() if rating >= threshold}
    hits = len(relevant.intersection(recommended))
    ndcg = dcg([test_ratings.get(item, 0) for item in recommended]) / dcg(
        sorted(test_ratings.values())[::-1]
    )
    return hits, hits / k, hits / len(relevant), ndcg


class UserBasedPredictor:
    """User-based k-NN predictor. Swap the user and item ids for item-based prediction."""

    def __init__(self, triples, k=30):
        self.k = k
        self.ids = sorted({entity for entity, _, _ in triples})
        self.rows = {entity: index for index, entity in enumerate(self.ids)}
        self.columns = {
            other: index for index, other in enumerate({t[1] for t in triples})
        }
        ratings = np.full((len(self.rows), len(self.columns)), np.nan)
        for entity, other, rating in triples:
            ratings[self.rows[entity], self.columns[other]] = rating
        self.overall = mean(rating for *_, rating in triples)
        self.means = np.array([mean(row[~np.isnan(row)]) for row in ratings])
        self.residuals = ratings - self.means[:, None]
        vectors = np.nan_to_num(self.residuals)
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        normalized = vectors / np.where(norms > 1e-9, norms, np.inf)
        self.similarity = (normalized @ normalized.T).round(9)

    def nearest(self, entity, other):
        """Return (id, similarity, residual) for a pair's top `k` neighbors, most similar first."""
        if entity not in self.rows or other not in self.columns:
            return []
        residuals = self.residuals[:, self.columns[other]]
        similarities = self.similarity[self.rows[entity]]
        neighbors = sorted(
            np.flatnonzero(~np.isnan(residuals)), key=lambda i: -similarities[i]
        )[: self.k]
        return [(self.ids[i], similarities[i], residuals[i]) for i in neighbors]

    def most_similar(self, entity, size):
        ranked = best(self.ids, self.similarity[self.rows[entity]], size, 9, {entity})
        return [entry for entry in ranked if entry[2] > 0]

    @cached_property
    def _scores(self):
        """The score matrix, with a trailing row and column for unknown ids."""
        scores = np.tile(
            np.append(self.means, self.overall)[:, None], len(self.columns) + 1
        )
        for column, residuals in enumerate(self.residuals.T):
            raters = np.flatnonzero(~np.isnan(residuals))
            order = np.argsort(-self.similarity[:, raters], axis=1, kind="stable")[
                :, : self.k
            ]
            weights = np.take_along_axis(self.similarity[:, raters], order, axis=1)
            total = np.abs(weights).sum(axis=1)
            offsets = (weights * residuals[raters][order]).sum(axis=1) / np.where(
                total, total, 1
            )
            scores[:-1, column] += offsets
        return scores

    def scores(self, entities, others):
        rows = [self.rows.get(entity, -1) for entity in entities]
        return self._scores[
            np.ix_(rows, [self.columns.get(other, -1) for other in others])
        ]


class Neighborhood:
    def __init__(self, triples, k=30):
        self.user_side = UserBasedPredictor(triples, k)
        self.item_side = UserBasedPredictor(
            [(item, user, rating) for user, item, rating in triples], k
        )

    def scores(self, user, items, alpha=0.5):
        user_scores = self.user_side.scores([user], items)
        item_scores = self.item_side.scores(items, [user])
        return alpha * user_scores[0] + (1 - alpha) * item_scores[:, 0]

    def errors(self, triples, alpha=0.5):
        return [
            clip(self.scores(u, [i], alpha)[0]) - rating for u, i, rating in triples
        ]


def elastic_net(features, target, l1, l2):
    """Fit the intercept and weights by proximal gradient descent until convergence."""
    centered = features - features.mean(axis=0)
    step = 1 / (np.linalg.norm(centered, 2) ** 2 / len(target) + l2)
    weights = np.zeros(features.shape[1])
    while True:
        gradient = (centered @ weights - target) @ centered / len(target) + l2 * weights
        updated = weights - step * gradient
        weights, previous = (
            np.sign(updated) * np.maximum(np.abs(updated) - step * l1, 0),
            weights,
        )
        if np.abs(weights - previous).max() < 1e-12:
            return mean(target - features @ weights), weights


def ridge(features, target, penalty=0.01):
    u, s, vt = np.linalg.svd(features - features.mean(axis=0), full_matrices=False)
    weights = (s / (s**2 + penalty) * ((target - target.mean()) @ u)) @ vt
    return mean(target - features @ weights), weights
