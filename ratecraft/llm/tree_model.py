"""A tree-structured conditional random field with exact sum-product inference."""

from dataclasses import dataclass

import numpy as np

from ratecraft.llm.fitting import minimize

# Node states: wraps the main content, is part of it, or contains none of it.
FRAME, CONTENT, CLUTTER = range(3)
N_STATES = 3


@dataclass(frozen=True)
class Forest:
    """The nodes of multiple trees as flat arrays. A root has depth 0 and is its own parent."""

    parents: np.ndarray
    depths: np.ndarray
    features: np.ndarray
    masses: np.ndarray

    def levels(self) -> list[np.ndarray]:
        """Return the node indices grouped by depth, roots first."""
        by_depth = np.argsort(self.depths, kind="stable")
        return np.split(by_depth, np.cumsum(np.bincount(self.depths))[:-1])


@dataclass(frozen=True)
class TreeModel:
    """Pairwise potentials over parent and child states, computed from the child's features.

    `weights[s, t]` scores a child in state `t` under a parent in state `s`, relative to the child's
    other states. `weights[-1, t]` adds evidence for `t` in proportion to the node's mass. Masses
    sum to 1 within a tree, so many small nodes can't outweigh their container by count alone.
    """

    weights: np.ndarray

    @classmethod
    def fit(
        cls, forest: Forest, states: np.ndarray, penalty: float = 0.1
    ) -> "TreeModel":
        """Maximise the likelihood of the observed node `states`, with an L2 `penalty`."""
        shape = (N_STATES + 1, N_STATES, forest.features.shape[1])
        observed = np.zeros((N_STATES, N_STATES, len(states)))
        parent_states = np.where(forest.depths > 0, states[forest.parents], FRAME)
        observed[parent_states, states, np.arange(len(states))] = 1

        def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
            transitions, evidence = cls(weights.reshape(shape))._log_potentials(forest)
            log_partition, expected = sum_product(forest, transitions + evidence)
            errors = expected - observed
            transition_grad = errors - np.exp(transitions) * errors.sum(
                axis=1, keepdims=True
            )
            evidence_grad = errors.sum(axis=0, keepdims=True) * forest.masses
            score_grad = np.concatenate([transition_grad, evidence_grad]).reshape(
                -1, len(states)
            )
            value = log_partition - (observed * (transitions + evidence)).sum()
            gradient = (score_grad @ forest.features).ravel()
            return (
                value + penalty * (weights @ weights) / 2,
                gradient + penalty * weights,
            )

        return cls(
            minimize(loss, np.zeros(shape).ravel(), max_steps=120).reshape(shape)
        )

    def marginals(self, forest: Forest) -> np.ndarray:
        """Return the marginal probability of each state (rows) for each node (columns)."""
        return sum_product(forest, sum(self._log_potentials(forest)))[1].sum(axis=0)

    def _log_potentials(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        flat_weights = self.weights.reshape(-1, self.weights.shape[-1])
        scores = (flat_weights @ forest.features.T).reshape(N_STATES + 1, N_STATES, -1)
        return (
            scores[:-1] - _logsumexp(scores[:-1])[:, None],
            scores[-1:] * forest.masses,
        )


def sum_product(forest: Forest, log_potentials: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the forest's log partition function and each edge's joint distribution.

    The input and output arrays are both indexed by parent state, child state and child node. A root
    is treated as the child of a `FRAME` node.
    """
    roots, *levels = forest.levels()
    inside = np.zeros(log_potentials.shape[1:])
    upward = np.zeros_like(inside)
    for nodes in reversed([roots, *levels]):
        upward[:, nodes] = _logsumexp(
            log_potentials.take(nodes, 2) + inside.take(nodes, 1)
        )
        if nodes is not roots:
            for state in range(N_STATES):
                np.add.at(inside[state], forest.parents[nodes], upward[state, nodes])

    # The downward message is the parent's belief with the child's upward message divided out.
    conditionals = np.exp(log_potentials + inside - upward[:, None])
    parent_beliefs = np.zeros_like(inside)
    beliefs = np.zeros_like(inside)
    parent_beliefs[FRAME, roots] = 1
    beliefs[:, roots] = conditionals[FRAME].take(roots, 1)
    for nodes in levels:
        parent_beliefs[:, nodes] = parent_probs = beliefs.take(forest.parents[nodes], 1)
        beliefs[:, nodes] = (parent_probs[:, None] * conditionals.take(nodes, 2)).sum(
            axis=0
        )
    return float(upward[FRAME, roots].sum()), parent_beliefs[:, None] * conditionals


def _logsumexp(scores: np.ndarray) -> np.ndarray:
    """Compute a numerically stable log-sum-exp over the child's states."""
    max_scores = scores.max(axis=1)
    return max_scores + np.log(np.exp(scores - max_scores[:, None]).sum(axis=1))
