"""A boilerplate classifier over DOM node names, trained on labelled pages.

A word's meaning depends on context: "sidebar" indicates boilerplate on a short list of links, but
not on the container of the whole article. A node's words and shape features therefore share one
hidden layer. The output is one of the input features of the tree model.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from ratecraft.llm.dom import TRAIT_BITS, Page
from ratecraft.llm.fitting import minimize, sigmoid

N_HIDDEN = 8
MIN_PAGES_PER_WORD = 3
MAX_WORDS = 2000


@dataclass(frozen=True)
class NameModel:
    """`words` maps the vocabulary to rows of `word_weights`; out-of-vocabulary words use row 0."""

    words: Mapping[str, int]
    word_weights: np.ndarray
    shape_weights: np.ndarray
    output_weights: np.ndarray

    @classmethod
    def fit(
        cls,
        pages: Sequence[Page],
        boilerplate_masks: Sequence[np.ndarray],
        penalty: float = 0.3,
    ) -> "NameModel":
        """Train the model to predict which containers are the roots of boilerplate subtrees."""
        doc_freqs = Counter(
            word for page in pages for word in set().union(*page.names.values())
        )
        top_words = sorted(doc_freqs, key=lambda word: (-doc_freqs[word], word))[
            :MAX_WORDS
        ]
        frequent_words = (
            word for word in top_words if doc_freqs[word] >= MIN_PAGES_PER_WORD
        )
        vocab = {word: word_id for word_id, word in enumerate(frequent_words, 1)}

        shapes, word_bags, labels = [], [], []
        for page, is_boilerplate in zip(pages, boilerplate_masks):
            is_container = np.array(page.traits) & TRAIT_BITS["text"] == 0
            nodes = np.flatnonzero(is_container & ~is_boilerplate[page.parents])
            shapes.append(page.shapes()[nodes])
            labels.append(is_boilerplate[nodes])
            word_bags += [page.names.get(node, ()) for node in nodes]
        shapes, labels = np.concatenate(shapes), np.concatenate(labels)
        nodes, word_ids = _node_word_indices(vocab, dict(enumerate(word_bags)))

        def unpack_params(params: np.ndarray) -> "NameModel":
            weights = params.reshape(-1, N_HIDDEN)
            return cls(
                vocab,
                weights[: len(vocab) + 1],
                weights[len(vocab) + 1 : -1],
                weights[-1],
            )

        def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
            model = unpack_params(params)
            hidden = model._hidden(shapes, nodes, word_ids)
            logits = hidden @ model.output_weights
            errors = sigmoid(logits) - labels
            hidden_errors = errors[:, None] * model.output_weights * (1 - hidden**2)
            word_gradient = np.zeros_like(model.word_weights)
            np.add.at(word_gradient, word_ids, hidden_errors[nodes])
            gradient = np.vstack(
                [word_gradient, shapes.T @ hidden_errors, errors @ hidden]
            ).ravel()
            log_loss = (np.logaddexp(0, logits) - labels * logits).sum()
            return (
                log_loss + penalty * (params @ params) / 2,
                gradient + penalty * params,
            )

        n_weights = (len(vocab) + shapes.shape[1] + 2) * N_HIDDEN
        initial_params = np.random.default_rng(0).normal(0, 0.1, n_weights)
        return unpack_params(minimize(compute_loss_and_gradient, initial_params))

    def suspicions(self, page: Page, shapes: np.ndarray) -> np.ndarray:
        """Return the probability that each node is a boilerplate subtree root, given its `shapes`."""
        hidden = self._hidden(shapes, *_node_word_indices(self.words, page.names))
        return sigmoid(hidden @ self.output_weights) * (
            np.array(page.traits) & TRAIT_BITS["text"] == 0
        )

    def _hidden(
        self, shapes: np.ndarray, nodes: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        pre_activations = shapes @ self.shape_weights
        np.add.at(pre_activations, nodes, self.word_weights[word_ids])
        return np.tanh(pre_activations)


def _node_word_indices(
    vocab: Mapping[str, int], words_by_node: Mapping[int, set[str]]
) -> np.ndarray:
    """Return parallel arrays of node indices and word ids, with one entry per distinct pair."""
    pairs = {
        (node, vocab.get(word, 0))
        for node, words in words_by_node.items()
        for word in words
    }
    return np.array(sorted(pairs), np.intp).reshape(-1, 2).T
