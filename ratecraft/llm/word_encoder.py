"""Batch encoding that runs a tokenizer once per distinct word instead of once per occurrence."""

import re
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa

from ratecraft.llm.piece_model import SPACE_MARKER, PieceModel

MAX_CACHED_CHARS = 4 << 20
WORDS_PER_RUN = 64
TEXTS_PER_BATCH = 8192

# No normaliser collapses or strips a space between two visible characters.
VISIBLE = r"[\w!-~]"
PLAIN_WORD = re.compile(rf"{VISIBLE}+")
ACROSS_LINES = re.compile(rf"{VISIBLE}+(?:\n+{VISIBLE}+)+")


def concat_runs(
    parts: pa.LargeBinaryArray, indices: pa.Array | np.ndarray, bounds: np.ndarray
) -> list[pa.Buffer]:
    """Take the `parts` at `indices` and concatenate their bytes between consecutive `bounds`."""
    _, offsets, data = parts.take(indices).buffers()
    run_offsets = np.frombuffer(offsets, np.int64, len(indices) + 1)[bounds].tolist()
    return [data[start:stop] for start, stop in pairwise(run_offsets)]


class WordEncoder:
    """Encodes texts with a model's tokenizer and caches the token ids of each word.

    Texts are split only at boundaries that no piece can span. Each task has its own cache, which
    is cleared once the cached words total more than `max_chars` characters.
    """

    def __init__(self, model: PieceModel, max_chars: int = MAX_CACHED_CHARS):
        self._tokenizer = model.encoder()
        self._may_cut = model.encodes_words_alone()
        self._starts_word = np.array(
            [piece.text.startswith(SPACE_MARKER) for piece in model.pieces]
        )
        self._marks_every_word = any(
            piece.text == SPACE_MARKER for piece in model.pieces
        )
        self._known: dict[str, bytes] = {}
        self._n_chars, self._max_chars = 0, max_chars

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if self._n_chars > self._max_chars:
            self._known, self._n_chars = {}, 0
        if not texts:
            return []
        # Keep word occurrences in Arrow; convert only the batch's distinct words to Python objects.
        words, bounds = self._cut(texts)
        words = words.dictionary_encode()
        encoded_words = self._ids_of(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        packed = concat_runs(
            pa.array(encoded_words, pa.large_binary()), words.indices, bounds
        )
        return [np.frombuffer(ids, np.int32) for ids in packed]

    def _cut(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Split texts into space-terminated words; return them and each text's word offsets."""
        joined = " ".join([*texts, ""])
        codepoints = np.frombuffer(joined.encode("utf-32-le"), "<i4")
        data = joined.encode()
        space_indices = np.flatnonzero(codepoints == ord(" "))
        adjacent_chars = codepoints.take(
            [space_indices - 1, space_indices + 1], mode="wrap"
        )
        is_visible = np.bincount(adjacent_chars.ravel()) > 0
        for codepoint in np.flatnonzero(is_visible):
            is_visible[codepoint] = PLAIN_WORD.match(chr(codepoint)) is not None
        is_boundary = is_visible[adjacent_chars].all(axis=0) & self._may_cut
        text_ends = space_indices.searchsorted(
            np.cumsum([len(text) + 1 for text in texts]) - 1
        )
        is_boundary[text_ends] = True
        end_offsets = (
            np.flatnonzero(np.frombuffer(data, np.uint8) == ord(" "))[is_boundary] + 1
        )
        buffers = pa.py_buffer(np.append(0, end_offsets)), pa.py_buffer(data)
        words = pa.LargeStringArray.from_buffers(len(end_offsets), *buffers)
        return words, np.append(0, is_boundary.cumsum()[text_ends])

    def _ids_of(self, words: list[str]) -> list[bytes]:
        """Return packed ids for distinct space-terminated words from `_cut`, caching new ones."""
        results = list(map(self._known.get, words))
        miss_indices = [idx for idx, ids in enumerate(results) if ids is None]
        uncached, encoded = [words[idx][:-1] for idx in miss_indices], {}
        self._n_chars += sum(map(len, uncached))
        remaining = uncached
        if self._may_cut and self._marks_every_word:
            for pattern in (PLAIN_WORD, ACROSS_LINES):
                encoded |= self._learn_in_runs(
                    list(filter(pattern.fullmatch, remaining))
                )
                remaining = [word for word in remaining if word not in encoded]
        for word, ids in zip(remaining, self._batch_ids(remaining)):
            encoded[word] = np.array(ids, np.int32).tobytes()
        for idx, word in zip(miss_indices, uncached):
            results[idx] = self._known[words[idx]] = encoded[word]
        return results

    def _learn_in_runs(self, words: list[str]) -> dict[str, bytes]:
        """Encode many words as a single text to reduce the tokenizer's per-text overhead.

        The ids are split at each word-initial piece. Returns an empty dict if normalisation has
        split any word in two.
        """
        runs = [
            " ".join(words[i : i + WORDS_PER_RUN])
            for i in range(0, len(words), WORDS_PER_RUN)
        ]
        ids = np.fromiter(chain.from_iterable(self._batch_ids(runs)), np.int32)
        start_offsets = np.flatnonzero(self._starts_word[ids]) * ids.itemsize
        if len(start_offsets) != len(words):
            return {}
        packed = ids.tobytes()
        bounds = pairwise([*start_offsets.tolist(), ids.nbytes])
        return dict(zip(words, [packed[start:stop] for start, stop in bounds]))

    def _batch_ids(self, texts: list[str]) -> Iterator[list[int]]:
        """Yield each text's token ids. The tokenizer encodes each batch on multiple threads."""
        for start in range(0, len(texts), TEXTS_PER_BATCH):
            batch = texts[start : start + TEXTS_PER_BATCH]
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield encoding.ids
