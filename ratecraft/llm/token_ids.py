"""Encode full texts as little-endian 32-bit token ids, the format training data loaders read."""

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer, pre_tokenizers

from ratecraft.llm.batches import iter_array_slices

ID_TYPE = np.dtype("<u4")
MAX_DEFINITION_CHARS = 64 << 20
# Larger slices have a lower fraction of distinct words, so deduplication saves more work.
SLICE_BYTES = 32 << 20
WORDS_PER_CALL = 256

PLAIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+[,.]?$"
LOWER_CASE_WORD = "^[a-zß-öø-ÿ]+$"
# Edge cases where per-word encoding is most likely to differ from full-text encoding.
PROBE_TEXTS = [
    "",
    " \t",
    "The quick,  brown\tfox. JUMPED\r\nover\x0b\x0cthe lazy dogs, it's said. ",
    "Straße, ÉLÈVE. año ÿ e\N{COMBINING ACUTE ACCENT} \N{COMBINING CARON} a\N{NO-BREAK SPACE}b",
    "3.14, x2 a.b ... ,. 漢字 \N{COMPASS} <|endoftext|>",
]


class TextEncoder:
    """Wraps a `tokenizers` tokenizer built from a JSON `definition`, and is serialized to tasks.

    A BPE tokenizer that uses an end-of-word suffix, drops whitespace and lowercases its input
    encodes a word the same way in any context. If `PROBE_TEXTS` confirm this, each distinct word is
    encoded once, and purely alphabetic words need only the BPE merges. Any other tokenizer encodes
    full texts. No special tokens are added.
    """

    def __init__(self, definition: str):
        if len(definition) > MAX_DEFINITION_CHARS:
            raise ValueError(
                f"A tokenizer may have at most {MAX_DEFINITION_CHARS} characters."
            )
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab().items()
        self._word_ends = [
            idx for token, idx in vocabulary if suffix and token.endswith(suffix)
        ]
        probes = pa.array(PROBE_TEXTS)
        self.encodes_by_word = bool(suffix) and self._by_word(probes) == self._whole(
            probes
        )

    def ids(self, text: Column) -> Column:
        """Return the packed token ids of the full text. Null text gives an empty value."""

        def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                texts = batch.fill_null("")
                if self.encodes_by_word:
                    yield from map(self._by_word, iter_array_slices(texts, SLICE_BYTES))
                else:
                    yield from map(self._whole, iter_array_slices(texts))

        # Mark the UDF nondeterministic so the optimizer doesn't evaluate it again inside a filter.
        return arrow_udf(encode_batches, "binary").asNondeterministic()(
            text.cast("string")
        )

    def _whole(self, texts: pa.Array) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array(
            [np.array(enc.ids, ID_TYPE).tobytes() for enc in encodings], pa.binary()
        )

    def _by_word(self, texts: pa.Array) -> pa.Array:
        def normalize_and_encode(words: pa.Array) -> pa.Array:
            spaced = pc.replace_substring(
                pc.replace_substring(words, ",", " ,"), ".", " ."
            )
            is_plain = pc.match_substring_regex(words, PLAIN_WORD)
            return _encode_by_word(
                pc.if_else(is_plain, pc.utf8_lower(spaced), words), self._words
            )

        return _encode_by_word(texts, normalize_and_encode)

    def _words(self, words: pa.Array) -> pa.Array:
        is_plain = np.asarray(pc.match_substring_regex(words, LOWER_CASE_WORD))
        parts = self._any_words(words.filter(~is_plain)), self._plain_words(
            words.filter(is_plain)
        )
        return pa.concat_arrays(parts).take(
            np.argsort(np.argsort(is_plain, kind="stable"))
        )

    def _any_words(self, words: pa.Array) -> pa.Array:
        ids, counts = [], [[0]]
        for batch in _batch_words(words):
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            counts.append(np.bincount(encoding.word_ids, minlength=len(batch)))
        return _cut(
            np.array(ids, ID_TYPE), np.concatenate(counts).cumsum() * ID_TYPE.itemsize
        )

    def _plain_words(self, words: pa.Array) -> pa.Array:
        bpe = Tokenizer(self._tokenizer.model)
        bpe.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        results = (
            bpe.encode_batch_fast([batch], is_pretokenized=True)
            for batch in _batch_words(words)
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for (encoding,) in results), ID_TYPE
        )
        end_offsets = np.flatnonzero(np.isin(ids, self._word_ends)) + 1
        if len(end_offsets) != len(words):
            return self._any_words(words)
        return _cut(ids, np.append(0, end_offsets) * ID_TYPE.itemsize)


def _encode_by_word(
    texts: pa.Array, encode: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Apply `encode` to the distinct words and concatenate the results for each text."""
    words = pc.ascii_split_whitespace(texts)
    dict_array = words.flatten().dictionary_encode()
    _, offsets, data = encode(dict_array.dictionary).take(dict_array.indices).buffers()
    return _cut(data or b"", np.frombuffer(offsets, np.int32)[words.offsets])


def _batch_words(words: pa.Array) -> Iterator[list[str]]:
    starts = range(0, len(words), WORDS_PER_CALL)
    return (words[start : start + WORDS_PER_CALL].to_pylist() for start in starts)


def _cut(data, offsets: np.ndarray) -> pa.Array:
    """Split `data` at the byte `offsets` into a binary array, without copying it."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
