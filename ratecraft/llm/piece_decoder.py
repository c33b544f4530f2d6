"""Batch decoding with a precomputed vocabulary table, avoiding a tokenizer lookup per token."""

import re

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ratecraft.llm.word_encoder import concat_runs

BYTE_PIECE = re.compile(r"<0x([0-9A-Fa-f]{2})>")


class PieceDecoder:
    """Decodes token IDs to the same text as the model's decoder, skipping out-of-vocabulary IDs."""

    def __init__(self, decoder: Tokenizer):
        vocabulary = decoder.get_vocab()
        surface_forms = [b""] * (max(vocabulary.values()) + 2)
        for piece, token_id in vocabulary.items():
            byte_match = BYTE_PIECE.fullmatch(piece)
            surface_forms[token_id] = (
                bytes.fromhex(byte_match[1]) if byte_match else piece.encode()
            )
        self._decoder = decoder
        self._surfaces = pa.array(surface_forms, pa.large_binary())

    def decode(self, sequences: list[np.ndarray]) -> list[str]:
        if not sequences:
            return []
        token_ids = np.minimum(np.concatenate(sequences), len(self._surfaces) - 1)
        buffers = concat_runs(
            self._surfaces, token_ids, np.cumsum([0, *map(len, sequences)])
        )
        return list(map(self._text, buffers, sequences))

    def _text(self, buffer: pa.Buffer, token_ids: np.ndarray) -> str:
        try:
            return str(buffer, "utf-8")
        except UnicodeDecodeError:
            # Fall back to the decoder, which has its own replacement rule for invalid UTF-8.
            return self._decoder.decode(token_ids.tolist(), skip_special_tokens=False)
