"""SentencePiece encoding and decoding for a corpus, backed by the `tokenizers` library."""

import os
import zlib
from collections.abc import Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, coalesce, col
from sentencepiece import SentencePieceProcessor

from ratecraft.llm.batches import map_texts
from ratecraft.llm.columns import with_fields
from ratecraft.llm.piece_decoder import PieceDecoder
from ratecraft.llm.piece_model import PieceModel
from ratecraft.llm.word_encoder import WordEncoder
from ratecraft.sources.folders import HadoopPath

MAX_MODEL_BYTES = 64 << 20
ROWS_PER_DECODE = 256
ENCODING_TYPE = pa.struct(
    {
        "ids": pa.list_(pa.int32()),
        "n_tokens": pa.int64(),
        "round_trip": pa.bool_(),
        "parity": pa.bool_(),
    }
)

# Edge cases where the two tokenizer implementations are most likely to differ.
PROBE_TEXTS = [
    "",
    " leading and trailing ",
    "Tabs\tand\r\nlines\n\n  indented 12345.678",
    "<s> typed controls </s> <unk> <0x41>",
    "Ünïcödé ﬁ ½ e\N{COMBINING ACUTE ACCENT} \N{NO-BREAK SPACE} 漢字 \N{COMPASS} \x00",
    *(f"a{' ' * n_spaces}b" for n_spaces in range(1, 50)),
]


class PieceTokenizer:
    """A SentencePiece tokenizer that encodes batches using `threads` threads per task.

    The constructor checks parity with the `sentencepiece` library on `PROBE_TEXTS` and raises
    `ValueError` on a mismatch. The model is serialized with the tasks, so executors do not need
    the model file.
    """

    def __init__(self, serialized: bytes, threads: int = 2):
        if len(serialized) > MAX_MODEL_BYTES:
            raise ValueError(f"A model may have at most {MAX_MODEL_BYTES} bytes.")
        model = PieceModel.parse(serialized)
        self._serialized = serialized
        self._threads = threads
        self._encoder = WordEncoder(model)
        self._decoder = model.decoder()
        self._added_prefix = " " if model.adds_marker else ""
        reference = SentencePieceProcessor(model_proto=serialized)
        for text, ids in zip(PROBE_TEXTS, self._encoder.encode(PROBE_TEXTS)):
            if ids.tolist() != reference.encode(text):
                raise ValueError(
                    f"The rebuilt model and SentencePiece disagree on {text!r}."
                )

    @classmethod
    def load(cls, spark: SparkSession, path: str, threads: int = 2) -> "PieceTokenizer":
        """Load a model from any file system accessible to the Spark session."""
        return cls(HadoopPath(spark, path).read_bytes(), threads)

    def encode(self, docs: DataFrame, parity_every: int = 1) -> DataFrame:
        """Tokenize `text` without truncation, adding `ids`, `n_tokens` and two validation columns.

        `round_trip` is true if `decode` reproduces the text. It is false if the model normalizes
        the text or the text contains the model's whitespace marker. `parity` is true if encoding
        and decoding match the `sentencepiece` library. Parity is checked on every row by default;
        `parity_every=N` samples one in N texts by checksum and leaves the rest null.

        Null and empty texts produce no ids. Control tokens such as "<s>" are treated as plain text.
        Rows are encoded independently, including duplicates. Existing output columns are replaced.
        """
        reference = SentencePieceProcessor(model_proto=self._serialized)
        decoder = PieceDecoder(self._decoder)

        def matches_reference(text: str, ids: list[int], decoded: str) -> bool:
            return ids == reference.encode(text) and decoded == reference.decode(ids)

        def encode_batch(raw_texts: list[bytes]) -> Iterator[tuple]:
            self._size_thread_pool()
            texts = [text.decode(errors="replace") for text in raw_texts]
            encoded = self._encoder.encode(texts)
            decoded_texts = self._decode(decoder, encoded)
            for raw_text, text, ids, decoded in zip(
                raw_texts, texts, encoded, decoded_texts
            ):
                is_sampled = zlib.crc32(raw_text) % parity_every == 0
                parity = (
                    matches_reference(text, ids.tolist(), decoded)
                    if is_sampled
                    else None
                )
                yield ids, len(ids), decoded.encode() == raw_text, parity

        return with_fields(docs, map_texts(col("text"), encode_batch, ENCODING_TYPE))

    def decode(self, df: DataFrame) -> DataFrame:
        """Add or replace `text` by decoding `ids`.

        A null array decodes to an empty string. Control tokens, null ids and out-of-vocabulary ids
        are skipped.
        """
        decoder = PieceDecoder(self._decoder)

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                values, bounds = batch.values.to_numpy(), pairwise(
                    batch.offsets.to_pylist()
                )
                while chunk := [
                    values[start:end] for start, end in islice(bounds, ROWS_PER_DECODE)
                ]:
                    yield pa.array(self._decode(decoder, chunk), pa.string())

        ids = F.filter(
            coalesce(col("ids").cast("array<int>"), array()), lambda id: id >= 0
        )
        return df.withColumn("text", arrow_udf(decode_batches, "string")(ids))

    def _decode(self, decoder: PieceDecoder, encoded: list[np.ndarray]) -> list[str]:
        return [
            text.removeprefix(self._added_prefix) for text in decoder.decode(encoded)
        ]

    def _size_thread_pool(self) -> None:
        """Set the thread pool defaults, which `tokenizers` reads on each process's first batch."""
        os.environ.setdefault("RAYON_NUM_THREADS", str(self._threads))
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "true")
