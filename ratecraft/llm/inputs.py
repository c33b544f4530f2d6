"""Corpus table readers and shared configuration for the built-in jobs."""

import logging
import os
from pathlib import Path
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    crc32,
    lit,
    octet_length,
    regexp_count,
)

from ratecraft.operators.ordering import number_rows

# Import the tokenizer libraries lazily so that other jobs can run without them.
if TYPE_CHECKING:
    from ratecraft.llm.pieces import PieceTokenizer
    from ratecraft.llm.token_ids import TextEncoder

log = logging.getLogger(__name__)

# Label type -> (number of folds, fold held out from training).
HELD_OUT_FOLDS = {"quality": (3, 1), "toxic": (4, 2)}
SOURCE_WEIGHTS = (5, 2, 1)
PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
SECRET_SETTING = "spark.ratecraft.pseudonym.secret"
DEMO_SECRET = "public, for trying things out"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def is_held_out(label_type: str) -> Column:
    """Return whether `doc_id` is in the held-out evaluation fold for `label_type`."""
    n_folds, held_out_fold = HELD_OUT_FOLDS[label_type]
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(held_out_fold)


def read_training_labels(
    spark: SparkSession, data_dir: str, label_type: str
) -> DataFrame:
    """Read the `doc_id` and `label` of labelled documents, excluding the held-out fold."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out(label_type))
    return labels.select("doc_id", col(label_type).alias("label"))


def source_weights(docs: DataFrame) -> DataFrame:
    """Assign each `source` a `weight`, cycling through `SOURCE_WEIGHTS` in name order, nulls last."""
    sources = docs.select(col("source").cast("string")).distinct()
    numbered_sources, _ = number_rows(sources, [asc_nulls_last("source")])
    weight = lit(list(SOURCE_WEIGHTS))[col("position") % len(SOURCE_WEIGHTS)]
    return numbered_sources.select("source", weight.alias("weight"))


def plain_text_weight(text: Column) -> Column:
    """Return a sampling weight: 1 for plain prose, falling to 0.5 at one symbol run per 100 bytes."""
    n_symbol_runs = regexp_count(text, lit(r"[#*$%&|<>!]+"))
    return 1 / (1 + 100.0 * n_symbol_runs / (octet_length(text) + 1))


def get_pseudonym_secret(spark: SparkSession) -> str:
    """Return the session's secret. If unset, the public default lets anyone reverse the pseudonyms."""
    secret = spark.conf.get(SECRET_SETTING, DEMO_SECRET)
    if secret == DEMO_SECRET:
        log.warning(
            "%s is not set, so anyone can undo these pseudonyms.", SECRET_SETTING
        )
    return secret


def load_piece_tokenizer(tokenizer_dir: str | None = None) -> "PieceTokenizer":
    """Load the SentencePiece model from a local directory, defaulting to `$TOKENIZER_DIR`."""
    from ratecraft.llm.pieces import PieceTokenizer

    return PieceTokenizer(_read_tokenizer_file(tokenizer_dir, PIECE_MODEL))


def load_word_tokenizer(tokenizer_dir: str | None = None) -> "TextEncoder":
    """Load the end-of-word BPE tokenizer from a local directory, defaulting to `$TOKENIZER_DIR`."""
    from ratecraft.llm.token_ids import TextEncoder

    return TextEncoder(_read_tokenizer_file(tokenizer_dir, WORD_TOKENIZER).decode())


def _read_tokenizer_file(tokenizer_dir: str | None, filename: str) -> bytes:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename).read_bytes()
