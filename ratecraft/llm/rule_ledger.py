"""Quality rules, evaluated once and recorded in a ledger of metrics and failure bitmasks.

Scanning the text is the expensive step. Once the ledger is persisted, policies can be applied,
compared or ablated using one integer per document.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_and,
    coalesce,
    col,
    expr,
    inline,
    lit,
    struct,
    when,
)

from ratecraft.llm.batches import (
    build_byte_class_matrix,
    byte_counts,
    map_texts,
    window_hashes,
    word_hashes,
)
from ratecraft.llm.columns import with_fields

WINDOW = 5

BYTE_CLASSES = {
    "word_chars": set(range(256))
    - set(range(0x80, 0xC0))
    - set(string.whitespace.encode()),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_controls": {*range(32), 127} - set(string.whitespace.encode()),
}
BYTE_CLASS_MATRIX = build_byte_class_matrix(*BYTE_CLASSES.values())
MEASUREMENTS = [
    "n_words",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_top_word",
    *BYTE_CLASSES,
]

# Failure conditions. A rule's position is its bit in persisted ledgers, so only append new rules.
RULES = {
    "too_short": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "symbols": "n_symbols > 2 AND 100 * n_symbols > 10 * n_words",
    "repeated_lines": "n_dup_lines > 1 AND 100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
    "shouting": "100 * n_capitals > 35 * word_chars",
    "mostly_digits": "100 * n_digits > 60 * word_chars",
    "dominant_word": "n_top_word > 7 AND 100 * n_top_word > 30 * n_words",
    "control_characters": "100 * n_controls > word_chars",
}
RULE_BITS = {name: 1 << index for index, name in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A set of rules that a document must pass. Bump the version whenever the policy changes."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[name] for name in set(self.rules))

    def keeps(self) -> Column:
        """Return whether a row passes, or null if that depends on a rule newer than the ledger."""
        is_complete = col("checked").bitwiseAND(self.mask) == self.mask
        return when(_failed_any(self.mask), False).when(is_complete, True)


BASE_POLICY = Policy(1, ("too_short", "repeated_passages"))
WEB_POLICY = Policy(
    2, (*BASE_POLICY.rules, "symbols", "repeated_lines", "odd_word_length")
)
PROSE_POLICY = Policy(
    3,
    (
        *WEB_POLICY.rules,
        "shouting",
        "mostly_digits",
        "dominant_word",
        "control_characters",
    ),
)


def build_ledger(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, metrics over the full `text`, and two rule bitmasks for each row.

    `checked` has a bit set for each evaluated rule, and `failed` for each failed rule. Words are
    split on ASCII whitespace. Besides simple counts, the metrics are:

    - `word_chars`: code points in words;
    - `n_lines`, `n_dup_lines`: non-blank lines, and those that duplicate an earlier line;
    - `n_repeat_words`: words covered by any five-word window that occurs more than once;
    - `n_top_word`: occurrences of the most frequent word.

    Null text is treated as empty: all its metrics are 0 and it fails `too_short`. Duplicate rows
    and null `doc_id` values are preserved. Other columns are ignored.
    """
    return_type = pa.struct(dict.fromkeys(MEASUREMENTS, pa.int64()))
    metrics = map_texts(col("text"), _measure_texts, return_type)
    failed_mask = sum(
        when(expr(condition), RULE_BITS[name]).otherwise(0)
        for name, condition in RULES.items()
    )
    return with_fields(docs.select("doc_id", "text"), metrics).select(
        "doc_id",
        *MEASUREMENTS,
        lit(sum(RULE_BITS.values())).cast("bigint").alias("checked"),
        failed_mask.cast("bigint").alias("failed"),
    )


def apply_policy(ledger: DataFrame, policy: Policy = PROSE_POLICY) -> DataFrame:
    """Evaluate `policy`, adding or replacing `policy_version`, `kept` and `broken_rules`."""
    failed_rules = (when(_failed_any(RULE_BITS[name]), name) for name in policy.rules)
    return ledger.withColumns(
        {
            "policy_version": lit(policy.version),
            "kept": policy.keeps(),
            "broken_rules": array_compact(array(*failed_rules).cast("array<string>")),
        }
    )


def ablate(ledger: DataFrame, policy: Policy = PROSE_POLICY) -> DataFrame:
    """Return ablation statistics for `policy`, one row per `rule`, even if the ledger is empty.

    `n_failed` counts the documents that fail the rule. `n_kept_without` and `n_kept_with` count
    those the policy would keep without and with it. `implies` is a bitmask of the other rules that
    fail whenever this one does, or null if this one never fails.
    """

    def count_docs(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("count"))), lit(0))

    rule_stats = (
        struct(
            lit(name).alias("rule"),
            lit(name in policy.rules).alias("in_policy"),
            count_docs(_failed_any(bit)).alias("n_failed"),
            count_docs(~_failed_any(policy.mask & ~bit)).alias("n_kept_without"),
            count_docs(~_failed_any(policy.mask | bit)).alias("n_kept_with"),
            bit_and(when(_failed_any(bit), col("failed").bitwiseXOR(bit))).alias(
                "implies"
            ),
        )
        for name, bit in RULE_BITS.items()
    )
    mask_counts = ledger.groupBy("failed").count()
    return mask_counts.agg(array(*rule_stats).alias("rules")).select(inline("rules"))


def compare_policies(ledger: DataFrame, old: Policy, new: Policy) -> DataFrame:
    """Return the document `count` for each combination of `kept_before` and `kept_after`."""
    return ledger.groupBy(
        old.keeps().alias("kept_before"), new.keeps().alias("kept_after")
    ).count()


def _failed_any(mask: int) -> Column:
    return col("failed").bitwiseAND(mask) != 0


def _measure_texts(texts: list[bytes]) -> Iterator[tuple[int, ...]]:
    for text, words in zip(texts, word_hashes(texts)):
        lines = [line for line in text.split(b"\n") if line.strip()]
        yield (
            len(words),
            len(lines),
            len(lines) - len(set(lines)),
            _words_in_repeated_windows(words),
            int(np.unique(words, return_counts=True)[1].max(initial=0)),
            *(BYTE_CLASS_MATRIX @ byte_counts(text)).tolist(),
        )


def _words_in_repeated_windows(words: np.ndarray) -> int:
    windows = window_hashes(words, WINDOW)
    sorted_windows = np.sort(windows)
    duplicates = sorted_windows[1:][sorted_windows[1:] == sorted_windows[:-1]]
    if not len(duplicates):
        return 0
    nearest = duplicates.take(np.searchsorted(duplicates, windows), mode="clip")
    gaps = np.diff(np.flatnonzero(nearest == windows))
    return WINDOW + int(np.minimum(gaps, WINDOW).sum())
