"""Keyed, format-preserving pseudonymization of personally identifiable information (PII).

A value is replaced only if it matches the pattern for its PII kind and passes validation. The
pseudonym has the same length and punctuation and passes the same validation. The mapping is
deterministic across documents, one-to-one, and reversible by anyone who has the secret.

Matching is attempted at the start of every token, so candidates may overlap and an invalid
candidate never hides a valid one. When valid matches overlap, the longer one is replaced, falling
back to the earlier one.
"""

import hashlib
import hmac
from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    greatest,
    lit,
    regexp_extract_all,
    size,
    struct,
    substr,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from ratecraft.llm.columns import let, with_fields
from ratecraft.llm.feistel import FeistelCipher
from ratecraft.llm.personal_data import PII_FORMATS, PII_KINDS, PiiFormat


def pseudonymize(
    docs: DataFrame, secret: str, kinds: Collection[str] = PII_KINDS
) -> DataFrame:
    """Replace PII throughout `text` and list the replacements in `pseudonyms`.

    `pseudonyms` holds the `kind` and `value` of each replacement in text order, and overwrites any
    existing column of that name. It is empty for texts without PII and for null texts, which stay
    null. There is no length limit on texts, addresses or tokens. Rows are processed independently,
    including duplicates, with no shuffle.

    Pseudonyms are consistent across differences in spacing and ASCII case and, for dates, across
    formats that can represent any date. Keys derived from `secret` appear in query plans, so
    protect plans and event logs as you would the secret.
    """
    return with_fields(docs, _permute_pii(col("text"), secret, kinds, inverse=False))


def pseudonymize_text(
    text: Column, secret: str, kinds: Collection[str] = PII_KINDS
) -> Column:
    """Return only the pseudonymized text. See `pseudonymize`."""
    return _permute_pii(text, secret, kinds, inverse=False)["text"]


def restore_text(
    text: Column, secret: str, kinds: Collection[str] = PII_KINDS
) -> Column:
    """Restore text that was pseudonymized with the same `secret` and `kinds`.

    If a pseudonym and adjacent digits happen to pass validation together, the wrong span is
    restored. An individual value from `pseudonyms` is always restored exactly.
    """
    return _permute_pii(text, secret, kinds, inverse=True)["text"]


def _permute_pii(
    text: Column, secret: str, kinds: Collection[str], inverse: bool
) -> Column:
    if not secret or not kinds or not set(kinds) <= set(PII_KINDS):
        raise ValueError(
            f"Give a secret and some of these kinds: {', '.join(PII_KINDS)}."
        )
    formats = [fmt for fmt in PII_FORMATS if fmt.kind in kinds]
    start_pattern = rf"(?<![A-Za-z0-9])(?=({'|'.join(fmt.pattern for fmt in formats)}))"
    text = text.cast("string")

    def build_replacement(piece: Column) -> Column:
        branches = []
        for format_index, fmt in enumerate(formats):
            key = hmac.new(
                secret.encode(), fmt.kind.encode(), hashlib.sha256
            ).hexdigest()
            new_value = fmt.replace(piece["value"], FeistelCipher(key, inverse))
            replacement = struct(lit(fmt.kind).alias("kind"), new_value.alias("value"))
            branches.append(when(piece["format"] == format_index, replacement))
        return coalesce(*branches)

    def rewrite_piece(piece: Column, overlap: Column) -> Column:
        should_replace = (overlap <= 0) & piece["value"].isNotNull()
        n_replaced = when(should_replace, F.length(piece["value"])).otherwise(overlap)
        suffix = substr(piece["text"], greatest(n_replaced, lit(0)) + 1)
        return struct(
            when(should_replace, build_replacement(piece)).alias("new"),
            suffix.alias("rest"),
        )

    def build_result(parts: Column) -> Column:
        fragments = transform(
            parts, lambda part: concat_ws("", part["new"]["value"], part["rest"])
        )
        new_text = when(size(parts) > 0, substr(array_join(fragments, ""), lit(2)))
        replacements = F.filter(parts["new"], lambda x: x.isNotNull())
        return struct(
            new_text.otherwise(text).alias("text"), replacements.alias("pseudonyms")
        )

    def split_and_rewrite(matches: Column) -> Column:
        # Prepend a space so there is a leading piece even if the text starts with a candidate.
        splits = F.split(concat(lit(" "), text), start_pattern)
        pieces = transform(
            splits, lambda split, i: _parse_segment(formats, split, get(matches, i - 1))
        )
        candidates = let(pieces, _suppress_shorter_matches)
        rewritten = let(
            candidates, lambda arr: zip_with(arr, _overlap_lengths(arr), rewrite_piece)
        )
        return when(size(matches) > 0, rewritten).otherwise(array())

    # Cheap prefilter: every format contains one of these characters, and much prose has none.
    all_matches = when(
        text.rlike("[0-9@=:]"), regexp_extract_all(text, lit(start_pattern), 1)
    )
    return let(let(all_matches.otherwise(array()), split_and_rewrite), build_result)


def _parse_segment(formats: Sequence[PiiFormat], text: Column, match: Column) -> Column:
    """Return the `text` from one candidate to the next, with its `format` and validated `value`."""

    def parse_format(format_index: int, fmt: PiiFormat) -> Column:
        value = fmt.check(match) if fmt.check else match
        parsed = struct(lit(format_index).alias("format"), value.alias("value"))
        return when(match.rlike(f"^(?:{fmt.pattern})$"), parsed)

    def with_text(parsed: Column) -> Column:
        return struct(
            text.alias("text"),
            *(parsed[name].alias(name) for name in ("format", "value")),
        )

    return let(
        coalesce(*(parse_format(*entry) for entry in enumerate(formats))), with_text
    )


def _suppress_shorter_matches(pieces: Column) -> Column:
    """Set a piece's `value` to null if it overlaps a longer match in the next three pieces."""

    def overlaps_longer_match(piece: Column, index: Column, offset: int) -> Column:
        piece_lengths = (
            F.length(get(pieces, index + i)["text"]) for i in range(offset)
        )
        length = F.length(piece["value"])
        other_value = get(pieces, index + offset)["value"]
        return (F.length(other_value) > length) & (sum(piece_lengths) < length)

    def suppress_if_shorter(piece: Column, index: Column) -> Column:
        overlap_flags = array(
            *map(partial(overlaps_longer_match, piece, index), (1, 2, 3))
        )
        is_suppressed = array_max(overlap_flags).eqNullSafe(True)
        return piece.withField("value", when(~is_suppressed, piece["value"]))

    return transform(pieces, suppress_if_shorter)


def _overlap_lengths(pieces: Column) -> Column:
    """Return how many characters the previous replaced value extends into each piece."""

    def accumulate_overlap(acc: Column, piece: Column) -> Column:
        match_length = when(acc["overhang"] <= 0, zeroifnull(F.length(piece["value"])))
        overlap = match_length.otherwise(acc["overhang"]) - F.length(piece["text"])
        # Appending to a string is a byte copy; appending to an array would copy element by element.
        overlaps_csv = concat_ws(",", acc["so_far"], acc["overhang"])
        return struct(overlap.alias("overhang"), overlaps_csv.alias("so_far"))

    initial = struct(lit(0).alias("overhang"), lit(None).cast("string").alias("so_far"))
    return F.split(aggregate(pieces, initial, accumulate_overlap)["so_far"], ",").cast(
        "array<int>"
    )
