"""Prose, junk and awkward documents. Everything here is made up for the tests."""

import re
from random import Random

from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
LABELS_SCHEMA = "doc_id bigint, label int"
SYLLABLES = "ka lo mi ren sa tu vé bor nel qui dan ö phi wes zu gra".split()

# All column names that operators use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    "row size key count salt salts ticket source_id target taken n_copies text_id node leader "
    "first_id features score predicted label sketch fingerprint pseudonyms ids n_tokens failed "
    "n_words place shard part turns mask confidence weight epochs"
).split()


def words(random: Random, count: int) -> list[str]:
    return [
        "".join(random.choices(SYLLABLES, k=random.randint(1, 4))) for _ in range(count)
    ]


def prose(random: Random, count: int) -> str:
    separators = random.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1], k=count)
    text = "".join(
        word + sep for word, sep in zip(words(random, count), separators)
    ).strip()
    return re.sub(r"(?:^|\.\s)\w", lambda match: match[0].upper(), text)


def junk(random: Random, count: int) -> str:
    tokens = words(random, count)
    return random.choice(
        [
            " ".join(word + random.choice("#$%&*") * 3 for word in tokens),
            " ".join(f"{word.upper()}!!" for word in tokens),
            " | ".join(tokens),
            " ".join(tokens[:1] * count),
        ]
    )


def make_edge_case_documents() -> list[tuple]:
    """Build rows with nulls, blanks, duplicates, non-Latin scripts, and very long texts and words."""
    random = Random(1)
    duplicate_text = prose(random, 40)
    return [
        (-5, None),
        (0, ""),
        (1, " \t\r\n\x0b\x0c"),
        (2, "one"),
        (3, "no\N{NO-BREAK SPACE}break 夜市 озеро \N{SUNRISE} \x00 \x1f"),
        (4, duplicate_text),
        (4, duplicate_text),
        (4, prose(random, 30)),
        (None, prose(random, 25)),
        (None, None),
        (2**62, prose(random, 180_000)),
        (2**62 + 1, "x" * 300_000),
    ]


def with_conflicting_columns(df):
    extra = {
        name: lit("mine")
        for name in [*CONFLICTING_COLUMN_NAMES, "a.b c"]
        if name not in df.columns
    }
    return df.withColumns(extra)


def to_sorted_tuples(rows) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def has_no_python_udfs(df) -> bool:
    return not re.search(
        "Python|Pandas|Arrow", df._jdf.queryExecution().sparkPlan().toString()
    )
