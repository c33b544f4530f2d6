"""Tests for text metrics and for the policies and ablations derived from rule bitmasks."""

import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import lit

from ratecraft.llm import rule_ledger
from ratecraft.llm.rule_ledger import (
    BASE_POLICY,
    RULE_BITS,
    PROSE_POLICY,
    RULES,
    WEB_POLICY,
    Policy,
)
from ratecraft.runtime import materialize
from tests.llm import made_up
from tests.llm.made_up import DOCUMENTS_SCHEMA, to_sorted_tuples

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
CLEAN_TEXT = "the quick brown foxes jump over twelve lazy sleeping hounds"

# Synthetic texts that each violate exactly one rule.
RULE_VIOLATIONS = {
    "too_short": "only four short words",
    "repeated_passages": f"{CLEAN_TEXT} and {CLEAN_TEXT}",
    "symbols": f"{CLEAN_TEXT} ###",
    "repeated_lines": f"{CLEAN_TEXT}\nhome\nnews\nhome\nabout\nhome",
    "odd_word_length": "a b c d e f g h i j",
    "shouting": CLEAN_TEXT.upper(),
    "mostly_digits": " ".join(map(str, range(100, 120))),
    "dominant_word": " buy ".join(CLEAN_TEXT.split()),
    "control_characters": f"{CLEAN_TEXT}\x00\x01",
}


def compute_text_metrics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0d]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)
    }
    symbols = re.findall("[#*$%&|<>]", text)
    return (
        len(words),
        len("".join(words)),
        len(symbols),
        len(lines) - len({*lines}),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def ledger(frame):
    texts = [CLEAN_TEXT, CLEAN_TEXT, "$$$ $$$", *RULE_VIOLATIONS.values()]
    return materialize(
        rule_ledger.build_ledger(frame(DOCUMENTS_SCHEMA, enumerate(texts)))
    )


def test_metrics_match_reference_on_edge_case_and_random_texts(frame):
    rng = Random(7)
    parts = [
        "a",
        "a",
        "b",
        "é#",
        " ",
        " ",
        "\n",
        "\r",
        "long-" * 4,
        "\N{NO-BREAK SPACE}",
    ]
    rows = [(n, "".join(rng.choices(parts, k=n))) for n in range(10, 300)]
    rows += [(n, " ".join(rng.choices("ab", k=n - 300))) for n in range(300, 340)]
    rows += made_up.make_edge_case_documents()
    ledger = rule_ledger.build_ledger(
        made_up.with_conflicting_columns(frame(DOCUMENTS_SCHEMA, rows))
    )
    expected = to_sorted_tuples(
        (doc_id, *compute_text_metrics(text)) for doc_id, text in rows
    )
    assert (
        to_sorted_tuples(ledger.select("doc_id", *METRIC_COLUMNS).collect()) == expected
    )


def test_each_rule_sets_a_distinct_bit(ledger):
    results = sorted(rule_ledger.apply_policy(ledger, PROSE_POLICY).collect())
    assert [row.failed for row in results[3:]] == [RULE_BITS[name] for name in RULES]
    assert [row.broken_rules for row in results[1:3]] == [[], ["too_short", "symbols"]]
    assert [row.doc_id for row in results if row.kept] == [0, 1]


def test_ablation_matches_applying_each_modified_policy(ledger):
    def count_kept(rules):
        return ledger.filter(Policy(0, tuple(rules)).keeps()).count()

    stats_by_rule = {
        row.rule: row for row in rule_ledger.ablate(ledger, WEB_POLICY).collect()
    }
    for name, row in stats_by_rule.items():
        assert row.in_policy == (name in WEB_POLICY.rules)
        assert row.n_kept_without == count_kept({*WEB_POLICY.rules} - {name})
        assert row.n_kept_with == count_kept({*WEB_POLICY.rules, name})
    assert (stats_by_rule["symbols"].n_failed, stats_by_rule["symbols"].implies) == (
        2,
        0,
    )
    implied_masks = dict(
        rule_ledger.ablate(ledger.filter("doc_id = 2"))["rule", "implies"].collect()
    )
    assert (implied_masks["symbols"], implied_masks["shouting"]) == (
        RULE_BITS["too_short"],
        None,
    )


def test_compares_policies_and_handles_unchecked_rules(ledger):
    changes = rule_ledger.compare_policies(ledger, BASE_POLICY, WEB_POLICY).collect()
    assert sorted(changes) == [(False, False, 3), (True, False, 3), (True, True, 6)]
    stale_ledger = ledger.filter("doc_id IN (0, 2)").withColumn(
        "checked", lit(BASE_POLICY.mask)
    )
    assert dict(stale_ledger.select("doc_id", WEB_POLICY.keeps()).collect()) == {
        0: None,
        2: False,
    }


def test_handles_empty_ledger(frame):
    ledger = rule_ledger.build_ledger(frame(DOCUMENTS_SCHEMA, []))
    assert rule_ledger.apply_policy(ledger).collect() == []
    assert [row.n_failed for row in rule_ledger.ablate(ledger).collect()] == [0] * len(
        RULES
    )
