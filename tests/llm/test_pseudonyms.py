"""Tests that pseudonyms are format-preserving, valid, consistent and reversible on synthetic PII."""

import re
from datetime import date, datetime, timedelta
from ipaddress import IPv4Address
from itertools import product
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from ratecraft.llm.feistel import FeistelCipher
from ratecraft.llm.pseudonyms import pseudonymize, pseudonymize_text, restore_text
from ratecraft.runtime import materialize
from tests.llm import made_up, plain_cipher
from tests.llm.made_up import DOCUMENTS_SCHEMA, to_sorted_tuples

SECRET = "made up for the tests"
PII_VALUES = {
    "card": ["4111111111111111", "4111 1111 1111 1111", "3782-822463-10005"],
    "iban": ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432"],
    "phone": ["+1 (202) 555-0143", "202-555-0143", "+44 20 7946 0958", "202 555 0143"],
    "ip_address": ["192.0.2.17", "203.0.113.255"],
    "social_security": ["123-45-6789"],
    "date": [
        "2024-02-29",
        "29.02.2024",
        "02/29/2024",
        "25/12/1990",
        "1901-01-01",
        "2099-12-31",
    ],
    "email": [
        "jo.doe42@mail.example.com",
        "JO.DOE42@MAIL.EXAMPLE.COM",
        "zoë@example.org",
    ],
    "access_token": ['token = "00a1b2c3d4e5f60718293a4b5c6d7e8f'],
}
PII_VALUES["date"] += ["1985/03/04", "3/4/1985", "25/3/1985"]
PII_VALUES["date"] += ["March 3, 1985", "May 3, 1985", "9 Jan 1985"]
PII_VALUES["email"] += [
    "иван.петров@почта.рф",
    "王伟@example.cn",
    f"{'long.' * 100}name@example.org",
]
PII_VALUES["access_token"] += [f"secret={'0a' * 2000}", f"key: {'abcdef' * 5}"]
# Each text has one PII value (in brackets) next to tokens that could be matched as part of it.
PII_WITH_ADJACENT_NUMBERS = [
    "paid in 2024 [4111 1111 1111 1111] ok",
    "order 5521 [4111-1111-1111-1111]",
    "room 202 555 [4111 1111 1111 1111] 123",
    "IBAN [ES91 2100 0418 4502 0005 1332] BIC CAIXESBB",
    "[BE68 5390 0754 7034] EUR 20",
    "from [2001:db8:85a3::8a2e:370:7334].",
    "via [2001:0db8:0000:0000:0000:ff00:0042:8329] at 12:30:45",
]
NON_PII_TEXT = (
    "4111111111111112, DE88 3704 0044 0532 0130 00, 256.1.1.1, 1.2.3.4.5, 000-12-3456, 2023-02-29, "
    "2024-13-01, 31/04/2001, version 3.14, 12345, a@b, x4111111111111111, 1,000,000 and 12:30"
)


def shape(text):
    text = re.sub("[а-џ]", "я", re.sub("[一-龥]", "字", re.sub("[ß-ö]", "é", text)))
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "0", text)))


def extract_digits(text):
    return re.sub(r"\D", "", text)


@pytest.fixture(scope="module")
def rows():
    values = [value for examples in PII_VALUES.values() for value in examples]
    dates = (str(date(1999, 1, 1) + timedelta(offset)) for offset in range(800))
    texts = [f"See ({value})." for value in values]
    texts += [
        ", ".join(values),
        NON_PII_TEXT,
        " ".join(dates),
        "word " * 200_000 + values[0],
    ]
    texts += [re.sub(r"[][]", "", text) for text in PII_WITH_ADJACENT_NUMBERS]
    return [*enumerate(texts, 100), *made_up.make_edge_case_documents()]


@pytest.fixture(scope="module")
def hidden(frame, rows):
    docs = made_up.with_conflicting_columns(frame(DOCUMENTS_SCHEMA, rows)).withColumn(
        "before", col("text")
    )
    pseudonymized_df = pseudonymize(docs, SECRET)
    assert made_up.has_no_python_udfs(pseudonymized_df)
    return materialize(pseudonymized_df)


@pytest.fixture(scope="module")
def pseudonyms(hidden):
    """Map each PII value to its pseudonym, using the single-value documents."""
    single_value_rows = hidden.filter("before LIKE 'See (%'").collect()
    assert all(
        row.text == f"See ({row.pseudonyms[0].value})." for row in single_value_rows
    )
    return {row.before[5:-2]: row.pseudonyms[0] for row in single_value_rows}


def test_replaces_every_value_and_preserves_format(pseudonyms):
    for kind, values in PII_VALUES.items():
        for value in values:
            actual = pseudonyms[value]
            assert (
                actual.kind == kind
                and actual.value != value
                and shape(actual.value) == shape(value)
            )


def test_pseudonyms_pass_checksum_and_format_validation(pseudonyms):
    by_kind = {
        kind: [pseudonyms[value].value for value in values]
        for kind, values in PII_VALUES.items()
    }
    for card in by_kind["card"]:
        weighted_digits = (
            int(digit) * (1 + i % 2)
            for i, digit in enumerate(extract_digits(card)[::-1])
        )
        assert sum(sum(divmod(number, 10)) for number in weighted_digits) % 10 == 0
    for iban in by_kind["iban"]:
        rotated = (iban[4:] + iban[:4]).replace(" ", "")
        assert int("".join(str(int(char, 36)) for char in rotated)) % 97 == 1
    for date_str, date_format in zip(
        by_kind["date"], ["%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%d/%m/%Y"]
    ):
        datetime.strptime(date_str, date_format)
    assert all(map(IPv4Address, by_kind["ip_address"]))
    assert re.fullmatch('token = "[0-9a-f]+', by_kind["access_token"][0])


def test_pseudonyms_are_consistent_across_documents_and_formats(hidden, pseudonyms):
    by_kind = {
        kind: [pseudonyms[value].value for value in values]
        for kind, values in PII_VALUES.items()
    }
    assert extract_digits(by_kind["card"][0]) == extract_digits(by_kind["card"][1])
    assert extract_digits(by_kind["phone"][0]) == "1" + extract_digits(
        by_kind["phone"][1]
    )
    assert by_kind["email"][0].upper() == by_kind["email"][1]
    assert by_kind["date"][0].split("-") == by_kind["date"][1].split(".")[::-1]
    combined_text = ", ".join(value for values in by_kind.values() for value in values)
    assert hidden.filter(col("text") == combined_text).count() == 1


def test_detects_pii_next_to_ambiguous_tokens(hidden):
    rows_by_original = {
        row.before: row for row in hidden.filter("length(text) < 99").collect()
    }
    for text in PII_WITH_ADJACENT_NUMBERS:
        prefix, value, suffix = re.split(r"[][]", text)
        row = rows_by_original[prefix + value + suffix]
        (pseudonym,) = row.pseudonyms
        assert (
            row.text == prefix + pseudonym.value + suffix and pseudonym.value != value
        )


def test_pseudonymizes_non_latin_emails(pseudonyms):
    for value in ("иван.петров@почта.рф", "王伟@example.cn"):
        old_parts, new_parts = (
            re.split("[.@]", address)[:-1]
            for address in (value, pseudonyms[value].value)
        )
        assert not set(old_parts) & set(new_parts)


def test_matches_reference_implementation_on_random_tokens(frame):
    rng = Random(7)

    def random_digits(n_digits):
        return "".join(rng.choices("0123456789", k=n_digits))

    def random_token():
        card = plain_cipher.with_luhn_digit(
            rng.choice(["41", "55"]) + random_digits(13)
        )
        iban = plain_cipher.with_check_digits(
            "DE", random_digits(rng.choice([12, 16, 18]))
        )
        card, iban = (re.findall(".{1,4}", value) for value in (card, iban))
        pii_tokens = [
            rng.choice(["", " ", "-"]).join(card),
            rng.choice(["", " "]).join(iban),
        ]
        return rng.choice(
            [
                *pii_tokens,
                random_digits(3),
                random_digits(4),
                random_digits(4),
                "EUR",
                "PAID",
                "and",
            ]
        )

    texts = [" ".join(random_token() for _ in range(12)) for _ in range(100)]
    docs = frame("text string", [(text,) for text in texts])
    actual_df = docs.select(
        "text", pseudonymize_text(col("text"), SECRET, ["card", "iban"])
    )
    assert dict(actual_df.collect()) == {
        t: plain_cipher.pseudonymized(SECRET, t) for t in texts
    }


def test_text_without_pii_is_unchanged(hidden):
    unchanged_df = hidden.filter("text <=> before AND size(pseudonyms) = 0").select(
        "text"
    )
    expected = [
        [NON_PII_TEXT],
        *([text] for _, text in made_up.make_edge_case_documents()),
    ]
    assert to_sorted_tuples(unchanged_df.collect()) == to_sorted_tuples(expected)


def test_restore_text_recovers_originals(hidden, rows):
    restored_df = hidden.select("doc_id", restore_text(col("text"), SECRET))
    assert to_sorted_tuples(restored_df.collect()) == to_sorted_tuples(rows)


def test_respects_secret_and_kinds_arguments(frame, pseudonyms):
    docs = frame(DOCUMENTS_SCHEMA, [(1, "192.0.2.17 2024-02-29")])
    (text,) = docs.select(pseudonymize_text(col("text"), "another", ["date"])).first()
    assert text[:11] == "192.0.2.17 "
    assert text[11:] not in ("2024-02-29", pseudonyms["2024-02-29"].value)
    assert pseudonymize(docs.limit(0), SECRET, ["card"]).collect() == []
    with pytest.raises(ValueError):
        pseudonymize(docs, "")


def test_cipher_permutes_entire_domain(frame):
    domain = list(product(range(7), range(10), range(3)))
    digits_df = frame("digits array<int>", [(list(digits),) for digits in domain])
    permuted_df = digits_df.select(
        "digits", FeistelCipher("k").permute(col("digits"), lit([7, 10, 3]))
    )
    pairs = [
        (tuple(plaintext), tuple(ciphertext))
        for plaintext, ciphertext in permuted_df.collect()
    ]
    assert sorted(ciphertext for _, ciphertext in pairs) == domain
    assert sum(plaintext == ciphertext for plaintext, ciphertext in pairs) < 8
