"""PII detection patterns, validators and format-preserving permutations."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import cache, partial
from itertools import groupby
from unicodedata import ucd_3_2_0

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    call_function,
    coalesce,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    decode,
    expr,
    floor,
    format_string,
    get,
    left,
    length,
    lit,
    lpad,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    try_element_at,
    unhex,
    when,
    zip_with,
)

from ratecraft.llm.columns import let
from ratecraft.llm.feistel import FeistelCipher

# Dates from 1901 to 2099 are encoded as two digits whose radices multiply to the number of days.
FIRST_DAY = date(1901, 1, 1)
DAY_RADICES = (108, 673)
# The rarest date shape ("May 3") matches 1 day in 41, so about 1 walk in 10^16 exceeds this limit.
MAX_CYCLE_WALK_STEPS = 1500
MAX_LETTER_CODE_POINT = 0x2FA1D

YEAR = r"(?!1900)(?:19|20)\d\d"
MONTH = r"(?:0[1-9]|1[0-2])"
SHORT_MONTH = r"(?:1[0-2]|[1-9])"
SHORT_DAY = r"[1-9]\d?"
MONTH_NAMES = "January February March April May June July August September October November December".split()
NAME, SHORT_NAME = (
    f"(?:{'|'.join(name[:n] for name in MONTH_NAMES)})" for n in (None, 3)
)
# Spark date formats and their regexes. The first match takes precedence.
DATE_FORMATS = {
    "yyyy-MM-dd": rf"{YEAR}-{MONTH}-\d\d",
    "yyyy/MM/dd": rf"{YEAR}/{MONTH}/\d\d",
    "dd.MM.yyyy": rf"\d\d\.{MONTH}\.{YEAR}",
    "MM/dd/yyyy": rf"{MONTH}/\d\d/{YEAR}",
    "dd/MM/yyyy": rf"\d\d/{MONTH}/{YEAR}",
    "d.M.yyyy": rf"{SHORT_DAY}\.{SHORT_MONTH}\.{YEAR}",
    "M/d/yyyy": rf"{SHORT_MONTH}/{SHORT_DAY}/{YEAR}",
    "d/M/yyyy": rf"{SHORT_DAY}/{SHORT_MONTH}/{YEAR}",
    "MMMM d, yyyy": rf"{NAME} {SHORT_DAY}, {YEAR}",
    "MMM d, yyyy": rf"{SHORT_NAME} {SHORT_DAY}, {YEAR}",
    "d MMMM yyyy": rf"{SHORT_DAY} {NAME} {YEAR}",
    "d MMM yyyy": rf"{SHORT_DAY} {SHORT_NAME} {YEAR}",
}
# Two-digit prefixes issued by card networks.
CARD_NETWORK_PREFIX = r"(?=2[2-7]|3[04-8]|4\d|5[0-8]|6\d)"
OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
HEXTET = r"\p{XDigit}{1,4}"
LETTERS = r"\p{L}\p{M}\d"
END_BOUNDARY = r"(?![A-Za-z0-9])"


@dataclass(frozen=True)
class PiiFormat:
    """The pattern, replacement function and optional validator for one PII format.

    `check` returns the valid prefix of a `pattern` match, or null if there is none. Any remainder
    of the match belongs to the text that follows.
    """

    kind: str
    pattern: str
    replace: Callable[[Column, FeistelCipher], Column]
    check: Callable[[Column], Column] | None = None


@cache
def alphabets() -> list[tuple[int, int]]:
    """Return inclusive code point ranges of non-ASCII letters that share a script and case.

    Uses Unicode 3.2, which is old enough that every runtime classifies them as letters.
    """

    def classify_letter(code_point: int) -> tuple[str, str] | None:
        category = ucd_3_2_0.category(chr(code_point))
        if category in ("Ll", "Lu", "Lo"):
            return category, ucd_3_2_0.name(chr(code_point), "").partition(" ")[0]
        return None

    runs = (
        list(group)
        for key, group in groupby(
            range(128, MAX_LETTER_CODE_POINT + 1), classify_letter
        )
        if key
    )
    return [(run[0], run[-1]) for run in runs if len(run) > 1]


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of `pattern` with the corresponding element of `replacements`."""
    segments = split(text, pattern)
    parts = zip_with(
        segments, replacements, lambda segment, repl: concat_ws("", segment, repl)
    )
    return array_join(parts, "")


def _permute_ranges(
    numbers: Column, lows: Column, highs: Column, cipher: FeistelCipher
) -> Column:
    """Jointly permute `numbers`, keeping each within its inclusive lower and upper bounds."""
    digits = zip_with(numbers, lows, lambda number, low: number - low)
    radices = zip_with(highs, lows, lambda high, low: high - low + 1)
    return zip_with(
        cipher.permute(digits, radices), lows, lambda digit, low: digit + low
    )


def _permute_characters(
    value: Column,
    cipher: FeistelCipher,
    places: str,
    n_letters: int = 26,
    all_scripts: bool = False,
) -> Column:
    """Permute characters matching the `places` regex, each within its alphabet or digit range."""
    ascii_ranges = [(48, 57), (65, 64 + n_letters), (97, 96 + n_letters)]

    def find_range(ranges: list[tuple[int, int]], code_point: Column) -> Column:
        entries = ", ".join(
            f"named_struct('low', {low}, 'high', {high})" for low, high in ranges
        )
        matching_ranges = F.filter(
            expr(f"array({entries})"), lambda r: code_point.between(r["low"], r["high"])
        )
        return get(matching_ranges, 0)

    def get_bounds(code_point: Column) -> Column:
        tables = [ascii_ranges, alphabets()] if all_scripts else [ascii_ranges]
        singleton_range = struct(code_point.alias("low"), code_point.alias("high"))
        return coalesce(
            *(find_range(table, code_point) for table in tables), singleton_range
        )

    def permute_code_points(code_points: Column) -> Column:
        bounds = transform(code_points, get_bounds)
        return let(
            bounds, lambda b: _permute_ranges(code_points, b["low"], b["high"], cipher)
        )

    def to_character(code_point: Column) -> Column:
        return decode(unhex(lpad(F.hex(code_point), 8, "0")), "UTF-32")

    code_points = transform(
        regexp_extract_all(value, lit(places), 0), lambda c: F.ascii(c)
    )
    return _replace_matches(
        value, places, transform(let(code_points, permute_code_points), to_character)
    )


def _permute_email(value: Column, cipher: FeistelCipher) -> Column:
    """Permute an email address, preserving its top-level domain."""
    tld = substring_index(value, ".", -1)
    prefix = left(value, length(value) - length(tld))
    return concat(
        _permute_characters(prefix, cipher, r"[\p{L}\d]", all_scripts=True), tld
    )


def _permute_access_token(value: Column, cipher: FeistelCipher) -> Column:
    label = regexp_extract(value, "^[^=:]*", 0)
    secret = substr(value, length(label) + 1)
    return concat(
        label, _permute_characters(secret, cipher, r"\p{XDigit}", n_letters=6)
    )


def _extract_numbers(value: Column) -> Column:
    return regexp_extract_all(value, lit(r"\d+"), 0).cast("array<bigint>")


def _with_luhn_digit(card: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 1, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    payload = left(card, length(card) - 1)
    digits = regexp_extract_all(reverse(payload), lit(r"\d"), 0).cast("array<int>")
    total = aggregate(transform(digits, weight_digit), lit(0), lambda acc, x: acc + x)
    return concat(payload, pmod(-total, lit(10)).cast("string"))


def _extract_valid_card(match: Column) -> Column:
    """Return the Luhn-valid card number at the start of `match`, or null.

    Three digits after four groups are treated as a CVV, unless the number is only valid with them.
    """
    candidates = array(left(match, lit(19)), match)
    return get(F.filter(candidates, lambda card: _with_luhn_digit(card) == card), 0)


def _permute_card(value: Column, cipher: FeistelCipher) -> Column:
    """Permute a card number, preserving its two-digit network prefix and Luhn validity."""
    return let(_permute_characters(value, cipher, r"(?<=..)\d(?!$)"), _with_luhn_digit)


def _with_iban_digits(iban: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    country = substring(iban, 1, 2)
    account = substr(iban, lit(5))
    rotated = regexp_extract_all(concat(account, country, lit("00")), lit(r"\w"), 0)
    check_digits = 98 - aggregate(rotated, lit(0), update_remainder)
    return concat(country, lpad(check_digits.cast("string"), 2, "0"), account)


def _extract_valid_iban(match: Column) -> Column:
    """Return the longest prefix of whole groups that is a valid IBAN (15+ characters), or null."""

    def is_valid(iban: Column) -> Column:
        return iban.rlike(r"^(?: ?\w){15}") & (_with_iban_digits(iban) == iban)

    groups = split(match, " ")
    candidates = transform(
        groups, lambda _, i: array_join(F.slice(groups, 1, i + 1), " ")
    )
    return try_element_at(F.filter(candidates, is_valid), lit(-1))


def _permute_iban(value: Column, cipher: FeistelCipher) -> Column:
    return let(_permute_characters(value, cipher, r"(?<=.{4})\w"), _with_iban_digits)


def _permute_ssn(value: Column, cipher: FeistelCipher) -> Column:
    numbers = _permute_ranges(
        _extract_numbers(value), lit([1, 1, 1]), lit([899, 99, 9999]), cipher
    )
    return let(
        numbers,
        lambda parts: format_string("%03d-%02d-%04d", parts[0], parts[1], parts[2]),
    )


def _permute_ipv4(value: Column, cipher: FeistelCipher) -> Column:
    """Permute an IPv4 address, preserving the number of digits in each octet."""
    octets = _extract_numbers(value)
    lows = transform(octets, lambda n: when(n < 10, 0).when(n < 100, 10).otherwise(100))
    highs = transform(
        octets, lambda n: when(n < 10, 9).when(n < 100, 99).otherwise(255)
    )
    return array_join(
        _permute_ranges(octets, lows, highs, cipher).cast("array<string>"), "."
    )


def _detect_date_format(date_str: Column) -> Column:
    candidates = (
        when(date_str.rlike(f"^{pattern}$"), fmt)
        for fmt, pattern in DATE_FORMATS.items()
    )
    return coalesce(*candidates)


def _parse_date(date_str: Column) -> Column:
    return call_function("try_to_date", date_str, _detect_date_format(date_str))


def _extract_valid_date(match: Column) -> Column:
    return when(_parse_date(match).isNotNull(), match)


def _permute_date(value: Column, cipher: FeistelCipher) -> Column:
    """Permute a date, cycle-walking until its detected format and field widths match the input."""
    radix = DAY_RADICES[1]

    def get_shape(date_str: Column) -> Column:
        return concat(
            _detect_date_format(date_str), regexp_replace(date_str, r"\w", "x")
        )

    def cycle_walk(fmt: Column, target_shape: Column) -> Column:
        def build_state(digits: Column) -> Column:
            day = date_add(lit(FIRST_DAY), (digits[0] * radix + digits[1]).cast("int"))
            date_str = call_function("date_format", day, fmt)
            matching_date = let(
                date_str, lambda s: when(get_shape(s) == target_shape, s)
            )
            return struct(digits.alias("digits"), matching_date.alias("written"))

        def step(state: Column, _: Column) -> Column:
            next_state = let(
                cipher.permute(state["digits"], lit(list(DAY_RADICES))), build_state
            )
            return when(state["written"].isNull(), next_state).otherwise(state)

        offset = datediff(_parse_date(value), lit(FIRST_DAY))
        digits = let(offset, lambda days: array(floor(days / radix), days % radix))
        initial_state = struct(
            digits.alias("digits"), lit(None).cast("string").alias("written")
        )
        return aggregate(array_repeat(fmt, MAX_CYCLE_WALK_STEPS), initial_state, step)[
            "written"
        ]

    return let(
        array(_detect_date_format(value), get_shape(value)),
        lambda args: cycle_walk(args[0], args[1]),
    )


PII_FORMATS = (
    PiiFormat(
        "email",
        rf"(?<![{LETTERS}_.%+-])[{LETTERS}_.%+-]++@[{LETTERS}][{LETTERS}.-]*\.\p{{L}}{{2,}}+",
        _permute_email,
    ),
    PiiFormat(
        "access_token",
        r"""(?i:token|secret|key|password)["']? ?[=:] ?["']?\p{XDigit}{20,}+"""
        + END_BOUNDARY,
        _permute_access_token,
    ),
    PiiFormat(
        "iban",
        r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?" + END_BOUNDARY,
        _permute_iban,
        _extract_valid_iban,
    ),
    PiiFormat(
        "card",
        CARD_NETWORK_PREFIX
        + r"(?:\d{13,19}|\d{4}(?: \d{4}){3}(?: \d{3})?|\d{4}(?:-\d{4}){3}(?:-\d{3})?"
        + r"|\d{4} \d{6} \d{4,5}|\d{4}-\d{6}-\d{4,5})"
        + END_BOUNDARY,
        _permute_card,
        _extract_valid_card,
    ),
    PiiFormat(
        "ip_address", rf"(?<!\d\.)(?:{OCTET}\.){{3}}{OCTET}(?!\.?\d)", _permute_ipv4
    ),
    PiiFormat(
        "ip_address",
        rf"(?<!\p{{XDigit}}:)(?=[A-Fa-f:]{{0,38}}+\d)(?:(?:{HEXTET}:){{7}}{HEXTET}"
        rf"|(?:{HEXTET}:){{1,6}}(?::{HEXTET}){{1,6}})(?![:.]?[A-Za-z0-9])",
        partial(_permute_characters, places=r"\p{XDigit}", n_letters=6),
    ),
    PiiFormat(
        "social_security",
        r"(?!000|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?!-?\d)",
        _permute_ssn,
    ),
    PiiFormat(
        "phone",
        r"(?:(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+1(?:[ .-]?\d){10}|\+[2-9](?:[ .-]?\d){7,14})(?!\d)",
        partial(_permute_characters, places=r"(?<!\+)\d(?=(?:\D*\d){0,9}$)"),
    ),
    PiiFormat(
        "date",
        rf"(?=[\dA-S])(?:{'|'.join(DATE_FORMATS.values())})(?!\d)",
        _permute_date,
        _extract_valid_date,
    ),
)
PII_KINDS = tuple(dict.fromkeys(pii_format.kind for pii_format in PII_FORMATS))
