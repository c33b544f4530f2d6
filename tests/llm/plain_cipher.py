"""Pure-Python reference for brute-force detection and pseudonymization of card numbers and IBANs."""

import hmac
import re
from hashlib import sha256


def feistel(key, digits, radices):
    def digest(*parts):
        return sha256(" ".join(map(str, parts)).encode()).hexdigest()

    digits = list(digits)
    for round_no in range(1, 11):
        seed = digest(key, round_no, *radices, *digits[1 - round_no % 2 :: 2])
        for index in range(round_no % 2, len(digits), 2):
            digits[index] = (
                digits[index] + int(digest(seed, index)[:15], 16)
            ) % radices[index]
    return digits


def passes_luhn(card):
    digits = map(int, re.sub(r"\D", "", card)[::-1])
    return (
        sum(sum(divmod(digit << index % 2, 10)) for index, digit in enumerate(digits))
        % 10
        == 0
    )


def passes_mod_97(iban):
    rotated = (iban[4:] + iban[:4]).replace(" ", "")
    return int("".join(str(int(character, 36)) for character in rotated)) % 97 == 1


def with_luhn_digit(body):
    return next(card for digit in range(10) if passes_luhn(card := f"{body}{digit}"))


def with_check_digits(country, account):
    return next(
        iban for n in range(2, 99) if passes_mod_97(iban := f"{country}{n:02}{account}")
    )


def kind_of(span):
    is_card = re.fullmatch(r"\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}(\1\d{3})?", span)
    if is_card and re.match("2[2-7]|3[04-8]|4|5[0-8]|6", span) and passes_luhn(span):
        return "card" if len(span) < 20 or not passes_luhn(span[:19]) else None
    is_iban = re.fullmatch(r"[A-Z]{2}\d\d( ?[A-Z\d]{4}){2,7}( ?[A-Z\d]{1,3})?", span)
    return (
        "iban"
        if is_iban and len(span.replace(" ", "")) >= 15 and passes_mod_97(span)
        else None
    )


def pseudonymize_value(secret, kind, value):
    characters = list(value[2:-1] if kind == "card" else value[4:])
    indices = [
        index for index, character in enumerate(characters) if character.isalnum()
    ]
    ascii_offsets = [48 if characters[index].isdigit() else 65 for index in indices]
    digits = [
        ord(characters[index]) - offset for index, offset in zip(indices, ascii_offsets)
    ]
    key = hmac.new(secret.encode(), kind.encode(), sha256).hexdigest()
    permuted = feistel(
        key, digits, [10 if offset == 48 else 26 for offset in ascii_offsets]
    )
    for index, offset, digit in zip(indices, ascii_offsets, permuted):
        characters[index] = chr(offset + digit)
    body = "".join(characters)
    if kind == "card":
        return with_luhn_digit(value[:2] + body)
    return with_check_digits(value[:2], body)


def pseudonymized(secret, text):
    tokens, output = text.split(" "), []
    while tokens:
        spans = (" ".join(tokens[:count]) for count in range(9, 0, -1))
        span = next(filter(kind_of, spans), tokens[0])
        output.append(
            pseudonymize_value(secret, kind_of(span), span) if kind_of(span) else span
        )
        tokens = tokens[span.count(" ") + 1 :]
    return " ".join(output)
