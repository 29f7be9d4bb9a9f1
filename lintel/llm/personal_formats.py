"""Supported PII formats, with the detection, validation and format-preserving pseudonymisation of each."""

import math
import re
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from itertools import pairwise
from string import ascii_lowercase, digits
from typing import NamedTuple

from lintel.llm.feistel import FormatPreservingCipher

# English month names, and the ordinals of the supported date range.
MONTHS = "January February March April May June July August September October November December".split()
DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())

# Valid IPv4 octet values, by number of digits.
_OCTET_RANGES = {1: range(10), 2: range(10, 100), 3: range(100, 256)}

# Maximum number of credential characters permuted as one integer, to stay within the cipher's 1,024-bit limit.
_CHUNK_LENGTH = 200


class PiiFormat(NamedTuple):
    """A PII format. `pseudonym` returns the replacement for a match of `pattern`, or None if it fails validation.

    If the pattern has a group named `value`, only that group is replaced.
    """

    kind: str
    pattern: re.Pattern
    pseudonym: Callable[[re.Match, FormatPreservingCipher], str | None]


def _lowercase_letters(first: str, last: str) -> str:
    """Return the lowercase letters from `first` to `last` inclusive that round-trip through uppercase."""
    symbols = map(chr, range(ord(first), ord(last) + 1))
    return "".join(
        symbol
        for symbol in symbols
        if symbol != symbol.upper() and symbol == symbol.upper().lower()
    )


def _index_alphabets_by_symbol(*alphabets: str) -> dict[str, str]:
    return {symbol: alphabet for alphabet in alphabets for symbol in alphabet}


# Each symbol is replaced within its own alphabet: digits, or plain Latin, accented Latin, Greek or Cyrillic letters.
_TEXT_ALPHABETS = _index_alphabets_by_symbol(
    digits,
    ascii_lowercase,
    _lowercase_letters("à", "ž"),
    _lowercase_letters("ά", "ώ"),
    _lowercase_letters("а", "џ"),
)
_HEX_ALPHABETS = _index_alphabets_by_symbol(digits, "abcdef")
_SYMBOL_PATTERN = re.compile(
    f"[{''.join(symbol + symbol.upper() for symbol in _TEXT_ALPHABETS)}]"
)


def _extract_symbols(text: str) -> str:
    return "".join(map(str.lower, _SYMBOL_PATTERN.findall(text)))


def _permute_symbols(
    text: str,
    cipher: FormatPreservingCipher,
    tweak: str,
    prefix_length: int = 0,
    is_valid: Callable[[str], object] = bool,
    alphabets: Mapping[str, str] = _TEXT_ALPHABETS,
) -> str | None:
    """Permute all but the first `prefix_length` letters and digits within their alphabets, keeping case and punctuation."""
    symbols = _extract_symbols(text)
    if not is_valid(symbols):
        return None
    prefix = symbols[:prefix_length]
    suffix = symbols[prefix_length:]
    domains = [alphabets[symbol] for symbol in suffix]
    replacements = iter(
        [
            *prefix,
            *cipher.replace(
                tweak,
                suffix,
                domains,
                lambda candidate: is_valid(prefix + "".join(candidate)),
            ),
        ]
    )
    return _SYMBOL_PATTERN.sub(
        lambda match: (
            next(replacements).upper() if match[0].isupper() else next(replacements)
        ),
        text,
    )


def passes_luhn(number: str) -> bool:
    """Return whether a card number passes the Luhn checksum."""
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(number))
        )
        % 10
        == 0
    )


def passes_mod_97(account: str) -> bool:
    """Return whether an IBAN passes the mod-97 checksum."""
    return (
        int("".join(str(int(symbol, 36)) for symbol in account[4:] + account[:4])) % 97
        == 1
    )


def _pseudonymize_email(match: re.Match, cipher: FormatPreservingCipher) -> str | None:
    mailbox = _permute_symbols(
        match["mailbox"], cipher, f"email {match['host'].lower()}"
    )
    return mailbox and f"{mailbox}@{match['host']}"


def _pseudonymize_credential_chunk(
    chunk: str, cipher: FormatPreservingCipher, tweak: str
) -> str:
    if set(_extract_symbols(chunk)) <= _HEX_ALPHABETS.keys():
        # A punctuation-only chunk has nothing to permute, so it is returned unchanged.
        return _permute_symbols(chunk, cipher, tweak, alphabets=_HEX_ALPHABETS) or chunk
    return _permute_symbols(
        chunk,
        cipher,
        tweak,
        is_valid=lambda symbols: set(symbols) - _HEX_ALPHABETS.keys(),
    )


def _pseudonymize_credential(
    match: re.Match, cipher: FormatPreservingCipher
) -> str | None:
    value = match["value"]
    # Random keys usually contain several runs of digits, while variable names rarely do.
    if len(re.findall(r"\d+", value)) < 2:
        return None
    if (num_chunks := math.ceil(len(value) / _CHUNK_LENGTH)) == 1:
        return _pseudonymize_credential_chunk(value, cipher, "credential")
    # Split into chunks of near-equal length, since a short final chunk would be easy to guess.
    chunk_bounds = pairwise(len(value) * i // num_chunks for i in range(num_chunks + 1))
    return "".join(
        _pseudonymize_credential_chunk(value[start:end], cipher, f"credential {start}")
        for start, end in chunk_bounds
    )


def _pseudonymize_iban(match: re.Match, cipher: FormatPreservingCipher) -> str | None:
    return _permute_symbols(match[0], cipher, "iban", 2, passes_mod_97)


def _pseudonymize_card(match: re.Match, cipher: FormatPreservingCipher) -> str | None:
    return _permute_symbols(match[0], cipher, "card", 1, passes_luhn)


def _pseudonymize_ssn(match: re.Match, cipher: FormatPreservingCipher) -> str | None:
    return _permute_symbols(
        match[0],
        cipher,
        "ssn",
        0,
        re.compile(r"(?!000|666|9)\d{3}(?!00)\d\d(?!0000)").match,
    )


def _pseudonymize_north_american_phone(
    match: re.Match, cipher: FormatPreservingCipher
) -> str | None:
    country_code_length = len(_extract_symbols(match[0])) - 10
    return _permute_symbols(
        match[0],
        cipher,
        "phone",
        country_code_length,
        re.compile(r"1?[2-9]\d\d[2-9]\d{6}").fullmatch,
    )


def _pseudonymize_international_phone(
    match: re.Match, cipher: FormatPreservingCipher
) -> str | None:
    # Exclude North American numbers to avoid collisions with the output of their own permutation.
    return _permute_symbols(
        match[0],
        cipher,
        "phone",
        3,
        re.compile(r"(?!1[2-9]\d\d[2-9]\d{6}$)\d{8,15}").fullmatch,
    )


def _pseudonymize_ip_address(
    match: re.Match, cipher: FormatPreservingCipher
) -> str | None:
    raw_octets = match[0].split(".")
    octets = [int(octet) for octet in raw_octets]
    domains = [_OCTET_RANGES[len(octet)] for octet in raw_octets]
    if not all(octet in domain for octet, domain in zip(octets, domains)):
        return None
    return ".".join(map(str, cipher.replace("ip", octets, domains)))


def _pseudonymize_date(match: re.Match, cipher: FormatPreservingCipher) -> str | None:
    has_month_name = match["month"] in MONTHS
    month = MONTHS.index(match["month"]) + 1 if has_month_name else int(match["month"])
    try:
        ordinal = date(int(match["year"]), month, int(match["day"])).toordinal()
    except ValueError:
        return None
    new_date = date.fromordinal(*cipher.replace("date", [ordinal], [DATE_ORDINALS]))
    width = 1 if has_month_name else min(len(match["month"]), len(match["day"]))
    fields = {
        "year": str(new_date.year),
        "month": (
            MONTHS[new_date.month - 1]
            if has_month_name
            else f"{new_date.month:0{width}}"
        ),
        "day": f"{new_date.day:0{width}}",
    }
    text = match[0]
    for name in sorted(fields, key=match.start, reverse=True):
        text = (
            text[: match.start(name) - match.start()]
            + fields[name]
            + text[match.end(name) - match.start() :]
        )
    return text


def _compile_with_boundaries(pattern: str) -> re.Pattern:
    """Compile `pattern` so that it does not match inside a longer word or a dotted or dashed number."""
    return re.compile(rf"(?<!\w)(?<!\d[.-])(?:{pattern})(?!\w|[.-]\d)", re.ASCII)


_YEAR = r"(?P<year>(?:19|20)\d\d)"
_MONTH = r"(?P<month>\d\d?)"
_DAY = r"(?P<day>\d\d?)"
_MONTH_NAME_PATTERN = f"(?P<month>{'|'.join(MONTHS)})"
_TEN_DIGIT_PHONE_PATTERN = (
    r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1\d{10}"
)
_EMAIL_PATTERN = r"(?<!\w)(?P<mailbox>\w[\w.%+-]{0,63})@(?P<host>(?:[\w-]{1,63}\.){1,8}[A-Za-z]{2,24})"
_CREDENTIAL_LABEL_PATTERN = r"""(?:token|secret|password|(?:api|access|secret|private)[ _-]?key)["']? {0,3}[:=] {0,3}["']?|bearer """
_CREDENTIAL_PATTERN = rf"(?i:{_CREDENTIAL_LABEL_PATTERN})(?P<value>[\w+/-]{{12,}})"

# Listed in priority order: when two valid matches overlap, the earlier format takes precedence.
PII_FORMATS: Sequence[PiiFormat] = (
    PiiFormat("email", re.compile(_EMAIL_PATTERN), _pseudonymize_email),
    PiiFormat(
        "credential",
        re.compile(_CREDENTIAL_PATTERN, re.ASCII),
        _pseudonymize_credential,
    ),
    PiiFormat(
        "iban",
        _compile_with_boundaries(
            r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?)"
        ),
        _pseudonymize_iban,
    ),
    PiiFormat(
        "card",
        _compile_with_boundaries(
            r"[2-6]\d{3}(?:\d{9,15}|([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5}))"
        ),
        _pseudonymize_card,
    ),
    PiiFormat("ssn", _compile_with_boundaries(r"\d{3}-\d\d-\d{4}"), _pseudonymize_ssn),
    PiiFormat(
        "ip_address",
        _compile_with_boundaries(r"\d{1,3}(?:\.\d{1,3}){3}"),
        _pseudonymize_ip_address,
    ),
    PiiFormat(
        "date",
        re.compile(rf"(?<![\w-]){_YEAR}([-/]){_MONTH}\2{_DAY}(?![\d-])", re.ASCII),
        _pseudonymize_date,
    ),
    PiiFormat(
        "date",
        _compile_with_boundaries(rf"{_MONTH}/{_DAY}/{_YEAR}"),
        _pseudonymize_date,
    ),
    PiiFormat(
        "date",
        _compile_with_boundaries(rf"{_DAY}([./]){_MONTH}\2{_YEAR}"),
        _pseudonymize_date,
    ),
    PiiFormat(
        "date",
        _compile_with_boundaries(rf"{_MONTH_NAME_PATTERN} {_DAY},? {_YEAR}"),
        _pseudonymize_date,
    ),
    PiiFormat(
        "date",
        _compile_with_boundaries(rf"{_DAY} {_MONTH_NAME_PATTERN},? {_YEAR}"),
        _pseudonymize_date,
    ),
    PiiFormat(
        "phone",
        _compile_with_boundaries(_TEN_DIGIT_PHONE_PATTERN),
        _pseudonymize_north_american_phone,
    ),
    PiiFormat(
        "phone",
        _compile_with_boundaries(r"\+[1-9](?:[ .()-]{0,2}\d){7,14}"),
        _pseudonymize_international_phone,
    ),
)
