"""Replace personally identifiable information (PII) with format-preserving pseudonyms.

A value is replaced only if it passes format validation, such as a check digit or calendar check,
and its pseudonym passes the same validation. Pseudonyms depend only on the key and value, so they
are consistent across documents, formatting and runs without storing or shuffling a mapping table.
"""

import re
import string
from collections.abc import Sequence
from datetime import date
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfsight.llm.documents import add_computed_columns
from shelfsight.llm.feistel import Permutation

_RESULT_SCHEMA = (
    "text STRING, pseudonyms ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>"
)

_ALPHABETS = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
# Octet ranges by digit count, so that each octet keeps its length.
_OCTETS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Valid area, group and serial numbers for US Social Security numbers.
_SSN_FIELDS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)
_DAYS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
_MONTHS = (
    "January February March April May June July August September October November December"
).split()
_MONTH = f"(?P<month>{'|'.join(_MONTHS)})"
_DATE_PATTERNS = [
    r"(?P<year>\d{4})[-/](?P<month>\d\d)[-/](?P<day>\d\d)",
    r"(?P<day>\d\d?)\.(?P<month>\d\d?)\.(?P<year>\d{4})",
    r"(?P<month>\d\d?)/(?P<day>\d\d?)/(?P<year>\d{4})",
    r"(?P<day>\d\d?)/(?P<month>\d\d?)/(?P<year>\d{4})",
    rf"(?P<day>\d\d?) {_MONTH} (?P<year>\d{{4}})",
    rf"{_MONTH} (?P<day>\d\d?), (?P<year>\d{{4}})",
]


def pseudonymize(documents: DataFrame, key: bytes) -> DataFrame:
    """Replace PII in ``text`` and add ``pseudonyms``: the kind and output code-point span of each.

    The kinds are ``email``, ``iban``, ``ipv4``, ``date``, ``ssn``, ``phone`` and ``card``. Anyone
    with the ``key`` can :func:`restore` the values, so protect it like the original data.

    Rows are processed independently, so null ids, duplicate ids and duplicate rows are preserved.
    Null text becomes an empty string, and text without PII is unchanged.
    """
    return add_computed_columns(
        documents, partial(_rewrite_batch, Permutation(key)), _RESULT_SCHEMA
    )


def restore(documents: DataFrame, key: bytes) -> DataFrame:
    """Reverse :func:`pseudonymize`. Zero-padding of days and months may not be preserved."""
    return add_computed_columns(
        documents,
        partial(_rewrite_batch, Permutation(key, inverse=True)),
        _RESULT_SCHEMA,
    )


def _rewrite_batch(permutation: Permutation, texts: pa.Array) -> list:
    may_contain_pii = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
    rewritten = [
        rewrite(text, permutation) if is_candidate else (text, [])
        for text, is_candidate in zip(texts.to_pylist(), may_contain_pii)
    ]
    return list(zip(*rewritten))


def rewrite(
    text: str, permutation: Permutation
) -> tuple[str, list[tuple[str, int, int]]]:
    """Permute valid PII values and return the new text with the spans of the replacements."""
    parts = []
    spans = []
    copy_pos = 0
    search_pos = 0
    output_length = 0
    while candidate := _ANY_FORMAT_RE.search(text, search_pos):
        start = candidate.start()
        search_pos = start + 1
        for kind, pattern, permute in _FORMATS:
            if (match := pattern.match(text, start)) and (
                replacement := permute(match[0], permutation)
            ):
                output_length += start - copy_pos + len(replacement)
                parts += [text[copy_pos:start], replacement]
                spans.append((kind, output_length - len(replacement), output_length))
                copy_pos = search_pos = match.end()
                break
    return "".join([*parts, text[copy_pos:]]), spans


def _extract_digits(value: str) -> str:
    return re.sub(r"\D", "", value)


def _restore_separators(value: str, symbols: Sequence[str]) -> str:
    """Replace the ASCII letters and digits in ``value`` with ``symbols``, preserving separators."""
    remaining = iter(symbols)
    return re.sub("[0-9A-Za-z]", lambda _: next(remaining), value)


def _permute_alphanumeric(value: str, permutation: Permutation, tweak: str) -> str:
    """Permute the ASCII letters and digits, each within its own alphabet."""
    symbols = re.findall("[0-9A-Za-z]", value)
    alphabets = [
        alphabet for symbol in symbols for alphabet in _ALPHABETS if symbol in alphabet
    ]
    return _restore_separators(value, permutation.symbols(symbols, alphabets, tweak))


def _permute_email(value: str, permutation: Permutation) -> str:
    """Permute an email, preserving TLD, case and non-ASCII letters. Domains map consistently."""
    normalized = value.encode().lower().decode()
    mailbox, host, tld = re.fullmatch(r"(.+)@(.+)\.(.+)", normalized).groups()
    permuted = f"{_permute_alphanumeric(mailbox, permutation, 'mailbox')}@{_permute_alphanumeric(host, permutation, 'host')}"
    pairs = zip(value, f"{permuted}.{tld}", strict=True)
    return "".join(
        new.upper() if old in string.ascii_uppercase else new for old, new in pairs
    )


def _permute_iban(value: str, permutation: Permutation) -> str | None:
    def add_check_digits(country: str, account: str) -> str:
        number = int(
            "".join(str(int(symbol, 36)) for symbol in f"{account}{country}00")
        )
        return f"{country}{98 - number % 97:02d}{account}"

    compact = value.replace(" ", "")
    country, account = compact[:2], compact[4:]
    if not 15 <= len(compact) <= 34 or add_check_digits(country, account) != compact:
        return None
    return _restore_separators(
        value,
        add_check_digits(country, _permute_alphanumeric(account, permutation, "iban")),
    )


def _permute_card(value: str, permutation: Permutation) -> str | None:
    """Permute a card number, keeping the leading industry digit and recomputing the Luhn digit."""

    def add_check_digit(payload: str) -> str:
        weighted = (
            int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(payload))
        )
        return f"{payload}{-sum(sum(divmod(product, 10)) for product in weighted) % 10}"

    digits = _extract_digits(value)
    if add_check_digit(digits[:-1]) != digits:
        return None
    payload = digits[0] + _permute_alphanumeric(digits[1:-1], permutation, "card")
    return _restore_separators(value, add_check_digit(payload))


def _permute_phone(value: str, permutation: Permutation) -> str | None:
    """Permute the last ten digits, so a number maps consistently with or without its prefix."""
    digits = _extract_digits(value)
    if not 8 <= len(digits) <= 15:
        return None
    prefix_length = max(len(digits) - 10, value.startswith("+"))
    return _restore_separators(
        value,
        digits[:prefix_length]
        + _permute_alphanumeric(digits[prefix_length:], permutation, "phone"),
    )


def _permute_ipv4(value: str, permutation: Permutation) -> str | None:
    octets = value.split(".")
    permuted = _permute_fields(
        octets, [_OCTETS[len(octet)] for octet in octets], permutation, "ipv4"
    )
    return permuted and ".".join(permuted)


def _permute_ssn(value: str, permutation: Permutation) -> str | None:
    permuted = _permute_fields(value.split("-"), _SSN_FIELDS, permutation, "ssn")
    return permuted and "-".join(permuted)


def _permute_fields(
    fields: list[str],
    ranges: Sequence[Sequence[int]],
    permutation: Permutation,
    tweak: str,
) -> list[str] | None:
    numbers = list(map(int, fields))
    if any(number not in allowed for number, allowed in zip(numbers, ranges)):
        return None
    permuted = permutation.symbols(numbers, ranges, tweak)
    return [str(number).zfill(len(field)) for number, field in zip(permuted, fields)]


def _permute_date(value: str, permutation: Permutation) -> str | None:
    """Permute a date until it parses in the same format. Ambiguous slash dates are month-first."""
    match, date_value = _parse_date(value)
    while match:
        date_value = date.fromordinal(
            *permutation.symbols([date_value.toordinal()], [_DAYS], "date")
        )
        formatted = _format_date(match, date_value)
        if _parse_date(formatted)[0].re == match.re:
            return formatted
    return None


def _parse_date(value: str) -> tuple[re.Match, date] | tuple[None, None]:
    for match in filter(
        None, (re.fullmatch(pattern, value) for pattern in _DATE_PATTERNS)
    ):
        month = match["month"]
        month = _MONTHS.index(month) + 1 if month in _MONTHS else int(month)
        try:
            date_value = date(int(match["year"]), month, int(match["day"]))
        except ValueError:
            continue
        if date_value.toordinal() in _DAYS:
            return match, date_value
    return None, None


def _format_date(match: re.Match, date_value: date) -> str:
    fields = {
        name: str(getattr(date_value, name)).zfill(len(match[name]))
        for name in match.groupdict()
    }
    if match["month"] in _MONTHS:
        fields |= {"month": _MONTHS[date_value.month - 1], "day": str(date_value.day)}
    formatted = match.string
    for name in sorted(fields, key=match.start, reverse=True):
        formatted = (
            formatted[: match.start(name)] + fields[name] + formatted[match.end(name) :]
        )
    return formatted


_ANY_DATE_PATTERN = re.sub(r"\?P<\w+>", "?:", "|".join(_DATE_PATTERNS))
_CARD_PATTERN = r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}"
# Boundary assertions that prevent matches inside a longer word or a decimal number.
_START = r"(?<![0-9A-Za-z])"
_END = r"(?![0-9A-Za-z]|\.\d)"

# Order matters: at each position, the first format that matches and validates is used.
_FORMATS = [
    (kind, re.compile(pattern, re.ASCII), permute)
    for kind, pattern, permute in [
        (
            "email",
            r"(?u:[\w.%+-]{1,64}+)@(?:[0-9A-Za-z-]{1,63}\.){1,8}[A-Za-z]{2,24}",
            _permute_email,
        ),
        (
            "iban",
            r"[A-Z]{2}\d\d(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?" + _END,
            _permute_iban,
        ),
        ("ipv4", r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}" + _END, _permute_ipv4),
        ("date", rf"(?<!\d\.)(?:{_ANY_DATE_PATTERN})(?!\.?\d)", _permute_date),
        ("ssn", r"(?<!\d-)\d{3}-\d\d-\d{4}(?!-\d)" + _END, _permute_ssn),
        (
            "phone",
            r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}(?!\d)",
            _permute_phone,
        ),
        ("phone", r"\+[1-9](?:[ .-]?\(?\d\)?){6,13}[ .-]?\d(?!\d)", _permute_phone),
        ("card", rf"(?<!\d\.)(?:{_CARD_PATTERN})" + _END, _permute_card),
    ]
]
_ANY_FORMAT_RE = re.compile(
    f"{_START}(?:{'|'.join(p.pattern for _, p, _ in _FORMATS)})", re.ASCII
)
