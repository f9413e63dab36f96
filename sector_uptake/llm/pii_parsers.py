"""Parsers used by ``pii``, and the anchors that trigger them.

Each parser takes the text, the anchor's start and end offsets, and ``floor``, the earliest offset at which
a match may start. It returns the offset it has consumed up to and the spans that passed validation.
Patterns are only matched at the anchor and never scan the full text.
"""

from __future__ import annotations

import ipaddress
import re
from string import ascii_letters, ascii_lowercase, digits, hexdigits

Span = tuple[str, int, int]
ParseResult = tuple[int, list[Span]]

BASE_KINDS = "email", "ip", "card", "phone"
KINDS = (
    *BASE_KINDS,
    "other_card",
    "other_phone",
    "ipv6",
    "street",
    "iban",
    "account",
    "ssn",
    "login",
    "secret",
)
# English street suffixes, each followed by its common abbreviation where that is unambiguous.
STREET_SUFFIXES = "avenue ave boulevard blvd drive highway hwy lane ln parkway pkwy road rd street st terrace".split()

_EMAIL_LOCAL_CHARS = frozenset(ascii_letters + digits + "._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED_QUAD = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_DIGIT_RUN = re.compile(r"[0-9]+(?:[ -][0-9]+)*")
_CARD_IN_RUN = re.compile(r"[0-9]{16}|[0-9]{4}(?:-[0-9]{4}){3}")
_INTERNATIONAL_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_HEX_RUN = re.compile(r"[0-9A-Fa-f:]*")
_ADDRESS_PREFIX = re.compile(r"\b[0-9]{1,5}[A-Za-z]?(?: [A-Z][a-z]+){1,3}\Z")
_MAX_ADDRESS_PREFIX_LENGTH = 80
_LOGIN = re.compile(r"([^\s/:@\[\]]+:[^\s/@\[\]]+)@")
_SECRET = re.compile(
    r"""["']? *[:=] *["']?([\w+/=~!@#$%^&*.-]{7,}[\w+/=~!@#$%^&*-])""", re.ASCII
)
_BEARER = re.compile(r" +([\w+/=~.-]{15,}[\w=])", re.ASCII)

# Text allowed between a keyword and its number.
_KEYWORD_SEPARATOR = r"(?i: (?:number|no\.?))?[ .:#=]{1,4}"
_LOCAL_PHONE = re.compile(
    _KEYWORD_SEPARATOR + r"(\(?[0-9][ ().0-9-]{5,18}[0-9])(?![0-9])"
)
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
_ACCOUNT = re.compile(_KEYWORD_SEPARATOR + r"([0-9]{8,17})\b")
_SSN = re.compile(
    _KEYWORD_SEPARATOR + r"((?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4})\b"
)


def _parse_email(text: str, start: int, end: int, floor: int) -> ParseResult:
    span_start = _expand_left(text, start, floor, _EMAIL_LOCAL_CHARS)
    domain = _DOMAIN.match(text, end)
    if span_start == start or not domain:
        return end, []
    return domain.end(), [("email", span_start, domain.end())]


def _parse_ipv4(text: str, start: int, end: int, floor: int) -> ParseResult:
    match = _DOTTED_QUAD.match(text, _expand_left(text, start, floor, digits))
    if not match:
        return end, []
    octets = [octet.lstrip("0") for octet in match[0].split(".")]
    is_valid = all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)
    return match.end(), [("ip", *match.span())] if is_valid else []


def _parse_card(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a digit sequence as one card number, falling back to checking each space-separated number in it."""
    match = _DIGIT_RUN.match(text, start)
    if len(match[0]) < 16:
        return match.end(), []
    if _is_valid_card(match[0]):
        return match.end(), [("card", *match.span())]
    spans = []
    for number in match[0].split(" "):
        if _CARD_IN_RUN.fullmatch(number) and _is_valid_card(number):
            spans.append(("other_card", start, start + len(number)))
        start += len(number) + 1
    return match.end(), spans


def _parse_phone(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an international phone number, truncating at a space if trailing numbers take it past 15 digits."""
    match = _INTERNATIONAL_PHONE.match(text, start)
    if not match:
        return end, []
    digit_count = length = 0
    for group in match[0].split(" "):
        if digit_count + len(_extract_digits(group)) > 15:
            break
        digit_count = digit_count + len(_extract_digits(group))
        length = length + len(group) + 1
    number = match[0][:length].rstrip(" ().-")
    kind = "phone" if number == match[0] else "other_phone"
    return match.end(), [(kind, start, start + len(number))] if digit_count >= 8 else []


def _parse_local_phone(text: str, start: int, end: int, floor: int) -> ParseResult:
    match = _match_after_keyword(_LOCAL_PHONE, text, start, end)
    return _to_parse_result(
        "other_phone", match, end, match and 7 <= len(_extract_digits(match[1])) <= 15
    )


def _parse_ipv6(text: str, start: int, end: int, floor: int) -> ParseResult:
    span_start = _expand_left(text, start, floor, hexdigits + ":")
    span_end = _HEX_RUN.match(text, end).end()
    groups = [group for group in text[span_start:span_end].split(":") if group]
    if (
        len(groups) < 3
        or text[span_start - 1 : span_start].isalnum()
        or text[span_end : span_end + 1].isalnum()
    ):
        return span_end, []
    try:
        ipaddress.IPv6Address(text[span_start:span_end])
    except ValueError:
        return span_end, []
    return span_end, [("ipv6", span_start, span_end)]


def _parse_street(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a street address. A rejected abbreviation consumes no input, as it may be a prefix of another anchor."""
    is_suffix = text[start + 1].isupper() and not text[end : end + 1].isalpha()
    prefix_match = is_suffix and _ADDRESS_PREFIX.search(
        text, max(floor, start - _MAX_ADDRESS_PREFIX_LENGTH), start
    )
    return (
        (end, [("street", prefix_match.start(), end)]) if prefix_match else (floor, [])
    )


def _parse_iban(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse the longest group sequence that passes mod-97, anchored where the country code meets the check digits."""
    span_start = start - 1
    match = span_start >= floor and _IBAN.match(text, span_start)
    candidate = match[0] if match else ""
    while len(iban := candidate.replace(" ", "")) >= 15:
        if int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1:
            return span_start + len(candidate), [
                ("iban", span_start, span_start + len(candidate))
            ]
        candidate = candidate.rpartition(" ")[0]
    return floor, []


def _parse_account(text: str, start: int, end: int, floor: int) -> ParseResult:
    return _to_parse_result(
        "account", _match_after_keyword(_ACCOUNT, text, start, end), end
    )


def _parse_ssn(text: str, start: int, end: int, floor: int) -> ParseResult:
    return _to_parse_result("ssn", _match_after_keyword(_SSN, text, start, end), end)


def _parse_login(text: str, start: int, end: int, floor: int) -> ParseResult:
    return _to_parse_result(
        "login", _LOGIN.match(text, end), end, text[start - 1 : start].isalnum()
    )


def _parse_secret(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an assigned secret. Both letters and digits are required, to avoid matching prose and identifiers."""
    match = (_BEARER if text[start:end].lower() == "bearer" else _SECRET).match(
        text, end
    )
    return _to_parse_result(
        "secret",
        match,
        end,
        match and _extract_digits(match[1]) and any(map(str.isalpha, match[1])),
    )


def _match_after_keyword(
    pattern: re.Pattern, text: str, start: int, end: int
) -> re.Match | None:
    return None if text[start - 1 : start].isalpha() else pattern.match(text, end)


def _to_parse_result(
    kind: str, match: re.Match | None, end: int, is_valid: object = True
) -> ParseResult:
    if not match:
        return end, []
    return match.end(), [(kind, *match.span(1))] if is_valid else []


def _expand_left(
    text: str, start: int, floor: int, allowed_chars: str | frozenset[str]
) -> int:
    while start > floor and text[start - 1] in allowed_chars:
        start -= 1
    return start


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char in digits]


def _is_valid_card(text: str) -> bool:
    number = _extract_digits(text)[::-1]
    return (
        16 <= len(number) <= 19
        and (sum(number[::2]) + sum(2 * d - 9 * (d > 4) for d in number[1::2])) % 10
        == 0
    )


# Anchor matching is ASCII case-insensitive.
ANCHORS = (
    (_parse_email, ["@"]),
    (_parse_ipv4, [f"{digit}." for digit in digits]),
    (_parse_card, list(digits)),
    (_parse_phone, [f"+{digit}" for digit in digits]),
    (_parse_local_phone, ["fax", "mobile", "phone", "tel", "telephone"]),
    (_parse_ipv6, [f"{digit}:" for digit in digits]),
    (_parse_street, [f" {suffix}" for suffix in STREET_SUFFIXES]),
    (_parse_iban, [letter + digit for letter in ascii_lowercase for digit in digits]),
    (_parse_account, ["account", "acct"]),
    (_parse_ssn, ["social security", "ssn"]),
    (_parse_login, ["://"]),
    (
        _parse_secret,
        [
            "access_key",
            "api-key",
            "api_key",
            "apikey",
            "bearer",
            "passwd",
            "password",
            "secret",
            "token",
        ],
    ),
)
