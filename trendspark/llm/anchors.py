"""Detect personally identifiable information (PII) in a text by expanding anchor matches.

A single Aho-Corasick pass finds every anchor: at-signs, digits, URL schemes, key prefixes and keywords. A small
parser for each PII kind then expands the anchor to the full span and validates it, so the cost of scanning a text
with no anchors is independent of the number of kinds.
"""

import ipaddress
import re
import string
from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import NamedTuple

import ahocorasick


class ParseResult(NamedTuple):
    """The span consumed by a parser. It is not rescanned for the same PII kind, even if it is invalid."""

    start: int
    end: int
    valid: bool = True


Parser = Callable[[str, int, int], ParseResult | None]
"""Takes the text and the anchor's start and end."""

_EMAIL_LOCAL_PART_CHARACTERS = frozenset(string.ascii_letters + string.digits + "._%+-")
_IPV6_CHARACTERS = frozenset(string.hexdigits + ":")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_OBFUSCATED_DOMAIN = re.compile(
    r" ?[a-z0-9-]+(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]+)+", re.IGNORECASE | re.ASCII
)
_DOTTED_NUMBERS = re.compile(r"[0-9]+(?:(?:\.[0-9]+){3})?")
_GROUPED_DIGITS = re.compile(r"[0-9]+(?:[ -][0-9]+)*")
_INTERNATIONAL_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IPV6_REST = re.compile(r"[0-9A-Fa-f:]*(?:\.[0-9]+)*")
_USER_AND_PASSWORD = re.compile(r"([^\s/@:]+:[^\s/@]+)@")
_STREET_ADDRESS_PREFIX = re.compile(
    r"(?<![\w.-])[0-9]{1,5}[A-Za-z]? (?:[A-Z][a-z]+ ){1,3}\Z"
)
_LABEL_SUFFIX = r"(?i:[ _]?(?:number|no\.?|id))?(?: is)?[ :#=.]{1,4}"
_IBAN = re.compile(r"(?<![^\W_])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
_LOCAL_PHONE = re.compile(_LABEL_SUFFIX + r"(\(?[0-9][ ()./0-9-]{5,20}[0-9])(?![0-9])")
_ACCOUNT = re.compile(_LABEL_SUFFIX + r"([A-Z]{0,3}[0-9](?:[ -]?[0-9]){5,19})(?!\w)")
_SOCIAL_SECURITY = re.compile(
    _LABEL_SUFFIX
    + r"((?!000|666|9)[0-9]{3}[ -]?(?!00)[0-9]{2}[ -]?(?!0000)[0-9]{4})(?!\w)"
)
_ASSIGNED_SECRET = re.compile(r"""["']? {0,2}[:=] {0,2}["']?([^\s"',;]{8,})""")
_BEARER_TOKEN = re.compile(r" {1,2}([A-Za-z0-9._~+/-]{15,}[A-Za-z0-9_~+/-]=*)")
_KEY_BODY = re.compile(r"[A-Za-z0-9_-]*")
_JWT = re.compile(r"[A-Za-z0-9_-]+(\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+)?")
_PRIVATE_KEY = re.compile(
    r"[A-Z ]{0,20}PRIVATE KEY-----(?:\s+(?:Proc-Type|DEK-Info): \S+)*"
    r"(?:[\sA-Za-z0-9+/=\\]+-----END [A-Z ]{0,20}PRIVATE KEY-----|(?:\s+[A-Za-z0-9+/=]{40,})+)"
)
_MAX_STREET_LENGTH = 80

# Access key prefixes of common services, mapped to the minimum length after the prefix.
_KEY_PREFIXES = {
    **dict.fromkeys(("AKIA", "ASIA"), 16),
    **dict.fromkeys(
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "github_pat_", "npm_"), 36
    ),
    **dict.fromkeys(("xoxa-", "xoxb-", "xoxp-", "xoxr-", "xoxs-", "glpat-", "sk-"), 20),
    **dict.fromkeys(("sk_live_", "sk_test_", "rk_live_"), 24),
    "AIza": 35,
    "hf_": 34,
    "pypi-": 50,
}


def _scan_left(text: str, pos: int, allowed_chars: frozenset[str]) -> int:
    while pos and text[pos - 1] in allowed_chars:
        pos -= 1
    return pos


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character in string.digits]


def _parse_email(text: str, start: int, end: int) -> ParseResult | None:
    domain = _DOMAIN.match(text, end)
    local_start = _scan_left(text, start, _EMAIL_LOCAL_PART_CHARACTERS)
    return (
        ParseResult(local_start, domain.end())
        if domain and local_start < start
        else None
    )


def _parse_obfuscated_email(text: str, start: int, end: int) -> ParseResult | None:
    domain = _OBFUSCATED_DOMAIN.match(text, end)
    local_end = start - text.endswith(" ", 0, start)
    local_start = _scan_left(text, local_end, _EMAIL_LOCAL_PART_CHARACTERS)
    return (
        ParseResult(local_start, domain.end())
        if domain and local_start < local_end
        else None
    )


def _parse_ipv4(text: str, start: int, end: int) -> ParseResult:
    match = _DOTTED_NUMBERS.match(text, start)
    octets = [octet.lstrip("0").zfill(3) for octet in match[0].split(".")]
    return ParseResult(
        start,
        match.end(),
        len(octets) == 4
        and all(len(octet) == 3 and octet <= "255" for octet in octets),
    )


def _parse_ipv6(text: str, start: int, end: int) -> ParseResult:
    span_start = _scan_left(text, start, _IPV6_CHARACTERS)
    span_end = _IPV6_REST.match(text, end).end()
    is_delimited = not (
        text[span_start - 1 : span_start].isalnum()
        or text[span_end : span_end + 1].isalnum()
    )
    try:
        # Exclude reserved ranges: slices and scoped names in source code, such as a::b, parse as addresses in them.
        return ParseResult(
            span_start,
            span_end,
            is_delimited
            and not ipaddress.IPv6Address(text[span_start:span_end]).is_reserved,
        )
    except ValueError:
        return ParseResult(span_start, span_end, False)


def _parse_credit_card(text: str, start: int, end: int) -> ParseResult:
    match = _GROUPED_DIGITS.match(text, start)
    digits = _extract_digits(match[0])
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return ParseResult(
        start, match.end(), 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
    )


def _parse_phone(text: str, start: int, end: int) -> ParseResult | None:
    match = _INTERNATIONAL_PHONE.match(text, start)
    return match and ParseResult(
        start, match.end(), 9 <= len(_extract_digits(match[0])) <= 15
    )


def _parse_url_credentials(text: str, start: int, end: int) -> ParseResult | None:
    match = _USER_AND_PASSWORD.match(text, end)
    return match and ParseResult(*match.span(1))


def _parse_street_address(text: str, start: int, end: int) -> ParseResult | None:
    match = _STREET_ADDRESS_PREFIX.search(
        text, max(0, start - _MAX_STREET_LENGTH), start
    )
    return match and ParseResult(match.start(), end, not text[end : end + 1].isalnum())


def _parse_iban(text: str, start: int, end: int) -> ParseResult | None:
    """Find the longest IBAN that ends at a word boundary and passes mod-97. The anchor is its first check digit."""
    match = _IBAN.match(text, start - 2) if start >= 2 else None
    for span_end in range(match.end(), match.start() + 14, -1) if match else ():
        iban = text[match.start() : span_end].replace(" ", "")
        if text[span_end - 1] != " " and not text[span_end : span_end + 1].isalnum():
            if (
                int(
                    "".join(
                        str(int(character, 36)) for character in iban[4:] + iban[:4]
                    )
                )
                % 97
                == 1
            ):
                return ParseResult(match.start(), span_end)
    return None


def _parse_access_key(text: str, start: int, end: int) -> ParseResult | None:
    """Parse an access key, requiring a minimum length and a mixed-character segment to exclude hyphenated words."""
    if text[start - 1 : start].isalnum():
        return None
    body = _KEY_BODY.match(text, end)[0]
    segments = (segment for segment in re.split("[_-]", body) if len(segment) >= 12)
    has_mixed_segment = any(
        not (segment.isalpha() and segment[1:].islower()) for segment in segments
    )
    return ParseResult(
        start,
        end + len(body),
        len(body) >= _KEY_PREFIXES[text[start:end]] and has_mixed_segment,
    )


def _parse_jwt(text: str, start: int, end: int) -> ParseResult:
    match = _JWT.match(text, start)
    return ParseResult(start, match.end(), bool(match[1]))


def _parse_private_key(text: str, start: int, end: int) -> ParseResult | None:
    match = _PRIVATE_KEY.match(text, end)
    return match and ParseResult(start, match.end())


def _make_keyword_parser(
    value_pattern: re.Pattern, validator: Callable[[str], bool] = bool
) -> Parser:
    """Build a parser for a value that follows a keyword."""

    def parse(text: str, start: int, end: int) -> ParseResult | None:
        match = (
            None
            if text[start - 1 : start].isalnum()
            else value_pattern.match(text, end)
        )
        return match and ParseResult(*match.span(1), validator(match[1]))

    return parse


def _case_variants(*words: str) -> set[str]:
    return {
        variant
        for word in words
        for variant in (word, word.upper(), word.capitalize(), word.title())
    }


# Anchors and parser for each PII kind, in the order that spans are reported.
RECOGNIZERS: dict[str, tuple[set[str], Parser]] = {
    "email": ({"@"}, _parse_email),
    "ip": (set(string.digits), _parse_ipv4),
    "card": (set(string.digits), _parse_credit_card),
    "phone": ({"+"}, _parse_phone),
    "spelled_email": (_case_variants("[at]", "(at)"), _parse_obfuscated_email),
    "ipv6": ({":"}, _parse_ipv6),
    "url_login": ({"://"}, _parse_url_credentials),
    "street": (
        {"Street", "Avenue", "Road", "Boulevard", "Drive"},
        _parse_street_address,
    ),
    "local_phone": (
        _case_variants("tel", "telephone", "phone", "mobile", "fax"),
        _make_keyword_parser(
            _LOCAL_PHONE, lambda number: 7 <= len(_extract_digits(number)) <= 15
        ),
    ),
    "iban": (set(string.digits), _parse_iban),
    "account": (
        _case_variants("account", "acct", "passport"),
        _make_keyword_parser(_ACCOUNT),
    ),
    "ssn": (
        _case_variants("ssn", "social security"),
        _make_keyword_parser(_SOCIAL_SECURITY),
    ),
    "secret": (
        _case_variants(
            "password",
            "passwd",
            "secret",
            "token",
            "api_key",
            "apikey",
            "api key",
            "access_key",
            "secret_key",
        ),
        _make_keyword_parser(
            _ASSIGNED_SECRET, lambda secret: bool(_extract_digits(secret))
        ),
    ),
    "bearer_token": (
        _case_variants("bearer"),
        _make_keyword_parser(_BEARER_TOKEN, lambda token: bool(_extract_digits(token))),
    ),
    "access_key": (set(_KEY_PREFIXES), _parse_access_key),
    "web_token": ({"eyJ"}, _parse_jwt),
    "private_key": ({"-----BEGIN "}, _parse_private_key),
}
PII_KINDS = tuple(RECOGNIZERS)
CONTEXT_FREE_KINDS = PII_KINDS[:4]
"""Common PII kinds that can be detected by format alone."""


class PiiScanner:
    """Detects and redacts the configured kinds of PII."""

    def __init__(self, kinds: Sequence[str] = PII_KINDS):
        self._kinds = tuple(kinds)
        parsers_by_anchor = defaultdict(list)
        for kind_index, kind in enumerate(kinds):
            anchors, parser = RECOGNIZERS[kind]
            for anchor in anchors:
                parsers_by_anchor[anchor].append((kind_index, parser))
        self._automaton = ahocorasick.Automaton()
        for anchor, parsers in parsers_by_anchor.items():
            self._automaton.add_word(anchor, (len(anchor), parsers))
        self._automaton.make_automaton()

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """Return (kind, start, end) spans in code points, sorted by kind and start. Spans of one kind never overlap."""
        matches = []
        consumed_ends = [0] * len(self._kinds)
        for last_index, (anchor_length, parsers) in self._automaton.iter(text):
            start = last_index + 1 - anchor_length
            for kind_index, parse in parsers:
                prev_end = consumed_ends[kind_index]
                result = (
                    parse(text, start, last_index + 1) if start >= prev_end else None
                )
                # A match that extends left of its anchor needs text there that the previous match has not consumed.
                if result and not result.start < start == prev_end:
                    consumed_ends[kind_index] = result.end
                    if result.valid:
                        matches.append(
                            (kind_index, max(result.start, prev_end), result.end)
                        )
        return [
            (self._kinds[kind_index], start, end)
            for kind_index, start, end in sorted(matches)
        ]

    def redact(self, text: str) -> str:
        """Replace each PII span with a placeholder such as ``[EMAIL]``. Overlapping spans share one placeholder."""
        parts, pos = [], 0
        for kind, start, end in sorted(
            self.spans(text), key=lambda span: (span[1], -span[2])
        ):
            if start >= pos:
                parts += [text[pos:start], f"[{kind.upper()}]"]
            pos = max(pos, end)
        return "".join([*parts, text[pos:]])
