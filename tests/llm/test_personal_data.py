"""Tests for anchor-based PII detection against reference regexes. All addresses, numbers and secrets are fake."""

import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from trendspark.llm.anchors import CONTEXT_FREE_KINDS, PiiScanner
from trendspark.llm.personal_data import find_personal_data, redact_personal_data

SCANNER = PiiScanner()


def digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(text):
    doubled = (
        digit * (1 + position % 2)
        for position, digit in enumerate(reversed(digits(text)))
    )
    return sum(value - 9 * (value > 9) for value in doubled) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text: 13 <= len(digits(text)) <= 19 and passes_luhn(text),
    ),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda text: 9 <= len(digits(text)) <= 15),
}


def find_regex_matches(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


TEXT_FRAGMENTS = [
    *"@@..+- (0159aé٣\n\U0001f600",
    "a@b.c",
    "256",
    "0000",
    "1.2.3",
    "4111 1111",
    "4111111111111111",
    "+1 555",
]


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_context_free_kinds_match_reference_regexes(text):
    assert [
        span for span in SCANNER.spans(text) if span[0] in CONTEXT_FREE_KINDS
    ] == find_regex_matches(text)


@pytest.mark.parametrize(
    ("text", "masked"),
    [
        (
            "write to ann.lee [at] example [dot] org today",
            "write to [SPELLED_EMAIL] today",
        ),
        ("from 2001:db8::7 and fe80::1.", "from [IPV6] and [IPV6]."),
        ("ftp://ann:pw@host/x", "ftp://[URL_LOGIN]@host/x"),
        ("lives at 12 Old Mill Road, Town", "lives at [STREET], Town"),
        ("Tel: (555) 010-0199.", "Tel: [LOCAL_PHONE]."),
        ("IBAN GB82 WEST 1234 5698 7654 32 BIC", "IBAN [IBAN] BIC"),
        ("account no. 12345678, SSN 219-09-9999", "account no. [ACCOUNT], SSN [SSN]"),
        ('auth_token = "00aa11bb22cc"', 'auth_token = "[SECRET]"'),
        (
            "pay GB82WEST12345698765432 or GB82 WEST 1234 5698 7654 32.",
            "pay [IBAN] or [IBAN].",
        ),
        (
            "Authorization: Bearer made.up-token_0123456789.",
            "Authorization: Bearer [BEARER_TOKEN].",
        ),
        (
            f"use AKIA{'X0' * 8} or ghp_{'aB3' * 12}.",
            "use [ACCESS_KEY] or [ACCESS_KEY].",
        ),
        ("cookie eyJtYWRl.eyJ1cCJ9.c2lnbg; path", "cookie [WEB_TOKEN]; path"),
        (
            "a -----BEGIN RSA PRIVATE KEY-----\nbWFkZQ\ndXA=\n-----END RSA PRIVATE KEY----- b",
            "a [PRIVATE_KEY] b",
        ),
        (
            f"-----BEGIN PRIVATE KEY-----\n{'bWFk' * 16}\nand it breaks off",
            "[PRIVATE_KEY]\nand it breaks off",
        ),
        ("10.0.0.1@example.com or +1 (555) 010-0199", "[EMAIL] or [PHONE]"),
    ],
)
def test_redacts_pii(text, masked):
    assert SCANNER.redact(text) == masked


@pytest.mark.parametrize(
    "text",
    [
        "We met at 10:30:15 on 2021-03-04, in room 101 of the hotel 12345678.",
        "std::vector, x[::2], a::b, https://example.org/a@b and version 1.2.3",
        "IBAN GB83 WEST 1234 5698 7654 32 fails its check, as does 4111 1111 1111 1112.",
        "The secret: patience. On account of 3 roads, 2 Long Streets closed.",
        "The bearer misunderstandings of ASIAN risk-0123456789abcdefghijklmn and sk-learn-internationalization-notes",
        "eyJust a word, -----BEGIN PUBLIC KEY----- and XGB82WEST12345698765432",
    ],
)
def test_no_false_positives_on_text_resembling_pii(text):
    assert SCANNER.spans(text) == []


@pytest.mark.parametrize(
    "unit",
    ["1", "1.", "a@", ":", "+1 ", "a(at)", "token=", "://a:", "sk-", "eyJ", "AB12 "],
)
def test_detects_pii_after_long_run_of_anchors(unit):
    text = unit * 50_000 + "\nann@example.org"
    assert ("email", len(text) - 15, len(text)) in SCANNER.spans(text)


def test_preserves_all_rows_and_redacts_only_detected_spans(spark):
    text = generate_text(0, 20_000) + " \U0001f600 ann@example.org"
    docs = with_conflicting_columns(documents(spark, [(1, text), *edge_case_rows()]))
    spans = [
        (row["doc_id"], [tuple(span) for span in row["spans"]])
        for row in find_personal_data(docs).collect()
    ]
    assert spans == [
        (1, [("email", len(text) - 15, len(text))]),
        *((row[0], []) for row in edge_case_rows()),
    ]
    expected = docs.replace(text, text[:-15] + "[EMAIL]", "text")
    assert Counter(redact_personal_data(docs).collect()) == Counter(expected.collect())
