"""All names, numbers, addresses and credentials in these tests are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sector_uptake.llm.pii import PiiScanner, find_pii_spans, redact
from sector_uptake.llm.pii_parsers import BASE_KINDS
from tests.llm.corpus import (
    documents,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)

CARD_NUMBER = "4111111111111111"
TEXT_FRAGMENTS = [
    *"@.+- ()019aZ_%é😀\n:",
    "a@b.co",
    "1.2.",
    "10.0.0.255",
    "256",
    "+49 30",
]
TEXT_FRAGMENTS += [CARD_NUMBER, "4111-", "1111 ", "555 0100"]
SCANNER = PiiScanner()


def passes_luhn(number):
    return (
        sum(
            int(digit)
            for i, d in enumerate(number[::-1])
            for digit in str(int(d) * (1 + i % 2))
        )
        % 10
        == 0
    )


def reference_pii_spans(text):
    def extract_digits(match):
        return re.sub("[^0-9]", "", match)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 16 <= len(extract_digits(match)) <= 19
            and passes_luhn(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@settings(max_examples=2000, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=4, max_size=40).map("".join))
def test_anchor_expansion_matches_regex_reference_and_masking_removes_all_matches(text):
    assert [
        span for span in SCANNER.spans(text) if span[0] in BASE_KINDS
    ] == reference_pii_spans(text)
    assert reference_pii_spans(SCANNER.masked(text) or text) == []


@pytest.mark.parametrize(
    "text, masked",
    [
        ("😀 İ write to jo.b+x@mail.example.org.", "😀 İ write to [EMAIL]."),
        (f"{CARD_NUMBER} {CARD_NUMBER}", "[OTHER_CARD] [OTHER_CARD]"),
        ("+1 (555) 555-0100 192.168.100.200", "[OTHER_PHONE] [IP]"),
        (
            "Phone: (555) 555-0100, Tel. 030 1234567",
            "Phone: [OTHER_PHONE], Tel. [OTHER_PHONE]",
        ),
        ("from 2001:db8::8a2e:370:7334 today", "from [IPV6] today"),
        ("at 221B Old Mill Road, near", "at [STREET], near"),
        ("IBAN: BE71 0961 2345 6769 BIC", "IBAN: [IBAN] BIC"),
        ("pay to DE89370400440532013000 now", "pay to [IBAN] now"),
        (
            "12 Main St, 5 Oak Drive and 7 High Street",
            "[STREET], [STREET] and [STREET]",
        ),
        ("Account no. 00012345678", "Account no. [ACCOUNT]"),
        ("SSN 123-45-6789", "SSN [SSN]"),
        ("ftp://jo:hunter2@host/x", "ftp://[LOGIN]@host/x"),
        ('MY_TOKEN = "0a1b2c3d4e5f"', 'MY_TOKEN = "[SECRET]"'),
        ("Bearer abc123abc123abc123.", "Bearer [SECRET]."),
        ("1.2.3.4@example.org", "[EMAIL]"),
    ],
)
def test_each_parser_detects_span_boundaries(text, masked):
    assert SCANNER.masked(text) == masked


@pytest.mark.parametrize(
    "text",
    [
        "Licensed under Version 2.0. See https://example.org:8080/a@b for 1.2.3 and 1.2.3.456",
        "@property and user@localhost at 12:30:45, std::vector, a[1::2]",
        "4111111111111112, IBAN BE71 0961 2345 6768, hotel 12345678, SSN 000-12-3456",
        "the password: incorrect, token = next_token, 3 men on the street, 10 Red Roadsters, 2 Big Stones",
        "9" * 10_000 + ".1.1.1",
    ],
    ids=range(5),
)
def test_pii_like_text_produces_no_false_positives(text):
    assert SCANNER.spans(text) == []


def test_detection_and_redaction_handle_edge_case_rows(spark):
    long_text = generate_text(0, 400_000) + " a@b.co"
    rows = [
        (1, "é a@b.co"),
        (1, "é a@b.co"),
        (2, None),
        (3, ""),
        (None, "clean"),
        (4, long_text),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    spans_by_doc_id = {
        row[0]: list(map(tuple, row[1]))
        for row in docs.select("doc_id", find_pii_spans("text")).collect()
    }
    assert spans_by_doc_id == {
        1: [("email", 2, 8)],
        2: [],
        3: [],
        None: [],
        4: [("email", len(long_text) - 6, len(long_text))],
    }
    expected = [
        (None, "clean"),
        (1, "é [EMAIL]"),
        (1, "é [EMAIL]"),
        (2, None),
        (3, ""),
        (4, long_text[:-6] + "[EMAIL]"),
    ]
    assert collect_sorted_rows(redact(docs), "doc_id", "text") == expected
    assert redact(docs).columns == docs.columns
    assert collect_sorted_rows(redact(documents(spark, []))) == []


def test_invalid_utf8_bytes_count_as_one_character_each(spark):
    invalid_utf8_df = spark.sql("select cast(x'ff206140622e636f' as string) as text")
    assert [
        tuple(span)
        for span in invalid_utf8_df.select(find_pii_spans("text")).first()[0]
    ] == [("email", 2, 8)]
