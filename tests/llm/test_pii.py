"""Tests for PII detection against full-text regexes. All addresses and numbers are synthetic."""

import hashlib
import random
import re
import time

import pytest

from kvflow.llm import jobs, pii
from kvflow.llm.pii import BASE_KINDS, KINDS, find_personal_data, redact_personal_data
from tests.llm.corpus import make_documents_df, stored, with_conflicting_columns
from tests.support.tables import assert_same_rows, physical_plan

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, match):
    digits = list(map(int, re.findall("[0-9]", match)))[::-1]
    if kind == "card":
        luhn_sum = sum(digits[::2]) + sum(2 * n - 9 * (n > 4) for n in digits[1::2])
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    if kind == "ip":
        return max(map(int, match.split("."))) <= 255
    return kind == "email" or 10 <= len(digits) <= 15


def reference_pii_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        if kind != "email" or "@" in (text or "")
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def find_pii_matches(text):
    return [
        (kind, text[start:end]) for kind, start, end in pii._find_spans(text, KINDS)
    ]


def test_job_matches_reference(spark, corpus_dir):
    expected = []
    for doc_id, text in stored(corpus_dir, "documents", "doc_id", "text"):
        spans = reference_pii_spans(text)
        serialized_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in BASE_KINDS)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert_same_rows(jobs.personal_data_findings(spark, corpus_dir), expected)


def test_anchor_expansion_matches_full_text_regexes(spark):
    rng = random.Random(5)
    fragments = [
        *"@@..-- +()aZé\U0001f600İ\n",
        "0",
        "00",
        "18",
        "255",
        "256",
        "4242",
        "1.2",
        "a.b",
    ]
    fragments += ["0000000", "1.2.3", "+1 "]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(20_000)
    ]
    expected = [(n, reference_pii_spans(text)) for n, text in enumerate(texts)]
    assert {span[0] for _, spans in expected for span in spans} == set(BASE_KINDS)
    assert_same_rows(
        find_personal_data(make_documents_df(spark, texts), BASE_KINDS), expected
    )


@pytest.mark.parametrize(
    ("before", "kind", "value", "after"),
    [
        ("write to ", "spelled_email", "ann.lee [AT] example [dot] org", "."),
        ("", "spelled_email", "bo(at)example.org", ""),
        ("(see ", "personal_uri", "https://example.org/users/ann?tab=1", ")."),
        ("", "personal_uri", "sftp://ann@files/home", " "),
        ("", "personal_uri", "HTTP://example.org/stop?a=1&email=ann%40example.org", ""),
        ("call ", "contact_uri", "skype:ann.lee", "."),
        ("from ", "ipv6", "2001:DB8::8a2e:370:7334", "."),
        ("ether ", "mac", "00:00:5e:00:53:AF", ","),
        ("lives at ", "street", "12b Old Mill Road", ", upstairs"),
        ("Tel.: ", "local_phone", "(020) 7946 0018", " after six"),
        ("IBAN: ", "iban", "GB82 WEST 1234 5698 7654 32", " please"),
        ('{"account_number": "', "account", "0012-345678", '"}'),
        ("Kontonummer ", "account", "12345678", ""),
        ("İ Social Security No. ", "ssn", "078-05-1120", ""),
    ],
)
def test_detects_pii_from_uri_schemes_and_context_keywords(before, kind, value, after):
    assert find_pii_matches(before + value + after) == [(kind, value)]


@pytest.mark.parametrize(
    "text",
    [
        "https://example.org/news/today?page=2 and gossip:column",
        "std::abc, items[::2], ::1 and 12:30:45",
        "IBAN GB83 WEST 1234 5698 7654 32 and SSN 000-12-3456",
        "the hotel 1234567, accountant 12345678, account 123 and a phone from 2024",
        "3 Big Roads, 4 Dusty road and an Old Mill Road",
        "@property, a@b, 1.2.3.256 and 4242 4242 4242 4241",
    ],
)
def test_no_false_positives_on_near_matches(text):
    assert find_pii_matches(text) == []


@pytest.mark.parametrize(
    "unit",
    [
        "a",
        "a@",
        "9",
        "0.",
        "1 ",
        "+1",
        "+1" + " " * 999,
        ":a",
        "tel ",
        "http://",
        "a[at]",
    ],
)
def test_scans_adversarial_input_in_linear_time(unit):
    start_time = time.process_time()
    find_pii_matches(unit * (200_000 // len(unit)) + "@ .1.1.1")
    assert time.process_time() - start_time < 10


def test_redaction_preserves_rows_and_schema_without_shuffle(spark):
    texts = [None, "", "clean", *["é mailto:a@b.org or +1 202 555 0143."] * 2]
    docs_df = with_conflicting_columns(make_documents_df(spark, texts)).selectExpr(
        "*", "0 AS n_chars", "1 AS masked"
    )
    redacted_df = redact_personal_data(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes and "Exchange" not in physical_plan(
        redacted_df
    )
    expected = [*texts[:3], *["é [CONTACT_URI] or [PHONE]."] * 2]
    lengths = [None if text is None else len(text) for text in expected]
    assert_same_rows(
        redacted_df.select("doc_id", "text", "n_chars"),
        zip(range(5), expected, lengths),
    )


def test_rejects_unknown_kinds(spark):
    with pytest.raises(ValueError, match="kinds"):
        find_personal_data(make_documents_df(spark, []), ["email", "shoe size"])
