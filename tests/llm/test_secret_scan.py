"""Tests for secret scanning against Python regexes and hand-labeled spans.

All credentials and addresses in this module are synthetic.
"""

import hashlib
import random
import re
from bisect import bisect
from itertools import permutations

import pytest

from kvflow.llm import jobs
from kvflow.llm.secret_scan import (
    COMPLEMENTARY_KINDS,
    PATTERNS,
    SCOPE_END,
    find_secrets,
    redact_secrets,
)
from tests.llm.corpus import (
    make_documents_df,
    stored,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.tables import assert_same_rows, physical_plan

ASSIGNMENT_PATTERN = (
    r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
BASE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 12),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}
KEY_ID, RANDOM = "AKIA" + "Q7" * 8, "Zx9/Qw+7" * 5


def reference_secret_spans(docs):
    for doc_id, text in docs:
        spans = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, (pattern, group, min_length)) in enumerate(
                BASE_RULES.items()
            )
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        counts = [
            sum(span[1] == rule_index for span in spans) for rule_index in range(3)
        ]
        yield doc_id, *counts, hashlib.sha256(
            ",".join(s[2] for s in spans).encode()
        ).hexdigest()


def assert_base_spans(spark, data_dir):
    findings_df = jobs.secret_findings(spark, data_dir)
    expected = reference_secret_spans(stored(data_dir, "documents", "doc_id", "text"))
    assert_same_rows(findings_df.drop("spans"), expected)
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", physical_plan(findings_df)
    )


def test_job_matches_reference(spark, corpus_dir):
    assert_base_spans(spark, corpus_dir)


def test_handles_overlapping_and_invalid_matches(spark, tmp_path):
    fragments = [
        "token",
        "API_key",
        "ſecret",
        "=",
        "=",
        ": ",
        "'",
        " ",
        "\n\n",
        "AKIA",
        "é\U0001f600",
    ]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments + ["0123456"] * 4, k=60)) for _ in range(200)
    ]
    texts += ["token=secret: 0123456789xyz", f"user=ann token={'a' * 16} " * 10_000]
    documents = [(n, text, None, None, None) for n, text in enumerate(texts)]
    assert_base_spans(spark, write_corpus(tmp_path, documents=documents))


CASES = {
    f"the id {RANDOM} alone": [],
    "password: hunter2": [],
    "user=ann at https://db.example.org": [],
    f"https://example.org/?page={RANDOM}": [],
    f"{KEY_ID} \U0001f600 {RANDOM}": [("access", KEY_ID), ("opaque", RANDOM)],
    f"{RANDOM}{' ' * 200}{KEY_ID}": [("opaque", RANDOM), ("access", KEY_ID)],
    f"{RANDOM}{' ' * 201}{KEY_ID}": [("access", KEY_ID)],
    f"{KEY_ID}\r\n \r\n{RANDOM}": [("access", KEY_ID)],
    "user=ann\n[other]\npassword=hunter2": [],
    "host=db.example.org\nuser=ann\npassword=hunter2": [
        ("endpoint", "host=db.example.org"),
        ("account", "user=ann"),
        ("short_assign", "password=hunter2"),
    ],
    "pg://ann:pw@192.0.2.1:5432/x": [
        ("url_login", "//ann:pw@"),
        ("endpoint", "ann:pw@192.0.2.1:5432"),
    ],
    f"secret_access_key = {RANDOM}": [],
    f"secret_access_key = {RANDOM}\nendpoint=s3.example.org": [
        ("labelled", f"access_key = {RANDOM}"),
        ("endpoint", "endpoint=s3.example.org"),
    ],
    f"https://api.example.org -H 'Authorization: Bearer {RANDOM}'": [
        ("endpoint", "api.example.org"),
        ("labelled", f"Bearer {RANDOM}"),
    ],
    "the bearer of bad news at https://example.org": [],
    "Database=shop;Uid=ann;Pwd=hunter2;": [
        ("account", "Uid=ann"),
        ("labelled", "Pwd=hunter2"),
    ],
    "USER=ann\nPWD=/home/ann": [],
    "uuid=1234 password=hunter2": [],
    "user=ann password=p@ss!w0rd#x": [
        ("account", "user=ann"),
        ("labelled", "password=p@ss!w0rd#x"),
    ],
}


@pytest.fixture(scope="module")
def spans(spark):
    texts = list(CASES)
    findings_df = find_secrets(
        with_conflicting_columns(make_documents_df(spark, texts))
    )
    return {texts[row.doc_id]: row.spans for row in findings_df.collect()}


@pytest.mark.parametrize("text", CASES, ids=range(len(CASES)))
def test_low_confidence_matches_require_nearby_complementary_match(spans, text):
    assert [(span.kind, text[span.start : span.end]) for span in spans[text]] == CASES[
        text
    ]


def find_candidate_spans(text):
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            has_all_char_classes = all(
                re.search(char_class, match[0])
                for char_class in ("[a-z]", "[A-Z]", "[0-9]")
            )
            if kind == "assign" and len(match[2]) < 12:
                yield from [(*match.span(), "short_assign")] * (len(match[2]) >= 4)
            elif kind != "opaque" or has_all_char_classes:
                yield *match.span(), kind


def reference_pairwise_findings(text, max_gap):
    candidates = list(find_candidate_spans(text))
    scope_ends = [match.start() for match in re.finditer(SCOPE_END, text)]
    findings = {candidate for candidate in candidates if candidate[2] in BASE_RULES}
    for secret, partner in permutations(candidates, 2):
        is_near = max(secret[0] - partner[1], partner[0] - secret[1]) <= max_gap
        in_same_scope = bisect(scope_ends, secret[0]) == bisect(scope_ends, partner[0])
        if (
            is_near
            and in_same_scope
            and partner[2] in COMPLEMENTARY_KINDS.get(secret[2], ())
        ):
            findings |= {secret, partner}
    return sorted(findings)


def test_linked_spans_reference_partner_start_offset(spans):
    linked_spans = spans[f"{KEY_ID} \U0001f600 {RANDOM}"]
    assert [(span.start, span.partner) for span in linked_spans] == [(0, 23), (23, 0)]


def test_redaction_masks_each_merged_span_once_and_preserves_other_text(spark):
    expected_by_text = {
        f"\ufeffé\U0001f600 token={'ab12' * 5}.x\ufeff {KEY_ID}": "\ufeffé\U0001f600 #\ufeff #",
        f"{KEY_ID} {RANDOM} rest": "# # rest",
        f"{KEY_ID} x " * 20_000: "# x " * 20_000,
        "nothing to hide": "nothing to hide",
        "": "",
        None: None,
    }
    docs_df = with_conflicting_columns(make_documents_df(spark, expected_by_text))
    redacted_df = redact_secrets(docs_df.union(docs_df), mask="#")
    assert redacted_df.dtypes == docs_df.dtypes
    assert_same_rows(
        redacted_df.select("doc_id", "text"),
        [*enumerate(expected_by_text.values())] * 2,
    )


def test_redacts_entire_labeled_value_including_special_characters(spark):
    expected_by_text = {
        "password=abcdefghijkl!SuperSecretTail9 next": "# next",
        "user=ann password=ab&cdefgh12": "# #",
        "user=ann password=(a;b'c)?é": "# #",
        'token="abcdefghijkl and \\"more\\"", next': '#", next',
        "a?token=x&password=abcdefghijkl|tail": "a?#",
        "user=ann password='' and secret: no": "user=ann password='' and secret: no",
        "password=abcdefghijkl" + "'x" * 50_000: "#",
    }
    redacted_df = redact_secrets(
        make_documents_df(spark, list(expected_by_text)), mask="#"
    ).orderBy("doc_id")
    assert [row.text for row in redacted_df.collect()] == list(
        expected_by_text.values()
    )
