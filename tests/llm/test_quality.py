"""Tests for quality rules against a brute-force reference and hand-computed results."""

import re
from collections import Counter, defaultdict

import pytest

from kvflow.llm import jobs
from kvflow.llm.quality import QualityRules, apply_quality_rules, judge_quality
from kvflow.operators import joins
from kvflow.session import create_local_df
from tests.llm.corpus import generate_text, stored, with_conflicting_columns
from tests.support.tables import assert_same_rows, physical_plan


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def compute_text_stats(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def reference_quality_results(docs):
    def normalize_lines(text):
        return [
            tuple(split_words(line))
            for line in re.sub("[0-9]+", "0", text.lower()).split("\n")
        ]

    docs = [(doc_id, text or "", host) for doc_id, text, host in docs]
    texts_by_host = defaultdict(set)
    texts_by_host_line = defaultdict(set)
    for _, text, host in docs:
        for line in filter(None, normalize_lines(text)):
            texts_by_host[host].add(text)
            texts_by_host_line[host, line].add(text)
    for doc_id, text, host in docs:
        threshold = min(max(5, 0.005 * len(texts_by_host[host])), 1000)
        lines = enumerate(normalize_lines(text))
        boilerplate_word_counts = {
            n: len(line)
            for n, line in lines
            if len(texts_by_host_line[host, line]) > threshold
        }
        stats = compute_text_stats(text)
        n_boilerplate_words = sum(boilerplate_word_counts.values())
        fails_rules = stats[0] < 50 or 100 * stats[-1] > 50 * stats[0]
        too_few_words_left = n_boilerplate_words > 0 and stats[
            0
        ] - n_boilerplate_words < max(20, 0.3 * stats[0])
        yield doc_id, *stats, fails_rules, not (
            fails_rules or too_few_words_left
        ), list(boilerplate_word_counts), n_boilerplate_words, too_few_words_left


def make_documents_with_hosts(spark, rows):
    documents = [(n, text, host, len(text)) for n, (host, text) in enumerate(rows)]
    return create_local_df(
        spark, documents, "doc_id long, text string, source string, n_chars long"
    )


def test_job_matches_reference(spark, corpus_dir):
    expected = reference_quality_results(
        stored(corpus_dir, "documents", "doc_id", "text", "source")
    )
    result_df = jobs.quality_verdicts(spark, corpus_dir)
    assert_same_rows(result_df, expected)
    assert not re.search("Python|Pandas|Arrow", physical_plan(result_df))


def test_statistics_match_hand_computed_values(spark):
    row = judge_quality(
        make_documents_with_hosts(spark, [("a", "a b c #é\n \n \na b c #é\n<x> a b")])
    ).first()
    assert row[1:8] == (11, 15, 4, 1, 8, True, False)


@pytest.mark.parametrize("broadcast_rows", [joins.MAX_LOOKUP_ROWS, 0])
def test_removes_boilerplate_per_host(spark, as_if_large, monkeypatch, broadcast_rows):
    monkeypatch.setattr(joins, "MAX_LOOKUP_ROWS", broadcast_rows)
    menu = generate_text("menu", 60)
    bodies = [generate_text(n, 60) for n in range(11)]
    rows = [
        *(("a", f"{menu} 1\n{body}\n\n  {menu.upper()}\t25\r") for body in bodies[:5]),
        ("a", f"{menu} 300\nhardly anything else"),
        *(("b", f"{menu} 1\n{body}") for body in bodies[5:10]),
        *[("b", bodies[10])] * 9,
    ]
    docs_df = with_conflicting_columns(make_documents_with_hosts(spark, rows))
    filtered_df = apply_quality_rules(docs_df)
    expected_texts = {
        n: bodies[n] + "\n" if n < 5 else text
        for n, (_, text) in enumerate(rows)
        if n != 5
    }
    assert filtered_df.dtypes == docs_df.dtypes
    expected = [(n, text, len(text), "kept") for n, text in expected_texts.items()]
    assert_same_rows(filtered_df.select("doc_id", "text", "n_chars", "kept"), expected)


@pytest.mark.parametrize("most_allowed, n_cut", [(1000, 11), (9, 21)])
def test_boilerplate_threshold_scales_with_host_size(spark, most_allowed, n_cut):
    footers = ["in ten"] * 10 + ["in eleven"] * 11 + [""] * 79
    docs_df = make_documents_with_hosts(
        spark,
        [
            ("a", f"{generate_text(n, 60)}\n{footer}")
            for n, footer in enumerate(footers)
        ],
    )
    rules = QualityRules(max_line_share=0.1, most_allowed=most_allowed)
    assert (
        judge_quality(docs_df, rules).where("n_boilerplate_words > 0").count() == n_cut
    )
