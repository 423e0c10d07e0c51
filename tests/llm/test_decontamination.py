"""Tests for benchmark decontamination against a brute-force reference search."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from kvflow.llm import jobs
from kvflow.llm.decontamination import drop_contaminated, find_contamination
from kvflow.session import create_local_df
from tests.llm.corpus import (
    PASSAGE,
    make_documents_df,
    generate_text,
    stored,
    with_conflicting_columns,
)
from tests.support.tables import assert_same_rows, physical_plan


def split_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_contamination(docs, items, window_words):
    """Yield (doc_id, word count, matched word count, sorted item IDs) for each document."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, words in ((item_id, split_words(text)) for item_id, text in items):
        for start in range(max(len(words) - window_words + 1, bool(words))):
            item_ids_by_ngram[words[start : start + window_words]].add(
                "" if item_id is None else str(item_id)
            )
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, words in ((doc_id, split_words(text)) for doc_id, text in docs):
        matched_positions, matched_item_ids = set(), set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(words[start : start + size]):
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), sorted(matched_item_ids)


def make_benchmark_df(spark, texts):
    return make_documents_df(spark, texts).toDF("item_id", "text")


def test_job_matches_reference(spark, corpus_dir):
    docs = stored(corpus_dir, "documents", "doc_id", "text")
    items = stored(corpus_dir, "benchmark")
    expected = [
        (
            *counts,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            counts[-1] > 0,
        )
        for *counts, ids in reference_contamination(docs, items, 10)
    ]
    assert_same_rows(
        jobs.benchmark_contamination(spark, corpus_dir).drop("spans"), expected
    )


@pytest.mark.parametrize("width", [1, 4, 9])
def test_overlapping_and_nested_windows(spark, width):
    rng = random.Random(0)
    texts = [" ".join(rng.choices("abcDé", k=rng.randint(0, 30))) for _ in range(200)]
    items = [" ".join(rng.choices("aBcdé", k=rng.randint(2, 7))) for _ in range(15)]
    result_df = find_contamination(
        make_documents_df(spark, texts),
        make_benchmark_df(spark, items),
        window_words=width,
    )
    assert_same_rows(
        result_df.drop("spans"),
        reference_contamination(enumerate(texts), enumerate(items), width),
    )


def test_10mb_benchmark_scans_documents_once_and_size_limit_is_enforced(spark):
    words_expr = (
        "transform(sequence(1, 40), n -> concat('word', pmod(hash(id, n), 50000)))"
    )
    benchmark_df = spark.range(27_000).selectExpr(
        "id AS item_id", f"array_join({words_expr}, ' ') AS text"
    )
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    texts = [row.text for row in benchmark_df.where("item_id IN (0, 26999)").collect()]
    docs_df = make_documents_df(spark, [*texts, generate_text(0, 99)]).coalesce(1)
    result_df = find_contamination(
        docs_df.mapInArrow(count_rows, docs_df.schema), benchmark_df
    )
    assert_same_rows(
        result_df.select("n_hit", "item_ids"), [(40, ["0"]), (40, ["26999"]), (0, [])]
    )
    assert rows_scanned.value == 3
    with pytest.raises(ValueError, match="may hold 10000000"):
        find_contamination(docs_df, benchmark_df, max_benchmark_bytes=10_000_000)


def test_handles_long_text_repeating_prefix_shared_by_all_items(spark):
    benchmark_df = make_benchmark_df(spark, [f"{PASSAGE} {n}" for n in range(20_000)])
    row = find_contamination(
        make_documents_df(spark, [f"{PASSAGE} " * 20_000]), benchmark_df
    ).first()
    assert (row.n_hit, len(row.item_ids), len(row.spans)) == (row.n_words, 20_000, 1)


def test_span_offsets_refer_to_original_text(spark):
    reformatted_passage = PASSAGE.upper().replace(" ", " -\n")
    text = f"Ünï \U0001f600: {reformatted_passage}? Yes é, forty-two."
    schema = "item_id string, question string, answer string"
    benchmark_df = create_local_df(spark, [("q1", PASSAGE, "Forty two")], schema)
    row = find_contamination(
        make_documents_df(spark, [text]), benchmark_df, ["question", "answer"]
    ).first()
    assert [text[span.start : span.end] for span in row.spans] == [
        reformatted_passage,
        "forty-two",
    ]
    assert [span[:2] for span in row.spans] == [(2, 18), (20, 22)]


def test_windows_do_not_cross_document_boundaries(spark):
    docs_df = make_documents_df(spark, ["red", "fox", "re", "d fox"]).coalesce(1)
    assert (
        find_contamination(docs_df, make_benchmark_df(spark, ["red fox"]))
        .where("n_hit > 0")
        .isEmpty()
    )


def test_handles_vocabulary_exceeding_16_bit_ids(spark):
    words = [f"w{n}" for n in range(70_000)]
    texts = [" ".join(words[start : start + 12]) for start in (0xDBF8, 0xFFF8)] + [
        "w1 w65538"
    ]
    benchmark_df = make_benchmark_df(spark, [" ".join(words)])
    result_df = find_contamination(
        make_documents_df(spark, texts), benchmark_df, window_words=2
    )
    assert_same_rows(result_df.select("doc_id", "n_hit"), [(0, 12), (1, 12), (2, 0)])


def test_drop_contaminated_preserves_clean_rows_without_shuffle(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [PASSAGE, "clean", None])
    )
    clean_df = drop_contaminated(
        docs_df, with_conflicting_columns(make_benchmark_df(spark, [PASSAGE]))
    )
    assert clean_df.dtypes == docs_df.dtypes and "Exchange" not in physical_plan(
        clean_df
    )
    assert_same_rows(clean_df, docs_df.where("doc_id > 0"))
