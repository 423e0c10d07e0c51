"""Test suffix sorting against ``sorted`` and passage deduplication against a sliding-window reference."""

import hashlib
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kvflow.llm import jobs, suffix_census, suffix_dedup
from kvflow.llm.deep_shallow import sort_suffixes
from kvflow.llm.suffix_dedup import remove_repeated_passages
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    stored,
    with_conflicting_columns,
)
from tests.support.tables import assert_same_rows


def reference_suffix_dedup(docs, min_length):
    """Yield (doc_id, byte count, removed spans, retained bytes) for each document."""
    docs = [
        (n, math.inf if n is None else n, (text or "").encode()) for n, text in docs
    ]
    first_seen = {}
    for doc_id, sort_key, data in sorted(docs, key=lambda doc: doc[1]):
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if (
                first_seen.setdefault(data[start : start + min_length], sort_key)
                < sort_key
            ):
                duplicate_mask[start : start + min_length] = b"x" * min_length
        spans = [run.span() for run in re.finditer(b"x+", duplicate_mask)]
        yield doc_id, len(data), spans, bytes(
            byte for byte, masked in zip(data, duplicate_mask) if not masked
        )


def assert_sorted(data, depth):
    starts = np.arange(max(len(data) - depth + 1, 0))
    suffixes, ties = sort_suffixes(np.frombuffer(data, np.uint8), starts, depth)
    windows = [data[start : start + depth] for start in suffixes]
    assert sorted(suffixes) == starts.tolist() and windows == sorted(windows)
    assert ties.tolist() == [
        window == previous for window, previous in zip(windows, [None, *windows])
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([b"\x00", b"\xff", b"a", b"b", b"a" * 19, b"ab" * 13]),
        max_size=80,
    ),
    st.sampled_from([2, 9, 18, 19, 37, 50]),
)
def test_sorts_suffixes_and_flags_ties(parts, depth):
    assert_sorted(b"".join(parts), depth)


def test_sorts_large_groups_with_long_common_prefix():
    rng = random.Random(0)
    prefix = b"the same thirty bytes as ever "
    assert_sorted(b"".join(prefix + rng.randbytes(1) for _ in range(900)), 50)


def test_job_matches_brute_force(spark, corpus_dir):
    docs = stored(corpus_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in reference_suffix_dedup(docs, 50)
    ]
    assert_same_rows(jobs.repeated_passages(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    "length, hot_repeats, fan_in",
    [(50, 20_000, 2), (50, 0, 2), (16, 3, 5), (71, 3, 64)],
)
def test_random_shared_passages_match_brute_force(spark, length, hot_repeats, fan_in):
    rng = random.Random(length)
    sources = [
        generate_text(1, 60),
        generate_text(2, 60, ("é", "漢", "e")),
        "ab" * 200,
        "\x00" * 300,
    ]

    def sample_fragment():
        start = rng.randrange(200)
        return rng.choice(sources)[start : start + rng.randrange(140)] + generate_text(
            start, 1
        )

    texts = [
        "".join(sample_fragment() for _ in range(rng.randrange(6))) for _ in range(300)
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, texts))
    result_df = remove_repeated_passages(docs_df, length, 3000, hot_repeats, fan_in)
    assert_same_rows(result_df, reference_suffix_dedup(enumerate(texts), length))


def test_removes_only_passages_of_at_least_min_length(spark):
    passage = generate_text(0, 30)[:50]
    texts = [
        passage * 2,
        f"({passage[:49]})",
        f"<{passage}>",
        passage[:25],
        passage[25:],
    ]
    expected = [passage * 2, texts[1], "<>", *texts[3:]]
    result_df = remove_repeated_passages(make_documents_df(spark, texts)).selectExpr(
        "doc_id", "string(kept)"
    )
    assert_same_rows(result_df, enumerate(expected))


def run_relay_stage(texts_by_block, fan_in, hot_repeats):
    """Return the per-relay anchor counts and payloads sent to one count and one sort partition."""
    blocks = []
    for n, texts in enumerate(texts_by_block):
        columns = {
            "doc_id": 1000 * n + np.arange(len(texts)),
            "block": [n] * len(texts),
        }
        blocks.append(
            suffix_dedup._DocumentBlock(
                pa.table(columns | {"text": texts}), 50, n_censuses=1
            )
        )
    groups = [blocks[start : start + fan_in] for start in range(0, len(blocks), fan_in)]
    block_counts = []
    for relay, group in enumerate(groups):
        counts = pa.concat_tables(
            suffix_census.count_block_anchors(b.number, b.keys) for b in group
        )
        block_counts.append(
            counts.append_column("relay", pa.repeat(relay, len(counts)))
        )
    relay_counts = pa.concat_tables(map(suffix_census.sum_up, block_counts))
    relay_flags = suffix_census.classify_relay_anchors(relay_counts, hot_repeats)
    payloads = []
    for relay, group in enumerate(groups):
        block_flags = suffix_census.hand_back(
            block_counts[relay], relay_flags.slice(relay, 1)
        )
        candidates = (
            suffix_dedup._CandidatePieces(b, block_flags.slice(n, 1))
            for n, b in enumerate(group)
        )
        payloads.append(pa.concat_tables(pieces.parcels(1) for pieces in candidates))
    return relay_counts, payloads


def count_pieces(payloads):
    return sum(pa.concat_tables(payloads)["pieces"].to_pylist())


def test_hot_passage_is_combined_per_relay_before_count_and_sort():
    passage = generate_text(0, 100)[:149]
    relay_counts, payloads = run_relay_stage(
        [[passage]] * 100, fan_in=10, hot_repeats=50
    )
    assert len(relay_counts) == 10
    assert count_pieces(payloads) == 100 * 100
    assert count_pieces(map(suffix_dedup._combine_hot_payloads, payloads)) == 10 * 100


def test_block_shuffles_duplicates_once_and_skips_unique_text():
    def count_shuffled_pieces(texts):
        return count_pieces(run_relay_stage([texts], fan_in=1, hot_repeats=20_000)[1])

    assert count_shuffled_pieces([generate_text(n, 100) for n in range(50)]) == 0
    assert (
        0
        < count_shuffled_pieces([generate_text(0, 100)] * 1000)
        < 2 * count_shuffled_pieces([generate_text(0, 100)] * 2)
    )
