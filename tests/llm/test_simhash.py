"""Test SimHash against bit-by-bit reference fingerprints and a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from kvflow.llm import jobs
from kvflow.llm.simhash import (
    find_near_pairs,
    drop_near_duplicates,
    near_duplicate_groups,
)
from kvflow.session import create_local_df
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    stored,
    with_conflicting_columns,
)
from tests.support.tables import assert_same_rows


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_simhash(docs):
    """Yield (doc_id, fingerprint, minimum ID in its connected component) for each document."""
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in docs]
    groups = {value: {value} for _, value in fingerprints}
    for left, right in combinations(list(groups), 2):
        if (left ^ right).bit_count() <= 2:
            merged = groups[left] | groups[right]
            groups |= dict.fromkeys(merged, merged)
    for doc_id, value in fingerprints:
        member_ids = [
            n for n, other in fingerprints if other in groups[value] and n is not None
        ]
        yield doc_id, f"{value:016x}", min(member_ids, default=None)


def test_job_matches_brute_force(spark, corpus_dir):
    expected = reference_simhash(stored(corpus_dir, "documents", "doc_id", "text"))
    assert_same_rows(jobs.near_duplicates(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    "max_distance, max_cell", [(0, 3), (1, 3), (2, 256), (2, 3), (3, 20)]
)
def test_finds_all_near_pairs_in_skewed_buckets(spark, max_distance, max_cell):
    rng, values = random.Random(0), set()
    for centre in (0, 2**64 - 1, rng.getrandbits(64)):
        for _ in range(120):
            values.add(
                centre ^ sum(1 << n for n in rng.sample(range(64), rng.randrange(4)))
            )
    signed = sorted(value - (value >> 63 << 64) for value in values)
    pairs = combinations(signed, 2)
    expected = [
        (a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    fingerprints_df = create_local_df(
        spark, [(value,) for value in signed], "fingerprint long"
    )
    assert_same_rows(find_near_pairs(fingerprints_df, max_distance, max_cell), expected)


def test_near_duplicates_are_grouped_transitively(spark, as_if_large):
    words = generate_text(0, 1200).split()
    texts = [" ".join(words[start : start + 1000]) for start in range(60)] + [
        " ".join(words)
    ] * 30
    expected = list(reference_simhash(enumerate(texts)))
    assert any(
        (int(row[1], 16) ^ int(expected[row[2]][1], 16)).bit_count() > 2
        for row in expected
    )
    groups_df = near_duplicate_groups(make_documents_df(spark, texts)).drop(
        "fingerprint"
    )
    assert_same_rows(groups_df, [row[::2] for row in expected])


def test_deduplication_keeps_one_row_per_group(spark):
    text_a = generate_text(1, 50)
    text_b = generate_text(2, 50)
    rows = [
        (5, text_a),
        (3, text_a.upper()),
        (4, text_b),
        (4, text_b),
        (None, text_a),
        (8, None),
        (7, ""),
    ]
    docs_df = with_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, text string")
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), [rows[n] for n in (1, 2, 4, 6)]
    )
