"""Test the toxicity model's k-NN index against brute force and its accuracy on held-out texts."""

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from kvflow.llm import jobs
from kvflow.llm.arrays import sizes_to_offsets
from kvflow.llm.block_max import BlockMaxIndex, SparseVectors
from kvflow.llm.sampling import bounded_sample
from kvflow.llm.toxicity import fit_toxicity, score_toxicity
from kvflow.session import create_local_df
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    stored,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.stored_files import group_values_by_key
from tests.support.tables import collect_rows

# Synthetic placeholders for abusive words.
INSULTS = ["grokfang", "blargwort", "snivquat", "dröxmub"]


def make_labelled_texts(count):
    rng = random.Random(0)
    labels = [int(n % 4 == 0) for n in range(count)]
    insults = [
        " ".join(rng.sample(INSULTS, rng.randint(1, 3))) * label for label in labels
    ]
    return [
        f"{generate_text(n, 60)} {insult}" for n, insult in enumerate(insults)
    ], labels


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = make_labelled_texts(200)
    labels_df = create_local_df(
        spark, list(enumerate(labels)), "doc_id long, toxic int"
    )
    return fit_toxicity(
        with_conflicting_columns(make_documents_df(spark, texts)),
        labels_df,
        neighbours=5,
    )


def to_sparse_vectors(matrix):
    rows, terms = np.nonzero(matrix)
    return SparseVectors(
        sizes_to_offsets(np.count_nonzero(matrix, axis=1)), terms, matrix[rows, terms]
    )


def build_block_max_index(matrix):
    return BlockMaxIndex(to_sparse_vectors(matrix), matrix.shape[1])


def reference_tfidf_vectors(texts, labels, queries):
    """Yield a weighted, L2-normalized TF-IDF dict for each training text, then for each query."""

    def count_terms(text):
        return Counter(
            term for w in text.split() for term in (w, f"{w[:4]}*", f"{w[:6]}*")
        )

    base_rate, weights = sum(labels) / len(labels), {}
    labels_by_term = group_values_by_key(
        (term, label)
        for text, label in zip(texts, labels)
        for term in count_terms(text)
    )
    for term, term_labels in labels_by_term.items():
        n, toxic_rate = len(term_labels), sum(term_labels) / len(term_labels)
        wilson_lower_bound = (
            n * toxic_rate
            + 4.5
            - 3 * math.sqrt(n * toxic_rate * (1 - toxic_rate) + 2.25)
        ) / (n + 9)
        boost = 1 + 30 * (max(wilson_lower_bound - base_rate, 0) / (1 - base_rate)) ** 2
        if boost >= 2 or not term.endswith("*"):
            weights[term] = boost * math.log((1 + len(texts)) / n)
    for text in texts + queries:
        vector = {
            t: math.sqrt(n) * weights[t]
            for t, n in count_terms(text).items()
            if t in weights
        }
        yield {
            term: weight / math.hypot(*vector.values())
            for term, weight in vector.items()
        }


@pytest.mark.parametrize("density", [0.001, 0.02, 0.031, 0.5])
@pytest.mark.parametrize("k", [1, 15, 5000])
def test_index_matches_brute_force_including_ties(density, k):
    rng = np.random.default_rng(1)
    matrix = rng.integers(1, 4, (3000, 40)) * (rng.random((3000, 40)) < density) / 4
    queries = rng.integers(1, 4, (140, 40)) * (rng.random((140, 40)) < 0.1) / 4
    nearest = build_block_max_index(matrix).nearest(to_sparse_vectors(queries), k)
    for query, (neighbour_ids, scores) in zip(queries, nearest, strict=True):
        dot_products = matrix @ query
        expected = np.argsort(-dot_products, kind="stable")[
            : min(k, np.count_nonzero(dot_products))
        ]
        assert neighbour_ids.tolist() == expected.tolist()
        assert scores.tolist() == dot_products[expected].tolist()


def test_index_prunes_blocks_that_cannot_contain_a_neighbour(monkeypatch):
    index = build_block_max_index(np.linspace(0.1, 1, 6400)[:, None])
    blocks_read = []
    read_block = index._read_block
    monkeypatch.setattr(
        index,
        "_read_block",
        lambda n, rest: blocks_read.append(n) or read_block(n, rest),
    )
    ((neighbour_ids, _),) = index.nearest(to_sparse_vectors(np.ones((1, 1))), 2)
    assert neighbour_ids.tolist() == [6399, 6398]
    assert len(blocks_read) == 1


def test_unseen_documents_are_scored_on_full_text(spark, model):
    texts = [
        generate_text("new", 60),
        f"«{INSULTS[3].upper()}», {generate_text('new', 60)}",
        f"{generate_text('long', 200_000)} " + f"{INSULTS[0]}s! " * 4_000,
        None,
        "",
        f"{generate_text('long', 200_000)} {INSULTS[0]}",
    ]
    scores = (
        score_toxicity(with_conflicting_columns(make_documents_df(spark, texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [round(row.score) for row in scores] == [0, 1, 1, 0, 0, 0]
    assert scores[3][1:] == scores[4][1:] == (scores[3].score, [], [])
    assert INSULTS[3] in scores[1].terms


def test_evidence_and_scores_match_brute_force(spark, model):
    texts, labels = make_labelled_texts(200)
    queries = [
        f"{INSULTS[0]} {INSULTS[0]}s {INSULTS[2]}",
        f"{generate_text('a', 900)} {INSULTS[1]}",
    ]
    queries += [generate_text(seed, 60) for seed in "bcd"]
    vectors = list(reference_tfidf_vectors(texts, labels, queries))
    scores = (
        score_toxicity(make_documents_df(spark, queries), model)
        .orderBy("doc_id")
        .collect()
    )
    for query, row in zip(vectors[200:], scores, strict=True):
        cosines = [
            sum(w * train_vector.get(t, 0) for t, w in query.items())
            for train_vector in vectors[:200]
        ]
        nearest = sorted(range(200), key=lambda n: -cosines[n])[:5]
        expected = [
            (n, pytest.approx(cosines[n], rel=1e-5), labels[n]) for n in nearest
        ]
        assert list(map(tuple, row.evidence)) == expected
        votes = {n: cosines[n] / (1.05 - cosines[n]) for n in nearest}
        toxic_share = sum(vote * labels[n] for n, vote in votes.items()) / sum(
            votes.values()
        )
        odds = math.exp(model.slope * toxic_share + model.intercept)
        assert row.score == pytest.approx(odds / (1 + odds), rel=1e-4)
    assert (
        len(
            {
                frozenset(neighbour.doc_id for neighbour in row.evidence)
                for row in scores
            }
        )
        == 5
    )


def test_scores_are_calibrated_when_labels_are_noisy(spark):
    texts, true_labels = make_labelled_texts(2000)
    rng = random.Random(1)
    noisy_labels = [
        int(rng.random() < (0.7 if label else 0.1)) for label in true_labels
    ]
    docs_df = make_documents_df(spark, texts)
    labels_df = create_local_df(
        spark, list(enumerate(noisy_labels[:1600])), "doc_id long, toxic int"
    )
    scores_df = score_toxicity(
        docs_df.where("doc_id >= 1600"), fit_toxicity(docs_df, labels_df)
    )
    means = dict(scores_df.groupBy(F.col("doc_id") % 4 == 0).avg("score").collect())
    assert means == pytest.approx({True: 0.7, False: 0.1}, abs=0.06)


def test_word_common_in_clean_texts_is_not_flagged_as_toxic(spark):
    texts, labels = make_labelled_texts(400)
    texts = [text + " everyday" * (n % 2 == 0) for n, text in enumerate(texts)]
    labels_df = create_local_df(
        spark, list(enumerate(labels)), "doc_id long, toxic int"
    )
    queries_df = make_documents_df(
        spark,
        [f"{generate_text('new', 60)} everyday", " ".join(["everyday", *INSULTS])],
    )
    model = fit_toxicity(make_documents_df(spark, texts), labels_df)
    clean_row, toxic_row = sorted(score_toxicity(queries_df, model).collect())
    assert (
        clean_row.score < 0.1
        and "everyday" not in toxic_row.terms
        and set(INSULTS) < set(toxic_row.terms)
    )


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path_factory):
    texts, labels = make_labelled_texts(100)
    results = []
    for flip in (False, True):
        held_out = [zlib.crc32(str(n).encode()) % 5 == 0 for n in range(100)]
        data_dir = write_corpus(
            tmp_path_factory.mktemp("flipped"),
            documents=[(n, text, None, None, None) for n, text in enumerate(texts)],
            labels=[
                (n, label ^ (flip and held_out[n])) for n, label in enumerate(labels)
            ],
        )
        results.append(sorted(collect_rows(jobs.toxicity_scores(spark, data_dir))))
    assert results[0] == results[1]
    assert [row[1] for row in results[0]] == held_out
    assert [row[3] for row in results[0]] == labels


def test_job_scores_every_row(spark, corpus_dir):
    rows = collect_rows(jobs.toxicity_scores(spark, corpus_dir))
    assert Counter(row[:1] for row in rows) == Counter(
        stored(corpus_dir, "documents", "doc_id")
    )
    assert all(0 <= row[2] <= 1 and row[3] == (row[2] >= 0.5) for row in rows)


def test_accuracy_on_held_out_stored_documents(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    predictions_df = (
        jobs.toxicity_scores(spark, data_dir)
        .where("held_out")
        .select("doc_id", "predicted")
    )
    labels = dict(stored(data_dir, "labels"))
    confusion = Counter(
        (labels.get(doc_id), prediction)
        for doc_id, prediction in predictions_df.collect()
    )
    assert confusion[1, 1] >= 0.9 * (
        confusion[1, 1] + confusion[1, 0] + confusion[0, 1]
    )


def test_bounded_sample_respects_row_and_byte_limits_and_deduplicates(spark):
    df = spark.range(9000).select(
        (F.col("id") % 3).alias("pool"),
        F.xxhash64(F.when(F.col("id") % 3 < 2, F.col("id"))).alias("text_hash"),
        F.when(F.col("id") % 3 == 1, 100).otherwise(1).alias("n_bytes"),
    )
    sizes = dict(
        bounded_sample(df, "pool", 500, 10_000).groupBy("pool").count().collect()
    )
    assert 450 <= sizes[0] <= 500 and 85 <= sizes[1] <= 100 and sizes[2] == 1
