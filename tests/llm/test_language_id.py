"""Tests for language identification: held-out accuracy, multiple centroids and rejection."""

import math
import os
import zlib
from collections import Counter
from itertools import groupby

import numpy as np
import pytest

from kvflow.llm import jobs, language_id
from kvflow.llm.language_id import fit_languages, identify_languages
from kvflow.session import create_local_df
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    stored,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.tables import collect_rows

# Syllables for synthetic languages. LATIN and CYRILLIC are two scripts of the same language.
LATIN = ("ka", "lo", "mi", "nu", "pe")
CYRILLIC = ("ка", "ло", "ми", "ну", "пе")
OTHER = ("sch", "ür", "ei", "tz", "ka")
UNSEEN = ("αβ", "γο", "δη", "λυ", "ka")


@pytest.fixture(scope="module")
def examples(spark):
    language_syllables = [
        ("two_scripts", LATIN),
        ("two_scripts", CYRILLIC),
        ("other", OTHER),
        (None, UNSEEN),
    ]
    rows = [
        (lang, generate_text(n, 20 + n, syllables))
        for lang, syllables in language_syllables
        for n in range(40)
    ]
    rows += [("other", None), ("digits", "1234")]
    return with_conflicting_columns(
        create_local_df(spark, rows, "lang string, text string")
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_languages(examples)


def run_language_id(spark, model, texts):
    return (
        identify_languages(
            with_conflicting_columns(make_documents_df(spark, texts)), model
        )
        .orderBy("doc_id")
        .collect()
    )


def test_fits_separate_centroid_per_script(spark, model):
    predictions = run_language_id(
        spark,
        model,
        [generate_text("new", 80, syllables) for syllables in (LATIN, CYRILLIC, OTHER)],
    )
    assert [row.language for row in predictions] == [
        "two_scripts",
        "two_scripts",
        "other",
    ]
    assert min(row.similarity for row in predictions) > 0.95
    assert np.linalg.norm(model.centroids, axis=0) == pytest.approx(1, abs=1e-4)
    assert set(model.languages) == {"two_scripts", "other"}


def test_rejects_unknown_language_but_reports_nearest(spark, model):
    (row,) = run_language_id(spark, model, [generate_text("new", 80, UNSEEN)])
    assert (row.language, row.rejected) == ("und", True)
    assert row.nearest_language in model.languages and 0 < row.similarity < 0.5


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = run_language_id(spark, model, [None, "", " 12 ?! \U0001f600"])
    assert [row[1:] for row in predictions] == [("und", 0.0, True, "und")] * 3


def test_long_text_is_not_truncated(spark, model):
    text = (
        f"{generate_text(1, 5_000, LATIN)} {generate_text(2, 200_000, OTHER).upper()}"
    )
    assert run_language_id(spark, model, [text])[0].nearest_language == "other"


def test_rejects_model_too_large_to_broadcast(examples, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_CENTROIDS", 1)
    with pytest.raises(ValueError, match="centroids"):
        fit_languages(examples)


def test_predicts_known_language_for_every_row_with_letters(spark, corpus_dir):
    docs = stored(corpus_dir, "documents", "doc_id", "text", "lang")
    rows = collect_rows(jobs.language_predictions(spark, corpus_dir))
    expected = [(doc_id, any(map(str.isalpha, text or ""))) for doc_id, text, _ in docs]
    assert Counter((row[0], row[2] != "und") for row in rows) == Counter(expected)
    assert {row[2] for row in rows} <= {lang or "und" for *_, lang in docs} | {"und"}
    assert all(0 <= row[3] <= 1 for row in rows)


def test_accuracy_on_held_out_documents(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = dict(stored(data_dir, "documents", "doc_id", "lang"))
    rows = jobs.language_predictions(spark, data_dir).where("held_out").collect()
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in rows]) >= 0.98
    assert np.mean([row.rejected for row in rows]) <= 0.02


def hash_ngrams(text):
    """Count hashed character 1- to 3-grams, collapsing each run of non-letters to one space."""
    runs = groupby(f" {text.lower()} ", str.isalpha)
    normalized = "".join("".join(run) if is_word else " " for is_word, run in runs)
    counts = Counter()
    for start in range(len(normalized)):
        ngram_hash = 0
        for char in normalized[start : start + 3]:
            ngram_hash = (ngram_hash + ord(char)) * 0x9E3779B1 % 2**32
            counts[ngram_hash >> 16] += 1
    return counts


def test_centroids_and_cosine_similarities_match_reference(spark, examples, model):
    training_rows = [
        (lang, text)
        for lang, text in collect_rows(examples.select("lang", "text").dropna())
    ]
    training_rows.remove(("digits", "1234"))
    doc_freq = Counter(
        ngram for _, text in training_rows for ngram in hash_ngrams(text)
    )

    def vectorize(text):
        weights = np.zeros(1 << 16)
        for ngram, count in hash_ngrams(text).items():
            weights[ngram] = math.sqrt(count) * (
                1 + math.log((1 + len(training_rows)) / (1 + doc_freq[ngram]))
            )
        return weights / np.linalg.norm(weights)

    # Once k-means converges, each centroid is the normalized sum of its assigned same-language vectors.
    cluster_sums = np.zeros(model.centroids.T.shape)
    for lang, text in training_rows:
        similarities = vectorize(text) @ model.centroids
        cluster_sums[
            np.where(np.equal(model.languages, lang), similarities, -1).argmax()
        ] += vectorize(text)
    centroids = cluster_sums / np.linalg.norm(cluster_sums, axis=1, keepdims=True)

    texts = [
        f"{generate_text(1, 9, OTHER).upper()}, 12 {generate_text(2, n, CYRILLIC)}!"
        for n in (0, 5, 90)
    ]
    for text, row in zip(texts, run_language_id(spark, model, texts), strict=True):
        similarities = centroids @ vectorize(text)
        assert row.nearest_language == model.languages[similarities.argmax()]
        assert row.similarity == pytest.approx(similarities.max(), rel=1e-4)


def test_held_out_labels_do_not_leak_and_ties_break_alphabetically(
    spark, tmp_path_factory
):
    def predict(held_out_lang):
        documents = []
        for n in range(40):
            is_held_out = zlib.crc32(str(n).encode()) % 5 == 0
            documents.append(
                (n, "same", held_out_lang if is_held_out else "zb"[n % 2], None, 4)
            )
        data_dir = write_corpus(
            tmp_path_factory.mktemp("languages"), documents=documents
        )
        return sorted(collect_rows(jobs.language_predictions(spark, data_dir)))

    assert (rows := predict("a")) == predict(None)
    assert {row[2] for row in rows} == {"b"}


def test_raises_when_no_text_of_a_language_fits_sample_limit(spark):
    examples_df = create_local_df(
        spark, [("aa", "short"), ("bb", "long " * 99)], "lang string, text string"
    )
    with pytest.raises(ValueError, match="'bb'"):
        fit_languages(examples_df, max_bytes_per_language=100)
