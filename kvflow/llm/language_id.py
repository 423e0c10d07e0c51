"""Nearest-centroid language identification.

Each text is represented as an L2-normalized TF-IDF vector of hashed letter 1- to 3-grams.
Spherical k-means fits several centroids per language, so that different scripts, dialects and
genres do not have to share one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvflow.llm.arrays import list_array
from kvflow.llm.documents import map_values, text_or_empty
from kvflow.llm.sampling import bounded_sample
from kvflow.session import (
    map_batches,
    materialize,
    materialize_with_metrics,
    release,
    ship_package,
)

UNDETERMINED = "und"
REJECTED_SHARE = 0.002

# Caps the size of the broadcast model at 256 MiB.
MAX_CENTROIDS = 1024

_LONGEST_GRAM = 3
_FEATURE_BITS = 16
_FEATURES = 1 << _FEATURE_BITS
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_CLUSTERING_STEPS = 12


@dataclass(frozen=True)
class LanguageModel:
    """A fitted nearest-centroid language classifier.

    Column ``i`` of ``centroids`` belongs to ``languages[i]`` and has a cosine similarity threshold
    of ``floors[i]``.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    floors: list[float]

    def nearest(self, text: str) -> tuple[str, float]:
        """Return the language and cosine similarity of the nearest centroid."""
        features, weights = tfidf_vector(text, self.idf)
        if not len(features) or not self.languages:
            return UNDETERMINED, 0.0
        similarities = weights @ self.centroids.take(features, axis=0)
        best_idx = similarities.argmax()
        return self.languages[best_idx], min(float(similarities[best_idx]), 1.0)


def fit_languages(
    docs: DataFrame,
    centroids_per_language: int = 4,
    rejected_share: float | None = REJECTED_SHARE,
    max_texts_per_language: int = 2_000,
    max_bytes_per_language: int = 32 << 20,
) -> LanguageModel:
    """Fit a language classifier on ``text``, using ``lang`` as the label.

    Centroids are fitted on a sample of distinct texts, capped by count and size per language.
    Document frequencies and similarity thresholds are computed from all labelled rows. Each
    language's threshold rejects at most ``rejected_share`` of its correctly classified texts. Rows
    with no label or no letters are ignored; if none remain, the model always predicts ``und``.
    Raises ``ValueError`` if all texts of a language are too long for the sample.

    Fitting the thresholds takes an extra pass over ``docs``. If ``docs`` will be classified anyway,
    skip that pass by setting ``rejected_share`` to None, then call
    :func:`fit_similarity_thresholds` and :func:`apply_similarity_thresholds` on the predictions.
    """
    labelled_df = docs.select(
        "lang", F.make_valid_utf8(text_or_empty()).alias("text")
    ).where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    idf = _compute_idf(labelled_df)
    hashed_df = labelled_df.selectExpr(
        "*", "xxhash64(text) AS text_hash", "octet_length(text) AS n_bytes"
    )
    # Plan the sample from a narrow table so that the texts are scanned only once more.
    sizes_df = materialize(hashed_df.drop("text"))
    sample_df = bounded_sample(
        hashed_df, "lang", max_texts_per_language, max_bytes_per_language, sizes_df
    )
    languages, centroids = _fit_centroids(sample_df, idf, centroids_per_language)
    unsampled_row = sizes_df.where(~F.col("lang").isin(languages)).first()
    release(sizes_df)
    if unsampled_row:
        raise ValueError(
            f"No text of the language {unsampled_row.lang!r} fits the bounds of the sample"
        )
    model = LanguageModel(idf, centroids, languages, [0.0] * len(languages))
    if rejected_share is None:
        return model
    return fit_similarity_thresholds(
        model, identify_languages(labelled_df, model, keep=["lang"]), rejected_share
    )


def fit_similarity_thresholds(
    model: LanguageModel,
    predictions_df: DataFrame,
    rejected_share: float = REJECTED_SHARE,
) -> LanguageModel:
    """Return a copy of ``model`` with fitted per-language similarity thresholds.

    ``predictions_df`` is the output of :func:`identify_languages`, including the ``lang`` label.
    """
    # Quantize to thousandths so an exact percentile needs at most 1,001 counters per language.
    quantized_similarity = F.floor(F.col("similarity") * 1000)
    thresholds = dict(
        predictions_df.where("lang = nearest_language AND similarity > 0")
        .groupBy("lang")
        .agg(F.percentile(quantized_similarity, rejected_share) / 1000)
        .collect()
    )
    return replace(
        model, floors=[thresholds.get(language, 1.0) for language in model.languages]
    )


def apply_similarity_thresholds(
    predictions_df: DataFrame, model: LanguageModel
) -> DataFrame:
    """Set ``rejected`` and ``language`` from each row's ``nearest_language`` and ``similarity``."""
    nearest = F.col("nearest_language")
    similarity = F.col("similarity")
    thresholds = {UNDETERMINED: 1.0} | dict(zip(model.languages, model.floors))
    threshold = F.create_map(*(F.lit(x) for pair in thresholds.items() for x in pair))[
        nearest
    ]
    is_rejected = (similarity < threshold) | (similarity == 0)
    language = F.when(is_rejected, UNDETERMINED).otherwise(nearest)
    return predictions_df.withColumns({"rejected": is_rejected, "language": language})


def identify_languages(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``keep`` columns, ``nearest_language`` and cosine ``similarity``.

    A text is ``rejected`` if its similarity is below the threshold of its nearest language.
    ``language`` is ``und`` for rejected texts and the nearest language otherwise. Null texts and
    texts with no letters are rejected, with ``und`` as the nearest language and a similarity of 0.
    Ties go to the language that sorts first. Rows are classified independently, so duplicates are
    preserved.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> list:
        return list(zip(*map(broadcast_model.value.nearest, texts.to_pylist())))

    schema = "nearest_language string, similarity double"
    predictions_df = map_values(
        docs, F.make_valid_utf8(text_or_empty()), predict, schema, keep
    )
    return apply_similarity_thresholds(predictions_df, model)


def tfidf_vector(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's TF-IDF feature indices and weights, both empty if it has no letters."""
    features, counts = np.unique(_ngram_features(text), return_counts=True)
    weights = np.sqrt(counts, dtype=np.float32) * idf.take(features)
    return features, weights / np.sqrt(weights @ weights)


@cache
def _letter_mask() -> np.ndarray:
    return np.strings.isalpha(np.arange(0x110000, dtype=np.uint32).view("U1"))


def _ngram_features(text: str) -> np.ndarray:
    """Hash each n-gram to a feature index, collapsing each run of non-letters to one space."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    is_letter = _letter_mask().take(code_points)
    keep_mask = np.append(is_letter.any(), is_letter[1:] | is_letter[:-1])
    code_points = np.maximum(code_points * is_letter, ord(" "))[keep_mask]
    hashes = [code_points * _GOLDEN_RATIO]
    for shift in range(1, _LONGEST_GRAM):
        hashes.append((hashes[-1][:-1] + code_points[shift:]) * _GOLDEN_RATIO)
    return np.concatenate(hashes) >> (32 - _FEATURE_BITS)


def _compute_idf(docs: DataFrame) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last element holds the total document count.
        counts = np.zeros(_FEATURES + 1, np.int64)
        for batch in batches:
            counts[-1] += len(batch)
            for text in batch["text"]:
                counts[_ngram_features(text.as_py()).astype(np.intp)] += 1
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "texts": counts[counts > 0]}
        )

    partial_counts_df = map_batches(
        docs.select("text"), count_doc_freqs, "feature long, texts long"
    )
    totals = (
        partial_counts_df.groupBy("feature")
        .agg(F.sum("texts").alias("texts"))
        .toArrow()
    )
    doc_freqs = np.zeros(_FEATURES + 1)
    doc_freqs[totals["feature"].to_numpy()] = totals["texts"].to_numpy()
    return (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)


def _fit_centroids(
    sample_df: DataFrame, idf: np.ndarray, k: int
) -> tuple[list[str], np.ndarray]:
    def cluster_language(group: pa.Table) -> pa.Table:
        vectors = [
            tfidf_vector(text.as_py(), idf)
            for text in group.sort_by("text_hash")["text"]
        ]
        centroids = _spherical_kmeans(vectors, k)
        indices = np.arange(len(centroids) + 1)
        weights = list_array(centroids.ravel(), indices * _FEATURES)
        language = pa.repeat(group["lang"][0], len(centroids))
        return pa.table({"lang": language, "number": indices[:-1], "weights": weights})

    ship_package(sample_df.sparkSession)
    schema = "lang string, number long, weights array<float>"
    centroids_df, metrics = materialize_with_metrics(
        sample_df.groupBy("lang").applyInArrow(cluster_language, schema),
        centroids=F.count("*"),
    )
    if metrics["centroids"] > MAX_CENTROIDS:
        raise ValueError(
            f"{metrics['centroids']} centroids exceed the limit of {MAX_CENTROIDS}"
        )
    table = centroids_df.toArrow().sort_by(
        [("lang", "ascending"), ("number", "ascending")]
    )
    centroids = (
        table["weights"].combine_chunks().flatten().to_numpy().reshape(-1, _FEATURES)
    )
    return table["lang"].to_pylist(), np.ascontiguousarray(centroids.T)


def _spherical_kmeans(
    vectors: list[tuple[np.ndarray, np.ndarray]], k: int
) -> np.ndarray:
    """Fit up to ``k`` unit-norm centroids, initialized round-robin from shuffled ``vectors``."""
    features, weights = map(np.concatenate, zip(*vectors))
    rows = np.repeat(np.arange(len(vectors)), [len(vector[0]) for vector in vectors])
    labels = np.arange(len(vectors)) % k
    for _ in range(_CLUSTERING_STEPS):
        sums = np.bincount(labels[rows] * _FEATURES + features, weights, k * _FEATURES)
        sums = sums.reshape(k, _FEATURES)[np.unique(labels[rows])]
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        similarities = [
            np.bincount(rows, centroid[features] * weights) for centroid in centroids
        ]
        if np.array_equal(labels, labels := np.argmax(similarities, axis=0)):
            break
    return centroids.astype(np.float32)
