"""Toxicity scoring by k-nearest neighbours over labelled examples, using TF-IDF cosine similarity.

The vocabulary includes every word in the examples. A few words can make a long text toxic, but
plain TF-IDF would only retrieve texts on the same topic. Each term's weight is therefore boosted by
how reliably it predicts toxicity, as in supervised term weighting (Lan, Tan, Su and Lu, TPAMI
2009). Four- and six-character word prefixes (stems) are also included when they predict toxicity,
so that unseen forms of a toxic word still match.

The model's tables are stored in the shared directory, and each worker builds its index once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kvflow.llm.arrays import (
    list_array,
    sizes_to_offsets,
    split_words,
    hash_strings,
    struct_array,
)
from kvflow.llm.block_max import BlockMaxIndex, SparseVectors
from kvflow.llm.documents import (
    map_values,
    read_stored_batches,
    text_slices,
    text_or_empty,
)
from kvflow.llm.sampling import bounded_sample
from kvflow.session import (
    map_batches,
    materialize,
    materialize_with_metrics,
    materialized_path,
    temporary_tables,
)
from kvflow.sources.catalog import repartition_to_cores

_STEM_LENGTHS = (4, 6)
_STEM_MARKER = "*"
_NON_ASCII_SEPARATOR = r"[^\x00-\x7F\pL\pM\pN]"

# The maximum weight boost, for a term that always indicates toxicity, and the z-score used for the
# lower confidence bound on a term's toxic rate.
_MOST_EMPHASIS, _CAUTION = 30, 3

# The minimum emphasis to keep a stem in the vocabulary, and to report a term as a toxic indicator.
_USEFUL_STEM, _TELLING = 2, 4

# Added to every cosine distance so that a single identical example does not dominate the vote.
_MIN_DISTANCE = 0.05

_SCORES_SCHEMA = (
    "score double, terms array<string>, "
    "evidence array<struct<doc_id:bigint,similarity:double,toxic:double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Paths to the term and example tables, and the parameters calibrating votes to probabilities."""

    terms_path: str
    examples_path: str
    neighbours: int
    slope: float = 0.0
    intercept: float = -np.inf


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    neighbours: int = 30,
    max_examples: int = 40_000,
    max_example_bytes: int = 128 << 20,
) -> ToxicityModel:
    """Fit a model on the documents labelled in ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    Examples are sampled up to ``max_examples`` distinct texts and ``max_example_bytes``, which
    bounds the model size and the scoring time per text. Document frequencies are computed over all
    ``docs``. Label rows containing a null are ignored. Duplicate texts and rows are merged into one
    example with their mean label. If no example is toxic, every score is 0. ``neighbours`` is
    capped at roughly the square root of the example count; otherwise a small toxic class would
    always be outvoted.
    """
    with temporary_tables() as temp_tables:
        examples, metrics = materialize_with_metrics(
            _sample_examples(docs, labels, max_examples, max_example_bytes),
            count=F.count("*"),
            toxic_share=F.coalesce(F.avg("toxic"), F.lit(0.0)),
        )
        term_importance = materialize(
            _compute_term_importance(examples, metrics["toxic_share"])
        )
        terms = materialize(_add_term_weights(term_importance, docs))
        vectors = materialize(_vectorize_examples(examples, materialized_path(terms)))
        temp_tables.remove(terms)
        temp_tables.remove(vectors)
    neighbours = min(neighbours, math.isqrt(metrics["count"]) + 1)
    model = ToxicityModel(
        materialized_path(terms), materialized_path(vectors), neighbours
    )
    if not metrics["toxic_share"]:
        return model
    votes = _leave_one_out_votes(vectors, model)
    slope, intercept = _fit_logistic(
        votes["vote"].to_numpy(), votes["toxic"].to_numpy()
    )
    return replace(model, slope=slope, intercept=intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, toxicity probability ``score`` and supporting evidence.

    The score applies to the whole text: one isolated term in a very long text does not raise it.
    ``terms`` lists the words and stems that indicate toxicity, and ``evidence`` lists the examples
    that voted, nearest first, with ties broken by text hash. A null text, or one that shares no
    word with any example, has no evidence and is scored as a unanimous non-toxic vote. Rows are
    scored independently, so duplicates are preserved and get the same score.
    """

    def score_batch(texts: pa.Array) -> list:
        examples = _load_examples(model.examples_path, model.terms_path)
        vectors, toxic_terms = _load_term_space(model.terms_path).describe(texts)
        nearest = list(examples.index.nearest(vectors, model.neighbours))
        votes = np.array([examples.vote(*hits) for hits in nearest])
        example_ids, similarities = map(np.concatenate, zip(*nearest))
        evidence = struct_array(
            doc_id=examples.doc_ids[example_ids],
            similarity=np.minimum(similarities, 1.0),
            toxic=examples.labels[example_ids],
        )
        evidence = list_array(
            evidence, sizes_to_offsets([len(ids) for ids, _ in nearest])
        )
        return [_sigmoid(model.slope * votes + model.intercept), toxic_terms, evidence]

    scores = map_values(docs, _valid_text(), score_batch, _SCORES_SCHEMA)
    return scores.withColumn("terms", F.sort_array("terms"))


class _TermVocabulary:
    """A vocabulary loaded from a stored term table, with term IDs assigned in 64-bit hash order."""

    def __init__(self, path: str):
        table = pa.Table.from_batches(read_stored_batches(path)).sort_by("term")
        self.columns = {name: table[name].to_numpy() for name in table.column_names}
        self.hashes = self.columns["term"]

    def count(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
        """Return the text ID, term ID, frequency and string of each text's in-vocabulary terms."""
        terms, text_ids, term_indices = _extract_term_occurrences(texts)
        hashes = hash_strings(terms)
        order = np.argsort(hashes)
        term_ids = np.searchsorted(self.hashes, hashes[order])
        in_vocab = term_ids < len(self.hashes)
        in_vocab[in_vocab] = self.hashes[term_ids[in_vocab]] == hashes[order[in_vocab]]
        order = order[in_vocab]
        term_ids = term_ids[in_vocab]
        ranks = np.full(len(hashes), -1)
        ranks[order] = np.arange(len(order))
        ranks = ranks[term_indices]
        text_ids, ranks, counts = _count_term_frequencies(
            text_ids[ranks >= 0], ranks[ranks >= 0]
        )
        return (
            text_ids,
            term_ids[ranks],
            counts,
            pa.DictionaryArray.from_arrays(order[ranks], terms),
        )

    def describe(self, texts: pa.Array) -> tuple[SparseVectors, pa.ListArray]:
        """Return each text's L2-normalized TF-IDF vector and its terms that indicate toxicity."""
        text_ids, term_ids, counts, terms = self.count(texts)
        weights = np.sqrt(counts) * self.columns["weight"][term_ids]
        weights /= np.sqrt(np.bincount(text_ids, weights**2))[text_ids]
        offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1))
        is_toxic_term = self.columns["emphasis"][term_ids] >= _TELLING
        toxic_terms = terms.filter(is_toxic_term).dictionary_decode()
        toxic_terms = _group_by_text(toxic_terms, text_ids[is_toxic_term], texts)
        return (
            SparseVectors(
                offsets, term_ids.astype(np.int32), weights.astype(np.float32)
            ),
            toxic_terms,
        )


class _ExampleIndex:
    """A nearest-neighbour index over a stored table of labelled vectors."""

    def __init__(self, path: str, n_terms: int):
        def read_column(name: str, transform=lambda values: values) -> np.ndarray:
            return np.concatenate(
                [transform(batch[0]) for batch in read_stored_batches(path, [name])]
            )

        self.doc_ids, self.labels, self.hashes = map(
            read_column, ["doc_id", "toxic", "text_hash"]
        )
        entries = (read_column(name, pc.list_flatten) for name in ("terms", "weights"))
        vectors = SparseVectors(
            sizes_to_offsets(read_column("terms", pc.list_value_length)), *entries
        )
        pa.default_memory_pool().release_unused()
        self.index = BlockMaxIndex(vectors, n_terms, tie_order=self.hashes)

    def vote(self, example_ids: np.ndarray, similarities: np.ndarray) -> float:
        """Return the neighbours' mean label, weighted by similarity / distance, or 0 if empty."""
        weights = similarities / (_MIN_DISTANCE + 1 - similarities)
        return weights @ self.labels[example_ids] / (weights.sum() or 1)


@lru_cache(maxsize=1)
def _load_term_space(path: str) -> _TermVocabulary:
    return _TermVocabulary(path)


@lru_cache(maxsize=1)
def _load_examples(path: str, terms_path: str) -> _ExampleIndex:
    # Evict the previous model's index first, or it would stay in memory while this one is built.
    _load_examples.cache_clear()
    return _ExampleIndex(path, len(_load_term_space(terms_path).hashes))


def _valid_text() -> Column:
    return F.make_valid_utf8(text_or_empty())


def _extract_term_occurrences(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words and stems, and the text ID and term index of each occurrence."""
    words = split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), _NON_ASCII_SEPARATOR, " ")
    )
    encoded = words.values.view(pa.string()).dictionary_encode()
    word_indices = encoded.indices.to_numpy()
    terms = [encoded.dictionary]
    term_indices = [word_indices]
    for length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(
            encoded.dictionary, 0, length
        ).dictionary_encode()
        term_indices.append(
            sum(map(len, terms)) + stems.indices.to_numpy()[word_indices]
        )
        terms.append(pc.binary_join_element_wise(stems.dictionary, _STEM_MARKER, ""))
    text_ids = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
    return (
        pa.concat_arrays(terms),
        np.tile(text_ids, len(term_indices)),
        np.concatenate(term_indices),
    )


def _count_term_frequencies(
    text_ids: np.ndarray, term_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    pairs, counts = np.unique(text_ids << 32 | term_indices, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _group_by_text(
    values: np.ndarray | pa.Array, text_ids: np.ndarray, texts: pa.Array
) -> pa.ListArray:
    return list_array(values, np.searchsorted(text_ids, np.arange(len(texts) + 1)))


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_texts: int, max_bytes: int
) -> DataFrame:
    texts = docs.select(
        "doc_id", "text", F.xxhash64(text_or_empty()).alias("text_hash")
    )
    labelled = materialize(
        texts.select(
            "doc_id", "text_hash", F.octet_length(text_or_empty()).alias("n_bytes")
        )
        .join(labels.select("doc_id", F.col("toxic").cast("double")).dropna(), "doc_id")
        .groupBy("text_hash", "n_bytes")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.avg("toxic").alias("toxic"),
            F.lit(0).alias("pool"),
        )
    )
    sampled = bounded_sample(labelled, "pool", max_texts, max_bytes)
    return texts.join(F.broadcast(sampled), ["doc_id", "text_hash"]).dropDuplicates(
        ["text_hash"]
    )


def _compute_term_importance(examples: DataFrame, base_rate: float) -> DataFrame:
    """Return ``term`` and ``emphasis`` for every word in the examples and every predictive stem."""

    def extract_distinct_terms(texts: pa.Array) -> list:
        terms, *occurrences = _extract_term_occurrences(texts)
        text_ids, term_indices, _ = _count_term_frequencies(*occurrences)
        hashes = hash_strings(terms)
        is_stem = pc.ends_with(terms, _STEM_MARKER)
        return [
            _group_by_text(
                struct_array(term=hashes, is_stem=is_stem).take(term_indices),
                text_ids,
                texts,
            )
        ]

    # Compute the Wilson score lower bound, then its excess over the base rate, scaled to [0, 1].
    toxic_rate = F.avg("toxic")
    z2_over_n = _CAUTION**2 / F.count("*")
    margin = F.sqrt(z2_over_n * (toxic_rate * (1 - toxic_rate) + z2_over_n / 4))
    lower_bound = (toxic_rate + z2_over_n / 2 - margin) / (1 + z2_over_n)
    excess = F.greatest(lower_bound - base_rate, F.lit(0)) / ((1 - base_rate) or 1)
    schema = "terms array<struct<term:long,is_stem:boolean>>"
    return (
        map_values(examples, _valid_text(), extract_distinct_terms, schema, ["toxic"])
        .select("toxic", F.inline("terms"))
        .groupBy("term", "is_stem")
        .agg((1 + _MOST_EMPHASIS * excess**2).cast("float").alias("emphasis"))
        .where(~F.col("is_stem") | (F.col("emphasis") >= _USEFUL_STEM))
        .drop("is_stem")
    )


def _add_term_weights(terms: DataFrame, docs: DataFrame) -> DataFrame:
    """Add ``weight``: each term's emphasis times its inverse document frequency in ``docs``."""
    path = materialized_path(terms)

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = _load_term_space(path)
        doc_freqs = np.zeros(len(vocab.hashes), np.int64)
        for (texts,) in chain.from_iterable(map(text_slices, batches)):
            np.add.at(doc_freqs, vocab.count(texts)[1], 1)
        yield pa.record_batch(
            {"term": vocab.hashes[doc_freqs > 0], "docs": doc_freqs[doc_freqs > 0]}
        )

    partial_counts = map_batches(
        docs.select(_valid_text().alias("text")),
        count_doc_freqs,
        "term long, docs long",
    )
    idf = partial_counts.groupBy("term").agg(
        F.log((1 + docs.count()) / F.sum("docs")).alias("idf")
    )
    weight = (F.col("emphasis") * F.col("idf")).cast("float").alias("weight")
    return terms.join(idf, "term").select("term", "emphasis", weight)


def _vectorize_examples(examples: DataFrame, terms_path: str) -> DataFrame:
    def vectorize(texts: pa.Array) -> list:
        (offsets, term_ids, weights), _ = _load_term_space(terms_path).describe(texts)
        return [list_array(term_ids, offsets), list_array(weights, offsets)]

    schema = "terms array<int>, weights array<float>"
    keep_cols = ["doc_id", "text_hash", "toxic"]
    return map_values(examples, _valid_text(), vectorize, schema, keep_cols)


def _leave_one_out_votes(vectors: DataFrame, model: ToxicityModel) -> pa.Table:
    """Return each example's label and its neighbours' vote, excluding the example itself."""

    def compute_votes(batch: pa.StructArray) -> list:
        examples = _load_examples(model.examples_path, model.terms_path)
        *entries, hashes = batch.flatten()
        offsets = sizes_to_offsets(entries[0].value_lengths().to_numpy())
        queries = SparseVectors(
            offsets, *(lists.flatten().to_numpy() for lists in entries)
        )
        nearest = examples.index.nearest(queries, model.neighbours + 1)
        votes = []
        for text_hash, (example_ids, similarities) in zip(hashes.to_numpy(), nearest):
            others = np.flatnonzero(examples.hashes[example_ids] != text_hash)[
                : model.neighbours
            ]
            votes.append(examples.vote(example_ids[others], similarities[others]))
        return [votes]

    example = F.struct("terms", "weights", "text_hash")
    votes = map_values(
        repartition_to_cores(vectors), example, compute_votes, "vote double", ["toxic"]
    ).toArrow()
    return votes.sort_by([("vote", "ascending"), ("toxic", "ascending")])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _fit_logistic(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling. Smoothed targets keep the coefficients finite under perfect separation."""
    n_toxic = labels.sum()
    n_clean = (1 - labels).sum()
    targets = labels * (n_toxic + 1) / (n_toxic + 2) + (1 - labels) / (n_clean + 2)
    features = np.column_stack([votes, np.ones(len(votes))])
    coefs = np.zeros(2)
    for _ in range(100):
        probs = _sigmoid(features @ coefs)
        hessian = (features.T * probs * (1 - probs)) @ features
        step = np.linalg.lstsq(hessian, features.T @ (targets - probs))[0]
        coefs += step / max(1, np.abs(step).max())
    return float(coefs[0]), float(coefs[1])
