"""BM25 ranking of a full corpus against many queries, without a document index.

The queries are indexed instead. One Aho-Corasick automaton holds all query terms, each wrapped in
delimiters so that it matches only whole words, and an inverted index maps terms to queries. The
first pass over the texts computes corpus statistics. The second scores the documents, and each task
emits only its local top k per query. Document texts and per-document rows are never shuffled or
persisted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kvflow.llm.arrays import sizes_to_offsets, concat_ranges, run_starts, split_words
from kvflow.llm.documents import text_slices, text_or_empty
from kvflow.session import map_batches

# Each worker's automaton uses up to 60 bytes of memory per byte of distinct query terms.
MAX_QUERY_BYTES = 32 << 20

_TERM_DELIMITER = b" "
_CASE_FOLD_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(_TERM_DELIMITER) for b in range(256)
).lower()
_CELLS_PER_BATCH = 1 << 17
_RANKING_DTYPE = np.dtype(
    [("item", "i8"), ("score", "i8"), ("doc_id", "i8"), ("is_unnamed", "?")]
)


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25, so that scores do not depend on summation order."""

    k1_tenths: int = 8
    b_percent: int = 90

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must be from 0 to 100 percent"
            )

    def weight(self, n_docs: int, doc_freq: int) -> int:
        """Return a term's inverse document frequency, scaled by 1,000."""
        return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq + 1)))

    def norm(self, length: int, n_docs: int, total_length: int) -> int:
        """Return a document's length normalization factor, where 100 means average length."""
        return (
            100
            - self.b_percent
            + self.b_percent * length * n_docs // max(total_length, 1)
        )

    def saturated(self, term_freqs: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return saturated term frequencies, scaled so that the upper bound is 1,000,000."""
        return (
            1_000_000_000 * term_freqs // (1000 * term_freqs + self.k1_tenths * norms)
        )


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    top_k: int = 10,
    bm25: Bm25 = Bm25(),
    max_query_bytes: int = MAX_QUERY_BYTES,
) -> DataFrame:
    """Return each item's ``top_k`` documents as ``item_id``, ``rank``, ``doc_id`` and ``score``.

    ``items`` holds the queries, with columns ``item_id`` and ``text``. Terms are runs of ASCII
    letters, digits and non-ASCII characters, with A-Z lowercased, and are deduplicated per item.
    Only positive scores are ranked. Ranks start at 1, and ties are broken by ascending ``doc_id``,
    nulls last.

    Documents with null or empty text are excluded from the corpus statistics, and items with null
    or empty text produce no rows. Duplicate rows in ``docs`` count as separate documents. Rows of
    ``items`` with the same id, including null, are merged into one item.

    Raises ``ValueError`` if the items exceed ``max_query_bytes``. Items are scored independently,
    so a larger set can be split across several calls.
    """
    if top_k < 1:
        raise ValueError("At least one document per item must be asked for")
    sc = docs.sparkSession.sparkContext
    matcher = _TermMatcher(_collect_queries(items, max_query_bytes))
    broadcast_matcher = sc.broadcast(matcher)
    texts_df = docs.select(
        F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    broadcast_stats = sc.broadcast(
        _compute_corpus_stats(texts_df, broadcast_matcher, matcher.n_terms, bm25)
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = broadcast_matcher.value
        corpus_stats = broadcast_stats.value
        accumulator = _TopKAccumulator(len(matcher.item_ids), top_k)
        for doc_ids, texts in chain.from_iterable(map(text_slices, batches)):
            hits = matcher.scan(texts)
            for rows, scores in matcher.sum_per_item(
                hits, corpus_stats.gains(hits, bm25)
            ):
                accumulator.offer(doc_ids.take(rows), scores)
        top_docs = accumulator.best()
        doc_ids = pa.array(
            top_docs["doc_id"].copy(), mask=top_docs["is_unnamed"].copy()
        )
        item_ids = matcher.item_ids.take(top_docs["item"].copy())
        yield pa.record_batch(
            [item_ids, doc_ids, top_docs["score"].copy()], names=schema.names
        )

    schema = StructType().add("item_id", items.schema["item_id"].dataType)
    schema = schema.add("doc_id", "long").add("score", "long")
    window = Window.partitionBy("item_id").orderBy(
        F.desc("score"), F.asc_nulls_last("doc_id")
    )
    return (
        map_batches(texts_df, search_partition, schema)
        .select("item_id", F.row_number().over(window).alias("rank"), "doc_id", "score")
        .where(F.col("rank") <= top_k)
    )


def _collect_queries(items: DataFrame, max_bytes: int) -> pa.Table:
    queries_df = items.select("item_id", text_or_empty().cast("binary").alias("text"))
    queries_df = queries_df.where(F.length("text") > 0)
    id_bytes = F.coalesce(F.octet_length(F.col("item_id").cast("string")), F.lit(0))
    if (
        size := queries_df.agg(F.sum(F.length("text") + id_bytes)).first()[0] or 0
    ) > max_bytes:
        raise ValueError(
            f"The items take {size} bytes, and one automaton may hold {max_bytes}"
        )
    return queries_df.toArrow()


class _TermCounts(NamedTuple):
    """The length of each text in terms, and sparse (row, query term) frequencies."""

    lengths: np.ndarray
    rows: np.ndarray
    terms: np.ndarray
    counts: np.ndarray


class _TermMatcher:
    """Matches query terms in texts and maps them to the items that contain them.

    Only the terms and their items are broadcast; each worker builds the larger automaton once.
    """

    def __init__(self, items: pa.Table):
        ids = (
            items["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
        )
        words = split_words(items["text"])
        terms = words.values.dictionary_encode()
        item_indices = np.repeat(ids.indices.to_numpy(), np.diff(words.offsets))
        postings = np.unique(
            terms.indices.to_numpy().astype(np.int64) << 32 | item_indices
        )
        self.item_ids = ids.dictionary
        self.n_terms = len(terms.dictionary)
        self._terms = terms.dictionary
        self._items = postings & 0xFFFFFFFF
        self._first_items = np.searchsorted(postings >> 32, np.arange(self.n_terms + 1))

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for term_id, term in enumerate(self._terms.to_pylist()):
            automaton.add_word(
                (_TERM_DELIMITER + term + _TERM_DELIMITER).decode("latin-1"), term_id
            )
        automaton.make_automaton()
        return automaton

    def scan(self, texts: pa.Array) -> _TermCounts:
        """Compute the length and query term frequencies of each text.

        Every separator is normalized to the delimiter, which two adjacent matches may share.
        """
        raw_texts = texts.to_pylist()
        normalized = _TERM_DELIMITER.join([b"", *raw_texts, b""]).translate(
            _CASE_FOLD_TABLE
        )
        offsets = sizes_to_offsets([len(text) + 1 for text in raw_texts])
        is_delimiter = np.frombuffer(normalized, np.uint8) == ord(_TERM_DELIMITER)
        lengths = np.add.reduceat(
            is_delimiter[:-1] > is_delimiter[1:], offsets[:-1], dtype=np.int64
        )

        matches = (
            self._automaton.iter(normalized.decode("latin-1")) if self.n_terms else ()
        )
        ends, term_ids = (
            np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
        )
        rows = np.repeat(
            np.arange(len(raw_texts)), np.diff(np.searchsorted(ends, offsets, "right"))
        )
        pairs, counts = np.unique(rows << 32 | term_ids, return_counts=True)
        return _TermCounts(lengths, pairs >> 32, pairs & 0xFFFFFFFF, counts)

    def sum_per_item(
        self, hits: _TermCounts, term_scores: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Sum term scores per item, yielding batches of row indices and their score matrix."""
        n_items = len(self.item_ids)
        posting_starts = self._first_items[hits.terms]
        fan_outs = self._first_items[hits.terms + 1] - posting_starts
        offsets = np.append(run_starts(hits.rows), len(hits.rows))
        cumulative_cost = sizes_to_offsets(fan_outs)[
            offsets[:-1]
        ] + n_items * np.arange(len(offsets) - 1)
        for start, end in pairwise(
            [*run_starts(cumulative_cost // _CELLS_PER_BATCH), len(cumulative_cost)]
        ):
            hit_slice = slice(offsets[start], offsets[end])
            row_starts = np.repeat(
                np.arange(end - start) * n_items, np.diff(offsets[start : end + 1])
            )
            flat_indices = np.repeat(row_starts, fan_outs[hit_slice])
            flat_indices += self._items[
                concat_ranges(posting_starts[hit_slice], fan_outs[hit_slice])
            ]
            scores = np.zeros((end - start) * n_items, np.int64)
            np.add.at(
                scores,
                flat_indices,
                np.repeat(term_scores[hit_slice], fan_outs[hit_slice]),
            )
            yield hits.rows[offsets[start:end]], scores.reshape(-1, n_items)


class _CorpusStats(NamedTuple):
    """The number of documents with terms, their total length, and each query term's IDF."""

    n_docs: int
    total_length: int
    weights: np.ndarray

    def gains(self, hits: _TermCounts, bm25: Bm25) -> np.ndarray:
        norms = [
            bm25.norm(n, self.n_docs, self.total_length) for n in hits.lengths.tolist()
        ]
        return self.weights[hits.terms] * bm25.saturated(
            hits.counts, np.array(norms)[hits.rows]
        )


def _compute_corpus_stats(
    texts_df: DataFrame, matcher: Broadcast, n_terms: int, bm25: Bm25
) -> _CorpusStats:
    """Aggregate corpus statistics from per-task counters.

    The counters are one document frequency per query term, then document count and total length.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_terms + 2, np.int64)
        for (texts,) in chain.from_iterable(map(text_slices, batches)):
            hits = matcher.value.scan(texts)
            np.add.at(totals, hits.terms, 1)
            totals[n_terms:] += np.count_nonzero(hits.lengths), hits.lengths.sum()
        yield pa.record_batch(
            {"counter": np.flatnonzero(totals), "total": totals[totals > 0]}
        )

    partial_counts_df = map_batches(
        texts_df.select("text"), count_partition, "counter long, total long"
    )
    aggregated = (
        partial_counts_df.groupBy("counter")
        .agg(F.sum("total").alias("total"))
        .toArrow()
    )
    totals = np.zeros(n_terms + 2, np.int64)
    totals[aggregated["counter"].to_numpy()] = aggregated["total"].to_numpy()
    *doc_freqs, n_docs, total_length = totals.tolist()
    weights = np.array(
        [bm25.weight(n_docs, doc_freq) for doc_freq in doc_freqs], np.int64
    )
    return _CorpusStats(n_docs, total_length, weights)


class _TopKAccumulator:
    """Tracks the top k documents per item within a single task."""

    def __init__(self, n_items: int, top_k: int):
        self._top = top_k
        self._floors = np.ones(n_items, np.int64)
        self._held = [np.empty(0, _RANKING_DTYPE)]
        self._n_new = 0

    def offer(self, doc_ids: pa.Array, scores: np.ndarray) -> None:
        rows, items = np.nonzero(scores >= self._floors)
        candidates = np.empty(len(rows), _RANKING_DTYPE)
        candidates["item"], candidates["score"] = items, scores[rows, items]
        candidates["doc_id"] = doc_ids.fill_null(0).to_numpy()[rows]
        candidates["is_unnamed"] = doc_ids.is_null().to_numpy(zero_copy_only=False)[
            rows
        ]
        self._held.append(candidates)
        self._n_new += len(candidates) + 1
        if self._n_new > self._top * len(self._floors):
            self._held, self._n_new = [self.best()], 0

    def best(self) -> np.ndarray:
        entries = np.concatenate(self._held)
        entries = entries[
            np.lexsort(
                (
                    entries["doc_id"],
                    entries["is_unnamed"],
                    -entries["score"],
                    entries["item"],
                )
            )
        ]
        ranks = np.arange(1, len(entries) + 1) - np.searchsorted(
            entries["item"], entries["item"]
        )
        kth_entries = entries[ranks == self._top]
        self._floors[kth_entries["item"]] = kth_entries["score"]
        return entries[ranks <= self._top]
