"""Detect benchmark contamination in a corpus with a single Aho-Corasick automaton.

Each distinct benchmark word is one symbol of the automaton's alphabet, so a ten-word pattern takes
ten states and a text is scanned in one step per word. Words are runs of ASCII letters, digits and
non-ASCII characters, with A-Z lowercased, so matching ignores ASCII case, spacing and punctuation.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvflow.llm.arrays import TokenizedTexts, concat_ranges, run_starts, split_words
from kvflow.llm.documents import map_values, pack, text_or_empty
from kvflow.llm.word_automaton import WordAutomaton

# In each Python worker, the automaton uses about 25 bytes of memory per byte of benchmark text.
MAX_BENCHMARK_BYTES = 64 << 20

_SPANS_TYPE = "array<struct<first_word:bigint,end_word:bigint,start:bigint,end:bigint>>"
_FINDINGS_SCHEMA = (
    f"n_words long, n_hit long, item_ids array<string>, spans {_SPANS_TYPE}"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    window_words: int = 10,
    keep: Sequence[str] = ("doc_id",),
    max_benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Return each row's ``keep`` columns with ``n_words``, ``n_hit``, ``item_ids`` and ``spans``.

    ``benchmark`` has ``item_id`` and ``text_columns``, such as a question and an answer. A window
    is an n-gram of ``window_words`` words from such a text, or the whole text if it is shorter.
    ``n_hit`` counts the document's words covered by a matching window. ``item_ids`` lists the
    matched items as sorted strings. ``spans`` are the maximal runs of matched words, as half-open
    ranges of word indices and of code points in the original text.

    Null text has no words, and duplicate rows are preserved. Benchmark rows with the same id form
    one item, and a null id is treated as an empty string. The texts are scanned once, without a
    shuffle. A benchmark larger than ``max_benchmark_bytes`` raises a ``ValueError``; increase the
    limit as far as worker memory allows.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    items = _collect_benchmark_items(benchmark, text_columns, max_benchmark_bytes)
    broadcast_matcher = docs.sparkSession.sparkContext.broadcast(
        _BenchmarkMatcher(items, window_words)
    )

    def scan(texts: pa.Array) -> list:
        words = split_words(texts)
        item_ids = [[]] * len(texts)
        spans = [[]] * len(texts)
        for row, matched_ids, word_ranges in broadcast_matcher.value.matches(words):
            item_ids[row] = matched_ids
            spans[row] = _to_char_spans(
                word_ranges, texts[row].as_py(), words, words.offsets[row]
            )
        n_hit = [
            sum(span["end_word"] - span["first_word"] for span in row_spans)
            for row_spans in spans
        ]
        return [np.diff(words.offsets), n_hit, item_ids, spans]

    return map_values(
        docs, text_or_empty().cast("binary"), scan, _FINDINGS_SCHEMA, keep
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the rows of ``docs``, unchanged, in which :func:`find_contamination` finds no match."""
    findings_df = find_contamination(
        pack(docs, text=F.col("text")), benchmark, keep=["row"], **options
    )
    return findings_df.where("n_hit = 0").select("row.*")


def _collect_benchmark_items(
    benchmark: DataFrame, text_columns: Sequence[str], max_bytes: int
) -> pa.Table:
    items_df = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
        F.explode(F.array(*text_columns).cast("array<binary>")).alias("text"),
    ).where(F.length("text") > 0)
    size = (
        items_df.agg(F.sum(F.length("text") + F.octet_length("item_id"))).first()[0]
        or 0
    )
    if size > max_bytes:
        raise ValueError(
            f"The benchmark takes {size} bytes; the automaton may hold {max_bytes}"
        )
    return items_df.toArrow()


class _WindowIndex(NamedTuple):
    """The automaton and its sorted, distinct (accepting state, item) pairs with window widths."""

    automaton: WordAutomaton
    states: np.ndarray
    items: np.ndarray
    widths: np.ndarray


class _BenchmarkMatcher:
    """Matcher broadcast as dictionary-encoded words; each worker builds the larger automaton once."""

    def __init__(self, items: pa.Table, window_words: int):
        words = split_words(items["text"])
        self._item_ids = items["item_id"].unique().sort()
        self._owners = pc.index_in(items["item_id"], self._item_ids).to_numpy()
        self._alphabet = words.values.unique()
        self._offsets = words.offsets
        self._own_symbols = self._symbols(words)
        self._window_words = window_words

    def _symbols(self, words: TokenizedTexts) -> np.ndarray:
        """Map each word to its symbol id, or to 0 if it does not occur in the benchmark."""
        return pc.index_in(words.values, self._alphabet).fill_null(-1).to_numpy() + 1

    @cached_property
    def _windows(self) -> _WindowIndex:
        lengths = np.diff(self._offsets)
        widths = np.minimum(lengths, self._window_words)
        counts = np.where(widths, lengths - widths + 1, 0)
        widths = np.repeat(widths, counts)
        items = np.repeat(self._owners, counts)
        automaton = WordAutomaton(
            self._own_symbols, concat_ranges(self._offsets[:-1], counts), widths
        )
        _, unique_indices = np.unique(
            automaton.accepting << 32 | items, return_index=True
        )
        columns = (automaton.accepting, items, widths)
        return _WindowIndex(
            automaton, *(column[unique_indices].astype(np.int32) for column in columns)
        )

    def matches(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, list[str], list[list[int]]]]:
        """Yield the row index, sorted item ids and matched word ranges of each matching text."""
        automaton, states, items, widths = self._windows
        # Insert the unknown symbol before each text so that matches cannot span two texts.
        symbols = np.insert(self._symbols(words), words.offsets[:-1], 0)
        text_starts = words.offsets + np.arange(len(words.offsets))
        if not (match_batches := list(automaton.matches(symbols))):
            return
        positions, match_states = map(np.concatenate, zip(*match_batches))
        positions, match_states = (
            np.sort(positions),
            match_states[np.argsort(positions)],
        )
        rows = np.searchsorted(text_starts, positions) - 1
        for start, end in pairwise([*run_starts(rows), len(rows)]):
            match_ends, row_states = (
                positions[start:end] - text_starts[rows[start]],
                match_states[start:end],
            )
            word_ranges = _merge_ranges(
                match_ends - widths[np.searchsorted(states, row_states)], match_ends
            )
            # All items may share an instruction, so look up each window's items only once per text.
            low, high = (
                states.searchsorted(np.unique(row_states), side)
                for side in ("left", "right")
            )
            item_ids = self._item_ids.take(
                np.unique(items[concat_ranges(low, high - low)])
            )
            yield int(rows[start]), item_ids.to_pylist(), word_ranges


def _merge_ranges(starts: np.ndarray, ends: np.ndarray) -> list[list[int]]:
    """Merge overlapping or adjacent ranges. The input must be sorted by ``ends``."""
    starts = np.minimum.accumulate(starts[::-1])[::-1]
    is_gap = starts[1:] > ends[:-1]
    bounds = starts[np.append(True, is_gap)], ends[np.append(is_gap, True)]
    return np.column_stack(bounds).tolist()


def _to_char_spans(
    word_ranges: list[list[int]], text: bytes, words: TokenizedTexts, word_offset: int
) -> list[dict]:
    """Map sorted word ranges to code point offsets in the original text."""
    spans, byte_offset, end = [], 0, 0
    for first_word, end_word in word_ranges:
        byte_start = words.byte_starts[word_offset + first_word]
        byte_end = words.byte_ends[word_offset + end_word - 1]
        start = end + len(text[byte_offset:byte_start].decode(errors="replace"))
        byte_offset = byte_end
        end = start + len(text[byte_start:byte_end].decode(errors="replace"))
        spans.append(
            {"first_word": first_word, "end_word": end_word, "start": start, "end": end}
        )
    return spans
