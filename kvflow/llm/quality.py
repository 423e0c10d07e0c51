"""Quality filtering by text statistics and boilerplate, using native DataFrame operations.

Boilerplate is detected by cross-document line frequency: a line shared by many documents from the
same host is treated as a menu, footer or notice. Only line hashes are shuffled for counting.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kvflow.llm.documents import let, pack, row_key, unpack, text_or_empty
from kvflow.operators.joins import lookup_join
from kvflow.session import materialize

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"
_IRREGULAR_WHITESPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
_WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for per-document checks, boilerplate detection and minimum remaining content.

    A line is boilerplate if it appears in more than ``max_line_share`` of its host's documents.
    That threshold is raised to ``always_allowed`` documents for small hosts and capped at
    ``most_allowed`` for large ones.

    Near-duplicates share almost all their lines, so all of them would be flagged as ``depleted``.
    With ``keep_originals``, a depleted document retains the lines for which it has the smallest id
    of all documents containing them, provided that leaves it enough content. Each boilerplate line
    is therefore retained under at most one id.
    """

    host_column: str = "source"
    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_share: float = 0.005
    always_allowed: int = 5
    most_allowed: int = 1_000
    min_words_left: int = 20
    min_share_left: float = 0.3
    keep_originals: bool = False


class ProtectedLines(NamedTuple):
    """Predicates for boilerplate needed downstream. Both ``line`` and ``text`` must match."""

    line: Callable[[Column], Column]
    text: Callable[[Column], Column]


def judge_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return each row's ``doc_id``, quality statistics and ``kept`` flag.

    - ``n_words`` counts tokens split on ASCII whitespace, and ``word_chars`` their code points.
    - ``n_symbols`` counts the characters ``#*$%&|<>``.
    - ``n_dup_lines`` counts non-blank lines that duplicate an earlier line of the text.
    - ``n_repeat_words`` counts the words covered by trigrams that occur more than once in the text.
    - ``base_failed`` is true if there are too few words or too many repeated words.
    - ``boilerplate_lines`` lists zero-based line numbers, totalling ``n_boilerplate_words`` words.
    - ``depleted`` is true if removing those lines leaves too little content.

    Boilerplate matching ignores case, whitespace and numeric values. Exact duplicates and repeated
    rows count as one document, so duplication alone never makes a text boilerplate. Null text has
    no words and fails. Null hosts are grouped as one host, and null ids are treated like any other.
    """
    evaluated = _add_quality_verdict(docs, rules)
    return evaluated.select("key.doc_id", *evaluated.drop("key", "row").columns)


def apply_quality_rules(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    protected: ProtectedLines | None = None,
) -> DataFrame:
    """Filter ``docs`` to the rows that pass :func:`judge_quality` and strip their boilerplate.

    ``protected`` lines are retained, but still count as boilerplate when computing ``kept``. An
    ``n_chars`` column is set to the resulting text length.
    """

    def strip_boilerplate(lines: Column) -> Column:
        to_drop = F.col("boilerplate_lines")
        if protected:
            unprotected = F.filter(to_drop, lambda index: ~protected.line(lines[index]))
            to_drop = F.when(
                (F.size(unprotected) < F.size(to_drop)) & protected.text(text),
                unprotected,
            ).otherwise(to_drop)
        to_keep = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), to_drop)
        return F.array_join(F.transform(to_keep, lambda index: lines[index]), "\n")

    text = F.col("row.text")
    cleaned = F.when(
        F.size("boilerplate_lines") > 0, let(F.split(text, "\n"), strip_boilerplate)
    )
    return unpack(
        _add_quality_verdict(docs, rules).where("kept"), cleaned.otherwise(text)
    )


def _add_quality_verdict(docs: DataFrame, rules: QualityRules) -> DataFrame:
    with_stats = (
        pack(docs, key=row_key(rules.host_column), text=text_or_empty())
        # Use a generator so the statistics are computed once, even if later filters reference them.
        .select("row", "key", F.inline(F.array(_text_statistics(F.col("text"))))).join(
            _find_boilerplate(docs, rules), "key", "left"
        )
    )
    n_words = F.col("n_words")
    lines = F.coalesce("removed", F.array())
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | too_repetitive
    min_remaining = F.greatest(
        F.lit(rules.min_words_left), rules.min_share_left * n_words
    )

    def sum_words(line_stats: Column) -> Column:
        return F.aggregate(
            line_stats["words"], F.lit(0).cast("long"), lambda total, n: total + n
        )

    if rules.keep_originals:
        copied_lines = F.filter(lines, lambda line: ~line["is_first"])
        is_recoverable = (n_words - sum_words(lines) < min_remaining) & (
            n_words - sum_words(copied_lines) >= min_remaining
        )
        lines = F.when(is_recoverable, copied_lines).otherwise(lines)
    n_removed_words = sum_words(lines)
    depleted = (n_removed_words > 0) & (n_words - n_removed_words < min_remaining)
    result_columns = {
        "base_failed": base_failed,
        "kept": ~base_failed & ~depleted,
        "boilerplate_lines": lines["number"],
        "n_boilerplate_words": n_removed_words,
        "depleted": depleted,
    }
    return with_stats.withColumns(result_columns).drop("removed")


def _text_statistics(text: Column) -> Column:
    def count_duplicate_lines(lines: Column) -> Column:
        return F.size(lines) - F.size(F.array_distinct(lines))

    def compute_stats(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
            "n_dup_lines": let(lines, count_duplicate_lines),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(F.regexp_extract_all(text, F.lit(_WORD), 0), compute_stats)


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams. Sorting makes duplicates adjacent, so this is O(n log n)."""

    def build_ngram(start: Column) -> Column:
        joined = F.concat_ws(" ", *(words[start + n] for n in range(_WINDOW_WORDS)))
        return F.struct(joined.cast("binary").alias("words"), start.alias("start"))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            before, after = (
                F.get(sorted_ngrams, index + offset)["words"] for offset in (-1, 1)
            )
            return (ngram["words"] == before) | (ngram["words"] == after)

        return F.filter(sorted_ngrams, is_duplicate)["start"]

    ngrams = F.transform(
        F.sequence(F.lit(0), F.size(words) - _WINDOW_WORDS), build_ngram
    )
    starts = let(F.sort_array(ngrams), find_duplicate_starts)
    positions = F.flatten(
        F.transform(starts, lambda i: F.sequence(i, i + _WINDOW_WORDS - 1))
    )
    return F.when(
        F.size(words) > _WINDOW_WORDS, F.size(F.array_distinct(positions))
    ).otherwise(0)


def _line_hashes(docs: DataFrame, host_column: str) -> DataFrame:
    """Return a narrow row per non-blank line. Duplicate docs in a host share ``key.content``."""
    lines = docs.select(
        row_key(host_column).alias("key"),
        F.xxhash64(host_column).alias("host"),
        F.regexp_replace(F.lower(text_or_empty()), "[0-9]+", "0").alias("text"),
    ).select("key", "host", F.posexplode(F.split("text", "\n")).alias("number", "line"))
    normalised = lines.where(F.col("line").rlike(_WORD)).withColumn(
        "line", F.trim(F.regexp_replace("line", _IRREGULAR_WHITESPACE, " "))
    )
    n_spaces = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" ")))
    return normalised.withColumns(
        {"line": F.xxhash64("host", "line"), "words": n_spaces + 1}
    )


def _find_boilerplate(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return ``key`` and the ``removed`` lines for each document that contains boilerplate."""
    lines = materialize(_line_hashes(docs, rules.host_column))
    doc_count = F.count_distinct("key.content")
    host_counts = materialize(
        lines.groupBy("host")
        .agg(doc_count.alias("host_documents"))
        .where(F.col("host_documents") > rules.always_allowed)
    )
    line_counts = (
        lines.groupBy("host", "line")
        .agg(doc_count.alias("documents"), F.min("key.doc_id").alias("first_id"))
        .where(F.col("documents") > rules.always_allowed)
    )
    threshold = F.least(
        rules.max_line_share * F.col("host_documents"), F.lit(rules.most_allowed)
    )
    frequent_lines = materialize(
        lookup_join(line_counts, host_counts, "host", spread_by="line")
        .where(F.col("documents") > threshold)
        .select("line", "documents", "first_id")
    )
    is_first = F.col("key.doc_id").eqNullSafe(F.col("first_id")).alias("is_first")
    return (
        lookup_join(lines, frequent_lines, "line", spread_by="key")
        .where("documents IS NOT NULL")
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_set(F.struct("number", "words", is_first))).alias(
                "removed"
            )
        )
    )
