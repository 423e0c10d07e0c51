"""Text processing jobs: bigram counts and an inverted index."""

from __future__ import annotations

import re
from itertools import pairwise, repeat

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kvflow.functions.text import WORD_SEPARATORS, words
from kvflow.operators.joins import salted_join
from kvflow.operators.pairs import aggregate_pairs, to_pairs
from kvflow.operators.steps import map_pairs
from kvflow.session import materialize
from kvflow.sources.catalog import load_table, repartition_to_cores

# Limit the size of the inverted index's broadcast table by number of words and word length.
_MAX_COMMON_WORDS = 100_000
_MAX_COMMON_WORD_BYTES = 64


def adjacent_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bigrams using a Python mapper that emits each pair of adjacent words."""
    word_pattern = re.compile(f"[^{WORD_SEPARATORS}]+")

    def emit_bigrams(doc_id, text):
        return zip(pairwise(word_pattern.findall(text)), repeat(1))

    documents = load_table(spark, data_dir, "documents").select("doc_id", "text")
    texts = repartition_to_cores(documents.dropna(subset="text"))
    schema = "key struct<first_word:string,second_word:string>, value long"
    bigrams = map_pairs(texts, emit_bigrams, schema)
    # Each task keeps its distinct keys in memory, and one string is about half the size of a
    # two-string struct. Words never contain spaces, so the key can be split again safely.
    bigram_key = F.concat_ws(" ", "key.first_word", "key.second_word")
    counts = aggregate_pairs(to_pairs(bigrams, bigram_key, "value"), F.sum("value"))
    return counts.select(
        F.substring_index("key", " ", 1).alias("first_word"),
        F.substring_index("key", " ", -1).alias("second_word"),
        F.col("value").alias("occurrences"),
    )


def _collect_word_positions(tokenized: DataFrame) -> DataFrame:
    """Convert ``doc_id, words`` rows to ``doc_id, word, positions`` postings without a shuffle."""
    tokens, starts = F.col("tokens"), F.col("starts")

    def index_if_run_start(token: Column, index: Column) -> Column:
        return F.when(
            ~token["word"].eqNullSafe(F.get(tokens, index - 1)["word"]), index
        )

    def build_posting(start: Column, run_index: Column) -> Column:
        stop = F.coalesce(F.get(starts, run_index + 1), F.size(tokens))
        positions = F.transform(
            F.sequence(start, stop - 1), lambda index: tokens[index]["place"]
        )
        return F.struct(
            tokens[start]["word"].alias("word"), positions.alias("positions")
        )

    indexed = F.transform(
        "words", lambda word, i: F.struct(word.alias("word"), i.alias("place"))
    )
    sorted_df = tokenized.select("doc_id", F.sort_array(indexed).alias("tokens"))
    runs = sorted_df.withColumn(
        "starts", F.array_compact(F.transform(tokens, index_if_run_start))
    )
    return runs.select("doc_id", F.inline(F.transform(starts, build_posting)))


def _most_common_words(doc_counts: DataFrame) -> DataFrame:
    """Return the words with the highest document frequency, limited to a broadcastable size."""
    is_short = F.octet_length("word") <= _MAX_COMMON_WORD_BYTES
    candidates = doc_counts.where(is_short & (F.col("document_count") > 1))
    return candidates.orderBy(F.desc("document_count"), "word").limit(_MAX_COMMON_WORDS)


def inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index with each word's positions per document and its document frequency.

    Each document is one row, so its words are grouped within the row, with no shuffle or Python
    UDF. Common words account for most postings and get their counts through a broadcast join. A
    second pass over the documents shuffles only the postings of the remaining words.
    """
    documents = repartition_to_cores(
        load_table(spark, data_dir, "documents").dropna(subset="text")
    )
    tokenized = documents.select("doc_id", words(F.col("text")).alias("words"))
    postings = _collect_word_positions(tokenized)
    doc_counts = materialize(
        tokenized.select(F.explode(F.array_distinct("words")).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("document_count"))
    )
    common_words = F.broadcast(materialize(_most_common_words(doc_counts)))
    remaining_postings = postings.join(common_words, "word", "left_anti")
    return postings.join(common_words, "word").unionByName(
        salted_join(
            remaining_postings, doc_counts, "word", spread_by="doc_id", sizes=doc_counts
        )
    )


_POSITIONED_WORDS_SQL = r"""
WITH split AS (SELECT doc_id, regexp_extract_all(text, '[^ \t\r\n]+') AS words FROM documents),
positioned AS (
    SELECT doc_id, unnest(words) AS word, (generate_subscripts(words, 1) - 1)::INTEGER AS place
    FROM split
)
"""

ADJACENT_WORD_COUNTS_SQL = f"""{_POSITIONED_WORDS_SQL}
SELECT a.word AS first_word, b.word AS second_word, count(*) AS occurrences
FROM positioned a JOIN positioned b ON b.doc_id = a.doc_id AND b.place = a.place + 1 GROUP BY ALL
"""

INVERTED_INDEX_SQL = f"""{_POSITIONED_WORDS_SQL}
SELECT word, doc_id, list(place ORDER BY place) AS positions,
    count(*) OVER (PARTITION BY word) AS document_count
FROM positioned GROUP BY word, doc_id
"""
