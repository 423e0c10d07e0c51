"""Column expressions for splitting text into words and lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of characters other than these.
WORD_SEPARATORS = " \t\r\n"


def words(text: Column) -> Column:
    """Split ``text`` into words, preserving order, case, punctuation and Unicode form."""
    return F.array_remove(F.split(text, f"[{WORD_SEPARATORS}]"), "")


def strip_trailing_cr(line: Column) -> Column:
    """Remove the trailing CR left when a CRLF-terminated line is split on LF."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)
