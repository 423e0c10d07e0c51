"""Vectorized CSV parsing, one byte range at a time.

Records end in LF or CRLF, and empty lines are skipped. A quote opens a field only as its first
character. Inside a quoted field, separators and line breaks are literal, and a doubled quote is an
escaped quote.

Whether a byte is quoted depends on the *runs* of consecutive quotes before it. An even-length run
leaves the state unchanged. An odd-length run after a separator or line break toggles it, and any
other odd-length run resets it to unquoted, whether it closed a field or was literal text. This
avoids a per-byte loop and lets a split be summarized without knowing what precedes it.
"""

from __future__ import annotations

from codecs import BOM_UTF8
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kvflow.formats import cells

MAX_RECORD_BYTES = 512 << 20
RECORDS = pa.schema(
    {"byte_offset": pa.int64(), "fields": pa.list_(pa.binary()), "bad": pa.binary()}
)

_CHUNK_BYTES = 2 << 20
_OVERHANG_BYTES = 4 << 10
_LF, _CR = b"\n\r"


@dataclass(frozen=True)
class Dialect:
    """Field separator and quote, each a single ASCII character. An empty quote disables quoting."""

    separator: str = ","
    quote: str = '"'

    def __post_init__(self):
        chars = self.separator + self.quote + "\r\n"
        has_valid_lengths = len(self.separator) == 1 and len(self.quote) <= 1
        if not (
            has_valid_lengths and chars.isascii() and len(set(chars)) == len(chars)
        ):
            raise ValueError(f"{self} needs different single ASCII characters")


class SplitSummary(NamedTuple):
    """A split's final quote state, first record offset and number of records starting in it."""

    ends_quoted: bool
    first: int | None = None
    records: int = 0


class _QuoteRuns:
    """Runs of consecutive quotes starting after the first byte of ``data`` and before ``limit``."""

    def __init__(self, data: np.ndarray, dialect: Dialect, limit: int):
        quotes = np.flatnonzero(data == ord(dialect.quote) if dialect.quote else [])
        run_indices = np.flatnonzero(np.diff(quotes, prepend=-2) > 1)
        lengths = np.diff(run_indices, append=len(quotes))
        starts = quotes[run_indices]
        in_range = (starts > 0) & (starts < limit)
        self.starts = starts[in_range]
        self.ends = (starts + lengths)[in_range]
        prev_bytes = data[self.starts - 1]
        self.may_open = (prev_bytes == ord(dialect.separator)) | (prev_bytes == _LF)

    def quoted(self, starts_quoted: bool) -> np.ndarray:
        """Return the quote state before each run, followed by the state after the last run."""
        is_odd = (self.ends - self.starts) % 2 == 1
        toggles = np.cumsum(is_odd & self.may_open) + starts_quoted
        toggles_at_reset = np.maximum.accumulate(
            np.where(is_odd & ~self.may_open, toggles, 0)
        )
        return np.append(starts_quoted, (toggles - toggles_at_reset) % 2 == 1)

    def unquoted(self, positions: np.ndarray, quoted: np.ndarray) -> np.ndarray:
        return positions[~quoted[np.searchsorted(self.starts, positions)]]


def _mask_bom(head: bytes) -> bytes:
    """Replace a leading byte order mark with three empty lines, preserving all byte offsets."""
    return b"\n\n\n" + head[3:] if head.startswith(BOM_UTF8) else head


def _read_with_margins(
    stream: BinaryIO, start: int, stop: int, quote: bytes
) -> np.ndarray:
    """Read from the byte before ``start`` to past ``stop``, completing any trailing quote run."""
    if start > len(BOM_UTF8):
        stream.seek(start - 1)
        parts = [stream.read(stop - start + 2)]
    else:
        stream.seek(0)
        parts = [(b"\n" + _mask_bom(stream.read(stop + len(BOM_UTF8))))[start:]]
    if quote and parts[0].rstrip(quote):
        while parts[-1].endswith(quote) and (
            len(parts) == 1 or not parts[-1].lstrip(quote)
        ):
            parts.append(stream.read(_OVERHANG_BYTES))
    return np.frombuffer(b"".join([*parts, b"\r"]), np.uint8)


def outline(
    stream: BinaryIO, start: int, stop: int, dialect: Dialect
) -> list[SplitSummary]:
    """Summarize a byte range for both initial states: outside quotes, then inside quotes."""
    summaries = [SplitSummary(False), SplitSummary(True)]
    for offset in range(start, stop, _CHUNK_BYTES):
        length = min(_CHUNK_BYTES, stop - offset)
        data = _read_with_margins(
            stream, offset, offset + length, dialect.quote.encode()
        )
        runs = _QuoteRuns(data, dialect, length + 1)
        newlines = np.flatnonzero(data[:length] == _LF)
        next_bytes = data[newlines + 1]
        is_blank = (next_bytes == _LF) | (
            (next_bytes == _CR) & (data[newlines + 2] == _LF)
        )
        for i, (starts_quoted, first, num_records) in enumerate(summaries):
            quoted = runs.quoted(starts_quoted)
            record_starts = runs.unquoted(newlines[~is_blank], quoted)
            first = (
                offset + int(record_starts[0])
                if first is None and len(record_starts)
                else first
            )
            summaries[i] = SplitSummary(
                bool(quoted[-1]), first, num_records + len(record_starts)
            )
    return summaries


def read_records(
    stream: BinaryIO,
    offset: int,
    stop: float,
    dialect: Dialect,
    num_fields: int | None = None,
) -> Iterator[pa.RecordBatch]:
    """Yield the records that start before ``stop``, as batches with the ``RECORDS`` schema.

    The stream must be positioned at ``offset``, on a record boundary. Empty unquoted fields are
    null. ``bad`` holds the raw text of a malformed record: one with text after a closing quote, an
    unclosed quote at the end of the file, or a field count other than ``num_fields``.
    """
    buffer, chunk = b"\n", None
    while offset < stop and chunk != b"":
        read_size = min(_CHUNK_BYTES, stop - offset + _OVERHANG_BYTES)
        is_file_start = chunk is None and not offset
        chunk = stream.read(max(read_size, len(buffer)))
        if not chunk and len(buffer) == 1:
            return
        buffer += _mask_bom(chunk) if is_file_start else chunk or b"\r\n"
        batch, consumed = _split(
            np.frombuffer(buffer, np.uint8), offset, stop, dialect, num_fields
        )
        yield batch
        buffer = buffer[consumed:]
        offset = offset + consumed
        if len(buffer) > MAX_RECORD_BYTES:
            raise ValueError(
                f"the record at byte {offset} is too long, or a quote is left open"
            )
    if offset < stop and len(buffer) > 1:
        yield pa.record_batch([[offset], [None], [buffer[1:-2]]], RECORDS)


def _split(
    data: np.ndarray, offset: int, stop: float, dialect: Dialect, num_fields: int | None
) -> tuple[pa.RecordBatch, int]:
    """Return the complete records in ``data`` and the number of bytes consumed.

    ``data`` must begin with a line break.
    """
    runs = _QuoteRuns(data, dialect, len(data))
    quoted = runs.quoted(False)
    delims = runs.unquoted(
        np.flatnonzero((data == ord(dialect.separator)) | (data == _LF)), quoted
    )
    breaks = np.flatnonzero(data[delims] == _LF)
    starts = delims[: breaks[-1]] + 1
    ends = delims[1 : breaks[-1] + 1]
    ends = ends - ((data[ends] == _LF) & (data[ends - 1] == _CR))
    row_starts = starts[breaks[:-1]]
    row_ends = ends[breaks[1:] - 1]
    consumed = int(delims[breaks[-1]])

    is_malformed = (
        np.diff(breaks) != num_fields if num_fields else np.zeros(len(row_starts), bool)
    )
    quote_ends = runs.ends[
        (quoted[:-1] | runs.may_open) & ~quoted[1:] & (runs.starts < consumed)
    ]
    invalid_quote_ends = quote_ends[
        ends[np.searchsorted(ends, quote_ends)] != quote_ends
    ]
    is_malformed[np.searchsorted(row_ends, invalid_quote_ends)] = True
    malformed = cells.cut(data, row_starts[is_malformed], row_ends[is_malformed])

    columns = [
        row_starts + offset - 1,
        pa.ListArray.from_arrays(
            breaks.astype(np.int32), _extract_fields(data, starts, ends, dialect)
        ),
        malformed.take(pa.array(np.cumsum(is_malformed) - 1, mask=~is_malformed)).cast(
            pa.binary()
        ),
    ]
    return (
        pa.record_batch(columns, RECORDS).filter(
            (row_ends > row_starts) & (columns[0] < stop)
        ),
        consumed,
    )


def _extract_fields(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, dialect: Dialect
) -> pa.Array:
    quote = dialect.quote.encode()
    is_quoted = data[starts] == ord(quote) if quote else np.zeros(len(starts), bool)
    values = cells.cut(data, starts + is_quoted, ends - is_quoted)
    if is_quoted.any():
        values = pc.if_else(
            is_quoted, pc.replace_substring(values, 2 * quote, quote), values
        )
    return pc.if_else(starts < ends, values, None).cast(pa.binary())
