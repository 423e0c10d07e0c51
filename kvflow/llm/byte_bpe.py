"""Byte-level BPE encoding by backtracking, and decoding.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is
*compatible*: merging the pair's bytes alone yields the same two tokens. A text can therefore be
encoded left to right, trying the longest token first and backtracking when none fits. Only one such
sequence ends at any byte, so each byte is reached at most once and encoding takes linear time.
"""

from __future__ import annotations

import base64
import re
import struct
from collections.abc import Sequence
from functools import cached_property, lru_cache, partial
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from kvflow.llm.arrays import binary_array, flatten_bytes, list_array, sizes_to_offsets
from kvflow.llm.documents import map_values, text_or_empty

# Standard pre-tokenization pattern: contractions, words, numbers, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Limits the size of the broadcast vocabulary.
MAX_RANK_FILE_BYTES = 64 << 20

# Letters and numbers added after Unicode 16.0, the version tiktoken uses. They are split like
# unassigned characters, so that token ids do not change with a newer ``regex`` package.
_ADDED_CHARACTERS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24
    1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_ADDED_CLASS = re.sub(
    r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _ADDED_CHARACTERS
)
# The first character class is a single range, which rejects most text much faster than the second.
_ADDED_CHAR_PATTERN = re.compile(
    f"[{_ADDED_CLASS[0]}-{_ADDED_CLASS[-1]}](?<=[{_ADDED_CLASS}])"
)
_UNASSIGNED = "\uffff"

_TOKEN_ID_DTYPE = np.dtype("<u4")
_PAIR_CACHE_SIZE = 1 << 18
_PIECE_CACHE_SIZE = 1 << 18
_MAX_CACHED_PIECE_LENGTH = 32


class Vocabulary(NamedTuple):
    """Token bytes indexed by rank, which is also the token id. Unused ranks are null."""

    tokens: pa.Array
    split_pattern: str = SPLIT_PATTERN


def read_vocabulary(path: str | Path, split_pattern: str = SPLIT_PATTERN) -> Vocabulary:
    """Read a local file with one Base64 token and its rank per line. Executors need no copy."""
    if Path(path).stat().st_size > MAX_RANK_FILE_BYTES:
        raise ValueError(f"{path} is larger than {MAX_RANK_FILE_BYTES} bytes")
    entries = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    tokens = {int(rank): base64.b64decode(token) for token, rank in entries}
    if len({token for token in tokens.values() if len(token) == 1}) < 256:
        raise ValueError(f"{path} lacks a token for some single byte")
    return Vocabulary(
        pa.array(map(tokens.get, range(max(tokens) + 1)), pa.binary()), split_pattern
    )


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    packed: bool = False,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize each row's text, returning the ``keep`` columns and ``token_ids``.

    The ids are an array, or little-endian 32-bit integers in a binary column if ``packed``. Special
    tokens are not recognised. Null or empty text yields no tokens, and invalid UTF-8 is replaced
    with U+FFFD. Duplicate rows are preserved.
    """
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(Encoder(vocabulary))

    def encode(texts: pa.Array) -> list:
        encoded = broadcast_encoder.value.encode_all(texts)
        if packed:
            return [encoded]
        data, offsets = flatten_bytes(encoded)
        return [
            list_array(data.view(_TOKEN_ID_DTYPE), offsets // _TOKEN_ID_DTYPE.itemsize)
        ]

    schema = "token_ids binary" if packed else "token_ids array<int>"
    return map_values(docs, F.make_valid_utf8(text_or_empty()), encode, schema, keep)


def decode_tokens(
    encoded_df: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's ``token_ids``, returning the ``keep`` columns and the ``decoded`` bytes.

    The ids may be an array or packed binary, and null decodes to empty bytes. An unknown id fails
    the job. Duplicate rows are preserved.
    """
    broadcast_tokens = encoded_df.sparkSession.sparkContext.broadcast(vocabulary.tokens)
    is_packed = isinstance(encoded_df.schema["token_ids"].dataType, BinaryType)

    def decode(rows: pa.Array) -> list:
        return [_decode_rows(rows, broadcast_tokens.value)]

    ids = F.coalesce("token_ids", F.lit(b"") if is_packed else F.array())
    return map_values(encoded_df, ids, decode, "decoded binary", keep)


def round_trip_texts(
    docs: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the packed ``token_ids`` of :func:`encode_texts` and the bytes ``decoded`` from them.

    Both steps run in one Python worker per task. Chaining the two operators needs two workers, and
    since Spark reuses idle workers in any order, both would end up holding an automaton and caches.
    """
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(Encoder(vocabulary))

    def encode_and_decode(texts: pa.Array) -> list:
        encoded = broadcast_encoder.value.encode_all(texts)
        return [
            encoded,
            _decode_rows(encoded, broadcast_encoder.value.vocabulary.tokens),
        ]

    schema = "token_ids binary, decoded binary"
    return map_values(
        docs, F.make_valid_utf8(text_or_empty()), encode_and_decode, schema, keep
    )


def _decode_rows(rows: pa.Array, tokens: pa.Array) -> pa.Array:
    if pa.types.is_nested(rows.type):
        ids = rows.flatten()
        offsets = sizes_to_offsets(rows.value_lengths().to_numpy())
    else:
        data, offsets = flatten_bytes(rows)
        ids = data.view(_TOKEN_ID_DTYPE)
        offsets = offsets // _TOKEN_ID_DTYPE.itemsize
    token_bytes = tokens.take(ids)
    if token_bytes.null_count:
        raise IndexError("A token id is null or not in the vocabulary")
    data, token_offsets = flatten_bytes(token_bytes)
    return binary_array(data, token_offsets[offsets])


class Encoder:
    """BPE encoder broadcast as just its vocabulary; each worker builds the automaton and caches once.

    Bytes are represented as Latin-1 characters because the automaton operates on strings.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary

    def encode(self, text: str) -> bytes:
        """Return the packed token ids of ``text``."""
        return b"".join(map(self._pieces.__getitem__, self._split(text)))

    def encode_all(self, texts: pa.Array) -> pa.Array:
        return pa.array(map(self.encode, texts.to_pylist()), pa.binary())

    def _split(self, text: str) -> list[str]:
        if text.isascii() or not _ADDED_CHAR_PATTERN.search(text):
            return self._splitter.findall(text)
        matches = self._splitter.finditer(_ADDED_CHAR_PATTERN.sub(_UNASSIGNED, text))
        return [text[match.start() : match.end()] for match in matches]

    @cached_property
    def _splitter(self) -> regex.Pattern:
        return regex.compile(self.vocabulary.split_pattern)

    @cached_property
    def _pieces(self) -> _PieceCache:
        tokens = self.vocabulary.tokens.to_pylist()
        return _PieceCache([(token or b"").decode("latin-1") for token in tokens])


class _PieceCache(dict):
    """Maps pieces to packed token ids, encoding on a miss and caching recent short pieces."""

    def __init__(self, tokens: list[str]):
        self._ranks = {token: rank for rank, token in enumerate(tokens) if token}
        self._automaton = ahocorasick.Automaton()
        self._next_shorter = {}
        for token in self._ranks:
            self._automaton.add_word(token, (len(token) - 1, token))
            prefixes = (token[:end] for end in range(len(token) - 1, 0, -1))
            self._next_shorter[token] = next(
                filter(self._ranks.__contains__, prefixes), None
            )
        self._automaton.make_automaton()
        # A bound method would create a reference cycle, keeping the caches alive after the job.
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(
            partial(_is_valid_token_pair, self._ranks)
        )

    def __missing__(self, piece: str) -> bytes:
        latin1_piece = piece.encode().decode("latin-1")
        tokens = (
            [latin1_piece]
            if latin1_piece in self._ranks
            else self._backtrack(latin1_piece)
        )
        ids = struct.pack(f"<{len(tokens)}I", *map(self._ranks.__getitem__, tokens))
        if len(self) >= _PIECE_CACHE_SIZE:
            self.clear()
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            self[piece] = ids
        return ids

    def _backtrack(self, piece: str) -> list[str]:
        # Matches are ordered by end index, so the last match at each start is the longest.
        longest_match = [None] * (len(piece) + 1)
        for end_index, (offset, token) in self._automaton.iter(piece):
            longest_match[end_index - offset] = token

        tokens, position, token = [], 0, longest_match[0]
        while position < len(piece):
            if token is None:
                position -= len(tokens[-1])
                token = self._next_shorter[tokens.pop()]
            elif not tokens or self._compatible(tokens[-1], token):
                tokens.append(token)
                position += len(token)
                token = longest_match[position]
            else:
                token = self._next_shorter[token]
        return tokens


def _is_valid_token_pair(token_ranks: dict[str, int], left: str, right: str) -> bool:
    """Check whether merging two tokens' bytes, lowest rank and leftmost first, reproduces them."""
    parts = [*left, *right]
    boundary = len(left)
    get_rank = token_ranks.get
    no_merge = 1 << 32
    ranks = [
        *(get_rank(first + second, no_merge) for first, second in pairwise(parts)),
        no_merge,
    ]
    while (min_rank := min(ranks)) < no_merge:
        merge_index = ranks.index(min_rank)
        if merge_index == boundary - 1:
            return False
        boundary -= merge_index < boundary
        parts[merge_index] += parts.pop(merge_index + 1)
        del ranks[merge_index]
        for i in range(max(merge_index - 1, 0), min(merge_index + 1, len(parts) - 1)):
            ranks[i] = get_rank(parts[i] + parts[i + 1], no_merge)
    return len(parts) == 2
