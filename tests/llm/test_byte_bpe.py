"""Tests for byte-level BPE: parity with tiktoken and lossless round trips."""

import base64
import gc
import hashlib
import random
import struct
import unicodedata
import weakref
from itertools import product

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from kvflow.llm import jobs
from kvflow.llm.byte_bpe import (
    Encoder,
    Vocabulary,
    decode_tokens,
    encode_texts,
    read_vocabulary,
)
from kvflow.session import create_local_df
from tests.llm.corpus import make_documents_df, stored, with_conflicting_columns
from tests.support.tables import assert_same_rows, physical_plan


def make_reference_encoder(vocabulary):
    """Return a tiktoken encode function, an independent reference that merges pairs by rank."""
    ranks = {
        token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist()) if token
    }
    options = {
        "pat_str": vocabulary.split_pattern,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **options).encode_ordinary


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.fixture(scope="module")
def vocabulary():
    return jobs.multilingual_vocabulary()


@pytest.fixture(scope="module")
def encoders(vocabulary):
    return Encoder(vocabulary).encode, make_reference_encoder(vocabulary)


@settings(deadline=None, max_examples=500)
@given(
    st.text(st.characters(exclude_categories=["Cs"]))
    | st.text("ae'stlv 01\n\t\x1c\x85\xa0\u180e\u200b\u2028=é")
)
def test_backtracking_encoder_matches_tiktoken(encoders, text):
    encode, reference_encode = encoders
    assert encode(text) == pack_token_ids(reference_encode(text))


def test_encodes_letters_and_numbers_from_recent_unicode_versions(encoders):
    encode, reference_encode = encoders
    alphanumerics = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, range(0x110000))))
    texts = (
        f"a{char}'s 1{char}"
        for char in alphanumerics
        if unicodedata.category(char) == "Cn"
    )
    assert not [
        ascii(text)
        for text in texts
        if encode(text) != pack_token_ids(reference_encode(text))
    ]


@pytest.mark.parametrize("unit", ["a", "ab", " ", "=", "0", "é", "the", "\U0001f600"])
def test_encodes_very_long_pieces(encoders, unit):
    encode, reference_encode = encoders
    assert encode(unit * 20_001) == pack_token_ids(reference_encode(unit * 20_001))


@pytest.mark.parametrize("seed", range(20))
def test_handles_arbitrary_rank_order_and_unreachable_tokens(seed):
    rng = random.Random(seed)
    multibyte_tokens = [
        bytes(letters)
        for size in range(2, 6)
        for letters in product(b"ab", repeat=size)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(multibyte_tokens, 35)
    vocabulary = Vocabulary(pa.array(tokens))
    text = " ".join(
        "".join(rng.choices("ab", k=rng.randint(1, 40))) for _ in range(200)
    )
    assert Encoder(vocabulary).encode(text) == pack_token_ids(
        make_reference_encoder(vocabulary)(text)
    )


def test_job_matches_tiktoken_and_decodes_to_original_text(spark, corpus_dir, encoders):
    expected = []
    for doc_id, text in stored(corpus_dir, "documents", "doc_id", "text"):
        ids, content = encoders[1](text or ""), (text or "").encode()
        digests = (
            hashlib.sha256(data).hexdigest() for data in (pack_token_ids(ids), content)
        )
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(jobs.token_round_trip(spark, corpus_dir), expected)


def test_token_id_arrays_round_trip_without_shuffle(spark, vocabulary, encoders):
    texts = ["It's 漢字 <|endoftext|>", "", None]
    encoded_df = encode_texts(
        with_conflicting_columns(make_documents_df(spark, texts)), vocabulary
    )
    decoded_df = decode_tokens(encoded_df, vocabulary, keep=encoded_df.columns)
    texts = [text or "" for text in texts]
    assert_same_rows(
        decoded_df, [(n, encoders[1](t), t.encode()) for n, t in enumerate(texts)]
    )
    assert "Exchange" not in physical_plan(decoded_df)


def test_null_decodes_to_empty_bytes_and_unknown_id_raises(spark, vocabulary):
    tokens_df = create_local_df(
        spark, [(0, None), (1, [10**6])], "doc_id long, token_ids array<int>"
    )
    assert_same_rows(
        decode_tokens(tokens_df.where("doc_id = 0"), vocabulary), [(0, b"")]
    )
    with pytest.raises(PythonException):
        decode_tokens(tokens_df, vocabulary).collect()


def test_rejects_vocabulary_missing_single_byte_tokens(tmp_path):
    (tmp_path / "ranks").write_bytes(base64.b64encode(b"a") + b" 0\n")
    with pytest.raises(ValueError, match="single byte"):
        read_vocabulary(tmp_path / "ranks")


def test_round_trip_uses_one_python_worker_per_task(spark, vocabulary):
    encoded_df = jobs.encode_and_decode(
        make_documents_df(spark, ["some text"]), vocabulary
    )
    assert physical_plan(encoded_df).count("MapInArrow") == 1


def test_cache_is_freed_with_encoder_even_after_gc_freeze(vocabulary):
    encoder = Encoder(vocabulary)
    encoder.encode("unrememberable")
    cache_ref = weakref.ref(encoder._pieces)
    gc.freeze()
    del encoder
    is_freed = cache_ref() is None
    gc.unfreeze()
    assert is_freed
