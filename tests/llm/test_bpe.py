"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import unicodedata
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from saldera.llm import bpe
from saldera.session import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_docs_df,
    generate_text,
    collect_results,
)
from tests.support import get_physical_plan, rows

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text), "<u4").tobytes()


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks()


@pytest.fixture(scope="module")
def encoders(ranks):
    return bpe.Codec(ranks), make_reference_encoder(ranks)


@settings(deadline=None, database=None, max_examples=300)
@given(st.text() | st.text("ab 'sl\n\t0=é"))
def test_encoding_matches_tiktoken_and_round_trips(encoders, text):
    codec, reference_encode = encoders
    assert (
        codec.encode(pa.array([text]))[0].as_py() == reference_encode(text)
        and codec.decode(reference_encode(text)) == text.encode()
    )


def test_pretokenization_matches_tiktoken_for_assigned_code_points(encoders):
    codec, reference_encode = encoders
    characters = (
        chr(code)
        for code in range(0x20000)
        if unicodedata.category(chr(code)) not in ("Cn", "Cs")
    )
    # A contraction is a separate pre-token unless it follows punctuation or a symbol,
    # so its tokens reveal how the preceding character was classified.
    text = "'s ".join(characters)
    assert codec.encode(pa.array([text]))[0].as_py() == reference_encode(text)


@pytest.mark.parametrize("seed", range(40))
def test_token_boundaries_match_tiktoken_for_random_merge_orders(seed):
    rng = Random(seed)
    tokens = sorted(
        {"".join(rng.choices("abc", k=rng.randint(2, 5))).encode() for _ in range(60)}
    )
    ranks = BYTE_RANKS | {
        token: rank for rank, token in enumerate(rng.sample(tokens, len(tokens)), 256)
    }
    texts = ["".join(rng.choices("aabc", k=length)) for length in range(120)] + [
        "a" * 101,
        "ab" * 77,
    ]
    assert bpe.Codec(ranks).encode(pa.array(texts)).to_pylist() == list(
        map(make_reference_encoder(ranks), texts)
    )


def test_documents_round_trip_without_a_shuffle(spark, ranks):
    rng = Random(1)
    long_texts = [
        generate_text(rng, 400_000),
        "".join(rng.choices("acgt", k=30_000)),
        "=" * 20_001,
        "<|endoftext|>",
    ]
    docs = [*enumerate(long_texts), *EDGE_CASE_ROWS]
    reference_encode = make_reference_encoder(ranks)
    decoded_df = bpe.decode(bpe.encode(make_docs_df(spark, docs), ranks), ranks)
    expected = (
        (
            doc_id,
            token_ids := reference_encode(text or ""),
            len(token_ids) // 4,
            (text or "").encode(),
        )
        for doc_id, text in docs
    )
    assert collect_results(
        decoded_df, "doc_id", "token_ids", "n_tokens", "decoded"
    ) == Counter(expected)
    assert "Exchange" not in get_physical_plan(decoded_df)


def test_unknown_and_malformed_token_ids_decode_to_null(spark):
    tokens_df = create_small_dataframe(
        spark,
        enumerate([b"a\0\0\0", b"\0\1\0\0", b"a", None]),
        "number int, token_ids binary",
    )
    assert rows(bpe.decode(tokens_df, BYTE_RANKS), "number", "decoded") == [
        (0, b"a"),
        (1, None),
        (2, None),
        (3, b""),
    ]


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Codec({b"a": 0})
