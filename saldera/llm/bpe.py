"""Byte-level BPE implemented as a tree reduction.

Encodings form a monoid: two encoded strings can be combined by re-encoding a few tokens around their boundary. This
works because a token sequence is the encoding of its bytes if and only if every adjacent pair is unchanged when
re-encoded in isolation, since the first merge across a token boundary would also occur within that pair
(cf. Berglund and van der Merwe, "Formalizing BPE tokenization", 2023).
"""

import base64
import os
import struct
from collections.abc import Callable, Iterable, Mapping
from functools import cached_property, partial
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldera.llm.arrays import to_bytes_and_offsets, to_binary_array
from saldera.llm.frames import annotate, valid_utf8_text

# Default vocabulary, and the pre-tokenization pattern that splits text into independently encoded pieces.
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The vocabulary is serialized with every task, so its size is capped.
MAX_TOKENS = 1 << 20

_ENCODED = "token_ids binary, n_tokens bigint"
_DECODED = "decoded binary"
_ID, _ID_BYTES = "<I", 4
# Explicit stop index, because Arrow overflows on open-ended slices.
_END_SENTINEL = 2**31 - 1
_LEAF_BYTES, _LEAF_TOKENS = 2, 1024
# Short windows recur frequently, so each task keeps a large cache of them.
_REMEMBERED_WINDOWS = 250_000
_REMEMBERED_BYTES = 64


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Load a vocabulary with one base64 token and rank per line. The default file is read from ``TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_RANK_FILE
    entries = (line.split() for line in file.read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def encode(
    docs: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Tokenize documents, adding ``token_ids`` (little-endian uint32 values packed as binary) and ``n_tokens``.

    Text is split after each match of ``pattern``, and each piece is encoded independently, without special tokens. Null
    or empty text produces no tokens. Runtime is roughly linear in text length, even if the text is a single match. No
    shuffle is required. Letter and digit classes follow the Unicode version of the ``regex`` package.
    """
    return annotate(
        docs, partial(_encode_batch, Codec(ranks, pattern)), _ENCODED, valid_utf8_text()
    )


def round_trip(
    docs: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Run :func:`encode` and :func:`decode` in a single step, using one Python worker per task instead of two."""
    codec = Codec(ranks, pattern)

    def round_trip_batch(texts: pa.Array) -> Iterable:
        ids, counts = _encode_batch(codec, texts)
        return ids, counts, *_decode_batch(codec, ids)

    return annotate(
        docs, round_trip_batch, f"{_ENCODED}, {_DECODED}", valid_utf8_text()
    )


def decode(docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column: empty for null input, null if any ID is unknown."""
    return annotate(
        docs,
        partial(_decode_batch, Codec(ranks)),
        _DECODED,
        F.coalesce("token_ids", F.lit(b"")),
    )


class Codec:
    """BPE encoder and decoder. Token sequences are stored as packed IDs, and each tree level is vectorized."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        if len(ranks) > MAX_TOKENS or set(ranks.values()) != set(range(len(ranks))):
            raise ValueError(f"Ranks must count up from 0, to {MAX_TOKENS} at most")
        self._ranks = dict(ranks)
        self._pattern = regex.compile(pattern)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token IDs. Merges never span pieces, so encoded pieces are simply concatenated."""
        data, text_offsets = to_bytes_and_offsets(texts)
        piece_offsets = self._piece_bounds(texts.to_pylist(), data)
        pieces = to_binary_array(data, piece_offsets).dictionary_encode()
        # A piece found in the vocabulary is emitted as one token, even if BPE merges would not produce it.
        exact_matches = self._packed_ids.take(
            pc.index_in(pieces.dictionary, self._vocabulary)
        )
        encoded = pc.coalesce(exact_matches, self._reduce(pieces.dictionary)).take(
            pieces.indices
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(
                np.searchsorted(piece_offsets, text_offsets), encoded
            ),
            b"",
        )

    def decode(self, packed: bytes) -> bytes | None:
        """Decode packed token IDs to bytes, or return None if any ID is truncated or out of vocabulary."""
        ids = np.frombuffer(packed, "<u4", len(packed) // _ID_BYTES)
        return (
            None
            if len(packed) % _ID_BYTES or ids.max(initial=0) >= len(self._ranks)
            else self._spell(ids)
        )

    @cached_property
    def _spellings(self) -> np.ndarray:
        return np.array(sorted(self._ranks, key=self._ranks.get), object)

    @cached_property
    def _vocabulary(self) -> pa.Array:
        return pa.array(self._spellings, pa.binary())

    @cached_property
    def _packed_ids(self) -> pa.Array:
        return pa.array(
            [struct.pack(_ID, token_id) for token_id in range(len(self._ranks))]
        )

    @cached_property
    def _windows(self) -> dict[bytes, bytes]:
        return _BoundedCache(self._redo)

    def _spell(self, ids: np.ndarray) -> bytes:
        if len(ids) <= _LEAF_TOKENS:
            return b"".join(self._spellings[ids].tolist())
        midpoint = len(ids) // 2
        return self._spell(ids[:midpoint]) + self._spell(ids[midpoint:])

    def _piece_bounds(self, texts: list[str], data: np.ndarray) -> np.ndarray:
        """Return the byte offsets of piece boundaries in the concatenated texts."""
        char_offsets = np.flatnonzero(np.append(data >> 6 != 0b10, True))
        is_boundary = np.zeros(len(char_offsets), bool)
        text_start = 0
        for text in texts:
            match_ends = np.fromiter(
                map(regex.Match.end, self._pattern.finditer(text, concurrent=False)),
                np.int64,
            )
            is_boundary[text_start + np.append(match_ends, (0, len(text)))] = True
            text_start += len(text)
        return char_offsets[is_boundary]

    def _reduce(self, strings: pa.Array) -> pa.Array:
        """Encode byte strings by recursively encoding their deduplicated halves and joining the results."""
        data, offsets = to_bytes_and_offsets(strings)
        if np.diff(offsets).max(initial=0) <= _LEAF_BYTES:
            return pa.array(map(self._merge, strings.to_pylist()), pa.binary())
        midpoints = (offsets[:-1] + offsets[1:]) // 2
        halves = to_binary_array(
            data, np.insert(offsets, np.arange(1, len(offsets)), midpoints)
        ).dictionary_encode()
        encoded = self._reduce(halves.dictionary)
        indices = halves.indices.to_numpy()
        return self._join(encoded.take(indices[::2]), encoded.take(indices[1::2]))

    def _join(
        self, left: pa.Array, right: pa.Array, radius: int = _ID_BYTES
    ) -> pa.Array:
        """Join encodings by re-encoding a window around each boundary, doubling it until both edges are stable."""
        prefix = pc.binary_slice(left, 0, -radius)
        suffix = pc.binary_slice(right, radius, _END_SENTINEL)
        window = self._redone(
            _concat(
                pc.binary_slice(left, -radius, _END_SENTINEL),
                pc.binary_slice(right, 0, radius),
            )
        )
        joined = _concat(prefix, window, suffix)
        is_unstable = pc.or_(
            self._would_change(prefix, window), self._would_change(window, suffix)
        )
        if not is_unstable.true_count:
            return joined
        rejoined = self._join(
            left.filter(is_unstable), right.filter(is_unstable), 2 * radius
        )
        return pc.replace_with_mask(joined, is_unstable, rejoined)

    def _would_change(self, left: pa.Array, right: pa.Array) -> pa.Array:
        token_pairs = _concat(
            pc.binary_slice(left, -_ID_BYTES, _END_SENTINEL),
            pc.binary_slice(right, 0, _ID_BYTES),
        )
        return pc.not_equal(self._redone(token_pairs), token_pairs)

    def _redone(self, windows: pa.Array) -> pa.Array:
        windows = windows.dictionary_encode()
        reencoded = list(
            map(
                self._windows.__getitem__,
                windows.dictionary.to_numpy(zero_copy_only=False),
            )
        )
        return pa.array(reencoded, pa.binary()).take(windows.indices)

    def _redo(self, window: bytes) -> bytes:
        return self._merge(
            b"".join(
                [
                    self._spellings[token_id]
                    for token_id in struct.iter_unpack(_ID, window)
                ]
            )
        )

    def _merge(self, data: bytes) -> bytes:
        """Encode a leaf or window by repeatedly merging the lowest-ranked adjacent pair, leftmost first on ties."""
        size, get_rank = len(data), self._ranks.get
        # Doubly linked token boundaries: ends maps a start offset to its end (None mid-token); starts is the reverse.
        ends = [*range(1, size + 1), None]
        starts = [None, *range(size)]
        candidates = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(data[i : i + 2])) is not None
        ]
        heapify(candidates)
        while candidates:
            _, start, end = heappop(candidates)
            boundary = ends[start]
            if boundary is None or ends[boundary] != end:
                continue
            ends[start], ends[boundary], starts[end] = end, None, start
            for low, high in ((starts[start], end), (start, ends[end])):
                if (
                    low is not None
                    and high is not None
                    and (rank := get_rank(data[low:high])) is not None
                ):
                    heappush(candidates, (rank, low, high))
        tokens = (data[start:end] for start, end in enumerate(ends) if end is not None)
        return b"".join([struct.pack(_ID, get_rank(token)) for token in tokens])


class _BoundedCache(dict):
    """Memoization cache that stores only short keys and is cleared when full."""

    def __init__(self, compute: Callable[[bytes], bytes]):
        super().__init__()
        self._compute = compute

    def __missing__(self, key: bytes) -> bytes:
        value = self._compute(key)
        if len(key) <= _REMEMBERED_BYTES:
            if len(self) >= _REMEMBERED_WINDOWS:
                self.clear()
            self[key] = value
        return value


def _encode_batch(codec: Codec, texts: pa.Array) -> Iterable:
    ids = codec.encode(texts)
    return ids, pc.binary_length(ids).to_numpy() // _ID_BYTES


def _decode_batch(codec: Codec, ids: pa.Array) -> Iterable:
    return [list(map(codec.decode, ids.to_pylist()))]


def _concat(*parts: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(*parts, b"")
