"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Fibonacci hashing multiplier (2**64 / golden ratio): an odd constant that mixes the input into the high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def lengths_to_sequence_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is True for the first row and wherever any key differs from the previous row."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return is_run_start


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Stably argsort non-negative integers. For speed, key and index are packed into one int64 when they fit."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    packed = keys.astype(np.int64) << index_bits | np.arange(len(keys))
    packed.sort()
    return packed & ((1 << index_bits) - 1)


def invert_permutation(permutation: np.ndarray) -> np.ndarray:
    """Return the inverse permutation, which maps each element to its position."""
    inverse = np.empty_like(permutation)
    inverse[permutation] = np.arange(len(permutation))
    return inverse


def hash_to_buckets(codes: np.ndarray, feature_type: int, bits: int) -> np.ndarray:
    """Hash feature codes into ``2**bits`` buckets, salted by ``feature_type``."""
    hashes = (
        codes.astype(np.uint64) * HASH_MULTIPLIER ^ np.uint64(feature_type << 32)
    ) * HASH_MULTIPLIER
    return (hashes >> np.uint64(64 - bits)).astype(np.int32)


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary array. The array must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a data buffer and offsets without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def iter_chunk_slices(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Yield slices of consecutive whole texts, each exceeding ``chunk_bytes`` by at most one text."""
    offsets = to_bytes_and_offsets(texts)[1][:-1]
    chunk_starts = np.flatnonzero(run_start_mask(offsets // chunk_bytes)).tolist()
    return (slice(start, end) for start, end in pairwise([*chunk_starts, len(texts)]))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split on whitespace and return the vocabulary, plus the vocabulary index and text index of each word in order."""
    word_lists = pc.utf8_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    word_ids = words.indices.to_numpy()
    text_ids = pc.list_parent_indices(word_lists).to_numpy()
    is_word = (pc.binary_length(words.dictionary).to_numpy() > 0)[word_ids]
    return words.dictionary, word_ids[is_word], text_ids[is_word]
