"""Split texts into segments so that identical windows always fall in segments with the same anchor.

A window's anchor is its n-gram with the smallest hash, taking the leftmost on ties. The anchor depends only on the
window's content, and adjacent windows usually share it (Schleimer, Wilkerson and Aiken, "Winnowing", 2003).
A segment is a run of consecutive windows with the same anchor, so every window belongs to exactly one segment.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from saldera.llm.arrays import HASH_MULTIPLIER, to_bytes_and_offsets, run_start_mask

# Windows are hashed in blocks that fit in the CPU cache.
_BLOCK_SIZE = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")


class Units(NamedTuple):
    """Texts concatenated into a single sequence of units (bytes or words)."""

    symbols: np.ndarray
    """Integer symbol for each unit. Identical units have the same symbol."""
    bounds: np.ndarray
    """Start offset of each text in the sequence, followed by the total number of units."""
    spelled: Callable[[np.ndarray, np.ndarray], list[bytes]]
    """Serialises each start/end range to bytes that are equal if and only if the units are equal."""


class Segments(NamedTuple):
    """Each segment's text index, range in the unit sequence, anchor hash and anchor offset within the segment."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    lead: np.ndarray


def byte_units(texts: pa.Array) -> Units:
    """Convert binary texts to a sequence of byte units."""
    data, bounds = to_bytes_and_offsets(texts)
    return Units(data, bounds, partial(_slices, data.tobytes()))


def word_units(texts: pa.Array) -> Units:
    """Split texts into word units on ASCII whitespace. Word ranges are serialised with single spaces."""
    data, bounds = to_bytes_and_offsets(texts)
    # Separate the texts with spaces and pad the end so that an 8-byte read from any word start stays in bounds.
    padded = b" ".join([b"", *_slices(data.data, bounds[:-1], bounds[1:]), b" " * 8])
    data = np.frombuffer(padded, np.uint8)
    is_space = (data == ord(" ")) | (
        data - np.uint8(ord("\t")) <= ord("\r") - ord("\t")
    )
    word_bounds = np.flatnonzero(run_start_mask(is_space))[1:]
    starts, ends = word_bounds[::2], word_bounds[1::2]

    # The first eight bytes, last eight bytes and length are enough to distinguish most words.
    uint64_view = np.ndarray(len(data) - 7, "<u8", padded, strides=1)
    lengths = ends - starts
    symbols = (
        uint64_view[starts] & _BYTE_PREFIX_MASKS.take(lengths, mode="clip")
    ) * HASH_MULTIPLIER + lengths.view(np.uint64)
    over_8_bytes = np.flatnonzero(lengths > 8)
    symbols[over_8_bytes] ^= uint64_view[ends[over_8_bytes] - 8]
    over_16_bytes = over_8_bytes[lengths[over_8_bytes] > 16]
    hashes = map(
        xxhash.xxh3_64_intdigest,
        _slices(padded, starts[over_16_bytes], ends[over_16_bytes]),
    )
    symbols[over_16_bytes] = np.fromiter(hashes, np.uint64)
    symbols ^= symbols >> np.uint64(32)

    def serialize_ranges(
        range_starts: np.ndarray, range_ends: np.ndarray
    ) -> list[bytes]:
        segments = _slices(
            padded.translate(_WHITESPACE_TO_SPACE),
            starts[range_starts],
            ends[range_ends - 1],
        )
        return [
            b" ".join(segment.split()) if segment.find(b"  ") > 0 else segment
            for segment in segments
        ]

    return Units(
        symbols,
        np.searchsorted(starts, bounds + np.arange(len(bounds))),
        serialize_ranges,
    )


def winnow(units: Units, window: int, ngram_size: int) -> Segments:
    """Split all texts into segments, using windows of ``window`` units and anchors of ``ngram_size`` units."""
    n_windows = len(units.symbols) - window + 1
    if n_windows <= 0:
        return Segments(*np.empty((len(Segments._fields), 0), np.int64))
    block_runs = (
        _find_anchor_runs(units.symbols, block_start, window, ngram_size)
        for block_start in range(0, n_windows, _BLOCK_SIZE)
    )
    run_starts, anchor_positions, hashes = map(
        np.concatenate, zip(*block_runs, strict=True)
    )
    is_new_anchor = run_start_mask(anchor_positions)
    run_starts = run_starts[is_new_anchor]
    anchor_positions = anchor_positions[is_new_anchor]
    hashes = hashes[is_new_anchor]

    # Runs can cross text boundaries, so trim them to the windows contained in a single text.
    starts = np.sort(
        np.concatenate((run_starts, units.bounds[units.bounds < n_windows]))
    )
    text_ids = np.searchsorted(units.bounds, starts, "right") - 1
    is_valid = run_start_mask(starts) & (starts + window <= units.bounds[text_ids + 1])
    starts = starts[is_valid]
    text_ids = text_ids[is_valid]
    run_ids = np.searchsorted(run_starts, starts, "right") - 1
    ends = np.minimum(
        np.append(run_starts, n_windows)[run_ids + 1] - 1 + window,
        units.bounds[text_ids + 1],
    )
    return Segments(
        text_ids,
        starts,
        ends,
        hashes[run_ids].view(np.int64),
        anchor_positions[run_ids] - starts,
    )


def _slices(data: bytes | memoryview, starts: np.ndarray, ends: np.ndarray) -> list:
    return [
        data[start:end]
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    ]


def _find_anchor_runs(
    symbols: np.ndarray, block_start: int, window: int, ngram_size: int
) -> tuple[np.ndarray, ...]:
    """Return the window positions in a block where the anchor changes, with each new anchor's position and hash."""
    hashes = (
        symbols[block_start : block_start + _BLOCK_SIZE + window - 1].astype(np.uint64)
        * HASH_MULTIPLIER
    )
    for level, shift in enumerate(_doubling_shifts(ngram_size)):
        hashes = (
            hashes[:-shift] * np.uint64(pow(int(HASH_MULTIPLIER), 3**level, 2**64))
            + hashes[shift:]
        )
    rolling_min = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    for shift in _doubling_shifts(window - ngram_size + 1):
        rolling_min = np.minimum(rolling_min[:-shift], rolling_min[shift:])
    run_starts = np.flatnonzero(run_start_mask(rolling_min))
    anchor_positions = (rolling_min[run_starts] & _POSITION_MASK).astype(np.int64)
    return (
        run_starts + block_start,
        anchor_positions + block_start,
        hashes[anchor_positions],
    )


def _doubling_shifts(width: int) -> Iterator[int]:
    """Yield the shifts needed to build a rolling aggregate over ``width`` units by repeated doubling."""
    covered = 1
    while covered < width:
        yield (shift := min(covered, width - covered))
        covered += shift
