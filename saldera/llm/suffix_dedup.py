"""Remove long byte strings that occur more than once, by merging Burrows-Wheeler transforms.

Text is sharded as described in :mod:`saldera.llm.repeats`. Each BWT symbol is an 8-byte block aligned to the segment's
anchor. Identical windows have the same anchor offset, so they split into the same blocks: whole symbols cover all but
eight bytes of a window, and the remainder is a suffix of the preceding symbol plus a prefix of the following one. This
cuts the number of suffixes and merge passes by a factor of eight while keeping matches byte-exact. If a minimum length
in words is also given, a second search uses words as symbols.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldera.llm import bwt
from saldera.llm.arrays import (
    lengths_to_offsets,
    to_bytes_and_offsets,
    lengths_to_sequence_ids,
    run_start_mask,
)
from saldera.llm.repeats import SHARD_BYTES, Matches, SearchSpec, remove_repeats
from saldera.llm.winnowing import byte_units, word_units

BLOCK = 8
# Maximum number of suffixes sorted in one batch. A batch may exceed this by up to one segment.
_SORTED_SYMBOLS = 1 << 14
_IS_SPACE = bytes(bytes([byte]).isspace() for byte in range(256))


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 400,
    shard_bytes: int = SHARD_BYTES,
    min_words: int | None = None,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs at another position in any document.

    All occurrences are removed, including overlapping ones and those within a single document, so duplicate rows are
    all emptied. Adds ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed spans), ``kept_bytes`` and ``kept_text``,
    which drops partial characters at span boundaries. Null and empty texts, and those shorter than ``min_bytes``, have
    nothing removed. ``doc_id`` may be null or non-unique. ``min_bytes`` must be a multiple of 8. ``shard_bytes``
    controls memory use per task and does not affect the result.

    If ``min_words`` is set, every repeated run of that many words is also removed regardless of its length in bytes,
    along with the whitespace between adjacent removed words. Words are split on any run of ASCII whitespace. Both rules
    are evaluated on the original text, and ``n_removed_by_words`` counts the bytes removed only by the word rule.
    ``n_spans_by_bytes`` and ``kept_by_bytes`` are the values of ``n_spans`` and ``kept_bytes`` without the word rule.
    """
    if min_bytes < 2 * BLOCK or min_bytes % BLOCK:
        raise ValueError(
            f"min_bytes must be a multiple of {BLOCK}, and at least {2 * BLOCK}"
        )
    if min_words is not None and min_words < 1:
        raise ValueError("min_words must be positive")
    result_schema = "n_bytes bigint, n_removed bigint, n_spans bigint, kept_bytes binary, kept_text string"
    byte_search = SearchSpec(
        min_bytes,
        byte_units,
        _find_repeated_byte_windows,
        within_texts=True,
        shard_bytes=shard_bytes,
    )
    if min_words is None:
        return remove_repeats(
            docs, docs, [byte_search], _remove_byte_spans, result_schema
        )
    word_search = SearchSpec(
        min_words,
        word_units,
        _find_repeated_word_windows,
        within_texts=True,
        shard_bytes=shard_bytes,
    )
    result_schema += (
        ", n_removed_by_words bigint, n_spans_by_bytes bigint, kept_by_bytes binary"
    )
    deduplicated = remove_repeats(
        docs,
        docs,
        [byte_search, word_search],
        _remove_byte_and_word_spans,
        result_schema,
    )
    return deduplicated.withColumn(
        "kept_by_bytes", F.coalesce("kept_by_bytes", "kept_bytes")
    )


def _remove_byte_spans(text: bytes, gaps: list[slice]) -> tuple:
    parts = [text[gap] for gap in gaps]
    kept_bytes = b"".join(parts)
    kept_text = "".join(part.decode(errors="ignore") for part in parts)
    return len(text), len(text) - len(kept_bytes), len(gaps) - 1, kept_bytes, kept_text


def _remove_byte_and_word_spans(
    text: bytes, byte_gaps: list[slice], word_gaps: list[slice]
) -> tuple:
    gaps = (
        _intersect_gaps(text, byte_gaps, word_gaps) if len(word_gaps) > 1 else byte_gaps
    )
    kept_by_bytes = b"".join(text[gap] for gap in byte_gaps)
    n_removed_by_words = len(kept_by_bytes) - sum(len(text[gap]) for gap in gaps)
    # The word rule usually removes nothing extra. Return null in that case to avoid sending the JVM another copy.
    return (
        *_remove_byte_spans(text, gaps),
        n_removed_by_words,
        len(byte_gaps) - 1,
        kept_by_bytes if n_removed_by_words else None,
    )


def _intersect_gaps(
    text: bytes, byte_gaps: list[slice], word_gaps: list[slice]
) -> list[slice]:
    """Return the byte slices not covered by any repeated byte span or word span."""
    is_space = np.frombuffer((b" " + text + b" ").translate(_IS_SPACE), bool)
    word_starts, word_ends = (
        np.flatnonzero(is_space[1:] != is_space[:-1]).reshape(-1, 2).T
    )
    spans = [
        (prev_gap.stop, next_gap.start) for prev_gap, next_gap in pairwise(byte_gaps)
    ]
    spans += [
        (word_starts[prev_gap.stop], word_ends[next_gap.start - 1])
        for prev_gap, next_gap in pairwise(word_gaps)
    ]
    gaps, max_end = [], 0
    for start, end in sorted(spans):
        if start > max_end or not gaps:
            gaps.append(slice(max_end, start))
        max_end = max(max_end, end)
    return [*gaps, slice(max_end, None)]


def _find_repeated_byte_windows(shard: pa.RecordBatch, window: int) -> Matches:
    """Find runs of byte windows that occur more than once in a shard, weighting each variant by its copy count."""
    byte_lengths = np.diff(to_bytes_and_offsets(shard["text"])[1])
    left_pads = -shard["lead"].to_numpy() % BLOCK
    block_counts = (left_pads + byte_lengths + BLOCK - 1) // BLOCK
    layout = zip(
        shard["text"].to_pylist(),
        left_pads.tolist(),
        block_counts.tolist(),
        strict=True,
    )
    padded = b"".join(
        (bytes(left_pad) + text).ljust(BLOCK * n_blocks, b"\0")
        for text, left_pad, n_blocks in layout
    )
    blocks = np.frombuffer(padded, "<u8")
    collection = bwt.add_terminators(
        np.unique(blocks, return_inverse=True)[1], block_counts
    )
    blocks = np.insert(blocks, np.cumsum(block_counts), 0)
    bounds = lengths_to_offsets(block_counts + 1)
    sequence_ids = lengths_to_sequence_ids(block_counts + 1)

    depth = window // BLOCK - 1
    suffix_array = _build_merged_suffix_array(collection, bounds, depth)
    copies = shard["copies"].to_numpy()[sequence_ids]
    interval_starts = suffix_array.common < depth
    is_repeated = _duplicate_group_mask(interval_starts, copies[suffix_array.positions])
    positions = suffix_array.positions[is_repeated]
    intervals = np.cumsum(interval_starts)[is_repeated]

    # Each suffix in a repeated interval represents the windows that start up to seven bytes before it.
    text_starts = BLOCK * bounds[:-1] + left_pads
    offsets = BLOCK * positions - text_starts[sequence_ids[positions]]
    max_offsets = byte_lengths[sequence_ids[positions]] - window
    starts = []
    for shift in range(BLOCK):
        in_bounds = (offsets >= shift) & (offsets - shift <= max_offsets)
        candidates = positions[in_bounds]
        interval_ids = intervals[in_bounds]
        trailing_mask = np.uint64((1 << 8 * (BLOCK - shift)) - 1)
        edge_bytes = (
            blocks[candidates - 1] & ~trailing_mask
            | blocks[candidates + depth] & trailing_mask
        )
        order = np.lexsort((edge_bytes, interval_ids))
        candidates = candidates[order]
        starts.append(
            BLOCK
            * candidates[
                _duplicate_group_mask(
                    run_start_mask(interval_ids[order], edge_bytes[order]),
                    copies[candidates],
                )
            ]
            - shift
        )

    starts = np.sort(np.concatenate(starts))
    run_starts = np.flatnonzero(run_start_mask(starts - np.arange(len(starts))))
    variants = sequence_ids[starts[run_starts] // BLOCK]
    match_starts = starts[run_starts] - text_starts[variants]
    return Matches(
        variants,
        match_starts,
        match_starts + np.diff(run_starts, append=len(starts)) - 1 + window,
    )


def _find_repeated_word_windows(shard: pa.RecordBatch, window: int) -> Matches:
    """Find runs of repeated word windows, as :func:`_find_repeated_byte_windows` does for bytes."""
    words = pc.split_pattern(shard["text"], " ")
    symbols = words.flatten().dictionary_encode().indices.to_numpy()
    lengths = pc.list_value_length(words).to_numpy()
    bounds = lengths_to_offsets(lengths + 1)
    sequence_ids = lengths_to_sequence_ids(lengths + 1)
    suffix_array = _build_merged_suffix_array(
        bwt.add_terminators(symbols, lengths), bounds, window
    )
    copies = shard["copies"].to_numpy()[sequence_ids]
    starts = np.sort(
        suffix_array.positions[
            _duplicate_group_mask(
                suffix_array.common < window, copies[suffix_array.positions]
            )
        ]
    )
    starts = starts[starts + window < bounds[sequence_ids[starts] + 1]]

    run_starts = np.flatnonzero(run_start_mask(starts - np.arange(len(starts))))
    variants = sequence_ids[starts[run_starts]]
    match_starts = starts[run_starts] - bounds[variants]
    return Matches(
        variants,
        match_starts,
        match_starts + np.diff(run_starts, append=len(starts)) - 1 + window,
    )


def _build_merged_suffix_array(
    collection: np.ndarray, bounds: np.ndarray, depth: int
) -> bwt.MergedSuffixArray:
    """Build a suffix array for the strings delimited by ``bounds``, sorted by the first ``depth`` symbols."""
    batch_starts = bounds[:-1][run_start_mask(bounds[:-1] // _SORTED_SYMBOLS)]
    return bwt.merge(
        [bwt.transform(batch) for batch in np.split(collection, batch_starts[1:])],
        depth,
    )


def _duplicate_group_mask(group_starts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return a mask of the rows whose group has a total weight of at least two."""
    group_ids = np.cumsum(group_starts)
    return np.bincount(group_ids, weights)[group_ids] >= 2
