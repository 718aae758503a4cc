"""Construction and merging of Burrows-Wheeler transforms (BWTs) of string collections.

A collection is a flat array of integer symbols in which each string ends with a unique terminator, so common prefixes
never cross string boundaries.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from saldera.llm.arrays import (
    lengths_to_offsets,
    invert_permutation,
    run_start_mask,
    stable_argsort,
)


class BurrowsWheelerTransform(NamedTuple):
    """Suffix array and BWT: the start position and preceding symbol of each suffix, in sorted order."""

    positions: np.ndarray
    preceding: np.ndarray


class MergedSuffixArray(NamedTuple):
    """Suffix array over all shards, with the longest common prefix (LCP) length of each row and its predecessor."""

    positions: np.ndarray
    common: np.ndarray


def add_terminators(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Build a collection by terminating each string with its index. Symbols are shifted so terminators sort first."""
    return np.insert(
        symbols.astype(np.int64) + len(lengths),
        np.cumsum(lengths),
        np.arange(len(lengths)),
    )


def transform(collection: np.ndarray) -> BurrowsWheelerTransform:
    """Compute the suffix array and BWT using prefix doubling."""
    keys, prefix_len = collection, 1
    while True:
        order = stable_argsort(keys)
        is_run_start = run_start_mask(keys[order])
        if is_run_start.all():
            return BurrowsWheelerTransform(order, collection[order - 1])
        ranks = np.empty_like(order)
        ranks[order] = np.cumsum(is_run_start)
        keys = ranks * (len(ranks) + 1)
        keys[:-prefix_len] += ranks[prefix_len:]
        prefix_len *= 2


def merge(shards: Sequence[BurrowsWheelerTransform], depth: int) -> MergedSuffixArray:
    """Merge per-shard BWTs into one suffix array sorted by the first ``depth`` symbols.

    Suffixes are not compared again. Each pass bucket-sorts the current interleave by preceding symbol, extending the
    sorted prefix by one symbol (Holt and McMillan, "Merging of multi-string BWTs with applications", 2014).
    Rows with equal prefixes form a block, and the pass that splits two adjacent rows determines their LCP length,
    capped at ``depth`` (Egidi and Manzini, "Lightweight BWT and LCP merging via the Gap algorithm", 2017).
    Singleton blocks are already in their final position, so later passes skip them. Returned positions are offsets
    into the concatenation of the shards' collections.
    """
    offsets = lengths_to_offsets([len(shard.positions) for shard in shards])
    shard_bases = list(zip(shards, offsets, strict=False))
    preceding = np.concatenate([shard.preceding for shard in shards])
    # Psi and LF mappings: the rows in the same shard whose suffixes start one symbol later and earlier, respectively.
    psi = np.concatenate(
        [stable_argsort(shard.preceding) + base for shard, base in shard_bases]
    )
    lf = invert_permutation(psi)

    interleave, ranks, active = np.tile(np.arange(offsets[-1]), (3, 1))
    blocks, lcp = np.zeros((2, offsets[-1]), np.int32)
    bucket_order = stable_argsort(preceding)
    # One bucket per symbol, with keys spaced so that a rank or block ID can be added without collisions.
    bucket_keys = np.cumsum(run_start_mask(preceding[bucket_order])) * offsets[-1]
    for _ in range(depth):
        rows = lf[interleave[bucket_order]]
        interleave[active], ranks[rows] = rows, active
        is_block_start = run_start_mask(bucket_keys + blocks[bucket_order])
        if is_block_start.all():
            break
        blocks[active] = np.maximum.accumulate(active * is_block_start)
        lcp[active] += ~is_block_start
        tied = np.flatnonzero(~(is_block_start & np.roll(is_block_start, -1)))
        active = active[tied]
        bucket_keys = bucket_keys[tied]
        bucket_order = np.sort(bucket_keys + ranks[psi[rows[tied]]]) - bucket_keys
    return MergedSuffixArray(
        np.concatenate([shard.positions + base for shard, base in shard_bases])[
            interleave
        ],
        lcp,
    )
