"""A compressed FM-index over numbered documents. All operations are vectorized over batches of queries."""

import numpy as np

from saldera.llm import bwt
from saldera.llm.arrays import lengths_to_offsets, invert_permutation, run_start_mask

_CODE_BITS = 32


class BitVector:
    """A packed bit vector that stores a cumulative popcount per 64-bit word for rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_through = np.cumsum(np.bitwise_count(self._words), dtype=np.int64)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_indices = positions >> 6
        bit_offsets = (positions & 63).view(np.uint64)
        return self._ones_through.take(word_indices) - np.bitwise_count(
            self._words.take(word_indices) >> bit_offsets
        )


class WaveletTree:
    """A symbol sequence that supports rank queries, stored within two bits per symbol of its entropy.

    Paths use Gilbert-Moore coding: the binary expansion of the midpoint of a symbol's cumulative frequency interval,
    truncated to the shortest prefix that distinguishes it from its neighbours, so frequent symbols have short paths.
    Each level is one bit vector. Every symbol from 0 to the largest must occur.
    """

    def __init__(self, symbols: np.ndarray):
        counts = np.bincount(symbols)
        self.smaller = lengths_to_offsets(counts)[:-1]
        codes = ((2 * self.smaller + counts) << (_CODE_BITS - 1)) // len(symbols)
        split_depths = _CODE_BITS + 1 - np.frexp(codes[1:] ^ codes[:-1])[1]
        self._depths = np.maximum(
            np.append(split_depths, 0), np.append(0, split_depths)
        ).astype(np.uint8)
        self.stored_bits = int(counts @ self._depths)
        self._levels = []
        # Each level stores all left children, then all right children. The alphabet is kept in the same node order.
        alphabet, node_starts = np.arange(len(counts)), np.zeros(len(counts), np.int64)
        for level in range(1, self._depths.max() + 1):
            paths = codes >> (_CODE_BITS - level)
            is_right, is_internal = (paths & 1).astype(bool), self._depths > level
            bits = BitVector(is_right.take(symbols))
            symbols, alphabet = (
                _partition_symbols(seq, (is_internal * (1 + is_right)).astype(np.int8))
                for seq in (symbols, alphabet)
            )
            child_starts = np.zeros_like(node_starts)
            run_offsets = lengths_to_offsets(counts[alphabet])[:-1] * run_start_mask(
                paths[alphabet]
            )
            child_starts[alphabet] = np.maximum.accumulate(run_offsets)
            left_masks = np.where(is_right, 0, -1)
            self._levels.append(
                (
                    bits,
                    left_masks,
                    child_starts - _child_offsets(bits, node_starts, left_masks),
                )
            )
            node_starts = child_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before each position in its column of ``positions``."""
        depths = self._depths[symbols]
        order = np.argsort(depths, kind="stable")
        finished_counts = np.cumsum(np.bincount(depths))[:-1]
        symbols = symbols[order].astype(np.int64)
        cursors = positions.take(order, axis=1)
        for num_finished, (bits, left_masks, shifts) in zip(
            finished_counts, self._levels, strict=False
        ):
            queries = symbols[num_finished:]
            offsets = cursors[:, num_finished:]
            np.add(
                _child_offsets(bits, offsets, left_masks.take(queries)),
                shifts.take(queries),
                out=offsets,
            )
        return cursors.take(invert_permutation(order), axis=1)


class RangeMinimum:
    """Range minimum queries backed by the minima of aligned power-of-two blocks."""

    def __init__(self, values: np.ndarray):
        self._levels = [values]
        while len(values) > 1:
            values = np.minimum(values[:-1:2], values[1::2])
            self._levels.append(values)

    def is_below(
        self, low: np.ndarray, high: np.ndarray, thresholds: np.ndarray
    ) -> np.ndarray:
        """Return whether each range ``[low, high)`` contains a value below its threshold."""
        found = np.zeros(len(low), bool)
        pending = np.arange(len(low))
        for minima in self._levels:
            is_active = (low < high) & ~found[pending]
            pending = pending[is_active]
            low = low[is_active]
            high = high[is_active]
            found[pending] = (
                np.minimum(minima[low], minima[high - 1]) < thresholds[pending]
            )
            low, high = (low + 1) // 2, high // 2
        return found


class FMIndex:
    """An FM-index over strings of the given ``lengths``, each belonging to the corresponding entry of ``doc_ids``.

    The alphabet of ``symbols`` must be contiguous from 0. The index stores the wavelet tree, each row's document id and
    the longest common prefix (LCP) array, but neither the text nor its suffix array.
    """

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray, doc_ids: np.ndarray):
        text = bwt.add_terminators(symbols, lengths)
        suffix_array, bwt_symbols = bwt.transform(text)
        self._rows = len(suffix_array)
        # Terminators are never searched for, so they all map to symbol 0.
        self._tree = WaveletTree(np.maximum(bwt_symbols - len(lengths) + 1, 0))
        self._documents = RangeMinimum(
            np.repeat(doc_ids.astype(np.int32), lengths + 1)[suffix_array]
        )
        self._common = np.concatenate(
            ([-1], _build_lcp_array(text, suffix_array), [-1]), dtype=np.int32
        )
        self._opens, self._closes = _nearest_smaller(self._common)

    def matching_statistics(
        self, symbols: np.ndarray, lengths: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match in an earlier document, starting at each position of the strings.

        Strings are scanned right to left, and each backward search step extends the match by one symbol. If no earlier
        document contains the extended match, the search falls back to the parent LCP interval and retries the step
        (Ohlebusch, Gog and Kügel, "Computing matching statistics and maximal exact matches on compressed full-text
        indexes", 2010).
        """
        statistics = np.zeros(len(symbols), np.int64)
        offsets = lengths_to_offsets(lengths)
        zeros = np.zeros(len(lengths), np.int64)
        state = np.stack(
            (zeros, zeros + self._rows, zeros, offsets[1:] - 1, offsets[:-1], doc_ids)
        )
        state = state.compress(lengths > 0, axis=1)
        while state.size:
            interval, (match_length, position, start, doc_id) = state[:2], state[2:]
            query_symbols = symbols[position] + 1
            next_interval = self._tree.smaller[query_symbols] + self._tree.rank(
                query_symbols, interval
            )
            can_extend = self._documents.is_below(*next_interval, doc_id)
            retry_indices = np.flatnonzero(~can_extend & (match_length > 0))
            np.copyto(interval, next_interval, where=can_extend)
            match_length += can_extend
            statistics[position] = match_length

            low, high = interval[:, retry_indices]
            boundary = np.where(self._common[low] >= self._common[high], low, high)
            state[:3, retry_indices] = (
                self._opens[boundary],
                self._closes[boundary],
                self._common[boundary],
            )
            position -= 1
            position[retry_indices] += 1
            state = state.compress(position >= start, axis=1)
        return statistics


def _partition_symbols(symbols: np.ndarray, side_by_symbol: np.ndarray) -> np.ndarray:
    """Stably partition the symbols into side 1 followed by side 2, dropping the rest."""
    sides = side_by_symbol.take(symbols)
    return symbols.take(
        np.concatenate((np.flatnonzero(sides == 1), np.flatnonzero(sides == 2)))
    )


def _child_offsets(
    bits: BitVector, positions: np.ndarray, left_masks: np.ndarray
) -> np.ndarray:
    """Return ``rank1`` at each position, or ``rank0 - 1`` where ``left_masks`` is -1, without branching."""
    return (bits.rank(positions) ^ left_masks) + (positions & left_masks)


def _build_lcp_array(text: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    lcp = np.zeros(len(suffix_array) - 1, np.int32)
    rows = np.arange(len(lcp))
    left = suffix_array[:-1]
    right = suffix_array[1:]
    while len(rows):
        matching = np.flatnonzero(text[left] == text[right])
        rows = rows[matching]
        left = left[matching] + 1
        right = right[matching] + 1
        lcp[rows] += 1
    return lcp


def _nearest_smaller(values: np.ndarray) -> np.ndarray:
    """Return the indices of each element's previous and next smaller values. The first and last values must be -1."""
    nearest = np.zeros((2, len(values)), np.int32)
    positions = np.arange(len(values), dtype=np.int32)
    for value in range(values.max(), -1, -1):
        # Once the maxima are removed, their remaining neighbours on both sides are strictly smaller.
        is_smaller = values < value
        max_indices = np.flatnonzero(~is_smaller)
        max_positions = positions[max_indices]
        gaps = max_indices - np.arange(len(max_indices))
        positions = positions[is_smaller]
        values = values[is_smaller]
        nearest[0, max_positions], nearest[1, max_positions] = (
            positions[gaps - 1],
            positions[gaps],
        )
    return nearest
