"""Single-task subset-sum search: count the pairs and triples that sum to each target in a cell of bounded size.

Pair sums are sorted once and probed with each target minus each third item, so the work is quadratic. Subsets are
counted rather than enumerated: a pair is valid from the day of its later item until its earlier item expires, and a
cumulative sum over these start and end events gives the number of valid pairs for any sum and day.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Approximate number of pairs and lookups per chunk, which bounds the memory used by a search.
_CHUNK_SIZE = 200_000


class _Lots(NamedTuple):
    """Lots (items grouped by amount and day) or targets, sorted by ascending amount.

    Days are offsets from the start of the time block that contains all targets.
    """

    amounts: np.ndarray
    days: np.ndarray
    sizes: np.ndarray


def search_cells(
    batches: Iterator[pa.RecordBatch], max_age: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield the match count (``sightings``) per target and subset size for each shard of a cell.

    The matching lots are included when there are few matches. Across all cells, a pair is counted once and a triple is
    counted once per member.
    """
    for batch in batches:
        records = []
        metadata_rows = batch.select(
            ["group", "origin", "cell", "share", "shares"]
        ).to_pylist()
        for metadata, members in zip(metadata_rows, batch["members"], strict=True):
            group, origin, split_ids, shard, num_shards = metadata.values()
            inputs = (
                _Lots(*(field.to_numpy() for field in member.values.flatten()))
                for member in members
            )
            for (amount, day), subset_size, count, lots in _Cell(
                split_ids, *inputs, max_age
            ).search(shard, num_shards):
                parts = [(lot_amount, origin + lot_day) for lot_amount, lot_day in lots]
                row = group, origin + day, amount, subset_size, count, parts
                records.append(dict(zip(schema.names, row, strict=True)))
        yield pa.RecordBatch.from_pylist(records, schema)


class _Cell(NamedTuple):
    """A unit of the search, in which each pair combines an item from ``one`` with an item from ``other``.

    ``strips`` holds the split IDs of ``one``, ``other`` and ``third``. Equal IDs mean the inputs hold the same lots.
    """

    strips: list[int]
    one: _Lots
    other: _Lots
    third: _Lots
    targets: _Lots
    max_age: int

    def search(self, shard: int, num_shards: int) -> Iterator[tuple]:
        """Yield ``(target, subset size, match count, matching lots)`` for each target matched in this shard."""
        # Fall back to Python integers when counts could overflow int64.
        max_items = max(
            int(lots.sizes.sum()) for lots in (self.one, self.other, self.third)
        )
        pair_counts, triple_counts = np.zeros(
            (2, len(self.targets.amounts)), np.int64 if max_items**3 < 2**63 else object
        )
        third_lots = [[] for _ in pair_counts]
        for low, high in self._sum_ranges(shard, num_shards):
            count_pairs = self._pair_counts(low, high)
            if self.strips[2] == self.strips[0]:
                in_range = slice(*self.targets.amounts.searchsorted([low, high]))
                pair_counts[in_range] = count_pairs(
                    self.targets.amounts[in_range], self.targets.days[in_range]
                )
            target, lot, match_counts = self._sightings_of_three(
                count_pairs, low, high, triple_counts.dtype
            )
            np.add.at(triple_counts, target, match_counts)
            for i in np.flatnonzero(triple_counts[target] <= 3):
                third_lots[target[i]].append(lot[i])

        for target in np.flatnonzero(pair_counts + triple_counts):
            (key,) = _get_amounts_and_days(self.targets, [target])
            if pair_counts[target]:
                yield key, 2, int(pair_counts[target]), (
                    self._pair_adding_up_to(*key) if pair_counts[target] == 1 else []
                )
            else:
                yield key, 3, int(triple_counts[target]), _get_amounts_and_days(
                    self.third, third_lots[target]
                )

    def _sum_ranges(self, shard: int, num_shards: int) -> Iterator[tuple[int, int]]:
        """Bisect the range of pair sums into chunks and yield those that start in this shard's portion of the work."""

        def cost_below(limit: int) -> int:
            return int(
                self._partners_below(limit).sum() - self._thirds_leaving(limit).sum()
            )

        end = int(self.targets.amounts[-1]) + 1
        base, total = cost_below(1), cost_below(end)
        shard_start, shard_end = (
            base + (total - base + 1) * i // num_shards for i in (shard, shard + 1)
        )
        max_cost = _CHUNK_SIZE + 4 * (len(self.one.amounts) + len(self.targets.amounts))
        stack = [(1, end, base, total)]
        while stack:
            low, high, low_cost, high_cost = stack.pop()
            if high - low == 1 or (
                high_cost - low_cost <= max_cost
                and (high - low) * (self.max_age + 2) < 2**63
            ):
                yield from (
                    [(low, high)]
                    if shard_start <= low_cost < min(shard_end, high_cost)
                    else []
                )
            elif low_cost < shard_end and high_cost > max(shard_start, low_cost):
                mid = (low + high) // 2
                mid_cost = cost_below(mid)
                stack += [
                    (low, mid, low_cost, mid_cost),
                    (mid, high, mid_cost, high_cost),
                ]

    def _partners_below(self, limit: int) -> np.ndarray:
        """For each lot in ``one``, return the first index in ``other`` where the pair sum reaches ``limit``.

        Within the same split, the result is at least the lot's own index, so pairs are not counted twice.
        """
        ends = self.other.amounts.searchsorted(limit - self.one.amounts)
        return (
            np.maximum(ends, np.arange(len(ends)))
            if self.strips[0] == self.strips[1]
            else ends
        )

    def _thirds_leaving(self, min_remainder: int) -> np.ndarray:
        """For each target, count the lots in ``third`` that leave at least ``min_remainder`` when subtracted."""
        return self.third.amounts.searchsorted(
            self.targets.amounts - min_remainder, "right"
        )

    def _pair_counts(self, low: int, high: int):
        """Return a function that counts the valid item pairs for given sums in ``[low, high)`` on given days."""
        a, b = _expand_ranges(self._partners_below(low), self._partners_below(high))
        is_same_lot = (a == b) & (self.strips[0] == self.strips[1])
        combinations = (
            self.one.sizes[a] * (self.other.sizes[b] - is_same_lot) >> is_same_lot
        )
        sum_offsets = self.one.amounts[a] - low + self.other.amounts[b]
        days = (self.one.days[a], self.other.days[b])
        get_counts = self._counts_by_day(
            sum_offsets, np.maximum(*days), np.minimum(*days), combinations
        )
        return lambda sums, query_days: get_counts(sums - low, query_days)

    def _counts_by_day(
        self,
        keys: np.ndarray,
        max_days: np.ndarray,
        min_days: np.ndarray,
        weights: np.ndarray,
    ):
        starts = np.maximum(max_days, 0)
        ends = np.minimum(min_days, 0) + self.max_age + 1
        stride = self.max_age + 2
        is_valid = np.tile(starts < ends, 2)
        events = np.concatenate((keys * stride + starts, keys * stride + ends))[
            is_valid
        ]
        order = np.argsort(events)
        events, totals = events[order], np.append(
            0, np.cumsum(np.concatenate((weights, -weights))[is_valid][order])
        )
        return lambda query_keys, query_days: totals[
            events.searchsorted(query_keys * stride + query_days, "right")
        ]

    def _pairs_with(
        self,
        amounts: np.ndarray,
        lots: _Lots,
        sums: np.ndarray | int,
        days: np.ndarray | int,
    ) -> np.ndarray:
        """For each item amount, count the other items in ``lots`` that complete the given sum on the given day."""
        find_index = partial(np.searchsorted, lots.amounts[:-1])
        complement = sums - amounts
        get_counts = self._counts_by_day(
            find_index(lots.amounts), lots.days, lots.days, lots.sizes
        )
        indices = find_index(complement)
        is_self_pair = (complement == amounts) & (self.strips[0] == self.strips[1])
        return (
            get_counts(indices, days) * (lots.amounts[indices] == complement)
            - is_self_pair
        )

    def _sightings_of_three(
        self, count_pairs, low: int, high: int, kind: np.dtype
    ) -> tuple[np.ndarray, ...]:
        """Return target indices, third-lot indices and match counts for triples with a pair sum in ``[low, high)``."""
        target, lot = _expand_ranges(
            self._thirds_leaving(high), self._thirds_leaving(low)
        )
        age = self.targets.days[target] - self.third.days[lot]
        in_window = (age >= 0) & (age <= self.max_age)
        target, lot = target[in_window], lot[in_window]
        pairs = count_pairs(
            self.targets.amounts[target] - self.third.amounts[lot],
            self.targets.days[target],
        )
        target = target[pairs > 0]
        lot = lot[pairs > 0]
        pairs = pairs[pairs > 0]
        if len(pairs) and self.strips[2] in self.strips[:2]:
            # Exclude pairs that already contain the third item.
            amounts = self.third.amounts[lot]
            candidates = self.other if self.strips[2] == self.strips[0] else self.one
            pairs -= self._pairs_with(
                amounts,
                candidates,
                self.targets.amounts[target] - amounts,
                self.targets.days[target],
            )
        return (
            target[pairs > 0],
            lot[pairs > 0],
            (pairs.astype(kind) * self.third.sizes[lot].astype(kind))[pairs > 0],
        )

    def _pair_adding_up_to(self, amount: int, day: int) -> list[tuple[int, int]]:
        """Return the lots of the unique pair that sums to ``amount`` on ``day``."""
        matches = []
        for lots, candidates in ((self.one, self.other), (self.other, self.one)):
            counts = self._pairs_with(lots.amounts, candidates, amount, day)
            age = day - lots.days
            matches += _get_amounts_and_days(
                lots, np.flatnonzero((counts > 0) & (age >= 0) & (age <= self.max_age))
            )
        return matches


def _expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten the ranges ``[start, end)`` into parallel arrays of range indices and values."""
    lengths = ends - starts
    range_ids = np.repeat(np.arange(len(starts)), lengths)
    return range_ids, np.arange(len(range_ids)) + (ends - np.cumsum(lengths))[range_ids]


def _get_amounts_and_days(lots: _Lots, indices) -> list[tuple[int, int]]:
    return [(int(lots.amounts[i]), int(lots.days[i])) for i in indices]
