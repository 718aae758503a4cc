"""Assemble the physical lines of a file split into records, within the task that reads the split.

Input batches contain ``file_id``, ``split_start``, ``starts_inside`` and ``ends_inside`` (whether the split starts or
ends inside a quoted field), and each line's ``text`` and ``marks`` (quote flags).
"""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Quote bit flags, in order: the line has an unpaired quote; it leaves a field open if it starts a record; it closes an
# open field; it leaves another field open after closing one.
UNPAIRED, OPENS, CLOSES, REOPENS = 1, 2, 4, 8

SPLIT_SUMMARY_SCHEMA = pa.schema(
    {
        "file_id": pa.string(),
        "split_start": pa.int64(),
        # Whether the split's first unpaired quote closes a field, and whether the split ends inside a quoted field
        # if it starts outside or inside one.
        **dict.fromkeys(("closes", "if_outside", "if_inside"), pa.bool_()),
        # Counts for the split's complete, non-empty records, and the first such record.
        **dict.fromkeys(("records", "unclosed_quotes", "record_no"), pa.int64()),
        "record_text": pa.string(),
        # Fragments of records that continue from the previous split (head) or into the next one (tail).
        "head": pa.string(),
        "tail_no": pa.int64(),
        "tail": pa.string(),
    }
)
_SPLIT_COLUMNS = ("file_id", "split_start", "starts_inside", "ends_inside")
_BATCH_ROWS = 10_000


class _Split(NamedTuple):
    file_id: str
    start: int
    starts_inside: bool
    ends_inside: bool
    lines: pa.Array
    marks: np.ndarray


def survey_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one summary row per split, matching ``SPLIT_SUMMARY_SCHEMA``."""
    for split in _iter_splits(batches):
        record_numbers, texts, is_record, unclosed_count = _parse_split(split)
        quote_flags = split.marks[split.marks > 0]
        first_idx = np.flatnonzero(is_record)[:1]
        last_idx = len(texts) - 1
        has_tail = split.ends_inside and not (split.starts_inside and last_idx == 0)
        summary = {
            "file_id": [split.file_id],
            "split_start": [split.start],
            "closes": quote_flags[:1] & CLOSES > 0,
            "if_outside": _find_continuation_lines(
                split.marks, starts_inside=False, ends_inside=True
            )[0][-1:],
            "if_inside": _find_continuation_lines(
                split.marks, starts_inside=True, ends_inside=True
            )[0][-1:],
            "records": [is_record.sum()],
            "unclosed_quotes": [unclosed_count],
            "record_no": record_numbers[first_idx],
            "record_text": texts.take(first_idx),
            "head": texts.take([0]) if split.starts_inside else [],
            "tail_no": record_numbers[last_idx:] if has_tail else [],
            "tail": texts.take([last_idx]) if has_tail else [],
        }
        yield pa.record_batch(
            {name: value if len(value) else [None] for name, value in summary.items()},
            schema=SPLIT_SUMMARY_SCHEMA,
        )


def whole_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the non-empty records that do not cross a split boundary."""
    for split in _iter_splits(batches):
        record_numbers, texts, is_record, _ = _parse_split(split)
        for indices in np.array_split(
            np.flatnonzero(is_record), len(texts) // _BATCH_ROWS + 1
        ):
            file_ids = pa.repeat(split.file_id, len(indices))
            yield pa.record_batch(
                {
                    "file_id": file_ids,
                    "record_no": record_numbers[indices],
                    "record_text": texts.take(indices),
                }
            )


def _iter_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[_Split]:
    def iter_chunks() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            file_ids = batch["file_id"]
            offsets = batch["split_start"]
            is_boundary = pc.or_(
                pc.not_equal(file_ids[1:], file_ids[:-1]),
                pc.not_equal(offsets[1:], offsets[:-1]),
            )
            for start, end in pairwise(
                [
                    0,
                    *(pc.indices_nonzero(is_boundary).to_numpy() + 1).tolist(),
                    len(batch),
                ]
            ):
                split_key = (batch[name][start].as_py() for name in _SPLIT_COLUMNS)
                yield tuple(split_key), batch.select(["text", "marks"]).take(
                    np.arange(start, end)
                )

    for split_key, chunks in groupby(iter_chunks(), key=itemgetter(0)):
        lines = pa.concat_batches([chunk for _, chunk in chunks])
        yield _Split(*split_key, lines["text"], lines["marks"].to_numpy())


def _parse_split(split: _Split) -> tuple[np.ndarray, pa.Array, np.ndarray, int]:
    """Assemble a split's lines into records and boundary fragments.

    Returns their record numbers, their text, a mask of the complete non-empty records, and the unclosed quote count.
    """
    is_continuation, unclosed_count = _find_continuation_lines(
        split.marks, split.starts_inside, split.ends_inside
    )
    is_continuation[[0, -1]] = False
    offsets = np.flatnonzero(~is_continuation)
    texts = (
        pc.binary_join(pa.ListArray.from_arrays(offsets, split.lines), "\n")
        if is_continuation.any()
        else split.lines
    )
    is_record = ~pc.or_(pc.equal(texts, ""), pc.equal(texts, "\r")).to_numpy(
        zero_copy_only=False
    )
    is_record[0] &= not split.starts_inside
    is_record[-1] &= not split.ends_inside
    # A split's line count is less than twice its size in bytes, so record numbers increase across the whole file.
    return 2 * split.start + offsets[:-1], texts, is_record, unclosed_count


def _find_continuation_lines(
    flags: np.ndarray, starts_inside: bool, ends_inside: bool
) -> tuple[np.ndarray, int]:
    """Return a mask of continuation lines, including the next split's first line, and the unclosed quote count."""
    flags = np.concatenate(
        (
            [OPENS if starts_inside else UNPAIRED],
            flags,
            [CLOSES if ends_inside else UNPAIRED],
        )
    )
    flagged_lines = np.flatnonzero(flags)
    is_continuation = np.zeros(len(flags), bool)
    unclosed_count = 0
    for i in np.flatnonzero(flags[flagged_lines] & (OPENS | REOPENS)):
        line_idx, next_flagged_idx = flagged_lines[i : i + 2]
        if flags[line_idx] & (REOPENS if is_continuation[line_idx] else OPENS):
            if flags[next_flagged_idx] & CLOSES:
                is_continuation[line_idx + 1 : next_flagged_idx + 1] = True
            else:
                unclosed_count += 1
    return is_continuation[1:], unclosed_count
