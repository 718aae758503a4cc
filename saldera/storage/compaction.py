"""Compaction of small files left by repeated appends. Readers see the same rows before, during and after it."""

import math
from collections.abc import Iterable
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldera.session import ObservedMetrics
from saldera.storage.files import Folder
from saldera.storage.warehouse import Warehouse

TARGET_FILE_BYTES = 128 * 1024 * 1024


class CompactionMismatchError(RuntimeError):
    """The control totals of the merged files differ from those of the source files, so the merge was not committed."""


class CompactionResult(NamedTuple):
    """The number of data files in the table before and after compaction."""

    files_before: int
    files_after: int


def compact_files(
    warehouse: Warehouse,
    name: str,
    target_bytes: int = TARGET_FILE_BYTES,
    control_column: str | None = None,
) -> CompactionResult:
    """Merge a table's files smaller than a quarter of ``target_bytes`` into files of about ``target_bytes``.

    The merged files are read back and committed only if their row count and sum of ``control_column`` match the source.
    At most one small file remains, so compacting again is a no-op. Part names are not preserved, so do not compact a
    table while a write may still be retried under one of those names.
    """
    threshold_bytes, files = target_bytes // 4, _file_sizes(warehouse, name)
    files_before, max_files = len(files), len(files)
    while (
        len(
            small_files := {
                key: size for key, size in files.items() if size < threshold_bytes
            }
        )
        > 1
    ):
        max_files = max(
            1, min(max_files - 1, round(sum(small_files.values()) / target_bytes))
        )
        _merge_files(
            warehouse,
            name,
            small_files,
            files.keys() - small_files.keys(),
            max_files,
            control_column,
        )
        files = _file_sizes(warehouse, name)
    return CompactionResult(files_before, len(files))


def select_parts_to_merge(
    warehouse: Warehouse,
    name: str,
    candidates: Iterable[str],
    threshold_bytes: float = math.inf,
) -> list[str]:
    """Select as many of the smallest parts as possible such that the largest is no larger than the rest combined.

    Merging them at least doubles the size of the part containing each row, which limits write amplification.
    """
    folders = warehouse.parts(name)
    parts_by_size = sorted(
        (Folder(warehouse.spark, folders[part]).total_bytes(), part)
        for part in candidates
    )
    sizes = [size for size, _ in parts_by_size if size < threshold_bytes]
    valid_counts = [
        count
        for count, total in enumerate(accumulate(sizes), 1)
        if 2 * sizes[count - 1] <= total
    ]
    return [part for _, part in parts_by_size[: max(valid_counts, default=0)]]


def merge_parts(
    warehouse: Warehouse, name: str, parts: list[str], merged_part: str
) -> None:
    """Merge ``parts`` into a single part named ``merged_part``."""
    if len(parts) > 1:
        warehouse.rewrite(
            name, warehouse.read(name, parts).hint("rebalance"), parts, merged_part
        )


def _file_sizes(warehouse: Warehouse, name: str) -> dict[tuple[str, str], int]:
    """Return the size of each data file, keyed by ``(part, path)``."""
    listings = {
        part: Folder(warehouse.spark, path).file_sizes()
        for part, path in warehouse.parts(name).items()
    }
    return {
        (part, path): size
        for part, listing in listings.items()
        for path, size in listing.items()
    }


def _merge_files(
    warehouse: Warehouse,
    name: str,
    small_files: Iterable[tuple[str, str]],
    large_files: Iterable[tuple[str, str]],
    file_count: int,
    control_column: str | None,
) -> None:
    control_aggs = [F.count("*"), *([F.sum(control_column)] if control_column else [])]
    source_metrics = ObservedMetrics(*control_aggs)

    def validate_totals(merged_df: DataFrame) -> None:
        actual = tuple(merged_df.agg(*control_aggs).first())
        expected = source_metrics.values()
        if [value or 0 for value in actual] != [value or 0 for value in expected]:
            raise CompactionMismatchError(
                f"Merging files of {name} gave {actual} for {expected}"
            )

    df = source_metrics.over(
        warehouse.read_files(name, [path for _, path in small_files]).repartition(
            file_count
        )
    )
    parts = {part for part, _ in small_files}
    warehouse.rewrite(
        name,
        df,
        parts,
        kept_files=[path for part, path in large_files if part in parts],
        confirm=validate_totals,
    )
