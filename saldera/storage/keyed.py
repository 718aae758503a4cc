"""Merge-on-read upserts whose cost scales with the changed rows rather than the table size."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldera.operators.joins import lookup_join
from saldera.storage.compaction import merge_parts, select_parts_to_merge
from saldera.storage.warehouse import Warehouse


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table in which the rows with the highest ``revision`` supersede other rows with the same key.

    Changed keys are spread across all files, so copy-on-write would rewrite the whole table each time. Instead, an
    upsert only appends, and :meth:`read` filters out superseded rows. Once the part count exceeds ``max_parts``, small
    parts are merged. When their combined size reaches that of the largest part, the table is rewritten without its
    superseded rows.
    """

    warehouse: Warehouse
    name: str
    keys: Sequence[str]
    revision: str
    max_parts: int = 16

    def holds(self, batch_id: int) -> bool:
        """Return whether the batch has already been applied."""
        applied_below, also_applied = self._applied()
        return 0 <= batch_id < applied_below or batch_id in also_applied

    def upsert(self, df: DataFrame, batch_id: int) -> bool:
        """Upsert a batch atomically. Return False without writing if it has already been applied."""
        if self.holds(batch_id):
            return False
        applied_below, also_applied = self._applied()
        also_applied.add(batch_id)
        while applied_below in also_applied:
            also_applied.remove(applied_below)
            applied_below += 1
        applied = {"applied_below": applied_below, "also_applied": sorted(also_applied)}
        notes = {"keys": list(self.keys), "revision": self.revision, **applied}
        self.warehouse.append(self.name, df, f"delivery-{batch_id}", notes)
        if len(parts := self.warehouse.parts(self.name)) > self.max_parts:
            parts_to_merge = select_parts_to_merge(self.warehouse, self.name, parts)
            if len(parts_to_merge) == len(parts):
                self.compact()
            else:
                merge_parts(
                    self.warehouse, self.name, parts_to_merge, f"merged-at-{batch_id}"
                )
        return True

    def read(self) -> DataFrame:
        """Return the rows with the latest revision for each key."""
        df = self.warehouse.read(self.name)
        revision = F.col(self.revision)
        # The lowest revision, usually the bulk of the table, supersedes nothing and need not be aggregated.
        updates = df.filter(revision > df.agg(F.min(revision)).scalar())
        by_key = updates.groupBy(*(F.col(key).alias(f"_{key}") for key in self.keys))
        latest_revisions = by_key.agg(F.max(revision).alias("_latest"))
        is_superseded = [
            *(F.col(key) == F.col(f"_{key}") for key in self.keys),
            revision < F.col("_latest"),
        ]
        return lookup_join(df, latest_revisions, is_superseded, "left_anti")

    def compact(self) -> DataFrame:
        """Rewrite the table without its superseded rows, and return it."""
        return self.warehouse.replace(self.name, self.read())

    def _applied(self) -> tuple[int, set[int]]:
        """Return the first unapplied batch ID and the applied IDs above it.

        Contiguous IDs from 0 are stored as a count, so a streaming table's metadata does not grow with each batch.
        """
        notes = self.warehouse.notes(self.name)
        return notes.get("applied_below", 0), set(notes.get("also_applied", []))
