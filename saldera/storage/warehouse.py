"""Named tables under one root folder, with atomic commits through versioned pointer files.

Overwriting a folder in place deletes the old rows before the new ones exist. Instead, every write goes to a new folder
and, once complete, is committed by adding a small versioned pointer file::

    <root>/<namespace>/<table>/<write id>/part-*.parquet
    <root>/<namespace>/<table>/_pointers/00000002.json

Readers always see a consistent snapshot, and an interrupted write leaves the table unchanged. A table consists of named
parts (one, or one per month or batch) that can be replaced independently. Each table supports one writer at a time.
Nothing is ever deleted: :meth:`Warehouse.unused_folders` lists cleanup candidates for a retention job.
A view is a pointer that holds a query instead of parts.
"""

import json
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from decimal import Decimal
from typing import Any, NamedTuple, Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from saldera.session import ObservedMetrics
from saldera.storage import catalog
from saldera.storage.files import Folder
from saldera.storage.scratch import scratch_path

_PART_COLUMN = "table_part"
_DEFAULT_PART = "all"


class TableNotFoundError(LookupError):
    """The table has never been written."""


class ControlTotals(NamedTuple):
    """A table's row count and the sum of its control column, used to reconcile it with the ledger."""

    rows: int
    control_total: Decimal | None


@dataclass(frozen=True)
class _Pointer:
    version: int = 0
    file_format: str = "parquet"
    schema: dict[str, Any] = field(default_factory=dict)
    parts: dict[str, str] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    totals: list | None = None

    def following(
        self,
        df: DataFrame,
        file_format: str,
        parts: dict[str, str],
        notes: Mapping[str, Any] | None,
    ) -> "_Pointer":
        return _Pointer(
            self.version + 1,
            file_format,
            df.schema.jsonValue(),
            parts,
            {**self.notes, **(notes or {})},
        )

    def noting(self, **notes: Any) -> "_Pointer":
        return replace(self, version=self.version + 1, notes=self.notes | notes)


class Warehouse:
    """The tables under ``root``, each named ``namespace.table``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._last_seen: dict[str, _Pointer] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in the shared scratch folder."""
        return cls(spark, scratch_path(spark, "warehouse"))

    def ensure_namespace(self, namespace: str) -> None:
        """Create the namespace if it does not exist."""
        Folder(self.spark, self.home(namespace)).create()

    def ensure_table(self, name: str, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists(name):
            self._switch(name, _Pointer(version=1, schema=schema.jsonValue()))

    def home(self, name: str) -> str:
        """Return the base path of a namespace or table."""
        return f"{self.root}/{name.replace('.', '/')}"

    def exists(self, name: str) -> bool:
        """Return whether the table has a committed version."""
        return self._current(name).version > 0

    def parts(self, name: str) -> dict[str, str]:
        """Return the current path of each part of the table."""
        return {
            part: f"{self.home(name)}/{folder}"
            for part, folder in self._current(name).parts.items()
        }

    def unused_folders(self, name: str) -> list[str]:
        """List the folders of superseded and uncommitted writes, including any write still in progress."""
        in_use = {
            folder.partition("/")[0] for folder in self._current(name).parts.values()
        }
        entries = Folder(self.spark, self.home(name)).names()
        return [
            f"{self.home(name)}/{entry}"
            for entry in entries
            if entry not in in_use and not entry.startswith("_")
        ]

    def notes(self, name: str) -> dict[str, Any]:
        """Return the table metadata recorded by writers, which is committed atomically with the data."""
        return self._current(name).notes

    def read(self, name: str, parts: Iterable[str] | None = None) -> DataFrame:
        """Read a snapshot of the table, or of those ``parts`` that exist. Later writes do not affect the result."""
        current = self._existing(name)
        if "query" in current.notes:
            inputs = {
                placeholder: self.read(table)
                for placeholder, table in current.notes["inputs"].items()
            }
            return self.spark.sql(current.notes["query"], **inputs)
        selected_parts = (
            current.parts.keys() if parts is None else current.parts.keys() & set(parts)
        )
        return self._load(
            current,
            [
                f"{self.home(name)}/{current.parts[part]}"
                for part in sorted(selected_parts)
            ],
        )

    def read_files(self, name: str, paths: list[str]) -> DataFrame:
        """Read the given data files using the table's schema and format."""
        return self._load(self._existing(name), paths)

    def totals(self, name: str, control_column: str | None = None) -> ControlTotals:
        """Return the control totals, scanning only if the last write did not record them for ``control_column``."""
        stored_totals = self._existing(name).totals
        if stored_totals and stored_totals[0] == control_column:
            return ControlTotals(
                stored_totals[1], stored_totals[2] and Decimal(stored_totals[2])
            )
        return ControlTotals(
            *self.read(name).agg(*_total_columns(control_column)).first()
        )

    def define_view(self, name: str, query: str, **inputs: str) -> None:
        """Define a SQL view that is evaluated on every read. ``inputs`` maps its ``{placeholders}`` to table names."""
        current = self._current(name)
        if (current.notes.get("query"), current.notes.get("inputs")) != (query, inputs):
            self._switch(name, current.noting(query=query, inputs=inputs))

    def publish(self, name: str, database: str) -> None:
        """Register a table or view in a catalog ``database``. Every later write refreshes the catalog entry."""
        current = self._existing(name)
        for table in current.notes.get("inputs", {}).values():
            self.publish(table, database)
        self._switch(
            name,
            current.noting(
                published_in=sorted({*current.notes.get("published_in", []), database})
            ),
        )

    def replace(
        self,
        name: str,
        df: DataFrame,
        notes: Mapping[str, Any] | None = None,
        control_column: str | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows. :meth:`totals` are computed during the write."""
        current = self._current(name)
        metrics = ObservedMetrics(*_total_columns(control_column))
        folder = self._write(name, metrics.over(df), "parquet")
        row_count, control_total = metrics.values()
        totals = [
            control_column,
            row_count or 0,
            None if control_total is None else str(control_total),
        ]
        self._switch(
            name,
            replace(
                current.following(df, "parquet", {_DEFAULT_PART: folder}, notes),
                totals=totals,
            ),
        )
        return self.read(name)

    def append(
        self,
        name: str,
        df: DataFrame,
        part: str | None = None,
        notes: Mapping[str, Any] | None = None,
        file_format: str = "parquet",
    ) -> DataFrame:
        """Append ``df`` as one part and return its stored rows.

        Appending under the same ``part`` again replaces that part, so retries are idempotent.
        """
        current = self._current(name)
        folder = self._write(name, df, file_format)
        part = part or folder
        self._switch(
            name,
            current.following(df, file_format, current.parts | {part: folder}, notes),
        )
        return self.read(name, [part])

    def replace_parts(
        self,
        name: str,
        df: DataFrame,
        partition_expr: Column,
        clear: Collection[str] = (),
        notes_for: Callable[[list[str]], Mapping[str, Any]] = lambda written_parts: {},
    ) -> list[str]:
        """Overwrite the parts that ``df`` has rows for, and drop any parts in ``clear`` that receive no rows.

        Return the names of the written parts, which are also passed to ``notes_for`` to build the metadata to commit.
        """
        current = self._current(name)
        folder = self._write(
            name,
            df.withColumn(_PART_COLUMN, partition_expr),
            "parquet",
            partitionBy=_PART_COLUMN,
        )
        retained_parts = {
            part: path for part, path in current.parts.items() if part not in clear
        }
        written_parts = {
            unquote(entry.removeprefix(f"{_PART_COLUMN}=")): f"{folder}/{entry}"
            for entry in Folder(self.spark, f"{self.home(name)}/{folder}").names()
            if entry.startswith(f"{_PART_COLUMN}=")
        }
        self._switch(
            name,
            current.following(
                df,
                "parquet",
                retained_parts | written_parts,
                notes_for(list(written_parts)),
            ),
        )
        return list(written_parts)

    def rewrite(
        self,
        name: str,
        df: DataFrame,
        replaced_parts: Collection[str],
        part: str | None = None,
        kept_files: Iterable[str] = (),
        confirm: Callable[[DataFrame], None] = lambda written_df: None,
    ) -> None:
        """Replace the given parts with ``df`` plus ``kept_files``, unless ``confirm`` raises on the written rows."""
        current = self._existing(name)
        folder = self._write(name, df, current.file_format)
        confirm(self._load(current, [f"{self.home(name)}/{folder}"]))
        parts = {
            part_name: path
            for part_name, path in current.parts.items()
            if part_name not in replaced_parts
        }
        relative_paths = [
            path.removeprefix(f"{self.home(name)}/") for path in kept_files
        ]
        parts |= {
            **dict(zip(relative_paths, relative_paths, strict=True)),
            part or folder: folder,
        }
        self._switch(name, replace(current, version=current.version + 1, parts=parts))

    def _load(self, pointer: _Pointer, paths: list[str]) -> DataFrame:
        return self.spark.read.load(
            paths,
            format=pointer.file_format,
            schema=StructType.fromJson(pointer.schema),
        )

    def _write(self, name: str, df: DataFrame, file_format: str, **options: Any) -> str:
        folder = uuid.uuid4().hex
        df.write.save(f"{self.home(name)}/{folder}", format=file_format, **options)
        return folder

    def _pointers(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.home(name)}/_pointers")

    def _existing(self, name: str) -> _Pointer:
        current = self._current(name)
        if not current.version:
            raise TableNotFoundError(f"{name} does not exist in {self.root}")
        return current

    def _current(self, name: str) -> _Pointer:
        """Find the latest pointer by exponential search from the cached version.

        Versions are contiguous, so no directory listing is needed.
        """
        pointers = self._pointers(name)
        cached = self._last_seen.get(name, _Pointer())
        version, step = cached.version, 1
        while step:
            if pointers.has(_pointer_file(version + step)):
                version, step = version + step, 2 * step
            else:
                step //= 2
        if version > cached.version:
            cached = self._last_seen[name] = _Pointer(
                **json.loads(pointers.read_text(_pointer_file(version)))
            )
        return cached

    def _switch(self, name: str, pointer: _Pointer) -> None:
        self._pointers(name).add_text(
            _pointer_file(pointer.version), json.dumps(asdict(pointer))
        )
        self._last_seen[name] = pointer
        for database in pointer.notes.get("published_in", []):
            catalog.replace_view(
                self.spark, database, name, self._catalog_query(name, pointer, database)
            )

    def _catalog_query(self, name: str, pointer: _Pointer, database: str) -> str:
        notes = pointer.notes
        if "query" in notes:
            views = {
                placeholder: catalog.view_name(database, table)
                for placeholder, table in notes["inputs"].items()
            }
            return notes["query"].format(**views)
        folders = (f"{self.home(name)}/{folder}" for folder in pointer.parts.values())
        scan_sql = catalog.build_scan_query(
            folders, pointer.file_format, StructType.fromJson(pointer.schema)
        )
        return (
            catalog.build_latest_revision_query(
                scan_sql, notes["keys"], notes["revision"]
            )
            if "keys" in notes
            else scan_sql
        )


def _pointer_file(version: int) -> str:
    return f"{version:08d}.json"


def _total_columns(control_column: str | None) -> list[Column]:
    return [F.count("*"), F.sum(control_column or F.lit(None))]
