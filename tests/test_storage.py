"""Tests for table storage and the atomicity of writes."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from saldera.session import create_small_dataframe
from saldera.storage.compaction import CompactionMismatchError, compact_files
from saldera.storage.files import Folder
from saldera.storage.keyed import KeyedTable
from saldera.storage.scratch import materialize, temporary_tables
from saldera.storage.warehouse import TableNotFoundError, Warehouse
from tests.support import inject_task_failure, rows


def test_reading_missing_table_raises(warehouse):
    assert not warehouse.exists("raw.nothing")
    with pytest.raises(TableNotFoundError):
        warehouse.read("raw.nothing")


def test_reader_keeps_snapshot_when_table_is_replaced_from_itself(spark, warehouse):
    snapshot_df = warehouse.replace("a.numbers", spark.range(2))
    warehouse.replace("a.numbers", snapshot_df.withColumn("id", F.col("id") + 10))
    assert rows(snapshot_df) == [(0,), (1,)]
    assert rows(Warehouse(spark, warehouse.root).read("a.numbers")) == [(10,), (11,)]


def test_failed_write_preserves_rows_and_metadata(spark, warehouse):
    warehouse.replace("a.numbers", spark.range(2), {"run": 1})
    with pytest.raises(PySparkException, match="task stopped"):
        warehouse.replace(
            "a.numbers", inject_task_failure(spark.range(100)), {"run": 2}
        )
    assert (rows(warehouse.read("a.numbers")), warehouse.notes("a.numbers")) == (
        [(0,), (1,)],
        {"run": 1},
    )


def test_replaced_folders_are_retained_and_listed_as_unused(spark, warehouse):
    warehouse.replace("a.numbers", spark.range(2))
    (old_folder,) = warehouse.parts("a.numbers").values()
    warehouse.replace("a.numbers", spark.range(3))
    assert warehouse.unused_folders("a.numbers") == [old_folder]
    assert Path(old_folder).is_dir()


def test_appending_same_part_is_idempotent(spark, warehouse):
    for part, value in [("first", 1), ("second", 2), ("second", 2)]:
        warehouse.append("a.numbers", spark.range(value, value + 1), part)
    assert rows(warehouse.read("a.numbers")) == [(1,), (2,)]


def test_pointer_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.add_text("1.json", "żółć")
    with pytest.raises(FileExistsError):
        folder.add_text("1.json", "other")
    assert folder.read_text("1.json") == "żółć"


def test_upsert_keeps_highest_revision_across_replays_and_compaction(spark, warehouse):
    table = KeyedTable(warehouse, "a.keyed", ["key"], "revision", max_parts=2)
    keys_by_revision = {0: ["a", "a", "b", "c"], 3: ["a"], 1: ["a", "b", "b"], 2: []}

    def upsert_revision(revision):
        batch_df = create_small_dataframe(
            spark,
            [(key, revision) for key in keys_by_revision[revision]],
            "key string, revision int",
        )
        return table.upsert(batch_df, revision)

    assert [
        revision for revision in (0, 3, 3, 1, 0, 2, 1, 3) if upsert_revision(revision)
    ] == [0, 3, 1, 2]
    assert rows(table.read()) == [("a", 3), ("b", 1), ("b", 1), ("c", 0)]
    assert len(warehouse.parts("a.keyed")) <= 2


def test_keyed_table_view_excludes_superseded_rows(spark, warehouse):
    table = KeyedTable(warehouse, "a.keyed", ["id"], "revision")
    for revision, key_count in enumerate((2, 1)):
        table.upsert(
            spark.range(key_count).withColumn("revision", F.lit(revision)), revision
        )
    warehouse.publish("a.keyed", "books")
    assert rows(spark.table("books.keyed")) == [(0, 1), (1, 0)]


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(5)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_registered_tables_can_be_queried_by_name(spark, warehouse):
    for start in (0, 2):
        warehouse.append("a.numbers", spark.range(start, start + 2))
    warehouse.publish("a.numbers", "books")
    assert rows(spark.sql("SELECT sum(id) FROM books.numbers")) == [(6,)]


def test_temporary_tables_are_deleted_on_context_exit(spark):
    with temporary_tables(spark) as write_temp_table:
        temp_df = write_temp_table(spark.range(3))
        files = temp_df.inputFiles()
        result_df = materialize(temp_df)
    assert files and not any(
        Path(file.removeprefix("file://")).exists() for file in files
    )
    assert result_df.count() == 3


def test_table_lookup_does_not_scan_all_versions(spark, warehouse, monkeypatch):
    warehouse.replace("a.numbers", spark.range(1))
    pointer_dir = Path(warehouse.home("a.numbers")) / "_pointers"
    first_pointer_json = (pointer_dir / "00000001.json").read_text()
    for version in range(2, 5001):
        pointer_json = first_pointer_json.replace(
            '"version": 1', f'"version": {version}'
        ).replace('"notes": {', f'"notes": {{"n": {version}')
        (pointer_dir / f"{version:08d}.json").write_text(pointer_json)

    existence_checks, original_has = [], Folder.has
    monkeypatch.setattr(
        Folder,
        "has",
        lambda folder, name: existence_checks.append(name)
        or original_has(folder, name),
    )
    monkeypatch.delattr(Folder, "names")
    assert warehouse.notes("a.numbers") == {"n": 5000} and len(existence_checks) < 50
    existence_checks.clear()
    assert warehouse.exists("a.numbers") and len(existence_checks) == 1


def test_control_totals_are_recorded_on_write_even_for_empty_tables(
    spark, warehouse, monkeypatch
):
    warehouse.replace("a.numbers", spark.range(5), control_column="id")
    warehouse.replace(
        "a.none",
        spark.range(5).filter("false").join(spark.range(2), "id"),
        control_column="id",
    )
    monkeypatch.delattr(Warehouse, "read")
    assert (warehouse.totals("a.numbers", "id"), warehouse.totals("a.none", "id")) == (
        (5, 10),
        (0, None),
    )


def test_small_upserts_do_not_rewrite_large_table(spark, warehouse):
    table = KeyedTable(warehouse, "a.keyed", ["id"], "revision", max_parts=2)
    table.upsert(spark.range(50_000).withColumn("revision", F.lit(0)), 0)
    base_parts = warehouse.parts("a.keyed")
    for revision in range(1, 5):
        table.upsert(spark.range(1).withColumn("revision", F.lit(revision)), revision)
    assert (
        base_parts.items() < warehouse.parts("a.keyed").items()
        and len(warehouse.parts("a.keyed")) <= 3
    )
    assert rows(table.read().groupBy("revision").count()) == [(0, 49_999), (4, 1)]


def test_compaction_merges_only_small_files_and_is_idempotent(spark, warehouse):
    warehouse.append(
        "a.numbers", spark.range(50_000).coalesce(1).union(spark.range(0, 9, 1, 3))
    )
    warehouse.append("a.numbers", spark.range(0, 9, 1, 2))
    before_df = warehouse.read("a.numbers")
    assert compact_files(warehouse, "a.numbers", 100_000, "id") == (6, 2)
    after_df = warehouse.read("a.numbers")
    parts = warehouse.parts("a.numbers")
    assert (
        rows(after_df) == rows(before_df)
        and len(set(after_df.inputFiles()) & set(before_df.inputFiles())) == 1
    )
    assert (
        compact_files(warehouse, "a.numbers", 100_000, "id") == (2, 2)
        and warehouse.parts("a.numbers") == parts
    )


def test_compaction_is_not_committed_on_control_total_mismatch(
    spark, warehouse, monkeypatch
):
    warehouse.append("a.numbers", spark.range(0, 9, 1, 2))
    parts = warehouse.parts("a.numbers")
    original_write = warehouse._write
    monkeypatch.setattr(
        warehouse,
        "_write",
        lambda name, df, kind: original_write(
            name, df.selectExpr("id + 1 AS id"), kind
        ),
    )
    with pytest.raises(CompactionMismatchError):
        compact_files(warehouse, "a.numbers", control_column="id")
    assert warehouse.parts("a.numbers") == parts
