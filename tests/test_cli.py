"""End-to-end CLI tests, from input files to warehouse tables and exit codes."""

from pathlib import Path

import pytest

from saldera import cli, schemas
from saldera.cli import main
from saldera.history.merged_ledger import get_merged_ledger
from saldera.jobs import JOBS
from saldera.plans.build import report_table
from saldera.sources.loader import RAW_LEDGER
from saldera.streaming.totals import LIVE_PL
from tests.support import make_export_record, rows, write_chart, write_export


@pytest.fixture
def run(warehouse):
    return lambda *args: main([*map(str, args), "--warehouse", warehouse.root])


@pytest.fixture
def chart(landing, tmp_path):
    write_export(
        landing / "a.csv",
        make_export_record("FS/1", "700", "222-1", "10", "02.01.2024"),
    )
    return write_chart(tmp_path / "chart.csv")


def test_pipeline_steps_run_individually(
    spark, warehouse, run, landing, chart, tmp_path, capsys
):
    assert run("validate", "--exports", landing) == 0
    assert run("load", "--exports", landing, "--date-order", "month_first") == 0
    assert run("seed", "--chart", chart) == 0
    assert run("check") == 0 and run("build") == 0
    assert rows(warehouse.read(report_table("pl_by_period"))) == [(2, 10, 0, 10)]
    assert run("compact") == 0

    assert run("job", "trial_balance", "--output", tmp_path / "out") == 0
    balances_df = spark.read.parquet(str(tmp_path / "out"))
    assert rows(balances_df, "account", "closing_balance") == [
        ("222-1", -10),
        ("700", 10),
    ]
    capsys.readouterr()
    assert run("backfill") == 0 and run("export") == 0
    month, export_dir = capsys.readouterr().out.split()
    assert month == "2024-02" and list(Path(export_dir).glob("*.csv"))


def test_published_tables_reflect_subsequent_runs(
    spark, run, landing, chart, monkeypatch, capsys
):
    assert run("run", "--exports", landing, "--chart", chart, "--no-originals") == 0
    assert (
        run("publish", "--database", "finance") == 1
        and "Nothing was published" in capsys.readouterr().out
    )
    # The test session persists across commands, so its catalog can substitute for a metastore.
    monkeypatch.setattr(cli, "outlives_session", lambda _: True)
    assert run("publish", "--database", "finance") == 0

    def read_published():
        return rows(spark.table("finance.stage_ledger"), "amount_pln"), rows(
            spark.table("finance.pl_by_period")
        )

    assert read_published() == ([(10,)], [(1, 10, 0, 10)])
    write_export(landing / "a.csv", make_export_record("FS/1", "700", "222-1", "25"))
    assert run(
        "load", "--exports", landing, "--no-originals"
    ) == 0 and read_published() == ([(25,)], [(1, 10, 0, 10)])
    assert run("build") == 0 and read_published() == ([(25,)], [(1, 25, 0, 25)])


def test_export_chart_edit_and_budget_jobs_run_on_loaded_data(
    spark, warehouse, run, landing, chart, tmp_path
):
    write_export(landing / "b.csv", "FV/2;FV")
    write_export(
        tmp_path / "resent.csv", make_export_record("FS/1", "700", "222-1", "12")
    )
    write_export(
        tmp_path / "edits.csv",
        "1,2024-01-01,700,Sales,cost,moved",
        header=",".join(schemas.CHART_EDITS.names),
    )
    write_export(
        tmp_path / "budget.csv",
        "1,2024,1,401,9.5",
        header=",".join(schemas.BUDGET.names),
    )
    assert run("load", "--exports", landing) == 0
    assert (
        run(
            "seed",
            "--chart",
            chart,
            "--edits",
            tmp_path / "edits.csv",
            "--budget",
            tmp_path / "budget.csv",
        )
        == 0
    )
    assert run("merge", "--exports", tmp_path / "resent.csv", "--export-no", 1) == 0

    expected = {
        "validate_export_files": ("status", ["ok"] * 3),
        "find_ragged_records": ("record_text", ["FV/2;FV"]),
        "load_report": ("numeric_errors", [0, 0, 1]),
        "parse_export_cells": ("amount_pln_raw", [None, 10, 12]),
        "quarantine_parse_failures": ("line_dropped", [False] * 2 + [True] * 6),
        "date_order_impact": ("moved_amount", [10]),
        "profile_export_columns": ("row_count", [1] * 17 + [2] * 17),
        "upsert_documents": ("amount_pln_raw", [None, 12]),
        "document_versions": ("total_pln", [0, 10, 12]),
        "export_line_changes": ("document_number", ["FS/1"] * 2),
        "restate_pl_after_exports": ("revenue_change", [2]),
        "pl_by_dated_chart": ("cost", [10]),
        "budget_variance": ("variance_pln", [-9.5]),
    }
    for name, (column, values) in expected.items():
        assert rows(JOBS[name](spark, warehouse), column) == list(zip(values)), name


def test_failed_checks_only_warn_unless_run_is_gated(warehouse, run, landing, chart):
    write_export(landing / "b.csv", make_export_record("FS/2", "700", "", "5"))
    write_export(landing / "c.csv", header="Nr_dok")
    assert run("validate", "--exports", landing) == 1
    assert (
        run("run", "--exports", landing, "--chart", chart, "--gated", "--run-id", "r")
        == 1
    )
    assert run("check") == 1 and run("build") == 1
    assert run("run", "--exports", landing, "--chart", chart, "--run-id", "r") == 0
    assert rows(warehouse.read(report_table("pl_by_period"))) == [(1, 15, 0, 15)]


def test_watch_stream_and_merge_commands(warehouse, run, landing, chart, tmp_path):
    assert (
        run("watch", "--exports", landing) == 0 and run("seed", "--chart", chart) == 0
    )
    (part_path,) = warehouse.parts(RAW_LEDGER).values()
    assert run("stream", "pl_by_period", "--inbox", part_path) == 0
    assert rows(warehouse.read(LIVE_PL)) == [(2024, 1, 10, 0, 10)]

    write_export(
        tmp_path / "resent.csv", make_export_record("FS/1", "700", "222-1", "12")
    )
    assert run("merge", "--exports", tmp_path / "resent.csv", "--export-no", 1) == 0
    assert rows(
        get_merged_ledger(warehouse).read(), "amount_pln_raw", "source_export"
    ) == [(12, 1)]


def test_jobs_command_lists_every_job_with_description(capsys):
    assert main(["jobs"]) == 0
    listed_jobs = [
        entry.split(maxsplit=1) for entry in capsys.readouterr().out.splitlines()
    ]
    assert [
        name for name, description in listed_jobs if description.endswith(".")
    ] == list(JOBS)
