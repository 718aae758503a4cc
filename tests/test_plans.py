"""Test multi-step pipelines: quality gates, resuming failed runs and backfills."""

import pytest
from pyspark.errors import AnalysisException, PySparkException

from saldera.plans.backfill import MONTHLY_LEDGER, backfill, get_completed_months
from saldera.plans.build import (
    REPORTS,
    build,
    read_model,
    summarize_reports,
    report_table,
)
from saldera.plans.flow import StagingValidationError, run_pipeline
from saldera.quality.suite import CHECK_RESULTS
from saldera.sources.load_log import LOAD_LOG
from saldera.sources.loader import CHART_OF_ACCOUNTS, RAW_LEDGER
from saldera.sources.tables import read_table
from saldera.staging.ledger import stage_ledger
from saldera.storage.warehouse import Warehouse
from tests.support import (
    make_chart_df,
    make_export_record,
    inject_task_failure,
    make_ledger_row,
    make_raw_ledger_df,
    rows,
    write_chart,
    write_export,
)

VALID_LINES = [
    make_ledger_row("FV/1", "401", "210-DOSTAWCA-1", 100),
    make_ledger_row("FV/1", "223-1", "210-DOSTAWCA-1", 23),
]
EXPECTED_DIGEST = [
    ("accounts_payable", 1, "paid", 246, 4),
    ("pl_by_period", 1, "revenue_minus_cost", 400, 1),
    ("pl_by_period", 1, "total_cost", 100, 1),
    ("pl_by_period", 1, "total_revenue", 500, 1),
    ("vat_summary", 1, "input", 23, 1),
]


@pytest.fixture
def inputs(landing, tmp_path):
    write_export(
        landing / "january.csv",
        make_export_record("FV/1", "401", "210-DOSTAWCA-1", "100"),
        make_export_record("FV/1", "223-1", "210-DOSTAWCA-1", "23"),
        *[make_export_record("WB/1", "210-DOSTAWCA-1", "131", "61,5")] * 2,
        make_export_record("FS/1", "700", "222-1", "500"),
    )
    return str(landing), write_chart(tmp_path / "chart.csv")


def test_report_failure_is_non_blocking_but_staging_failure_skips_all_reports(
    spark, warehouse
):
    chart_df = make_chart_df(spark)
    first_build = build(
        warehouse,
        make_raw_ledger_df(
            spark, *VALID_LINES, make_ledger_row("FS/1", "222-1", "220", 30000)
        ),
        chart_df,
    )
    assert not first_build.passed
    assert first_build.models == [
        ("stage_ledger", "passed", 0, 3),
        ("pl_by_period", "passed", 0, 1),
        ("accounts_payable", "passed", 0, 2),
        ("vat_summary", "failed", 1, 2),
    ]
    initial_parts = [warehouse.parts(report_table(report)) for report in REPORTS]

    second_build = build(
        warehouse,
        make_raw_ledger_df(spark, make_ledger_row("FV/2", "401", "", 5, None)),
        chart_df,
    )
    assert second_build.models == [
        ("stage_ledger", "failed", 2, 1),
        ("pl_by_period", "skipped", None, 1),
        ("accounts_payable", "skipped", None, 2),
        ("vat_summary", "skipped", None, 2),
    ]
    assert [
        warehouse.parts(report_table(report)) for report in REPORTS
    ] == initial_parts
    assert warehouse.notes(CHECK_RESULTS) == {"passed": False}


def test_new_session_reads_current_staging_view_and_last_built_reports(
    spark, warehouse, awkward_dir
):
    chart_df = warehouse.replace(CHART_OF_ACCOUNTS, make_chart_df(spark))
    warehouse.replace(RAW_LEDGER, make_raw_ledger_df(spark, *VALID_LINES))
    build(warehouse)
    raw_df = warehouse.replace(RAW_LEDGER, read_table(spark, awkward_dir, "raw_ledger"))

    reader = Warehouse(spark.newSession(), warehouse.root)
    expected_df = stage_ledger(raw_df, chart_df).drop("document_type")
    view_df = read_model(reader, "stage_ledger")
    assert view_df.dtypes == expected_df.dtypes and rows(view_df) == rows(expected_df)
    assert rows(read_model(reader, "vat_summary")) == [(1, "input", 23, 1)]


def test_pipeline_resumes_from_failed_step(spark, warehouse, inputs, monkeypatch):
    compute_payables = REPORTS["accounts_payable"]
    with monkeypatch.context() as patch, pytest.raises(
        PySparkException, match="task stopped"
    ):
        patch.setitem(
            REPORTS,
            "accounts_payable",
            lambda staging: inject_task_failure(compute_payables(staging)),
        )
        run_pipeline(warehouse, *inputs, run_id="night")
    assert [warehouse.exists(report_table(report)) for report in REPORTS] == [
        True,
        False,
        False,
    ]
    initial_parts = warehouse.parts(RAW_LEDGER)
    with pytest.raises(ValueError, match="other inputs"):
        run_pipeline(warehouse, "another folder", inputs[1], run_id="night")

    resumed_run = run_pipeline(
        Warehouse(spark.newSession(), warehouse.root), *inputs, run_id="night"
    )
    assert [step.finished_in_attempt for step in resumed_run.steps] == [
        1,
        1,
        1,
        1,
        2,
        2,
    ]
    assert [step.control_total for step in resumed_run.steps] == [
        746,
        None,
        746,
        400,
        246,
        23,
    ]
    assert (
        warehouse.parts(RAW_LEDGER) == initial_parts
        and warehouse.read(LOAD_LOG).count() == 1
    )
    assert rows(summarize_reports(warehouse)) == EXPECTED_DIGEST
    assert rows(warehouse.read(CHECK_RESULTS), "passed") == [(True,)] * 23

    run_pipeline(warehouse, *inputs)
    assert (
        rows(summarize_reports(warehouse)) == EXPECTED_DIGEST
        and warehouse.read(LOAD_LOG).count() == 2
    )


def test_pipeline_stops_after_failed_step(warehouse, inputs, tmp_path):
    with pytest.raises(AnalysisException):
        run_pipeline(warehouse, inputs[0], str(tmp_path / "no_chart.csv"))
    assert warehouse.exists(RAW_LEDGER) and not warehouse.exists(
        report_table("pl_by_period")
    )


def test_failed_quality_gate_stops_pipeline_before_reports(warehouse, inputs, landing):
    write_export(
        landing / "odd.csv", make_export_record("FV/9", "401", "210", "1", waluta="zł")
    )
    with pytest.raises(StagingValidationError):
        run_pipeline(warehouse, *inputs, gated=True)
    assert rows(warehouse.read(CHECK_RESULTS).filter("NOT passed"), "column_name") == [
        ("currency",)
    ]
    assert not warehouse.exists(report_table("pl_by_period"))


def test_backfill_loads_missing_months_and_reprocesses_only_requested_range(
    spark, warehouse
):
    def make_staged_df(*days):
        return stage_ledger(
            make_raw_ledger_df(
                spark, *(make_ledger_row("FV/1", "401", "210", 1, day) for day in days)
            ),
            make_chart_df(spark),
        )

    ledger_df = make_staged_df("2024-01-31 23:59", "2024-02-01", "2024-03-01", None)
    assert backfill(warehouse, ledger_df, last="2024-01") == ["2024-01"]
    assert backfill(warehouse, ledger_df) == ["2024-02", "2024-03", "undated"]
    initial_parts = warehouse.parts(MONTHLY_LEDGER)

    assert backfill(
        warehouse,
        make_staged_df("2024-02-01", "2024-02-02"),
        first="2024-02",
        redo=True,
    ) == ["2024-02"]
    assert get_completed_months(warehouse) == {"2024-01": 1, "2024-02": 3, "undated": 2}
    assert dict(
        warehouse.parts(MONTHLY_LEDGER).items() & initial_parts.items()
    ).keys() == {"2024-01", "undated"}
    assert warehouse.read(MONTHLY_LEDGER, ["2024-02", "2024-03"]).count() == 2
    assert warehouse.read(MONTHLY_LEDGER).columns == ledger_df.columns
