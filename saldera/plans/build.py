"""Build staging and the three main reports in dependency order, using checks as data quality gates."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldera.quality.checks import CheckTarget
from saldera.quality.suite import CheckResult, record_results, run_checks
from saldera.reports.payables import accounts_payable
from saldera.reports.profit_and_loss import pl_by_period
from saldera.reports.vat import vat_summary
from saldera.sources.loader import CHART_OF_ACCOUNTS, RAW_LEDGER
from saldera.staging.inputs import STAGING_VIEW, define_staging_view
from saldera.staging.ledger import STAGING, attach_chart, journal_lines
from saldera.storage.warehouse import Warehouse

# Maps each report name to the function that computes it from staging.
REPORTS = {
    "pl_by_period": lambda staging: pl_by_period(staging.staged),
    "accounts_payable": lambda staging: accounts_payable(staging.lines),
    "vat_summary": lambda staging: vat_summary(staging.lines),
}
# The column summed as each model's control total, for reconciliation with the ledger.
CONTROL_COLUMNS = {
    STAGING: "amount_pln",
    "pl_by_period": "revenue_minus_cost",
    "accounts_payable": "invoice_amount_pln",
    "vat_summary": "total_vat",
}

log = logging.getLogger(__name__)


class Staging(NamedTuple):
    """A build's journal lines, before and after joining the chart of accounts."""

    lines: DataFrame
    staged: DataFrame


class ModelResult(NamedTuple):
    """The build result for one model: passed, failed (built, but a check failed) or skipped."""

    model: str
    status: str
    failed_checks: int | None
    stored_rows: int


@dataclass(frozen=True)
class Build:
    """The result of a build."""

    models: list[ModelResult]
    checks: list[CheckResult]

    @property
    def passed(self) -> bool:
        """Whether every check passed."""
        return all(check.passed for check in self.checks)


def report_table(report: str) -> str:
    """Return the warehouse table name for a report."""
    return f"reports.{report}"


def read_model(warehouse: Warehouse, model: str) -> DataFrame:
    """Read the current rows of ``stage_ledger`` or a report from the warehouse by model name."""
    return warehouse.read(STAGING_VIEW if model == STAGING else report_table(model))


def stage(
    warehouse: Warehouse, raw: DataFrame | None = None, chart: DataFrame | None = None
) -> Staging:
    """Define the staging view over the warehouse tables, and stage ``raw`` and ``chart`` (by default, those tables)."""
    define_staging_view(warehouse)
    lines = journal_lines(
        warehouse.read(RAW_LEDGER).drop("file_id") if raw is None else raw
    )
    return Staging(
        lines,
        attach_chart(
            lines, warehouse.read(CHART_OF_ACCOUNTS) if chart is None else chart
        ),
    )


def check_staging(staging: Staging) -> list[CheckResult]:
    """Run the checks on the staged ledger. The first result includes its row count and control total."""
    results = run_checks(
        {STAGING: CheckTarget(staging.staged, control=CONTROL_COLUMNS[STAGING])}
    )
    return sorted(results, key=lambda result: result.checked_rows is None)


def build_report(warehouse: Warehouse, staging: Staging, report: str) -> DataFrame:
    """Rebuild one report, overwrite its table and return it."""
    return warehouse.replace(
        report_table(report),
        REPORTS[report](staging),
        control_column=CONTROL_COLUMNS[report],
    )


def build(
    warehouse: Warehouse,
    raw: DataFrame | None = None,
    chart: DataFrame | None = None,
    gated: bool = True,
) -> Build:
    """Stage and validate the ledger and, if it passes, rebuild and validate the reports. No files are loaded.

    Skipped reports keep their existing rows. A report that fails a check keeps its new rows and does not block others.
    If ``gated`` is false, the reports are rebuilt even when ledger checks fail.
    """
    staging = stage(warehouse, raw, chart)
    checks = check_staging(staging)
    model_results = [_built_result(STAGING, checks)]
    if not gated or all(check.passed for check in checks):
        checks += run_checks(
            {
                report: CheckTarget(build_report(warehouse, staging, report))
                for report in REPORTS
            }
        )
        model_results += [_built_result(report, checks) for report in REPORTS]
    else:
        model_results += [_skipped_result(warehouse, report) for report in REPORTS]
    record_results(warehouse, checks)
    build_result = Build(model_results, checks)
    if not build_result.passed:
        log.error(
            "Build FAILED: %s",
            ", ".join(f"{result.model} {result.status}" for result in model_results),
        )
    return build_result


def summarize_reports(warehouse: Warehouse) -> DataFrame:
    """Summarize the three stored reports as an amount and a row count per report, month number and item."""
    pl, payables, vat = (warehouse.read(report_table(report)) for report in REPORTS)
    by_month_and_status = payables.groupBy(F.month("invoice_date"), "payment_status")
    summaries = (
        pl.unpivot("posting_month_num", None, "item", "amount").select("*", F.lit(1)),
        by_month_and_status.agg(F.sum("invoice_amount_pln"), F.count("*")),
        vat.select("posting_month_num", "vat_category", "total_vat", "document_count"),
    )
    labelled = (
        summary.select(F.lit(report), "*")
        for report, summary in zip(REPORTS, summaries, strict=True)
    )
    return reduce(DataFrame.union, labelled).toDF(
        "report", "month_num", "item", "amount", "row_count"
    )


def _built_result(model: str, checks: Sequence[CheckResult]) -> ModelResult:
    model_checks = [check for check in checks if check.target == model]
    failed_count = sum(not check.passed for check in model_checks)
    return ModelResult(
        model,
        "failed" if failed_count else "passed",
        failed_count,
        max(check.checked_rows or 0 for check in model_checks),
    )


def _skipped_result(warehouse: Warehouse, report: str) -> ModelResult:
    table_name = report_table(report)
    stored_rows = (
        warehouse.totals(table_name, CONTROL_COLUMNS[report]).rows
        if warehouse.exists(table_name)
        else 0
    )
    return ModelResult(report, "skipped", None, stored_rows)
