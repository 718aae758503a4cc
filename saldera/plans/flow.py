"""The resumable end-to-end pipeline from export files to report tables."""

import json
import logging
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass
from decimal import Decimal
from functools import partial
from typing import NamedTuple

from saldera.plans.build import (
    CONTROL_COLUMNS,
    REPORTS,
    build_report,
    check_staging,
    read_model,
    report_table,
    stage,
)
from saldera.quality.checks import CheckTarget
from saldera.quality.suite import CheckResult, record_results, run_checks
from saldera.sources.cells import POLISH, ExportFormat
from saldera.sources.loader import (
    CHART_OF_ACCOUNTS,
    RAW_LEDGER,
    load_exports,
    seed_chart,
)
from saldera.staging.ledger import STAGING
from saldera.storage.files import Folder
from saldera.storage.warehouse import ControlTotals, Warehouse

log = logging.getLogger(__name__)


class StagingValidationError(RuntimeError):
    """Raised when the staged ledger fails a check. The reports are left unchanged."""


class StepResult(NamedTuple):
    """The result of a completed step."""

    step_no: int
    step: str
    finished_in_attempt: int
    stored_rows: int
    control_total: Decimal | None


@dataclass(frozen=True)
class Run:
    """The result of a completed run."""

    run_id: str
    steps: list[StepResult]
    checks: list[CheckResult]


class RunRecord:
    """The persisted state of a run, stored as one small file per attempt and per completed step."""

    def __init__(self, warehouse: Warehouse, run_id: str):
        self._folder = Folder(warehouse.spark, f"{warehouse.home('runs')}/{run_id}")

    def attempts(self) -> int:
        """Return the number of attempts started."""
        return len(self._files("attempt-"))

    def steps(self) -> list[StepResult]:
        """Return the completed steps in order."""
        results = (
            StepResult(**json.loads(self._folder.read_text(name)))
            for name in self._files("step-")
        )
        return [
            step._replace(
                control_total=step.control_total and Decimal(step.control_total)
            )
            for step in results
        ]

    def begin_attempt(self, inputs: dict[str, str]) -> None:
        """Record a new attempt. Its ``inputs`` must match the first attempt's, because completed steps are reused."""
        attempt_files = self._files("attempt-")
        if (
            attempt_files
            and (
                original_inputs := json.loads(self._folder.read_text(attempt_files[0]))
            )
            != inputs
        ):
            raise ValueError(
                f"This run was started with other inputs: {original_inputs}"
            )
        self._folder.add_text(
            f"attempt-{len(attempt_files) + 1:03d}.json", json.dumps(inputs)
        )

    def perform(self, step: str, action: Callable[[], ControlTotals]) -> None:
        """Run a step and record its control totals or error. Skip it if an earlier attempt completed it."""
        completed_steps = self.steps()
        attempt = self.attempts()
        if any(result.step == step for result in completed_steps):
            log.info("Skipping %s, which is finished", step)
            return
        try:
            result = StepResult(len(completed_steps) + 1, step, attempt, *action())
        except Exception as error:
            self._folder.add_text(
                f"failure-{attempt:03d}.json",
                json.dumps({"step": step, "message": str(error)}),
            )
            raise
        self._folder.add_text(
            f"step-{result.step_no:03d}.json", json.dumps(result._asdict(), default=str)
        )

    def _files(self, prefix: str) -> list[str]:
        return [name for name in self._folder.names() if name.startswith(prefix)]


def run_pipeline(
    warehouse: Warehouse,
    export_folder: str,
    chart_file: str,
    export_format: ExportFormat = POLISH,
    run_id: str | None = None,
    gated: bool = False,
    keep_originals: bool = False,
) -> Run:
    """Load and stage the exports and chart of accounts, rebuild the three reports, and run and record all checks.

    Each step starts only after the previous one succeeds. Pass the ``run_id`` of an interrupted run to resume it and
    skip its completed steps. Failed checks only log a warning, except that staging failures abort the run if ``gated``
    is set. ``keep_originals`` also stores the export's raw records and untyped cells.
    """
    run_id = run_id or uuid.uuid4().hex
    run_record = RunRecord(warehouse, run_id)
    run_record.begin_attempt(
        {"exports": export_folder, "chart": chart_file, **asdict(export_format)}
    )
    log.info("Run %s, attempt %d", run_id, run_record.attempts())

    def load_ledger() -> ControlTotals:
        load_exports(warehouse, export_folder, export_format, run_id, keep_originals)
        return warehouse.totals(RAW_LEDGER, "amount_pln_raw")

    def load_chart() -> ControlTotals:
        seed_chart(warehouse, chart_file)
        return warehouse.totals(CHART_OF_ACCOUNTS)

    def rebuild_report(report: str) -> ControlTotals:
        build_report(warehouse, staging, report)
        return warehouse.totals(report_table(report), CONTROL_COLUMNS[report])

    run_record.perform("load_export_files", load_ledger)
    run_record.perform("seed_chart_of_accounts", load_chart)
    # Staging is not materialized, so every attempt redefines and validates it.
    staging = stage(warehouse)
    checks = check_staging(staging)
    run_record.perform(
        STAGING,
        lambda: ControlTotals(checks[0].checked_rows or 0, checks[0].control_total),
    )
    if gated and not all(check.passed for check in checks):
        record_results(warehouse, checks)
        raise StagingValidationError(f"Run {run_id} stopped before the reports")
    for report in REPORTS:
        run_record.perform(report, partial(rebuild_report, report))

    checks += run_checks(
        {report: CheckTarget(read_model(warehouse, report)) for report in REPORTS}
    )
    record_results(warehouse, checks)
    return Run(run_id, run_record.steps(), checks)
