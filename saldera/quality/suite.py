"""The data quality suite for the staged ledger and the three main reports."""

import logging
from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldera.conventions import (
    DOCUMENT_CATEGORIES,
    FOREIGN_CURRENCIES,
    HOME_CURRENCY,
    OTHER_CATEGORY,
    TOLERANCE,
    VAT_GAP_BOUND,
)
from saldera.operators.joins import semi_join
from saldera.quality.checks import (
    AcceptedValues,
    Assertion,
    Check,
    CheckTarget,
    NotNull,
    count_failures,
    find_invalid_values,
)
from saldera.reports import payables, vat
from saldera.reports.general_ledger import side_totals
from saldera.session import create_small_dataframe
from saldera.storage.warehouse import Warehouse

CHECK_RESULTS = "quality.check_results"
_RESULT_SCHEMA = """
    target string, check_name string, column_name string, failures bigint,
    checked_rows bigint, control_total decimal(28,4), passed boolean
"""

log = logging.getLogger(__name__)


def unbalanced_documents(
    staged: DataFrame, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Return the document numbers whose debits and credits differ by more than ``tolerance``.

    A line posts the same amount to both sides, so only the few lines with a blank account need to be summed.
    """
    one_sided_lines = staged.filter(
        (F.col("debit_account") == "") | (F.col("credit_account") == "")
    )
    totals = one_sided_lines.groupBy("document_number").agg(*side_totals())
    return totals.filter(
        F.abs(F.col("total_debit") - F.col("total_credit")) > tolerance
    ).select("document_number")


def unbalanced_totals(staged: DataFrame, tolerance: Decimal = TOLERANCE) -> DataFrame:
    """Return debit and credit totals across all lines of each document found by :func:`unbalanced_documents`."""
    return (
        semi_join(staged, unbalanced_documents(staged, tolerance))
        .groupBy("document_number")
        .agg(*side_totals())
    )


def vat_out_of_bounds(
    vat_summary: DataFrame, bound: Decimal = VAT_GAP_BOUND
) -> DataFrame:
    """Return the month numbers whose input and output VAT differ by more than ``bound``."""
    monthly_totals = vat_summary.groupBy("posting_month_num").agg(
        *vat.input_and_output_vat("total_vat")
    )
    return monthly_totals.filter(vat.vat_gap() > bound).select(
        "posting_month_num",
        F.col("input_vat").alias("total_input_vat"),
        F.col("output_vat").alias("total_output_vat"),
        vat.vat_gap().alias("out_of_bounds"),
    )


# Checks to run, keyed by table name.
CHECKS: dict[str, Sequence[Check]] = {
    "stage_ledger": (
        NotNull("document_number"),
        NotNull("document_category"),
        NotNull("posting_date"),
        NotNull("amount_pln"),
        NotNull("currency"),
        NotNull("is_correction"),
        NotNull("debit_account"),
        NotNull("credit_account"),
        AcceptedValues(
            "document_category", (*DOCUMENT_CATEGORIES.values(), OTHER_CATEGORY)
        ),
        AcceptedValues("currency", (HOME_CURRENCY, *FOREIGN_CURRENCIES)),
        AcceptedValues("is_correction", (True, False)),
        Assertion("double_entry", unbalanced_documents),
    ),
    "pl_by_period": (
        NotNull("posting_month_num"),
        NotNull("total_revenue"),
        NotNull("total_cost"),
        NotNull("revenue_minus_cost"),
    ),
    "accounts_payable": (
        NotNull("document_number"),
        AcceptedValues("payment_status", (payables.PAID, payables.OUTSTANDING)),
    ),
    "vat_summary": (
        NotNull("posting_month_num"),
        NotNull("total_vat"),
        NotNull("document_count"),
        AcceptedValues("vat_category", (vat.INPUT, vat.OUTPUT, vat.ZERO_RATED)),
        Assertion("vat_bounds", vat_out_of_bounds),
    ),
}


class CheckResult(NamedTuple):
    """The result of one check."""

    target: str
    check_name: str
    column_name: str
    failures: int
    checked_rows: int | None
    control_total: Decimal | None
    passed: bool


def count_failures_by_table(
    targets: Mapping[str, CheckTarget], checks: Mapping[str, Sequence[Check]] = CHECKS
) -> DataFrame:
    """Return the failure count of every check on the given tables, with the table name in ``target``."""
    failure_counts = (
        count_failures(targets[name], checks[name]).select(
            F.lit(name).alias("target"), "*"
        )
        for name in targets
    )
    return reduce(DataFrame.union, failure_counts)


def run_checks(
    targets: Mapping[str, CheckTarget], checks: Mapping[str, Sequence[Check]] = CHECKS
) -> list[CheckResult]:
    """Run the checks on the given tables in one job. Failed checks are logged and do not stop the others."""
    results = [
        CheckResult(*row, passed=row.failures == 0)
        for row in count_failures_by_table(targets, checks).collect()
    ]
    if failed := [result for result in results if not result.passed]:
        details = ", ".join(
            f"{r.target} {r.check_name}({r.column_name}): {r.failures}" for r in failed
        )
        log.warning("Checks FAILED, %d of %d: %s", len(failed), len(results), details)
    return results


def record_results(warehouse: Warehouse, results: Sequence[CheckResult]) -> DataFrame:
    """Write a run's check results and record its overall ``passed`` status in the table metadata."""
    metadata = {"passed": all(result.passed for result in results)}
    return warehouse.replace(
        CHECK_RESULTS,
        create_small_dataframe(warehouse.spark, results, _RESULT_SCHEMA).coalesce(1),
        metadata,
    )


def find_all_invalid_values(
    targets: Mapping[str, CheckTarget], checks: Mapping[str, Sequence[Check]] = CHECKS
) -> DataFrame:
    """Return the values that fail an accepted-values check in any of the tables, with a row count for each."""
    invalid_values = (
        find_invalid_values(target, checks[name]).select(
            F.lit(name).alias("target"), "*"
        )
        for name, target in targets.items()
        if any(isinstance(check, AcceptedValues) for check in checks[name])
    )
    return reduce(DataFrame.union, invalid_values)
