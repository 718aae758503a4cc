"""Data quality checks, exposed as named jobs over the input tables."""

from pyspark.sql import DataFrame, SparkSession

from saldera.quality import consistency, repairs, suite
from saldera.quality.checks import CheckTarget, find_null_rows
from saldera.reports.monthly import monthly_postings
from saldera.reports.payables import payable_status_counts
from saldera.reports.profit_and_loss import pl_by_period
from saldera.reports.vat import vat_summary
from saldera.sources.tables import Source, read_table, get_target_warehouse
from saldera.staging.inputs import read_lines, read_staged
from saldera.staging.ledger import attach_chart
from saldera.storage.scratch import materialize


def run_checks(spark: SparkSession, source: Source) -> DataFrame:
    """Run every declared check on staging and the three main reports, and store the results.

    Returns one row per check with its failure count. Failed checks are logged and mark the stored run as not passed,
    but all rows are still returned.
    """
    results = suite.run_checks(_build_check_targets(spark, source))
    return suite.record_results(get_target_warehouse(spark, source), results).drop(
        "checked_rows", "control_total"
    )


def check_accepted_values(spark: SparkSession, source: Source) -> DataFrame:
    """Return the values that fail an accepted-values check, with a row count for each.

    Values are compared exactly, so ``pln`` and a padded ``PLN`` are both listed.
    """
    return suite.find_all_invalid_values(_build_check_targets(spark, source))


def check_not_null_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return the staged lines that fail a not-null check.

    One row per line and null column, with the document number, accounts and user needed to trace it in the ERP system.
    """
    return find_null_rows(
        read_staged(spark, source), suite.CHECKS["stage_ledger"]
    ).select(
        "column_name",
        "document_number",
        "document_category",
        "document_date",
        "debit_account",
        "credit_account",
        "amount_pln",
        "accounting_period",
        "entered_by",
    )


def check_double_entry(spark: SparkSession, source: Source) -> DataFrame:
    """Return the documents whose debits and credits differ by more than 0.01 PLN.

    An empty result means the ledger balances.
    """
    return suite.unbalanced_totals(read_staged(spark, source))


def check_vat_bounds(spark: SparkSession, source: Source) -> DataFrame:
    """Return the month numbers with an implausibly large difference between input and output VAT.

    A difference above 20,000 PLN usually means sales or purchases are missing. An empty result means the check passes.
    """
    return suite.vat_out_of_bounds(vat_summary(read_lines(spark, source)))


def check_vat_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Recalculate standard-rate VAT on invoices and credit notes and return the mismatches.

    A tolerance of 0.05 PLN allows for per-line rounding.
    """
    return consistency.find_vat_rate_mismatches(read_lines(spark, source))


def check_fx_conversion(spark: SparkSession, source: Source) -> DataFrame:
    """Return the lines with a suspect conversion to PLN.

    The ``problem`` is a missing amount or rate, a converted amount that does not match the PLN amount, or a rate more
    than 5% from the currency's daily median.
    """
    return consistency.find_fx_conversion_errors(read_lines(spark, source))


def check_tax_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Classify every tax ID in use as valid, foreign, blank, malformed or having a bad check digit.

    The amount posted against each ID helps prioritize corrections.
    """
    return consistency.tax_id_report(read_lines(spark, source))


def payroll_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each month's gross pay with social insurance, income tax and net pay.

    Any uncleared amount is either still owed or was posted incorrectly. Payroll is not part of profit and loss.
    """
    return consistency.payroll_reconciliation(read_lines(spark, source))


def document_number_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ranges of missing serial numbers in each document series.

    The ERP system numbers documents consecutively, so a gap indicates a deleted document or an incomplete export.
    """
    return consistency.document_number_gaps(read_table(spark, source, "raw_ledger"))


def repair_ledger_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Write a copy of the raw ledger with missing PLN amounts and posting dates imputed where possible.

    Lines missing these values are left out of monthly reports. Returns the stored repair log: one row per incomplete
    line, with its values after the repair and the source of each.
    """
    return repairs.repair_ledger(
        get_target_warehouse(spark, source), read_table(spark, source, "raw_ledger")
    )


def _build_check_targets(spark: SparkSession, source: Source) -> dict[str, CheckTarget]:
    lines = read_lines(spark, source)
    chart = read_table(spark, source, "chart_of_accounts")
    monthly_totals = materialize(monthly_postings(lines))
    return {
        "stage_ledger": CheckTarget(attach_chart(lines, chart)),
        "pl_by_period": CheckTarget(pl_by_period(attach_chart(monthly_totals, chart))),
        "accounts_payable": CheckTarget(
            payable_status_counts(lines), copies="row_count"
        ),
        "vat_summary": CheckTarget(vat_summary(monthly_totals, copies="line_count")),
    }
