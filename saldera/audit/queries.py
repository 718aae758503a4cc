"""Named jobs that run audit procedures on the input tables."""

from pyspark.sql import DataFrame, SparkSession

from saldera.audit import corrections, duplicates, entries, suppliers, transfers
from saldera.sources.tables import Source
from saldera.staging.inputs import read_classified_lines, read_lines


def duplicate_invoices(spark: SparkSession, source: Source) -> DataFrame:
    """Find supplier invoices that were booked more than once.

    Returns one row per duplicate, with the original document number. Each is a cost booked, and possibly paid, twice.
    """
    return duplicates.find_duplicate_invoices(read_lines(spark, source))


def duplicate_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Find repeat payments of the same amount to the same supplier within 14 days.

    Returns one row per repeat payment, with the previous document number. Each may be a recoverable overpayment.
    """
    return duplicates.find_duplicate_payments(read_lines(spark, source))


def split_purchases(spark: SparkSession, source: Source) -> DataFrame:
    """Find weeks in which a supplier's small invoices together exceed the approval limit.

    Splitting an order is a common way to bypass the limit.
    """
    return suppliers.find_split_purchases(read_lines(spark, source))


def dormant_supplier_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Find payments to suppliers whose account had been inactive for over 180 days.

    Dormant accounts are rarely monitored, which makes them a common target for fraudulent payments.
    """
    return suppliers.dormant_supplier_payments(read_classified_lines(spark, source))


def reversal_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Match negative lines to the positive lines they reverse.

    Returns one row per pair, with the gap in days. A reversal just after period close may indicate window dressing.
    """
    return corrections.find_reversal_pairs(read_lines(spark, source))


def correction_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Trace each credit note through any intermediate notes to its root sales invoice.

    Returns one row per note. A null ``root_invoice`` marks a revenue reduction that cannot be traced to an invoice.
    """
    return corrections.trace_correction_chains(read_lines(spark, source))


def circular_transfers(spark: SparkSession, source: Source) -> DataFrame:
    """Find accounts whose journal entry transfers form a cycle within one month.

    Returns one row per month and account in a cycle. Circular transfers inflate turnover and obscure cost allocation.
    """
    return transfers.find_circular_transfers(read_lines(spark, source))


def entry_risk_by_user(spark: SparkSession, source: Source) -> DataFrame:
    """Count lines with risk indicators per user and month.

    The indicators are weekend, night or late entry, a missing timestamp, a wrong period, and round manual amounts.
    """
    return entries.entry_risk_by_user(read_lines(spark, source))


def first_digit_test(spark: SparkSession, source: Source) -> DataFrame:
    """Test the leading digits of each user's amounts against Benford's law.

    Returns nine rows per user. Fabricated amounts tend to have overly uniform digits, which produces large z-scores.
    """
    return entries.first_digit_test(read_lines(spark, source))


def approx_amount_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of amounts for each main account and year.

    Use these to set per-account review thresholds.
    """
    return entries.approx_amount_quantiles(read_lines(spark, source))


def monetary_unit_sample(spark: SparkSession, source: Source) -> DataFrame:
    """Sample documents for audit, giving every monetary unit the same selection probability.

    Sampling is systematic, one point per 250,000 PLN, so it is reproducible and always includes larger documents.
    """
    return entries.monetary_unit_sample(read_lines(spark, source))
