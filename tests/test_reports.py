"""Test the main reports and their data quality checks on ledgers small enough to verify by hand."""

from datetime import date, timedelta
from decimal import Decimal
from math import comb

import pytest
from pyspark.sql import functions as F

from saldera.jobs import JOBS
from saldera.quality.checks import AcceptedValues, CheckTarget, NotNull, count_failures
from saldera.quality.suite import CHECKS, unbalanced_totals, vat_out_of_bounds
from saldera.reports import dashboard
from saldera.reports.aging import payables_aging
from saldera.reports.allocation import payables_oldest_first
from saldera.reports.matching import match_payments_by_amount
from saldera.reports.monthly import monthly_postings
from saldera.reports.payables import (
    accounts_payable,
    payable_status_counts,
    payables_by_reference,
)
from saldera.reports.profit_and_loss import pl_by_period
from saldera.reports.vat import vat_settlement, vat_summary
from saldera.session import create_small_dataframe
from saldera.staging.inputs import read_lines
from saldera.staging.ledger import attach_chart, stage_ledger
from tests.support import (
    make_chart_df,
    make_ledger_row,
    make_journal_lines_df,
    make_raw_ledger_df,
    rows,
)

SUPPLIER = "210-DOSTAWCA-1"


def staged(spark, *ledger_rows):
    return stage_ledger(make_raw_ledger_df(spark, *ledger_rows), make_chart_df(spark))


def test_profit_and_loss_combines_years_rounds_once_and_excludes_bank_and_journal_entries(
    spark,
):
    ledger_df = staged(
        spark,
        make_ledger_row("FS/1", "700", "222-1", "100.003", "2023-01-10"),
        make_ledger_row("FS/2", "700", "222-1", "50.003", "2024-01-10"),
        make_ledger_row("NK/1", "700", "222-1", -20),
        make_ledger_row("FV/1", "401", SUPPLIER, 30),
        make_ledger_row("WB/1", "402", "131", 7),
        make_ledger_row("PK/1", "431", "231", 1000),
        make_ledger_row("FV/2", "223-1", SUPPLIER, 5, "2024-02-01"),
        make_ledger_row("FV/3", "401", SUPPLIER, None, "2024-03-01"),
        make_ledger_row("FS/3", "760", "222-1", 4, None),
    )
    assert rows(pl_by_period(ledger_df)) == [
        (None, 8, 0, 8),
        (1, Decimal("130.01"), 30, Decimal("100.01")),
        (2, 0, 0, 0),
    ]


def test_stored_profit_and_loss_is_returned_in_month_order(spark, awkward_dir):
    *months, last_month = [
        row.posting_month_num
        for row in JOBS["pl_by_period"](spark, awkward_dir).collect()
    ]
    assert months == sorted(months) and last_month is None


def test_payables_join_each_invoice_line_to_all_payments_by_supplier(spark):
    lines_df = make_journal_lines_df(
        spark,
        make_ledger_row("FV/1", "401", SUPPLIER, 100, "2024-01-10"),
        make_ledger_row("WB/1", SUPPLIER, "131", 60, "2024-01-05"),
        make_ledger_row("WB/2", SUPPLIER, "131", 40, None),
        make_ledger_row("FV/2", "401", "210-DOSTAWCA-2", 70, "2024-01-31"),
        make_ledger_row("FV/3", "401", "210-DOSTAWCA-2", 5, None),
    )
    columns = [
        "document_number",
        "payment_amount_pln",
        "payment_status",
        "days_outstanding",
    ]
    assert rows(accounts_payable(lines_df), *columns) == [
        ("FV/1", 40, "outstanding", 21),
        ("FV/1", 60, "paid", -5),
        ("FV/2", None, "outstanding", 0),
        ("FV/3", None, "outstanding", None),
    ]


def test_status_counts_match_payables_table(spark, awkward_dir):
    lines_df = read_lines(spark, awkward_dir).replace("", None, "document_number")
    group_keys = [F.col("document_number").isNull(), "payment_status"]
    counts_df = payable_status_counts(lines_df).groupBy(*group_keys).sum("row_count")
    assert rows(counts_df) == rows(
        accounts_payable(lines_df).groupBy(*group_keys).count()
    )


def test_reports_from_monthly_aggregates_match_line_level_reports(spark, awkward_dir):
    lines_df = read_lines(spark, awkward_dir)
    monthly_df = monthly_postings(lines_df)
    assert rows(vat_summary(monthly_df, copies="line_count")) == rows(
        vat_summary(lines_df)
    )
    actual, expected = (
        rows(pl_by_period(attach_chart(df, make_chart_df(spark))))
        for df in (monthly_df, lines_df)
    )
    assert actual == expected


def test_vat_categories_and_input_output_difference_threshold(spark):
    summary_df = vat_summary(
        make_journal_lines_df(
            spark,
            make_ledger_row("FV/1", "223-1", SUPPLIER, 20005),
            make_ledger_row("FS/1", "222-1", "220-KLIENT-1", 3),
            make_ledger_row("PK/1", "223-1", "222-0", 2),
            make_ledger_row("FS/2", "700", "222-0", 999),
            make_ledger_row(
                "FS/3", "222-1", "220-KLIENT-1", "20000.0001", "2024-02-01"
            ),
        )
    )
    amount_over_limit = Decimal("20000.0001")
    assert rows(summary_df) == [
        (1, "input", 20005, 1),
        (1, "output", 3, 1),
        (1, "output_exp_0_pct", 2, 1),
        (2, "output", amount_over_limit, 1),
    ]
    assert rows(vat_out_of_bounds(summary_df)) == [
        (2, 0, amount_over_limit, amount_over_limit)
    ]


def test_excess_input_vat_carries_forward_across_empty_months_and_year_end(spark):
    lines_df = make_journal_lines_df(
        spark,
        make_ledger_row("FV/1", "223-1", SUPPLIER, 100, "2023-11-01"),
        make_ledger_row("FS/1", "222-1", "220-KLIENT-1", 130, "2024-01-01"),
    )
    assert rows(vat_settlement(lines_df)) == [
        (2023, 11, 100, 0, 0, 0, 100),
        (2023, 12, 0, 0, 100, 0, 100),
        (2024, 1, 0, 130, 100, 30, 0),
    ]


def test_document_is_unbalanced_above_one_grosz_tolerance(spark):
    ledger_df = staged(
        spark,
        make_ledger_row("PK/1", "401", "", "0.01"),
        make_ledger_row("PK/2", "401", "", "0.0101"),
        make_ledger_row("PK/2", "401", "210", 5),
        make_ledger_row("PK/3", "401", " ", 9),
        make_ledger_row("PK/4", "401", "", 9),
        make_ledger_row("PK/4", "", "210", 9),
    )
    assert rows(unbalanced_totals(ledger_df)) == [("PK/2", Decimal("5.0101"), 5)]


def test_not_null_counts_rows_and_accepted_values_counts_distinct_values(spark):
    df = create_small_dataframe(
        spark,
        [("PLN",), ("pln",), ("pln",), ("",), (None,), (None,), (None,)],
        "currency string",
    )
    failures_df = count_failures(
        CheckTarget(df), [NotNull("currency"), AcceptedValues("currency", ("PLN",))]
    )
    assert rows(failures_df) == [
        ("accepted_values", "currency", 2, 7, None),
        ("not_null", "currency", 3, 7, None),
    ]
    assert sum(map(len, CHECKS.values())) == 23


def test_payments_settle_oldest_invoices_first(spark):
    lines_df = make_journal_lines_df(
        spark,
        make_ledger_row("FV/1", "401", SUPPLIER, 100, "2024-01-01"),
        make_ledger_row("FV/2", "401", SUPPLIER, 100, "2024-03-01"),
        make_ledger_row("WB/1", SUPPLIER, "131", 130, "2024-02-01"),
        make_ledger_row("WB/2", SUPPLIER, "131", 90, "2024-04-01"),
    )
    allocations = rows(
        payables_oldest_first(lines_df),
        "charge_document",
        "settlement_document",
        "allocated",
    )
    assert allocations == [
        ("FV/1", "WB/1", 100),
        ("FV/2", "WB/1", 30),
        ("FV/2", "WB/2", 70),
    ]


def test_equal_amount_invoice_combinations_are_counted_without_enumeration(spark):
    invoices = [make_ledger_row(f"FV/{i}", "401", SUPPLIER, 100) for i in range(2000)]
    payments = [
        make_ledger_row(f"WB/{amount}", SUPPLIER, "131", amount)
        for amount in (100, 200, 300, 400)
    ]
    small_invoices = [
        make_ledger_row(f"FV/{suffix}", "401", SUPPLIER, amount)
        for suffix, amount in zip("cab", (1, 1, 5), strict=True)
    ]
    lines_df = make_journal_lines_df(
        spark,
        *invoices,
        *payments,
        *small_invoices,
        make_ledger_row("WB/7", SUPPLIER, "131", 7),
    )
    assert rows(
        match_payments_by_amount(lines_df),
        "payment_amount",
        "set_size",
        "match_count",
        "invoice_documents",
    ) == [
        (7, 3, 1, "FV/a|FV/b|FV/c"),
        *((100 * size, size, comb(2000, size), None) for size in (1, 2, 3)),
        (400, None, 0, None),
    ]


def test_each_dashboard_fact_matches_exactly_one_row_per_lookup(spark, warehouse):
    lines_df = make_journal_lines_df(
        spark,
        make_ledger_row("FS/1", "760", "999", 5, "2024-02-28"),
        make_ledger_row("FS/2", "760", "9-X", 5, "2024-03-01"),
    )
    facts_df = dashboard.publish_dashboard(warehouse, lines_df, make_chart_df(spark))
    accounts_df = warehouse.read(dashboard.ACCOUNTS)
    calendar_df = warehouse.read(dashboard.CALENDAR)
    assert rows(accounts_df, "account_code", "account_category") == [
        ("760", "revenue"),
        ("999", None),
    ]
    assert rows(calendar_df, "day") == [
        (date(2024, 2, 28),),
        (date(2024, 2, 29),),
        (date(2024, 3, 1),),
    ]
    with pytest.raises(dashboard.LookupIntegrityError):
        dashboard.validate_lookups(
            facts_df, accounts_df.union(accounts_df), calendar_df
        )


def test_aging_buckets_are_inclusive_and_payments_apply_oldest_first(spark):
    as_of = date(2024, 6, 30)
    ages = (0, 30, 31, 60, 61, 90, 91)
    invoices = [
        make_ledger_row(f"FV/{age}", "401", SUPPLIER, 100, as_of - timedelta(age))
        for age in ages
    ]
    payments = [
        make_ledger_row("WB/1", SUPPLIER, "131", 130, as_of),
        make_ledger_row("WB/2", SUPPLIER, "131", 999, as_of + timedelta(1)),
    ]
    assert rows(payables_aging(make_journal_lines_df(spark, *invoices, *payments))) == [
        (SUPPLIER, as_of, 200, 200, 170, 0, 0)
    ]


def test_matches_invoice_reference_at_end_of_long_description(spark):
    lines_df = make_journal_lines_df(
        spark,
        make_ledger_row(
            "FV/1", "401", SUPPLIER, 100, "2024-01-01", invoice_number=" f/1 "
        ),
        make_ledger_row(
            "FV/2", "401", SUPPLIER, 100, "2024-01-05", invoice_number="F/10"
        ),
        make_ledger_row(
            "WB/1",
            SUPPLIER,
            "131",
            100,
            "2024-01-11",
            description="przelew " * 20_000 + "F/1;f/1",
        ),
        make_ledger_row("WB/2", "210-DOSTAWCA-2", "131", 100, description="F/10"),
    )
    statuses = rows(
        payables_by_reference(lines_df),
        "invoice_ref",
        "payment_count",
        "payment_status",
        "days_outstanding",
    )
    assert statuses == [("F/1", 1, "paid", 10), ("F/10", 0, "outstanding", 0)]
