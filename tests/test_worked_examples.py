"""Edge-case tests for jobs, using ledgers small enough to verify by hand. All tax IDs are synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from saldera import schemas
from saldera.jobs import JOBS
from saldera.quality.repairs import REPAIRED_LEDGER, repair_ledger
from tests.awkward_tables import write_tables
from tests.support import CHART_ROWS, make_ledger_row, make_raw_ledger_df, rows

SUPPLIER = "210-DOSTAWCA-1"
CUSTOMER = "200-KLIENT-1"
CUSTOMER_VAT = "220-KLIENT-1"
TAX_ID = "1234563218"


@pytest.fixture
def job(spark, tmp_path):
    """Return a function that runs a named job on ledger rows, the test chart of accounts and any extra tables."""

    def run_job(name, *ledger_rows, **extra_tables):
        chart_rows = table(schemas.CHART_OF_ACCOUNTS, *CHART_ROWS)
        return JOBS[name](
            spark,
            write_tables(
                tmp_path,
                raw_ledger=ledger_rows,
                chart_of_accounts=chart_rows,
                **extra_tables,
            ),
        )

    return run_job


def table(schema, *values):
    return [dict(zip(schema.names, row, strict=True)) for row in values]


def date_at_offset(days, start_date=date(2024, 1, 1)):
    return start_date + timedelta(days)


def make_eur_fields(original_amount, rate, **extra_fields):
    return {
        "currency": "EUR",
        "amount_original_raw": original_amount,
        "exchange_rate_raw": rate,
        **extra_fields,
    }


def test_netting_includes_sales_vat_receivable_and_lines_without_tax_id(job):
    result_df = job(
        "netting_candidates",
        make_ledger_row("FS/1", CUSTOMER, "700", 100, counterparty_nip=TAX_ID),
        make_ledger_row("FS/1", "222-1", CUSTOMER_VAT, 23),
        make_ledger_row("FV/1", "401", SUPPLIER, 500, counterparty_nip=f"PL {TAX_ID}"),
        make_ledger_row("WB/1", SUPPLIER, "131", 300, None),
        make_ledger_row(
            "FS/2", "200-KLIENT-2", "700", 80, counterparty_nip="DE123456789"
        ),
        make_ledger_row(
            "FV/2", "401", "210-DOSTAWCA-2", 500, counterparty_nip="DE123456789"
        ),
        make_ledger_row("WB/2", "210-DOSTAWCA-2", "131", 500),
    )
    assert rows(result_df) == [(TAX_ID, 123, 200, 123)]


def test_vat_is_repaid_on_portion_unpaid_at_day_120(job):
    def make_invoice_rows(invoice_number, net_amount, day_offset=0):
        debit_amounts = {"401": net_amount, "223-1": net_amount * 23 // 100}
        return [
            make_ledger_row(
                "FV/1",
                debit,
                SUPPLIER,
                amount,
                date_at_offset(day_offset),
                invoice_number=invoice_number,
            )
            for debit, amount in debit_amounts.items()
        ]

    def make_payment(description, amount, day_offset):
        return make_ledger_row(
            "WB/1",
            SUPPLIER,
            "131",
            amount,
            date_at_offset(day_offset),
            description=description,
        )

    result_df = job(
        "unpaid_input_vat",
        *[*make_invoice_rows("A", 10000), make_payment("za a", 1, 5)],
        *[
            *make_invoice_rows("B", 100),
            *make_invoice_rows("C", 300),
            make_payment("B, C", 246, 9),
        ],
        *[
            *make_invoice_rows("D", 100),
            make_payment("D", 100, 0),
            make_payment("D", 23, 120),
        ],
        *[*make_invoice_rows("E", 100), make_payment("E", 123, 121)],
        *[
            *make_invoice_rows("F", 100, 79),
            *make_invoice_rows("G", 100, 80),
            *make_invoice_rows("H", 100, 200),
        ],
    )
    assert rows(
        result_df, "invoice_ref", "overdue_on", "paid_in_time", "vat_to_repay"
    ) == [
        ("A", date_at_offset(121), 1, Decimal("2299.81")),
        ("B", date_at_offset(121), 61.5, 11.5),
        ("C", date_at_offset(121), 184.5, 34.5),
        ("E", date_at_offset(121), 0, 23),
        ("F", date_at_offset(200), 0, 23),
    ]


def test_any_debit_or_credit_resets_account_dormancy(job):
    def make_invoice_and_payment(account, days_to_payment):
        return [
            make_ledger_row("FV/1", "401", account, 5, date_at_offset(0)),
            make_ledger_row("WB/1", account, "131", 5, date_at_offset(days_to_payment)),
        ]

    result_df = job(
        "dormant_supplier_payments",
        *[
            *make_invoice_and_payment("210-A", 180),
            *make_invoice_and_payment("210-B", 181),
        ],
        *[
            *make_invoice_and_payment("210-C", 244),
            make_ledger_row("PK/1", "210-C", "401", 1, date_at_offset(242)),
        ],
        *[
            *make_invoice_and_payment("210-D", 244),
            make_ledger_row("NK/1", "401", "210-D", None, date_at_offset(100)),
        ],
    )
    assert rows(result_df) == [
        ("210-B", date_at_offset(181), 5, date_at_offset(0), 181)
    ]


def test_year_end_balances_carry_forward_and_separate_debit_and_credit_accounts(job):
    result_df = job(
        "year_end_balances",
        make_ledger_row("FV/1", "401", SUPPLIER, 100, "2022-12-31"),
        make_ledger_row("WB/1", "210-DOSTAWCA-2", "401", 30, "2022-06-01"),
        make_ledger_row("WB/2", SUPPLIER, "401", 100, "2024-01-01"),
    )
    assert rows(result_df.drop("account_category")) == [
        *(
            (year, *balances)
            for year in (2022, 2023)
            for balances in [("payables", 30, 100, 2), ("running", 70, 0, 1)]
        ),
        (2024, "payables", 30, 0, 1),
        (2024, "running", 0, 30, 1),
    ]


def test_working_capital_days_use_trailing_three_month_window(job):
    sale_rows = [
        make_ledger_row("FS/1", CUSTOMER, "700", 100),
        make_ledger_row("FS/1", "222-1", CUSTOMER_VAT, 24),
    ]
    later_rows = [
        make_ledger_row("WB/1", "131", CUSTOMER, 62, "2024-02-29"),
        make_ledger_row("FV/1", "401", SUPPLIER, 9, "2024-04-01"),
    ]
    assert rows(job("working_capital_days", *sale_rows, *later_rows)) == [
        (date(2024, 1, 31), 124, 0, 31, None),
        (date(2024, 2, 29), 62, 0, 30, None),
        (date(2024, 3, 31), 62, 0, 45.5, None),
        (date(2024, 4, 30), 62, 9, None, 90),
    ]


def test_zero_rated_sales_are_netted_per_normalized_tax_id(job):
    result_df = job(
        "zero_rated_sales",
        make_ledger_row("FS/1", "700", "222-0", 100, counterparty_nip="DE123456789"),
        make_ledger_row("NK/1", "700", "222-0", -30, counterparty_nip="de 123456789"),
        make_ledger_row("FS/2", "700", "222-0", 7, counterparty_nip=f"PL{TAX_ID}"),
        *[
            make_ledger_row("FS/3", "700", "222-1", 1),
            make_ledger_row("PK/1", "700", "222-0", 1),
            make_ledger_row("FS/4", "222-1", "222-0", 1),
        ],
    )
    assert rows(result_df) == [
        (2024, 1, TAX_ID, 7, 1, "valid"),
        (2024, 1, "DE123456789", 70, 2, "foreign"),
    ]


def test_receivables_aging_uses_30_60_90_day_buckets_and_fifo_allocation(job):
    month_end = date(2024, 6, 30)
    amounts_by_age = {30: 1, 31: 2, 60: 4, 61: 8, 90: 16, 91: 32}
    sales = [
        make_ledger_row(
            f"FS/{age}", CUSTOMER, "700", amount, date_at_offset(-age, month_end)
        )
        for age, amount in amounts_by_age.items()
    ]
    receipts = [
        make_ledger_row("WB/1", "131", CUSTOMER, 30, month_end),
        make_ledger_row("WB/2", "131", "200-KLIENT-2", 5, month_end),
    ]
    assert rows(job("receivables_month_end_aging", *sales, *receipts))[-1] == (
        month_end,
        1,
        6,
        24,
        2,
        5,
        1,
    )


def test_doubtful_debt_allowance_uses_share_outstanding_after_one_year(job):
    result_df = job(
        "doubtful_debt_allowance",
        make_ledger_row("FS/1", CUSTOMER, "700", 100, "2023-01-10"),
        make_ledger_row("WB/1", "131", CUSTOMER, 50, "2024-01-31"),
        make_ledger_row("WB/2", "131", CUSTOMER, 25, "2024-02-01"),
        make_ledger_row("FS/2", "200-KLIENT-2", "700", 40, "2024-01-29"),
        make_ledger_row("FS/3", "200-KLIENT-2", "700", 10, "2024-01-30"),
    )
    assert rows(result_df) == [
        (CUSTOMER, "over_90", date(2024, 2, 29), 25, None, None),
        ("200-KLIENT-2", "0_30", date(2024, 2, 29), 10, 0.5, 5),
        ("200-KLIENT-2", "31_60", date(2024, 2, 29), 40, 0.25, 10),
    ]


def test_fx_differences_are_rounded_per_single_invoice_payment(job):
    result_df = job(
        "realised_fx_differences",
        make_ledger_row(
            "FV/1",
            "401",
            SUPPLIER,
            430,
            **make_eur_fields(100, "4.3", invoice_number="A"),
        ),
        make_ledger_row(
            "FV/2",
            "401",
            SUPPLIER,
            430,
            **make_eur_fields(100, "4.3", invoice_number="B"),
        ),
        *[
            make_ledger_row(
                "WB/1",
                SUPPLIER,
                "131",
                4,
                **make_eur_fields(1, "4.295", description="A"),
            )
        ]
        * 2,
        make_ledger_row(
            "WB/2",
            SUPPLIER,
            "131",
            45,
            **make_eur_fields(10, "4.5", invoice_number=" b "),
        ),
        make_ledger_row(
            "WB/3", SUPPLIER, "131", 800, **make_eur_fields(200, 4, description="A B")
        ),
    )
    assert rows(result_df) == [(2024, 1, "EUR", 3, Decimal("0.02"), 2)]


def test_balances_are_revalued_at_lower_median_rate_of_last_day(job):
    result_df = job(
        "fx_revaluation",
        make_ledger_row(
            "FV/1", "401", SUPPLIER, 900, date_at_offset(0), **make_eur_fields(100, 9)
        ),
        make_ledger_row(
            "FV/2", "401", SUPPLIER, 4, date_at_offset(1), **make_eur_fields(1, "4.005")
        ),
        make_ledger_row(
            "WB/1", SUPPLIER, "131", 10, date_at_offset(1), **make_eur_fields(2, 5)
        ),
        make_ledger_row(
            "PK/1", "401", "402", 1, date_at_offset(2), **make_eur_fields(1, 0)
        ),
    )
    assert rows(result_df.drop("currency")) == [
        ("131", -2, -10, Decimal("4.005"), Decimal("-8.01"), Decimal("1.99")),
        (SUPPLIER, -99, -894, Decimal("4.005"), Decimal("-396.50"), Decimal("497.5")),
    ]


def test_fx_check_tolerates_one_grosz_difference_and_five_percent_rate_deviation(job):
    cases = {
        "grosz": ("4.01", 4),
        "more": ("4.0101", 4),
        "usual": (4, 4),
        "edge": ("4.2", "4.2"),
        "odd": ("4.2", "4.200001"),
    }
    lines = [
        make_ledger_row(name, "401", SUPPLIER, amount, **make_eur_fields(1, rate))
        for name, (amount, rate) in cases.items()
    ]
    result_df = job(
        "check_fx_conversion",
        *lines,
        make_ledger_row("blank", "401", SUPPLIER, 4, **make_eur_fields(1, None)),
    )
    expected = [
        ("blank", 4, "missing_input"),
        ("more", 4, "wrong_product"),
        ("odd", 4, "odd_rate"),
    ]
    assert rows(result_df, "document_number", "day_rate", "problem") == expected


def test_vat_check_tolerance_is_five_grosz(job):
    result_df = job(
        "check_vat_rate",
        *[
            make_ledger_row("FV/1", "401", SUPPLIER, 100),
            make_ledger_row("FV/1", "223-1", SUPPLIER, "23.05"),
        ],
        *[
            make_ledger_row("FV/2", "401", SUPPLIER, "0.5", None),
            make_ledger_row("FV/2", "223-1", SUPPLIER, "0.0699"),
        ],
        *[
            make_ledger_row("NK/1", "700", "222-1", -100),
            make_ledger_row("NK/1", "222-1", CUSTOMER_VAT, -8),
        ],
        *[
            make_ledger_row("FS/1", "700", "222-1", 100),
            make_ledger_row("FS/1", "222-1", "222-0", 1),
        ],
    )
    assert rows(result_df) == [
        ("FV/2", "FV", 0.5, Decimal("0.0699"), Decimal("0.12")),
        ("NK/1", "NK", -100, -8, -23),
    ]


def test_chart_edit_applies_from_effective_date_and_latest_edit_breaks_ties(job):
    edits = [
        (2, date_at_offset(31), "760", "", "cost", ""),
        (1, date_at_offset(31), "760", "", "revenue", ""),
        (3, date_at_offset(60), "760", "", None, ""),
    ]
    lines = [
        make_ledger_row("FS/1", "760", "222-1", 10, date_at_offset(day_offset))
        for day_offset in (30, 31, 60)
    ]
    result_df = job(
        "pl_by_dated_chart", *lines, chart_edits=table(schemas.CHART_EDITS, *edits)
    )
    assert rows(result_df) == [
        (2024, 1, 20, 0, 0),
        (2024, 2, 0, 10, 1),
        (2024, 3, 0, 0, 1),
    ]


def test_period_closes_at_end_of_fifth_day_of_next_month(job):
    result_df = job(
        "pl_as_of_close",
        make_ledger_row(
            "FS/1",
            "700",
            "222-1",
            100,
            "2023-12-31",
            entered_at_raw="2024-01-05 23:59:59",
        ),
        make_ledger_row(
            "FS/2", "700", "222-1", 20, "2023-12-01", entered_at_raw="2024-01-06"
        ),
        make_ledger_row(
            "FV/1", "401", SUPPLIER, 3, "2023-12-01", entered_at_raw="2024-03-01"
        ),
        make_ledger_row("FV/2", "401", SUPPLIER, 40, "2023-12-01"),
    )
    assert rows(result_df) == [(2023, 12, 60, 20, 3, 77, 2)]


def test_drilldown_counts_distinct_documents_at_every_level(job):
    lines = [
        make_ledger_row("FV/1", "401", SUPPLIER, 1, "2024-03-31"),
        make_ledger_row("FV/1", "402", SUPPLIER, 2, "2024-04-01"),
    ]
    result_df = job(
        "pl_drilldown",
        *lines,
        make_ledger_row("FV/2", "402", SUPPLIER, 4, "2024-04-01"),
    )
    assert result_df.count() == 14
    assert rows(
        result_df.filter("account_code IS NULL").drop(
            "account_category", "account_code"
        )
    ) == [
        (None, None, None, 7, 3, 2),
        (2024, None, None, 7, 3, 2),
        (2024, 1, None, 1, 1, 1),
        (2024, 1, 3, 1, 1, 1),
        (2024, 2, None, 6, 2, 2),
        (2024, 2, 4, 6, 2, 2),
    ]


def test_new_version_starts_only_when_postings_differ_from_previous_export(job):
    posting = {
        "nr_dok": "FV/1",
        "data_ks": "15.01.2024",
        "konto_wn": "401",
        "konto_ma": SUPPLIER,
    }
    amounts_by_export = {1: ["?", "5"], 2: ["5", "5", ""], 4: ["5,00", ""]}
    export_rows = [
        {**posting, "export_no": export_no, "kwota_pln": amount}
        for export_no, amounts in amounts_by_export.items()
        for amount in amounts
    ]
    lines = [make_ledger_row("FV/1", "401", SUPPLIER, amount) for amount in (5, None)]
    result_df = job(
        "document_versions",
        *lines,
        make_ledger_row("", "401", SUPPLIER, 1),
        ledger_export=export_rows,
    )
    assert rows(result_df) == [
        ("FV/1", 1, 0, 2, 2, 5),
        ("FV/1", 2, 2, 4, 3, 10),
        ("FV/1", 3, 4, None, 2, 5),
    ]


def test_zero_budget_is_overspent_and_missing_budget_is_unbudgeted(job):
    budget_values = [
        (1, "401", 60),
        (1, "401", 40),
        (2, "401", 0),
        (3, "401", None),
        (4, "401", 8),
        (13, "401", 1),
        (1, "700", 1),
    ]
    budget = table(
        schemas.BUDGET,
        *((index, 2024, *row) for index, row in enumerate(budget_values)),
    )
    costs = [
        make_ledger_row("FV/1", "401", SUPPLIER, amount, f"2024-0{month}-01")
        for month, amount in [(1, 100), (2, 5), (3, 2)]
    ]
    assert rows(
        job("budget_variance", *costs, budget=budget).drop(
            "posting_year", "account_code"
        )
    ) == [
        (1, 100, 100, 0, 0, 0, "within"),
        (2, 5, 0, 5, None, 5, "over"),
        (3, 2, 0, 2, None, 7, "unbudgeted"),
        (4, 0, 8, -8, -1, -1, "within"),
    ]


def test_repair_fills_only_missing_values_and_is_idempotent(spark, warehouse):
    raw_df = make_raw_ledger_df(
        spark,
        make_ledger_row("FV/1", "401", SUPPLIER, 1, "2024-01-09 12:00"),
        make_ledger_row(
            "FV/1", "402", SUPPLIER, None, None, **make_eur_fields("-0.5", "4.01")
        ),
        make_ledger_row(
            "FV/2", "403", SUPPLIER, None, "2024-01-02 08:00", amount_original_raw=7
        ),
        make_ledger_row(
            "",
            "404",
            SUPPLIER,
            None,
            None,
            **make_eur_fields(10**13, 100),
            document_date_raw="2024-03-03 09:00",
        ),
        make_ledger_row("", "405", SUPPLIER, 2, None),
    )
    repair_ledger(warehouse, raw_df)
    assert rows(
        repair_ledger(warehouse, raw_df),
        "debit_account",
        "amount_source",
        "date_source",
    ) == [
        ("402", "converted", "same_document"),
        ("403", "original", "given"),
        ("404", "none", "document_date"),
        ("405", "given", "none"),
    ]
    repaired_df = warehouse.read(REPAIRED_LEDGER)
    assert repaired_df.dtypes == raw_df.dtypes
    assert rows(repaired_df, "debit_account", "amount_pln_raw", "posting_date_raw") == [
        ("401", 1, datetime(2024, 1, 9, 12)),
        ("402", Decimal("-2.01"), datetime(2024, 1, 9)),
        ("403", 7, datetime(2024, 1, 2, 8)),
        ("404", None, datetime(2024, 3, 3)),
        ("405", 2, None),
    ]
