"""Tests for the audit procedures, using ledgers small enough to verify by hand."""

from decimal import Decimal

from saldera.audit.corrections import trace_correction_chains, find_reversal_pairs
from saldera.audit.duplicates import find_duplicate_invoices, find_duplicate_payments
from saldera.audit.entries import monetary_unit_sample
from saldera.audit.suppliers import dormant_supplier_payments, find_split_purchases
from saldera.audit.transfers import find_circular_transfers
from saldera.quality.consistency import document_number_gaps
from tests.support import (
    make_ledger_row,
    make_journal_lines_df,
    make_raw_ledger_df,
    rows,
)

SUPPLIER = "210-DOSTAWCA-1"


def test_reversal_matches_latest_open_posting(spark):
    amounts = [-5, 5, 5, -5, -5, -5]
    ledger_rows = [
        make_ledger_row(f"PK/{day}", "401", "640", amount, f"2024-01-0{day}")
        for day, amount in enumerate(amounts, start=1)
    ]
    pairs = rows(
        find_reversal_pairs(make_journal_lines_df(spark, *ledger_rows)),
        "original_document",
        "reversal_document",
        "days_between",
    )
    assert pairs == [("PK/2", "PK/5", 3), ("PK/3", "PK/4", 1)]


def test_correction_chains_resolve_to_original_invoice_unless_cyclic(spark):
    target_by_note = {"K1": "S1", "K2": "K1", "K3": "K4", "K4": "K3", "K5": "S9"}
    note_rows = [
        make_ledger_row(
            "NK/1",
            "200-KLIENT-1",
            "700",
            -1,
            invoice_number=note,
            description=f"{note} do {target}",
        )
        for note, target in target_by_note.items()
    ]
    chains_df = trace_correction_chains(
        make_journal_lines_df(
            spark,
            make_ledger_row("FS/1", "200-KLIENT-1", "700", 9, invoice_number="S1"),
            *note_rows,
        )
    )
    assert rows(chains_df.drop("note_amount")) == [
        ("K1", "S1", "S1", 1),
        ("K2", "K1", "S1", 2),
        ("K3", "K4", None, None),
        ("K4", "K3", None, None),
        ("K5", None, None, None),
    ]


def test_circular_transfers_require_cycle_within_same_month(spark):
    lines_df = make_journal_lines_df(
        spark,
        make_ledger_row("PK/1", "502", "501", 10),
        make_ledger_row("PK/2", "501", "502", 7),
        make_ledger_row("PK/3", "503", "502", 99),
        make_ledger_row("PK/4", "501", "503", 99, "2024-02-01"),
    )
    assert rows(find_circular_transfers(lines_df)) == [
        (2024, 1, "501", "501", 2, 17),
        (2024, 1, "502", "501", 2, 17),
    ]


def test_duplicate_invoice_detection_ignores_punctuation_and_excludes_reversed_postings(
    spark,
):
    lines_df = make_journal_lines_df(
        spark,
        make_ledger_row("FV/0", "401", SUPPLIER, 90, None, invoice_number="f-1 24"),
        make_ledger_row("FV/1", "401", SUPPLIER, 100, invoice_number="F/1/24"),
        make_ledger_row("FV/2", "401", SUPPLIER, 100, invoice_number="F/1/24"),
        make_ledger_row("FV/2", "401", SUPPLIER, -100, invoice_number="F/1/24"),
    )
    columns = ["document_number", "original_document", "same_amount"]
    assert rows(find_duplicate_invoices(lines_df), *columns) == [
        ("FV/0", "FV/1", False)
    ]


def test_flags_duplicate_payments_within_14_days_and_dormant_suppliers_after_180(spark):
    days = [
        "2024-01-01",
        "2024-01-01",
        "2024-01-15",
        "2024-01-30",
        "2024-07-28",
        "2025-01-25",
    ]
    lines_df = make_journal_lines_df(
        spark,
        *(make_ledger_row(f"WB/{day}", SUPPLIER, "131", 100, day) for day in days),
    )
    assert rows(find_duplicate_payments(lines_df), "document_number", "days_apart") == [
        ("WB/2024-01-15", 14)
    ]
    assert rows(dormant_supplier_payments(lines_df), "days_idle") == [(181,)]


def test_split_purchases_include_only_invoices_within_limit_in_same_week(spark):
    gross_by_day = {14: 9000, 15: 9000, 16: 20000, 21: 6001, 22: 9000, 23: 6000}
    ledger_rows = [
        make_ledger_row(f"FV/{day}", "401", SUPPLIER, gross, f"2024-01-{day}")
        for day, gross in gross_by_day.items()
    ]
    assert rows(
        find_split_purchases(make_journal_lines_df(spark, *ledger_rows)),
        "invoice_count",
        "total_pln",
    ) == [(2, 15001)]


def test_monetary_unit_sample_uses_inclusive_upper_bound(spark):
    amounts = {"A": "124999.9999", "B": "-0.0001", "C": "0", "D": "1", "E": "600000"}
    lines_df = make_journal_lines_df(
        spark,
        *(
            make_ledger_row(document, "401", "210", amount)
            for document, amount in amounts.items()
        ),
    )
    assert rows(monetary_unit_sample(lines_df)) == [
        ("B", Decimal("0.0001"), 125000, 1),
        ("E", 600000, 725001, 2),
    ]


def test_finds_document_number_gaps_within_and_across_blocks(spark):
    serials = {*range(1, 300), 1000} - {5, 63, 64, 127, 192}
    raw_df = make_raw_ledger_df(
        spark,
        *(make_ledger_row(f"FV/24/{serial:03d}", "", "", None) for serial in serials),
        make_ledger_row("FV/7", "", "", 1),
    )
    gaps = [(5, 5), (63, 64), (127, 127), (192, 192), (300, 999)]
    assert rows(document_number_gaps(raw_df)) == [
        ("FV/24", first, last, last - first + 1) for first, last in gaps
    ]
