"""Tests for streaming tables with late data, restarts and replayed micro-batches."""

from datetime import date, datetime
from decimal import Decimal
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from saldera import schemas
from saldera.session import create_small_dataframe
from saldera.sources.load_log import LOAD_LOG
from saldera.sources.loader import RAW_LEDGER
from saldera.storage.warehouse import Warehouse
from saldera.streaming import exports, receipts, runtime, sessions, totals
from saldera.streaming.runtime import read_parquet_stream
from tests.support import (
    make_chart_df,
    make_export_record,
    make_ledger_row,
    make_journal_lines_df,
    make_raw_ledger_df,
    rows,
    write_export,
)


class FailAfterWrite(Warehouse):
    """Warehouse that raises right after committing to ``table``, forcing the stream to replay the micro-batch."""

    def __init__(self, warehouse, table):
        super().__init__(warehouse.spark, warehouse.root)
        self.table = table

    def _switch(self, name, pointer):
        super()._switch(name, pointer)
        if name == self.table and pointer.parts:
            raise RuntimeError("power cut")


@pytest.fixture
def deliver(spark, warehouse, landing):
    """Return a function that appends rows to the landing folder and runs a job on all available input.

    If ``fail_after_table`` is set, the job first fails after committing to that table and is then restarted.
    """

    def run_batch(job, batch_df, fail_after_table=None):
        batch_df.coalesce(1).write.mode("append").parquet(str(landing))
        stream_df = read_parquet_stream(spark, str(landing), batch_df.schema)
        if fail_after_table:
            with pytest.raises(StreamingQueryException, match="power cut"):
                job(
                    stream_df, FailAfterWrite(warehouse, fail_after_table)
                ).awaitTermination()
        job(stream_df, warehouse).awaitTermination()

    return run_batch


def make_export_df(spark, *records):
    columns = schemas.LEDGER_EXPORT.names
    return create_small_dataframe(
        spark,
        [[record.get(column) for column in columns] for record in records],
        schemas.LEDGER_EXPORT,
    )


def test_incoming_files_are_loaded_and_logged_exactly_once(warehouse, landing):
    start_stream = partial(exports.stream_load_exports, str(landing))
    record = make_export_record("FV/1", "401", "210", "1,5", opis="two\nlines")
    write_export(landing / "small.csv", record)
    write_export(landing / "narrow.csv", record, header="Nr_dok")
    write_export(landing / "empty.csv", header="")
    with pytest.raises(StreamingQueryException, match="power cut"):
        start_stream(FailAfterWrite(warehouse, RAW_LEDGER)).awaitTermination()
    write_export(landing / "large.csv", *[record] * 20)
    write_export(landing / "blank.csv", "", header="")
    start_stream(warehouse).awaitTermination()

    assert (
        rows(warehouse.read(RAW_LEDGER), "amount_pln_raw", "description")
        == [(1.5, "two\nlines")] * 21
    )
    log_rows = rows(warehouse.read(LOAD_LOG), "file_id", "error_type", "rows_read")
    assert [(Path(file_id).stem, *outcome) for file_id, *outcome in log_rows] == [
        ("blank", "empty", None),
        ("empty", "empty", None),
        ("large", None, 20),
        ("narrow", "too_few_columns", None),
        ("small", None, 1),
    ]


def test_live_profit_is_rounded_only_after_aggregation(spark, warehouse, deliver):
    job = partial(totals.stream_pl_by_period, chart=make_chart_df(spark))
    sale = make_ledger_row("FS/1", "700", "222-1", "1.003")
    deliver(job, make_raw_ledger_df(spark, sale), fail_after_table=totals.LIVE_PL)
    deliver(
        job,
        make_raw_ledger_df(spark, sale, make_ledger_row("FV/1", "401", "210", 7, None)),
    )
    assert rows(warehouse.read(totals.LIVE_PL)) == [
        (None, None, 0, 7, -7),
        (2024, 1, Decimal("2.01"), 0, Decimal("2.01")),
    ]


def test_vat_alert_clears_when_monthly_gap_returns_within_bounds(
    spark, warehouse, deliver
):
    deliver(
        totals.stream_vat_bounds,
        make_raw_ledger_df(spark, make_ledger_row("FV/1", "223-1", "210", 20001)),
    )
    assert rows(warehouse.read(totals.LIVE_VAT), "vat_gap", "alert") == [(20001, True)]
    deliver(
        totals.stream_vat_bounds,
        make_raw_ledger_df(spark, make_ledger_row("FS/1", "222-1", "220", 1)),
    )
    assert rows(warehouse.read(totals.LIVE_VAT), "vat_gap", "alert") == [(20000, False)]


def test_replayed_batch_does_not_change_balances(spark, warehouse, deliver):
    first_batch_df = make_raw_ledger_df(
        spark,
        make_ledger_row("FV/1", "401", "210", 10),
        make_ledger_row("PK/1", "401", "", 1, None),
    )
    deliver(
        totals.stream_account_balances,
        first_batch_df,
        fail_after_table=totals.LIVE_BALANCES,
    )
    deliver(
        totals.stream_account_balances,
        make_raw_ledger_df(
            spark, make_ledger_row("PK/2", "210", "210", 4, "2020-01-01")
        ),
    )
    last_posting_date = date(2024, 1, 15)
    assert rows(totals.read_account_balances(warehouse)) == [
        ("210", 4, 14, -10, 3, last_posting_date),
        ("401", 11, 0, 11, 2, last_posting_date),
    ]


def test_running_stream_is_immediately_readable_and_picks_up_new_files(
    spark, warehouse, landing
):
    stream_df = read_parquet_stream(spark, str(landing), schemas.RAW_LEDGER)
    query = totals.stream_account_balances(
        stream_df, warehouse, interval="100 milliseconds"
    )
    try:
        assert rows(totals.read_account_balances(warehouse)) == []
        make_raw_ledger_df(spark, make_ledger_row("FV/1", "401", "210", 10)).write.mode(
            "append"
        ).parquet(str(landing))
        query.processAllAvailable()
        assert rows(totals.read_account_balances(warehouse), "account", "balance") == [
            ("210", -10),
            ("401", 10),
        ]
        assert any(
            name.startswith("rocksdb")
            for name in query.lastProgress.stateOperators[0].customMetrics
        )
    finally:
        query.stop()


def test_resent_lines_are_deduplicated_across_restarts(spark, warehouse, deliver):
    first_batch_df = make_export_df(
        spark, {"row_id": 1, "nr_dok": "A"}, {"row_id": 2, "nr_dok": "A", "kwota": ""}
    )
    deliver(
        exports.stream_drop_resent_lines,
        first_batch_df,
        fail_after_table=exports.DISTINCT_LINES,
    )
    deliver(
        exports.stream_drop_resent_lines,
        make_export_df(spark, {"nr_dok": "A"}, {"nr_dok": "A "}, {"typ_dok": "A"}),
    )
    assert rows(warehouse.read(exports.DISTINCT_LINES), "nr_dok", "typ_dok") == [
        ("", "A"),
        ("A", ""),
        ("A ", ""),
    ]


def test_older_export_never_overwrites_newer_document(spark, warehouse, deliver):
    def make_posting(export_no, document, amount, credit="210"):
        return {
            "export_no": export_no,
            "nr_dok": document,
            "konto_wn": "401",
            "konto_ma": credit,
            "kwota_pln": amount,
        }

    job = exports.stream_latest_documents
    deliver(
        job,
        make_export_df(spark, make_posting(2, "A", "5"), make_posting(1, "B", "9")),
        fail_after_table=exports.LATEST_DOCUMENTS,
    )
    late_rows = [
        *[make_posting(1, "A", "99")] * 3,
        make_posting(2, "A", "?"),
        make_posting(3, "B", "1", None),
        make_posting(3, "", "1"),
    ]
    deliver(job, make_export_df(spark, *late_rows))
    assert rows(exports.read_latest_documents(warehouse)) == [
        ("A", 2, 2, 5, 5, True),
        ("B", 3, 1, 1, 0, False),
    ]


def test_late_entry_merges_two_sessions(spark, warehouse, deliver):
    def make_entries_df(*times):
        return make_raw_ledger_df(
            spark,
            *(
                make_ledger_row(
                    "PK/1", "401", "210", 1, entered_at_raw=f"2024-03-31 {time}"
                )
                for time in times
            ),
        )

    deliver(
        sessions.stream_entry_sessions,
        make_entries_df("01:45", "02:45", "03:15:01"),
        fail_after_table=sessions.ENTRY_SESSIONS,
    )
    assert warehouse.read(sessions.ENTRY_SESSIONS).count() == 3
    deliver(sessions.stream_entry_sessions, make_entries_df("02:15"))
    assert rows(
        warehouse.read(sessions.ENTRY_SESSIONS), "session_start", "line_count"
    ) == [
        (datetime(2024, 3, 31, 1, 45), 3),
        (datetime(2024, 3, 31, 3, 15, 1), 1),
    ]


def test_receipts_match_invoices_regardless_of_arrival_order(spark, warehouse, deliver):
    def make_invoice(invoice_number):
        return make_ledger_row(
            f"FS/{invoice_number}",
            "200-KLIENT-1",
            "700",
            10,
            "2024-01-01",
            invoice_number=invoice_number,
        )

    def make_receipt(document, description, posting_date):
        return make_ledger_row(
            document, "131", "200-KLIENT-1", 10, posting_date, description=description
        )

    first_batch_df = make_raw_ledger_df(
        spark,
        make_invoice("A"),
        make_invoice("C"),
        make_receipt("WB/1", "za B,B", "2024-01-01"),
    )
    deliver(
        receipts.stream_match_receipts,
        first_batch_df,
        fail_after_table=receipts.RECEIPT_MATCHES,
    )
    late_rows = [
        make_invoice("B"),
        make_receipt("WB/2", "za A", "2024-03-01"),
        make_receipt("WB/3", "C", "2024-03-02"),
    ]
    deliver(receipts.stream_match_receipts, make_raw_ledger_df(spark, *late_rows))
    deliver(
        receipts.stream_match_receipts,
        make_raw_ledger_df(spark, make_ledger_row("PK/1", "401", "210", 1)),
    )
    matches = rows(
        receipts.read_receipt_matches(warehouse), "invoice_number", "receipt_document"
    )
    assert matches == [("A", "WB/2"), ("B", "WB/1"), ("C", None)]


def test_entry_batch_overwrites_only_affected_months(spark, warehouse, deliver):
    def process_entries(*timestamps):
        entries = (
            make_ledger_row("PK/1", "401", "210", 1, entered_at_raw=timestamp)
            for timestamp in timestamps
        )
        deliver(sessions.stream_entry_sessions, make_raw_ledger_df(spark, *entries))
        return warehouse.parts(sessions.ENTRY_SESSIONS)

    initial_parts = process_entries(
        "2023-06-05 10:00", "2024-01-31 23:40", "2024-02-01 00:50"
    )
    assert process_entries("2024-02-01 00:10").keys() == {
        "2023-06_2023-06",
        "2024-01_2024-02",
        "2024-02_2024-02",
    }
    assert dict(
        process_entries("2024-02-01 00:35").items() & initial_parts.items()
    ).keys() == {"2023-06_2023-06"}
    assert rows(warehouse.read(sessions.ENTRY_SESSIONS), "line_count") == [(1,), (4,)]


def test_late_receipt_reads_only_months_in_match_window(
    spark, warehouse, deliver, monkeypatch
):
    invoice_dates = ["2022-01-20", "2023-01-20", "2024-01-20"]
    invoice_rows = (
        make_ledger_row("FS/1", "200-KLIENT-1", "700", 10, day, invoice_number="A")
        for day in invoice_dates
    )
    deliver(receipts.stream_match_receipts, make_raw_ledger_df(spark, *invoice_rows))

    requested_parts = []
    original_read = warehouse.read
    monkeypatch.setattr(
        warehouse,
        "read",
        lambda name, parts=None: requested_parts.append(parts)
        or original_read(name, parts),
    )
    receipt_rows = (
        make_ledger_row(f"WB/{day}", "131", "200-KLIENT-1", 10, day, description="A")
        for day in ("2022-03-01", invoice_dates[2])
    )
    deliver(receipts.stream_match_receipts, make_raw_ledger_df(spark, *receipt_rows))
    assert {
        part[:7] for parts in requested_parts for part in parts if "batch" in part
    } == {"2022-01", "2022-03", "2024-01"}
    matches = rows(receipts.read_receipt_matches(warehouse), "receipt_document")
    assert matches == [(None,), ("WB/2022-03-01",), ("WB/2024-01-20",)]


def test_join_on_skewed_invoice_number_is_spread_across_partitions(spark):
    invoice = make_ledger_row("FS/1", "200", "700", 1, invoice_number="A")
    receipt = make_ledger_row("WB/1", "131", "200", 1, description="A")
    items_df = receipts.receivable_items(make_journal_lines_df(spark, invoice, receipt))
    items_df = items_df.withColumn(
        "document", F.explode(F.sequence(F.lit(1), F.lit(2000)))
    )
    invoices_df = items_df.filter("is_invoice")
    matches_df = receipts.match_receipts(
        invoices_df,
        receipts.find_receipts_in_window(
            invoices_df, items_df.filter("NOT is_invoice")
        ),
    )
    rows_per_partition = [
        count
        for _, count in matches_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_partition) == 2000**2 and max(rows_per_partition) < 0.6 * sum(
        rows_per_partition
    )


def test_earlier_batches_are_compacted_and_replay_stays_idempotent(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(runtime, "MERGE_EVERY_BATCHES", 3)
    for batch_id in (0, 1, 2, 3, 3, 4, 5, 6, 6):
        warehouse.append(
            "live.numbers",
            spark.range(batch_id, batch_id + 1, 1, 1),
            runtime.batch_part(batch_id),
        )
        runtime.merge_earlier_batches(warehouse, "live.numbers", batch_id)
    assert (
        rows(warehouse.read("live.numbers")) == list(zip(range(7)))
        and len(warehouse.parts("live.numbers")) == 2
    )
