"""Matching of sales invoices to the bank receipts that reference them, regardless of arrival order.

A stream-stream outer join emits an unpaid invoice only after the watermark passes, and a watermark drops late data.
Instead, items are stored partitioned by month, and each micro-batch rematches only the invoices it could affect,
reading just the months within the matching window of its rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saldera.conventions import BANK, RECEIVABLES_PREFIX, SALE
from saldera.functions.periods import month_label, month_start
from saldera.functions.text import words
from saldera.operators.joins import lookup_join, tiled_join
from saldera.staging.ledger import filter_dated, journal_lines
from saldera.storage.keyed import KeyedTable
from saldera.storage.scratch import temporary_tables
from saldera.storage.warehouse import Warehouse
from saldera.streaming.runtime import batch_part, merge_earlier_batches, start

SEEN_ITEMS = "live.receivable_items"
RECEIPT_MATCHES = "live.receipt_matches"
MAX_DAYS = 60

_JOIN_KEY = ["customer_account", "invoice_number"]
_DETAIL_COLUMNS = ["document", "date", "amount"]
_SCHEMA = """
    customer_account string, invoice_number string,
    invoice_document string, invoice_date date, invoice_amount decimal(18,4),
    receipt_document string, receipt_date date, receipt_amount decimal(18,4),
    batch_id bigint
"""


def receivable_items(lines: DataFrame) -> DataFrame:
    """Key invoice lines by invoice number, and explode receipt lines into one row per candidate invoice number."""
    document_type = F.col("document_type")
    debit = F.col("debit_account")
    credit = F.col("credit_account")
    is_invoice = (
        (document_type == SALE)
        & debit.startswith(RECEIVABLES_PREFIX)
        & (F.col("invoice_number") != "")
    )
    is_receipt = (document_type == BANK) & credit.startswith(RECEIVABLES_PREFIX)
    candidate_numbers = F.when(is_invoice, F.array("invoice_number")).otherwise(
        words(F.col("description"))
    )
    items = (
        filter_dated(lines)
        .filter(is_invoice | is_receipt)
        .withColumn("quoted", F.explode(candidate_numbers))
    )
    return items.select(
        F.when(is_invoice, debit).otherwise(credit).alias("customer_account"),
        F.col("quoted").alias("invoice_number"),
        is_invoice.alias("is_invoice"),
        F.col("document_number").alias("document"),
        F.col("posting_date").alias("date"),
        F.col("amount_pln").alias("amount"),
    )


def find_receipts_in_window(
    invoices: DataFrame, receipts: DataFrame, max_days: int = MAX_DAYS
) -> DataFrame:
    """Return one row per receipt item and matching ``invoice_date`` at most ``max_days`` before it.

    Dates are bucketed by the window length, so a receipt joins only to invoice dates in its own and the previous
    bucket, however often the invoice number was reused.
    """
    bucket = F.floor(F.unix_date("date") / (max_days + 1))
    invoice_dates = invoices.select(
        *_JOIN_KEY, F.explode(F.array(bucket, bucket + 1)), "date"
    ).toDF(*_JOIN_KEY, "block", "invoice_date")
    candidates = lookup_join(
        receipts.withColumn("block", bucket),
        invoice_dates.distinct(),
        [*_JOIN_KEY, "block"],
    )
    receipts_in_window = candidates.filter(
        F.datediff("date", "invoice_date").between(0, max_days)
    )
    return receipts_in_window.select(
        *_JOIN_KEY, "invoice_date", *_prefixed_detail_columns("receipt")
    )


def match_receipts(invoices: DataFrame, receipts_in_window: DataFrame) -> DataFrame:
    """Left join invoice items to the output of :func:`find_receipts_in_window`, using a tiled join for skewed keys."""
    pairs = tiled_join(
        invoices.select(*_JOIN_KEY, *_prefixed_detail_columns("invoice")),
        receipts_in_window,
        [*_JOIN_KEY, "invoice_date"],
        "left",
    )
    return pairs.select(
        *_JOIN_KEY,
        *(
            f"{prefix}_{name}"
            for prefix in ("invoice", "receipt")
            for name in _DETAIL_COLUMNS
        ),
    )


def stream_match_receipts(
    raw: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    max_days: int = MAX_DAYS,
) -> StreamingQuery:
    """Maintain the table of matched and unpaid invoice lines."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        item_date = F.col("date")
        is_invoice = F.col("is_invoice")
        partition_expr = F.concat_ws(
            "_", month_label(item_date), F.lit(batch_part(batch_id))
        )
        new_items = warehouse.read(
            SEEN_ITEMS, warehouse.replace_parts(SEEN_ITEMS, batch_df, partition_expr)
        )
        with temporary_tables(warehouse.spark) as materialize_temp:
            invoices = _read_items_in_window(warehouse, new_items, -max_days, 0).filter(
                is_invoice
            )
            affected = materialize_temp(
                lookup_join(
                    invoices,
                    new_items.select(*_JOIN_KEY).distinct(),
                    _JOIN_KEY,
                    "left_semi",
                )
            )
            receipts = _read_items_in_window(warehouse, affected, 0, max_days).filter(
                ~is_invoice
            )
            matches = match_receipts(
                affected,
                materialize_temp(find_receipts_in_window(affected, receipts, max_days)),
            )
            _matches_table(warehouse).upsert(
                matches.withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id
            )
        merge_earlier_batches(warehouse, SEEN_ITEMS, batch_id)

    return start(
        receivable_items(journal_lines(raw)),
        warehouse,
        RECEIPT_MATCHES,
        write_batch,
        interval,
        schema=_SCHEMA,
    )


def read_receipt_matches(warehouse: Warehouse) -> DataFrame:
    """Read the matches and unpaid invoice lines written by :func:`stream_match_receipts`."""
    return _matches_table(warehouse).read().drop("batch_id")


def _read_items_in_window(
    warehouse: Warehouse, items: DataFrame, from_days: int, to_days: int
) -> DataFrame:
    """Read the stored items for months that overlap ``[date + from_days, date + to_days]`` for any of ``items``."""
    first_month, last_month = (
        month_start(F.date_add("date", days)) for days in (from_days, to_days)
    )
    month_range = F.sequence(
        first_month, last_month, F.make_ym_interval(months=F.lit(1))
    )
    # Safe to collect: one row per calendar month.
    months_df = (
        items.select("date")
        .distinct()
        .select(F.explode(F.transform(month_range, month_label)))
        .distinct()
    )
    months = {month for (month,) in months_df.collect()}
    parts = [
        part for part in warehouse.parts(SEEN_ITEMS) if part.partition("_")[0] in months
    ]
    return warehouse.read(SEEN_ITEMS, parts)


def _prefixed_detail_columns(prefix: str) -> list[Column]:
    return [F.col(name).alias(f"{prefix}_{name}") for name in _DETAIL_COLUMNS]


def _matches_table(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable(
        warehouse, RECEIPT_MATCHES, [*_JOIN_KEY, "invoice_date"], revision="batch_id"
    )
