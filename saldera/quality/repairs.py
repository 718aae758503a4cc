"""Impute missing or unparseable PLN amounts and posting dates from other values in the ledger."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldera.conventions import HOME_CURRENCY
from saldera.operators.joins import lookup_join, semi_join
from saldera.schemas import AMOUNT, TIMESTAMP
from saldera.storage.scratch import materialize
from saldera.storage.warehouse import Warehouse

REPAIRED_LEDGER = "raw.repaired_ledger"
REPAIR_LOG = "quality.repair_log"


def find_repairs(raw: DataFrame) -> DataFrame:
    """Return the incomplete raw rows with their imputed ``amount_pln`` and ``posting_date`` and the source of each.

    A missing amount is the original amount, converted at the line's own rate unless already in PLN. A missing date is
    the earliest posting date in the same document, falling back to the line's document date. Imputed values are never
    used to impute others.
    """
    incomplete_rows = raw.filter(_has_missing_values())
    document_numbers = (
        incomplete_rows.select("document_number")
        .filter(F.col("document_number") != "")
        .distinct()
    )
    earliest_dates = (
        semi_join(raw, document_numbers)
        .groupBy("document_number")
        .agg(F.min("posting_date_raw").alias("earliest"))
    )

    original_amount = F.col("amount_original_raw")
    rate = F.col("exchange_rate_raw")
    is_home_currency = F.col("currency") == HOME_CURRENCY
    amount_candidates = {
        "given": F.col("amount_pln_raw"),
        "original": F.when(is_home_currency, original_amount),
        "converted": F.when(
            ~is_home_currency & (rate > 0),
            F.round(original_amount * rate, 2).try_cast(AMOUNT),
        ),
    }
    date_candidates = {
        "given": F.col("posting_date_raw"),
        "same_document": F.col("earliest"),
        "document_date": F.col("document_date_raw"),
    }
    return lookup_join(
        incomplete_rows, earliest_dates, ["document_number"], "left"
    ).select(
        *raw.columns,
        F.coalesce(*amount_candidates.values()).alias("amount_pln"),
        _first_non_null_source(amount_candidates).alias("amount_source"),
        F.coalesce(*date_candidates.values()).cast("date").alias("posting_date"),
        _first_non_null_source(date_candidates).alias("date_source"),
    )


def repair_ledger(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Overwrite the repaired copy of ``raw`` and the log of incomplete lines, repaired or not. Return the log."""
    repairs = materialize(find_repairs(raw))
    posting_timestamp = F.coalesce(
        "posting_date_raw", F.col("posting_date").cast(TIMESTAMP)
    )
    imputed_rows = repairs.withColumns(
        {"amount_pln_raw": F.col("amount_pln"), "posting_date_raw": posting_timestamp}
    )
    warehouse.replace(
        REPAIRED_LEDGER,
        raw.filter(~_has_missing_values()).union(imputed_rows.select(*raw.columns)),
    )
    id_columns = ["document_number", "debit_account", "credit_account"]
    repair_columns = repairs.columns[len(raw.columns) :]
    return warehouse.replace(REPAIR_LOG, repairs.select(*id_columns, *repair_columns))


def _has_missing_values() -> Column:
    return F.col("amount_pln_raw").isNull() | F.col("posting_date_raw").isNull()


def _first_non_null_source(candidates: dict[str, Column]) -> Column:
    return F.coalesce(
        *(F.when(value.isNotNull(), source) for source, value in candidates.items()),
        F.lit("none"),
    )
