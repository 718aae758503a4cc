"""Live totals, computed by running the batch reports' aggregations as stateful streaming queries."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saldera.conventions import VAT_GAP_BOUND
from saldera.functions.periods import YEAR_AND_MONTH
from saldera.reports.general_ledger import account_balances
from saldera.reports.profit_and_loss import rounded_statement
from saldera.reports.vat import input_and_output_vat, vat_gap, vat_lines
from saldera.sources.loader import CHART_OF_ACCOUNTS
from saldera.staging.ledger import journal_lines, stage_ledger
from saldera.storage.keyed import KeyedTable
from saldera.storage.warehouse import Warehouse
from saldera.streaming.runtime import (
    LARGE_STATE_SETTINGS,
    SMALL_STATE_SETTINGS,
    start,
    upsert_batch,
)

LIVE_PL = "live.pl_by_month"
LIVE_VAT = "live.vat_bounds"
LIVE_BALANCES = "live.account_balances"


def stream_pl_by_period(
    raw: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    chart: DataFrame | None = None,
) -> StreamingQuery:
    """Maintain revenue and cost per calendar month. ``chart`` defaults to the warehouse's chart of accounts.

    The aggregation state is unrounded, so rounding errors do not accumulate across micro-batches.
    """
    staged = stage_ledger(
        raw, warehouse.read(CHART_OF_ACCOUNTS) if chart is None else chart
    )
    return _write_monthly_totals(
        rounded_statement(staged, *YEAR_AND_MONTH), warehouse, LIVE_PL, interval
    )


def stream_vat_bounds(
    raw: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    bound: Decimal = VAT_GAP_BOUND,
) -> StreamingQuery:
    """Maintain input and output VAT per calendar month, setting ``alert`` while their gap exceeds ``bound``."""
    monthly_vat = (
        vat_lines(journal_lines(raw))
        .groupBy(*YEAR_AND_MONTH)
        .agg(*input_and_output_vat())
    )
    vat_with_alerts = monthly_vat.withColumns(
        {"vat_gap": vat_gap(), "alert": vat_gap() > bound}
    )
    return _write_monthly_totals(vat_with_alerts, warehouse, LIVE_VAT, interval)


def stream_account_balances(
    raw: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain the balance of every account. Each micro-batch upserts only the accounts it changed."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert_batch(
            _balances_table(warehouse),
            batch_df.withColumn("batch_id", F.lit(batch_id).cast("bigint")),
            batch_id,
        )

    balances = account_balances(journal_lines(raw))
    schema = f"{balances.schema.toDDL()}, batch_id bigint"
    return start(
        balances,
        warehouse,
        LIVE_BALANCES,
        write_batch,
        interval,
        "update",
        LARGE_STATE_SETTINGS,
        schema,
    )


def read_account_balances(warehouse: Warehouse) -> DataFrame:
    """Read the balances written by :func:`stream_account_balances`."""
    return _balances_table(warehouse).read().drop("batch_id")


def _balances_table(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable(warehouse, LIVE_BALANCES, ["account"], revision="batch_id")


def _write_monthly_totals(
    monthly_totals: DataFrame, warehouse: Warehouse, table: str, interval: str | None
) -> StreamingQuery:
    """Overwrite ``table`` on every micro-batch, which is cheap because it has only one row per month."""

    def write_batch(batch_df: DataFrame, _: int) -> None:
        warehouse.replace(table, batch_df)

    return start(
        monthly_totals,
        warehouse,
        table,
        write_batch,
        interval,
        "complete",
        SMALL_STATE_SETTINGS,
    )
