"""The staged ledger partitioned by posting month, so each month can be read, backfilled and reprocessed separately."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldera.functions.periods import month_label
from saldera.storage.warehouse import Warehouse

MONTHLY_LEDGER = "staging.monthly_ledger"
UNDATED = "undated"


def posting_month() -> Column:
    """Return the partition value for a line: ``yyyy-MM`` or ``undated``."""
    return F.coalesce(month_label("posting_date"), F.lit(UNDATED))


def get_completed_months(warehouse: Warehouse) -> dict[str, int]:
    """Map each fully written month to the number of the run that last wrote it."""
    return warehouse.notes(MONTHLY_LEDGER).get("completed", {})


def backfill(
    warehouse: Warehouse,
    staged: DataFrame,
    first: str | None = None,
    last: str | None = None,
    redo: bool = False,
) -> list[str]:
    """Write the missing months from ``first`` to ``last`` (``yyyy-MM``, inclusive) and return them.

    Without bounds, undated lines are written too. With ``redo``, every month in the range is overwritten, and months
    that no longer have lines are cleared. All months in a run are committed atomically; other partitions are untouched.
    """
    posting_date = F.col("posting_date")
    if first:
        staged = staged.filter(posting_date >= _first_day(first))
    if last:
        staged = staged.filter(posting_date <= F.last_day(_first_day(last)))

    def should_overwrite(month: str) -> bool:
        in_range = (
            not (first or last)
            if month == UNDATED
            else (first or month) <= month <= (last or month)
        )
        return redo and in_range

    completed_months = get_completed_months(warehouse)
    retained_months = {
        month: run_number
        for month, run_number in completed_months.items()
        if not should_overwrite(month)
    }
    run_number = warehouse.notes(MONTHLY_LEDGER).get("runs", 0) + 1
    # Lines are stored roughly in entry order, so each task sees few months and can write them without a shuffle.
    return warehouse.replace_parts(
        MONTHLY_LEDGER,
        staged.filter(~posting_month().isin(list(retained_months))),
        posting_month(),
        clear=completed_months.keys() - retained_months,
        notes_for=lambda written: {
            "runs": run_number,
            "completed": retained_months | dict.fromkeys(written, run_number),
        },
    )


def summarize_months(warehouse: Warehouse) -> DataFrame:
    """Return each stored month's line count, document count and total amount, with the run that wrote it."""
    completed_months = get_completed_months(warehouse)
    run_by_month = F.map_from_arrays(
        F.lit(list(completed_months)), F.lit(list(completed_months.values()))
    ).cast("map<string,int>")
    monthly_totals = (
        warehouse.read(MONTHLY_LEDGER)
        .groupBy(posting_month().alias("posting_month"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("document_number").alias("document_count"),
            F.sum("amount_pln").alias("total_pln"),
        )
    )
    return monthly_totals.withColumn(
        "written_in_run", run_by_month[F.col("posting_month")]
    )


def _first_day(month: str) -> Column:
    return F.lit(date.fromisoformat(f"{month}-01"))
