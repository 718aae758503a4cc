"""Multi-step workflows, exposed as named jobs over the input tables."""

from pyspark.sql import DataFrame, SparkSession

from saldera.plans.backfill import (
    UNDATED,
    backfill,
    get_completed_months,
    summarize_months,
)
from saldera.sources.tables import Source, get_target_warehouse
from saldera.staging.inputs import read_staged


def backfill_monthly_ledger(
    spark: SparkSession, source: Source, first_run_until: str = "2023-12"
) -> DataFrame:
    """Perform the initial backfill of the month-partitioned staged ledger in three runs.

    The first writes history through ``first_run_until``, the second writes any missing months, and the third overwrites
    the latest month, which is still open. Returns the totals of each stored month and the run that wrote it.
    """
    warehouse = get_target_warehouse(spark, source)
    staged = read_staged(spark, source)
    backfill(warehouse, staged, last=first_run_until)
    backfill(warehouse, staged)
    if latest_month := max(
        get_completed_months(warehouse).keys() - {UNDATED}, default=None
    ):
        backfill(warehouse, staged, first=latest_month, last=latest_month, redo=True)
    return summarize_months(warehouse)
