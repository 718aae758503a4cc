"""Incremental updates to the monthly profit and loss table as exports arrive.

The table is append-only: each export adds one row per restated month. A month's latest row holds its current
totals, and the full table serves as the restatement log.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldera.functions.money import or_zero, total
from saldera.functions.periods import YEAR_AND_MONTH
from saldera.history.changes import union_raw_and_exports, list_export_numbers
from saldera.operators.joins import lookup_join
from saldera.reports.profit_and_loss import (
    COST,
    REVENUE,
    revenue_and_cost_lines,
    revenue_and_cost,
)
from saldera.staging.ledger import stage_ledger
from saldera.storage.scratch import materialize
from saldera.storage.warehouse import Warehouse

MONTHLY_PL = "history.monthly_pl"

_CHANGE_COLUMNS = {REVENUE: "revenue_change", COST: "cost_change"}


def restate_pl(
    warehouse: Warehouse, raw: DataFrame, exports: DataFrame, chart: DataFrame
) -> list[int]:
    """Apply pending exports one at a time in ascending order and return their export numbers.

    The first call initializes the table from ``raw`` as export 0. ``exports`` must include already applied exports,
    because a new delivery reverses the previous delivery's contribution. An interrupted run resumes on the next call.
    """
    applied = warehouse.notes(MONTHLY_PL).get("applied", [])
    pending = [
        export_no
        for export_no in (0, *list_export_numbers(exports))
        if export_no not in applied
    ]
    if not pending:
        return []
    apply_order = [*applied, *pending]
    changes = compute_monthly_changes(raw, exports, chart, pending)
    if applied:
        changes = changes.union(warehouse.read(MONTHLY_PL).select(*changes.columns))
    running_window = Window.partitionBy(*YEAR_AND_MONTH).orderBy("step")
    restated = materialize(
        changes.withColumn(
            "step", F.array_position(F.lit(apply_order), F.col("export_no"))
        ).withColumns(
            {
                metric: or_zero(F.sum(change).over(running_window))
                for metric, change in _CHANGE_COLUMNS.items()
            }
        )
    )
    for step, export_no in enumerate(pending, start=len(applied) + 1):
        export_rows = restated.filter(F.col("step") == step)
        warehouse.append(
            MONTHLY_PL,
            export_rows,
            f"export-{export_no}",
            {"applied": apply_order[:step]},
        )
    return pending


def read_monthly_pl(warehouse: Warehouse) -> DataFrame:
    """Return the latest revenue and cost for every month that has ever had either."""
    by_month = warehouse.read(MONTHLY_PL).groupBy(*YEAR_AND_MONTH)
    return by_month.agg(
        *(F.max_by(metric, "step").alias(metric) for metric in _CHANGE_COLUMNS)
    )


def read_restatements(warehouse: Warehouse) -> DataFrame:
    """Return the updated totals and deltas for each export and restated month."""
    restated = warehouse.read(MONTHLY_PL).filter(F.col("export_no") != 0)
    return restated.select(
        "export_no", *YEAR_AND_MONTH, *_CHANGE_COLUMNS, *_CHANGE_COLUMNS.values()
    )


def compute_monthly_changes(
    raw: DataFrame, exports: DataFrame, chart: DataFrame, pending: Sequence[int]
) -> DataFrame:
    """Compute the monthly revenue and cost deltas of every ``pending`` export in a single pass.

    Each delivery adds its amounts, and the document's next delivery reverses them. A late-arriving delivery is ignored
    if a newer delivery of the same document has already been applied.
    """
    export_no = F.col("export_no")
    pending_numbers = F.lit(list(pending))
    # The collected set is bounded by the number of exports.
    deliveries = (
        exports.filter(F.col("document_number") != "")
        .groupBy("document_number")
        .agg(F.sort_array(F.collect_set(export_no)).alias("delivered_in"))
    )
    lines = revenue_and_cost_lines(
        stage_ledger(union_raw_and_exports(raw, exports), chart)
    )
    contributions = (
        lookup_join(lines, deliveries, ["document_number"], "left")
        .groupBy(export_no, "delivered_in", *YEAR_AND_MONTH)
        .agg(*revenue_and_cost())
        .withColumn(
            "later",
            F.filter(
                F.coalesce("delivered_in", F.array()), lambda number: number > export_no
            ),
        )
        .filter(F.size(F.array_except("later", pending_numbers)) == 0)
    )

    def make_delta(changed_by: Column, sign: int) -> Column:
        return F.struct(changed_by.alias("changed_by"), F.lit(sign).alias("sign"))

    return (
        contributions.select(
            "*",
            F.inline(
                F.array(make_delta(export_no, 1), make_delta(F.array_min("later"), -1))
            ),
        )
        .filter(F.array_contains(pending_numbers, F.col("changed_by")))
        .groupBy(F.col("changed_by").alias("export_no"), *YEAR_AND_MONTH)
        .agg(
            *(
                total(F.col(metric) * F.col("sign")).alias(change)
                for metric, change in _CHANGE_COLUMNS.items()
            )
        )
        .filter((F.col("revenue_change") != 0) | (F.col("cost_change") != 0))
    )
