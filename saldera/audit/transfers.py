"""Detect circular transfers in manual journal entries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldera.conventions import JOURNAL
from saldera.functions.money import total
from saldera.functions.periods import month_start, year_and_month
from saldera.operators.graphs import (
    MAX_EDGES_PER_TASK,
    compute_strongly_connected_components,
)
from saldera.operators.joins import lookup_join
from saldera.staging.ledger import filter_dated
from saldera.storage.scratch import materialize


def find_circular_transfers(
    lines: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return the accounts in each strongly connected component of each month's transfer graph.

    A component is identified by its smallest account, and ``circle_amount`` sums the transfers within it.
    """
    source = F.col("credit_account")
    target = F.col("debit_account")
    is_transfer = (
        (F.col("amount_pln") > 0) & (source != "") & (target != "") & (source != target)
    )
    transfers = materialize(
        filter_dated(lines)
        .filter((F.col("document_type") == JOURNAL) & is_transfer)
        .groupBy(
            month_start("posting_date").alias("graph"),
            source.alias("src"),
            target.alias("dst"),
        )
        .agg(F.sum("amount_pln").alias("amount"))
    )
    components = compute_strongly_connected_components(transfers, max_edges_per_task)
    key_cols = ["graph", "component"]
    outgoing_edges = lookup_join(
        transfers, components.withColumnRenamed("node", "src"), ["graph", "src"]
    )
    internal_edges = lookup_join(
        outgoing_edges,
        components.withColumnRenamed("node", "dst"),
        [*key_cols, "dst"],
        "left_semi",
    )
    component_totals = internal_edges.groupBy(*key_cols).agg(
        total("amount").alias("circle_amount")
    )
    return lookup_join(components, component_totals, key_cols).select(
        *year_and_month("graph"),
        F.col("node").alias("account"),
        F.col("component").alias("circle_account"),
        F.col("size").alias("circle_size"),
        "circle_amount",
    )
