"""Match reversals to their original postings and trace credit notes to their invoices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldera.conventions import CREDIT_NOTE, RECEIVABLES_PREFIX, SALE
from saldera.functions.money import total
from saldera.functions.text import words
from saldera.operators.graphs import resolve_roots
from saldera.operators.hot_keys import detect_hot_keys
from saldera.operators.joins import lookup_join, semi_join
from saldera.operators.ordered import OrderedGroups
from saldera.staging.ledger import filter_dated
from saldera.storage.scratch import materialize


def find_reversal_pairs(lines: DataFrame) -> DataFrame:
    """Match each negative line to the latest prior unreversed positive line with the same absolute amount and accounts.

    This is equivalent to bracket matching. A running count of open lines gives the nesting level, and a positive line
    and its reversal are adjacent within that level, so no stack is needed.
    """
    key_cols = ["debit_account", "credit_account", "amount_pln"]
    order_cols = ["posting_date", "is_reversal", "document_number"]
    amount = F.col("amount_pln")
    is_reversal = F.col("is_reversal")
    postings = (
        filter_dated(lines)
        .filter(amount != 0)
        .withColumns({"is_reversal": amount < 0, "amount_pln": F.abs(amount)})
        .select(*key_cols, *order_cols)
    )
    candidates = materialize(
        semi_join(postings, postings.filter(is_reversal).select(*key_cols).distinct())
    )
    hot_keys = detect_hot_keys(candidates, key_cols)
    with_counts = OrderedGroups(
        candidates, key_cols, order_cols, hot_keys
    ).running_totals(open_lines=F.when(is_reversal, -1).otherwise(1))
    with_levels = with_counts.withColumn(
        "level", F.col("open_lines") + is_reversal.cast("int")
    )
    with_previous = OrderedGroups(
        with_levels, [*key_cols, "level"], order_cols, hot_keys
    ).with_previous()
    return with_previous.filter(is_reversal & ~F.col("previous.is_reversal")).select(
        *key_cols,
        F.col("previous.document_number").alias("original_document"),
        F.col("previous.posting_date").alias("original_date"),
        F.col("document_number").alias("reversal_document"),
        F.col("posting_date").alias("reversal_date"),
        F.datediff("posting_date", "previous.posting_date").alias("days_between"),
    )


def trace_correction_chains(lines: DataFrame) -> DataFrame:
    """Trace each credit note through any intermediate notes to its root sales invoice.

    A note's ``target`` is the lexicographically smallest token in its descriptions that matches the number of an
    invoice or another note. ``root_invoice`` and ``depth`` are null if the chain is broken or cyclic.
    """
    is_note = F.col("document_type") == CREDIT_NOTE
    numbered_lines = lines.filter(
        F.col("document_type").isin(SALE, CREDIT_NOTE) & (F.col("invoice_number") != "")
    )
    targets = numbered_lines.groupBy(F.col("invoice_number").alias("target")).agg(
        F.bool_and(~is_note).alias("is_root")
    )
    note_lines = numbered_lines.filter(is_note).withColumnRenamed(
        "invoice_number", "node"
    )

    tokens = note_lines.select(
        "node", F.explode(words(F.col("description"))).alias("target")
    )
    references = lookup_join(
        tokens.filter(F.col("target") != F.col("node")), targets, ["target"]
    )
    min_references = references.groupBy("node").agg(
        F.min(F.struct("target", "is_root")).alias("link")
    )
    edges = materialize(min_references.select("node", "link.*"))

    is_receivable = F.col("debit_account").startswith(RECEIVABLES_PREFIX)
    notes = note_lines.groupBy("node").agg(
        total("amount_pln", is_receivable).alias("note_amount")
    )
    return (
        notes.join(edges, "node", "left")
        .join(resolve_roots(edges), "node", "left")
        .select(
            F.col("node").alias("note_number"),
            "target",
            F.col("root").alias("root_invoice"),
            F.col("depth").cast("int"),
            "note_amount",
        )
    )
