"""Sessionization of bookkeepers' ledger entries by inactivity gap.

Spark's session windows send all of a user's lines to one task, which causes skew: the busiest user enters a third of
the ledger. Instead, lines are pre-aggregated into time buckets no longer than the session gap, so a bucket never spans
two sessions. The rows left per user are then bounded by the time range rather than the number of lines.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saldera.functions.money import total
from saldera.functions.periods import month_label
from saldera.storage.scratch import materialize
from saldera.storage.warehouse import Warehouse
from saldera.streaming.runtime import start

ENTRY_SESSIONS = "live.entry_sessions"
SESSION_GAP_MINUTES = 30

_SESSION_SCHEMA = """
    entered_by string, session_start timestamp_ntz, session_end timestamp_ntz,
    line_count bigint, total_pln decimal(28,4)
"""


def build_partial_sessions(
    raw: DataFrame, pause_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Aggregate timestamped lines into one partial session per user and time bucket."""
    entered_at = F.col("entered_at_raw")
    bucket = F.floor((F.hour(entered_at) * 60 + F.minute(entered_at)) / pause_minutes)
    return (
        raw.filter(entered_at.isNotNull())
        .groupBy(
            "entered_by", entered_at.cast("date").alias("day"), bucket.alias("slot")
        )
        .agg(
            F.min(entered_at).alias("session_start"),
            F.max(entered_at).alias("session_end"),
            F.count("*").alias("line_count"),
            total("amount_pln_raw").alias("total_pln"),
        )
        .drop("day", "slot")
    )


def merge_sessions(
    sessions: DataFrame, pause_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Merge each user's partial or complete sessions that overlap or are at most ``pause_minutes`` apart."""
    user_window = Window.partitionBy("entered_by").orderBy("session_start")
    previous_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.col("session_start") > previous_end + F.make_dt_interval(
        mins=F.lit(pause_minutes)
    )
    return (
        sessions.withColumn("after_pause", is_new_session)
        .withColumn("session", F.count_if("after_pause").over(user_window))
        .groupBy("entered_by", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("line_count").alias("line_count"),
            total("total_pln").alias("total_pln"),
        )
        .drop("session")
    )


def stream_entry_sessions(
    raw: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    pause_minutes: int = SESSION_GAP_MINUTES,
) -> StreamingQuery:
    """Maintain the sessions table. A late line may extend an existing session or merge two into one.

    Sessions are partitioned by their start and end month. A micro-batch reads and overwrites only the parts that cover
    a month within one session gap of its lines.
    """
    start_ts = F.col("session_start")
    end_ts = F.col("session_end")
    gap = F.make_dt_interval(mins=F.lit(pause_minutes))
    partition_expr = F.concat_ws(
        "_", _timestamp_to_month(start_ts), _timestamp_to_month(end_ts)
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if warehouse.notes(ENTRY_SESSIONS).get("batch_id") == batch_id:
            return
        new_sessions = materialize(build_partial_sessions(batch_df, pause_minutes))
        # Safe to collect: one row per calendar month.
        months = (
            new_sessions.select(
                F.explode(
                    F.array(
                        _timestamp_to_month(start_ts - gap),
                        _timestamp_to_month(end_ts + gap),
                    )
                )
            )
            .distinct()
            .collect()
        )
        month_ranges = {
            part: part.split("_") for part in warehouse.parts(ENTRY_SESSIONS)
        }
        affected_parts = [
            part
            for part, (first, last) in month_ranges.items()
            if any(first <= month <= last for (month,) in months)
        ]
        sessions = merge_sessions(
            new_sessions.union(warehouse.read(ENTRY_SESSIONS, affected_parts)),
            pause_minutes,
        )
        rebalanced = (
            sessions.withColumn("part", partition_expr)
            .hint("rebalance", "part")
            .drop("part")
        )
        warehouse.replace_parts(
            ENTRY_SESSIONS,
            rebalanced,
            partition_expr,
            affected_parts,
            lambda written_parts: {"batch_id": batch_id},
        )

    entries = raw.select("entered_by", "entered_at_raw", "amount_pln_raw")
    return start(
        entries,
        warehouse,
        ENTRY_SESSIONS,
        write_batch,
        interval,
        schema=_SESSION_SCHEMA,
    )


def _timestamp_to_month(timestamp: Column) -> Column:
    return month_label(timestamp.cast("date"))
