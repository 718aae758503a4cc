"""Sources, sinks and start-up shared by the streaming jobs."""

import uuid
from collections import defaultdict
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from saldera.session import overriding
from saldera.storage.compaction import merge_parts, select_parts_to_merge
from saldera.storage.keyed import KeyedTable
from saldera.storage.warehouse import Warehouse

# Process a backlog in micro-batches of about this size to limit reprocessing after a failure.
BATCH_BYTES = 64 * 1024**3
# The compaction interval in micro-batches, and the size at which a part is no longer compacted.
MERGE_EVERY_BATCHES, FULL_PART_BYTES = 16, 1024**3

# State with one row per month needs only one state store partition. Partial aggregation still runs in parallel.
SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "1"}
# State that grows with the ledger is stored on disk rather than on the heap, and only its changes are checkpointed.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read the Parquet files that arrive in ``folder`` as a stream."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(folder)
    )


def start(
    stream: DataFrame,
    warehouse: Warehouse,
    table: str,
    write_batch: Callable[[DataFrame, int], object],
    interval: str | None = None,
    output_mode: str = "append",
    state: Mapping[str, str] | None = None,
    schema: str | None = None,
) -> StreamingQuery:
    """Start a query with ``write_batch`` as its ``foreachBatch`` sink, checkpointed in the folder of ``table``.

    With an ``interval`` such as ``"1 minute"`` the query keeps running; otherwise it stops after processing the
    available data. Spark may replay the last micro-batch after a restart, so ``write_batch`` must be idempotent.
    ``state`` holds the Spark settings for a stateful query, which are fixed for its lifetime. The table is readable
    immediately, with ``schema`` if given or else the stream's schema.
    """
    warehouse.ensure_table(
        table, StructType.fromDDL(schema) if schema else stream.schema
    )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with overriding(stream.sparkSession, state or {}):
        return (
            stream.writeStream.outputMode(output_mode)
            .option("checkpointLocation", f"{warehouse.home(table)}/_checkpoint")
            .trigger(**trigger)
            .foreachBatch(write_batch)
            .start()
        )


def batch_part(batch_id: int) -> str:
    """Return a deterministic part name for a micro-batch, so that a replay overwrites its rows."""
    return f"batch-{batch_id}"


def merge_earlier_batches(warehouse: Warehouse, table: str, batch_id: int) -> None:
    """Periodically compact the small parts of an append-only table to limit the number of parts.

    Parts may be named ``<prefix>_<batch>``, and each prefix is compacted separately. The current micro-batch's parts
    are skipped because it can still be replayed.
    """
    if not batch_id or batch_id % MERGE_EVERY_BATCHES:
        return
    parts_by_prefix = defaultdict(list)
    for part in warehouse.parts(table):
        prefix, separator, batch_name = part.rpartition("_")
        if batch_name != batch_part(batch_id):
            parts_by_prefix[prefix + separator].append(part)
    for prefix, parts in parts_by_prefix.items():
        parts_to_merge = select_parts_to_merge(warehouse, table, parts, FULL_PART_BYTES)
        merge_parts(
            warehouse, table, parts_to_merge, f"{prefix}merged-{uuid.uuid4().hex}"
        )


def upsert_batch(table: KeyedTable, batch_df: DataFrame, batch_id: int) -> None:
    """Idempotently upsert the changed rows of a stateful query."""
    if not table.upsert(batch_df, batch_id):
        # The batch was already applied, but it must still be evaluated for the query's state store to advance.
        batch_df.write.format("noop").mode("append").save()
