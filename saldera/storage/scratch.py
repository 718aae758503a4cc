"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

They are written there rather than cached on executors, so losing an executor loses none of them.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from saldera.session import is_local, overriding

# Shuffle files are not read again once the result is materialized, so cleanup need not wait for garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local sessions fall back to a temporary folder."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="saldera-"))
    return context.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark)}/saldera-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` and read it back to truncate its lineage and give the planner accurate size statistics."""
    return _materialize(frame, scratch_path(frame.sparkSession, "rows"))


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a variant of :func:`materialize` for large intermediate results, whose tables are deleted on exit.

    Within the block, shuffle files are also deleted as soon as the step that produced them finishes. Use
    :func:`materialize` itself for results that must outlive the block.
    """
    folder = scratch_path(spark, "steps")
    table_ids = count()
    try:
        with overriding(spark, _SHUFFLE_CLEANUP_SETTINGS):
            yield lambda frame: _materialize(frame, f"{folder}/{next(table_ids)}")
    finally:
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(folder)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def _materialize(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
