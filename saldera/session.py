"""Spark session defaults and helpers. The jobs are tuned for these settings but run on any session."""

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import lru_cache, wraps
from typing import TypeVar

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from pyspark.sql.utils import get_active_spark_context

Built = TypeVar("Built")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The Spark UI is disabled, so skip generating detailed plan descriptions at every stage.
    "spark.sql.ui.explainMode": "simple",
    # A run repeats the same steps, so cache their generated code. There are no session-specific classes, and
    # looking them up under artifact isolation would slow down every compilation.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Without native libraries, Hadoop spawns a process for most local file operations. These settings avoid most of those
# calls for streaming checkpoints; the local file system has its own checksums. Listing local files needs no Spark job.
LOCAL_DISK_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "100000",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


class ObservedMetrics:
    """Aggregate metrics collected during a write, avoiding an extra scan."""

    def __init__(self, *aggregates: Column):
        self._aggregates = [
            aggregate.alias(f"tally_{index}")
            for index, aggregate in enumerate(aggregates)
        ]
        self._observation = Observation()

    def over(self, df: DataFrame) -> DataFrame:
        """Attach the observation to ``df``. The returned DataFrame should be written only once."""
        return df.observe(self._observation, *self._aggregates)

    def values(self) -> tuple:
        """Return the metrics after the write. All are ``None`` if the optimizer determined that the result is empty."""
        has_metrics = self._observation._jo.getRow().length() > 0
        return (
            tuple(self._observation.get.values())
            if has_metrics
            else (None,) * len(self._aggregates)
        )


def build_session(
    app_name: str = "saldera", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on the master set by ``spark-submit``. ``settings`` override the defaults."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session with one shuffle partition per core."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        **LOCAL_DISK_SETTINGS,
    }
    if sys.platform == "linux":
        # Use vfork to reduce the cost of the subprocesses that Hadoop still spawns.
        local_settings["spark.driver.extraJavaOptions"] = (
            "-Djdk.lang.Process.launchMechanism=VFORK"
        )
    return build_session(settings={**local_settings, **(settings or {})})


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def with_fixed_partitions(df: DataFrame) -> DataFrame:
    """Pin the partitioning of ``df`` across jobs. Otherwise file splits depend on the cores available to each job."""
    spark = df.sparkSession
    java_rdd = df._jdf.queryExecution().toRdd()
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(java_rdd, df._jdf.schema(), False),
        spark,
    )


def built_once(build: Callable[..., Built]) -> Callable[..., Built]:
    """Cache the column expressions returned by ``build`` per Spark context.

    Each expression costs several calls into the JVM, which adds up for the wide projections that every job starts with.
    """

    @lru_cache
    def cached_build(_: SparkContext, *args, **kwargs) -> Built:
        return build(*args, **kwargs)

    @wraps(build)
    def wrapper(*args, **kwargs) -> Built:
        return cached_build(get_active_spark_context(), *args, **kwargs)

    return wrapper


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few Python tuples, such as run results, using Arrow to avoid a Python worker."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
