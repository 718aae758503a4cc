"""Detect keys with too many rows for one task, so that skew handling can be limited to those keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldera.session import get_shuffle_partitions

# Groups up to this row count are cheap to process in one task, regardless of their share of the data.
SMALL_GROUP_SETTING = "spark.saldera.smallGroupRows"
SMALL_GROUP_DEFAULT = "20000"
# Expected number of rows sampled from a group at that threshold when estimating key sizes.
_SAMPLES_PER_PARTITION = 100


def detect_hot_keys(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate on ``keys`` matching groups larger than an average partition, or None if there are none.

    There are at most as many hot keys as partitions, which bounds the rows collected to the driver. Sizes are estimated
    from a sample, but they only determine a group's execution path and never affect results.
    """
    spark = df.sparkSession
    small_group_rows = int(spark.conf.get(SMALL_GROUP_SETTING, SMALL_GROUP_DEFAULT))
    fraction = min(1.0, _SAMPLES_PER_PARTITION / small_group_rows)
    key_hash, size = F.xxhash64(*keys), F.col("count")
    sizes = (
        df.select(*keys).sample(fraction, seed=0).groupBy(key_hash.alias("key")).count()
    )
    avg_partition_rows = sizes.agg(F.sum(size)).scalar() / get_shuffle_partitions(spark)
    hot_groups = sizes.filter(
        size > F.greatest(avg_partition_rows, F.lit(small_group_rows * fraction))
    )
    hot_hashes = [row.key for row in hot_groups.collect()]
    return key_hash.isin(hot_hashes) if hot_hashes else None
