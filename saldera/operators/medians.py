"""Compute exact medians without loading an entire group into memory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldera.operators.hot_keys import detect_hot_keys
from saldera.operators.joins import lookup_join
from saldera.operators.ordered import OrderedGroups
from saldera.storage.scratch import materialize


def lower_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return each key's median non-null value as ``output_col``, using the lower middle value for even counts."""
    histogram = materialize(
        df.filter(F.col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    )
    count = F.col("count")
    rank = F.col("rank")
    midpoint = F.col("size") / 2
    ranked = OrderedGroups(
        histogram, keys, [value_col], detect_hot_keys(histogram, keys)
    ).running_totals(rank=count)
    # Wrap the keys in a struct to make the join null-safe.
    group = F.struct(*keys).alias("group")
    joined = lookup_join(
        ranked.select("*", group),
        histogram.groupBy(group).agg(F.sum(count).alias("size")),
        ["group"],
    )
    return joined.filter((rank >= midpoint) & (rank - count < midpoint)).select(
        *keys, F.col(value_col).alias(output_col)
    )
