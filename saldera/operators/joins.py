"""Joins that tolerate hot keys."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saldera.session import overriding, get_shuffle_partitions
from saldera.storage.scratch import materialize

BROADCAST_BYTES = 8 * 1024 * 1024
_LOOKUP_BYTES_SETTING = "spark.saldera.broadcastLookupBytes"
# Approximate number of rows per side in the smallest tile of a many-to-many join.
TILE_SIDE = 500
# Enough tiles to balance the partitions. More would only increase row replication.
TILES_PER_PARTITION = 8


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes for a materialized table."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Add a broadcast hint to a materialized table if its estimated size is at most ``max_bytes``."""
    return F.broadcast(df) if estimate_size_bytes(df) <= max_bytes else df


def broadcast_or_sort_merge(df: DataFrame, max_bytes: int) -> DataFrame:
    """Like :func:`broadcast_if_small`, but sort-merge join a larger table even if the planner would broadcast it."""
    return df.hint("broadcast" if estimate_size_bytes(df) <= max_bytes else "merge")


def broadcast_threshold(spark: SparkSession, max_bytes: int) -> AbstractContextManager:
    """Temporarily disable automatic broadcasts and let lookup and salted joins broadcast up to ``max_bytes``."""
    overrides = dict.fromkeys(
        (f"spark.sql{scope}.autoBroadcastJoinThreshold" for scope in ("", ".adaptive")),
        "-1",
    )
    return overriding(spark, {_LOOKUP_BYTES_SETTING: str(max_bytes), **overrides})


def semi_join(df: DataFrame, filter_keys: DataFrame) -> DataFrame:
    """Left semi join ``df`` with ``filter_keys`` on all columns of ``filter_keys``.

    ``filter_keys`` is materialized first so that its size is known. When it is small, as when searching for exceptions,
    it is broadcast and ``df`` is filtered during the scan without a shuffle.
    """
    return df.join(
        broadcast_if_small(materialize(filter_keys)), filter_keys.columns, "left_semi"
    )


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str | Column], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which has many rows per key, with an aggregated ``lookup`` that has one or a few.

    Adaptive query execution (AQE) splits skewed partitions only if both sides come directly from a shuffle, which an
    aggregate already partitioned by the join key does not. A rebalance hint adds that shuffle, unless the lookup is
    small enough to broadcast.
    """
    return df.join(
        lookup.hint("broadcast" if _is_broadcastable(lookup) else "rebalance"),
        list(on),
        how,
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    counted: DataFrame | None = None,
) -> DataFrame:
    """Inner-join ``df`` with ``lookup``, handling skew independently of the session's settings.

    ``df`` must have distinct rows, and ``lookup`` must be materialized with one row per key. A small lookup is
    broadcast. Otherwise, each key larger than an average partition is salted into splits of that size, and its lookup
    row is replicated to each split. There are fewer hot keys than partitions, so they are safe to broadcast.
    If ``df`` is not materialized, pass a materialized table with the same keys as ``counted``.
    """
    on = list(on)
    counted = df if counted is None else counted
    if _is_broadcastable(lookup):
        return df.join(F.broadcast(lookup), on)
    avg_partition_rows = counted.count() // get_shuffle_partitions(df.sparkSession) + 1
    sizes = counted.groupBy(*on).agg(
        F.ceil(F.count("*") / avg_partition_rows).alias("_strips")
    )
    hot_keys = F.broadcast(materialize(sizes.filter(F.col("_strips") > 1)))
    num_splits = F.coalesce("_strips", F.lit(1))
    salted = df.join(hot_keys, on, "left").withColumn(
        "_strip", F.pmod(F.xxhash64(*df.columns), num_splits)
    )
    replicated = lookup.join(hot_keys, on, "left").withColumn(
        "_strip", F.explode(F.sequence(F.lit(0), num_splits - 1))
    )
    return (
        salted.drop("_strips")
        .join(replicated.drop("_strips"), [*on, "_strip"])
        .drop("_strip")
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Perform an inner or left many-to-many join, spreading each hot key's output across tasks.

    AQE detects skew from input size, so it misses keys whose output explodes. This join first counts the rows per key,
    unless ``sizes`` provides exact ``left_rows`` and ``right_rows``. Both sides of a hot key are salted into splits,
    and each pair of left and right splits is joined as a separate tile. The two sides must not share column names
    other than ``keys``.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A tiled join is inner or left, not {how!r}")
    keys, num_partitions = list(keys), get_shuffle_partitions(left.sparkSession)
    sizes = _count_rows_per_key(left, right, keys) if sizes is None else sizes
    split_counts = F.broadcast(
        _compute_skewed_key_splits(sizes, keys, tile_side, num_partitions)
    )
    tile_keys = [*keys, "_left_strip", "_right_strip"]

    def salt_and_replicate(df: DataFrame, side: str, other_side: str) -> DataFrame:
        # The partition ID spreads duplicate rows and, unlike a random salt, is stable across task retries.
        salted = df.withColumn("_salt", F.xxhash64(*df.columns, F.spark_partition_id()))
        other_splits = F.sequence(
            F.lit(0), F.coalesce(f"{other_side}_strips", F.lit(1)) - 1
        )
        return (
            salted.join(split_counts, keys, "left")
            .select(
                *df.columns,
                F.col(f"{side}_strips").isNotNull().alias(f"{side}_tiled"),
                F.pmod("_salt", F.coalesce(f"{side}_strips", F.lit(1)))
                .cast("int")
                .alias(f"{side}_strip"),
                F.explode(other_splits).alias(f"{other_side}_strip"),
            )
            .repartition(num_partitions, *tile_keys)
        )

    pairs = salt_and_replicate(left, "_left", "_right").join(
        salt_and_replicate(right, "_right", "_left").hint("merge"), tile_keys, how
    )
    # A tiled key always has matches, so drop the unmatched left rows produced by an empty right split.
    pairs = pairs.filter(~F.col("_left_tiled") | F.col("_right_tiled").isNotNull())
    return pairs.drop("_left_strip", "_right_strip", "_left_tiled", "_right_tiled")


def _is_broadcastable(lookup: DataFrame) -> bool:
    return estimate_size_bytes(lookup) <= int(
        lookup.sparkSession.conf.get(_LOOKUP_BYTES_SETTING, str(BROADCAST_BYTES))
    )


def _count_rows_per_key(
    left: DataFrame, right: DataFrame, keys: list[str]
) -> DataFrame:
    tagged = left.select(*keys, F.lit(True).alias("is_left")).union(
        right.select(*keys, F.lit(False))
    )
    is_left = F.col("is_left")
    return tagged.groupBy(*keys).agg(
        F.count_if(is_left).alias("left_rows"), F.count_if(~is_left).alias("right_rows")
    )


def _compute_skewed_key_splits(
    sizes: DataFrame, keys: list[str], tile_side: int, num_partitions: int
) -> DataFrame:
    """Return the keys whose output exceeds one tile, with the number of splits for each side.

    A tile holds a fixed fraction of all output pairs, so there are at most as many such keys as tiles.
    """
    num_tiles = TILES_PER_PARTITION * num_partitions
    pairs = F.col("left_rows").cast("double") * F.col("right_rows")
    pairs_per_tile = F.greatest(
        sizes.agg(F.sum(pairs)).scalar() / num_tiles, F.lit(tile_side**2)
    )
    width = F.greatest(
        F.sqrt(pairs_per_tile), F.greatest("left_rows", "right_rows") / num_tiles
    )
    splits = (
        F.ceil(F.col(f"{side}_rows") / width).cast("int").alias(f"_{side}_strips")
        for side in ("left", "right")
    )
    return sizes.filter(pairs > pairs_per_tile).select(*keys, *splits)
