"""Subset-sum search for one to three recent items in a group whose amounts add up to a target.

Items with the same group, day and amount are aggregated into a *lot* and counted, never enumerated. Single-item matches
use an equi-join. For the unmatched targets, days are bucketed into blocks, and each block's lots and targets are
hash-partitioned into *strips* of bounded size; only very large blocks need more than one. A *cell* combines four strips
(two for a pair, one for a third item and one for the targets) and is searched in quadratic time. Large cells are split
by pair sum into *shares* that run in parallel. No task holds an entire group larger than a strip, and item pairs are
never shuffled.
"""

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from saldera.operators import small_sums
from saldera.operators.joins import lookup_join
from saldera.session import get_shuffle_partitions
from saldera.storage.scratch import materialize

# Pickle the helper module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(small_sums)

LOTS_PER_STRIP = 200_000
# Approximate number of pairs and lookups per share of a cell.
WORK_PER_TASK = 8_000_000

_TARGET_KEY = ["group", "day", "amount"]
_BLOCK_KEY = ["group", "block"]


def find_smallest_subsets(
    targets: DataFrame,
    items: DataFrame,
    max_age: int,
    strip_lots: int = LOTS_PER_STRIP,
    share_work: int = WORK_PER_TASK,
) -> DataFrame:
    """Return each distinct target that equals a sum of items in its group dated 0 to ``max_age`` days earlier.

    Both inputs have ``group``, a day number ``day`` and a positive integer ``amount``. The result adds the minimum
    ``set_size`` and ``set_count``, the number of subsets of that size. If ``set_count`` is 1, the subset consists of
    all items in the lots listed in ``parts``.
    """
    block = F.floor(F.col("day") / (max_age + 1))
    lots = materialize(items.groupBy(*_TARGET_KEY).agg(F.count("*").alias("size")))
    # A lot can match targets in its own block or the next, so replicate it to both.
    lots = lots.withColumn("block", F.explode(F.array(block, block + 1)))
    single_matches = materialize(
        _count_single_item_matches(
            targets.select(*_TARGET_KEY, block.alias("block")).distinct(), lots, max_age
        )
    )

    unmatched_targets = single_matches.where(F.col("set_count").isNull()).select(
        *_TARGET_KEY, block.alias("block")
    )
    cell_tasks = _build_cell_tasks(
        unmatched_targets, lots, max_age + 1, strip_lots, share_work
    )
    output_template = single_matches.select(
        *_TARGET_KEY,
        "set_size",
        F.col("set_count").cast("decimal(38,0)").alias("sightings"),
        "parts",
    )
    search = partial(
        small_sums.search_cells,
        max_age=max_age,
        schema=to_arrow_schema(output_template.schema),
    )
    set_count = F.call_function(
        "div", F.sum("sightings"), F.when(F.col("set_size") == 3, 3).otherwise(1)
    )
    multi_matches = (
        cell_tasks.mapInArrow(search, output_template.schema)
        .groupBy(*_TARGET_KEY, "set_size")
        .agg(
            set_count.alias("set_count"),
            F.array_distinct(F.flatten(F.collect_list("parts"))).alias("parts"),
        )
        .groupBy(*_TARGET_KEY)
        .agg(F.min(F.struct("set_size", "set_count", "parts")).alias("smallest"))
    )
    return single_matches.dropna(subset="set_count").union(
        materialize(multi_matches.select(*_TARGET_KEY, "smallest.*"))
    )


def _count_single_item_matches(
    targets: DataFrame, lots: DataFrame, max_age: int
) -> DataFrame:
    """Return every target with the count of recent items of exactly its amount, or null if there are none."""
    candidates = lookup_join(
        targets,
        lots.withColumnRenamed("day", "lot_day"),
        [*_BLOCK_KEY, "amount"],
        "left",
    )
    is_recent = (F.col("day") - F.col("lot_day")).between(0, max_age)
    lot_day = F.min(F.when(is_recent, F.col("lot_day")))
    return candidates.groupBy(*_TARGET_KEY).agg(
        F.lit(1).alias("set_size"),
        F.sum(F.when(is_recent, F.col("size"))).alias("set_count"),
        F.array(F.struct("amount", lot_day.alias("day"))).alias("parts"),
    )


def _build_cell_tasks(
    targets: DataFrame,
    lots: DataFrame,
    block_days: int,
    strip_lots: int,
    share_work: int,
) -> DataFrame:
    """Return one row per cell and share, with the cell's four strip indices and their ``members`` sorted by amount."""
    lots_and_targets = lots.unionByName(targets, allowMissingColumns=True)
    is_lot = F.col("size").isNotNull()
    lot_count = F.count_if(is_lot)
    target_count = F.count_if(~is_lot)
    strip_count = F.ceil(F.greatest(lot_count, target_count) / strip_lots)
    work_per_cell = (
        (lot_count / strip_count)
        * ((lot_count + target_count) / strip_count)
        * F.signum(target_count)
    )
    block_layouts = lots_and_targets.groupBy(*_BLOCK_KEY).agg(
        strip_count.alias("strips"), F.ceil(work_per_cell / share_work).alias("shares")
    )

    strips, shares, role, cell = map(F.col, ("strips", "shares", "role", "cell"))
    block_start = F.col("block") * block_days
    member = F.struct(
        "amount",
        (F.col("day") - block_start).alias("day"),
        F.coalesce("size", F.lit(1)).alias("size"),
    )

    def explode_range(end: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), end - 1))

    # Replicate each strip once per role. The cell's other three indices are the base-``strips`` digits of ``others``.
    other_strips = F.array(
        *(F.floor(F.col("others") / strips**position) % strips for position in range(3))
    )
    replicated_strips = (
        lookup_join(lots_and_targets, block_layouts.where(shares > 0), _BLOCK_KEY)
        .groupBy(
            *_BLOCK_KEY,
            strips,
            shares,
            is_lot.alias("is_lot"),
            F.pmod(F.xxhash64("amount"), strips).alias("strip"),
        )
        .agg(F.sort_array(F.collect_list(member)).alias("members"))
        .withColumn(
            "role",
            F.explode(F.when(F.col("is_lot"), F.lit([0, 1, 2])).otherwise(F.lit([3]))),
        )
        .withColumn("others", explode_range(strips * strips * strips))
        .withColumn("cell", F.array_insert(other_strips, role + 1, F.col("strip")))
        .where(cell[0] <= cell[1])
        .withColumn("share", explode_range(shares))
    )
    task_key = [*_BLOCK_KEY, cell, "share"]
    # Use a fixed partition count, because AQE would coalesce partitions by byte size rather than compute cost.
    repartitioned = replicated_strips.repartition(
        get_shuffle_partitions(lots.sparkSession), *task_key
    )
    members_by_role = F.sort_array(F.collect_list(F.struct(role, "members")))["members"]
    cell_tasks = repartitioned.groupBy(*task_key, shares).agg(
        members_by_role.alias("members")
    )
    return cell_tasks.where(F.size("members") == 4).withColumn("origin", block_start)
