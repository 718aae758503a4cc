"""Exact Jaccard similarity self-join that uses prefix filtering to avoid comparing all pairs.

With tokens sorted by ascending frequency, two similar sets must share a token within a short prefix. Each set is
indexed by its prefix tokens, and only sets in the same bucket are compared. Oversized buckets are split on the next
token their sets could share, which introduces no false negatives (Wang, Li and Feng, "Can we beat the prefix
filtering?", 2012).
"""

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldera.operators.joins import lookup_join, tiled_join
from saldera.storage.scratch import materialize

# Maximum splits per bucket. Buckets that remain oversized contain truly similar sets and are left to the tiled join.
MAX_SPLITS = 3
# One extra index entry costs about as much as filtering this many candidate pairs.
PAIRS_PER_ENTRY = 30


def find_similar_sets(
    sets: DataFrame, threshold: Decimal, pairs_per_entry: int = PAIRS_PER_ENTRY
) -> DataFrame:
    """Return all pairs ``id_a`` < ``id_b`` with a Jaccard ``similarity`` of at least ``threshold``.

    ``sets`` has a unique ``id`` and a ``tokens`` array without duplicates. Empty sets never match.
    """
    sets = materialize(sets.select("id", "tokens"))
    entries = _split_oversized_buckets(
        _build_prefix_index(sets, threshold), threshold, pairs_per_entry
    )

    def add_suffix(df: DataFrame, suffix: str) -> DataFrame:
        return df.select(
            "bucket",
            *(
                F.col(column).alias(f"{column}_{suffix}")
                for column in ("id", "size", "bits")
            ),
        )

    pairs = tiled_join(
        add_suffix(entries.filter(_can_be_smaller_set(threshold)), "a"),
        add_suffix(entries, "b"),
        ["bucket"],
    )
    size_a, size_b = F.col("size_a"), F.col("size_b")
    # Each bit that differs between the bitmap signatures implies at least one token in the symmetric difference.
    min_difference = F.greatest(
        F.bit_count(F.col("bits_a").bitwiseXOR(F.col("bits_b"))), size_b - size_a
    )
    numer, denom = threshold.as_integer_ratio()
    is_candidate = (size_a <= size_b) & (
        min_difference * (denom + numer) <= (size_a + size_b) * (denom - numer)
    )
    candidates = (
        pairs.filter(is_candidate & (F.col("id_a") != F.col("id_b")))
        .select(
            F.least("id_a", "id_b").alias("id_a"),
            F.greatest("id_a", "id_b").alias("id_b"),
        )
        .distinct()
    )
    joined = candidates.join(sets.toDF("id_a", "tokens_a"), "id_a").join(
        sets.toDF("id_b", "tokens_b"), "id_b"
    )
    overlap = F.size(F.array_intersect("tokens_a", "tokens_b"))
    union = F.size("tokens_a") + F.size("tokens_b") - overlap
    return joined.filter(overlap * denom >= union * numer).select(
        "id_a", "id_b", (overlap / union).alias("similarity")
    )


def _build_prefix_index(sets: DataFrame, threshold: Decimal) -> DataFrame:
    """Index each set by every token that could be the first it shares with a similar set."""
    tokens = sets.select("id", F.explode("tokens").alias("token"))
    with_frequency = lookup_join(tokens, tokens.groupBy("token").count(), ["token"])
    token_bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(F.hash("token"), F.lit(64))
    )
    sorted_sets = with_frequency.groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("count", F.hash("token").alias("code"))))[
            "code"
        ].alias("codes"),
        F.bit_or(token_bit).alias("bits"),
    )
    # Append the same padding to all sets so that very short ones still have a token to share at every split.
    padded = F.concat("codes", F.array_repeat(F.lit(0), MAX_SPLITS))
    initial_entries = sorted_sets.withColumn("size", F.size("codes")).select(
        "id",
        "size",
        "bits",
        F.lit(0).alias("bucket"),
        F.lit(0).alias("skipped"),
        padded.alias("ahead"),
    )
    return _extend_prefixes(initial_entries, threshold)


def _extend_prefixes(entries: DataFrame, threshold: Decimal) -> DataFrame:
    """Explode each index entry into one entry for each possible next shared token."""
    next_tokens = F.posexplode(
        F.slice("ahead", 1, _remaining_prefix_length(threshold))
    ).alias("skips", "code")
    return entries.select("*", next_tokens).select(
        "id",
        "size",
        "bits",
        F.xxhash64("bucket", "code").alias("bucket"),
        (F.col("skipped") + F.col("skips")).alias("skipped"),
        F.slice(
            "ahead",
            F.col("skips") + 2,
            _remaining_prefix_length(threshold) - F.col("skips") + MAX_SPLITS,
        ).alias("ahead"),
    )


def _split_oversized_buckets(
    entries: DataFrame, threshold: Decimal, pairs_per_entry: int
) -> DataFrame:
    """Split buckets where filtering the candidate pairs would cost more than extending the prefixes."""
    finalized = []
    for _ in range(MAX_SPLITS):
        entries = materialize(entries)
        costs = entries.groupBy("bucket").agg(
            (
                F.count_if(_can_be_smaller_set(threshold)).cast("double") * F.count("*")
            ).alias("pairs"),
            F.sum(_remaining_prefix_length(threshold)).alias("further_entries"),
        )
        oversized = materialize(
            costs.filter(
                F.col("pairs") > F.col("further_entries") * pairs_per_entry
            ).select("bucket")
        )
        if oversized.isEmpty():
            break
        finalized.append(entries.join(oversized, "bucket", "left_anti"))
        entries = _extend_prefixes(
            entries.join(oversized, "bucket", "left_semi"), threshold
        )
    return reduce(DataFrame.unionByName, finalized, entries)


def _remaining_prefix_length(threshold: Decimal) -> Column:
    """Return the remaining token skips plus one, given that a set must share at least ``threshold`` of its tokens."""
    return (F.floor(F.col("size") * (1 - threshold)) - F.col("skipped") + 1).cast("int")


def _can_be_smaller_set(threshold: Decimal) -> Column:
    """Check whether the entry has skipped few enough tokens for its set to be the smaller one of a similar pair."""
    numer, denom = threshold.as_integer_ratio()
    return F.col("skipped") * (denom + numer) <= F.col("size") * (denom - numer)
