"""Near-duplicate document detection using SimHash and a meet-in-the-middle Hamming distance search."""

from collections.abc import Iterable
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldera.llm.frames import (
    annotate,
    left_join_lookup,
    flip_masks,
    row_key,
    text_bytes,
)
from saldera.operators.graphs import compute_connected_components
from saldera.operators.joins import (
    broadcast_or_sort_merge,
    broadcast_threshold,
    salted_join,
)
from saldera.session import get_shuffle_partitions
from saldera.storage.scratch import materialize, temporary_tables

BITS = 64
SEED = 42
# A larger radius generates too many variants per fingerprint to shuffle.
MAX_RADIUS = 4
_SHINGLE_BATCH_SIZE = 1 << 15
# Keep this low: every table here grows with the corpus, and its hash table on the driver is several times its disk size.
_BROADCAST_BYTES = 1 << 20


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return a text's SimHash as a signed integer. A bit is set if over half of the shingles' XXH64 hashes set it."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(*(islice(words, offset, None) for offset in range(width)), strict=False),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), ">u8")
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Add each document's ``fingerprint`` and ``component_id``, the smallest ``doc_id`` in its connected component.

    Documents are connected if their fingerprints differ in at most ``radius`` bits. Words are split on ASCII whitespace
    and ASCII letters are lowercased. A text shorter than a shingle is treated as one shingle. A text with no words has
    fingerprint 0 and is matched like any other. Tied bits are 0. Rows with a null id still connect other rows, and a
    component of only such rows has a null id. Rows that share an id are each matched on their own text.
    """
    members = _assign_components(docs, shingle_words, radius).select(
        *row_key(), "fingerprint", "component_id"
    )
    return left_join_lookup(
        docs, broadcast_or_sort_merge(members, _BROADCAST_BYTES), row_key()
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep one row per component of :func:`find_near_duplicates`, preserving the input columns.

    The row with the smallest ``doc_id`` is kept. If several rows share it, or all ids are null, the text hash breaks
    the tie.
    """
    min_row = F.min(
        F.struct(F.col("doc_id").isNull(), "doc_id", *row_key(), "copies")
    ).alias("first")
    representatives = (
        _assign_components(docs, shingle_words, radius)
        .groupBy("root")
        .agg(min_row)
        .select("first.*")
    )
    representatives = materialize(representatives.select(*row_key(), "copies"))
    keyed_df = (
        docs.select("doc_id", "text", F.struct("*").alias("row"))
        .withColumns(row_key())
        .select(*row_key(), "row")
    )
    unique_keys = broadcast_or_sort_merge(
        representatives.filter(F.col("copies") == 1), _BROADCAST_BYTES
    )
    deduped_df = keyed_df.join(unique_keys, list(row_key()), "left_semi")
    # Only representatives with exact duplicates need the dropDuplicates shuffle.
    if not (duplicate_keys := representatives.filter(F.col("copies") > 1)).isEmpty():
        duplicate_keys = broadcast_or_sort_merge(
            materialize(duplicate_keys.drop("copies")), _BROADCAST_BYTES
        )
        deduped_df = deduped_df.union(
            keyed_df.join(duplicate_keys, list(row_key()), "left_semi").dropDuplicates(
                list(row_key())
            )
        )
    return deduped_df.select("row.*")


def build_hamming_edges(
    fingerprints: DataFrame, radius: int, passes: int = 2
) -> DataFrame:
    """Return edges (``src``, ``dst``) within ``radius`` that yield the same connected components as all such pairs.

    Each fingerprint emits all variants within half the radius, so any two that are close enough share a variant. An
    odd radius needs one extra bit. In any pair, one fingerprint has at least half of the differing bits set, so it is
    enough to also emit the variants one bit further away that only clear bits.

    All fingerprints that share a variant are within the radius of those at most half the radius from it. They are
    connected to the smallest of these instead of pairwise, which includes a self-loop on that fingerprint. A variant
    cannot become a hot key, because only fingerprints in its Hamming ball emit it. The variants are split across
    ``passes`` passes to reduce peak disk usage.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"The radius must be between 0 and {MAX_RADIUS}")
    spark = fingerprints.sparkSession
    half_radius = radius // 2
    partitioned_df = fingerprints.select("fingerprint").repartition(
        get_shuffle_partitions(spark), "fingerprint"
    )
    fingerprint_col = F.col("fingerprint")
    flip_mask = F.col("flips")

    def generate_variants(max_flips: int, pass_index: int) -> DataFrame:
        exploded_df = partitioned_df.select(
            fingerprint_col, F.explode(flip_masks(BITS, max_flips)).alias("flips")
        )
        pruned_df = exploded_df.filter(
            (F.bit_count(flip_mask) <= half_radius)
            | (fingerprint_col.bitwiseAND(flip_mask) == flip_mask)
        )
        variants = pruned_df.select(
            fingerprint_col.bitwiseXOR(flip_mask).alias("variant"), fingerprint_col
        )
        return variants.filter(
            F.pmod(F.xxhash64("variant"), F.lit(passes)) == pass_index
        )

    def build_pass_edges(pass_index: int) -> DataFrame:
        min_fingerprints = (
            generate_variants(half_radius, pass_index)
            .groupBy("variant")
            .agg(F.min(fingerprint_col).alias("src"))
        )
        candidates = (
            generate_variants(radius - half_radius, pass_index)
            .join(min_fingerprints, "variant")
            .select("src", fingerprint_col.alias("dst"))
            .distinct()
        )
        return materialize(
            candidates.filter(
                F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= radius
            )
        )

    return reduce(DataFrame.union, map(build_pass_edges, range(passes)))


def _assign_components(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """Return each distinct row's key, ``copies``, ``fingerprint``, ``component_id`` and component ``root``."""

    def compute_fingerprints(texts: pa.Array) -> Iterable:
        return [[fingerprint(text, shingle_words) for text in texts.to_pylist()]]

    with temporary_tables(docs.sparkSession) as store, broadcast_threshold(
        docs.sparkSession, _BROADCAST_BYTES
    ):
        keyed_df = docs.select("doc_id", "text").withColumns(row_key())
        fingerprinted_df = annotate(
            keyed_df, compute_fingerprints, "fingerprint bigint", text_bytes()
        )
        members = store(
            fingerprinted_df.groupBy(*row_key(), "doc_id", "fingerprint").agg(
                F.count("*").alias("copies")
            )
        )
        # Exact duplicates share a fingerprint, so collapse them to one row before building the graph.
        vertices = store(
            members.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
        )
        roots = compute_connected_components(
            build_hamming_edges(vertices, radius)
        ).toDF("fingerprint", "root")
        connected_vertices = store(vertices.join(roots, "fingerprint"))
        component_ids = store(
            connected_vertices.groupBy("root").agg(
                F.min("first_id").alias("component_id")
            )
        )
        isolated_vertices = vertices.join(
            broadcast_or_sort_merge(connected_vertices, _BROADCAST_BYTES),
            "fingerprint",
            "left_anti",
        )
        components = salted_join(connected_vertices, component_ids, ["root"]).select(
            "fingerprint", "root", "component_id"
        )
        components = store(
            components.union(
                isolated_vertices.select("fingerprint", "fingerprint", "first_id")
            )
        )
        return materialize(salted_join(members, components, ["fingerprint"]))
