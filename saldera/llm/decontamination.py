"""Detect documents that contain a benchmark item, using only built-in DataFrame functions.

1. Split each document into sliding windows about as long as the items, and compute the SimHash of each window's words.
2. Split each fingerprint into four blocks. Two fingerprints within Hamming distance ``radius`` have a block that
   differs in at most ``radius // 4`` bits, so indexing all such variants of the items' blocks finds every candidate
   (Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index hashing", 2012).
3. Verify each candidate by the weighted Jaccard similarity between the item and the passage of the same length.

Document windows use a stride of a few words. Each item is indexed at every offset within the stride, with a
correspondingly shorter window, so a copy at any position aligns with an indexed window. The index is broadcast, and
only candidate matches are shuffled.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldera.llm.frames import (
    left_join_lookup,
    flip_masks,
    let,
    row_key,
    valid_utf8_text,
    word_windows,
)
from saldera.operators.joins import broadcast_if_small
from saldera.storage.scratch import materialize

# Window sizes in words. Odd sizes avoid ties in the SimHash vote. Longer items are tiled with the largest window.
WINDOW_SIZES = (1, *range(3, 64, 4))
MAX_STRIDE = 4
BLOCKS, BLOCK_BITS = 4, 16


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    radius: int = 7,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
    words_per_pass: int = 100_000,
) -> DataFrame:
    """Add ``contaminated``, the sorted ``item_ids`` found in the document, and the best ``similarity`` (0 if none).

    ``benchmark`` must have ``item_id`` and ``text`` columns. Text is tokenized into lowercase runs of letters and
    digits, so matching ignores case, spacing and punctuation. Exact copies are always detected; edited copies need a
    window within Hamming distance ``radius``. Null items, items shorter than a shingle, and null or empty documents
    never match. An item with a null id still flags the document but is omitted from ``item_ids``. The corpus is scanned
    once per ``words_per_pass`` benchmark words, which bounds the broadcast size.
    """
    items = benchmark.select("item_id", _words().alias("words")).filter(
        F.size("words") >= shingle_words
    )
    items = materialize(items.distinct().withColumn("item", F.xxhash64("words")))
    doc_words = docs.select(
        *(key.alias(name) for name, key in row_key().items()), _words().alias("words")
    )
    candidates = [
        _find_candidate_matches(doc_words, block, radius, shingle_words)
        for block in _split_item_blocks(items, words_per_pass)
    ]
    matches = reduce(DataFrame.union, candidates).filter(
        F.col("similarity") >= min_similarity
    )
    doc_matches = matches.groupBy(*row_key()).agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.max("similarity").alias("similarity"),
    )
    return left_join_lookup(
        docs, broadcast_if_small(materialize(doc_matches)), row_key()
    ).withColumns(
        {
            "contaminated": F.col("similarity").isNotNull(),
            "item_ids": F.coalesce("item_ids", F.array()),
            "similarity": F.coalesce("similarity", F.lit(0.0)),
        }
    )


def window_fingerprints(windows: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Return a row with ``size`` and SimHash ``fingerprint`` for each window size that fits ``hashes`` from ``start``.

    Votes for all 64 bits are tallied in parallel with bit-sliced counters: each bit plane holds one binary digit of all
    64 counts, and hashes are accumulated with bitwise adders. Larger windows reuse the running counts of smaller ones.
    """
    input_cols = windows.columns
    bit_planes = ["digit_1_0"]
    fingerprint_cols = []
    windows = windows.selectExpr("*", f"{_hash_at(0)} AS {bit_planes[0]}")
    for size in range(1, max(sizes) + 1, 2):
        majority = (
            [f"{_count_exceeds_sql(bit_planes, size // 2)} AS majority_{size}"]
            if size in sizes
            else []
        )
        counts = _carry_save_add_sql(bit_planes, _hash_at(size), _hash_at(size + 1))
        bit_planes = [
            f"digit_{size + 2}_{bit}" for bit in range((size + 2).bit_length())
        ]
        windows = windows.selectExpr(
            *input_cols,
            *fingerprint_cols,
            *majority,
            *map("{} AS {}".format, counts, bit_planes),
        )
        fingerprint_cols += [f"majority_{size}"] * len(majority)
    exploded = windows.select(*input_cols, F.posexplode(F.array(*fingerprint_cols)))
    fingerprints = exploded.select(
        *input_cols,
        F.lit(list(sizes))[F.col("pos")].alias("size"),
        F.col("col").alias("fingerprint"),
    )
    return fingerprints.filter(F.col("start") + F.col("size") <= F.size("hashes"))


def weighted_similarity(left: Column, right: Column, shingle_words: int) -> Column:
    """Return the weighted Jaccard similarity of two word arrays, weighting shingles by length times frequency."""

    def sorted_shingles(words: Column) -> Column:
        return F.sort_array(word_windows(words, shingle_words))

    def number_occurrences(shingles: Column) -> Column:
        """Suffix shingles with an occurrence index so set operations count duplicates. Only repeats need a search."""

        def occurrence_index(shingle: Column, i: Column) -> Column:
            return F.when(
                F.get(shingles, i - 1) == shingle,
                i + 1 - F.array_position(shingles, shingle),
            ).otherwise(0)

        return F.transform(
            shingles,
            lambda shingle, i: F.concat_ws("#", shingle, occurrence_index(shingle, i)),
        )

    def total_weight(occurrences: Column) -> Column:
        return F.aggregate(
            occurrences,
            F.lit(0.0),
            lambda acc, shingle: acc + F.instr(shingle, "#") - 1,
        )

    def jaccard(sets: Column) -> Column:
        return total_weight(F.array_intersect(sets[0], sets[1])) / total_weight(
            F.array_union(sets[0], sets[1])
        )

    def score_pair(pair: Column) -> Column:
        return F.when(
            F.arrays_overlap(pair[0], pair[1]),
            let(F.transform(pair, number_occurrences), jaccard),
        ).otherwise(0.0)

    return let(F.array(sorted_shingles(left), sorted_shingles(right)), score_pair)


def _words() -> Column:
    return F.regexp_extract_all(
        F.lower(valid_utf8_text()), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )


def _split_item_blocks(items: DataFrame, words_per_pass: int) -> Iterator[DataFrame]:
    """Hash-partition the items into blocks of at most ``words_per_pass`` words, excluding each block's longest item."""
    for num_blocks in (2**exponent for exponent in count()):
        block_id, length = F.pmod(
            F.xxhash64("item_id", "item"), F.lit(num_blocks)
        ), F.size("words")
        block_sizes = items.groupBy(block_id).agg(
            (F.sum(length) - F.max(length)).alias("load")
        )
        if not block_sizes.filter(F.col("load") > words_per_pass).count():
            return (items.filter(block_id == i) for i in range(num_blocks))


def _find_candidate_matches(
    docs: DataFrame, items: DataFrame, radius: int, shingle_words: int
) -> DataFrame:
    """Find passages with a window within ``radius`` bits of an item window, and score their ``similarity`` to it."""
    length = F.least(F.size("words"), F.lit(WINDOW_SIZES[-1] + MAX_STRIDE))
    lengths = items.agg(F.collect_set(length)).first()[0] or [1]
    stride = max(1, min(MAX_STRIDE, min(lengths) // 3))
    size_by_length = {
        n: max(size for size in WINDOW_SIZES if size <= n - stride + 1) for n in lengths
    }
    sizes = sorted(set(size_by_length.values()))
    window_size = F.map_from_arrays(
        F.lit(list(size_by_length)), F.lit(list(size_by_length.values()))
    )[length]
    index = _build_item_index(
        items.select("item", "words", window_size.alias("own_size")).distinct(),
        sizes,
        stride,
        radius,
    )

    probes = window_fingerprints(_windows(docs, stride), sizes).withColumn(
        "block", _explode_fingerprint_blocks()
    )
    hamming_distance = F.bit_count(
        F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))
    )
    passage = F.slice(
        "words",
        F.greatest(F.col("start") - F.col("offset"), F.lit(0)) + 1,
        F.col("length"),
    )
    candidates = probes.join(F.broadcast(index), "block").filter(
        hamming_distance <= radius
    )
    passages = candidates.select(
        *row_key(), "item", passage.alias("passage")
    ).distinct()
    similarity = weighted_similarity(F.col("passage"), F.col("words"), shingle_words)
    return passages.join(F.broadcast(items), "item").select(
        *row_key(), "item_id", similarity.alias("similarity")
    )


def _build_item_index(
    items: DataFrame, sizes: Sequence[int], stride: int, radius: int
) -> DataFrame:
    """Index the items' windows by every variant of each fingerprint ``block`` within ``radius // BLOCKS`` bit flips."""
    offsets = _windows(items, 1).filter(F.col("start") % F.col("own_size") < 2 * stride)
    windows = window_fingerprints(offsets, sizes).filter(
        F.col("size") == F.col("own_size")
    )
    windows = materialize(
        windows.select(
            "item", F.size("words").alias("length"), "start", "size", "fingerprint"
        )
    )
    masks = F.explode(flip_masks(BLOCK_BITS, radius // BLOCKS))
    exploded = windows.withColumn("block", _explode_fingerprint_blocks()).withColumn(
        "flips", masks
    )
    variants = exploded.select(
        F.col("block").bitwiseXOR(F.col("flips")),
        "fingerprint",
        "start",
        "item",
        "length",
    )
    return variants.toDF("block", "item_fingerprint", "offset", "item", "length")


def _windows(df: DataFrame, stride: int) -> DataFrame:
    hashed = df.withColumn(
        "hashes", F.transform("words", lambda word: F.xxhash64(word))
    )
    return hashed.withColumn(
        "start", F.explode(F.sequence(F.lit(0), F.size("hashes"), F.lit(stride)))
    )


def _explode_fingerprint_blocks() -> Column:
    """Explode the fingerprint into one join key per block, packing the window size, block index and block bits."""
    join_keys = (
        F.shiftleft((F.col("size") * BLOCKS + block_index).cast("bigint"), BLOCK_BITS)
        + F.shiftrightunsigned("fingerprint", block_index * BLOCK_BITS).bitwiseAND(
            2**BLOCK_BITS - 1
        )
        for block_index in range(BLOCKS)
    )
    return F.explode(F.array(*join_keys))


def _hash_at(offset: int) -> str:
    return f"coalesce(get(hashes, start + {offset}), 0L)"


def _carry_save_add_sql(bit_planes: list[str], left: str, right: str) -> list[str]:
    """Build SQL for the counters' bit planes, least significant first, after adding the bits of two more hashes."""
    xor = f"({left} ^ {right})"
    sum_planes = [f"({bit_planes[0]} ^ {xor})"]
    carry = f"(({left} & {right}) | ({bit_planes[0]} & {xor}))"
    for plane in bit_planes[1:]:
        sum_planes.append(f"({plane} ^ {carry})")
        carry = f"({plane} & {carry})"
    return [*sum_planes, carry]


def _count_exceeds_sql(bit_planes: list[str], threshold: int) -> str:
    """Build SQL for a mask of the bits whose count exceeds ``threshold``."""
    mask = "0L"
    for bit, plane in enumerate(bit_planes):
        mask = f"({plane} {'&' if threshold >> bit & 1 else '|'} {mask})"
    return mask
