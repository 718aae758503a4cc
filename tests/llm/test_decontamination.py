"""Tests for benchmark contamination detection. All benchmark items are synthetic."""

from collections import Counter
from random import Random

import pytest
import xxhash
from pyspark.sql import functions as F

from saldera.llm import decontamination
from saldera.llm.decontamination import (
    WINDOW_SIZES,
    find_contamination,
    weighted_similarity,
    window_fingerprints,
)
from saldera.session import create_small_dataframe
from tests.llm import plain
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_docs_df,
    generate_text,
    collect_results,
)
from tests.support import get_physical_plan, rows


def make_items_df(spark, items):
    return create_small_dataframe(spark, items, "item_id bigint, text string")


def reference_simhash(hashes):
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def weighted_jaccard_similarity(left, right):
    left_counts, right_counts = (
        Counter(map(" ".join, plain.sliding_windows(words, 5)))
        for words in (left, right)
    )
    return sum(map(len, (left_counts & right_counts).elements())) / sum(
        map(len, (left_counts | right_counts).elements())
    )


def test_window_fingerprints_match_reference_simhash(spark):
    hashes = [Random(seed).getrandbits(64) - 2**63 for seed in range(70)]
    windows_df = create_small_dataframe(
        spark,
        [(hashes, start) for start in (0, 7, 8, 69, 70)],
        "hashes array<bigint>, start int",
    )
    actual = rows(
        window_fingerprints(windows_df, WINDOW_SIZES), "start", "size", "fingerprint"
    )
    valid_windows = [
        (start, size)
        for start in (0, 7, 8, 69)
        for size in WINDOW_SIZES
        if start + size <= 70
    ]
    assert [(start, size, value % 2**64) for start, size, value in actual] == [
        (start, size, reference_simhash(hashes[start : start + size]))
        for start, size in valid_windows
    ]


def test_similarity_weights_shingles_by_length_and_frequency(spark):
    rng = Random(1)
    pairs = [
        [rng.choices(["a", "bbb"], k=rng.randint(5, 40)) for _ in range(2)]
        for _ in range(30)
    ]
    pairs_df = create_small_dataframe(
        spark, pairs, "one array<string>, other array<string>"
    )
    actual = pairs_df.select(
        weighted_similarity(F.col("one"), F.col("other"), 5)
    ).collect()
    assert [value for (value,) in actual] == pytest.approx(
        [weighted_jaccard_similarity(*pair) for pair in pairs]
    )


@pytest.mark.parametrize(
    ("lengths", "words_per_pass"),
    [((5, 6, 9, 30), 10**6), ((12, 13, 14, 15, 66, 67, 200), 150)],
)
def test_detects_copies_regardless_of_position_case_and_formatting(
    spark, lengths, words_per_pass
):
    rng = Random(len(lengths))
    items = [(length, generate_text(rng, length)) for length in lengths]
    docs = []
    expected = []
    for item_id, text in items:
        for n_before, n_after in [(0, 0), (1, 9), (2, 0), (3, 1), (44, 44)]:
            reformatted = text.upper().replace(" ", " -\n")
            docs.append(
                (
                    len(docs),
                    f"{generate_text(rng, n_before)} {reformatted} {generate_text(rng, n_after)}",
                )
            )
            expected.append((len(expected), True, (item_id,), 1.0))
    clean_docs = [
        (800, generate_text(rng, 3000)),
        (801, " ".join(reversed(items[-1][1].split()))),
        *EDGE_CASE_ROWS,
    ]
    benchmark_df = make_items_df(spark, [*items, items[0], (-1, None), (-2, "one row")])
    result_df = find_contamination(
        make_docs_df(spark, docs + clean_docs),
        benchmark_df,
        words_per_pass=words_per_pass,
    )
    expected += [(doc_id, False, (), 0.0) for doc_id, _ in clean_docs]
    assert collect_results(
        result_df, "doc_id", "contaminated", "item_ids", "similarity"
    ) == Counter(expected)


def test_verifies_every_window_within_hamming_radius(spark):
    rng = Random(2)
    item_words = [f"w{i}" for i in range(62)]
    variants = [
        [
            f"x{rng.random():.9f}"[3:] if rng.random() < 0.04 else word
            for word in item_words
        ]
        for _ in range(150)
    ]

    def fingerprint(words):
        return reference_simhash(
            [xxhash.xxh64_intdigest(word.encode(), 42) for word in words]
        )

    # A 62-word document yields a single 59-word window, which is compared with the item's four windows.
    item_fingerprints = [
        fingerprint(window) for window in plain.sliding_windows(item_words, 59)
    ]
    candidate_mask = [
        min(
            (fingerprint(words[:59]) ^ other).bit_count() for other in item_fingerprints
        )
        <= 7
        for words in variants
    ]
    expected = [
        is_candidate and weighted_jaccard_similarity(words, item_words) >= 0.5
        for is_candidate, words in zip(candidate_mask, variants, strict=True)
    ]
    docs_df = make_docs_df(spark, list(enumerate(map(" ".join, variants))))
    benchmark_df = make_items_df(spark, [(1, " ".join(item_words))])
    actual = collect_results(
        find_contamination(docs_df, benchmark_df, min_similarity=0.5),
        "doc_id",
        "contaminated",
    )
    assert (
        actual == Counter(enumerate(expected))
        and 50 < sum(expected) < sum(candidate_mask) < 150
    )


def test_handles_long_texts_and_null_ids_without_python_udfs(spark, monkeypatch):
    plans = []
    original_materialize = decontamination.materialize
    monkeypatch.setattr(
        decontamination,
        "materialize",
        lambda df: plans.append(get_physical_plan(df)) or original_materialize(df),
    )
    short_item = generate_text(Random(3), 20)
    long_item = generate_text(Random(4), 40)
    docs = [
        (1, f"{generate_text(Random(5), 300_000)} {short_item} {long_item}"),
        (1, "clean"),
        (None, short_item),
        (None, "clean"),
        (None, short_item),
    ]
    result_df = find_contamination(
        make_docs_df(spark, docs),
        make_items_df(spark, [(None, short_item), (7, long_item), (8, long_item)]),
    )
    expected = [
        (1, True, (7, 8)),
        (1, False, ()),
        (None, True, ()),
        (None, False, ()),
        (None, True, ()),
    ]
    assert collect_results(result_df, "doc_id", "contaminated", "item_ids") == Counter(
        expected
    )
    assert not any(
        node in plan
        for plan in plans
        for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_empty_benchmark_flags_no_documents(spark):
    result_df = find_contamination(
        make_docs_df(spark, EDGE_CASE_ROWS), make_items_df(spark, [])
    )
    assert collect_results(result_df, "contaminated") == {(False,): len(EDGE_CASE_ROWS)}
