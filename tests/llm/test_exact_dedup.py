"""Tests comparing exact byte- and word-level deduplication and their indexes with brute-force references."""

import re
from collections import Counter
from os.path import commonprefix
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from saldera.llm import bwt
from saldera.llm.arrays import lengths_to_offsets
from saldera.llm.fm_index import FMIndex, WaveletTree
from saldera.llm.substring_dedup import remove_earlier_passages
from saldera.llm.suffix_dedup import remove_repeated_bytes
from saldera.llm.winnowing import byte_units, winnow, word_units
from saldera.session import overriding
from tests.llm import plain
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_docs_df,
    generate_overlapping_docs,
    generate_text,
    collect_results,
)

BYTE_RESULT_COLUMNS = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_bytes"]
WORD_RESULT_COLUMNS = ["doc_id", "n_words", "n_removed", "kept_text"]
# Simulate a large corpus with many small Arrow batches and shuffle joins instead of broadcast joins.
SIMULATED_SCALE_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "23",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

corpus_strategy = st.lists(
    st.lists(st.integers(0, 2), min_size=1, max_size=12), min_size=1, max_size=7
)


@settings(deadline=None, database=None)
@given(corpus_strategy, st.integers(1, 14))
def test_bwt_merge_returns_suffix_order_and_lcp_array(strings, depth):
    lengths = np.array([len(string) for string in strings])
    collection = bwt.add_terminators(np.concatenate(strings), lengths)
    shards = np.split(collection, lengths_to_offsets(lengths + 1)[2:-1:2])
    positions, lcp = bwt.merge([bwt.transform(shard) for shard in shards], depth)
    prefixes = [collection[start : start + depth].tolist() for start in positions]
    assert sorted(positions) == list(range(len(collection))) and prefixes == sorted(
        prefixes
    )
    assert lcp.tolist() == [
        len(commonprefix(pair)) for pair in zip([[], *prefixes], prefixes, strict=False)
    ]


def test_wavelet_tree_rank_is_correct_and_size_is_near_entropy():
    rng = np.random.default_rng(1)
    _, symbols, counts = np.unique(
        rng.zipf(1.5, 20_000) % 5000, return_inverse=True, return_counts=True
    )
    tree = WaveletTree(symbols)
    query_symbols = rng.choice(symbols, 300)
    positions = rng.integers(0, 20_001, (2, 300))
    expected = [
        [
            (symbols[:end] == symbol).sum()
            for symbol, end in zip(query_symbols, row, strict=True)
        ]
        for row in positions
    ]
    assert tree.rank(query_symbols, positions).tolist() == expected
    entropy = -(counts * np.log2(counts / len(symbols))).sum() / len(symbols)
    assert tree.stored_bits / len(symbols) < entropy + 2 < np.log2(len(counts))


@settings(deadline=None, database=None)
@given(corpus_strategy, st.randoms(use_true_random=False))
def test_matching_statistics_return_longest_matches_in_earlier_documents(strings, rng):
    symbols = np.unique(np.concatenate(strings), return_inverse=True)[1]
    lengths, doc_ids = np.array(
        [(len(string), rng.randrange(4)) for string in strings]
    ).T
    indexed_texts = [
        bytes(part.tolist()) for part in np.split(symbols, np.cumsum(lengths)[:-1])
    ]
    queries = [
        (bytes(rng.choices(symbols.tolist(), k=9)) + text, rng.randrange(6))
        for text in indexed_texts
    ]

    def longest_match_length(suffix: bytes, query_doc_id: int) -> int:
        earlier_texts = [
            text
            for text, doc_id in zip(indexed_texts, doc_ids, strict=True)
            if doc_id < query_doc_id
        ]
        return max(
            size
            for size in range(len(suffix) + 1)
            if not size or any(suffix[:size] in text for text in earlier_texts)
        )

    query_symbols = np.array([symbol for text, _ in queries for symbol in text])
    query_lengths = lengths + 9
    actual = FMIndex(symbols, lengths, doc_ids).matching_statistics(
        query_symbols, query_lengths, np.array([doc_id for _, doc_id in queries])
    )
    assert actual.tolist() == [
        longest_match_length(text[i:], doc_id)
        for text, doc_id in queries
        for i in range(len(text))
    ]


@pytest.mark.parametrize(
    ("split", "units_of", "glue"),
    [(byte_units, bytes, bytes), (word_units, bytes.split, b" ".join)],
)
def test_winnowing_covers_each_window_once_and_equal_windows_share_an_anchor(
    split, units_of, glue
):
    alphabet = ["a", "b ", " ", "\n\t", "\0", "eight_ch", "é"]
    texts = [
        text.encode()
        for _, text in generate_overlapping_docs(Random(2), 300, alphabet, 400)
    ]
    units = split(pa.array([b"sliced off", *texts])[1:])
    anchors = {}
    windows = [[] for _ in texts]
    segments = winnow(units, 10, 5)
    for text_index, anchor, anchor_offset, segment_bytes in zip(
        segments.text,
        segments.anchor,
        segments.lead,
        units.spelled(*segments[1:3]),
        strict=True,
    ):
        for offset, window in enumerate(
            map(glue, plain.sliding_windows(units_of(segment_bytes), 10))
        ):
            assert anchors.setdefault(window, (anchor, anchor_offset - offset)) == (
                anchor,
                anchor_offset - offset,
            )
            windows[text_index].append(window)
    assert windows == [
        list(map(glue, plain.sliding_windows(units_of(text), 10))) for text in texts
    ]


@pytest.mark.parametrize(
    ("width", "shard_bytes"),
    [(16, 1 << 20), (40, 150)],
    ids=["whole_anchors", "split_anchors"],
)
def test_byte_dedup_matches_brute_force(spark, width, shard_bytes):
    docs = (
        generate_overlapping_docs(
            Random(width), 150, ["a", "b", "\0", "é", "漢"], 4 * width
        )
        + EDGE_CASE_ROWS
    )
    with overriding(spark, SIMULATED_SCALE_CONF):
        actual = collect_results(
            remove_repeated_bytes(make_docs_df(spark, docs), width, shard_bytes),
            *BYTE_RESULT_COLUMNS,
        )
    assert actual == Counter(plain.remove_duplicate_byte_spans(docs, width))


@pytest.mark.parametrize(
    ("width", "shard_bytes"),
    [(4, 1 << 20), (13, 100)],
    ids=["whole_anchors", "split_anchors"],
)
def test_passage_dedup_matches_brute_force(spark, width, shard_bytes):
    docs = (
        generate_overlapping_docs(
            Random(width),
            150,
            ["a ", "b ", "A\n", "é", " \t", "\N{NO-BREAK SPACE} "],
            9 * width,
        )
        + EDGE_CASE_ROWS
    )
    with overriding(spark, SIMULATED_SCALE_CONF):
        actual = collect_results(
            remove_earlier_passages(make_docs_df(spark, docs), width, shard_bytes),
            *WORD_RESULT_COLUMNS,
        )
    assert actual == Counter(plain.deduplicate_passages(docs, width))


@pytest.mark.parametrize(
    ("width", "shard_bytes"),
    [(5, 1 << 20), (9, 100)],
    ids=["whole_anchors", "split_anchors"],
)
def test_combined_byte_and_word_dedup_matches_brute_force(spark, width, shard_bytes):
    docs = (
        generate_overlapping_docs(
            Random(width),
            150,
            ["a ", "b ", "A\n", "é", " \t", "\0", "long"],
            12 * width,
        )
        + EDGE_CASE_ROWS
    )
    texts = [(text or "").encode() for _, text in docs]
    expected = Counter()

    def find_duplicate_positions(sequences: list, size: int) -> list[set[int]]:
        windows_by_doc = [
            [seq[start : start + size] for start in range(len(seq) - size + 1)]
            for seq in sequences
        ]
        counts = Counter(window for windows in windows_by_doc for window in windows)
        return [
            {
                start + i
                for start, window in enumerate(windows)
                if counts[window] > 1
                for i in range(size)
            }
            for windows in windows_by_doc
        ]

    byte_duplicates = find_duplicate_positions(texts, 40)
    word_duplicates = find_duplicate_positions(
        [tuple(text.split()) for text in texts], width
    )
    for (doc_id, _), text, byte_positions, word_positions in zip(
        docs, texts, byte_duplicates, word_duplicates, strict=True
    ):
        words, removed = list(re.finditer(rb"\S+", text)), set(byte_positions)
        for i in word_positions:
            removed.update(
                range(
                    words[i].start(),
                    words[i + 1].start() if i + 1 in word_positions else words[i].end(),
                )
            )
        kept_bytes = bytes(
            byte for offset, byte in enumerate(text) if offset not in removed
        )
        expected[
            doc_id,
            len(text),
            len(removed),
            sum(offset - 1 not in removed for offset in removed),
            kept_bytes,
            len(removed - byte_positions),
        ] += 1
    with overriding(spark, SIMULATED_SCALE_CONF):
        deduplicated_df = remove_repeated_bytes(
            make_docs_df(spark, docs), 40, shard_bytes, min_words=width
        )
        assert (
            collect_results(deduplicated_df, *BYTE_RESULT_COLUMNS, "n_removed_by_words")
            == expected
        )


def test_byte_dedup_threshold_is_400_bytes_even_in_long_texts(spark):
    rng = Random(3)
    below_threshold, at_threshold, filler = (
        rng.randbytes(size).hex() for size in (200, 199, 1_500_000)
    )
    # The span shared by the last two documents runs from the second byte of one character to the first byte of another.
    docs = [
        (1, f"x{below_threshold[1:]}x"),
        (2, f"y{below_threshold[1:]}y"),
        (3, "z" * 30_000),
        (4, f"{filler}é{at_threshold}ą"),
        (5, f"©{at_threshold}ć!"),
    ]
    actual = collect_results(
        remove_repeated_bytes(make_docs_df(spark, docs)),
        "doc_id",
        "n_removed",
        "n_spans",
        "kept_text",
    )
    unchanged_rows = [(doc_id, 0, 0, text) for doc_id, text in docs[:2]]
    assert actual == Counter(
        [*unchanged_rows, (3, 30_000, 1, ""), (4, 400, 1, filler), (5, 400, 1, "!")]
    )


def test_passage_dedup_threshold_is_13_words_even_in_long_texts(spark):
    words = [f"w{i}" for i in range(13)]
    filler = generate_text(Random(4), 400_000)
    passage = " ".join(words)
    short_passage = " ".join(words[1:])
    docs = [
        (1, f"{passage} {passage}"),
        (2, f"x {short_passage} x"),
        (3, filler + " " + "\n ".join(words)),
    ]
    actual = collect_results(
        remove_earlier_passages(make_docs_df(spark, docs)),
        "doc_id",
        "n_removed",
        "kept_text",
    )
    assert actual == Counter([(1, 0, docs[0][1]), (2, 0, docs[1][1]), (3, 13, filler)])


def test_rejects_min_length_that_is_not_a_multiple_of_8(spark):
    with pytest.raises(ValueError, match="multiple of 8"):
        remove_repeated_bytes(make_docs_df(spark, []), 100)
