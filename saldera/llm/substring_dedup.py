"""Remove passages that already appear in an earlier document, using FM-index matching statistics.

Text is sharded as described in :mod:`saldera.llm.repeats`. A word-level FM-index is built for each shard, and the
document segments in that shard are then queried against it.
"""

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldera.llm.arrays import lengths_to_offsets, concat_ranges, run_start_mask
from saldera.llm.fm_index import FMIndex
from saldera.llm.repeats import SHARD_BYTES, Matches, SearchSpec, remove_repeats
from saldera.llm.winnowing import word_units


def remove_earlier_passages(
    docs: DataFrame, min_words: int = 13, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every run of ``min_words`` consecutive words that also appears in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalisation. Adds ``n_words``, ``n_removed`` and
    ``kept_text`` (the remaining words joined by single spaces). The first document containing a passage keeps all its
    occurrences. Rows with the same id, such as duplicate rows, are not deduplicated against each other, and rows with
    a null id are excluded from matching. Null text has no words. ``shard_bytes`` controls memory use per task and does
    not affect the result.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    search = SearchSpec(
        min_words,
        word_units,
        _find_earlier_matches,
        within_texts=False,
        shard_bytes=shard_bytes,
    )
    docs_with_id = docs.filter(F.col("doc_id").isNotNull())
    return remove_repeats(
        docs,
        docs_with_id,
        [search],
        _remove_word_spans,
        "n_words bigint, n_removed bigint, kept_text string",
    )


def _remove_word_spans(text: bytes, gaps: list[slice]) -> tuple:
    words = text.split()
    kept_words = list(chain.from_iterable(words[gap] for gap in gaps))
    return (
        len(words),
        len(words) - len(kept_words),
        b" ".join(kept_words).decode(errors="replace"),
    )


def _find_earlier_matches(shard: pa.RecordBatch, window: int) -> Matches:
    """Find maximal matches of at least ``window`` words between a shard's segments and earlier documents."""
    words = pc.split_pattern(shard["text"], " ")
    symbols = words.flatten().dictionary_encode().indices.to_numpy()
    lengths = pc.list_value_length(words).to_numpy()
    first_ids = shard["first_id"].to_numpy()
    doc_ranks = np.unique(first_ids, return_inverse=True)[1]
    index = FMIndex(symbols, lengths, doc_ranks)

    # Query each variant at most twice: once for its first document, if an earlier document shares the anchor, and once
    # for all of its later documents.
    anchor_starts = run_start_mask(shard["anchor"].to_numpy())
    anchor_min_ids = np.minimum.reduceat(first_ids, np.flatnonzero(anchor_starts))[
        np.cumsum(anchor_starts) - 1
    ]
    is_later, query_variants = np.nonzero(
        [first_ids > anchor_min_ids, shard["last_id"].to_numpy() > first_ids]
    )
    query_symbols = symbols[
        concat_ranges(
            lengths_to_offsets(lengths)[query_variants], lengths[query_variants]
        )
    ]
    match_lengths = index.matching_statistics(
        query_symbols, lengths[query_variants], doc_ranks[query_variants] + is_later
    )

    # Keep only maximal matches. A match that is just a suffix of the previous one is one word shorter.
    positions = np.flatnonzero(
        (match_lengths >= window) & (np.diff(match_lengths, prepend=0) >= 0)
    )
    query_offsets = lengths_to_offsets(lengths[query_variants])
    query_ids = np.searchsorted(query_offsets, positions, "right") - 1
    variants = query_variants[query_ids]
    starts = positions - query_offsets[query_ids]
    return Matches(
        variants,
        starts,
        starts + match_lengths[positions],
        first_ids[variants] + is_later[query_ids],
    )
