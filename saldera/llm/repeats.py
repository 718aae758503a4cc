"""Co-locate identical windows from across a corpus in shards small enough to index in memory.

Both exact deduplication operators build on this module. Text is sharded by content instead of comparing every pair of
shards, so the work scales linearly with corpus size rather than quadratically:

1. Split texts into segments (see :mod:`saldera.llm.winnowing`) and shuffle only their anchor hashes. A segment with a
   unique anchor contains no repeated window, which rules out most of a corpus.
2. Extract the text of the remaining segments. Deduplicate identical segments into one variant with a copy count and an
   id range, so a passage costs the same however many documents share it.
3. Partition the variants into shards by anchor and search each shard with the operator's own index.
4. Join the spans found in each variant back to all of its occurrences.

A skewed anchor, whose variants exceed the shard size, is split. Its variants go through the same steps again with every
window as its own anchor, after which each anchor has only one variant.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldera.llm.arrays import (
    lengths_to_offsets,
    hash_to_buckets,
    to_bytes_and_offsets,
    iter_chunk_slices,
    to_binary_array,
    run_start_mask,
    stable_argsort,
)
from saldera.llm.frames import (
    DEFAULT_CHUNK_BYTES,
    annotate,
    left_join_lookup,
    row_key,
    text_bytes,
    temp_column_name,
)
from saldera.llm.winnowing import Units, winnow
from saldera.session import get_shuffle_partitions
from saldera.storage.scratch import materialize, temporary_tables

SHARD_BYTES = 1 << 20

# There is an anchor occurrence every few words, so they are shuffled as packed records, in many small buckets
# hashed on the shuffle key ("route").
_OCCURRENCE_DTYPE = np.dtype(
    [("route", "<i8"), ("key", "<i8"), ("place", "<i4"), ("weight", "i1")]
)
_BUCKETS_PER_PARTITION = 16
_MIN_BUCKETS = 4096
_SIGHTED_BYTES = 16 << 20

_KEY_COLUMNS = ["key", "subkey"]
_PASSTHROUGH_COLUMNS = [*_KEY_COLUMNS, "copies", "first_id", "last_id"]
_SEGMENT_SCHEMA = (
    ", ".join(
        f"{name} bigint" for name in (*_PASSTHROUGH_COLUMNS, "place", "anchor", "lead")
    )
    + ", text binary"
)
_SPAN_SCHEMA = ", ".join(
    f"{name} bigint" for name in (*_KEY_COLUMNS, "start", "end", "from_id")
)


class Matches(NamedTuple):
    """Repeated spans within the variants of a shard."""

    variant: np.ndarray
    start: np.ndarray
    end: np.ndarray
    from_id: np.ndarray | None = None
    """The smallest ``doc_id`` in which each span counts as repeated, or None if the spans count in all documents."""


@dataclass(frozen=True)
class SearchSpec:
    """Search settings. ``match`` receives a shard of variants: ``text``, ``anchor``, ``lead``, ``copies`` and ids."""

    window: int
    split: Callable[[pa.Array], Units]
    match: Callable[[pa.RecordBatch, int], Matches]
    within_texts: bool
    """Whether repeats within a single text count, in addition to repeats across texts."""
    shard_bytes: int = SHARD_BYTES


def remove_repeats(
    docs: DataFrame,
    corpus: DataFrame,
    searches: Sequence[SearchSpec],
    remove_fn: Callable,
    schema: str,
) -> DataFrame:
    """Find repeats in ``corpus`` and add the columns returned by ``remove_fn(text, *gaps)`` to each row of ``docs``.

    For each search, ``gaps`` holds the slices of units before, between and after the text's maximal repeated spans.
    """
    doc_id = F.col("doc_id").cast("bigint")
    texts = corpus.select(
        *row_key().values(), F.lit(1).cast("bigint"), doc_id, doc_id, text_bytes()
    )
    span_cols = [temp_column_name() for _ in searches]

    def group_spans_by_text(search: SearchSpec, col_name: str) -> DataFrame:
        with temporary_tables(docs.sparkSession) as store:
            spans = _find_repeated_spans(
                texts.toDF(*_PASSTHROUGH_COLUMNS, "text"),
                search,
                (search.window + 1) // 2,
                store,
            )
            return materialize(
                spans.groupBy(*_KEY_COLUMNS).agg(
                    F.collect_set(F.struct("start", "end")).alias(col_name)
                )
            )

    def remove_spans(texts: pa.Array, *span_lists: pa.Array) -> Iterable:
        return zip(
            *map(remove_fn, texts.to_pylist(), *map(_iter_gaps, span_lists)),
            strict=True,
        )

    spans_by_text = reduce(
        lambda left, right: left.join(right, _KEY_COLUMNS, "full"),
        map(group_spans_by_text, searches, span_cols),
    )
    return annotate(
        left_join_lookup(docs, spans_by_text, row_key()),
        remove_spans,
        schema,
        text_bytes(),
        *map(F.col, span_cols),
    ).drop(*span_cols)


def _find_repeated_spans(
    texts: DataFrame,
    search: SearchSpec,
    gram: int,
    store: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    n_buckets = max(
        _MIN_BUCKETS,
        _BUCKETS_PER_PARTITION * get_shuffle_partitions(texts.sparkSession),
    )
    emit_occurrences = partial(_emit_anchor_occurrences, search, gram, n_buckets)
    occurrences = texts.select("key", "copies", "text").mapInArrow(
        emit_occurrences, "bucket int, size int, sightings binary"
    )
    shared_positions = _map_shards(
        occurrences,
        "bucket",
        _SIGHTED_BYTES,
        _find_shared_positions,
        "key bigint, place int",
    )
    positions_by_text = store(
        shared_positions.groupBy("key").agg(F.collect_list("place").alias("places"))
    )
    segments = texts.join(positions_by_text, "key").mapInArrow(
        partial(_extract_segments, search, gram), _SEGMENT_SCHEMA
    )
    segments = store(segments.withColumn("variant", F.xxhash64("text")))

    agg_exprs = (
        F.sum("copies").alias("copies"),
        F.min("first_id").alias("first_id"),
        F.max("last_id").alias("last_id"),
    )
    variant_key = {"key": F.col("variant"), "subkey": F.col("anchor")}
    variants = segments.groupBy("anchor", "variant", "lead", "text").agg(*agg_exprs)
    variants = store(
        variants.withColumns({**variant_key, "size": F.length("text")}).drop("variant")
    )
    anchor_sizes = variants.groupBy("anchor").agg(F.sum("size").alias("size"))
    skewed_anchors = store(
        anchor_sizes.filter(F.col("size") > search.shard_bytes)
        .select("anchor")
        .hint("rebalance")
    )
    if gram == search.window or skewed_anchors.isEmpty():
        spans = _search_shards(variants, search)
    else:
        skewed_variants = store(
            variants.join(skewed_anchors, "anchor", "left_semi")
            .select(*_PASSTHROUGH_COLUMNS, "text")
            .hint("rebalance")
        )
        spans = _search_shards(
            variants.join(skewed_anchors, "anchor", "left_anti"), search
        )
        spans = spans.union(
            _find_repeated_spans(skewed_variants, search, search.window, store)
        )

    positions = segments.withColumns(
        {"holder": F.struct(*_KEY_COLUMNS), **variant_key}
    ).select("holder", *_KEY_COLUMNS, "place", "last_id")
    segment_spans = positions.join(spans, _KEY_COLUMNS).filter(
        F.col("from_id").isNull() | (F.col("last_id") >= F.col("from_id"))
    )
    absolute_bounds = (
        (F.col("place") + F.col(bound)).alias(bound) for bound in ("start", "end")
    )
    return segment_spans.select("holder.*", *absolute_bounds, "from_id")


def _emit_anchor_occurrences(
    search: SearchSpec, gram: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one occurrence per segment, keyed by anchor. An anchor is shared if its key's weights sum to at least two.

    An anchor that repeats within a batch is already known to be shared. One of its segments stays keyed by the anchor
    so that other batches can match it. The rest are keyed by their text, so a hot anchor does not overload one task.
    """
    for batch in batches:
        # Process duplicate rows once, summing their copy counts.
        _, first_indices, inverse = np.unique(
            batch["key"].to_numpy(), return_index=True, return_inverse=True
        )
        copies = np.bincount(inverse, batch["copies"].to_numpy())
        batch = batch.take(first_indices)
        parts = []
        for chunk in iter_chunk_slices(batch["text"], DEFAULT_CHUNK_BYTES):
            units = search.split(batch["text"][chunk])
            segments = winnow(units, search.window, gram)
            parts.append(
                (
                    segments.anchor,
                    segments.text + chunk.start,
                    segments.start - units.bounds[segments.text],
                )
            )
        anchors, rows, positions = map(np.concatenate, zip(*parts, strict=True))
        # Sorting by the leading bits is faster. At worst it misses a repeat, which is then shuffled by anchor as usual.
        order = stable_argsort(
            anchors.view(np.uint64) >> np.uint64(len(anchors).bit_length() + 1)
        )
        is_first = run_start_mask(anchors[order])
        is_counted = search.within_texts | is_first | run_start_mask(rows[order])
        group_ids = np.cumsum(is_first)
        is_shared = (
            np.bincount(group_ids, copies[rows[order]] * is_counted)[group_ids] > 1
        )

        keys, weights = batch["key"].to_numpy()[rows], np.empty(len(rows), np.int8)
        weights[order], rekeyed_indices = (
            np.where(is_shared, 2, is_first),
            order[is_shared & ~is_first],
        )
        anchors[rekeyed_indices] = keys[rekeyed_indices]
        bucket_ids = hash_to_buckets(anchors, 0, 31) % buckets
        order, sizes = (
            stable_argsort(bucket_ids),
            np.bincount(bucket_ids) * _OCCURRENCE_DTYPE.itemsize,
        )
        packed = np.rec.fromarrays(
            [column[order] for column in (anchors, keys, positions, weights)],
            _OCCURRENCE_DTYPE,
        )
        nonempty_buckets = np.flatnonzero(sizes).astype(np.int32)
        occurrences = to_binary_array(
            packed.tobytes(), lengths_to_offsets(sizes[nonempty_buckets])
        )
        yield pa.record_batch(
            {
                "bucket": nonempty_buckets,
                "size": sizes[nonempty_buckets].astype(np.int32),
                "sightings": occurrences,
            }
        )


def _find_shared_positions(buckets: pa.RecordBatch) -> pa.RecordBatch:
    """Return the ``key`` and ``place`` of each segment whose shuffle key has a total weight >= 2, grouped by text."""
    occurrences = to_bytes_and_offsets(buckets["sightings"])[0].view(_OCCURRENCE_DTYPE)
    group_ids = (
        pa.array(occurrences["route"].copy()).dictionary_encode().indices.to_numpy()
    )
    shared_indices = np.flatnonzero(
        np.bincount(group_ids, occurrences["weight"])[group_ids] > 1
    )
    keys = pa.array(occurrences["key"][shared_indices]).dictionary_encode()
    packed_positions = np.sort(
        keys.indices.to_numpy().astype(np.int64) << 32
        | occurrences["place"][shared_indices]
    )
    packed_positions = packed_positions[run_start_mask(packed_positions)]
    return pa.record_batch(
        {
            "key": keys.dictionary.take(packed_positions >> 32),
            "place": packed_positions.astype(np.int32),
        }
    )


def _extract_segments(
    search: SearchSpec, gram: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the segments that start at the positions listed in each text's ``places`` column."""
    for texts in (
        batch[chunk]
        for batch in batches
        for chunk in iter_chunk_slices(batch["text"], DEFAULT_CHUNK_BYTES)
    ):
        units = search.split(texts["text"])
        segments = winnow(units, search.window, gram)
        counts = pc.list_value_length(texts["places"]).to_numpy()
        is_selected = np.zeros(len(units.symbols), bool)
        is_selected.put(
            np.repeat(units.bounds[:-1], counts) + texts["places"].flatten().to_numpy(),
            True,
            mode="clip",
        )
        selected_indices = np.flatnonzero(is_selected[segments.start])
        for indices in np.array_split(
            selected_indices,
            1 + len(selected_indices) * search.window // DEFAULT_CHUNK_BYTES,
        ):
            rows, starts, ends, anchors, leads = (
                column[indices] for column in segments
            )
            passthrough_cols = {
                name: texts[name].take(rows) for name in _PASSTHROUGH_COLUMNS
            }
            segment_cols = {
                "place": starts - units.bounds[rows],
                "anchor": anchors,
                "lead": leads,
            }
            yield pa.record_batch(
                {
                    **passthrough_cols,
                    **segment_cols,
                    "text": pa.array(units.spelled(starts, ends), pa.binary()),
                }
            )


def _search_shards(variants: DataFrame, search: SearchSpec) -> DataFrame:
    def search_shard(shard: pa.RecordBatch) -> pa.RecordBatch:
        matches = search.match(shard, search.window)
        from_id = (
            pa.nulls(len(matches.variant), pa.int64())
            if matches.from_id is None
            else matches.from_id
        )
        keys = {name: shard[name].take(matches.variant) for name in _KEY_COLUMNS}
        return pa.record_batch(
            {**keys, "start": matches.start, "end": matches.end, "from_id": from_id}
        )

    return _map_shards(
        variants, "anchor", search.shard_bytes, search_shard, _SPAN_SCHEMA
    )


def _map_shards(
    df: DataFrame,
    group_col: str,
    shard_bytes: int,
    shard_fn: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``shard_fn`` to shards with a total ``size`` of about ``shard_bytes``, never splitting a group."""

    def iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remainder = []
        for batch in batches:
            batch = pa.concat_batches([*remainder, batch])
            group_starts = np.flatnonzero(run_start_mask(batch[group_col].to_numpy()))
            shard_starts = group_starts[
                run_start_mask(
                    lengths_to_offsets(batch["size"].to_numpy())[group_starts]
                    // shard_bytes
                )
            ].tolist()
            yield from (batch[start:end] for start, end in pairwise(shard_starts))
            remainder = [batch[shard_starts[-1] :]]
        yield from remainder

    partitioned_df = df.repartition(
        get_shuffle_partitions(df.sparkSession), group_col
    ).sortWithinPartitions(group_col)
    return partitioned_df.mapInArrow(
        lambda batches: map(shard_fn, iter_shards(batches)), schema
    )


def _iter_gaps(span_lists: pa.Array) -> Iterator[list[slice]]:
    offsets = lengths_to_offsets(
        pc.list_value_length(span_lists).fill_null(0).to_numpy()
    ).tolist()
    starts, ends = (column.to_numpy() for column in span_lists.flatten().flatten())
    for low, high in pairwise(offsets):
        if low == high:
            yield [slice(None)]
            continue
        sorted_starts = np.sort(starts[low:high])
        sorted_ends = np.sort(ends[low:high])
        gap_indices = np.flatnonzero(sorted_starts[1:] > sorted_ends[:-1])
        yield list(
            map(
                slice,
                [0, *sorted_ends[gap_indices], sorted_ends[-1]],
                [sorted_starts[0], *sorted_starts[gap_indices + 1], None],
            )
        )
