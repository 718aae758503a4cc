"""Parse the files in a landing folder into records, with the same result for any file or split size.

Quoted fields can contain line breaks, so a record may span several physical lines. Spark's multi-line CSV reader
handles this by reading each file in a single task. This module keeps files splittable by using two passes. The first
summarizes each split in one row and propagates quote state across the summaries to find splits that start or end inside
a quoted field. The second assembles lines into records within each partition. Only the summaries and the fragments of
the few records that cross split boundaries are shuffled.

Each record has a ``file_id`` (here the file path), a ``record_no`` that increases within the file, and ``record_text``.
"""

from typing import NamedTuple

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.streaming import DataStreamReader

from saldera.functions.delimited import (
    closes_quote,
    has_unpaired_quote,
    leaves_quote_open,
    strip_carriage_return,
)
from saldera.session import (
    ObservedMetrics,
    create_small_dataframe,
    with_fixed_partitions,
)
from saldera.sources import splits
from saldera.sources.cells import POLISH
from saldera.storage.files import file_id
from saldera.storage.scratch import materialize

# Pickle the helper module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(splits)

_SPLIT_KEY = ["file_id", "split_start"]
_QUOTE_STATE_COLUMNS = ["starts_inside", "ends_inside"]


class ParsedFiles(NamedTuple):
    """Non-empty parsed ``records`` and the materialized statistics (``tallies``) used to validate their files."""

    records: DataFrame
    tallies: DataFrame


def read_text_lines(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Read physical lines from the UTF-8 files in a folder, using ``spark.read`` or ``spark.readStream``.

    Each row has the line's ``text`` and ``split_start``, the byte offset of its input split. A byte order mark at the
    start of a file is stripped.
    """
    lines = reader.schema("text string").text(folder, lineSep="\n")
    return lines.select(
        "_metadata.file_path", "_metadata.file_block_start", "text"
    ).toDF(*_SPLIT_KEY, "text")


def list_files(lines: DataFrame) -> DataFrame:
    """Return the ``file_id`` of every input file in a batch read, including zero-byte files, which produce no lines."""
    return create_small_dataframe(
        lines.sparkSession,
        [(file_id(uri),) for uri in lines.inputFiles()],
        "file_id string",
    )


def parse_records(lines: DataFrame, delimiter: str = POLISH.delimiter) -> ParsedFiles:
    """Parse the output of :func:`read_text_lines` into records. The input must not have been shuffled."""
    flagged_lines = with_fixed_partitions(lines).withColumn(
        "marks", _quote_flags(F.col("text"), delimiter)
    )
    lines_with_state = flagged_lines.withColumns(
        dict.fromkeys(_QUOTE_STATE_COLUMNS, F.lit(False))
    )
    closing_quote_metrics = ObservedMetrics(
        F.count_if(F.col("closes") & (F.col("split_start") > 0))
    )
    summaries = materialize(closing_quote_metrics.over(_scan_splits(lines_with_state)))
    if not closing_quote_metrics.values()[0]:
        return ParsedFiles(
            _strip_carriage_returns(_extract_complete_records(lines_with_state)),
            _strip_carriage_returns(summaries),
        )

    # Safe to broadcast: at most one small row per split, and the scan plan already holds a list of all splits.
    open_quote_splits = F.broadcast(
        materialize(_find_splits_with_open_quotes(summaries))
    )
    # Rescan the splits that contain partial records, now that the quote state at their boundaries is known.
    rescanned = materialize(
        _scan_splits(flagged_lines.join(open_quote_splits, _SPLIT_KEY))
    )
    cross_split_records = _merge_record_fragments(rescanned)
    stats = summaries.join(open_quote_splits, _SPLIT_KEY, "left_anti").union(rescanned)
    stats = stats.unionByName(
        cross_split_records.withColumn("records", F.lit(1)), allowMissingColumns=True
    )
    lines_with_state = flagged_lines.join(open_quote_splits, _SPLIT_KEY, "left").fillna(
        False, _QUOTE_STATE_COLUMNS
    )
    return ParsedFiles(
        _strip_carriage_returns(
            _extract_complete_records(lines_with_state).union(cross_split_records)
        ),
        _strip_carriage_returns(stats),
    )


def _quote_flags(line: Column, delimiter: str) -> Column:
    def flag_if(condition: Column, value: Column | int) -> Column:
        return F.when(condition, value).otherwise(0)

    reopens = flag_if(
        leaves_quote_open(F.concat(F.lit('"'), line), delimiter), splits.REOPENS
    )
    closes = flag_if(closes_quote(line, delimiter), splits.CLOSES + reopens)
    opens = flag_if(leaves_quote_open(line, delimiter), splits.OPENS)
    return flag_if(has_unpaired_quote(line), splits.UNPAIRED + opens + closes).cast(
        "tinyint"
    )


def _scan_splits(lines_with_state: DataFrame) -> DataFrame:
    return lines_with_state.mapInArrow(
        splits.survey_splits, from_arrow_schema(splits.SPLIT_SUMMARY_SCHEMA)
    )


def _extract_complete_records(lines_with_state: DataFrame) -> DataFrame:
    return lines_with_state.mapInArrow(
        splits.whole_records, "file_id string, record_no bigint, record_text string"
    )


def _strip_carriage_returns(records: DataFrame) -> DataFrame:
    return records.withColumn(
        "record_text", strip_carriage_return(F.col("record_text"))
    )


def _find_splits_with_open_quotes(summaries: DataFrame) -> DataFrame:
    """Return the splits that start or end inside a quoted field.

    Each split preserves, toggles or unconditionally sets the quote state. The state after a split is therefore the last
    value set, inverted once per subsequent toggle. An open quote starts a field if the next unpaired quote closes it.
    """
    file_window = Window.partitionBy("file_id").orderBy("split_start")
    following_window = file_window.orderBy(F.desc("split_start")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    if_outside = F.col("if_outside")
    if_inside = F.col("if_inside")
    flipped = F.col("flipped")
    base_state = F.last(
        F.when(if_outside == if_inside, if_outside != flipped), ignorenulls=True
    ).over(file_window)
    next_quote_closes = F.last("closes", ignorenulls=True).over(following_window)
    return (
        summaries.withColumn(
            "flipped", F.count_if(if_outside & ~if_inside).over(file_window) % 2 == 1
        )
        .withColumn(
            "ends_inside",
            (base_state.eqNullSafe(True) != flipped)
            & next_quote_closes.eqNullSafe(True),
        )
        .withColumn(
            "starts_inside", F.lag("ends_inside", default=False).over(file_window)
        )
        .where(F.col("starts_inside") | F.col("ends_inside"))
        .select(*_SPLIT_KEY, *_QUOTE_STATE_COLUMNS)
    )


def _merge_record_fragments(summaries: DataFrame) -> DataFrame:
    """Reassemble cross-split records by concatenating each tail fragment with the head fragments that follow it."""
    preceding_window = (
        Window.partitionBy("file_id")
        .orderBy("split_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    head_and_tail = F.stack(F.lit(2), "head_no", "head", "tail_no", "tail").alias(
        "record_no", "text"
    )
    fragments = summaries.withColumn(
        "head_no", F.max("tail_no").over(preceding_window)
    ).select(*_SPLIT_KEY, head_and_tail)
    sorted_fragments = F.sort_array(F.collect_list(F.struct("split_start", "text")))[
        "text"
    ]
    by_record = fragments.dropna(subset="text").groupBy("file_id", "record_no")
    return by_record.agg(F.array_join(sorted_fragments, "\n").alias("record_text"))
