"""Shared column expressions and helpers for adding result columns to DataFrames of any schema."""

import string
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from saldera.llm.arrays import iter_chunk_slices

# Bytes of text a task processes at once. Its working memory is a small multiple of this, or of its longest text.
DEFAULT_CHUNK_BYTES = 2 * 1024 * 1024


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_bytes() -> Column:
    """Return :func:`text_or_empty` as UTF-8 bytes."""
    return text_or_empty().cast("binary")


def valid_utf8_text() -> Column:
    """Return :func:`text_or_empty` with invalid UTF-8 sequences replaced by U+FFFD."""
    return F.make_valid_utf8(text_or_empty())


def row_key() -> dict[str, Column]:
    """Return a composite document key that tolerates null or duplicate ids. Only duplicate rows share a key."""
    doc_id = F.col("doc_id").cast("bigint")
    return {
        "key": F.xxhash64(doc_id, text_or_empty()),
        "subkey": F.coalesce(doc_id, F.lit(0)),
    }


def flip_masks(num_bits: int, max_flips: int) -> Column:
    """Return an array of all 64-bit masks that flip at most ``max_flips`` of the lowest ``num_bits`` bits."""
    masks = (
        sum(1 << bit for bit in bits)
        for k in range(max_flips + 1)
        for bits in combinations(range(num_bits), k)
    )
    signed_masks = [mask - (mask >> 63 << 64) for mask in masks]
    # Passing the masks as one string takes a single JVM call, and the optimizer constant-folds the expression.
    return F.split(F.lit(",".join(map(str, signed_masks))), ",").cast("array<bigint>")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once rather than once per element when it is used in a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def word_windows(words: Column, width: int) -> Column:
    """Return the space-joined n-grams of ``width`` words from a precomputed array.

    An array shorter than ``width``, including an empty one, yields a single n-gram.
    """
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - width, F.lit(0)))
    # Avoid slice: inside a lambda it copies the whole array on every call, which is quadratic in the text length.
    return F.transform(
        starts,
        lambda start: F.concat_ws(
            " ", *(F.get(words, start + i) for i in range(width))
        ),
    )


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def left_join_lookup(
    df: DataFrame, lookup: DataFrame, join_keys: Mapping[str, Column]
) -> DataFrame:
    """Left-join ``lookup`` on ``join_keys``, which maps lookup column names to expressions over ``df``."""
    temp_names = {name: temp_column_name() for name in lookup.columns}
    # Compute the join keys first, so text that is only needed to derive them is not shuffled.
    keyed = df.withColumns({temp_names[name]: key for name, key in join_keys.items()})
    value_cols = {
        name: F.col(temp_names[name])
        for name in lookup.columns
        if name not in join_keys
    }
    joined = keyed.join(
        lookup.toDF(*temp_names.values()),
        [temp_names[name] for name in join_keys],
        "left",
    )
    return joined.drop(*value_cols).withColumns(value_cols).drop(*temp_names.values())


def annotate(
    df: DataFrame,
    func: Callable[..., Iterable],
    schema: str,
    text: Column,
    *extra_cols: Column,
    chunk_bytes: int = DEFAULT_CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to Arrow arrays of ``text`` and ``extra_cols``.

    Only these inputs leave the JVM, and ``func`` receives them in chunks of about ``chunk_bytes`` of text.
    """
    result_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_schema))

    @F.arrow_udf(result_schema)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch.field(0), chunk_bytes):
                columns = zip(func(*batch[chunk].flatten()), fields, strict=True)
                yield pa.StructArray.from_arrays(
                    [pa.array(data, field.type) for data, field in columns],
                    fields=fields,
                )

    temp_names = {name: temp_column_name() for name in result_schema.names}
    inputs = F.struct(
        *(column.alias(f"input_{i}") for i, column in enumerate((text, *extra_cols)))
    )
    # The generator blocks predicate pushdown, so filtering on a result column does not evaluate the UDF twice.
    annotated = df.select(
        "*", F.inline(F.array(process_batches(inputs))).alias(*temp_names.values())
    )
    return annotated.drop(*temp_names).withColumnsRenamed(
        {temp_name: name for name, temp_name in temp_names.items()}
    )
