"""Test helpers and small corpora. All text is synthetic."""

from collections import Counter
from pathlib import Path
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldera.session import create_small_dataframe

# Null, empty and blank texts, unusual characters, a duplicate row, a duplicate ID and null IDs.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n\v\f\r "),
    (903, "123 -- 456 \0"),
    (
        904,
        "Żółć\N{NO-BREAK SPACE}İSTANBUL ǅ 漢字 \U0001f9fe\x1c\x85\u2028 e\u0301\uffff",
    ),
    *[
        (
            905,
            "one row that comes twice in the table with the same id and the very same words",
        )
    ]
    * 2,
    (905, "another text under that id"),
    (
        None,
        "one row that comes twice in the table with the same id and the very same words, and more",
    ),
    (None, None),
]
# Names that the operators use for intermediate columns, plus some that are tricky to reference.
COLLIDING_COLUMNS = [
    "key",
    "subkey",
    "row",
    "words",
    "start",
    "size",
    "count",
    "token",
    "draw",
    "item",
    "grade",
    "a.b",
    "col",
]


def make_docs_df(spark: SparkSession, docs: list[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` pairs and add the colliding columns."""
    return with_colliding_columns(
        create_small_dataframe(spark, docs, "doc_id bigint, text string")
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add each column in ``COLLIDING_COLUMNS``, with its own name as a literal value."""
    return df.select("*", *(F.lit(name).alias(name) for name in COLLIDING_COLUMNS))


def collect_results(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns as a multiset of rows, asserting that the colliding columns are unchanged."""
    rows = df.toArrow().to_pylist()
    assert len(set(df.columns)) == len(df.columns) and not any(
        name.startswith("_") for name in df.columns
    )
    assert all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)
    return Counter(tuple(_to_hashable(row[name]) for name in columns) for row in rows)


def generate_text(
    rng: Random, n_words: int, syllables: str = "ka lo mi ren tu sa vi dor pe nu bra zo"
) -> str:
    """Generate ``n_words`` synthetic words from random syllables, with occasional punctuation."""
    choices = syllables.split()
    punctuation = ["", "", "", "", "", "", "", "", ",", "."]
    return " ".join(
        "".join(rng.choices(choices, k=rng.randint(1, 3))) + rng.choice(punctuation)
        for _ in range(n_words)
    )


def generate_overlapping_docs(
    rng: Random, n_docs: int, alphabet: list[str], max_length: int
) -> list[tuple]:
    """Generate documents from random text, periodic text and substrings of earlier documents, with random IDs."""
    texts = [""]
    for _ in range(n_docs):
        parts = []
        for _ in range(rng.randrange(5)):
            source = rng.choice(texts)
            length = rng.randrange(max_length)
            start = rng.randrange(len(source) + 1)
            period = "".join(rng.choices(alphabet, k=rng.randint(1, 9)))
            generated = "".join(rng.choices(alphabet, k=length))
            copied = source[start : start + 2 * length]
            parts.append(
                rng.choice(
                    [
                        generated,
                        generated,
                        copied,
                        copied,
                        copied,
                        (period * length)[:length],
                    ]
                )
            )
        texts.append("".join(parts))
    return list(zip(rng.sample(range(-50, 800), len(texts)), texts, strict=True))


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with ``documents`` and ``pages`` views."""
    connection = duckdb.connect()
    for name in ("documents", "pages"):
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{Path(data_dir) / name}.parquet'"
        )
    return connection


def _to_hashable(value):
    if isinstance(value, dict | list):
        return tuple(
            map(_to_hashable, value.values() if isinstance(value, dict) else value)
        )
    return value
