"""End-to-end tests for the corpus pipeline, using a small corpus with a test case for every stage."""

from collections import Counter
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from saldera.llm import bpe
from saldera.session import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    generate_text,
    collect_results,
    with_colliding_columns,
)
from tests.support import rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
RNG = Random(1)
COPIED, SHARED, ITEM, CLEAN, LONG = (
    generate_text(RNG, n_words) for n_words in (3000, 100, 30, 200, 60_000)
)
FIXTURE_DOCS = [
    (1, CLEAN),
    (2, COPIED),
    (3, COPIED.upper() + " more"),
    (4, f"first own words<{SHARED}>"),
    (5, f"({SHARED})other words of its own " + "".join(reversed(CLEAN))),
    (6, f"{generate_text(RNG, 80)} {ITEM}"),
    (7, "again " * 200),
    (8, LONG),
]


def write_tables(spark, directory, docs, lang="aa"):
    doc_rows = [(doc_id, text, lang, None, len(text or "")) for doc_id, text in docs]
    colliding_result_columns = dict.fromkeys(
        ("lang_score", "component_id", "kept_text", "contaminated", "token_ids"),
        F.lit("own"),
    )
    docs_df = with_colliding_columns(
        create_small_dataframe(spark, doc_rows, DOCUMENTS_SCHEMA)
    ).withColumns(colliding_result_columns)
    docs_df.write.parquet(f"{directory}/documents.parquet")
    create_small_dataframe(
        spark, [(1, ITEM)], "item_id bigint, text string"
    ).write.parquet(f"{directory}/benchmark.parquet")
    return spark.read.parquet(f"{directory}/documents.parquet")


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    docs_df = write_tables(spark, tmp_path, FIXTURE_DOCS + EDGE_CASE_ROWS)
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(
            spark, next(reversed(stage_outputs.values()), docs_df), str(tmp_path)
        ).write.parquet(str(tmp_path / name))
        stage_outputs[name] = spark.read.parquet(str(tmp_path / name))
    *filtered_dfs, tokens_df = stage_outputs.values()
    assert all(df.dtypes == docs_df.dtypes for df in filtered_dfs)

    ids_by_stage = [collect_results(df, "doc_id") for df in (docs_df, *filtered_dfs)]
    dropped_ids = [
        Counter(doc_id for (doc_id,) in (before - after).elements())
        for before, after in pairwise(ids_by_stage)
    ]
    assert dropped_ids == [
        Counter([900, 901, 902, 903, None]),
        Counter([3, 905]),
        Counter([7]),
        Counter([6]),
    ]
    assert (4, "first own words<>", 17, "own") in rows(
        filtered_dfs[-1], "doc_id", "text", "n_chars", "kept_text"
    )
    decoded_docs = Counter(
        (doc_id, bpe.Codec(bpe.read_ranks()).decode(token_ids).decode())
        for doc_id, token_ids, _, _ in tokens_df.collect()
    )
    assert (
        decoded_docs
        == collect_results(filtered_dfs[-1], "doc_id", "text")
        >= Counter([(1, CLEAN), (2, COPIED), (8, LONG)])
    )
    assert set(rows(tokens_df, "round_trips")) == {(True,)}


@pytest.mark.parametrize(
    ("docs", "expected"),
    [([], []), ([(1, "no label"), (2, "42")], [(1,)])],
    ids=["empty", "unlabelled"],
)
def test_pipeline_handles_empty_or_unlabelled_corpus(spark, tmp_path, docs, expected):
    write_tables(spark, tmp_path, docs, lang=None)
    assert rows(corpus_pipeline.run(spark, str(tmp_path)), "doc_id") == expected


def test_removes_duplicate_passages_over_50_words_regardless_of_byte_length(
    spark, tmp_path
):
    long_passage, short_passage = (
        " ".join(f"{prefix}{i}" for i in range(n_words))
        for prefix, n_words in (("a", 51), ("b", 50))
    )
    texts = [
        f"one {long_passage} two",
        "three\n" + long_passage.replace(" ", " \n"),
        long_passage,
        f"four {short_passage}",
        f"five {short_passage}",
    ]
    docs_df = write_tables(spark, tmp_path, list(enumerate(texts)))
    deduplicated_df = corpus_pipeline.cut_repeated_passages(
        spark, docs_df, str(tmp_path)
    )
    expected = [(0, "one  two"), (1, "three\n"), (3, texts[3]), (4, texts[4])]
    assert rows(deduplicated_df, "doc_id", "text", "n_chars") == [
        (doc_id, text, len(text)) for doc_id, text in expected
    ]


def test_deduplicating_short_passage_does_not_mask_benchmark_contamination(
    spark, tmp_path
):
    passage = " ".join([ITEM, *map(str, range(25))])
    docs_df = write_tables(
        spark,
        tmp_path,
        [(1, f"one {passage} two"), (2, f"three {passage} four"), (3, CLEAN)],
    )
    for stage in (
        corpus_pipeline.cut_repeated_passages,
        corpus_pipeline.drop_benchmark_leaks,
    ):
        docs_df = stage(spark, docs_df, str(tmp_path))
    assert len(passage) < 390 and rows(docs_df, "doc_id") == [(3,)]
