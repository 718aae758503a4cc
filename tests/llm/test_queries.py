"""Tests for the corpus jobs on sample and empty tables."""

import hashlib
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from saldera.llm import queries
from saldera.statements import load_statement
from tests.llm import plain
from tests.llm.support import connect_duckdb
from tests.support import assert_matches_sql, rows, sample_dir

QUERIES_WITH_SQL = {
    "license_mentions": queries.license_scan,
    "url_verdicts": queries.url_verdicts,
    "text_counts": queries.quality_rules,
    "earlier_passages_removed": queries.substring_dedup,
}
QUERIES_WITHOUT_SQL = [
    queries.benchmark_decontamination,
    queries.quality_classifier,
    queries.suffix_array_dedup,
    queries.simhash_near_dedup,
    queries.byte_bpe_round_trip,
    queries.language_id,
]


def sample(table_name, *columns, scale="sf0.001"):
    table = pq.read_table(
        f"{sample_dir(scale)}/{table_name}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in table.to_pylist()]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_job_matches_reference_sql_on_shared_columns(spark, name):
    data_dir = sample_dir("sf0.01")
    connection = connect_duckdb(data_dir)
    sql = load_statement(name)
    assert_matches_sql(
        QUERIES_WITH_SQL[name](spark, data_dir)
        .toArrow()
        .select(connection.sql(sql).columns),
        connection,
        sql,
    )


@pytest.mark.parametrize("job", [*QUERIES_WITH_SQL.values(), *QUERIES_WITHOUT_SQL])
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    for name in ("documents", "pages", "labels", "benchmark"):
        pq.write_table(
            pq.read_table(f"{sample_dir('sf0.001')}/{name}.parquet")[:0],
            tmp_path / f"{name}.parquet",
        )
    assert job(spark, str(tmp_path)).collect() == []


def test_suffix_array_dedup_digests_match_brute_force(spark):
    docs = sample("documents", "doc_id", "text")
    expected_by_bytes, expected_combined = (
        [
            (*counts, hashlib.sha256(deduped_bytes).hexdigest())
            for *counts, deduped_bytes in expected
        ]
        for expected in (
            plain.remove_duplicate_byte_spans(docs, 400),
            plain.remove_duplicate_byte_or_word_spans(docs, 400, 51),
        )
    )
    actual = rows(queries.suffix_array_dedup(spark, sample_dir("sf0.001")))
    assert actual == sorted(
        byte_row + combined_row[2:]
        for byte_row, combined_row in zip(
            expected_by_bytes, expected_combined, strict=True
        )
    )


def test_reports_51_word_duplicates_under_400_bytes_alongside_byte_duplicates(
    spark, tmp_path
):
    # The texts are synthetic.
    short_passage, passage = (
        " ".join(f"{prefix}{n}" for n in range(word_count))
        for prefix, word_count in (("v", 50), ("w", 51))
    )
    long_word = "z" * 401
    # Each case is a text, then (spans removed, remaining text) for byte-only and for byte-and-word deduplication.
    cases = [
        (f"a {passage} b", (0, f"a {passage} b"), (1, "a  b")),
        (f"c {passage} d {long_word} e", (1, f"c {passage} d  e"), (2, "c  d  e")),
        (
            f"f {short_passage} g",
            (0, f"f {short_passage} g"),
            (0, f"f {short_passage} g"),
        ),
        (
            f"h {short_passage} i",
            (0, f"h {short_passage} i"),
            (0, f"h {short_passage} i"),
        ),
        (long_word, (1, ""), (1, "")),
        (None, (0, ""), (0, "")),
    ]
    docs = pa.table({"doc_id": range(len(cases)), "text": [text for text, *_ in cases]})
    pq.write_table(docs, tmp_path / "documents.parquet")

    def compute_dedup_stats(
        text: str | None, span_count: int, deduped_text: str
    ) -> tuple:
        return (
            len(text or "") - len(deduped_text),
            span_count,
            hashlib.sha256(deduped_text.encode()).hexdigest(),
        )

    assert rows(queries.suffix_array_dedup(spark, str(tmp_path))) == [
        (
            doc_id,
            len(text or ""),
            *compute_dedup_stats(text, *expected_by_bytes),
            *compute_dedup_stats(text, *expected_combined),
        )
        for doc_id, (text, expected_by_bytes, expected_combined) in enumerate(cases)
    ]


def test_decontamination_flags_all_verbatim_matches_and_few_other_documents(spark):
    benchmark_items = sample("benchmark", "text", scale="sf0.01")
    docs = sample("documents", "doc_id", "text", scale="sf0.01")
    verbatim_ids = {
        (doc_id,)
        for doc_id, text in docs
        if any(item in text for (item,) in benchmark_items)
    }
    flagged_ids = set(
        rows(
            queries.benchmark_decontamination(spark, sample_dir("sf0.01")).filter(
                "contaminated"
            ),
            "doc_id",
        )
    )
    assert verbatim_ids <= flagged_ids and len(flagged_ids) < 1.2 * len(verbatim_ids)


def test_quality_rules_agree_with_unseen_labels(spark):
    labels_df = queries.read_corpus_table(spark, sample_dir("sf0.01"), "labels")
    scored_df = queries.quality_rules(spark, sample_dir("sf0.01")).join(
        labels_df, "doc_id"
    )
    retention_rates = dict(
        scored_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert retention_rates[0] < 0.03 and retention_rates[1] > 0.97


def test_language_id_predicts_held_out_documents_without_label_leakage(spark, tmp_path):
    true_labels = dict(sample("documents", "doc_id", "lang", scale="sf0.01"))
    held_out_ids = [
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    docs_df = queries.read_corpus_table(spark, sample_dir("sf0.01"), "documents")
    mislabeled_df = docs_df.withColumn(
        "lang",
        F.when(F.col("doc_id").isin(held_out_ids), "xx").otherwise(F.col("lang")),
    )
    mislabeled_df.write.parquet(str(tmp_path / "documents.parquet"))
    predicted = dict(
        rows(
            queries.language_id(spark, str(tmp_path)).filter("held_out"),
            "doc_id",
            "lang_pred",
        )
    )
    assert list(predicted) == sorted(held_out_ids) and len(
        predicted.items() & true_labels.items()
    ) > 0.98 * len(held_out_ids)
