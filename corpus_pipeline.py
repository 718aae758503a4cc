"""Prepare training tokens: language filtering, near-duplicate and substring deduplication, decontamination, then BPE.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing ``documents.parquet`` and
``benchmark.parquet``. Every stage except the last preserves the input columns, regardless of their names. All columns
are nullable, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldera.llm import bpe
from saldera.llm.decontamination import find_contamination
from saldera.llm.frames import valid_utf8_text
from saldera.llm.language_id import fit_language_model, has_letter, identify_languages
from saldera.llm.queries import read_corpus_table
from saldera.llm.simhash import drop_near_duplicates
from saldera.llm.suffix_dedup import remove_repeated_bytes
from saldera.session import build_session
from saldera.storage.scratch import materialize, temporary_tables

# Low enough to keep a bilingual document, even if it quotes a third language.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters, or where no language's share of the words reaches ``MIN_LANGUAGE_SCORE``.

    The model is fitted on documents with a ``lang`` label. If there are none, all documents with a letter are kept.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(has_letter())
    return (
        identify_languages(_wrap_input_rows(docs), model)
        .filter(F.col("lang_score") >= MIN_LANGUAGE_SCORE)
        .select("row.*")
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates (SimHash Hamming distance <= 3), keeping one row with each cluster's lowest id."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of at least 400 bytes or over 50 words, and drop documents that become blank.

    Unmodified texts pass through, even if null or empty. ``n_chars`` is recomputed for modified texts.
    Benchmark items can be as short as passages matched only by word count, so removing these could hide contamination
    from the next stage. A document that loses such a passage is dropped here if its original text is contaminated.
    """
    is_modified = F.col("n_removed") > 0
    kept_text = F.col("kept_text")
    row = F.col("row")
    updated_row = row.withField("text", kept_text)
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField("n_chars", F.length(kept_text))
    deduped = remove_repeated_bytes(
        _wrap_input_rows(docs), min_bytes=400, min_words=51
    ).filter(~is_modified | kept_text.rlike(r"\S"))
    original_text = F.when(F.col("n_removed_by_words") > 0, F.col("text")).alias("text")
    deduped = materialize(
        deduped.select(
            "doc_id",
            original_text,
            F.when(is_modified, updated_row).otherwise(row).alias("row"),
        )
    )
    needs_check = F.col("text").isNotNull()
    return (
        deduped.filter(~needs_check)
        .select("row.*")
        .union(_drop_contaminated(deduped.filter(needs_check), sf_dir))
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row that contains a benchmark item. Rows with null or empty text are kept."""
    return _drop_contaminated(_wrap_input_rows(docs), sf_dir)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, packed ``token_ids``, ``n_tokens``, and whether decoding reproduces the text.

    Null text is treated as empty and produces no tokens.
    """
    encoded = bpe.round_trip(docs.select("doc_id", "text"), bpe.read_ranks())
    round_trips = F.col("decoded") == valid_utf8_text().cast("binary")
    return encoded.select(
        "doc_id", "token_ids", "n_tokens", round_trips.alias("round_trips")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, passing results between stages as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    with temporary_tables(spark) as store:
        for stage_number, (_, stage) in enumerate(STAGES, 1):
            docs = (materialize if stage_number == len(STAGES) else store)(
                stage(spark, docs, sf_dir)
            )
    return docs


def _wrap_input_rows(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, and nest the input in a ``row`` struct to avoid column name collisions."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def _drop_contaminated(wrapped_docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop wrapped documents whose ``text`` contains a benchmark item, and unpack ``row`` for the rest."""
    flagged_docs = find_contamination(
        wrapped_docs, read_corpus_table(wrapped_docs.sparkSession, sf_dir, "benchmark")
    )
    return flagged_docs.filter(~F.col("contaminated")).select("row.*")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the tokens")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.tables).write.parquet(
        arguments.output
    )
