"""Corpus jobs. Each applies one operator to a ``<folder>/<name>.parquet`` table and returns a result for every row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saldera.llm import bpe
from saldera.llm.decontamination import find_contamination
from saldera.llm.language_id import fit_language_model, identify_languages
from saldera.llm.licenses import scan_licenses
from saldera.llm.ordinal_quality import fit_ordinal, grade_documents, grades_from_flags
from saldera.llm.quality_rules import score_by_rules
from saldera.llm.simhash import find_near_duplicates
from saldera.llm.substring_dedup import remove_earlier_passages
from saldera.llm.suffix_dedup import remove_repeated_bytes
from saldera.llm.url_filter import RULE_SCHEMA, filter_urls
from saldera.session import create_small_dataframe

# Site-specific crawl rules, followed by URL patterns for pages with no useful prose on all other sites.
URL_RULES = (
    ("site", "org/", "allow"),
    ("site", "example.org/es/", "block"),
    ("site", "example.org/en/1", "block"),
    ("site", "com/fr/", "allow"),
    ("site", "com/de/", "block"),
    ("pattern", "||ads.", "block"),
    ("pattern", "^casino^", "block"),
    ("pattern", "/login^", "block"),
    ("pattern", "/cart^", "block"),
    ("pattern", "/wp-admin/", "block"),
    ("pattern", "/search?*q=", "block"),
    ("pattern", "^sessionid=", "block"),
    ("pattern", ".exe|", "block"),
    ("pattern", "/docs/*/login^", "allow"),
)


def read_corpus_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``labels`` or ``benchmark`` table."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item, since training on them would inflate evaluation scores."""
    contamination_df = find_contamination(
        *(read_corpus_table(spark, folder, name) for name in ("documents", "benchmark"))
    )
    item_ids = F.array_join(F.col("item_ids").cast("array<string>"), ",")
    return contamination_df.select(
        "doc_id", "contaminated", "similarity", item_ids.alias("benchmark_items")
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license mentions (the base columns), all its labels and its fraction of license text."""
    scanned_df = scan_licenses(read_corpus_table(spark, folder, "documents"))
    mention_labels = F.col("license_mentions.label")
    mention_starts = F.col("license_mentions.start")
    return scanned_df.select(
        "doc_id",
        "n_words",
        F.size(mention_starts).cast("bigint").alias("n_base"),
        F.array_min(mention_starts).alias("first_word"),
        F.array_max(mention_starts).alias("last_word"),
        _join_distinct_labels(mention_labels).alias("base_labels"),
        _join_distinct_labels(F.concat(mention_labels, "license_texts.label")).alias(
            "labels"
        ),
        F.col("license_share").alias("score"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's verdict under ``URL_RULES``, with the best-matching site rule and URL pattern."""
    verdicts_df = filter_urls(
        read_corpus_table(spark, folder, "pages"),
        create_small_dataframe(spark, URL_RULES, RULE_SCHEMA),
    )
    return verdicts_df.select(
        "page_id",
        "host",
        "path",
        F.col("site_rule").alias("rule"),
        "verdict",
        "pattern_rule",
    )


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict expected grades from 0 (low quality and toxic) to 2 (neither). ``kept`` means P(grade 2) >= 0.5."""
    docs = read_corpus_table(spark, folder, "documents")
    model = fit_ordinal(
        docs, grades_from_flags(read_corpus_table(spark, folder, "labels"))
    )
    return grade_documents(docs, model, min_grade=2).select(
        "doc_id", "kept", "expected_grade", "tail_probability"
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's basic counts and whether it is kept.

    A document fails outright if it has fewer than 10 words or more than 20% of its words are in repeated n-grams.
    The rest are kept if their quality probability is at least 0.5.
    """
    scored_df = score_by_rules(
        read_corpus_table(spark, folder, "documents"), carried=["doc_id"]
    ).select("*", "signals.*")
    fails_base_checks = (F.col("n_words") < 10) | (
        100 * F.col("n_repeat_words") > 20 * F.col("n_words")
    )
    is_kept = ~fails_base_checks & (F.col("quality_probability") >= 0.5)
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return scored_df.select(
        "doc_id",
        *count_cols,
        fails_base_checks.alias("base_failed"),
        is_kept.alias("kept"),
        "quality_probability",
    )


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every repeated 400-byte substring and return per-document removal counts and a digest of what remains.

    A repeated passage of over 50 words can be shorter than 400 bytes. The last three columns report the same metrics
    with those passages removed as well.
    """
    deduped_df = remove_repeated_bytes(
        read_corpus_table(spark, folder, "documents"), min_bytes=400, min_words=51
    )
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        (F.col("n_removed") - F.col("n_removed_by_words")).alias("n_removed"),
        F.col("n_spans_by_bytes").alias("n_spans"),
        _digest("kept_by_bytes").alias("kept_sha256"),
        F.col("n_removed").alias("n_removed_with_words"),
        F.col("n_spans").alias("n_spans_with_words"),
        _digest("kept_bytes").alias("kept_sha256_with_words"),
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove word 13-grams seen in earlier documents and return removal counts and a digest of each remaining text."""
    deduped_df = remove_earlier_passages(
        read_corpus_table(spark, folder, "documents"), min_words=13
    )
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", _digest("kept_text").alias("kept_sha256")
    )


def simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash of 3-word shingles and its connected component at Hamming distance <= 3."""
    components_df = find_near_duplicates(
        read_corpus_table(spark, folder, "documents"), shingle_words=3, radius=3
    )
    return components_df.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with digests of the token ids and of the decoded bytes."""
    tokenized_df = bpe.round_trip(
        read_corpus_table(spark, folder, "documents"), bpe.read_ranks()
    )
    digests = _digest("token_ids").alias("ids_sha256"), _digest("decoded").alias(
        "decoded_sha256"
    )
    return tokenized_df.select("doc_id", "n_tokens", *digests)


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's main language and its share of the text, holding out 25% of documents for evaluation."""
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    )
    docs = read_corpus_table(spark, folder, "documents").withColumn(
        "held_out", is_held_out
    )
    predictions_df = identify_languages(
        docs, fit_language_model(docs.filter(~F.col("held_out")))
    )
    n_switches = (
        F.greatest(F.size("lang_runs") - 1, F.lit(0)).cast("bigint").alias("n_switches")
    )
    return predictions_df.select(
        "doc_id",
        "held_out",
        "lang_pred",
        F.col("lang_score").alias("score"),
        n_switches,
    )


def _join_distinct_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")


def _digest(col_name: str) -> Column:
    return F.sha2(col_name, 256)
