"""Tests for the rule-based and model-based quality filters. Low-quality documents are corrupted synthetic text."""

import time
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from saldera.llm import ordinal_quality
from saldera.llm.ordinal_quality import (
    SparseFeatures,
    fit_cumulative_link,
    fit_ordinal,
    grade_documents,
    grades_from_flags,
)
from saldera.llm.quality_rules import fit_label_model, score_by_rules
from saldera.llm.queries import read_corpus_table
from saldera.session import create_small_dataframe
from tests.llm import plain
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_docs_df,
    generate_overlapping_docs,
    generate_text,
    collect_results,
)
from tests.support import sample_dir


def reference_text_counts(text):
    words = plain.split_words(text)
    lines = [line for line in (text or "").split("\n") if plain.split_words(line)]
    ngrams = plain.sliding_windows(tuple(words), 5)
    ngram_counts = Counter(ngrams)
    repeated_word_count = sum(
        plain.coverage_mask(
            [ngram_counts[ngram] > 1 for ngram in ngrams], 5, len(words)
        )
    )
    symbol_count = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
    )


def test_quality_signals_match_reference_counts(spark):
    long_text = generate_text(Random(1), 100_000)
    docs = [
        *generate_overlapping_docs(
            Random(1), 200, ["a ", "b ", "#\n", "\n", " \r", "é<", "\U0001f9fe "], 40
        ),
        *EDGE_CASE_ROWS,
    ]
    docs += [(1, f"{long_text}\n{long_text}"), (2, "a a a a a"), (3, "a a a a a a")]
    actual = collect_results(
        score_by_rules(make_docs_df(spark, docs)),
        "doc_id",
        "signals",
        "quality_probability",
    )
    assert Counter(
        (doc_id, signals[:5]) for doc_id, signals, _ in actual.elements()
    ) == Counter((doc_id, reference_text_counts(text)) for doc_id, text in docs)
    assert all(0 <= probability <= 1 for _, _, probability in actual)


def test_scores_million_word_document_in_linear_time(spark):
    passage = " ".join(map(str, range(500_000)))
    start_time = time.monotonic()
    ((signals,),) = collect_results(
        score_by_rules(make_docs_df(spark, [(1, f"{passage} between {passage}")])),
        "signals",
    )
    # A quadratic implementation would take many minutes.
    assert (signals[0], signals[4]) == (
        1_000_001,
        1_000_000,
    ) and time.monotonic() - start_time < 120


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.85, 0.75, 0.6, 0.9])
    true_labels = np.where(rng.random((50_000, 1)) < 0.7, 1, -1)
    votes = np.where(
        rng.random((50_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((50_000, 5)) < 0.6)
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(
        accuracies, abs=0.02
    ) and model.prior == pytest.approx(0.7, abs=0.02)


def test_rejects_low_quality_documents_but_tolerates_single_failed_rule(spark):
    rng = Random(2)
    high_quality = [generate_text(rng, 200) for _ in range(60)] + [
        generate_text(rng, 200).upper()
    ]
    low_quality = [
        generate_text(rng, 200).replace(" ", sep)
        for sep in ("### ", " | ", "$$$ ")
        for _ in range(4)
    ]
    scored = collect_results(
        score_by_rules(
            make_docs_df(spark, list(enumerate(high_quality + low_quality)))
        ),
        "doc_id",
        "votes",
        "quality_probability",
    )
    assert [probability > 0.5 for _, _, probability in sorted(scored)] == [True] * len(
        high_quality
    ) + [False] * len(low_quality)
    assert -1 in sorted(scored)[len(high_quality) - 1][1]


def test_ordinal_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(2)
    weights = np.array([2.0, -1.0, 0.5])
    thresholds = np.array([-1.0, 0.2, 2.0])
    features = rng.normal(size=(20_000, 3))
    ratings = np.array([1, 2, 3, 5])[
        np.searchsorted(thresholds, features @ weights + rng.logistic(size=20_000))
    ]
    model = fit_cumulative_link(
        SparseFeatures(
            np.full(20_000, 3), np.tile([4, 9, 2], 20_000), features.ravel()
        ),
        ratings,
        0.01,
        80,
    )
    assert model.grades.tolist() == [1, 2, 3, 5]
    assert model.weights[[4, 9, 2]] == pytest.approx(weights, abs=0.07)
    assert model.thresholds == pytest.approx(thresholds, abs=0.07)
    assert model.probabilities(pa.array(["", "any words"])).sum(
        axis=1
    ) == pytest.approx(1)


def test_ranks_held_out_documents_by_grade_and_keeps_only_high_quality(spark):
    docs_df, labels_df = (
        read_corpus_table(spark, sample_dir("sf0.1"), name)
        for name in ("documents", "labels")
    )
    ratings_df = grades_from_flags(labels_df)
    is_held_out = F.col("doc_id") % 3 == 0
    graded_df = grade_documents(
        docs_df.where(is_held_out),
        fit_ordinal(docs_df, ratings_df.where(~is_held_out)),
        min_grade=2,
    )
    means = (
        graded_df.join(ratings_df, "doc_id")
        .toPandas()
        .groupby("grade")[["expected_grade", "kept"]]
        .mean()
    )
    low_mean, medium_mean, high_mean = means.expected_grade
    assert low_mean < medium_mean - 0.3 and (medium_mean, high_mean) == pytest.approx(
        (1, 2), abs=0.1
    )
    assert means.kept.tolist() == pytest.approx([0, 0, 1], abs=0.04)


@pytest.mark.parametrize(
    ("rated", "expected"),
    [([(1, None), (None, 3)], (None, None, True)), ([(905, 1)], (1, 0, False))],
)
def test_predictions_are_constant_with_fewer_than_two_grades(spark, rated, expected):
    docs_df = make_docs_df(spark, EDGE_CASE_ROWS)
    graded_df = grade_documents(
        docs_df,
        fit_ordinal(
            docs_df, create_small_dataframe(spark, rated, "doc_id bigint, grade int")
        ),
        2,
    )
    assert collect_results(graded_df, "expected_grade", "tail_probability", "kept") == {
        expected: len(EDGE_CASE_ROWS)
    }


def test_limits_training_sample_and_grades_edge_case_rows(spark, monkeypatch):
    captured_features = []
    monkeypatch.setattr(
        ordinal_quality,
        "fit_cumulative_link",
        lambda *args: captured_features.append(args[0]) or fit_cumulative_link(*args),
    )
    rng = Random(3)
    rows = [
        *((doc_id, generate_text(rng, 30)) for doc_id in range(100)),
        (100, generate_text(rng, 400_000)),
        *EDGE_CASE_ROWS,
    ]
    ratings_df = create_small_dataframe(
        spark,
        [(doc_id, index % 3) for index, (doc_id, _) in enumerate(rows)] * 2,
        "doc_id bigint, grade int",
    )
    docs_df = make_docs_df(spark, rows)
    fit_ordinal(docs_df, ratings_df, max_entries=500)
    graded = collect_results(
        grade_documents(docs_df, fit_ordinal(docs_df, ratings_df, max_examples=40), 1),
        "expected_grade",
        "tail_probability",
    )
    assert (
        0 < len(captured_features[0].values) <= 500
        and len(captured_features[1].sizes) == 40
    )
    assert graded.total() == len(rows) and all(
        0 <= grade <= 2 and 0 <= tail_prob <= 1 for grade, tail_prob in graded
    )
