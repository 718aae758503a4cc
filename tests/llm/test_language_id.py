"""Tests for the CRF against exhaustive enumeration, and for language identification on synthetic languages."""

from collections import Counter
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from saldera.llm.crf import forward_backward
from saldera.llm.language_id import fit_language_model, identify_languages
from saldera.session import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_docs_df,
    generate_text,
    collect_results,
)

# Partially overlapping syllable sets for three synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi ren tu sa o",
    "bb": "schü ber ung ta mi o ein",
    "cc": "да но ми ка o",
}


def make_labelled_df(spark, rows):
    return create_small_dataframe(
        spark, rows, "doc_id bigint, text string, lang string"
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rng = Random(1)
    rows = [
        (doc_id, generate_text(rng, 120, SYLLABLES[lang]), lang)
        for doc_id, lang in enumerate(["aa", "aa", "bb", "cc"] * 40)
    ]
    return make_labelled_df(
        spark,
        [*rows, (500, None, "xx"), (501, "12 34", "yy"), (None, "unlabelled", None)],
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, max_passages=90)


def test_forward_backward_matches_exhaustive_enumeration():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 0, 1, 5, 3])
    scores = rng.normal(size=(12, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((12, 3))
    transition_counts = np.zeros((3, 3))
    log_partition = 0
    for positions in np.split(np.arange(12), np.cumsum(lengths)[:-1]):
        paths = [list(path) for path in product(range(3), repeat=len(positions))]
        weights = np.exp(
            [
                scores[positions, path].sum() + transitions[path[:-1], path[1:]].sum()
                for path in paths
            ]
        )
        log_partition += np.log(weights.sum())
        for path, probability in zip(paths, weights / weights.sum(), strict=True):
            marginals[positions, path] += probability
            for pair in pairwise(path):
                transition_counts[pair] += probability
    for actual, expected in zip(
        forward_backward(scores, transitions, lengths),
        (marginals, transition_counts, log_partition),
        strict=True,
    ):
        assert actual == pytest.approx(expected)


def test_detects_language_switches_at_word_level(spark, model):
    rng = Random(2)
    text = " 42 ".join(
        generate_text(rng, n_words, SYLLABLES[lang])
        for lang, n_words in [("aa", 20), ("bb", 60), ("cc", 20)]
    )
    ((lang, score, runs),) = collect_results(
        identify_languages(make_docs_df(spark, [(1, text)]), model),
        "lang_pred",
        "lang_score",
        "lang_runs",
    )
    assert (lang, score) == ("bb", pytest.approx(0.6, abs=0.03))
    assert runs == (
        ("aa", pytest.approx(20, abs=2)),
        ("bb", pytest.approx(60, abs=3)),
        ("cc", pytest.approx(20, abs=2)),
    )
    assert (model.transitions.argmax(axis=1) == [0, 1, 2]).all()


def test_scores_full_text_and_marks_texts_without_letters_undetermined(spark, model):
    rng = Random(3)
    long_text = f"{generate_text(rng, 20_000, SYLLABLES['aa'])} {generate_text(rng, 60_000, SYLLABLES['cc']).upper()}"
    result_df = identify_languages(
        make_docs_df(spark, [(1, long_text), (2, "berung" * 100_000), *EDGE_CASE_ROWS]),
        model,
    )
    predictions = collect_results(result_df, "doc_id", "lang_pred", "lang_score")
    by_id = {doc_id: (lang, score) for doc_id, lang, score in predictions}
    assert by_id[1] == ("cc", pytest.approx(0.75, abs=0.01)) and by_id[2] == ("bb", 1)
    assert Counter(
        doc_id for doc_id, lang, score in predictions if (lang, score) == ("und", 0)
    ).keys() == {900, 901, 902, 903, None}
    assert predictions.total() == len(EDGE_CASE_ROWS) + 2 and by_id[904][
        0
    ] in model.languages == list(SYLLABLES)


def test_model_is_independent_of_partitioning(labelled, model):
    assert (
        fit_language_model(labelled.repartition(7), max_passages=90).weights
        == model.weights
    ).all()


@pytest.mark.parametrize(("lang", "expected"), [(None, ("und", 0)), ("aa", ("aa", 1))])
def test_prediction_is_constant_with_zero_or_one_training_language(
    spark, lang, expected
):
    model = fit_language_model(make_labelled_df(spark, [(1, "kalo", lang)]))
    assert collect_results(
        identify_languages(make_docs_df(spark, [(2, "any text")]), model),
        "lang_pred",
        "lang_score",
    ) == {expected: 1}
