"""Tests for template matching against equivalent regexes, and for license scanning. Copyright holders are fictional."""

import re
from collections import Counter
from random import Random

import pytest

from saldera.llm.license_texts import LICENSE_TEMPLATES
from saldera.llm.licenses import scan_licenses
from saldera.llm.templates import MAX_REPLACED_WORDS, Template
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_docs_df,
    generate_text,
    collect_results,
)


def random_template(rng: Random, depth: int = 2) -> tuple[str, str]:
    """Generate random template markup and an equivalent regex in which each character represents one word."""
    parts = []
    for _ in range(rng.randrange(4)):
        word = rng.choice("abc")
        options = [(word, word)] * 3 + [('<<var;name="x";match="a b|c|">>', "(ab|c|)")]
        if depth:
            markup, pattern = random_template(rng, depth - 1)
            options += [
                (f"<<beginOptional>>{markup}<<endOptional>>", f"({pattern})?")
            ] * 2
        if depth == 2:
            options.append(
                (
                    '<<var;name="y";original="z";match=".+">>',
                    f".{{0,{MAX_REPLACED_WORDS}}}",
                )
            )
        parts.append(rng.choice(options))
    return " ".join(markup for markup, _ in parts), "".join(
        pattern for _, pattern in parts
    )


def render_template_as_comment(markup: str) -> str:
    """Render text that matches the template, formatted as a code comment."""
    substituted = re.sub(r'<<var[^>]*match="([^|"]*)[^>]*>>', r"\1", markup)
    return re.sub(
        "<<.*?>>", " ", re.sub("<<var.*?>>", "Żubr and Sons", substituted)
    ).replace("\n", "\n * ")


@pytest.mark.parametrize("seed", range(60))
def test_template_automaton_matches_equivalent_regex(seed):
    rng = Random(seed)
    (prefix_markup, prefix_pattern), (suffix_markup, suffix_pattern) = random_template(
        rng
    ), random_template(rng, 1)
    text = "".join(rng.choices("aabcd", k=45))
    pattern = re.compile(f"{prefix_pattern}a{suffix_pattern}")
    longest_matches = {
        start: end
        for start in range(45)
        for end in range(start, 46)
        if pattern.fullmatch(text, start, end)
    }
    assert (
        dict(
            Template(f"{prefix_markup} a {suffix_markup}").matches(
                [word.encode() for word in text]
            )
        )
        == longest_matches
    )


@pytest.mark.parametrize(
    "markup", ["a <<endOptional>>", "a <<beginOptional>> b", '<<var;name="x">>']
)
def test_rejects_malformed_templates(markup):
    with pytest.raises(ValueError, match="optional region"):
        Template(markup)


def test_detects_license_unless_required_word_is_changed(spark):
    texts = [render_template_as_comment(markup) for _, markup in LICENSE_TEMPLATES]
    altered_texts = [texts[0].replace("and/or sell", "but not sell"), texts[0][:-20]]
    actual = collect_results(
        scan_licenses(make_docs_df(spark, list(enumerate(texts + altered_texts)))),
        "doc_id",
        "license_texts",
    )
    labels = [{label for label, _, _ in matches} for _, matches in sorted(actual)]
    assert labels == [{label} for label, _ in LICENSE_TEMPLATES] + [set(), set()]


def test_mention_positions_are_word_offsets_from_document_start(spark):
    docs = [
        (1, "MIT_license, submit license; mit\nLICENSE é mit licenseé"),
        (2, f"{generate_text(Random(1), 399_998)} Apache-License"),
    ]
    actual = collect_results(
        scan_licenses(make_docs_df(spark, docs + EDGE_CASE_ROWS)),
        "doc_id",
        "n_words",
        "license_mentions",
        "license_share",
    )
    word_counts = [0, 0, 0, 2, 6, 17, 17, 5, 19, 0]
    assert actual == Counter(
        [
            (1, 9, (("mit", 0, 2), ("mit", 4, 6)), 4 / 9),
            (2, 400_000, (("apache", 399_998, 400_000),), 2 / 400_000),
            *(
                (doc_id, count, (), 0.0)
                for (doc_id, _), count in zip(EDGE_CASE_ROWS, word_counts, strict=True)
            ),
        ]
    )
