"""Scan documents for license names, notices and full license texts."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from saldera.llm.frames import annotate, text_bytes
from saldera.llm.license_texts import LICENSE_NAMES, LICENSE_TEMPLATES
from saldera.llm.templates import Template, tokenize

_SPANS_TYPE = "array<struct<label: string, start: bigint, end: bigint>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = LICENSE_TEMPLATES,
    names: Sequence[tuple[str, str]] = LICENSE_NAMES,
) -> DataFrame:
    """Add ``n_words``, ``license_mentions``, ``license_texts`` and ``license_share``, without a shuffle.

    ``names`` and ``templates`` are ``(label, markup)`` pairs. A mention is any occurrence of a name, and a license text
    is a maximal span that matches a template. Every mandatory word must match, but case, punctuation, line breaks and
    comment markers are ignored. Both are reported as a label and a zero-based, end-exclusive word range.
    ``license_share`` is the fraction of the document's words covered by any match. Null or empty text has no words, no
    matches and a share of 0.
    """
    name_automata = [(label, Template(markup)) for label, markup in names]
    text_automata = [(label, Template(markup)) for label, markup in templates]

    def scan_document(text: bytes) -> tuple:
        words = tokenize(text)
        unique_words = set(words)
        mentions, text_matches = (
            [
                (label, *span)
                for label, automaton in automata
                if automaton.mandatory <= unique_words
                for span in _outermost_spans(automaton.matches(words))
            ]
            for automata in (name_automata, text_automata)
        )
        covered_positions = {
            position
            for _, start, end in mentions + text_matches
            for position in range(start, end)
        }
        return (
            len(words),
            mentions,
            text_matches,
            len(covered_positions) / max(len(words), 1),
        )

    def scan_batch(texts: pa.Array) -> Iterable:
        return zip(*map(scan_document, texts.to_pylist()), strict=True)

    schema = f"n_words bigint, license_mentions {_SPANS_TYPE}, license_texts {_SPANS_TYPE}, license_share double"
    return annotate(docs, scan_batch, schema, text_bytes())


def _outermost_spans(spans: Iterable[tuple[int, int]]) -> Iterable[tuple[int, int]]:
    """Yield the spans that are not contained in an earlier span. ``spans`` must be sorted by start."""
    max_end = 0
    for start, end in spans:
        if end > max_end:
            max_end = end
            yield start, end
