"""Brute-force, in-memory reference implementations of the exact operators, for small corpora only."""

import re
from collections import Counter
from itertools import compress, groupby

import xxhash


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(sequence, width: int) -> list:
    """Return every contiguous slice of ``width`` elements."""
    return [
        sequence[start : start + width] for start in range(len(sequence) - width + 1)
    ]


def coverage_mask(window_flags: list[bool], width: int, length: int) -> list[bool]:
    """Return a mask over ``length`` positions that is true wherever a flagged window covers the position."""
    mask, covered_end = [], 0
    for position in range(length):
        covered_end = (
            position + width
            if position < len(window_flags) and window_flags[position]
            else covered_end
        )
        mask.append(position < covered_end)
    return mask


def remove_duplicate_byte_spans(docs: list[tuple], width: int) -> list[tuple]:
    """Remove every occurrence of each ``width``-byte window that appears more than once in the corpus.

    Return ``(doc_id, n_bytes, n_removed, n_spans, kept_bytes)`` for each document.
    """
    texts = [(text or "").encode() for _, text in docs]
    counts = Counter(
        window for text in texts for window in sliding_windows(text, width)
    )
    results = []
    for (doc_id, _), text in zip(docs, texts, strict=True):
        removal_mask = coverage_mask(
            [counts[window] > 1 for window in sliding_windows(text, width)],
            width,
            len(text),
        )
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(text, removal_mask, strict=True)
            if not is_removed
        )
        results.append(
            (
                doc_id,
                len(text),
                sum(removal_mask),
                sum(is_removed for is_removed, _ in groupby(removal_mask)),
                kept_bytes,
            )
        )
    return results


def remove_duplicate_byte_or_word_spans(
    docs: list[tuple], byte_width: int, word_width: int
) -> list[tuple]:
    """Like :func:`remove_duplicate_byte_spans`, but also remove duplicate sequences of ``word_width`` words."""

    def build_duplicate_masks(sequences: list, size: int) -> list[list[bool]]:
        counts = Counter(
            window for seq in sequences for window in sliding_windows(seq, size)
        )
        return [
            coverage_mask(
                [counts[window] > 1 for window in sliding_windows(seq, size)],
                size,
                len(seq),
            )
            for seq in sequences
        ]

    texts = [(text or "").encode() for _, text in docs]
    results = []
    byte_masks = build_duplicate_masks(texts, byte_width)
    word_masks = build_duplicate_masks(
        [tuple(text.split()) for text in texts], word_width
    )
    for (doc_id, _), text, removal_mask, word_mask in zip(
        docs, texts, byte_masks, word_masks, strict=True
    ):
        words = list(re.finditer(rb"\S+", text))
        for i, word in compress(enumerate(words), word_mask):
            start = words[i - 1].end() if i and word_mask[i - 1] else word.start()
            removal_mask[start : word.end()] = [True] * (word.end() - start)
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(text, removal_mask, strict=True)
            if not is_removed
        )
        results.append(
            (
                doc_id,
                len(text),
                sum(removal_mask),
                sum(is_removed for is_removed, _ in groupby(removal_mask)),
                kept_bytes,
            )
        )
    return results


def deduplicate_passages(docs: list[tuple], width: int) -> list[tuple]:
    """Remove each ``width``-word window that also appears in a document with a lower ID.

    Return ``(doc_id, n_words, n_removed, kept_text)`` for each document.
    """
    min_doc_ids = {}
    for doc_id, text in docs:
        for window in (
            sliding_windows(tuple(split_words(text)), width)
            if doc_id is not None
            else ()
        ):
            min_doc_ids[window] = min(min_doc_ids.get(window, doc_id), doc_id)
    results = []
    for doc_id, text in docs:
        words = tuple(split_words(text))
        is_duplicate = [
            doc_id is not None and min_doc_ids[window] < doc_id
            for window in sliding_windows(words, width)
        ]
        kept_words = [
            word
            for word, is_removed in zip(
                words, coverage_mask(is_duplicate, width, len(words)), strict=True
            )
            if not is_removed
        ]
        results.append(
            (doc_id, len(words), len(words) - len(kept_words), " ".join(kept_words))
        )
    return results


def simhash(text: str | None) -> int:
    """Compute the unsigned 64-bit SimHash fingerprint of the text's 3-word shingles."""
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = sliding_windows(words, min(3, len(words))) if words else []
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_hamming_components(fingerprints: set[int], radius: int) -> list[set[int]]:
    """Find connected components of unsigned fingerprints within a Hamming radius by comparing all pairs."""
    components = []
    for fingerprint in fingerprints:
        adjacent = [
            component
            for component in components
            if any((fingerprint ^ other).bit_count() <= radius for other in component)
        ]
        components = [
            component for component in components if component not in adjacent
        ] + [{fingerprint}.union(*adjacent)]
    return components
