"""Word-level language identification for code-switched text, using a linear-chain CRF.

Word features are prefixes, suffixes, n-grams and membership in each language's lexicon. Transition weights model
switches between languages. Only document-level labels are needed: code-switched training text is synthesized by
splicing runs of words from documents in different languages.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldera.llm.arrays import (
    lengths_to_offsets,
    hash_to_buckets,
    to_bytes_and_offsets,
    lengths_to_sequence_ids,
    concat_ranges,
    run_start_mask,
    split_words,
)
from saldera.llm.crf import forward_backward
from saldera.llm.frames import DEFAULT_CHUNK_BYTES, annotate, valid_utf8_text
from saldera.llm.optimize import minimize
from saldera.session import create_small_dataframe

UNDETERMINED = "und"
# Cap the number of languages, since the model holds weights for each one and is shipped to every task.
MAX_LANGUAGES = 256
HASH_BITS = 16
# N-gram and affix lengths are measured in UTF-8 bytes.
LONGEST_GRAM, LONGEST_AFFIX = 3, 4
LEXICON_WORDS = 300

_MEAN_RUN_WORDS, _SEQUENCE_WORDS = 30, 50
_RESULT_SCHEMA = "lang_pred string, lang_score double, lang_runs array<struct<lang: string, words: bigint>>"


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: the vocabulary, each token's vocabulary index, and the token count of each text."""

    vocabulary: pa.Array
    entries: np.ndarray
    lengths: np.ndarray


class WordFeatures:
    """Hashed byte-level and word-level features for a vocabulary."""

    def __init__(self, vocabulary: pa.Array, lexicons: list[list[str]]):
        data, offsets = to_bytes_and_offsets(vocabulary)
        self._starts = offsets[:-1]
        self._sizes = np.diff(offsets)
        remaining = np.repeat(offsets[1:], self._sizes) - np.arange(len(data))
        self._of_bytes = []
        self._of_words = []
        ngrams = np.zeros(len(data), np.uint32)
        for shift in range(LONGEST_AFFIX):
            ngrams = ngrams << 8 | np.roll(data, -shift) * (remaining > shift)
            prefixes = ngrams[self._starts]
            suffixes = ngrams[np.maximum(offsets[1:] - 1 - shift, self._starts)]
            self._of_bytes += (
                [hash_to_buckets(ngrams, 3 * shift, HASH_BITS)]
                if shift < LONGEST_GRAM
                else []
            )
            self._of_words.append(hash_to_buckets(prefixes, 3 * shift + 1, HASH_BITS))
            self._of_words.append(hash_to_buckets(suffixes, 3 * shift + 2, HASH_BITS))
        for feature_type, lexicon in enumerate(lexicons, 3 * LONGEST_AFFIX):
            in_lexicon = pc.is_in(
                vocabulary, pa.array(lexicon, vocabulary.type)
            ).to_numpy(zero_copy_only=False)
            self._of_words.append(hash_to_buckets(in_lexicon, feature_type, HASH_BITS))

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Sum the feature weights for each word and language. ``weights`` has one row per language."""
        return np.column_stack(
            [
                np.add.reduceat(sum(map(row.take, self._of_bytes)), self._starts)
                + sum(map(row.take, self._of_words))
                for row in weights
            ]
        )

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values`` by hash bucket, counting each word once per feature occurrence."""
        groups = (
            (self._of_bytes, np.repeat(word_values, self._sizes)),
            (self._of_words, word_values),
        )
        return sum(
            np.bincount(buckets, values, 1 << HASH_BITS)
            for features, values in groups
            for buckets in features
        )


class LanguageModel(NamedTuple):
    """A fitted CRF: sorted languages, each with a lexicon and one row of feature and transition weights."""

    languages: list[str]
    lexicons: list[list[str]]
    weights: np.ndarray
    transitions: np.ndarray


def has_letter() -> Column:
    """Return whether ``text`` contains a letter in any script."""
    return valid_utf8_text().rlike(r"\p{L}")


def tokenize_words(texts: pa.Array) -> TokenizedTexts:
    """Split on whitespace, drop tokens without a letter, lowercase, and keep only letters and combining marks."""
    raw_vocabulary, token_ids, text_ids = split_words(texts)
    is_word = pc.match_substring_regex(raw_vocabulary, r"\p{L}").to_numpy(
        zero_copy_only=False
    )
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(raw_vocabulary.filter(is_word)), r"[^\p{L}\p{M}]+", ""
    )
    encoded = normalized.dictionary_encode()
    token_mask = is_word[token_ids]
    token_ids = encoded.indices.to_numpy()[
        (np.cumsum(is_word) - 1)[token_ids[token_mask]]
    ]
    return TokenizedTexts(
        encoded.dictionary,
        token_ids,
        np.bincount(text_ids[token_mask], minlength=len(texts)),
    )


def fit_language_model(
    labelled_docs: DataFrame,
    max_passages: int = 1600,
    passage_chars: int = 600,
    l2_penalty: float = 10.0,
    max_iter: int = 40,
) -> LanguageModel:
    """Fit the model on documents labelled with ``lang``, collecting only a sample to the driver.

    Sampling is hash-based and stratified, with ``max_passages`` split equally across languages. Each sampled document
    contributes one passage of up to ``passage_chars`` characters from a pseudorandom offset. Documents with no language
    or no letters are ignored. ``l2_penalty`` is the L2 regularization strength relative to the summed log loss.
    """
    sample = _sample_passages(labelled_docs, max_passages, passage_chars)
    languages, labels = np.unique([row.lang for row in sample], return_inverse=True)
    num_langs = len(languages)
    tokens = tokenize_words(pa.array([row.passage for row in sample], pa.string()))
    labels = np.repeat(labels, tokens.lengths)
    lexicons = []
    for label in range(num_langs):
        counts = np.bincount(tokens.entries[labels == label])
        top_ids = np.argsort(-counts, kind="stable")[:LEXICON_WORDS]
        lexicons.append(
            tokens.vocabulary.take(top_ids[counts[top_ids] > 1]).to_pylist()
        )

    params = np.zeros((num_langs, (1 << HASH_BITS) + num_langs))
    if num_langs > 1 and len(labels):
        params = minimize(
            _build_log_loss(tokens, labels, lexicons, l2_penalty),
            params.ravel(),
            max_iter,
        ).reshape(num_langs, -1)
    weights, transitions = np.split(params, [1 << HASH_BITS], axis=1)
    return LanguageModel(
        languages.tolist(), lexicons, weights.astype(np.float32), transitions.copy()
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` and ``lang_runs``, using only the full ``text`` and without a shuffle.

    The prediction is the language with the largest expected fraction of words, with ties broken by sort order, and the
    score is that fraction. ``lang_runs`` is the run-length encoding of each word's most likely language. Text that is
    null or has no letters gets ``und``, a score of 0 and no runs, as does all text if the model has no languages.
    """
    lang_codes = pa.array([*model.languages, UNDETERMINED])

    def predict_batch(texts: pa.Array) -> Iterable:
        vocabulary, token_ids, lengths = tokenize_words(texts)
        if not model.languages or not len(token_ids):
            return [UNDETERMINED] * len(texts), np.zeros(len(texts)), [[]] * len(texts)
        scores = WordFeatures(vocabulary, model.lexicons).scores(model.weights)[
            token_ids
        ]
        marginals = forward_backward(scores, model.transitions, lengths).marginals
        text_ids = lengths_to_sequence_ids(lengths)
        expected_counts = np.column_stack(
            [np.bincount(text_ids, probs, len(texts)) for probs in marginals.T]
        )
        top_langs = np.where(
            lengths > 0, expected_counts.argmax(axis=1), len(model.languages)
        )
        labels = marginals.argmax(axis=1)
        run_starts = np.flatnonzero(run_start_mask(text_ids, labels))
        run_lengths = np.diff(run_starts, append=len(labels))
        runs = pa.StructArray.from_arrays(
            [lang_codes.take(labels[run_starts]), run_lengths], ["lang", "words"]
        )
        run_lists = pa.ListArray.from_arrays(
            np.searchsorted(run_starts, lengths_to_offsets(lengths)), runs
        )
        return (
            lang_codes.take(top_langs),
            (expected_counts.max(axis=1) / np.maximum(lengths, 1)).clip(0, 1),
            run_lists,
        )

    # Inference memory grows with words times languages, so use smaller chunks when there are more languages.
    chunk_bytes = 4 * DEFAULT_CHUNK_BYTES // max(len(model.languages), 4)
    return annotate(
        docs, predict_batch, _RESULT_SCHEMA, valid_utf8_text(), chunk_bytes=chunk_bytes
    )


def _sample_passages(
    labelled_docs: DataFrame, max_passages: int, passage_chars: int
) -> list:
    valid_docs = labelled_docs.filter(F.col("lang").isNotNull() & has_letter())
    sample_key = F.xxhash64("doc_id", "text") / 2.0**64 + 0.5
    valid_docs = valid_docs.select(
        F.col("lang").cast("string"),
        valid_utf8_text().alias("text"),
        sample_key.alias("draw"),
    )
    lang_stats = (
        valid_docs.groupBy("lang")
        .agg(F.count("*"), F.min("draw"))
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(lang_stats) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} languages")
    quota = max(1, max_passages // max(len(lang_stats), 1))
    # Downsample each language to about twice its quota first, so the ranking window stays small for any corpus size.
    thresholds = [
        (lang, max(2 * quota / num_docs, min_key))
        for lang, num_docs, min_key in lang_stats
    ]
    thresholds = F.broadcast(
        create_small_dataframe(
            labelled_docs.sparkSession, thresholds, "lang string, limit double"
        )
    )
    start = (
        F.pmod(
            F.xxhash64("draw"),
            F.greatest(F.length("text") - passage_chars + 1, F.lit(1)),
        ).cast("int")
        + 1
    )
    sampled = valid_docs.join(thresholds, "lang").filter(
        F.col("draw") <= F.col("limit")
    )
    passages = sampled.select(
        "lang", "draw", F.substring("text", start, passage_chars).alias("passage")
    ).distinct()
    ranked = passages.withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    )
    return sorted(ranked.filter(F.col("rank") <= quota).collect())


def _build_log_loss(
    tokens: TokenizedTexts,
    labels: np.ndarray,
    lexicons: list[list[str]],
    l2_penalty: float,
):
    """Build the L2-regularized CRF loss over sequences spliced from shuffled runs of the labelled tokens."""
    rng = np.random.default_rng(0)
    num_langs = len(lexicons)
    run_starts = np.flatnonzero(
        run_start_mask(lengths_to_sequence_ids(tokens.lengths))
        | (rng.random(len(labels)) < 1 / _MEAN_RUN_WORDS)
    )
    run_order = rng.permutation(len(run_starts))
    token_order = concat_ranges(
        run_starts[run_order], np.diff(run_starts, append=len(labels))[run_order]
    )
    token_ids, labels, positions = (
        tokens.entries[token_order],
        labels[token_order],
        np.arange(len(labels)),
    )
    lengths = np.bincount(positions // _SEQUENCE_WORDS)
    next_positions = np.flatnonzero(positions % _SEQUENCE_WORDS)
    observed = np.bincount(
        labels[next_positions - 1] * num_langs + labels[next_positions],
        minlength=num_langs**2,
    ).reshape(num_langs, num_langs)
    features = WordFeatures(tokens.vocabulary, lexicons)

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, transitions = np.split(
            params.reshape(num_langs, -1), [1 << HASH_BITS], axis=1
        )
        scores = features.scores(weights)[token_ids]
        score_grad, expected, log_partition = forward_backward(
            scores, transitions, lengths
        )
        score_grad[positions, labels] -= 1
        weight_grad = [
            features.totals(np.bincount(token_ids, grad, len(tokens.vocabulary)))
            for grad in score_grad.T
        ]
        log_loss = (
            log_partition
            - scores[positions, labels].sum()
            - (transitions * observed).sum()
        )
        return (
            log_loss + l2_penalty / 2 * params @ params,
            np.hstack((weight_grad, expected - observed)).ravel() + l2_penalty * params,
        )

    return loss_and_gradient
