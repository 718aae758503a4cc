"""A quality classifier for graded ratings: ordinal regression with a cumulative logit link (McCullagh, 1980).

A single weight vector over hashed text features scores each document, and ordered thresholds divide the scores into
grades: ``P(grade <= k) = logistic(threshold[k] - score)``. All grades therefore share the same feature weights, and
the cumulative probabilities are always monotonic.
"""

import string
import zlib
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldera.llm.arrays import (
    lengths_to_offsets,
    hash_to_buckets,
    to_bytes_and_offsets,
    lengths_to_sequence_ids,
    split_words,
)
from saldera.llm.frames import annotate, valid_utf8_text
from saldera.llm.optimize import minimize
from saldera.storage.scratch import temporary_tables

HASH_BITS = 20
# Word prefixes of these byte lengths are also features, so the model generalises to other forms of the same word.
STEM_BYTES = (5, 7)
# A feature is heavily down-weighted unless the z-score of its association with the grades exceeds the chance level.
_CHANCE_DEVIATIONS, _LEAST_RELEVANCE = 2.5, 0.05

_WORD, _STEM, _SHAPE, _REPEAT = range(4)
# A word's shape is its set of character classes: lowercase, uppercase, digit, each punctuation mark, or other.
_CHARACTER_KINDS = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    *string.punctuation,
)
_KIND_BITS = np.array(
    [
        next(
            (
                2 << bit
                for bit, char_class in enumerate(_CHARACTER_KINDS)
                if chr(byte) in char_class
            ),
            1,
        )
        for byte in range(256)
    ]
)


class SparseFeatures(NamedTuple):
    """A sparse matrix with one row per text: the number of entries in each row, and their buckets and values."""

    sizes: np.ndarray
    buckets: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by ``weights`` to get one score per text."""
        return np.bincount(
            lengths_to_sequence_ids(self.sizes),
            weights[self.buckets] * self.values,
            len(self.sizes),
        )


class OrdinalModel(NamedTuple):
    """A fitted model: the training grades in ascending order, the thresholds between them, and a weight per bucket."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of each grade for each text."""
        cumulative_probs = _logistic(
            self.thresholds
            - extract_hashed_features(texts).times(self.weights)[:, None]
        )
        return np.diff(cumulative_probs, prepend=0, append=1)


def grades_from_flags(labels: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``grade``: one point for ``quality`` and one for not ``toxic``. Null if either is null."""
    return labels.select(
        "doc_id",
        (F.col("quality").cast("int") + 1 - F.col("toxic").cast("int")).alias("grade"),
    )


def extract_hashed_features(texts: pa.Array) -> SparseFeatures:
    """Hash words, stems, word shapes and bigram repeats into features, each valued at sqrt(count / words in text)."""
    vocabulary, word_ids, text_ids = split_words(texts)
    buckets_by_type = _word_buckets(vocabulary)
    word_buckets = buckets_by_type[0][word_ids]
    bigrams = np.sort(
        _pack_cell_keys(_pack_cell_keys(text_ids, word_buckets)[1:], word_buckets[:-1])[
            text_ids[1:] == text_ids[:-1]
        ]
    )
    repeat_text_ids = bigrams[1:][bigrams[1:] == bigrams[:-1]] >> 2 * HASH_BITS
    cell_keys = [
        _pack_cell_keys(text_ids, buckets[word_ids])[(buckets >= 0)[word_ids]]
        for buckets in buckets_by_type
    ]
    cell_keys.append(
        _pack_cell_keys(
            repeat_text_ids, hash_to_buckets(np.zeros(1), _REPEAT, HASH_BITS)
        )
    )
    cell_keys, counts = np.unique(np.concatenate(cell_keys), return_counts=True)
    rows, buckets = np.divmod(cell_keys, 1 << HASH_BITS)
    values = np.sqrt(counts / np.bincount(text_ids)[rows])
    return SparseFeatures(
        np.bincount(rows, minlength=len(texts)),
        buckets.astype(np.int32),
        values.astype(np.float32),
    )


def fit_ordinal(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = 10_000,
    max_entries: int = 4_000_000,
    l2_penalty: float = 0.003,
    max_iter: int = 60,
) -> OrdinalModel:
    """Fit a model on the documents in ``ratings`` (``doc_id``, numeric ``grade``), or on a hash-based sample of them.

    Only the sample's features are collected to the driver: at most ``max_examples`` whole texts and ``max_entries``
    sparse entries in total. Ratings with a null are dropped, duplicates count once, and a document with two grades
    yields one example per grade. ``l2_penalty`` is the regularisation strength relative to the summed log loss.
    """

    def featurize_batch(texts: pa.Array) -> Iterable:
        sizes, *entries = extract_hashed_features(texts)
        return [
            pa.ListArray.from_arrays(lengths_to_offsets(sizes), column)
            for column in entries
        ]

    valid_ratings = (
        ratings.select("doc_id", F.col("grade").cast("double")).dropna().distinct()
    )
    sample = valid_ratings.orderBy(F.xxhash64("doc_id", "grade")).limit(max_examples)
    examples = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    examples = examples.withColumn("draw", F.xxhash64("doc_id", "grade", "text"))
    with temporary_tables(docs.sparkSession) as store:
        features_df = annotate(
            examples,
            featurize_batch,
            "buckets array<int>, values array<float>",
            valid_utf8_text(),
        )
        features_df = store(features_df.drop("text").dropDuplicates(["draw"]))
        sizes = (
            features_df.select("draw", F.size("buckets").alias("size"))
            .orderBy("draw")
            .limit(max_examples)
            .toArrow()
        )
        sample_hashes = sizes["draw"].to_numpy()[
            np.cumsum(sizes["size"].to_numpy()) <= max_entries
        ]
        is_sampled = (
            F.col("draw") <= int(sample_hashes[-1])
            if len(sample_hashes)
            else F.lit(False)
        )
        table = features_df.filter(is_sampled).toArrow().sort_by("draw")
    entries = (
        pc.list_flatten(table[name]).to_numpy() for name in ("buckets", "values")
    )
    matrix = SparseFeatures(pc.list_value_length(table["buckets"]).to_numpy(), *entries)
    return fit_cumulative_link(matrix, table["grade"].to_numpy(), l2_penalty, max_iter)


def fit_cumulative_link(
    features: SparseFeatures, ratings: np.ndarray, l2_penalty: float, max_iter: int
) -> OrdinalModel:
    """Maximise the penalised likelihood. Gaps between thresholds are fitted in log space to keep them ordered.

    Rare words invite overfitting, so each feature is scaled by the strength of its univariate association with the
    grades. This amounts to a much higher penalty on weakly associated features.
    """
    grades, levels = np.unique(ratings, return_inverse=True)
    n_thresholds = len(grades) - 1
    weights = np.zeros(1 << HASH_BITS, np.float32)
    if n_thresholds < 1:
        return OrdinalModel(grades, np.empty(0), weights)
    is_used = np.bincount(features.buckets, minlength=len(weights)) > 0
    feature_ids = (np.cumsum(is_used) - 1)[features.buckets]
    standardized_levels = (levels - levels.mean()) / levels.std()
    association = np.bincount(
        feature_ids, np.repeat(standardized_levels, features.sizes) * features.values
    )
    z_scores = np.abs(association) / np.sqrt(
        np.bincount(feature_ids, features.values**2)
    )
    relevance = np.maximum(z_scores - _CHANCE_DEVIATIONS, _LEAST_RELEVANCE)
    scaled = SparseFeatures(
        features.sizes, feature_ids, features.values * relevance[feature_ids]
    )

    def compute_thresholds(params: np.ndarray) -> np.ndarray:
        return np.cumsum(np.append(params[0], np.exp(params[1:n_thresholds])))

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        coefs = params[n_thresholds:]
        edges = np.concatenate(([-np.inf], compute_thresholds(params), [np.inf]))
        scores = scaled.times(coefs)
        lower = _logistic(edges[levels] - scores)
        upper = _logistic(edges[levels + 1] - scores)
        likelihood = np.maximum(upper - lower, 1e-15)
        grad_lower = lower * (1 - lower) / likelihood
        grad_upper = -upper * (1 - upper) / likelihood
        grad_edges = np.bincount(levels, grad_lower, n_thresholds + 2) + np.bincount(
            levels + 1, grad_upper, n_thresholds + 2
        )
        grad_gaps = np.cumsum(grad_edges[-2:0:-1])[::-1] * np.append(
            1, np.exp(params[1:n_thresholds])
        )
        grad_coefs = np.bincount(
            scaled.buckets,
            np.repeat(-grad_lower - grad_upper, scaled.sizes) * scaled.values,
            len(coefs),
        )
        return l2_penalty / 2 * coefs @ coefs - np.log(
            likelihood
        ).sum(), np.concatenate((grad_gaps, grad_coefs + l2_penalty * coefs))

    fitted_params = minimize(
        compute_loss_and_gradient, np.zeros(n_thresholds + is_used.sum()), max_iter
    )
    weights[is_used] = fitted_params[n_thresholds:] * relevance
    return OrdinalModel(grades, compute_thresholds(fitted_params), weights)


def grade_documents(
    docs: DataFrame, model: OrdinalModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (the probability of at least ``min_grade``) and a ``kept`` flag.

    A document is kept if its tail probability is at least ``min_probability``. Null or empty text has no features and
    scores 0. A model trained on a single grade predicts it with probability 1. A model trained on no examples returns
    nulls and keeps every document.
    """

    def grade_batch(texts: pa.Array) -> Iterable:
        if not len(model.grades):
            return [None] * len(texts), [None] * len(texts), [True] * len(texts)
        probabilities = model.probabilities(texts)
        tail_probs = probabilities[:, model.grades >= min_grade].sum(axis=1).clip(0, 1)
        return probabilities @ model.grades, tail_probs, tail_probs >= min_probability

    return annotate(
        docs,
        grade_batch,
        "expected_grade double, tail_probability double, kept boolean",
        valid_utf8_text(),
    )


def _word_buckets(vocabulary: pa.Array) -> list[np.ndarray]:
    """Return each vocabulary entry's bucket (-1 if none) for every feature type, starting with the normalised word."""
    normalized = pc.ascii_trim(pc.utf8_lower(vocabulary), string.punctuation).cast(
        pa.large_binary()
    )
    word_bytes = normalized.to_numpy(zero_copy_only=False)
    lengths = pc.binary_length(normalized).to_numpy()
    word_hashes = np.fromiter(map(zlib.crc32, word_bytes), np.int64, len(word_bytes))
    prefixes = word_bytes.astype("S8").view("<u8")
    stems = (
        np.where(
            lengths > size, hash_to_buckets(prefixes % 256**size, _STEM, HASH_BITS), -1
        )
        for size in STEM_BYTES
    )
    data, offsets = to_bytes_and_offsets(vocabulary)
    shapes = np.bitwise_or.reduceat(np.append(_KIND_BITS[data], 0), offsets[:-1])
    return [
        hash_to_buckets(word_hashes, _WORD, HASH_BITS),
        *stems,
        hash_to_buckets(shapes, _SHAPE, HASH_BITS),
    ]


def _pack_cell_keys(rows: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    return rows.astype(np.int64) << HASH_BITS | buckets


def _logistic(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
