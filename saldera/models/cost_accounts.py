"""Suggest the cost account for a purchase line from its supplier and description.

The model is naive Bayes stored as a sparse weight table, with one row per observed feature and account pair. Unlike a
dense matrix in a single process, it scales to millions of suppliers, and both training and scoring are joins and sums.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldera.conventions import COST_PREFIX, PURCHASE
from saldera.operators.joins import broadcast_if_small, lookup_join
from saldera.staging.ledger import filter_dated
from saldera.storage.scratch import materialize

# Feature present on every line. Its weight is the account's log prior.
_BIAS_FEATURE = ""
# Weights are fixed-point integers (millionths), so their sums do not depend on the order of addition.
_PRECISION = 1_000_000


def build_cost_examples(lines: DataFrame) -> DataFrame:
    """Return the distinct dated purchase lines on a cost account, with only identifier, feature and label columns."""
    cost_lines = filter_dated(lines).filter(
        (F.col("document_type") == PURCHASE)
        & F.col("debit_account").startswith(COST_PREFIX)
    )
    return cost_lines.select(
        "document_number",
        "posting_date",
        "credit_account",
        "description",
        "debit_account",
    ).distinct()


def fit_weights(examples: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Fit the log ``weight`` that each ``feature`` contributes to the score of an ``account``.

    Each feature's account distribution is smoothed with ``smoothing`` pseudo-counts distributed according to the prior.
    An account never seen with the feature therefore has weight 0 and needs no row.
    """
    feature_accounts = examples.select(
        F.explode(_extract_features()).alias("feature"),
        F.col("debit_account").alias("account"),
    )
    counts = materialize(feature_accounts.groupBy("feature", "account").count())
    account_counts = counts.filter(F.col("feature") == _BIAS_FEATURE)
    n_examples = account_counts.agg(F.sum("count")).scalar()
    priors = account_counts.select(
        "account", (F.col("count") / n_examples).alias("prior")
    )
    feature_weight = F.log1p(F.col("count") / (F.col("prior") * smoothing))
    weight = F.when(F.col("feature") == _BIAS_FEATURE, F.log("prior")).otherwise(
        feature_weight
    )
    counts_with_priors = counts.join(broadcast_if_small(priors), "account")
    return counts_with_priors.select(
        "feature", "account", (weight * _PRECISION).cast("bigint").alias("weight")
    )


def predict_accounts(weights: DataFrame, purchases: DataFrame) -> DataFrame:
    """Add ``suggested_account`` and its probability ``confidence``, using only the supplier account and description."""
    input_key = F.unhex(
        F.sha2(F.concat(F.sha2("description", 256), "credit_account"), 256)
    ).alias("case")
    # Repartition by input key before exploding, so that each input's features and scores need no extra shuffle.
    inputs = (
        purchases.select("credit_account", "description")
        .distinct()
        .select(input_key, _extract_features().alias("features"))
    )
    features = inputs.repartition("case").select(
        "case", F.explode_outer("features").alias("feature")
    )
    scores = (
        features.join(broadcast_if_small(weights), "feature")
        .groupBy("case", "account")
        .agg(F.sum("weight").alias("score"))
    )
    score_gap = F.max("score").over(Window.partitionBy("case")) - F.col("score")
    odds = (F.exp(-F.col("behind_best") / _PRECISION) * _PRECISION).cast("bigint")
    suggestions = (
        scores.withColumn("behind_best", score_gap)
        .groupBy("case")
        .agg(
            F.min(F.when(F.col("behind_best") == 0, F.col("account"))).alias(
                "suggested_account"
            ),
            (_PRECISION / F.sum(odds)).alias("confidence"),
        )
    )
    return lookup_join(
        purchases.select("*", input_key), suggestions, ["case"], "left"
    ).drop("case")


def suggest_cost_account(lines: DataFrame, cutoff: date) -> DataFrame:
    """Train on the examples before ``cutoff`` and return the rest with their suggested and actual accounts."""
    examples = build_cost_examples(lines)
    is_training = F.col("posting_date") < cutoff
    return predict_accounts(
        materialize(fit_weights(examples.filter(is_training))),
        examples.filter(~is_training),
    )


def _extract_features() -> Column:
    """Return an array of the distinct words in the full description, the bias feature and the supplier account."""
    words = F.regexp_extract_all(F.lower("description"), F.lit(r"[\p{L}\p{N}]+"), 0)
    return F.array_union(
        words,
        F.array(F.lit(_BIAS_FEATURE), F.concat(F.lit("supplier:"), "credit_account")),
    )
