"""Rank documents for audit review by anomaly score.

Each feature of a ledger line is scored by the frequency of its value within a context, such as account pair per
document category, amount magnitude per account, or entry hour per user. A value's surprisal is its rarity relative to
the mode of that context, in bits. Frequency alone cannot distinguish a rare magnitude from an extreme one, so
magnitudes also gain one bit per standard deviation beyond the baseline. A document's score is the sum of its maximum
surprisal per feature (a conditional form of Goldstein and Dengel's histogram-based outlier score, 2012).
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldera.functions.accounts import main_account
from saldera.functions.money import total
from saldera.functions.periods import month_label
from saldera.operators.joins import broadcast_if_small, lookup_join
from saldera.operators.ordered import OrderedGroups
from saldera.storage.scratch import materialize

# Values up to 2^3 times rarer than the mode count as normal variation and do not contribute to the score.
BASELINE_SURPRISAL_BITS = 3.0
# Magnitudes within this many standard deviations of the mean also count as normal variation.
BASELINE_DEVIATIONS = 3.0


class AnomalyFeature(NamedTuple):
    """A line-level feature: categorical ``values`` or an order of ``magnitude``, scored within a ``context``."""

    context: tuple[Column, ...]
    values: tuple[Column, ...] = ()
    magnitude: Column | None = None
    applies: Column | None = None
    """Predicate selecting the lines the feature applies to, or None for all lines."""


def build_anomaly_features() -> dict[str, AnomalyFeature]:
    """Return the line-level anomaly features, keyed by name."""
    category = F.col("document_category")
    user = F.col("entered_by")
    currency = F.col("currency")
    amount = F.col("amount_pln").cast("double")
    entered_at = F.col("entered_at")
    debit = main_account(F.col("debit_account"))
    credit = main_account(F.col("credit_account"))
    implied_rate = F.try_divide(amount, F.col("amount_original").cast("double"))
    delay = F.datediff(entered_at, "posting_date")
    has_amount = amount.isNotNull()
    return {
        "accounts": AnomalyFeature((category,), (debit, credit)),
        "amount": AnomalyFeature(
            (category, debit),
            (F.signum(amount),),
            _half_decade_bucket(amount),
            has_amount,
        ),
        "missing_amount": AnomalyFeature((), (has_amount,)),
        "exchange_rate": AnomalyFeature(
            (currency,), (), F.round(F.log2(F.abs(implied_rate))), has_amount
        ),
        "currency": AnomalyFeature((category,), (currency,)),
        "user": AnomalyFeature((category,), (user,)),
        "entry_time": AnomalyFeature(
            (user,), (F.weekday(entered_at) >= 5, F.floor(F.hour(entered_at) / 2))
        ),
        "entry_delay": AnomalyFeature(
            (category,), (F.signum(delay),), _half_decade_bucket(delay)
        ),
        "period": AnomalyFeature(
            (category,), (F.col("accounting_period") == month_label("posting_date"),)
        ),
    }


def compute_surprisal(observations: DataFrame) -> DataFrame:
    """Return the ``surprise`` score of each anomalous ``observation`` (a feature value within its context)."""
    count = F.col("count")
    magnitude = F.col("magnitude")
    counts = materialize(
        observations.groupBy("context", "observation", magnitude).count()
    )
    mean = F.sum(magnitude * count) / F.sum(count)
    variance = F.sum(magnitude * magnitude * count) / F.sum(count) - mean * mean
    context_stats = counts.groupBy("context").agg(
        F.max(count).alias("commonest"),
        mean.alias("mean"),
        F.sqrt(F.greatest(variance, F.lit(1.0))).alias("spread"),
    )
    rarity = F.log2(F.col("commonest") / count) - BASELINE_SURPRISAL_BITS
    excess_z_score = (
        F.abs(magnitude - F.col("mean")) / F.col("spread") - BASELINE_DEVIATIONS
    )
    score = F.greatest(rarity, F.lit(0.0)) + F.greatest(excess_z_score, F.lit(0.0))
    return (
        lookup_join(counts, context_stats, ["context"])
        .filter(score > 0)
        .select("observation", score.alias("surprise"))
    )


def score_unusual_documents(lines: DataFrame) -> DataFrame:
    """Return every document with its 1-based ``audit_rank``, anomaly ``score`` and top feature as ``main_reason``."""
    features = build_anomaly_features()
    names = list(features)
    observations = _extract_observations(lines, list(features.values()))
    is_first_feature = F.col("aspect") == 0
    surprisal = F.coalesce("surprise", F.lit(0.0))
    max_surprisals = (
        F.max(F.when(F.col("aspect") == index, surprisal).otherwise(0.0))
        for index in range(len(names))
    )
    documents = (
        observations.join(
            broadcast_if_small(materialize(compute_surprisal(observations))),
            "observation",
            "left",
        )
        .filter(is_first_feature | (surprisal > 0))
        .groupBy("document_number")
        .agg(
            F.array(*max_surprisals).alias("surprises"),
            F.count_if(is_first_feature).alias("line_count"),
            total(F.abs("amount_pln"), is_first_feature).alias("document_value"),
        )
    )
    score = F.round(sum(F.col("surprises")[index] for index in range(len(names))), 6)
    top_feature_position = F.array_position("surprises", F.array_max("surprises")).cast(
        "int"
    )
    scored = documents.select(
        "document_number",
        score.alias("score"),
        F.when(score > 0, F.element_at(F.lit(names), top_feature_position)).alias(
            "main_reason"
        ),
        "line_count",
        "document_value",
        (-score).alias("by_score"),
        (-F.col("document_value").cast("double")).alias("by_value"),
    )
    ordered = OrderedGroups(
        scored, [], ["by_score", "by_value", "document_number"], F.lit(True)
    )
    ranked = ordered.running_totals(audit_rank=F.lit(1))
    return ranked.select(
        "document_number",
        "audit_rank",
        "score",
        "main_reason",
        "line_count",
        "document_value",
    )


def _extract_observations(
    lines: DataFrame, features: list[AnomalyFeature]
) -> DataFrame:
    """Return one row per line and applicable feature, with the context and observation hashed."""

    def build_observation(index: int, feature: AnomalyFeature) -> Column:
        context = F.xxhash64(F.lit(index), *feature.context)
        magnitude = F.lit(feature.magnitude).cast("int")
        observation = F.struct(
            F.lit(index).alias("aspect"),
            context.alias("context"),
            F.xxhash64(context, *feature.values, magnitude).alias("observation"),
            magnitude.alias("magnitude"),
        )
        return (
            observation
            if feature.applies is None
            else F.when(feature.applies, observation)
        )

    observations = (
        build_observation(index, feature) for index, feature in enumerate(features)
    )
    return lines.select(
        "document_number", "amount_pln", F.inline(F.array(*observations))
    ).dropna(subset="aspect")


def _half_decade_bucket(value: Column) -> Column:
    return F.ceil(F.log10(F.abs(value) + 1) * 2)
