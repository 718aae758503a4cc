"""Journal entry testing: risk indicators, amount distributions and audit sampling."""

from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldera.conventions import JOURNAL
from saldera.functions.accounts import main_account
from saldera.functions.money import to_scaled_integer
from saldera.functions.periods import YEAR_AND_MONTH, month_label
from saldera.operators.ordered import OrderedGroups
from saldera.schemas import AMOUNT, TOTAL
from saldera.staging.ledger import filter_dated

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A KLL sketch of this size has a rank error below 0.1%, with 99% confidence.
SKETCH_SIZE = 4096


def entry_risk_by_user(
    lines: DataFrame, late_after_days: int = 30, round_amount: int = 1000
) -> DataFrame:
    """Count weekend, night, late, missing-timestamp, wrong-period and round-amount lines per user and month."""
    entered_at = F.col("entered_at")
    amount = F.col("amount_pln")
    risk_flags = {
        "weekend_lines": F.weekday(entered_at) >= 5,
        "night_lines": ~F.hour(entered_at).between(6, 21),
        "late_lines": F.datediff(entered_at, "posting_date") > late_after_days,
        "untimed_lines": entered_at.isNull(),
        "wrong_period_lines": F.col("accounting_period") != month_label("posting_date"),
        "round_lines": (F.col("document_type") == JOURNAL)
        & (amount != 0)
        & (amount % round_amount == 0),
    }
    return (
        filter_dated(lines)
        .withColumns(risk_flags)
        .groupBy("entered_by", *YEAR_AND_MONTH)
        .agg(
            F.count("*").alias("line_count"),
            *(F.count_if(name).alias(name) for name in risk_flags),
            F.count_if(reduce(or_, map(F.col, risk_flags))).alias("flagged_lines"),
        )
    )


def first_digit_test(lines: DataFrame) -> DataFrame:
    """Compare each user's leading-digit distribution with Benford's law. Large z-scores suggest fabricated amounts."""
    leading_digit = F.substring(
        F.abs(to_scaled_integer("amount_pln")).cast("string"), 1, 1
    )
    digit_counts = F.array(
        *(F.count_if(F.col("leading") == digit) for digit in "123456789")
    )
    user_counts = (
        lines.filter(F.col("amount_pln") != 0)
        .withColumn("leading", leading_digit)
        .groupBy("entered_by")
        .agg(F.count("*").alias("n"), digit_counts.alias("counts"))
    )
    digit, n = F.col("position") + 1, F.col("n")
    observed = F.col("line_count") / n
    expected = F.log10(1 + 1 / digit)
    return user_counts.select(
        "entered_by", "n", F.posexplode("counts").alias("position", "line_count")
    ).select(
        "entered_by",
        digit.alias("digit"),
        "line_count",
        observed.alias("observed_share"),
        expected.alias("expected_share"),
        ((observed - expected) / F.sqrt(expected * (1 - expected) / n)).alias(
            "z_score"
        ),
    )


def approx_amount_quantiles(lines: DataFrame) -> DataFrame:
    """Estimate amount quantiles per main debit account and year, for setting review thresholds.

    The sketch stores scaled integers rather than floats, so each estimate exactly matches an input amount.
    """
    account_stats = (
        filter_dated(lines)
        .groupBy(
            main_account(F.col("debit_account")).alias("main_account"), "posting_year"
        )
        .agg(
            F.count("*").alias("line_count"),
            F.min("amount_pln").alias("min_amount"),
            F.max("amount_pln").alias("max_amount"),
            F.kll_sketch_agg_bigint(to_scaled_integer("amount_pln"), SKETCH_SIZE).alias(
                "sketch"
            ),
        )
    )
    unit = Decimal(1).scaleb(-AMOUNT.scale)
    estimates = {
        name: F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank))
        for name, rank in QUANTILES.items()
    }
    return account_stats.withColumns(
        {name: (scaled * unit).cast(AMOUNT) for name, scaled in estimates.items()}
    ).drop("sketch")


def monetary_unit_sample(
    lines: DataFrame, interval: int = 250_000, start: int = 125_000
) -> DataFrame:
    """Draw a systematic audit sample of documents with probability proportional to value.

    Each document's absolute amounts are summed, then accumulated in document number order. A document is selected if
    its cumulative range includes a selection point (``start``, ``start + interval``, ...); ``hits`` counts its points.
    """
    if not 0 < start <= interval:
        raise ValueError("The first selection point must lie in the first interval")
    value = F.col("document_value")
    cumulative = F.col("cumulative_value").cast(TOTAL)

    def count_points_up_to(position: Column) -> Column:
        return F.call_function(
            "div", position.cast("bigint") + (interval - start), F.lit(interval)
        )

    documents = lines.groupBy("document_number").agg(
        F.sum(F.abs("amount_pln")).alias("document_value")
    )
    with_cumulative = OrderedGroups(
        documents, [], ["document_number"], F.lit(True)
    ).running_totals(cumulative_value=value)
    hits = count_points_up_to(cumulative) - count_points_up_to(cumulative - value)
    return with_cumulative.select(
        "document_number", value, cumulative, hits.alias("hits")
    ).filter(F.col("hits") > 0)
