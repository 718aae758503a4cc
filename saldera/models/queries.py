"""Named jobs that run the models on the input tables.

The default dates hold out the end of 2024 so that predictions can be compared with actuals.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from saldera.models import (
    cash_planning,
    cost_accounts,
    linking,
    segments,
    unusual_documents,
)
from saldera.sources.tables import Source
from saldera.staging.inputs import read_classified_lines, read_lines


def suggest_cost_account(
    spark: SparkSession, source: Source, cutoff: date = date(2024, 7, 1)
) -> DataFrame:
    """Suggest the cost account for purchase lines from their supplier and description.

    Trains on the lines before ``cutoff`` and returns each remaining line with a suggestion and its confidence.
    """
    return cost_accounts.suggest_cost_account(read_lines(spark, source), cutoff)


def predict_payment_delay(
    spark: SparkSession, source: Source, cutoff: date = date(2024, 7, 1)
) -> DataFrame:
    """Predict when each purchase invoice posted on or after ``cutoff`` will be paid.

    Returns one row per invoice, with the actual delay where known. Used to schedule outflows in a cash plan.
    """
    return cash_planning.predict_payment_delay(read_lines(spark, source), cutoff)


def forecast_daily_cash(
    spark: SparkSession,
    source: Source,
    first_day: date = date(2024, 10, 1),
    last_day: date = date(2024, 12, 31),
) -> DataFrame:
    """Forecast each bank account's daily inflow and outflow over a period.

    Uses only postings before the period. Each forecast is returned with the actual posted amount.
    """
    return cash_planning.forecast_daily_cash(
        read_lines(spark, source), first_day, last_day
    )


def segment_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Group customers into five segments by purchasing behaviour.

    Returns one row per customer account. Segment 1 has the lowest mean revenue and segment 5 the highest.
    """
    return segments.segment_customers(read_lines(spark, source))


def score_unusual_documents(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all documents by how anomalous they are relative to the rest of the ledger.

    ``audit_rank`` 1 is the highest audit priority, and ``main_reason`` indicates what to review.
    """
    return unusual_documents.score_unusual_documents(
        read_classified_lines(spark, source)
    )


def link_unidentified_counterparties(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest the matching firm for lines with a blank or invalid tax id.

    Returns one row per document, raw tax id and name, with the suggested id, the keys that matched and their precision.
    """
    return linking.link_unidentified_counterparties(
        read_classified_lines(spark, source)
    )
