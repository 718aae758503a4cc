"""Transform the raw table into journal lines and the staged ledger.

Throughout the library, "raw" refers to the loaded table, "lines" to the output of :func:`journal_lines` and "staged"
to the output of :func:`stage_ledger`. Jobs that do not need the chart of accounts take journal lines, which avoids the
join and any double counting caused by duplicate account codes in the chart.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saldera.conventions import (
    CREDIT_NOTE,
    DOCUMENT_CATEGORIES,
    HOME_CURRENCY,
    OTHER_CATEGORY,
)
from saldera.functions.accounts import parent_account
from saldera.functions.periods import year_and_month
from saldera.functions.text import map_codes
from saldera.operators.joins import broadcast_if_small
from saldera.schemas import RAW_LEDGER, RAW_NAMES
from saldera.session import built_once, create_small_dataframe

STAGING = "stage_ledger"


def classify(raw_df: DataFrame) -> DataFrame:
    """Derive the category, dates and parent accounts of every raw row, including rows with a null amount.

    ``document_type`` is kept alongside its category because filters on it are pushed down to the Parquet scan. Columns
    outside the ledger schema pass through unchanged.
    """
    return raw_df.select(
        *_classified_columns(),
        *(name for name in raw_df.columns if name not in RAW_NAMES),
    )


def journal_lines(raw_df: DataFrame) -> DataFrame:
    """Return the classified rows with a non-null PLN amount."""
    return classify(raw_df.filter(F.col("amount_pln_raw").isNotNull()))


def attach_chart(lines_df: DataFrame, chart: DataFrame) -> DataFrame:
    """Left join lines to the chart on the debit parent account. Duplicate codes fan out; unmatched lines get nulls."""
    join_condition = F.col("debit_account_parent") == F.col("account_code")
    return lines_df.join(broadcast_if_small(chart), join_condition, "left")


def stage_ledger(raw_df: DataFrame, chart: DataFrame) -> DataFrame:
    """Build the journal lines and join them to the chart of accounts."""
    return attach_chart(journal_lines(raw_df), chart)


def staging_query(spark: SparkSession) -> str:
    """Return :func:`stage_ledger` as a SQL template over ``{raw}`` and ``{chart}``, for use in a persistent view.

    The SQL is generated from the same column expressions to keep the two in sync. It omits ``document_type``.
    """
    classified_df = create_small_dataframe(spark, [], RAW_LEDGER).select(
        *_classified_columns()
    )
    expressions = classified_df._jdf.queryExecution().analyzed().projectList()
    columns = (
        expressions.apply(i).sql()
        for i, name in enumerate(classified_df.columns)
        if name != "document_type"
    )
    return f"""
        SELECT * FROM (SELECT {", ".join(columns)} FROM {{raw}} WHERE amount_pln_raw IS NOT NULL)
        LEFT JOIN {{chart}} ON debit_account_parent = account_code
    """


def filter_dated(lines_df: DataFrame) -> DataFrame:
    """Return the lines with a non-null posting date."""
    return lines_df.filter(F.col("posting_date").isNotNull())


def explode_account_sides(lines_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Unpivot each line into a debit row and a credit row, dropping rows with a blank account.

    Returns ``account``, ``is_debit``, ``amount_pln`` and ``extra_cols`` in a single scan.
    """
    sides_df = lines_df.unpivot(
        ["amount_pln", *extra_cols],
        ["debit_account", "credit_account"],
        "side",
        "account",
    )
    is_debit = F.col("side") == "debit_account"
    return sides_df.filter(F.col("account") != "").select(
        "account", is_debit.alias("is_debit"), "amount_pln", *extra_cols
    )


@built_once
def _classified_columns() -> tuple[Column, ...]:
    document_type = F.col("document_type")
    amount = F.col("amount_pln_raw")
    posting_date = F.col("posting_date_raw").cast("date")
    return (
        "document_number",
        "document_type",
        map_codes(document_type, DOCUMENT_CATEGORIES, OTHER_CATEGORY).alias(
            "document_category"
        ),
        F.coalesce((document_type == CREDIT_NOTE) | (amount < 0), F.lit(False)).alias(
            "is_correction"
        ),
        F.col("document_date_raw").cast("date").alias("document_date"),
        posting_date.alias("posting_date"),
        *year_and_month(posting_date),
        "debit_account",
        "credit_account",
        parent_account(F.col("debit_account")).alias("debit_account_parent"),
        parent_account(F.col("credit_account")).alias("credit_account_parent"),
        F.substring("debit_account", 1, 1).alias("debit_group"),
        F.substring("credit_account", 1, 1).alias("credit_group"),
        F.col("amount_original_raw").alias("amount_original"),
        "currency",
        F.col("currency").eqNullSafe(HOME_CURRENCY).alias("is_in_pln"),
        amount.alias("amount_pln"),
        F.col("exchange_rate_raw").alias("exchange_rate"),
        "description",
        "counterparty_name",
        "counterparty_nip",
        "invoice_number",
        "accounting_period",
        "entered_by",
        F.col("entered_at_raw").alias("entered_at"),
    )
