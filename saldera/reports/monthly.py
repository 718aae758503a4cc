"""A compact ledger pre-aggregation shared by the profit and loss report and the VAT summary."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldera.conventions import (
    EXPORT_VAT_ACCOUNT,
    INPUT_VAT_ACCOUNT,
    OUTPUT_VAT_ACCOUNT,
)


def monthly_postings(lines: DataFrame) -> DataFrame:
    """Aggregate lines by the dimensions the two reports use, preserving column names and adding ``line_count``.

    Non-VAT debit and credit accounts are truncated to their first character, which is all the reports need.
    """

    def truncate_account(account_col: str) -> Column:
        is_vat = F.col(account_col).isin(
            INPUT_VAT_ACCOUNT, OUTPUT_VAT_ACCOUNT, EXPORT_VAT_ACCOUNT
        )
        return (
            F.when(is_vat, F.col(account_col))
            .otherwise(F.substring(account_col, 1, 1))
            .alias(account_col)
        )

    account_cols = (
        "debit_account_parent",
        truncate_account("debit_account"),
        truncate_account("credit_account"),
    )
    postings = lines.groupBy("posting_month_num", "document_type", *account_cols)
    return postings.agg(
        F.sum("amount_pln").alias("amount_pln"), F.count("*").alias("line_count")
    )
