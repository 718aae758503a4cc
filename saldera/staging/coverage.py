"""Staging coverage metrics: volumes per document category and account mapping to the chart of accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldera.functions.accounts import parent_account
from saldera.functions.money import total
from saldera.functions.periods import YEAR_AND_MONTH
from saldera.operators.joins import broadcast_if_small


def chart_codes(chart: DataFrame) -> DataFrame:
    """Deduplicate the chart by ``account_code``, keeping the maximum entry and the row count as ``chart_rows``."""
    max_entry = F.max(F.struct("account_category", "account_type", "account_name"))
    codes_df = chart.groupBy("account_code").agg(
        F.count("*").alias("chart_rows"), max_entry.alias("entry")
    )
    return broadcast_if_small(codes_df.select("account_code", "chart_rows", "entry.*"))


def account_mapping(lines_df: DataFrame, chart: DataFrame) -> DataFrame:
    """Return each account in use with its parent and whether that parent has zero, one or multiple chart entries."""
    sides_df = lines_df.unpivot(
        [], ["debit_account", "credit_account"], "side", "account"
    )
    usage_df = sides_df.groupBy("account").agg(
        F.count_if(F.col("side") == "debit_account").alias("debit_lines"),
        F.count_if(F.col("side") == "credit_account").alias("credit_lines"),
    )
    accounts_df = usage_df.withColumn(
        "parent_account", parent_account(F.col("account"))
    )
    chart_rows = F.coalesce("chart_rows", F.lit(0))
    status = (
        F.when(F.col("account") == "", "blank")
        .when(F.col("parent_account").isNull(), "no_parent")
        .when(chart_rows == 0, "not_in_chart")
        .when(chart_rows > 1, "ambiguous")
        .otherwise("mapped")
    )
    return accounts_df.join(
        chart_codes(chart), F.col("parent_account") == F.col("account_code"), "left"
    ).select(
        "account",
        "parent_account",
        F.substring("account", 1, 1).alias("account_group"),
        chart_rows.alias("chart_rows"),
        status.alias("status"),
        "debit_lines",
        "credit_lines",
    )


def document_category_totals(lines_df: DataFrame) -> DataFrame:
    """Aggregate lines, documents and amounts by month and category, with correction and foreign-currency subtotals."""
    return lines_df.groupBy(*YEAR_AND_MONTH, "document_category").agg(
        F.count("*").alias("line_count"),
        F.count_distinct("document_number").alias("document_count"),
        total("amount_pln").alias("total_pln"),
        F.count_if("is_correction").alias("correction_lines"),
        total("amount_pln", F.col("is_correction")).alias("correction_pln"),
        F.count_if(~F.col("is_in_pln")).alias("foreign_lines"),
    )
