"""Budget versus actual cost."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldera.functions.money import or_zero, total
from saldera.functions.periods import YEAR_AND_MONTH
from saldera.operators.joins import broadcast_if_small
from saldera.reports.profit_and_loss import COST, pl_lines
from saldera.staging.ledger import attach_chart, filter_dated


def budget_variance(lines: DataFrame, chart: DataFrame, budget: DataFrame) -> DataFrame:
    """Compare actual and budgeted cost for each month and cost account that has either, with year-to-date variance.

    A budget line is included only if it has a year, a valid month and an amount, and its chart category is cost.
    """
    key_cols = [*YEAR_AND_MONTH, "account_code"]
    is_cost = F.col("account_category") == COST
    actuals = (
        attach_chart(filter_dated(pl_lines(lines)), chart)
        .filter(is_cost)
        .select(*key_cols, F.col("amount_pln").alias("actual"))
    )
    planned = (
        budget.join(
            broadcast_if_small(chart.filter(is_cost)), "account_code", "left_semi"
        )
        .filter(F.col("budget_month").between(1, 12))
        .select("budget_year", "budget_month", "account_code", "amount_pln")
        .dropna()
        .toDF(*key_cols, "planned")
    )
    monthly = (
        actuals.unionByName(planned, allowMissingColumns=True)
        .groupBy(*key_cols)
        .agg(
            total("actual").alias("actual_pln"),
            total("planned").alias("budget_pln"),
            F.count("planned").alias("budget_lines"),
        )
    )
    budget_amount = F.col("budget_pln")
    variance = or_zero(F.col("actual_pln") - budget_amount)
    ytd_window = Window.partitionBy("account_code", "posting_year").orderBy(
        "posting_month_num"
    )
    return monthly.select(
        *key_cols,
        "actual_pln",
        "budget_pln",
        variance.alias("variance_pln"),
        F.when(
            budget_amount > 0, variance.cast("double") / budget_amount.cast("double")
        ).alias("variance_share"),
        or_zero(F.sum(variance).over(ytd_window)).alias("variance_ytd"),
        F.when(F.col("budget_lines") == 0, "unbudgeted")
        .when(variance > 0, "over")
        .otherwise("within")
        .alias("status"),
    )
