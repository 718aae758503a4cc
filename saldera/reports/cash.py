"""Cash position and cash flow reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldera.functions.accounts import is_cash, main_account
from saldera.functions.money import or_zero, total
from saldera.functions.periods import YEAR_AND_MONTH
from saldera.operators.calendar import fill_missing_days
from saldera.reports.general_ledger import turnover
from saldera.reports.profit_and_loss import is_cash_movement
from saldera.staging.ledger import explode_account_sides, filter_dated


def cash_sides(lines: DataFrame) -> DataFrame:
    """Return the cash-account sides of dated lines. A transfer between two cash accounts yields both sides."""
    return explode_account_sides(
        filter_dated(lines).filter(is_cash_movement()), "posting_date"
    ).filter(is_cash(F.col("account")))


def daily_cash_position(lines: DataFrame) -> DataFrame:
    """Compute daily flows, balance and rolling 30-day minimum balance per cash account.

    Each account's rows run from its first posting to the latest posting on any cash account.
    """
    sides = cash_sides(lines)
    flows = sides.groupBy("account", F.col("posting_date").alias("balance_date")).agg(
        *turnover("inflow", "outflow")
    )
    filled_flows = fill_missing_days(
        flows,
        "balance_date",
        ["account"],
        until=sides.agg(F.max("posting_date")).scalar(),
    )
    account_window = Window.partitionBy("account").orderBy("balance_date")
    balances = filled_flows.withColumn(
        "balance",
        or_zero(F.sum(F.col("inflow") - F.col("outflow")).over(account_window)),
    )
    return balances.withColumn(
        "lowest_30d", F.min("balance").over(account_window.rowsBetween(-29, 0))
    )


def cash_flow_by_counter_account(lines: DataFrame) -> DataFrame:
    """Aggregate monthly inflows and outflows by main counter account, excluding transfers between cash accounts."""
    debit = F.col("debit_account")
    credit = F.col("credit_account")
    is_inflow = is_cash(debit)
    inflow = total("amount_pln", is_inflow)
    outflow = total("amount_pln", ~is_inflow)
    return (
        filter_dated(lines)
        .filter(is_cash_movement() & (is_inflow != is_cash(credit)))
        .groupBy(
            *YEAR_AND_MONTH,
            main_account(F.when(is_inflow, credit).otherwise(debit)).alias(
                "counter_account"
            )
        )
        .agg(
            inflow.alias("inflow"),
            outflow.alias("outflow"),
            or_zero(inflow - outflow).alias("net_flow"),
            F.count("*").alias("line_count"),
        )
    )
