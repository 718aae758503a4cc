"""General ledger reports: trial balance, account statements, account tree rollups and year-end balances."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldera.functions.accounts import account_ancestry, parent_account
from saldera.functions.money import or_zero, total
from saldera.functions.periods import YEAR_AND_MONTH
from saldera.operators.hot_keys import detect_hot_keys
from saldera.operators.ordered import OrderedGroups
from saldera.schemas import TOTAL
from saldera.staging.coverage import chart_codes
from saldera.staging.ledger import explode_account_sides, filter_dated


def turnover(debit_alias: str, credit_alias: str) -> list[Column]:
    """Build aggregate expressions that sum debits and credits over account sides, using the given aliases."""
    is_debit = F.col("is_debit")
    return [
        total("amount_pln", is_debit).alias(debit_alias),
        total("amount_pln", ~is_debit).alias(credit_alias),
    ]


def side_totals(amount_col: str = "amount_pln") -> list[Column]:
    """Build ``total_debit`` and ``total_credit`` aggregates, each summing the lines with an account on that side."""
    return [
        total(amount_col, F.col(f"{side}_account") != "").alias(f"total_{side}")
        for side in ("debit", "credit")
    ]


def account_balances(lines: DataFrame) -> DataFrame:
    """Compute all-time totals per account, including undated lines."""
    debit_total, credit_total = turnover("debit_total", "credit_total")
    return (
        explode_account_sides(lines, "posting_date")
        .groupBy("account")
        .agg(
            debit_total,
            credit_total,
            or_zero(debit_total - credit_total).alias("balance"),
            F.count("*").alias("posting_count"),
            F.max("posting_date").alias("last_posting_date"),
        )
    )


def trial_balance(lines: DataFrame) -> DataFrame:
    """Compute each account's opening balance, turnover and closing balance for every month in which it has postings."""
    key_cols = ["account", *YEAR_AND_MONTH]
    sides = explode_account_sides(filter_dated(lines), *YEAR_AND_MONTH)
    monthly = sides.groupBy(*key_cols).agg(
        *turnover("debit_turnover", "credit_turnover")
    )
    movement = F.col("debit_turnover") - F.col("credit_turnover")
    closing_balance = F.sum(movement).over(
        Window.partitionBy("account").orderBy(*YEAR_AND_MONTH)
    )
    return monthly.withColumn("closing_balance", closing_balance.cast(TOTAL)).select(
        *key_cols,
        (F.col("closing_balance") - movement).cast(TOTAL).alias("opening_balance"),
        "debit_turnover",
        "credit_turnover",
        "closing_balance",
    )


def account_statement(lines: DataFrame) -> DataFrame:
    """Return each account's documents with an entry number and running balance, in date and document number order."""
    order_cols = ["posting_date", "document_number"]
    sides = explode_account_sides(filter_dated(lines), *order_cols)
    entries = sides.groupBy("account", *order_cols).agg(*turnover("debit", "credit"))
    running_totals = OrderedGroups(
        entries, ["account"], order_cols, detect_hot_keys(sides, ["account"])
    ).running_totals(entry_no=F.lit(1), balance=F.col("debit") - F.col("credit"))
    return running_totals.select(
        "account",
        *order_cols,
        "entry_no",
        "debit",
        "credit",
        F.col("balance").cast(TOTAL),
    )


def account_tree_totals(lines: DataFrame) -> DataFrame:
    """Roll up yearly turnover to every node of the account tree, from main accounts down to analytical sub-accounts."""
    turnover_cols = ["debit_turnover", "credit_turnover"]
    accounts = (
        explode_account_sides(filter_dated(lines), "posting_year")
        .groupBy("posting_year", "account")
        .agg(*turnover(*turnover_cols))
    )
    return (
        accounts.select(
            "*", F.posexplode(account_ancestry(F.col("account"))).alias("level", "node")
        )
        .groupBy("posting_year", "node", (F.col("level") + 1).alias("depth"))
        .agg(
            *(total(name).alias(name) for name in turnover_cols),
            F.count("*").alias("account_count"),
        )
    )


def year_end_balances(lines: DataFrame, chart: DataFrame) -> DataFrame:
    """Compute year-end balances by chart category and type, as input for a balance sheet.

    Debit and credit balances of sub-accounts are summed separately, because one customer's overpayment must not offset
    another's debt. Revenue and cost accumulate across years as retained earnings. Accounts missing from the chart have
    a null category and type.
    """
    sides = explode_account_sides(filter_dated(lines), "posting_year")
    amount = F.col("amount_pln")
    movement = F.sum(F.when(F.col("is_debit"), amount).otherwise(-amount))
    account_window = Window.partitionBy("account").orderBy("posting_year")
    balance = F.col("balance")
    last_year = filter_dated(lines).agg(F.max("posting_year")).scalar()
    balances = (
        sides.groupBy("account", "posting_year")
        .agg(movement.alias("movement"))
        .withColumns(
            {
                "balance": F.sum("movement").over(account_window),
                "next_year": F.lead("posting_year").over(account_window),
            }
        )
        .filter(balance != 0)
        .withColumn("held_until", F.coalesce(F.col("next_year") - 1, last_year))
        .withColumn("posting_year", F.explode(F.sequence("posting_year", "held_until")))
    )
    return (
        balances.join(
            chart_codes(chart),
            parent_account(F.col("account")) == F.col("account_code"),
            "left",
        )
        .groupBy("posting_year", "account_category", "account_type")
        .agg(
            total(balance, balance > 0).alias("debit_balances"),
            total(-balance, balance < 0).alias("credit_balances"),
            F.count("*").alias("open_accounts"),
        )
    )
