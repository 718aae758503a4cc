"""Working capital reports: days outstanding and netting of receivables against payables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldera.functions.money import or_zero, total
from saldera.functions.periods import month_start
from saldera.functions.tax_ids import normalize_tax_id
from saldera.operators.calendar import fill_months
from saldera.reports.aging import customer_movements
from saldera.reports.payables import supplier_lines
from saldera.staging.ledger import filter_dated


def working_capital_days(lines: DataFrame, trailing_months: int = 3) -> DataFrame:
    """Calculate month-end receivables, payables, days sales outstanding (DSO) and days payables outstanding (DPO).

    DSO and DPO use gross sales and purchases over the last ``trailing_months``, and are null if nothing was invoiced.
    """
    month = month_start("posting_date").alias("month")
    is_invoice = F.col("is_invoice")
    customer_totals = (
        customer_movements(filter_dated(lines))
        .groupBy(month)
        .agg(
            total("amount", is_invoice).alias("sales"),
            total("amount").alias("receivables"),
        )
    )
    signed_amount = F.when(is_invoice, F.col("amount_pln")).otherwise(
        -F.col("amount_pln")
    )
    supplier_totals = (
        supplier_lines(filter_dated(lines))
        .groupBy(month)
        .agg(
            total(signed_amount, is_invoice).alias("purchases"),
            total(signed_amount).alias("payables"),
        )
    )
    month_window = Window.orderBy("month")
    trailing_window = month_window.rowsBetween(1 - trailing_months, 0)
    balances = fill_months(
        customer_totals.join(supplier_totals, "month", "full"), "month"
    ).withColumns(
        {
            name: or_zero(F.sum(name).over(month_window))
            for name in ("receivables", "payables")
        }
    )

    def days_outstanding(balance_col: str, turnover_col: str) -> Column:
        days = F.datediff(F.last_day("month"), F.min("month").over(trailing_window)) + 1
        invoiced = F.sum(turnover_col).over(trailing_window).cast("double")
        return F.when(invoiced > 0, F.col(balance_col).cast("double") / invoiced * days)

    return balances.select(
        F.last_day("month").alias("month_end"),
        "receivables",
        "payables",
        days_outstanding("receivables", "sales").alias("days_sales_outstanding"),
        days_outstanding("payables", "purchases").alias("days_payables_outstanding"),
    )


def netting_candidates(lines: DataFrame) -> DataFrame:
    """Find counterparties with both receivable and payable balances, and calculate the nettable amount.

    Balances are computed per account and include undated lines. Each account is assigned its most frequent normalized
    tax id, with ties broken by the lowest id.
    """
    amount = F.col("amount_pln")
    is_customer = F.col("is_customer")
    tax_id = F.col("normal_id")
    receivables = customer_movements(lines, "counterparty_nip").select(
        F.lit(True), "customer", "counterparty_nip", "amount"
    )
    signed_amount = F.when(F.col("is_invoice"), amount).otherwise(-amount)
    payables = supplier_lines(lines).select(
        F.lit(False), "supplier_account", "counterparty_nip", signed_amount
    )
    most_frequent_id = F.min(F.when(tax_id != "", F.struct(-F.col("lines"), tax_id)))[
        "normal_id"
    ]
    counterparties = (
        receivables.union(payables)
        .toDF("is_customer", "account", "written_id", "amount")
        .groupBy(
            is_customer,
            "account",
            normalize_tax_id(F.col("written_id")).alias("normal_id"),
        )
        .agg(total("amount").alias("amount"), F.count("*").alias("lines"))
        .groupBy(is_customer, "account")
        .agg(most_frequent_id.alias("normal_id"), total("amount").alias("balance"))
        .groupBy(tax_id)
        .agg(
            total("balance", is_customer).alias("receivable"),
            total("balance", ~is_customer).alias("payable"),
        )
    )
    nettable = F.when(tax_id.isNotNull(), F.least("receivable", "payable"))
    return counterparties.withColumn("nettable", nettable).filter(F.col("nettable") > 0)
