"""Named report jobs that run on the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldera.reports import (
    aging,
    allocation,
    budget,
    cash,
    currencies,
    dashboard,
    general_ledger,
    matching,
    payables,
    profit_and_loss,
    vat,
    working_capital,
)
from saldera.sources.tables import Source, read_table, get_target_warehouse
from saldera.staging.inputs import read_lines, read_staged


def pl_by_period(spark: SparkSession, source: Source) -> DataFrame:
    """Rebuild the profit and loss (P&L) table.

    Returns one row per month number, sorted, with revenue and cost rounded to the grosz. Months are aggregated across
    years, and undated lines sort last under a null month.
    """
    report = profit_and_loss.pl_by_period(read_staged(spark, source))
    stored = get_target_warehouse(spark, source).replace("reports.pl_by_period", report)
    return stored.orderBy(F.asc_nulls_last("posting_month_num"))


def accounts_payable(spark: SparkSession, source: Source) -> DataFrame:
    """Rebuild the table of purchase invoice lines with their payments and days to payment.

    The supplier account is the only join key, so each line is repeated for every payment to its supplier.
    """
    report = payables.accounts_payable(read_lines(spark, source))
    return get_target_warehouse(spark, source).replace(
        "reports.accounts_payable", report
    )


def vat_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Rebuild the VAT summary table.

    Returns one row per month number and VAT category (purchases, domestic sales or zero-rated exports). Months are
    aggregated across years.
    """
    return get_target_warehouse(spark, source).replace(
        "reports.vat_summary", vat.vat_summary(read_lines(spark, source))
    )


def pl_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate the P&L input lines by month number and account category.

    Also includes lines that the statement excludes, such as those with no match in the chart of accounts.
    """
    return profit_and_loss.pl_by_category(read_staged(spark, source))


def pl_year_to_date(spark: SparkSession, source: Source) -> DataFrame:
    """Return profit per calendar month with year-to-date, trailing twelve-month and prior-year figures.

    Months without postings are zero-filled, so comparisons always cover periods of equal length.
    """
    return profit_and_loss.pl_year_to_date(read_staged(spark, source))


def pl_drilldown(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up revenue and cost at every level, from a single account and month to the grand total.

    Dashboards can drill down by filtering on the level. Columns below a row's grain are null.
    """
    return profit_and_loss.pl_drilldown(read_staged(spark, source))


def pl_as_of_close(spark: SparkSession, source: Source) -> DataFrame:
    """Calculate the impact of post-close entries on each month's profit.

    A month closes at the end of the fifth day of the next month. Large late amounts mean that the initial report was
    misleading.
    """
    return profit_and_loss.pl_as_of_close(read_staged(spark, source))


def pl_by_dated_chart(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly revenue and cost using point-in-time account categories.

    Reclassifying an account does not restate the months before the change.
    """
    chart, edits = (
        read_table(spark, source, name) for name in ("chart_of_accounts", "chart_edits")
    )
    return profit_and_loss.pl_by_dated_chart(read_lines(spark, source), chart, edits)


def reconcile_ledger_to_pl(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each raw line as revenue or cost, or by the first reason it is excluded from the P&L.

    Returns one row per month and outcome. The counts sum to the ledger's row count, confirming that no lines were lost.
    """
    raw_ledger, chart = (
        read_table(spark, source, name) for name in ("raw_ledger", "chart_of_accounts")
    )
    return profit_and_loss.reconcile_ledger_to_pl(raw_ledger, chart)


def vat_register(spark: SparkSession, source: Source) -> DataFrame:
    """Itemise VAT by document, date and category, with invoice number and tax id.

    This is the supporting detail for the tax return and reconciles to ``vat_summary``.
    """
    return vat.vat_register(read_lines(spark, source))


def vat_settlement(spark: SparkSession, source: Source) -> DataFrame:
    """Calculate the VAT payable for each calendar month.

    Input VAT in excess of output VAT is carried forward rather than refunded.
    """
    return vat.vat_settlement(read_lines(spark, source))


def zero_rated_sales(spark: SparkSession, source: Source) -> DataFrame:
    """List export sales per month and customer tax id.

    Zero-rating requires a foreign tax id, so any other ``id_status`` indicates a potential VAT liability.
    """
    return vat.zero_rated_sales(read_lines(spark, source))


def unpaid_input_vat(spark: SparkSession, source: Source) -> DataFrame:
    """Calculate the deducted input VAT that must be repaid on overdue purchase invoices.

    Returns one row per invoice not paid in full within 120 days, with the VAT on the unpaid portion.
    """
    return vat.unpaid_input_vat(read_lines(spark, source))


def payables_by_supplier(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate invoices, payments and balance per supplier.

    Unlike ``accounts_payable``, this counts each line once, so the result is safe to sum.
    """
    return payables.payables_by_supplier(read_lines(spark, source))


def payables_by_reference(spark: SparkSession, source: Source) -> DataFrame:
    """Report whether, and how soon, each purchase invoice was referenced by a payment.

    A payment can reference multiple invoices, in its invoice number field or anywhere in its description.
    """
    return payables.payables_by_reference(read_lines(spark, source))


def payables_oldest_first(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate payments and cancellations to each supplier's invoices, oldest first (FIFO).

    Returns one row per invoice-payment allocation. No invoice references are required, so all payments are covered.
    """
    return allocation.payables_oldest_first(read_lines(spark, source))


def match_payments_by_amount(spark: SparkSession, source: Source) -> DataFrame:
    """Match each supplier payment to up to three recent invoices that sum to its exact amount.

    Returns one row per payment. Invoices are listed only when the smallest matching combination is unique.
    """
    return matching.match_payments_by_amount(read_lines(spark, source))


def payables_aging(spark: SparkSession, source: Source) -> DataFrame:
    """Group each supplier's outstanding balance into 30-day aging buckets.

    Payments settle the oldest invoices first. Fully settled suppliers are excluded, and overpaid suppliers are
    included.
    """
    return aging.payables_aging(read_lines(spark, source))


def receivables_month_end_aging(spark: SparkSession, source: Source) -> DataFrame:
    """Compute receivables aging at each month end.

    Each snapshot uses only lines posted by that date, so the share of old debt can be tracked over time.
    """
    return aging.receivables_month_end_aging(read_lines(spark, source))


def doubtful_debt_allowance(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate uncollectible receivables per customer.

    Returns one row per customer and aging bucket at the last month end. The open amount is multiplied by the historical
    loss rate: the share of receivables of that age still unpaid a year later, or null if there is too little history.
    """
    return aging.doubtful_debt_allowance(read_lines(spark, source))


def budget_variance(spark: SparkSession, source: Source) -> DataFrame:
    """Compare actual cost with the budget per month and account.

    ``status`` is over, within or unbudgeted, and ``variance_ytd`` is the year-to-date variance.
    """
    chart, budget_lines = (
        read_table(spark, source, name) for name in ("chart_of_accounts", "budget")
    )
    return budget.budget_variance(read_lines(spark, source), chart, budget_lines)


def working_capital_days(spark: SparkSession, source: Source) -> DataFrame:
    """Calculate days sales outstanding (DSO) and days payables outstanding (DPO) at each month end.

    The difference is the number of days for which the company finances its own trade.
    """
    return working_capital.working_capital_days(read_lines(spark, source))


def netting_candidates(spark: SparkSession, source: Source) -> DataFrame:
    """Find counterparties whose receivable and payable balances can be netted.

    Returns one row per tax id with the nettable amount.
    """
    return working_capital.netting_candidates(read_lines(spark, source))


def trial_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Build the monthly trial balance used for the period close.

    Returns one row per account and active month, with opening balance, debit and credit turnover and closing balance.
    """
    return general_ledger.trial_balance(read_lines(spark, source))


def account_statement(spark: SparkSession, source: Source) -> DataFrame:
    """Number each account's documents in date order and compute the running balance.

    This is the supporting detail for the trial balance, and is sent to counterparties for balance confirmation.
    """
    return general_ledger.account_statement(read_lines(spark, source))


def account_tree_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up annual turnover by account number prefix.

    For example, ``210`` covers all suppliers, and longer prefixes drill down to a single supplier.
    """
    return general_ledger.account_tree_totals(read_lines(spark, source))


def year_end_balances(spark: SparkSession, source: Source) -> DataFrame:
    """Sum year-end debit and credit balances per account category and type.

    These are balance sheet line items, so debit and credit balances must not be netted.
    """
    return general_ledger.year_end_balances(
        read_lines(spark, source), read_table(spark, source, "chart_of_accounts")
    )


def daily_cash_position(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the daily balance of each cash and bank account, including days without activity.

    The rolling 30-day minimum balance shows how much cash went unused.
    """
    return cash.daily_cash_position(read_lines(spark, source))


def cash_flow_by_counter_account(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate monthly cash flow by top-level counter account.

    Internal transfers are excluded, so each month's rows sum to its net change in cash.
    """
    return cash.cash_flow_by_counter_account(read_lines(spark, source))


def fx_revaluation(spark: SparkSession, source: Source) -> DataFrame:
    """Revalue open foreign-currency balances at the latest exchange rate in the ledger.

    Returns one row per account and currency. ``difference`` is the unrealised gain or loss to post at period close.
    """
    return currencies.fx_revaluation(read_lines(spark, source))


def realised_fx_differences(spark: SparkSession, source: Source) -> DataFrame:
    """Sum the FX gains and losses realised between posting and paying foreign-currency invoices.

    Returns one row per payment month and currency. Only payments that reference exactly one invoice are evaluated.
    """
    return currencies.realised_fx_differences(read_lines(spark, source))


def dashboard_tables(spark: SparkSession, source: Source) -> DataFrame:
    """Rebuild the dashboard star schema and return its daily fact table.

    Validates that each fact matches exactly one row in the account and calendar dimensions, so joins preserve totals.
    """
    chart = read_table(spark, source, "chart_of_accounts")
    return dashboard.publish_dashboard(
        get_target_warehouse(spark, source), read_lines(spark, source), chart
    )
