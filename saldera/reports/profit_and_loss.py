"""Profit and loss (P&L). Revenue and cost are both determined by the chart category of a line's debit account."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldera.conventions import BANK, CREDIT_NOTE, DOCUMENT_CATEGORIES, PURCHASE, SALE
from saldera.functions.accounts import is_cash
from saldera.functions.money import or_zero, round_to_grosz, total
from saldera.functions.periods import YEAR_AND_MONTH, month_start, year_and_month
from saldera.operators.calendar import fill_months
from saldera.operators.joins import broadcast_if_small
from saldera.staging.coverage import chart_codes
from saldera.staging.ledger import classify, filter_dated

REVENUE = "revenue"
COST = "cost"
# Document types included in P&L. Journal entries, and therefore payroll, are excluded.
REPORTED_TYPES = (PURCHASE, SALE, BANK, CREDIT_NOTE)


def is_reported_type(lines: DataFrame) -> Column:
    """Return whether a line's document type is included in P&L.

    Uses ``document_type`` when available, because only that predicate is pushed down to the Parquet scan.
    """
    if "document_type" in lines.columns:
        return F.col("document_type").isin(*REPORTED_TYPES)
    return F.col("document_category").isin(
        *(DOCUMENT_CATEGORIES[code] for code in REPORTED_TYPES)
    )


def is_cash_movement() -> Column:
    """Return whether either side of a line is a cash account."""
    return is_cash(F.col("debit_account")) | is_cash(F.col("credit_account"))


def pl_lines(lines: DataFrame) -> DataFrame:
    """Filter staged or unstaged lines to the P&L scope: reported document types, excluding cash movements.

    VAT lines are retained but do not affect profit, because their category is neither revenue nor cost.
    """
    return lines.filter(is_reported_type(lines) & ~is_cash_movement())


def category_total(category: str, condition: Column | None = None) -> Column:
    """Build an aggregate expression for the unrounded total of one chart category, optionally filtered."""
    in_category = F.col("account_category") == category
    return total(
        "amount_pln", in_category if condition is None else in_category & condition
    )


def revenue_and_cost() -> list[Column]:
    """Build aggregate expressions for unrounded ``revenue`` and ``cost``."""
    return [category_total(category).alias(category) for category in (REVENUE, COST)]


def revenue_and_cost_lines(staged: DataFrame) -> DataFrame:
    """Return dated P&L lines in the revenue or cost category."""
    return filter_dated(pl_lines(staged)).filter(
        F.col("account_category").isin(REVENUE, COST)
    )


def rounded_statement(staged: DataFrame, *period_cols: str) -> DataFrame:
    """Compute revenue and cost per period, each rounded once, and the difference of the rounded totals."""
    revenue = round_to_grosz(F.col(REVENUE), 18)
    cost = round_to_grosz(F.col(COST), 18)
    totals = pl_lines(staged).groupBy(*period_cols).agg(*revenue_and_cost())
    return totals.select(
        *period_cols,
        revenue.alias("total_revenue"),
        cost.alias("total_cost"),
        round_to_grosz(revenue - cost, 18).alias("revenue_minus_cost"),
    )


def pl_by_period(staged: DataFrame) -> DataFrame:
    """Compute the P&L statement per month number, combining all years. Undated lines have a null month."""
    return rounded_statement(staged, "posting_month_num")


def pl_by_category(staged: DataFrame) -> DataFrame:
    """Compute the totals behind :func:`pl_by_period` for every chart category. ``document_count`` counts lines."""
    return (
        pl_lines(staged)
        .groupBy("posting_month_num", "account_category")
        .agg(
            round_to_grosz(F.sum("amount_pln"), 18).alias("total_pln"),
            F.count("*").alias("document_count"),
        )
    )


def pl_year_to_date(staged: DataFrame) -> DataFrame:
    """Compute each calendar month's profit with its year-to-date, trailing twelve months and prior-year figures."""
    monthly = (
        filter_dated(pl_lines(staged))
        .groupBy(month_start("posting_date").alias("month"))
        .agg(*revenue_and_cost())
    )
    months = fill_months(monthly, "month").withColumn(
        "profit", or_zero(F.col(REVENUE) - F.col(COST))
    )
    month_window = Window.orderBy("month")
    return months.select(
        *year_and_month("month"),
        REVENUE,
        COST,
        "profit",
        or_zero(F.sum("profit").over(month_window.partitionBy(F.year("month")))).alias(
            "profit_ytd"
        ),
        or_zero(F.sum("profit").over(month_window.rowsBetween(-11, 0))).alias(
            "profit_12m"
        ),
        F.lag("profit", 12).over(month_window).alias("profit_prior_year"),
    )


def pl_drilldown(staged: DataFrame) -> DataFrame:
    """Roll up revenue and cost by period (all time, year, quarter, month), each per category and per account.

    Columns outside a row's grouping set are null. Documents with the same signature (set of month and account pairs)
    contribute equally to the document count at every level, so they are counted per signature first. Only the few
    distinct signatures are then expanded to the eight grouping sets.
    """
    period_cols = ["posting_year", "posting_quarter", "posting_month_num"]
    account_cols = ["account_category", "account_code"]
    group_cols = [*period_cols, *account_cols]
    grouping_sets = [
        period_cols[:period_depth] + account_cols[:account_depth]
        for period_depth in range(4)
        for account_depth in (1, 2)
    ]
    lines = revenue_and_cost_lines(staged).withColumn(
        "posting_quarter", F.quarter("posting_date")
    )

    base_totals = lines.groupBy(*group_cols).agg(
        F.sum("amount_pln").alias("amount"), F.count("*").alias("lines")
    )
    rollup_totals = base_totals.groupingSets(grouping_sets, *group_cols).agg(
        F.sum("amount").alias("amount"), F.sum("lines").alias("lines")
    )

    signatures = lines.groupBy("document_number").agg(
        F.sort_array(F.collect_set(F.struct(*group_cols))).alias("cells")
    )
    signature_counts = signatures.groupBy("cells").count()
    signature_cols = ["footprint", "count"]
    document_counts = (
        signature_counts.select(
            F.sha2(F.to_json("cells"), 256).alias("footprint"),
            "count",
            F.inline("cells"),
        )
        .groupingSets(
            [[*grouping_set, *signature_cols] for grouping_set in grouping_sets],
            *group_cols,
            *signature_cols,
        )
        .agg(F.max("count").alias("documents"))
    )
    return (
        rollup_totals.unionByName(document_counts, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(
            total("amount").alias("total_pln"),
            F.sum("lines").alias("line_count"),
            F.sum("documents").alias("document_count"),
        )
    )


def pl_as_of_close(staged: DataFrame, closing_day: int = 5) -> DataFrame:
    """Compute each month's profit as of ``closing_day`` of the next month, its late entries and its final profit."""
    close_date = F.date_add(F.last_day("posting_date"), closing_day)
    is_late = F.coalesce(F.col("entered_at").cast("date") > close_date, F.lit(False))
    return (
        revenue_and_cost_lines(staged)
        .groupBy(*YEAR_AND_MONTH)
        .agg(
            or_zero(
                category_total(REVENUE, ~is_late) - category_total(COST, ~is_late)
            ).alias("profit_at_close"),
            category_total(REVENUE, is_late).alias("late_revenue"),
            category_total(COST, is_late).alias("late_cost"),
            or_zero(category_total(REVENUE) - category_total(COST)).alias(
                "profit_final"
            ),
            F.count_if(is_late).alias("late_lines"),
        )
    )


def pl_by_dated_chart(
    lines: DataFrame, chart: DataFrame, edits: DataFrame
) -> DataFrame:
    """Compute monthly revenue and cost using a point-in-time join to the chart of accounts.

    Each posting uses the latest edit effective on its date, falling back to the base chart.
    """
    daily = (
        filter_dated(pl_lines(lines))
        .groupBy("debit_account_parent", "posting_date")
        .agg(F.sum("amount_pln").alias("amount_pln"), F.count("*").alias("lines"))
    )
    # If an account has several edits on one day, all but the last get an empty validity interval and never match.
    valid_until = F.lead("valid_from").over(
        Window.partitionBy("account_code").orderBy("valid_from", "edit_id")
    )
    edit_intervals = edits.select(
        F.col("account_code").alias("edited_code"),
        F.col("account_category").alias("edited_category"),
        "valid_from",
        valid_until.alias("valid_until"),
    )
    code = F.col("debit_account_parent")
    posting_date = F.col("posting_date")
    is_edited = F.col("edited_code").isNotNull()
    is_effective = (posting_date >= F.col("valid_from")) & (
        F.col("valid_until").isNull() | (posting_date < F.col("valid_until"))
    )
    return (
        daily.join(
            broadcast_if_small(edit_intervals),
            (code == F.col("edited_code")) & is_effective,
            "left",
        )
        .join(
            broadcast_if_small(chart),
            (code == F.col("account_code")) & ~is_edited,
            "left",
        )
        .withColumn(
            "account_category", F.coalesce("edited_category", "account_category")
        )
        .groupBy(*year_and_month(posting_date))
        .agg(
            *revenue_and_cost(),
            F.sum(F.when(is_edited, F.col("lines")).otherwise(0)).alias("edited_lines"),
        )
    )


def reconcile_ledger_to_pl(raw: DataFrame, chart: DataFrame) -> DataFrame:
    """Classify every raw row as revenue, cost or its first exclusion reason, and aggregate by month and outcome."""
    category = F.col("account_category")
    outcome = (
        F.when(F.col("amount_pln").isNull(), "no_amount")
        .when(~is_reported_type(raw), "other_type")
        .when(is_cash_movement(), "cash")
        .when(F.col("debit_account_parent").isNull(), "no_parent")
        .when(F.col("chart_rows").isNull(), "not_in_chart")
        .when(F.col("chart_rows") > 1, "repeated_code")
        .when(category.isin(REVENUE, COST), category)
        .otherwise("other_category")
    )
    return (
        classify(raw)
        .join(
            chart_codes(chart),
            F.col("debit_account_parent") == F.col("account_code"),
            "left",
        )
        .groupBy(*YEAR_AND_MONTH, outcome.alias("outcome"))
        .agg(F.count("*").alias("line_count"), total("amount_pln").alias("total_pln"))
    )
