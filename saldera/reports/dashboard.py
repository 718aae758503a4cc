"""A compact star schema that lets dashboards avoid scanning journal lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldera.functions.periods import month_label
from saldera.staging.coverage import chart_codes
from saldera.storage.warehouse import Warehouse

DAILY_FACTS = "dashboard.daily_facts"
ACCOUNTS = "dashboard.accounts"
CALENDAR = "dashboard.calendar"

_ACCOUNT_SIDES = ["debit_account_parent", "credit_account_parent"]


class LookupIntegrityError(RuntimeError):
    """Raised when a date or account in the fact table has a missing or duplicate lookup row."""


def daily_facts(lines: DataFrame) -> DataFrame:
    """Aggregate line counts and amounts by day, document category, debit and credit parent account, and currency."""
    return lines.groupBy(
        "posting_date", "document_category", *_ACCOUNT_SIDES, "currency"
    ).agg(
        F.count("*").alias("line_count"),
        F.sum("amount_pln").alias("amount_pln"),
        F.sum("amount_original").alias("amount_original"),
    )


def account_lookup(facts: DataFrame, chart: DataFrame) -> DataFrame:
    """Build the account dimension: one row per parent account in the facts, with chart attributes where available."""
    return (
        _distinct_accounts(facts)
        .join(chart_codes(chart), "account_code", "left")
        .select(*chart.columns)
    )


def calendar_lookup(facts: DataFrame) -> DataFrame:
    """Build the date dimension: one row per day from the first to the last posting date."""
    date_range = facts.agg(
        F.sequence(F.min("posting_date"), F.max("posting_date")).alias("days")
    )
    return date_range.select(F.explode("days").alias("day")).withColumns(
        {
            "year": F.year("day"),
            "quarter": F.quarter("day"),
            "month_num": F.month("day"),
            "month": month_label("day"),
            "iso_weekday": F.weekday("day") + 1,
            "is_month_end": F.col("day") == F.last_day("day"),
        }
    )


def validate_lookups(
    facts: DataFrame, accounts: DataFrame, calendar: DataFrame
) -> None:
    """Raise unless every non-null date and account in the fact table matches exactly one lookup row."""

    def select_keys(df: DataFrame, key_col: str, lookup_name: str) -> DataFrame:
        return df.select(
            F.lit(lookup_name).alias("lookup"),
            F.col(key_col).cast("string").alias("key"),
        ).dropna()

    fact_keys = select_keys(_distinct_accounts(facts), "account_code", ACCOUNTS).union(
        select_keys(facts, "posting_date", CALENDAR).distinct()
    )
    lookup_keys = select_keys(accounts, "account_code", ACCOUNTS).union(
        select_keys(calendar, "day", CALENDAR)
    )
    unique_keys = (
        lookup_keys.groupBy("lookup", "key").count().filter(F.col("count") == 1)
    )
    if violation := fact_keys.join(unique_keys, ["lookup", "key"], "left_anti").first():
        raise LookupIntegrityError(
            f"{violation.lookup} does not have exactly one row for {violation.key!r}"
        )


def publish_dashboard(
    warehouse: Warehouse, lines: DataFrame, chart: DataFrame
) -> DataFrame:
    """Overwrite the fact table and both lookups, validate referential integrity, and return the stored facts."""
    facts = warehouse.replace(DAILY_FACTS, daily_facts(lines))
    accounts = warehouse.replace(ACCOUNTS, account_lookup(facts, chart))
    calendar = warehouse.replace(CALENDAR, calendar_lookup(facts))
    validate_lookups(facts, accounts, calendar)
    return facts


def _distinct_accounts(facts: DataFrame) -> DataFrame:
    return (
        facts.select(F.explode(F.array(*_ACCOUNT_SIDES)).alias("account_code"))
        .dropna()
        .distinct()
    )
