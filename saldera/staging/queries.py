"""Named staging jobs that run on the input tables."""

from pyspark.sql import DataFrame, SparkSession

from saldera.sources.tables import Source, read_table
from saldera.staging import coverage
from saldera.staging.inputs import define_staging_view, read_lines, read_staged
from saldera.staging.ledger import STAGING
from saldera.storage.warehouse import Warehouse


def stage_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the view of categorised journal lines used by reports and checks.

    Lines without a PLN amount are excluded. Every other line appears once per chart entry for its debit account's
    parent, or once with nulls if there is no match. Registers the temporary view ``stage_ledger`` and, if ``source``
    is a warehouse, also persists the view there.
    """
    if isinstance(source, Warehouse):
        define_staging_view(source)
    staged_df = read_staged(spark, source).drop("document_type")
    staged_df.createOrReplaceTempView(STAGING)
    return staged_df


def account_mapping(spark: SparkSession, source: Source) -> DataFrame:
    """Report how each account in use maps to the chart of accounts.

    Accounts missing from the chart are excluded from profit and loss, and accounts listed twice are double counted.
    """
    return coverage.account_mapping(
        read_lines(spark, source), read_table(spark, source, "chart_of_accounts")
    )


def document_category_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Count lines, documents, corrections and foreign-currency lines by month and document category.

    A month that differs sharply from adjacent months suggests a missing or duplicated export.
    """
    return coverage.document_category_totals(read_lines(spark, source))
