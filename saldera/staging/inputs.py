"""Read journal lines and the staged ledger from the input tables."""

from pyspark.sql import DataFrame, SparkSession

from saldera.sources.tables import Source, raw_table, read_table
from saldera.staging.ledger import (
    STAGING,
    attach_chart,
    classify,
    journal_lines,
    staging_query,
)
from saldera.storage.warehouse import Warehouse

STAGING_VIEW = f"staging.{STAGING}"


def read_classified_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Read and classify all raw ledger rows, including those whose amount could not be parsed."""
    return classify(read_table(spark, source, "raw_ledger"))


def read_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Read the journal lines from the raw ledger."""
    return journal_lines(read_table(spark, source, "raw_ledger"))


def read_staged(spark: SparkSession, source: Source) -> DataFrame:
    """Read the journal lines and join them to the chart of accounts."""
    return attach_chart(
        read_lines(spark, source), read_table(spark, source, "chart_of_accounts")
    )


def define_staging_view(warehouse: Warehouse) -> None:
    """Define the staged ledger as a persistent view that reflects later changes to the raw table and the chart."""
    input_tables = {
        "raw": raw_table("raw_ledger"),
        "chart": raw_table("chart_of_accounts"),
    }
    warehouse.define_view(STAGING_VIEW, staging_query(warehouse.spark), **input_tables)
