"""Named jobs that run counterparty queries on the input tables."""

from pyspark.sql import DataFrame, SparkSession

from saldera.counterparties import activity, master_data
from saldera.sources.tables import Source, read_table
from saldera.staging.inputs import read_lines


def counterparty_master(spark: SparkSession, source: Source) -> DataFrame:
    """Build one master record per tax id from the journal.

    Names are entered manually on every line, so the record uses the most frequent spelling and counts the variants.
    """
    return master_data.build_counterparty_master(
        read_table(spark, source, "raw_ledger")
    )


def counterparty_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group customer and supplier accounts that belong to the same company.

    Companies change accounts and tax ids, so accounts are linked transitively by tax id. Returns one row per account.
    """
    return master_data.build_counterparty_groups(
        read_table(spark, source, "raw_ledger")
    )


def similar_counterparty_names(spark: SparkSession, source: Source) -> DataFrame:
    """Fuzzy-match counterparty names to find likely spelling variants.

    Returns every pair with a trigram similarity of at least 0.75, without an all-pairs comparison.
    """
    return master_data.find_similar_counterparty_names(
        read_table(spark, source, "raw_ledger")
    )


def approx_active_counterparties(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct customers and suppliers with invoices per month and over the trailing 12 months.

    Monthly sketches are merged into the 12-month estimate, which avoids shuffling tax ids.
    """
    return activity.approx_active_counterparties(read_lines(spark, source))


def approx_frequent_counterparties(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate which tax ids appear on at least 0.2% of a year's lines.

    These counterparties are candidates for electronic data interchange, and are the hot keys in other jobs.
    """
    return activity.approx_frequent_counterparties(read_lines(spark, source))
