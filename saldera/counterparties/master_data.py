"""Derive clean master data from the inconsistent names, ids and accounts on journal lines."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldera.conventions import (
    CUSTOMER_PREFIX,
    PAYABLES_PREFIX,
    RECEIVABLES_PREFIX,
    SUPPLIER_PREFIX,
)
from saldera.functions.text import keep_alphanumeric, normalize_spaces, trigrams
from saldera.operators.graphs import compute_connected_components
from saldera.operators.joins import lookup_join
from saldera.operators.similarity import find_similar_sets
from saldera.storage.scratch import materialize


def is_counterparty_account(account: Column) -> Column:
    """Return whether the account is a customer or supplier sub-account."""
    return account.startswith(CUSTOMER_PREFIX) | account.startswith(SUPPLIER_PREFIX)


def normalize_name(name: Column) -> Column:
    """Lowercase a name and remove whitespace and punctuation."""
    return keep_alphanumeric(F.lower(name))


def build_counterparty_master(raw: DataFrame) -> DataFrame:
    """Build one record per tax id with its most frequent name, roles and posting date range."""

    def has_account_prefix(prefix: str) -> Column:
        return F.bool_or(
            F.col("debit_account").startswith(prefix)
            | F.col("credit_account").startswith(prefix)
        )

    name = F.col("name")
    posting_date = F.col("posting_date_raw").cast("date")
    name_variants = (
        raw.filter(F.col("counterparty_nip") != "")
        .groupBy(
            "counterparty_nip",
            normalize_spaces(F.col("counterparty_name")).alias("name"),
        )
        .agg(
            has_account_prefix(PAYABLES_PREFIX).alias("is_supplier"),
            has_account_prefix(RECEIVABLES_PREFIX).alias("is_customer"),
            F.min(posting_date).alias("first_posting"),
            F.max(posting_date).alias("last_posting"),
            F.count("*").alias("line_count"),
        )
    )
    return name_variants.groupBy("counterparty_nip").agg(
        F.min(F.when(name != "", F.struct(-F.col("line_count"), name)))["name"].alias(
            "counterparty_name"
        ),
        F.count_if(name != "").alias("name_variants"),
        F.bool_or("is_supplier").alias("is_supplier"),
        F.bool_or("is_customer").alias("is_customer"),
        F.min("first_posting").alias("first_posting"),
        F.max("last_posting").alias("last_posting"),
        F.sum("line_count").alias("line_count"),
    )


def build_counterparty_groups(raw: DataFrame) -> DataFrame:
    """Group customer and supplier accounts by company, using connected components over shared tax ids."""
    tax_id = F.when(F.trim("counterparty_nip") != "", F.col("counterparty_nip")).alias(
        "tax_id"
    )
    account_sides = raw.select(
        F.explode(F.array("debit_account", "credit_account")).alias("account"), tax_id
    )
    account_tax_ids = materialize(
        account_sides.filter(is_counterparty_account(F.col("account"))).distinct()
    )

    # Linking each account to its tax id's smallest account (the anchor) gives the same components as linking all pairs.
    anchors = (
        account_tax_ids.dropna().groupBy("tax_id").agg(F.min("account").alias("anchor"))
    )
    edges = (
        lookup_join(account_tax_ids, anchors, ["tax_id"])
        .select("account", "anchor")
        .toDF("src", "dst")
    )
    components = compute_connected_components(edges).withColumnRenamed(
        "node", "account"
    )

    # Count each tax id only on its anchor account to avoid double counting.
    tax_id_counts = account_tax_ids.select("account", F.lit(0).alias("tax_ids")).union(
        anchors.select("anchor", F.lit(1))
    )
    accounts = materialize(
        tax_id_counts.groupBy("account")
        .agg(F.sum("tax_ids").alias("tax_ids"))
        .join(components, "account", "left")
        .withColumn("component", F.coalesce("component", "account"))
    )
    groups = accounts.groupBy("component").agg(
        F.min("account").alias("group_account"),
        F.count("*").alias("account_count"),
        F.sum("tax_ids").alias("tax_id_count"),
    )
    return lookup_join(accounts, groups, ["component"]).drop("component", "tax_ids")


def find_similar_counterparty_names(
    raw: DataFrame, threshold: Decimal = Decimal("0.75")
) -> DataFrame:
    """Find all pairs of distinct normalized names with a trigram similarity of at least ``threshold``."""
    raw_names = raw.select("counterparty_name").distinct()
    normalized_names = raw_names.select(
        normalize_name(F.col("counterparty_name")).alias("id")
    ).distinct()
    trigram_sets = normalized_names.withColumn("tokens", trigrams(F.col("id")))
    return find_similar_sets(trigram_sets, threshold).toDF(
        "name_a", "name_b", "similarity"
    )
