"""Catalog helpers that expose warehouse tables as views for SQL clients and dashboards."""

from collections.abc import Iterable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


def outlives_session(spark: SparkSession) -> bool:
    """Return whether views in the session's catalog persist after the process exits."""
    is_built_in = (
        spark.conf.get("spark.sql.catalog.spark_catalog", "builtin") == "builtin"
    )
    is_in_memory = (
        is_built_in and spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
    )
    return spark.catalog.currentCatalog() != "spark_catalog" or not is_in_memory


def view_name(database: str, table: str) -> str:
    """Return the qualified view name in ``database`` for the warehouse table ``namespace.table``."""
    return (
        f"{_quote_identifier(database)}.{_quote_identifier(table.rpartition('.')[2])}"
    )


def replace_view(spark: SparkSession, database: str, table: str, query: str) -> None:
    """Create or replace the view for a warehouse table, creating the database if it does not exist."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
    spark.sql(f"CREATE OR REPLACE VIEW {view_name(database, table)} AS {query}")


def build_scan_query(paths: Iterable[str], file_format: str, schema: StructType) -> str:
    """Build a query that unions the data in ``paths``, or returns an empty result with ``schema`` if there are none."""
    null_cols = ", ".join(
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {_quote_identifier(field.name)}"
        for field in schema
    )
    scans = [f"SELECT * FROM {file_format}.{_quote_identifier(path)}" for path in paths]
    return " UNION ALL ".join(scans) or f"SELECT {null_cols} LIMIT 0"


def build_latest_revision_query(
    query: str, key_cols: Sequence[str], revision_col: str
) -> str:
    """Build a query that filters ``query`` to the rows with the highest revision for each key."""
    key = ", ".join(map(_quote_identifier, key_cols))
    revision_col = _quote_identifier(revision_col)
    return f"""
        WITH stored AS ({query})
        SELECT * FROM stored WHERE ({key}, {revision_col}) IN (SELECT {key}, max({revision_col}) FROM stored GROUP BY {key})
    """


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
