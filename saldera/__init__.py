"""Saldera: loading, reporting and auditing of double-entry ledgers on Apache Spark."""

__version__ = "0.1.0"
