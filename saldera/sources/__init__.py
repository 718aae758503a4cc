"""Ledger data I/O: export files, cell parsing, the chart of accounts and the Parquet input tables."""
