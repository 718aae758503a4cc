"""Audit procedures for duplicates, reversals, correction chains, circular transfers and high-risk entries."""
