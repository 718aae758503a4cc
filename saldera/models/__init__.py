"""Deterministic models trained on the ledger for suggestions, predictions, segmentation and scoring."""
