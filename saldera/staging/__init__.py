"""Staging layer: typed and categorised journal lines used by all reports, checks and models."""
