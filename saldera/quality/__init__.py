"""Data quality checks: the suite for staging and the three main reports, plus additional consistency checks."""
