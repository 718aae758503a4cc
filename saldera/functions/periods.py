"""Calendar month helpers. A month is represented by the date of its first day."""

from pyspark.sql import Column
from pyspark.sql import functions as F

YEAR_AND_MONTH = ("posting_year", "posting_month_num")


def month_start(day: Column | str) -> Column:
    """Truncate ``day`` to the first day of its month."""
    return F.trunc(day, "month")


def month_index(day: Column | str) -> Column:
    """Return a month index that is consecutive across year boundaries."""
    return F.year(day) * 12 + F.month(day)


def month_label(day: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.date_format(day, "yyyy-MM")


def year_and_month(day: Column | str) -> list[Column]:
    """Derive the ``posting_year`` and ``posting_month_num`` columns from a date."""
    return [F.year(day).alias("posting_year"), F.month(day).alias("posting_month_num")]
