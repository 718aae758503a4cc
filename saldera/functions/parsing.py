"""Parsing and formatting of dates, numbers and tax IDs in ledger exports.

Malformed input returns null and never raises, whether or not ANSI mode is enabled.
"""

from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from saldera.schemas import TIMESTAMP


class DateOrder(StrEnum):
    """Field order for parsing dot- or slash-separated dates such as ``02.01.2024``."""

    DAY_FIRST = "day_first"
    """Parse as 2 January, following the ERP system's convention."""
    MONTH_FIRST = "month_first"
    """Parse as 1 February, falling back to day-first if invalid. Matches loaders that infer the date format."""


_YEAR = r"((?!0000)\d{4})"
_OPTIONAL_TIME = r"((?: \d\d?:\d\d(?::\d\d)?)?)"
# Capture groups: first number, separator, second number, year, time.
_LOCAL_DATE = rf"\A *(\d\d?)([./])(\d\d?)\2{_YEAR}{_OPTIONAL_TIME} *\z"
# Fast path for the most common format: fields are at fixed offsets, so reordering them needs no second regex match.
_PADDED_DATE = r"\A\d\d\.\d\d\.[1-9]\d\d\d(?: \d\d:\d\d)?\z"
_PADDED_PARTS = ((1, 2), (4, 2), (7, 4), (11, 6))
_ISO_DATE = rf"\A *{_YEAR}-\d\d-\d\d{_OPTIONAL_TIME} *\z"
_STARTS_WITH_MONTH = r"\A *(?:0?[1-9]|1[0-2])[./]"

_MANTISSA = r"(?:\d+(?:\.\d*)?|\.\d+)"
_NUMBER = rf"\A *[+-]?{_MANTISSA}(?:[eE][+-]?0*\d{{1,3}})? *\z"
# Zero with any exponent, or a very large negative exponent. Both equal 0, but casting them fails or is slow.
_ZERO_OR_UNDERFLOW = rf"\A *[+-]?(?:(?:0+(?:\.0*)?|\.0+)[eE][+-]?\d+|{_MANTISSA}[eE]-0*[1-9]\d{{3,}}) *\z"


def parse_timestamp(text: Column, order: DateOrder = DateOrder.DAY_FIRST) -> Column:
    """Parse ``7.3.2025``, ``07/03/2025`` or ``2025-03-07``, optionally with ``9:40[:00]``, as wall-clock time."""
    # If a date starts with a valid month but is invalid as month-first, it is also invalid as day-first.
    month_first = (
        text.rlike(_STARTS_WITH_MONTH)
        if DateOrder(order) is DateOrder.MONTH_FIRST
        else F.lit(False)
    )
    iso_replacement = F.when(month_first, "$4-$1-$3$5").otherwise("$4-$3-$1$5")
    day, month, year, time = (
        F.substring(text, start, length) for start, length in _PADDED_PARTS
    )
    iso_text = (
        F.when(
            text.rlike(_PADDED_DATE) & ~month_first,
            F.concat(year, F.lit("-"), month, F.lit("-"), day, time),
        )
        .when(
            text.rlike(_LOCAL_DATE),
            F.regexp_replace(text, _LOCAL_DATE, iso_replacement),
        )
        .when(text.rlike(_ISO_DATE), text)
    )
    return iso_text.try_cast(TIMESTAMP)


def parse_decimal(
    text: Column,
    decimal_type: DecimalType,
    decimal_mark: str = ",",
    group_mark: str = ".",
) -> Column:
    """Parse numbers such as ``-1.234,56`` or ``15e2``, rounding half away from zero. Returns null on overflow.

    Grouping separators are removed regardless of position, so by default ``1234.56`` parses as 123456.
    """
    normalized = F.replace(
        F.replace(text, F.lit(group_mark)), F.lit(decimal_mark), F.lit(".")
    )
    return F.coalesce(
        F.when(normalized.rlike(_NUMBER), normalized.try_cast(decimal_type)),
        F.when(normalized.rlike(_ZERO_OR_UNDERFLOW), F.lit(0).cast(decimal_type)),
    )


def strip_punctuation(text: Column) -> Column:
    """Remove everything except Unicode letters, digits, underscores and whitespace."""
    return F.regexp_replace(text, r"[^\p{L}\p{N}_\p{IsWhite_Space}]+", "")


def format_decimal(number: Column, decimal_mark: str = ",") -> Column:
    """Format a decimal without grouping separators or trailing fractional zeros, e.g. ``1520`` or ``-0,5``."""
    text = number.cast("string")
    trimmed = F.when(
        text.contains("."), F.rtrim(F.rtrim(text, F.lit("0")), F.lit("."))
    ).otherwise(text)
    return F.replace(trimmed, F.lit("."), F.lit(decimal_mark))
