"""Exact decimal arithmetic. Monetary amounts never use floats, so totals do not depend on row order."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from saldera.schemas import AMOUNT, TOTAL


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Return the signed sum of ``amount`` over rows matching ``where``, or 0 if none match."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return or_zero(F.sum(amount if where is None else F.when(where, amount)))


def or_zero(amount: Column) -> Column:
    """Replace null with 0 and cast to ``TOTAL``."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL)


def positive_part(amount: Column) -> Column:
    """Return ``amount`` if it is positive, otherwise 0."""
    return F.greatest(amount, F.lit(0)).cast(TOTAL)


def round_to_grosz(amount: Column, precision: int = 28) -> Column:
    """Round to two decimal places, half away from zero."""
    return F.round(amount, 2).cast(DecimalType(precision, 2))


def pro_rata(amount: Column, part: Column, whole: Column) -> Column:
    """Compute ``amount * part / whole``, truncated to four decimal places with no intermediate rounding."""
    unit = F.lit(Decimal(1).scaleb(-AMOUNT.scale))
    units = F.call_function(
        "div", amount.cast(AMOUNT) * part.cast(AMOUNT), whole.cast(TOTAL) * unit
    )
    return (units * unit).cast(AMOUNT)


def to_scaled_integer(col_name: str) -> Column:
    """Convert an amount to integer ten-thousandths. Raises on overflow (about 9e14), even with ANSI mode off."""
    scaled = (F.col(col_name) * 10**AMOUNT.scale).try_cast("bigint")
    return F.coalesce(
        scaled,
        F.when(F.col(col_name).isNotNull(), F.raise_error(f"{col_name} is too large")),
    )


def convert_currency(balance: Column, rate: Column) -> Column:
    """Multiply a balance by an exchange rate, preserving all ten decimal places.

    The direct product needs more than 38 digits, so Spark would round it to six decimal places, and double rounding can
    be off by one grosz. The integer and fractional parts are multiplied separately because each product fits.
    """
    integer_part = F.floor(balance)
    fractional_part = (balance - integer_part).cast(DecimalType(4, 4))
    return (integer_part * rate).cast(DecimalType(37, 10)) + fractional_part * rate
