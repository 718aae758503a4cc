"""Format and check digit validation for tax identification numbers (NIP)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Statutory weights of the first nine digits of a Polish NIP.
CHECK_WEIGHTS = (6, 5, 7, 2, 3, 4, 5, 6, 7)


def normalize_tax_id(tax_id: Column) -> Column:
    """Uppercase a tax ID, then strip non-alphanumeric characters and the ``PL`` country prefix."""
    return F.regexp_replace(
        F.regexp_replace(F.upper(tax_id), "[^A-Z0-9]+", ""), r"\APL", ""
    )


def tax_id_status(tax_id: Column) -> Column:
    """Classify a normalized tax ID as blank, valid, bad_check_digit, foreign or malformed."""

    def digit_at(position: int) -> Column:
        return F.ascii(F.substring(tax_id, position, 1)) - ord("0")

    checksum = sum(
        weight * digit_at(position)
        for position, weight in enumerate(CHECK_WEIGHTS, start=1)
    )
    return (
        F.when(tax_id == "", "blank")
        .when(
            tax_id.rlike(r"\A\d{10}\z"),
            F.when(checksum % 11 == digit_at(10), "valid").otherwise("bad_check_digit"),
        )
        .when(tax_id.rlike(r"\A[A-Z]{2,3}\d{8,12}\z"), "foreign")
        .otherwise("malformed")
    )
