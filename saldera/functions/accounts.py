"""Account numbers are hyphen-separated segments, such as ``402``, ``223-1`` or ``210-DOSTAWCA-001``."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from saldera.conventions import ANALYTICAL_SEGMENTS, CASH_PREFIX, CODE_SEGMENTS


def main_account(account: Column) -> Column:
    """Return the first segment of the account number."""
    return F.substring_index(account, "-", 1)


def parent_account(
    account: Column,
    analytical: Sequence[str] = ANALYTICAL_SEGMENTS,
    in_code: Sequence[str] = CODE_SEGMENTS,
) -> Column:
    """Return the lookup key for the chart of accounts, or null if the second segment is not recognized."""
    second_segment = F.substring_index(F.substring_index(account, "-", 2), "-", -1)
    return (
        F.when(~account.contains("-"), account)
        .when(second_segment.isin(*analytical), main_account(account))
        .when(second_segment.isin("", *in_code), account)
    )


def account_ancestry(account: Column) -> Column:
    """The nodes from the main account down to the account itself: ``210``, ``210-DOSTAWCA``, ``210-DOSTAWCA-7``."""
    segments = F.split(account, "-")
    return F.transform(
        segments, lambda _, index: F.array_join(F.slice(segments, 1, index + 1), "-")
    )


def is_cash(account: Column) -> Column:
    """Return whether the account is a cash or bank account."""
    return account.startswith(CASH_PREFIX)
