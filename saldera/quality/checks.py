"""Declarative data quality checks for any table, and the functions that evaluate them."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_
from typing import ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldera.schemas import TOTAL


@dataclass(frozen=True)
class NotNull:
    """Counts one failure for every row in which ``column`` is null."""

    name: ClassVar[str] = "not_null"
    column: str

    def offending(self) -> Column:
        """Return whether a row violates the check."""
        return F.col(self.column).isNull()

    def failures(self, violation: Column, row_count: Column) -> Column:
        """Count the violating rows, given row counts grouped by :meth:`offending`."""
        return F.coalesce(F.sum(F.when(violation, row_count)), F.lit(0))


@dataclass(frozen=True)
class AcceptedValues:
    """Counts one failure for every distinct value of ``column`` not in ``values``. Nulls pass."""

    name: ClassVar[str] = "accepted_values"
    column: str
    values: tuple

    def offending(self) -> Column:
        """Return the value as a string if it is not accepted, otherwise null."""
        return F.when(
            ~F.col(self.column).isin(*self.values), F.col(self.column).cast("string")
        )

    def failures(self, violation: Column, row_count: Column) -> Column:
        """Count the distinct invalid values, given rows grouped by :meth:`offending`."""
        return F.count_distinct(violation)


@dataclass(frozen=True)
class Assertion:
    """Counts one failure for every row that ``violations`` returns for the table."""

    column: ClassVar[str] = ""
    name: str
    violations: Callable[[DataFrame], DataFrame]


Check = NotNull | AcceptedValues | Assertion


class CheckTarget(NamedTuple):
    """A table to check."""

    rows: DataFrame
    copies: str | None = None
    """For pre-aggregated input, the column holding the number of source rows each row represents."""
    control: str | None = None
    """The column to sum as a control total during the same scan."""

    def weight(self) -> Column:
        """Return the number of source rows each row represents."""
        return F.col(self.copies) if self.copies else F.lit(1)


def count_failures(target: CheckTarget, checks: Sequence[Check]) -> DataFrame:
    """Return ``check_name``, ``column_name`` and ``failures`` for every check.

    All column checks share one scan, and also report the table's row count (``checked_rows``) and ``control_total``.
    """
    failure_counts = [
        check.violations(target.rows).agg(
            F.array(_result_struct(check, F.count("*"))).alias("results")
        )
        for check in checks
        if isinstance(check, Assertion)
    ]
    if column_checks := [check for check in checks if not isinstance(check, Assertion)]:
        failure_counts.insert(0, _count_column_failures(target, column_checks))
    results = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), failure_counts
    )
    metric_types = {"checked_rows": "bigint", "control_total": TOTAL}
    metric_columns = (
        (F.col(name) if column_checks else F.lit(None)).cast(dtype).alias(name)
        for name, dtype in metric_types.items()
    )
    return results.select(F.inline("results"), *metric_columns)


def find_null_rows(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return the rows that violate a not-null check, once per failing ``column_name``."""
    required_columns = [check.column for check in checks if isinstance(check, NotNull)]
    rows_with_nulls = df.filter(
        reduce(or_, (F.col(name).isNull() for name in required_columns))
    )
    null_columns = F.array_compact(
        F.array(*(F.when(F.col(name).isNull(), name) for name in required_columns))
    )
    return rows_with_nulls.select(F.explode(null_columns).alias("column_name"), "*")


def find_invalid_values(target: CheckTarget, checks: Sequence[Check]) -> DataFrame:
    """Return each ``bad_value`` that violates an accepted-values check, with its ``column_name`` and ``row_count``."""
    violation_columns = [
        check.offending().alias(check.column)
        for check in checks
        if isinstance(check, AcceptedValues)
    ]
    grouped_counts = target.rows.groupBy(*violation_columns).agg(
        F.sum(target.weight()).alias("row_count")
    )
    invalid_values = grouped_counts.unpivot(
        "row_count", None, "column_name", "bad_value"
    ).dropna(subset="bad_value")
    return invalid_values.groupBy("column_name", "bad_value").agg(
        F.sum("row_count").alias("row_count")
    )


def _count_column_failures(
    target: CheckTarget, checks: Sequence[NotNull | AcceptedValues]
) -> DataFrame:
    """Count failures after grouping by violation. Valid rows collapse into one group, so distinct counts are cheap."""
    checks_by_alias = {f"finding_{index}": check for index, check in enumerate(checks)}
    row_count = F.col("rows")
    grouped_counts = target.rows.groupBy(
        *(check.offending().alias(name) for name, check in checks_by_alias.items())
    ).agg(
        F.sum(target.weight()).alias("rows"),
        F.sum(target.control or F.lit(None)).alias("control"),
    )
    results = F.array(
        *(
            _result_struct(check, check.failures(F.col(name), row_count))
            for name, check in checks_by_alias.items()
        )
    )
    return grouped_counts.agg(results, F.sum(row_count), F.sum("control")).toDF(
        "results", "checked_rows", "control_total"
    )


def _result_struct(check: Check, failures: Column) -> Column:
    labels = F.lit(check.name).alias("check_name"), F.lit(check.column).alias(
        "column_name"
    )
    return F.struct(*labels, failures.alias("failures"))
