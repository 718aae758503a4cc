"""Parse the 17 text cells of an export line into typed columns."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from saldera.functions.parsing import (
    DateOrder,
    parse_decimal,
    parse_timestamp,
    strip_punctuation,
)
from saldera.functions.text import or_blank
from saldera.schemas import CELL_NAMES, LEDGER_COLUMNS, TIMESTAMP, LedgerColumn
from saldera.session import built_once


@dataclass(frozen=True)
class ExportFormat:
    """Format options for export files. The defaults match a Polish ERP system."""

    delimiter: str = ";"
    decimal_mark: str = ","
    group_mark: str = "."
    date_order: DateOrder = DateOrder.DAY_FIRST


POLISH = ExportFormat()


@built_once
def typed_cell(column: LedgerColumn, export_format: ExportFormat = POLISH) -> Column:
    """Parse a cell to its declared type. Invalid dates and numbers become null; text is never null."""
    cell = F.col(column.cell)
    if column.data_type == TIMESTAMP:
        return parse_timestamp(cell, export_format.date_order)
    if isinstance(column.data_type, DecimalType):
        return parse_decimal(
            cell, column.data_type, export_format.decimal_mark, export_format.group_mark
        )
    return or_blank(
        strip_punctuation(cell) if column.name == "counterparty_nip" else cell
    )


def parse_cells(cells: DataFrame, export_format: ExportFormat = POLISH) -> DataFrame:
    """Parse the 17 cells into raw ledger columns. Other columns come first, unchanged, and no rows are dropped."""
    passthrough_cols = [name for name in cells.columns if name not in CELL_NAMES]
    return cells.select(
        *passthrough_cols,
        *(
            typed_cell(column, export_format).alias(column.name)
            for column in LEDGER_COLUMNS
        )
    )
