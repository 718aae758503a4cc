"""Check export cells for parse failures and format drift before loading.

The ``cells`` input contains ``row_id``, ``export_no`` and the 17 text cells.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldera.functions.money import total
from saldera.functions.parsing import DateOrder, parse_timestamp
from saldera.functions.periods import month_label
from saldera.functions.text import or_blank
from saldera.schemas import CELL_NAMES, LEDGER_COLUMNS, TEXT
from saldera.sources.cells import POLISH, ExportFormat, typed_cell
from saldera.storage.warehouse import Warehouse

PARSE_QUARANTINE = "quarantine.parse_failures"

_NON_TEXT_COLUMNS = {
    column.cell: column for column in LEDGER_COLUMNS if column.data_type != TEXT
}


def find_parse_failures(
    cells: DataFrame, export_format: ExportFormat = POLISH
) -> DataFrame:
    """Return the raw lines with an unparseable date or number, listing the affected columns in ``failed_cells``."""
    failures = (
        F.when(typed_cell(column, export_format).isNull(), name)
        for name, column in _NON_TEXT_COLUMNS.items()
    )
    # Explode a zero- or one-element array to drop valid lines. A filter would be pushed down and parse each cell twice.
    failed_lines = cells.withColumn(
        "failed_cells",
        F.explode(F.array_remove(F.array(F.concat_ws(",", *failures)), "")),
    )
    return failed_lines.withColumn("failed_cells", F.split("failed_cells", ","))


def quarantine_parse_failures(
    warehouse: Warehouse, cells: DataFrame, export_format: ExportFormat = POLISH
) -> DataFrame:
    """Overwrite the quarantine table with lines that fail to parse, and return each failed cell with its raw value.

    ``line_dropped`` flags lines without a valid PLN amount, which staging silently drops.
    """
    quarantined = warehouse.replace(
        PARSE_QUARANTINE, find_parse_failures(cells, export_format)
    )
    raw_value_map = F.map_from_arrays(
        F.lit(list(_NON_TEXT_COLUMNS)), F.array(*_NON_TEXT_COLUMNS)
    )
    raw_value = or_blank(raw_value_map[F.col("column_name")])
    return quarantined.withColumn("column_name", F.explode("failed_cells")).select(
        "row_id",
        "column_name",
        "export_no",
        or_blank("nr_dok").alias("document_number"),
        raw_value.alias("raw_value"),
        F.when(F.trim(raw_value) == "", "blank")
        .otherwise("unreadable")
        .alias("reason"),
        F.array_contains("failed_cells", "kwota_pln").alias("line_dropped"),
    )


def date_order_impact(
    cells: DataFrame, export_format: ExportFormat = POLISH
) -> DataFrame:
    """Compare day-first and month-first date parsing per accounting period.

    Reports how many lines match the period under each order, and the count and amount of lines that would change month.
    """
    months = (
        month_label(parse_timestamp(F.col("data_ks"), order).cast("date")).alias(order)
        for order in DateOrder
    )
    amount = typed_cell(_NON_TEXT_COLUMNS["kwota_pln"], export_format)
    # Posting dates have low cardinality, so pre-aggregate to parse each string once per period rather than per line.
    date_totals = cells.groupBy(
        or_blank("okres_ks").alias("accounting_period"), "data_ks"
    ).agg(F.count("*").alias("lines"), total(amount).alias("amount"))
    period = F.col("accounting_period")
    day_first = F.col("day_first")
    month_first = F.col("month_first")

    def count_lines_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("lines")).otherwise(0))

    return (
        date_totals.select("*", *months)
        .groupBy("accounting_period")
        .agg(
            F.sum("lines").alias("line_count"),
            count_lines_if(day_first == period).alias("day_first_matches"),
            count_lines_if(month_first == period).alias("month_first_matches"),
            count_lines_if(day_first != month_first).alias("moved_lines"),
            total("amount", day_first != month_first).alias("moved_amount"),
        )
    )


def profile_columns(cells: DataFrame) -> DataFrame:
    """Profile each column per export: blank count, exact distinct count, maximum length and most frequent value."""
    unpivoted = cells.unpivot("export_no", CELL_NAMES, "column_name", "value")
    value_counts = unpivoted.groupBy(
        "export_no", "column_name", F.nullif("value", F.lit("")).alias("value")
    ).count()
    has_value = F.col("value").isNotNull()
    count = F.col("count")
    return value_counts.groupBy("export_no", "column_name").agg(
        F.sum(count).alias("row_count"),
        F.sum(F.when(has_value, 0).otherwise(count)).alias("blank_count"),
        F.count("value").alias("distinct_count"),
        F.max(F.length(or_blank("value"))).alias("max_length"),
        F.min(F.when(has_value, F.struct(-count, "value")))["value"].alias("top_value"),
        F.max(F.when(has_value, count).otherwise(0)).alias("top_count"),
    )
