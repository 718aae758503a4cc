"""Export merges and monthly restatements are order-independent, resumable and idempotent."""

import pytest

from saldera.functions.periods import YEAR_AND_MONTH
from saldera.history.merged_ledger import (
    UNNUMBERED_QUARANTINE,
    merge_exports,
    get_merged_ledger,
    initialize_ledger,
)
from saldera.history.restatement import MONTHLY_PL, read_monthly_pl, restate_pl
from saldera.reports.profit_and_loss import revenue_and_cost_lines, revenue_and_cost
from saldera.sources.cells import parse_cells
from saldera.sources.tables import read_table
from saldera.staging.ledger import stage_ledger
from saldera.statements import load_statement
from tests.support import assert_matches_sql, make_chart_df, connect_duckdb, rows


@pytest.fixture
def raw(spark, awkward_dir):
    return read_table(spark, awkward_dir, "raw_ledger")


@pytest.fixture
def exports(spark, awkward_dir):
    return parse_cells(read_table(spark, awkward_dir, "ledger_export"))


def test_late_and_replayed_exports_do_not_overwrite_newer_exports(
    warehouse, raw, exports, awkward_dir
):
    initialize_ledger(warehouse, raw)
    assert merge_exports(warehouse, exports.filter("export_no = 4")) == [4]
    initialize_ledger(warehouse, raw)
    assert merge_exports(warehouse, exports) == [1, 2]
    assert merge_exports(warehouse, exports) == []
    assert_matches_sql(
        get_merged_ledger(warehouse).read().toArrow(),
        connect_duckdb(awkward_dir),
        load_statement("upsert_documents"),
    )
    assert rows(warehouse.read(UNNUMBERED_QUARANTINE)) == rows(
        exports.filter("document_number = ''")
    )


def test_incremental_restatement_matches_full_rebuild(spark, warehouse, raw, exports):
    chart_df = make_chart_df(spark)
    assert restate_pl(warehouse, raw, exports.filter("export_no = 2"), chart_df) == [
        0,
        2,
    ]
    initial_parts = warehouse.parts(MONTHLY_PL)
    assert restate_pl(warehouse, raw, exports, chart_df) == [1, 4]
    assert restate_pl(warehouse, raw, exports, chart_df) == []
    assert initial_parts.items() <= warehouse.parts(MONTHLY_PL).items()

    initialize_ledger(warehouse, raw)
    merge_exports(warehouse, exports)
    final_lines_df = revenue_and_cost_lines(
        stage_ledger(get_merged_ledger(warehouse).read(), chart_df)
    )
    rebuilt_df = final_lines_df.groupBy(*YEAR_AND_MONTH).agg(*revenue_and_cost())
    is_nonzero = "revenue != 0 OR cost != 0"
    assert rows(read_monthly_pl(warehouse).filter(is_nonzero)) == rows(
        rebuilt_df.filter(is_nonzero)
    )
