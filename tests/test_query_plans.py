"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from saldera.jobs import JOBS
from saldera.reports.payables import accounts_payable
from saldera.reports.profit_and_loss import pl_by_period
from saldera.reports.vat import vat_summary
from saldera.sources.tables import read_table
from saldera.staging.inputs import read_lines, read_staged
from tests.support import measuring, get_physical_plan, sample_dir


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def get_scanned_columns(plan):
    return set(re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan))))


def test_vat_summary_prunes_columns_and_pushes_down_filters(spark):
    plan = get_physical_plan(vat_summary(read_lines(spark, sample_dir("sf0.001"))))
    assert get_scanned_columns(plan) == {
        "posting_date_raw",
        "debit_account",
        "credit_account",
        "amount_pln_raw",
    }
    assert "In(debit_account, [222-1,223-1])" in plan and count_shuffles(plan) == 1


def test_profit_and_loss_shuffles_only_partial_sums(spark):
    plan = get_physical_plan(pl_by_period(read_staged(spark, sample_dir("sf0.001"))))
    assert (
        "BroadcastHashJoin" in plan
        and "partial_sum" in plan
        and count_shuffles(plan) == 1
    )
    assert (
        "description" not in get_scanned_columns(plan)
        and "In(document_type, [FS,FV,NK,WB])" in plan
    )


def test_check_suite_scans_ledger_four_times(spark):
    data_dir = sample_dir("sf0.01")
    with measuring(spark, "inputRecords") as records_read:
        JOBS["run_checks"](spark, data_dir)
    assert (
        round(sum(records_read) / read_table(spark, data_dir, "raw_ledger").count())
        == 4
    )


def test_payables_find_latest_invoice_without_window_function(spark):
    plan = get_physical_plan(accounts_payable(read_lines(spark, sample_dir("sf0.001"))))
    assert (
        "StringStartsWith(credit_account,210)" in plan
        and "EqualTo(document_type,WB)" in plan
    )
    assert not re.search("Window|CartesianProduct|NestedLoop", plan)


@pytest.mark.parametrize(
    "name", ["stage_ledger", "parse_export_cells", "check_not_null_rows"]
)
def test_row_level_jobs_avoid_shuffles_and_python_udfs(spark, name):
    plan = get_physical_plan(JOBS[name](spark, sample_dir("sf0.001")))
    assert count_shuffles(plan) == 0 and "Python" not in plan
