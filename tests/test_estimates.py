"""Tests that sketch estimates stay within their documented error bounds on groups far larger than the sketch size."""

import pytest
from pyspark.sql import functions as F

from saldera.audit.entries import QUANTILES, approx_amount_quantiles
from saldera.counterparties.activity import (
    approx_active_counterparties,
    approx_frequent_counterparties,
)
from saldera.functions.accounts import main_account
from saldera.functions.periods import YEAR_AND_MONTH
from saldera.staging.inputs import read_lines
from saldera.staging.ledger import filter_dated
from tests.support import rows


@pytest.fixture(params=["awkward", "large"])
def lines(spark, awkward_dir, request):
    if request.param == "awkward":
        return read_lines(spark, awkward_dir)
    return spark.range(200_000).selectExpr(
        "if(id % 5 = 0, 'FV', 'FS') AS document_type",
        "make_date(2023 + id % 2, 1 + id % 3, 1) AS posting_date",
        "year(posting_date) AS posting_year",
        "month(posting_date) AS posting_month_num",
        "'401-1' AS debit_account",
        "CAST(hash(id) / 10000 AS DECIMAL(18, 4)) AS amount_pln",
        "CAST(floor(pow(500000, id / 200000)) AS STRING) AS counterparty_nip",
    )


def test_approx_quantiles_are_input_values_within_half_percent_rank_error(lines):
    group_keys = [main_account(F.col("debit_account")), "posting_year"]
    grouped_rows = (
        filter_dated(lines)
        .groupBy(*group_keys)
        .agg(F.collect_list("amount_pln"))
        .collect()
    )
    amounts_by_group = {
        (account, year): amounts for account, year, amounts in grouped_rows
    }
    estimates = approx_amount_quantiles(lines).collect()
    assert len(estimates) == len(amounts_by_group)
    for row in estimates:
        amounts = amounts_by_group[row.main_account, row.posting_year]
        assert (row.line_count, row.min_amount, row.max_amount) == (
            len(amounts),
            min(amounts),
            max(amounts),
        )
        for name, rank in QUANTILES.items():
            estimate = row[name]
            assert estimate in amounts
            assert sum(amount < estimate for amount in amounts) <= (rank + 0.005) * len(
                amounts
            )
            assert sum(amount <= estimate for amount in amounts) >= (
                rank - 0.005
            ) * len(amounts)


def test_approx_active_counterparty_counts_are_within_five_percent(lines):
    active_df = filter_dated(lines).filter(
        "counterparty_nip != '' AND document_type IN ('FS', 'FV')"
    )
    grouped_rows = (
        active_df.groupBy("document_type", *YEAR_AND_MONTH)
        .agg(F.collect_set("counterparty_nip"))
        .collect()
    )
    tax_ids_by_group = {
        (doc_type == "FS", year * 12 + month): set(tax_ids)
        for doc_type, year, month, tax_ids in grouped_rows
    }
    estimates = approx_active_counterparties(lines).collect()
    assert len(estimates) == len(tax_ids_by_group)
    for row in estimates:
        is_customer, month_index = (
            row.side == "customer",
            row.posting_year * 12 + row.posting_month_num,
        )
        for estimate, window_months in ((row.active_month, 1), (row.active_12m, 12)):
            exact_count = len(
                set().union(
                    *(
                        tax_ids_by_group.get((is_customer, month_index - lag), ())
                        for lag in range(window_months)
                    )
                )
            )
            assert estimate == pytest.approx(exact_count, rel=0.05, abs=2)


def test_finds_all_frequent_counterparties_and_excludes_rare_ones(lines):
    with_tax_id_df = filter_dated(lines).filter("counterparty_nip != ''")
    line_count_by_year = dict(rows(with_tax_id_df.groupBy("posting_year").count()))
    estimates = {
        tuple(row[:2]): row for row in approx_frequent_counterparties(lines).collect()
    }
    for year, tax_id, exact_count in (
        with_tax_id_df.groupBy("posting_year", "counterparty_nip").count().collect()
    ):
        if row := estimates.pop((year, tax_id), None):
            assert row.year_lines == line_count_by_year[year]
            assert (
                exact_count
                >= 0.001 * line_count_by_year[year]
                >= abs(row.estimated_lines - exact_count)
            )
        else:
            assert exact_count < 0.002 * line_count_by_year[year]
    assert not estimates
