"""Evaluate the models against simple baselines on held-out rows. All tax IDs in this file are fictitious."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from saldera.functions.tax_ids import tax_id_status
from saldera.jobs import JOBS
from saldera.models.cash_planning import (
    daily_bank_flows,
    forecast_daily_cash,
    predict_payment_delay,
)
from saldera.models.cost_accounts import build_cost_examples, suggest_cost_account
from saldera.models.linking import link_unidentified_counterparties
from saldera.models.segments import RFM_COLUMNS, segment_customers
from saldera.models.unusual_documents import score_unusual_documents
from saldera.reports.payables import payables_by_reference
from saldera.session import overriding
from saldera.staging.inputs import read_classified_lines, read_lines
from tests.support import make_ledger_row, make_journal_lines_df, rows, sample_dir

MIDYEAR = date(2024, 7, 1)
AUTUMN = date(2024, 10, 1)
YEAR_END = date(2024, 12, 31)


@pytest.fixture(params=["sf0.01", "sf0.1"])
def lines(spark, request):
    return read_lines(spark, sample_dir(request.param))


@pytest.fixture
def awkward(spark, awkward_dir):
    return read_lines(spark, awkward_dir)


def test_account_suggestions_beat_per_supplier_mode_baseline(lines):
    train_pdf = (
        build_cost_examples(lines).where(F.col("posting_date") < MIDYEAR).toPandas()
    )
    mode_by_supplier = train_pdf.groupby("credit_account").debit_account.agg(
        lambda accounts: accounts.mode().min()
    )
    test_pdf = suggest_cost_account(lines, MIDYEAR).toPandas()
    baseline_accuracy = (
        test_pdf.credit_account.map(mode_by_supplier).fillna(
            train_pdf.debit_account.mode().min()
        )
        == test_pdf.debit_account
    ).mean()
    assert (
        test_pdf.suggested_account == test_pdf.debit_account
    ).mean() > baseline_accuracy + 0.1
    assert (
        test_pdf.confidence.between(0, 1).all()
        and test_pdf.suggested_account.isin(train_pdf.debit_account).all()
    )


def test_account_suggestions_have_no_label_leakage(awkward):
    is_masked = (F.col("posting_date") >= MIDYEAR) & F.col("debit_account").startswith(
        "4"
    )
    masked_df = awkward.withColumn(
        "debit_account", F.when(is_masked, "499").otherwise(F.col("debit_account"))
    )
    columns = ["credit_account", "description", "suggested_account", "confidence"]
    original_rows, masked_rows = (
        set(rows(suggest_cost_account(df, MIDYEAR), *columns))
        for df in (awkward, masked_df)
    )
    assert original_rows == masked_rows and all(
        account for _, _, account, _ in masked_rows
    )


def test_predictions_are_null_without_training_data(awkward):
    cutoff = date(2000, 1, 1)
    assert set(
        rows(suggest_cost_account(awkward, cutoff), "suggested_account", "confidence")
    ) == {(None, None)}
    assert set(rows(predict_payment_delay(awkward, cutoff), "predicted_days")) == {
        (None,)
    }


def test_predicted_delays_beat_median_baseline(lines):
    invoices_pdf = payables_by_reference(lines).toPandas().dropna()
    settled_pdf = invoices_pdf[
        (invoices_pdf.invoice_date < MIDYEAR)
        & (invoices_pdf.first_payment_date < MIDYEAR)
    ]
    median_days = settled_pdf.days_outstanding.median()
    test_pdf = predict_payment_delay(lines, MIDYEAR).toPandas()
    assert np.isfinite(test_pdf.predicted_days).all()
    assert (test_pdf.actual_days - test_pdf.predicted_days).abs().mean() < (
        test_pdf.actual_days - median_days
    ).abs().mean()


def test_future_payments_do_not_leak_into_predictions(awkward):
    censored_df = awkward.where(
        (F.col("document_type") != "WB") | (F.col("posting_date") < MIDYEAR)
    )
    delays = [
        rows(predict_payment_delay(df, MIDYEAR).drop("actual_days"))
        for df in (awkward, censored_df)
    ]
    forecasts = [
        rows(forecast_daily_cash(df, MIDYEAR, YEAR_END).drop("actual"))
        for df in (awkward, censored_df)
    ]
    assert delays[0] == delays[1] and forecasts[0] == forecasts[1]


def test_cash_forecast_beats_trailing_year_mean(lines):
    trailing_year_df = daily_bank_flows(lines).where(
        F.col("day").between(AUTUMN - timedelta(365), AUTUMN - timedelta(1))
    )
    baseline_df = trailing_year_df.groupBy("account", "direction").agg(
        (F.sum("amount") / 365).alias("baseline")
    )
    forecast_df = forecast_daily_cash(lines, AUTUMN, YEAR_END).join(
        baseline_df, ["account", "direction"], "left"
    )
    error_exprs = (
        F.sum(F.abs(F.col(name) - F.col("actual"))) for name in ("forecast", "baseline")
    )
    forecast_error, baseline_error, min_forecast = (
        forecast_df.fillna(0, "baseline").agg(*error_exprs, F.min("forecast")).first()
    )
    assert forecast_error < baseline_error and min_forecast >= 0


def test_segments_have_low_inertia_and_are_ordered_by_revenue(lines):
    customers_pdf = segment_customers(lines).toPandas().astype({"revenue": float})
    log_features = np.log1p(customers_pdf[list(RFM_COLUMNS)])
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    residuals = scaled_features - scaled_features.groupby(
        customers_pdf.segment
    ).transform("mean")
    assert (residuals**2).to_numpy().sum() < 0.45 * (
        scaled_features**2
    ).to_numpy().sum()
    mean_revenue = customers_pdf.groupby("segment").revenue.mean()
    assert (
        list(mean_revenue.index) == [1, 2, 3, 4, 5]
        and mean_revenue.is_monotonic_increasing
    )


def test_segments_do_not_depend_on_partitioning(spark):
    lines_df = read_lines(spark, sample_dir("sf0.01"))
    expected = rows(segment_customers(lines_df))
    with overriding(spark, {"spark.sql.shuffle.partitions": "7"}):
        assert rows(segment_customers(lines_df.repartition(5))) == expected


def test_identical_customers_form_one_segment(spark):
    lines_df = make_journal_lines_df(
        spark,
        *(make_ledger_row("FS/1", f"200-KLIENT-{i}", "700", 10) for i in range(3)),
    )
    assert rows(segment_customers(lines_df), "segment") == [(1,)] * 3


def test_similar_customers_with_one_outlier_form_five_segments(spark):
    similar_rows = (
        make_ledger_row("FS/1", f"200-KLIENT-{i}", "700", f"1000.{i:04d}")
        for i in range(150)
    )
    segments_df = segment_customers(
        make_journal_lines_df(
            spark, *similar_rows, make_ledger_row("FS/2", "200-KLIENT-X", "700", 10**9)
        )
    )
    assert rows(segments_df.select("segment").distinct()) == [
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
    ]
    assert rows(segments_df.where("segment = 5"), "customer_account") == [
        ("200-KLIENT-X",)
    ]


def test_all_documents_are_scored_and_missing_amounts_are_anomalous(spark):
    data_dir = sample_dir("sf0.01")
    amount_counts = dict(
        read_classified_lines(spark, data_dir)
        .groupBy("document_number")
        .agg(F.count("amount_pln"))
        .collect()
    )
    scores = rows(
        JOBS["score_unusual_documents"](spark, data_dir), "document_number", "score"
    )
    assert [document_number for document_number, _ in scores] == sorted(amount_counts)
    assert (
        min(
            score
            for document_number, score in scores
            if not amount_counts[document_number]
        )
        > 0
    )


def test_linking_includes_lines_with_null_amounts(spark):
    data_dir = sample_dir("sf0.01")
    is_unidentified = "counterparty_nip = '' AND trim(counterparty_name) <> ''"
    lines_df = read_classified_lines(spark, data_dir).where(is_unidentified)
    links_df = JOBS["link_unidentified_counterparties"](spark, data_dir).where(
        is_unidentified
    )
    assert (
        links_df.agg(F.sum("line_count")).first()[0]
        == lines_df.count()
        > lines_df.dropna(subset="amount_pln").count()
    )


def test_injected_anomalies_rank_in_top_two_percent(spark):
    defaults = {
        "entered_by": "ks001",
        "entered_at_raw": "2024-01-16 10:00",
        "accounting_period": "2024-01",
    }
    anomalies_df = make_journal_lines_df(
        spark,
        make_ledger_row("FV/huge", "402", "210-DOSTAWCA-1", 10**9, **defaults),
        make_ledger_row("FV/backwards", "700", "131", 900, **defaults),
        make_ledger_row(
            "FV/night",
            "402",
            "210-DOSTAWCA-1",
            900,
            **defaults | {"entered_at_raw": "2025-06-01 03:00"},
        ),
    )
    scores_pdf = score_unusual_documents(
        read_lines(spark, sample_dir("sf0.01")).union(anomalies_df)
    ).toPandas()
    ranks = scores_pdf.set_index("document_number").audit_rank
    assert sorted(ranks) == list(range(1, len(ranks) + 1))
    assert scores_pdf.sort_values("audit_rank").score.is_monotonic_decreasing
    assert ranks[["FV/huge", "FV/backwards", "FV/night"]].max() < 0.02 * len(ranks)


@pytest.mark.parametrize(
    "left_of_id",
    ["''", "concat(left(counterparty_nip, 4), substr(counterparty_nip, 6))"],
)
def test_linking_recovers_missing_or_corrupted_tax_ids(spark, left_of_id):
    lines_df = read_lines(spark, sample_dir("sf0.01"))
    tax_id = F.col("counterparty_nip")
    should_corrupt = (F.crc32("document_number") % 10 == 0) & (
        tax_id_status(tax_id) == "valid"
    )
    ground_truth_df = lines_df.where(should_corrupt).select(
        "document_number", "counterparty_name", tax_id.alias("true_nip")
    )
    corrupted_df = lines_df.withColumn(
        "counterparty_nip", F.when(should_corrupt, F.expr(left_of_id)).otherwise(tax_id)
    )
    links_pdf = (
        link_unidentified_counterparties(corrupted_df)
        .join(ground_truth_df.distinct(), ground_truth_df.columns[:2])
        .toPandas()
    )
    matched_pdf = links_pdf.dropna(subset="linked_nip")
    assert len(matched_pdf) > 0.9 * len(links_pdf) > 400
    assert (matched_pdf.linked_nip == matched_pdf.true_nip).mean() > 0.95
