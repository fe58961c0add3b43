"""Tests for model accuracy on held-out data and for leakage of future data into predictions."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when, year

from ledgerloom import open_tables
from ledgerloom.models.demand import item_demand_forecast, seasonal_factors
from ledgerloom.models.disputes import voucher_dispute_model
from ledgerloom.models.expense_accounts import expense_account_model
from ledgerloom.models.lead_times import delivery_lead_time_model
from ledgerloom.models.store import ModelStore
from ledgerloom.sql_statements import load_statement
from tests.comparison import assert_matches_sql, fetch_statement_rows
from tests.sample_data import make_tables, collect_sorted_tuples


def load_latest_report(spark, path):
    return ModelStore(spark, "model", str(path)).latest_report()


def assert_same_predictions(left_df, right_df):
    assert collect_sorted_tuples(left_df) == collect_sorted_tuples(right_df)


@pytest.mark.parametrize(
    ("job", "rows", "prediction", "valid"),
    [
        (voucher_dispute_model, "_scored_vouchers", "score", "BETWEEN 0 AND 1"),
        (
            delivery_lead_time_model,
            "_scored_orders",
            "predicted_days",
            "BETWEEN 0 AND 1e6",
        ),
        (
            expense_account_model,
            "_scored_descriptions",
            "suggested_account",
            "IS NOT NULL",
        ),
        (item_demand_forecast, "_forecast_months", "forecast", "BETWEEN 0 AND 1e12"),
    ],
)
def test_every_row_has_valid_prediction(spark, folder, job, rows, prediction, valid):
    result_df = job(spark, folder)
    assert_matches_sql(result_df.drop(prediction), load_statement(rows), folder)
    assert result_df.where(f"{prediction} {valid}").count() == result_df.count()


def test_disputed_vouchers_score_higher(spark, large_folder, tmp_path):
    scored_pdf = voucher_dispute_model(
        spark, large_folder, output=str(tmp_path)
    ).toPandas()
    disputed_scores = scored_pdf.score[scored_pdf.disputed].to_numpy()
    undisputed_scores = scored_pdf.score[~scored_pdf.disputed].to_numpy()
    auc = (disputed_scores[:, None] > undisputed_scores).mean()
    assert auc >= 0.75
    assert load_latest_report(spark, tmp_path)["area_under_roc"] == pytest.approx(
        auc, abs=0.005
    )


def test_dispute_scores_do_not_leak_post_entry_outcomes(
    spark, small_folder, many_partitions
):
    tables = open_tables(spark, small_folder)
    label = when(year("date_created") >= 2024, "Y").otherwise(col("disputed_flag"))
    outcome_cols = [
        "approved",
        "reverse_flag",
        "paid_in_full",
        "amount_paid",
        "date_last_modified",
    ]
    modified_tables = tables.replace(
        apinv_hdr=tables["apinv_hdr"]
        .withColumn("disputed_flag", label)
        .drop(*outcome_cols),
        apinv_line=tables["apinv_line"].drop("disputed_flag", "disputed_amt"),
    )
    assert_same_predictions(
        *[
            voucher_dispute_model(spark, source).drop("disputed")
            for source in (tables, modified_tables)
        ]
    )


def test_lead_time_model_outperforms_training_median_baseline(
    spark, large_folder, tmp_path
):
    scored_pdf = delivery_lead_time_model(
        spark, large_folder, output=str(tmp_path)
    ).toPandas()
    [(median,)] = fetch_statement_rows(large_folder, "_training_median_lead_time")
    model_mae, baseline_mae = (
        (scored_pdf.actual_days - predicted).abs().mean()
        for predicted in (scored_pdf.predicted_days, median)
    )
    assert model_mae <= 0.6 * baseline_mae
    assert list(load_latest_report(spark, tmp_path).values()) == pytest.approx(
        [model_mae, baseline_mae]
    )


def test_lead_time_predictions_do_not_leak_future_receipts(
    spark, small_folder, many_partitions
):
    tables = open_tables(spark, small_folder)
    modified_tables = tables.replace(
        receipt_line=tables["receipt_line"].where(year("date_created") < 2024)
    )
    assert_same_predictions(
        *[
            delivery_lead_time_model(spark, source).drop("actual_days")
            for source in (tables, modified_tables)
        ]
    )


def test_expense_account_model_meets_accuracy_threshold(spark, large_folder, tmp_path):
    suggested_accounts = {
        row[:2]: row[3]
        for row in collect_sorted_tuples(
            expense_account_model(spark, large_folder, output=str(tmp_path))
        )
    }
    accuracy = np.mean(
        [
            suggested_accounts[row[:2]] == row[2]
            for row in fetch_statement_rows(large_folder, "_scored_expense_lines")
        ]
    )
    assert accuracy >= 0.75
    assert load_latest_report(spark, tmp_path)["accuracy"] == pytest.approx(accuracy)


def test_account_suggestions_do_not_leak_labels_of_scored_lines(spark):
    lines = [
        (1, "office rent", "6100"),
        (1, "parcel freight", "6200"),
        (2, "RENT", "9999"),
        (2, "RENT", "6200"),
        (2, "freight", "6100"),
    ]
    tables = make_tables(
        spark,
        apinv_hdr=[
            {"voucher_no": 1, "date_created": "2023-12-31"},
            {"voucher_no": 2, "date_created": "2024-01-01"},
        ],
        apinv_line=[
            dict(
                zip(
                    ["voucher_no", "description", "purchase_account"], line, strict=True
                )
            )
            for line in lines
        ],
    )
    assert collect_sorted_tuples(expense_account_model(spark, tables)) == [
        (2, "RENT", 2, "6100"),
        (2, "freight", 1, "6200"),
    ]


def test_expense_account_model_handles_high_vendor_cardinality(spark):
    vendor_id = col("id") % 100_000
    vouchers_df = spark.range(200_000).select(
        col("id").alias("voucher_no"),
        vendor_id.alias("vendor_id"),
        lit(None).alias("po_no"),
        when(col("id") < 100_000, "2023-01-01")
        .otherwise("2024-01-01")
        .cast("timestamp_ntz")
        .alias("date_created"),
        lit("monthly service").alias("description"),
        (vendor_id % 10).cast("string").alias("purchase_account"),
    )
    lines_df = vouchers_df.select("voucher_no", "description", "purchase_account")
    suggestions_df = expense_account_model(
        spark, make_tables(spark).replace(apinv_hdr=vouchers_df, apinv_line=lines_df)
    )
    assert (
        suggestions_df.where(
            col("suggested_account") == (col("voucher_no") % 10).cast("string")
        ).count()
        == 100_000
    )


def test_seasonal_factors_treat_missing_months_as_zero_sales(spark):
    # Sales total 120 in each of the two years: 0 in one month, 100 in another and 2 in each of the rest.
    monthly_sales = [
        (age, 100 if age % 12 == 3 else 2) for age in range(1, 25) if age % 12 != 5
    ]
    factors = seasonal_factors(
        spark.createDataFrame(monthly_sales, "age int, quantity int")
    )
    assert factors == pytest.approx(
        [{3: 5.5, 5: 0.5}.get(month, 0.6) for month in range(12)]
    )


def test_forecast_outperforms_naive_last_month_baseline(spark, large_folder, tmp_path):
    forecast_pdf = item_demand_forecast(
        spark, large_folder, output=str(tmp_path)
    ).toPandas()
    monthly_demand = fetch_statement_rows(large_folder, "_monthly_demand")
    september_demand = {
        item: float(quantity)
        for item, month, quantity in monthly_demand
        if month == date(2024, 9, 1)
    }
    actual = forecast_pdf.actual.astype(float)
    naive_forecast = forecast_pdf.inv_mast_uid.map(september_demand).fillna(0)
    model_rmse, baseline_rmse = (
        np.sqrt(((actual - predicted) ** 2).mean())
        for predicted in (forecast_pdf.forecast, naive_forecast)
    )
    assert model_rmse < 0.9 * baseline_rmse
    assert 0.7 < forecast_pdf.forecast.sum() / actual.sum() < 1.4
    assert list(load_latest_report(spark, tmp_path).values()) == pytest.approx(
        [model_rmse, baseline_rmse]
    )


def test_forecast_does_not_leak_future_orders(spark, small_folder, many_partitions):
    tables = open_tables(spark, small_folder)
    modified_tables = tables.replace(
        oe_order_line=tables["oe_order_line"].where("order_date < '2024-10-01'")
    )
    assert_same_predictions(
        *[
            item_demand_forecast(spark, source).drop("actual")
            for source in (tables, modified_tables)
        ]
    )


@pytest.mark.parametrize(
    "first_year", [2023, 2024], ids=["one training row", "no training rows"]
)
def test_models_handle_minimal_or_empty_training_data(spark, first_year):
    dates_by_id = {1: f"{first_year}-01-01", 2: "2024-06-01"}
    tables = make_tables(
        spark,
        apinv_hdr=[
            {"voucher_no": voucher_no, "date_created": day}
            for voucher_no, day in dates_by_id.items()
        ],
        apinv_line=[
            {"voucher_no": voucher_no, "purchase_account": "6100"}
            for voucher_no in dates_by_id
        ],
        po_hdr=[
            {"po_no": po_no, "company_no": "C1", "order_date": day}
            for po_no, day in dates_by_id.items()
        ],
        receipt_line=[
            {"po_number": po_no, "delete_flag": "N", "date_created": day}
            for po_no, day in dates_by_id.items()
        ],
    )
    assert 0 <= collect_sorted_tuples(voucher_dispute_model(spark, tables))[-1][-1] <= 1
    assert collect_sorted_tuples(delivery_lead_time_model(spark, tables))[-1][-1] == 0
    assert collect_sorted_tuples(expense_account_model(spark, tables))[-1][-1] == (
        "6100" if first_year == 2023 else None
    )
