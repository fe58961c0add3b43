"""Tests for the payables journal and backorder allocation, using hand-calculated expected results."""

import random
from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import col, when

from ledgerloom.operators.queues import allocate_fifo
from ledgerloom.reports import ledger
from ledgerloom.reports.sales import backorder_allocation
from ledgerloom.sinks.batches import BatchLog
from tests.sample_data import make_tables, collect_sorted_tuples


@pytest.fixture(scope="module")
def journal(spark):
    voucher = {
        "voucher_no": 1,
        "invoice_date": "2024-01-31T23:00:00",
        "invoice_amount": 100,
        "freight_amount": 5,
        "ap_account_no": " 2000\t",
        "cash_account_no": "1000",
        "charges": [
            {"purchase_acct_no": " ", "purchase_amt": 4},
            {"purchase_acct_no": "6000"},
            None,
        ],
        "vat": [{"vat_code_uid": 1, "tax_amt": 8}, {"vat_code_uid": 404, "tax_amt": 1}],
    }
    line = {"voucher_no": 1, "purchase_account": "5000", "purchase_amount": 45}
    payment = {
        "voucher_no": 1,
        "check_date": "2024-03-02",
        "amount_paid": 58,
        "terms_amount_taken": 2,
    }
    tables = make_tables(
        spark,
        apinv_hdr=[
            voucher,
            voucher | {"voucher_no": 2, "reverse_flag": "Y"},
            {"voucher_no": 3, "invoice_amount": 9},
        ],
        apinv_line=[line, line, line | {"voucher_no": 2}],
        payment_detail=[
            payment,
            payment | {"void": "Y"},
            payment | {"check_date": None},
            payment | {"voucher_no": 3},
        ],
        erp_setup=[
            {"kind": "vat_code", "vat_code_uid": 1, "chart_of_accts_uid": 7},
            {"kind": "account", "chart_of_accts_uid": 7, "account_no": "1400"},
        ],
    )
    return ledger.build_payables_journal(tables)


def test_voucher_and_payment_are_posted_in_their_respective_months(
    spark, journal, tmp_path
):
    january = date(2024, 1, 1)
    march = date(2024, 3, 1)
    published_df = ledger.publish_journal(journal, BatchLog(spark, str(tmp_path)))
    assert spark.read.parquet(f"{tmp_path}/batch-00000001").count() == 11
    assert collect_sorted_tuples(
        ledger.compute_trial_balance(published_df).drop(*ledger.BOOK_KEY)
    ) == [
        ("1000", march, 0, 58, -58),
        ("1400", january, 8, 0, 8),
        ("2000", january, 0, 100, -100),
        ("2000", march, 60, 0, -40),
        ("5000", january, 90, 0, 90),
        ("DISCOUNT", march, 0, 2, -2),
        ("FREIGHT", january, 5, 0, 5),
        ("SUSPENSE", january, 5, 8, -3),
    ]


@pytest.mark.parametrize(
    ("name", "value"),
    [("voucher_no", 9), ("posting_date", date(2024, 2, 1)), ("currency_id", 3)],
)
def test_unbalanced_journal_is_not_published(spark, journal, tmp_path, name, value):
    unbalanced_df = journal.withColumn(
        name, when(col("origin") == "freight", value).otherwise(col(name))
    )
    with pytest.raises(ledger.UnbalancedJournal):
        ledger.publish_journal(unbalanced_df, BatchLog(spark, str(tmp_path)))
    assert list(tmp_path.iterdir()) == []


def test_allocates_earliest_supply_to_earliest_demand(spark):
    def make_sales_line(order_no, quantity, required_date, location_id=1):
        item_location = {"inv_mast_uid": 1, "location_id": location_id}
        return item_location | {
            "order_no": order_no,
            "line_no": 1,
            "qty_ordered": quantity,
            "required_date": required_date,
        }

    due_dates = {1: None, 2: "2024-03-11T01:00:00", 3: "2024-03-01"}
    po_keys = [{"po_no": po_no, "company_no": "C1"} for po_no in due_dates]
    tables = make_tables(
        spark,
        oe_order_line=[
            make_sales_line(1, 9, None),
            make_sales_line(2, 6, "2024-03-10T23"),
            make_sales_line(3, 2, "2024-04-01"),
            make_sales_line(4, 1, None, 2),
        ],
        po_hdr=[
            key | {"location_id": 1, "date_due": due_dates[key["po_no"]]}
            for key in po_keys
        ],
        po_line=[
            key | {"line_no": 1, "inv_mast_uid": 1, "qty_ordered": 5, "qty_received": 1}
            for key in 2 * po_keys
        ],
    )
    assert collect_sorted_tuples(
        backorder_allocation(spark, tables).select(
            "order_no", "po_no", "quantity", "days_late"
        )
    ) == [
        (1, None, 5, None),
        (1, 1, 4, None),
        (2, 2, 2, 1),
        (2, 3, 4, 0),
        (3, 2, 2, 0),
        (4, None, 1, None),
    ]


def test_fifo_allocation_of_long_queues_matches_unit_by_unit_reference(
    spark, many_partitions
):
    rng = random.Random(3)
    demand, supply = (
        [
            (rng.choice([0, 0, 1, rng.randrange(40)]), rng.randint(1, 4), (i,))
            for i in range(num_rows)
        ]
        for num_rows in (600, 500)
    )
    expected_units = []
    for key in range(40):
        demand_units, supply_units = (
            [
                row
                for row_key, quantity, row in queue
                if row_key == key
                for _ in range(quantity)
            ]
            for queue in (demand, supply)
        )
        expected_units += [
            (key, *pair)
            for pair in zip(
                demand_units, supply_units + [None] * len(demand_units), strict=False
            )
        ]
    input_dfs = [
        spark.createDataFrame(
            rows, f"key int, quantity int, {name} struct<number: int>"
        )
        for name, rows in [("demand", demand), ("supply", supply)]
    ]
    allocations = allocate_fifo(*input_dfs, ["key"]).collect()
    assert {row[:3]: row.quantity for row in allocations} == Counter(
        expected_units
    ) and len(allocations) == len(set(expected_units))
