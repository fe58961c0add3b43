"""Tests for feed documents, filters and pagination."""

import json
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, from_json

from ledgerloom import open_tables
from ledgerloom.feeds import (
    finance_setup,
    items,
    purchase_orders,
    receipts,
    sales_orders,
)
from ledgerloom.feeds.payables_feeds import PAYABLES_FEEDS
from ledgerloom.operators.paging import Page
from ledgerloom.parameters import ParameterError
from tests.sample_data import (
    make_tables,
    read_json_lines,
    collect_dicts,
    collect_sorted_tuples,
)

FEEDS = PAYABLES_FEEDS | {"sales_orders": sales_orders.SALES_ORDERS}
DAY = "2024-03-15"
DAY_TEXT = "2024-03-15T00:00:00.000Z"


@pytest.fixture
def published(spark, tmp_path):
    """Return a helper that publishes a feed from the given rows and reads back the output documents."""

    def publish(
        feed_name: str, options: dict | None = None, **table_rows
    ) -> list[dict]:
        FEEDS[feed_name].publish(
            make_tables(spark, **table_rows), str(tmp_path), "TEST", **(options or {})
        )
        return read_json_lines(max(tmp_path.iterdir()))

    return publish


def header(po_no=1, company_no="C1", **overrides):
    return {"po_no": po_no, "company_no": company_no, "order_date": DAY} | overrides


def make_order_line(line_no, unit_price, po_no=1, company_no="C1", **overrides):
    return {
        "po_no": po_no,
        "company_no": company_no,
        "line_no": line_no,
        "qty_ordered": 1,
        "unit_price": unit_price,
    } | overrides


def make_terms_tier(terms_id, **overrides):
    return {"kind": "terms", "terms_id": terms_id} | overrides


def test_purchase_order_document(published):
    notes = [
        {"note_id": 4, "topic": " Late ", "note": "call", "date_created": DAY},
        {"note_id": 0, "topic": " "},
    ]
    (document,) = published(
        "purchase_orders",
        po_hdr=[
            header(
                vendor_id=0,
                location_id=20,
                requested_by=5,
                currency_id=9,
                po_desc=" Bolts ",
                notes=notes,
            )
        ],
        po_line=[
            make_order_line(
                1,
                50,
                inv_mast_uid=3,
                item_id=" B-1",
                qty_ordered=10,
                unit_quantity=12,
                pricing_unit_size=100,
            )
        ],
        inv_mast=[
            {
                "inv_mast_uid": 3,
                "locations": [
                    {"location_id": 10, "gl_account_no": "1"},
                    {"location_id": 20, "gl_account_no": "1300 "},
                ],
            }
        ],
        erp_setup=[
            {"kind": "contact", "contact_id": 5, "first_name": " ", "last_name": "Orv"}
        ],
    )
    assert document == {
        "erpSourceId": "TEST",
        "externalSystemId": "1",
        "isActive": True,
        "companyId": "C1",
        "location_id": "20",
        "amount": 60,
        "currencyCode": "9",
        "orderIdentifier": "1",
        "orderIdentifier2": "",
        "registerDate": DAY_TEXT,
        "dueDate": None,
        "PODate": None,
        "last_modified": None,
        "vendor": "0",
        "reference": "Orv",
        "reference2": "Bolts",
        "paymentTerm": None,
        "purchaseOrderLines": [
            {
                "erpSourceId": "TEST",
                "externalSystemId": "1;1",
                "isActive": True,
                "amount": 60,
                "dimensions": "1300",
                "lineNumber": "1",
                "itemId": "B-1",
                "itemDescription": None,
                "qtyOrdered": 10,
                "qtyReceived": 0,
                "qtyToVouch": None,
                "unitSize": 12,
                "unit": None,
                "pricingUnitSize": 100,
                "unitPrice": 50,
                "pricingUnit": None,
                "mfgPartNo": None,
                "isComplete": False,
                "isCanceled": False,
                "isClosed": False,
                "isVouchCompleted": False,
                "deleteFlag": False,
                "reference": "Orv",
                "reference2": " Bolts ",
                "isTwoWayMatch": "false",
            }
        ],
        "purchaseOrderComments": [
            {
                "erpSourceId": "TEST",
                "externalSystemId": "1;comment",
                "commentDate": None,
                "comment": None,
            },
            {
                "erpSourceId": "TEST",
                "externalSystemId": "1;4",
                "commentDate": DAY_TEXT,
                "comment": "Late  call",
            },
        ],
    }


def test_order_totals_are_per_company_and_exclude_canceled_but_not_deleted_lines(spark):
    tables = make_tables(
        spark,
        po_hdr=[
            header(1),
            header(1, "C2"),
            header(2),
            header(3, order_date="2019-12-31T23:59:59"),
        ],
        po_line=[
            *[
                make_order_line(10, 10),
                make_order_line(9, 20, delete_flag="Y"),
                make_order_line(1, 40, cancel_flag="Y"),
            ],
            *[make_order_line(line_no, 0.125, company_no="C2") for line_no in (1, 2)],
        ],
    )
    feed_df = purchase_orders.purchase_order_feed(spark, tables)
    assert collect_sorted_tuples(
        feed_df.select(
            "po_no", "company_no", "amount", col("lines.amount").alias("lines")
        )
    ) == [
        (1, "C1", 30, [40, 20, 10]),
        (1, "C2", 0.25, [0.13, 0.13]),
        (2, "C1", 0, []),
    ]


def test_voucher_document(published):
    charge = {
        "company_id": "C1",
        "purchase_acct_no": "60",
        "purchase_desc": "Freight",
        "purchase_amt": 5,
        "disputed_flag": "Y",
    }
    voucher = {
        "voucher_no": 7,
        "vendor_id": 0,
        "company_no": "C1",
        "branch_id": "B",
        "invoice_no": "N" * 31,
        "currency_id": 0,
        "amount_paid": 100,
        "date_created": DAY,
        "charges": [charge],
        "vat": [{"vat_code_uid": 99, "tax_amt": 1}],
    }
    (document,) = published(
        "vouchers",
        apinv_hdr=[voucher],
        apinv_line=[{"voucher_no": 7, "company_no": "C2", "purchase_account": "60"}],
        erp_setup=[
            {"kind": "account", "account_no": "60", "company_no": "C1"},
            *[
                {
                    "kind": "location",
                    "location_id": location_id,
                    "company_no": "C1",
                    "default_branch_id": "B",
                }
                for location_id in (30, 20)
            ],
        ],
    )
    assert document["header"] == {
        "voucherNumber": "7",
        "vendorId": None,
        "companyId": "C1",
        "branchId": "B",
        "locationId": "20",
        "poType": "Non-PO",
        "poNumber": None,
        "invoiceNumber": "N" * 31,
        "invoiceDate": None,
        "homeCurrencyAmount": None,
        "invoiceAmount": None,
        "currencyId": None,
        "exchangeRate": None,
        "period": None,
        "yearForPeriod": None,
        "disputed": False,
        "freightAmount": None,
        "termsAmountTaken": None,
        "amountPaid": 100,
        "totalAmountPaid": None,
        "paidInFull": False,
        "approved": False,
        "canceled": False,
        "dateCreated": DAY_TEXT,
        "dateLastModified": None,
    }
    assert document["lines"] == [
        {
            "detailType": "CHARGE",
            "itemId": "Freight",
            "description": "N" * 30,
            "quantity": 1,
            "unitPrice": 5,
            "purchaseAmount": 5,
            "disputed": True,
            "disputedAmount": 5,
            "lineFreightAmount": 0,
            "lineFreightAmountDisplay": 0,
        }
    ]


def test_payment_document_includes_voided_checks_and_excludes_undated_checks(published):
    check = {"voucher_no": 7, "check_no": " 11", "bank_no": 1, "company_no": "C2"}
    assert published(
        "payments",
        apinv_hdr=[
            {
                "voucher_no": 7,
                "company_no": "C1",
                "currency_id": 0,
                "paid_in_full": "Y",
            },
            {"voucher_no": 8},
        ],
        payment_detail=[
            check
            | {
                "check_date": DAY,
                "void": "Y",
                "transmission_method": 2694,
                "amount_paid": 3,
            },
            check,
        ],
    ) == [
        {
            "companyNumber": "C1",
            "vendorId": None,
            "invoiceNumber": None,
            "invoiceDate": None,
            "invoiceAmount": None,
            "voucherNumber": "7",
            "currency": "0",
            "voucherRefInvoiceNumber": None,
            "apAccountNumber": None,
            "cashAccountNumber": None,
            "approved": False,
            "poNumber": None,
            "PaymentLine": [
                {
                    "method": "ACH/EFT",
                    "checkNumber": "11",
                    "checkDate": DAY_TEXT,
                    "paidInFull": True,
                    "amountPaid": 3,
                    "termsAmountTaken": 0,
                }
            ],
        }
    ]


def test_receipt_document_matches_lines_against_invoices(published):
    receipt_line = {
        "receipt_number": 5,
        "po_number": 1,
        "delete_flag": "N",
        "date_created": DAY,
        "inv_mast_uid": 3,
        "qty_received": 10,
    }
    invoice_lines = [
        (1, 6, "Y", 704),
        (1, 4, None, 704),
        (2, 10, "N", 704),
        (3, 10, "Y", 700),
        (4, 9, "Y", 704),
    ]
    (document,) = published(
        "receipts",
        receipt_line=[
            receipt_line | {"po_line_number": line_no, "vouch_complete": "stored"}
            for line_no in (1, 2, 3, 4)
        ],
        apinv_line=[
            dict(
                zip(
                    [
                        "po_line_number",
                        "quantity_invoiced",
                        "reconciled_flag",
                        "row_status_flag",
                    ],
                    row,
                    strict=True,
                ),
                receipt_number=5,
            )
            for row in invoice_lines
        ],
        po_hdr=[header(location_id=20)],
        inv_mast=[{"inv_mast_uid": 3, "item_id": "B-1"}],
    )
    lines = document.pop("lines")
    assert [line["vouch_complete"] for line in lines] == ["Y", "N", "stored", "N"]
    assert lines[0] == {
        "po_line_number": 1,
        "item_id": "B-1",
        "item_desc": None,
        "qty_received": 10,
        "unit_size": None,
        "unit": None,
        "unit_cost": None,
        "pricing_unit": None,
        "total": None,
        "unitprice_size": None,
        "vouch_complete": "Y",
    }
    assert document == {
        "receipt_number": 5,
        "po_number": 1,
        "companyId": "C1",
        "location_id": "20",
        "currency": None,
        "date_created": DAY_TEXT,
        "date_last_modified": None,
        "approved": None,
    }


def test_supplier_document(published):
    vendor = {
        "vendor_id": 4,
        "company_id": "C1",
        "ap_account_no": "2000",
        "default_terms_id": "T",
        "date_last_modified": "2021-01-01",
    }
    address = {
        "mail_address1": " 1 Quay",
        "mail_address2": " ",
        "mail_city": "",
        "mail_state": "QX",
        "delete_flag": "Y",
    }
    assert published(
        "suppliers",
        vendor_master=[vendor | {"address": address}, vendor | {"vendor_id": 5}],
        erp_setup=[
            make_terms_tier("T", discount_pct=0.02, net_days=30, date_last_modified=DAY)
        ],
    ) == [
        {
            "erpSourceId": "TEST",
            "externalSystemId": 4,
            "isActive": False,
            "companyId": "C1",
            "currencyCode": "UNKNOWN",
            "name": None,
            "paymentTerm": "T",
            "supplierId": "4",
            "ledgerDimension1": "2000",
            "taxDimension1": None,
            "clearance1Dimension1": "2000",
            "taxIndicator1": None,
            "taxIndicator2": None,
            "streetAddress": "1 Quay",
            "city": None,
            "zip": None,
            "country": None,
            "telephone": None,
            "fax": None,
            "homepage": None,
            "emailAddress": None,
            "state": "QX",
            "isProcurable": False,
            "prepayment": True,
            "updatedAt": DAY_TEXT,
            "terms": {
                "id": "T",
                "description": None,
                "discountPercent": 0.02,
                "discountDays": None,
                "netDays": 30,
            },
        }
    ]


def test_payment_terms_document(published):
    tiers = [
        make_terms_tier(" T", discount_pct=0.01, discount_days=20, net_days=30),
        make_terms_tier("T", discount_pct=0.02, discount_days=10),
    ]
    documents = published(
        "payment_terms",
        {"company": "C2"},
        erp_setup=[
            *tiers,
            make_terms_tier("Z", terms_day_of_month=5),
            make_terms_tier(" "),
        ],
    )
    tiered_terms, no_discount_terms = sorted(
        documents, key=lambda document: document["paymentTermId"]
    )
    assert [
        (line["cashDiscountPercentage"], line["numberOfDays"])
        for line in tiered_terms["lines"]
    ] == [(2, 10), (1, 20), (0, 30)]
    assert tiered_terms["startDate"] is None
    assert no_discount_terms == {
        "erpSourceId": "TEST",
        "externalSystemId": "C2;Z",
        "isActive": True,
        "companyId": "C2",
        "paymentTermId": "Z",
        "name": "Z",
        "description": "Z",
        "updatedAt": None,
        "startDate": {"type": "InvoiceDate", "numberOfMonths": 0},
        "lines": [
            {
                "cashDiscountPercentage": 0,
                "endOfMonth": False,
                "numberOfDays": 0,
                "numberOfMonths": 0,
            }
        ],
    }


def test_sales_order_document(published):
    base_row = {
        "order_no": 3,
        "job_name": "JOB-1",
        "completed": "Y",
        "approved": "N",
        "inv_mast_uid": 1,
        "qty_ordered": 5,
    }
    lines = [
        {"qty_invoiced": 5, "line_cancel_flag": "Y"},
        {},
        {"qty_canceled": 2},
        {"inv_mast_uid": 404},
    ]
    (document,) = published(
        "sales_orders",
        oe_order_line=[
            base_row | line | {"line_no": line_no} for line_no, line in enumerate(lines)
        ]
        + [{"order_no": 0}],
        inv_mast=[{"inv_mast_uid": 1}],
    )
    assert (len(document["header"]), len(document["lines"][0])) == (24, 17)
    assert (document["header"]["status"], document["header"]["order_ref"]) == (
        "Unapproved",
        "JOB-1",
    )
    assert [(line["status"], line["cancel_flag"]) for line in document["lines"]] == [
        ("Fulfilled", "Y"),
        ("New", None),
        ("Unknown", None),
    ]


@pytest.mark.parametrize(
    ("name", "option", "column"),
    [
        ("purchase_orders", "company", "company_no"),
        ("purchase_orders", "vendor", "vendor_id"),
        ("purchase_orders", "po_no", "po_no"),
        ("vouchers", "voucher", "voucher_no"),
        ("vouchers", "vendor", "vendor_id"),
        ("payments", "company", "voucher_company"),
        ("payments", "vendor", "vendor_id"),
        ("payments", "voucher", "voucher_no"),
        ("payments", "invoice_no", "invoice_no"),
        ("payments", "po_no", "po_no"),
        ("receipts", "receipt_number", "receipt_number"),
        ("receipts", "po_no", "po_number"),
        ("suppliers", "company", "company_id"),
        ("sales_orders", "order_no", "order_no"),
    ],
)
def test_filter_returns_complete_documents_from_unfiltered_feed(
    spark, tiny_folder, name, option, column
):
    tables = open_tables(spark, tiny_folder)
    all_rows = collect_dicts(FEEDS[name].build(tables), *FEEDS[name].order)
    filter_value = next(row[column] for row in all_rows if row[column])
    filtered_rows = collect_dicts(
        FEEDS[name].build(tables, **{option: filter_value}), *FEEDS[name].order
    )
    assert filtered_rows == [row for row in all_rows if row[column] == filter_value]


@pytest.mark.parametrize(
    "filters",
    [{"order_date_to": "June"}, {"updated_since": "2024-13-01"}, {"vendor": "12x"}],
)
def test_malformed_filter_raises_before_writing(spark, tiny_folder, tmp_path, filters):
    with pytest.raises(ParameterError):
        purchase_orders.purchase_order_feed(
            spark, tiny_folder, output=str(tmp_path), **filters
        )
    assert list(tmp_path.iterdir()) == []


@pytest.mark.parametrize("name", FEEDS)
def test_page_contains_complete_documents_in_feed_order(
    spark, tiny_folder, tmp_path, name
):
    feed = FEEDS[name]
    tables = open_tables(spark, tiny_folder)
    feed.publish(tables, str(tmp_path), page=Page(1, 2000))
    feed.publish(tables, str(tmp_path), page=Page(2, 5))
    feed.publish(tables, str(tmp_path))
    ordered_documents, page_documents, all_documents = map(
        read_json_lines, sorted(tmp_path.iterdir())
    )
    assert sorted(ordered_documents, key=repr) == sorted(all_documents, key=repr)
    assert page_documents == ordered_documents[5:10]
    assert feed.envelope(tables, Page(2, 5)).first().total == len(all_documents)


def test_receipt_page(spark, small_folder):
    all_documents = collect_dicts(
        receipts.RECEIPTS.documents(
            receipts.RECEIPTS.build(open_tables(spark, small_folder))
        ),
        "receipt_number",
    )
    envelope = {
        "page": 2,
        "page_size": 40,
        "total": len(all_documents),
        "total_pages": -(-len(all_documents) // 40),
        "last_page": False,
    }
    page_documents = collect_dicts(
        receipts.receipt_page(spark, small_folder, page=2, limit=40), "receipt_number"
    )
    assert page_documents == [
        document | {"envelope": envelope} for document in all_documents[40:80]
    ]


def test_order_lookups_return_latest_visible_order(spark):
    tables = make_tables(
        spark,
        po_hdr=[
            header(1, "C1", date_last_modified=DAY),
            header(1, "C2", order_date="2024-04-01"),
            header(2, order_date="2019-01-01"),
        ],
        po_line=[make_order_line(1, 5), make_order_line(1, 5)],
    )
    requests_df = spark.createDataFrame(
        [(1, None), (1, None), (1, "C1"), (1, "C3"), (2, None)],
        "po_no long, company_no string",
    )
    assert collect_sorted_tuples(
        purchase_orders.lookup_orders(tables, requests_df).drop(
            "vendor_id", "order_date"
        )
    ) == [
        (1, None, True, "C2", 0),
        (1, "C1", True, "C1", 2),
        (1, "C3", False, None, None),
        (2, None, False, None, None),
    ]
    documents_df = purchase_orders.lookup_order_documents(
        tables, requests_df, updated_since=DAY
    ).withColumn("document", from_json("document", "companyId string, amount double"))
    assert collect_sorted_tuples(
        documents_df.select(
            "po_no", "asked_company", "document.companyId", "document.amount"
        )
    ) == [
        (1, None, "C1", 10),
        (1, "C1", "C1", 10),
        (1, "C3", None, None),
        (2, None, None, None),
    ]


def test_order_number_takes_precedence_over_job_name(spark):
    orders = [
        (12, "A"),
        (13, "12"),
        (15, "B"),
        (14, "B"),
        (0, "C"),
        (16, "C"),
        (17, "12.0"),
    ]
    tables = make_tables(
        spark,
        oe_order_line=[
            {"order_no": order_no, "job_name": job_name}
            for order_no, job_name in orders
        ],
    )
    expected = {
        "12": 12,
        " +012 ": 12,
        "12.0": 17,
        "B": 14,
        "b": None,
        "C": None,
        "0": None,
        "9" * 30: None,
    }
    requests_df = spark.createDataFrame(
        [(reference,) for reference in expected], "reference string"
    )
    resolved_df = sales_orders.sales_order_lookup(spark, tables, requests=requests_df)
    assert dict(resolved_df.select("reference", "order_no").collect()) == expected


def test_sales_order_document_lookup_matches_feed(spark, folder, tmp_path):
    sales_orders.sales_order_status_feed(spark, folder, output=str(tmp_path))
    documents = {
        row["header"]["order_no"]: row
        for row in read_json_lines(tmp_path / "batch-00000001")
    }
    expected = {
        row.reference: documents.get(row.order_no)
        for row in sales_orders.sales_order_lookup(spark, folder).collect()
    }
    lookup_rows = sales_orders.sales_order_document_lookup(spark, folder).collect()
    assert {
        row.reference: json.loads(row.document) if row.found else None
        for row in lookup_rows
    } == expected


def test_item_parameters(spark, tmp_path):
    rows = [
        {
            "inv_mast_uid": uid,
            "item_id": "A" * 50 if uid < 12 else f"I{uid}",
            "inactive": "NY"[uid % 2],
        }
        for uid in range(16)
    ]
    tables = make_tables(spark, inv_mast=rows)
    assert collect_sorted_tuples(
        items.item_list(spark, tables, inactive="FALSE", limit=2)
    ) == [(1, "I14", None), (2, "I12", None)]
    assert collect_sorted_tuples(
        items.item_list(spark, tables, inactive="no", order="asc", page=8, limit=1)
    ) == [(8, "I15", None)]
    assert (
        items.item_detail_feed(
            spark, tables, item_id="A" * 50, output=str(tmp_path)
        ).count()
        == 10
    )
    assert read_json_lines(tmp_path / "batch-00000001")[0]["weight"] is None
    requests_df = spark.createDataFrame(
        [(" " + "A" * 60,), ("i12",)], "requested_id string"
    )
    assert collect_sorted_tuples(
        items.item_lookup(spark, tables, requests=requests_df).select(
            "found", "inv_mast_uid"
        )
    ) == [(False, None), (True, 0)]


def test_exchange_rates(spark):
    rates = [
        {
            "kind": "exchange_rate",
            "from_currency_id": 3,
            "to_currency_id": 6,
            "exchange_rate": rate,
        }
        for rate in (1.35, 0, 1e-9)
    ]
    result_df = finance_setup.exchange_rates(make_tables(spark, erp_setup=rates))
    assert [tuple(map(str, row[:4])) for row in collect_sorted_tuples(result_df)] == [
        ("USD", "None", "0.0000", "None"),
        ("USD", "None", "0.0000", "None"),
        ("USD", "None", "1.3500", "0.7407"),
    ]


def test_rate_and_period_feeds_preserve_null_fields(spark, tmp_path):
    periods = [
        {"kind": "period", "year_for_period": 2024, "period": period_no}
        for period_no in (2, 1)
    ]
    tables = make_tables(
        spark, erp_setup=[{"kind": "exchange_rate", "exchange_date": DAY}, *periods]
    )
    finance_setup.exchange_rate_feed(spark, tables, output=str(tmp_path))
    finance_setup.fiscal_period_feed(spark, tables, year=2024, output=str(tmp_path))
    (rate,), written_periods = map(read_json_lines, sorted(tmp_path.iterdir()))
    assert list(rate.values()) == [None, None, None, None, DAY_TEXT]
    assert [
        (period["period"], period["ending_date"]) for period in written_periods
    ] == [(1, None), (2, None)]


def test_fiscal_periods_default_to_current_year(spark):
    current_year = datetime.now(UTC).year
    tables = make_tables(
        spark,
        erp_setup=[
            {"kind": "period", "year_for_period": year}
            for year in (current_year, current_year - 1)
        ],
    )
    assert collect_sorted_tuples(
        finance_setup.fiscal_period_feed(spark, tables).select("year_for_period")
    ) == [(current_year,)]
    with pytest.raises(ParameterError):
        finance_setup.fiscal_periods(tables, "2024.5")
