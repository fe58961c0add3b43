"""Payments feed: paid vouchers and their checks. Includes voided checks and excludes those with a null check date."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, desc, transform

from ledgerloom.feeds.feed import Feed
from ledgerloom.functions.codes import (
    currency_code,
    is_electronic,
    is_set,
    payment_method,
)
from ledgerloom.functions.columns import select_struct_fields, record
from ledgerloom.functions.dates import iso_timestamp
from ledgerloom.functions.numbers import or_zero
from ledgerloom.functions.text import clean_text, id_to_string
from ledgerloom.operators.filters import changed_since, filter_on_day, filter_equal
from ledgerloom.operators.nesting import collect_sorted
from ledgerloom.operators.paging import Page, assign_pages
from ledgerloom.parameters import Moment
from ledgerloom.sources.tables import ErpTables, Source, open_tables

_VOUCHER_COLUMNS = (
    "voucher_no",
    "voucher_company",
    "vendor_id",
    "invoice_no",
    "invoice_date",
    "invoice_amount",
    "currency_id",
    "voucher_ref_inv_no",
    "ap_account_no",
    "cash_account_no",
    "approved",
    "po_no",
    "paid_in_full",
)


def select_payments(
    tables: ErpTables,
    *,
    company: str | None = None,
    vendor: int | None = None,
    voucher: int | None = None,
    invoice_no: str | None = None,
    po_no: int | None = None,
    check_date: Moment | None = None,
    updated_since: Moment | None = None,
) -> DataFrame:
    """Return payment rows with a non-null check date, joined to their voucher header.

    ``check_date`` and ``updated_since`` filter the payments, so each document contains only the matching checks.
    The other filters apply to the voucher.
    """
    payments = tables.around(
        "payment_detail",
        changed_from=updated_since,
        dated_from=check_date,
        dated_to=check_date,
    )
    payments = payments.filter(col("check_date").isNotNull())
    payments = changed_since(
        filter_on_day(payments, "check_date", check_date), updated_since
    )
    vouchers = filter_equal(
        tables["apinv_hdr"],
        company_no=company,
        vendor_id=vendor,
        voucher_no=voucher,
        invoice_no=invoice_no,
        po_no=po_no,
    ).withColumnRenamed("company_no", "voucher_company")
    # Force a sort-merge join: when only key columns are read, Spark's size estimate for either side is so low that
    # it would broadcast millions of rows.
    return payments.join(vouchers.select(*_VOUCHER_COLUMNS).hint("merge"), "voucher_no")


def assemble_payments(tables: ErpTables, rows: DataFrame) -> DataFrame:
    """Aggregate payment rows into one row per voucher, with a ``payments`` array and the latest modification time."""
    payment = record(
        check_date="check_date",
        check_no="check_no",
        bank_no="bank_no",
        method=payment_method(is_electronic("transmission_method")),
        amount_paid=or_zero("amount_paid"),
        terms_amount_taken=or_zero("terms_amount_taken"),
        company_no="company_no",
    )
    return (
        rows.withColumn("payment", payment)
        .groupBy(*_VOUCHER_COLUMNS)
        .agg(
            collect_sorted("payment").alias("payments"),
            F.max("date_last_modified").alias("date_last_modified"),
        )
    )


def _currency() -> Column:
    """Return the currency code, falling back to the raw id. Unlike the other feeds, this also emits id 0."""
    return coalesce(currency_code("currency_id"), col("currency_id").cast("string"))


def _format_payment(payment: Column) -> Column:
    return record(
        method=payment["method"],
        check_no=clean_text(payment["check_no"]),
        check_date=iso_timestamp(payment["check_date"]),
        paid_in_full=is_set("paid_in_full"),
        amount_paid=payment["amount_paid"],
        terms_amount_taken=payment["terms_amount_taken"],
    )


def payment_document(source_id: str) -> Column:
    """Build the output struct for an assembled paid voucher. The source id is not included."""

    def build_line_struct(formatted_payment: Column) -> Column:
        return record(
            method=formatted_payment["method"],
            checkNumber=formatted_payment["check_no"],
            checkDate=formatted_payment["check_date"],
            paidInFull=formatted_payment["paid_in_full"],
            amountPaid=formatted_payment["amount_paid"],
            termsAmountTaken=formatted_payment["terms_amount_taken"],
        )

    return record(
        companyNumber=clean_text("voucher_company"),
        vendorId=id_to_string("vendor_id"),
        invoiceNumber=clean_text("invoice_no"),
        invoiceDate=iso_timestamp("invoice_date"),
        invoiceAmount="invoice_amount",
        voucherNumber=id_to_string("voucher_no"),
        currency=_currency(),
        voucherRefInvoiceNumber=clean_text("voucher_ref_inv_no"),
        apAccountNumber=clean_text("ap_account_no"),
        cashAccountNumber=clean_text("cash_account_no"),
        approved=is_set("approved"),
        poNumber=id_to_string("po_no"),
        PaymentLine=transform(
            transform("payments", _format_payment), build_line_struct
        ),
    )


PAYMENTS = Feed(
    "payments",
    select_payments,
    assemble_payments,
    payment_document,
    order={"invoice_date": desc, "voucher_no": asc},
    grouped_by="voucher_no",
)


def payment_detail_feed(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Publish one document per paid voucher. Accepts the options of ``Feed.publish`` and ``select_payments``."""
    return PAYMENTS.publish(open_tables(spark, source), **options).select(
        "voucher_no",
        clean_text("voucher_company").alias("company_no"),
        clean_text("invoice_no").alias("invoice_no"),
        iso_timestamp("invoice_date").alias("invoice_date"),
        "invoice_amount",
        _currency().alias("currency"),
        is_set("approved").alias("approved"),
        transform("payments", _format_payment).alias("payments"),
    )


def payments_on_day(spark: SparkSession, source: Source, *, day: Moment) -> DataFrame:
    """Return the remittance list for ``day``: the vouchers paid that day, each with only that day's checks."""
    return PAYMENTS.build(open_tables(spark, source), check_date=day).select(
        "voucher_no",
        "vendor_id",
        "invoice_amount",
        select_struct_fields(
            "payments", "check_no", "bank_no", "method", "amount_paid"
        ).alias("payments"),
    )


def payment_row_pages(
    spark: SparkSession, source: Source, *, limit: int | None = None, **filters
) -> DataFrame:
    """Return flat payment rows with their position in feed order and page number. A voucher may span two pages."""
    columns = [
        "voucher_no",
        "invoice_date",
        "check_date",
        "check_no",
        "bank_no",
        "company_no",
        "amount_paid",
    ]
    rows = select_payments(open_tables(spark, source), **filters).select(*columns)
    sort_order = [
        *PAYMENTS.sort_order(),
        *[name for name in columns if name not in PAYMENTS.order],
    ]
    return assign_pages(
        rows, sort_order, Page.of_payables(limit=limit).size, copies=True
    ).select("position", "page", *columns)
