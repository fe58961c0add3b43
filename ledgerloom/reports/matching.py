"""Reconciliation of purchase orders against receipts, invoices and payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct, when

from ledgerloom.functions.dates import days_between
from ledgerloom.functions.numbers import TOTAL_TYPE, cast_to_total_type, or_zero, total
from ledgerloom.rules import (
    CHECK_KEY,
    ORDER_KEY,
    ORDER_LINE_KEY,
    RECEIPT_LINE_KEY,
    active_order_lines,
    distinct_order_lines,
    effective_payments,
    extended_value,
    invoiced_per_receipt_line,
    active_receipts,
    recent_orders,
    recent_receipts,
    unreversed_vouchers,
)
from ledgerloom.sources.tables import ErpTables, Source, open_tables

# Receipts have no company column, so the join key includes the item to disambiguate orders that share a number.
_RECEIVED_LINE_KEY = ["po_no", "line_no", "inv_mast_uid"]


def _receipts_by_order_line(tables: ErpTables) -> DataFrame:
    return active_receipts(tables["receipt_line"]).withColumns(
        {"po_no": col("po_number"), "line_no": col("po_line_number")}
    )


def three_way_match(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ordered, received and invoiced quantities and the match status of each active purchase-order line."""
    tables = open_tables(spark, source)
    line_totals = (
        _receipts_by_order_line(tables)
        .join(invoiced_per_receipt_line(tables), RECEIPT_LINE_KEY, "left")
        .groupBy(*_RECEIVED_LINE_KEY)
        .agg(
            F.sum("qty_received").alias("received"),
            F.sum("quantity_invoiced").alias("invoiced"),
        )
    )
    ordered = col("ordered")
    received = col("received")
    invoiced = col("invoiced")
    status = (
        when(invoiced > received, "over_invoiced")
        .when((received > ordered) & (received > 0), "over_received")
        .when(invoiced < received, "awaiting_invoice")
        .when(received != ordered, "awaiting_goods")
        .otherwise("matched")
    )
    return (
        active_order_lines(tables, "inv_mast_uid", "qty_ordered")
        .join(line_totals, _RECEIVED_LINE_KEY, "left")
        .withColumns(
            {
                "ordered": or_zero("qty_ordered"),
                "received": or_zero(received),
                "invoiced": or_zero(invoiced),
            }
        )
        .select(
            *ORDER_LINE_KEY,
            ordered,
            *cast_to_total_type("received", "invoiced"),
            status.alias("status"),
        )
    )


def received_not_invoiced(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the value of goods received but not yet invoiced per purchase order, for the period-end accrual."""
    tables = open_tables(spark, source)
    open_quantity = col("qty_received") - or_zero("quantity_invoiced")
    open_cost = (
        or_zero("extended_cost").cast("double") * open_quantity / col("qty_received")
    )
    return (
        recent_receipts(tables)
        .filter(col("qty_received") > 0)
        .join(invoiced_per_receipt_line(tables), RECEIPT_LINE_KEY, "left")
        .filter(open_quantity > 0)
        .groupBy("po_number", "currency_id")
        .agg(
            count("*").alias("open_lines"),
            F.sum(open_quantity).cast(TOTAL_TYPE).alias("open_quantity"),
            total(open_cost).alias("accrual"),
            F.min("date_created").alias("oldest_receipt"),
        )
    )


def purchase_price_variance(spark: SparkSession, source: Source) -> DataFrame:
    """Return the receipt lines whose unit cost differs from the ordered price, with the variance amount."""
    tables = open_tables(spark, source)
    order_lines = distinct_order_lines(tables["po_line"], "inv_mast_uid", "unit_price")
    unit_variance = col("unit_cost") - col("unit_price")
    return (
        _receipts_by_order_line(tables)
        .join(order_lines, _RECEIVED_LINE_KEY)
        .filter(unit_variance != 0)
        .join(tables["po_hdr"].select(*ORDER_KEY, "vendor_id"), ORDER_KEY, "left")
        .select(
            *RECEIPT_LINE_KEY,
            "company_no",
            "vendor_id",
            "unit_price",
            "unit_cost",
            extended_value("qty_received", unit_variance, "unit_size").alias(
                "variance"
            ),
        )
    )


def procure_to_pay_cycle(spark: SparkSession, source: Source) -> DataFrame:
    """Return each purchase order's stage (ordered, received, invoiced or paid), milestone dates and cycle time."""
    tables = open_tables(spark, source)
    receipt_stats = (
        _receipts_by_order_line(tables)
        .groupBy("po_no")
        .agg(
            count_distinct("receipt_number").alias("receipt_count"),
            F.min("date_created").alias("first_receipt"),
        )
    )
    vouchers = unreversed_vouchers(tables["apinv_hdr"]).select(
        "voucher_no", *ORDER_KEY, "invoice_date"
    )
    invoice_stats = vouchers.groupBy(*ORDER_KEY).agg(
        count("*").alias("voucher_count"), F.min("invoice_date").alias("first_invoice")
    )
    payment_stats = (
        effective_payments(tables)
        .select("voucher_no", "check_date", struct(*CHECK_KEY).alias("check"))
        .join(vouchers, "voucher_no")
        .groupBy(*ORDER_KEY)
        .agg(
            count_distinct("check").alias("check_count"),
            F.max("check_date").alias("last_payment"),
        )
    )
    stage = (
        when(col("check_count") > 0, "paid")
        .when(col("voucher_count") > 0, "invoiced")
        .when(col("receipt_count") > 0, "received")
        .otherwise("ordered")
    )
    return (
        recent_orders(tables)
        .join(receipt_stats, "po_no", "left")
        .join(invoice_stats, ORDER_KEY, "left")
        .join(payment_stats, ORDER_KEY, "left")
        .select(
            *ORDER_KEY,
            *[
                or_zero(name).alias(name)
                for name in ("receipt_count", "voucher_count", "check_count")
            ],
            "first_receipt",
            "first_invoice",
            "last_payment",
            days_between("order_date", "last_payment").alias("cycle_days"),
            stage.alias("stage"),
        )
    )
