"""Goods receipts, with each line matched against the supplier's invoices."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, last, struct, when

from ledgerloom.defaults import HISTORY_START
from ledgerloom.feeds.feed import Feed
from ledgerloom.functions.codes import currency_code_or_id
from ledgerloom.functions.columns import select_struct_fields, record
from ledgerloom.functions.numbers import cast_to_total_type, total, zero_to_null
from ledgerloom.functions.text import clean_text, id_to_string, trim
from ledgerloom.operators.filters import changed_since, filter_equal, filter_date_range
from ledgerloom.operators.joins import (
    semi_join_parents,
    join_group_aggregates,
    union_all,
)
from ledgerloom.operators.nesting import collect_sorted, first_in_order
from ledgerloom.operators.paging import Page, assign_pages
from ledgerloom.operators.skew import salted_join
from ledgerloom.parameters import Moment
from ledgerloom.rules import (
    RECEIPT_LINE_KEY,
    invoiced_per_receipt_line,
    active_receipts,
    recent_receipts,
)
from ledgerloom.sources.tables import BILLING, ErpTables, Source, open_tables

_HEADER_COLUMNS = (
    "po_number",
    "company_no",
    "location_id",
    "currency_id",
    "date_created",
    "approved",
)


def select_receipts(
    tables: ErpTables,
    *,
    receipt_number: int | None = None,
    po_no: int | None = None,
    updated_since: Moment | None = None,
    history_start: Moment | None = HISTORY_START,
) -> DataFrame:
    """Return the receipt lines matching the filters, joined to their order and item. Lines missing either are dropped.

    Receipts have no company column, so a line appears once for each company that has an order with that number.
    """
    lines = tables.around(
        "receipt_line", changed_from=updated_since, dated_from=history_start
    )
    lines = filter_equal(
        active_receipts(lines), receipt_number=receipt_number, po_number=po_no
    )
    lines = changed_since(
        filter_date_range(lines, "date_created", history_start), updated_since
    )
    orders = tables["po_hdr"].select(
        col("po_no").alias("po_number"), "company_no", "location_id"
    )
    items = tables["inv_mast"].select("inv_mast_uid", "item_id", "item_desc")
    lines_with_orders = salted_join(lines, orders, ["po_number"], RECEIPT_LINE_KEY)
    return salted_join(
        lines_with_orders, items, ["inv_mast_uid"], RECEIPT_LINE_KEY, counted=lines
    )


def count_receipt_rows(tables: ErpTables) -> DataFrame:
    """Count the rows that ``select_receipts`` returns without filters, as ``total``.

    Counts are aggregated before the join to avoid skew. Rows containing only a hot key compress so well that adaptive
    query execution would not detect their partition as skewed.
    """
    order_counts = (
        tables["po_hdr"]
        .groupBy(col("po_no").alias("po_number"))
        .agg(count("*").alias("orders"))
    )
    line_counts = (
        recent_receipts(tables)
        .groupBy("po_number", "inv_mast_uid")
        .agg(count("*").alias("lines"))
    )
    row_count = F.sum(col("lines") * col("orders")).alias("rows")
    item_counts = (
        join_group_aggregates(line_counts, order_counts, ["po_number"])
        .groupBy("inv_mast_uid")
        .agg(row_count)
    )
    return semi_join_parents(item_counts, tables["inv_mast"], ["inv_mast_uid"]).agg(
        total("rows").alias("total")
    )


def _aggregate_invoice_totals(tables: ErpTables) -> DataFrame:
    """Return invoice totals per receipt line, excluding receipt 0, which invoice lines use for "no receipt"."""
    totals = invoiced_per_receipt_line(tables).filter(col("receipt_number") != 0)
    return totals.select(*RECEIPT_LINE_KEY, struct("*").alias("invoiced"))


def _vouch_complete(invoiced: Column) -> Column:
    is_billed = invoiced["po_line_number"] == col("po_line_number")
    is_settled = (invoiced["quantity_invoiced"] >= col("qty_received")) & (
        invoiced["unreconciled_count"] == 0
    )
    return (
        when(is_billed & is_settled, "Y")
        .when(is_billed, "N")
        .otherwise(col("vouch_complete"))
    )


def match_invoices(lines: DataFrame, tables: ErpTables) -> DataFrame:
    """Recompute ``vouch_complete`` from the invoices, as the stored flag is often stale.

    A line is complete once it is fully invoiced and reconciled. Lines without invoices keep the stored flag. The join
    key is the receipt line, so a very large receipt is distributed across all tasks.
    """
    matched = lines.join(_aggregate_invoice_totals(tables), RECEIPT_LINE_KEY, "left")
    return matched.withColumn("vouch_complete", _vouch_complete(col("invoiced"))).drop(
        "invoiced"
    )


def _match_within_receipts(lines: DataFrame, tables: ErpTables) -> DataFrame:
    """Apply the ``match_invoices`` logic with a window, for documents that must be partitioned by receipt anyway.

    Each invoice total is unioned in, sorted just before its line and forward-filled. Unlike a join, this avoids an
    extra shuffle of the wide line rows.
    """
    is_line = col("invoiced").isNull()
    receipt_window = Window.partitionBy("receipt_number").orderBy(
        "po_line_number", is_line
    )
    running_window = receipt_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    merged = union_all([lines, _aggregate_invoice_totals(tables)]).withColumn(
        "last", last("invoiced", True).over(running_window)
    )
    return (
        merged.filter(is_line)
        .withColumn("vouch_complete", _vouch_complete(col("last")))
        .drop("invoiced", "last")
    )


def assemble_receipts(tables: ErpTables, lines: DataFrame) -> DataFrame:
    """Aggregate receipt lines into one row per receipt, taking the header columns from its first line."""
    line_struct = record(
        po_line_number="po_line_number",
        item_id="item_id",
        item_desc="item_desc",
        qty_received="qty_received",
        unit_size="unit_size",
        unit="unit_of_measure",
        unit_cost="unit_cost",
        pricing_unit="pricing_unit",
        total="extended_cost",
        unitprice_size="pricing_unit_size",
        vouch_complete="vouch_complete",
    )
    return (
        _match_within_receipts(lines, tables)
        .withColumn("line", line_struct)
        .groupBy("receipt_number")
        .agg(
            first_in_order(_HEADER_COLUMNS, ["po_line_number", "company_no"]).alias(
                "header"
            ),
            F.max("date_last_modified").alias("date_last_modified"),
            collect_sorted("line").alias("lines"),
        )
        .select("receipt_number", "header.*", "date_last_modified", "lines")
    )


def receipt_document(source_id: str) -> Column:
    """Build the output document struct for an assembled receipt. ``source_id`` is unused."""
    return record(
        receipt_number="receipt_number",
        po_number="po_number",
        companyId=clean_text("company_no"),
        location_id=id_to_string("location_id"),
        currency=currency_code_or_id("currency_id"),
        date_created="date_created",
        date_last_modified="date_last_modified",
        approved="approved",
        lines="lines",
    )


RECEIPTS = Feed(
    "receipts",
    select_receipts,
    assemble_receipts,
    receipt_document,
    order={"receipt_number": asc},
    grouped_by="receipt_number",
    children={BILLING: ["receipt_number"]},
)


def receipt_feed(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Publish one document per goods receipt. Accepts the options of ``Feed.publish`` and ``select_receipts``."""
    line_fields = (
        "po_line_number",
        "item_id",
        "item_desc",
        "qty_received",
        "unit_cost",
        "pricing_unit",
        "total",
    )
    return RECEIPTS.publish(open_tables(spark, source), **options).select(
        "receipt_number",
        "po_number",
        trim("company_no").alias("company_no"),
        zero_to_null("location_id").alias("location_id"),
        currency_code_or_id("currency_id").alias("currency"),
        "date_created",
        "approved",
        select_struct_fields("lines", *line_fields, "vouch_complete").alias("lines"),
    )


def receipt_page(
    spark: SparkSession,
    source: Source,
    *,
    page: int = 1,
    limit: int | None = None,
    **filters,
) -> DataFrame:
    """Return one page of full receipt documents with the pagination envelope. A receipt never spans pages."""
    tables = open_tables(spark, source)
    requested_page = Page.of_payables(page, limit)
    envelope = (
        RECEIPTS.envelope(tables, requested_page, **filters)
        .select(struct("*"))
        .scalar()
    )
    return RECEIPTS.documents(
        RECEIPTS.build(tables, requested_page, **filters)
    ).withColumn("envelope", envelope)


def receipt_row_pages(
    spark: SparkSession, source: Source, *, limit: int | None = None, **filters
) -> DataFrame:
    """Return all flat receipt rows with their feed position and pagination metadata. A receipt may span pages."""
    tables = open_tables(spark, source)
    columns = [
        *RECEIPT_LINE_KEY,
        "po_number",
        "company_no",
        "item_id",
        "qty_received",
        "extended_cost",
    ]
    rows = match_invoices(
        select_receipts(tables, **filters).select(*columns, "vouch_complete"), tables
    )
    paginated = assign_pages(
        rows, [*RECEIPT_LINE_KEY, "company_no"], Page.of_payables(limit=limit).size
    )
    return paginated.select(
        "position", "page", *rows.columns, "total", "total_pages", "last_page"
    )


def receipt_invoice_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Return the invoiced quantity and unreconciled invoice line count for each billed receipt line."""
    return invoiced_per_receipt_line(open_tables(spark, source)).select(
        *RECEIPT_LINE_KEY,
        "invoice_lines",
        *cast_to_total_type("quantity_invoiced"),
        "unreconciled_count",
    )
