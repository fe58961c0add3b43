"""Sales orders with their derived status and the fulfilment status of each line."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc, coalesce, col, lit, regexp_extract, struct, when

from ledgerloom.defaults import SOURCE_ID
from ledgerloom.feeds.feed import Feed
from ledgerloom.functions.codes import is_set
from ledgerloom.functions.columns import select_struct_fields, record
from ledgerloom.functions.numbers import or_zero
from ledgerloom.operators.filters import filter_equal
from ledgerloom.operators.joins import first_per_key
from ledgerloom.operators.nesting import nest_children
from ledgerloom.operators.pruning import KeyFilter, filter_by_keys
from ledgerloom.operators.skew import salted_join
from ledgerloom.rules import sales_lines, sales_order_headers
from ledgerloom.runtime import pin
from ledgerloom.sinks.documents import document_to_json
from ledgerloom.sources.tables import ErpTables, Source, open_tables

HEADER_COLUMNS = (
    "order_no",
    "customer_id",
    "order_date",
    "ship2_name",
    "ship2_add1",
    "po_no",
    "job_price_hdr_uid",
    "delete_flag",
    "completed",
    "company_id",
    "date_created",
    "po_no_append",
    "location_id",
    "carrier_id",
    "address_id",
    "taker",
    "approved",
    "cancel_flag",
    "promise_date",
    "ups_code",
    "expedite_date",
    "validation_status",
)


def order_status() -> Column:
    """Derive an order header's status from the first matching rule."""
    return (
        when(is_set("cancel_flag"), "Canceled")
        .when(is_set("delete_flag"), "Deleted")
        .when(is_set("completed") & is_set("approved"), "Completed")
        .when(col("approved") == "N", "Unapproved")
        .otherwise("Open")
    )


def line_status() -> Column:
    """Derive an order line's status from the first matching rule. Invoicing takes precedence over cancellation."""
    qty_ordered = col("qty_ordered")
    qty_invoiced = col("qty_invoiced")
    has_no_activity = (
        (or_zero("qty_allocated") == 0)
        & (or_zero(qty_invoiced) == 0)
        & (or_zero("qty_canceled") == 0)
    )
    return (
        when(qty_invoiced >= qty_ordered, "Fulfilled")
        .when((qty_invoiced > 0) & (qty_invoiced < qty_ordered), "Partially Fulfilled")
        .when(is_set("line_cancel_flag"), "Canceled")
        .when(is_set("line_delete_flag"), "Deleted")
        .when(col("qty_allocated") > 0, "In Progress")
        .when((qty_ordered > 0) & has_no_activity, "New")
        .otherwise("Unknown")
    )


def select_sales_orders(tables: ErpTables, *, order_no: int | None = None) -> DataFrame:
    """Return order headers with their status, excluding the ERP's placeholder order number 0."""
    headers = filter_equal(sales_order_headers(tables), order_no=order_no).filter(
        col("order_no") != 0
    )
    return headers.select(
        *HEADER_COLUMNS,
        order_status().alias("status"),
        col("job_name").alias("order_ref"),
    )


def assemble_sales_orders(tables: ErpTables, headers: DataFrame) -> DataFrame:
    """Add the ``lines`` array to order headers. Lines with no matching item are dropped."""
    line_struct = record(
        order_no="order_no",
        qty_ordered="qty_ordered",
        delete_flag="line_delete_flag",
        line_no="line_no",
        item_id="item_id",
        customer_part_number="customer_part_number",
        complete="complete",
        disposition="disposition",
        qty_allocated="qty_allocated",
        qty_on_pick_tickets="qty_on_pick_tickets",
        qty_invoiced="qty_invoiced",
        required_date="required_date",
        unit_size="unit_size",
        unit_quantity="unit_quantity",
        cancel_flag="line_cancel_flag",
        qty_canceled="qty_canceled",
        status=line_status(),
    )
    items = tables["inv_mast"].select("inv_mast_uid", "item_id")
    lines = salted_join(
        sales_lines(tables), items, ["inv_mast_uid"], ["order_no", "line_no"]
    )
    return nest_children(
        headers, lines, ["order_no"], "lines", line_struct, ["line_no"]
    )


def sales_order_document(source_id: str = SOURCE_ID) -> Column:
    """Build the output document struct for an assembled sales order. ``source_id`` is unused."""
    return record(header=struct(*HEADER_COLUMNS, "status", "order_ref"), lines="lines")


SALES_ORDERS = Feed(
    "sales_orders",
    select_sales_orders,
    assemble_sales_orders,
    sales_order_document,
    order={"order_no": asc},
    children={"oe_order_line": ["order_no"]},
    item_lines="oe_order_line",
)


def parse_order_number() -> Column:
    """Parse ``reference`` as an order number, returning null if it is not a valid integer."""
    return regexp_extract("reference", r"\A *([+-]?[0-9]+) *\z", 1).try_cast("bigint")


def resolve_references(tables: ErpTables, requests: DataFrame) -> DataFrame:
    """Resolve each distinct ``reference`` by order number, falling back to the first order with that job name.

    Two equi-joins avoid the nested loop join that an OR condition would require. Where the file layout allows, scans
    are pruned to orders that have a requested number, or a requested job name on any row.
    """
    references = pin(
        requests.select("reference")
        .distinct()
        .withColumn("number", parse_order_number())
    )
    order_lines = tables["oe_order_line"]
    job_name_matches = (
        KeyFilter(references.select("reference"))
        .apply(order_lines, "job_name")
        .select("order_no")
    )
    candidates = filter_by_keys(
        order_lines,
        job_name_matches.union(references.select("number")).distinct(),
        ["order_no"],
    )
    headers = sales_order_headers(tables.replace(oe_order_line=candidates))
    orders = pin(headers.select("order_no", "job_name", order_status().alias("status")))

    def match_struct(match_type: str) -> Column:
        return record(
            matched_by=lit(match_type), order_no="order_no", status="status"
        ).alias(f"by_{match_type}")

    by_number = orders.select(col("order_no").alias("number"), match_struct("number"))
    by_name = first_per_key(orders, ["job_name"], ["order_no"]).select(
        col("job_name").alias("reference"), match_struct("job_name")
    )
    best_match = coalesce("by_number", "by_job_name")
    return (
        salted_join(references, by_number, ["number"], ["reference"], "left")
        .join(by_name, "reference", "left")
        .select(
            "reference", when(best_match["order_no"] != 0, best_match).alias("winner")
        )
        .select("reference", col("winner").isNotNull().alias("found"), "winner.*")
    )


def lookup_sales_order_documents(tables: ErpTables, requests: DataFrame) -> DataFrame:
    """Like ``resolve_references``, but return the full JSON ``document`` of each matched order."""
    resolved = pin(resolve_references(tables, requests))
    order_lines = filter_by_keys(
        tables["oe_order_line"], resolved.filter("found"), ["order_no"]
    )
    pruned_tables = tables.replace(
        oe_order_line=order_lines,
        inv_mast=filter_by_keys(tables["inv_mast"], order_lines, ["inv_mast_uid"]),
    )
    documents = SALES_ORDERS.build(pruned_tables).select(
        "order_no", document_to_json(sales_order_document()).alias("document")
    )
    results = salted_join(resolved, documents, ["order_no"], ["reference"], "left")
    return results.select("reference", "found", "document")


def sales_order_status_feed(
    spark: SparkSession, source: Source, **options
) -> DataFrame:
    """Publish every sales order with its header and line statuses. Accepts the options of ``Feed.publish``."""
    return SALES_ORDERS.publish(open_tables(spark, source), **options).select(
        "order_no",
        "customer_id",
        "order_date",
        "order_ref",
        "status",
        select_struct_fields(
            "lines", "line_no", "item_id", "qty_ordered", "qty_invoiced", "status"
        ).alias("lines"),
    )


def _staged_references(tables: ErpTables) -> DataFrame:
    return (
        tables["staged_orders"]
        .filter(col("job_name") != "")
        .select(col("job_name").alias("reference"))
    )


def sales_order_lookup(
    spark: SparkSession, source: Source, *, requests: DataFrame | None = None
) -> DataFrame:
    """Look up the order and status for each reference. ``requests`` defaults to the job names of staged orders."""
    tables = open_tables(spark, source)
    return resolve_references(
        tables, _staged_references(tables) if requests is None else requests
    )


def sales_order_document_lookup(
    spark: SparkSession, source: Source, *, requests: DataFrame | None = None
) -> DataFrame:
    """Look up the full order document for each reference. ``requests`` defaults to the job names of staged orders."""
    tables = open_tables(spark, source)
    return lookup_sales_order_documents(
        tables, _staged_references(tables) if requests is None else requests
    )
