"""Purchase orders with priced lines, ledger accounts, total, requester and comments."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    lit,
    map_from_entries,
    posexplode,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from ledgerloom.defaults import HISTORY_START, SOURCE_ID
from ledgerloom.feeds.feed import Feed
from ledgerloom.functions.codes import currency_code_or_id, is_set, none_set
from ledgerloom.functions.columns import (
    ColumnOrName,
    column,
    array_size_or_zero,
    select_struct_fields,
    null_to_empty_array,
    record,
)
from ledgerloom.functions.dates import iso_timestamp, timestamp_literal
from ledgerloom.functions.numbers import or_zero, round_money
from ledgerloom.functions.text import (
    clean_text,
    empty_to_null,
    external_id,
    id_to_string,
    join_non_blank,
    trim,
)
from ledgerloom.operators.filters import changed_since, filter_equal, filter_date_range
from ledgerloom.operators.joins import (
    semi_join_parents,
    first_per_key,
    fits_auto_broadcast,
    is_broadcastable,
    join_group_aggregates,
)
from ledgerloom.operators.nesting import nest_children
from ledgerloom.operators.paging import Page, page_metadata_columns, take_page
from ledgerloom.operators.pruning import KeyFilter, filter_by_keys
from ledgerloom.operators.skew import salted_join
from ledgerloom.parameters import Moment, require_known_options
from ledgerloom.rules import ORDER_KEY, order_amount, order_line_value, order_unit_size
from ledgerloom.runtime import pin
from ledgerloom.sinks.documents import document_to_json
from ledgerloom.sources.tables import ErpTables, Source, open_tables

# Approximate in-memory size of one element of an item's locations array.
_LOCATION_BYTES = 64


def select_orders(
    tables: ErpTables,
    *,
    company: str | None = None,
    vendor: int | None = None,
    po_no: int | None = None,
    order_date_from: Moment | None = None,
    order_date_to: Moment | None = None,
    updated_since: Moment | None = None,
    history_start: Moment | None = HISTORY_START,
) -> DataFrame:
    """Return the order headers matching the filters. ``updated_since`` checks the header only, not its lines."""
    date_bounds = {
        "dated_from": order_date_from or history_start,
        "dated_to": order_date_to,
    }
    orders = tables.around("po_hdr", changed_from=updated_since, **date_bounds)
    orders = filter_equal(orders, company_no=company, vendor_id=vendor, po_no=po_no)
    orders = filter_date_range(orders, "order_date", history_start)
    orders = filter_date_range(orders, "order_date", order_date_from, order_date_to)
    return changed_since(orders, updated_since)


def join_lines_with_accounts(
    tables: ErpTables, orders: DataFrame, *header_columns: str
) -> DataFrame:
    """Return the lines of ``orders``, each with its item's ledger account at the order's location.

    If an item has duplicate locations, the first is used. The wide line rows are shuffled once, by order key, so
    nesting them into documents needs no further shuffle. If the item table is too large to broadcast, the lookup runs
    on the narrow distinct keys instead, and the accounts are attached to the headers as a map.
    """
    headers = orders.select(*ORDER_KEY, "location_id", *header_columns)
    items = tables["inv_mast"].select("inv_mast_uid", "locations")
    # Spark estimates from compressed size and assumes one element per array, so it could broadcast hundreds of MB.
    can_broadcast = fits_auto_broadcast(items) and is_broadcastable(
        items, array_size_or_zero("locations") * _LOCATION_BYTES
    )

    def with_account(lines: DataFrame) -> DataFrame:
        location_index = (
            array_position("locations.location_id", col("location_id")).cast("int") - 1
        )
        joined = salted_join(
            lines,
            items,
            ["inv_mast_uid"],
            ORDER_KEY,
            "left",
            counted=tables["po_line"],
            shuffled=not can_broadcast,
        )
        return joined.withColumn(
            "gl_account_no", get("locations.gl_account_no", location_index)
        ).drop("locations")

    if can_broadcast:
        return with_account(tables["po_line"].join(headers, ORDER_KEY))
    order_items = (
        tables["po_line"].select(*ORDER_KEY, "inv_mast_uid").join(headers, ORDER_KEY)
    )
    item_accounts = with_account(order_items.drop(*header_columns).distinct()).filter(
        col("gl_account_no").isNotNull()
    )
    account_map = map_from_entries(
        collect_list(struct("inv_mast_uid", "gl_account_no"))
    )
    headers = headers.join(
        item_accounts.groupBy(*ORDER_KEY).agg(account_map.alias("accounts")),
        ORDER_KEY,
        "left",
    )
    account = try_element_at("accounts", col("inv_mast_uid"))
    return (
        tables["po_line"]
        .join(headers, ORDER_KEY)
        .withColumn("gl_account_no", account)
        .drop("accounts")
    )


def _line_fields() -> dict[str, ColumnOrName]:
    value = order_line_value()
    return {
        "line_no": "line_no",
        "value": value,
        "amount": round_money(value),
        "account": clean_text("gl_account_no"),
        "item_id": clean_text("item_id"),
        "item_desc": clean_text("item_desc"),
        "qty_ordered": or_zero("qty_ordered"),
        "qty_received": or_zero("qty_received"),
        "qty_to_vouch": "qty_to_vouch",
        "unit_size": order_unit_size(),
        "unit_of_measure": clean_text("unit_of_measure"),
        "pricing_unit_size": "pricing_unit_size",
        "unit_price": or_zero("unit_price"),
        "pricing_unit": clean_text("pricing_unit"),
        "mfg_part_no": clean_text("mfg_part_no"),
        "is_active": none_set("delete_flag", "cancel_flag"),
        "is_complete": is_set("complete"),
        "is_canceled": is_set("cancel_flag"),
        "is_closed": is_set("closed_flag"),
        "is_vouch_completed": is_set("vouch_completed"),
        "is_deleted": is_set("delete_flag"),
    }


def _comments() -> Column:
    """Return an order's notes as comments, sorted by date and note ID. Null dates sort as 1970-01-01."""

    def to_comment(note: Column) -> Column:
        return record(
            sorts_at=coalesce(note["date_created"], timestamp_literal("1970-01-01")),
            note_id=note["note_id"],
            comment_text=join_non_blank(note["topic"], note["note"]),
            comment_date=iso_timestamp(note["date_created"]),
            external_system_id=external_id(
                "po_no", coalesce(id_to_string(note["note_id"]), lit("comment"))
            ),
        )

    return sort_array(transform(null_to_empty_array("notes"), to_comment))


def with_requester(orders: DataFrame, tables: ErpTables) -> DataFrame:
    """Add the name of the contact who requested each order."""
    requesters = tables.setup("contact").select(
        col("contact_id").alias("requested_by"),
        join_non_blank("first_name", "last_name").alias("requester"),
    )
    return orders.join(requesters, "requested_by", "left")


def assemble_orders(tables: ErpTables, orders: DataFrame) -> DataFrame:
    """Add ``requester``, ``lines``, ``amount`` and ``comments`` to purchase-order headers."""
    # Force a sort-merge join. With broadcast headers, each task would aggregate its whole input, however large.
    lines = join_lines_with_accounts(tables, orders.hint("merge"))
    nested = nest_children(
        with_requester(orders, tables),
        lines,
        ORDER_KEY,
        "lines",
        record(**_line_fields()),
    )
    return nested.withColumns(
        {"amount": order_amount("lines"), "comments": _comments()}
    ).drop("notes")


def order_document(source_id: str) -> Column:
    """Build the output document struct for an assembled purchase order."""

    def line_document(line: Column) -> Column:
        return record(
            erpSourceId=lit(source_id),
            externalSystemId=external_id("po_no", line["line_no"]),
            isActive=line["is_active"],
            amount=line["amount"],
            dimensions=line["account"],
            lineNumber=line["line_no"].cast("string"),
            itemId=line["item_id"],
            itemDescription=line["item_desc"],
            qtyOrdered=line["qty_ordered"],
            qtyReceived=line["qty_received"],
            qtyToVouch=line["qty_to_vouch"],
            unitSize=line["unit_size"],
            unit=line["unit_of_measure"],
            pricingUnitSize=line["pricing_unit_size"],
            unitPrice=line["unit_price"],
            pricingUnit=line["pricing_unit"],
            mfgPartNo=line["mfg_part_no"],
            isComplete=line["is_complete"],
            isCanceled=line["is_canceled"],
            isClosed=line["is_closed"],
            isVouchCompleted=line["is_vouch_completed"],
            deleteFlag=line["is_deleted"],
            reference="requester",
            reference2=empty_to_null("po_desc"),
            isTwoWayMatch=lit("false"),
        )

    def comment_document(comment: Column) -> Column:
        return record(
            erpSourceId=lit(source_id),
            externalSystemId=comment["external_system_id"],
            commentDate=comment["comment_date"],
            comment=comment["comment_text"],
        )

    return record(
        erpSourceId=lit(source_id),
        externalSystemId=col("po_no").cast("string"),
        isActive=none_set("delete_flag", "closed_flag"),
        companyId=clean_text("company_no"),
        location_id=id_to_string("location_id"),
        amount="amount",
        currencyCode=currency_code_or_id("currency_id"),
        orderIdentifier=id_to_string("po_no"),
        orderIdentifier2=coalesce(trim("external_po_no"), lit("")),
        registerDate=iso_timestamp("order_date"),
        dueDate=iso_timestamp("date_due"),
        PODate=iso_timestamp("date_created"),
        last_modified=iso_timestamp("date_last_modified"),
        vendor=col("vendor_id").cast("string"),
        reference="requester",
        reference2=coalesce(trim("po_desc"), lit("")),
        paymentTerm=trim("terms"),
        purchaseOrderLines=transform("lines", line_document),
        purchaseOrderComments=transform("comments", comment_document),
    )


PURCHASE_ORDERS = Feed(
    "purchase_orders",
    select_orders,
    assemble_orders,
    order_document,
    order={"order_date": desc, "po_no": desc, "company_no": asc},
    children={"po_line": ORDER_KEY},
    own_lines="po_line",
    item_lines="po_line",
)


def with_line_count(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``line_count``, the number of line rows in each order."""
    counts = lines.groupBy(*ORDER_KEY).agg(count("*").alias("line_count"))
    return orders.join(counts, ORDER_KEY, "left").withColumn(
        "line_count", or_zero("line_count")
    )


def _filter_to_requested_orders(tables: ErpTables, requests: DataFrame) -> ErpTables:
    po_filter = KeyFilter(requests.select("po_no"))
    return tables.replace(
        **{
            name: po_filter.apply(tables[name], "po_no")
            for name in ("po_hdr", "po_line")
        }
    )


def _resolve_requests(
    tables: ErpTables, requests: DataFrame, updated_since: Moment | None
) -> DataFrame:
    orders = select_orders(tables, updated_since=updated_since).select(
        *ORDER_KEY, "vendor_id", "order_date"
    )
    # Emit each order twice, with its company and with null, so an optional company still matches in an equi-join.
    candidates = orders.withColumn(
        "asked_company", explode(array("company_no", lit(None)))
    )
    join_keys = ["po_no", "asked_company"]
    latest_orders = first_per_key(
        candidates, join_keys, [desc("order_date"), "company_no"]
    )
    distinct_requests = requests.select(
        "po_no", col("company_no").alias("asked_company")
    ).distinct()
    return join_group_aggregates(
        distinct_requests, latest_orders, join_keys, "left"
    ).withColumn("found", col("company_no").isNotNull())


def lookup_orders(
    tables: ErpTables, requests: DataFrame, updated_since: Moment | None = None
) -> DataFrame:
    """Return the latest matching order for each distinct ``po_no`` and ``company_no`` in ``requests``.

    A null company matches any company. Orders dated before ``HISTORY_START`` are excluded. Scans are pruned to the
    requested order numbers where the file layout allows, and only those orders and lines are ranked and counted.
    """
    tables = _filter_to_requested_orders(tables, requests)
    return with_line_count(
        _resolve_requests(tables, requests, updated_since), tables["po_line"]
    ).select(
        "po_no",
        "asked_company",
        "found",
        "company_no",
        "vendor_id",
        "order_date",
        when(col("found"), col("line_count")).alias("line_count"),
    )


def lookup_order_documents(
    tables: ErpTables,
    requests: DataFrame,
    updated_since: Moment | None = None,
    source_id: str = SOURCE_ID,
) -> DataFrame:
    """Like ``lookup_orders``, but return the full JSON ``document`` of each matched order."""
    tables = _filter_to_requested_orders(tables, requests)
    tables = tables.replace(
        inv_mast=filter_by_keys(tables["inv_mast"], tables["po_line"], ["inv_mast_uid"])
    )
    resolved = pin(_resolve_requests(tables, requests, updated_since))
    matched_orders = PURCHASE_ORDERS.assemble_few(
        tables, semi_join_parents(tables["po_hdr"], resolved, ORDER_KEY)
    )
    documents = matched_orders.select(
        *ORDER_KEY, document_to_json(order_document(source_id)).alias("document")
    )
    return resolved.join(documents, ORDER_KEY, "left").select(
        "po_no", "asked_company", "found", "document"
    )


def purchase_order_feed(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Publish one document per purchase order. Accepts the options of ``Feed.publish`` and ``select_orders``."""
    return PURCHASE_ORDERS.publish(open_tables(spark, source), **options).select(
        *ORDER_KEY,
        "vendor_id",
        iso_timestamp("order_date").alias("order_date"),
        none_set("delete_flag", "closed_flag").alias("is_active"),
        currency_code_or_id("currency_id").alias("currency"),
        "requester",
        "amount",
        select_struct_fields("lines", "line_no", "account", "amount").alias("lines"),
        col("comments.note_id").alias("note_ids"),
    )


def purchase_order_lines(spark: SparkSession, source: Source, **filters) -> DataFrame:
    """Return one flat, cleaned and priced row per line of the published orders, for loading into a warehouse."""
    tables = open_tables(spark, source)
    lines = join_lines_with_accounts(tables, select_orders(tables, **filters))
    fields = {name: column(value).alias(name) for name, value in _line_fields().items()}
    return lines.select(
        external_id("po_no", "line_no").alias("external_system_id"),
        "company_no",
        *[
            fields[name]
            for name in (
                "is_active",
                "is_complete",
                "is_canceled",
                "is_vouch_completed",
            )
        ],
        fields["account"].alias("gl_account_no"),
        *[
            fields[name]
            for name in ("item_id", "item_desc", "unit_of_measure", "mfg_part_no")
        ],
        *[
            fields[name]
            for name in (
                "qty_ordered",
                "qty_received",
                "unit_price",
                "unit_size",
                "amount",
            )
        ],
    )


def purchase_order_comments(
    spark: SparkSession, source: Source, **filters
) -> DataFrame:
    """Explode the notes of the published orders into dated comment rows, numbered in document order."""
    orders = select_orders(open_tables(spark, source), **filters)
    return orders.select(
        *ORDER_KEY, posexplode(_comments()).alias("index", "comment")
    ).select(
        *ORDER_KEY,
        (col("index") + 1).alias("position"),
        "comment.external_system_id",
        "comment.comment_date",
        "comment.comment_text",
    )


def purchase_order_search(spark: SparkSession, source: Source, **filters) -> DataFrame:
    """Return the orders matching the ``select_orders`` filters, each with its line numbers and note count."""
    require_known_options(select_orders, filters)
    tables = open_tables(spark, source)
    orders = select_orders(tables, **filters)
    lines = tables.around("po_line", changed_from=filters.get("updated_since"))
    lines = filter_equal(
        lines, company_no=filters.get("company"), po_no=filters.get("po_no")
    )
    lines = semi_join_parents(lines, orders, ORDER_KEY)
    return nest_children(orders, lines, ORDER_KEY, "line_numbers", "line_no").select(
        *ORDER_KEY,
        "vendor_id",
        "order_date",
        "date_last_modified",
        "line_numbers",
        array_size_or_zero("notes.note_id").alias("note_count"),
    )


def purchase_order_page(
    spark: SparkSession,
    source: Source,
    *,
    page: int = 1,
    limit: int | None = None,
    **filters,
) -> DataFrame:
    """Return one page of purchase orders, newest first, with pagination metadata on every row."""
    tables = open_tables(spark, source)
    requested_page = Page.of_payables(page, limit)
    orders = select_orders(tables, **filters).select(*ORDER_KEY, "order_date")
    page_orders = pin(take_page(orders, PURCHASE_ORDERS.order, requested_page))
    # The page size is capped, so its keys are safe to broadcast, which avoids shuffling the lines.
    lines = semi_join_parents(tables["po_line"], broadcast(page_orders), ORDER_KEY)
    return (
        with_line_count(page_orders, lines)
        .select("position", *ORDER_KEY, "order_date", "line_count")
        .withColumns(page_metadata_columns(orders, requested_page))
    )
