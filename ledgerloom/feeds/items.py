"""Item master listing, pagination and lookups."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc, col, desc, explode, struct, substring

from ledgerloom.feeds.feed import Feed
from ledgerloom.functions.text import trim
from ledgerloom.operators.filters import filter_equal
from ledgerloom.operators.joins import first_per_key
from ledgerloom.operators.key_ranges import KeyOrder, sort_columns
from ledgerloom.operators.paging import (
    Page,
    assign_pages,
    page_metadata_columns,
    take_page,
)
from ledgerloom.operators.pruning import KeyFilter
from ledgerloom.sinks.documents import publish_documents
from ledgerloom.sources.tables import ErpTables, Source, open_tables

ITEM_COLUMNS = (
    "item_id",
    "inv_mast_uid",
    "item_desc",
    "delete_flag",
    "weight",
    "net_weight",
    "inactive",
    "default_sales_discount_group",
    "extended_desc",
    "keywords",
    "base_unit",
    "commodity_code",
    "length",
    "width",
    "height",
)
MAX_REQUESTED_ID_LENGTH = 50
MAX_RECORDS_PER_ID = 10


def select_items(
    tables: ErpTables, *, inactive: bool | str | None = None, item_id: str | None = None
) -> DataFrame:
    """Return the item records matching the filters.

    An ``inactive`` of False or "false" (case-insensitive) selects flag N; any other value except None selects flag Y.
    """
    inactive_flag = (
        None if inactive is None else "N" if str(inactive).lower() == "false" else "Y"
    )
    return filter_equal(
        tables["inv_mast"], inactive=inactive_flag, item_id=item_id
    ).select(*ITEM_COLUMNS)


def _item_sort_order(order: str) -> KeyOrder:
    return {"item_id": desc if order.lower() == "desc" else asc, "inv_mast_uid": asc}


ITEMS = Feed(
    "items",
    select_items,
    lambda tables, items: items,
    lambda source_id: struct(*ITEM_COLUMNS),
    order={"item_id": asc, "inv_mast_uid": asc},
)


def normalize_requested_item_id() -> Column:
    """Trim and truncate ``requested_id`` for matching against ``item_id``."""
    return substring(trim("requested_id"), 1, MAX_REQUESTED_ID_LENGTH)


def lookup_items(tables: ErpTables, requests: DataFrame) -> DataFrame:
    """Return the item record for each distinct ``requested_id``. Duplicate item ids resolve to the oldest record."""
    normalized_id = normalize_requested_item_id()
    candidates = KeyFilter(requests.select(normalized_id)).apply(
        select_items(tables), "item_id"
    )
    items = first_per_key(candidates, ["item_id"], ["inv_mast_uid"])
    return (
        requests.select("requested_id")
        .distinct()
        .join(items, normalized_id == col("item_id"), "left")
        .select(
            "requested_id", col("item_id").isNotNull().alias("found"), *ITEM_COLUMNS
        )
    )


def item_list(
    spark: SparkSession,
    source: Source,
    *,
    inactive: bool | str | None = False,
    order: str = "desc",
    page: int = 1,
    limit: int | None = None,
) -> DataFrame:
    """Return one page of item ids and descriptions, by default the 100 active items with the highest ids."""
    items = select_items(open_tables(spark, source), inactive=inactive).select(
        "item_id", "inv_mast_uid", "item_desc"
    )
    return take_page(items, _item_sort_order(order), Page.of_items(page, limit)).select(
        "position", "item_id", "item_desc"
    )


def item_page(
    spark: SparkSession,
    source: Source,
    *,
    inactive: bool | str | None = False,
    order: str = "asc",
    page: int = 1,
    limit: int | None = None,
) -> DataFrame:
    """Return one page of full item records, with the total item and page counts for the same filter."""
    items = select_items(open_tables(spark, source), inactive=inactive)
    requested_page = Page.of_items(page, limit)
    return take_page(items, _item_sort_order(order), requested_page).withColumns(
        page_metadata_columns(items, requested_page)
    )


def item_lookup(
    spark: SparkSession, source: Source, *, requests: DataFrame | None = None
) -> DataFrame:
    """Look up the requested item ids, defaulting to those on staged orders because the ERP rejects unknown items."""
    tables = open_tables(spark, source)
    if requests is None:
        requests = (
            tables["staged_orders"]
            .select(explode("order_lines.item_id").alias("requested_id"))
            .dropna()
        )
    return lookup_items(tables, requests)


def item_detail_feed(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    item_id: str | None = None,
    inactive: bool | str | None = None,
    order: str = "asc",
    limit: int | None = None,
) -> DataFrame:
    """Publish full item records sorted by id, in pages of ``limit``. An ``item_id`` filter returns at most 10 rows."""
    items = select_items(open_tables(spark, source), inactive=inactive, item_id=item_id)
    sort_order = sort_columns(_item_sort_order(order))
    if item_id is not None:
        items = items.orderBy(*sort_order).limit(MAX_RECORDS_PER_ID)
    paginated = assign_pages(items, sort_order, Page.of_items(limit=limit).size)
    records = paginated.select(*ITEM_COLUMNS, "position", "page", "total_pages")
    publish_documents(records, "items", output)
    return records
