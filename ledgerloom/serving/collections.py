"""Document collection definitions, including their ID columns and lookup keys."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, explode, lit

from ledgerloom.feeds.feed import Feed
from ledgerloom.feeds.items import ITEMS, normalize_requested_item_id
from ledgerloom.feeds.payments import PAYMENTS
from ledgerloom.feeds.purchase_orders import PURCHASE_ORDERS
from ledgerloom.feeds.receipts import RECEIPTS
from ledgerloom.feeds.sales_orders import SALES_ORDERS, parse_order_number
from ledgerloom.feeds.suppliers import SUPPLIERS
from ledgerloom.feeds.vouchers import VOUCHERS
from ledgerloom.functions.columns import ColumnOrName, column
from ledgerloom.operators.joins import first_per_key
from ledgerloom.rules import ORDER_KEY, sales_order_headers
from ledgerloom.sources.tables import ErpTables


@dataclass(frozen=True)
class Lookup:
    """Rules for matching requests to documents. If documents share a key, the first in feed order is returned.

    Attributes:
        request_schema: The DDL schema of a request.
        document_keys: Returns the array of string keys under which an assembled row is indexed.
        request_keys: Returns the array of candidate keys for a request, in priority order.
        dead_keys: Takes the tables and returns each ``key`` that resolves to "not found" even if a document has it.
    """

    request_schema: str
    document_keys: Callable[[], Column]
    request_keys: Callable[[], Column]
    dead_keys: Callable[[ErpTables], DataFrame] | None = None


@dataclass(frozen=True)
class Collection:
    """Storage configuration for a feed's documents.

    Attributes:
        feed: The feed that provides the documents and their sort order.
        id_columns: The columns of an assembled row that make up its ``document_id``.
        lookup: The rules for matching requests to documents.
        lines: The array column, if any, whose length is a document's ``line_count``.
        change_times: The timestamp columns whose maximum is a document's last-modified time.
    """

    feed: Feed
    id_columns: Sequence[str]
    lookup: Lookup
    lines: str | None = None
    change_times: Sequence[str] = ("date_last_modified",)


def _lookup_by_number(column_name: str) -> Lookup:
    def build_keys() -> Column:
        return array(col(column_name).cast("string"))

    return Lookup(f"{column_name} bigint", build_keys, build_keys)


def _lookup_by_number_and_optional_company(number: str, company: str) -> Lookup:
    def build_document_keys() -> Column:
        number_key = col(number).cast("string")
        return array(number_key, concat(number_key, lit(";"), company))

    def build_request_keys() -> Column:
        return array(build_document_keys()[col(company).isNotNull().cast("int")])

    return Lookup(
        f"{number} bigint, {company} string", build_document_keys, build_request_keys
    )


def _sales_keys(
    number: ColumnOrName = "order_no", job_name: ColumnOrName = "order_ref"
) -> Column:
    return array(
        concat(lit("number "), column(number).cast("string")),
        concat(lit("job "), job_name),
    )


def _placeholder_keys(tables: ErpTables) -> DataFrame:
    """Return the keys that resolve to order 0. It has no document, but they must not fall through to another order."""
    non_positive_orders = sales_order_headers(tables).filter(col("order_no") <= 0)
    order_keys = non_positive_orders.select(
        "order_no", explode(_sales_keys(job_name="job_name")).alias("key")
    )
    return (
        first_per_key(order_keys, ["key"], ["order_no"])
        .filter(col("order_no") == 0)
        .select("key")
    )


_ITEM_ID_LOOKUP = Lookup(
    "requested_id string",
    lambda: array("item_id"),
    lambda: array(normalize_requested_item_id()),
)
_REFERENCE_LOOKUP = Lookup(
    "reference string",
    _sales_keys,
    lambda: _sales_keys(parse_order_number(), "reference"),
    _placeholder_keys,
)

COLLECTIONS = {
    collection.feed.name: collection
    for collection in (
        Collection(
            PURCHASE_ORDERS,
            ORDER_KEY,
            _lookup_by_number_and_optional_company(*ORDER_KEY),
            "lines",
        ),
        Collection(
            VOUCHERS, ["voucher_no"], _lookup_by_number("voucher_no"), "details"
        ),
        Collection(
            PAYMENTS, ["voucher_no"], _lookup_by_number("voucher_no"), "payments"
        ),
        Collection(
            RECEIPTS, ["receipt_number"], _lookup_by_number("receipt_number"), "lines"
        ),
        Collection(
            SUPPLIERS,
            ["vendor_id", "company_id"],
            _lookup_by_number_and_optional_company("vendor_id", "company_id"),
            change_times=("date_last_modified", "terms_modified"),
        ),
        Collection(
            SALES_ORDERS, ["order_no"], _REFERENCE_LOOKUP, "lines", change_times=()
        ),
        Collection(ITEMS, ["inv_mast_uid"], _ITEM_ID_LOOKUP, change_times=()),
    )
}
