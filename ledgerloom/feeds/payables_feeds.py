"""Registry of the six accounts-payable feeds."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_distinct, inline, lit

from ledgerloom.feeds.feed import Feed
from ledgerloom.feeds.payment_terms import PAYMENT_TERMS
from ledgerloom.feeds.payments import PAYMENTS
from ledgerloom.feeds.purchase_orders import PURCHASE_ORDERS
from ledgerloom.feeds.receipts import RECEIPTS, count_receipt_rows
from ledgerloom.feeds.suppliers import SUPPLIERS
from ledgerloom.feeds.vouchers import VOUCHERS
from ledgerloom.functions.columns import record
from ledgerloom.operators.joins import union_all
from ledgerloom.operators.paging import Page, pagination_columns
from ledgerloom.parameters import select_names
from ledgerloom.sources.tables import ErpTables, Source, open_tables

PAYABLES_FEEDS = {
    feed.name: feed
    for feed in (
        PURCHASE_ORDERS,
        VOUCHERS,
        PAYMENTS,
        RECEIPTS,
        SUPPLIERS,
        PAYMENT_TERMS,
    )
}


def get_payables_feeds(names: Iterable[str] | None = None) -> list[Feed]:
    """Return the named payables feeds, or all of them by default."""
    return [
        PAYABLES_FEEDS[name] for name in select_names(names, PAYABLES_FEEDS, "feed")
    ]


def _count_source_rows(tables: ErpTables, feed: Feed) -> DataFrame:
    if feed is PAYMENT_TERMS:
        return tables.setup("terms").agg(count_distinct("terms_id").alias("total"))
    if feed is RECEIPTS:
        return count_receipt_rows(tables)
    return feed.select(tables).agg(count("*").alias("total"))


def feed_page_summary(
    spark: SparkSession,
    source: Source,
    *,
    requests: Sequence[tuple[int, int]] = ((1, 0), (3, 100), (2, 5000))
) -> DataFrame:
    """Return pagination metadata for every payables feed and each requested (page, limit) pair.

    Intended for consumers that paginate over flat source rows: it counts payment rows, receipt lines and terms ids
    as stored, whereas ``Feed.envelope`` counts documents.
    """
    tables = open_tables(spark, source)
    totals = union_all(
        _count_source_rows(tables, feed).withColumn("feed", lit(feed.name))
        for feed in get_payables_feeds()
    )
    page_requests = [
        record(page=lit(page.number), asked_limit=lit(limit), page_size=lit(page.size))
        for page_number, limit in requests
        for page in [Page.of_payables(page_number, limit)]
    ]
    return totals.select("feed", inline(array(*page_requests)), "total").withColumns(
        pagination_columns(col("total"), col("page"), col("page_size"))
    )
