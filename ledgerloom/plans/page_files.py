"""Paginated feed files for consumers that fetch one page at a time. Each holds documents and a pagination envelope."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    count,
    format_string,
    lit,
    max_by,
    min_by,
    struct,
    substr,
    to_json,
)

from ledgerloom.defaults import SOURCE_ID
from ledgerloom.feeds.feed import Feed
from ledgerloom.feeds.payables_feeds import get_payables_feeds
from ledgerloom.feeds.vouchers import VOUCHERS
from ledgerloom.functions.columns import record
from ledgerloom.functions.text import external_id
from ledgerloom.operators.joins import union_all
from ledgerloom.operators.nesting import collect_sorted
from ledgerloom.operators.paging import Page, take_page
from ledgerloom.runtime import pin, run_concurrently, new_work_folder
from ledgerloom.sinks.batches import BatchLog
from ledgerloom.sinks.documents import document_to_json
from ledgerloom.sinks.named_files import named_file, require_written, write_bundles
from ledgerloom.sources.tables import ErpTables, Source, open_tables
from ledgerloom.task_sizes import scale_document_partitions

# Pointer file containing the name of the batch with the current pages.
CURRENT_POINTER_FILE = "current.txt"

# Key columns used to build a page's document ids, per feed.
_FEED_KEY_COLUMNS = {
    "purchase_orders": ("po_no", "company_no"),
    "vouchers": ("voucher_no",),
    "payments": ("voucher_no",),
    "receipts": ("receipt_number",),
    "suppliers": ("vendor_id", "company_id"),
    "payment_terms": ("terms_id",),
}


def _publish_files(pages: DataFrame, file_name: Column, output: BatchLog) -> DataFrame:
    """Write each page's ``data`` and envelope to a file in a new batch, then update the pointer file to that batch."""
    envelope = record(
        page="page",
        pageSize="page_size",
        total="total",
        totalPages="total_pages",
        lastPage="last_page",
    )
    content = concat(
        lit('{"data":['),
        array_join("data", ","),
        lit("],"),
        substr(to_json(envelope), lit(2)),
    )
    bundles = pages.withColumn("files", array(named_file(file_name, content))).drop(
        "data"
    )
    batch_number = output.next_number()
    with output.publish(batch_number) as batch:
        written = require_written(write_bundles(bundles, batch))
    pointer = array(
        named_file(
            lit(CURRENT_POINTER_FILE),
            lit(output.batch(batch_number).uri.rpartition("/")[2]),
        )
    )
    require_written(
        write_bundles(
            output.spark.range(1, numPartitions=1).select(pointer.alias("files")),
            output.folder,
        )
    )
    return written


def publish_pages(
    tables: ErpTables,
    feed: Feed,
    output: BatchLog,
    limit: int | None = None,
    source_id: str = SOURCE_ID,
    **filters,
) -> DataFrame:
    """Write each page's documents and envelope to ``page-000001.json`` and so on, and return one row per page.

    Each run writes a separate batch, so pages from different runs never mix, and ``current.txt`` points to the latest.
    The page size is capped, which bounds how much data one task collects. ``first`` and ``last`` hold the sort keys of
    a page's first and last documents.
    """
    page_size = Page.of_payables(limit=limit).size
    sort_key = struct(*feed.order)
    pages = (
        feed.build_pages(tables, page_size, **filters)
        .groupBy(
            "page",
            lit(page_size).alias("page_size"),
            "total",
            "total_pages",
            "last_page",
        )
        .agg(
            count("*").alias("documents"),
            min_by(sort_key, "position").alias("first"),
            max_by(sort_key, "position").alias("last"),
            collect_sorted(
                document_to_json(feed.document(source_id)), ["position"]
            ).alias("data"),
        )
    )
    with scale_document_partitions(pages):
        return _publish_files(pages, format_string("page-%06d.json", "page"), output)


def _build_requested_page(
    tables: ErpTables, feed: Feed, page: Page, source_id: str, **filters
) -> DataFrame:
    """Return a single row with a page's documents and envelope, even if the page is empty."""
    ordered_rows = take_page(
        feed.build(tables, page, **filters), feed.order, Page(1, page.size)
    )
    documents = ordered_rows.agg(
        collect_sorted(external_id(*_FEED_KEY_COLUMNS[feed.name]), ["position"]).alias(
            "document_ids"
        ),
        collect_sorted(document_to_json(feed.document(source_id)), ["position"]).alias(
            "data"
        ),
    )
    envelope = feed.envelope(tables, page, **filters).select(struct("*")).scalar()
    return documents.withColumn("envelope", envelope).select(
        lit(feed.name).alias("feed"), "document_ids", "data", "envelope.*"
    )


def payables_feed_page(
    spark: SparkSession,
    source: Source,
    *,
    feeds: Sequence[str] | None = None,
    requests: Sequence[tuple[int | None, int | None]] = ((1, None),),
    output: str | None = None,
    source_id: str = SOURCE_ID,
    **filters,
) -> DataFrame:
    """Publish each requested (page, limit) of the payables feeds as one file of documents with their envelope.

    Files are named like ``vouchers-page-3-size-100.json``. The total count uses the same ``filters``, which every
    selected feed must support. A page past the end is still written, with no documents.
    """
    tables = open_tables(spark, source)
    pages = dict.fromkeys(Page.of_payables(*request) for request in requests)

    def build_feed_pages(feed: Feed) -> DataFrame:
        # Materialize pages sequentially, so the driver holds the plans and broadcasts of only one request per feed.
        return union_all(
            pin(_build_requested_page(tables, feed, page, source_id, **filters))
            for page in pages
        )

    feed_pages = run_concurrently(spark, build_feed_pages, get_payables_feeds(feeds))
    file_name = format_string("%s-page-%d-size-%d.json", "feed", "page", "page_size")
    written = _publish_files(
        union_all(feed_pages),
        file_name,
        BatchLog(spark, output or new_work_folder(spark, "feed-pages")),
    )
    return written.select(
        "feed", "page", "page_size", "document_ids", "total", "total_pages", "last_page"
    )


def voucher_page_files(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    limit: int | None = None,
    **filters,
) -> DataFrame:
    """Publish the voucher feed as page files and return one row per page. A voucher is never split across pages."""
    batch_log = BatchLog(spark, output or new_work_folder(spark, "voucher-pages"))
    return publish_pages(
        open_tables(spark, source), VOUCHERS, batch_log, limit, **filters
    ).select(
        "page",
        "page_size",
        col("documents").alias("vouchers"),
        col("first.voucher_no").alias("first_voucher_no"),
        col("last.voucher_no").alias("last_voucher_no"),
        "total",
        "total_pages",
        "last_page",
    )
