"""Incremental publishing of documents changed since the last run, tracked with a watermark per feed."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from ledgerloom.defaults import SOURCE_ID
from ledgerloom.feeds.feed import Feed
from ledgerloom.feeds.payables_feeds import get_payables_feeds
from ledgerloom.functions.dates import timestamp_literal
from ledgerloom.functions.text import external_id
from ledgerloom.operators.joins import union_all
from ledgerloom.parameters import Moment, select_names, parse_timestamp, require_text
from ledgerloom.runtime import run_concurrently, new_work_folder
from ledgerloom.sinks.batches import BatchLog
from ledgerloom.sinks.documents import write_documents
from ledgerloom.sources.tables import ErpTables, Source, open_tables
from ledgerloom.task_sizes import materialize_documents

# Document id columns for each transactional feed.
DOCUMENT_IDS = {
    "purchase_orders": ("company_no", "po_no"),
    "vouchers": ("voucher_no",),
    "receipts": ("receipt_number",),
    "payments": ("voucher_no",),
}

_MARK_NOTE = "_mark"


def read_watermark(batch_log: BatchLog, initial: Moment | None) -> datetime | None:
    """Return the watermark stored in a feed's latest batch, or ``initial`` if there are no batches yet."""
    watermark = (
        batch_log.latest().read_note(_MARK_NOTE) if batch_log.numbers() else initial
    )
    return None if watermark is None else parse_timestamp(watermark)


def publish_changes(
    tables: ErpTables,
    feed: Feed,
    batch_log: BatchLog,
    initial_mark: Moment | None,
    source_id: str,
) -> DataFrame:
    """Publish a feed's documents that changed at or after its watermark, and return one row per document.

    The new watermark is stored inside the batch, so it is committed atomically with the documents. Nothing is written
    if there are no changes. The watermark is inclusive, so a change with the same timestamp is republished rather
    than lost.
    """
    watermark = read_watermark(batch_log, initial_mark)
    changed = materialize_documents(feed.build(tables, updated_since=watermark))
    document_count, max_modified_at = changed.agg(
        count("*"), F.max("date_last_modified")
    ).first()
    next_watermark = max_modified_at or watermark or datetime.min
    if document_count:
        with batch_log.publish() as batch:
            write_documents(feed.documents(changed, source_id), batch.uri)
            batch.write_note(_MARK_NOTE, next_watermark.isoformat())
    return changed.select(
        lit(feed.name).alias("feed"),
        external_id(*DOCUMENT_IDS[feed.name]).alias("document_id"),
        col("date_last_modified").alias("changed_at"),
        timestamp_literal(next_watermark).alias("next_mark"),
    )


def incremental_feed_run(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    feeds: Sequence[str] | None = None,
    initial_mark: Moment | None = None,
    source_id: str = SOURCE_ID,
) -> DataFrame:
    """Append a batch of changed documents to ``output/<feed>`` per transactional feed, and return a row per document.

    A feed's first run uses ``initial_mark`` as its watermark, or publishes every document if none is given.
    """
    selected_feeds = get_payables_feeds(select_names(feeds, DOCUMENT_IDS, "feed"))
    initial_mark = None if initial_mark is None else parse_timestamp(initial_mark)
    source_id = require_text(source_id, "source id")
    tables, output = open_tables(spark, source), output or new_work_folder(
        spark, "changes"
    )

    def publish_feed(feed: Feed) -> DataFrame:
        return publish_changes(
            tables,
            feed,
            BatchLog(spark, f"{output}/{feed.name}"),
            initial_mark,
            source_id,
        )

    return union_all(run_concurrently(spark, publish_feed, selected_feeds))
