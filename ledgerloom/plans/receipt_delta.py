"""Snapshot-based change detection for the receipt feed.

A timestamp-based incremental extract misses deleted receipts and lines whose invoice match changed, because neither
produces a newer row in the feed. Comparing snapshots by content detects both.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    lit,
    sort_array,
    struct,
    when,
)

from ledgerloom.feeds.receipts import RECEIPTS
from ledgerloom.functions.columns import null_to_empty_array
from ledgerloom.functions.dates import timestamp_literal
from ledgerloom.operators.joins import union_all
from ledgerloom.parameters import Moment
from ledgerloom.runtime import pin, new_work_folder
from ledgerloom.sinks.batches import BatchLog
from ledgerloom.sinks.documents import write_documents
from ledgerloom.sources.tables import Source, open_tables
from ledgerloom.task_sizes import materialize_documents


def receipt_feed_delta(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    since: Moment | None = None,
) -> DataFrame:
    """Publish the receipt documents that differ from the last snapshot in ``output`` and return the list of changes.

    Each batch atomically publishes the added and changed ``documents``, the ``removals``, and a full snapshot
    (``publication``) for the next run to compare against. Nothing is published if there are no differences. The
    ``missed`` column flags changes that an incremental extract starting at ``since`` would not capture. ``since``
    defaults to the latest modification time in the previous snapshot.
    """
    batch_log = BatchLog(spark, output or new_work_folder(spark, "receipt-delta"))
    new_df = materialize_documents(
        RECEIPTS.documents(RECEIPTS.build(open_tables(spark, source)))
    )
    old_df = batch_log.read(new_df.schema, "publication", batch_log.numbers()[-1:])
    sides = [
        df.select("receipt_number", struct("*").alias(name))
        for name, df in (("old", old_df), ("new", new_df))
    ]
    diff_df = pin(
        sides[0]
        .join(sides[1], "receipt_number", "full")
        .filter(~col("old").eqNullSafe(col("new")))
    )
    is_added = col("old").isNull()
    is_removed = col("new").isNull()
    if not diff_df.isEmpty():
        with batch_log.publish() as batch:
            write_documents(
                diff_df.filter(~is_removed).select("new.*"), f"{batch.uri}/documents"
            )
            write_documents(
                diff_df.filter(is_removed).select("receipt_number"),
                f"{batch.uri}/removals",
            )
            new_df.write.parquet(f"{batch.uri}/publication")

    since = since or old_df.agg(F.max("date_last_modified")).first()[0]
    is_captured = (
        ~is_removed
        if since is None
        else (col("new.date_last_modified") >= timestamp_literal(since)).eqNullSafe(
            True
        )
    )
    return diff_df.join(_changed_lines(diff_df), "receipt_number", "left").select(
        "receipt_number",
        when(is_added, "added")
        .when(is_removed, "removed")
        .otherwise("changed")
        .alias("change"),
        null_to_empty_array("changed_lines").alias("changed_lines"),
        (~is_captured).alias("missed"),
    )


def _changed_lines(diff_df: DataFrame) -> DataFrame:
    """Return each receipt's line numbers whose entries occur a different number of times in the two snapshots."""
    entries = union_all(
        diff_df.select(
            "receipt_number",
            explode(f"{side}.lines").alias("entry"),
            lit(sign).alias("sign"),
        )
        for side, sign in (("old", -1), ("new", 1))
    )
    mismatches = (
        entries.groupBy("receipt_number", "entry")
        .agg(F.sum("sign").alias("surplus"))
        .filter("surplus != 0")
    )
    line_numbers = sort_array(collect_set("entry.po_line_number"))
    return mismatches.groupBy("receipt_number").agg(line_numbers.alias("changed_lines"))
