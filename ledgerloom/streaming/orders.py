"""Continuous order intake and export."""

import hashlib
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.operators.joins import union_all
from ledgerloom.orders.export import export_cycle
from ledgerloom.orders.intake import ingest_requests
from ledgerloom.orders.staging import StagingArea, filter_sets_with_lines
from ledgerloom.runtime import session_settings
from ledgerloom.sinks.folders import Folder
from ledgerloom.sinks.named_files import Guard
from ledgerloom.sources.inbox import Listing, stream_requests
from ledgerloom.streaming.micro_batches import start_foreach_batch, create_tick_stream

EXPORT_INTERVAL = timedelta(minutes=30)
MIN_EXPORT_INTERVAL = timedelta(minutes=1)

# Without this, an availableNow query over a Python data source stops after one batch, even a replayed one.
_AVAILABLE_NOW_SETTINGS = {
    "spark.sql.streaming.triggerAvailableNowWrapper.enabled": "true"
}


def start_order_intake(
    inbox: DataFrame | Folder, staging: StagingArea, every: timedelta | None = None
) -> StreamingQuery:
    """Stage requests as they arrive. Replaying a batch is a no-op because ``staging`` tracks ingested requests.

    One stream of inbox rows and any number of streams over distinct folders can write to a staging area concurrently.
    """
    stream_folder = f"{staging.folder}/intake-stream"
    if not isinstance(inbox, Folder):
        return start_foreach_batch(
            inbox,
            lambda batch_df, _: ingest_requests(batch_df, staging),
            stream_folder,
            every,
        )
    stream_folder = (
        f"{stream_folder}/files-{hashlib.sha256(inbox.uri.encode()).hexdigest()[:16]}"
    )
    with session_settings(staging.spark, _AVAILABLE_NOW_SETTINGS):
        files = stream_requests(inbox)
        return start_foreach_batch(
            files,
            lambda batch_df, _: ingest_requests(Listing(inbox, batch_df), staging),
            stream_folder,
            every,
        )


def start_order_export(
    order_sets: DataFrame | None,
    staging: StagingArea,
    folder: Folder,
    every: timedelta | None = EXPORT_INTERVAL,
    guard: Guard | None = None,
) -> StreamingQuery:
    """Export each pending order set once, running at startup and then at an interval of at least one minute.

    ``order_sets`` is an optional stream of externally staged sets, which are added to the pending sets in ``staging``.
    A set that fails or has no lines stays pending for later cycles, and a redelivered set replaces its earlier
    version. A cycle with nothing to export writes no output.
    """

    def export_batch(batch_df: DataFrame, _: int) -> None:
        if order_sets is not None:
            staging.enqueue(batch_df)
        if not filter_sets_with_lines(staging.pending()).isEmpty():
            export_cycle(staging, folder, guard=guard)

    interval = None if every is None else max(every, MIN_EXPORT_INTERVAL)
    # The tick stream triggers export cycles even when no new sets arrive.
    stream = (
        create_tick_stream(staging.spark)
        if order_sets is None
        else union_all([order_sets, create_tick_stream(staging.spark)])
    )
    return start_foreach_batch(
        stream, export_batch, f"{staging.folder}/export-stream", interval
    )
