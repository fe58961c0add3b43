"""Helpers for reading a table as a stream and processing micro-batches with exactly-once semantics."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.runtime import pin, session_settings, short_lived_pins
from ledgerloom.sinks.batches import BatchLog
from ledgerloom.sinks.folders import Folder
from ledgerloom.sinks.keyed_table import KeyedTable
from ledgerloom.sources.schemas import SCHEMAS

# Arbitrarily late rows are accepted, so state is never evicted. These settings keep it on disk in RocksDB.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

type Step = Callable[[DataFrame], DataFrame]


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for triggers and watermarks."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def read_stream(
    spark: SparkSession, table: str, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in ``path``, oldest first, using the declared schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    location = Folder(spark, path)
    if location.is_file():
        # Spark only streams from directories and globs, so pass a single file as a glob that matches it.
        parent, _, name = location.uri.rpartition("/")
        return reader.parquet(f"{parent}/{{{name}}}")
    return reader.parquet(path)


def start_foreach_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], object],
    folder: str,
    every: timedelta | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch and its 1-based number. The last batch may be replayed after a restart.

    The query triggers immediately and then at the interval ``every``. If that is ``None``, it processes the available
    data and stops. Anything ``handler`` materializes with ``pin`` is released after each batch. State is stored in
    RocksDB unless the session configures another provider.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_pins():
            handler(batch_df, batch_id + 1)

    spark = stream.sparkSession
    trigger = (
        {"availableNow": True}
        if every is None
        else {"processingTime": format_interval(every)}
    )
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handle_batch)
        .trigger(**trigger)
    )
    with session_settings(
        spark,
        {
            name: spark.conf.get(name, value)
            for name, value in LARGE_STATE_SETTINGS.items()
        },
    ):
        return writer.option("checkpointLocation", f"{folder}/progress").start()


def create_tick_stream(spark: SparkSession) -> DataFrame:
    """Create a heartbeat stream of one zero-column row per trigger, as Spark starts no batch without new rows."""
    return (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
        .select()
    )


def start_upserts(
    aggregated_df: DataFrame,
    table: KeyedTable,
    folder: str,
    every: timedelta | None,
    transform: Step = lambda df: df,
) -> StreamingQuery:
    """Upsert the updated groups of a streaming aggregation into ``table`` after each micro-batch."""
    # Materializing computes every partition exactly once, which Spark needs to commit state, even for a replayed batch.
    return start_foreach_batch(
        aggregated_df,
        lambda batch_df, batch_number: table.upsert(
            transform(pin(batch_df)), batch_number
        ),
        folder,
        every,
        "update",
    )


def start_appends(
    stream: DataFrame,
    log: BatchLog,
    folder: str,
    every: timedelta | None,
    transform: Step = lambda df: df,
    output_mode: str = "append",
) -> StreamingQuery:
    """Append each micro-batch of a stateful stream to ``log``, skipping batches that are already written."""

    def append_batch(batch_df: DataFrame, batch_number: int) -> None:
        materialized_df = pin(batch_df)
        if not log.batch(batch_number).exists():
            log.append(transform(materialized_df), batch_number)

    return start_foreach_batch(stream, append_batch, folder, every, output_mode)
