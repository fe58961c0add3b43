"""End-to-end order pipeline: from the request inbox through staging to the ERP import files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, get

from ledgerloom.orders.export import open_export, write_set_files
from ledgerloom.orders.intake import ingest_requests
from ledgerloom.orders.readback import with_file_records
from ledgerloom.orders.staging import StagingArea
from ledgerloom.sinks.folders import Folder
from ledgerloom.sources.inbox import Inbox
from ledgerloom.sources.tables import Source, open_tables


def carry_orders(inbox: Inbox, staging: StagingArea, folder: Folder) -> DataFrame:
    """Ingest new requests, export all pending sets, and return a summary read back from the exported files.

    Both steps resume from the state recorded in ``staging``, so a run interrupted at any point is safe to retry.
    """
    ingest_requests(inbox, staging)
    pending = staging.pending()
    exported = staging.mark(write_set_files(pending, folder))
    payload_ids = pending.select("import_set_no", "payload_id")
    header = get("headers", 0)
    return with_file_records(
        exported.join(payload_ids, "import_set_no", "left"), folder
    ).select(
        "import_set_no",
        "payload_id",
        "header_file",
        "line_file",
        get(header, 0).alias("set_field"),
        get(header, 1).alias("customer_field"),
        array_size("lines").cast("bigint").alias("line_records"),
    )


def order_intake_to_export(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    staging: str | None = None
) -> DataFrame:
    """Ingest the requests in the inbox table and export them along with any previously staged pending sets."""
    tables = open_tables(spark, source)
    return carry_orders(
        tables["orders_received"], *open_export(spark, tables, output, staging)
    )
