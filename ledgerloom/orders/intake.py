"""Order intake: validate requests, assign set numbers to the accepted orders and stage them."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    inline,
    lit,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
)

from ledgerloom.functions.numbers import parse_decimal
from ledgerloom.functions.text import trim
from ledgerloom.operators.intervals import merge_intervals, to_intervals
from ledgerloom.operators.ordered import (
    number_checkpointed_rows,
    range_partition_and_sort,
)
from ledgerloom.operators.pruning import filter_by_keys
from ledgerloom.orders.layouts import (
    HEADER_LAYOUT,
    LINE,
    STAGED_NUMBER_TYPE,
    Field,
    FieldKind,
    Layout,
)
from ledgerloom.orders.payloads import PARSING_SETTINGS
from ledgerloom.orders.staging import (
    REQUEST_KEY,
    StagingArea,
    open_staging,
    request_interval_key,
)
from ledgerloom.orders.validation import validate_requests
from ledgerloom.runtime import pin, session_settings, new_work_folder
from ledgerloom.sinks.batches import BatchLog
from ledgerloom.sinks.folders import Folder
from ledgerloom.sinks.manifests import Change, Segment
from ledgerloom.sources.inbox import (
    Inbox,
    Listing,
    Marks,
    current_watermarks,
    list_requests,
)
from ledgerloom.sources.tables import Source, open_tables

MAX_SET_NUMBER = 99_999_999


class SetNumbersExhausted(RuntimeError):
    """Raised when new orders would need a set number longer than eight digits. Nothing is staged."""


def filter_unprocessed(inbox: DataFrame) -> DataFrame:
    """Return the ``payload_id`` and ``payload`` of inbox rows that are not flagged as processed."""
    return inbox.filter(~col("processed")).select(
        col("id").alias("payload_id"), "payload"
    )


class IntakeRun:
    """A single intake run. The constructor reads and validates requests new to ``staging``; ``finish`` commits them.

    Runs may be concurrent, including across processes. Set numbers are assigned in commit order, and a request read
    by two runs belongs to the one that commits first. ``run_name`` is stored with the staged sets.
    """

    def __init__(
        self, inbox: Inbox, staging: StagingArea, run_name: str | None = None
    ) -> None:
        staging.tables.compact("handled", merge_intervals)
        self._staging = staging
        self._start = staging.snapshot()
        self._run = run_name
        self._marks: dict[str, Marks] = {}
        if isinstance(inbox, Folder):
            watermark_key = f"marks of {inbox.uri}"
            self._marks[watermark_key] = current_watermarks(inbox)
            inbox = list_requests(
                inbox,
                self._start.values.get(watermark_key, {}),
                self._marks[watermark_key],
            )
        requests = _select_new_requests(inbox, staging.at(self._start))
        with session_settings(requests.sparkSession, PARSING_SETTINGS):
            self._orders = pin(
                validate_requests(requests).select(
                    *REQUEST_KEY,
                    "error",
                    when(col("error").isNotNull(), col("payload")).alias("payload"),
                    posexplode_outer("orders").alias("index", "order"),
                )
            )

    def finish(self) -> DataFrame:
        """Number and stage the accepted orders, quarantine the rejected requests, and return the new sets.

        The commit is atomic. If another run commits first, this run renumbers its remaining orders and retries.
        """
        return self._staging.tables.read("sets", self._staging.transact(self._store))

    def _store(self, staging: StagingArea, change: Change) -> list[Segment]:
        for watermark_key, watermarks in self._marks.items():
            if watermarks != change.base.values.get(watermark_key):
                change.assign(watermark_key, watermarks)
        orders = self._orders
        is_rejected = col("error").isNotNull()
        intake_count = change.base.values.get("intakes", 0)
        if intake_count != self._start.values.get("intakes", 0):
            orders = pin(
                range_partition_and_sort(
                    staging.unseen(orders), [*REQUEST_KEY, "index"]
                )
            )
        accepted, count = number_checkpointed_rows(orders.filter(~is_rejected))
        if count == 0 and orders.isEmpty():
            return []
        last_number = staging.last_set_number()
        if count and last_number + count > MAX_SET_NUMBER:
            raise SetNumbersExhausted(
                f"{count} orders do not fit between set {last_number} and {MAX_SET_NUMBER}"
            )

        sets = conform_orders(
            accepted.withColumn(
                "import_set_no", (col("position") + last_number).cast("string")
            )
        )
        requests = orders.filter(is_rejected | (col("index") == 0)).select(
            *REQUEST_KEY, "error.*", "payload"
        )
        segments = change.write(
            sets=sets.withColumn("staged_by", lit(self._run).cast("string")),
            requests=requests,
            handled=to_intervals(requests, request_interval_key()),
        )
        change.add("pending", segments["sets"])
        change.assign("intakes", intake_count + 1)
        change.assign("last_set", last_number + count)
        return [segments["sets"]]


def ingest_requests(
    inbox: Inbox, staging: StagingArea, run_name: str | None = None
) -> DataFrame:
    """Ingest the requests that are new to ``staging`` and return the newly staged sets.

    Accepted orders get consecutive set numbers by request id and position; rejected requests are quarantined and
    consume no numbers. A failed run commits nothing and is safe to retry.
    """
    return IntakeRun(inbox, staging, run_name).finish()


def _select_new_requests(inbox: DataFrame | Listing, staging: StagingArea) -> DataFrame:
    """Return the requests that are new to ``staging``, compared by key only and sorted for set numbering.

    Range partitioning before parsing avoids parsing during the sampling pass, and shuffles only the compact raw text.
    """
    if isinstance(inbox, Listing):
        # Checkpoint the listing, because the folder may have changed by the time a lost task is recomputed.
        request_files = range_partition_and_sort(
            pin(staging.unseen(inbox.requests())), REQUEST_KEY
        )
        return request_files.withColumn("payload", inbox.content())
    requests = filter_unprocessed(inbox).withColumns(
        dict.fromkeys(["folder", "file_name"], lit(None).cast("string"))
    )
    if staging.snapshot().has("handled"):
        requests = filter_by_keys(requests, staging.unseen(requests), ["payload_id"])
    return range_partition_and_sort(requests, ["payload_id"])


def conform_orders(orders: DataFrame) -> DataFrame:
    """Convert valid, numbered orders to pending import sets in the typed staging schema."""
    set_number = col("import_set_no")

    def conform_line(line: Column, index: Column) -> Column:
        return struct(
            *_staged_values(
                line, LINE, {"import_set_number": set_number, "line_no": index + 1}
            )
        )

    return orders.select(
        *_staged_values(
            col("order.header"), HEADER_LAYOUT, {"import_set_no": set_number}
        ),
        lit(None).cast("string").alias("exported"),
        transform("order.lines", conform_line).alias("order_lines"),
        "payload_id",
        (col("index") + 1).alias("order_pos"),
        "file_name",
    )


def _staged_values(
    request_values: Column, layout: Layout, generated_values: Mapping[str, Column]
) -> list[Column]:
    def conform_field(field: Field) -> Column:
        if field.ignored:
            return lit(generated_values.get(field.name)).cast(field.data_type)
        text = request_values[field.json_key]
        if field.kind is FieldKind.NUMBER:
            return parse_decimal(trim(text), STAGED_NUMBER_TYPE)
        return text if field.default is None else coalesce(text, lit(field.default))

    return [conform_field(field).alias(field.name) for field in layout]


def build_acknowledgements(sets: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one acknowledgement per staged order, with its set number, line count and the sender's reference."""
    return sets.select(
        "payload_id",
        "order_pos",
        "import_set_no",
        size("order_lines.line_no").alias("lines_inserted"),
        col("job_name").alias("reference1"),
        *extra_columns,
    )


def _ingest_inbox(
    spark: SparkSession,
    source: Source,
    staging: str | None,
    json_files: str | None = None,
) -> DataFrame:
    tables = open_tables(spark, source)
    inbox = (
        tables["orders_received"] if json_files is None else Folder(spark, json_files)
    )
    return ingest_requests(inbox, open_staging(spark, tables, staging))


def order_intake(
    spark: SparkSession,
    source: Source,
    *,
    staging: str | None = None,
    json_files: str | None = None,
) -> DataFrame:
    """Stage unprocessed requests from the inbox table or a folder of JSON files, and acknowledge each order."""
    sets = _ingest_inbox(spark, source, staging, json_files)
    return (
        build_acknowledgements(sets)
        if json_files is None
        else build_acknowledgements(sets, "file_name")
    )


def order_intake_headers(
    spark: SparkSession, source: Source, *, staging: str | None = None
) -> DataFrame:
    """Stage unprocessed requests and return the new headers with their 50 staging columns."""
    return _ingest_inbox(spark, source, staging).select(
        *[field.name for field in HEADER_LAYOUT]
    )


def order_intake_lines(
    spark: SparkSession, source: Source, *, staging: str | None = None
) -> DataFrame:
    """Stage unprocessed requests and return the new lines with their 32 staging columns."""
    return _ingest_inbox(spark, source, staging).select(inline("order_lines"))


def order_intake_rejects(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Validate the inbox without staging anything: store each invalid request and return its first error."""
    with session_settings(spark, PARSING_SETTINGS):
        validated = validate_requests(
            filter_unprocessed(open_tables(spark, source)["orders_received"])
        )
        rejects = validated.filter(col("error").isNotNull()).select(
            "payload_id", "error.*", "payload"
        )
        return (
            BatchLog(spark, output or new_work_folder(spark, "rejects"))
            .append(rejects)
            .drop("payload")
        )
