"""Streaming monitors for the order inbox: traffic, reject rate and resubmitted requests."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    desc_nulls_first,
    flatten,
    min_by,
    sha2,
    struct,
    unhex,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.numbers import total
from ledgerloom.operators.joins import union_all
from ledgerloom.operators.ordered import add_running_columns
from ledgerloom.orders.payloads import PARSING_SETTINGS
from ledgerloom.orders.validation import validate_requests
from ledgerloom.runtime import session_settings
from ledgerloom.sinks.batches import BatchLog
from ledgerloom.sinks.keyed_table import KeyedTable
from ledgerloom.streaming.micro_batches import start_appends, start_upserts

_TRAFFIC_SCHEMA = """
    window_start timestamp_ntz, payloads bigint, rejected bigint, accepted_orders bigint, accepted_lines bigint
"""
_ALERT_SCHEMA = (
    "payload_id bigint, first_id bigint, attempt bigint, first_created_at timestamp_ntz"
)


def open_traffic_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the table maintained by ``start_intake_monitor``."""
    return KeyedTable(spark, f"{folder}/windows", _TRAFFIC_SCHEMA, ["window_start"])


def start_intake_monitor(
    inbox: DataFrame, folder: str, every: timedelta | None = None
) -> StreamingQuery:
    """Count requests, rejects, orders and lines per 30-minute event-time window, including late requests."""
    with session_settings(inbox.sparkSession, PARSING_SETTINGS):
        return start_upserts(
            _aggregate_traffic(inbox),
            open_traffic_table(inbox.sparkSession, folder),
            folder,
            every,
        )


def _aggregate_traffic(inbox: DataFrame) -> DataFrame:
    return (
        validate_requests(inbox.select("payload", "created_at"))
        .groupBy(window("created_at", "30 minutes")["start"].alias("window_start"))
        .agg(
            count("*").alias("payloads"),
            count("error").alias("rejected"),
            total(array_size("orders")).alias("accepted_orders"),
            total(array_size(flatten("orders.lines"))).alias("accepted_lines"),
        )
    )


def read_resubmission_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the alerts written by ``start_resubmission_alerts``."""
    return BatchLog(spark, f"{folder}/alerts").read(_ALERT_SCHEMA)


def start_resubmission_alerts(
    inbox: DataFrame, folder: str, every: timedelta | None = None
) -> StreamingQuery:
    """Report each request that duplicates the payload of a lower id, since intake would stage its orders again.

    Requests must arrive in id order. The state holds one aggregate row per payload hash. Each micro-batch emits its
    requests together with the aggregates they updated, so no history is read.
    """
    requests = inbox.select(
        unhex(sha2("payload", 256)).alias("digest"), "id", "created_at"
    )
    totals = requests.groupBy("digest").agg(
        count("*").alias("sent"),
        F.min("id").alias("first_id"),
        min_by("created_at", "id").alias("first_created_at"),
    )
    counts = union_all(
        [totals, requests.select("digest", col("id").alias("payload_id"))]
    )
    return start_appends(
        counts,
        BatchLog(inbox.sparkSession, f"{folder}/alerts"),
        folder,
        every,
        _find_resubmissions,
        "update",
    )


def _find_resubmissions(counts: DataFrame) -> DataFrame:
    """Return the requests with an attempt number above 1.

    For each payload hash, the aggregate row sorts first, then the requests from newest to oldest, and attempt numbers
    count down from ``sent``. A join would also work, but Spark does not split skewed joins in a stateful stream.
    """
    is_request = col("payload_id").isNotNull()
    ranked_df = add_running_columns(
        counts,
        ["digest"],
        [desc_nulls_first("payload_id")],
        sums={"from_newest": is_request.cast("int")},
        previous={
            "text": when(~is_request, struct("sent", "first_id", "first_created_at"))
        },
    )
    attempt = col("text.sent") - col("from_newest") + 1
    return ranked_df.filter(attempt > 1).select(
        "payload_id", "text.first_id", attempt.alias("attempt"), "text.first_created_at"
    )
