"""Streaming jobs that incrementally maintain purchase order totals, voucher balances and receipt matches."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    sort_array,
    timestamp_diff,
    timestamp_micros,
)
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.codes import is_set
from ledgerloom.functions.columns import record
from ledgerloom.functions.dates import timestamp_literal
from ledgerloom.operators.joins import broadcast_if_small, semi_join_parents
from ledgerloom.parameters import ParameterError
from ledgerloom.rules import (
    ORDER_KEY,
    is_effective_payment,
    active_receipts,
    order_amount,
    order_line_value,
    recent_orders,
    settled_amount,
    unreversed_vouchers,
)
from ledgerloom.runtime import pin
from ledgerloom.sinks.batches import BatchLog
from ledgerloom.sinks.folders import Folder
from ledgerloom.sinks.keyed_table import KeyedTable
from ledgerloom.sources.tables import ErpTables
from ledgerloom.streaming.micro_batches import (
    format_interval,
    start_appends,
    start_foreach_batch,
    start_upserts,
)

MATCH_WINDOW = timedelta(days=30)
MATCH_SALTS = 4

_SALTS_FILE = "_salts"
_ORDER_SCHEMA = """
    po_no bigint, company_no string, line_numbers array<int>, amount double,
    lines array<struct<line_no int, modified timestamp_ntz, value double, is_canceled boolean>>
"""
_BALANCE_SCHEMA = """
    voucher_no bigint, payment_count bigint, settled decimal(38,4), last_check_date timestamp_ntz,
    remaining decimal(38,4)
"""
_MATCH_SCHEMA = """
    receipt_number bigint, voucher_no bigint, po_no bigint, received_at timestamp_ntz, vouchered_at timestamp_ntz
"""


def _select_affected_headers(
    batch_df: DataFrame, headers: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Semi-join the headers to a batch's keys, avoiding a shuffle of the whole static table in every batch."""
    return semi_join_parents(
        headers, broadcast_if_small(batch_df.select(*join_keys)), join_keys
    )


def open_order_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the table maintained by ``start_order_totals``, which holds the latest version of each line."""
    return KeyedTable(spark, f"{folder}/orders", _ORDER_SCHEMA, ORDER_KEY)


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current line numbers and amount of each order that ``start_order_totals`` has processed."""
    return open_order_table(spark, folder).read().drop("lines")


def start_order_totals(
    lines: DataFrame, tables: ErpTables, folder: str, every: timedelta | None = None
) -> StreamingQuery:
    """Maintain each purchase order's line numbers and amount, deduplicating lines to their latest version.

    The output table is the only state. It stores one version of each line and excludes unknown and old orders.
    """
    table = open_order_table(lines.sparkSession, folder)
    line_version = record(
        line_no="line_no",
        modified="date_last_modified",
        value=order_line_value(),
        is_canceled=is_set("cancel_flag"),
    )

    def upsert_batch(batch_df: DataFrame, batch_number: int) -> None:
        incoming_lines = pin(
            batch_df.groupBy(*ORDER_KEY, "line_no")
            .agg(F.max(line_version).alias("line"))
            .drop("line_no")
        )
        affected_keys = broadcast_if_small(
            _select_affected_headers(
                incoming_lines.select(*ORDER_KEY).distinct(),
                recent_orders(tables),
                ORDER_KEY,
            ).select(*ORDER_KEY)
        )
        existing_lines = table.read(affected_keys).select(
            *ORDER_KEY, explode("lines").alias("line")
        )
        all_versions = existing_lines.unionByName(
            semi_join_parents(incoming_lines, affected_keys, ORDER_KEY)
        )
        latest_lines = all_versions.groupBy(*ORDER_KEY, "line.line_no").agg(
            F.max("line").alias("line")
        )
        orders = latest_lines.groupBy(*ORDER_KEY).agg(
            sort_array(collect_list("line")).alias("lines")
        )
        totals = {"line_numbers": col("lines.line_no"), "amount": order_amount("lines")}
        table.upsert(orders.withColumns(totals), batch_number)

    return start_foreach_batch(lines, upsert_batch, folder, every)


def open_balance_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the table maintained by ``start_voucher_balances``."""
    return KeyedTable(spark, f"{folder}/balances", _BALANCE_SCHEMA, ["voucher_no"])


def start_voucher_balances(
    payments: DataFrame, tables: ErpTables, folder: str, every: timedelta | None = None
) -> StreamingQuery:
    """Maintain the settled and remaining amounts of each voucher."""
    payment_totals = (
        payments.filter(is_effective_payment())
        .groupBy("voucher_no")
        .agg(
            count("*").alias("payment_count"),
            F.sum(settled_amount()).alias("settled"),
            F.max("check_date").alias("last_check_date"),
        )
    )

    def add_remaining_balance(batch_df: DataFrame) -> DataFrame:
        invoices = _select_affected_headers(
            batch_df, tables["apinv_hdr"], ["voucher_no"]
        ).select("voucher_no", "invoice_amount")
        remaining = col("invoice_amount") - col("settled")
        return batch_df.join(invoices, "voucher_no", "left").withColumn(
            "remaining", remaining
        )

    return start_upserts(
        payment_totals,
        open_balance_table(payments.sparkSession, folder),
        folder,
        every,
        add_remaining_balance,
    )


def read_receipt_voucher_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Read the matches written by ``start_receipt_voucher_match``, keeping the earliest timestamps for each pair."""
    pairs = BatchLog(spark, f"{folder}/pairs").read(_MATCH_SCHEMA)
    return pairs.groupBy("receipt_number", "voucher_no", "po_no").agg(
        F.min("received_at").alias("received_at"),
        F.min("vouchered_at").alias("vouchered_at"),
    )


def _with_event_time(
    df: DataFrame, key: str, prefix: str, longest_delay: timedelta | None
) -> DataFrame:
    """Prepare one side of the join, adding the instant column that watermarks require and a time bucket (``span``)."""
    epoch_micros = timestamp_diff(
        "MICROSECOND", timestamp_literal("1970-01-01"), "date_created"
    )
    df = df.dropna(subset=["po_no", "date_created"]).select(
        key,
        "po_no",
        col("date_created").alias(f"{prefix}_at"),
        timestamp_micros(epoch_micros).alias(f"{prefix}_instant"),
        call_function(
            "div", epoch_micros, lit(MATCH_WINDOW // timedelta(microseconds=1))
        ).alias("span"),
    )
    return (
        df
        if longest_delay is None
        else df.withWatermark(f"{prefix}_instant", format_interval(longest_delay))
    )


def _require_consistent_salts(folder: Folder, salts: int) -> None:
    if salts < 1:
        raise ParameterError(f"salts must be at least 1, got {salts}")
    if not (folder / _SALTS_FILE).exists():
        folder.write_note(_SALTS_FILE, str(salts))
    if (stored_salts := int(folder.read_note(_SALTS_FILE))) != salts:
        raise ParameterError(
            f"The state in {folder.uri} was begun with {stored_salts} salts, not {salts}"
        )


def start_receipt_voucher_match(
    receipt_lines: DataFrame,
    vouchers: DataFrame,
    folder: str,
    every: timedelta | None = None,
    longest_delay: timedelta | None = None,
    salts: int = MATCH_SALTS,
) -> StreamingQuery:
    """Join receipts to vouchers entered on the same purchase order within the next 30 days, in any arrival order.

    Join state is kept indefinitely unless ``longest_delay`` sets a watermark. An order's receipts are spread over
    ``salts`` salt values and its vouchers are replicated to each. The state depends on the salt count, so restarting
    with a different one raises ``ParameterError``.
    """
    _require_consistent_salts(Folder(vouchers.sparkSession, folder), salts)
    lines = active_receipts(receipt_lines).withColumnRenamed("po_number", "po_no")
    receipts = _with_event_time(
        lines, "receipt_number", "received", longest_delay
    ).distinct()
    voucher_events = _with_event_time(
        unreversed_vouchers(vouchers), "voucher_no", "vouchered", longest_delay
    )
    # Adding a time bucket the size of the match window to the join key spreads a skewed order over
    # many tasks. A voucher's receipts fall in its own bucket or the previous one.
    replicated_vouchers = voucher_events.withColumn(
        "span", explode(array(col("span") - 1, "span"))
    )
    replicated_vouchers = replicated_vouchers.withColumn(
        "salt", explode(sequence(lit(0), lit(salts - 1)))
    )
    receipts = receipts.withColumn("salt", pmod(F.hash("receipt_number"), lit(salts)))
    received = col("received_instant")
    window = expr(f"INTERVAL {MATCH_WINDOW // timedelta(hours=1)} HOURS")
    pairs = (
        receipts.join(replicated_vouchers, ["po_no", "span", "salt"])
        .filter(col("vouchered_instant").between(received, received + window))
        .select("receipt_number", "voucher_no", "po_no", "received_at", "vouchered_at")
    )
    return start_appends(
        pairs, BatchLog(vouchers.sparkSession, f"{folder}/pairs"), folder, every
    )
