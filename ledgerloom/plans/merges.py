"""Idempotent, consumer-side merges of incremental extracts into stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, lit, size, struct, when

from ledgerloom.feeds.vouchers import select_vouchers
from ledgerloom.functions.numbers import TOTAL_TYPE, sum_decimal_array, or_zero
from ledgerloom.operators.joins import (
    semi_join_parents,
    join_group_aggregates,
    union_all,
)
from ledgerloom.operators.nesting import collect_sorted
from ledgerloom.parameters import Moment
from ledgerloom.rules import CHECK_KEY
from ledgerloom.runtime import pin
from ledgerloom.sinks.keyed_table import KeyedTable
from ledgerloom.sources.tables import ErpTables

_VOUCHER_SCHEMA = """
    voucher_no bigint, invoice_amount decimal(19,4), amount_paid decimal(38,4), as_of timestamp_ntz, action string
"""
_PAYMENT_SCHEMA = """
    voucher_no bigint,
    payments array<struct<check_date timestamp_ntz, check_no string, bank_no bigint, method string,
                          amount_paid decimal(19,4), terms_amount_taken decimal(19,4), company_no string>>
"""


def open_voucher_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of voucher amounts, with each row's ``as_of`` timestamp and the last ``action`` applied to it."""
    return KeyedTable(spark, path, _VOUCHER_SCHEMA, ["voucher_no"])


def extract_changed_vouchers(tables: ErpTables, since: Moment) -> DataFrame:
    """Extract the vouchers changed since the given time, in the schema that ``upsert_vouchers`` expects."""
    return select_vouchers(tables, updated_since=since).select(
        "voucher_no",
        "invoice_amount",
        col("amount_paid").cast(TOTAL_TYPE),
        col("date_last_modified").alias("as_of"),
    )


def upsert_vouchers(table: KeyedTable, updates: DataFrame) -> None:
    """Upsert ``updates`` into the table, skipping rows that an earlier extract already applied."""
    values = struct("invoice_amount", "amount_paid", "as_of")
    existing = table.read().select("voucher_no", values.alias("stored"), "action")
    is_already_applied = col("action").isin("inserted", "updated") & (
        col("stored") == values
    )
    table.upsert(
        updates.join(existing, "voucher_no", "left")
        .filter(~is_already_applied.eqNullSafe(True))
        .withColumn(
            "action", when(col("stored").isNull(), "inserted").otherwise("updated")
        )
    )


def open_payment_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of payments per voucher, structured as in the payments feed."""
    return KeyedTable(spark, path, _PAYMENT_SCHEMA, ["voucher_no"])


def merge_payments(table: KeyedTable, updates: DataFrame) -> DataFrame:
    """Merge incremental payment documents into the table and return a summary of every voucher in it.

    An incremental document lists only the changed checks, so overwriting the stored document would lose the older
    ones. Instead, the incoming lines for a check replace only the stored lines of that check.
    """
    updates = pin(updates.select("voucher_no", "payments"))
    merge_keys = ["voucher_no", *CHECK_KEY]

    def explode_payments(documents: DataFrame) -> DataFrame:
        lines = documents.select("voucher_no", explode("payments").alias("payment"))
        return lines.withColumns({name: col("payment")[name] for name in CHECK_KEY})

    updated_keys = (
        explode_payments(updates)
        .select(*merge_keys)
        .distinct()
        .withColumn("replaced", lit(True))
    )
    existing_lines = join_group_aggregates(
        explode_payments(semi_join_parents(table.read(), updates, ["voucher_no"])),
        updated_keys,
        merge_keys,
        "left",
    )
    merged = pin(
        union_all(
            [existing_lines, explode_payments(updates).withColumn("updated", lit(True))]
        )
        .groupBy("voucher_no")
        .agg(
            count("replaced").alias("replaced_lines"),
            count("updated").alias("update_lines"),
            collect_sorted("payment", where=col("replaced").isNull()).alias("payments"),
        )
    )
    table.upsert(merged)
    return (
        table.read()
        .join(merged.drop("payments"), "voucher_no", "left")
        .select(
            "voucher_no",
            (size("payments.amount_paid") - or_zero("update_lines")).alias(
                "kept_lines"
            ),
            or_zero("replaced_lines").alias("replaced_lines"),
            or_zero("update_lines").alias("update_lines"),
            sum_decimal_array("payments.amount_paid", scale=4).alias("amount_paid"),
        )
    )
