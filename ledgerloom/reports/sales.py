"""Sales reports: supply and demand, backorder allocation, fill rate and cost."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnull,
    least,
    lit,
    struct,
    when,
)

from ledgerloom.functions.codes import none_set
from ledgerloom.functions.dates import days_between, month_start
from ledgerloom.functions.numbers import cast_to_total_type, or_zero, total
from ledgerloom.operators.joins import union_all
from ledgerloom.operators.ordered import join_as_of
from ledgerloom.operators.queues import allocate_fifo
from ledgerloom.rules import (
    ORDER_KEY,
    ORDER_LINE_KEY,
    active_order_lines,
    active_sales_lines,
    active_receipts,
    sales_lines,
)
from ledgerloom.sources.tables import ErpTables, Source, open_tables

_ITEM_LOCATION_KEY = ["inv_mast_uid", "location_id"]


def _open_demand(tables: ErpTables) -> DataFrame:
    """Return active sales lines with an unshipped ``quantity`` and a non-null item and location."""
    unshipped = (
        or_zero("qty_ordered") - or_zero("qty_invoiced") - or_zero("qty_canceled")
    )
    return (
        active_sales_lines(tables)
        .filter(unshipped > 0)
        .withColumn("quantity", unshipped)
        .dropna(subset=_ITEM_LOCATION_KEY)
    )


def _open_supply(tables: ErpTables) -> DataFrame:
    """Return open purchase-order lines with an undelivered ``quantity`` and a non-null item and location."""
    undelivered = or_zero("qty_ordered") - or_zero("qty_received")
    lines = active_order_lines(
        tables, "inv_mast_uid", "qty_ordered", "qty_received"
    ).filter(undelivered > 0)
    orders = tables["po_hdr"].filter(none_set("delete_flag", "closed_flag"))
    return (
        lines.join(orders, ORDER_KEY)
        .withColumn("quantity", undelivered)
        .dropna(subset=_ITEM_LOCATION_KEY)
    )


def item_supply_and_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Compute open sales demand, open purchase-order supply and the shortfall for each item and location."""
    tables = open_tables(spark, source)
    dfs_by_side = {"demand": _open_demand(tables), "supply": _open_supply(tables)}
    return (
        union_all(
            df.select(*_ITEM_LOCATION_KEY, col("quantity").alias(side))
            for side, df in dfs_by_side.items()
        )
        .groupBy(*_ITEM_LOCATION_KEY)
        .agg(total("demand").alias("demand"), total("supply").alias("supply"))
        .withColumn("shortfall", greatest(col("demand") - col("supply"), lit(0)))
        .select(
            *_ITEM_LOCATION_KEY, *cast_to_total_type("demand", "supply", "shortfall")
        )
    )


def backorder_allocation(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate open purchase-order supply to open sales lines in FIFO order, and report delays and unmet demand.

    For each item and location, sales lines are ordered by required date and purchase-order lines by due date, with
    nulls last. Each row is the quantity allocated from one purchase-order line to one sales line. Rows without a
    purchase-order line hold the unallocated demand.
    """
    tables = open_tables(spark, source)

    def build_queue(
        df: DataFrame, side: str, date_column: str, *key_columns: str
    ) -> DataFrame:
        return df.select(
            *_ITEM_LOCATION_KEY,
            "quantity",
            struct(
                isnull(date_column).alias("undated"), date_column, *key_columns
            ).alias(side),
        )

    demand = build_queue(
        _open_demand(tables), "demand", "required_date", "order_no", "line_no"
    )
    supply = build_queue(_open_supply(tables), "supply", "date_due", *ORDER_LINE_KEY)
    delay_days = days_between("demand.required_date", "supply.date_due")
    return allocate_fifo(demand, supply, _ITEM_LOCATION_KEY).select(
        "demand.order_no",
        "demand.line_no",
        "supply.po_no",
        "supply.company_no",
        col("supply.line_no").alias("po_line_no"),
        *_ITEM_LOCATION_KEY,
        *cast_to_total_type("quantity"),
        when(delay_days < 0, 0).otherwise(delay_days).alias("days_late"),
    )


def customer_fill_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the fill rate per customer and order month, capping each line's invoiced quantity at the ordered one."""
    ordered_qty = col("qty_ordered")
    filled_qty = least(greatest("qty_invoiced", lit(0)), ordered_qty)
    order_totals = (
        active_sales_lines(open_tables(spark, source))
        .filter(
            col("customer_id").isNotNull()
            & col("order_date").isNotNull()
            & (ordered_qty > 0)
        )
        .groupBy(
            "customer_id", month_start("order_date").alias("order_month"), "order_no"
        )
        .agg(
            count("*").alias("lines"),
            count_if(filled_qty == ordered_qty).alias("fulfilled"),
            F.sum(filled_qty).alias("filled"),
            F.sum(ordered_qty).alias("ordered"),
        )
    )
    return order_totals.groupBy("customer_id", "order_month").agg(
        count("*").alias("order_count"),
        count_if(col("fulfilled") == col("lines")).alias("perfect_orders"),
        F.sum("lines").alias("line_count"),
        F.sum("fulfilled").alias("fulfilled_lines"),
        (F.sum("filled").cast("double") / F.sum("ordered")).alias("fill_rate"),
    )


def sales_line_last_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Join each sales-order line to its item's latest receipt cost as of the order date, inclusive."""
    tables = open_tables(spark, source)
    # The first two fields break ties between receipts with the same timestamp.
    cost = struct(
        "receipt_number",
        "po_line_number",
        "date_created",
        "unit_cost",
        "pricing_unit_size",
        "currency_id",
    )
    receipts = (
        active_receipts(tables["receipt_line"])
        .filter(col("unit_cost").isNotNull())
        .select("inv_mast_uid", col("date_created").alias("time"), cost.alias("cost"))
    )
    lines = sales_lines(tables).select(
        "order_no", "line_no", "inv_mast_uid", col("order_date").alias("time")
    )
    return join_as_of(lines, receipts, ["inv_mast_uid"], "time", "cost").select(
        "order_no",
        "line_no",
        "inv_mast_uid",
        "cost.receipt_number",
        col("cost.date_created").alias("cost_date"),
        "cost.unit_cost",
        "cost.pricing_unit_size",
        "cost.currency_id",
    )
