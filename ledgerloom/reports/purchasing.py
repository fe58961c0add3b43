"""Purchasing reports: open commitments, price changes, spend analysis and supplier performance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    median,
    when,
)

from ledgerloom.feeds.purchase_orders import join_lines_with_accounts
from ledgerloom.functions.codes import none_set
from ledgerloom.functions.columns import record
from ledgerloom.functions.dates import days_between
from ledgerloom.functions.numbers import cast_to_total_type, or_zero, total
from ledgerloom.functions.text import trim_to_null
from ledgerloom.operators.joins import join_group_aggregates, top_n_per_key
from ledgerloom.operators.ordered import add_running_columns
from ledgerloom.rules import (
    ORDER_KEY,
    ORDER_LINE_KEY,
    active_order_lines,
    extended_value,
    order_unit_size,
    recent_orders,
    recent_receipts,
    with_lead_time,
)
from ledgerloom.runtime import pin
from ledgerloom.sources.tables import Source, open_tables


def open_purchase_commitments(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate open purchase-order value by company, ledger account and currency."""
    tables = open_tables(spark, source)
    orders = recent_orders(tables).filter(none_set("delete_flag", "closed_flag"))
    open_quantity = or_zero("qty_ordered") - or_zero("qty_received")
    pricing_columns = (
        "qty_ordered",
        "qty_received",
        "unit_price",
        "unit_size",
        "unit_quantity",
        "pricing_unit_size",
    )
    open_lines = active_order_lines(tables, "inv_mast_uid", *pricing_columns).filter(
        open_quantity > 0
    )
    return (
        join_lines_with_accounts(
            tables.replace(po_line=open_lines), orders, "currency_id"
        )
        .groupBy(
            "company_no", trim_to_null("gl_account_no").alias("account"), "currency_id"
        )
        .agg(
            count_distinct("po_no").alias("open_orders"),
            count("*").alias("open_lines"),
            F.sum(extended_value(open_quantity, "unit_price", order_unit_size())).alias(
                "open_value"
            ),
        )
    )


def item_price_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Return order lines whose price differs from the previous purchase for the same item, supplier and currency."""
    tables = open_tables(spark, source)
    lines = active_order_lines(tables, "inv_mast_uid", "unit_price").filter(
        col("inv_mast_uid").isNotNull() & (col("unit_price") > 0)
    )
    orders = tables["po_hdr"].filter(
        col("vendor_id").isNotNull() & col("order_date").isNotNull()
    )
    price_history = add_running_columns(
        lines.join(
            orders.select(*ORDER_KEY, "vendor_id", "currency_id", "order_date"),
            ORDER_KEY,
        ),
        ["inv_mast_uid", "vendor_id", "currency_id"],
        ["order_date", *ORDER_LINE_KEY],
        previous={
            "before": record(previous_date="order_date", previous_price="unit_price")
        },
    )
    return price_history.filter(
        col("unit_price") != col("before.previous_price")
    ).select(
        *ORDER_LINE_KEY,
        "inv_mast_uid",
        "vendor_id",
        "order_date",
        "unit_price",
        "before.*",
    )


def item_top_suppliers(
    spark: SparkSession, source: Source, *, places: int = 3
) -> DataFrame:
    """Return the top ``places`` suppliers of each item by ordered quantity, with their share of the item's total."""
    tables = open_tables(spark, source)
    lines = active_order_lines(tables, "inv_mast_uid", "qty_ordered").filter(
        col("inv_mast_uid").isNotNull() & (col("qty_ordered") > 0)
    )
    supplier_totals = pin(
        lines.join(
            recent_orders(tables).filter(col("vendor_id").isNotNull()), ORDER_KEY
        )
        .groupBy("inv_mast_uid", "vendor_id")
        .agg(
            F.sum("qty_ordered").alias("quantity"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    item_totals = supplier_totals.groupBy("inv_mast_uid").agg(
        F.sum("quantity").alias("item_total"), count("*").alias("vendor_count")
    )
    top_suppliers = top_n_per_key(
        supplier_totals, ["inv_mast_uid"], [desc("quantity"), "vendor_id"], places
    )
    return top_suppliers.join(item_totals, "inv_mast_uid").select(
        "inv_mast_uid",
        "place",
        "vendor_id",
        *cast_to_total_type("quantity"),
        (col("quantity").cast("double") / col("item_total")).alias("share"),
        "vendor_count",
        "last_order_date",
    )


def item_abc_classes(
    spark: SparkSession, source: Source, *, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank items by received value per currency and assign ABC classes by the spend share of higher-ranked items."""
    item_spend = pin(
        recent_receipts(open_tables(spark, source))
        .filter(col("inv_mast_uid").isNotNull())
        .groupBy("currency_id", "inv_mast_uid")
        .agg(total("extended_cost").alias("spend"))
        .filter(col("spend") > 0)
    )
    ranked = add_running_columns(
        item_spend,
        ["currency_id"],
        [desc("spend"), "inv_mast_uid"],
        sums={"place": lit(1), "cumulative_spend": col("spend")},
    )
    currency_totals = item_spend.groupBy("currency_id").agg(
        F.sum("spend").alias("all_spend")
    )
    # Leave enough precision headroom to multiply by a percentage without reducing the scale.
    decimal_type = "decimal(32,4)"
    prior_spend_x100 = (col("cumulative_spend").cast(decimal_type) - col("spend")) * 100
    total_spend = col("all_spend").cast(decimal_type)
    abc_class = (
        when(prior_spend_x100 < total_spend * a_percent, "A")
        .when(prior_spend_x100 < total_spend * b_percent, "B")
        .otherwise("C")
    )
    return join_group_aggregates(ranked, currency_totals, ["currency_id"]).select(
        "currency_id",
        "inv_mast_uid",
        *cast_to_total_type("spend"),
        "place",
        *cast_to_total_type("cumulative_spend"),
        abc_class.alias("abc_class"),
    )


def supplier_delivery_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Compute total, delivered and on-time order counts and lead-time statistics for each supplier."""
    tables = open_tables(spark, source)
    orders = recent_orders(tables).filter(
        col("vendor_id").isNotNull() & none_set("delete_flag")
    )
    return (
        with_lead_time(orders, tables)
        .groupBy("vendor_id")
        .agg(
            count("*").alias("order_count"),
            count("delivery").alias("delivered"),
            count_if(days_between("date_due", "delivery") <= 0).alias("on_time"),
            avg("lead_days").alias("mean_lead_days"),
            # The exact median stores one count per distinct lead time, so memory does not scale with order count.
            median("lead_days").alias("median_lead_days"),
        )
    )
