"""Approximate aggregates from mergeable sketches: single pass, fixed memory per group, no shuffle of raw values."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    year,
)

from ledgerloom.functions.codes import is_electronic, payment_method
from ledgerloom.functions.dates import days_between
from ledgerloom.parameters import ParameterError
from ledgerloom.rules import ORDER_KEY, effective_payments, recent_orders
from ledgerloom.sources.tables import Source, open_tables

# Retaining the 2**14 smallest hashes gives a standard error below 1%, regardless of row order.
DISTINCT_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# This many counters per potentially frequent item keeps the count error below 1/15 of the frequency threshold.
COUNTERS_PER_FREQUENT_ITEM = 60
MAX_COUNTERS = 100_000


def approx_purchasing_breadth(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each company's distinct purchased items, suppliers and orders, per year and across all years."""
    tables = open_tables(spark, source)
    sketch_cols = {
        "item_estimate": "inv_mast_uid",
        "vendor_estimate": "vendor_id",
        "order_estimate": "po_no",
    }
    yearly_df = (
        tables["po_line"]
        .join(recent_orders(tables), ORDER_KEY)
        .groupBy("company_no", year("order_date").alias("order_year"))
        .agg(
            count("*").alias("lines"),
            *[
                theta_sketch_agg(column, DISTINCT_SKETCH_BITS).alias(name)
                for name, column in sketch_cols.items()
            ],
        )
    )
    return yearly_df.groupingSets(
        [["company_no", "order_year"], ["company_no"]], "company_no", "order_year"
    ).agg(
        F.sum("lines").alias("line_count"),
        *[
            theta_sketch_estimate(theta_union_agg(name, DISTINCT_SKETCH_BITS)).alias(
                name
            )
            for name in sketch_cols
        ],
    )


def approx_days_to_pay(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the p50, p90 and p99 days from invoice to payment, by company and payment method."""
    tables = open_tables(spark, source)
    percentiles = (50, 90, 99)
    invoices = (
        tables["apinv_hdr"]
        .filter(col("invoice_date").isNotNull())
        .select("voucher_no", "invoice_date")
    )
    quantiles = percentile_approx(
        days_between("invoice_date", "check_date"),
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )
    return (
        effective_payments(tables)
        .join(invoices, "voucher_no")
        .groupBy(
            "company_no",
            payment_method(is_electronic("transmission_method")).alias("method"),
        )
        .agg(
            count("*").alias("payment_count"),
            *[
                quantiles[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ],
        )
    )


def frequent_purchase_items(
    spark: SparkSession, source: Source, *, share: float = 0.005
) -> DataFrame:
    """Return the items that appear on at least ``share`` of all purchase-order lines, with approximate counts.

    The sketch never undercounts, so there are no false negatives, but items slightly below the threshold may be
    included. Falls back to exact counts if ``share`` would require more than ``MAX_COUNTERS`` counters.
    """
    if not 0 < share <= 1:
        raise ParameterError(f"share must be above 0 and at most 1, got {share!r}")
    lines = open_tables(spark, source)["po_line"].filter(
        col("inv_mast_uid").isNotNull()
    )
    num_counters = math.ceil(COUNTERS_PER_FREQUENT_ITEM / share)
    total_lines = count("*").alias("total_lines")
    if num_counters <= MAX_COUNTERS:
        top_k = call_function(
            "approx_top_k",
            col("inv_mast_uid"),
            lit(2 * math.ceil(1 / share)),
            lit(num_counters),
        )
        top_k_df = lines.agg(top_k.alias("top"), total_lines)
        item_counts = top_k_df.select(
            inline("top").alias("inv_mast_uid", "line_estimate"), "total_lines"
        )
    else:
        exact_counts = lines.groupBy("inv_mast_uid").agg(
            count("*").alias("line_estimate")
        )
        item_counts = exact_counts.withColumn(
            "total_lines", lines.agg(total_lines).scalar()
        )
    return item_counts.filter(col("line_estimate") / col("total_lines") >= share)
