"""Audit controls that flag vouchers for manual review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    inline_outer,
    min_by,
    regexp_replace,
    sequence,
    when,
)

from ledgerloom.feeds.vouchers import build_detail_rows
from ledgerloom.functions.codes import is_set, none_set
from ledgerloom.functions.columns import record
from ledgerloom.functions.dates import month_start
from ledgerloom.functions.numbers import cast_to_total_type, or_zero, total
from ledgerloom.functions.text import ascii_upper
from ledgerloom.operators.nesting import collect_sorted
from ledgerloom.operators.ordered import add_running_columns
from ledgerloom.operators.skew import salted_group_facts
from ledgerloom.rules import is_effective_payment, recent_vouchers, unreversed_vouchers
from ledgerloom.sources.tables import ErpTables, Source, open_tables


def voucher_balance_check(spark: SparkSession, source: Source) -> DataFrame:
    """Return vouchers whose published details do not sum to the invoice amount less freight.

    ``explained`` is true when the unpublished details account for the difference.
    """
    tables = open_tables(spark, source)
    vouchers = recent_vouchers(tables)
    detail_totals = (
        build_detail_rows(tables, vouchers)
        .groupBy("voucher_no")
        .agg(
            total("purchase_amount", where=col("has_account")).alias("shown_amount"),
            total("purchase_amount", where=~col("has_account")).alias("hidden_amount"),
        )
    )
    amount_columns = (
        "invoice_amount",
        "freight_amount",
        "shown_amount",
        "hidden_amount",
    )
    return (
        vouchers.join(detail_totals, "voucher_no", "left")
        .withColumns({name: or_zero(name) for name in amount_columns})
        .withColumn(
            "difference",
            col("invoice_amount") - col("freight_amount") - col("shown_amount"),
        )
        .filter(col("difference") != 0)
        .select(
            "voucher_no",
            "invoice_amount",
            "freight_amount",
            *cast_to_total_type("shown_amount", "hidden_amount", "difference"),
            (col("difference") == col("hidden_amount")).alias("explained"),
        )
    )


def voucher_payment_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Return vouchers whose header paid amount differs from their check total, and payments without a voucher."""
    tables = open_tables(spark, source)
    headers = tables["apinv_hdr"].select(
        "voucher_no",
        (or_zero("amount_paid") + or_zero("iva_withheld_amount")).alias("header_paid"),
    )
    check_totals = (
        tables["payment_detail"]
        .groupBy("voucher_no")
        .agg(
            total("amount_paid", where=is_effective_payment()).alias("checks_paid"),
            total("amount_paid", where=~is_effective_payment()).alias("excluded_paid"),
        )
    )
    finding = (
        when(col("header_paid").isNull(), "no_voucher")
        .when(col("header_paid") > col("checks_paid"), "header_higher")
        .otherwise("checks_higher")
    )
    return (
        headers.join(check_totals, "voucher_no", "full")
        .withColumns({name: or_zero(name) for name in ("checks_paid", "excluded_paid")})
        .filter(~col("header_paid").eqNullSafe(col("checks_paid")))
        .select(
            "voucher_no",
            *cast_to_total_type("header_paid", "checks_paid", "excluded_paid"),
            finding.alias("finding"),
        )
    )


def _periods_by_month(tables: ErpTables) -> DataFrame:
    """Collect the non-adjustment periods overlapping each calendar month, so an equi-join can replace a range join."""
    start_date = col("beginning_date")
    end_date = col("ending_date")
    months = sequence(
        month_start(start_date), month_start(end_date), expr("INTERVAL 1 MONTH")
    )
    period = record(
        first=start_date,
        last=end_date,
        named=record(expected_year="year_for_period", expected_period="period"),
    )
    return (
        tables.setup("period")
        .filter(none_set("adjustment_period_flag") & (start_date <= end_date))
        .withColumn("month", explode(months))
        .groupBy("company_no", "month")
        .agg(collect_sorted(period, ["setup_uid"]).alias("periods"))
    )


def voucher_period_check(spark: SparkSession, source: Source) -> DataFrame:
    """Return vouchers that are not posted to the fiscal period containing their invoice date."""
    tables = open_tables(spark, source)
    invoice_date = col("invoice_date")
    matching_periods = F.filter(
        "periods", lambda period: invoice_date.between(period["first"], period["last"])
    )
    voucher_periods = (
        tables["apinv_hdr"]
        .filter(invoice_date.isNotNull())
        .withColumn("month", month_start(invoice_date))
        .join(_periods_by_month(tables), ["company_no", "month"], "left")
        .select(
            "voucher_no",
            col("year_for_period").alias("posted_year"),
            col("period").alias("posted_period"),
            inline_outer(F.slice(matching_periods["named"], 1, 1)),
        )
    )
    posted = record(year="posted_year", period="posted_period")
    expected = record(year="expected_year", period="expected_period")
    finding = (
        when(expected["year"].isNull() | expected["period"].isNull(), "no_period")
        .when(posted["year"].isNull() | posted["period"].isNull(), "unposted")
        .when(posted > expected, "late")
        .when(posted < expected, "early")
    )
    return voucher_periods.withColumn("finding", finding).filter(
        col("finding").isNotNull()
    )


def duplicate_invoices(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per duplicate of an invoice, ignoring case and punctuation in the invoice number."""
    dedup_key = ["company_no", "vendor_id", "invoice_key", "invoice_amount"]
    vouchers = (
        unreversed_vouchers(open_tables(spark, source)["apinv_hdr"])
        .filter(col("invoice_no").rlike("[A-Za-z0-9]"))
        .withColumn(
            "invoice_key", ascii_upper(regexp_replace("invoice_no", "[^A-Za-z0-9]", ""))
        )
        .dropna(subset=["company_no", "vendor_id", "invoice_amount"])
    )
    duplicate_groups = (
        vouchers.groupBy(*dedup_key)
        .agg(
            F.min("voucher_no").alias("original_voucher_no"),
            min_by(is_set("paid_in_full"), "voucher_no").alias("original_paid"),
            count("*").alias("copies"),
        )
        .filter(col("copies") > 1)
    )
    return (
        salted_group_facts(vouchers, duplicate_groups, dedup_key, ["voucher_no"])
        .filter(col("voucher_no") != col("original_voucher_no"))
        .select(
            "voucher_no",
            "original_voucher_no",
            "vendor_id",
            "invoice_key",
            "invoice_amount",
            "copies",
            (is_set("paid_in_full") & col("original_paid")).alias("paid_twice"),
        )
    )


def invoice_amount_outliers(
    spark: SparkSession, source: Source, *, smallest_group: int = 10, fence: int = 3
) -> DataFrame:
    """Return invoices more than ``fence`` interquartile ranges above the third quartile of their supplier and currency.

    The quartiles are exact. They are computed from cumulative counts of the distinct amounts, so no single task
    has to hold all of a supplier's invoices.
    """
    group_key = ["vendor_id", "currency_id"]
    amount = col("invoice_amount")
    vouchers = unreversed_vouchers(open_tables(spark, source)["apinv_hdr"]).filter(
        col("vendor_id").isNotNull() & (amount > 0)
    )
    cumulative_counts = add_running_columns(
        vouchers.groupBy(*group_key, amount).count(),
        group_key,
        [amount],
        sums={"up_to": col("count")},
    )
    group_sizes = (
        cumulative_counts.groupBy(*group_key)
        .agg(F.sum("count").alias("group_size"))
        .filter(col("group_size") >= smallest_group)
    )
    quartiles = (
        salted_group_facts(
            cumulative_counts, group_sizes, group_key, ["invoice_amount"]
        )
        .groupBy(*group_key, "group_size")
        .agg(
            *[
                F.min(when(col("up_to") * 4 >= col("group_size") * q, amount)).alias(
                    f"q{q}"
                )
                for q in (1, 3)
            ]
        )
    )
    return (
        salted_group_facts(vouchers, quartiles, group_key, ["voucher_no"])
        .filter(amount > col("q3") + (col("q3") - col("q1")) * fence)
        .select("voucher_no", *group_key, amount, "group_size", "q1", "q3")
    )
