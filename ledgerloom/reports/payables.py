"""Accounts payable reports: open balances, payments, spend, tax and cash discounts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bit_count,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    greatest,
    grouping_id,
    inline,
    lit,
    struct,
    when,
)

from ledgerloom.defaults import REPORT_DATE
from ledgerloom.functions.codes import (
    HOME_CURRENCY_ID,
    is_electronic,
    is_set,
    none_set,
    payment_method,
)
from ledgerloom.functions.columns import decode
from ledgerloom.functions.dates import days_between, timestamp_literal
from ledgerloom.functions.numbers import (
    TOTAL_TYPE,
    cast_to_total_type,
    or_zero,
    multiply_and_round_money,
    total,
    zero_to_null,
)
from ledgerloom.functions.text import trim
from ledgerloom.operators.ordered import add_running_columns
from ledgerloom.operators.skew import salted_group_facts, salted_join
from ledgerloom.parameters import Moment
from ledgerloom.rules import (
    CHECK_KEY,
    SETTLEMENT_COLUMNS,
    effective_payments,
    posted_tax_codes,
    recent_vouchers,
    settled_amount,
    unreversed_vouchers,
)
from ledgerloom.sources.tables import ErpTables, Source, open_tables

_CENTS = "decimal(38,2)"
_SUPPLIER = ["vendor_id", "company_no"]
_PERIOD = ["company_no", "year_for_period", "period"]


def open_vouchers(tables: ErpTables) -> DataFrame:
    """Return the vouchers whose header shows an outstanding amount, added as the ``balance`` column."""
    balance = or_zero("invoice_amount") - sum(map(or_zero, SETTLEMENT_COLUMNS))
    return (
        tables["apinv_hdr"]
        .filter(none_set("reverse_flag", "paid_in_full") & (balance != 0))
        .withColumn("balance", balance)
    )


def _supplier_terms(tables: ErpTables, tiers: DataFrame, agg_expr: Column) -> DataFrame:
    """Return one row per supplier and company, with ``agg_expr`` computed over its default payment terms' tiers."""
    terms = tiers.groupBy(col("terms_id").alias("default_terms_id")).agg(agg_expr)
    suppliers = tables["vendor_master"].select(
        "vendor_id", col("company_id").alias("company_no"), "default_terms_id"
    )
    return suppliers.join(terms, "default_terms_id")


def payables_aging(
    spark: SparkSession, source: Source, *, report_date: Moment = REPORT_DATE
) -> DataFrame:
    """Bucket each supplier's open balances by days overdue. A voucher is due ``net_days`` after its invoice date."""
    tables = open_tables(spark, source)
    terms = _supplier_terms(
        tables, tables.setup("terms"), F.max("net_days").alias("net_days")
    )
    overdue_days = col("overdue_days")
    buckets = {
        "not_due": overdue_days <= 0,
        "days_1_30": overdue_days.between(1, 30),
        "days_31_60": overdue_days.between(31, 60),
        "days_61_90": overdue_days.between(61, 90),
        "days_over_90": overdue_days > 90,
        "undated": overdue_days.isNull(),
    }
    return (
        salted_group_facts(
            open_vouchers(tables), terms, _SUPPLIER, ["voucher_no"], "left"
        )
        .withColumn(
            "overdue_days",
            days_between("invoice_date", timestamp_literal(report_date))
            - or_zero("net_days").cast("bigint"),
        )
        .groupBy("company_no", "vendor_id", "currency_id")
        .agg(
            count("*").alias("open_vouchers"),
            *[
                total("balance", where=condition).cast(TOTAL_TYPE).alias(name)
                for name, condition in buckets.items()
            ],
        )
    )


def open_payables_revaluation(spark: SparkSession, source: Source) -> DataFrame:
    """Value open foreign-currency vouchers at the booked and current exchange rates and compute the unrealized loss."""
    tables = open_tables(spark, source)
    rates = (
        tables.setup("exchange_rate")
        .filter(col("to_currency_id") == HOME_CURRENCY_ID)
        .select(
            col("from_currency_id").alias("currency_id"),
            col("exchange_rate").alias("current_rate"),
        )
    )
    booked_value = multiply_and_round_money("balance", zero_to_null("exchange_rate"))
    current_value = multiply_and_round_money("balance", zero_to_null("current_rate"))
    return (
        open_vouchers(tables)
        .filter(col("currency_id") != HOME_CURRENCY_ID)
        .join(rates, "currency_id", "left")
        .select(
            "voucher_no",
            "currency_id",
            *cast_to_total_type("balance"),
            booked_value.cast(_CENTS).alias("booked_value"),
            current_value.cast(_CENTS).alias("current_value"),
            (current_value - booked_value).cast(_CENTS).alias("unrealized_loss"),
        )
    )


def cash_discount_capture(spark: SparkSession, source: Source) -> DataFrame:
    """Return the cash discount offered, earned as of the first payment, taken and missed for each paid voucher."""
    tables = open_tables(spark, source)
    discount_terms = _supplier_terms(
        tables,
        tables.setup("terms").filter(col("discount_pct") > 0),
        collect_set(
            struct("discount_pct", or_zero("discount_days").alias("discount_days"))
        ).alias("tiers"),
    )
    payment_stats = (
        effective_payments(tables)
        .groupBy("voucher_no")
        .agg(
            F.min("check_date").alias("first_paid"),
            total("terms_amount_taken").alias("taken"),
        )
    )

    def get_max_discount(tiers: Column) -> Column:
        return multiply_and_round_money(
            "invoice_amount", or_zero(array_max(tiers["discount_pct"]))
        )

    eligible_tiers = F.filter(
        "tiers", lambda tier: tier["discount_days"] >= col("days_to_pay")
    )
    invoices = unreversed_vouchers(tables["apinv_hdr"]).filter(
        col("invoice_date").isNotNull() & (col("invoice_amount") > 0)
    )
    return (
        salted_join(invoices, discount_terms, _SUPPLIER, ["voucher_no"])
        .join(payment_stats, "voucher_no")
        .withColumn("days_to_pay", days_between("invoice_date", "first_paid"))
        .withColumns(
            {
                "offered": get_max_discount(col("tiers")),
                "earned": get_max_discount(eligible_tiers),
            }
        )
        .withColumn("missed", greatest(col("offered") - col("taken"), lit(0)))
        .select(
            "voucher_no",
            "vendor_id",
            "days_to_pay",
            *cast_to_total_type("offered", "earned", "taken", "missed"),
        )
    )


def check_register(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per check with its status, the number of vouchers it pays, and any unapplied amount."""
    status = when(bool_or(is_set("void")), "void").when(
        bool_or(is_set("cleared_bank")), "cleared"
    )
    return (
        open_tables(spark, source)["payment_detail"]
        .groupBy(*CHECK_KEY)
        .agg(
            F.max("check_date").alias("check_date"),
            F.max("check_amount").alias("check_amount"),
            payment_method(bool_or(is_electronic("transmission_method"))).alias(
                "method"
            ),
            status.otherwise("outstanding").alias("status"),
            count_distinct("voucher_no").alias("voucher_count"),
            total("amount_paid").cast(TOTAL_TYPE).alias("applied"),
            (F.max("check_amount") - total("amount_paid"))
            .cast(TOTAL_TYPE)
            .alias("unapplied"),
        )
    )


def supplier_statement(spark: SparkSession, source: Source) -> DataFrame:
    """Return each supplier account's invoices and payments with their position in date order and a running balance."""
    tables = open_tables(spark, source)
    account_key = [*_SUPPLIER, "currency_id"]
    vouchers = (
        unreversed_vouchers(tables["apinv_hdr"])
        .filter(col("vendor_id").isNotNull() & col("invoice_date").isNotNull())
        .select(*account_key, "voucher_no", "invoice_date", "invoice_amount")
    )
    sort_cols = ["entry_date", "entry_type", "voucher_no", "amount"]

    def build_entries(
        df: DataFrame, date_col: str, entry_type: str, amount: Column
    ) -> DataFrame:
        return df.select(
            *account_key, date_col, lit(entry_type), "voucher_no", amount
        ).toDF(*account_key, *sort_cols)

    payments = (
        effective_payments(tables).drop("company_no").join(vouchers, "voucher_no")
    )
    ledger = build_entries(
        vouchers, "invoice_date", "invoice", or_zero("invoice_amount")
    ).union(build_entries(payments, "check_date", "payment", -settled_amount()))
    statement = add_running_columns(
        ledger,
        account_key,
        sort_cols,
        sums={"position": lit(1), "balance": col("amount")},
        copies=True,
    )
    return statement.select(
        *account_key,
        "position",
        "entry_date",
        "entry_type",
        "voucher_no",
        *cast_to_total_type("amount", "balance"),
    )


def spend_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up total, non-PO and disputed spend in home currency by fiscal period, year, company and overall."""
    spend_filters = {
        "spend": None,
        "non_po_spend": col("po_no").isNull(),
        "disputed_spend": is_set("disputed_flag"),
    }
    # Pre-aggregate by vendor so that the rollup expands the vendor totals rather than every voucher row.
    vendor_totals = (
        unreversed_vouchers(recent_vouchers(open_tables(spark, source)))
        .groupBy(*_PERIOD, "vendor_id")
        .agg(
            count("*").alias("vouchers"),
            *[
                total("home_currency_amt", condition).alias(name)
                for name, condition in spend_filters.items()
            ],
        )
    )
    rollup_df = vendor_totals.rollup(*_PERIOD).agg(
        decode(
            bit_count(grouping_id()), {0: "period", 1: "year", 2: "company", 3: "all"}
        ).alias("level"),
        F.sum("vouchers").alias("voucher_count"),
        count_distinct("vendor_id").alias("vendor_count"),
        *[F.sum(name).alias(name) for name in spend_filters],
    )
    return rollup_df.select(
        "level",
        *_PERIOD,
        "voucher_count",
        "vendor_count",
        *cast_to_total_type(*spend_filters),
    )


def vat_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize input VAT in home currency by company, fiscal period and tax code, for the tax return."""
    tables = open_tables(spark, source)
    vat_lines = unreversed_vouchers(recent_vouchers(tables)).select(
        *_PERIOD, "voucher_no", "exchange_rate", inline("vat")
    )
    return (
        vat_lines.join(
            posted_tax_codes(tables).withColumn("vat_cd", trim("vat_cd")),
            "vat_code_uid",
        )
        .withColumn(
            "tax",
            multiply_and_round_money("tax_amt", coalesce("exchange_rate", lit(1))),
        )
        .groupBy(*_PERIOD, "vat_code_uid", "vat_cd")
        .agg(
            count_distinct("voucher_no").alias("voucher_count"),
            total("tax").cast(_CENTS).alias("home_tax"),
            total("tax", where=is_set("disputed_flag"))
            .cast(_CENTS)
            .alias("disputed_home_tax"),
        )
    )
