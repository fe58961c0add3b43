"""Payment terms feed. Each terms id becomes a schedule of discount tiers followed by a net line."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    asc,
    coalesce,
    col,
    lit,
    size,
    transform,
    when,
)

from ledgerloom.feeds.feed import Feed
from ledgerloom.functions.columns import ColumnOrName, record
from ledgerloom.functions.dates import iso_timestamp
from ledgerloom.functions.numbers import or_zero
from ledgerloom.functions.text import empty_to_null, external_id, trim
from ledgerloom.operators.filters import changed_since
from ledgerloom.operators.nesting import collect_sorted
from ledgerloom.parameters import Moment
from ledgerloom.sources.tables import ErpTables, Source, open_tables


def select_tiers(
    tables: ErpTables,
    *,
    company: str | None = None,
    updated_since: Moment | None = None
) -> DataFrame:
    """Return the tiers modified since ``updated_since``, with ``terms_id`` trimmed.

    Terms are shared across companies, so ``company`` only populates ``company_id`` and does not filter.
    """
    tiers = changed_since(tables.setup("terms"), updated_since)
    normalized = tiers.withColumns(
        {
            "terms_id": trim("terms_id"),
            "company_id": lit(company or None).cast("string"),
        }
    )
    return normalized.filter(col("terms_id") != "")


def _entry(
    percent: Column,
    day_of_month: ColumnOrName,
    days: ColumnOrName,
    months: ColumnOrName,
) -> Column:
    return record(
        percent=percent.cast("decimal(23,4)"),
        end_of_month=or_zero(day_of_month) != 0,
        days=or_zero(days),
        months=or_zero(months),
    )


def assemble_terms(tables: ErpTables, tiers: DataFrame) -> DataFrame:
    """Aggregate tiers into one row per terms id, resolving conflicts in shared columns by taking the maximum."""
    discount_entry = _entry(
        col("discount_pct") * 100, "day_of_month", "discount_days", "months"
    )
    days_nulls_last = [col("discount_days").isNull(), "discount_days"]
    shared_columns = (
        "terms_desc",
        "net_days",
        "terms_day_of_month",
        "terms_months",
        "date_last_modified",
    )
    terms = tiers.groupBy("terms_id", "company_id").agg(
        *[F.max(name).alias(name) for name in shared_columns],
        collect_sorted(
            discount_entry, days_nulls_last, where=col("discount_pct") > 0
        ).alias("discounts"),
    )
    zero = lit(0)
    net_entry = _entry(zero, "terms_day_of_month", "net_days", "terms_months")
    schedule = (
        when(
            (net_entry["days"] != 0) | (net_entry["months"] != 0),
            array_append("discounts", net_entry),
        )
        .when(size("discounts") > 0, col("discounts"))
        .otherwise(array(_entry(zero, zero, zero, zero)))
    )
    return terms.withColumns(
        {
            "external_system_id": external_id("company_id", "terms_id"),
            "name": coalesce(empty_to_null("terms_desc"), "terms_id"),
            "start_months": coalesce(
                "terms_months", when(col("terms_day_of_month").isNotNull(), 0)
            ),
            "schedule": schedule,
        }
    )


def terms_document(source_id: str) -> Column:
    """Build the output struct for assembled payment terms."""

    def build_line_struct(entry: Column) -> Column:
        return record(
            cashDiscountPercentage=entry["percent"],
            endOfMonth=entry["end_of_month"],
            numberOfDays=entry["days"],
            numberOfMonths=entry["months"],
        )

    start_date = record(type=lit("InvoiceDate"), numberOfMonths="start_months")
    return record(
        erpSourceId=lit(source_id),
        externalSystemId="external_system_id",
        isActive=lit(True),
        lines=transform("schedule", build_line_struct),
        companyId="company_id",
        paymentTermId="terms_id",
        name="name",
        description="name",
        updatedAt=iso_timestamp("date_last_modified"),
        startDate=when(col("start_months").isNotNull(), start_date),
    )


PAYMENT_TERMS = Feed(
    "payment_terms",
    select_tiers,
    assemble_terms,
    terms_document,
    order={"terms_id": asc},
    grouped_by="terms_id",
)


def payment_terms_feed(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Publish one payment schedule per terms id. Accepts the options of ``Feed.publish`` and ``select_tiers``."""
    return PAYMENT_TERMS.publish(open_tables(spark, source), **options).select(
        "terms_id",
        "name",
        iso_timestamp("date_last_modified").alias("updated_at"),
        "start_months",
        "schedule",
    )


def payment_terms_changed_since(
    spark: SparkSession, source: Source, *, since: Moment, company: str | None = None
) -> DataFrame:
    """Return an incremental extract of payment terms for one company, built only from the modified tiers."""
    return PAYMENT_TERMS.build(
        open_tables(spark, source), company=company, updated_since=since
    ).select(
        "terms_id",
        "external_system_id",
        "name",
        or_zero("net_days").alias("net_days"),
        col("date_last_modified").alias("updated_at"),
        col("discounts.percent").alias("discount_percents"),
    )
