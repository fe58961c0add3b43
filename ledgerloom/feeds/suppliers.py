"""The supplier master with address, currency, ledger accounts and default payment terms."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc, coalesce, col, greatest, lit, when

from ledgerloom.feeds.feed import Feed
from ledgerloom.functions.codes import currency_code, none_set
from ledgerloom.functions.columns import record
from ledgerloom.functions.dates import iso_timestamp, timestamp_literal
from ledgerloom.functions.numbers import zero_to_null
from ledgerloom.functions.text import (
    clean_text,
    empty_to_null,
    id_to_string,
    join_non_blank,
)
from ledgerloom.operators.filters import changed_since, filter_equal
from ledgerloom.parameters import Moment
from ledgerloom.sources.tables import ErpTables, Source, open_tables

_ADDRESS_COLUMNS = (
    "mail_city",
    "mail_state",
    "mail_postal_code",
    "mail_country",
    "central_phone_number",
    "central_fax_number",
    "email_address",
)


def select_suppliers(
    tables: ErpTables,
    *,
    company: str | None = None,
    updated_since: Moment | None = None,
) -> DataFrame:
    """Return suppliers with an address, one row per terms tier. ``updated_since`` matches supplier or terms changes."""
    vendors = filter_equal(tables["vendor_master"], company_id=company).filter(
        col("address").isNotNull()
    )
    terms_tiers = tables.setup("terms").withColumnRenamed(
        "date_last_modified", "terms_modified"
    )
    suppliers = vendors.join(terms_tiers, col("default_terms_id") == col("terms_id"))
    return changed_since(
        suppliers, updated_since, "date_last_modified", "terms_modified"
    ).withColumn("updated_at", greatest("date_last_modified", "terms_modified"))


def assemble_suppliers(tables: ErpTables, suppliers: DataFrame) -> DataFrame:
    """Flatten the address and clean the values. Ledger accounts are company-specific, so are null without a company."""
    has_company = col("company_id") != ""
    return suppliers.withColumns(
        {
            "is_active": none_set("address.delete_flag"),
            "currency": coalesce(currency_code("currency_id"), lit("UNKNOWN")),
            "street_address": join_non_blank(
                "address.mail_address1", "address.mail_address2"
            ),
            "updated_at": iso_timestamp("updated_at"),
        }
        | {name: empty_to_null(f"address.{name}") for name in _ADDRESS_COLUMNS}
        | {
            name: empty_to_null(name)
            for name in ("vendor_name", "terms_id", "terms_desc")
        }
        | {
            name: when(has_company, empty_to_null(name))
            for name in ("ap_account_no", "default_purch_acct_no")
        }
    ).drop("address")


def supplier_document(source_id: str) -> Column:
    """Build the output document struct for an assembled supplier."""
    null_string = lit(None).cast("string")
    return record(
        erpSourceId=lit(source_id),
        externalSystemId=zero_to_null("vendor_id"),
        isActive="is_active",
        companyId=clean_text("company_id"),
        currencyCode="currency",
        name="vendor_name",
        paymentTerm="terms_id",
        supplierId=id_to_string("vendor_id"),
        ledgerDimension1="ap_account_no",
        taxDimension1="default_purch_acct_no",
        clearance1Dimension1="ap_account_no",
        taxIndicator1=null_string,
        taxIndicator2=null_string,
        streetAddress="street_address",
        city="mail_city",
        zip="mail_postal_code",
        country="mail_country",
        telephone="central_phone_number",
        fax="central_fax_number",
        homepage=null_string,
        emailAddress="email_address",
        state="mail_state",
        isProcurable="is_active",
        prepayment=lit(True),
        updatedAt="updated_at",
        terms=record(
            id="terms_id",
            description="terms_desc",
            discountPercent="discount_pct",
            discountDays="discount_days",
            netDays="net_days",
        ),
    )


SUPPLIERS = Feed(
    "suppliers",
    select_suppliers,
    assemble_suppliers,
    supplier_document,
    order={"vendor_id": asc, "company_id": asc, "setup_uid": asc},
)


def supplier_feed(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Publish the supplier master. Accepts the options of ``Feed.publish`` and ``select_suppliers``."""
    return SUPPLIERS.publish(open_tables(spark, source), **options).select(
        "vendor_id",
        "company_id",
        "vendor_name",
        "is_active",
        "currency",
        "ap_account_no",
        "default_purch_acct_no",
        "street_address",
        "mail_city",
        "mail_postal_code",
        "mail_country",
        "email_address",
        "terms_id",
        "terms_desc",
        "discount_pct",
        "discount_days",
        "net_days",
        "updated_at",
    )


def suppliers_changed_since(
    spark: SparkSession, source: Source, *, since: Moment, company: str | None = None
) -> DataFrame:
    """Return the suppliers in an incremental extract, flagging whether the supplier record or its terms changed."""
    cutoff = timestamp_literal(since)
    return select_suppliers(
        open_tables(spark, source), company=company, updated_since=since
    ).select(
        "vendor_id",
        "terms_id",
        "discount_pct",
        "discount_days",
        (col("date_last_modified") >= cutoff).eqNullSafe(True).alias("vendor_changed"),
        (col("terms_modified") >= cutoff).eqNullSafe(True).alias("terms_changed"),
        "updated_at",
    )
