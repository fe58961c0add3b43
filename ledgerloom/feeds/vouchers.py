"""Vouchers, the ERP's record of a supplier invoice, with their line, charge and tax details."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, inline, lit, substring, transform, when

from ledgerloom.defaults import HISTORY_START
from ledgerloom.feeds.feed import Feed
from ledgerloom.functions.codes import currency_code_or_id, is_set
from ledgerloom.functions.columns import select_struct_fields, record
from ledgerloom.functions.dates import iso_timestamp
from ledgerloom.functions.numbers import AMOUNT_TYPE, TOTAL_TYPE
from ledgerloom.functions.text import clean_text, id_to_string
from ledgerloom.operators.filters import changed_since, filter_equal, filter_date_range
from ledgerloom.operators.joins import semi_join_parents, union_all
from ledgerloom.operators.nesting import nest_children
from ledgerloom.parameters import Moment
from ledgerloom.rules import SETTLEMENT_COLUMNS, ledger_accounts, posted_tax_codes
from ledgerloom.sources.tables import ErpTables, Source, open_tables

# A charge's description is the invoice number truncated to this length.
MAX_CHARGE_DESCRIPTION_LENGTH = 30


def select_vouchers(
    tables: ErpTables,
    *,
    voucher: int | None = None,
    vendor: int | None = None,
    updated_since: Moment | None = None,
    history_start: Moment | None = HISTORY_START,
) -> DataFrame:
    """Return the voucher headers matching the filters."""
    vouchers = tables.around(
        "apinv_hdr", changed_from=updated_since, dated_from=history_start
    )
    vouchers = filter_equal(vouchers, voucher_no=voucher, vendor_id=vendor)
    return changed_since(
        filter_date_range(vouchers, "date_created", history_start), updated_since
    )


def with_default_location(vouchers: DataFrame, tables: ErpTables) -> DataFrame:
    """Add ``location_id``, the minimum ID among locations whose company and default branch match the voucher."""
    default_locations = (
        tables.setup("location")
        .groupBy("company_no", col("default_branch_id").alias("branch_id"))
        .agg(F.min("location_id").alias("location_id"))
    )
    return vouchers.join(default_locations, ["company_no", "branch_id"], "left")


def _to_lump_sum_lines(
    df: DataFrame, detail_type: str, item_col: str, description: Column, amount_col: str
) -> DataFrame:
    """Map charges or taxes to the line schema, with quantity 1, the full amount as unit price and no freight."""
    zero = lit(0).cast(AMOUNT_TYPE)
    return df.select(
        "voucher_no",
        lit(detail_type).alias("detail_type"),
        col(item_col).alias("item_id"),
        description.alias("description"),
        lit(1).cast(AMOUNT_TYPE).alias("quantity"),
        col(amount_col).alias("unit_price"),
        col(amount_col).alias("purchase_amount"),
        "disputed_flag",
        when(is_set("disputed_flag"), col(amount_col))
        .otherwise(zero)
        .alias("disputed_amt"),
        zero.alias("freight_amount"),
        zero.alias("freight_amount_display"),
        "has_account",
    )


def build_detail_rows(tables: ErpTables, vouchers: DataFrame) -> DataFrame:
    """Union all voucher lines with the charges and taxes of ``vouchers``, using a common schema.

    ``has_account`` flags details that post to an existing ledger account. Only those are published.
    """
    accounts = ledger_accounts(tables).withColumn("has_account", lit(True))
    account_key = ["account_no", "company_no"]
    lines = (
        tables["apinv_line"]
        .withColumnRenamed("purchase_account", "account_no")
        .join(accounts, account_key, "left")
    )
    charges = (
        vouchers.select("voucher_no", "invoice_no", inline("charges"))
        .withColumnsRenamed(
            {"purchase_acct_no": "account_no", "company_id": "company_no"}
        )
        .join(accounts, account_key, "left")
    )
    tax_codes = posted_tax_codes(tables).withColumn("has_account", lit(True))
    taxes = vouchers.select("voucher_no", inline("vat")).join(
        tax_codes, "vat_code_uid", "left"
    )

    charge_description = substring("invoice_no", 1, MAX_CHARGE_DESCRIPTION_LENGTH)
    charge_rows = _to_lump_sum_lines(
        charges, "CHARGE", "purchase_desc", charge_description, "purchase_amt"
    )
    tax_rows = _to_lump_sum_lines(taxes, "VAT", "vat_cd", col("description"), "tax_amt")
    line_rows = lines.withColumn("detail_type", lit("LINE")).select(*tax_rows.columns)
    return union_all([line_rows, charge_rows, tax_rows]).withColumn(
        "has_account", col("has_account").isNotNull()
    )


def _detail_struct() -> Column:
    return record(
        detail_type="detail_type",
        item_id=clean_text("item_id"),
        description=clean_text("description"),
        quantity="quantity",
        unit_price="unit_price",
        amount="purchase_amount",
        disputed=is_set("disputed_flag"),
        disputed_amt="disputed_amt",
        freight_amount="freight_amount",
        freight_amount_display="freight_amount_display",
    )


def assemble_vouchers(tables: ErpTables, vouchers: DataFrame) -> DataFrame:
    """Add the default location, ``details``, ``po_type`` and ``total_amount_paid`` to voucher headers."""
    headers = with_default_location(
        vouchers.drop("charges", "vat"), tables
    ).withColumns(
        {
            "po_type": when(col("po_no").isNull(), "Non-PO").otherwise("PO"),
            "total_amount_paid": sum(map(col, SETTLEMENT_COLUMNS)).cast(TOTAL_TYPE),
        }
    )
    details = build_detail_rows(tables, vouchers).filter("has_account")
    return nest_children(
        headers,
        details,
        ["voucher_no"],
        "details",
        _detail_struct(),
        ["detail_type", "item_id", "purchase_amount"],
    )


def voucher_document(source_id: str) -> Column:
    """Build the output document struct for an assembled voucher. ``source_id`` is unused."""

    def line_document(detail: Column) -> Column:
        return record(
            detailType=detail["detail_type"],
            itemId=detail["item_id"],
            description=detail["description"],
            quantity=detail["quantity"],
            unitPrice=detail["unit_price"],
            purchaseAmount=detail["amount"],
            disputed=detail["disputed"],
            disputedAmount=detail["disputed_amt"],
            lineFreightAmount=detail["freight_amount"],
            lineFreightAmountDisplay=detail["freight_amount_display"],
        )

    header = record(
        voucherNumber=id_to_string("voucher_no"),
        vendorId=id_to_string("vendor_id"),
        companyId=clean_text("company_no"),
        branchId=clean_text("branch_id"),
        locationId=id_to_string("location_id"),
        poType="po_type",
        poNumber=id_to_string("po_no"),
        invoiceNumber=clean_text("invoice_no"),
        invoiceDate=iso_timestamp("invoice_date"),
        homeCurrencyAmount="home_currency_amt",
        invoiceAmount="invoice_amount",
        currencyId=currency_code_or_id("currency_id"),
        exchangeRate="exchange_rate",
        period="period",
        yearForPeriod="year_for_period",
        disputed=is_set("disputed_flag"),
        freightAmount="freight_amount",
        termsAmountTaken="terms_amount_taken",
        amountPaid="amount_paid",
        totalAmountPaid="total_amount_paid",
        paidInFull=is_set("paid_in_full"),
        approved=is_set("approved"),
        canceled=is_set("reverse_flag"),
        dateCreated=iso_timestamp("date_created"),
        dateLastModified=iso_timestamp("date_last_modified"),
    )
    return record(header=header, lines=transform("details", line_document))


VOUCHERS = Feed(
    "vouchers",
    select_vouchers,
    assemble_vouchers,
    voucher_document,
    order={"voucher_no": asc},
    children={"apinv_line": ["voucher_no"]},
    own_lines="apinv_line",
)


def voucher_feed(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Publish one document per voucher. Accepts the options of ``Feed.publish`` and ``select_vouchers``."""
    return VOUCHERS.publish(open_tables(spark, source), **options).select(
        "voucher_no",
        "location_id",
        "po_type",
        clean_text("invoice_no").alias("invoice_no"),
        iso_timestamp("invoice_date").alias("invoice_date"),
        currency_code_or_id("currency_id").alias("currency"),
        "invoice_amount",
        "total_amount_paid",
        is_set("reverse_flag").alias("canceled"),
        select_struct_fields("details", "detail_type", "item_id", "amount").alias(
            "details"
        ),
    )


def voucher_details(spark: SparkSession, source: Source, **filters) -> DataFrame:
    """Return the lines, charges and taxes of the published vouchers as one flat table, with disputed amounts."""
    tables = open_tables(spark, source)
    vouchers = select_vouchers(tables, **filters)
    voucher_lines = semi_join_parents(tables["apinv_line"], vouchers, ["voucher_no"])
    return (
        build_detail_rows(tables.replace(apinv_line=voucher_lines), vouchers)
        .filter("has_account")
        .select("voucher_no", _detail_struct().alias("detail"))
        .select("voucher_no", "detail.*")
        .withColumnRenamed("amount", "purchase_amount")
    )
