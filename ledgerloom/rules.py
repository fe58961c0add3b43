"""Business rules shared by feeds, reports, models and streams: keys, row filters and line valuation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, col, count, count_if, lit, when

from ledgerloom.defaults import HISTORY_START
from ledgerloom.functions.codes import DELETED_ROW_STATUS, is_set, none_set
from ledgerloom.functions.columns import ColumnOrName
from ledgerloom.functions.dates import days_between
from ledgerloom.functions.numbers import or_zero, round_money, zero_to_null
from ledgerloom.operators.filters import filter_date_range
from ledgerloom.operators.joins import first_per_key
from ledgerloom.sources.tables import BILLING, ErpTables

ORDER_KEY = ["po_no", "company_no"]
ORDER_LINE_KEY = [*ORDER_KEY, "line_no"]
RECEIPT_LINE_KEY = ["receipt_number", "po_line_number"]
CHECK_KEY = ["company_no", "bank_no", "check_no"]

# Header columns that sum to a voucher's settled amount.
SETTLEMENT_COLUMNS = (
    "amount_paid",
    "terms_amount_taken",
    "iva_withheld_amount",
    "iva_terms_amount_taken",
)


def recent_orders(tables: ErpTables) -> DataFrame:
    """Return the purchase orders within the published history window."""
    return filter_date_range(tables["po_hdr"], "order_date", HISTORY_START)


def distinct_order_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """Select the purchase-order line key and ``columns``, deduplicating lines that were extracted more than once."""
    return lines.select(*ORDER_LINE_KEY, *columns).distinct()


def active_order_lines(tables: ErpTables, *columns: str) -> DataFrame:
    """Return the distinct purchase-order lines that are neither deleted nor canceled."""
    return distinct_order_lines(
        tables["po_line"].filter(none_set("delete_flag", "cancel_flag")), *columns
    )


def extended_value(
    quantity: ColumnOrName, price: ColumnOrName, unit_size: ColumnOrName
) -> Column:
    """Convert a quantity to base units, then to pricing units, and multiply by the price. Returns a double.

    The order of operations affects floating-point rounding and can occasionally change the result by a cent.
    """
    base_units = or_zero(quantity).cast("double") * coalesce(unit_size, lit(1)).cast(
        "double"
    )
    pricing_units = base_units / coalesce(
        zero_to_null("pricing_unit_size"), lit(1)
    ).cast("double")
    return pricing_units * or_zero(price).cast("double")


def order_unit_size() -> Column:
    """Return the number of base units per ordered unit of a purchase-order line."""
    return coalesce("unit_size", "unit_quantity")


def order_line_value() -> Column:
    """Return the unrounded value of a purchase-order line."""
    return extended_value("qty_ordered", "unit_price", order_unit_size())


def order_amount(lines: ColumnOrName) -> Column:
    """Sum ``value`` over a sorted array of lines, skipping those with ``is_canceled``. Deleted lines are included.

    Summing in line order and rounding once makes the total independent of how the rows were partitioned.
    """
    return aggregate(
        lines,
        lit(0.0),
        lambda acc, line: when(line["is_canceled"], acc).otherwise(acc + line["value"]),
        round_money,
    )


def active_receipts(receipt_lines: DataFrame) -> DataFrame:
    """Return the non-deleted receipt lines. Rows with a null ``delete_flag`` are also dropped."""
    return receipt_lines.filter(col("delete_flag") == "N")


def recent_receipts(tables: ErpTables) -> DataFrame:
    """Return the active receipt lines within the published history window."""
    return filter_date_range(
        active_receipts(tables["receipt_line"]), "date_created", HISTORY_START
    )


def with_lead_time(orders: DataFrame, tables: ErpTables) -> DataFrame:
    """Add each order's first ``delivery`` date and the ``lead_days`` from order to delivery.

    Receipts have no company column, so the join key is ``po_no`` only.
    """
    first_deliveries = (
        active_receipts(tables["receipt_line"])
        .groupBy(col("po_number").alias("po_no"))
        .agg(F.min("date_created").alias("delivery"))
    )
    return orders.join(first_deliveries, "po_no", "left").withColumn(
        "lead_days", days_between("order_date", "delivery")
    )


def invoiced_per_receipt_line(tables: ErpTables) -> DataFrame:
    """Aggregate supplier invoice lines by receipt line. Invoice lines with a null status are treated as deleted."""
    return (
        tables[BILLING]
        .filter(col("row_status_flag") != DELETED_ROW_STATUS)
        .groupBy(*RECEIPT_LINE_KEY)
        .agg(
            count("*").alias("invoice_lines"),
            F.sum("quantity_invoiced").alias("quantity_invoiced"),
            count_if(col("reconciled_flag") == "N").alias("unreconciled_count"),
        )
    )


def recent_vouchers(tables: ErpTables) -> DataFrame:
    """Return the vouchers within the published history window."""
    return filter_date_range(tables["apinv_hdr"], "date_created", HISTORY_START)


def unreversed_vouchers(vouchers: DataFrame) -> DataFrame:
    """Filter out reversed vouchers."""
    return vouchers.filter(~is_set("reverse_flag"))


def is_effective_payment() -> Column:
    """Return whether a payment row has a check date and is not voided."""
    return col("check_date").isNotNull() & ~is_set("void")


def effective_payments(tables: ErpTables) -> DataFrame:
    """Return the payment rows that have a check date and are not voided."""
    return tables["payment_detail"].filter(is_effective_payment())


def settled_amount() -> Column:
    """Return the amount that a payment row settles: the amount paid plus the discount taken."""
    return or_zero("amount_paid") + or_zero("terms_amount_taken")


def ledger_accounts(tables: ErpTables) -> DataFrame:
    """Return the ``account_no`` and ``company_no`` of every account in the chart of accounts."""
    return tables.setup("account").select("account_no", "company_no")


def posted_tax_codes(tables: ErpTables) -> DataFrame:
    """Return the tax codes that reference an existing ledger account."""
    tax_codes = tables.setup("vat_code").join(
        tables.setup("account"), "chart_of_accts_uid", "left_semi"
    )
    return tax_codes.select("vat_code_uid", "vat_cd", "description")


def sales_order_headers(tables: ErpTables) -> DataFrame:
    """Return one row per sales order, using the row with the lowest line number as the header."""
    return first_per_key(tables["oe_order_line"], ["order_no"], ["line_no"])


def sales_lines(tables: ErpTables) -> DataFrame:
    """Return the sales-order lines. Rows with a null line number are placeholders for empty orders and are dropped."""
    return tables["oe_order_line"].filter(col("line_no").isNotNull())


def active_sales_lines(tables: ErpTables) -> DataFrame:
    """Return the sales-order lines that are not canceled or deleted at either the line or the order level."""
    return sales_lines(tables).filter(
        none_set("cancel_flag", "delete_flag", "line_cancel_flag", "line_delete_flag")
    )
